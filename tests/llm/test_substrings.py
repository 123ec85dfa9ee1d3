"""Tests for repeated passage removal (exact substring deduplication)."""

from __future__ import annotations

import hashlib
import random
from math import inf
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from auditlake.llm import substrings
from auditlake.llm.queries import repeated_passage_report
from auditlake.llm.substrings import remove_repeated_passages
from auditlake.llm.suffix_automaton import build_automaton, matching_statistics
from tests.llm.corpora import (
    sort_rows,
    edge_case_rows,
    generate_words,
    text_of,
    split_words,
)


def reference_retained_words(rows, ngram_size):
    ranked_docs = [
        (inf if doc_id is None else doc_id, split_words(text)) for doc_id, text in rows
    ]
    first_rank = {}
    for rank, words in sorted(ranked_docs):
        for start in range(len(words) - ngram_size + 1):
            first_rank.setdefault(tuple(words[start : start + ngram_size]), rank)
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs):
        starts = [
            i
            for i in range(len(words) - ngram_size + 1)
            if first_rank[tuple(words[i : i + ngram_size])] < rank
        ]
        removed = {start + k for start in starts for k in range(ngram_size)}
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed
        ], sorted(removed)


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=20), max_size=3), st.text("abcd", max_size=20))
def test_matching_statistics_match_brute_force(references, query):
    automaton = build_automaton(
        [letter.encode() for letter in reference] for reference in references
    )
    expected = [
        max(
            (
                n
                for n in range(end + 1)
                if any(query[end - n : end] in ref for ref in references)
            ),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]
    assert (
        matching_statistics(automaton, [letter.encode() for letter in query])
        == expected
    )


@pytest.mark.parametrize(
    "broadcast_bytes, lane_bytes", [(0, 50), (300, 1 << 20), (1 << 20, 50)]
)
def test_removal_matches_brute_force_across_broadcast_and_partition_sizes(
    documents, broadcast_bytes, lane_bytes
):
    rng = random.Random(0)
    rows = [
        (i // 2, " ".join(rng.choices("abé", k=rng.randint(0, 60)))) for i in range(120)
    ] + edge_case_rows(500)
    docs_df = documents(rows)
    deduplicated_df = remove_repeated_passages(docs_df, 8, broadcast_bytes, lane_bytes)
    assert deduplicated_df.columns == [*docs_df.columns, "removed"]
    actual = [
        (
            row.doc_id,
            split_words(row.text),
            [i for span in row.removed for i in range(*span)],
        )
        for row in deduplicated_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(reference_retained_words(rows, 8))


def test_report_matches_brute_force(spark, corpus):
    base = generate_words(0, 300)
    hot_passage = generate_words(1, 60)
    edited = [*base[:100], "changed", *base[101:]]
    rows = [
        (1, text_of(base)),
        (2, text_of(edited)),
        (3, text_of(edited[70:130])),
        (4, text_of(base[:49], ["x"])),
    ]
    rows += [
        (5, "\n".join(base[7:57])),
        (6, text_of(generate_words(6, 60)) + " " + text_of(generate_words(6, 60))),
    ]
    rows += [
        (
            i,
            text_of(
                generate_words(i, i % 30), hot_passage, generate_words(-i - 500, i % 7)
            ),
        )
        for i in range(10, 200)
    ]
    rows += [*edge_case_rows(), (9999, edge_case_rows()[3][1])]
    expected = [
        (
            doc_id,
            len(retained) + len(removed),
            len(removed),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, retained, removed in reference_retained_words(rows, 50)
    ]
    assert [row[2] for row in expected[:6]] == [0, 299, 60, 0, 50, 0]
    assert sort_rows(
        repeated_passage_report(spark, corpus(rows)).collect()
    ) == sort_rows(expected)


def test_preserves_whitespace_and_merges_adjacent_spans(documents):
    rows = [(1, " a b c "), (2, "d e f"), (3, "x\n\na b\tc d e f  y\n"), (4, None)]
    result = remove_repeated_passages(documents(rows), 3).orderBy("doc_id").collect()
    assert [row.text for row in result] == [" a b c ", "d e f", "x\n\ny\n", None]
    assert [[tuple(span) for span in row.removed] for row in result] == [
        [],
        [],
        [(1, 7)],
        [],
    ]


def test_query_plan_does_not_sort_documents(documents, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = remove_repeated_passages(
        documents([(1, "a b c"), (2, "a b c d"), (3, "x y z")]), 3
    )
    deduplicated_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert sorted((row.doc_id, row.text) for row in deduplicated_df.collect()) == [
        (1, "a b c"),
        (2, "d"),
        (3, "x y z"),
    ]


def test_identical_passages_are_matched_once_per_automaton(monkeypatch):
    matching_spy = Mock(wraps=matching_statistics)
    monkeypatch.setattr(substrings, "matching_statistics", matching_spy)
    passages = [
        (1, 1, b"a b c"),
        (2, 1, b"a b c"),
        (3, 1, b"a b c"),
        (4, 4, b"x y z"),
        (5, 4, b"a b c"),
    ]
    rows = [
        dict(doc=doc, variant=0, offset=0, owner=owner, lane=0, text=text)
        for doc, owner, text in passages
    ]
    (result_batch,) = substrings._match_batches(
        3, None, [pa.RecordBatch.from_pylist(rows)]
    )
    assert (
        result_batch["text"].to_pylist() == [None, None, b"a b c"]
        and matching_spy.call_count == 2
    )
