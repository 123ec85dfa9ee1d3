"""Tests for the Jaccard similarity join."""

from __future__ import annotations

import random
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from auditlake.llm import jaccard
from auditlake.llm.cliques import find_cliques
from auditlake.llm.divide_skip import InvertedIndex
from auditlake.llm.jaccard import drop_near_duplicates, link_near_duplicates
from auditlake.llm.queries import near_copy_report
from tests.llm.corpora import (
    sort_rows,
    lower_ascii,
    edge_case_rows,
    generate_words,
    text_of,
    split_words,
)


def brute_force_clusters(rows, shingle_size, threshold_pct):
    tokenized = [split_words(lower_ascii(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j
            and left
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier := {j for k in frontier for j in neighbors[k]} - visited:
            visited |= frontier
        member_ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        yield doc_id, len(shingle_sets[i]), min(member_ids, default=None), len(
            neighbors[i]
        )


def make_near_duplicate_chains(n_docs):
    """Generate chains of near-duplicates by repeatedly applying small edits to earlier texts."""
    rng = random.Random(0)
    common_suffix = generate_words(99, 15)
    texts = [
        generate_words(group, 20 + 25 * group) + common_suffix for group in range(5)
    ]
    while len(texts) < n_docs:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                ["of", "The", "the"], k=rng.randint(0, 2)
            )
        texts.append(words)
    return list(zip(rng.sample(range(n_docs), n_docs), map(text_of, texts)))


def make_edited_copies(words, edit_counts):
    """Yield one copy per entry in ``edit_counts``, with that many words replaced by a token unique to the copy."""
    rng = random.Random(1)
    for copy_id, n_edits in enumerate(edit_counts):
        edit_positions = rng.sample(range(len(words)), n_edits)
        yield text_of(
            [
                f"edit{copy_id}" if pos in edit_positions else word
                for pos, word in enumerate(words)
            ]
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 40), min_size=1), min_size=1, max_size=12),
    st.integers(1, 12),
    st.integers(0, 3),
)
def test_index_search_returns_exactly_the_rows_meeting_min_overlap(
    sets, min_overlap, start_row
):
    row_ids = np.repeat(np.arange(len(sets)), [len(items) for items in sets])
    index = InvertedIndex(
        row_ids, np.array([item for items in sets for item in items], np.uint64)
    )
    for query, query_set in enumerate(sets):
        overlaps = [
            (row, len(query_set & sets[row])) for row in range(start_row, query)
        ]
        assert list(
            zip(*index.search(query, min_overlap, range(start_row, query)))
        ) == [o for o in overlaps if o[1] >= min_overlap]


@pytest.mark.parametrize("size, percent, lane_texts", [(5, 80, 7), (1, 50, 400)])
def test_links_and_components_match_brute_force(documents, size, percent, lane_texts):
    rows = make_near_duplicate_chains(200) + edge_case_rows(300)
    linked = link_near_duplicates(documents(rows), size, percent / 100, lane_texts)
    assert sort_rows(linked.collect()) == sort_rows(
        brute_force_clusters(rows, size, percent)
    )


def test_near_duplicate_report_matches_brute_force(spark, corpus):
    words = generate_words(500, 12)
    rows = (
        make_near_duplicate_chains(100)
        + edge_case_rows()
        + [(9999, edge_case_rows()[3][1] + " more")]
    )
    rows += [(300, text_of(words)), (301, text_of(words[:11]))]
    rows += [(302, "SOLO"), (303, "a b"), (304, "A\tb"), (305, "É"), (306, "é")]
    report = near_copy_report(spark, corpus(rows)).collect()
    assert sort_rows(report) == sort_rows(brute_force_clusters(rows, 3, 90))
    assert (301, 9, 300, 1) in map(tuple, report)


def test_deduplication_keeps_one_row_per_cluster(documents):
    text = text_of(generate_words(1, 100))
    other_text = text_of(generate_words(2, 100))
    docs = documents(
        [
            (3, text),
            *[(2, f"{text} more")] * 2,
            (2, other_text),
            (None, other_text),
            (7, None),
            (8, ""),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(2, f"{text} more"), (2, other_text), (7, None), (8, "")]
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        expected
    )


def test_clique_membership_is_limited_to_half_the_distance_threshold(spark):
    # At similarity 0.8 with a 40-shingle core, each set may have 4 missing or 5 extra shingles.
    core_diffs = {
        1: (0, 0),
        2: (4, 0),
        3: (0, 5),
        4: (5, 0),
        5: (0, 6),
        6: (1, 4),
        7: (0, 1),
    }
    rows = [
        (node, 0, node, [*range(missing, 40), *range(100 * node, 100 * node + extra)])
        for node, (missing, extra) in core_diffs.items()
    ]
    rows += [(8, 1, 1, [1, 2]), (9, 1, 1, [3, 4])]
    shingles_df = spark.createDataFrame(
        rows, "node long, group long, copies long, shingles array<long>"
    ).coalesce(2)
    assert sorted(find_cliques(shingles_df, Fraction(4, 5)).collect()) == [
        (1, 1, 12),
        (2, 1, 11),
        (3, 1, 10),
        (7, 1, 6),
    ]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_cliques_with_less_similar_neighbors_match_brute_force(
    documents, size, percent
):
    base_words = generate_words(1, 200)
    variant_words = base_words[:192] + generate_words(2, 8)
    texts = [
        *make_edited_copies(base_words, [0, 1, 1, 1, 2, 3, 4, 6] * 15),
        *make_edited_copies(variant_words, [0, 1, 1, 3] * 15),
    ]
    rows = list(enumerate(texts + texts[::7]))
    linked = link_near_duplicates(documents(rows), size, percent / 100, lane_texts=12)
    assert sort_rows(linked.collect()) == sort_rows(
        brute_force_clusters(rows, size, percent)
    )


def test_large_clique_is_only_compared_with_non_members(documents, monkeypatch):
    monkeypatch.setattr(jaccard, "_search", search_spy := Mock(wraps=jaccard._search))
    words = generate_words(1, 200)
    texts = [
        *make_edited_copies(words, [1] * 3000),
        text_of(words, generate_words(2, 13)),
    ]
    linked = link_near_duplicates(
        documents(list(enumerate(texts))), 3, 0.9, lane_texts=50
    )
    assert linked.groupBy("component_id", "n_links").count().collect() == [
        (0, 3000, 3001)
    ]
    # Comparing all bucket pairs would replicate each text to 61 tiles.
    assert (
        0
        < search_spy.call_args.args[1].selectExpr("sum(partners)").first()[0]
        < 4 * len(texts)
    )
