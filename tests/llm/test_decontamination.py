"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from auditlake.llm.decontamination import (
    SEED_MASKS,
    MIN_WORDS,
    SUBSTITUTIONS,
    WINDOW,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpora import (
    sort_rows,
    lower_ascii,
    edge_case_rows,
    generate_words,
    text_of,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(
        [(*item, "extra") for item in items], "item_id long, text string, seed string"
    )


def reference_best_window(doc_text, item_text):
    doc_words, item_words = (
        re.findall(r"[a-z0-9\x80-\U0010ffff]+", lower_ascii(text))
        for text in (doc_text, item_text)
    )
    diagonals = {}
    for i, word in enumerate(doc_words):
        for j in (j for j, item_word in enumerate(item_words) if item_word == word):
            diagonals.setdefault(i - j, []).append(j)
    max_matches = max(
        (
            sum(j <= k < j + 16 for k in positions)
            for positions in diagonals.values()
            for j in positions
        ),
        default=0,
    )
    window = min(len(item_words), 16)
    return (
        max_matches
        if window >= 8 and max_matches >= window - window * 3 // 16
        else None
    )


@pytest.mark.parametrize("window", range(MIN_WORDS, WINDOW + 1))
def test_seed_masks_tolerate_substitutions_at_any_position(window):
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(window - len(mask) + 1)
    ]
    for substituted in combinations(range(window), window * SUBSTITUTIONS // WINDOW):
        assert any(placement.isdisjoint(substituted) for placement in placements)


def test_overlaps_match_brute_force(spark, documents):
    rng = random.Random(0)
    items = [
        (i, text_of(generate_words(1000 + i, n_words)))
        for i, n_words in enumerate([5, 8, 11, 14, 16, 30, 60])
    ]
    rows = edge_case_rows(300)
    for i in range(300):
        substitution_rate, words = (
            rng.choice([0, 0.1, 0.2, 0.4]),
            rng.choice(items)[1].split()[rng.randint(0, 3) :],
        )
        reformatted = [rng.choice([word, f"{word.capitalize()},"]) for word in words]
        passage = [
            "other" if rng.random() < substitution_rate else word
            for word in reformatted
        ]
        rows.append(
            (
                i,
                text_of(
                    generate_words(i, rng.choice([0, 20])),
                    passage,
                    generate_words(i + 500, rng.choice([0, 20])),
                ),
            )
        )
    expected = [
        (i, j, n_matches)
        for i, text in rows
        for j, item in items
        if (n_matches := reference_best_window(text, item))
    ]
    assert 80 < len(expected) < 220
    overlaps = find_overlaps(documents(rows), make_benchmark_df(spark, items))
    assert sort_rows(overlaps.collect()) == sort_rows(expected)


def test_edge_case_rows_are_flagged_independently(spark, documents):
    prefix = text_of(generate_words(9006, 20))
    suffix = text_of(generate_words(9004, 30_000)[-15:])
    benchmark = make_benchmark_df(
        spark,
        [(1, prefix), (1, prefix), (None, prefix), (2, suffix), (3, None), (4, "")],
    )
    rows = edge_case_rows()
    docs = documents(rows)
    item_counts = [
        2 * (prefix in (text or "")) + (suffix in (text or "")) for _, text in rows
    ]
    expected = [
        (doc_id, count > 0, count) for (doc_id, _), count in zip(rows, item_counts)
    ]
    assert sort_rows(flag_contaminated(docs, benchmark).collect()) == sort_rows(
        expected
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sort_rows(row[:2] for row in clean_df.collect()) == sort_rows(
        r for r, n in zip(rows, item_counts) if not n
    )


def test_empty_benchmark_drops_no_documents(spark, documents):
    assert drop_contaminated(
        documents(edge_case_rows(100)), make_benchmark_df(spark, [])
    ).count() == len(edge_case_rows(100))
