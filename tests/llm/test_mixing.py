"""Tests for temperature-based source mixing."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from auditlake.llm.mixing import MixConfig, mix_sources, plan_mix, solve_temperature
from tests.llm.corpora import edge_case_rows, generate_words, text_of, split_words

SIZES = np.array([100, 1000, 50_000])
SOURCES = np.array([2, 1, 1])


def compute_mixing_weights(config):
    temperature = solve_temperature(SIZES, SOURCES, config)
    return np.repeat(SIZES, SOURCES) ** temperature.exponent / temperature.normaliser


def test_exponent_meets_target_entropy_or_max_epochs():
    weights = compute_mixing_weights(MixConfig(target_entropy=1.2, max_epochs=1000))
    assert weights.sum() == pytest.approx(1) and -weights @ np.log2(
        weights
    ) == pytest.approx(1.2)
    assert compute_mixing_weights(MixConfig(target_entropy=1.2, max_epochs=3))[
        0
    ] * 51_200 == pytest.approx(300)
    assert compute_mixing_weights(MixConfig(flattening=0)) == pytest.approx(
        np.repeat(SIZES, SOURCES) / 51_200
    )
    assert compute_mixing_weights(
        MixConfig(target_entropy=9, max_epochs=1000)
    ) == pytest.approx([0.25] * 4)
    with pytest.raises(ValueError, match="can't fill"):
        compute_mixing_weights(MixConfig(max_epochs=2, total_tokens=200_000))


def test_samples_each_source_to_its_token_budget_in_epoch_order(documents, configure):
    sources = ["hot"] * 600 + ["mid"] * 90 + [None] * 30
    rows = [
        (i, text_of(generate_words(i, 10 + i % 17)), source)
        for i, source in enumerate(sources)
    ]
    docs = documents(rows)
    config = MixConfig(max_epochs=2.5, block_tokens=60)
    plan = sorted(
        plan_mix(docs, config).collect(), key=lambda row: (row.offset, row.doc_id)
    )
    for source in set(sources):
        sampled = [row for row in plan if row.source == source]
        assert [row.offset for row in sampled] == [
            0,
            *accumulate(row.n_tokens for row in sampled[:-1]),
        ]
        assert (
            sampled[-1].offset
            < sampled[-1].budget
            <= sampled[-1].offset + sampled[-1].n_tokens
        )
        assert len({(row.doc_id, row.epoch) for row in sampled}) == len(sampled)
        assert [row.epoch for row in sampled] == [
            i // sources.count(source) for i in range(len(sampled))
        ]
    budgets = {row.source: row.budget for row in plan}
    assert sum(budgets.values()) == pytest.approx(
        sum(len(split_words(row[1])) for row in rows), abs=2
    )
    assert budgets[None] == pytest.approx(
        2.5 * sum(len(split_words(row[1])) for row in rows[-30:]), abs=1
    )
    upsampled_ids = [row.doc_id for row in plan if row.source is None]
    assert upsampled_ids[:30] != upsampled_ids[30:60]

    configure({"spark.sql.shuffle.partitions": "5"})
    assert set(plan_mix(docs.repartition(4), config).collect()) == set(plan)


def test_preserves_edge_case_rows_and_skips_documents_without_words(documents):
    rows = edge_case_rows()
    docs = documents(rows)
    mixed = mix_sources(
        docs,
        MixConfig(total_tokens=2 * sum(len(split_words(text)) for _, text in rows)),
    )
    assert Counter(mixed.collect()) == Counter(
        2 * [row for row in docs.collect() if split_words(row.text)]
    )
