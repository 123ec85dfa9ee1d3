"""Tests for the corpus pipeline and the invariants shared by all reports."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from auditlake.llm import queries
from auditlake.llm.tables import materialize
from tests.llm.corpora import edge_case_rows, generate_words, text_of

REPORT_QUERIES = [
    queries.token_report,
    queries.repeated_passage_report,
    queries.contamination_report,
    queries.language_model_report,
    queries.near_copy_report,
    queries.mixing_plan,
    queries.page_texts,
    corpus_pipeline.run,
]


def write_table(corpus_dir, name, **columns):
    pq.write_table(pa.table(columns), f"{corpus_dir}/{name}.parquet")


def test_each_stage_produces_expected_documents(spark, corpus, configure, tmp_path):
    benchmark_words = generate_words(777, 20)
    rows = [
        (i, text_of(generate_words(i, 100)), "large" if i < 40 else "small")
        for i in range(45)
    ]
    rows += [(100, "too short", "small"), (101, f"{rows[0][1]} more", "small")]
    rows += [(102, text_of(generate_words(102, 80), benchmark_words), "small")]
    corpus_dir = corpus(rows + edge_case_rows(1000))
    write_table(corpus_dir, "benchmark", item_id=[1], text=[text_of(benchmark_words)])
    configure({"spark.auditlake.tokens.dir": str(tmp_path)})

    docs, ids_by_stage = queries.read_table(spark, corpus_dir), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        ids_by_stage[name] = sorted(
            -1 if row.doc_id is None else row.doc_id for row in docs.collect()
        )

    assert ids_by_stage["quality_rules"] == [
        -1,
        -1,
        *range(45),
        101,
        102,
        9004,
        *[9006] * 4,
    ]
    assert ids_by_stage["near_duplicates"] == [-1, *range(45), 102, 9004, 9006, 9006]
    assert ids_by_stage["decontamination"] == [-1, *range(45), 9004, 9006, 9006]
    assert (
        sum(0 <= i < 40 for i in ids_by_stage["source_mixing"]) < 40
        and sum(40 <= i < 45 for i in ids_by_stage["source_mixing"]) > 5
    )
    assert ids_by_stage["token_files"] == ids_by_stage["source_mixing"] and any(
        tmp_path.glob("shards/*.tok")
    )


def test_quality_filter_learns_non_english_blocklist_from_labels(spark, corpus):
    # "zorg" is a synthetic stand-in for a non-English insult.
    rows = [
        (
            i,
            text_of(
                generate_words(i, 40),
                ["zorg"] * 2 * (i < 8),
                generate_words(100 + i, 40),
            ),
        )
        for i in range(12)
    ]
    corpus_dir = corpus(rows)
    write_table(
        corpus_dir, "labels", doc_id=[0, 1, 2, 3, 4, 5, 11], toxic=[1, 1, 1, 1, 1, 1, 0]
    )
    filtered_df = corpus_pipeline.filter_quality(
        spark, queries.read_table(spark, corpus_dir), corpus_dir
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [8, 9, 10, 11]
