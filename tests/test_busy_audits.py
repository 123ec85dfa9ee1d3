"""Tests for joining rows to entities when the data is skewed toward one audit. All rows are synthetic."""

from __future__ import annotations

import pytest
from auditlake.operators import grouping
from auditlake.operators.copies import join_weighted, join_weighted_partitioned
from auditlake.plans import assessments
from tests.registers import (
    days_ago,
    make_df,
    collect_sorted_rows,
    worked_example,
    write_register,
)

ROWS_PER_TASK = 500


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture(scope="module")
def busy_folder(tmp_path_factory):
    """Write the worked example plus 2,000 Amber findings and their assessments for an audit shared by two entities."""
    tables = worked_example()
    tables["audits"] += [{"audit_id": "AU1", "entity_id": "E4"}] * 2
    for i in range(2000):
        ids = {"finding_id": f"B{i}", "audit_id": "AU1", "risk_id": f"R{i % 7}"}
        assessment = {
            "risk_score": str(9 - i % 4),
            "assessment_date": days_ago(i % 4 * 100),
        }
        tables["findings"].append(
            {**ids, "finding_rag_status": "Amber", "opened_date": days_ago(400)}
        )
        tables["finding_risks"].append({**ids, **assessment})
    return write_register(tmp_path_factory.mktemp("busy"), tables)


def test_detects_hot_keys_from_files_containing_key_column(spark, tmp_path):
    string_key_path, numeric_key_path, no_key_path = (
        str(tmp_path / name) for name in ("100% of rows", "part=1", "other")
    )
    spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'a' WHEN 1 THEN string(id) END AS key"
    ).write.parquet(string_key_path)
    spark.range(3000).toDF("key").write.parquet(numeric_key_path)
    spark.range(3000).write.parquet(no_key_path)
    cast_df = spark.read.parquet(numeric_key_path).selectExpr("string(key)")
    df = (
        spark.read.parquet(string_key_path)
        .union(cast_df)
        .crossJoin(spark.read.parquet(no_key_path))
    )
    assert (
        grouping.detect_hot_keys(df, "key"),
        grouping.detect_hot_keys(spark.range(9), "id"),
    ) == (["a"], [])


def test_partitioned_join_multiplies_weights_and_excludes_null_keys(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(3000).selectExpr(
        "id", "nullif(id % 3, 2) AS key", "id % 5 - 2 AS copies"
    ).write.parquet(path)
    left_df = spark.read.parquet(path)
    right_df = make_df(
        spark,
        "key long, name string, copies long",
        [(0, "a", 2), (0, None, 3), (None, "b", 1)],
    )
    joined_rows = collect_sorted_rows(
        join_weighted_partitioned(left_df, right_df, "key")
    )
    assert len(joined_rows) == 2000 and joined_rows == collect_sorted_rows(
        join_weighted(left_df, right_df, "key")
    )
