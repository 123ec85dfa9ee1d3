"""Checks for duplicate keys, orphaned foreign keys and key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    count,
    create_map,
    expr,
    get,
    isnull,
    lit,
)

from auditlake.functions.columns import first_matching_label
from auditlake.operators.copies import COPIES_COLUMN, collapse_duplicates
from auditlake.operators.joins import skew_aware_join, union_all
from auditlake.sources.scratch import materialise

# Maps each foreign key (table.column) to its parent table, whose first column is the referenced key.
FOREIGN_KEYS = {
    "audits.entity_id": "auditable_entities",
    "audits.lead_auditor_id": "auditors",
    "findings.audit_id": "audits",
    "audit_risks.audit_id": "audits",
    "finding_risks.finding_id": "findings",
}
# Columns that are prone to skew, by table.
SKEW_CHECK_KEYS = {
    "findings": ("audit_id", "owner"),
    "audits": ("entity_id",),
    "finding_risks": ("risk_id",),
}


def find_duplicate_keys(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate keys and the columns in which their rows differ.

    Duplicates are detected from the key column alone. If there are few enough to broadcast, only their
    rows are shuffled in full.
    """
    key_columns = ("source", "key_value")
    keyed_rows = union_all(
        df.select(
            lit(source).alias("source"),
            col(df.columns[0]).alias("key_value"),
            array(*df.columns[1:]).alias("fields"),
        )
        for source, df in sources.items()
    )
    duplicate_keys = materialise(
        keyed_rows.groupBy(*key_columns).count().where("count > 1").select(*key_columns)
    )
    row_versions = skew_aware_join(
        collapse_duplicates(keyed_rows), duplicate_keys, *key_columns, how="semi"
    )

    # Wrap each field in a struct so that min and max do not ignore nulls.
    max_field_count = max(len(df.columns) for df in sources.values()) - 1
    field_exprs = [f"struct(get(fields, {index}))" for index in range(max_field_count)]
    differs_sql = ", ".join(f"min({field}) != max({field})" for field in field_exprs)
    columns_by_source = create_map(
        *[
            lit(item)
            for source, df in sources.items()
            for item in (source, df.columns[1:])
        ]
    )
    differing_columns = F.filter(
        columns_by_source[col("source")], lambda name, index: get("differs", index)
    )
    return (
        row_versions.groupBy(*key_columns)
        .agg(
            F.sum(COPIES_COLUMN).alias("row_count"),
            count("*").alias("distinct_rows"),
            expr(f"array({differs_sql}) AS differs"),
        )
        .withColumn("differing_columns", array_join(differing_columns, ","))
        .drop("differs")
    )


def find_orphan_references(
    sources: Mapping[str, DataFrame], valid_findings: DataFrame
) -> DataFrame:
    """Return the foreign key values with no matching parent, with their ``cause`` and row count.

    Child and parent keys are matched in a single aggregation rather than a join, so hot keys cause no skew.
    """

    def select_keys(
        df: DataFrame, foreign_key: str, column: str, role: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{foreign_key}' AS child_column",
            f"{column} AS key_value",
            f"'{role}' AS role",
        )

    key_dfs = []
    for foreign_key, parent in FOREIGN_KEYS.items():
        child, column = foreign_key.split(".")
        parent_key = sources[parent].columns[0]
        key_dfs.append(select_keys(sources[child], foreign_key, column, "child"))
        if parent == "findings":
            key_dfs.append(
                select_keys(sources[parent], foreign_key, parent_key, "received")
            )
            key_dfs.append(
                select_keys(valid_findings, foreign_key, parent_key, "accepted")
            )
        else:
            key_dfs.append(
                select_keys(sources[parent], foreign_key, parent_key, "accepted")
            )

    causes = {"null_key": isnull("key_value"), "parent_rejected": col("received")}
    return (
        union_all(key_dfs)
        .groupBy("child_column", "key_value")
        .agg(
            expr("count_if(role = 'child') AS child_rows"),
            expr("bool_or(role = 'received') AS received"),
            expr("bool_or(role = 'accepted') AS accepted"),
        )
        .where("child_rows > 0 AND (key_value IS NULL OR NOT accepted)")
        .withColumn("cause", first_matching_label(causes, "parent_missing"))
        .select("child_column", "key_value", "cause", "child_rows")
    )


def find_heavy_hitters(
    sources: Mapping[str, DataFrame],
    columns: Mapping[str, Sequence[str]] = SKEW_CHECK_KEYS,
    min_percent: float = 1,
) -> DataFrame:
    """Return the values that account for at least ``min_percent`` percent of a column's non-null rows.

    A fixed-size frequent-items sketch finds candidates with no false negatives, and a second pass
    counts only those candidates. Neither pass shuffles the column's distinct values.
    """

    def unpivot_keys(source: str, df: DataFrame) -> DataFrame:
        unpivoted_df = df.unpivot([], df.columns, "name", "key_value")
        return unpivoted_df.selectExpr(
            f"concat('{source}.', name) AS key_column", "key_value"
        )

    key_dfs = {
        source: sources[source].select(*column_names)
        for source, column_names in columns.items()
    }
    # Use half the threshold as the support for a safety margin. This yields at most 200 / min_percent values per column.
    candidates = union_all(
        unpivot_keys(
            source, df.freqItems(df.columns, min_percent / 200).toDF(*df.columns)
        )
        for source, df in key_dfs.items()
    ).selectExpr("key_column", "explode(key_value) AS key_value", "true AS proposed")
    key_values = union_all(unpivot_keys(source, df) for source, df in key_dfs.items())
    return (
        key_values.where("key_value IS NOT NULL")
        .join(broadcast(candidates), ["key_column", "key_value"], "left")
        .groupBy(
            "key_column", expr("CASE WHEN proposed THEN key_value END AS key_value")
        )
        .agg(count("*").alias("rows_estimate"))
        .withColumn(
            "filled_rows", F.sum("rows_estimate").over(Window.partitionBy("key_column"))
        )
        .where(
            f"key_value IS NOT NULL AND rows_estimate * 100 >= filled_rows * {min_percent}"
        )
        .select("key_column", "key_value", "filled_rows", "rows_estimate")
    )
