"""Deduplicate findings, risks and entities into master records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, struct, unix_date

from auditlake.functions.text import normalise_name
from auditlake.operators.graphs import connected_components
from auditlake.operators.joins import skew_aware_join, prefilter_by_keys
from auditlake.operators.ranking import max_row_per_group
from auditlake.plans.risk_report import distinct_entity_ids
from auditlake.sources.scratch import materialise


def get_latest_versions(findings: DataFrame) -> DataFrame:
    """Return the most recently updated row of each valid finding, with its ``source_rows`` count.

    Ties are broken by the greater value in the first column that differs, so the result doesn't
    depend on row order.
    """
    return max_row_per_group(
        findings, ["finding_id"], ["updated_date"], count("*").alias("source_rows")
    )


def get_latest_values(findings: DataFrame, *columns: str) -> DataFrame:
    """Return ``finding_id`` and ``columns`` from :func:`get_latest_versions`, without shuffling other columns.

    Full rows are compared only for findings whose latest versions conflict in these columns.
    """
    values = struct(*columns).alias("values")
    newest_first_key = coalesce(-unix_date("updated_date"), lit(2**31 - 1))
    candidates = materialise(
        findings.groupBy("finding_id")
        .agg(
            F.max(struct("updated_date", values)).alias("greatest"),
            F.min(struct(newest_first_key, values)).alias("least"),
        )
        .selectExpr(
            "finding_id",
            "greatest.values.*",
            "greatest.values = least.values AS _agreed",
        )
    )
    conflicting_ids = candidates.where("NOT _agreed").select("finding_id")
    versions = skew_aware_join(
        prefilter_by_keys(findings, conflicting_ids, "finding_id"),
        conflicting_ids,
        "finding_id",
        how="semi",
    )
    return (
        candidates.where("_agreed")
        .drop("_agreed")
        .union(get_latest_versions(versions).select("finding_id", *columns))
    )


def build_risk_catalogue(risks: DataFrame) -> DataFrame:
    """Build the risk dimension, which the sources lack, from each risk's most frequent name and category.

    Ties are broken by the lexicographically smallest value. ``name_variants`` and ``category_share``
    measure how consistently the name and category are used.
    """

    def build_mode_sql(attribute: str) -> str:
        return f"min(struct(-uses, value, uses)) FILTER (WHERE attribute = '{attribute}' AND value != '')"

    value_counts = (
        risks.where("risk_id IS NOT NULL")
        .unpivot(
            ["risk_id", "assessment_date"],
            ["risk_name", "risk_category"],
            "attribute",
            "value",
        )
        .groupBy("risk_id", "attribute", "value")
        .agg(
            count("*").alias("uses"),
            F.min("assessment_date").alias("first_assessed"),
            F.max("assessment_date").alias("last_assessed"),
        )
    )
    return (
        value_counts.groupBy("risk_id")
        .agg(
            expr(f"{build_mode_sql('risk_name')} AS name"),
            expr(f"{build_mode_sql('risk_category')} AS category"),
            expr("sum(uses) FILTER (WHERE attribute = 'risk_name') AS assessments"),
            expr("count_if(attribute = 'risk_name' AND value != '') AS name_variants"),
            F.min("first_assessed").alias("first_assessed"),
            F.max("last_assessed").alias("last_assessed"),
        )
        .selectExpr(
            "risk_id",
            "name.value AS risk_name",
            "category.value AS risk_category",
            "assessments",
            "name_variants",
            "coalesce(category.uses, 0) / assessments AS category_share",
            "first_assessed",
            "last_assessed",
        )
    )


def group_duplicate_entities(entities: DataFrame) -> DataFrame:
    """Group entity ids that share a name, directly or transitively through renames.

    ``group_id`` is the smallest id in the group. Each id is linked only to the smallest id for each of
    its names, so the edge count is linear rather than quadratic in the number of ids sharing a name.
    """
    names = entities.select("entity_id", normalise_name("entity_name").alias("name"))
    names = names.where("entity_id IS NOT NULL AND name != ''").distinct()
    min_id_per_name = names.groupBy("name").agg(F.min("entity_id").alias("b"))
    edges = skew_aware_join(names, min_id_per_name, "name").selectExpr(
        "entity_id AS a", "b"
    )

    non_root_members = connected_components(edges).toDF("entity_id", "group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        expr("count(*) + 1 AS group_size")
    )
    groups = distinct_entity_ids(entities).join(non_root_members, "entity_id", "left")
    groups = groups.withColumn("group_id", coalesce("group_id", "entity_id"))
    return skew_aware_join(groups, group_sizes, "group_id", how="left").fillna(
        1, "group_size"
    )
