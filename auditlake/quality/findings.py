"""Rejection reasons and reconciliation for raw findings, and consistency checks for valid findings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from auditlake.functions.codes import UNKNOWN
from auditlake.functions.columns import all_matching_labels, first_matching_label
from auditlake.functions.dates import safe_date
from auditlake.operators.copies import COPIES_COLUMN, collapse_duplicates
from auditlake.operators.joins import skew_aware_join
from auditlake.plans.risk_report import distinct_entity_ids
from auditlake.plans.silver import CODE_NORMALISERS, clean_source, with_normalised_codes
from auditlake.sources.files import create_literal_df
from auditlake.sources.schemas import text_schema


def rejection_reasons() -> Column:
    """Return the comma-separated reasons a raw finding fails validation, or an empty string if it passes."""
    opened_date = safe_date("opened_date")
    return all_matching_labels(
        {
            "missing_finding_id": isnull("finding_id"),
            "missing_audit_id": isnull("audit_id"),
            "missing_opened_date": isnull("opened_date"),
            "unreadable_opened_date": isnotnull("opened_date") & isnull(opened_date),
            "closed_before_opened": safe_date("closed_date") < opened_date,
        }
    )


def rejected_findings(raw_findings: DataFrame) -> DataFrame:
    """Return the raw findings that fail validation, unchanged, with a ``reasons`` column listing every failure."""
    return raw_findings.withColumn("reasons", rejection_reasons()).where(
        "reasons != ''"
    )


def unmapped_codes(findings: DataFrame) -> DataFrame:
    """Return the raw codes that normalise to Unknown, with row count, finding count and share of all rows."""
    stack_args = ", ".join(f"'{name}', {name}_raw, {name}" for name in CODE_NORMALISERS)
    stack_expr = f"stack({len(CODE_NORMALISERS)}, {stack_args}) AS (code_column, code_value, label)"
    return (
        findings.selectExpr("finding_id", stack_expr)
        .where(col("label") == UNKNOWN)
        .groupBy("code_column", "code_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("finding_id").alias("findings"),
        )
        .withColumn("row_share", col("row_count") / findings.agg(count("*")).scalar())
    )


def reconcile_findings(
    raw_findings: DataFrame, audits: DataFrame, entities: DataFrame
) -> DataFrame:
    """Count raw rows and distinct findings by outcome: dropped at a given stage, or included in the Amber report."""
    known_entities = distinct_entity_ids(entities).withColumn("known", lit(True))
    audit_entity_flags = (
        skew_aware_join(
            audits.select("audit_id", "entity_id").distinct(),
            known_entities,
            "entity_id",
            how="left",
        )
        .groupBy("audit_id")
        .agg(expr("count(known) > 0 AS has_entity"))
    )
    findings = raw_findings.withColumn("reasons", rejection_reasons())
    findings = with_normalised_codes(
        clean_source("findings", findings, carry=["reasons"])
    )
    findings = collapse_duplicates(
        findings, "finding_id", "audit_id", "finding_rag_status", "reasons"
    )
    drop_conditions = {
        "rejected": expr("reasons != ''"),
        "no_audit": expr("has_entity IS NULL"),
        "no_entity": expr("NOT has_entity"),
        "not_amber": expr("finding_rag_status != 'Amber'"),
    }
    counts = (
        skew_aware_join(findings, audit_entity_flags, "audit_id", how="left")
        .groupBy(first_matching_label(drop_conditions, "reported").alias("outcome"))
        .agg(
            F.sum(COPIES_COLUMN).alias("row_count"),
            count_distinct("finding_id").alias("findings"),
        )
    )
    outcome_rows = [[outcome] for outcome in (*drop_conditions, "reported")]
    outcomes_df = create_literal_df(
        findings.sparkSession, outcome_rows, text_schema(["outcome"])
    )
    # Safe to broadcast: counts has at most one row per outcome.
    return outcomes_df.join(broadcast(counts), "outcome", "left").fillna(0)


def check_consistency(findings: DataFrame, audits: DataFrame, as_of: date) -> DataFrame:
    """Check valid findings for internal and audit-level consistency, returning a row per finding and violated rule."""
    rules = {
        "closed_without_date": expr(
            "finding_status = 'Closed' AND closed_date IS NULL"
        ),
        "dated_but_open": expr(
            "finding_status IN ('Open', 'In Progress') AND closed_date IS NOT NULL"
        ),
        "due_before_opened": expr("due_date < opened_date"),
        "opened_in_future": col("opened_date") > as_of,
        "closed_in_future": col("closed_date") > as_of,
        "opened_before_audit": expr("opened_date < audit_start"),
    }
    date_columns = ("opened_date", "due_date", "closed_date")
    findings = collapse_duplicates(
        findings, "finding_id", "audit_id", "finding_status", *date_columns
    )
    audit_start_dates = audits.groupBy("audit_id").agg(
        F.min("actual_start_date").alias("audit_start")
    )
    violations = array(
        *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    return (
        skew_aware_join(findings, audit_start_dates, "audit_id", how="left")
        .select("finding_id", COPIES_COLUMN, explode(violations).alias("rule_name"))
        .where("rule_name IS NOT NULL")
        .groupBy("finding_id", "rule_name")
        .agg(F.sum(COPIES_COLUMN).alias("row_count"))
    )
