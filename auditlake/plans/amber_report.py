"""Gold report of Amber findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from auditlake.operators.copies import (
    COPIES_COLUMN,
    row_weight,
    join_weighted,
    collapse_duplicates,
)
from auditlake.operators.joins import with_join_hint, skew_aware_join, union_all
from auditlake.plans.assessments import RISK_COLUMNS
from auditlake.plans.register import Register

AMBER_REPORT = "gold_amber_findings"

# Finding, audit and entity columns included in the report.
FINDING_DETAIL_COLUMNS = (
    "finding_id",
    "finding_title",
    "finding_status",
    "finding_rag_status",
    "finding_severity",
    "opened_date",
    "due_date",
    "closed_date",
    "days_open",
    "is_overdue",
)
AUDIT_DETAIL_COLUMNS = ("audit_id", "audit_name", "audit_status", "audit_rating")
ENTITY_DETAIL_COLUMNS = ("entity_id", "entity_name", "business_unit", "region")
CONTEXT_COLUMNS = (*AUDIT_DETAIL_COLUMNS, *ENTITY_DETAIL_COLUMNS, "lead_auditor_name")


def amber_findings(register: Register) -> DataFrame:
    """Return each Amber finding with its ageing, audit, entity, lead auditor and linked risk count.

    Rows are deduplicated on the report columns, and ``linked_risk_count`` is summed over the
    duplicates: two identical findings with three links produce one row with a count of 6. Both sides
    are deduplicated before the join, so its output needs no further aggregation.
    """
    findings = collapse_duplicates(
        filter_rag(register.findings), *FINDING_DETAIL_COLUMNS, "audit_id"
    )
    findings = linked_risk_count(findings, register.finding_risks)
    report = attach_finding_context(
        findings, register.audits, register.entities, register.auditors
    )
    return report.selectExpr(
        *FINDING_DETAIL_COLUMNS,
        *CONTEXT_COLUMNS,
        f"linked_risk_count * {COPIES_COLUMN} AS linked_risk_count",
    )


def filter_rag(findings: DataFrame, rag_status: str = "Amber") -> DataFrame:
    """Filter findings by RAG status, regardless of ``finding_status``."""
    return findings.where(col("finding_rag_status") == rag_status)


def linked_risk_count(findings: DataFrame, finding_risks: DataFrame) -> DataFrame:
    """Add the count of risk links with a non-null ID, weighted by ``copies``. Risks are not deduplicated."""
    link_counts = finding_risks.groupBy("finding_id").agg(
        count("finding_risk_id").alias("links")
    )
    weighted_count = coalesce("links", lit(0)) * row_weight(findings)
    joined = findings.join(with_join_hint(link_counts), "finding_id", "left")
    return joined.withColumn("linked_risk_count", weighted_count).drop(
        "links", COPIES_COLUMN
    )


def attach_finding_risks(findings: DataFrame, finding_risks: DataFrame) -> DataFrame:
    """Return one row per link behind :func:`linked_risk_count`. Unlinked findings keep one row."""
    links = finding_risks.select("finding_id", "finding_risk_id", *RISK_COLUMNS)
    # Use inner + anti joins: Spark can't split a skewed finding's links across tasks in a left join.
    unlinked = skew_aware_join(
        findings, links.select("finding_id").distinct(), "finding_id", how="anti"
    )
    return union_all(
        [skew_aware_join(findings, links, "finding_id"), unlinked], fill_missing=True
    )


def attach_finding_context(
    findings: DataFrame, audits: DataFrame, entities: DataFrame, auditors: DataFrame
) -> DataFrame:
    """Join each finding to its distinct audit, entity and lead auditor rows, weighted by ``copies``.

    Findings without a matching audit and entity are dropped.
    """
    context = audits.select(*AUDIT_DETAIL_COLUMNS, "entity_id", "lead_auditor_id")
    context = collapse_duplicates(
        attach_lead_auditor(context, auditors).drop("lead_auditor_id")
    )
    context = join_weighted(
        context, collapse_duplicates(entities, *ENTITY_DETAIL_COLUMNS), "entity_id"
    )
    return join_weighted(
        findings,
        with_join_hint(context.select(*CONTEXT_COLUMNS, COPIES_COLUMN)),
        "audit_id",
    )


def attach_lead_auditor(audits: DataFrame, auditors: DataFrame) -> DataFrame:
    """Left join each distinct lead auditor name, weighted by ``copies``. The name is null if unmatched."""
    auditor_names = auditors.selectExpr(
        "auditor_id AS lead_auditor_id", "auditor_name AS lead_auditor_name"
    )
    return join_weighted(
        audits, collapse_duplicates(auditor_names), "lead_auditor_id", how="left"
    )
