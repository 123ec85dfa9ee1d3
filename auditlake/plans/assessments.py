"""Risk assessments joined to their entities, the base dataset for all risk analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from auditlake.operators.copies import (
    COPIES_COLUMN,
    expand_duplicates,
    join_weighted_partitioned,
    collapse_duplicates_partitioned,
)
from auditlake.operators.joins import with_join_hint, skew_aware_join, union_all

RISK_COLUMNS = (
    "risk_id",
    "risk_name",
    "risk_category",
    "risk_score",
    "assessment_date",
)
METRIC_INPUT_COLUMNS = tuple(name for name in RISK_COLUMNS if name != "risk_name")


def risk_assessments(
    audits: DataFrame,
    findings: DataFrame,
    audit_risks: DataFrame,
    finding_risks: DataFrame,
) -> DataFrame:
    """Union audit-level and finding-level assessments, with one row per join path to an entity.

    Orphaned assessments and those of rejected findings are dropped. Duplicate assessments, findings
    or audits fan out into additional rows.
    """
    by_audit = assessments_by_audit(findings, audit_risks, finding_risks, RISK_COLUMNS)
    return expand_duplicates(
        with_entities(by_audit, audits).select(
            "entity_id", *RISK_COLUMNS, COPIES_COLUMN
        )
    )


def audit_risks_by_entity(audit_risks: DataFrame, audits: DataFrame) -> DataFrame:
    """Join audit-level assessments to their audit's entity."""
    risks = audit_risks.select("audit_id", *RISK_COLUMNS)
    return skew_aware_join(risks, audits.select("audit_id", "entity_id"), "audit_id")


def finding_risks_by_entity(
    finding_risks: DataFrame, findings: DataFrame, audits: DataFrame
) -> DataFrame:
    """Join finding-level assessments to their finding's audit and that audit's entity."""
    risks = finding_risks.select("finding_id", *RISK_COLUMNS)
    risks = skew_aware_join(
        risks, findings.select("finding_id", "audit_id"), "finding_id"
    )
    return skew_aware_join(risks, audits.select("audit_id", "entity_id"), "audit_id")


def weighted_assessments(
    audits: DataFrame,
    findings: DataFrame,
    audit_risks: DataFrame,
    finding_risks: DataFrame,
) -> DataFrame:
    """Return the :func:`risk_assessments` rows without ``risk_name``, counting duplicates in ``copies``.

    Use this as the input to aggregations. Each input is deduplicated first, so duplicates cause
    neither join skew nor row explosion. Findings that already have a ``copies`` column are assumed
    to be deduplicated. ``finding_id`` is null for audit-level assessments.
    """
    return with_entities(
        assessments_by_audit(findings, audit_risks, finding_risks), audits
    )


def assessments_by_audit(
    findings: DataFrame,
    audit_risks: DataFrame,
    finding_risks: DataFrame,
    columns: Sequence[str] = METRIC_INPUT_COLUMNS,
) -> DataFrame:
    """Return ``columns`` of the audit- and finding-level assessments, with ``audit_id`` and ``copies``."""
    if COPIES_COLUMN not in findings.columns:
        findings = collapse_duplicate_findings(findings)
    finding_counts = findings.select(
        "finding_id", "audit_id", col(COPIES_COLUMN).alias("_filed")
    )
    # A plain hash join builds on the deduplicated findings' bounded partitions and streams the assessments.
    finding_level = (
        collapse_duplicates_partitioned(finding_risks, "finding_id", *columns)
        .join(with_join_hint(finding_counts), "finding_id")
        .withColumn(COPIES_COLUMN, col(COPIES_COLUMN) * col("_filed"))
        .drop("_filed")
    )
    return union_all(
        [
            collapse_duplicates_partitioned(audit_risks, "audit_id", *columns),
            finding_level,
        ],
        fill_missing=True,
    )


def collapse_duplicate_findings(findings: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate findings on their IDs and ``columns``, adding ``copies`` and partitioning by ``finding_id``."""
    return collapse_duplicates_partitioned(
        findings, "finding_id", "audit_id", *columns, dealt_by=["finding_id"]
    )


def with_entities(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """Join each row to every entity of its audit, multiplying its ``copies`` by the audit's."""
    return join_weighted_partitioned(
        rows,
        collapse_duplicates_partitioned(audits, "audit_id", "entity_id"),
        "audit_id",
    )


def union_assessments(audit_risks: DataFrame, finding_risks: DataFrame) -> DataFrame:
    """Union all assessments without joining to entities. ``assessment_level`` is audit or finding."""
    return union_all(
        risks.selectExpr(f"'{level}' AS assessment_level", *RISK_COLUMNS, "risk_rating")
        for level, risks in {"audit": audit_risks, "finding": finding_risks}.items()
    )
