"""Detection of findings that recur after an earlier one was closed, indicating failed remediation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from auditlake.functions.dates import days_between
from auditlake.operators.graphs import find_roots
from auditlake.operators.joins import join_as_of, skew_aware_join
from auditlake.plans.risk_report import entity_findings
from auditlake.sources.scratch import materialise

_ENTITY_RISK_KEY = ("entity_id", "risk_id")


def build_finding_cases(
    current_findings: DataFrame, audits: DataFrame, finding_risks: DataFrame
) -> DataFrame:
    """Materialise one row per finding, entity and risk, with the finding's opened and closed dates."""
    findings = current_findings.select(
        "finding_id", "audit_id", "opened_date", "closed_date"
    )
    risks = (
        finding_risks.where("risk_id IS NOT NULL")
        .select("finding_id", "risk_id")
        .distinct()
    )
    return materialise(
        entity_findings(skew_aware_join(risks, findings, "finding_id"), audits).drop(
            "audit_id"
        )
    )


def find_repeat_findings(cases: DataFrame, within_days: int = 365) -> DataFrame:
    """Return the cases opened 1 to ``within_days`` days after a closure for the same entity and risk.

    The previous finding is the most recently closed one, with ties broken by lowest ``finding_id``.
    """
    closures = (
        cases.where("closed_date IS NOT NULL")
        .groupBy(*_ENTITY_RISK_KEY, col("closed_date").alias("previous_closed_date"))
        .agg(F.min("finding_id").alias("previous_finding_id"))
    )
    openings = cases.selectExpr(
        *_ENTITY_RISK_KEY, "finding_id", "opened_date", "opened_date - 1 AS eve"
    )
    return (
        join_as_of(openings, closures, _ENTITY_RISK_KEY, "eve", "previous_closed_date")
        .withColumn("gap_days", days_between("previous_closed_date", "opened_date"))
        .where(col("gap_days") <= within_days)
        .select(
            *_ENTITY_RISK_KEY,
            "finding_id",
            "opened_date",
            "previous_finding_id",
            "previous_closed_date",
            "gap_days",
        )
    )


def trace_repeat_chains(cases: DataFrame, within_days: int = 365) -> DataFrame:
    """Return each repeat finding with its chain's root, its depth and the days since the root was opened."""
    edges = find_repeat_findings(cases, within_days).selectExpr(
        *_ENTITY_RISK_KEY, "finding_id AS node", "previous_finding_id AS parent"
    )
    opened_dates = cases.select(*_ENTITY_RISK_KEY, "finding_id", "opened_date")
    chains = find_roots(materialise(edges), within=_ENTITY_RISK_KEY)
    chains = skew_aware_join(
        chains,
        opened_dates.toDF(*_ENTITY_RISK_KEY, "node", "opened_date"),
        *_ENTITY_RISK_KEY,
        "node",
    )
    chains = skew_aware_join(
        chains,
        opened_dates.toDF(*_ENTITY_RISK_KEY, "root", "root_opened_date"),
        *_ENTITY_RISK_KEY,
        "root",
    )
    return chains.select(
        *_ENTITY_RISK_KEY,
        col("node").alias("finding_id"),
        col("root").alias("root_finding_id"),
        col("depth").alias("repeat_depth"),
        "root_opened_date",
        days_between("root_opened_date", "opened_date").alias("days_since_root"),
    )
