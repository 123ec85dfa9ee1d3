"""Entry points that load a register folder and run each analysis on it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from auditlake.analytics import (
    attribution,
    auditors,
    audits,
    networks,
    overdue,
    remediation,
    repeats,
    scoring,
    timelines,
    trends,
)
from auditlake.plans.register import YEAR_END, Register
from auditlake.plans.risk_report import entity_risk_evolution
from auditlake.quality.master_data import get_latest_values
from auditlake.sources.warehouse import Warehouse


def overdue_ageing(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Count overdue findings by business unit, severity and days-overdue band."""
    return overdue.summarise_overdue_ageing(
        _load_overdue_by_unit(spark, folder, as_of), as_of
    )


def top_overdue_owners(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return the ten owners with the most overdue findings in each business unit."""
    return overdue.rank_overdue_owners(_load_overdue_by_unit(spark, folder, as_of))


def daily_open_backlog(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Compute the daily backlog of outstanding and past-due findings since the start of the previous year."""
    findings = Register.from_bronze(spark, folder, as_of).findings
    return overdue.compute_daily_backlog(findings, date(as_of.year - 1, 1, 1), as_of)


def remediation_times(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Summarise days to close and the on-time closure rate of findings by severity and quarter."""
    return remediation.summarise_remediation_times(
        Register.from_bronze(spark, folder, as_of).findings, as_of
    )


def closure_survival(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Estimate the share of findings still open at each age, by severity."""
    return remediation.estimate_closure_survival(
        Register.from_bronze(spark, folder, as_of).findings, as_of
    )


def approx_days_open_quantiles(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Estimate the p50, p90 and p99 of finding age by status, severity and RAG status."""
    return remediation.estimate_days_open_quantiles(
        Register.from_bronze(spark, folder, as_of).findings
    )


def closed_finding_retest_sample(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Draw a reproducible sample of the year's closed findings for remediation retesting."""
    findings = Register.from_bronze(spark, folder, as_of).findings
    findings = get_latest_values(
        findings, "audit_id", "finding_status", "finding_severity", "closed_date"
    )
    return remediation.sample_findings_for_retest(findings, as_of.year)


def repeat_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return findings raised within a year of an earlier finding's closure for the same entity and risk."""
    return repeats.find_repeat_findings(_load_finding_cases(spark, folder))


def repeat_finding_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each repeat finding to the root finding of its chain."""
    return repeats.trace_repeat_chains(_load_finding_cases(spark, folder))


def audit_plan_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise audit plan delivery by quarter and audit type."""
    return audits.summarise_plan_delivery(Register.from_bronze(spark, folder).audits)


def audit_coverage_gaps(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return active entities with no completed audit in the past year, with high-risk counts."""
    register = Register.from_bronze(spark, folder, as_of)
    return audits.find_coverage_gaps(
        register.entities, register.audits, register.assessments, as_of
    )


def audit_rating_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count rating transitions between consecutive completed audits of the same entity."""
    return audits.count_rating_migrations(Register.from_bronze(spark, folder).audits)


def auditor_rotation_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of three or more consecutive audits of an entity with the same lead auditor."""
    return audits.find_consecutive_lead_runs(Register.from_bronze(spark, folder).audits)


def auditor_scorecard(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Summarise each auditor's audits, ratings and findings that need follow-up."""
    register = Register.from_bronze(spark, folder, as_of)
    return auditors.build_scorecard(
        register.auditors, register.audits, register.findings
    )


def auditor_double_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each lead auditor's overbooked days and peak number of concurrent audits."""
    return auditors.compute_double_booking(Register.from_bronze(spark, folder).audits)


def management_chain_rollup(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Roll up audits and overdue findings to every manager in the reporting hierarchy."""
    register = Register.from_bronze(spark, folder, as_of)
    return auditors.build_management_rollup(
        register.auditors, register.audits, register.findings
    )


def risk_heatmap(spark: SparkSession, folder: str, as_of: date = YEAR_END) -> DataFrame:
    """Return the current risk level and trend for each business unit and risk category."""
    register = Register.from_bronze(spark, folder, as_of)
    return trends.build_heatmap(register.entities, register.assessments, as_of)


def risk_trend_backfill(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Backfill each entity's risk trend for the last twelve month-ends, stored by reporting date."""
    register = Register.from_bronze(spark, folder, as_of)
    month_ends = trends.get_month_ends(as_of)
    history = trends.build_trend_history(
        register.entities, register.assessments, month_ends, month_ends[0]
    )
    return trends.store_trend_history(history, Warehouse.temporary(spark))


def risk_change_drivers(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Attribute each entity's three-month score change to its new, reassessed and dropped risks."""
    return attribution.attribute_score_change_by_risk(
        Register.from_bronze(spark, folder, as_of).assessments, as_of
    )


def top_deteriorating_entities(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Build a watch list of each unit's fastest-deteriorating entities and their worst current risks."""
    register = Register.from_bronze(spark, folder, as_of)
    return trends.build_watch_list(
        entity_risk_evolution(register), register.assessments, as_of
    )


def entity_peer_outliers(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Flag entities whose three-month risk change is an outlier within their business unit."""
    return trends.flag_peer_outliers(
        entity_risk_evolution(Register.from_bronze(spark, folder, as_of))
    )


def rolling_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each entity's trailing 90-day risk score on each of its assessment dates."""
    return timelines.compute_rolling_score(
        Register.from_bronze(spark, folder).assessments
    )


def current_risk_register(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return each entity's risks with their latest and previous scores, flagged if high or stale."""
    return timelines.build_current_register(
        Register.from_bronze(spark, folder).assessments, as_of
    )


def high_risk_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periods in which an entity's risk score stayed high, and when each period ended."""
    return timelines.find_high_risk_periods(
        Register.from_bronze(spark, folder).assessments
    )


def finding_score_vs_audit_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each finding's risk score with the most recent audit-level score for that risk."""
    return timelines.compare_finding_and_audit_scores(
        Register.from_bronze(spark, folder).assessments
    )


def risk_rating_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare assessors' qualitative ratings with their numeric scores."""
    return scoring.summarise_rating_calibration(
        Register.from_bronze(spark, folder).risks
    )


def score_distribution_drift(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Measure year-over-year drift in each risk category's score distribution."""
    return scoring.compute_distribution_drift(
        Register.from_bronze(spark, folder).risks, as_of
    )


def approx_risk_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct entity count for each risk, per quarter and over all time."""
    return networks.estimate_risk_reach(Register.from_bronze(spark, folder).assessments)


def risk_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the risk pairs that frequently co-occur in the same entities."""
    return networks.compute_risk_cooccurrence(
        Register.from_bronze(spark, folder).assessments
    )


def systemic_risk_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the PageRank centrality of each risk and entity in the graph of high-scoring assessments."""
    return networks.compute_systemic_rank(
        Register.from_bronze(spark, folder).assessments
    )


def _load_overdue_by_unit(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    register = Register.from_bronze(spark, folder, as_of)
    return overdue.get_overdue_by_unit(
        register.findings, register.audits, register.entities
    )


def _load_finding_cases(spark: SparkSession, folder: str) -> DataFrame:
    register = Register.from_bronze(spark, folder)
    findings = get_latest_values(
        register.findings, "audit_id", "opened_date", "closed_date"
    )
    return repeats.build_finding_cases(
        findings, register.audits, register.finding_risks
    )
