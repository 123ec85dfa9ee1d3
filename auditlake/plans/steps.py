"""Individual steps of the batch pipeline, run against a register folder.

Use these to inspect the intermediate output of each step when debugging a value in a report.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from auditlake.functions.dates import CURRENT, in_period
from auditlake.operators.copies import collapse_duplicates
from auditlake.operators.joins import union_all
from auditlake.plans import amber_report, assessments, dashboard, risk_report, silver
from auditlake.plans.dashboard import Selection
from auditlake.plans.register import YEAR_END, Register
from auditlake.sources.files import scan_parquet, write_parquet
from auditlake.sources.folders import read_bronze, read_source, read_sources, table_path
from auditlake.sources.lineage import Batch, add_lineage_columns
from auditlake.sources.load_log import build_load_log_entry
from auditlake.sources.scratch import materialise, create_scratch_folder
from auditlake.sources.warehouse import Warehouse

EMEA = Selection(regions=["EMEA"])


def stored_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the findings exactly as stored in the folder."""
    return scan_parquet(spark, table_path(folder, "findings"))


def stamped_findings(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return the raw findings with lineage columns (source name, load time, batch id) for an initial load."""
    return add_lineage_columns(
        read_source(spark, folder, "findings"), "findings", Batch.first(as_of)
    )


def copied_findings(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Write the findings and their lineage columns to Parquet and read them back."""
    path = table_path(create_scratch_folder(spark, "bronze"), "findings")
    write_parquet(stamped_findings(spark, folder, as_of), path)
    return scan_parquet(spark, path)


def log_entries(spark: SparkSession, folder: str, as_of: date = YEAR_END) -> DataFrame:
    """Return the log entries that an initial load of the folder's six sources would produce."""
    sources = read_sources(spark, folder).items()
    return union_all(
        build_load_log_entry(df, source, Batch.first(as_of)) for source, df in sources
    )


def stored_assessments(spark: SparkSession, folder: str) -> DataFrame:
    """Materialise the audit-level assessments by entity as a named table."""
    assessments_df = audit_level_assessments(spark, folder)
    return Warehouse.temporary(spark).materialize_table(
        assessments_df, "audit_level_assessments"
    )


def projected_findings(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return all findings, trimmed and typed but not yet validated."""
    return silver.clean_source(
        "findings", read_bronze(spark, folder, "findings", Batch.first(as_of))
    )


def trimmed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each finding's trimmed title, description and owner."""
    text_columns = ("finding_title", "finding_description", "owner")
    return projected_findings(spark, folder).select("finding_id", *text_columns)


def canonical_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each finding's three code columns, trimmed and upper-cased."""
    findings = projected_findings(spark, folder)
    return findings.select("finding_id", findings.colRegex("`.*_raw`"))


def parsed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each finding's five date columns, with nulls for unparseable values."""
    findings = projected_findings(spark, folder)
    return findings.select("finding_id", findings.colRegex("`.*_date`"))


def rag_colours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each finding's raw and normalised RAG colour."""
    return _select_code_columns(spark, folder, "finding_rag_status")


def statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each finding's raw and normalised status."""
    return _select_code_columns(spark, folder, "finding_status")


def severities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each finding's raw and normalised severity."""
    return _select_code_columns(spark, folder, "finding_severity")


def complete_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned findings that have a finding id, an audit id and a parseable opened date."""
    required_columns = [*silver.REQUIRED_IDS, "opened_date"]
    return silver.filter_not_null(projected_findings(spark, folder), required_columns)


def findings_in_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned findings that have an opened date and were not closed before it."""
    return silver.filter_valid_date_order(
        projected_findings(spark, folder), "opened_date", "closed_date"
    )


def finding_ages(spark: SparkSession, folder: str, as_of: date = YEAR_END) -> DataFrame:
    """Return each valid finding's days open, with its opened and closed dates."""
    findings = Register.from_bronze(spark, folder, as_of).findings
    return findings.select("finding_id", "opened_date", "closed_date", "days_open")


def overdue_flags(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return each valid finding's overdue flag, with its status and due date."""
    findings = Register.from_bronze(spark, folder, as_of).findings
    return findings.select("finding_id", "finding_status", "due_date", "is_overdue")


def amber_rows(spark: SparkSession, folder: str, as_of: date = YEAR_END) -> DataFrame:
    """Return the valid Amber findings before enrichment."""
    return amber_report.filter_rag(Register.from_bronze(spark, folder, as_of).findings)


def merged_findings(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Deduplicate the valid findings on the reported columns, keeping a count of copies."""
    findings = Register.from_bronze(spark, folder, as_of).findings
    return collapse_duplicates(
        findings, *amber_report.FINDING_DETAIL_COLUMNS, "audit_id"
    )


def findings_in_context(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each valid finding with its audit, entity and lead auditor."""
    register = Register.from_bronze(spark, folder)
    findings = register.findings.select("finding_id", "audit_id")
    return amber_report.attach_finding_context(
        findings, register.audits, register.entities, register.auditors
    )


def lead_auditors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each audit with the name of its lead auditor, if known."""
    register = Register.from_bronze(spark, folder)
    audits = register.audits.select("audit_id", "lead_auditor_id")
    return amber_report.attach_lead_auditor(audits, register.auditors)


def finding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Join each valid finding to its linked risks, if any."""
    register = Register.from_bronze(spark, folder)
    findings = register.findings.select("finding_id", "audit_id")
    return amber_report.attach_finding_risks(findings, register.finding_risks)


def finding_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the linked risks for each valid finding."""
    register = Register.from_bronze(spark, folder)
    findings = collapse_duplicates(register.findings, "finding_id")
    return amber_report.linked_risk_count(findings, register.finding_risks)


def audit_level_assessments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit-level assessments, each with its entity."""
    register = Register.from_bronze(spark, folder)
    return assessments.audit_risks_by_entity(register.audit_risks, register.audits)


def finding_level_assessments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the assessments of valid findings, each with its audit and entity."""
    register = Register.from_bronze(spark, folder)
    return assessments.finding_risks_by_entity(
        register.finding_risks, register.findings, register.audits
    )


def assessment_periods(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Flag the current and lookback periods that each finding-level assessment falls in."""
    periods = {"current": CURRENT, **risk_report.LOOKBACK_PERIODS}
    flags = {
        f"in_{name}": in_period("assessment_date", as_of, period)
        for name, period in periods.items()
    }
    risks = Register.from_bronze(spark, folder).finding_risks
    return risks.select("finding_risk_id", "assessment_date").withColumns(flags)


def period_averages(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return each assessed entity's mean score for the four periods."""
    metrics = _risk_metrics(spark, folder, as_of)
    return metrics.select("entity_id", metrics.colRegex("`risk_score_avg_.*`"))


def score_changes(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return each assessed entity's change in mean score over three, six and twelve months."""
    metrics = _risk_metrics(spark, folder, as_of)
    return metrics.select("entity_id", metrics.colRegex("`risk_score_change_.*`"))


def risk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct risks for each assessed entity."""
    return _risk_metrics(spark, folder, YEAR_END).select("entity_id", "total_risks")


def high_risk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct risks with at least one high score for each assessed entity."""
    return _risk_metrics(spark, folder, YEAR_END).select("entity_id", "high_risk_count")


def entity_metrics(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return each registered entity with its risk metrics, which are null if it was never assessed."""
    entities = Register.from_bronze(spark, folder).entities
    return risk_report.attach_risk_metrics(
        entities, _risk_metrics(spark, folder, as_of)
    )


def entity_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Join each valid finding to every entity associated with its audit."""
    register = Register.from_bronze(spark, folder)
    findings = register.findings.select(*risk_report.FINDING_COUNT_COLUMNS)
    return risk_report.entity_findings(findings, register.audits)


def finding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct findings per entity: total, Amber and Open."""
    return risk_report.finding_counts(entity_findings(spark, folder))


def entity_trends(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return each entity's trend direction and the three-month change it is derived from."""
    report = _risk_report(spark, folder, as_of)
    return report.select("entity_id", "risk_score_change_3m", "risk_trend_direction")


def reported_entities(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return the entities in the risk report, with their latest audit end date and the reporting date."""
    report = _risk_report(spark, folder, as_of)
    return report.select(
        *risk_report.ENTITY_COLUMNS, "latest_audit_end_date", "reporting_date"
    )


def selected_entities(
    spark: SparkSession,
    folder: str,
    as_of: date = YEAR_END,
    selection: Selection = EMEA,
) -> DataFrame:
    """Filter the risk report by ``selection`` without materialising the report."""
    return dashboard.filter_entities(_risk_report(spark, folder, as_of), selection)


def selectable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the business units and regions available as filter options."""
    return dashboard.get_filter_options(_risk_report(spark, folder, YEAR_END))


def selection_kpis(
    spark: SparkSession,
    folder: str,
    as_of: date = YEAR_END,
    selection: Selection = EMEA,
) -> DataFrame:
    """Compute the three portfolio KPIs for the selected entities."""
    return dashboard.portfolio_kpis(selected_entities(spark, folder, as_of, selection))


def selection_ranking(
    spark: SparkSession,
    folder: str,
    as_of: date = YEAR_END,
    selection: Selection = EMEA,
) -> DataFrame:
    """Rank the selected entities by their three-month change in risk score."""
    selected_df = materialise(selected_entities(spark, folder, as_of, selection))
    return dashboard.rank_by_risk_change(selected_df)


def _select_code_columns(spark: SparkSession, folder: str, name: str) -> DataFrame:
    findings = silver.with_normalised_codes(projected_findings(spark, folder))
    return findings.select("finding_id", f"{name}_raw", name)


def _risk_metrics(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    weighted_assessments = Register.from_bronze(spark, folder).assessments
    return risk_report.compute_risk_metrics(
        risk_report.aggregate_risk_totals(weighted_assessments, as_of)
    )


def _risk_report(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    return risk_report.entity_risk_evolution(Register.from_bronze(spark, folder, as_of))
