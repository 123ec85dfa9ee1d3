"""Query entry points that run the batch pipeline on a register folder.

Queries that materialise a table write it to a temporary warehouse and return the stored result. Use
:mod:`auditlake.plans.build` to persist the tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from auditlake.plans import assessments, bronze, build, dashboard, risk_report
from auditlake.plans.amber_report import AMBER_REPORT
from auditlake.plans.dashboard import Selection
from auditlake.plans.register import YEAR_END, Register
from auditlake.plans.risk_report import RISK_REPORT
from auditlake.sources.files import scan_parquet, write_parquet
from auditlake.sources.folders import read_records, table_path
from auditlake.sources.lineage import Batch
from auditlake.sources.scratch import create_scratch_folder
from auditlake.sources.warehouse import Warehouse

# The dashboard's default filters, and the saved selections whose KPIs are shown side by side.
FOCUS_UNITS = ("Risk", "Operations")
FOCUS_REGIONS = ("EMEA", "APAC", None)
SAVED_SELECTIONS = {
    "all": Selection(),
    "units": Selection(business_units=FOCUS_UNITS),
    "regions": Selection(regions=["APAC"]),
    "both": Selection(business_units=FOCUS_UNITS, regions=["APAC"]),
    "absent": Selection(business_units=["No Such Unit"]),
}


def bronze_findings_from_csv(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Parse and number the well-formed finding CSV records, write them to bronze and return the table."""
    findings = bronze.findings_from_records(
        read_records(spark, folder), Batch.first(as_of)
    )
    path = table_path(create_scratch_folder(spark, "bronze"), "findings")
    write_parquet(findings, path)
    return scan_parquet(spark, path, schema=findings.schema)


def csv_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the malformed CSV records and return them with their file position and fault."""
    malformed = bronze.malformed_records(read_records(spark, folder))
    path = table_path(create_scratch_folder(spark, "quarantine"), "findings")
    write_parquet(malformed, path)
    return scan_parquet(spark, path, schema=malformed.schema)


def silver_findings(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return the cleaned, normalised and validated findings, with ageing columns."""
    return _materialize_silver(spark, folder, as_of, "findings")


def silver_audits(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return the cleaned and typed audits."""
    return _materialize_silver(spark, folder, as_of, "audits")


def silver_auditable_entities(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return the cleaned and typed auditable entities."""
    return _materialize_silver(spark, folder, as_of, "auditable_entities")


def silver_auditors(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return the cleaned auditors."""
    return _materialize_silver(spark, folder, as_of, "auditors")


def silver_audit_risks(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return the cleaned and typed audit-level risk assessments."""
    return _materialize_silver(spark, folder, as_of, "audit_risks")


def silver_finding_risks(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return the cleaned and typed finding-level risk assessments."""
    return _materialize_silver(spark, folder, as_of, "finding_risks")


def risk_assessments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit-level and finding-level assessments joined to their entities."""
    register = Register.from_bronze(spark, folder)
    return assessments.risk_assessments(
        register.audits, register.findings, register.audit_risks, register.finding_risks
    )


def latest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's latest audit, with its rating and end date."""
    register = Register.from_bronze(spark, folder)
    return risk_report.attach_latest_audit(register.entities, register.audits)


def gold_amber_findings(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Build the Amber findings report from materialised silver tables."""
    return _materialize_gold(
        spark, folder, as_of, AMBER_REPORT, build.REPORT_SOURCES[AMBER_REPORT]
    )


def gold_entity_risk_evolution(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Build the entity risk report, covering four look-back periods, from materialised silver tables."""
    return _materialize_gold(
        spark, folder, as_of, RISK_REPORT, build.REPORT_SOURCES[RISK_REPORT]
    )


def build_models(spark: SparkSession, folder: str, as_of: date = YEAR_END) -> DataFrame:
    """Run a full build followed by a gold-only rebuild, and return size statistics for every table."""
    warehouse = Warehouse.temporary(spark)
    build.build_silver(folder, warehouse, as_of)
    build.build_gold(warehouse, as_of)
    build.build_gold(warehouse, as_of)
    return build.summarize_tables(warehouse)


def risk_dashboard(
    spark: SparkSession,
    folder: str,
    as_of: date = YEAR_END,
    business_units: Sequence[str | None] = FOCUS_UNITS,
    regions: Sequence[str | None] = FOCUS_REGIONS,
) -> DataFrame:
    """Return the dashboard's detail table: the risk report filtered by business unit and region."""
    report = _materialize_risk_report(spark, folder, as_of)
    return dashboard.filter_entities(report, Selection(business_units, regions))


def dashboard_filter_options(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return the business units and regions available as dashboard filters."""
    return dashboard.get_filter_options(_materialize_risk_report(spark, folder, as_of))


def dashboard_kpis(
    spark: SparkSession,
    folder: str,
    as_of: date = YEAR_END,
    selections: Mapping[str, Selection] = SAVED_SELECTIONS,
) -> DataFrame:
    """Return the dashboard's three KPIs for each selection."""
    return dashboard.kpis_by_selection(
        _materialize_risk_report(spark, folder, as_of), selections
    )


def dashboard_kpi_cube(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return the dashboard's KPIs by business unit and region, with subtotals and a grand total."""
    return dashboard.kpi_cube(_materialize_risk_report(spark, folder, as_of))


def dashboard_risk_ranking(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return all entities ranked by three-month risk score change, for the trend chart."""
    return dashboard.rank_by_risk_change(_materialize_risk_report(spark, folder, as_of))


def _materialize_silver(
    spark: SparkSession, folder: str, as_of: date, source: str
) -> DataFrame:
    return build.build_silver(folder, Warehouse.temporary(spark), as_of, [source])[
        source
    ]


def _materialize_gold(
    spark: SparkSession, folder: str, as_of: date, name: str, sources: Sequence[str]
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    build.build_silver(folder, warehouse, as_of, sources)
    return build.build_gold(warehouse, as_of, [name])[name]


def _materialize_risk_report(
    spark: SparkSession, folder: str, as_of: date
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    report = risk_report.entity_risk_evolution(
        Register.from_bronze(spark, folder, as_of)
    )
    warehouse.materialize_table(report, RISK_REPORT)
    return warehouse.scan_table(RISK_REPORT)
