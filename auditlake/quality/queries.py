"""Data quality checks that run against a register folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from auditlake.plans.register import YEAR_END, Register
from auditlake.quality import findings, keys, loads, master_data, profiles
from auditlake.sources.folders import read_source, read_sources
from auditlake.sources.load_log import read_all_load_logs
from auditlake.sources.warehouse import Warehouse


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source column's nulls, blanks, padding, cardinality, length and most frequent value."""
    return profiles.profile_columns(read_sources(spark, folder))


def source_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each source column's type from all of its values."""
    return profiles.infer_types(read_sources(spark, folder))


def source_date_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each date string in the sources, and whether it parses or silently becomes null."""
    return profiles.profile_date_values(read_sources(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return source keys that occur more than once, as exact duplicates or conflicting versions."""
    return keys.find_duplicate_keys(read_sources(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign key values with no parent record, whose rows are dropped from the reports."""
    valid_findings = Register.from_bronze(spark, folder).findings
    return keys.find_orphan_references(read_sources(spark, folder), valid_findings)


def approx_dominant_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audits, owners, entities and risks that each account for 1% or more of the records."""
    return keys.find_heavy_hitters(read_sources(spark, folder))


def findings_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write findings that fail validation to a quarantine table with all rejection reasons, and return it."""
    rejected = findings.rejected_findings(read_source(spark, folder, "findings"))
    return Warehouse.temporary(spark).materialize_table(rejected, "findings_quarantine")


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw status, severity and RAG values that normalise to Unknown, by frequency."""
    return findings.unmapped_codes(Register.from_bronze(spark, folder).findings)


def findings_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile received findings against the Amber report, showing the stage at which rows are dropped."""
    register = Register.from_bronze(spark, folder)
    raw_findings = read_source(spark, folder, "findings")
    return findings.reconcile_findings(raw_findings, register.audits, register.entities)


def finding_consistency_checks(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return findings that pass validation but are inconsistent internally or with their audit."""
    register = Register.from_bronze(spark, folder, as_of)
    return findings.check_consistency(register.findings, register.audits, as_of)


def findings_latest_version(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return the latest version of each valid finding."""
    return master_data.get_latest_versions(
        Register.from_bronze(spark, folder, as_of).findings
    )


def risk_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical name and category for each risk id."""
    return master_data.build_risk_catalogue(Register.from_bronze(spark, folder).risks)


def duplicate_entity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group entity ids registered under the same name, directly or transitively through renames."""
    return master_data.group_duplicate_entities(
        Register.from_bronze(spark, folder).entities
    )


def load_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return logged loads, across all sites, that were late, repeated, empty or of an unusual size."""
    return loads.detect_load_anomalies(read_all_load_logs(spark, folder))
