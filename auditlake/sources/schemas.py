"""Schemas for the register's extracts and feeds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ASSESSMENT_COLUMNS = (
    "risk_id",
    "risk_name",
    "risk_category",
    "risk_rating",
    "risk_score",
    "assessment_date",
    "created_date",
    "updated_date",
)

# The six extracts and their columns in file order. The first column is the primary key (not enforced).
SOURCE_COLUMNS = {
    "auditable_entities": (
        "entity_id",
        "entity_name",
        "entity_type",
        "business_unit",
        "region",
        "status",
        "owner",
        "created_date",
        "updated_date",
    ),
    "auditors": ("auditor_id", "auditor_name", "email", "team", "manager", "status"),
    "audits": (
        "audit_id",
        "entity_id",
        "audit_name",
        "audit_type",
        "audit_status",
        "planned_start_date",
        "actual_start_date",
        "actual_end_date",
        "audit_rating",
        "lead_auditor_id",
        "created_date",
        "updated_date",
    ),
    "findings": (
        "finding_id",
        "audit_id",
        "finding_title",
        "finding_description",
        "finding_status",
        "finding_severity",
        "finding_rag_status",
        "opened_date",
        "due_date",
        "closed_date",
        "owner",
        "created_date",
        "updated_date",
    ),
    "audit_risks": ("audit_risk_id", "audit_id", *_ASSESSMENT_COLUMNS),
    "finding_risks": ("finding_risk_id", "finding_id", *_ASSESSMENT_COLUMNS),
}
SOURCES = tuple(SOURCE_COLUMNS)
FINDING_COLUMNS = SOURCE_COLUMNS["findings"]


def text_schema(columns: Iterable[str]) -> StructType:
    """Build an all-string schema, which preserves raw values."""
    return StructType([StructField(name, StringType()) for name in columns])


def column_kind(name: str) -> str:
    """Classify a source column by its name suffix as ``id``, ``date``, ``score`` or ``text``."""
    suffix = name.rpartition("_")[2]
    return suffix if suffix in ("id", "date", "score") else "text"


# A change record containing the full new version of a finding.
UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *text_schema(FINDING_COLUMNS),
    ]
)

# One unparsed CSV record and its position in its file.
RECORD_SCHEMA = StructType(
    [StructField("file_pos", LongType()), StructField("record_text", StringType())]
)

LOAD_LOG_SCHEMA = StructType(
    [
        *text_schema(["batch_id", "load_timestamp", "source"]),
        StructField("rows_received", LongType()),
        StructField("status", StringType()),
    ]
)

# Load logs collected from other sites that run the same load.
SITE_LOAD_LOG_SCHEMA = StructType(
    [StructField("site_id", LongType()), *LOAD_LOG_SCHEMA]
)
