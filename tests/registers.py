"""Small audit registers for tests. All names and text are synthetic; malformed values are intentional."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auditlake.sources import schemas
from auditlake.sources.files import create_literal_df

AS_OF = date(2024, 12, 31)
SCHEMAS = {
    **{
        source: schemas.text_schema(names)
        for source, names in schemas.SOURCE_COLUMNS.items()
    },
    "finding_updates": schemas.UPDATE_SCHEMA,
    "finding_csv_records": schemas.RECORD_SCHEMA,
    "load_log": schemas.LOAD_LOG_SCHEMA,
    "site_load_log": schemas.SITE_LOAD_LOG_SCHEMA,
}

Tables = dict[str, list[dict]]


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as 'id string, n long'."""
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_records(columns: str, rows) -> list[dict]:
    """Convert tuples to dicts, given space-separated column names such as 'finding_id audit_id'."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write one Parquet file for a register table. Columns missing from a row are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_register(output_dir: Path, tables: Tables) -> str:
    """Write a register as a directory of Parquet files. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def write_extract(path: Path, columns, rows: list[dict], **dialect) -> None:
    """Write one CSV file with a header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, **{"lineterminator": "\n", **dialect})
        writer.writeheader()
        writer.writerows(rows)


def write_extracts(output_dir: Path, tables: Tables) -> str:
    """Write the six source tables as CSV extracts."""
    for source, columns in schemas.SOURCE_COLUMNS.items():
        write_extract(output_dir / f"{source}.csv", columns, tables.get(source, []))
    return str(output_dir)


def days_ago(days: int) -> str:
    """Return the ISO date string for `days` days before the reporting date."""
    return (AS_OF - timedelta(days=days)).isoformat()


def update(update_id: int, day: int, **fields: str | None) -> dict:
    """Build a finding update record, changed and received on the given day of January 2025."""
    timestamp = datetime(2025, 1, day)
    return {
        "update_id": update_id,
        "changed_at": timestamp,
        "received_at": timestamp,
        **fields,
    }


def worked_example() -> Tables:
    """Return a four-entity register whose reports can be verified by hand."""
    return {
        "auditable_entities": make_records(
            "entity_id business_unit region status",
            [
                ("E1", "Risk", "EMEA", "Active"),
                ("E2", "Operations", "APAC", "Active"),
                ("E3", "Risk", "APAC", "Inactive"),
                ("E4", "Technology", "EMEA", "Active"),
            ],
        ),
        "auditors": make_records("auditor_id auditor_name", [("U1", "First Auditor")]),
        "audits": make_records(
            "audit_id entity_id audit_status actual_end_date audit_rating lead_auditor_id",
            [
                ("AU1", "E1", "Completed", "2024-06-30", "Satisfactory", "U1"),
                ("AU2", "E1", "Cancelled", "2025-01-15", "Unsatisfactory", "U9"),
                ("AU3", "E2", "Planned", None, "Needs Improvement", "U1"),
                ("AU4", "E4", "Completed", "2024-09-30", "Satisfactory", "U1"),
                ("AU5", "E4", "Completed", "2024-09-30", "Unsatisfactory", "U1"),
            ],
        ),
        "findings": make_records(
            "finding_id audit_id finding_status finding_rag_status "
            "opened_date due_date closed_date",
            [
                ("FN1", "AU1", " open ", "a", "2024-12-01", "2024-12-30", None),
                (
                    "FN2",
                    "AU2",
                    "CLOSED",
                    "Amber Flag",
                    "2024-11-01",
                    "2024-11-15",
                    "2024-11-21",
                ),
                (
                    "FN3",
                    "AU3",
                    "In Progress",
                    "Red Flag",
                    "2024-12-21",
                    "2024-12-31",
                    None,
                ),
                ("FN4", "AU3", None, "g", "2024-12-11", "2024-12-20", "n/a"),
                (
                    "FN5",
                    "AU1",
                    "Closed",
                    "Amber",
                    "2024-12-10",
                    "2024-12-20",
                    "2024-12-09",
                ),
                ("FN6", "AU9", "Open", "Amber", "2025-01-02", None, None),
                ("FN7", "AU1", "Open", "Amber", "n/a", "2024-12-20", None),
            ],
        ),
        "audit_risks": make_records(
            "audit_id risk_id risk_score assessment_date",
            [
                ("AU1", "R1", "8.00", days_ago(90)),
                ("AU1", "R2", "4.00", days_ago(180)),
                ("AU1", "R3", "2.00", days_ago(300)),
                ("AU1", "R4", "1.00", days_ago(450)),
                ("AU2", "R1", "9.00", days_ago(-5)),
                ("AU3", "R1", "5.50", days_ago(0)),
                ("AU3", "R2", "5.00", days_ago(100)),
                ("AU4", "R5", "3.00", days_ago(10)),
                ("AU5", "R1", "8.00", days_ago(120)),
            ],
        ),
        "finding_risks": make_records(
            "finding_risk_id finding_id risk_id risk_score assessment_date",
            [
                ("L1", "FN1", "R5", "7.00", days_ago(10)),
                ("L2", "FN1", "R2", "6.00", days_ago(270)),
                ("L3", "FN5", "R6", "10.00", days_ago(1)),
            ],
        ),
    }


_ID_CARDINALITIES = {
    "entity": 40,
    "auditor": 25,
    "audit": 150,
    "finding": 500,
    "risk": 12,
    "audit_risk": 600,
    "finding_risk": 600,
}
_CATEGORICAL_VALUES = {
    "business_unit": ["Risk", "Operations", "Technology"],
    "region": ["EMEA", "APAC", "emea"],
    "status": ["Active", "Active", "Inactive"],
    "audit_status": ["Completed"] * 6
    + ["Planned", "In Progress", "Cancelled", "COMPLETED"],
    "audit_rating": ["Satisfactory", "Needs Improvement", "Unsatisfactory"],
    "finding_status": [
        "Open",
        "open",
        "In Progress",
        "Closed",
        "CLOSED",
        "IN_PROGRESS",
    ],
    "finding_severity": ["Low", "medium", "High", "CRITICAL", "Severe"],
    "finding_rag_status": [
        "Amber",
        "a",
        "Amber Flag",
        "Green",
        "G",
        "red",
        "R",
        "Red Flag",
    ],
    "risk_score": [
        "1",
        "10",
        "8",
        "7.99",
        "8.005",
        "+9.25",
        "3.333333",
        "4.5",
        "5",
        "5.01",
    ]
    * 3
    + ["-2", "11", "7,5", "NaN", "1e1", "7.", ".5", "\u0667"],
}
_EDGE_CASE_DATES = [
    "0001-01-01",
    "0000-01-01",
    "1582-10-10",
    "1900-01-01",
    "9999-12-31",
    "2024-02-30",
    "2024-03",
    "2024/3/5",
    "2024-03-05T10:00Z",
    "2024-03-05 approx",
    "2024-03-05\n",
    "05/03/2024",
    "n/a",
]
_EDGE_CASE_STRINGS = [
    'said "no", twice',
    "one\nline\r\nmore",
    "C:\\dir\\",
    "#7",
    "Ünï",
    "ünï",
    "再確認",
    "e\u0301",
    "\U0001f7e0",
    "\uff21",
    "42",
    "null",
]


def generate_dirty_register(seed: int = 0) -> Tables:
    """Generate a register with data quality issues and skew: each foreign key has a hot value in a third of rows."""
    rng = random.Random(seed)

    def generate_value(column: str, is_primary_key: bool) -> str:
        if column.endswith("_id"):
            id_prefix = column.removeprefix("lead_").removesuffix("_id")
            is_hot_key = not is_primary_key and rng.random() < 1 / 3
            return f"{id_prefix}-{0 if is_hot_key else rng.randrange(_ID_CARDINALITIES[id_prefix])}"
        if column.endswith("_date"):
            boundary_days = rng.choice([0, 90, 180, 270, 360, 365, 450]) + rng.choice(
                [-1, 0, 1]
            )
            age_days = rng.choice([boundary_days, rng.randrange(-20, 700)])
            age_days //= 3 if column == "closed_date" else 1
            return (
                rng.choice(_EDGE_CASE_DATES)
                if rng.random() < 0.06
                else days_ago(age_days)
            )
        if column in ("auditor_name", "manager", "entity_name"):
            return (
                f"{rng.choice(['Name', 'Name', 'Name', 'NAME-'])} {rng.randrange(30)}"
            )
        return rng.choice(_CATEGORICAL_VALUES.get(column, _EDGE_CASE_STRINGS))

    def generate_row(source: str) -> dict:
        fields = {}
        for position, column in enumerate(schemas.SOURCE_COLUMNS[source]):
            value = generate_value(column, position == 0)
            dirty_values = [
                None,
                None,
                " ",
                f"\u00a0{value}\u3000",
                f" {value} ",
                f"{value}\t",
            ]
            fields[column] = rng.choice(dirty_values) if rng.random() < 0.08 else value
        return fields

    row_counts = dict(zip(schemas.SOURCES, (50, 35, 220, 600, 500, 500), strict=True))
    tables = {
        source: [generate_row(source) for _ in range(row_count)]
        for source, row_count in row_counts.items()
    }
    tables["auditable_entities"][0].update(entity_id="entity-0")
    tables["audits"][0].update(audit_id="audit-0", entity_id="entity-0")
    tables["findings"][0].update(
        finding_id="finding-0",
        audit_id="audit-0",
        opened_date=days_ago(95),
        closed_date=None,
    )

    tables["finding_updates"] = []
    for update_id in range(600):
        changed_at = datetime(2025, 1, 1) + timedelta(
            rng.randrange(90), 0, rng.randrange(3)
        )
        received_at = changed_at + timedelta(days=rng.choice([0, 0, 40]))
        cdc_metadata = {
            "update_id": update_id,
            "changed_at": changed_at,
            "received_at": received_at,
        }
        finding_id = rng.choice(
            ["finding-0", f"finding-{rng.randrange(470, 530)}", None]
        )
        update_row = generate_row("findings") | cdc_metadata
        tables["finding_updates"].append(
            update_row | ({"finding_id": finding_id} if finding_id else {})
        )
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 2

    records = [_format_csv_record(generate_row("findings")) for _ in range(150)]
    records += [
        "",
        " ",
        records[0],
        records[1] + ",",
        records[2] + '"',
        '"' + records[3],
        "a,b\n",
        "," * 12,
    ]
    positions = rng.sample(range(-50, 10**6), len(records))
    tables["finding_csv_records"] = make_records(
        "file_pos record_text", zip(positions, records)
    )

    loads = [
        (day, rng.choice([100, 100, 100, 110, 0, 40, 200]))
        for day in rng.choices(range(30), k=30)
    ]
    tables["load_log"] = make_records(
        "batch_id load_timestamp source rows_received status",
        [
            (f"load-{i}", f"{days_ago(day)}T02:00:00", "audits", row_count, "SUCCESS")
            for i, (day, row_count) in enumerate(loads)
        ],
    )
    tables["site_load_log"] = [
        load
        | {
            "site_id": site_id,
            "load_timestamp": load["load_timestamp"] + rng.choice(suffixes),
        }
        for site_id, suffixes in {
            None: [""],
            1: ["", ".5", ".000001"],
            2: ["", "", "", "Z", " ", ".1234567"],
        }.items()
        for load in tables["load_log"]
    ] * 2
    return tables


def _format_csv_record(fields: dict) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields.values())
    return buffer.getvalue().removesuffix("\r\n")
