"""Materialised reports over a findings store, refreshed incrementally by recomputing only affected rows."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from auditlake.changes.store import FindingsStore
from auditlake.operators.copies import COPIES_COLUMN, collapse_duplicates
from auditlake.operators.joins import with_join_hint, skew_aware_join, union_all
from auditlake.plans import risk_report
from auditlake.plans.amber_report import amber_findings
from auditlake.plans.register import Register
from auditlake.plans.silver import silver_findings
from auditlake.sources.scratch import materialise, scratch_scope
from auditlake.sources.tables import KeyedLog, KeyedTable


class IncrementalReport(ABC):
    """Base class for incrementally refreshed reports on the store's findings.

    The register's other tables and its as-of date must not change. Each report version has the same
    number as the store version it reflects, so a refresh catches up on any missed versions, even
    after a failure between merge and refresh.
    """

    key: str

    def __init__(
        self, spark: SparkSession, path: str, store: FindingsStore, register: Register
    ) -> None:
        self.spark = spark
        self.store = store
        self.register = register
        self.table = KeyedTable(spark, path, [self.key])

    def read(self) -> DataFrame:
        """Return the report as of its last refresh."""
        return self.table.read()

    def refresh(self, version: int | None = None) -> None:
        """Build or incrementally update the report to a store version (default: the latest)."""
        version = self.store.version() if version is None else version
        report_version = self.table.version()
        with scratch_scope(self.spark):
            if report_version is None:
                self.table.snapshot(self._build(version), version)
            elif report_version < version:
                self._revise(report_version, version)

    def _valid(self, raw_findings: DataFrame) -> DataFrame:
        return silver_findings(raw_findings, self.register.as_of, carry=())

    def _added(self, version: int) -> DataFrame:
        """Return all valid findings at ``version`` as inserts (``copies`` = 1)."""
        return self._signed(self.store.read(version), 1)

    def _exchanged(self, from_version: int, to_version: int) -> DataFrame:
        """Return the changed findings' valid rows as retractions (``copies`` = -1) and inserts (``copies`` = 1)."""
        retractions = self._signed(self.store.old_rows(from_version, to_version), -1)
        return retractions.union(
            self._signed(self.store.new_rows(from_version, to_version), 1)
        )

    def _signed(self, raw_findings: DataFrame, sign: int) -> DataFrame:
        return self._valid(raw_findings).selectExpr(
            *risk_report.FINDING_COUNT_COLUMNS, f"{sign} AS {COPIES_COLUMN}"
        )

    @abstractmethod
    def _build(self, version: int) -> DataFrame:
        """Compute the full report for a store version."""

    @abstractmethod
    def _revise(self, report_version: int, version: int) -> None:
        """Write the report rows that change between store versions ``report_version`` and ``version``."""


class AmberReport(IncrementalReport):
    """Incremental report of Amber findings. Each finding's rows are independent of other findings."""

    key = "finding_id"

    def _build(self, version: int) -> DataFrame:
        findings = self._valid(self.store.read(version))
        return amber_findings(self.register.replacing(findings=findings))

    def _revise(self, report_version: int, version: int) -> None:
        changed_keys = self.store.touched_keys(report_version, version)
        delta_register = self.register.replacing(
            findings=self._valid(self.store.new_rows(report_version, version)),
            finding_risks=skew_aware_join(
                self.register.finding_risks, changed_keys, "finding_id", how="semi"
            ),
        )
        self.table.replace(amber_findings(delta_register), changed_keys, version)


class FindingCounts(IncrementalReport):
    """Incremental counts of total, Amber and Open findings per audited entity.

    Each change is applied as a delta that subtracts the finding's old rows and adds its new ones,
    so the entity's other findings are never recounted, regardless of its size.
    """

    key = "entity_id"

    def _build(self, version: int) -> DataFrame:
        counts = _compute_count_deltas(self._added(version), self.register.audits)
        return (
            risk_report.distinct_entity_ids(self.register.audits)
            .join(counts, "entity_id", "left")
            .fillna(0)
        )

    def _revise(self, report_version: int, version: int) -> None:
        deltas = materialise(
            _compute_count_deltas(
                self._exchanged(report_version, version), self.register.audits
            )
        )
        stored_counts = skew_aware_join(
            self.table.read(report_version, near=deltas),
            deltas,
            "entity_id",
            how="semi",
        )
        self.table.replace(
            _sum_by_keys(stored_counts.unionByName(deltas), "entity_id"),
            version=version,
        )


class RiskReport(IncrementalReport):
    """Incremental entity risk report. Only entities with added, removed or changed findings are recomputed.

    They are recomputed from an append-only ledger of partial aggregates: the first version's risk
    totals and finding counts, plus the deltas from each later version. This avoids rejoining all of
    a large entity's findings and assessments whenever one of them changes.
    """

    key = "entity_id"

    def __init__(
        self, spark: SparkSession, path: str, store: FindingsStore, register: Register
    ) -> None:
        super().__init__(spark, path, store, register)
        self._ledger = KeyedLog(spark, f"{path}/ledger", [self.key])

    def _build(self, version: int) -> DataFrame:
        self._enter_up_to(version)
        return self._assemble(self.register, self._ledger.history(version))

    def _revise(self, report_version: int, version: int) -> None:
        self._enter_up_to(version)
        changed_keys = materialise(
            risk_report.distinct_entity_ids(
                self._ledger.read(self._ledger.parts(report_version, version))
            )
        )
        lookup = with_join_hint(changed_keys, changed_keys.count())

        def filter_changed_entities(df: DataFrame) -> DataFrame:
            return skew_aware_join(df, lookup, "entity_id", how="semi")

        register = self.register.replacing(
            auditable_entities=filter_changed_entities(self.register.entities),
            audits=filter_changed_entities(self.register.audits),
        )
        entries = materialise(
            filter_changed_entities(self._ledger.history(version, near=changed_keys))
        )
        self.table.replace(self._assemble(register, entries), version=version)

    def _enter_up_to(self, version: int) -> None:
        """Append any missing ledger entries up to ``version``."""
        ledger_version = max(self._ledger.parts(), default=None)
        if ledger_version is None:
            self._enter(version, self._added(version), self.register.audit_risks)
        elif ledger_version < version:
            signed_findings = materialise(self._exchanged(ledger_version, version))
            self._enter(
                version, signed_findings, self.register.audit_risks.where("false")
            )

    def _enter(
        self, version: int, signed_findings: DataFrame, audit_risks: DataFrame
    ) -> None:
        # A finding whose audit is unchanged nets to zero, so its assessments don't need to be read.
        net_changes = collapse_duplicates(
            signed_findings, "finding_id", "audit_id"
        ).where(col(COPIES_COLUMN) != 0)
        assessments = self.register.replacing(
            findings=net_changes, audit_risks=audit_risks
        ).assessments
        entries = [
            risk_report.aggregate_risk_totals(assessments, self.register.as_of),
            _compute_count_deltas(signed_findings, self.register.audits),
        ]
        self._ledger.append(version, union_all(entries, fill_missing=True))

    def _assemble(self, register: Register, entries: DataFrame) -> DataFrame:
        risk_totals = _sum_by_keys(entries, "entity_id", "risk_id").where(
            "assessments > 0"
        )
        counts = _sum_by_keys(
            entries.where("findings_count IS NOT NULL").drop("risk_id"), "entity_id"
        )
        return risk_report.assemble_report(
            register, risk_report.compute_risk_metrics(risk_totals), counts
        )


def _compute_count_deltas(signed_findings: DataFrame, audits: DataFrame) -> DataFrame:
    """Count findings by entity, with negative counts for retractions (``copies`` = -1)."""
    counts = risk_report.finding_counts(
        risk_report.entity_findings(signed_findings.distinct(), audits), COPIES_COLUMN
    )
    count_columns = [
        name for name in counts.columns if name not in ("entity_id", COPIES_COLUMN)
    ]
    return counts.selectExpr(
        "entity_id", *[f"{name} * {COPIES_COLUMN} AS {name}" for name in count_columns]
    )


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    sums = [expr(f"sum({name}) AS {name}") for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)
