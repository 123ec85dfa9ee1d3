"""Unified access to the six silver tables of an audit register."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from auditlake.plans.assessments import union_assessments, weighted_assessments
from auditlake.plans.silver import silver_table
from auditlake.sources.folders import read_bronze
from auditlake.sources.lineage import Batch
from auditlake.sources.warehouse import Warehouse

# Default reporting date for the predefined queries.
YEAR_END = date(2024, 12, 31)


class MixedDatesError(ValueError):
    """Raised when the requested reporting date does not match the as-of date of the input."""


class Register:
    """Silver tables as of ``as_of``. Each is loaded lazily by calling ``table_loader`` with its source name."""

    def __init__(self, table_loader: Callable[[str], DataFrame], as_of: date) -> None:
        self.table = cache(table_loader)
        self.as_of = as_of

    @classmethod
    def from_bronze(
        cls, spark: SparkSession, folder: str, as_of: date = YEAR_END
    ) -> Register:
        """Derive silver tables from a register folder at query time, so unused columns can be pruned."""

        def load_table(source: str) -> DataFrame:
            bronze = read_bronze(spark, folder, source, Batch.first(as_of))
            return silver_table(source, bronze, as_of)

        return cls(load_table, as_of)

    @classmethod
    def from_warehouse(
        cls, warehouse: Warehouse, as_of: date | None = None
    ) -> Register:
        """Read the stored silver tables. If given, ``as_of`` must match the as-of date of the stored findings."""
        stored_as_of = warehouse.built_for("silver_findings")
        if stored_as_of is None or as_of not in (None, stored_as_of):
            raise MixedDatesError(
                f"Silver was built for {stored_as_of or 'an unknown date'}. Rebuild it first."
            )
        return cls(
            lambda source: warehouse.scan_table(f"silver_{source}"), stored_as_of
        )

    def replacing(self, **overrides: DataFrame) -> Register:
        """Return a copy of the register with the given source tables overridden."""
        return Register(
            lambda source: (
                overrides[source] if source in overrides else self.table(source)
            ),
            self.as_of,
        )

    @property
    def entities(self) -> DataFrame:
        """The auditable entities."""
        return self.table("auditable_entities")

    @property
    def auditors(self) -> DataFrame:
        """The audit staff."""
        return self.table("auditors")

    @property
    def audits(self) -> DataFrame:
        """The audits, each referencing one entity."""
        return self.table("audits")

    @property
    def findings(self) -> DataFrame:
        """The valid findings, each referencing one audit."""
        return self.table("findings")

    @property
    def audit_risks(self) -> DataFrame:
        """The audit-level risk assessments."""
        return self.table("audit_risks")

    @property
    def finding_risks(self) -> DataFrame:
        """The finding-level risk assessments."""
        return self.table("finding_risks")

    @cached_property
    def risks(self) -> DataFrame:
        """The union of audit- and finding-level assessments, including orphans, tagged with ``assessment_level``."""
        return union_assessments(self.audit_risks, self.finding_risks)

    @cached_property
    def assessments(self) -> DataFrame:
        """The audit- and finding-level assessments by entity, weighted by ``copies``."""
        return weighted_assessments(
            self.audits, self.findings, self.audit_risks, self.finding_risks
        )
