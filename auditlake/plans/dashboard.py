"""Risk dashboard metrics. All results are lazy, so filters are pushed down to the report scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, isnull, lit, struct

from auditlake.functions.columns import sum_or_zero
from auditlake.operators.joins import union_all
from auditlake.operators.ranking import with_rank

DIMENSIONS = ("business_unit", "region")


class Selection(NamedTuple):
    """Business unit and region filters. An empty filter matches all rows, and a None value matches null."""

    business_units: Sequence[str | None] = ()
    regions: Sequence[str | None] = ()

    def condition(self) -> Column:
        """Return the predicate that matches the selected report rows."""
        predicate = lit(True)
        for dimension, values in zip(DIMENSIONS, self):
            if values:
                matches = col(dimension).isin(
                    [value for value in values if value is not None]
                )
                predicate &= matches | isnull(dimension) if None in values else matches
        return predicate


class Dashboard(NamedTuple):
    """The DataFrames that the dashboard displays for one selection."""

    options: DataFrame
    kpis: DataFrame
    ranking: DataFrame
    details: DataFrame


def build_risk_dashboard(
    report: DataFrame, selection: Selection = Selection()
) -> Dashboard:
    """Build the dashboard, with filter options from the full report and metrics from the selected rows."""
    details = filter_entities(report, selection)
    return Dashboard(
        get_filter_options(report),
        portfolio_kpis(details),
        rank_by_risk_change(details),
        details,
    )


def get_filter_options(report: DataFrame) -> DataFrame:
    """Return the distinct business units and regions, including null, as ``dimension`` and ``option_value``."""
    return report.unpivot([], list(DIMENSIONS), "dimension", "option_value").distinct()


def filter_entities(report: DataFrame, selection: Selection) -> DataFrame:
    """Filter the risk report to the rows that match ``selection``."""
    return report.where(selection.condition())


def kpi_aggregates(condition: Column | None = None) -> list[Column]:
    """Return the three KPI aggregate expressions. A risk that is high at two entities counts twice."""
    return [
        sum_or_zero(lit(1), condition).alias("entities_monitored"),
        sum_or_zero("high_risk_count", condition).alias("high_risk_count"),
        sum_or_zero("open_findings_count", condition).alias("open_findings"),
    ]


def portfolio_kpis(report: DataFrame) -> DataFrame:
    """Compute the KPIs as a single row. An empty report yields zeros."""
    return report.agg(*kpi_aggregates())


def kpis_by_selection(
    report: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Compute the KPIs for each named selection in a single scan of the report."""
    kpi_structs = [
        struct(lit(name).alias("selection"), *kpi_aggregates(selection.condition()))
        for name, selection in selections.items()
    ]
    return report.agg(array(*kpi_structs).alias("rows")).select(inline("rows"))


def kpi_cube(report: DataFrame) -> DataFrame:
    """Compute the KPIs by business unit and region, with subtotals and a grand total.

    ``all_units`` and ``all_regions`` distinguish total rows from groups with a null unit or region.
    """
    entity_count, *sum_aggs = kpi_aggregates()
    metrics = [
        entity_count,
        expr("count_if(risk_trend_direction = 'Improving') AS improving"),
        expr("count_if(risk_trend_direction = 'Deteriorating') AS deteriorating"),
        *sum_aggs,
        sum_or_zero("amber_findings_count").alias("amber_findings"),
    ]
    grouped = report.groupingSets(
        [DIMENSIONS, ["business_unit"], ["region"]], *DIMENSIONS
    ).agg(
        expr("grouping(business_unit) = 1 AS all_units"),
        expr("grouping(region) = 1 AS all_regions"),
        *metrics,
    )
    # Computed separately because Spark's cube() returns no grand total row for empty input.
    grand_total = report.agg(
        expr("true AS all_units"), expr("true AS all_regions"), *metrics
    )
    cube = union_all([grouped, grand_total], fill_missing=True)
    flag_cols = ["all_units", "all_regions"]
    return cube.select(*flag_cols, *cube.drop(*flag_cols).columns)


def rank_by_risk_change(report: DataFrame) -> DataFrame:
    """Rank entities by three-month risk score change, most improved first and nulls last."""
    risk_changes = report.select(
        "entity_id", "entity_name", "risk_score_change_3m", "risk_trend_direction"
    )
    ranked = with_rank(risk_changes, "risk_score_change_3m", "change_rank")
    # The secondary sort keys let Spark spread a large group of tied rows across partitions.
    return ranked.orderBy("change_rank", "entity_id", "entity_name")
