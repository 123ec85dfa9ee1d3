"""Risk trends by business unit, over past month-ends, and against peers.

``assessments`` are weighted by ``copies``, as returned by ``Register.assessments``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lit,
)

from auditlake.functions.dates import CURRENT, THREE_MONTHS_AGO, Period, in_period
from auditlake.functions.scores import is_high_score, trend_direction
from auditlake.operators.copies import COPIES_COLUMN
from auditlake.operators.grouping import group_by_high_cardinality
from auditlake.operators.joins import skew_aware_join
from auditlake.operators.ranking import median_per_group, top_n_per_group
from auditlake.plans.risk_report import (
    distinct_entity_ids,
    merge_period_sums,
    period_sum_aggregates,
    trend_metrics,
)
from auditlake.sources.scratch import materialise
from auditlake.sources.warehouse import Warehouse

TREND_HISTORY_TABLE = "risk_trend_history"
_QUARTERLY_PERIODS = ["3m"]
_CHANGE_COLUMNS = ("business_unit", "entity_id", "risk_score_change_3m")


def build_heatmap(
    entities: DataFrame, assessments: DataFrame, as_of: date
) -> DataFrame:
    """Compute the current mean score and its three-month trend per business unit and risk category."""
    entity_totals = assessments.groupBy("entity_id", "risk_category").agg(
        F.sum(COPIES_COLUMN).alias("assessments"),
        bool_or(is_high_score()).alias("ever_high"),
        *period_sum_aggregates(as_of, _QUARTERLY_PERIODS),
    )
    entity_units = entities.select("entity_id", "business_unit").distinct()
    unit_totals = (
        skew_aware_join(entity_totals, entity_units, "entity_id")
        .groupBy("business_unit", "risk_category")
        .agg(
            F.sum("assessments").alias("assessments"),
            count("*").alias("entities"),
            count_if("ever_high").alias("high_risk_entities"),
            *merge_period_sums(_QUARTERLY_PERIODS),
        )
    )
    return _with_trend(
        unit_totals,
        "business_unit",
        "risk_category",
        "assessments",
        "entities",
        "high_risk_entities",
    )


def get_month_ends(as_of: date, months: int = 12) -> list[date]:
    """Return the last ``months`` month-ends on or before ``as_of``, oldest first."""
    dates = [_previous_month_end(as_of + timedelta(days=1))]
    while len(dates) < months:
        dates.insert(0, _previous_month_end(dates[0]))
    return dates


def _previous_month_end(day: date) -> date:
    return day.replace(day=1) - timedelta(days=1)


def build_trend_history(
    entities: DataFrame, assessments: DataFrame, dates: Sequence[date], first_date: date
) -> DataFrame:
    """Compute each entity's point-in-time trend for the given month-ends, excluding later assessments.

    ``previous_direction`` is the previous month's trend, or null if that month-end is before
    ``first_date``. It is always recomputed, so a date's rows don't depend on which other dates are run.
    """
    previous_dates = map(_previous_month_end, dates)
    required_dates = sorted(
        {*dates, *(day for day in previous_dates if day >= first_date)}
    )
    exploded_dates = explode(lit(required_dates))
    reporting_date = col("reporting_date")
    in_range = (
        assessments.where(
            col("assessment_date").between(
                required_dates[0] - timedelta(THREE_MONTHS_AGO.oldest),
                required_dates[-1],
            )
        )
        .withColumn("reporting_date", exploded_dates)
        .where(
            in_period(
                "assessment_date", reporting_date, Period(THREE_MONTHS_AGO.oldest, 0)
            )
        )
    )
    keys = ["entity_id", "reporting_date"]
    sums = group_by_high_cardinality(in_range, *keys).agg(
        *period_sum_aggregates(reporting_date, _QUARTERLY_PERIODS)
    )
    date_spine = distinct_entity_ids(entities).withColumn(
        "reporting_date", exploded_dates
    )
    previous_direction = lag("risk_trend_direction").over(
        Window.partitionBy("entity_id").orderBy(reporting_date)
    )
    return (
        _with_trend(date_spine.join(sums, keys, "left"), *keys)
        .withColumn("previous_direction", previous_direction)
        .where(reporting_date.isin(*dates))
    )


def store_trend_history(history: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite only the ``reporting_date`` partitions present in ``history`` and return the full table."""
    return warehouse.replace_partitions(history, TREND_HISTORY_TABLE, "reporting_date")


def _with_trend(sums: DataFrame, *passthrough_columns: str) -> DataFrame:
    metrics = trend_metrics(_QUARTERLY_PERIODS)
    trends = sums.withColumns(metrics).select(*passthrough_columns, *metrics)
    return trends.withColumn(
        "risk_trend_direction", trend_direction("risk_score_change_3m")
    )


def build_watch_list(
    report: DataFrame, assessments: DataFrame, as_of: date, limit: int = 10
) -> DataFrame:
    """Return each business unit's fastest-deteriorating entities, including ties, with their worst current risk."""
    changes = report.where("risk_trend_direction = 'Deteriorating'").select(
        *_CHANGE_COLUMNS
    )
    order_by = [desc("risk_score_change_3m")]
    top_entities = materialise(
        top_n_per_group(
            changes.distinct(),
            ["business_unit"],
            order_by,
            limit,
            "watch_rank",
            ties=True,
        )
    )
    worst_risks = (
        skew_aware_join(assessments, top_entities, "entity_id", how="semi")
        .where(in_period("assessment_date", as_of, CURRENT))
        .where("risk_id IS NOT NULL AND risk_score IS NOT NULL")
        .groupBy("entity_id")
        .agg(
            expr("min(struct(-risk_score, risk_id)).risk_id AS worst_risk_id"),
            F.max("risk_score").alias("worst_risk_score"),
        )
    )
    top_entities = top_entities.select(
        "business_unit", "entity_id", "watch_rank", "risk_score_change_3m"
    )
    return skew_aware_join(top_entities, worst_risks, "entity_id", how="left")


def flag_peer_outliers(report: DataFrame, deviations: int = 3) -> DataFrame:
    """Flag three-month changes more than ``deviations`` median absolute deviations from their unit's median.

    Changes are scaled to whole hundredths of a point, so the medians are multiples of 0.25 and the
    floating-point comparison is exact.
    """
    changes = (
        report.where("risk_score_change_3m IS NOT NULL")
        .select(*_CHANGE_COLUMNS)
        .distinct()
    )
    changes = materialise(changes).withColumn(
        "change", expr("rint(risk_score_change_3m * 100)")
    )

    keys = ["business_unit"]
    centred = skew_aware_join(
        changes,
        median_per_group(changes, keys, "change", "median"),
        *keys,
        match_nulls=True,
    )
    centred = materialise(centred.withColumn("deviation", expr("abs(change - median)")))
    peer_counts = changes.groupBy(*keys).agg(count("*").alias("peers"))
    peer_stats = materialise(
        skew_aware_join(
            peer_counts,
            median_per_group(centred, keys, "deviation", "mad"),
            *keys,
            match_nulls=True,
        )
    )
    return skew_aware_join(centred, peer_stats, *keys, match_nulls=True).selectExpr(
        *_CHANGE_COLUMNS,
        "peers",
        "median / 100 AS peer_median",
        "mad / 100 AS peer_mad",
        f"deviation > {deviations:d} * mad AS is_outlier",
    )
