"""Gold report of each entity's risk trend over time."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    when,
    zeroifnull,
)

from auditlake.functions import dates
from auditlake.functions.columns import sum_or_zero
from auditlake.functions.scores import (
    HIGH_SCORE,
    ScoreSum,
    is_high_score,
    score_change,
    trend_direction,
)
from auditlake.operators.copies import COPIES_COLUMN
from auditlake.operators.grouping import group_by_high_cardinality
from auditlake.operators.joins import with_join_hint, skew_aware_join, union_all
from auditlake.operators.ranking import max_row_per_group
from auditlake.plans.assessments import (
    assessments_by_audit,
    collapse_duplicate_findings,
    with_entities,
)
from auditlake.plans.register import Register
from auditlake.plans.silver import REQUIRED_IDS, filter_not_null

RISK_REPORT = "gold_entity_risk_evolution"
ENTITY_COLUMNS = ("entity_id", "entity_name", "business_unit", "region", "entity_type")
# The only finding columns that the report requires.
FINDING_COUNT_COLUMNS = (
    "finding_id",
    "audit_id",
    "finding_status",
    "finding_rag_status",
)

# Lookback periods to compare with the current period, keyed by the label used in column names.
LOOKBACK_PERIODS = {
    "3m": dates.THREE_MONTHS_AGO,
    "6m": dates.SIX_MONTHS_AGO,
    "12m": dates.TWELVE_MONTHS_AGO,
}
CURRENT_SUM = ScoreSum("current")
PAST_SUMS = {label: ScoreSum(f"past_{label}") for label in LOOKBACK_PERIODS}

_IS_AMBER = "finding_rag_status = 'Amber'"
_IS_OPEN = "finding_status = 'Open'"
_FLAG_BITS = {"is_high": 1, "is_amber": 2, "is_open": 4}


def entity_risk_evolution(register: Register) -> DataFrame:
    """Return one row per entity with mean scores by period, score changes, counts, latest audit and trend.

    Risk counts are null for entities without assessments; finding counts are 0 for those without findings.
    """
    flags = _pack_flags(is_amber=expr(_IS_AMBER), is_open=expr(_IS_OPEN))
    # Each join below filters on its own keys. Filtering on both here lets the joins reuse one scan and shuffle.
    findings = collapse_duplicate_findings(
        filter_not_null(register.findings, REQUIRED_IDS).select(*REQUIRED_IDS, flags),
        "flags",
    )
    assessment_columns = ("risk_id", "risk_score", "assessment_date", "flags")
    pruned_risks = [
        _prune_assessments(risks, register.as_of)
        for risks in (register.audit_risks, register.finding_risks)
    ]
    assessments = assessments_by_audit(findings, *pruned_risks, assessment_columns)
    # Only Amber and Open findings are counted. Spark would push a filter on flags alone down into a second scan.
    flagged_findings = findings.where(col("flags") * col(COPIES_COLUMN) != 0)
    # The id keeps a skewed audit's identical assessments distinct until they are redistributed. It isn't shuffled.
    assessments = assessments.withColumnRenamed("finding_id", "assessed_finding_id")
    # Union assessments and findings so they share the join and aggregation. Each row has a risk or a finding.
    facts = with_entities(
        union_all([assessments, flagged_findings], fill_missing=True), register.audits
    )
    partial_aggregates = group_by_high_cardinality(
        facts, "entity_id", "risk_id", "finding_id"
    ).agg(
        *period_sum_aggregates(register.as_of, LOOKBACK_PERIODS),
        *[
            expr(f"(bit_or(flags) & {bit}) > 0 AS {name}")
            for name, bit in _FLAG_BITS.items()
        ],
    )
    is_assessed = bool_or(isnull("finding_id"))
    metrics = partial_aggregates.groupBy("entity_id").agg(
        *merge_period_sums(LOOKBACK_PERIODS),
        when(is_assessed, count("risk_id")).alias("total_risks"),
        when(is_assessed, expr("count(risk_id) FILTER (WHERE is_high)")).alias(
            "high_risk_count"
        ),
        *_flag_counts(),
    )
    return assemble_report(
        register, metrics.withColumns(trend_metrics(LOOKBACK_PERIODS))
    )


def _pack_flags(**conditions: Column) -> Column:
    """Pack boolean conditions into a ``flags`` bitmask to reduce shuffle size. Null is treated as false."""
    return sum(
        when(condition, _FLAG_BITS[name]).otherwise(0)
        for name, condition in conditions.items()
    ).alias("flags")


def _prune_assessments(risks: DataFrame, as_of: date) -> DataFrame:
    """Add ``flags``, and null out the score and date of assessments outside all reporting periods."""
    period_conditions = [
        dates.in_period("assessment_date", as_of, period)
        for period in (dates.CURRENT, *LOOKBACK_PERIODS.values())
    ]
    pruned_columns = {
        name: when(greatest(*period_conditions), col(name))
        for name in ("risk_score", "assessment_date")
    }
    return risks.withColumns(
        {"flags": _pack_flags(is_high=is_high_score()), **pruned_columns}
    )


def assemble_report(register: Register, *metric_dfs: DataFrame) -> DataFrame:
    """Build the report by joining a register's entities to their risk metrics and finding counts.

    All metrics are aggregated to one row per entity before joining, so no join fans out.
    """
    metrics = get_latest_audits(register.audits)
    for metric_df in metric_dfs:
        metrics = metrics.join(with_join_hint(metric_df), "entity_id", "left")
    return attach_risk_metrics(register.entities, metrics).select(
        *ENTITY_COLUMNS,
        *trend_metrics(LOOKBACK_PERIODS),
        "total_risks",
        "high_risk_count",
        zeroifnull("amber_findings_count").alias("amber_findings_count"),
        zeroifnull("open_findings_count").alias("open_findings_count"),
        "latest_audit_rating",
        "latest_audit_end_date",
        trend_direction("risk_score_change_3m").alias("risk_trend_direction"),
        lit(register.as_of).alias("reporting_date"),
    )


def attach_risk_metrics(entities: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join metrics onto all distinct entities, including inactive ones."""
    return (
        entities.select(*ENTITY_COLUMNS)
        .distinct()
        .join(with_join_hint(metrics), "entity_id", "left")
    )


def aggregate_risk_totals(
    assessments: DataFrame, as_of: date, threshold: float = HIGH_SCORE
) -> DataFrame:
    """Aggregate period sums and all-time assessment and high-score counts per entity and risk.

    All measures are additive, so totals can be updated incrementally by addition or subtraction.
    """
    return group_by_high_cardinality(assessments, "entity_id", "risk_id").agg(
        *period_sum_aggregates(as_of, LOOKBACK_PERIODS),
        F.sum(COPIES_COLUMN).alias("assessments"),
        sum_or_zero(COPIES_COLUMN, is_high_score(threshold=threshold)).alias(
            "high_scores"
        ),
    )


def compute_risk_metrics(risk_totals: DataFrame) -> DataFrame:
    """Compute period means, score changes, and distinct risk and high-risk counts per entity."""
    entity_metrics = risk_totals.groupBy("entity_id").agg(
        *merge_period_sums(LOOKBACK_PERIODS),
        expr("count(risk_id) AS total_risks"),
        expr("count(risk_id) FILTER (WHERE high_scores > 0) AS high_risk_count"),
    )
    trend_columns = trend_metrics(LOOKBACK_PERIODS)
    entity_metrics = entity_metrics.withColumns(trend_columns)
    return entity_metrics.select(
        "entity_id", *trend_columns, "total_risks", "high_risk_count"
    )


def period_sum_aggregates(
    as_of: date | Column, lookbacks: Iterable[str]
) -> list[Column]:
    """Return aggregate expressions that sum weighted assessments for the current and lookback periods."""
    past_periods = {PAST_SUMS[label]: LOOKBACK_PERIODS[label] for label in lookbacks}
    return [
        column
        for score_sum, period in {CURRENT_SUM: dates.CURRENT, **past_periods}.items()
        for column in score_sum.add_up(
            COPIES_COLUMN, dates.in_period("assessment_date", as_of, period)
        )
    ]


def merge_period_sums(lookbacks: Iterable[str]) -> list[Column]:
    """Return aggregate expressions that merge partial sums from :func:`period_sum_aggregates`."""
    score_sums = [CURRENT_SUM, *(PAST_SUMS[label] for label in lookbacks)]
    return [column for score_sum in score_sums for column in score_sum.merge()]


def trend_metrics(lookbacks: Iterable[str]) -> dict[str, Column]:
    """Derive the current mean and each lookback's mean and change from the period sums, keyed by column name."""
    metrics = {"risk_score_avg_current": CURRENT_SUM.mean()}
    for label in lookbacks:
        metrics |= _lookback_metrics(label)
    return metrics


@cache
def _lookback_metrics(label: str) -> dict[str, Column]:
    return {
        f"risk_score_avg_{label}_ago": PAST_SUMS[label].mean(),
        f"risk_score_change_{label}": score_change(CURRENT_SUM, PAST_SUMS[label]),
    }


def entity_findings(findings: DataFrame, audits: DataFrame) -> DataFrame:
    """Join each finding row to every distinct entity associated with its audit."""
    audit_entities = (
        audits.where("entity_id IS NOT NULL").select("audit_id", "entity_id").distinct()
    )
    return skew_aware_join(findings, with_join_hint(audit_entities), "audit_id")


def finding_counts(findings_by_entity: DataFrame, *extra_keys: str) -> DataFrame:
    """Count distinct findings per entity: total, Amber, and Open (excluding In Progress)."""
    group_keys = ["entity_id", *extra_keys]
    per_finding = findings_by_entity.groupBy(*group_keys, "finding_id").agg(
        *_finding_flags()
    )
    return per_finding.groupBy(*group_keys).agg(
        count("*").alias("findings_count"), *_flag_counts()
    )


def _finding_flags() -> list[Column]:
    return [
        expr(f"bool_or({_IS_AMBER}) AS is_amber"),
        expr(f"bool_or({_IS_OPEN}) AS is_open"),
    ]


def _flag_counts() -> list[Column]:
    return [
        expr("count_if(is_amber) AS amber_findings_count"),
        expr("count_if(is_open) AS open_findings_count"),
    ]


def get_latest_audits(audits: DataFrame) -> DataFrame:
    """Return the audit with the latest end date for each audited entity, regardless of status.

    A null end date is treated as the earliest. Ties are broken by the greatest audit id, and then
    by the greatest rating.
    """
    audits = audits.selectExpr(
        "entity_id",
        "audit_id AS latest_audit_id",
        "audit_rating AS latest_audit_rating",
        "actual_end_date AS latest_audit_end_date",
    )
    return max_row_per_group(audits, ["entity_id"], ["latest_audit_end_date"])


def attach_latest_audit(entities: DataFrame, audits: DataFrame) -> DataFrame:
    """Left join each registered entity to its latest audit, leaving nulls if it was never audited."""
    return distinct_entity_ids(entities).join(
        get_latest_audits(audits), "entity_id", "left"
    )


def distinct_entity_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null entity ids in a DataFrame."""
    return df.where("entity_id IS NOT NULL").select("entity_id").distinct()
