"""Attribution of an entity's risk score change to its individual risks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, pmod, signum, zeroifnull

from auditlake.functions.columns import first_matching_label
from auditlake.functions.dates import CURRENT, THREE_MONTHS_AGO, Period, in_period
from auditlake.functions.scores import UNITS_PER_POINT, ScoreSum
from auditlake.operators.copies import row_weight
from auditlake.operators.joins import skew_aware_join
from auditlake.sources.scratch import materialise

_SCORE_SCALE_FACTOR = 10_000
_NOW = ScoreSum("now")
_BEFORE = ScoreSum("before")
_ENTITY_NOW = ScoreSum("entity_now")
_ENTITY_BEFORE = ScoreSum("entity_before")


def attribute_score_change_by_risk(assessments: DataFrame, as_of: date) -> DataFrame:
    """Compute each risk's ``contribution`` to its entity's three-month change in mean score.

    The baseline is the entity's mean score in the prior period. A risk's excess in a period is the sum of
    its scores' deviations from the baseline, divided by the entity's score count in that period. Its
    contribution is the current excess minus the prior excess. A new risk therefore raises the score only if
    it is above the baseline, and an entity's contributions sum to its change before rounding to four decimals.

    Entities must have scores in both periods to be included. Null ``risk_id`` values are grouped as one risk.
    """
    date_col = "assessment_date"
    weight = row_weight(assessments)
    scored = assessments.where("entity_id IS NOT NULL AND risk_score IS NOT NULL")
    risk_totals = materialise(
        scored.where(in_period(date_col, as_of, Period(THREE_MONTHS_AGO.oldest)))
        .groupBy("entity_id", "risk_id")
        .agg(
            *_NOW.add_up(weight, in_period(date_col, as_of, CURRENT)),
            *_BEFORE.add_up(weight, in_period(date_col, as_of, THREE_MONTHS_AGO)),
        )
    )
    entity_totals = risk_totals.groupBy("entity_id").agg(
        F.sum(_NOW.count).alias(_ENTITY_NOW.count),
        F.sum(_BEFORE.count).alias(_ENTITY_BEFORE.count),
        F.sum(_BEFORE.units).alias(_ENTITY_BEFORE.units),
    )
    driver_conditions = {"new": isnull(_BEFORE.count), "dropped": isnull(_NOW.count)}
    return skew_aware_join(risk_totals, entity_totals.dropna(), "entity_id").select(
        "entity_id",
        "risk_id",
        first_matching_label(driver_conditions, "reassessed").alias("driver_kind"),
        zeroifnull(_NOW.count).alias("assessments_current"),
        zeroifnull(_BEFORE.count).alias("assessments_3m_ago"),
        _compute_contribution().alias("contribution"),
    )


def _compute_contribution() -> Column:
    """Return the current excess minus the prior excess, rounded half away from zero in exact arithmetic.

    Both terms are scaled by the entity's prior count, which makes every rounding boundary an integer.
    Their quotients and remainders are then subtracted separately: with a common denominator, intermediate
    values would grow with the cube of the entity's score count and overflow for high-volume entities.
    """
    current_count = _to_decimal_or_zero(_ENTITY_NOW.count)
    prior_count = _to_decimal_or_zero(_ENTITY_BEFORE.count)

    def compute_excess(
        risk_sum: ScoreSum, entity_count: Column
    ) -> tuple[Column, Column]:
        scaled_deviation = _to_decimal_or_zero(
            risk_sum.units
        ) * prior_count - _to_decimal_or_zero(risk_sum.count) * _to_decimal_or_zero(
            _ENTITY_BEFORE.units
        )
        return _floor_divmod(scaled_deviation, entity_count)

    (current_quot, current_rem), (prior_quot, prior_rem) = compute_excess(
        _NOW, current_count
    ), compute_excess(_BEFORE, prior_count)
    quotient_diff = current_quot - prior_quot
    remainder_diff = current_rem * prior_count - prior_rem * current_count
    magnitude = F.abs(quotient_diff) - (
        signum(quotient_diff) * signum(remainder_diff) < 0
    ).cast("int")
    half_step = prior_count * (UNITS_PER_POINT // _SCORE_SCALE_FACTOR // 2)
    rounded_steps, _ = _floor_divmod(magnitude + half_step, half_step * 2)
    # Add zero to normalise -0.0 to 0.0.
    return (
        rounded_steps.cast("double") * signum(quotient_diff) / _SCORE_SCALE_FACTOR + 0.0
    )


def _to_decimal_or_zero(col_name: str) -> Column:
    return coalesce(col(col_name), lit(0)).cast("decimal(38,0)")


def _floor_divmod(dividend: Column, divisor: Column) -> tuple[Column, Column]:
    """Return the quotient and remainder of floor division."""
    remainder = pmod(dividend, divisor)
    return ((dividend - remainder) / divisor).cast("decimal(38,0)"), remainder
