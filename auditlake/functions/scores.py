"""Risk score parsing and deterministic, order-independent aggregation.

The last digits of a floating-point mean vary with partitioning, which can push a rounded change
across a trend threshold. Scores are therefore summed in fixed point, as integer millionths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    nanvl,
    nullifzero,
    raise_error,
    regexp_extract,
    rint,
    signum,
    typeof,
    when,
)

from auditlake.functions.columns import ColumnOrName, as_column, first_matching_label

# Valid score range, high-risk threshold, and the change a score must exceed to count as a trend.
LOWEST_SCORE = 1
HIGHEST_SCORE = 10
HIGH_SCORE = 8
TREND_THRESHOLD = 0.5

UNITS_PER_POINT = 1_000_000
DECIMAL_PATTERN = r"\A\p{Zs}*+([+-]?\d++(?:\.\d++)?)\p{Zs}*+\z"


def safe_score(column: ColumnOrName) -> Column:
    """Cast a number or plain decimal string to double. Anything else, such as '7,5' or NaN, becomes null."""
    from_text = regexp_extract(column, DECIMAL_PATTERN, 1).try_cast("double")
    from_number = nanvl(as_column(column).try_cast("double"), lit(None))
    return when(typeof(column) == "string", from_text).otherwise(from_number)


def is_high_score(
    score: ColumnOrName = "risk_score", threshold: float = HIGH_SCORE
) -> Column:
    """Check whether a score meets the high-risk threshold. Null scores return null."""
    return as_column(score) >= threshold


def is_valid_score(score: ColumnOrName = "risk_score") -> Column:
    """Check whether a score is within the valid range."""
    return as_column(score).between(LOWEST_SCORE, HIGHEST_SCORE)


def to_score_units(score: ColumnOrName = "risk_score") -> Column:
    """Convert a score to integer millionths. Scores over 24 digits can't be summed exactly and raise an error."""
    score = as_column(score)
    return coalesce(
        # Fast path for values that fit in a long.
        rint(score * UNITS_PER_POINT).try_cast("long").cast("decimal(30,0)"),
        (score.try_cast("decimal(30,6)") * UNITS_PER_POINT).cast("decimal(30,0)"),
        when(
            score.isNotNull(), raise_error("A risk score is too large to be added up.")
        ),
    )


@dataclass(frozen=True)
class ScoreSum:
    """An exact sum and count of scores, stored in two columns prefixed with ``name``."""

    name: str

    @property
    def units(self) -> str:
        """Name of the sum column, whose values are in millionths."""
        return f"{self.name}_units"

    @property
    def count(self) -> str:
        """Name of the count column, whose value is null if there are no scores."""
        return f"{self.name}_count"

    def add_up(self, weight: ColumnOrName, where: Column | None = None) -> list[Column]:
        """Return the sum and count aggregate expressions, weighting each row by ``weight``."""
        units = to_score_units()
        weight = as_column(weight)
        is_included = (
            isnotnull("risk_score")
            if where is None
            else where & isnotnull("risk_score")
        )
        return [
            F.sum(when(is_included, units * weight)).alias(self.units),
            F.sum(when(is_included, weight)).alias(self.count),
        ]

    def merge(self) -> list[Column]:
        """Return aggregate expressions that merge partial sums and counts across groups."""
        return [
            F.sum(self.units).alias(self.units),
            nullifzero(F.sum(self.count)).alias(self.count),
        ]

    def mean(self) -> Column:
        """Return the unrounded mean score, or null if there are no scores."""
        return col(self.units).cast("double") / (
            col(self.count) * float(UNITS_PER_POINT)
        )


def score_change(current: ScoreSum, past: ScoreSum) -> Column:
    """Return the current mean minus the past mean, rounded half away from zero to two decimals.

    The difference is kept as an exact fraction until rounding, so ties are always detected. The
    result is null if either mean is null.
    """
    current_count = col(current.count).cast("decimal(20,0)")
    past_count = col(past.count).cast("decimal(20,0)")
    numerator = col(current.units) * past_count - col(past.units) * current_count
    denominator = current_count * past_count * (UNITS_PER_POINT // 100)
    dividend = F.abs(numerator) * 2 + denominator
    divisor = denominator * 2
    hundredths = ((dividend - dividend % divisor) / divisor).cast("double")
    # Adding zero normalises -0.0 to 0.0.
    return hundredths * signum(numerator) / 100 + 0.0


def trend_direction(change: ColumnOrName, threshold: float = TREND_THRESHOLD) -> Column:
    """Label a change Improving or Deteriorating if its magnitude exceeds the threshold, otherwise Stable."""
    change = as_column(change)
    trend_conditions = {
        "Improving": change < -threshold,
        "Deteriorating": change > threshold,
    }
    return first_matching_label(trend_conditions, "Stable")
