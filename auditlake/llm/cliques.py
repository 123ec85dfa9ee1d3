"""Detect cliques of near-duplicates without pairwise comparisons.

A group's *core* is the c shingles present in a majority of its sets. Suppose one set is missing a core shingles
and has x extra, and another is missing b and has y extra. Their intersection is at least c - a - b and their union
at most c + x + y, so their Jaccard similarity reaches t if (a + t x) + (b + t y) <= (1 - t) c. All sets that use at
most half of this budget therefore form a *clique*, whose edge count follows from its size.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    size,
)

from auditlake.llm.expressions import project_struct_once, make_struct
from auditlake.llm.tables import materialize
from auditlake.operators.joins import skew_aware_join


def find_cliques(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each clique ``node`` with the clique's minimum node (``root``) and its degree there (``links``).

    ``shingle_sets`` has one row per ``node``, with its ``group``, distinct ``shingles`` and duplicate count
    (``copies``). It is scanned three times. Any grouping yields valid cliques; a poor one only makes them
    smaller. The cost is linear in the number of shingles, regardless of group size.
    """
    shared_count = col("shared")
    core_size = size("core").cast("long")
    distance = threshold.denominator * (
        core_size - shared_count
    ) + threshold.numerator * (size("shingles") - shared_count)
    clique_members = materialize(
        skew_aware_join(shingle_sets, _compute_core_shingles(shingle_sets), "group")
        .select(
            "*",
            project_struct_once(
                make_struct(
                    shared=size(array_intersect("shingles", "core")).cast("long")
                )
            ),
        )
        .where(
            2 * distance <= (threshold.denominator - threshold.numerator) * core_size
        )
        .select("group", "node", "copies")
    )
    totals = clique_members.groupBy("group").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return materialize(
        skew_aware_join(clique_members, totals, "group").selectExpr(
            "node", "root", "total - copies AS links"
        )
    )


def _compute_core_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Compute each group's ``core``. Its shingles occur in over half the sets, so it is under twice their mean size."""
    shingle_counts = (
        shingle_sets.select("group", explode("shingles").alias("shingle"))
        .groupBy("group", "shingle")
        .count()
    )
    group_sizes = shingle_sets.groupBy("group").agg(count("*").alias("members"))
    majority_shingles = skew_aware_join(shingle_counts, group_sizes, "group").where(
        "2 * count > members"
    )
    return majority_shingles.groupBy("group").agg(collect_list("shingle").alias("core"))
