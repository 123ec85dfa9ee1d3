"""Analytics on the entity-risk graph. ``assessments`` rows are weighted by the ``copies`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from auditlake.functions.dates import quarter_start
from auditlake.functions.scores import is_high_score
from auditlake.operators.copies import COPIES_COLUMN
from auditlake.operators.graphs import bipartite_page_rank
from auditlake.operators.overlaps import count_cooccurrences
from auditlake.plans.silver import filter_not_null
from auditlake.sources.scratch import materialise

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def estimate_risk_reach(assessments: DataFrame) -> DataFrame:
    """Estimate the distinct entity count for each risk, per quarter and over all time.

    The all-time row has a null ``quarter_start``. It merges the quarterly HyperLogLog sketches, so the
    assessments are scanned only once.
    """
    quarterly_sketches = (
        filter_not_null(assessments, ["entity_id", "risk_id", "assessment_date"])
        .groupBy("risk_id", quarter_start("assessment_date").alias("quarter"))
        .agg(
            F.sum(COPIES_COLUMN).alias("assessments"),
            # Hash the ID first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("entity_id"), HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return (
        quarterly_sketches.withColumn(
            "quarter_start", expr("explode(array(quarter, NULL))")
        )
        .groupBy("risk_id", "quarter_start")
        .agg(
            F.sum("assessments").alias("assessments"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("entities_estimate"),
        )
    )


def compute_risk_cooccurrence(
    assessments: DataFrame, min_entities: int = 5
) -> DataFrame:
    """Return the risk pairs that co-occur in at least ``min_entities`` entities, with their lift."""
    entity_risks = filter_not_null(assessments, ["entity_id", "risk_id"])
    entity_risks = materialise(
        entity_risks.selectExpr("entity_id AS holder", "risk_id AS item").distinct()
    )
    pairs = count_cooccurrences(entity_risks, min_entities)
    return pairs.toDF(
        "risk_a", "risk_b", "entities_both", "entities_a", "entities_b", "lift"
    )


def compute_systemic_rank(
    assessments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for entities and risks, weighting edges by high-scoring assessment count."""
    edges = (
        filter_not_null(assessments.where(is_high_score()), ["entity_id", "risk_id"])
        .groupBy(col("entity_id").alias("entity"), col("risk_id").alias("risk"))
        .agg(F.sum(COPIES_COLUMN).alias("weight"))
    )
    ranks = bipartite_page_rank(edges, ("risk", "entity"), iterations, damping)
    return ranks.toDF("node_type", "node_id", "neighbours", "centrality")
