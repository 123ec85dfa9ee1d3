"""Suggest unassessed risks for an entity, based on the assessments of similar entities."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from auditlake.learning.clustering import assign_clusters
from auditlake.operators.joins import with_join_hint, skew_aware_join
from auditlake.operators.ordered import OrderedGroups
from auditlake.operators.ranking import top_n_per_group
from auditlake.plans.silver import filter_not_null
from auditlake.sources.scratch import materialise

_GLOBAL_PEER_GROUP = -1


def suggest_risks(
    assessments: DataFrame,
    cut_off: date,
    limit: int = 5,
    num_peer_groups: int = 32,
    seed: int = 0,
    num_features: int = 2**16,
) -> DataFrame:
    """For each entity assessed before ``cut_off``, return the top ``limit`` risks not assessed by then.

    Entities are clustered into peer groups by their assessed risks. Suggestions are ranked by
    popularity within the peer group, falling back to global popularity when those run out.
    ``assessed_later`` flags suggestions that were assessed on or after the cut-off. For clustering, risks
    are hashed into ``num_features`` features, which bounds the size of the feature vectors and the model.
    """
    is_before_cut_off = col("assessment_date") < cut_off
    entity_risks = materialise(
        filter_not_null(assessments, ["entity_id", "risk_id", "assessment_date"])
        .groupBy("entity_id", "risk_id")
        .agg(
            bool_or(is_before_cut_off).alias("in_history"),
            bool_or(~is_before_cut_off).alias("assessed_later"),
        )
    )
    history = entity_risks.where("in_history")
    memberships = _assign_peer_groups(history, num_peer_groups, seed, num_features)
    memberships = memberships.withColumn(
        "peers", explode(array("peers", lit(_GLOBAL_PEER_GROUP)))
    )

    popularity = skew_aware_join(
        history, with_join_hint(memberships), "entity_id"
    ).groupBy("peers", "risk_id")
    popularity = materialise(popularity.agg(expr("-count(*) AS rarity")))
    rankings = (
        OrderedGroups.of(popularity, ["peers"], ["rarity", "risk_id"])
        .with_position("place")
        .rows()
    )

    # For an entity with n assessed risks, the best unassessed ones are in the top n + limit of a ranking.
    candidate_ranks = memberships.withColumn(
        "place", expr(f"explode(sequence(1, risks + {limit:d}))")
    )
    candidates = (
        skew_aware_join(
            candidate_ranks,
            with_join_hint(rankings, popularity.count()),
            "peers",
            "place",
        )
        .groupBy("entity_id", "risk_id")
        .agg(
            expr(
                f"min(place) FILTER (WHERE peers != {_GLOBAL_PEER_GROUP}) AS place_among_peers"
            ),
            expr("min(place) AS place"),
        )
        .join(with_join_hint(entity_risks), ["entity_id", "risk_id"], "left")
        .where("in_history IS NOT TRUE")
    )
    order_by = [asc_nulls_last("place_among_peers"), "place"]
    return top_n_per_group(
        candidates, ["entity_id"], order_by, limit, "suggestion_rank"
    ).selectExpr(
        "entity_id",
        "suggestion_rank",
        "risk_id",
        "assessed_later IS TRUE AS assessed_later",
    )


def _assign_peer_groups(
    history: DataFrame, num_groups: int, seed: int, num_features: int
) -> DataFrame:
    """Return each entity's risk count (``risks``) and cluster (``peers``). IDF gives rare risks more weight."""
    hashed_risks = sort_array(collect_set(pmod(xxhash64("risk_id"), num_features)))
    profiles = history.groupBy("entity_id").agg(
        count("*").alias("risks"), hashed_risks.cast("array<string>").alias("held")
    )
    feature_stages = [
        CountVectorizer(inputCol="held", outputCol="flags"),
        IDF(inputCol="flags", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
    ]
    k_means = KMeans(k=num_groups, seed=seed, maxIter=10)
    clustered_df = assign_clusters(
        materialise(profiles), ["held"], feature_stages, k_means
    )
    return materialise(
        clustered_df.selectExpr("entity_id", "risks", "cluster AS peers")
    )
