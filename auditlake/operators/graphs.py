"""Graph algorithms implemented as iterative joins.

Each iteration is materialised to shared storage, which truncates query plans and survives executor
loss. Neighbours are always aggregated rather than collected into lists, so high-degree nodes are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit

from auditlake.operators.joins import with_join_hint, skew_aware_join, union_all
from auditlake.sources.scratch import materialise

ITERATIONS_PER_CHECKPOINT = 4


def find_roots(links: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Follow ``parent`` links to find each ``node``'s ``root`` and ``depth``.

    Each node must have at most one parent per group of ``within`` columns, and there must be no
    cycles. Uses pointer jumping: each iteration doubles the distance covered and sets aside the
    resolved nodes. ``links`` is read twice.
    """
    pending = links.selectExpr(
        *within, "node", "parent AS root", "1L AS depth", "false AS done"
    )
    resolved: list[DataFrame] = []
    while not (resolved and pending.isEmpty()):
        next_hops = union_all([*resolved, pending]).selectExpr(
            *within, "node AS root", "struct(root, depth, done) AS onward"
        )
        updated = skew_aware_join(
            pending, next_hops, *within, "root", how="left"
        ).selectExpr(
            *within,
            "node",
            "coalesce(onward.root, root) AS root",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(onward.done, true) AS done",
        )
        updated = materialise(updated)
        resolved.append(updated.where("done"))
        pending = updated.where("NOT done")
    return union_all(resolved).drop("done")


def aggregate_subtrees(nodes: DataFrame, amount_columns: Sequence[str]) -> DataFrame:
    """Sum ``amount_columns`` over each ``node`` and its descendants, and compute the subtree's ``height``.

    The input has one row per node, and ``parent`` must be null or another node. Results are undefined for
    nodes flagged ``on_cycle``. In each iteration, every node sends its partial totals to the ancestor
    ``stride`` levels up and the stride doubles, so the state never exceeds one row per node.
    """
    state = materialise(
        nodes.selectExpr("node", "parent AS ancestor", *amount_columns, "0L AS height")
    )
    aggregations = [F.max("ancestor"), *map(F.sum, amount_columns), F.max("height")]
    stride, prev_num_receivers = 1, None
    # The number of receiving nodes decreases each iteration until only nodes on cycles remain.
    while (num_receivers := state.agg(count_distinct("ancestor")).first()[0]) not in (
        0,
        prev_num_receivers,
    ):
        senders = state.where("ancestor IS NOT NULL")
        messages = senders.selectExpr(
            "ancestor AS node", *amount_columns, f"height + {stride} AS height"
        )
        next_ancestors = skew_aware_join(
            senders,
            senders.selectExpr("node AS ancestor", "ancestor AS next"),
            "ancestor",
        )
        parts = [
            next_ancestors.selectExpr("node", "next AS ancestor"),
            state.drop("ancestor"),
            messages,
        ]
        state = materialise(
            union_all(parts, fill_missing=True)
            .groupBy("node")
            .agg(*aggregations)
            .toDF(*state.columns)
        )
        stride = 2 * stride
        prev_num_receivers = num_receivers
    cycle_nodes = state.selectExpr("ancestor AS node", "true AS on_cycle").distinct()
    return skew_aware_join(
        state.drop("ancestor"), cycle_nodes, "node", how="left"
    ).fillna({"on_cycle": False})


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, given undirected edges ``(a, b)``.

    The minimum nodes themselves are omitted from the result. Each iteration links every node to its
    smallest neighbour, if smaller than itself, and contracts the resulting trees to their roots. This
    repeats on the remaining edges for a logarithmic number of iterations, regardless of path length.
    """
    components = edges.selectExpr("a AS node", "b AS component").where("false")
    while True:
        edges = edges.where("a != b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        edges = materialise(edges.distinct())
        if edges.isEmpty():
            return components
        links = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("parent"))
        roots = find_roots(links).select("node", "root")
        components = _replace_with_root(components, "component", roots).union(roots)
        edges = _replace_with_root(_replace_with_root(edges, "a", roots), "b", roots)


def _replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    df = skew_aware_join(
        df, roots.withColumnRenamed("node", column), column, how="left"
    )
    return df.withColumn(column, coalesce("root", column)).drop("root")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest ``distance`` from each ``source`` to every other reachable ``target``.

    Cycles are allowed. Once all paths up to a given length are known, those of exactly that length
    are extended by every known path, which doubles the length covered in each iteration.
    """
    paths = edges.where("source != target").selectExpr(
        "source", "target", "1L AS distance"
    )
    frontier = paths = materialise(paths.distinct())
    length = 1
    while not frontier.isEmpty():
        suffixes = paths.withColumnRenamed("source", "via")
        extended = (
            skew_aware_join(
                frontier.selectExpr("source", "target AS via"), suffixes, "via"
            )
            .where("source != target")
            .groupBy("source", "target")
            .agg((F.min("distance") + length).alias("distance"))
        )
        new_paths = materialise(extended.join(paths, ["source", "target"], "anti"))
        paths = paths.union(new_paths)
        length *= 2
        frontier = new_paths.where(col("distance") == length)
    return paths


def bipartite_page_rank(
    edges: DataFrame, sides: tuple[str, str], iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank over the distinct undirected edges of a bipartite graph.

    ``edges`` has one column per side and a ``weight``. The result has each node's ``side``,
    ``node``, number of ``neighbours`` and ``rank``.

    A side's ranks depend only on the other side's ranks from the previous iteration. Propagating two
    consecutive iterations together, alternating between sides, therefore takes one pass over the
    edges per iteration instead of the two needed to update both sides. A side with few nodes is
    broadcast; the edges and a large side never are.
    """
    edges = materialise(edges)
    nodes = union_all(
        edges.groupBy(lit(side).alias("side"), col(side).alias("node")).agg(
            count("*").alias("neighbours"), F.sum("weight").alias("strength")
        )
        for side in sides
    )
    nodes = materialise(nodes)
    node_counts = dict(nodes.groupBy("side").count().collect())
    initial_rank = 1 / max(sum(node_counts.values()), 1)

    rank_updates = {
        name: (1 - damping) * initial_rank + damping * expr(f"sum({name} * weight)")
        for name in ("earlier", "later")
    }
    sender, receiver = sides
    ranks = nodes.where(col("side") == sender)
    ranks = ranks.withColumns(
        {"earlier": lit(initial_rank), "later": lit(initial_rank)}
    )
    # After n passes, the sender's "later" column holds the ranks of iteration n and "earlier" those of n - 1.
    for iteration in range(iterations + 1):
        if iteration == iterations or (
            iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0
        ):
            ranks = materialise(ranks)
        sender_ranks = ranks
        contributions = sender_ranks.selectExpr(
            f"node AS {sender}",
            "earlier / strength AS earlier",
            "later / strength AS later",
        )
        ranks = (
            skew_aware_join(
                edges, with_join_hint(contributions, node_counts.get(sender)), sender
            )
            .groupBy(lit(receiver).alias("side"), col(receiver).alias("node"))
            .agg(
                expr("count(*) AS neighbours"),
                expr("sum(weight) AS strength"),
                (rank_updates["earlier"] if iteration else lit(initial_rank)).alias(
                    "earlier"
                ),
                rank_updates["later"].alias("later"),
            )
        )
        sender, receiver = receiver, sender
    return sender_ranks.selectExpr("side", "node", "neighbours", "later AS rank").union(
        ranks.selectExpr("side", "node", "neighbours", "earlier AS rank")
    )
