"""Tests that compare the generic DataFrame operators with naive reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, lead, lit, struct

from auditlake.operators import graphs
from auditlake.operators.copies import join_weighted, collapse_duplicates
from auditlake.operators.joins import join_as_of, skew_aware_join
from auditlake.operators.ordered import OrderedGroups
from auditlake.operators.overlaps import count_cooccurrences
from auditlake.operators.ranking import max_row_per_group, top_n_per_group, with_rank
from tests.registers import make_df, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_aware_join_matches_builtin_join(spark, how):
    left_df = make_df(
        spark, "key string, a int", [("x", 1), ("x", 2), ("", 3), (None, 4), ("y", 5)]
    )
    right_df = make_df(
        spark, "key string, b int", [("x", 1), ("x", 2), (None, 3), ("z", 4)]
    )
    assert collect_sorted_rows(
        skew_aware_join(left_df, right_df, "key", how=how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_null_safe_join_distinguishes_null_from_empty_string(spark):
    left_df = make_df(spark, "key string, a int", [("", 1), (None, 2)])
    right_df = make_df(spark, "key string, b int", [(None, 3)])
    assert collect_sorted_rows(
        skew_aware_join(left_df, right_df, "key", match_nulls=True)
    ) == [(None, 2, 3)]


def test_weighted_join_multiplies_duplicate_counts_without_expanding_rows(spark):
    weighted_df = collapse_duplicates(
        spark.range(10**6).select(lit("same").alias("key"))
    )
    assert collect_sorted_rows(join_weighted(weighted_df, weighted_df, "key")) == [
        ("same", 10**12)
    ]


def test_as_of_join_matches_latest_row_on_or_before_date(spark):
    def jan(day):
        return date(2024, 1, day)

    history = [("a", jan(2), 1), ("a", jan(5), None), ("c", jan(1), 3)]
    left_rows = [
        ("a", jan(1)),
        ("a", jan(2)),
        ("a", jan(4)),
        ("a", jan(4)),
        ("a", jan(9)),
    ]
    joined_df = join_as_of(
        make_df(
            spark, "key string, day date", [*left_rows, ("a", None), ("b", jan(9))]
        ),
        make_df(spark, "key string, since date, value int", history),
        ["key"],
        "day",
        "since",
    )
    assert collect_sorted_rows(joined_df) == [
        ("a", None, None, None),
        ("a", jan(1), None, None),
        ("a", jan(2), jan(2), 1),
        ("a", jan(4), jan(2), 1),
        ("a", jan(4), jan(2), 1),
        ("a", jan(9), jan(5), None),
        ("b", jan(9), None, None),
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_groups_match_builtin_window_functions(spark, keys):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"key-{rng.randrange(300)}"]),
            datetime(2025, 1, 1) + timedelta(microseconds=rng.randrange(50_000)),
            row_id,
            rng.choice([None, 1, 2]),
        )
        for row_id in range(4000)
    ]
    df = make_df(spark, "key string, at timestamp_ntz, id long, value int", rows)
    groups = OrderedGroups.of(df, keys, ["at", "id"])
    assert groups.is_cut is not None

    # This filter empties entire slices, so lag and lead must skip over them.
    predicate = "extract(SECOND FROM at) NOT BETWEEN 0.01 AND 0.03"
    groups = (
        groups.where(predicate)
        .with_previous("before", "value")
        .with_next("after", "value")
    )
    window = Window.partitionBy(*keys).orderBy("at", "id")
    expected_df = df.where(predicate).select(
        "*",
        lag(struct("value")).over(window).cast("string"),
        lead(struct("value")).over(window).cast("string"),
        F.sum("id").over(window),
    )
    actual_df = groups.with_running_total("total", "id").rows()
    actual_df = actual_df.withColumns(
        {name: col(name).cast("string") for name in ("before", "after")}
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_only_skewed_groups_are_split_into_even_slices(spark):
    df = spark.range(60_000).selectExpr("id", "IF(id % 3 = 0, -1, id div 10) AS key")
    slice_sizes_df = (
        OrderedGroups.of(df, ["key"], ["id"]).sliced.groupBy("key", "_slice").count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 12
    assert collect_sorted_rows(
        slice_sizes_df.groupBy("key").count().where("count > 1"), "key"
    ) == [(-1,)]


def test_max_row_per_group_returns_one_complete_row_and_orders_nulls_lowest(spark):
    rows = [
        ("a", "z", None),
        ("a", None, 2),
        ("a", "y", 1),
        ("b", "x", None),
        ("b", "y", None),
    ]
    df = make_df(spark, "key string, other string, by int", rows)
    assert collect_sorted_rows(max_row_per_group(df, ["key"], ["by"])) == [
        ("a", None, 2),
        ("b", "y", None),
    ]


def test_with_rank_gives_ties_equal_rank_and_orders_nulls_last(spark):
    df = make_df(spark, "value double", [[None], [2.0], [-1.0], [2.0], [None], [3.0]])
    expected = [(None, 5), (None, 5), (-1.0, 1), (2.0, 2), (2.0, 2), (3.0, 4)]
    assert collect_sorted_rows(with_rank(df, "value", "rank")) == expected


def test_top_n_per_group_optionally_includes_ties(spark):
    df = make_df(
        spark, "key string, value int", [("a", 1), ("a", 2), ("a", 2), ("a", 3)]
    )
    assert top_n_per_group(df, ["key"], ["value"], 2, "rank").count() == 2
    assert top_n_per_group(df, ["key"], ["value"], 2, "rank", ties=True).count() == 3


def test_find_roots_resolves_deep_chains_within_each_group(spark):
    edges = [("long", node, node - 1) for node in range(1, 70)] + [
        ("short", 5, 4),
        ("short", 6, 4),
    ]
    roots_df = graphs.find_roots(
        make_df(spark, "chain string, node int, parent int", edges), ["chain"]
    )
    expected = [("long", node, 0, node) for node in range(1, 70)]
    assert collect_sorted_rows(roots_df) == [
        *expected,
        ("short", 5, 4, 1),
        ("short", 6, 4, 1),
    ]


def compute_shortest_path_lengths(edges):
    """Return the shortest path length for each reachable pair of distinct nodes, using breadth-first search."""
    distances, frontier, depth = {}, set(edges), 1
    while frontier := {
        pair for pair in frontier if pair not in distances and pair[0] != pair[1]
    }:
        distances |= dict.fromkeys(frontier, depth)
        frontier = {
            (start, dst) for start, end in frontier for src, dst in edges if src == end
        }
        depth += 1
    return distances


def test_connected_components_of_random_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 130)),
        (200, 200),
    ]
    components_df = graphs.connected_components(make_df(spark, "a int, b int", edges))
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 130), 150]
    ]
    assert collect_sorted_rows(components_df) == expected


def test_shortest_paths_with_cycles_and_shortcuts(spark):
    edges = [(node, (node + 1) % 40) for node in range(40)] + [
        (3, 9),
        (3, 9),
        (20, 5),
        (7, 7),
    ]
    paths_df = graphs.shortest_paths(make_df(spark, "source int, target int", edges))
    assert collect_sorted_rows(paths_df) == sorted(
        (*pair, distance)
        for pair, distance in compute_shortest_path_lengths(edges).items()
    )


@pytest.mark.parametrize("iterations", [0, 1, 5])
def test_page_rank_matches_power_iteration(spark, iterations):
    edges = [("a", "x", 3), ("a", "y", 1), ("b", "y", 2), ("c", "y", 1), ("d", "z", 5)]
    directed_edges = [*edges, *((dst, src, weight) for src, dst, weight in edges)]
    weighted_degree = Counter(
        src for src, _, weight in directed_edges for _ in range(weight)
    )
    ranks = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(iterations):
        ranks = {
            node: 0.15 / len(ranks)
            + 0.85
            * sum(
                ranks[src] * weight / weighted_degree[src]
                for src, dst, weight in directed_edges
                if dst == node
            )
            for node in ranks
        }
    edges_df = make_df(spark, "one string, other string, weight long", edges)
    actual_df = graphs.bipartite_page_rank(edges_df, ("one", "other"), iterations, 0.85)
    assert dict(collect_sorted_rows(actual_df, "node", "rank")) == pytest.approx(ranks)


@pytest.mark.parametrize("blocks", [{}, {"items_per_tile": 7, "holders_per_shard": 20}])
def test_cooccurrence_counts_do_not_depend_on_block_size(spark, blocks):
    rng = random.Random(3)
    items = [f"item-{i}" for i in range(25)]
    items_by_holder = {
        f"holder-{i}": rng.sample(items, rng.randint(1, 8)) for i in range(60)
    }
    items_by_holder["has-all"] = items
    pair_counts = Counter(
        pair
        for holder_items in items_by_holder.values()
        for pair in combinations(sorted(holder_items), 2)
    )
    rows = [
        (holder, item)
        for holder, holder_items in items_by_holder.items()
        for item in holder_items
    ]
    actual_df = count_cooccurrences(
        make_df(spark, "holder string, item string", rows), 3, **blocks
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 3
    )
    assert collect_sorted_rows(actual_df, "item_a", "item_b", "shared") == expected


@pytest.mark.parametrize("count", [1, 50])
def test_trailing_window_spans_multiple_slices(spark, count):
    df = make_df(
        spark,
        "key string, n int",
        [(None if n % 10 else f"small-{n % 70}", n) for n in range(500)],
    )
    groups = OrderedGroups.of(df, ["key"], ["n"])
    assert groups.is_cut is not None
    expected_col = collect_list(struct("n")).over(
        Window.partitionBy("key").orderBy("n").rowsBetween(-count, -1)
    )
    assert collect_sorted_rows(
        groups.with_recent("recent", count, "n").rows()
    ) == collect_sorted_rows(df.withColumn("recent", expected_col))
