"""Item co-occurrence counts, computed without enumerating each holder's item pairs."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
)

from auditlake.operators.joins import skew_aware_join
from auditlake.sources.scratch import materialise


def count_cooccurrences(
    holdings: DataFrame,
    min_count: int = 1,
    items_per_tile: int = 1024,
    holders_per_shard: int = 8192,
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` with at least ``min_count`` ``shared`` holders.

    ``holdings`` must have distinct rows with non-null string columns ``holder`` and ``item``, and is
    scanned several times. ``holders_a`` and ``holders_b`` are each item's total holder count, and
    ``lift`` is the ratio of observed co-occurrences to those expected by chance.

    The counts are the product of the holder-by-item matrix with its transpose. Holders are hashed
    into shards and items into tiles, so each task multiplies a block of bounded size regardless of
    item or holder skew. Spark then sums the partial counts from all blocks.
    """
    item_counts = holdings.groupBy("item").agg(count("*").alias("holders"))
    item_counts = materialise(item_counts.where(col("holders") >= min_count))
    num_tiles = max(ceil(item_counts.count() / items_per_tile), 1)
    num_holders = holdings.agg(count_distinct("holder")).first()[0]
    num_shards = max(ceil(num_holders / holders_per_shard), 1)

    # Nested so that it is pickled by value and executors don't need this package installed.
    def multiply_block(key: tuple, block: pa.Table) -> pa.Table:
        _, low_tile, high_tile = (part.as_py() for part in key)
        encoded_holders = block["holder"].combine_chunks().dictionary_encode()
        encoded_items = block["item"].combine_chunks().dictionary_encode()
        matrix = np.zeros(
            (len(encoded_holders.dictionary), len(encoded_items.dictionary)),
            dtype=np.float32,
        )
        matrix[encoded_holders.indices.to_numpy(), encoded_items.indices.to_numpy()] = 1
        low_items, high_items = (
            np.unique(
                encoded_items.indices.to_numpy()[block["tile"].to_numpy() == tile]
            )
            for tile in (low_tile, high_tile)
        )
        counts = matrix[:, low_items].T @ matrix[:, high_items]
        row_idx, col_idx = np.nonzero(
            np.triu(counts, 1) if low_tile == high_tile else counts
        )
        return pa.table(
            {
                "one": encoded_items.dictionary.take(low_items[row_idx]),
                "other": encoded_items.dictionary.take(high_items[col_idx]),
                "shared": counts[row_idx, col_idx].astype(np.int64),
            }
        )

    bucketed = skew_aware_join(holdings, item_counts, "item", how="semi").selectExpr(
        "holder",
        "item",
        f"pmod(xxhash64(holder), {num_shards}) AS shard",
        f"pmod(xxhash64(item), {num_tiles}) AS tile",
    )
    pairs = (
        _replicate_to_partner_tiles(bucketed, num_tiles)
        .selectExpr(
            "*", "least(tile, partner) AS low", "greatest(tile, partner) AS high"
        )
        .groupBy("shard", "low", "high")
        .applyInArrow(multiply_block, "one string, other string, shared long")
        .groupBy(
            least("one", "other").alias("item_a"),
            greatest("one", "other").alias("item_b"),
        )
        .agg(F.sum("shared").alias("shared"))
        .where(col("shared") >= min_count)
    )
    pairs = skew_aware_join(pairs, item_counts.toDF("item_a", "holders_a"), "item_a")
    pairs = skew_aware_join(pairs, item_counts.toDF("item_b", "holders_b"), "item_b")
    return pairs.withColumn(
        "lift", expr(f"shared * {num_holders}D / (double(holders_a) * holders_b)")
    )


def _replicate_to_partner_tiles(bucketed: DataFrame, num_tiles: int) -> DataFrame:
    """Replicate each row once per ``partner`` tile in which its holder has an item."""
    if num_tiles == 1:
        return bucketed.withColumn("partner", col("tile"))
    holder_tiles = bucketed.groupBy("holder").agg(collect_set("tile").alias("partner"))
    return skew_aware_join(bucketed, holder_tiles, "holder").withColumn(
        "partner", explode("partner")
    )
