"""Exact Jaccard similarity self-join on word shingles, and clustering of the resulting near-duplicates.

A set of n shingles can only reach similarity t with sets that overlap it in at least T = ceil(t n) shingles.
These are found by T-occurrence search (:mod:`auditlake.llm.divide_skip`). The preceding steps decide which
texts are indexed together, and introduce no false negatives:

1. Exact duplicates are collapsed into one text with a count.
2. Texts with more than n - T shingles that occur in no other text cannot match and are pruned. Counting
   shingles in a fixed fraction of the hash space is enough to rule out most of a corpus.
3. Prefix filtering: the remaining texts' shingles are sorted by document frequency. Two matching texts share
   one of their n - T + 1 rarest shingles. Each text is assigned to a *block* for each of those shingles,
   identified by the first text that contains it.
4. In a large block, texts that are all very close to one reference text are guaranteed to match each other
   (:mod:`auditlake.llm.cliques`), so they are only compared with texts outside that clique.
5. Large blocks are split into buckets (the ``lane`` column), and each pair of buckets forms a *tile* of
   bounded size. A pair of texts is counted only in the first block they share.

Tasks return one row per text rather than one per pair. Processing m near-duplicates of one text, k of them
outside the clique, takes O(m (k + 1)) work, distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from auditlake.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    find_run_starts,
    chunk_text_batches,
)
from auditlake.llm.cliques import find_cliques
from auditlake.llm.divide_skip import InvertedIndex
from auditlake.llm.expressions import text_or_empty
from auditlake.llm.hashing import LOWER_CASE_TABLE, hash_skipgrams, hash_words, mix64
from auditlake.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    MAX_DOC_ID,
    doc_id,
    document_key,
    get_shuffle_partitions,
    materialize,
    pack_row_struct,
)
from auditlake.operators.graphs import connected_components
from auditlake.operators.joins import skew_aware_join, prefilter_by_keys

TEXTS_PER_BUCKET = 400
#: Target number of shingles per bucket, and per task's inverted index.
_SHINGLES_PER_BUCKET = 1 << 18

_SKETCH_SCHEMA = (
    "doc_id long, doc long, variant long, digest long, size long, counted array<long>"
)


def link_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    lane_texts: int = TEXTS_PER_BUCKET,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per input row.

    Each text is represented by the set of 64-bit hashes of its ``shingle_words``-word shingles, with ASCII
    letters lowercased. A shorter text forms a single shingle. Two rows are linked if the Jaccard similarity
    of their sets is greater than or equal to ``similarity``. ``component_id`` is the smallest id in the
    row's connected component, and ``n_links`` is the number of other rows it is directly linked to.

    Null texts and texts without words are never linked, and long texts are not truncated. Duplicate rows are
    linked like any other exact duplicates. Rows with a null id are linked too, but ``component_id`` is null
    only if the component has no other id. Other columns are ignored, and empty input gives an empty result.
    ``lane_texts``, the target number of texts per bucket, only affects how the work is distributed.
    """
    return _assign_components(
        documents, shingle_words, similarity, lane_texts
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        f"nullif(head.doc, {MAX_DOC_ID}) AS component_id",
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one row per component found by :func:`link_near_duplicates`, with all columns unchanged.

    The row with the smallest id is kept, with ties broken by text hash. Among rows with the same id and
    text, an arbitrary one is kept.
    """
    assignments = _assign_components(
        documents, shingle_words, similarity, TEXTS_PER_BUCKET
    )
    representatives = (
        assignments.where(struct(*DOCUMENT_KEY_COLUMNS) == col("head"))
        .select(*DOCUMENT_KEY_COLUMNS)
        .distinct()
    )
    rows = documents.select(pack_row_struct(), *document_key()).dropDuplicates(
        list(DOCUMENT_KEY_COLUMNS)
    )
    return rows.join(representatives, list(DOCUMENT_KEY_COLUMNS), "semi").select(
        "row.*"
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, similarity: float, lane_texts: int
) -> DataFrame:
    """Return each row's key, ``size``, ``n_links`` and the key of its component's representative (``head``)."""
    threshold = Fraction(similarity).limit_denominator(10**6)
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The similarity must be above 0 and at most 1, and a shingle at least one word."
        )
    keyed_docs = documents.select(
        doc_id(), *document_key(), text_or_empty().alias("text")
    )
    sketches = materialize(
        keyed_docs.mapInArrow(
            partial(_compute_sketches, shingle_words, threshold), _SKETCH_SCHEMA
        )
    )
    texts = _select_candidate_texts(keyed_docs, sketches, threshold)
    blocks = _assign_blocks(texts, shingle_words, threshold)
    cliques = find_cliques(
        _get_skewed_block_sets(texts, blocks, shingle_words, lane_texts), threshold
    )
    matches = materialize(
        _search(
            texts,
            _assign_member_buckets(blocks, cliques, lane_texts),
            shingle_words,
            threshold,
        )
    ).union(cliques)

    components = connected_components(matches.selectExpr("node AS a", "root AS b"))
    linked = skew_aware_join(
        texts.drop("text"),
        matches.groupBy("node").agg(F.sum("links").alias("links")),
        "node",
    )
    linked = skew_aware_join(linked, components, "node", how="left")
    linked = materialize(linked.withColumn("component", coalesce("component", "node")))
    representatives = linked.groupBy("component").agg(
        F.min(struct(*DOCUMENT_KEY_COLUMNS)).alias("head")
    )
    linked = skew_aware_join(linked, representatives, "component").select(
        "variant", "digest", "head", "links"
    )

    # Each row counts as one link for its exact duplicates, and may be their representative.
    exact_links = sketches.where("size > 0").select(
        "variant",
        "digest",
        struct(*DOCUMENT_KEY_COLUMNS).alias("head"),
        expr("1L AS links"),
    )
    by_text = exact_links.union(linked).groupBy("variant", "digest")
    by_text = by_text.agg(F.min("head").alias("head"), F.sum("links").alias("links"))
    return skew_aware_join(
        sketches.drop("counted"), by_text, "variant", "digest", how="left"
    ).withColumns(
        {
            "head": coalesce("head", struct(*DOCUMENT_KEY_COLUMNS)),
            "n_links": expr("coalesce(links - 1, 0)"),
        }
    )


def _min_required_overlap(threshold: Fraction) -> Column:
    """Return the minimum overlap a text with ``size`` shingles needs for a match: ceil(threshold * size)."""
    return expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )


def _hash_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as parallel arrays of row indices (ascending) and hashes."""
    hashes, offsets = hash_words(texts, LOWER_CASE_TABLE)
    shingles = hash_skipgrams(hashes, range(shingle_words))
    shingle_sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if start < end < start + shingle_words:
            shingle_sets.append(
                hash_skipgrams(hashes[start:end], range(shingle_words))[:1]
            )
        else:
            shingle_sets.append(
                np.sort(shingles[start : max(end - shingle_words + 1, start)])
            )
    rows = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )
    shingles = np.concatenate(shingle_sets)
    distinct_indices = find_run_starts(rows, shingles)
    return rows[distinct_indices], shingles[distinct_indices]


def _compute_sketches(
    shingle_words: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's shingle set ``size``, set ``digest`` and hash-sampled shingles (``counted``)."""
    # Sample 1.5x the fraction of unique shingles that a matching text can have, plus a margin for short texts.
    sample_fraction = min((1 - threshold) * Fraction(3, 2) + Fraction(1, 20), 1)
    for chunk in chunk_text_batches(batches):
        rows, shingles = _hash_shingle_sets(chunk["text"], shingle_words)
        digests = np.zeros(chunk.num_rows, np.uint64)
        np.add.at(digests, rows, shingles)
        is_sampled = shingles <= np.uint64(int(sample_fraction * (2**64 - 1)))
        offsets = lengths_to_offsets(
            np.bincount(rows[is_sampled], minlength=chunk.num_rows)
        )
        sketches = {
            "digest": digests.view(np.int64),
            "size": np.bincount(rows, minlength=chunk.num_rows),
            "counted": to_list_array(shingles[is_sampled].view(np.int64), offsets),
        }
        yield pa.record_batch(
            {name: chunk[name] for name in ("doc_id", *DOCUMENT_KEY_COLUMNS)} | sketches
        )


def _select_candidate_texts(
    keyed_docs: DataFrame, sketches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct texts that may have a match, each with a ``node`` id and a row count (``copies``)."""
    unique_shingle_counts = (
        sketches.select("variant", explode("counted").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("variant").alias("variant"), F.max("variant").alias("other"))
        .where("variant = other")
        .groupBy("variant")
        .agg(count("*").alias("own"))
    )
    distinct_texts = sketches.where("size > 0").groupBy("variant", "digest", "size")
    distinct_texts = distinct_texts.agg(
        F.min("doc").alias("doc"), count("*").alias("copies")
    )
    # If two texts collide on the variant hash, their counts are merged and can't be used for pruning.
    has_hash_collision = count("*").over(Window.partitionBy("variant")) > 1
    candidates = materialize(
        distinct_texts.join(unique_shingle_counts, "variant", "left")
        .withColumn(
            "open",
            has_hash_collision
            | (
                coalesce("own", lit(0))
                <= col("size") - _min_required_overlap(threshold)
            ),
        )
        .where("open")
        .drop("open", "own")
    )
    texts = (
        prefilter_by_keys(keyed_docs.drop("doc_id"), candidates, *DOCUMENT_KEY_COLUMNS)
        .dropDuplicates(list(DOCUMENT_KEY_COLUMNS))
        .join(candidates, list(DOCUMENT_KEY_COLUMNS))
    )
    return materialize(texts.withColumn("node", monotonically_increasing_id()))


def _to_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the ``text`` column with an array of its distinct ``shingles``."""

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            rows, shingles = _hash_shingle_sets(chunk["text"], shingle_words)
            shingle_sets = to_list_array(
                shingles.view(np.int64),
                lengths_to_offsets(np.bincount(rows, minlength=chunk.num_rows)),
            )
            yield chunk.drop_columns("text").append_column("shingles", shingle_sets)

    return texts.mapInArrow(
        with_shingles, f"{texts.drop('text').schema.toDDL()}, shingles array<long>"
    )


def _assign_blocks(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per ``node`` and ``block``, with the node's ``size`` and its ``earlier`` blocks."""
    shingle_sets = _to_shingle_sets(texts.select("node", "size", "text"), shingle_words)
    postings = shingle_sets.select("node", "size", explode("shingles").alias("shingle"))
    doc_frequencies = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("block")
    )
    frequency_desc_window = Window.partitionBy("node").orderBy(
        desc("holders"), desc("block")
    )
    preceding_blocks_window = (
        Window.partitionBy("node")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialize(
        skew_aware_join(
            postings,
            doc_frequencies.where("holders > 1").hint("shuffle_hash"),
            "shingle",
        )
        .groupBy("node", "size", "holders", "block")
        .count()
        .withColumn(
            "is_rare",
            F.sum("count").over(frequency_desc_window)
            >= _min_required_overlap(threshold),
        )
        .where("is_rare")
        .select("node", "size", "block")
        .distinct()
        .withColumn("earlier", collect_list("block").over(preceding_blocks_window))
    )


def _aggregate_block_sizes(blocks: DataFrame, *keys: str) -> DataFrame:
    return blocks.groupBy(*keys).agg(
        count("*").alias("members"), F.sum("size").alias("shingles")
    )


def _required_bucket_count(
    lane_texts: int, members: Column, shingles: Column
) -> Column:
    """Return the number of buckets needed for the given text and shingle counts."""
    return least(
        F.ceil(greatest(members / lane_texts, shingles / _SHINGLES_PER_BUCKET)), members
    )


def _get_skewed_block_sets(
    texts: DataFrame, blocks: DataFrame, shingle_words: int, lane_texts: int
) -> DataFrame:
    """Return the shingle sets of texts in multi-bucket blocks, with each text's largest such block as ``group``."""
    skewed_blocks = _aggregate_block_sizes(blocks, "block").where(
        _required_bucket_count(lane_texts, col("members"), col("shingles")) > 1
    )
    groups = (
        skew_aware_join(blocks, skewed_blocks, "block")
        .groupBy("node")
        .agg(expr("max(struct(members, block)).block AS group"))
    )
    return materialize(
        _to_shingle_sets(
            skew_aware_join(texts.select("node", "copies", "text"), groups, "node"),
            shingle_words,
        )
    )


def _assign_member_buckets(
    blocks: DataFrame, cliques: DataFrame, lane_texts: int
) -> DataFrame:
    """Assign each block member a bucket (``lane``), to be compared with buckets 0 to ``partners`` - 1.

    A clique is treated as a block that precedes all others. Members with the same first earlier block form
    a subgroup (``party``) whose pairs are already handled in that block. If the largest subgroup needs
    multiple buckets, it is assigned the last ones, which are not compared with each other.
    """
    tagged_members = (
        skew_aware_join(
            blocks,
            cliques.selectExpr("node", "-1 - root AS clique"),
            "node",
            how="left",
        )
        .withColumn("earlier", array_compact(array_prepend("earlier", col("clique"))))
        .withColumn("party", get("earlier", 0))
    )
    bucket_count = partial(_required_bucket_count, lane_texts)
    size_columns = ("members", "shingles")
    large_subgroup = when(
        isnotnull("party") & (bucket_count(*map(col, size_columns)) > 1),
        struct(*size_columns, "party"),
    )
    subgroup_sizes = [coalesce(f"largest.{name}", lit(0)) for name in size_columns]
    remaining_sizes = [
        col(name) - subgroup_size
        for name, subgroup_size in zip(size_columns, subgroup_sizes)
    ]
    bucket_layouts = (
        _aggregate_block_sizes(tagged_members, "block", "party")
        .groupBy("block")
        .agg(
            *[F.sum(name).alias(name) for name in size_columns],
            F.max(large_subgroup).alias("largest"),
        )
        .withColumns(
            {
                "open_lanes": bucket_count(*remaining_sizes),
                "settled_lanes": bucket_count(*subgroup_sizes),
            }
        )
        .where("members > 1 AND open_lanes > 0")
        .selectExpr("block", "largest.party AS settled", "open_lanes", "settled_lanes")
    )
    bucket_expr = "if(party = settled, open_lanes + pmod(xxhash64(node), settled_lanes), pmod(xxhash64(node), open_lanes))"
    partner_count_expr = "open_lanes + if(party = settled, 0, settled_lanes)"
    members = skew_aware_join(tagged_members, bucket_layouts, "block").withColumns(
        {"lane": expr(bucket_expr), "partners": expr(partner_count_expr)}
    )
    return materialize(
        members.select("block", "node", "size", "earlier", "lane", "partners")
    )


def _search(
    texts: DataFrame, members: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Search all tiles, returning each matched ``node`` with a connected ``root`` and its ``links`` count per tile."""
    total_shingles = members.agg(expr("sum(size * partners)")).first()[0] or 0
    num_tasks = max(
        ceil(total_shingles / _SHINGLES_PER_BUCKET), get_shuffle_partitions(texts)
    )

    def search_tiles(tiles: pa.Table) -> pa.Table:
        sorted_tiles = tiles.sort_by(
            [("tile", "ascending"), ("lane", "ascending")]
        ).combine_chunks()
        return _search_tiles(sorted_tiles.to_batches()[0], shingle_words, threshold)

    return (
        skew_aware_join(members, texts.select("node", "copies", "text"), "node")
        .withColumn("partner", expr("explode(sequence(0L, partners - 1))"))
        .withColumn(
            "tile",
            xxhash64("block", least("lane", "partner"), greatest("lane", "partner")),
        )
        .selectExpr(
            f"pmod(tile, {num_tasks}) AS task",
            "tile",
            "lane",
            "partner",
            "node",
            "copies",
            "earlier",
            "text",
        )
        .repartition(get_shuffle_partitions(texts), "task")
        .groupBy("task")
        .applyInArrow(search_tiles, "node long, root long, links long")
    )


def _search_tiles(
    tiles: pa.RecordBatch, shingle_words: int, threshold: Fraction
) -> pa.Table:
    """Match each row against the preceding rows of its tile, or only the lower bucket in a two-bucket tile."""
    tile_ids, buckets, partner_buckets = (
        tiles[name].to_numpy() for name in ("tile", "lane", "partner")
    )
    nodes = tiles["node"].to_numpy()
    copy_counts = tiles["copies"].to_numpy()
    earlier_blocks = [frozenset(blocks) for blocks in tiles["earlier"].to_pylist()]
    rows, shingles = _hash_shingle_sets(tiles["text"], shingle_words)
    index = InvertedIndex(rows, mix64(shingles + tile_ids.view(np.uint64)[rows]))
    sizes = np.bincount(rows)
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)

    tile_start = bucket_start = 0
    for row in range(1, len(nodes)):
        if tile_ids[row] != tile_ids[row - 1]:
            tile_start = bucket_start = row
        elif buckets[row] != buckets[row - 1]:
            bucket_start = row
        candidate_rows = range(
            tile_start, row if buckets[row] == partner_buckets[row] else bucket_start
        )
        if all(earlier_blocks[row] & earlier_blocks[other] for other in candidate_rows):
            continue
        matches, overlaps = index.search(
            row, ceil(threshold * int(sizes[row])), candidate_rows
        )
        union_sizes = sizes[row] + sizes[matches] - overlaps
        matches = matches[
            threshold.denominator * overlaps >= threshold.numerator * union_sizes
        ]
        if matches := [
            other
            for other in matches.tolist()
            if earlier_blocks[row].isdisjoint(earlier_blocks[other])
        ]:
            link_counts[row] += copy_counts[matches].sum()
            link_counts[matches] += copy_counts[row]
            preceding_roots = roots[tile_start:row]
            preceding_roots[np.isin(preceding_roots, roots[matches])] = roots[row] = (
                roots[matches].min()
            )
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )
