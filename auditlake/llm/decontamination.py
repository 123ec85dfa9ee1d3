"""Detect training documents that contain a benchmark passage, allowing for word substitutions.

A document is contaminated if any window of 16 consecutive words matches a benchmark item in at least 13
positions. A substitution breaks every contiguous n-gram that spans it, so both sides are hashed with spaced
seeds: masks that skip some positions. Candidates are joined on the seed hash, then verified by comparing
their context words.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    zip_with,
)

from auditlake.llm.batches import to_list_array, chunk_text_batches
from auditlake.llm.expressions import (
    project_struct_once,
    let,
    make_struct,
    text_or_empty,
)
from auditlake.llm.hashing import ALPHANUMERIC_TABLE, hash_skipgrams, hash_words
from auditlake.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    doc_id,
    document_key,
    materialize,
    pack_row_struct,
)
from auditlake.operators.joins import skew_aware_join

WINDOW, SUBSTITUTIONS = 16, 3
#: Items shorter than the window are matched in full, with proportionally fewer substitutions allowed.
#: Below this length, a match is indistinguishable from chance.
MIN_WORDS = 8
#: For any placement of the allowed substitutions, at least one mask avoids them all, so no overlap is missed.
SEED_MASKS = ("110111", "11001011")

#: The Bloom filter that prunes most training seeds before the join takes 8 MiB regardless of benchmark size.
#: A benchmark with many millions of words saturates it, which enlarges the join but doesn't affect results.
_BLOOM_FILTER_CELLS = 1 << 20
_HITS_PER_BATCH = 1 << 15


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return overlapping ``doc_id`` and ``item_id`` pairs, with the maximum ``matched_words`` in any window."""
    doc_ids_df = documents.select(doc_id(), *document_key()).distinct()
    return skew_aware_join(
        _compute_overlaps(documents, benchmark), doc_ids_df, *DOCUMENT_KEY_COLUMNS
    ).select("doc_id", "item_id", "matched_words")


def flag_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the matched item count ``n_items`` for each input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns; items with the same id, including null, count
    as one. Null, empty or too-short texts on either side never match, and long texts are searched in full.
    Rows with a null or duplicate id are each evaluated on their own text. Other columns are ignored. Empty
    input produces an empty result, and an empty benchmark flags nothing.
    """
    item_counts_df = (
        _compute_overlaps(documents, benchmark)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(count("*").alias("n_items"))
    )
    return skew_aware_join(
        documents.select(doc_id(), *document_key()),
        item_counts_df,
        *DOCUMENT_KEY_COLUMNS,
        how="left",
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the rows not flagged by :func:`flag_contaminated`, with all columns unchanged."""
    keyed_df = documents.select(pack_row_struct(), *document_key())
    return skew_aware_join(
        keyed_df,
        _compute_overlaps(documents, benchmark).select(*DOCUMENT_KEY_COLUMNS),
        *DOCUMENT_KEY_COLUMNS,
        how="anti",
    ).select("row.*")


def _compute_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    benchmark_seeds_df = _explode_seeds(
        benchmark.select("item_id", text_or_empty().alias("text")), None
    )
    window_size = least("n_words", lit(WINDOW))
    min_matches = window_size - floor(window_size * SUBSTITUTIONS / WINDOW)
    benchmark_seeds_df = benchmark_seeds_df.where(col("n_words") >= MIN_WORDS)
    benchmark_seeds_df = materialize(
        benchmark_seeds_df.select(
            "item_id",
            "seed",
            col("around").alias("expected"),
            min_matches.alias("needed"),
        ).distinct()
    )

    training_seeds_df = _explode_seeds(
        documents.select(*document_key(), text_or_empty().alias("text")),
        _build_seed_bloom_filter(benchmark_seeds_df),
    )
    candidates_df = skew_aware_join(
        training_seeds_df, benchmark_seeds_df, "seed"
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        "item_id",
        "needed",
        project_struct_once(make_struct(matched=_max_matched_words())),
    )
    return materialize(
        candidates_df.where("matched >= needed")
        .groupBy(*DOCUMENT_KEY_COLUMNS, "item_id")
        .agg(F.max("matched").alias("matched_words"))
    )


def _max_matched_words() -> Column:
    """Return the maximum number of matching words in any window of a seed hit's context."""
    match_flags = zip_with(
        "around", "expected", lambda word, expected: (word == expected) & (word != 0)
    )
    match_bitmask = aggregate(
        match_flags,
        lit(0).cast("long"),
        lambda acc, is_match: 2 * acc + is_match.cast("long"),
    )
    window_masks = [
        (2**WINDOW - 1) << shift
        for shift in range(WINDOW - min(map(len, SEED_MASKS)) + 1)
    ]
    return let(
        match_bitmask,
        lambda bits: greatest(
            *[bit_count(bits.bitwiseAND(mask)) for mask in window_masks]
        ),
    )


def _build_seed_bloom_filter(seeds_df: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter in which each seed sets three bits of one 64-bit cell."""
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (32, 40, 48)
    )
    nonzero_cells = seeds_df.groupBy(
        expr(f"seed & {_BLOOM_FILTER_CELLS - 1}").alias("cell")
    ).agg(expr(f"bit_or({bitmask_sql}) AS bits"))
    nonzero_cells = nonzero_cells.toArrow()
    bloom_filter = np.zeros(_BLOOM_FILTER_CELLS, np.int64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return seeds_df.sparkSession.sparkContext.broadcast(bloom_filter)


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    cells = bloom_filter.take(seeds & (_BLOOM_FILTER_CELLS - 1))
    indices = np.flatnonzero(cells)
    for shift in (32, 40, 48):
        indices = indices[cells[indices] >> (seeds[indices] >> shift & 63) & 1 == 1]
    return indices


def _explode_seeds(df: DataFrame, wanted: Broadcast | None) -> DataFrame:
    """Explode ``text`` into one row per ``seed``, with its context word hashes (``around``) and ``n_words``.

    ``wanted`` is an optional broadcast Bloom filter used to prefilter the seeds.
    """
    schema = (
        f"{df.drop('text').schema.toDDL()}, n_words long, seed long, around array<int>"
    )
    return df.mapInArrow(partial(_emit_seeds, wanted), schema)


def _emit_seeds(
    wanted: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        hashes, bounds = hash_words(chunk["text"], ALPHANUMERIC_TABLE)
        passthrough = chunk.drop_columns("text")
        for mask_index, mask in enumerate(SEED_MASKS):
            seeds = hash_skipgrams(
                hashes, [offset for offset, bit in enumerate(mask) if bit == "1"]
            )
            seeds = (seeds + np.uint64(mask_index)).view(np.int64)
            candidates = (
                np.arange(len(seeds))
                if wanted is None
                else _probe_bloom_filter(wanted.value, seeds)
            )
            for batch_start in range(0, len(candidates), _HITS_PER_BATCH):
                starts = candidates[batch_start : batch_start + _HITS_PER_BATCH]
                rows = np.searchsorted(bounds, starts, "right") - 1
                context = _get_context_hashes(
                    hashes, starts, bounds[rows], bounds[rows + 1], len(mask)
                )
                # Deduplicate hits within each text, since repeated passages produce identical ones.
                _, unique_indices = np.unique(
                    np.column_stack([rows, context]), axis=0, return_index=True
                )
                valid_indices = unique_indices[
                    (starts + len(mask) <= bounds[rows + 1])[unique_indices]
                ]
                seed_columns = {
                    "n_words": np.diff(bounds)[rows[valid_indices]],
                    "seed": seeds[starts[valid_indices]],
                    "around": to_list_array(
                        context[valid_indices].ravel(),
                        np.arange(len(valid_indices) + 1) * context.shape[1],
                    ),
                }
                yield pa.record_batch(
                    dict(
                        zip(
                            passthrough.schema.names,
                            passthrough.take(rows[valid_indices]).columns,
                        )
                    )
                    | seed_columns
                )


def _get_context_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
    seed_span: int,
) -> np.ndarray:
    """Return odd 32-bit hashes of the words in all windows containing each seed, zero-padded outside its text."""
    positions = starts[:, None] + np.arange(seed_span - WINDOW, WINDOW)
    in_bounds = (positions >= text_starts[:, None]) & (positions < text_ends[:, None])
    return (hashes.take(positions, mode="clip").astype(np.int32) | 1) * in_bounds
