"""Document scoring with a stupid-backoff n-gram language model (Brants et al., 2007) trained on a full corpus.

For each order, documents are exploded into hashed n-grams, which are aggregated into a hash-partitioned
count table and then joined with it. Word scores are summed per document. The model stays distributed and
is never collected.

Shuffling one Spark row per n-gram would move several times the size of the corpus. Instead, documents are
batched into *blocks* of a few megabytes, and each row holds the distinct n-grams of one block and partition
as packed binary columns. An n-gram is therefore sent to its partition once per block, regardless of its
frequency. Within a partition, it is identified by 48 bits of its hash.

The most frequent n-grams still occur in every block. To avoid skew, blocks are hashed into buckets (the
``lane`` column) that are aggregated and joined separately, so no task receives a row from every block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, try_divide

from auditlake.llm.batches import (
    to_binary_array,
    flatten_list_values,
    to_list_array,
    get_bytes_and_offsets,
    find_run_starts,
    chunk_text_batches,
)
from auditlake.llm.expressions import text_or_empty
from auditlake.llm.hashing import (
    LOWER_CASE_TABLE,
    HashedWords,
    hash_skipgrams,
    hash_words,
)
from auditlake.llm.tables import doc_id, get_shuffle_partitions, materialize
from auditlake.operators.joins import union_all

BLOCK_BYTES = 1 << 22
#: Upper bound on the average number of blocks per bucket.
BLOCKS_PER_BUCKET = 1 << 16
#: Upper bound on the average number of n-grams per count table partition.
NGRAMS_PER_PARTITION = 1 << 20

_BLOCK_SCHEMA = "doc_ids array<long>, bounds array<long>, vocabulary binary, words binary, n_words long"
_NGRAM_SCHEMA = "part long, block long, ngrams binary, counts binary"
_COUNT_SCHEMA = "part long, ngrams binary, counts binary"
_JOINED_SCHEMA = "block long, part long, counts binary"
_SCORE_SCHEMA = "doc_id long, n_words long, n_unknown long, log10_score double"


class _ModelConfig(NamedTuple):
    order: int
    backoff: float
    n_words: int
    partition_bits: int
    lanes: int
    #: Whether the scored documents are also the training data, which requires leave-one-out counts.
    leave_out: bool


def score_documents(
    documents: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
    lane_blocks: int = BLOCKS_PER_BUCKET,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unknown``, ``log10_score`` and ``perplexity`` per input row.

    The model is trained on all of ``training``. If that is omitted, each document is scored leave-one-out,
    using the counts of all other rows, since it would otherwise match all of its own n-grams.

    A word's score is the count of the longest observed n-gram ending in it, divided by the count of that
    n-gram's context and multiplied by ``backoff`` for each context word dropped. An out-of-vocabulary word
    backs off once more, to a count of one. N-grams never span documents, and ASCII letters are lowercased.

    Null texts and texts without words score 0 with null perplexity, and long texts are not truncated. Null
    and duplicate ids are passed through, and duplicate texts contribute to each other's counts. Other columns
    are ignored, and empty input gives an empty result. ``block_bytes`` and ``lane_blocks`` (blocks per
    bucket) only affect how the work is distributed.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be at least 1, and the backoff above 0 and at most 1."
        )
    blocks = _encode_blocks(documents, block_bytes)
    training_blocks = (
        blocks if training is None else _encode_blocks(training, block_bytes)
    )
    n_training_blocks, n_training_words = _count_blocks_and_words(training_blocks)
    n_scored_blocks, n_scored_words = (
        (n_training_blocks, n_training_words)
        if training is None
        else _count_blocks_and_words(blocks)
    )
    n_partitions = max(
        max(n_training_words, n_scored_words) // NGRAMS_PER_PARTITION,
        get_shuffle_partitions(documents),
    )
    n_buckets = max(n_training_blocks, n_scored_blocks) // lane_blocks + 1
    model = _ModelConfig(
        order,
        backoff,
        n_training_words,
        n_partitions.bit_length(),
        n_buckets,
        training is None,
    )

    joined_counts = union_all(
        materialize(_join_counts(blocks, training_blocks, model, size)).withColumn(
            "size", lit(size)
        )
        for size in range(1, order + 1)
    )
    scores = blocks.groupBy("block").cogroup(joined_counts.groupBy("block"))
    scores = scores.applyInArrow(
        lambda block, counts: _score_block(model, block, counts), _SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _encode_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Batch documents into blocks, dictionary-encoding their word hashes with a per-block vocabulary."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, size=block_bytes):
            hashes, offsets = hash_words(chunk["text"], LOWER_CASE_TABLE)
            words = pa.array(hashes).dictionary_encode()
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(chunk["doc_id"], [0, chunk.num_rows]),
                    "bounds": to_list_array(offsets, [0, len(offsets)]),
                    "vocabulary": [words.dictionary.to_numpy().tobytes()],
                    "words": [words.indices.to_numpy().tobytes()],
                    "n_words": [len(hashes)],
                }
            )

    blocks = documents.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        encode_batches, _BLOCK_SCHEMA
    )
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def _count_blocks_and_words(blocks: DataFrame) -> tuple[int, int]:
    """Return the block count and total word count."""
    return tuple(blocks.selectExpr("count(*)", "coalesce(sum(n_words), 0)").first())


def _join_counts(
    blocks: DataFrame, training_blocks: DataFrame, model: _ModelConfig, size: int
) -> DataFrame:
    """Return the training counts of each block's n-grams of length ``size``, one row per block and partition."""

    def explode_and_group(df: DataFrame) -> GroupedData:
        ngrams = df.mapInArrow(partial(_explode_ngrams, model, size), _NGRAM_SCHEMA)
        return ngrams.withColumn(
            "lane", expr(f"pmod(hash(block), {model.lanes})")
        ).groupBy("part", "lane")

    query_ngrams = explode_and_group(blocks)
    training_ngrams = (
        query_ngrams if model.leave_out else explode_and_group(training_blocks)
    )
    if model.lanes > 1:
        training_ngrams = training_ngrams.applyInArrow(
            lambda partition: _aggregate_ngram_counts(partition, 1), _COUNT_SCHEMA
        ).groupBy("part")
    # With leave-one-out scoring, singleton n-grams can be pruned because no other document contains them.
    count_table = training_ngrams.applyInArrow(
        lambda partition: _aggregate_ngram_counts(
            partition, 2 if model.leave_out else 1
        ),
        _COUNT_SCHEMA,
    )
    count_table = count_table.withColumn(
        "lane", expr(f"explode(sequence(0, {model.lanes - 1}))")
    )
    return query_ngrams.cogroup(count_table.groupBy("part", "lane")).applyInArrow(
        _look_up_counts, _JOINED_SCHEMA
    )


def _decode_block_words(block: pa.Table | pa.RecordBatch) -> HashedWords:
    vocabulary = np.frombuffer(block["vocabulary"][0].as_buffer(), np.uint64)
    return HashedWords(
        vocabulary.take(np.frombuffer(block["words"][0].as_buffer(), np.int32)),
        flatten_list_values(block["bounds"]),
    )


def _hash_ngrams(
    words: HashedWords, model: _ModelConfig, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's document index, start position and hash. The hash's high bits are its partition id."""
    rows, starts = words.windows(size)
    unused_bits = np.uint64(max(16 - model.partition_bits, 0))
    return (
        rows,
        starts,
        hash_skipgrams(words.hashes, range(size))[starts] >> unused_bits,
    )


def _pack_uint48(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the low 48 bits of each integer into a binary array, with one element per slice given by ``offsets``."""
    low_bytes = np.ndarray(
        len(values), "V6", np.ascontiguousarray(values), strides=(8,)
    )
    return to_binary_array(low_bytes.copy().view(np.uint8), 6 * np.asarray(offsets))


def _unpack_uint48(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(column.combine_chunks())
    padded = np.concatenate([data, np.zeros(2, np.uint8)])
    return (
        np.ndarray(len(data) // 6, "<i8", padded, strides=(6,)) & (2**48 - 1),
        offsets // 6,
    )


def _explode_ngrams(
    model: _ModelConfig, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ngrams, counts = np.unique(
                _hash_ngrams(_decode_block_words(batch.slice(row, 1)), model, size)[2],
                return_counts=True,
            )
            partition_ids = (
                ngrams >> np.uint64(min(64 - model.partition_bits, 48))
            ).view(np.int64)
            starts = find_run_starts(partition_ids)
            offsets = np.append(starts, len(partition_ids))
            yield pa.record_batch(
                {
                    "part": partition_ids[starts],
                    "block": np.full(len(starts), batch["block"][row].as_py()),
                    "ngrams": _pack_uint48(ngrams, offsets),
                    "counts": _pack_uint48(counts, offsets),
                }
            )


def _aggregate_ngram_counts(partition: pa.Table, min_count: int) -> pa.Table:
    """Sum the n-gram counts in one partition, keeping n-grams that occur at least ``min_count`` times."""
    (ngrams, _), (counts, _) = _unpack_uint48(partition["ngrams"]), _unpack_uint48(
        partition["counts"]
    )
    sort_indices = np.argsort(ngrams)
    ngrams = ngrams[sort_indices]
    counts = counts[sort_indices]
    starts = find_run_starts(ngrams)
    totals = np.add.reduceat(counts, starts)
    keep_mask = totals >= min_count
    ngrams = ngrams[starts[keep_mask]]
    totals = totals[keep_mask]
    offsets = [0, keep_mask.sum()]
    return pa.table(
        {
            "part": partition["part"][:1],
            "ngrams": _pack_uint48(ngrams, offsets),
            "counts": _pack_uint48(totals, offsets),
        }
    )


def _look_up_counts(wanted: pa.Table, table: pa.Table) -> pa.Table:
    """Left-join one partition's n-grams to its sorted count table."""
    ngrams, offsets = _unpack_uint48(wanted["ngrams"])
    known_ngrams = np.append(_unpack_uint48(table["ngrams"])[0], 2**48)
    totals = np.append(_unpack_uint48(table["counts"])[0], 0)
    indices = np.searchsorted(known_ngrams, ngrams)
    counts = totals[indices] * (known_ngrams[indices] == ngrams)
    return pa.table(
        {
            "block": wanted["block"],
            "part": wanted["part"],
            "counts": _pack_uint48(counts, offsets),
        }
    )


def _score_block(
    model: _ModelConfig, block: pa.Table, joined_counts: pa.Table
) -> pa.Table:
    words = _decode_block_words(block)
    rows = words.rows()
    lengths = np.diff(words.bounds)
    joined_counts = joined_counts.sort_by("part")
    # Context counts start with the empty context, whose count is the total number of training words.
    context_counts = np.maximum(
        model.n_words - (lengths if model.leave_out else np.zeros_like(lengths)), 1
    )[rows]
    scores = 1 / context_counts
    for size in range(1, model.order + 1):
        doc_indices, starts, ngrams = _hash_ngrams(words, model, size)
        ranks = np.unique(ngrams, return_inverse=True)[1]
        counts = _unpack_uint48(
            joined_counts.filter(joined_counts["size"].to_numpy() == size)["counts"]
        )[0][ranks]
        if model.leave_out:
            counts = _leave_one_out_counts(counts, doc_indices * len(ranks) + ranks)
        if size == 1:
            n_unknown = np.bincount(rows[counts == 0], minlength=len(lengths))
        last_positions = starts + size - 1
        scores[last_positions] = np.where(
            counts > 0,
            counts / np.maximum(context_counts[starts], 1),
            model.backoff * scores[last_positions],
        )
        context_counts[starts] = counts
    return pa.table(
        {
            "doc_id": block["doc_ids"].combine_chunks().flatten(),
            "n_words": lengths,
            "n_unknown": n_unknown,
            "log10_score": np.bincount(rows, np.log10(scores), len(lengths)).astype(
                np.float64
            ),
        }
    )


def _leave_one_out_counts(counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Subtract each document's own occurrences from ``counts``. ``keys`` identify (document, n-gram) pairs."""
    nonzero_indices = np.flatnonzero(counts)
    _, ranks, in_document_counts = np.unique(
        keys[nonzero_indices], return_inverse=True, return_counts=True
    )
    counts[nonzero_indices] -= in_document_counts[ranks]
    return counts
