"""Exact substring deduplication: remove long passages that already appear in an earlier document.

Text is matched against suffix automata built from reference shards, and sufficiently long matches are
removed. Matching every document against every shard would be quadratic, so each passage is routed only
to the shard that can match it:

1. Each window of words has an *anchor*, its minimum-hash n-gram (minimizer), so equal windows have equal
   anchors. An anchor's *owner* is the first document that contains it. Anchors that occur in only one
   document are dropped.
2. The windows a document owns form its reference shard. Windows from other documents with the same
   anchors are matched against that shard's automaton.
3. The hottest shards, such as boilerplate, are built once and broadcast, up to a size limit. The rest are
   co-partitioned with the passages that probe them, and replicated across salt buckets (the ``lane``
   column) when there are many such passages.
4. A window missing from its owner may still be shared by two later documents. These few windows are
   reprocessed with the whole window as the anchor.

Hashes are used only for routing; matching compares the actual words. Documents with no shared text are
rarely shuffled, and whole documents are never sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnull,
    lit,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
    zip_with,
)

from auditlake.llm.batches import (
    flatten_list_values,
    find_run_starts,
    chunk_text_batches,
)
from auditlake.llm.expressions import (
    WORD_PATTERN,
    find_all,
    let,
    make_struct,
    text_or_empty,
)
from auditlake.llm.hashing import hash_skipgrams, hash_words, locate_words
from auditlake.llm.suffix_automaton import (
    Automaton,
    build_automaton,
    matching_statistics,
)
from auditlake.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    get_shuffle_partitions,
    materialize,
    pack_row_struct,
)
from auditlake.operators.joins import (
    with_join_hint,
    skew_aware_join,
    prefilter_by_keys,
    build_key_filter,
    union_all,
)

BROADCAST_BYTES = 1 << 18
BYTES_PER_BUCKET = 1 << 22

_MAX_BROADCAST_SHARDS = 500
#: Identifies a document segment that starts at word index ``offset``.
_CHUNK_KEY = (*DOCUMENT_KEY_COLUMNS, "offset")
_ANCHOR_SCHEMA = (
    "doc long, variant long, offset long, anchor long, first long, last long"
)
_PASSAGE_SCHEMA = "doc long, variant long, offset long, owner long, text binary"
_RESULT_SCHEMA = "doc long, variant long, offset long, n_words long, text binary"


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    broadcast_bytes: int = BROADCAST_BYTES,
    bytes_per_bucket: int = BYTES_PER_BUCKET,
) -> DataFrame:
    """Remove from ``text`` every passage of at least ``min_words`` words that appears in a document with a smaller id.

    All rows and columns are preserved, and ``removed`` is added or replaced. It lists the maximal removed
    spans as zero-based word indices, with a ``start`` and an exclusive ``end``. Passages are matched
    against the original input. Remaining words keep their trailing whitespace, and text with no duplicate
    passage is unchanged, including null text.

    Texts are searched in full, regardless of length. Rows with the same ``doc_id`` are never deduplicated
    against each other, so duplicate rows get the same result. Null ids sort last. Empty input produces an
    empty result. ``broadcast_bytes`` limits the reference text that is broadcast, and ``bytes_per_bucket``
    limits the text that one task matches against one shard; neither affects the result.
    """
    segments = documents.select(
        *document_key(),
        expr("0L AS offset"),
        text_or_empty().cast("binary").alias("text"),
    )
    anchor_words = max(2 * min_words // 5, 1)
    matched_dfs = []
    while not (matched_dfs and segments.isEmpty()):
        passages = materialize(_find_shared_passages(segments, min_words, anchor_words))
        match_results = materialize(
            _match_passages(passages, min_words, broadcast_bytes, bytes_per_bucket)
        )
        matched_dfs.append(match_results.where("text IS NULL"))
        segments = match_results.where("text IS NOT NULL").drop("n_words")
        anchor_words = min_words

    span = make_struct(start=col("offset"), end=col("offset") + col("n_words"))
    spans = (
        union_all(matched_dfs)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(let(sort_array(collect_set(span)), _merge_spans).alias("removed"))
    )
    spans = materialize(spans)
    rows = documents.select(pack_row_struct(), *document_key())
    may_have_spans = build_key_filter(spans, "doc")
    joined = skew_aware_join(
        rows.where(may_have_spans),
        with_join_hint(spans),
        *DOCUMENT_KEY_COLUMNS,
        how="left",
    )
    rows = union_all([joined, rows.where(~may_have_spans)], fill_missing=True)
    text = col("row.text").cast("string")
    deduplicated_text = when(isnull("removed"), text).otherwise(
        _remove_spans(text, col("removed"))
    )
    row = (
        col("row")
        .withField("text", deduplicated_text)
        .withField("removed", coalesce("removed", array()))
    )
    return rows.select(row.alias("row")).select("row.*")


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    starts = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).end)
    ).start
    ends = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1) | (span.end < get(spans, i + 1).start),
    ).end
    return zip_with(starts, ends, lambda start, end: make_struct(start=start, end=end))


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans.end, lit(0).cast("long"))
        ends = concat(spans.start, array(size(words)))
        gaps = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return concat_ws("", flatten(gaps))

    return let(
        find_all(text, rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), concat_remaining_words
    )


def _find_shared_passages(
    segments: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return passages of consecutive windows whose anchors occur in multiple documents, each with its ``owner``."""
    anchors = materialize(
        segments.mapInArrow(
            partial(_find_anchors, window, anchor_words), _ANCHOR_SCHEMA
        )
    )
    owners = anchors.groupBy("anchor").agg(
        F.min("doc").alias("owner"), F.max("doc").alias("latest")
    )
    shared_ranges = materialize(
        _merge_window_runs(
            skew_aware_join(
                anchors, with_join_hint(owners.where("owner < latest")), "anchor"
            )
        )
    )
    candidates = skew_aware_join(
        prefilter_by_keys(segments, shared_ranges, "doc"),
        with_join_hint(shared_ranges),
        *_CHUNK_KEY,
    )
    return candidates.mapInArrow(partial(_extract_passages, window), _PASSAGE_SCHEMA)


def _merge_window_runs(runs: DataFrame) -> DataFrame:
    """Merge contiguous runs with the same owner into ranges, returned per segment as ``openings`` and ``lasts``.

    Duplicated text produces a run every few words, so only the first and last run of each range are collected.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(_CHUNK_KEY)} ORDER BY first)"
    flagged_runs = runs.selectExpr(
        "*",
        f"(lag(owner) {over_clause} = owner AND lag(last) {over_clause} + 1 >= first) IS NOT TRUE AS opens",
        f"(lead(owner) {over_clause} = owner AND lead(first) {over_clause} <= last + 1) IS NOT TRUE AS closes",
    )
    return (
        flagged_runs.where("opens OR closes")
        .groupBy(*_CHUNK_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(first, owner)) FILTER (WHERE opens)) AS openings"
            ),
            expr("sort_array(collect_list(last) FILTER (WHERE closes)) AS lasts"),
        )
    )


def _find_anchors(
    window: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows with the same anchor, with its ``first`` and ``last`` window index."""
    for chunk in chunk_text_batches(batches):
        words = hash_words(chunk["text"])
        min_hashes = hash_skipgrams(words.hashes, range(anchor_words))
        n_covered = 1
        while step := min(n_covered, window - anchor_words + 1 - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        row_indices, window_starts = words.windows(window)
        anchors = min_hashes[window_starts]
        run_starts = find_run_starts(row_indices, anchors)
        word_offsets = window_starts[run_starts] - words.bounds[row_indices[run_starts]]
        run_columns = {
            "anchor": anchors[run_starts].view(np.int64),
            "first": word_offsets,
            "last": word_offsets + np.diff(run_starts, append=len(row_indices)) - 1,
        }
        yield pa.record_batch(
            {name: chunk[name].take(row_indices[run_starts]) for name in _CHUNK_KEY}
            | run_columns
        )


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the text of each of a segment's window ranges."""
    for chunk in chunk_text_batches(batches):
        row_indices = np.repeat(
            np.arange(chunk.num_rows), chunk["lasts"].value_lengths()
        )
        first_word, owners = (
            column.to_numpy() for column in chunk["openings"].flatten().flatten()
        )
        text_buffer, starts, ends, bounds = locate_words(chunk["text"])
        last_word = flatten_list_values(chunk["lasts"]) + window - 1
        spans = zip(
            starts[bounds[row_indices] + first_word].tolist(),
            ends[bounds[row_indices] + last_word].tolist(),
        )
        texts = pa.array([text_buffer[start:end] for start, end in spans], pa.binary())
        yield _build_segment_batch(
            chunk, row_indices, first_word, owner=owners, text=texts
        )


def _build_segment_batch(
    segments: pa.RecordBatch,
    row_indices: np.ndarray,
    word_offsets: np.ndarray,
    **columns: object,
) -> pa.RecordBatch:
    """Build a batch of sub-segments, each starting ``word_offsets`` words into its parent segment."""
    offsets = segments["offset"].to_numpy()[row_indices] + word_offsets
    return pa.record_batch(
        {name: segments[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS}
        | {"offset": offsets}
        | columns
    )


def _match_passages(
    passages: DataFrame, window: int, broadcast_bytes: int, bytes_per_bucket: int
) -> DataFrame:
    """Split non-reference passages into matched runs of windows (null ``text``) and unmatched runs."""
    is_reference = col("doc") == col("owner")
    shard_stats = materialize(
        passages.groupBy("owner").agg(
            F.sum(when(is_reference, F.length("text"))).alias("size"),
            F.sum(when(~is_reference, F.length("text"))).alias("demand"),
        )
    )
    is_broadcast = col("owner").isin(
        _select_broadcast_shards(shard_stats, broadcast_bytes)
    )
    references = passages.where(is_broadcast & is_reference).select("text").collect()
    automaton = build_automaton(
        bytes(reference.text).split() for reference in references
    )
    match_broadcast = partial(
        _match_batches, window, passages.sparkSession.sparkContext.broadcast(automaton)
    )

    bucket_counts = shard_stats.select(
        "owner",
        ceil(col("demand") / greatest("size", lit(bytes_per_bucket))).alias("lanes"),
    )
    salt_bucket = array(pmod(xxhash64(*_CHUNK_KEY), "lanes"))
    partitioned = (
        skew_aware_join(
            passages.where(~is_broadcast),
            bucket_counts.where("lanes > 1"),
            "owner",
            how="left",
        )
        .fillna({"lanes": 1})
        .withColumn(
            "lane",
            explode(
                when(is_reference, expr("sequence(0L, lanes - 1)")).otherwise(
                    salt_bucket
                )
            ),
        )
        .repartition(get_shuffle_partitions(passages), "owner", "lane")
        .sortWithinPartitions("owner", "lane", "doc")
    )
    return (
        passages.where(is_broadcast & ~is_reference)
        .mapInArrow(match_broadcast, _RESULT_SCHEMA)
        .union(
            partitioned.mapInArrow(
                partial(_match_batches, window, None), _RESULT_SCHEMA
            )
        )
    )


def _select_broadcast_shards(shard_stats: DataFrame, budget: int) -> list[int]:
    """Return the owners of the shards with the highest demand-to-size ratio that together fit in ``budget`` bytes."""
    ranked = shard_stats.where(col("size") <= budget).orderBy(
        col("size") / col("demand"), "owner"
    )
    selected_owners = []
    for shard in ranked.take(_MAX_BROADCAST_SHARDS):
        if shard.size <= budget:
            selected_owners.append(shard.owner)
            budget -= shard.size
    return selected_owners


def _match_batches(
    window: int, broadcast: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match passages against the broadcast automaton, or one built from the reference rows just before them."""
    automaton = broadcast and broadcast.value
    references = []
    bucket_key = None
    for chunk in chunk_text_batches(batches):
        runs, texts, match_cache = [], [], {}
        for row_index, passage in enumerate(chunk.to_pylist()):
            text = passage["text"]
            if passage["doc"] == passage["owner"]:
                if bucket_key != (bucket_key := (passage["owner"], passage["lane"])):
                    references = []
                references.append(text.split())
                continue
            if references:
                automaton = build_automaton(references)
                references = []
                match_cache = {}
            if text not in match_cache:
                match_cache[text] = list(
                    _iter_window_runs(automaton, text.split(), window)
                )
            for start, length, unmatched_text in match_cache[text]:
                runs.append((row_index, start, length))
                texts.append(unmatched_text)
        row_indices, word_offsets, lengths = (
            np.array(runs, np.int64).reshape(-1, 3).T.copy()
        )
        yield _build_segment_batch(
            chunk,
            row_indices,
            word_offsets,
            n_words=lengths,
            text=pa.array(texts, pa.binary()),
        )


def _iter_window_runs(
    automaton: Automaton, words: list[bytes], window: int
) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield ``(start, n_words, text)`` for each run of matched or unmatched windows. ``text`` is None if matched."""
    is_match = np.array(matching_statistics(automaton, words)[window - 1 :]) >= window
    for start, end in pairwise([*find_run_starts(is_match), len(is_match)]):
        yield start, end - start + window - 1, (
            None if is_match[start] else b" ".join(words[start : end + window - 1])
        )
