"""Write a corpus as compact binary token files and read them back.

Token ids are replaced by their frequency rank in the corpus, so the 256 most frequent take one byte each,
and are encoded with :mod:`auditlake.llm.varbyte`. A dataset is a folder of ``shards/*.tok`` and a Parquet
``manifest`` that lists each shard with its ``start`` offset in the global token stream. Only listed files
belong to the dataset: each task attempt writes unique file names, and the manifest is committed last.

Each shard is self-contained. All integers are little-endian:

    b"RANKTOK1", then four uint64: the numbers of documents, ranks, control bytes and data bytes
    per document: int64 doc_id, uint32 token count, uint32 data byte count, uint8 null flag for doc_id
    per rank: uint32 token id
    the control bytes, then the data bytes
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, make_valid_utf8, xxhash64

from auditlake.llm import varbyte
from auditlake.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    get_bytes_and_offsets,
    find_run_starts,
    chunk_text_batches,
)
from auditlake.llm.expressions import text_or_empty
from auditlake.llm.tables import doc_id, materialize
from auditlake.llm.tokenizing import shared_encoder
from auditlake.operators.ordered import OrderedGroups
from auditlake.sources.files import qualify_path, make_folder, glob_paths, scan_parquet
from auditlake.sources.scratch import scratch_scope

SHARD_BYTES = 32 << 20

_MAGIC = b"RANKTOK1"
_HEADER_FORMAT = "<8s4Q"
_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("n_tokens", "<u4"), ("n_bytes", "<u4"), ("no_id", "?")]
)
#: Bytes of text encoded per chunk. Larger chunks contain more repeated words, which are encoded only once.
_ENCODE_CHUNK_BYTES = 16 << 20

_ENCODED_SCHEMA = "doc_id long, n_tokens long, control binary, data binary"
_MANIFEST_SCHEMA = (
    "task int, sequence int, file string, n_documents long, n_tokens long, n_bytes long"
)
_DECODED_SCHEMA = "doc_id long, start long, ids array<int>"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each document in full, append ``end_id``, and write shards in ascending ``doc_id`` order.

    ``folder`` must be new or empty, and on a file system that PyArrow can access from every executor.
    ``tokenizer_file`` is read only on the driver. Returns the manifest.

    A null or empty text encodes to just ``end_id``. Every row is written, including duplicates. Ties in
    ``doc_id`` are broken by a hash of the token ids, and null ``doc_id`` values sort last. Frequency ties
    are broken by token id. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if glob_paths(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty, and is left alone.")
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    make_folder(spark, f"{folder}/shards")
    with scratch_scope(spark):
        texts = documents.select(
            doc_id(), make_valid_utf8(text_or_empty()).alias("text")
        )
        encoded = materialize(
            texts.mapInArrow(
                partial(_encode_batches, definition, end_id), _ENCODED_SCHEMA
            )
        )
        write_partition = partial(
            _write_shards,
            qualify_path(spark, f"{folder}/shards"),
            _rank_ids_by_frequency(encoded),
            shard_bytes,
        )
        # Break ties by position in the staged files so range partitioning can split a run of identical rows.
        tiebreaker = xxhash64("_metadata.file_name", "_metadata.row_index")
        sort_keys = [asc_nulls_last("doc_id"), "content", "place"]
        shards = materialize(
            encoded.withColumns(
                {"content": xxhash64("control", "data"), "place": tiebreaker}
            )
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        )
        manifest = (
            OrderedGroups.of(shards, [], ["task", "sequence"])
            .with_running_total("end", "n_tokens")
            .rows()
        )
        manifest = manifest.selectExpr(
            "file", "end - n_tokens AS start", "n_documents", "n_tokens", "n_bytes"
        )
        manifest.write.parquet(f"{folder}/manifest")
    return scan_parquet(spark, f"{folder}/manifest")


def read_token_files(
    spark: SparkSession,
    folder: str,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
    schema: str = _DECODED_SCHEMA,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the token stream, and token ``ids``.

    To process the ids in Python, pass a function over Arrow batches as ``transform``, along with its output
    ``schema``. It runs in the decoding task, which avoids a round trip through the JVM.
    """
    manifest = scan_parquet(spark, f"{folder}/manifest").select("file", "start")
    shards_path = qualify_path(spark, f"{folder}/shards")
    one_shard_per_task = manifest.repartition(max(manifest.count(), 1))
    return one_shard_per_task.mapInArrow(
        lambda batches: transform(_read_shards(shards_path, batches)), schema
    )


def decode_shard(content: bytes, start: int = 0) -> Iterator[pa.RecordBatch]:
    """Decode one shard into documents with the schema of :func:`read_token_files`. Does not require Spark."""
    magic, *sizes = struct.unpack_from(_HEADER_FORMAT, content)
    dtypes = (_ENTRY_DTYPE, np.dtype("<u4"), np.dtype(np.uint8), np.dtype(np.uint8))
    section_offsets = struct.calcsize(_HEADER_FORMAT) + lengths_to_offsets(
        [size * dtype.itemsize for size, dtype in zip(sizes, dtypes)]
    )
    if magic != _MAGIC or section_offsets[-1] != len(content):
        raise ValueError("This is not a complete token shard.")
    entries, ids_by_rank, control, data = map(
        partial(np.frombuffer, content), dtypes, sizes, section_offsets
    )

    counts = entries["n_tokens"].astype(np.int64)
    token_offsets = lengths_to_offsets(counts)
    control_offsets = lengths_to_offsets((counts + 3) // 4)
    data_offsets = lengths_to_offsets(entries["n_bytes"])
    for lo, hi in pairwise(
        [*find_run_starts(data_offsets[:-1] // CHUNK_BYTES), len(entries)]
    ):
        ranks = varbyte.decode(
            control[control_offsets[lo] : control_offsets[hi]],
            data[data_offsets[lo] : data_offsets[hi]],
            counts[lo:hi],
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"][lo:hi].copy(), mask=entries["no_id"][lo:hi].copy()
                ),
                "start": start + token_offsets[lo:hi],
                "ids": to_list_array(
                    ids_by_rank.take(ranks).view(np.int32),
                    token_offsets[lo : hi + 1] - token_offsets[lo],
                ),
            }
        )


def _encode_batches(
    definition: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer threading, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for chunk in chunk_text_batches(batches, size=_ENCODE_CHUNK_BYTES):
        encoder = encoder or shared_encoder(definition.value)
        ids, offsets = encoder.encode(chunk["text"])
        for lo, hi in pairwise(
            [*find_run_starts(offsets[:-1] // CHUNK_BYTES), chunk.num_rows]
        ):
            counts = np.diff(offsets[lo : hi + 1]) + 1
            terminated_ids = np.insert(
                ids[offsets[lo] : offsets[hi]],
                offsets[lo + 1 : hi + 1] - offsets[lo],
                end_id,
            )
            encoded = varbyte.encode(terminated_ids, counts)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"][lo:hi],
                    "n_tokens": counts,
                    "control": to_binary_array(encoded.control, encoded.control_bounds),
                    "data": to_binary_array(encoded.data, encoded.data_bounds),
                }
            )


def _decode_token_ids(chunk: pa.RecordBatch) -> np.ndarray:
    return varbyte.decode(
        get_bytes_and_offsets(chunk["control"])[0],
        get_bytes_and_offsets(chunk["data"])[0],
        chunk["n_tokens"].to_numpy(),
    )


def _rank_ids_by_frequency(encoded: DataFrame) -> np.ndarray:
    """Return the distinct token ids, most frequent first. The result is bounded by the vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for chunk in chunk_text_batches(batches, "data"):
            counts = np.bincount(_decode_token_ids(chunk), minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "uses": totals[totals > 0]}
        )

    totals = (
        encoded.mapInArrow(count_tokens, "id long, uses long")
        .groupBy("id")
        .agg(F.sum("uses").alias("uses"))
    )
    ranked = totals.toArrow().sort_by([("uses", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy().astype("<u4")


def _write_shards(
    folder: str,
    ids_by_rank: np.ndarray,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    file_system, path = _resolve_filesystem(folder)
    for shard_index, (entries, control, data) in enumerate(
        _build_ranked_shards(batches, ids_by_rank, shard_bytes)
    ):
        file_name = f"{partition_id:06d}-{shard_index:04d}-{uuid4().hex}.tok"
        with file_system.open_output_stream(f"{path}/{file_name}") as stream:
            stream.write(
                struct.pack(
                    _HEADER_FORMAT,
                    _MAGIC,
                    len(entries),
                    len(ids_by_rank),
                    len(control),
                    len(data),
                )
            )
            for section in (entries, ids_by_rank, control, data):
                stream.write(section.tobytes())
            file_size = stream.tell()
        yield pa.record_batch(
            {
                "task": np.int32([partition_id]),
                "sequence": np.int32([shard_index]),
                "file": [file_name],
                "n_documents": [len(entries)],
                "n_tokens": [int(entries["n_tokens"].sum())],
                "n_bytes": [file_size],
            }
        )


def _build_ranked_shards(
    batches: Iterator[pa.RecordBatch], ids_by_rank: np.ndarray, shard_bytes: int
) -> Iterator[list[np.ndarray]]:
    """Re-encode token ids as frequency ranks and yield each shard's entries, control bytes and data bytes."""
    rank_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    rank_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    buffer, buffered_bytes = [], 0
    for chunk in chunk_text_batches(batches, "data", min(shard_bytes, CHUNK_BYTES)):
        counts = chunk["n_tokens"].to_numpy()
        encoded = varbyte.encode(rank_by_id.take(_decode_token_ids(chunk)), counts)
        entries = np.zeros(chunk.num_rows, _ENTRY_DTYPE)
        entries["doc_id"], entries["no_id"] = (
            chunk["doc_id"].fill_null(0),
            chunk["doc_id"].is_null(),
        )
        entries["n_tokens"], entries["n_bytes"] = counts, np.diff(encoded.data_bounds)
        buffer.append((entries, encoded.control, encoded.data))
        buffered_bytes += entries.nbytes + len(encoded.control) + len(encoded.data)
        if buffered_bytes >= shard_bytes:
            yield [np.concatenate(section) for section in zip(*buffer)]
            buffer, buffered_bytes = [], 0
    if buffer:
        yield [np.concatenate(section) for section in zip(*buffer)]


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    for batch in batches:
        for shard in batch.to_pylist():
            with file_system.open_input_stream(f"{path}/{shard['file']}") as stream:
                yield from decode_shard(stream.read(), shard["start"])


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe="/:@"))
