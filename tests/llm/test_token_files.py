"""Tests for tokenization, variable-byte encoding and token files."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from auditlake.llm import varbyte
from auditlake.llm.queries import TOKENIZER_NAME, token_report
from auditlake.llm.token_files import decode_shard, read_token_files, write_token_files
from auditlake.llm.tokenizing import MAX_CACHE_BYTES, BatchEncoder
from tests.llm.corpora import sort_rows, edge_case_rows, generate_words, text_of

PIECES = [*"  a'7é😀.\n\t\xa0\u2003\x85\x1c", " the", "'s", "<|endoftext|>"]


def tokenizer_file(name: str = TOKENIZER_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_varbyte_encoding_matches_documented_layout():
    encoded = varbyte.encode(
        np.array([1, 0x0102, 0x010203, 0x01020304, 9]), np.array([4, 0, 1])
    )
    assert encoded.control.tolist() == [0b11100100, 0]
    assert encoded.data.tolist() == [1, 2, 1, 3, 2, 1, 4, 3, 2, 1, 9]
    assert (encoded.control_bounds.tolist(), encoded.data_bounds.tolist()) == (
        [0, 1, 1, 2],
        [0, 10, 10, 11],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=9), max_size=6))
def test_varbyte_encoding_round_trips(sequences):
    values = np.array(sum(sequences, []), np.uint32)
    counts = np.array([len(seq) for seq in sequences], np.int64)
    encoded = varbyte.encode(values, counts)
    assert (
        varbyte.decode(encoded.control, encoded.data, counts).tolist()
        == values.tolist()
    )


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
@pytest.mark.parametrize("recent_bytes", [0, 40, MAX_CACHE_BYTES])
def test_batch_encoder_matches_reference_tokenizer(name, recent_bytes):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = BatchEncoder(Path(tokenizer_file(name)).read_text(), recent_bytes)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(PIECES), max_size=25).map("".join),
            min_size=1,
            max_size=8,
        )
    )
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_token_ids_match()


def test_token_files_round_trip_in_doc_id_order(spark, documents, tmp_path):
    rows = [
        (i * 7 % 200, text_of(generate_words(i, i))) for i in range(200)
    ] + edge_case_rows()
    output_dir = tmp_path / "token files"
    tokenizer = Tokenizer.from_file(tokenizer_file())
    manifest = write_token_files(
        documents(rows), str(output_dir), tokenizer_file(), 70_000, shard_bytes=4000
    ).collect()
    # Simulate an orphaned partial shard left by a failed task.
    (output_dir / "shards" / "000000-0000-lost.tok").write_bytes(b"RANKTOK1")
    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )

    expected = [
        (i, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000])
        for i, text in rows
    ]
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    assert [row.doc_id for row in actual] == sorted(
        (i for i, _ in rows), key=lambda i: (i is None, i or 0)
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    assert len(manifest) > 10
    with pytest.raises(ValueError, match="complete token shard"):
        next(decode_shard((output_dir / "shards" / manifest[0].file).read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(documents(rows), str(output_dir), tokenizer_file(), 2)


def test_frequent_tokens_are_encoded_in_one_byte(documents, tmp_path):
    (shard,) = write_token_files(
        documents([(1, " information" * 8000)]), str(tmp_path), tokenizer_file(), 2
    ).collect()
    assert shard.n_tokens == 8001 and shard.n_bytes < 1.27 * shard.n_tokens


def test_report_includes_offsets_and_checksums(spark, corpus):
    report_df = token_report(spark, corpus([(5, "Hello world"), (3, None)]))
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in ([2], [15496, 995, 2])]
    assert sort_rows(report_df.collect()) == [
        (3, 0, 1, checksums[0]),
        (5, 1, 3, checksums[1]),
    ]
