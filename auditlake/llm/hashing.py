"""Vectorized tokenization and hashing of words and n-grams over batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from auditlake.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SPACE = ord(" ")
_WHITE_SPACE = b"\t\n\v\f\r"
_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

# Text normalization tables for bytes.translate. Each maps its word delimiters to spaces.
CASE_SENSITIVE_TABLE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
LOWER_CASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION)).lower()


class HashedWords(NamedTuple):
    """Flattened word hashes for a batch of texts. Text ``i`` spans ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and start position of every window of ``size`` words that fits within one text."""
        counts = np.maximum(np.diff(self.bounds) - size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def locate_words(
    texts: pa.Array, translation_table: bytes = CASE_SENSITIVE_TABLE
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized, concatenated texts, each word's start and end byte offsets, and each text's word bounds."""
    data, bounds = get_bytes_and_offsets(texts)
    normalized = (
        np.insert(data, bounds, _SPACE).tobytes().translate(translation_table)
        + b" " * 8
    )
    is_word_byte = np.frombuffer(normalized, np.uint8) != _SPACE
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    return (
        normalized,
        edges[::2],
        edges[1::2],
        np.searchsorted(edges[::2], bounds + np.arange(len(bounds))),
    )


def hash_words(
    texts: pa.Array, translation_table: bytes = CASE_SENSITIVE_TABLE
) -> HashedWords:
    """Compute a 64-bit hash of every word in every text, without truncating long words."""
    normalized, starts, ends, bounds = locate_words(texts, translation_table)
    lengths = ends - starts

    uint64_view = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))
    hashes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)
    long_word_indices = np.flatnonzero(lengths > 8)
    if len(long_word_indices):
        tail_block_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, tail_block_counts)
        byte_offsets = (
            concat_ranges(np.ones_like(tail_block_counts), tail_block_counts) * 8
        )
        tail_blocks = (
            uint64_view[starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        tail_blocks = mix64(
            tail_blocks + byte_offsets.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)
        )
        hashes[long_word_indices] += np.add.reduceat(
            tail_blocks, lengths_to_offsets(tail_block_counts)[:-1]
        )
    return HashedWords(mix64(hashes), bounds)


def hash_skipgrams(hashes: np.ndarray, offsets: range | list[int]) -> np.ndarray:
    """Hash the skip-gram at each position, formed by the words at the given ascending offsets.

    Text boundaries are ignored, and the input is zero-padded past the last word.
    """
    padded = np.concatenate([hashes, np.zeros(offsets[-1], np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        combined *= np.uint64(_HASH_MULTIPLIER)
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)
