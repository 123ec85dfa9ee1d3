"""Batch tokenization with the ``tokenizers`` library."""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from auditlake.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    find_run_starts,
)

#: Bytes of text per tokenizer call. Kept small because the library uses over 100 bytes of memory per token.
_BYTES_PER_CALL = 1 << 13
#: Maximum bytes of piece text in an encoder's LRU cache.
MAX_CACHE_BYTES = 1 << 24
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PIECE_SCHEMA = pa.schema({"piece": pa.binary(), "ids": pa.large_list(pa.uint32())})


class BatchEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level BPE always has a token boundary before a space or newline that is followed by a visible
    character. Texts are therefore split into pieces at those positions, and only distinct pieces missing
    from the LRU cache are encoded. Other tokenizer types fall back to encoding each text in full.
    """

    def __init__(self, definition: str, max_cache_bytes: int = MAX_CACHE_BYTES) -> None:
        self._recent_bytes = max_cache_bytes
        self._recent = pa.RecordBatch.from_pylist([], _PIECE_SCHEMA)
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        vocabulary = tokenizer.get_vocab()
        self._by_piece = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model := tokenizer.model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(symbol in vocabulary for symbol in pre_tokenizer.alphabet())
            and not any(
                token.lstrip or token.rstrip or {" ", "\n"} & set(token.content)
                for token in added_tokens.values()
            )
        )
        # A byte-level vocabulary represents each byte as one character, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._visible = np.arange(256) > ord(" ")
        self._visible[list(_WHITESPACE_LEAD_BYTES)] = False
        for token_id, token in added_tokens.items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._visible[token.content.encode()[0]] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_piece:
            return self._encode_each(texts.to_pylist())
        data, text_offsets = get_bytes_and_offsets(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[:-2] = _is_space_or_newline(data[:-1]) & self._visible[data[1:]]
        boundaries[text_offsets[1:] - 1] = False
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._recall_or_encode(pieces.dictionary).take(pieces.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _recall_or_encode(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each distinct piece, encoding cache misses and updating the LRU cache."""
        cache_indices = np.array(
            pc.index_in(pieces, value_set=self._recent["piece"]).fill_null(-1)
        )
        misses = pieces.filter(cache_indices < 0)
        ids, offsets = self._encode_pieces(misses)
        new_entries = pa.record_batch(
            [misses, pa.LargeListArray.from_arrays(offsets, ids)], schema=_PIECE_SCHEMA
        )
        cache = pa.concat_batches([self._recent, new_entries])
        cache_indices[cache_indices < 0] = np.arange(len(self._recent), len(cache))
        cache = cache.take(
            np.concatenate(
                [cache_indices, np.delete(np.arange(len(cache)), cache_indices)]
            )
        )
        self._recent = cache[
            : np.searchsorted(
                get_bytes_and_offsets(cache["piece"])[1][1:],
                self._recent_bytes,
                "right",
            )
        ]
        return cache["ids"][: len(pieces)]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many pieces per tokenizer call, recovering each piece's offsets from token byte lengths."""
        data, offsets = get_bytes_and_offsets(pieces)
        starts = offsets[:-1]
        starts_at_boundary = (
            _is_space_or_newline(data[starts])
            & (np.diff(offsets) > 1)
            & self._visible[data.take(starts + 1, mode="clip")]
        )
        chunk_starts = starts[
            find_run_starts(np.cumsum(~starts_at_boundary), starts // _BYTES_PER_CALL)
        ]
        ids, _ = self._encode_each(
            [
                data[lo:hi].tobytes().decode()
                for lo, hi in pairwise([*chunk_starts, len(data)])
            ]
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.uint32)
            for text in texts
        ]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> BatchEncoder:
    """Return the process-wide encoder, so successive tasks on a worker reuse its piece cache."""
    return BatchEncoder(definition)
