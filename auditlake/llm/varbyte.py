"""Byte-aligned variable-length encoding of 32-bit integers, with lengths stored in separate control bytes.

Each value takes one to four little-endian data bytes. A control byte stores ``length - 1`` for four values,
two bits each, starting at the least significant bits. This is the Stream VByte layout of Lemire, Kurz and Rupp.

Sequences are encoded in batches. Each starts on a new control byte, so it can be moved or decoded
independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from auditlake.llm.batches import lengths_to_offsets, concat_ranges

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
#: Lookup table from a control byte to the four byte lengths it encodes.
_LENGTHS = ((np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS) & 3) + 1
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
#: Four flags selecting which bytes of a value to write, indexed by ``length - 1``.
_WRITE_MASKS = np.array([0x01, 0x0101, 0x010101, 0x01010101], "<u4")


class EncodedSequences(NamedTuple):
    """Control and data buffers, with the offsets of every sequence in each."""

    control: np.ndarray
    control_bounds: np.ndarray
    data: np.ndarray
    data_bounds: np.ndarray


def encode(values: np.ndarray, counts: np.ndarray) -> EncodedSequences:
    """Encode the sequences concatenated in ``values``, whose lengths are given by ``counts``."""
    values = np.ascontiguousarray(values, "<u4")
    extra_bytes = (
        (values > 0xFF).view(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    )
    used_mask = _used_slot_mask(counts)
    slots = np.zeros(len(used_mask), np.uint8)
    slots[used_mask] = extra_bytes
    control = slots[0::4] | slots[1::4] << 2 | slots[2::4] << 4 | slots[3::4] << 6
    data = values.view(np.uint8).compress(_WRITE_MASKS.take(extra_bytes).view(bool))
    return EncodedSequences(
        control,
        lengths_to_offsets((counts + 3) // 4),
        data,
        lengths_to_offsets(extra_bytes + 1)[lengths_to_offsets(counts)],
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode consecutive sequences, whose lengths are given by ``counts``, into one flat array."""
    lengths = _LENGTHS.take(control, axis=0).ravel()[_used_slot_mask(counts)]
    offsets = lengths_to_offsets(lengths)
    if offsets[-1] != len(data):
        raise ValueError(
            f"The control bytes describe {offsets[-1]} data bytes, but there are {len(data)}."
        )
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    uint32_at_offset = np.ndarray(len(data), "<u4", padded, strides=(1,))
    return uint32_at_offset.take(offsets[:-1]) & _MASKS.take(lengths)


def _used_slot_mask(counts: np.ndarray) -> np.ndarray:
    """Return a mask of the two-bit control slots in use. The rest pad each sequence's last control byte."""
    slot_offsets = 4 * lengths_to_offsets((counts + 3) // 4)
    mask = np.ones(slot_offsets[-1], bool)
    mask[concat_ranges(slot_offsets[:-1] + counts, -counts % 4)] = False
    return mask
