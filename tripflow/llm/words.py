"""Vectorised word tokenization and hashing over the bytes of an Arrow array."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Non-ASCII separators: Latin-1 symbols and spaces, general punctuation, and CJK and full-width punctuation.
UNICODE_PUNCTUATION = (
    "[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f\uff01-\uff0f\uff1a-\uff1f]"
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, salt: int | np.ndarray = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer to 64-bit values. Each salt selects a different pseudorandom permutation."""
    mixed = (
        values.astype(np.uint64, copy=False)
        + (np.atleast_1d(salt).astype(np.uint64) + 1) * GOLDEN_GAMMA
    )
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Equivalent to ``np.unique``, but several times faster on hashes."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def keep_first_bytes(values: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    """Shift out all but the first ``byte_counts`` bytes of each little-endian uint64."""
    return values << (np.maximum(8 - byte_counts, 0) << 3).astype(np.uint64)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty ``data[start:end]``, in eight-byte blocks."""
    lengths = ends - starts
    block_counts = (lengths + 7) >> 3
    first_blocks = np.cumsum(block_counts) - block_counts
    span_indices = np.repeat(np.arange(len(starts)), block_counts)
    byte_offsets = (np.arange(len(span_indices)) - first_blocks[span_indices]) << 3
    remaining_bytes = lengths[span_indices] - byte_offsets
    blocks = keep_first_bytes(
        sliding_uint64_view(data)[starts[span_indices] + byte_offsets], remaining_bytes
    )
    return np.add.reduceat(mix64(blocks, remaining_bytes), first_blocks)


def hash_windows(hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """Combine the hashes at the given offsets from each position into one hash. Offsets past the end are ignored."""
    offsets = np.fromiter(offsets, np.int64)
    combined = np.zeros(len(hashes), np.uint64)
    for offset, factor in zip(offsets, mix64(offsets) | 1):
        shifted = hashes[offset:]
        combined[: len(shifted)] += shifted * factor
    return mix64(combined)


@dataclass(frozen=True)
class HashIndex:
    """Index over sorted ``known`` hashes. A bitmap of their low bits rejects most misses before the binary search."""

    known: np.ndarray

    @cached_property
    def _occupied(self) -> np.ndarray:
        occupied = np.zeros(1 << min(len(self.known).bit_length() + 5, 26), bool)
        occupied[self.known & (len(occupied) - 1)] = True
        return occupied

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``hashes`` and their positions in ``known``."""
        candidates = np.flatnonzero(self._occupied[hashes & (len(self._occupied) - 1)])
        positions = np.minimum(
            np.searchsorted(self.known, hashes[candidates]), len(self.known) - 1
        )
        is_match = self.known[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch of texts tokenized into words.

    ``data`` holds the texts, each followed by a line feed; text ``i`` begins at ``text_starts[i]``. Word ``k`` is
    ``data[starts[k]:ends[k]]``, and text ``i`` contains words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedBatch:
        """Split texts on runs of ``separators``. Texts must be non-null, and separators must include the line feed."""
        data = b"\n".join([*texts.cast(pa.large_binary()).to_pylist(), b""])
        text_starts = np.concatenate(
            [[0], np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)]
        )
        is_word_byte = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> TokenizedBatch:
        """Tokenize into lowercase alphanumeric words, for comparisons that ignore case and punctuation."""
        return cls.of(
            pc.replace_substring_regex(pc.utf8_lower(texts), UNICODE_PUNCTUATION, " "),
            NOT_ALPHANUMERIC,
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)
