"""Build word shingle sets and compare them in bounded tiles using prefix filtering under multiple orderings.

Two sets that meet the similarity threshold share at least ``least_overlap(size)`` shingles, for either set's size.
Under any global ordering, their prefixes of length ``size - least_overlap + 1`` must therefore intersect. A candidate
pair must pass this filter under every ordering before verification (Rong et al., "Efficient and Scalable Processing
of String Similarity Join", 2013).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripflow.llm.words import TokenizedBatch, hash_windows, mix64, sorted_distinct

BITSET_WORDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    ``orders`` is the number of prefix filter orderings. The first is by ascending frequency; the rest are pseudorandom.
    """

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, filtering needs an order, and percent lies in 1 to 100."
            )

    def least_overlap(self, size: int) -> int:
        return -(-size * self.percent // 100)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

        A text with fewer than ``shingle_words`` words forms a single shingle. A text with no words gives an empty set.
        """
        words = TokenizedBatch.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        offsets = range(self.shingle_words)
        window_hashes = hash_windows(word_hashes, offsets)

        def get_shingles(start: int, stop: int) -> np.ndarray:
            if stop - start < self.shingle_words:
                return hash_windows(word_hashes[start:stop], offsets)[:1]
            return window_hashes[start : stop - self.shingle_words + 1]

        return [
            sorted_distinct(get_shingles(*span).view(np.int64))
            for span in zip(words.bounds, words.bounds[1:])
        ]


def _overlaps(sets: Sequence[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of sets, using bitsets over elements that occur more than once."""
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])[
        is_shared
    ]
    bit_positions = (np.cumsum(counts > 1) - 1)[element_ids[is_shared]].astype(
        np.uint64
    )
    bitsets = np.zeros((len(sets), (counts > 1).sum() // 64 + 1), np.uint64)
    np.add.at(bitsets, (set_ids, bit_positions >> 6), 1 << (bit_positions & 63))
    batches = np.array_split(
        pairs, len(pairs) * bitsets.shape[1] // BITSET_WORDS_PER_BATCH + 1
    )
    popcounts = (
        np.bitwise_count(bitsets[batch[:, 0]] & bitsets[batch[:, 1]])
        for batch in batches
    )
    return np.concatenate(
        [batch_counts.sum(axis=1, dtype=np.int64) for batch_counts in popcounts]
    )


def _to_numpy_arrays(lists: pa.ChunkedArray) -> list[np.ndarray]:
    return np.split(
        pc.list_flatten(lists).to_numpy(),
        np.cumsum(pc.list_value_length(lists).to_numpy())[:-1],
    )


def find_similar_pairs_in_tile(
    tile: pa.Table, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and intersection sizes of the similar pairs in a tile.

    A tile holds either one block, compared with itself, or two blocks, compared with each other. ``shared`` lists a
    set's shingles that also occur in other sets, rarest first. Unique shingles implicitly come first in every ordering,
    leaving ``prefix_length`` prefix positions. Pairs that share an ``earlier`` bucket are compared there and skipped here.
    """
    sizes = tile["size"].to_numpy()
    blocks = tile["block"].to_numpy()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    low_rows = np.flatnonzero(blocks == low_block)
    high_rows = np.flatnonzero(blocks == high_block)
    min_overlap = config.least_overlap(sizes)
    size_mask = (sizes[low_rows, None] >= min_overlap[high_rows]) & (
        sizes[high_rows] >= min_overlap[low_rows, None]
    )
    left, right = np.nonzero(
        np.triu(size_mask, 1) if low_block == high_block else size_mask
    )
    pairs = np.column_stack([low_rows[left], high_rows[right]])
    pairs = pairs[_overlaps(_to_numpy_arrays(tile["earlier"]), pairs) == 0]
    if not len(pairs):
        return pairs, np.zeros(0, np.int64)

    shared = _to_numpy_arrays(tile["shared"])
    prefix_lengths = tile["prefix_length"].to_numpy()
    for order in range(config.orders):
        ordered = (
            [np.sort(mix64(shingles, order)) for shingles in shared]
            if order
            else shared
        )
        pairs = pairs[
            _overlaps(
                [
                    shingles[:length]
                    for shingles, length in zip(ordered, prefix_lengths)
                ],
                pairs,
            )
            > 0
        ]
    intersection_sizes = _overlaps(shared, pairs)
    is_similar = 100 * intersection_sizes >= config.percent * (
        sizes[pairs].sum(axis=1) - intersection_sizes
    )
    return pairs[is_similar], intersection_sizes[is_similar]


def label_connected_components(num_nodes: int, pairs: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component, treating ``pairs`` as edges."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[pairs[:, 0]] != roots[pairs[:, 1]]).any():
        pairs = pairs[is_unmerged]
        np.minimum.at(roots, roots[pairs].max(axis=1), roots[pairs].min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
