"""Compute per-source targets for a data mix, and assign source blocks to the slots of each output shard."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tripflow.llm.words import mix64

FEISTEL_ROUNDS = 6
SHARDS_PER_GROUP = 64
SLOT_COLUMNS = (
    "shard bigint, slot bigint, stream bigint, block bigint, block_words bigint"
)


def capped_targets(
    sizes: Sequence[int],
    weights: Sequence[float],
    budget_ratio: float,
    max_epochs: float,
) -> list[Fraction]:
    """Allocate ``budget_ratio`` times the total size by weight, capping each source at ``max_epochs`` times its size.

    A capped source's excess is redistributed to the others by weight. If all are capped, the total is under budget.
    """
    targets = [Fraction(0)] * len(sizes)
    remaining_budget = Fraction(budget_ratio) * sum(sizes)
    remaining_weight = sum(map(Fraction, weights))
    active_sources = [source for source, weight in enumerate(weights) if weight > 0]
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / Fraction(weights[source])
    ):
        weight = Fraction(weights[source])
        targets[source] = min(
            remaining_budget * weight / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - weight
    return targets


def permute_indices(
    indices: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(count)`` determined by its key.

    A Feistel network permutes a domain padded to the next power of four, cycle-walking until the result is in range
    (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). The permutation is never materialized.
    """
    permuted = indices.astype(np.uint64)
    counts = counts.astype(np.uint64)
    half_bits = ((np.frexp(counts.astype(float))[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(right, keys[pending] + round_index) & mask
            )
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= counts[pending]]
    return permuted.astype(np.int64)


def _sample_source_counts(
    rng: np.random.Generator, num_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to each source's remaining quota, resampling any excess over quota."""
    counts = np.zeros_like(quotas)
    while unfilled_slots := num_slots - counts.sum():
        remaining_quotas = quotas - counts
        active_sources = np.flatnonzero(remaining_quotas)
        sampled_counts = rng.multinomial(
            unfilled_slots, remaining_quotas[active_sources] / remaining_quotas.sum()
        )
        counts[active_sources] += np.minimum(
            sampled_counts, remaining_quotas[active_sources]
        )
    return counts


@dataclass(frozen=True)
class Schedule:
    """A block sampling schedule that draws ``targets`` words from streams of ``sizes`` words, one stream per source.

    Each epoch reads a stream's full blocks in a new pseudorandom order, followed by its trailing partial block.
    The last block drawn is truncated to meet the target word count exactly.
    """

    sizes: np.ndarray
    targets: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def _blocks(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)

    def draws(self) -> np.ndarray:
        """Return the number of blocks drawn from each stream."""
        epochs, remainder = np.divmod(self.targets, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    def shards(self) -> int:
        return int(-(-self.draws().sum() // self.shard_blocks))

    def groups(self) -> int:
        """Return the number of shard groups.

        Each group has a fixed range of every stream's draws, so tasks can process groups independently.
        """
        return -(-self.shards() // SHARDS_PER_GROUP)

    def _draws_before(self, shard: int) -> np.ndarray:
        phases = (
            mix64(np.arange(len(self.sizes)), self.seed) % np.uint64(self.shards())
        ).astype(np.int64)
        return (self.draws() * shard + phases) // self.shards()

    def _locate(
        self, streams: np.ndarray, draw_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block index and word count for each pair of stream and draw index."""
        sizes = self.sizes[streams]
        epochs, positions = np.divmod(draw_indices, self._blocks(sizes))
        keys = mix64(mix64(streams, self.seed), epochs)
        num_full_blocks = sizes // self.block_words
        blocks = positions.copy()
        is_full = positions < num_full_blocks
        blocks[is_full] = permute_indices(
            positions[is_full], num_full_blocks[is_full], keys[is_full]
        )
        epoch_words = np.minimum(sizes, self.targets[streams] - epochs * sizes)
        return blocks, np.minimum(
            self.block_words, epoch_words - positions * self.block_words
        )

    def slots(self, group: int) -> list[pa.RecordBatch]:
        """Return one batch of slot assignments per shard in the group, with schema ``SLOT_COLUMNS``."""
        shards = range(self.shards())[group * SHARDS_PER_GROUP :][:SHARDS_PER_GROUP]
        offsets = self._draws_before(shards.start)
        end_offsets = self._draws_before(shards.stop)
        batches = []
        for shard in shards:
            rng = np.random.default_rng([self.seed, shard])
            counts = _sample_source_counts(
                rng,
                (end_offsets - offsets).sum() // (shards.stop - shard),
                end_offsets - offsets,
            )
            streams = np.repeat(np.arange(len(counts)), counts)
            local_offsets = (
                np.arange(len(streams)) - (np.cumsum(counts) - counts)[streams]
            )
            blocks, word_counts = self._locate(
                streams, offsets[streams] + local_offsets
            )
            slot_keys = {
                "shard": np.full(len(streams), shard),
                "slot": rng.permutation(len(streams)),
            }
            batches.append(
                pa.record_batch(
                    {
                        **slot_keys,
                        "stream": streams,
                        "block": blocks,
                        "block_words": word_counts,
                    }
                )
            )
            offsets = offsets + counts
        return batches
