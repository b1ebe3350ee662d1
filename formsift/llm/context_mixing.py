"""A bitwise model that mixes hashed-context predictors in the logistic domain.

The input consists of *events*: CONTEXT_BYTES bytes of context, followed by bytes to predict bit by
bit. Each predictor looks up how often a 0 and a 1 followed its context, which is the preceding
bytes plus the current byte's earlier bits. The log odds of these counts are mixed using a weight
set selected by a gate. An adaptive probability map (APM) then calibrates the mixture according to
its confidence. The weights and the APM are learned online.

Short contexts have low cardinality in any corpus and share one hash table. Long contexts grow with
the corpus and would saturate such a table with collisions. Events are therefore split into two-byte
*chunks*, which are grouped by long context and counted within each group.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from formsift.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)
from formsift.llm.texts import Texts

CONTEXT_BYTES = 4
SHORT_ORDERS = (1, 2, 3)
LONG_ORDER = 16

# The mixer's inputs are the short orders, the long order, and a constant for each gate's bias.
_INITIAL_WEIGHTS = np.float32([0.3] * (len(SHORT_ORDERS) + 1) + [0])
_N_INPUTS = len(_INITIAL_WEIGHTS)
_BYTES_PER_STEP = 1024
# Small training sets use smaller mini-batches, so the weights get enough updates to converge.
_MIN_TRAINING_STEPS = 64
_PRIOR_COUNT = np.float32(0.1)
_MAX_LOG_ODDS = 15
# A gate combines the bit's position in its byte with a confidence level: how often the long context
# was seen, and whether both bit values have followed it.
_N_CONFIDENCES = 16
_N_GATES = 8 * _N_CONFIDENCES
_N_LEVELS = 2 * _MAX_LOG_ODDS + 1
# These two constants limit the step size early in training.
_PRIOR_CURVATURE = 1000.0
_MAX_WEIGHT_UPDATE = 0.2

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def _build_bit_contexts() -> np.ndarray:
    """Map each byte and bit position to an id for its bit prefix. A nibble's ids are contiguous."""
    byte = np.arange(256)[:, None]
    bit_pos = np.arange(8)
    nibble = np.where(bit_pos < 4, byte >> 4, byte & 15)
    return np.where(bit_pos < 4, 0, 16 + (byte & 0xF0)) + (
        (16 + nibble) >> (4 - bit_pos % 4)
    )


_BIT_CONTEXTS = _build_bit_contexts()


class EventChunks(NamedTuple):
    """The key, long-context hash and event index of each chunk in a batch of events."""

    keys: np.ndarray
    contexts: np.ndarray
    holders: np.ndarray


def cut(events: Texts) -> EventChunks:
    """Split events into two-byte chunks.

    Each event must have an even number of bytes to predict, or end at its only space.

    From the most significant bit, a key packs 24 bits of the long-context hash, the three preceding
    bytes, and the chunk's two bytes. A chunk that starts with a space has no second byte.
    """
    offsets = lengths_to_offsets((events.lengths - CONTEXT_BYTES + 1) // 2)
    event_ids = offsets_to_segment_ids(offsets)
    n_prefix = CONTEXT_BYTES + 2 * (np.arange(offsets[-1]) - offsets[event_ids])
    positions = events.offsets[event_ids] + n_prefix
    lengths = np.minimum(n_prefix, LONG_ORDER)
    contexts = events.hash_spans(positions - lengths, lengths)
    keys = (contexts << 40 | events.integers(8)[positions - 3].byteswap() >> 24).view(
        np.int64
    )
    return EventChunks(
        np.where(_has_two_bytes(keys), keys, keys & ~0xFF), contexts, event_ids
    )


def _has_two_bytes(keys: np.ndarray) -> np.ndarray:
    return keys >> 8 & 0xFF != 0x20


@dataclass(frozen=True)
class ChunkCounts:
    """All distinct chunks for a set of long contexts, sorted by key, with their training counts."""

    keys: np.ndarray
    counts: np.ndarray

    def long_counts(self) -> np.ndarray:
        """Count how often a 0 and a 1 followed the long context, for each bit of each byte.

        Chunks that share a bit prefix are adjacent, so the counts are sums over runs of keys.
        """

        def sum_by_prefix(n_bits: int) -> np.ndarray:
            runs = run_offsets(self.keys >> 16 - n_bits)
            return np.repeat(np.add.reduceat(self.counts, runs[:-1]), np.diff(runs))

        bit_counts = np.empty((2, 2, 8, len(self.keys)), np.float32)
        n_total = sum_by_prefix(0)
        for pos in range(16):
            n_matching = sum_by_prefix(pos + 1)
            ones = np.where(self.keys >> 15 - pos & 1, n_matching, n_total - n_matching)
            bit_counts[pos // 8, :, pos % 8], n_total = (
                n_total - ones,
                ones,
            ), n_matching
        return bit_counts.transpose(3, 0, 1, 2).reshape(-1, 2, 8)


class _MiniBatch(NamedTuple):
    """Target byte positions (two per chunk), with each bit's value and short-context slots."""

    places: np.ndarray
    bits: np.ndarray
    slots: np.ndarray

    def seen(self, table: np.ndarray, long_counts: np.ndarray) -> list[np.ndarray]:
        """Look up each predictor's counts of zeros and ones."""
        short = table.take(self.slots, axis=0)
        long = long_counts[self.places]
        return [np.vstack([short[..., bit], long[:, bit].ravel()]) for bit in (0, 1)]


def _iter_mini_batches(
    keys: np.ndarray, n_slots: int, learning: bool = False
) -> Iterator[_MiniBatch]:
    all_indices = np.flatnonzero(
        np.column_stack([np.ones(len(keys), bool), _has_two_bytes(keys)])
    )
    batch_size = _BYTES_PER_STEP
    if learning:
        batch_size = min(batch_size, 1 + len(all_indices) // _MIN_TRAINING_STEPS)
        # Sort by hash for a pseudo-random but reproducible training order.
        hashes = mix64(
            mix64(keys.view(np.uint64))[all_indices // 2] + (all_indices % 2 == 1)
        )
        all_indices = all_indices[np.argsort(hashes)]
    markers = 1 << 8 * np.array(SHORT_ORDERS)[:, None]
    for start in range(0, len(all_indices), batch_size):
        indices = all_indices[start : start + batch_size]
        history = keys[indices // 2] >> 8 * (1 - indices % 2)
        values = history & 0xFF
        contexts = history >> 8 & markers - 1 | markers
        bases = mix64(contexts.view(np.uint64)).view(np.int64)[..., None]
        slots = (bases + _BIT_CONTEXTS[values]) & (n_slots - 1)
        yield _MiniBatch(
            indices, _BITS[values].ravel(), slots.reshape(len(SHORT_ORDERS), -1)
        )


def update_bit_counts(table: np.ndarray, chunks: ChunkCounts) -> None:
    """Add chunks to the short-context table in place. Each slot counts zeros and ones."""
    for batch in _iter_mini_batches(chunks.keys, len(table)):
        counts = np.repeat(chunks.counts[batch.places // 2], 8)
        for slots in batch.slots:
            np.add.at(table.reshape(-1), 2 * slots + batch.bits, counts)


@dataclass
class Mixer:
    """Mixing weights by input and gate, and APM corrections by confidence and log-odds level."""

    weights: np.ndarray = field(
        default_factory=lambda: np.repeat(_INITIAL_WEIGHTS[:, None], _N_GATES, axis=1)
    )
    corrections: np.ndarray = field(
        default_factory=lambda: np.zeros(_N_CONFIDENCES * _N_LEVELS, np.float32)
    )

    @classmethod
    def of(cls, parameters: np.ndarray) -> "Mixer":
        """Build a mixer from a flat parameter vector."""
        weights, corrections = np.split(
            parameters.astype(np.float32), [_N_INPUTS * _N_GATES]
        )
        return cls(weights.reshape(_N_INPUTS, _N_GATES), corrections)

    @property
    def parameters(self) -> np.ndarray:
        """All trainable parameters as a flat vector."""
        return np.r_[self.weights.ravel(), self.corrections]

    def learn(self, table: np.ndarray, chunks: ChunkCounts) -> np.ndarray:
        """Train in mini-batches and return the number of training bits per parameter.

        The chunks are already included in the counts, so predictions are leave-one-out. Updates
        are online Newton steps: the coding cost's gradient divided by its accumulated curvature.
        """
        long_counts = chunks.long_counts()
        n_bins = len(self.corrections)
        gate_bits = np.zeros(_N_GATES)
        bin_bits = np.zeros(n_bins)
        gate_curvature = np.tile(_PRIOR_CURVATURE * np.eye(_N_INPUTS), (_N_GATES, 1, 1))
        bin_curvature = np.full(n_bins, _PRIOR_CURVATURE)
        for batch in _iter_mini_batches(chunks.keys, len(table), learning=True):
            counts = np.repeat(chunks.counts[batch.places // 2].astype(np.float64), 8)
            (zeros, ones), bits = batch.seen(table, long_counts), batch.bits.astype(
                np.float32
            )
            inputs, gates, logits, bins = self._mix(zeros - (1 - bits), ones - bits)

            prob = _sigmoid(logits)
            error, variance = counts * (bits - prob), counts * (prob * (1 - prob))
            for i, j in zip(*np.triu_indices(_N_INPUTS)):
                batch_curvature = np.bincount(
                    gates, variance * (inputs[i] * inputs[j]), _N_GATES
                )
                gate_curvature[:, i, j] += batch_curvature
                gate_curvature[:, j, i] = gate_curvature[:, i, j]
            grads = np.array(
                [np.bincount(gates, error * row, _N_GATES) for row in inputs]
            )
            updates = np.linalg.solve(gate_curvature, grads.T[..., None])[..., 0].T
            self.weights += updates / np.maximum(
                1, np.abs(updates).max(axis=0) / _MAX_WEIGHT_UPDATE
            )
            gate_bits += np.bincount(gates, counts, _N_GATES)

            prob = _sigmoid(logits + self.corrections[bins])
            bin_curvature += np.bincount(bins, counts * (prob * (1 - prob)), n_bins)
            grads = np.bincount(bins, counts * (bits - prob), n_bins)
            self.corrections += np.clip(
                grads / bin_curvature, -_MAX_WEIGHT_UPDATE, _MAX_WEIGHT_UPDATE
            )
            bin_bits += np.bincount(bins, counts, n_bins)
        return np.r_[np.tile(gate_bits, _N_INPUTS), bin_bits]

    def cost(self, table: np.ndarray, chunks: ChunkCounts) -> np.ndarray:
        """Return the coding cost of each chunk, in bits."""
        long_counts = chunks.long_counts()
        total = np.zeros(len(chunks.keys))
        for batch in _iter_mini_batches(chunks.keys, len(table)):
            _, _, logits, bins = self._mix(*batch.seen(table, long_counts))
            neg_margin = (logits + self.corrections[bins]) * (
                1 - 2 * batch.bits.astype(np.float32)
            )
            byte_loss = (
                np.log1p(np.exp(neg_margin))
                .reshape(-1, 8)
                .sum(axis=1, dtype=np.float64)
            )
            np.add.at(total, batch.places // 2, byte_loss)
        return total / np.log(2)

    def _mix(self, zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the mixer inputs, the gates, the mixed log odds and their APM bins."""
        log_odds = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        inputs = np.vstack([log_odds, np.ones_like(log_odds[0])])
        evidence = np.log2(1 + 3 * (zeros[-1] + ones[-1])) / 2
        has_both = (zeros[-1] > 0) & (ones[-1] > 0)
        confidence = (
            2 * np.minimum(evidence, _N_CONFIDENCES // 2 - 1).astype(np.int64)
            + has_both
        )
        gates = (8 * confidence.reshape(-1, 8) + np.arange(8)).ravel()
        logits = (self.weights.take(gates, axis=1) * inputs).sum(axis=0)
        logits = logits.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        bins = _N_LEVELS * confidence + (logits + (_MAX_LOG_ODDS + 0.5)).astype(
            np.int64
        )
        return inputs, gates, logits, bins


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
