"""Bit-level text scoring with a context-mixing language model.

Each text is normalized to its lower-cased words, each followed by a space, and a terminating line
feed. Every bit of the normalized text is predicted in four steps:

1. Five contexts (the last one to four bytes, and a hash of the current word prefix) each look up
   how often they were followed by a 0 and by a 1 in the training texts.
2. A logistic mixer combines their log-odds. A gate selects its weights by bit position and by the
   confidence levels of the longest contexts.
3. An adaptive probability map refines the result for each partial byte and log-odds bin.
4. A final mixer keeps learning while the document is scored, so it favours the short contexts
   where the text differs from the corpus. Its weights are reset for each document.

Both mixers and the map are trained online: they predict a batch of bits before updating on it. An
*event* is a byte together with its contexts. Events repeat often, so steps 1 to 3 run once per
distinct event.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched, pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, sha2, shiftright, unhex, xxhash64

from msgflow.llm import arrays
from msgflow.llm.context_counts import (
    PAYLOAD_SCHEMA,
    Blocks,
    Counters,
    RareCounts,
    build_block_payloads,
    count_contexts,
    sum_by_key,
)
from msgflow.llm.documents import nest_rows, unnest_with_result, expand_struct
from msgflow.llm.tasks import (
    BATCH_BYTES,
    Batches,
    rebatch_by_bytes,
    batch_by_weight,
    map_groups,
    map_partitions,
    map_texts,
    limit_arrow_batch_size,
    text_bytes,
)
from msgflow.operators.joins import prevent_broadcast
from msgflow.sources.paths import scratch_folder, stored

TABLE_BITS = 23

# Event layout, from high to low bits: a 24-bit word-prefix hash, four bytes of history and the
# current byte. Each context is a bit mask over the event.
_CONTEXT_MASKS = np.array(
    [0xFF00, 0xFFFF00, 0xFFFFFF00, 0xFFFFFFFF00, 0xFFFFFF000000FF00], np.uint64
)
_CONTEXT_HASH_MULTIPLIERS = arrays.splitmix64(
    np.arange(len(_CONTEXT_MASKS))
) | np.uint64(1)
_PAIR_HASHES = arrays.splitmix64(np.arange(1 << 16)).astype(np.uint32)

_SPACE, _END = b" \n"
_NORMALIZATION_TABLE = np.where(
    arrays.WHITE_SPACE, _SPACE, np.frombuffer(bytes(range(256)).lower(), np.uint8)
)

# Indexed by bit position and byte: the bit, and the byte's preceding bits prefixed with a 1.
_BIT_POSITIONS = np.arange(8)[:, None]
_BITS = (np.arange(256) >> (7 - _BIT_POSITIONS)) & 1
_PARTIAL_BYTES = np.arange(256, 512) >> (8 - _BIT_POSITIONS)

_PSEUDO_COUNT = np.float32(0.2)
_CONFIDENCE_LEVELS = 6
_LOG_ODDS_BINS = 12

# Indexed by byte and bit position: the bit as a sign, and the mixer and refiner base gate indices.
_SIGNS = np.ascontiguousarray(2 * _BITS.T - 1, np.float32)
_MIXER_GATES = np.tile(_BIT_POSITIONS.T * _CONFIDENCE_LEVELS**2, (256, 1)).astype(
    np.int16
)
_REFINER_GATES = np.ascontiguousarray(_PARTIAL_BYTES.T * _LOG_ODDS_BINS, np.int16)

_EVENT_BATCH_SIZE = 2048
_EVENTS_PER_SHARD = 200_000

# Events are extracted in small chunks that fit the CPU cache, then processed in larger batches.
_EVENT_BYTES = 1 << 17
_POOLED_BYTES = 1 << 22
_EVENTS_COUNTED_TOGETHER = 1 << 21
_BATCHES_PER_AGGREGATION = 256

# Events are counted by an invertible hash and shuffled in hash-range buckets.
_HASH_MULTIPLIER = _CONTEXT_HASH_MULTIPLIERS[0]
_INVERSE_HASH_MULTIPLIER = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**64))
_BUCKETS_PER_PARTITION = 4
_MIN_BUCKETS = 1024

# Rare counts are requested per block of texts, and a worker holds all of a block's counts in memory.
_BLOCK_BYTES = 1 << 23
_BLOCK_KEYS = 1 << 20

# A tab is a safe sentinel: tabs are normalized to spaces, so no event contains one.
_NO_EVENT = ord("\t")
_REMEMBERED_EVENTS = 1 << 19
_PASSING_EVENTS = 1 << 18
_HASH_BITS = 22
_PROBE_BATCH_SIZE = 1 << 14
_PREDICT_BATCH_SIZE = 1 << 13

# The per-document mixer takes the refined log-odds and those of these contexts as inputs.
_SHORT_CONTEXTS = [0, 2]
_NUM_PREDICTORS = 1 + len(_SHORT_CONTEXTS)
_CHUNKS_PER_BATCH = 64
_BYTES_PER_UPDATE = 64
_LEARNING_RATE = np.float32(0.0005)
# np.minimum is several times faster with an array operand than with a scalar.
_MAX_LOG_LOSS = np.full((_CHUNKS_PER_BATCH, 1, 8 * _BYTES_PER_UPDATE), 60, np.float32)

_SCORE_SCHEMA = "score double, bits_per_byte double"


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized bytes of the texts and the offset of each text."""
    padded = pc.binary_join_element_wise(
        arrays.pack(*arrays.unpack_strings(texts)), b"  ", b""
    )
    data, offsets = arrays.unpack_strings(padded)
    data = arrays.translate_bytes(data, _NORMALIZATION_TABLE)
    data[offsets[1:] - 1] = _END
    is_extra_space = data == _SPACE
    is_extra_space[1:] &= is_extra_space[:-1] | (data[:-1] == _END)
    data = data[~is_extra_space]
    return data, np.append(0, (data == _END).nonzero()[0] + 1)


def extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one event per normalized byte, and each text's offset into the events."""
    input_offsets = arrays.unpack_strings(texts)[1]
    events = np.empty(input_offsets[-1] + 2 * len(texts), np.uint64)
    offsets = np.zeros_like(input_offsets)
    for start, end in arrays.chunk_row_ranges(input_offsets, _EVENT_BYTES):
        data, text_starts = _normalize_texts(texts[start:end])
        offsets[start : end + 1] = offsets[start] + text_starts
        chunk = events[offsets[start] : offsets[end]]
        chunk[:] = np.ndarray(len(data), ">u8", np.pad(data, (7, 0)), strides=(1,))
        chunk &= np.uint64(2**40 - 1)
        # Replace any history that reaches into the previous text with a single space.
        text_ids, positions = (np.diff(text_starts)[:, None] > np.arange(4)).nonzero()
        leading = text_starts[text_ids] + positions
        modulus = (256 << 8 * positions).astype(np.uint64)
        chunk[leading] = chunk[leading] % modulus + _SPACE * modulus

        # Subtract each word's hash sum at its last byte to reset the running sum for the next word.
        pair_hashes = _PAIR_HASHES.take(chunk.astype(np.uint16), mode="wrap")
        word_ends = ((data == _SPACE) | (data == _END)).nonzero()[0]
        totals = pair_hashes.cumsum(dtype=np.uint32).take(word_ends, mode="wrap")
        pair_hashes[word_ends] -= np.diff(totals, prepend=np.uint32(0))
        chunk.view(np.uint32)[3::2] |= pair_hashes[:-1].cumsum(dtype=np.uint32) << 8
    return events[: offsets[-1]], offsets


def _long_context_keys(events: np.ndarray) -> list[np.ndarray]:
    """Return the four-byte and word context keys. The high bits identify the context type."""
    word_keys = ((events >> np.uint64(40)) << np.uint64(16)) | (
        events & np.uint64(0xFFFF)
    )
    return [
        (events.view(np.int64) & (2**40 - 1)) | (3 << 40),
        word_keys.view(np.int64) | (4 << 40),
    ]


def _short_context_keys(events: np.ndarray) -> np.ndarray:
    """Return the one-, two- and three-byte context keys, given events or their four-byte keys."""
    masked = events.view(np.uint64) & (_CONTEXT_MASKS[:3, None] | np.uint64(0xFF))
    return masked.view(np.int64) | (np.arange(3)[:, None] << 40)


def _context_keys(events: np.ndarray) -> np.ndarray:
    """Return the count lookup key for each context and event."""
    return np.vstack([_short_context_keys(events), *_long_context_keys(events)])


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. The input array is sorted in place."""
    values.sort()
    return values.take(arrays.run_offsets(values)[:-1], mode="wrap")


def _find_missing_keys(counters: Counters, events: np.ndarray) -> np.ndarray:
    """Return the events' distinct keys whose contexts are not in the frequent ``counters``."""

    def filter_missing(keys: np.ndarray) -> np.ndarray:
        keys = _sorted_unique(keys)
        return keys[counters.lacks(keys)]

    history_keys, word_keys = map(filter_missing, _long_context_keys(events))
    # If a four-byte context is frequent, its one- to three-byte suffixes are too.
    return np.concatenate(
        [
            filter_missing(_short_context_keys(history_keys).ravel()),
            history_keys,
            word_keys,
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class GatedMixer:
    """Logistic mixer in which a gate selects the weight vector for each bit.

    Training uses online Newton steps. The accumulated curvature acts as the precision of the
    weights, so mixers trained on different shards can be merged by a precision-weighted mean.
    """

    def __init__(
        self, num_gates: int, initial_weights: list[float], prior_precision: float
    ):
        self.weights = np.tile(np.float32(initial_weights)[:, None], num_gates)
        self.precision = np.tile(
            prior_precision * np.eye(len(initial_weights)), (num_gates, 1, 1)
        )

    def mix(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        log_odds = self.weights[0].take(gates, mode="wrap") * inputs[0]
        for weights, row in zip(self.weights[1:], inputs[1:]):
            log_odds += weights.take(gates, mode="wrap") * row
        return log_odds

    def learn(
        self,
        inputs: np.ndarray,
        gates: np.ndarray,
        bits: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Train on ``bits`` weighted by ``counts`` and return the log-odds from before the update."""
        log_odds = self.mix(inputs, gates)
        probs = _sigmoid(log_odds.astype(np.float64))
        error = bits - probs
        # Floor the curvature: it vanishes for a confident misprediction, so the step would overshoot.
        curvature = counts * np.maximum(probs * (1 - probs), error**2 / 4)

        def sum_by_gate(values: np.ndarray) -> np.ndarray:
            return np.bincount(gates.ravel(), values.ravel(), len(self.precision))

        for i, j in zip(*np.triu_indices(len(inputs))):
            self.precision[:, i, j] += sum_by_gate(curvature * (inputs[i] * inputs[j]))
            self.precision[:, j, i] = self.precision[:, i, j]
        gradient = np.stack(
            [sum_by_gate(row) for row in counts * error * inputs], axis=1
        )
        is_active = gradient.any(axis=1)
        steps = np.linalg.solve(self.precision[is_active], gradient[is_active, :, None])
        self.weights[:, is_active] += steps[..., 0].T
        return log_odds

    def evidence(self) -> np.ndarray:
        """Return the precision and precision-weighted weights, which can be summed across shards."""
        return np.dstack(
            [self.precision, self.precision @ self.weights.T[..., None]]
        ).ravel()

    def adopt(self, evidence: np.ndarray) -> None:
        evidence = evidence.reshape(*self.precision.shape[:2], -1)
        self.precision = evidence[..., :-1]
        self.weights[:] = np.linalg.solve(self.precision, evidence[..., -1:])[..., 0].T


class ContextModel(NamedTuple):
    """Model state: frequent-context counts, the mixer, the refiner and any rare-context counts."""

    counters: Counters
    mixer: GatedMixer
    refiner: GatedMixer
    rare: RareCounts | None = None

    @classmethod
    def untrained(cls, counters: Counters) -> "ContextModel":
        mixer = GatedMixer(
            8 * _CONFIDENCE_LEVELS**2,
            [1 / len(_CONTEXT_MASKS)] * len(_CONTEXT_MASKS),
            20.0,
        )
        return cls(counters, mixer, GatedMixer(256 * _LOG_ODDS_BINS, [1.0, 0.0], 200.0))

    def _seen(
        self, keys: np.ndarray, rare_counters: Counters | None
    ) -> tuple[np.ndarray, np.ndarray]:
        if self.rare and rare_counters is None:
            raise ValueError(
                "a part of this model is a Spark table; read texts with score_texts"
            )
        packed_counts = self.counters.look_up(keys.ravel(), rare_counters).reshape(
            *keys.shape, 8
        )
        zeros = packed_counts.astype(np.uint16)
        ones = (packed_counts >> 16).view(np.int32)
        return zeros.astype(np.float32), ones.astype(np.float32)

    def _counts(
        self, events: np.ndarray, rare_counters: Counters | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return 0 and 1 counts by context, bit position and event. The bit axis is contiguous."""
        zeros, ones = self._seen(_context_keys(events), rare_counters)
        return zeros.mT, ones.mT

    def learn(
        self,
        events: np.ndarray,
        counts: np.ndarray,
        rare_counters: Counters | None = None,
    ) -> None:
        """Run one online training step, using leave-one-out counts to mimic unseen text."""
        bits = (_lookup_by_byte(_SIGNS, events) + 1) / 2
        zeros, ones = self._counts(events, rare_counters)
        zeros = (zeros.mT + bits - 1).clip(0, np.inf)
        ones = (ones.mT - bits).clip(0, np.inf)
        gates = _mixer_gates(*_confidence_levels(zeros[-2:], ones[-2:]), events)
        counts = counts.astype(np.float64).repeat(8).reshape(bits.shape)
        mixed = self.mixer.learn(_log_odds(zeros, ones), gates, bits, counts)
        self.refiner.learn(*_refiner_inputs(mixed, events), bits, counts)

    def opinions(
        self, events: np.ndarray, rare_counters: Counters | None = None
    ) -> np.ndarray:
        """Return the log-odds of each event's actual bits from the refiner and each short context.

        Consecutive equal keys share one lookup, so this is fastest with events grouped by suffix.
        """
        keys = _context_keys(events)
        is_run_start = np.ones(keys.shape, bool)
        np.not_equal(keys[:, 1:], keys[:, :-1], out=is_run_start[:, 1:])
        zeros, ones = self._seen(
            keys.ravel().compress(is_run_start.ravel()), rare_counters
        )
        run_ids = is_run_start.cumsum().reshape(keys.shape) - 1
        log_odds = _log_odds(zeros, ones).take(run_ids, axis=0, mode="wrap")
        long_start = run_ids[-2, 0]
        levels = _confidence_levels(zeros[long_start:], ones[long_start:]).take(
            run_ids[-2:] - long_start, axis=0, mode="wrap"
        )
        mixed = self.mixer.mix(log_odds, _mixer_gates(*levels, events))
        refined = self.refiner.mix(*_refiner_inputs(mixed, events))
        signs = _lookup_by_byte(_SIGNS, events)
        predictions = np.empty((len(events), 8, _NUM_PREDICTORS), np.float32)
        for column, prediction in enumerate(
            [refined, *(log_odds[context] for context in _SHORT_CONTEXTS)]
        ):
            np.multiply(prediction, signs, out=predictions[..., column])
        return predictions


class CachedPredictor:
    """Scores texts with a model, caching per-event predictions in a fixed-size table."""

    def __init__(self, model: ContextModel):
        self._model = model
        # Events are stored in insertion order, so those of one word are fetched together.
        self._events = np.full(_REMEMBERED_EVENTS, _NO_EVENT, np.uint64)
        self._rows_by_hash = np.zeros(1 << _HASH_BITS, np.int32)
        self._remembered = 0
        self._traces = np.zeros(1 << _HASH_BITS, np.uint8)
        # Row layout: cached events, the current batch's uncached events, then a zero row for padding.
        num_rows = _REMEMBERED_EVENTS + _PASSING_EVENTS + 1
        self._opinions = arrays.aligned_zeros(
            (num_rows, 8, _NUM_PREDICTORS), np.float32
        )

    def code_lengths(
        self, texts: pa.Array, rare_counters: Counters | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its normalized length in bytes.

        If the model has rare contexts, ``rare_counters`` must cover all that occur in the texts.
        """
        events, offsets = extract_events(texts)
        nats = np.zeros(len(texts))
        weights = np.zeros((len(texts), 1, _NUM_PREDICTORS), np.float32)
        weights[..., 0] = 1
        # A text longer than _POOLED_BYTES is scored in several batches, carrying its weights over.
        for start, end in arrays.chunk_row_ranges(offsets, _POOLED_BYTES):
            for event_start in range(offsets[start], offsets[end], _POOLED_BYTES):
                bounds = offsets[start : end + 1].clip(
                    event_start, event_start + _POOLED_BYTES
                )
                batch = events[bounds[0] : bounds[-1]]
                nats[start:end] += self._read(
                    batch, np.diff(bounds), weights[start:end], rare_counters
                )
        return nats / math.log(2), np.diff(offsets)

    def _rows(
        self, events: np.ndarray, rare_counters: Counters | None
    ) -> np.ndarray | None:
        """Predict cache misses and return each event's table row, or None if the misses may not fit."""
        rows = np.empty(len(events), np.int32)
        misses = np.empty(len(events), bool)
        for start in range(0, len(events), _PROBE_BATCH_SIZE):
            batch = slice(start, start + _PROBE_BATCH_SIZE)
            self._rows_by_hash.take(
                _hash_events(events[batch]), out=rows[batch], mode="wrap"
            )
            misses[batch] = self._events.take(rows[batch], mode="wrap") != events[batch]
        next_row = self._remembered
        if next_row + np.count_nonzero(misses) >= len(self._opinions):
            return None
        misses = misses.nonzero()[0]
        encoded = pa.array(events[misses]).dictionary_encode()
        new = encoded.dictionary.to_numpy()
        dict_indices = encoded.indices.to_numpy()
        to_cache = self._recurring(new, dict_indices)
        if len(to_cache):
            order = np.append(to_cache, np.delete(np.arange(len(new)), to_cache))
            inverse_order = np.empty(len(new), np.int32)
            inverse_order[order] = np.arange(len(new))
            new = new[order]
            dict_indices = inverse_order.take(dict_indices)
        rows[misses] = next_row + dict_indices
        suffix_order = new.byteswap().argsort()
        for start in range(0, len(new), _PREDICT_BATCH_SIZE):
            batch = suffix_order[start : start + _PREDICT_BATCH_SIZE]
            arrays.put_rows(
                self._opinions,
                next_row + batch,
                self._model.opinions(new[batch], rare_counters),
            )

        to_cache = new[: len(to_cache)]
        self._remembered += len(to_cache)
        self._events[next_row : self._remembered] = to_cache
        # On a hash collision, keep the earliest event, which is likely the most frequent.
        self._rows_by_hash[_hash_events(to_cache[::-1])] = np.arange(
            self._remembered - 1, next_row - 1, -1
        )
        return rows

    def _recurring(self, new: np.ndarray, dict_indices: np.ndarray) -> np.ndarray:
        """Return the indices of the repeated events to cache. Most events seen once never recur."""
        free_rows = _REMEMBERED_EVENTS - self._remembered
        if not free_rows:
            return np.empty(0, np.intp)
        slots = _hash_events(new)
        fingerprints = arrays.splitmix64(new).astype(np.uint8) | 1
        is_repeated = (self._traces[slots] == fingerprints) | (
            np.bincount(dict_indices) > 1
        )
        self._traces[slots] = fingerprints
        return (is_repeated & (self._rows_by_hash[slots] == 0)).nonzero()[0][:free_rows]

    def _read(
        self,
        events: np.ndarray,
        lengths: np.ndarray,
        weights: np.ndarray,
        rare_counters: Counters | None = None,
    ) -> np.ndarray:
        """Return each text's log loss in nats. Texts run in lockstep, each with its own mixer."""
        rows = self._rows(events, rare_counters)
        if rows is None:
            # Split in half at a mixer update boundary, so the scores are unaffected.
            offsets = arrays.lengths_to_offsets(lengths)
            midpoint = len(events) // 2
            split = (
                midpoint
                - (midpoint - offsets[offsets <= midpoint][-1]) % _BYTES_PER_UPDATE
            )
            left_lengths = np.diff(np.minimum(offsets, split))
            nats = self._read(events[:split], left_lengths, weights, rare_counters)
            return nats + self._read(
                events[split:], lengths - left_lengths, weights, rare_counters
            )

        chunk_counts = -(-lengths // _BYTES_PER_UPDATE)
        padding = -lengths % _BYTES_PER_UPDATE
        rows = np.insert(
            rows, lengths.cumsum().repeat(padding), len(self._opinions) - 1
        )
        rows = rows.reshape(-1, _BYTES_PER_UPDATE)
        # Sort longest first, so the texts still active at each step form a prefix.
        order = np.argsort(-chunk_counts)
        active_counts = len(chunk_counts) - np.bincount(chunk_counts).cumsum()
        text_ids = arrays.concat_ranges(np.zeros_like(active_counts), active_counts)
        steps = arrays.offsets_to_row_ids(arrays.lengths_to_offsets(active_counts))
        chunk_order = arrays.lengths_to_offsets(chunk_counts)[order][text_ids] + steps
        sorted_weights = weights[order]

        losses = np.empty(len(text_ids))
        for start in range(0, len(text_ids), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            inputs = self._opinions.take(
                rows.take(chunk_order[batch], axis=0), axis=0, mode="wrap"
            )
            inputs = inputs.reshape(len(inputs), -1, _NUM_PREDICTORS)
            losses[batch] = _mix_online(inputs, text_ids[batch], sorted_weights)
        weights[order] = sorted_weights
        # Padding has no gradient but adds exactly one bit of loss per bit, so subtract that.
        nats = -8 * math.log(2) * padding
        np.add.at(nats, order[text_ids], losses)
        return nats


def _mix_online(
    inputs: np.ndarray, text_ids: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each chunk's log loss in nats, updating its text's weights in place after scoring it.

    ``text_ids`` increments within a step and restarts at zero for the next. Each step is vectorized.
    """
    inverse_probs = np.empty((len(inputs), 1, inputs.shape[1]), np.float32)
    first_text = int(text_ids[0])
    for start, end in pairwise(
        [0, *((text_ids[1:] == 0).nonzero()[0] + 1).tolist(), len(text_ids)]
    ):
        chunks = inputs[start:end]
        step_weights = weights[first_text : first_text + end - start]
        first_text = 0
        error = -step_weights @ chunks.mT
        np.exp(np.minimum(error, _MAX_LOG_LOSS[: end - start], out=error), out=error)
        error /= np.add(error, 1, out=inverse_probs[start:end])
        step_weights += _LEARNING_RATE * (error @ chunks)
    return np.log(inverse_probs, out=inverse_probs).sum(axis=(1, 2))


def _hash_events(events: np.ndarray) -> np.ndarray:
    return ((events * _HASH_MULTIPLIER) >> np.uint64(64 - _HASH_BITS)).view(np.int64)


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT))


def _confidence_levels(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return each context's confidence level: log4(count + 1), taken from the float exponent."""
    exponents = (zeros + ones + 1).view(np.int32) - np.float32(1).view(np.int32)
    return (
        (exponents >> 24)
        .astype(np.int16)
        .clip(np.int16(0), np.int16(_CONFIDENCE_LEVELS - 1))
    )


def _lookup_by_byte(table: np.ndarray, events: np.ndarray) -> np.ndarray:
    return table.take(events.astype(np.uint8), axis=0, mode="wrap")


def _mixer_gates(
    history_level: np.ndarray, word_level: np.ndarray, events: np.ndarray
) -> np.ndarray:
    """Compute mixer gate indices from the bit position and the two longest contexts' confidence."""
    return (
        _lookup_by_byte(_MIXER_GATES, events)
        + history_level * _CONFIDENCE_LEVELS
        + word_level
    ).astype(np.intp)


def _refiner_inputs(
    mixed: np.ndarray, events: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    log_odds_bins = np.clip(
        mixed / 2 + _LOG_ODDS_BINS / 2, 0, _LOG_ODDS_BINS - 1
    ).astype(np.int16)
    gates = (_lookup_by_byte(_REFINER_GATES, events) + log_odds_bins).astype(np.intp)
    return np.stack([mixed, np.ones_like(mixed)]), gates


def _merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs into distinct hashes with summed counts. Clears ``runs``."""
    hashes, counts = map(np.concatenate, zip(*runs))
    runs.clear()
    order = hashes.argsort(kind="stable")
    hashes = hashes[order]
    counts = counts[order]
    bounds = arrays.run_offsets(hashes)
    return hashes[bounds[:-1]], arrays.segment_sums(counts, bounds)


def _build_count_batch(hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"event": (hashes * _INVERSE_HASH_MULTIPLIER).view(np.int64), "count": counts}
    )


def _partial_counts(batches: Batches) -> Batches:
    """Pre-aggregate event counts within a partition, flushing when the buffer gets too large.

    Each output batch is sorted by event hash.
    """
    runs = []
    for batch in rebatch_by_bytes(batches, _POOLED_BYTES // 2):
        hashes = extract_events(batch["text"])[0]
        hashes *= _HASH_MULTIPLIER
        hashes.sort()
        bounds = arrays.run_offsets(hashes)
        hashes = hashes[bounds[:-1]]
        runs.append((hashes, np.diff(bounds)))
        if sum(len(counts) for _, counts in runs) > _EVENTS_COUNTED_TOGETHER:
            runs.append(_merged(runs))
            if len(runs[0][0]) > 0.75 * _EVENTS_COUNTED_TOGETHER:
                yield _build_count_batch(*runs.pop())
    if runs:
        yield _build_count_batch(*_merged(runs))


def _count_events(docs: DataFrame) -> DataFrame:
    """Return each distinct ``event`` in the corpus with its ``count``.

    Spark's shuffle cost is mostly per row, so tasks pack each bucket of events into a single row.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(_BUCKETS_PER_PARTITION * num_partitions, _MIN_BUCKETS)

    def get_lower_bounds(bucket_ids: np.ndarray) -> np.ndarray:
        return bucket_ids.astype(np.uint64) * np.uint64((2**64 - 1) // num_buckets)

    def bucket_counts(batches: Batches) -> Batches:
        for batch in _partial_counts(batches):
            hashes = batch["event"].to_numpy().view(np.uint64) * _HASH_MULTIPLIER
            bounds = np.append(
                hashes.searchsorted(get_lower_bounds(np.arange(num_buckets))),
                len(batch),
            )
            nonempty_buckets = np.diff(bounds).nonzero()[0]
            offsets = np.append(bounds[nonempty_buckets], len(batch)) * hashes.itemsize
            packed = [
                arrays.pack(column, offsets)
                for column in (hashes, batch["count"].to_numpy())
            ]
            rows = pa.record_batch(
                [nonempty_buckets, *packed], ["bucket", "hashes", "counts"]
            )
            yield from (
                rows[start:end]
                for start, end in arrays.chunk_row_ranges(offsets, BATCH_BYTES)
            )

    def merge_counts(batches: Batches) -> Batches:
        runs = []
        for batch in batches:
            hashes, counts = (
                arrays.unpack_strings(batch[name])[0] for name in ("hashes", "counts")
            )
            runs.append((hashes.view(np.uint64), counts.view(np.int64)))
            hashes, counts = _merged(runs)
            # Only the last bucket can continue into the next batch.
            num_complete = hashes.searchsorted(
                get_lower_bounds(batch["bucket"].to_numpy())[-1]
            )
            runs.append((hashes[num_complete:], counts[num_complete:]))
            yield _build_count_batch(hashes[:num_complete], counts[:num_complete])
        yield from starmap(_build_count_batch, runs)

    texts_df = docs.select(text_bytes().alias("text"))
    bucketed_df = map_partitions(
        texts_df, bucket_counts, "bucket long, hashes binary, counts binary"
    )
    bucketed_df = bucketed_df.repartition("bucket").sortWithinPartitions("bucket")
    return map_partitions(bucketed_df, merge_counts, "event long, count long")


def _iter_event_batches(
    events: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(events), _EVENT_BATCH_SIZE):
        batch = events[start : start + _EVENT_BATCH_SIZE]
        yield batch["event"].to_numpy().view(np.uint64), batch["count"].to_numpy()


def _iter_increments(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    event_batches = (
        event_batch for batch in batches for event_batch in _iter_event_batches(batch)
    )
    for group in batched(event_batches, _BATCHES_PER_AGGREGATION):
        events, counts = map(np.concatenate, zip(*group))
        yield tuple(
            map(
                np.concatenate,
                zip(*(sum_by_key(keys, counts) for keys in _context_keys(events))),
            )
        )


def _compute_mixer_stats(
    events_df: DataFrame,
    num_shards: int,
    counters: Broadcast,
    rare: RareCounts | None,
    scratch: str,
) -> DataFrame:
    """Train the mixers on each shard of events and return one statistics row per shard and cell."""
    buckets = rare and rare.buckets

    def sort_shard(shard: pa.Table) -> pa.RecordBatch:
        sorted_shard = shard.sort_by([("lot", "ascending"), ("event", "ascending")])
        return sorted_shard.select(["event", "count"]).combine_chunks().to_batches()[0]

    def train(blocks: Blocks) -> Batches:
        for shard, rare_counters in blocks:
            model = ContextModel.untrained(counters.value)
            for event_batch in _iter_event_batches(shard):
                model.learn(*event_batch, rare_counters)
            evidence = np.append(model.mixer.evidence(), model.refiner.evidence())
            yield pa.record_batch(
                {"cell": np.arange(len(evidence)), "evidence": evidence}
            )

    def train_without_rare_counts(shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(train([(sort_shard(shard), None)]))

    def build_payloads(shard: pa.Table) -> pa.Table:
        keys = _find_missing_keys(
            counters.value, shard["event"].to_numpy().view(np.uint64)
        )
        return pa.table(
            build_block_payloads(
                shard["shard"][0].as_py(), sort_shard(shard), keys, buckets
            )
        )

    # Train all outcomes of a context in the same step. In isolation, each would look certain.
    sharded_df = events_df.withColumn("lot", xxhash64(shiftright("event", 8)))
    sharded_df = sharded_df.withColumn("shard", pmod("lot", lit(num_shards)))
    schema = "cell long, evidence double"
    if not rare:
        return map_groups(sharded_df, ["shard"], train_without_rare_counts, schema)
    payloads_df = stored(
        map_groups(sharded_df, ["shard"], build_payloads, PAYLOAD_SCHEMA), scratch
    )
    return stored(rare.map_blocks(payloads_df, train, schema), scratch)


def fit_context_model(docs: DataFrame, table_bits: int = TABLE_BITS) -> ContextModel:
    """Fit a model on the full ``text`` of every row, including duplicates. Null counts as empty.

    The corpus is aggregated into distinct events with their counts. These are used to build the
    per-context counters and then to train the mixers, in bounded shards that are independent of the
    input partitioning. At most ``2 ** table_bits`` counters are broadcast and the rest are joined,
    which does not affect the scores. With no input rows, the model predicts 0.5 for every bit.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, "context-model") as scratch, limit_arrow_batch_size(
        spark
    ):
        events_df = stored(_count_events(docs), scratch)
        num_shards = math.ceil(events_df.count() / _EVENTS_PER_SHARD)
        if not num_shards:
            return ContextModel.untrained(Counters.unpacked([]))
        frequent, rare = count_contexts(
            events_df, _iter_increments, num_shards, (1 << table_bits) // 8
        )
        counters = spark.sparkContext.broadcast(frequent)
        stats_df = _compute_mixer_stats(events_df, num_shards, counters, rare, scratch)
        totals = (
            stats_df.groupBy("cell").agg(F.sum("evidence").alias("evidence")).toArrow()
        )
        counters.unpersist()
    model = ContextModel.untrained(frequent)
    evidence = totals.sort_by("cell")["evidence"].to_numpy()
    for mixer, mixer_stats in zip(
        model[1:3], np.split(evidence, [len(model.mixer.evidence())])
    ):
        mixer.adopt(mixer_stats)
    return model._replace(rare=rare)


class _Scorer:
    """Broadcast scorer that lazily creates one predictor per worker, reused by its tasks in a stage."""

    def __init__(self, model: ContextModel):
        self.model = model

    @cached_property
    def _reader(self) -> CachedPredictor:
        return CachedPredictor(self.model)

    def __call__(
        self, texts: pa.Array, rare_counters: Counters | None = None
    ) -> pa.Array:
        bits, byte_lengths = self._reader.code_lengths(texts, rare_counters)
        return arrays.to_struct_array(
            score=-bits * math.log10(2), bits_per_byte=bits / byte_lengths
        )


def _iter_count_requests(
    counters: Counters, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch of texts with its missing keys, splitting batches that have too many."""
    for batch in batches:
        keys = _find_missing_keys(
            counters, _sorted_unique(extract_events(batch["text"])[0])
        )
        if len(keys) <= _BLOCK_KEYS or len(batch) == 1:
            yield batch, keys
        else:
            size = math.ceil(len(batch) / math.ceil(len(keys) / _BLOCK_KEYS))
            del keys
            yield from _iter_count_requests(
                counters, (batch[n : n + size] for n in range(0, len(batch), size))
            )


def _iter_text_blocks(
    counters: Counters, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield blocks of texts with their missing keys. Only a single text can exceed the size limits."""

    def get_weight(request: tuple[pa.RecordBatch, np.ndarray]) -> float:
        batch, keys = request
        return max(batch.nbytes / _BLOCK_BYTES, len(keys) / _BLOCK_KEYS)

    for requests in batch_by_weight(
        _iter_count_requests(counters, rebatch_by_bytes(batches, _POOLED_BYTES // 2)),
        get_weight,
        1,
    ):
        text_batches, keys = zip(*requests)
        yield pa.concat_batches(text_batches), _sorted_unique(np.concatenate(keys))


def _score_with_rare_counts(
    texts_df: DataFrame, broadcast_scorer: Broadcast, rare: RareCounts
) -> DataFrame:
    """Join in the rare counts and score each ``text``, returning one ``result`` per ``digest``."""
    buckets = rare.buckets

    def build_payloads(batches: Batches) -> Batches:
        first_block_id = TaskContext.get().partitionId() << 32
        counters = broadcast_scorer.value.model.counters
        for block_id, (block, keys) in enumerate(
            _iter_text_blocks(counters, batches), first_block_id
        ):
            yield build_block_payloads(block_id, block, keys, buckets)

    def score_blocks(blocks: Blocks) -> Batches:
        scorer = broadcast_scorer.value

        def score_block(
            block: pa.RecordBatch, rare_counters: Counters
        ) -> pa.RecordBatch:
            batches = rebatch_by_bytes([block], _POOLED_BYTES // 2)
            results = pa.concat_arrays(
                [scorer(batch["text"], rare_counters) for batch in batches]
            )
            return pa.record_batch({"digest": block["digest"], "result": results})

        # A for loop would keep one block's counts in memory while the next block's are unpacked.
        return starmap(score_block, blocks)

    spark = texts_df.sparkSession
    with scratch_folder(spark, "context-scores") as scratch, limit_arrow_batch_size(
        spark
    ):
        payloads_df = stored(
            map_partitions(texts_df, build_payloads, PAYLOAD_SCHEMA), scratch
        )
        scores_df = rare.map_blocks(
            payloads_df, score_blocks, f"digest binary, result struct<{_SCORE_SCHEMA}>"
        )
        return stored(scores_df.dropDuplicates(["digest"]))


def score_texts(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Add or replace ``score``, the log10 probability of the whole text, and ``bits_per_byte``.

    A null or blank text is scored as just the terminator. A score depends only on the model and
    the row's own text. If the model has no rare contexts, no shuffle is needed. Otherwise, the texts
    are scored eagerly, and ``docs`` is read a second time to join the scores back.
    """
    broadcast_scorer = docs.sparkSession.sparkContext.broadcast(
        _Scorer(model._replace(rare=None))
    )
    if not model.rare:
        # Half-size batches leave worker memory for the prediction cache.
        result = map_texts(
            lambda texts: broadcast_scorer.value(texts),
            _SCORE_SCHEMA,
            "text",
            _POOLED_BYTES // 2,
        )
        return expand_struct(docs, result)
    digest = unhex(sha2(text_bytes(), 256)).alias("digest")
    scores_df = _score_with_rare_counts(
        docs.select(digest, text_bytes().alias("text")), broadcast_scorer, model.rare
    )
    return unnest_with_result(
        nest_rows(docs, digest).join(prevent_broadcast(scores_df), "digest", "left")
    )
