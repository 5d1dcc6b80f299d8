"""Distributed counts of the bits that follow each context, for any number of contexts.

A *key* is a context shifted left by eight bits, plus the byte that follows it. Counts are stored
under the full key, so contexts never collide. A bounded number of the most frequent contexts is
broadcast to the executors. The rest are stored in a table whose bucket count grows with the
corpus. Work is split into *blocks*, and each block is joined to the counts of the rare keys it
needs. A block requests each key only once, so the join has no hot keys.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import groupby, pairwise, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from msgflow.llm import arrays
from msgflow.llm.tasks import Batches, map_groups, map_partitions
from msgflow.sources.paths import stored

# Serialized columns shuffled between blocks and buckets. A block's content has a null bucket, and
# a bucket's stored counts have a null block.
PAYLOAD_SCHEMA = "block long, bucket long, data binary"

_MAX_COUNT = np.iinfo(np.uint16).max
_HASH_BITS = 22
_PROBES = 3

# Masks of the bit positions whose counts two keys share, indexed by their XOR clipped to 256.
_SHARED_PREFIX_MASKS = (np.arange(257)[:, None] >> (8 - np.arange(8)) == 0).astype(
    np.uint32
)


def _serialize_columns(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = {"compression": "zstd", "use_threads": False}
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(**options)
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(data: bytes) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(data, options=options).read_next_batch()


def _encode_numbers(keys: np.ndarray, *value_columns: np.ndarray) -> bytes:
    """Delta-encode the keys and serialize every column as byte planes.

    Deltas between sorted keys are small, as are most counts, so most planes are nearly all zeros.
    """
    columns = {}
    for index, values in enumerate([np.diff(keys, prepend=0), *value_columns]):
        planes = values.reshape(-1, 1).view(np.uint8).T.ravel().view(values.dtype)
        columns[str(index)] = arrays.to_list_array(planes, np.array([0, len(planes)]))
    return _serialize_columns(pa.record_batch(columns))


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    rows = planes.view(np.uint8).reshape(planes.itemsize, -1)
    if planes.dtype == np.uint16:
        return rows[1].astype(np.uint16) * 256 + rows[0]
    return np.stack(rows, 1).ravel().view(planes.dtype)


def _decode_numbers(data: bytes) -> list[np.ndarray]:
    deltas, *value_columns = (
        _from_byte_planes(column.values.to_numpy())
        for column in _deserialize_batch(data).columns
    )
    return [deltas.cumsum(), *value_columns]


def _decode_columns(payloads: Iterable[bytes]) -> list[np.ndarray]:
    return [*map(np.concatenate, zip(*map(_decode_numbers, payloads)))]


def _swap_counts_for_set_bits(keys: np.ndarray, bit_counts: np.ndarray) -> None:
    """Reorder counts in place from (zeros, ones) to (the key's bit, the opposite bit), or back."""
    bits = (
        keys.astype(np.uint16) >> np.arange(7, -1, -1, dtype=np.uint16)[:, None]
    ) & 1
    bit_counts ^= ((bit_counts[:, 0] ^ bit_counts[:, 1]) * bits)[:, None]


def _group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = labels.argsort(kind="stable")
    for start, end in pairwise(arrays.run_offsets(labels[order])):
        yield int(labels[order[start]]), order[start:end]


def _encode_by_bucket(
    num_buckets: int, keys: np.ndarray, *value_columns: np.ndarray
) -> dict[int, bytes]:
    """Hash-partition the columns by the context of their ``keys`` and serialize each bucket."""
    bucket_ids = arrays.splitmix64(keys >> 8) % np.uint64(num_buckets)
    return {
        bucket: _encode_numbers(
            *(column.take(indices) for column in (keys, *value_columns))
        )
        for bucket, indices in _group_indices_by_label(
            bucket_ids.astype(np.min_scalar_type(num_buckets))
        )
    }


def _build_payload_batch(
    block: int, data_by_bucket: dict[int | None, bytes]
) -> pa.RecordBatch:
    buckets = pa.array(list(data_by_bucket), pa.int64())
    data = list(data_by_bucket.values())
    return pa.record_batch(
        {"block": [block] * len(data), "bucket": buckets, "data": data}
    )


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    order = keys.argsort()
    keys = keys[order]
    offsets = arrays.run_offsets(keys)
    return keys[offsets[:-1]], arrays.segment_sums(counts[order], offsets)


class Counters:
    """Sorted keys with the counts of zeros and ones seen at each bit position of their last byte.

    Each pair of 16-bit counts is packed into one 32-bit integer. A pair that would overflow is
    scaled down, preserving its ratio.
    """

    def __init__(self, keys: np.ndarray, pairs: np.ndarray):
        self.keys, self.pairs = keys, pairs

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> "Counters":
        """Build counters from sorted, distinct keys and their occurrence counts.

        The input must include all keys of each context that it covers.
        """
        pairs = np.empty((len(keys), 8), np.uint32)
        for bit_pos in range(8):
            offsets = arrays.run_offsets(keys >> (8 - bit_pos))
            ones = arrays.segment_sums(counts * ((keys >> (7 - bit_pos)) & 1), offsets)
            bit_counts = np.stack([arrays.segment_sums(counts, offsets) - ones, ones])
            overflow = (bit_counts.max(axis=0) > _MAX_COUNT).nonzero()[0]
            bit_counts[:, overflow] = np.rint(
                bit_counts[:, overflow]
                * (_MAX_COUNT / bit_counts[:, overflow].max(axis=0))
            )
            zeros, ones = bit_counts.astype(np.uint32)
            pairs[:, bit_pos] = (zeros | ones << 16).repeat(np.diff(offsets))
        return cls(keys, pairs)

    @classmethod
    def unpacked(cls, payloads: list[bytes]) -> "Counters":
        if not payloads:
            return cls(np.empty(0, np.int64), np.empty((0, 8), np.uint32))

        def decode_payload(data: bytes) -> tuple[np.ndarray, np.ndarray]:
            keys, bit_counts = _decode_numbers(data)
            bit_counts = bit_counts.reshape(8, 2, -1)
            for bit_pos in reversed(range(7)):
                bit_counts[bit_pos, 0] += (
                    bit_counts[bit_pos + 1, 0] + bit_counts[bit_pos + 1, 1]
                )
            _swap_counts_for_set_bits(keys, bit_counts)
            return keys, bit_counts.reshape(16, -1).T.ravel().view(np.uint32).reshape(
                -1, 8
            )

        keys, pairs = map(np.concatenate, zip(*map(decode_payload, payloads)))
        order = keys.argsort()
        return cls(keys[order], pairs.take(order, axis=0))

    def packed(self) -> bytes:
        """Serialize the counters losslessly, using a few bytes per key.

        Unless a pair was scaled, the count for a key's bit equals the sum of both counts at the
        next bit position. Only the residual is stored, and it is nearly always zero.
        """
        bit_counts = self.pairs.view(np.uint16).T.copy().reshape(8, 2, -1)
        _swap_counts_for_set_bits(self.keys, bit_counts)
        bit_counts[:-1, 0] -= bit_counts[1:, 0] + bit_counts[1:, 1]
        return _encode_numbers(self.keys, bit_counts)

    def look_up(
        self, keys: np.ndarray, fallback: "Counters | None" = None
    ) -> np.ndarray:
        """Look up count pairs as :meth:`search` does, using ``fallback`` for missing contexts."""
        tables = [
            table for table in (self, fallback) if table is not None and len(table.keys)
        ]
        if not tables:
            return self.search(keys)
        pairs, misses = tables[0]._hashed(keys, 0)
        for probe, table in [*product(range(_PROBES), tables)][1:]:
            probe_pairs, probe_misses = table._hashed(keys[misses], probe)
            arrays.put_rows(pairs, misses, probe_pairs)
            misses = misses[probe_misses]
        for table in tables:
            pairs[misses] = table.search(keys[misses])
            misses = misses[pairs[misses, 0] == 0]
        return pairs

    def search(self, keys: np.ndarray) -> np.ndarray:
        """Find the count pairs of arbitrary keys by binary search.

        An unseen byte gets the counts for the bit prefix that it shares with the nearest seen
        byte in the same context.
        """
        if not len(self.keys):
            return np.zeros((len(keys), 8), np.uint32)
        order = keys.argsort()
        insert_pos = np.empty(len(keys), np.int64)
        insert_pos[order] = self.keys.searchsorted(keys[order])
        left_xor, right_xor = (
            self.keys.take(rows, mode="clip") ^ keys
            for rows in (insert_pos - 1, insert_pos)
        )
        pairs = self.pairs.take(
            insert_pos - (left_xor < right_xor), axis=0, mode="clip"
        )
        pairs *= _SHARED_PREFIX_MASKS.take(
            np.minimum(left_xor, right_xor), axis=0, mode="clip"
        )
        return pairs

    def lacks(self, keys: np.ndarray) -> np.ndarray:
        """Flag the keys whose context is missing from these counters. Fastest on sorted keys."""
        if not len(self.keys):
            return np.ones(len(keys), bool)
        first_keys = self.keys.take(self.keys.searchsorted(keys & ~0xFF), mode="clip")
        return first_keys >> 8 != keys >> 8

    def _hashed(self, keys: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Probe the hash table once; return the pairs (valid only for hits) and miss indices."""
        rows = self._rows_by_hash.take(_hash_keys(keys) ^ probe, mode="wrap").astype(
            np.intp
        )
        is_miss = self.keys.take(rows, mode="wrap") != keys
        return self.pairs.take(rows, axis=0, mode="wrap"), is_miss.nonzero()[0]

    @cached_property
    def _rows_by_hash(self) -> np.ndarray:
        # On a collision, the smallest key (the shortest context) is written last and gets the slot.
        table = np.zeros(1 << _HASH_BITS, np.int32)
        slots = _hash_keys(self.keys[::-1])
        rows = np.arange(len(self.keys) - 1, -1, -1)
        table[slots] = rows
        # Move displaced keys to a nearby free slot: a binary search costs as much as many probes.
        for probe in range(1, _PROBES):
            displaced = (table[slots ^ (probe - 1)] != rows).nonzero()[0]
            slots, rows = slots[displaced], rows[displaced]
            is_free = table[slots ^ probe] == 0
            table[slots[is_free] ^ probe] = rows[is_free]
        return table


Blocks = Iterator[tuple[pa.RecordBatch, Counters]]


def build_block_payloads(
    block: int, content: pa.RecordBatch, keys: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Build a block's ``PAYLOAD_SCHEMA`` rows: its content and its count requests for ``keys``."""
    return _build_payload_batch(
        block,
        {None: _serialize_columns(content)} | _encode_by_bucket(num_buckets, keys),
    )


class RareCounts(NamedTuple):
    """Materialized counters for contexts that are not broadcast, as ``PAYLOAD_SCHEMA`` rows."""

    table: DataFrame
    buckets: int

    def map_blocks(
        self, block_payloads: DataFrame, func: Callable[[Blocks], Batches], schema: str
    ) -> DataFrame:
        """Join each block's content to the counts it requests and apply ``func``.

        ``block_payloads`` is the materialized output of :func:`build_block_payloads`.
        """

        def look_up_counts(batches: Batches) -> Batches:
            for bucket, rows in groupby(_rows(batches), itemgetter(1)):
                payloads, counters = [], None
                for block, _, data in rows:
                    if block is None:
                        payloads.append(data)
                        continue
                    counters = counters or Counters.unpacked(payloads)
                    (keys,) = _decode_columns([data])
                    yield _build_payload_batch(
                        block, {bucket: Counters(keys, counters.search(keys)).packed()}
                    )

        def iter_blocks(batches: Batches) -> Blocks:
            for _, rows in groupby(_rows(batches), itemgetter(0)):
                content, *payloads = (data for _, _, data in rows)
                yield _deserialize_batch(content), Counters.unpacked(payloads)

        counts_and_requests = self.table.unionByName(
            block_payloads.where(col("bucket").isNotNull())
        )
        counts_and_requests = counts_and_requests.repartition(
            "bucket"
        ).sortWithinPartitions("bucket", "block")
        contents = block_payloads.where(col("bucket").isNull())
        joined = contents.unionByName(
            map_partitions(counts_and_requests, look_up_counts, PAYLOAD_SCHEMA)
        )
        joined = joined.repartition("block").sortWithinPartitions("block", "bucket")
        return map_partitions(
            joined, lambda batches: func(iter_blocks(batches)), schema
        )


def count_contexts(
    df: DataFrame,
    count_partition: Callable[[Batches], Iterable[tuple[np.ndarray, np.ndarray]]],
    num_buckets: int,
    max_broadcast_keys: int,
) -> tuple[Counters, RareCounts | None]:
    """Aggregate the keys and partial counts that ``count_partition`` yields for each partition.

    Returns the counters for the most frequent contexts, with at most ``max_broadcast_keys`` keys
    in total, and the counts for all remaining contexts, or None if there are none.
    """

    def bucket_partial_counts(batches: Batches) -> Batches:
        for keys, counts in count_partition(batches):
            if payloads := _encode_by_bucket(num_buckets, keys, counts):
                yield pa.record_batch(
                    {"bucket": list(payloads), "data": list(payloads.values())}
                )

    def aggregate_bucket(payloads: pa.Table) -> pa.Table:
        keys, counts = sum_by_key(*_decode_columns(payloads["data"].to_pylist()))
        pairs = Counters.of(keys, counts).pairs
        offsets = arrays.run_offsets(keys >> 8)
        magnitudes = (4 * np.log2(arrays.segment_sums(counts, offsets))).astype(
            np.uint8
        )
        bucket = payloads["bucket"][0].as_py()
        magnitude_rows = [
            (
                bucket,
                magnitude,
                len(indices),
                Counters(keys[indices], pairs[indices]).packed(),
            )
            for magnitude, indices in _group_indices_by_label(
                magnitudes.repeat(np.diff(offsets))
            )
        ]
        return pa.table(
            [*map(list, zip(*magnitude_rows))], ["bucket", "magnitude", "keys", "data"]
        )

    partial_counts_df = map_partitions(
        df, bucket_partial_counts, "bucket long, data binary"
    )
    schema = "bucket long, magnitude long, keys long, data binary"
    counts_df = stored(
        map_groups(partial_counts_df, ["bucket"], aggregate_bucket, schema)
    )
    # Derive the frequency threshold from a histogram, so that no task has to rank the contexts.
    histogram = sorted(
        counts_df.groupBy("magnitude").sum("keys").collect(), reverse=True
    )
    within_limit = (
        np.cumsum([num_keys for _, num_keys in histogram]) <= max_broadcast_keys
    )
    min_magnitude = (
        histogram[within_limit.sum() - 1].magnitude if within_limit.any() else math.inf
    )
    is_frequent = col("magnitude") >= min_magnitude
    frequent_counters = Counters.unpacked(
        counts_df.where(is_frequent).select("data").toArrow()["data"].to_pylist()
    )
    rare_df = counts_df.where(~is_frequent).select(
        lit(None).cast("long").alias("block"), "bucket", "data"
    )
    return frequent_counters, (
        None if within_limit.all() else RareCounts(rare_df, num_buckets)
    )
