"""Near-duplicate detection using SimHash and the pigeonring principle.

A 64-bit fingerprint is split into a ring of d + 1 segments. If two fingerprints are within Hamming
distance d, there is a start segment from which every chain stays within its proportional share of d
(Qin and Xiao, 2018): no differing bits in the first segment, at most one in the first two, and so
on. The chain prefix provides the blocking keys, and longer chains prune candidate pairs before the
full Hamming distance is computed. The search has no false negatives.
"""

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from msgflow.llm.arrays import run_offsets
from msgflow.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_TASK,
    connected_components,
    build_star_edges,
)
from msgflow.llm.documents import (
    IDENTITY_COLUMNS,
    nest_rows,
    build_identity_columns,
    unnest_rows,
)
from msgflow.llm.tasks import Batches, map_partitions, map_texts, rebatch_by_group
from msgflow.operators.joins import join_spread, with_group_aggregates
from msgflow.sources.paths import scratch_folder, stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Target rows per sub-bucket. A task compares one pair of sub-buckets (a tile) at a time.
PART_ROWS = 512

_FINGERPRINT_BITS = 64
_SEED = 42


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's SimHash as a bigint, setting each bit found in over half its shingle hashes.

    Text is split on ASCII whitespace, and A-Z are lowercased. Each shingle, including duplicates,
    is joined with single spaces and hashed with XXH64. A text shorter than ``shingle_words`` is a
    single shingle. Null texts and texts without words have fingerprint 0.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), "<i8")
        )

    return map_texts(hash_batch, "long", text)


class SegmentRing:
    """Fingerprint segments and chain masks for a given maximum Hamming distance."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < _FINGERPRINT_BITS:
            raise ValueError(
                f"the distance must be from 0 to {_FINGERPRINT_BITS - 1} bits"
            )
        self.max_distance = max_distance
        self.segments = np.array_split(np.arange(_FINGERPRINT_BITS), max_distance + 1)
        # chains[n, start] masks n + 1 segments, which may differ in at most n bits.
        self.chains = np.array(
            [
                list(accumulate(map(_build_bit_mask, self._from(start))))
                for start in range(max_distance + 1)
            ],
            np.uint64,
        ).T.copy()

    def _from(self, start: int) -> list[np.ndarray]:
        return self.segments[start:] + self.segments[:start]

    def keys(self, depth: int) -> Iterator[tuple[int, int]]:
        """Yield blocking keys as ``(start, mask)`` pairs.

        A chain within its thresholds matches on at least one mask for its start. Its first n
        segments differ in fewer than n bits, so splitting their unmasked bits into n parts leaves
        one part that matches exactly and can be added to the mask.
        """
        for start in range(len(self.segments)):
            candidates = [(0, np.arange(0))]
            for length, segment in enumerate(self._from(start)[:depth], 1):
                extended = [
                    (mask, np.append(unmasked_bits, segment))
                    for mask, unmasked_bits in candidates
                ]
                candidates = [
                    (mask | _build_bit_mask(part), np.setdiff1d(unmasked_bits, part))
                    for mask, unmasked_bits in extended
                    for part in np.array_split(unmasked_bits, length)
                ]
            yield from ((start, mask) for mask, _ in candidates)

    def keys_for(
        self, num_fingerprints: int, bucket_rows: int
    ) -> list[tuple[int, int]]:
        """Return the fewest keys that spread unrelated fingerprints into buckets of ``bucket_rows``."""
        for depth in range(1, min(len(self.segments), 5) + 1):
            keys = list(self.keys(depth))
            if (
                num_fingerprints >> min(mask.bit_count() for _, mask in keys)
                <= bucket_rows
            ):
                break
        return keys

    def close(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of candidates that pass every chain filter and the full distance check."""
        candidates = np.arange(len(diff_bits))
        for threshold in range(1, self.max_distance):
            chain_diff_bits = (
                diff_bits[candidates] & self.chains[threshold][starts[candidates]]
            )
            candidates = candidates[np.bitwise_count(chain_diff_bits) <= threshold]
        return candidates[np.bitwise_count(diff_bits[candidates]) <= self.max_distance]


def _build_bit_mask(bits: np.ndarray) -> int:
    return sum(1 << int(bit) for bit in bits)


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Build edges that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    Tasks emit spanning stars, so output size scales with the number of fingerprints, not pairs.
    """
    ring = SegmentRing(max_distance)
    fingerprint_col = col("fingerprint")
    blocking_keys = [
        struct(
            lit(start).alias("start"),
            xxhash64(
                lit(key_index), fingerprint_col.bitwiseAND(_signed_long_literal(mask))
            ).alias("bucket"),
        )
        for key_index, (start, mask) in enumerate(
            ring.keys_for(fingerprints.count(), part_rows // 2)
        )
    ]
    bucketed = fingerprints.select(fingerprint_col, inline(array(*blocking_keys)))
    num_parts = ceil(count("*") / part_rows).alias("parts")
    part_id = pmod(xxhash64(fingerprint_col), col("parts"))
    other_part_id = col("other")
    tile_id = xxhash64(
        "bucket", least(part_id, other_part_id), greatest(part_id, other_part_id)
    )
    tiles = (
        with_group_aggregates(bucketed, ["bucket"], [num_parts], spread=["fingerprint"])
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .select(tile_id.alias("tile"), "start", fingerprint_col)
    )

    def find_edges(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "tile"):
            yield from _find_edges_in_tiles(batch, ring)

    return map_partitions(
        tiles.repartition("tile").sortWithinPartitions("tile"), find_edges, EDGE_SCHEMA
    )


def _signed_long_literal(mask: int) -> Column:
    return lit(int(np.uint64(mask).view(np.int64))).cast("long")


def _find_edges_in_tiles(batch: pa.RecordBatch, ring: SegmentRing) -> Batches:
    """Compare all row pairs within each tile, one row offset at a time, and yield star edges."""
    fingerprints = batch["fingerprint"].to_numpy()
    starts = batch["start"].to_numpy()
    tile_offsets = run_offsets(batch["tile"].to_numpy())
    tile_sizes = np.diff(tile_offsets)
    rows = np.arange(len(fingerprints))
    tile_ends = tile_offsets[1:].repeat(tile_sizes)
    edge_buffer, num_edges = [], 0
    for offset in range(1, tile_sizes.max()):
        rows = rows[rows + offset < tile_ends[rows]]
        diff_bits = (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
        matched_rows = rows[ring.close(diff_bits, starts[rows])]
        edge_buffer.append(fingerprints[[matched_rows, matched_rows + offset]])
        num_edges += len(matched_rows)
        if num_edges >= EDGES_PER_TASK:
            yield build_star_edges(*np.hstack(edge_buffer))
            edge_buffer, num_edges = [], 0
    if num_edges:
        yield build_star_edges(*np.hstack(edge_buffer))


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, identity and fingerprint, with its cluster's representative as ``first``."""
    with scratch_folder(docs.sparkSession, "simhash") as scratch_dir:
        fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
        fingerprints = stored(
            docs.select("doc_id", *build_identity_columns(), fingerprint_col),
            scratch_dir,
        )
        distinct_fingerprints = stored(
            fingerprints.select("fingerprint").distinct(), scratch_dir
        )
        roots = connected_components(
            build_fingerprint_edges(distinct_fingerprints, max_distance), scratch_dir
        )
        clustered = join_spread(
            fingerprints,
            roots.toDF("fingerprint", "root"),
            ["fingerprint"],
            IDENTITY_COLUMNS,
            "left",
        ).withColumn("root", coalesce("root", "fingerprint"))
        representative = F.min(struct(*IDENTITY_COLUMNS, "doc_id")).alias("first")
        return stored(
            with_group_aggregates(
                clustered, ["root"], [representative], IDENTITY_COLUMNS
            )
        )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, :func:`fingerprint` and ``component_id`` of each row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest id in the connected component, including the row's own. Texts without words and
    rows with a null id are clustered like any other; ``component_id`` is null only if every id in
    the cluster is null. Duplicate rows are preserved, and other columns are ignored.
    """
    clusters = _assign_clusters(docs, shingle_words, max_distance)
    return clusters.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row for each cluster's first document; see :func:`cluster_near_duplicates`."""
    clusters = _assign_clusters(docs, shingle_words, max_distance)
    representatives = clusters.select("first.*").select(*IDENTITY_COLUMNS).distinct()
    distinct_docs = nest_rows(docs, *build_identity_columns()).dropDuplicates(
        IDENTITY_COLUMNS
    )
    return unnest_rows(
        distinct_docs.join(representatives, IDENTITY_COLUMNS, "left_semi")
    )
