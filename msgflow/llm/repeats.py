"""Find every text window that duplicates an earlier window in the corpus.

Texts are sequences of units (bytes or words). A :class:`WindowMatcher` defines how candidate
windows are found and compared; this module groups the candidates into tasks of bounded size:

1. Compute anchor hashes such that equal windows share one. Only anchors are shuffled, and those
   that occur once are dropped, which prunes most of the corpus.
2. Assign each remaining anchor a grouping key, ``home``: one block of one of its documents. The
   anchors of a copied passage get the same key, so the passage is shuffled as a single segment.
3. Group the segments of each home block into a shard (``lane``), where the matcher compares the
   actual text. A hot key shared by many documents is salted across as many shards as needed.
4. Merge the salted shards using 128-bit digests of each window's first occurrence per shard.
"""

from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    inline,
    isnotnull,
    isnull,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from msgflow.llm import arrays
from msgflow.llm.documents import IDENTITY_COLUMNS, nest_rows, build_identity_columns
from msgflow.llm.tasks import (
    BATCH_BYTES,
    Batches,
    rebatch_by_bytes,
    map_partitions,
    text_bytes,
    rebatch_by_group,
)
from msgflow.operators.joins import prevent_broadcast, with_group_aggregates
from msgflow.sources.paths import scratch_folder, stored

# Copies of a home block that fit in a shard, and so the factor by which step 3 shrinks a hot key.
_BLOCKS_PER_SHARD = 32
_BLOCK_BITS = 12
_ANCHOR_BATCH_BYTES = 1 << 17
_DIGEST_BATCH_SIZE = 1 << 16

_POSITION_COLUMNS = [*IDENTITY_COLUMNS, "start"]
_ANCHOR_SCHEMA = "anchor long, doc_key long, start int, windows int"
_SEGMENT_SCHEMA = (
    "home long, doc_order long, text_hash long, start long, windows long, text binary"
)
_MATCH_SCHEMA = "doc_order long, text_hash long, start long, end long, digest binary, part long, parts long"


class TextUnits(NamedTuple):
    """Concatenated texts, where unit u is ``data[bounds[u]:bounds[u + 1]]``.

    Text i covers the units from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray


class Anchors(NamedTuple):
    """Anchor hashes, each covering ``windows`` consecutive windows from batch offset ``units``."""

    hashes: np.ndarray
    units: np.ndarray
    windows: np.ndarray


class WindowMatcher(Protocol):
    """Strategy for finding equal windows of ``window`` units in shards of about ``lane_units``."""

    window: int
    lane_units: int

    def units(self, texts: pa.Array) -> TextUnits:
        """Split texts into units. Splitting a slice of ``data`` again must give the same units."""

    def anchors(self, texts: TextUnits) -> Anchors:
        """Return anchors such that any two equal windows share a hash emitted at least twice."""

    def repeats(
        self, segments: TextUnits, starts: np.ndarray, shard_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the unit offsets of windows that duplicate an earlier window in the same shard.

        ``starts`` holds each segment's offset in its document; ``shard_offsets`` holds the shard
        boundaries as segment indices. Only windows that share an anchor need to be compared.
        """


def with_duplicate_spans(
    docs: DataFrame, matcher: WindowMatcher, fan_in: int = 1 << 15
) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``text`` as bytes and its duplicate ``spans``.

    Spans are half-open unit ranges and may overlap; ``spans`` is null if there are no duplicates.
    ``fan_in`` is the number of shards merged in one step.
    """
    texts = docs.select(*build_identity_columns(), text_bytes().alias("text"))
    texts = texts.withColumn("doc_key", _document_key())
    with scratch_folder(docs.sparkSession, "repeats") as scratch_dir:
        candidate_ranges = stored(_find_candidate_ranges(texts, matcher), scratch_dir)
        segments = stored(_pieces(texts, candidate_ranges, matcher), scratch_dir)
        matches = stored(_match_within_shards(segments, matcher), scratch_dir)
        local_duplicates = matches.where(isnull("digest")).select(
            *_POSITION_COLUMNS, "end"
        )
        duplicates = local_duplicates.union(
            _match_across_shards(matches.where(isnotnull("digest")), fan_in)
        )
        spans = collect_list(struct("start", "end")).alias("spans")
        spans_by_doc = stored(duplicates.groupBy(*IDENTITY_COLUMNS).agg(spans))
    joined = nest_rows(docs, *build_identity_columns()).join(
        prevent_broadcast(spans_by_doc), IDENTITY_COLUMNS, "left"
    )
    return joined.select("row", text_bytes("row.text").alias("text"), "spans")


def merge_batch_spans(spans: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge a batch's ``spans``, given its unit ``offsets``; return row indices, starts and ends."""
    rows = arrays.offsets_to_row_ids(
        arrays.lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    # Leave a gap between texts so that spans from different rows are never merged.
    bases = offsets[:-1] + np.arange(len(offsets) - 1)
    starts, ends = arrays.merge_spans(
        *(field.to_numpy() + bases[rows] for field in spans.flatten().flatten())
    )
    rows = np.searchsorted(bases, starts, "right") - 1
    return rows, starts - bases[rows], ends - bases[rows]


def _document_key() -> Column:
    """Build a compact document key for the anchor rows. Hash collisions only add candidates."""
    return xxhash64(*IDENTITY_COLUMNS)


def _windows_per_block(matcher: WindowMatcher) -> int:
    return max(matcher.lane_units // _BLOCKS_PER_SHARD, 1)


def _find_candidate_ranges(texts: DataFrame, matcher: WindowMatcher) -> DataFrame:
    """Collect the window ranges with a repeated anchor, and their home blocks, per ``doc_key``."""

    def find_anchors(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, _ANCHOR_BATCH_BYTES):
            units = matcher.units(batch["text"])
            batch_anchors = matcher.anchors(units)
            rows = np.searchsorted(units.offsets, batch_anchors.units, "right") - 1
            yield pa.record_batch(
                {
                    "anchor": batch_anchors.hashes.view(np.int64),
                    "doc_key": batch["doc_key"].take(rows),
                    "start": (batch_anchors.units - units.offsets[rows]).astype(
                        np.int32
                    ),
                    "windows": batch_anchors.windows.astype(np.int32),
                }
            )

    anchors = map_partitions(
        texts.select("doc_key", "text"), find_anchors, _ANCHOR_SCHEMA
    )
    block = floor(col("start") / _windows_per_block(matcher)) % (1 << _BLOCK_BITS)
    block_key = col("doc_key").bitwiseAND(-1 << _BLOCK_BITS) + block
    aggregates = [F.min(block_key).alias("home"), count("*").alias("listed")]
    repeated_anchors = with_group_aggregates(
        anchors, ["anchor"], aggregates, ["doc_key"], col("listed") > 1
    )
    ranges = collect_set(struct("home", "start", "windows")).alias("stretches")
    return repeated_anchors.groupBy("doc_key").agg(ranges)


def _pieces(
    texts: DataFrame, candidate_ranges: DataFrame, matcher: WindowMatcher
) -> DataFrame:
    """Extract text segments for the candidate ranges, merging contiguous ones per home block."""

    def extract_segments(batches: Batches) -> Batches:
        return (_cut(batch, matcher) for batch in rebatch_by_bytes(batches))

    docs_by_key = texts.groupBy("doc_key").agg(
        collect_set(struct(*IDENTITY_COLUMNS, "text")).alias("docs")
    )
    candidate_docs = docs_by_key.join(
        prevent_broadcast(candidate_ranges), "doc_key"
    ).select(inline("docs"), "stretches")
    return map_partitions(candidate_docs, extract_segments, _SEGMENT_SCHEMA)


def _cut(docs: pa.RecordBatch, matcher: WindowMatcher) -> pa.RecordBatch:
    units = matcher.units(docs["text"])
    ranges = docs["stretches"]
    rows = arrays.offsets_to_row_ids(
        arrays.lengths_to_offsets(ranges.value_lengths().to_numpy())
    )
    block_keys, starts, window_counts = (
        field.to_numpy() for field in ranges.flatten().flatten()
    )
    # Documents with colliding keys receive each other's ranges, which may be out of bounds.
    doc_lengths = np.diff(units.offsets)
    window_counts = np.minimum(
        window_counts, doc_lengths[rows] - matcher.window + 1 - starts
    )

    # Offset each (home block, text) pair into its own interval so ranges only merge within a pair.
    block_keys, block_indices = np.unique(block_keys, return_inverse=True)
    stride = doc_lengths.max() + 1
    starts = ((block_indices * len(docs) + rows) * stride + starts)[window_counts > 0]
    starts, ends = arrays.merge_spans(starts, starts + window_counts[window_counts > 0])

    max_windows = 2 * _windows_per_block(matcher)
    segment_counts = -((starts - ends) // max_windows)
    starts = starts.repeat(segment_counts) + max_windows * arrays.concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    window_counts = np.minimum(ends.repeat(segment_counts) - starts, max_windows)
    pair_ids, starts = np.divmod(starts, stride)
    block_indices, rows = np.divmod(pair_ids, len(docs))
    texts = _slice_units(
        units, units.offsets[rows] + starts, window_counts + matcher.window - 1
    )
    return pa.record_batch(
        {
            "home": block_keys[block_indices],
            **{name: docs[name].take(rows) for name in IDENTITY_COLUMNS},
            "start": starts,
            "windows": window_counts,
            "text": pa.array(texts, pa.binary()),
        }
    )


def _slice_units(
    units: TextUnits, starts: np.ndarray, lengths: np.ndarray | int
) -> list[bytes]:
    data = units.data.tobytes()
    spans = zip(units.bounds[starts].tolist(), units.bounds[starts + lengths].tolist())
    return [data[start:end] for start, end in spans]


def _match_within_shards(segments: DataFrame, matcher: WindowMatcher) -> DataFrame:
    """Find duplicate spans per shard, and emit a ``digest`` for windows to compare across shards."""

    def match_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "lane"):
            shard_offsets = arrays.run_offsets(batch["lane"].to_numpy())
            for start, end in arrays.chunk_row_ranges(
                arrays.unpack_strings(batch["text"])[1][shard_offsets], BATCH_BYTES
            ):
                yield from _find_matches(
                    batch[shard_offsets[start] : shard_offsets[end]], matcher
                )

    total_units = F.sum(col("windows") + matcher.window - 1).alias("load")
    sharded = (
        with_group_aggregates(
            segments, ["home"], [total_units], spread=_POSITION_COLUMNS
        )
        .withColumn("parts", ceil(col("load") / matcher.lane_units))
        .withColumn("part", pmod(xxhash64(*_POSITION_COLUMNS), col("parts")))
        .withColumn("lane", xxhash64("home", "part"))
    )
    # Match shards of similar size together so that one large shard does not stall a batch.
    ordered = sharded.repartition("lane").sortWithinPartitions(
        "load", "lane", *_POSITION_COLUMNS
    )
    return map_partitions(ordered, match_partition, _MATCH_SCHEMA)


def _find_matches(segments: pa.RecordBatch, matcher: WindowMatcher) -> Batches:
    # A segment identical to an earlier one in its shard is a full duplicate and can skip matching.
    shards = arrays.offsets_to_row_ids(arrays.run_offsets(segments["lane"].to_numpy()))
    text_codes = segments["text"].dictionary_encode().indices.to_numpy()
    is_copy = arrays.is_duplicate(arrays.factorize_pairs(shards, text_codes))
    copies, segments = segments.filter(is_copy), segments.filter(~is_copy)
    copy_lengths = copies["windows"].to_numpy() + matcher.window - 1
    yield _build_span_batch(copies, np.arange(len(copies)), 0, copy_lengths)

    units = matcher.units(segments["text"])

    def build_spans(
        starts: np.ndarray, lengths: np.ndarray | int, **kwargs: pa.Array
    ) -> pa.RecordBatch:
        rows = np.searchsorted(units.offsets, starts, "right") - 1
        return _build_span_batch(
            segments, rows, starts - units.offsets[rows], lengths, **kwargs
        )

    is_duplicate = np.zeros(units.offsets[-1], bool)
    shards = arrays.run_offsets(segments["lane"].to_numpy())
    is_duplicate[matcher.repeats(units, segments["start"].to_numpy(), shards)] = True
    run_bounds = np.union1d(arrays.run_offsets(is_duplicate), units.offsets)
    starts, window_counts = (
        column[is_duplicate[run_bounds[:-1]]]
        for column in (run_bounds[:-1], np.diff(run_bounds))
    )
    yield build_spans(starts, window_counts + matcher.window - 1)

    is_salted = segments["parts"].to_numpy() > 1
    starts = arrays.concat_ranges(
        units.offsets[:-1][is_salted], segments["windows"].to_numpy()[is_salted]
    )
    starts = starts[~is_duplicate[starts]]
    for offset in range(0, len(starts), _DIGEST_BATCH_SIZE):
        batch_starts = starts[offset : offset + _DIGEST_BATCH_SIZE]
        digests = map(
            xxh3_128_digest, _slice_units(units, batch_starts, matcher.window)
        )
        yield build_spans(
            batch_starts, matcher.window, digest=pa.array(digests, pa.binary())
        )


def _build_span_batch(
    segments: pa.RecordBatch,
    rows: np.ndarray,
    relative_starts: np.ndarray | int,
    lengths: np.ndarray | int,
    digest: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build spans for the given ``rows``, converting segment-relative starts to document offsets."""
    starts = segments["start"].to_numpy()[rows] + relative_starts
    return pa.record_batch(
        {
            **{name: segments[name].take(rows) for name in IDENTITY_COLUMNS},
            "start": starts,
            "end": starts + lengths,
            "digest": pa.nulls(len(rows), pa.binary()) if digest is None else digest,
            **{name: segments[name].take(rows) for name in ("part", "parts")},
        }
    )


def _match_across_shards(candidates: DataFrame, fan_in: int) -> DataFrame:
    """Return the windows that are the first occurrence in their shard but not in the corpus.

    Each window appears at most once per shard, so windows are compared in groups of ``fan_in``
    shards. If a home block has more shards, each group's earliest occurrences are compared again.
    """
    candidates = candidates.select(
        "digest",
        floor(col("part") / fan_in).alias("lanes"),
        "parts",
        struct(*_POSITION_COLUMNS, "end").alias("place"),
    )

    def find_duplicates(df: DataFrame, *keys: Column | str) -> DataFrame:
        earliest = F.min("place").over(Window.partitionBy(*keys))
        return (
            df.withColumn("late", col("place") > earliest)
            .where("late")
            .select("place.*")
        )

    hot_candidates = candidates.where(col("parts") > fan_in)
    earliest_per_group = hot_candidates.groupBy("digest", "lanes").agg(
        F.min("place").alias("place")
    )
    return find_duplicates(candidates, "digest", "lanes").union(
        find_duplicates(earliest_per_group, "digest")
    )
