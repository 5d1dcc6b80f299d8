"""Exact substring deduplication using suffix arrays.

A corpus-wide suffix array would not fit on one machine and is not needed: only suffixes that start
with the same window must be sorted together. A window's minimizer (the smallest hash of its k-grams)
depends only on its content, so partitioning by it sends identical windows to the same lane. They
are adjacent in that lane's suffix array, and all but the first occurrence are duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when

from msgflow.llm import arrays
from msgflow.llm.documents import unnest_rows, unnest_with_result
from msgflow.llm.repeats import (
    Anchors,
    TextUnits,
    merge_batch_spans,
    with_duplicate_spans,
)
from msgflow.llm.suffix_array import build_suffix_arrays
from msgflow.llm.tasks import BATCH_BYTES, arrow_function

WINDOW_BYTES = 100
SHARD_UNITS = 1 << 16

_BYTE_HASHES = arrays.splitmix64(np.arange(256))
_COMPARE_BATCH_SIZE = 1 << 11
_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start long, end long>>, kept binary"


class SuffixMatcher:
    """Finds duplicate byte windows by comparing adjacent suffix array entries."""

    def __init__(self, window: int, lane_units: int):
        if window < 1:
            raise ValueError("a window needs at least one byte")
        self.window, self.lane_units = window, lane_units
        self.anchor_bytes = max(window * 2 // 5, 1)

    def units(self, texts: pa.Array) -> TextUnits:
        data, offsets = arrays.unpack_strings(texts)
        return TextUnits(data, np.arange(len(data) + 1, dtype=np.int32), offsets)

    def _window_starts(self, texts: TextUnits) -> np.ndarray:
        """Return a mask of the byte positions where a full window fits within the text."""
        sizes = np.diff(texts.offsets)
        tail_sizes = np.minimum(sizes, self.window - 1)
        return np.tile([True, False], len(sizes)).repeat(
            np.c_[sizes - tail_sizes, tail_sizes].ravel()
        )

    def anchors(self, texts: TextUnits) -> Anchors:
        hashes = minimizers = arrays.hash_windows(
            _BYTE_HASHES.take(texts.data), self.anchor_bytes
        )
        for step in arrays.doubling_steps(self.window - self.anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        text_bounds = np.append(texts.offsets, texts.offsets - self.window + 1).clip(
            0, len(minimizers)
        )
        run_bounds = np.sort(np.append(arrays.run_offsets(minimizers), text_bounds))
        starts, window_counts = run_bounds[:-1], np.diff(run_bounds)
        starts, window_counts = (
            starts[window_counts > 0],
            window_counts[window_counts > 0],
        )
        # A run that continues past its minimizer's position contains it twice, so it may match itself.
        expiry_positions = (hashes[: len(minimizers)] == minimizers).nonzero()[0]
        may_self_match = np.searchsorted(expiry_positions, starts) < np.searchsorted(
            expiry_positions, starts + window_counts - 1
        )
        num_copies = self._window_starts(texts)[starts] * (1 + may_self_match)
        return Anchors(
            *(
                column.repeat(num_copies)
                for column in (minimizers[starts], starts, window_counts)
            )
        )

    def repeats(
        self, segments: TextUnits, starts: np.ndarray, lane_offsets: np.ndarray
    ) -> np.ndarray:
        lane_offsets = segments.offsets[lane_offsets]
        has_full_window = self._window_starts(segments)
        suffixes = build_suffix_arrays(segments.data, lane_offsets)
        suffixes = suffixes[has_full_window[suffixes]]
        shape = (len(segments.data) - self.window + 1,)
        windows = np.ndarray(shape, f"V{self.window}", segments.data, strides=(1,))
        is_run_start = np.ones(len(suffixes), bool)
        for start in range(1, len(suffixes), _COMPARE_BATCH_SIZE):
            batch = windows[
                suffixes[start - 1 : start + _COMPARE_BATCH_SIZE, None]
            ].view(np.uint8)
            is_run_start[start : start + _COMPARE_BATCH_SIZE] = (
                batch[1:] != batch[:-1]
            ).any(axis=1)
        is_run_start[arrays.lengths_to_offsets(has_full_window)[lane_offsets[:-1]]] = (
            True
        )
        run_starts = is_run_start.nonzero()[0]
        first_occurrences = np.minimum.reduceat(suffixes, run_starts)
        return suffixes[
            suffixes
            != first_occurrences.repeat(np.diff(run_starts, append=len(suffixes)))
        ]


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    data, offsets = arrays.unpack_strings(texts)
    rows, starts, ends = merge_batch_spans(spans, offsets)
    is_removed = np.zeros(len(data), bool)
    is_removed[arrays.concat_ranges(offsets[rows] + starts, ends - starts)] = True
    if whole_characters and len(rows):
        char_starts = (data & 0xC0 != 0x80).nonzero()[0]
        is_char_removed = np.logical_or.reduceat(is_removed, char_starts)
        is_removed = is_char_removed.repeat(np.diff(char_starts, append=len(data)))
    cumulative_removed = arrays.lengths_to_offsets(is_removed)[offsets]
    return arrays.to_struct_array(
        n_bytes=np.diff(offsets),
        n_removed=np.diff(cumulative_removed),
        spans=arrays.to_list_array(
            arrays.to_struct_array(start=starts, end=ends),
            np.searchsorted(rows, np.arange(len(offsets))),
        ),
        kept=arrays.pack(data[~is_removed], offsets - cumulative_removed),
    )


def _with_dedup_result(
    docs: DataFrame, window: int, lane_units: int, whole_characters: bool
) -> DataFrame:
    def remove_duplicate_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for start, end in arrays.chunk_row_ranges(
                arrays.unpack_strings(texts)[1], BATCH_BYTES
            ):
                yield _remove_spans(
                    texts[start:end], spans[start:end], whole_characters
                )

    docs_with_spans = with_duplicate_spans(docs, SuffixMatcher(window, lane_units))
    return docs_with_spans.withColumn(
        "result",
        arrow_function(remove_duplicate_spans, _RESULT_SCHEMA)("text", "spans"),
    )


def remove_repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, lane_units: int = SHARD_UNITS
) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that also occurs at an earlier position.

    An earlier occurrence is in a document with a smaller ``doc_id``, or at a lower offset in the
    same document, where the two may overlap. Matches never cross document boundaries and are all
    evaluated against the original input.

    Every row is returned with ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed ranges,
    half-open) and ``kept`` (the remaining bytes), overwriting existing columns with those names.
    Null text is treated as empty. Rows with the same id and text count as one document, and null
    ids sort last. ``lane_units`` limits a task's work per group and does not affect the result.
    """
    return unnest_with_result(
        _with_dedup_result(docs, window, lane_units, whole_characters=False)
    )


def strip_repeated_passages(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Deduplicate ``text`` as in :func:`remove_repeated_bytes`, preserving the input columns.

    Partially covered characters are removed entirely to keep the UTF-8 valid. Rows whose text is
    fully removed are dropped; rows with no removals, including null and empty texts, are unchanged.
    """
    results = _with_dedup_result(docs, window, SHARD_UNITS, whole_characters=True)
    is_unchanged = col("result.n_removed") == 0
    text = when(is_unchanged, col("row.text")).otherwise(
        col("result.kept").cast("string")
    )
    retained_docs = results.where(is_unchanged | (length("result.kept") > 0))
    return unnest_rows(
        retained_docs.withColumn("row", col("row").withField("text", text))
    )
