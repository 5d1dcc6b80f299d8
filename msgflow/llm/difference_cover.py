"""Deduplicate repeated word sequences using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences take every value. Any two
positions can be shifted into the cover by a common offset smaller than the period. It is therefore
enough to hash short anchors at the cover positions: two equal windows contain an anchor at the same
offset regardless of alignment, and are found by extending that anchor left and right.
"""

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from msgflow.llm import arrays
from msgflow.llm.documents import unnest_with_result
from msgflow.llm.repeats import (
    Anchors,
    TextUnits,
    merge_batch_spans,
    with_duplicate_spans,
)
from msgflow.llm.tasks import BATCH_BYTES, arrow_function

WINDOW_WORDS = 20
SHARD_UNITS = 1 << 14

# Shorter anchors would match by chance too often; longer periods make the cover search slow.
_ANCHOR_WORDS = 8
_MAX_PERIOD = 31


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences take every value modulo ``period``."""
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(arrays.to_list_array(words, offsets), pa.scalar(b" "))


class CoverMatcher:
    """Finds duplicate word windows by matching their aligned anchors."""

    def __init__(self, window: int, lane_units: int):
        if window < 1:
            raise ValueError("a window needs at least one word")
        self.window, self.lane_units = window, lane_units
        self.period = min(max(window - _ANCHOR_WORDS + 1, 1), _MAX_PERIOD)
        self.anchor_words = window - self.period + 1
        self.in_cover = np.isin(np.arange(self.period), difference_cover(self.period))

    def units(self, texts: pa.Array) -> TextUnits:
        """Split texts into words, each with one trailing space."""
        words = arrays.split_words(texts)
        spaced = pc.binary_join_element_wise(
            words.values, pa.scalar(b""), pa.scalar(b" ")
        )
        return TextUnits(*arrays.unpack_strings(spaced), words.offsets)

    def _cover(self, units: TextUnits, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each anchor's position, its row, and the starts of its first and last windows."""
        rows = arrays.offsets_to_row_ids(units.offsets)
        text_pos = np.arange(len(rows)) + (starts - units.offsets[:-1])[rows]
        pos = self.in_cover[text_pos % self.period].nonzero()[0]
        rows = rows[pos]
        min_start = np.maximum(pos - self.period + 1, units.offsets[rows])
        max_start = np.minimum(pos, units.offsets[rows + 1] - self.window)
        return tuple(
            column[min_start <= max_start]
            for column in (pos, rows, min_start, max_start)
        )

    def anchors(self, texts: TextUnits) -> Anchors:
        pos, _, min_start, max_start = self._cover(
            texts, np.zeros(len(texts.offsets) - 1, np.int64)
        )
        word_hashes = arrays.hash_strings(arrays.pack(texts.data, texts.bounds))
        factors = arrays.splitmix64(np.arange(self.anchor_words)) | np.uint64(1)
        anchor_hashes = sum(
            word_hashes[pos + step] * factor for step, factor in enumerate(factors)
        )
        return Anchors(anchor_hashes, min_start, max_start - min_start + 1)

    def repeats(
        self, segments: TextUnits, starts: np.ndarray, shard_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the start positions of duplicate windows.

        Equal anchors are extended together, one word at a time, to avoid pairwise comparisons.
        """
        pos, rows, min_start, max_start = self._cover(segments, starts)
        word_ids = (
            arrays.pack(segments.data, segments.bounds)
            .dictionary_encode()
            .indices.to_numpy()
        )
        right_ids = [arrays.offsets_to_row_ids(shard_offsets)[rows]]
        for step in range(self.window):
            right_ids.append(
                arrays.factorize_pairs(
                    right_ids[-1], word_ids.take(pos + step, mode="clip")
                )
            )
        duplicate_starts = []
        left_ids = right_ids[self.anchor_words]
        for step in range(self.period):
            valid = (min_start <= pos - step) & (pos - step <= max_start)
            window_ids = arrays.factorize_pairs(
                left_ids[valid], right_ids[self.window - step][valid]
            )
            duplicate_starts.append(pos[valid][arrays.is_duplicate(window_ids)] - step)
            left_ids = arrays.factorize_pairs(
                left_ids, word_ids.take(pos - step - 1, mode="clip")
            )
        return np.concatenate(duplicate_starts)


def remove_repeated_words(
    docs: DataFrame, window: int = WINDOW_WORDS, lane_units: int = SHARD_UNITS
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower position in the same one.
    Words are split on ASCII whitespace and compared exactly, and all windows are evaluated against
    the original input. Every row is returned with ``n_words``, ``n_removed`` and ``kept_text`` (the
    remaining words joined by single spaces), replacing any columns with those names. A null text
    has no words. Rows with the same id and text count as one document, and null ids sort last.
    ``lane_units`` limits the work that one group adds to a task and does not affect the result.
    """

    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for start, end in arrays.chunk_row_ranges(
                arrays.unpack_strings(texts)[1], BATCH_BYTES
            ):
                words = arrays.split_words(texts[start:end])
                rows, starts, ends = merge_batch_spans(spans[start:end], words.offsets)
                keep_mask = np.ones(len(words.values), bool)
                keep_mask[
                    arrays.concat_ranges(words.offsets[rows] + starts, ends - starts)
                ] = False
                offsets = arrays.lengths_to_offsets(keep_mask)[words.offsets]
                yield arrays.to_struct_array(
                    n_words=np.diff(words.offsets),
                    n_removed=np.diff(words.offsets - offsets),
                    kept_text=_join_words(words.values.filter(keep_mask), offsets).view(
                        pa.string()
                    ),
                )

    remove_udf = arrow_function(
        remove_spans, "n_words long, n_removed long, kept_text string"
    )
    spans_df = with_duplicate_spans(docs, CoverMatcher(window, lane_units))
    return unnest_with_result(
        spans_df.withColumn("result", remove_udf("text", "spans"))
    )
