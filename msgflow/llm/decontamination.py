"""Detect benchmark contamination in documents, allowing a few word-level edits.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence: each
step emits the current word, and a random bit derived from the word and step decides whether to
advance. Two walks misaligned by an edit quickly resynchronize, so a small edit distance becomes a
small Hamming distance between their outputs. A few sampled steps of a walk therefore form a
locality-sensitive hash (LSH) key. Walks are added until the keys reach the target recall, and each
window that shares a key with an item is verified by its exact edit distance.

For a small benchmark, the index is broadcast to avoid shuffling the documents. For a larger one,
the benchmark keys are joined to the window keys. Both strategies find the same leaks.
"""

import math
import pickle
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    length,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from msgflow.llm import arrays
from msgflow.llm.documents import nest_rows, unnest_rows
from msgflow.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    map_partitions,
    map_texts,
    text_bytes,
)
from msgflow.operators.joins import join_spread, prevent_broadcast
from msgflow.sources.paths import scratch_folder, stored

MAX_EDIT_RATE = 0.15
TARGET_RECALL = 0.98
BLOCK_BYTES = 8 << 20

# Longer items are split evenly into passages; a match on any passage counts as a leak.
PASSAGE_WORDS = 64

_SAMPLED_STEPS = 4
_TRIALS = 1000
_PAIR_BITS = 23
_MAX_PAIR_BITS = 28
_WALK_BATCH_SIZE = 1 << 15

# Placeholder for a word that is not in the benchmark. Hash 0 pads a window and stops a walk.
_UNKNOWN_WORD_HASH = np.uint32(0x9E3779B9)

_SEPARATORS = ~arrays.build_byte_mask(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
_LEAKS_SCHEMA = "array<struct<item_id long, edit_distance int>>"
_PASSAGE_SCHEMA = "item long, item_id long, words array<binary>, width long, edits long"


class Walks(NamedTuple):
    """Independent CGK walks, stored as multipliers for their random bits and sampled steps."""

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(cls, width: int, num_walks: int, rng: np.random.Generator) -> "Walks":
        # A word takes two steps on average. Stratify the samples so they fall on different words.
        steps = math.ceil(1.75 * width)
        samples = np.zeros((steps, num_walks), np.uint64)
        for stratum in np.array_split(np.arange(steps), min(_SAMPLED_STEPS, steps)):
            factors = rng.integers(
                2**64, size=num_walks, dtype=np.uint64
            ) | np.uint64(1)
            samples[rng.choice(stratum, num_walks), np.arange(num_walks)] = factors
        return cls(
            rng.integers(2**32, size=(steps, num_walks), dtype=np.uint32) | 1, samples
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one LSH key per walk and window. Each window is a row of word hashes."""
        padded = np.pad(windows, [(0, 0), (0, 1)])
        positions = np.tile(
            np.arange(len(padded)) * padded.shape[1], (self.coins.shape[1], 1)
        )
        keys = np.zeros(positions.shape, np.uint64)
        for coins, samples in zip(self.coins, self.samples):
            words = padded.take(positions)
            sampled = samples.nonzero()[0]
            keys[sampled] += (words[sampled] + np.uint64(1)) * samples[sampled, None]
            positions += (words * coins[:, None]) >> 31
        return keys


def calibrate_walks(width: int, edits: int, recall: float) -> Walks:
    """Return enough walks to reach ``recall`` on simulated windows with ``edits`` random edits."""
    rng = np.random.default_rng([width, edits])
    originals = rng.integers(1, 2**32, (_TRIALS, width + edits), dtype=np.uint32)
    edited = np.array(
        [_apply_random_edits(words, width, edits, rng) for words in originals],
        np.uint32,
    )
    for exponent in count(3):
        walks = Walks.draw(width, 1 << exponent, rng)
        matched = np.logical_or.accumulate(
            walks.keys(originals[:, :width]) == walks.keys(edited)
        )
        meets_recall = (matched.mean(axis=1) >= recall).nonzero()[0]
        if len(meets_recall):
            return Walks(*(table[:, : meets_recall[0] + 1].copy() for table in walks))


def _apply_random_edits(
    words: np.ndarray, width: int, edits: int, rng: np.random.Generator
) -> list[int]:
    edited = words.tolist()
    for pos, edit_type in zip(
        rng.integers(width, size=edits), rng.integers(3, size=edits)
    ):
        removed, added = ((1, 0), (0, 1), (1, 1))[edit_type]
        edited[pos : pos + removed] = [_UNKNOWN_WORD_HASH] * added
    return edited[:width]


def substring_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``.

    Uses the bit-parallel algorithm of Myers (1999).
    """
    match_masks = {}
    for pos, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | (1 << pos)
    high_bit = 1 << (len(pattern) - 1)
    full_mask = (1 << len(pattern)) - 1
    vert_plus, vert_minus = full_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_plus) + vert_plus) ^ vert_plus)
            | match_mask
            | vert_minus
        )
        horiz_plus = vert_minus | ~(diag_zero | vert_plus)
        horiz_minus = vert_plus & diag_zero
        distance += bool(horiz_plus & high_bit) - bool(horiz_minus & high_bit)
        min_distance = min(min_distance, distance)
        vert_plus = ((horiz_minus << 1) | ~(diag_zero | (horiz_plus << 1))) & full_mask
        vert_minus = (horiz_plus << 1) & diag_zero
    return min_distance


def _round_down_width(words: int) -> int:
    """Round a word count down to its three leading bits, reducing it by less than 20%."""
    shift = max(words.bit_length() - 3, 0)
    return (words >> shift) << shift


def _normalize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts into lowercase runs of letters and digits.

    Returns the vocabulary, each token's index into it, and the token offsets of each text.
    """
    chunks = arrays.split_words(texts, _SEPARATORS)
    encoded = chunks.values.dictionary_encode()
    vocab = pc.utf8_lower(encoded.dictionary.view(pa.string()))
    indices = encoded.indices
    # Only the few chunks with non-ASCII punctuation need further splitting by regex.
    needs_split = pc.invert(pc.utf8_is_alnum(vocab))
    spaced = pc.replace_substring_regex(
        vocab.filter(needs_split), r"[^\pL\pM\pN]+", " "
    )
    words = arrays.split_words(pc.replace_with_mask(vocab, needs_split, spaced))
    starts = words.offsets[indices]
    sizes = np.diff(words.offsets)[indices]
    return (
        words.values,
        arrays.concat_ranges(starts, sizes),
        arrays.lengths_to_offsets(sizes)[chunks.offsets],
    )


def _hash_words(vocab: pa.Array) -> np.ndarray:
    """Return a nonzero hash of each word. Collisions can only add candidates."""
    return arrays.hash_strings(vocab).astype(np.uint32) | 1


def _pad_texts(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad both ends of each text with unknown words so that no window spans two texts."""
    starts = offsets + 2 * PASSAGE_WORDS * np.arange(len(offsets))
    padded = np.full(starts[-1], _UNKNOWN_WORD_HASH)
    padded[arrays.concat_ranges(starts[:-1] + PASSAGE_WORDS, np.diff(offsets))] = hashes
    return padded, starts


def _build_passages(
    items: pa.Array, item_ids: pa.Array, texts: pa.Array, rate: float
) -> pa.RecordBatch:
    """Split items into passages (``_PASSAGE_SCHEMA``), each with its maximum edit distance."""
    vocab, indices, offsets = _normalize_words(texts)
    lengths = np.diff(offsets)
    num_passages = -(-lengths // PASSAGE_WORDS)
    rows = np.arange(len(num_passages)).repeat(num_passages)
    min_size, remainder = np.divmod(lengths[rows], num_passages[rows])
    sizes = min_size + (
        arrays.concat_ranges(np.zeros_like(num_passages), num_passages) < remainder
    )
    return pa.record_batch(
        {
            "item": items.take(rows),
            "item_id": item_ids.take(rows),
            "words": arrays.to_list_array(
                vocab.take(indices), arrays.lengths_to_offsets(sizes)
            ),
            "width": pa.array(map(_round_down_width, sizes.tolist()), pa.int64()),
            "edits": (sizes * rate + 1e-9).astype(np.int64),
        }
    )


def _hash_passage_words(passages: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = passages["words"]
    return _hash_words(words.flatten()), arrays.lengths_to_offsets(
        words.value_lengths().to_numpy()
    )


def _passage_keys(
    passages: pa.RecordBatch, width_configs: list[tuple[int, int, Walks]]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the row indices of its passages and their LSH keys per walk."""
    hashes, offsets = _hash_passage_words(passages)
    for width, _, walks in width_configs:
        rows = (passages["width"].to_numpy() == width).nonzero()[0]
        yield width, rows, walks.keys(hashes[offsets[rows, None] + np.arange(width)])


def _pair_filter_bits(words: int) -> int:
    """Return log2 of the bigram filter size. Saturation costs extra walks but misses no leaks."""
    return min(max((8 * words).bit_length(), _PAIR_BITS), _MAX_PAIR_BITS)


def _pair_slots(words: np.ndarray, bits: int) -> np.ndarray:
    return (words[:-1] * np.uint32(0x85EBCA6B) + words[1:]) >> (32 - bits)


def _build_pair_filter(passages: Batches, bits: int) -> np.ndarray:
    """Build a bitmap that marks the hash slot of every word bigram in the passages."""
    bitmap = np.zeros(1 << (bits - 3), np.uint8)
    for hashes, offsets in map(_hash_passage_words, passages):
        slots = np.delete(_pair_slots(hashes, bits), offsets[1:-1] - 1)
        np.bitwise_or.at(bitmap, slots >> 3, (1 << (slots & 7)).astype(np.uint8))
    return bitmap


def _window_keys(
    words: np.ndarray,
    known_pairs: np.ndarray,
    width_configs: list[tuple[int, int, Walks]],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield batches of (width, starts, LSH keys per walk) for windows passing the bigram filter."""
    slots = _pair_slots(words, len(known_pairs).bit_length() + 2)
    known_bits = known_pairs.take(slots >> 3) >> (slots.astype(np.uint8) & 7)
    miss_cumsum = arrays.lengths_to_offsets(~known_bits & 1).astype(np.uint8)
    for width, edits, walks in width_configs:
        # An edit introduces at most two bigrams that are not in the benchmark. A window with more
        # misses than its edits allow cannot be a leak, so skip its walks.
        miss_counts = (
            miss_cumsum[width - 1 :] - miss_cumsum[: len(miss_cumsum) - width + 1]
        )
        candidates = (miss_counts <= 2 * edits).nonzero()[0]
        batch_size = max(_WALK_BATCH_SIZE // walks.coins.shape[1], 1)
        for batch_start in range(0, len(candidates), batch_size):
            starts = candidates[batch_start : batch_start + batch_size]
            yield width, starts, walks.keys(words[starts[:, None] + np.arange(width)])


def _verify_candidates(
    candidates: Iterable[tuple[int, int, dict]], words: tuple
) -> pa.Array:
    """Verify (text row, start, passage) candidates by edit distance and return each text's leaks.

    ``words`` is the output of :func:`_normalize_words` for the texts.
    """
    vocab, indices, offsets = words
    row_leaks = [{} for _ in offsets[1:]]
    token_cache = {}
    for row, start, passage in candidates:
        leaks, item, edits = (
            row_leaks[row],
            (passage["item"], passage["item_id"]),
            passage["edits"],
        )
        if leaks.get(item) != 0:
            if row not in token_cache:
                token_cache[row] = vocab.take(
                    indices[offsets[row] : offsets[row + 1]]
                ).to_pylist()
            end = start + len(passage["words"]) + 2 * edits
            context = token_cache[row][max(start - 2 * edits, 0) : max(end, 0)]
            distance = substring_distance(passage["words"], context)
            if distance <= min(edits, leaks.get(item, edits)):
                leaks[item] = distance
    item_ids = pa.array(
        [item_id for leaks in row_leaks for _, item_id in leaks], pa.int64()
    )
    distances = pa.array(
        [value for leaks in row_leaks for value in leaks.values()], pa.int32()
    )
    return arrays.to_list_array(
        arrays.to_struct_array(item_id=item_ids, edit_distance=distances),
        arrays.lengths_to_offsets([len(leaks) for leaks in row_leaks]),
    )


class BenchmarkIndex:
    """In-memory index of a small benchmark's passages, with sorted LSH keys per window width."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, max_edit_rate: float, recall: float
    ):
        self.passages = _build_passages(
            pa.array(np.arange(len(texts))), item_ids, texts, max_edit_rate
        )
        bits = _pair_filter_bits(len(self.passages["words"].values))
        self.known_pairs = _build_pair_filter([self.passages], bits)
        widths, edits = (self.passages[name].to_pylist() for name in ("width", "edits"))
        max_edits = dict(sorted(zip(widths, edits)))
        self.classes = [
            (*params, calibrate_walks(*params, recall)) for params in max_edits.items()
        ]
        self.keys = {}
        for width, rows, keys in _passage_keys(self.passages, self.classes):
            order = keys.argsort(axis=None)
            self.keys[width] = keys.take(order), rows[order % len(rows)].astype(
                np.int32
            )

    def _candidates(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (window start, passage index) pairs that share an LSH key."""
        for width, starts, probes in _window_keys(
            words, self.known_pairs, self.classes
        ):
            (keys, passages), probes = self.keys[width], probes.ravel()
            lower_bounds = np.searchsorted(keys, probes)
            hits = (keys.take(lower_bounds, mode="clip") == probes).nonzero()[0]
            match_counts = (
                np.searchsorted(keys, probes[hits], "right") - lower_bounds[hits]
            )
            matched_passages = passages[
                arrays.concat_ranges(lower_bounds[hits], match_counts)
            ]
            window_starts = starts[hits % len(starts)].repeat(match_counts)
            yield from set(zip(window_starts.tolist(), matched_passages.tolist()))

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark items found in each text, with their minimum edit distances."""
        vocab, indices, offsets = words = _normalize_words(texts)
        hashes, bounds = _pad_texts(_hash_words(vocab)[indices], offsets)
        rows = arrays.offsets_to_row_ids(bounds)
        text_starts = bounds + PASSAGE_WORDS
        get_passage = cache(
            lambda passage_idx: self.passages.slice(passage_idx, 1).to_pylist()[0]
        )
        candidates = (
            (rows[start], start - text_starts[rows[start]], get_passage(passage_idx))
            for start, passage_idx in self._candidates(hashes)
        )
        return _verify_candidates(candidates, words)


def _find_leaks_by_broadcast(
    docs: DataFrame, items: DataFrame, rate: float, recall: float
) -> DataFrame:
    """Return nested rows with ``leaks`` using a broadcast index. The items must fit in one task."""

    def build_index(batches: Batches) -> Batches:
        index = BenchmarkIndex(*pa.concat_batches([*batches]).columns, rate, recall)
        yield pa.record_batch({"index": [pickle.dumps(index)]})

    [index_row] = map_partitions(
        items.repartition(1), build_index, "index binary"
    ).collect()
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        pickle.loads(index_row[0])
    )
    leaks_col = map_texts(
        lambda texts: broadcast_index.value.leaks(texts), _LEAKS_SCHEMA, "row.text"
    )
    return nest_rows(docs).withColumn("leaks", leaks_col)


def _build_key_batch(
    width: int, keys: np.ndarray, **id_columns: np.ndarray
) -> pa.RecordBatch:
    columns = {"width": np.full(keys.size, width), "key": keys.ravel().view(np.int64)}
    return pa.record_batch(
        columns | {name: np.tile(ids, len(keys)) for name, ids in id_columns.items()}
    )


def _join_candidates(
    texts: DataFrame, passages: DataFrame, recall: float, scratch: str
) -> DataFrame:
    """Join on LSH keys and collect the window ``starts`` per text ``serial`` and ``passage``."""
    stats = (
        passages.groupBy("width").agg(F.max("edits"), F.sum(F.size("words"))).collect()
    )
    width_configs = [
        (width, edits, calibrate_walks(width, edits, recall))
        for width, edits, _ in stats
    ]
    bits = _pair_filter_bits(sum(num_words for _, _, num_words in stats))

    def build_partial_filter(batches: Batches) -> Batches:
        cells = _build_pair_filter(batches, bits).view(np.int64)
        yield pa.record_batch({"cell": cells.nonzero()[0], "bits": cells[cells != 0]})

    filters = map_partitions(
        passages.select("words"), build_partial_filter, "cell long, bits long"
    )
    cells, values = filters.groupBy("cell").agg(bit_or("bits")).toArrow().columns
    known_pairs = np.zeros(1 << (bits - 6), np.int64)
    known_pairs[cells.to_numpy()] = values.to_numpy()
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        known_pairs.view(np.uint8)
    )

    def hash_passages(batches: Batches) -> Batches:
        for batch in batches:
            for width, rows, keys in _passage_keys(batch, width_configs):
                yield _build_key_batch(
                    width, keys, passage=batch["passage"].to_numpy()[rows]
                )

    def hash_windows(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            vocab, indices, offsets = _normalize_words(batch["text"])
            hashes, bounds = _pad_texts(_hash_words(vocab)[indices], offsets)
            for width, starts, keys in _window_keys(
                hashes, broadcast_filter.value, width_configs
            ):
                rows = bounds.searchsorted(starts, "right") - 1
                positions = starts - bounds[rows] - PASSAGE_WORDS
                yield _build_key_batch(
                    width,
                    keys,
                    serial=batch["serial"].to_numpy()[rows],
                    start=positions,
                )

    keys = map_partitions(passages, hash_passages, "width long, key long, passage long")
    probes = map_partitions(
        texts, hash_windows, "width long, key long, serial long, start long"
    )
    joined = join_spread(
        stored(probes, scratch), stored(keys, scratch), ["width", "key"], ["serial"]
    )
    hits = joined.groupBy("serial", "passage").agg(collect_set("start").alias("starts"))
    return stored(hits, scratch)


def _find_leaks_by_join(
    docs: DataFrame, items: DataFrame, rate: float, recall: float
) -> DataFrame:
    """Return nested rows with ``leaks`` using a join, for a benchmark of any size.

    ``leaks`` is null for rows that have no candidates.
    """

    def split_items(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            yield _build_passages(batch["item"], batch["item_id"], batch["text"], rate)

    def verify(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            candidates = (
                (row, start, passage)
                for row, passages in enumerate(batch["passages"])
                for passage in passages.as_py()
                for start in passage["starts"]
            )
            leaks = _verify_candidates(candidates, _normalize_words(batch["text"]))
            yield pa.record_batch({"serial": batch["serial"], "leaks": leaks})

    row_id = monotonically_increasing_id()
    nested_df = stored(nest_rows(docs, row_id.alias("serial")))
    texts = nested_df.select("serial", text_bytes("row.text").alias("text"))
    with scratch_folder(docs.sparkSession, "leaks") as scratch:
        passages = map_partitions(
            items.withColumn("item", row_id), split_items, _PASSAGE_SCHEMA
        )
        passages = stored(passages.withColumn("passage", row_id), scratch)
        hits = _join_candidates(texts, passages, recall, scratch)
        hits = join_spread(hits, passages, ["passage"], ["serial"])
        passage = struct("item", "item_id", "words", "edits", "starts")
        candidates_df = hits.groupBy("serial").agg(
            collect_list(passage).alias("passages")
        )
        candidates_df = texts.join(prevent_broadcast(candidates_df), "serial")
        leaks_df = stored(
            map_partitions(candidates_df, verify, f"serial long, leaks {_LEAKS_SCHEMA}")
        )
    return nested_df.join(leaks_df, "serial", "left")


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float,
    recall: float,
    block_bytes: int,
) -> DataFrame:
    if not (0 <= max_edit_rate <= 0.25 and 0 < recall < 1):
        raise ValueError(
            "the edit rate must be from 0 to 0.25, and the recall between 0 and 1"
        )
    items = benchmark.select(
        col("item_id").cast("long"), text_bytes().alias("text")
    ).distinct()
    size = items.agg(F.sum(length("text") + 8)).first()[0]
    no_leaks = array().cast(_LEAKS_SCHEMA)
    if not size:
        return nest_rows(docs, no_leaks.alias("leaks"))
    search = _find_leaks_by_broadcast if size <= block_bytes else _find_leaks_by_join
    nested_df = search(docs, items, max_edit_rate, recall)
    return nested_df.withColumn(
        "leaks", sort_array(array_distinct(coalesce("leaks", no_leaks)))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = MAX_EDIT_RATE,
    recall: float = TARGET_RECALL,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the ``leaks`` (``item_id``, ``edit_distance``) and ``contaminated`` columns.

    An item of ``benchmark`` (``item_id``, ``text``) has leaked if a span of the document matches it
    within ``max_edit_rate`` word edits per item word. Words are lowercased runs of letters and
    digits. Every reported leak is verified. Exact copies are always found, and copies with the
    maximum number of edits are found with a probability of about ``recall``.

    Texts and items that are null or have no words match nothing. Items are deduplicated, and an
    item without an id is reported with a null id. Rows are processed independently. A benchmark
    larger than ``block_bytes`` is joined to the documents instead of being broadcast.
    """
    nested_df = _with_leaks(docs, benchmark, max_edit_rate, recall, block_bytes)
    return unnest_rows(nested_df, leaks=col("leaks"), contaminated=F.size("leaks") > 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = MAX_EDIT_RATE,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a leak and return the rest unchanged."""
    nested_df = _with_leaks(docs, benchmark, max_edit_rate, recall, BLOCK_BYTES)
    return unnest_rows(nested_df.where(F.size("leaks") == 0))
