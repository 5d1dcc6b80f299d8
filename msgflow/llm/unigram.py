"""Baseline language-model scoring using a smoothed unigram model with exact counts.

Tokens are a text's lowercased words plus an end-of-text token. The vocabulary grows with the
corpus, so only a bounded number of the most frequent tokens are broadcast. These cover most of any
text and would otherwise be hot join keys. The remaining tokens are looked up with a join.
"""

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
)

from msgflow.llm import arrays
from msgflow.llm.documents import unnest_rows
from msgflow.llm.tasks import (
    BATCH_BYTES,
    Batches,
    rebatch_by_bytes,
    map_partitions,
    map_texts,
    text_bytes,
)
from msgflow.operators.joins import join_spread, split_hot_keys
from msgflow.session import settings, get_shuffle_conf_for_keys
from msgflow.sources.paths import scratch_folder, stored

MAX_BROADCAST_TOKENS = 300_000
SMOOTHING = 0.5

_MAX_BROADCAST_TOKEN_BYTES = 64

# Masks are indexed by token length and select the prefix bytes that belong to the token.
_PREFIX_BYTES = 16
_PREFIX_MASKS = (255 * np.tri(_PREFIX_BYTES + 1, _PREFIX_BYTES, -1, np.uint8)).view(
    np.uint64
)
_PREFIX_HASH_MULTIPLIERS = arrays.splitmix64(np.arange(2)) | np.uint64(1)
_HASH_BITS = 21
_TOKEN_BATCH_SIZE = 1 << 14


def _tokenize(texts: pa.Array) -> arrays.Words:
    """Split texts into lowercased words. Words are never empty, so an empty token ends each text."""
    words = arrays.split_words(pc.ascii_lower(texts.view(pa.string())))
    data, byte_offsets = arrays.unpack_strings(words.values)
    text_ends = words.offsets[1:]
    tokens = arrays.pack(
        data, np.insert(byte_offsets, text_ends, byte_offsets[text_ends])
    )
    return arrays.Words(tokens, words.offsets + np.arange(len(words.offsets)))


def _pack_and_hash_prefixes(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's space-padded prefix packed into two uint64 values, and its hash."""
    data, offsets = arrays.unpack_strings(tokens)
    padded = np.append(data ^ ord(" "), np.zeros(_PREFIX_BYTES, np.uint8))
    windows = np.ndarray(len(data) + 1, (np.void, _PREFIX_BYTES), padded, strides=(1,))
    prefixes = windows[offsets[:-1]].view(np.uint64).reshape(-1, 2)
    prefixes &= _PREFIX_MASKS.take(np.diff(offsets), axis=0, mode="clip")
    hashes = (
        prefixes[:, 0] * _PREFIX_HASH_MULTIPLIERS[0]
        + prefixes[:, 1] * _PREFIX_HASH_MULTIPLIERS[1]
    )
    return prefixes, (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)


class _Vocabulary:
    """Token counts, indexed once per worker. Short tokens are identified by their prefix alone."""

    def __init__(self, token_counts: pa.Table):
        token_counts = token_counts.sort_by("count")
        self.tokens = token_counts["token"].combine_chunks()
        self.logs = np.append(np.log10(token_counts["count"].to_numpy() + SMOOTHING), 0)

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The hash table of token indices, each token's prefix, and the indices not in the table."""
        prefixes, hashes = _pack_and_hash_prefixes(self.tokens)
        short_indices = (
            np.diff(arrays.unpack_strings(self.tokens)[1]) < _PREFIX_BYTES
        ).nonzero()[0]
        # On a hash collision, the most frequent token is written last and keeps the slot.
        hash_table = np.full(1 << _HASH_BITS, -1, np.int32)
        hash_table[hashes[short_indices]] = short_indices
        fallback_indices = (hash_table[hashes] != np.arange(len(hashes))).nonzero()[0]
        # Empty slots point to a sentinel prefix that matches no token.
        return (
            hash_table,
            np.vstack([prefixes, _pack_and_hash_prefixes(pa.array([b"no token"]))[0]]),
            fallback_indices,
        )

    def places(self, tokens: pa.Array) -> np.ndarray:
        """Return the index of each token in ``self.tokens``, or -1 if it is absent."""
        hash_table, vocab_prefixes, fallback_indices = self._index
        indices = np.empty(len(tokens), np.int32)
        misses = np.empty(len(tokens), bool)
        for start in range(0, len(tokens), _TOKEN_BATCH_SIZE):
            batch_slice = slice(start, start + _TOKEN_BATCH_SIZE)
            prefixes, hashes = _pack_and_hash_prefixes(tokens[batch_slice])
            indices[batch_slice] = hash_table.take(hashes)
            mismatches = vocab_prefixes.take(indices[batch_slice], axis=0) != prefixes
            misses[batch_slice] = mismatches[:, 0] | mismatches[:, 1]
        misses = misses.nonzero()[0]
        fallback_matches = pc.index_in(
            tokens.take(misses), self.tokens.take(fallback_indices)
        )
        indices[misses] = np.append(fallback_indices, -1)[
            fallback_matches.fill_null(-1).to_numpy()
        ]
        return indices


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct ``token`` (as bytes) and its ``count`` across all texts."""

    def count_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, 4 * BATCH_BYTES):
            token_counts = _tokenize(batch["text"]).values.value_counts()
            yield pa.record_batch(token_counts.flatten(), ["token", "count"])

    texts = docs.select(text_bytes().alias("text"))
    partial_counts = map_partitions(texts, count_batches, "token binary, count long")
    # Skip map-side aggregation: frequent tokens are already combined, and the rest seldom repeat
    # within a task.
    return (
        partial_counts.repartition("token")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def _score_frequent_tokens(vocabulary: DataFrame, max_broadcast_tokens: int) -> Column:
    """Return each text's token count, summed log counts of frequent tokens, and remaining tokens."""
    short_tokens = vocabulary.where(length("token") <= _MAX_BROADCAST_TOKEN_BYTES)
    # Derive the frequency cutoff from a histogram so that no task has to rank the vocabulary.
    magnitude = floor(4 * log2("count")).alias("magnitude")
    histogram = sorted(short_tokens.groupBy(magnitude).count().collect(), reverse=True)
    within_limit = np.cumsum([size for _, size in histogram]) <= max_broadcast_tokens
    min_magnitude = (
        histogram[within_limit.sum() - 1].magnitude if within_limit.any() else math.inf
    )
    frequent_vocab = _Vocabulary(
        short_tokens.where(magnitude >= min_magnitude).toArrow()
    )
    broadcast_vocab = vocabulary.sparkSession.sparkContext.broadcast(frequent_vocab)

    def score_batch(texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        indices = broadcast_vocab.value.places(tokens.values)
        log_counts = broadcast_vocab.value.logs
        is_rare = indices < 0
        return arrays.to_struct_array(
            n_tokens=np.diff(tokens.offsets),
            log_counts=np.add.reduceat(log_counts[indices], tokens.offsets[:-1]),
            rare=arrays.to_list_array(
                tokens.values.filter(is_rare),
                arrays.lengths_to_offsets(is_rare)[tokens.offsets],
            ),
        )

    return_schema = "n_tokens long, log_counts double, rare array<binary>"
    return map_texts(score_batch, return_schema, batch_bytes=4 * BATCH_BYTES)


def _join_token_counts(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Inner-join token occurrences to their counts. Non-broadcast tokens can still be hot keys."""
    rare, hot = split_hot_keys(occurrences, "token")
    matched = rare.join(vocabulary.hint("shuffle_hash"), "token")
    if hot is None:
        return matched
    return matched.unionByName(
        join_spread(hot, vocabulary, ["token"], spread=["serial"])
    )


def compute_unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``, and drop ``text``.

    If ``train_docs`` has N tokens, V of them distinct, a token that occurs c times in it scores
    log10((c + 0.5) / (N + 0.5 (V + 1))), and ``base_score`` is the sum over the text. A null text
    has only the end-of-text token. Every row is counted and scored independently, including
    duplicates. The output columns overwrite existing columns with the same names.
    """
    with scratch_folder(docs.sparkSession, "unigram") as scratch_dir:
        vocabulary = stored(count_tokens(train_docs), scratch_dir)
        total_tokens, vocab_size = vocabulary.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()
        row_struct = struct("*").withField("text", lit("")).alias("row")
        partial_scores = docs.select(
            row_struct,
            _score_frequent_tokens(vocabulary, max_broadcast_tokens).alias("part"),
        )
        row_id = monotonically_increasing_id().alias("serial")
        rows = stored(partial_scores.select("row", "part.*", row_id), scratch_dir)

        rare_counts = _join_token_counts(
            rows.select("serial", explode("rare").alias("token")), vocabulary
        )
        rare_scores = rare_counts.groupBy("serial").agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + SMOOTHING)).alias("rare_log_counts"),
        )
        joined = (
            rows.withColumn("rare", F.size("rare"))
            .join(rare_scores, "serial", "left")
            .fillna(0)
        )
        n_unknown = col("rare") - col("rare_known")
        known_log_counts = col("log_counts") + col("rare_log_counts")
        log_counts = known_log_counts + n_unknown * math.log10(SMOOTHING)
        log_total = math.log10(total_tokens + SMOOTHING * (vocab_size + 1))
        scores = unnest_rows(
            joined,
            n_tokens=col("n_tokens"),
            n_known=col("n_tokens") - n_unknown,
            train_tokens=lit(total_tokens).cast("long"),
            base_score=log_counts - col("n_tokens") * log_total,
        )
        # Each hash join task holds its vocabulary partition in memory to avoid sorting occurrences.
        with settings(
            docs.sparkSession, get_shuffle_conf_for_keys(docs.sparkSession, vocab_size)
        ):
            return stored(scores.drop("text"))
