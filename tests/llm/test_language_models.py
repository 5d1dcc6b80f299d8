import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from msgflow.llm import context_mixing, queries, tasks
from msgflow.llm.context_counts import Counters, sum_by_key
from msgflow.llm.context_mixing import (
    ContextModel,
    CachedPredictor,
    fit_context_model,
    score_texts,
)
from msgflow.llm.unigram import compute_unigram_scores
from msgflow.session import settings
from tests.llm.corpora import (
    edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for text in texts:
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(math.log10((count + 0.5) / total) for count in token_counts)
        yield len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), pytest.approx(score)


def bits_per_byte(model, *texts):
    bits, sizes = CachedPredictor(model).code_lengths(
        pa.array([text.encode() for text in texts])
    )
    return bits / sizes


def make_noise_texts(count, size):
    """Generate random ASCII texts in which almost every event is unique."""
    characters = np.random.default_rng(size).integers(33, 127, (count, size), np.uint8)
    return pa.array([row.tobytes() for row in characters])


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_model(
        table(spark, [(n, random_text(200, n)) for n in range(150)]), table_bits=20
    )


def test_bits_per_byte_is_low_for_held_out_text_and_high_for_reversed_text(model):
    text = random_text(500, "held out")
    original_bpb, reversed_bpb = bits_per_byte(model, text, text[::-1])
    assert original_bpb < 1.9 and reversed_bpb > 2 * original_bpb


def test_trained_mixers_outperform_uniform_weights(model):
    text = random_text(500, "held out")
    assert bits_per_byte(model, text) < bits_per_byte(
        ContextModel.untrained(model.counters), text
    )


def test_online_learning_lowers_bits_per_byte_on_out_of_domain_text(model, monkeypatch):
    text = random_text(2000, "foreign")[::-1]
    adaptive_bpb = bits_per_byte(model, text)
    monkeypatch.setattr(context_mixing, "_LEARNING_RATE", 0)
    assert adaptive_bpb < 0.9 * bits_per_byte(model, text)


def test_next_byte_probabilities_sum_to_one(model):
    events, _ = context_mixing.extract_events(
        pa.array([random_text(30, "start").encode()])
    )
    next_events = ((events[-5] >> np.uint64(8)) << np.uint64(8)) | np.arange(
        256, dtype=np.uint64
    )
    sequences = [events[:-5], *(np.append(events[:-5], event) for event in next_events)]
    weights = np.tile(np.float32([1, 0, 0]), (257, 1, 1))
    nats = CachedPredictor(model)._read(
        np.concatenate(sequences), np.array([*map(len, sequences)]), weights
    )
    assert np.exp(nats[0] - nats[1:]).sum() == pytest.approx(1, abs=1e-3)


def test_scores_are_independent_of_other_rows_and_batch_size(spark, model, monkeypatch):
    docs = with_conflicting_columns(
        table(spark, edge_case_documents()), "score", "bits_per_byte"
    )
    rows = score_texts(docs, model).collect()
    monkeypatch.setattr(context_mixing, "_POOLED_BYTES", 4096)
    assert len(rows) == len(edge_case_documents())
    for row in rows:
        assert row.score < 0
        assert row.bits_per_byte == pytest.approx(
            bits_per_byte(model, row.text or "")[0], rel=1e-4
        )


def test_context_counts_are_exact_and_zero_for_unseen_contexts(model):
    def to_events(*texts):
        return context_mixing.extract_events(
            pa.array([text.encode() for text in texts])
        )[0]

    def iter_context_bits(events):
        for mask in context_mixing._CONTEXT_MASKS.tolist():
            for bit_index in range(8):
                for event in events.tolist():
                    yield (mask, event & mask, bit_index), (event & 0xFF) >> (
                        7 - bit_index
                    )

    counts = Counter(
        iter_context_bits(to_events(*(random_text(200, n) for n in range(150))))
    )
    events = to_events(random_text(100, "held out"), random_text(100, "held out")[::-1])
    zeros, ones = model._counts(events, None)
    assert zeros.ravel().tolist() == [
        counts[node, bits & ~1] for node, bits in iter_context_bits(events)
    ]
    assert ones.ravel().tolist() == [
        counts[node, bits | 1] for node, bits in iter_context_bits(events)
    ]


@pytest.mark.parametrize("table_bits", [0, 14])
def test_scores_are_unchanged_when_contexts_exceed_table_capacity(
    spark, monkeypatch, table_bits
):
    monkeypatch.setattr(context_mixing, "_EVENTS_PER_SHARD", 4000)
    train_docs = table(spark, [(n, random_text(200, n)) for n in range(30)])
    rows = [
        *edge_case_documents(),
        (100, random_text(200, 3)),
        (101, random_text(200, "held out")[::-1]),
    ]
    docs = with_conflicting_columns(table(spark, rows), "score", "digest")

    def fit_and_score(*fit_args):
        scored = score_texts(docs, fit_context_model(train_docs, *fit_args)).collect()
        return [row.score for row in sorted(scored, key=lambda row: row.text or "")]

    assert fit_and_score(table_bits) == pytest.approx(fit_and_score(), rel=1e-5)


def test_peak_memory_is_bounded_when_scoring_high_entropy_texts(model):
    texts = make_noise_texts(500, 4000)
    tracemalloc.start()
    try:
        CachedPredictor(model).code_lengths(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 180e6


def test_scores_are_unchanged_when_events_exceed_cache_capacity(model, monkeypatch):
    texts = [text or "" for _, text in edge_case_documents()]
    expected = bits_per_byte(model, *texts)
    monkeypatch.setattr(context_mixing, "_REMEMBERED_EVENTS", 500)
    monkeypatch.setattr(context_mixing, "_PASSING_EVENTS", 300)
    assert bits_per_byte(model, *texts) == pytest.approx(expected, rel=1e-9)


def test_block_lookup_keys_are_complete_and_bounded(model, monkeypatch):
    monkeypatch.setattr(context_mixing, "_BLOCK_KEYS", 5000)
    texts = pa.concat_arrays(
        [make_noise_texts(40, 300), make_noise_texts(1, 9000), make_noise_texts(40, 20)]
    )
    blocks = list(
        context_mixing._iter_text_blocks(
            model.counters, [pa.record_batch({"text": texts})]
        )
    )
    assert pa.concat_arrays([block["text"] for block, _ in blocks]) == texts
    for block, keys in blocks:
        events, _ = context_mixing.extract_events(block["text"])
        required_keys = np.unique(context_mixing._context_keys(events))
        assert (
            keys.tolist() == required_keys[model.counters.lacks(required_keys)].tolist()
        )
        assert len(keys) <= 5000 or len(block) == 1


def test_partial_counts_cover_all_events_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(context_mixing, "_POOLED_BYTES", 2000)
    monkeypatch.setattr(context_mixing, "_EVENTS_COUNTED_TOGETHER", 3000)
    texts = pa.concat_arrays(
        [make_noise_texts(2, 200)] * 30 + [make_noise_texts(60, 200)]
    )
    batches = list(context_mixing._partial_counts([pa.record_batch({"text": texts})]))
    counted_events = np.concatenate(
        [np.repeat(batch["event"], batch["count"]) for batch in batches]
    )
    assert sorted(counted_events.view(np.uint64)) == sorted(
        context_mixing.extract_events(texts)[0]
    )
    assert max(map(len, batches)) < 4100


def test_one_off_events_do_not_prevent_caching_of_recurring_events(model, monkeypatch):
    monkeypatch.setattr(context_mixing, "_REMEMBERED_EVENTS", 5000)
    cache_misses = []
    original_opinions = ContextModel.opinions

    def spy_opinions(self, events, joined):
        cache_misses.extend(events)
        return original_opinions(self, events, joined)

    predictor = CachedPredictor(model)
    texts = pa.array([random_text(200, "usual").encode()])
    predictor.code_lengths(make_noise_texts(10, 1000))
    first, second = (predictor.code_lengths(texts)[0] for _ in range(2))
    monkeypatch.setattr(ContextModel, "opinions", spy_opinions)
    assert predictor.code_lengths(texts)[0] == first == second
    assert not cache_misses


def test_event_counts_are_exact_with_few_shuffled_rows(spark, monkeypatch):
    texts = pa.concat_arrays([make_noise_texts(100, 2000), make_noise_texts(30, 2000)])
    docs = table(
        spark, [(n, text.decode()) for n, text in enumerate(texts.to_pylist())]
    )
    shuffle_row_counts = []
    original_repartition = type(docs).repartition

    def spy_repartition(df, *keys):
        shuffle_row_counts.append(df.count())
        return original_repartition(df, *keys)

    monkeypatch.setattr(type(docs), "repartition", spy_repartition)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        actual = context_mixing._count_events(docs).toArrow().sort_by("event")
    events, counts = np.unique_counts(
        context_mixing.extract_events(texts)[0].view(np.int64)
    )
    assert actual.to_pydict() == {"event": events.tolist(), "count": counts.tolist()}
    assert 0 < sum(shuffle_row_counts) < len(events) / 10


def test_arrow_batches_of_large_rows_stay_within_byte_limit(spark):
    def measure_batches(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    df = spark.range(0, 400, 1, 1).selectExpr("rpad(id, 50000, 'a') AS text")
    with tasks.limit_arrow_batch_size(spark):
        batch_sizes = [
            row.size
            for row in tasks.map_partitions(df, measure_batches, "size long").collect()
        ]
    assert max(batch_sizes) <= tasks.BATCH_BYTES and sum(batch_sizes) >= 400 * 50000


def test_low_counts_pack_into_under_six_bytes_per_key():
    rng = np.random.default_rng(1)
    contexts = rng.integers(1 << 24, size=20_000).repeat(3)
    keys = contexts << 8 | rng.integers(ord("a"), ord("z"), len(contexts))
    counters = Counters.of(*sum_by_key(keys, rng.geometric(0.2, len(keys))))
    assert len(counters.packed()) < 6 * len(counters.keys)


@pytest.mark.parametrize("size", [1, 2, 5000])
def test_packing_round_trips_small_scaled_and_unseen_counts(size):
    rng = np.random.default_rng(size)
    counters = Counters.of(
        *sum_by_key(rng.integers(4096, size=900), 4 ** rng.integers(16, size=900))
    )
    keys = np.append(np.sort(rng.permutation(6000)[:size]), 5 << 40)
    parts = [
        Counters(subset, counters.search(subset)).packed()
        for subset in (keys[1::2], keys[::2])
    ]
    restored = Counters.unpacked(parts)
    assert restored.keys.tolist() == keys.tolist()
    assert (
        restored.pairs.tolist()
        == counters.search(keys).tolist()
        == counters.look_up(keys).tolist()
    )
    assert (
        counters.lacks(keys).tolist()
        == (~np.isin(keys >> 8, counters.keys >> 8)).tolist()
    )


@pytest.mark.parametrize("shared_tokens", [0, 50])
def test_unigram_scores_match_reference_on_edge_case_documents(spark, shared_tokens):
    docs = with_conflicting_columns(
        table(spark, edge_case_documents()), "n_tokens", "token", "serial"
    )
    docs = docs.withColumn("copy", docs.text)
    rows = compute_unigram_scores(
        docs, docs.where("doc_id < 7"), shared_tokens
    ).collect()
    train_texts = [
        text
        for doc_id, text in edge_case_documents()
        if doc_id is not None and doc_id < 7
    ]
    assert len(rows) == len(edge_case_documents())
    assert [row[-4:] for row in rows] == list(
        reference_unigram_scores([row.copy for row in rows], train_texts)
    )


def test_tokens_with_common_prefix_are_counted_separately(spark):
    # Synthetic words of varying length; those of equal length differ only in their last byte.
    words = [
        "a" * size + suffix for size in range(70) for suffix in ("a", "b", "\x00", "!")
    ]
    train_texts = [
        " ".join([word] * (1 + n % 7)) for n, word in enumerate(words) if n % 3
    ]
    docs, train_docs = (
        table(spark, list(enumerate(texts))) for texts in (words, train_texts)
    )
    rows = sorted(compute_unigram_scores(docs, train_docs).collect())
    assert [row[-4:] for row in rows] == list(
        reference_unigram_scores(words, train_texts)
    )


def test_language_model_scores_query_on_stored_documents(spark, stored_dir):
    ids, texts = zip(
        *sorted(
            queries.read_corpus_table(spark, stored_dir)["doc_id", "text"].collect()
        )
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in ids]
    expected = reference_unigram_scores(
        texts, [text for text, is_test in zip(texts, held_out) if not is_test]
    )

    rows = sorted(queries.language_model_scores(spark, stored_dir).collect())

    assert [row[:6] for row in rows] == [
        (*key, *scores) for key, scores in zip(zip(ids, held_out), expected)
    ]
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.6
