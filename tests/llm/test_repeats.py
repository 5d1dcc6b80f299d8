"""Test word- and byte-level substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from msgflow.llm import queries, repeats
from msgflow.llm.difference_cover import difference_cover, remove_repeated_words
from msgflow.llm.suffix_array import build_suffix_arrays
from msgflow.llm.suffix_dedup import (
    SuffixMatcher,
    remove_repeated_bytes,
    strip_repeated_passages,
)
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    sort_rows,
    edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)


def mark_duplicate_spans(rows, tokenize, window):
    """Return each row's ID, retained units and a mask of the units covered by a duplicate window."""

    def sort_key(row):
        doc_id, text = row
        signed_order = xxh64_intdigest((text or "").encode(), 42) ^ (1 << 63)
        return 2**63 if doc_id is None else doc_id, signed_order

    seen, results = set(), {}
    for row in sorted(set(rows), key=sort_key):
        units = tokenize((row[1] or "").encode())
        removed = [False] * len(units)
        for start in range(len(units) - window + 1):
            if units[start : start + window] in seen:
                removed[start : start + window] = [True] * window
            seen.add(units[start : start + window])
        results[row] = [
            unit for unit, is_removed in zip(units, removed) if not is_removed
        ], removed
    return [(row[0], *results[row]) for row in rows]


def reference_word_dedup(rows, window=20):
    results = mark_duplicate_spans(rows, lambda data: tuple(data.split()), window)
    return [
        (i, len(removed), sum(removed), b" ".join(retained).decode())
        for i, retained, removed in results
    ]


def reference_byte_dedup(rows, window=100):
    return [
        (
            i,
            len(removed),
            sum(removed),
            sum(is_removed for is_removed, _ in groupby(removed)),
            bytes(retained),
        )
        for i, retained, removed in mark_duplicate_spans(rows, bytes, window)
    ]


def run_word_dedup(docs, **options):
    deduped_df = remove_repeated_words(docs, **options)
    return sort_rows(
        deduped_df.select("doc_id", "n_words", "n_removed", "kept_text").collect()
    )


def run_byte_dedup(docs, **options):
    deduped_df = remove_repeated_bytes(docs, **options)
    result_df = deduped_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "kept"
    )
    return sort_rows(result_df.collect())


def make_overlapping_texts(seed):
    """Build texts from a small pool of short passages so that duplicates occur at every alignment."""
    rng = random.Random(seed)
    passages = [" ".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(12)]
    passages += ["a " * 30, "a b " * 20]
    ids = rng.sample(range(-100, 100), 70)
    return [(i, " ".join(rng.choices(passages, k=rng.randint(0, 5)))) for i in ids]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("ab\x00", max_size=40) | st.text(max_size=20), min_size=1, max_size=5
    )
)
def test_lyndon_grouping_sorts_suffixes_within_each_lane(texts):
    lanes = [text.encode() for text in texts]
    offsets = np.cumsum([0, *map(len, lanes)])
    expected = [
        offset + pos
        for offset, lane in zip(offsets, lanes)
        for _, pos in sorted((lane[pos:], pos) for pos in range(len(lane)))
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(lanes), np.uint8), offsets).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (2, 2), (7, 3), (13, 4), (16, 5), (21, 5)]
)
def test_difference_cover_covers_every_shift(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    for shift in range(period):
        assert any((pos + shift) % period in cover for pos in cover)


@pytest.mark.parametrize(("window", "lane_units"), [(20, 1 << 15), (20, 128), (3, 64)])
def test_word_dedup_matches_reference_at_every_alignment(spark, window, lane_units):
    rows = make_overlapping_texts(window + lane_units)
    actual = run_word_dedup(table(spark, rows), window=window, lane_units=lane_units)
    assert actual == sort_rows(reference_word_dedup(rows, window))


@pytest.mark.parametrize(
    ("window", "lane_units"), [(100, 1 << 15), (31, 256), (2, 256)]
)
def test_byte_dedup_matches_reference_at_every_alignment(spark, window, lane_units):
    rows = make_overlapping_texts(window + lane_units)
    actual = run_byte_dedup(table(spark, rows), window=window, lane_units=lane_units)
    assert actual == sort_rows(reference_byte_dedup(rows, window))


def test_passage_shared_by_many_lanes_is_merged_in_two_stages(spark):
    passage = random_text(40, "everywhere")
    docs = table(spark, [(doc_id, passage) for doc_id in range(60)])
    spans_df = repeats.with_duplicate_spans(
        docs, SuffixMatcher(100, lane_units=512), fan_in=3
    )
    for doc_id, spans in spans_df.select("row.doc_id", "spans").collect():
        covered = {pos for span in spans or [] for pos in range(*span)}
        assert len(covered) == (len(passage.encode()) if doc_id else 0)


def test_document_key_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_document_key", lambda: col("doc_order") % 4)
    rows = make_overlapping_texts("colliding")
    assert run_byte_dedup(table(spark, rows), window=31) == sort_rows(
        reference_byte_dedup(rows, 31)
    )


def test_dedup_matches_reference_on_edge_case_documents(spark):
    docs = with_conflicting_columns(
        table(spark, edge_case_documents()), "n_removed", "spans", "kept", "doc_key"
    )
    assert run_word_dedup(docs) == sort_rows(
        reference_word_dedup(edge_case_documents())
    )
    assert run_byte_dedup(docs) == sort_rows(
        reference_byte_dedup(edge_case_documents())
    )


def test_stripping_preserves_valid_utf8_and_drops_only_emptied_rows(spark):
    passage = random_text(40, "shared")
    # Both accented characters share a UTF-8 lead byte, so the match ends mid-character.
    rows = [
        (1, f"{passage}é one"),
        (2, f"{passage}è two"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(table(spark, rows), "kept")
    stripped_df = strip_repeated_passages(docs)
    assert stripped_df.columns == docs.columns
    assert sorted(stripped_df.select("doc_id", "text").collect()) == [
        rows[0],
        (2, " two"),
        *rows[3:],
    ]


def test_dedup_queries_on_stored_documents(spark, stored_dir):
    rows = (
        queries.read_corpus_table(spark, stored_dir).select("doc_id", "text").collect()
    )
    expected_words = [
        (*n, hashlib.sha256(text.encode()).hexdigest())
        for *n, text in reference_word_dedup(rows)
    ]
    expected_bytes = [
        (*n, hashlib.sha256(data).hexdigest())
        for *n, data in reference_byte_dedup(rows)
    ]
    word_dedup_df = queries.substring_dedup(spark, stored_dir)
    assert sorted(word_dedup_df.collect()) == sorted(expected_words)
    assert_matches_sql(word_dedup_df, queries.SUBSTRING_DEDUP_SQL, stored_dir)
    assert sorted(queries.suffix_array_dedup(spark, stored_dir).collect()) == sorted(
        expected_bytes
    )
