import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from msgflow.llm import queries, simhash
from tests.llm.corpora import (
    sort_rows,
    edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_components import reference_components


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in starts
    ]
    bit_counts = [sum((value >> bit) & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_close_pairs(values, max_distance=4):
    pairs = combinations(values, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_clusters(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    roots = reference_components(values, find_close_pairs(values))

    def get_min_doc_id(value):
        ids = (
            i
            for i, other in fingerprints
            if roots[other] == roots[value] and i is not None
        )
        return min(ids, default=None)

    return [(doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints]


@pytest.mark.parametrize(
    ("distance", "depth"), [(0, 1), (3, 2), (4, 1), (4, 3), (4, 5), (7, 2)]
)
def test_segment_ring_finds_all_pairs_within_hamming_distance(distance, depth):
    ring = simhash.SegmentRing(distance)
    keys = list(ring.keys(depth))

    @settings(max_examples=300, deadline=None)
    @given(st.sets(st.integers(0, 63), max_size=distance + 2))
    def check(bits):
        difference = sum(1 << bit for bit in bits)
        starts = np.array([start for start, mask in keys if not difference & mask], int)
        is_match = (
            len(ring.close(np.full(len(starts), difference, np.uint64), starts)) > 0
        )
        assert is_match == (len(bits) <= distance)

    check()


def test_blocking_key_count_grows_with_corpus_size():
    ring = simhash.SegmentRing(4)
    assert [len(ring.keys_for(10**power, 256)) for power in (5, 7, 9, 11)] == [
        5,
        10,
        30,
        120,
    ]


def test_tiling_dense_clusters_preserves_connected_components(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    bit_flips = (rng.sample(range(63), rng.randint(1, 5)) for _ in range(600))
    values = {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints_df = table(spark, [(value,) for value in values], "fingerprint long")

    edges = simhash.build_fingerprint_edges(fingerprints_df, part_rows=8).collect()

    assert reference_components(values, edges) == reference_components(
        values, find_close_pairs(values)
    )
    assert len(edges) < len(find_close_pairs(values)) / 3


def test_simhash_query_matches_all_pairs_reference(spark, stored_dir):
    rows = (
        queries.read_corpus_table(spark, stored_dir).select("doc_id", "text").collect()
    )
    expected = [
        (i, f"{value:016x}", min_id, i == min_id)
        for i, value, min_id in reference_clusters(rows)
    ]
    assert sorted(queries.simhash_classes(spark, stored_dir).collect()) == sorted(
        expected
    )


def test_clusters_match_reference_on_edge_case_documents(spark):
    docs = with_conflicting_columns(
        table(spark, edge_case_documents()), "fingerprint", "component_id", "first"
    )
    rows = simhash.cluster_near_duplicates(docs).collect()
    unsigned_rows = [(doc_id, value % 2**64, min_id) for doc_id, value, min_id in rows]
    assert sort_rows(unsigned_rows) == sort_rows(
        reference_clusters(edge_case_documents())
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(2000, "near")
    other_text = random_text(50, "other")
    rows = [
        (3, text),
        (3, text),
        (8, f"{text} more"),
        (None, text),
        (None, other_text),
        (9, None),
    ]
    docs = with_conflicting_columns(table(spark, rows), "fingerprint")
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(3, text), (None, other_text), (9, None)]
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
