import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from msgflow.llm import decontamination, queries
from msgflow.llm.decontamination import (
    MAX_EDIT_RATE,
    TARGET_RECALL,
    BenchmarkIndex,
    drop_contaminated,
    find_leaks,
    substring_distance,
)
from tests.llm.corpora import (
    sort_rows,
    edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
    random_words,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(prev_row[j] + (word != text_word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row)


def apply_random_edits(words, num_edits, rng):
    edited = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = rng.choice([[], ["new"], ["new", edited[index]]])
    return edited


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=70), st.text("abcd", max_size=90))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    ("rate", "least_recall"), [(0, 1.0), (MAX_EDIT_RATE, 0.95), (0.4, 0)]
)
def test_detects_injected_items_without_false_positives(rate, least_recall):
    rng = random.Random(5)
    items = [random_words(rng.randint(10, 64), n) for n in range(300)]
    texts = [
        [
            *random_words(n % 7, "a"),
            *apply_random_edits(item, int(len(item) * rate), rng),
            *random_words(n % 3, "z"),
        ]
        for n, item in enumerate(items)
    ]
    arrays = [
        pa.array([" ".join(words).encode() for words in corpus])
        for corpus in (items, texts)
    ]
    index = BenchmarkIndex(
        pa.array(range(300)), arrays[0], MAX_EDIT_RATE, TARGET_RECALL
    )

    actual = index.leaks(arrays[1]).to_pylist()

    for n, leaks in enumerate(actual):
        distance = reference_edit_distance(items[n], texts[n])
        within_limit = distance <= len(items[n]) * MAX_EDIT_RATE + 1e-9
        assert (
            leaks == []
            or within_limit
            and leaks == [{"item_id": n, "edit_distance": distance}]
        )
    assert sum(map(bool, actual)) >= least_recall * len(items)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_handles_edge_case_documents_and_items(spark, block_bytes):
    passage = random_text(60, "passage")
    items = [
        (1, passage.replace("ka", "KA").replace(" ", " – ")),
        (2, None),
        (3, " ?! "),
    ]
    items += [
        items[0],
        (None, random_text(40, "tie")),
        (4, f"{random_text(64, 'long')} {random_text(64, 'new')}"),
    ]
    docs = with_conflicting_columns(
        table(spark, edge_case_documents()), "leaks", "contaminated"
    )

    actual = find_leaks(
        docs, table(spark, items, ITEM_SCHEMA), block_bytes=block_bytes
    ).collect()

    assert len(actual) == len(edge_case_documents())
    leaks = [
        (row.doc_id, *leak) for row in actual if row.contaminated for leak in row.leaks
    ]
    expected = [
        (5, 1, 0),
        (5, 1, 0),
        (6, 1, 0),
        (6, None, 0),
        (None, 1, 0),
        (7, 1, 0),
        (7, 4, 0),
    ]
    assert sort_rows(leaks) == sort_rows(expected)


def test_large_benchmark_gives_same_results_and_materializes_corpus_once(
    spark, monkeypatch
):
    rng = random.Random(7)
    items = [random_words(rng.choice([20, 40, 81]), n) for n in range(40)]
    benchmark = table(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)], ITEM_SCHEMA
    )
    # The edits are synthetic.
    texts = [
        [*random_words(n % 5, "a"), *apply_random_edits(item, n % 7, rng)]
        for n, item in enumerate(items)
    ]
    docs = table(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    original_stored = decontamination.stored
    corpus_writes = []

    def stored_spy(df, *args):
        corpus_writes.append("row" in df.columns)
        return original_stored(df, *args)

    monkeypatch.setattr(decontamination, "stored", stored_spy)
    actual = sorted(find_leaks(docs, benchmark, block_bytes=2000).collect())

    assert sum(corpus_writes) == 1
    assert actual == sorted(find_leaks(docs, benchmark).collect())
    assert sum(row.contaminated for row in actual) >= 30


def test_matches_do_not_cross_document_boundaries(spark):
    item = random_words(30, "split")
    rows = [(1, " ".join(item[:15])), (2, " ".join(item[15:])), (3, " ".join(item))]
    docs = with_conflicting_columns(
        table(spark, rows).orderBy("doc_id").coalesce(1), "leaks"
    )
    clean_docs = drop_contaminated(
        docs, table(spark, [(0, " ".join(item))], ITEM_SCHEMA)
    )
    assert clean_docs.collect() == docs.collect()[:2]
    assert drop_contaminated(docs, table(spark, [], ITEM_SCHEMA)).count() == 3


def test_leaks_query_finds_all_exact_matches_in_stored_documents(spark, stored_dir):
    def read_normalized(table_name):
        rows = queries.read_corpus_table(spark, stored_dir, table_name).collect()
        return {
            row[0]: f" {' '.join(re.findall(r'[^\W_]+', row.text.lower()))} "
            for row in rows
        }

    docs = read_normalized("documents")
    items = read_normalized("benchmark")
    exact_ids = {
        doc_id
        for doc_id, text in docs.items()
        if any(i in text for i in items.values())
    }
    actual = queries.benchmark_leaks(spark, stored_dir).collect()
    assert len(actual) == len(docs)
    assert exact_ids and exact_ids == {
        row.doc_id for row in actual if row.edit_distance == 0
    }
