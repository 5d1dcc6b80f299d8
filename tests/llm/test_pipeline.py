import pytest

import corpus_pipeline
from msgflow.llm import queries
from msgflow.sources.paths import stored
from tests.llm.corpora import (
    edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_quality import rated_text

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


def write_tables(spark, data_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        table(spark, rows_by_table.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty-corpus"))


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    labeled_texts = {1000 + seed: rated_text(seed) for seed in range(300)}
    long_text = random_text(3000, "a")
    passage = random_text(60, "b")
    benchmark_text = random_text(30, "c")
    texts = [
        *edge_case_documents(),
        *((doc_id, text) for doc_id, (text, _) in labeled_texts.items()),
        (10, long_text),
        (11, random_text(80, "junk").upper().replace(" ", "!! ")),
        (12, f"{long_text} ka"),
        (13, f"{random_text(100, 'd')} {passage}"),
        (14, f"{passage}\n{random_text(100, 'e')}"),
        (15, f"{random_text(100, 'f')} {benchmark_text} {random_text(100, 'g')}"),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts
        ],
        labels=[
            (doc_id, int(grade > 0), int(grade < 2))
            for doc_id, (_, grade) in labeled_texts.items()
        ],
        benchmark=[(0, benchmark_text)],
    )

    docs = with_conflicting_columns(
        queries.read_corpus_table(spark, data_dir), "kept", "leaks", "token_ids"
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, data_dir))
        rows = docs.where("doc_id BETWEEN 10 AND 15").collect()
        stage_outputs.append({row.doc_id: row for row in rows})

    dropped_ids = [sorted({*range(10, 16)} - rows.keys()) for rows in stage_outputs]
    assert dropped_ids == [[11], [11, 12], [11, 12], [11, 12, 15], [11, 12, 15]]
    assert stage_outputs[2][13].text.endswith(passage)
    assert stage_outputs[2][14].text == f"\n{random_text(100, 'e')}"
    assert stage_outputs[2][14].n_chars == len(stage_outputs[2][14].text)
    assert all(
        len(row.token_ids) == row.n_tokens > 100 for row in stage_outputs[4].values()
    )


def test_quality_filter_trains_on_stored_labels_regardless_of_input_ids(
    spark, tmp_path
):
    labeled_rows = [(doc_id, *rated_text(doc_id)) for doc_id in range(300)]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, None, "web", len(text)) for doc_id, text, _ in labeled_rows
        ],
        labels=[
            (doc_id, int(grade > 0), int(grade < 2))
            for doc_id, _, grade in labeled_rows
        ],
    )
    id_by_grade = {grade: doc_id for doc_id, _, grade in labeled_rows}
    clean = random_text(80, "clean")
    junk = random_text(80, "junk").upper().replace(" ", "!! ")
    new_rows = [
        (id_by_grade[0], clean),
        (id_by_grade[2], junk),
        (900, clean),
        (901, junk),
    ]

    filtered_df = corpus_pipeline.keep_good_documents(
        spark, table(spark, new_rows), data_dir
    )

    assert sorted(filtered_df.collect()) == new_rows[::2]


@pytest.mark.parametrize(
    "query",
    [
        queries.language_model_scores,
        queries.page_languages,
        queries.quality_grades,
        queries.embedding_classes,
        queries.benchmark_leaks,
        queries.simhash_classes,
        queries.substring_dedup,
        queries.suffix_array_dedup,
        queries.token_records,
        queries.bpe_round_trip,
        corpus_pipeline.run,
    ],
)
def test_queries_return_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
