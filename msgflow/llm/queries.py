"""Predefined queries that run each operator on a full table from a data directory.

Large outputs are returned as digests so that results can be compared across runs or tools.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
)

from msgflow.llm import bpe, quality
from msgflow.llm.context_mixing import fit_context_model, score_texts
from msgflow.llm.decontamination import find_leaks
from msgflow.llm.difference_cover import remove_repeated_words
from msgflow.llm.documents import IDENTITY_COLUMNS, build_identity_columns
from msgflow.llm.embeddings import find_near_duplicate_vectors
from msgflow.llm.language import fit_text_model, identify_languages
from msgflow.llm.simhash import cluster_near_duplicates
from msgflow.llm.suffix_dedup import remove_repeated_bytes
from msgflow.llm.token_records import read_token_records, write_token_records
from msgflow.llm.tokenizing import tokenizer_path
from msgflow.llm.unigram import compute_unigram_scores
from msgflow.operators.joins import prevent_broadcast
from msgflow.plans.inputs import table_path
from msgflow.sources.paths import create_work_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def _array_length(array_col: str) -> Column:
    return size(array_col).cast("long")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the context-mixing model and the unigram baseline.

    Both models are trained on 80% of the documents, so the scores of the ``held_out`` 20%
    measure performance on unseen text. Documents with a null ID are never held out.
    """
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", is_held_out)
    docs = docs.select("doc_id", "text", "held_out", *build_identity_columns())
    train_docs = docs.where(~col("held_out"))
    context_scores = score_texts(docs, fit_context_model(train_docs))
    context_scores = context_scores.select(
        *IDENTITY_COLUMNS, "score", "bits_per_byte"
    ).dropDuplicates(IDENTITY_COLUMNS)
    scores = compute_unigram_scores(docs, train_docs).join(
        prevent_broadcast(context_scores), IDENTITY_COLUMNS
    )
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return scores.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "bits_per_byte"
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page using a text model trained on all documents."""
    model = fit_text_model(read_corpus_table(spark, data_dir))
    return identify_languages(read_corpus_table(spark, data_dir, "pages"), model)


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and the first embedding reachable from it.

    Near duplicates are embeddings with the same label and a high cosine similarity.
    """
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.OrdinalModel:
    """Fit a quality model on the ``docs`` that are rated in the ``labels`` table."""
    ratings = quality.flags_to_ratings(read_corpus_table(spark, data_dir, "labels"))
    return quality.fit_ordinal_model(docs, ratings)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is likely well-formed and non-toxic."""
    docs = read_corpus_table(spark, data_dir)
    graded = quality.grade_documents(docs, fit_quality_model(spark, docs, data_dir))
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the first ID in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir))
    return clusters.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their minimum edit distance."""
    leaks = find_leaks(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return leaks.select(
        "doc_id",
        "contaminated",
        _array_length("leaks").alias("n_items"),
        array_min("leaks.edit_distance").alias("edit_distance"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("item_ids"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences seen earlier in the corpus; return per-document counts and digests."""
    deduplicated = remove_repeated_words(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead = 20 AS whole
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM (SELECT *, whole AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
        AS repeated FROM windows))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte sequences seen earlier in the corpus; return per-document counts and digests."""
    deduplicated = remove_repeated_bytes(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_length("spans").alias("n_spans"),
        digest,
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, then read back their offsets, lengths and checksums."""
    output_dir = create_work_dir(spark, "token-records")
    write_token_records(
        read_corpus_table(spark, data_dir), output_dir, tokenizer_path(BYTE_TOKENIZER)
    )
    records = read_token_records(spark, output_dir)
    return records.select(
        "doc_id", "start", _array_length("token_ids").alias("n_tokens"), "ids_crc32"
    )


def round_trip_digests(docs: DataFrame) -> DataFrame:
    """Return the word tokenizer's ``token_ids`` with digests of the IDs and the decoded text."""
    decoded = bpe.round_trip(
        docs.select("doc_id", "text"), tokenizer_path(WORD_TOKENIZER)
    )
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        _array_length("token_ids").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token IDs and decoded text."""
    return round_trip_digests(read_corpus_table(spark, data_dir)).drop("token_ids")
