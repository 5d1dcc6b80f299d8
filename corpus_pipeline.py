"""Pipeline that converts raw documents into training-ready token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing the tables
``documents``, ``labels`` and ``benchmark``. All stages but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from msgflow.llm.decontamination import drop_contaminated
from msgflow.llm.quality import drop_low_grades
from msgflow.llm.queries import read_corpus_table, fit_quality_model, round_trip_digests
from msgflow.llm.simhash import drop_near_duplicates
from msgflow.llm.suffix_dedup import strip_repeated_passages
from msgflow.sources.paths import scratch_folder, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents using a model fit on the labeled ``documents``.

    Training data comes from ``sf_dir``, so ``docs`` may contain unseen texts with arbitrary ids.
    If ``sf_dir`` has no labels, all documents are kept.
    """
    return drop_low_grades(
        docs, fit_quality_model(spark, read_corpus_table(spark, sf_dir), sf_dir)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group. Texts without words form one group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that duplicate at least 100 bytes of earlier text.

    Documents that lose all their text are dropped, and ``n_chars`` is recomputed if present.
    """
    deduplicated_df = strip_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for null text) with digests of the ids and decoded text."""
    return round_trip_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with scratch_folder(spark, "corpus") as scratch_dir:
        for _, stage in filter_stages:
            docs = stored(stage(spark, docs, sf_dir), scratch_dir)
        return stored(final_stage(spark, docs, sf_dir))
