"""Command-line interface: ``python -m msgflow.llm <job> ...``, one subcommand per corpus job."""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from msgflow.cli import execute
from msgflow.cli.commands import (
    RESULT_OPTIONS,
    CommandGroup,
    CliOption,
    folder,
    option,
    output_result,
)
from msgflow.llm import (
    bpe,
    context_mixing,
    decontamination,
    difference_cover,
    embeddings,
    language,
    quality,
    simhash,
    suffix_dedup,
    token_records,
)

COMMANDS = CommandGroup()

_DOCS_OPTION = folder("--docs", "Parquet table with doc_id and text")
_TOKENIZER_OPTION = option(
    "--tokenizer", "JSON file of a tokenizer", metavar="FILE", required=True
)
_RECORDS_OPTION = folder("--records", "data set of token records")


def _numeric_option(flag: str, help_text: str, default: float) -> CliOption:
    return option(flag, help_text, type=type(default), default=default)


@COMMANDS.add(
    "score",
    _DOCS_OPTION,
    folder("--training", "table of texts to learn from"),
    *RESULT_OPTIONS,
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Add each text's probability and bits per byte under a context-mixing model."""
    model = context_mixing.fit_context_model(spark.read.parquet(args.training))
    output_result(
        context_mixing.score_texts(spark.read.parquet(args.docs), model), args
    )


@COMMANDS.add(
    "languages",
    folder("--pages", "table with page_id, url and html"),
    folder("--training", "table with text and lang"),
    *RESULT_OPTIONS,
)
def languages(spark: SparkSession, args: Namespace) -> None:
    """Identify the language of web pages."""
    model = language.fit_text_model(spark.read.parquet(args.training))
    output_result(
        language.identify_languages(spark.read.parquet(args.pages), model), args
    )


@COMMANDS.add(
    "grade",
    _DOCS_OPTION,
    folder("--ratings", "table with doc_id and grade"),
    _numeric_option("--top-grade", "best grade; the worst is 0", 2),
    _numeric_option("--min-grade", "grade that a kept document is likely to have", 2),
    *RESULT_OPTIONS,
)
def grade(spark: SparkSession, args: Namespace) -> None:
    """Grade all documents with a quality model trained on the rated ones."""
    docs = spark.read.parquet(args.docs)
    model = quality.fit_ordinal_model(
        docs, spark.read.parquet(args.ratings), args.top_grade
    )
    output_result(quality.grade_documents(docs, model, args.min_grade), args)


@COMMANDS.add(
    "dedupe-vectors",
    folder("--embeddings", "table with vec_id, embedding and label"),
    _numeric_option("--min-cosine", "of two linked vectors", embeddings.MIN_COSINE),
    *RESULT_OPTIONS,
)
def dedupe_vectors(spark: SparkSession, args: Namespace) -> None:
    """Cluster near-duplicate embeddings by cosine similarity."""
    vectors = spark.read.parquet(args.embeddings)
    output_result(
        embeddings.find_near_duplicate_vectors(vectors, args.min_cosine), args
    )


@COMMANDS.add(
    "decontaminate",
    _DOCS_OPTION,
    folder("--benchmark", "table with item_id and text"),
    _numeric_option(
        "--edit-rate", "word edits per word of an item", decontamination.MAX_EDIT_RATE
    ),
    *RESULT_OPTIONS,
)
def decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that contain a benchmark item."""
    docs = spark.read.parquet(args.docs)
    benchmark = spark.read.parquet(args.benchmark)
    output_result(
        decontamination.drop_contaminated(docs, benchmark, args.edit_rate), args
    )


@COMMANDS.add(
    "dedupe",
    _DOCS_OPTION,
    _numeric_option("--bits", "that may differ", simhash.MAX_DISTANCE),
    *RESULT_OPTIONS,
)
def dedupe(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each cluster of near duplicates."""
    docs = spark.read.parquet(args.docs)
    output_result(simhash.drop_near_duplicates(docs, max_distance=args.bits), args)


@COMMANDS.add(
    "cut-words",
    _DOCS_OPTION,
    _numeric_option("--window", "in words", difference_cover.WINDOW_WORDS),
    *RESULT_OPTIONS,
)
def cut_words(spark: SparkSession, args: Namespace) -> None:
    """Add a copy of each text without the word sequences that occur earlier in the corpus."""
    docs = spark.read.parquet(args.docs)
    output_result(difference_cover.remove_repeated_words(docs, args.window), args)


@COMMANDS.add(
    "cut-bytes",
    _DOCS_OPTION,
    _numeric_option("--window", "in bytes", suffix_dedup.WINDOW_BYTES),
    *RESULT_OPTIONS,
)
def cut_bytes(spark: SparkSession, args: Namespace) -> None:
    """Remove byte sequences that occur earlier in the corpus from each text."""
    output_result(
        suffix_dedup.strip_repeated_passages(
            spark.read.parquet(args.docs), args.window
        ),
        args,
    )


@COMMANDS.add("encode", _DOCS_OPTION, _TOKENIZER_OPTION, *RESULT_OPTIONS)
def encode(spark: SparkSession, args: Namespace) -> None:
    """Add each text's BPE token ids."""
    output_result(bpe.encode(spark.read.parquet(args.docs), args.tokenizer), args)


@COMMANDS.add(
    "decode",
    folder("--sequences", "table with token_ids"),
    _TOKENIZER_OPTION,
    *RESULT_OPTIONS,
)
def decode(spark: SparkSession, args: Namespace) -> None:
    """Add the decoded text for each sequence of token ids."""
    output_result(bpe.decode(spark.read.parquet(args.sequences), args.tokenizer), args)


@COMMANDS.add(
    "write-records",
    _DOCS_OPTION,
    _TOKENIZER_OPTION,
    _RECORDS_OPTION,
    _numeric_option("--end-id", "after a text", 0),
)
def write_records(spark: SparkSession, args: Namespace) -> None:
    """Write tokenized documents as checksummed binary records."""
    docs = spark.read.parquet(args.docs)
    token_records.write_token_records(docs, args.records, args.tokenizer, args.end_id)


@COMMANDS.add(
    "read-records",
    _RECORDS_OPTION,
    option("--seed", "of a random order", type=int),
    *RESULT_OPTIONS,
)
def read_records(spark: SparkSession, args: Namespace) -> None:
    """Validate and read token records."""
    output_result(
        token_records.read_token_records(spark, args.records, args.seed), args
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="msgflow.llm", description="Jobs for training corpora."
    )
    COMMANDS.add_to(parser.add_subparsers(dest="job", metavar="JOB", required=True))
    execute(parser.parse_args(argv))


if __name__ == "__main__":
    main()
