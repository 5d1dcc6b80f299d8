import shlex

import pyarrow.parquet as pq
import pytest

from msgflow.llm import queries
from msgflow.llm.__main__ import main
from msgflow.llm.tokenizing import tokenizer_path
from tests.llm.corpora import random_text, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, grade int"
TEXTS = [random_text(60, "copied"), random_text(60, "copied"), random_text(60, "other")]


@pytest.fixture
def job(spark, tmp_path):
    """Return a CLI runner that expands ``~x`` to ``tmp_path/x``; ``~all`` is valid for any input."""
    docs = table(
        spark, [(n, text, "xx", 2) for n, text in enumerate(TEXTS)], DOCUMENT_SCHEMA
    )
    exprs = [
        "doc_id page_id",
        "'' url",
        "text html",
        "doc_id item_id",
        "doc_id vec_id",
        "0 label",
    ]
    docs.selectExpr("*", *exprs, "array(1.0D) embedding").write.parquet(
        f"{tmp_path}/all"
    )

    def run_command(command):
        main(shlex.split(command.replace("~", f"{tmp_path}/")))
        return (
            pq.read_table(tmp_path / "out").to_pydict()
            if command.endswith("~out")
            else None
        )

    return run_command


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("score --docs ~all --training ~all", "doc_id", [0, 1, 2]),
        ("languages --pages ~all --training ~all", "lang", ["xx"] * 3),
        ("grade --docs ~all --ratings ~all", "kept", [True] * 3),
        ("dedupe-vectors --embeddings ~all", "n_links", [2] * 3),
        ("decontaminate --docs ~all --benchmark ~all", "doc_id", []),
        ("dedupe --docs ~all", "doc_id", [0, 2]),
        ("cut-words --docs ~all", "n_removed", [0, 0, 60]),
        ("cut-bytes --docs ~all --window 50", "doc_id", [0, 2]),
    ],
)
def test_each_job_reads_and_saves_tables(job, command, column, expected):
    assert sorted(job(f"{command} --save ~out")[column]) == expected


def test_texts_round_trip_through_token_records(job):
    tokenizer_arg = f"--tokenizer {tokenizer_path(queries.BYTE_TOKENIZER)}"
    job(f"write-records --docs ~all {tokenizer_arg} --records ~records --end-id 50256")
    job("read-records --records ~records --seed 1 --save ~ids")
    decoded = job(f"decode --sequences ~ids {tokenizer_arg} --save ~out")["decoded"]
    assert sorted(decoded) == sorted(f"{text}<|endoftext|>" for text in TEXTS)
