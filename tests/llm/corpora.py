"""Small synthetic corpora for tests."""

import random

from pyspark.sql.types import StructType

from msgflow.sources.tables import from_rows

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "é", "vor", "ni", "ße", "pa", "ul"]


def random_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(count, seed):
    return " ".join(random_words(count, seed))


def table(spark, rows, schema="doc_id long, text string"):
    return from_rows(spark, rows, StructType.fromDDL(schema)).repartition(3)


def edge_case_documents():
    """Return nulls, blanks, duplicate rows and ids, extreme ids, special characters and long text."""
    passage = random_text(60, "passage")
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, passage),
        (5, passage),
        (6, f"{random_text(30, 'six')} {passage}"),
        (6, random_text(40, "tie")),
        (None, f"{passage} {random_text(5, 'none')}"),
        (None, None),
        (
            -(2**63),
            "ÀΣ İstanbul ΟΔΟΣ e\u0301 a\u00a0b\u2003c\x1c\x85d \x00 😀😀 it's <|endoftext|>",
        ),
        (2**63 - 2, "a" * 700 + " " + "ab " * 300),
        (7, f"{random_text(9000, 'long')} {passage} {random_text(9000, 'long')}"),
    ]


def with_conflicting_columns(docs, *names):
    """Add columns whose names collide with output and intermediate columns."""
    conflicting_names = [
        *names,
        "row",
        "result",
        "doc_order",
        "text_hash",
        "_salt",
        "`odd.name`",
    ]
    return docs.selectExpr("*", *(f"'extra' AS {name}" for name in conflicting_names))


def sort_rows(rows):
    return sorted((tuple(row) for row in rows), key=repr)
