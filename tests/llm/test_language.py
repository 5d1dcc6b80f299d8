"""Language identification tests. All pages and URLs are synthetic."""

import pytest
from pyspark.sql.functions import regexp_extract, regexp_replace

from msgflow.llm import queries
from msgflow.llm.language import fit_text_model, identify_languages
from tests.llm.corpora import table, with_conflicting_columns

ENGLISH = (
    "the weather is fine and the children are playing with their friends in the garden "
)
GERMAN = "das wetter ist schön und die kinder spielen mit ihren freunden in einem großen garten "
PAGE_SCHEMA = "page_id long, url string, html string"


def make_html_page(body, declared=None):
    return f"<html{f' lang={declared!r}' if declared else ''}><body><p>{body}</p></body></html>"


@pytest.fixture(scope="module")
def found(spark):
    docs = [("en", ENGLISH), ("de", GERMAN), (None, "ignored"), ("de", None)]
    model = fit_text_model(table(spark, docs, "lang string, text string"))
    rows = [
        (100 + n, f"http://site{n}.example.com/", make_html_page(ENGLISH, "en"))
        for n in range(60)
    ]
    rows += [
        (200 + n, f"http://www.laden.com/{n}", make_html_page(GERMAN, "de"))
        for n in range(12)
    ]
    rows += [
        (1, "https://user@WWW.Laden.com:8080/empty?x=1", make_html_page("2025")),
        (2, "http://shop.laden.com", make_html_page("")),
        (3, "http://new.example.de/", make_html_page("")),
        (4, "http://other.example.org/", make_html_page("", "de-AT")),
        (5, "http://www.laden.com/english", make_html_page(ENGLISH * 2000, "de")),
        (6, "http://other.example.net/", make_html_page("")),
        (7, None, None),
        (
            8,
            "not an address",
            f"<script>{ENGLISH * 9}</script><!-- {ENGLISH * 9} -->{GERMAN}<",
        ),
        (None, "", ""),
        (None, "", ""),
    ]
    pages = with_conflicting_columns(
        table(spark, rows, PAGE_SCHEMA), "lang", "host", "text", "votes"
    )
    result = identify_languages(pages, model).collect()
    assert len(result) == len(rows)
    return {row.page_id: row for row in result}


@pytest.mark.parametrize(
    ("page_id", "language"),
    [(1, "de"), (2, "de"), (3, "de"), (4, "de"), (6, "en"), (7, "en"), (None, "en")],
    ids=["host", "domain", "suffix", "declaration", "crawl", "nulls", "blanks"],
)
def test_page_without_letters_falls_back_to_other_signals(found, page_id, language):
    assert (found[page_id].lang, found[page_id].text_lang) == (language, None)
    assert 0.5 < found[page_id].confidence < 1


def test_host_match_gives_higher_confidence_than_domain_match(found):
    assert found[1].host == "www.laden.com"
    assert found[1].confidence > found[2].confidence


def test_long_text_overrides_host_and_declared_language(found):
    assert (found[5].lang, found[5].declared_lang) == ("en", "de")


def test_ignores_scripts_and_html_comments(found):
    assert found[8].lang == "de"


def test_accuracy_on_stored_pages_without_lang_attribute(spark, stored_dir):
    pages = queries.read_corpus_table(spark, stored_dir, "pages")
    labels = dict(
        pages.select("page_id", regexp_extract("html", 'lang="(..)"', 1)).collect()
    )
    unlabeled = pages.withColumn("html", regexp_replace("html", ' lang=".."', ""))
    predicted = identify_languages(
        unlabeled, fit_text_model(queries.read_corpus_table(spark, stored_dir))
    )
    assert sum(
        row.lang == labels[row.page_id] for row in predicted.collect()
    ) >= 0.97 * len(labels)
