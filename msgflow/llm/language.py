"""Bayesian language identification for web pages, combining text, markup and URL signals.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

* The text likelihood comes from byte trigram counts over labelled documents.
* The likelihood of the language declared in the markup is estimated from the crawl itself, so a
  template default that is often wrong weighs less than a deliberate tag.
* The prior is the language distribution of the host's other pages. It is smoothed hierarchically:
  host towards domain, domain towards top-level domain (TLD), and TLD towards the whole crawl and
  the main language of the TLD's country.

The text dominates on long pages; the other signals resolve short, mixed and empty pages.
"""

from itertools import chain
from operator import add, mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    create_map,
    element_at,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    transform,
    when,
    xxhash64,
    zip_with,
)

from msgflow.llm import arrays
from msgflow.llm.count_tables import Increments, count_cells
from msgflow.llm.tasks import Batches, rebatch_by_bytes, map_texts, text_bytes
from msgflow.operators.joins import join_lookup, join_spread
from msgflow.sources.paths import scratch_folder, stored

MAX_LANGUAGES = 256

# Pseudo-count, in pages, that smooths each level of the prior towards its parent level.
SMOOTHING_PAGES = 4.0

# Main language for common country-code TLDs.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "id": "id",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_BUCKET_BITS = 16
_MAX_BROADCAST_VOTE_ROWS = 20_000

# Each byte appears in three overlapping trigrams, so their likelihoods are not independent.
_OVERLAP = 3

# Priors, updated from the crawl: how often the declared language and the TLD's language are right.
_DECLARED_ACCURACY = 0.9
_SUFFIX_SHARE = 0.7

_NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)(?=[\s>]).*?(?:</\1\s*>|\z)"
)
_MARKUP_PATTERN = r"<[/!?a-zA-Z][^<>]*+>|&#?\w{1,32};"
_DECLARED_LANG_PATTERNS = (
    r"""(?i)<html\s(?:[^<>]*?[\s:])?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\s(?=[^<>]*?content-language)[^<>]*?\bcontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
_SUFFIX_PATTERN = r"\.([a-z][a-z0-9-]*)$"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*))$"
)


class TextModel(NamedTuple):
    """Per-language log probabilities of hashed byte trigrams."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        rows, buckets = _extract_trigrams(texts)
        sums = [
            np.bincount(rows, log_probs[buckets], len(texts))
            for log_probs in self.log_probabilities
        ]
        return np.stack(sums, axis=1) / _OVERLAP


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each byte trigram centred on a letter.

    ASCII characters other than letters are treated as spaces.
    """
    data, offsets = arrays.unpack_strings(pc.utf8_lower(texts.view(pa.string())))
    is_letter = (data >= 128) | ((data >= ord("a")) & (data <= ord("z")))
    padded = np.insert(np.where(is_letter, data, ord(" ")), offsets, ord(" ")).astype(
        np.uint32
    )
    trigrams = ((padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:])[
        padded[1:-1] != ord(" ")
    ]
    buckets = (trigrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
    return arrays.offsets_to_row_ids(offsets)[is_letter], buckets.astype(np.int64)


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit a trigram model per ``lang`` on the full ``text``, ignoring rows with a null ``lang``."""
    labelled = docs.where(isnotnull("lang")).select("lang", text_bytes().alias("text"))
    distinct_langs = labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1)
    languages = sorted(row.lang for row in distinct_langs.collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the documents have more than {MAX_LANGUAGES} languages")

    def iter_increments(batches: Batches) -> Increments:
        for batch in rebatch_by_bytes(batches):
            lang_ids = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            rows, buckets = _extract_trigrams(batch["text"])
            yield (lang_ids[rows] << _BUCKET_BITS) | buckets, 1

    counts = count_cells(
        labelled, len(languages) << _BUCKET_BITS, iter_increments
    ).astype(np.float64)
    counts = counts.reshape(len(languages), 1 << _BUCKET_BITS)
    # Interpolate with the pooled distribution so a few foreign words cannot rule out a language.
    pooled = counts.sum(axis=0) + 0.5
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(
        languages, np.log(0.99 * probs + 0.01 * pooled / pooled.sum(), dtype="f4")
    )


def extract_visible_text(html: Column) -> Column:
    """Strip markup, comments, scripts, styles, navigation and footers from HTML."""
    return regexp_replace(
        regexp_replace(html, _NON_CONTENT_PATTERN, " "), _MARKUP_PATTERN, " "
    )


def _extract_lowercase_match(text: Column, pattern: str) -> Column:
    return nullif(lower(regexp_extract(text, pattern, 1)), lit(""))


def _extract_language_signals(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract each page's URL parts, declared language and text-only language probabilities."""
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        log_likelihoods = broadcast_model.value.log_likelihoods(texts)
        probs = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        probs /= probs.sum(axis=1, keepdims=True)
        offsets = np.arange(len(texts) + 1) * log_likelihoods.shape[1]
        return arrays.to_struct_array(
            by_text=arrays.to_list_array(probs.ravel(), offsets),
            votes=arrays.to_list_array(
                (probs * log_likelihoods.any(axis=1, keepdims=True)).ravel(), offsets
            ),
        )

    html, host = col("html"), col("host")
    text_scores = map_texts(
        score_batch,
        "by_text array<double>, votes array<double>",
        extract_visible_text(html),
    )
    signals = pages.select(
        "page_id",
        xxhash64("page_id", "url").alias("lot"),
        _extract_lowercase_match(lower("url"), _HOST_PATTERN).alias("host"),
        coalesce(
            *(
                _extract_lowercase_match(html, pattern)
                for pattern in _DECLARED_LANG_PATTERNS
            )
        ).alias("declared"),
        text_scores.alias("text"),
    )
    host_parts = {
        "domain": _extract_lowercase_match(host, _DOMAIN_PATTERN),
        "suffix": _extract_lowercase_match(host, _SUFFIX_PATTERN),
    }
    return signals.select("*", "text.*").drop("text").withColumns(host_parts)


def _with_vote_totals(
    signals: DataFrame, num_languages: int, scratch_dir: str
) -> DataFrame:
    """Add vote totals for each page's host, domain, TLD and declared language, and for the crawl."""

    def sum_votes(votes_col: str, level: str) -> Column:
        sums = (
            coalesce(F.sum(col(votes_col)[i]), lit(0.0)) for i in range(num_languages)
        )
        return array(*sums).alias(f"by_{level}")

    host_votes = signals.groupBy("host", "domain", "suffix").agg(
        sum_votes("votes", "host")
    )
    host_votes = stored(host_votes, scratch_dir)
    domain_votes, suffix_votes = (
        host_votes.groupBy(key).agg(sum_votes("by_host", key))
        for key in ("domain", "suffix")
    )
    url_votes = join_spread(
        host_votes, domain_votes, ["domain"], spread=["host"], how="left"
    )
    url_votes = join_lookup(
        url_votes, suffix_votes, ["suffix"], "left", _MAX_BROADCAST_VOTE_ROWS
    )
    pages = join_spread(
        signals, url_votes.drop("domain", "suffix"), ["host"], ["lot"], "left"
    )
    declared_votes = signals.groupBy("declared").agg(sum_votes("votes", "declared"))
    pages = join_lookup(
        pages, declared_votes, ["declared"], "left", _MAX_BROADCAST_VOTE_ROWS
    )
    return pages.withColumn(
        "by_crawl", lit(host_votes.agg(sum_votes("by_host", "crawl")).first()[0])
    )


def _with_normalized_weights(
    df: DataFrame, output_col: str, weights: Column
) -> DataFrame:
    """Add the array column ``output_col`` with ``weights`` normalized to sum to 1."""
    df = df.withColumn(output_col, weights).withColumn(
        "total", aggregate(output_col, lit(0.0), add)
    )
    return df.withColumn(
        output_col, transform(output_col, lambda weight: weight / col("total"))
    )


def _with_posterior(
    df: DataFrame, lang_codes: list[str], smoothing: float
) -> DataFrame:
    """Add each page's posterior, computed from its text scores and leave-one-out vote totals."""
    languages = lit(lang_codes)
    uniform, zeros = (
        array_repeat(lit(prob), len(lang_codes)) for prob in (1 / len(lang_codes), 0.0)
    )

    def leave_one_out(level: str) -> Column:
        other_votes = zip_with(
            f"by_{level}", "votes", lambda total, own: F.abs(total - own)
        )
        return coalesce(other_votes, zeros)

    def smooth_votes(level: str, prior: Column | str) -> Column:
        return zip_with(
            leave_one_out(level), prior, lambda votes, prob: votes + smoothing * prob
        )

    def boost_language(language: Column, weight: float, base_probs: Column) -> Column:
        """Shift ``weight`` of the mass in ``base_probs`` to ``language``, if it is in the model."""

        def interpolate(lang_code: Column, base_prob: Column) -> Column:
            return (
                weight * (lang_code == language).cast("int") + (1 - weight) * base_prob
            )

        is_known = array_contains(languages, language)
        return when(is_known, zip_with(languages, base_probs, interpolate)).otherwise(
            base_probs
        )

    suffix_lang = create_map(*map(lit, chain(*SUFFIX_LANGUAGES.items())))[col("suffix")]
    df = _with_normalized_weights(df, "prior", smooth_votes("crawl", uniform))
    df = df.withColumn(
        "prior", boost_language(suffix_lang, _SUFFIX_SHARE, col("prior"))
    )
    for level in ("suffix", "domain", "host"):
        df = _with_normalized_weights(df, "prior", smooth_votes(level, "prior"))

    tag_votes = smooth_votes(
        "declared", boost_language(col("declared"), _DECLARED_ACCURACY, uniform)
    )
    tag_likelihood = zip_with(
        tag_votes,
        leave_one_out("crawl"),
        lambda votes, total: votes / (total + smoothing),
    )
    tag_likelihood = when(isnull("declared"), uniform).otherwise(tag_likelihood)
    joint = zip_with(zip_with("by_text", tag_likelihood, mul), "prior", mul)
    return _with_normalized_weights(df, "posterior", joint)


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = SMOOTHING_PAGES
) -> DataFrame:
    """Predict the most probable language for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``lang`` and its posterior ``confidence``, along with ``host``,
    ``declared_lang`` and ``text_lang``, the text-only prediction. A missing signal (an unparseable
    URL, no declared language or no letters) is null in the output and contributes no evidence. Ties
    go to the language that sorts first. Duplicate rows count as separate pages, and other columns
    are ignored. If the model has no languages, every page is labelled ``und`` (undetermined).
    """
    if not model.languages:
        model = TextModel(["und"], np.zeros((1, 1 << _BUCKET_BITS)))

    def argmax_language(probs_col: str) -> Column:
        position = array_position(probs_col, array_max(probs_col))
        return element_at(lit(model.languages), position.cast("int"))

    with scratch_folder(pages.sparkSession, "language") as scratch_dir:
        signals = stored(_extract_language_signals(pages, model), scratch_dir)
        with_totals = _with_vote_totals(signals, len(model.languages), scratch_dir)
        predictions = _with_posterior(with_totals, model.languages, smoothing).select(
            "page_id",
            argmax_language("posterior").alias("lang"),
            array_max("posterior").alias("confidence"),
            "host",
            col("declared").alias("declared_lang"),
            when(array_max("votes") > 0, argmax_language("by_text")).alias("text_lang"),
        )
        return stored(predictions)
