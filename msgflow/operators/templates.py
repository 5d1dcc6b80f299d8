"""Template mining for malformed payloads.

Masking digits leaves ``writer anna restarted`` and ``writer bert restarted`` as two patterns. The
miner detects that the second token varies and reports one template, ``writer <*> restarted``. Like
frequency-based log parsers, it uses only counts and needs no pairwise comparisons:

1. Texts are split into tokens and separators. The separator sequence is a text's *shape*.
2. Texts with the same shape and the same most frequent token at the same position form a *family*.
3. A position in a family is variable if several tokens occur there and none dominates.

Counts are over distinct texts, so repeated messages are not mistaken for constant template text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    lit,
    ltrim,
    max_by,
    posexplode,
    regexp_extract_all,
    sha2,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from msgflow.operators import quality
from msgflow.operators.joins import (
    join_spread,
    prevent_broadcast,
    with_group_aggregates,
)
from msgflow.sources.paths import checkpointed
from msgflow.sources.schemas import POSITION_COLUMNS

WILDCARD = "<*>"

# Matches Unicode letters, marks and digits, underscores, and masked numbers with their sign.
_WORD_PATTERN = r"(?:-(?=#))?[\p{L}\p{M}\p{N}_#]+"


def learn_templates(
    patterns_df: DataFrame, min_variants: int = 3, dominance_threshold: float = 0.5
) -> DataFrame:
    """Return the ``template`` for each distinct text in the ``pattern`` column.

    A token becomes a wildcard if its family has at least ``min_variants`` distinct tokens at that
    position and its share of the occurrences there is at most ``dominance_threshold``.
    """
    # Texts can be long, so token rows reference texts and shapes by hash.
    texts_df = patterns_df.select("pattern").distinct()
    texts_df = texts_df.select(
        "pattern",
        unhex(sha2("pattern", 256)).alias("text_id"),
        split("pattern", _WORD_PATTERN).alias("separators"),
    )
    tokens_df = texts_df.select(
        "text_id",
        unhex(sha2(array_join("separators", "w"), 256)).alias("shape"),
        posexplode(regexp_extract_all("pattern", lit(_WORD_PATTERN), 0)).alias(
            "place", "word"
        ),
    ).withColumn("word", ltrim("word", lit("-")))

    support_aggs = [count("*").alias("support")]
    token_priority = struct(col("word") != "#", "support", -col("place"))
    families_df = (
        with_group_aggregates(
            tokens_df, ["shape", "place", "word"], support_aggs, spread=["text_id"]
        )
        .groupBy("text_id")
        .agg(max_by(struct("shape", "place", "word"), token_priority).alias("family"))
    )

    family_tokens_df = checkpointed(
        prevent_broadcast(tokens_df).join(families_df, "text_id")
    )
    token_counts_df = family_tokens_df.groupBy("family", "place", "word").agg(
        count("*").alias("uses")
    )
    has_dominant_token = F.max("uses") > F.sum("uses") * dominance_threshold
    position_stats_df = token_counts_df.groupBy("family", "place").agg(
        (count("*") >= min_variants).alias("varies"),
        when(has_dominant_token, max_by("word", "uses")).alias("usual"),
    )
    wildcard_positions_df = (
        join_spread(
            family_tokens_df, position_stats_df, ["family", "place"], spread=["text_id"]
        )
        .where(col("varies") & ~col("word").eqNullSafe(col("usual")))
        .groupBy("text_id")
        .agg(collect_list("place").alias("variable"))
    )

    pattern_tokens = regexp_extract_all("pattern", lit(_WORD_PATTERN), 0)
    masked_tokens = transform(
        pattern_tokens,
        lambda token, position: when(
            array_contains("variable", position), WILDCARD
        ).otherwise(ltrim(token, lit("-"))),
    )
    template_parts = zip_with(
        "separators", masked_tokens, lambda sep, token: concat_ws("", sep, token)
    )
    return texts_df.join(wildcard_positions_df, "text_id", "left").select(
        "pattern", array_join(template_parts, "").alias("template")
    )


def fault_families(records: DataFrame) -> DataFrame:
    """Summarize a topic's malformed payloads and their producers, one row per mined template."""
    malformed_df = quality.get_malformed_records(records)
    malformed_df = checkpointed(
        malformed_df.withColumn("pattern", quality.mask_digits(col("text")))
    )
    return (
        join_spread(
            malformed_df,
            learn_templates(malformed_df),
            ["pattern"],
            spread=POSITION_COLUMNS,
        )
        .groupBy("template")
        .agg(
            count_distinct("pattern").alias("patterns"),
            *quality.malformed_record_aggregates()
        )
    )
