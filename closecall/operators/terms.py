"""Article term counts for word clouds, sentiment attribution and ticker mentions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.functions import text
from closecall.functions.membership import bloom_might_contain
from closecall.operators.keyed import skew_join, get_top_n_per_key
from closecall.session import broadcast_if_small


def compute_term_frequencies(
    stories: DataFrame, articles: DataFrame, stop_words: DataFrame, k: int
) -> DataFrame:
    """Return each symbol's ``k`` most frequent summary terms and the number of stories containing each."""
    words = _words(articles, text.extract_terms(F.col("summary")))
    counts = _count_by_symbol(stories, _without(words, stop_words))
    return get_top_n_per_key(
        counts, ["symbol"], [F.desc("n"), "term"], k, "term_rank"
    ).select("symbol", "term_rank", "term", "n", "n_stories")


def get_top_valence_terms(
    stories: DataFrame, articles: DataFrame, lexicon: DataFrame, k: int
) -> DataFrame:
    """Return each symbol's top ``k`` positive and top ``k`` negative summary terms by absolute total valence."""
    words = _words(articles, text.extract_matches(F.col("summary"), text.WORD_PATTERN))
    scored_terms = words.withColumn("term", F.lower("term")).join(
        broadcast_if_small(lexicon.filter("valence != 0").select("term", "valence")),
        "term",
    )
    impacts = _count_by_symbol(stories, scored_terms, "valence").selectExpr(
        "*",
        "if(valence > 0, 'positive', 'negative') AS side",
        "round(n * valence, 6) AS impact",
    )
    order_by = [F.abs("impact").desc(), "term"]
    return get_top_n_per_key(
        impacts, ["symbol", "side"], order_by, k, "term_rank"
    ).select("symbol", "side", "term_rank", "term", "n", "impact")


def find_frequent_terms(
    articles: DataFrame, stop_words: DataFrame, min_share: float
) -> DataFrame:
    """Find terms that make up at least ``min_share`` of body tokens, returning none below half that share.

    Uses a fixed-size frequent-items sketch in a single pass, without shuffling terms. The count error
    is at most 3.5 / sketch_size of all tokens; the sketch is sized to keep that under ``min_share`` / 5.
    """
    threshold = 0.75 * min_share
    n_candidates = math.ceil(2 / min_share)
    sketch_size = math.ceil(17.5 / min_share)
    return (
        _without(_words(articles, text.extract_terms(F.col("body_text"))), stop_words)
        .selectExpr(
            "count(*) AS n_tokens",
            f"approx_top_k(term, {n_candidates}, {sketch_size}) AS top",
        )
        .selectExpr("n_tokens", "inline(top) AS (term, approx_n)")
        .filter(F.col("approx_n") >= F.col("n_tokens") * threshold)
        .select("term", "n_tokens", "approx_n")
    )


def count_ticker_mentions(
    articles: DataFrame, listed_symbols: DataFrame, hits: DataFrame
) -> DataFrame:
    """Count mentions of each listed symbol per article and flag pairs that also appear in ``hits``.

    A Bloom filter drops non-ticker words map-side to avoid shuffling common words.
    """
    counts = (
        articles.select(
            "link", F.posexplode(F.array("title", "body_text")).alias("part", "text")
        )
        .select(
            "link",
            "part",
            F.explode(
                text.extract_matches(F.col("text"), text.TICKER_WORD_PATTERN)
            ).alias("symbol"),
        )
        .filter(bloom_might_contain(F.col("symbol"), listed_symbols.select("symbol")))
        .groupBy("link", "symbol")
        .agg(
            F.expr("count_if(part = 0) AS n_title"),
            F.expr("count_if(part = 1) AS n_body"),
        )
    )
    hit_keys = (
        hits.select("link", "symbol").distinct().withColumn("in_hits", F.lit(True))
    )
    return (
        counts.join(listed_symbols.select("symbol"), "symbol", "left_semi")
        .join(hit_keys, ["link", "symbol"], "left")
        .fillna(False, ["in_hits"])
    )


def _words(articles: DataFrame, tokens: Column) -> DataFrame:
    return articles.select("link", F.explode(tokens).alias("term"))


def _without(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    return words.join(
        broadcast_if_small(stop_words.selectExpr("word AS term")), "term", "left_anti"
    )


def _count_by_symbol(
    stories: DataFrame, words: DataFrame, *extra_group_columns: str
) -> DataFrame:
    """Count terms per symbol, pre-aggregating by link so a link shared by many symbols is processed once."""
    link_counts = words.groupBy("link", "term", *extra_group_columns).agg(
        F.count("*").alias("n")
    )
    return (
        skew_join(stories.select("symbol", "link"), link_counts, "link")
        .groupBy("symbol", "term", *extra_group_columns)
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_stories"))
    )
