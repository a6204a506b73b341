"""Lexicon- and rule-based polarity scoring, following VADER (Hutto and Gilbert, 2014).

Texts are exploded into words, joined to the word lookup tables and aggregated per text. If the lookup
tables are small enough to broadcast, no shuffle is needed because a text's words stay in its partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.functions.sentiment import classify_polarity
from closecall.functions.text import WORD_PATTERN, extract_matches
from closecall.session import broadcast_if_small

# Published weights for the context rules.
CAPITALS_BOOST = 0.733
MODIFIER_BOOST = 0.293
NEGATION_FACTOR = -0.74
BEFORE_BUT_FACTOR = 0.5
AFTER_BUT_FACTOR = 1.5
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
COMPOUND_ALPHA = 15
CONTEXT_DISTANCES = (1, 2, 3)


def polarity_scores(
    texts: DataFrame,
    lexicon: DataFrame,
    context_words: DataFrame,
    text: str = "summary",
    key: Sequence[str] = ("link",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each text's ``key`` and ``keep`` columns, ``neg``, ``neu``, ``pos``, ``compound`` and ``polarity``.

    A word's valence is boosted for all caps in mixed-case text, adjusted for each booster or dampener among
    the three preceding words, flipped in sign by a negation among them, and reweighted around "but".
    """
    tokenized = texts.select(
        *key,
        *keep,
        extract_matches(F.col(text), WORD_PATTERN).alias("tokens"),
        exclamation_emphasis(F.col(text)).alias("emphasis"),
    ).withColumn("words", F.expr("transform(tokens, token -> lower(token))"))
    valences = lexicon.filter("valence != 0").selectExpr("term AS word", "valence")
    # Retain each text's last row even if it has no valence. Only that row holds the ``keep`` columns,
    # because the aggregation copies its buffered values for every subsequent row.
    is_last = "(at IS NULL OR at = n_words - 1)"
    scored_words = (
        explode_words(tokenized)
        .withColumns({name: F.expr(f"if({is_last}, {name}, NULL)") for name in keep})
        .join(broadcast_if_small(valences), "word", "left")
        .filter(f"valence IS NOT NULL OR {is_last}")
    )
    effect_cols = [f"effect_{distance}" for distance in CONTEXT_DISTANCES]
    net_boosts = " + ".join(
        modifier_direction(effect_col) for effect_col in effect_cols
    )
    valence = f"""
        (valence + sign(valence) * if(mixed_case AND {is_all_caps("token")}, {CAPITALS_BOOST}D, 0)
                 + sign(valence) * {MODIFIER_BOOST}D * ({net_boosts}))
        * if('negate' IN ({", ".join(effect_cols)}), {NEGATION_FACTOR}D, 1)
        * {contrast_factor()}"""
    weighted_words = with_context_effects(scored_words, context_words).withColumn(
        "valence", F.expr(valence)
    )
    return aggregate_text_scores(weighted_words, key, keep)


def explode_words(texts: DataFrame) -> DataFrame:
    """Explode ``tokens`` and ``words`` into one row per word; a text without words gets one row of nulls.

    Each row has its position ``at``, the three preceding words, and the text-level features the rules need.
    """
    return (
        texts.selectExpr(
            "*",
            "size(words) AS n_words",
            "array_position(words, 'but') - 1 AS but_at",
            f"exists(tokens, token -> NOT {is_all_caps('token')}) AS mixed_case",
        )
        .selectExpr("*", "posexplode_outer(words) AS (at, word)")
        .selectExpr(
            "*",
            "tokens[at] AS token",
            *(
                f"get(words, at - {distance}) AS word_{distance}"
                for distance in CONTEXT_DISTANCES
            ),
        )
    )


def with_context_effects(words: DataFrame, context_words: DataFrame) -> DataFrame:
    """Add ``effect_1`` to ``effect_3``: the context effects, if any, of the preceding ``word_1`` to ``word_3``."""
    context_words = broadcast_if_small(context_words)
    for distance in CONTEXT_DISTANCES:
        effects = context_words.selectExpr(
            f"word AS word_{distance}", f"effect AS effect_{distance}"
        )
        words = words.join(effects, f"word_{distance}", "left")
    return words


def aggregate_text_scores(
    words: DataFrame,
    key: Sequence[str],
    keep: Sequence[str] = (),
    emphasis_in_compound: bool = False,
) -> DataFrame:
    """Aggregate each word's final ``valence`` into per-text scores.

    Sums are rounded before comparison so that floating-point summation order cannot affect the class.
    """
    sums = words.groupBy(*key, "n_words", "emphasis").agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in keep),
        F.expr("round(sum(if(valence > 0, 1 + valence, 0)), 6) AS good"),
        F.expr("round(sum(if(valence < 0, 1 - valence, 0)), 6) AS bad"),
        F.expr("round(sum(coalesce(valence, 0)), 6) AS net"),
        F.expr("n_words - count_if(valence != 0) AS n_plain"),
    )
    total = "(good + bad + n_plain + if(good != bad, emphasis, 0))"
    net = "(net + sign(net) * emphasis)" if emphasis_in_compound else "net"
    return sums.select(
        *key,
        *keep,
        F.expr(
            f"coalesce(try_divide(bad + if(bad > good, emphasis, 0), {total}), 0) AS neg"
        ),
        F.expr(f"coalesce(try_divide(n_plain, {total}), 0) AS neu"),
        F.expr(
            f"coalesce(try_divide(good + if(good > bad, emphasis, 0), {total}), 0) AS pos"
        ),
        F.expr(f"{net} / sqrt({net} * {net} + {COMPOUND_ALPHA}) AS compound"),
        classify_polarity(F.col("good"), F.col("bad")).alias("polarity"),
    )


def exclamation_emphasis(text: Column) -> Column:
    """Return the boost that exclamation marks add to a text's dominant polarity."""
    return (
        F.least(F.regexp_count(text, F.lit("!")), F.lit(MAX_EXCLAMATIONS))
        * EXCLAMATION_BOOST
    )


def is_all_caps(token_col: str) -> str:
    """Return a SQL predicate checking that a token has uppercase letters and no lowercase ones."""
    return f"({token_col} = upper({token_col}) AND {token_col} != lower({token_col}))"


def modifier_direction(effect_col: str) -> str:
    """Return SQL that evaluates to 1 for a booster, -1 for a dampener and 0 otherwise."""
    return f"CASE {effect_col} WHEN 'boost' THEN 1 WHEN 'dampen' THEN -1 ELSE 0 END"


def contrast_factor() -> str:
    """Return SQL that weights a word by its position ``at`` relative to the first "but" (``but_at``)."""
    return f"""CASE WHEN but_at < 0 OR at = but_at THEN 1
                    WHEN at < but_at THEN {BEFORE_BUT_FACTOR}D
                    ELSE {AFTER_BUT_FACTOR}D END"""
