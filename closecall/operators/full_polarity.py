"""Polarity scoring with the full VADER rule set of Hutto and Gilbert (2014).

Extends the rules in ``polarity`` with emoticons, hyphenated words, phrases and idioms, distance
decay for modifiers, contractions, special-case negations, and question mark emphasis.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecall.functions.text import extract_matches
from closecall.operators import polarity
from closecall.operators.polarity import (
    CAPITALS_BOOST,
    CONTEXT_DISTANCES,
    MODIFIER_BOOST,
    NEGATION_FACTOR,
)
from closecall.session import broadcast_if_small

# Published idiom valences, two-word dampeners, and weights for the additional rules.
IDIOMS = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "yeah right": -2.0,
}
DAMPENING_PAIRS = ("just enough", "kind of", "sort of")
MODIFIER_WEIGHTS = {1: 1.0, 2: 0.95, 3: 0.9}
NEVER_SO_FACTOR = 1.25
QUESTION_BOOST = 0.18
MANY_QUESTIONS_BOOST = 0.96


def full_polarity_scores(
    texts: DataFrame,
    lexicon: DataFrame,
    context_words: DataFrame,
    text: str = "summary",
    key: Sequence[str] = ("link",),
) -> DataFrame:
    """Return each text's ``key`` with its ``neg``, ``neu``, ``pos``, ``compound`` and ``polarity``."""
    scored_words = _assign_valence(
        _tokenize(texts, text, key), _with_idioms(lexicon), key
    )
    with_effect = scored_words.join(
        broadcast_if_small(context_words.select("word", "effect")), "word", "left"
    )
    with_context = polarity.with_context_effects(with_effect, context_words)
    return polarity.aggregate_text_scores(
        _apply_context(with_context), key, emphasis_in_compound=True
    )


def extend_lexicon(lexicon: DataFrame, extra_terms: DataFrame) -> DataFrame:
    """Return ``lexicon`` plus any ``extra_terms`` it does not already contain."""
    new_terms = extra_terms.join(lexicon, "term", "left_anti")
    return lexicon.select("term", "valence").union(new_terms.select("term", "valence"))


def _tokenize(texts: DataFrame, text: str, key: Sequence[str]) -> DataFrame:
    """Split on whitespace into one row per token. ``word`` is lowercased, without surrounding punctuation."""

    def normalize_token(token: Column) -> Column:
        return F.lower(F.regexp_extract(token, r"[\p{L}\p{N}](?:.*[\p{L}\p{N}])?", 0))

    tokens = extract_matches(F.replace(text, F.lit("’"), F.lit("'")), r"\S+")
    emphasis = polarity.exclamation_emphasis(F.col(text)) + _question_emphasis(
        F.col(text)
    )
    tokenized = texts.select(*key, tokens.alias("tokens"), emphasis.alias("emphasis"))
    return polarity.explode_words(
        tokenized.withColumn("words", F.transform("tokens", normalize_token))
    )


def _question_emphasis(text: Column) -> Column:
    n_marks = F.regexp_count(text, F.lit(r"\?"))
    scaled_boost = F.when(n_marks > 1, n_marks * QUESTION_BOOST).otherwise(0.0)
    return F.when(n_marks > 3, MANY_QUESTIONS_BOOST).otherwise(scaled_boost)


def _with_idioms(lexicon: DataFrame) -> DataFrame:
    values_sql = ", ".join(
        f"('{idiom}', {valence}D)" for idiom, valence in IDIOMS.items()
    )
    idioms = lexicon.sparkSession.sql(
        f"SELECT * FROM VALUES {values_sql} AS idioms(term, valence)"
    )
    return extend_lexicon(lexicon, idioms)


def _assign_valence(
    tokens: DataFrame, entries: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Assign each word the valence of the longest entry starting at it, unless an earlier phrase covers it."""
    phrases = entries.selectExpr("split(term, ' ') AS parts", "valence")
    by_first_word = phrases.groupBy(F.expr("parts[0]").alias("word")).agg(
        F.expr(
            "sort_array(collect_list(struct(size(parts) AS n, parts, valence)), false) AS options"
        )
    )
    has_punctuation = F.col("term").rlike(r"\A[^\p{L}\p{N}]|[^\p{L}\p{N}]\z")
    emoticons = entries.filter(has_punctuation).toDF("face", "face_valence")
    max_phrase_length = phrases.selectExpr("greatest(max(size(parts)), 2)").scalar()
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        tokens.withColumn("ahead", F.slice("words", F.col("at") + 1, max_phrase_length))
        .selectExpr(
            "* EXCEPT (tokens, words)",
            "rtrim('.,!?', lower(token)) AS face",
            *(
                f"get(tokens, at - {distance}) AS token_{distance}"
                for distance in CONTEXT_DISTANCES
            ),
        )
        .join(broadcast_if_small(by_first_word), "word", "left")
        .join(broadcast_if_small(emoticons), "face", "left")
        .filter(
            "options IS NOT NULL OR face_valence IS NOT NULL OR coalesce(at, 0) = 0"
        )
        .withColumn(
            "entry",
            F.expr("get(filter(options, it -> it.parts = slice(ahead, 1, it.n)), 0)"),
        )
        .withColumn("taken_until", F.max(F.expr("at + entry.n")).over(preceding_window))
        .withColumn(
            "valence",
            F.expr("if(at < taken_until, NULL, coalesce(face_valence, entry.valence))"),
        )
    )


def _apply_context(words: DataFrame) -> DataFrame:
    """Adjust each ``valence`` for all caps, the three preceding words (nearest first), and "but"."""
    pairs = ", ".join(f"'{pair}'" for pair in DAMPENING_PAIRS)
    is_modifier = (
        f"effect IN ('boost', 'dampen') OR word || ' ' || get(ahead, 1) IN ({pairs})"
    )
    after_pair = (
        f"word_2 || ' ' || word_1 IN ({pairs}) OR word_3 || ' ' || word_2 IN ({pairs})"
    )
    after_least = "word_1 = 'least' AND coalesce(word_2, '') NOT IN ('at', 'very')"
    steps = [
        f"if(entry.n = 1 AND ({is_modifier}), NULL, valence)",
        f"valence + sign(valence) * {_capitals_boost('token')}",
        *(
            f"(valence + {_modifier_push(distance)}) * {_negation_factor(distance)}"
            for distance in CONTEXT_DISTANCES
        ),
        f"valence - if({after_pair}, sign(valence) * {MODIFIER_BOOST}D, 0)",
        f"valence * if({after_least}, {NEGATION_FACTOR}D, 1) * {polarity.contrast_factor()}",
    ]
    for step in steps:
        words = words.withColumn("valence", F.expr(step))
    return words


def _capitals_boost(token_col: str) -> str:
    return f"if(mixed_case AND {polarity.is_all_caps(token_col)}, {CAPITALS_BOOST}D, 0)"


def _modifier_push(distance: int) -> str:
    strength = f"({MODIFIER_BOOST}D + {_capitals_boost(f'token_{distance}')}) * {MODIFIER_WEIGHTS[distance]}D"
    return f"sign(valence) * {polarity.modifier_direction(f'effect_{distance}')} * {strength}"


def _negation_factor(distance: int) -> str:
    """A negation changes the sign, but "never so good" is stronger and "without doubt good" plain."""
    word_col = f"word_{distance}"
    between_cols = ", ".join(
        ["NULL", *(f"word_{offset}" for offset in range(1, distance))]
    )
    is_never_so = f"{word_col} = 'never' AND ('so' IN ({between_cols}) OR 'this' IN ({between_cols}))"
    is_negation = f"effect_{distance} = 'negate' OR {word_col} = 'no' OR endswith({word_col}, 'n\\'t')"
    return f"""
        CASE WHEN {is_never_so} THEN {NEVER_SO_FACTOR}D
             WHEN {word_col} IN ('without', 'no') AND 'doubt' IN ({between_cols}) THEN 1
             WHEN {is_negation} THEN {NEGATION_FACTOR}D
             ELSE 1
        END"""
