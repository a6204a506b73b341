"""Tokenization, keyword extraction and extractive summaries. All are row-level and need no shuffle.

The array functions take the names of their input columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from closecall.functions.reuse import bind_sql_variable

# Regexes for terms, words used in sentiment scoring, candidate tickers and sentences.
TERM_PATTERN = r"\p{L}+"
WORD_PATTERN = r"[\p{L}']+"
TICKER_WORD_PATTERN = r"[\p{L}0-9](?:[\p{L}0-9.-]*[\p{L}0-9])?"
SENTENCE_PATTERN = r"[^.!?\n]+[.!?]*"


def extract_matches(text: Column, pattern: str) -> Column:
    """Return an array of all matches of ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def extract_terms(text: Column) -> Column:
    """Tokenize text into lowercase alphabetic terms."""
    return extract_matches(F.lower(text), TERM_PATTERN)


def sentences(text: Column) -> Column:
    """Split text into trimmed, non-empty sentences. Any full stop is a boundary, even a decimal point."""
    return F.array_remove(
        F.transform(extract_matches(text, SENTENCE_PATTERN), lambda s: F.trim(s)), ""
    )


def get_top_terms(tokens_col: str, k: int) -> Column:
    """Return the ``k`` most frequent tokens as (term, n) structs, breaking ties by term.

    The array in ``tokens_col`` must be sorted, so that equal tokens are adjacent and each term's count
    is its run length.
    """
    starts_sql = f"filter(sequence(0, size({tokens_col})), i -> NOT get({tokens_col}, i) <=> get({tokens_col}, i - 1))"
    runs_sql = f"""transform(slice(starts, 2, size(starts)),
                         (next, i) -> struct(starts[i] - next AS minus_n, starts[i] AS start))"""
    top_runs_sql = bind_sql_variable(
        "starts", starts_sql, f"slice(sort_array({runs_sql}), 1, {k})"
    )
    term_count_sql = (
        f"struct({tokens_col}[run.start] AS term, -bigint(run.minus_n) AS n)"
    )
    return F.expr(f"transform({top_runs_sql}, run -> {term_count_sql})")


def select_top_sentences(
    sentences_col: str, keywords_col: str, title_terms_col: str, k: int
) -> Column:
    """Select the ``k`` sentences with the most keyword and title term matches, in their original order.

    Ties go to the earlier sentence. The scoring features follow Luhn (1958) and Edmundson (1969).
    """
    terms_sql = f"regexp_extract_all(lower(sentence), r'{TERM_PATTERN}', 0)"
    hits_sql = (
        "size(array_intersect(found, cues[0])) + size(array_intersect(found, cues[1]))"
    )
    scored_sql = f"transform({sentences_col}, (sentence, i) -> struct(-{bind_sql_variable('found', terms_sql, hits_sql)}, i AS place))"
    ranked_sql = bind_sql_variable(
        "cues", f"array({keywords_col}, {title_terms_col})", f"sort_array({scored_sql})"
    )
    top_k_sql = f"transform(sort_array(slice({ranked_sql}, 1, {k}).place), place -> {sentences_col}[place])"
    return F.expr(f"if(size({sentences_col}) <= {k}, {sentences_col}, {top_k_sql})")
