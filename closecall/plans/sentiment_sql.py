"""DuckDB SQL for the results of the sentiment jobs."""

from closecall.plans.articles_sql import (
    ARTICLE_POLARITY,
    ARTICLE_SUMMARIES,
    NEWS_SEARCH,
)
from closecall.plans.market_sql import (
    BARS,
    CLASS_COUNTS,
    FLAGS,
    STORIES,
    UNIVERSE,
    CLASS_WEIGHT,
    explode_date_range_sql,
)


def _classify_sql(source_sql: str) -> str:
    return f"""
    SELECT *, {CLASS_WEIGHT} AS weight
    FROM (SELECT linked.*, coalesce(polarity, 'neutral') AS polarity, compound IS NULL AS failed
          FROM ({source_sql}) linked LEFT JOIN ({ARTICLE_POLARITY}) USING (link))"""


CLASSIFIED_STORIES = _classify_sql(STORIES)


def build_window_scores_sql(windows_sql: str, start_expr: str, end_expr: str) -> str:
    """Build SQL that adds story counts and a sentiment score to each window. Date bounds are inclusive."""
    return f"""
    SELECT windows.*, {CLASS_COUNTS}, count(weight) AS n_stories, sum(weight) / count(weight) AS score
    FROM ({windows_sql}) windows
    LEFT JOIN ({CLASSIFIED_STORIES}) stories
           ON stories.symbol = windows.symbol AND published BETWEEN {start_expr} AND {end_expr}
    GROUP BY ALL"""


def _symbol_date_grid_sql(end_date: str) -> str:
    dates_expr = explode_date_range_sql("'2023-04-18'", f"'{end_date}'")
    return f"SELECT symbol, {dates_expr} AS sentiment_date FROM ({UNIVERSE})"


WINDOW_SENTIMENT = build_window_scores_sql(
    "FROM sentiment_requests", "start_date", "end_date"
)

FIRST_PAGE_SENTIMENT = f"""
SELECT request_id, symbol, start_date, end_date, {CLASS_COUNTS},
       count(weight) AS n_stories, avg(weight) AS score
FROM sentiment_requests LEFT JOIN ({_classify_sql(NEWS_SEARCH)}) USING (request_id)
GROUP BY ALL"""

SENTIMENT_SERIES_APPEND = f"""
SELECT symbol, sentiment_date, n_stories, score, if(score >= 0.7, 1, 0) AS sentiment
FROM ({build_window_scores_sql(_symbol_date_grid_sql("2024-04-15"), "sentiment_date", "DATE '2024-04-16'")})"""

TRAILING_SENTIMENT_SERIES = f"""
SELECT symbol, sentiment_date, n_pos, n_neu, n_neg, score, if(score >= 0.7, 1, 0) AS sentiment
FROM ({build_window_scores_sql(_symbol_date_grid_sql("2024-04-16"), "sentiment_date - 7", "sentiment_date")})"""

SENTIMENT_FILE_LOAD = FLAGS

SENTIMENT_SERIES_UPSERT = f"""
SELECT symbol, sentiment_date, coalesce(fresh.sentiment, stored.sentiment) AS sentiment,
       stored.sentiment AS old_sentiment,
       CASE WHEN stored.sentiment IS NULL THEN 'inserted'
            WHEN fresh.sentiment IS NULL THEN 'kept'
            WHEN fresh.sentiment = stored.sentiment THEN 'unchanged'
            ELSE 'updated' END AS action
FROM ({FLAGS}) stored
FULL JOIN (FROM ({SENTIMENT_SERIES_APPEND}) WHERE sentiment_date >= '2024-03-17') fresh
    USING (symbol, sentiment_date)"""

SENTIMENT_LOOKAHEAD_AUDIT = f"""
SELECT symbol,
       count(*) FILTER (later.sentiment = 1 AND known.sentiment = 1) AS n_both,
       count(*) FILTER (later.sentiment = 1 AND known.sentiment = 0) AS n_only_expanding,
       count(*) FILTER (later.sentiment = 0 AND known.sentiment = 1) AS n_only_trailing,
       count(*) FILTER (later.sentiment = 0 AND known.sentiment = 0) AS n_neither,
       count(*) FILTER (later.sentiment = 1 AND n_pos + n_neu + n_neg = 0) AS n_hindsight,
       avg(abs(later.score - known.score)) AS mean_gap
FROM ({SENTIMENT_SERIES_APPEND}) later
JOIN ({TRAILING_SENTIMENT_SERIES}) known USING (symbol, sentiment_date)
GROUP BY symbol"""

POLARITY_SHARES = f"""
SELECT symbol, {CLASS_COUNTS},
       100 * n_pos / count(*) AS pct_pos, 100 * n_neu / count(*) AS pct_neu,
       100 * n_neg / count(*) AS pct_neg, count(*) FILTER (failed) AS n_failed,
       avg(weight) AS score, avg(weight) FILTER (NOT failed) AS score_fetched
FROM ({CLASSIFIED_STORIES})
GROUP BY symbol"""

_OUTLETS = """
SELECT link, coalesce(lower(trim(first(media ORDER BY hit_id), ' ')), '') AS outlet
FROM news_hits WHERE link <> '' GROUP BY link"""

MEDIA_TONE = f"""
SELECT outlet, count(*) AS n_links, count(*) FILTER (failed) AS n_failed, {CLASS_COUNTS},
       avg(weight) AS score
FROM ({_classify_sql(_OUTLETS)})
GROUP BY outlet"""

SENTIMENT_DRIVER_TERMS = rf"""
SELECT symbol, side,
       (row_number() OVER (PARTITION BY symbol, side ORDER BY abs(impact) DESC, term))::INT AS term_rank,
       term, n, impact
FROM (SELECT symbol, if(valence > 0, 'positive', 'negative') AS side, term, count(*) AS n,
             round(count(*) * valence, 6) AS impact
      FROM (SELECT symbol, lower(unnest(regexp_extract_all(summary, '[\pL'']+'))) AS term
            FROM ({STORIES}) JOIN ({ARTICLE_SUMMARIES}) USING (link))
      JOIN lexicon_terms USING (term)
      WHERE valence <> 0
      GROUP BY symbol, term, valence)
QUALIFY term_rank <= 5"""

SENTIMENT_RUNS = f"""
WITH flags AS ({FLAGS}),
starts AS (FROM flags this ANTI JOIN flags other ON this.symbol = other.symbol
           AND this.sentiment = other.sentiment AND this.sentiment_date - 1 = other.sentiment_date),
spells AS (
    SELECT flags.symbol, starts.sentiment_date AS start_date, max(flags.sentiment_date) AS end_date,
           flags.sentiment, count(*) AS n_days
    FROM flags
    ASOF JOIN starts ON flags.symbol = starts.symbol AND flags.sentiment_date >= starts.sentiment_date
    GROUP BY ALL)
SELECT spells.*, count(trade_date) AS n_bars,
       arg_max(close_price, trade_date) - arg_min(open_price, trade_date) AS price_change
FROM spells
LEFT JOIN ({BARS}) bars ON bars.symbol = spells.symbol AND trade_date BETWEEN start_date AND end_date
GROUP BY ALL"""

_NEXT_RETURNS = f"""
SELECT symbol, trade_date,
       lead(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) / close_price - 1 AS next_return
FROM ({BARS})
QUALIFY close_price > 0 AND next_return IS NOT NULL"""

SCORE_RETURN_PAIRS = f"""
FROM ({build_window_scores_sql(_NEXT_RETURNS, "trade_date - 7", "trade_date")}) WHERE n_stories > 0"""

SENTIMENT_RETURN_CORRELATION = f"""
SELECT symbol, count(*) AS n_pairs, count(*) FILTER (next_return > 0) AS n_up,
       if(count(DISTINCT score) > 1 AND count(DISTINCT next_return) > 1,
          round(corr(score, next_return), 9), NULL) AS correlation
FROM ({SCORE_RETURN_PAIRS})
GROUP BY symbol"""

SENTIMENT_THRESHOLD_SWEEP = f"""
WITH tested AS (
    SELECT threshold_tenths, next_return, next_return > 0 AS up,
           10 * (4 * n_pos + n_neu - 4 * n_neg) >= 4 * n_stories * threshold_tenths AS flagged
    FROM (SELECT *, unnest(range(-10, 11)) AS threshold_tenths FROM ({SCORE_RETURN_PAIRS})))
SELECT threshold_tenths::INT AS threshold_tenths,
       count(*) FILTER (flagged AND up) AS n_flagged_up,
       count(*) FILTER (flagged AND NOT up) AS n_flagged_other,
       count(*) FILTER (NOT flagged AND up) AS n_unflagged_up,
       count(*) FILTER (NOT flagged AND NOT up) AS n_unflagged_other,
       avg(up::INT) FILTER (flagged) AS hit_rate, avg(next_return) FILTER (flagged) AS mean_return
FROM range(-10, 11) thresholds(threshold_tenths) LEFT JOIN tested USING (threshold_tenths)
GROUP BY ALL"""
