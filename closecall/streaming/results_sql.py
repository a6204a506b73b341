"""DuckDB reference queries for each streaming job's expected output after all input is processed."""

from closecall.plans.articles_sql import ARTICLE_POLARITY, ARTICLE_SUMMARIES, PAGE_TEXT
from closecall.plans.features_sql import PRICE_FEATURES
from closecall.plans.market_sql import (
    BARS,
    CLASS_COUNTS,
    DATED_FEED,
    FLAGS,
    STORIES,
    explode_date_range_sql,
)
from closecall.plans.picks_sql import LISTED_MOVES
from closecall.plans.prices_sql import FILE_LINES, LATEST_FILES
from closecall.plans.sentiment_sql import CLASSIFIED_STORIES, build_window_scores_sql

STREAM_BARS_UPSERT = f"""
FROM ({BARS})
JOIN (SELECT symbol, trade_date, count(DISTINCT bar_id) AS n_versions FROM ({DATED_FEED}) GROUP BY ALL)
    USING (symbol, trade_date)"""

STREAM_PRICE_FILES = f"""
SELECT symbol, file_id, count(DISTINCT trade_date) FILTER (good) AS n_bars,
       count(*) FILTER (NOT good) AS n_rejected,
       min(trade_date) FILTER (good) AS first_date, max(trade_date) FILTER (good) AS last_date,
       last(close_price ORDER BY trade_date, line_no) FILTER (good) AS last_close
FROM ({LATEST_FILES}) LEFT JOIN ({FILE_LINES}) USING (symbol, file_id)
GROUP BY symbol, file_id"""

STREAM_LATEST_FEATURES = f"""
FROM ({PRICE_FEATURES}) QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)"""

STREAM_DAILY_MOVERS = f"""
SELECT trade_date, count(*) AS n_symbols, count(*) FILTER (actual_change > 0) AS n_up,
       first(symbol ORDER BY actual_change DESC, list_pos) AS best_symbol,
       max(actual_change) AS best_change,
       first(symbol ORDER BY actual_change, list_pos) AS worst_symbol,
       min(actual_change) AS worst_change
FROM ({LISTED_MOVES})
GROUP BY trade_date"""

STREAM_BAR_SENTIMENT_JOIN = f"""
SELECT symbol, trade_date, bar_id, close_price, sentiment
FROM ({BARS}) JOIN ({FLAGS}) USING (symbol)
WHERE trade_date = sentiment_date"""

STREAM_ARTICLE_SCORING = f"""
SELECT link, fetch_id, title, summary, polarity, compound
FROM ({PAGE_TEXT}) JOIN ({ARTICLE_SUMMARIES}) USING (link) JOIN ({ARTICLE_POLARITY}) USING (link)"""

STREAM_DAILY_POLARITY = f"""
SELECT symbol, published, {CLASS_COUNTS}, avg(weight) AS score
FROM ({CLASSIFIED_STORIES})
WHERE published IS NOT NULL
GROUP BY symbol, published"""

_NEWS_DAYS = f"""
SELECT symbol, {explode_date_range_sql("first_day", "last_day")} AS alert_date
FROM (SELECT symbol, min(published) AS first_day, max(published) + 8 AS last_day
      FROM ({STORIES}) GROUP BY symbol)"""

STREAM_SENTIMENT_ALERTS = f"""
SELECT symbol, alert_date,
       lag(band, 1, 'none') OVER (PARTITION BY symbol ORDER BY alert_date) AS previous_band,
       band, n_stories, score
FROM (SELECT *, CASE WHEN score IS NULL THEN 'none' WHEN score >= 0.7 THEN 'high'
                     WHEN score >= 0.3 THEN 'middle' ELSE 'low' END AS band
      FROM ({build_window_scores_sql(_NEWS_DAYS, "alert_date - 7", "alert_date")}))
QUALIFY band <> previous_band"""

STREAM_HIT_PAGE_MATCH = """
SELECT hit_id, symbol, hits.link, count(DISTINCT fetch_id) AS n_pages,
       last(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id,
       (epoch_us(max(fetched_at)) - epoch_us(seen_at)) / 1e6 AS wait_seconds
FROM news_hits hits
LEFT JOIN news_pages pages ON pages.link = hits.link AND html IS NOT NULL
     AND fetched_at BETWEEN seen_at - INTERVAL 168 HOUR AND seen_at + INTERVAL 1 HOUR
WHERE hits.link <> ''
GROUP BY hit_id, symbol, hits.link, seen_at"""
