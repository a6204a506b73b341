"""DuckDB SQL for the base datasets shared by most jobs, over views named after the input tables."""

NUMERIC_COLUMNS = (
    "open_price, high_price, low_price, close_price, volume, dividends, stock_splits"
)
IS_COMPLETE_BAR = " AND ".join(
    f"coalesce(isfinite({name}::DOUBLE), false)" for name in NUMERIC_COLUMNS.split(", ")
)
CLASS_COUNTS = """
    count(*) FILTER (polarity = 'positive') AS n_pos,
    count(*) FILTER (polarity = 'neutral') AS n_neu,
    count(*) FILTER (polarity = 'negative') AS n_neg"""
CLASS_WEIGHT = "CASE polarity WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0.25 WHEN 'negative' THEN -1 END::DOUBLE"


def parse_date_prefix_sql(text_col: str) -> str:
    """Build SQL that parses the first ten characters of ``text_col`` as a date, yielding NULL if invalid."""
    return f"""CASE WHEN regexp_matches({text_col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND {text_col} NOT LIKE '0000%' THEN try_cast(left({text_col}, 10) AS DATE) END"""


def build_features_sql(bars_query: str, keep: str = "") -> str:
    """Build SQL that computes features from ``bars_query``, plus the extra select expressions in ``keep``."""
    return f"""
    FROM (SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
                 (close_price - open_price) / open_price AS open_close_change,
                 high_price - low_price AS day_range,
                 (dividends > 0)::INT AS dividend_flag,
                 (stock_splits <> 1)::INT AS split_flag,
                 lag(close_price) OVER series AS lag_close,
                 close_price - lag(close_price) OVER series AS daily_change,
                 avg(close_price) OVER (series ROWS 6 PRECEDING) AS moving_avg,
                 {keep}
          FROM ({bars_query})
          WINDOW series AS (PARTITION BY symbol ORDER BY trade_date))
    WHERE lag_close IS NOT NULL AND open_price <> 0"""


def explode_date_range_sql(start: str, end: str) -> str:
    """Build a select expression that yields one row per date from ``start`` to ``end``, inclusive."""
    return f"unnest(generate_series({start}::DATE, {end}::DATE, INTERVAL 1 DAY))::DATE"


DATED_FEED = f"SELECT *, {parse_date_prefix_sql('bar_time')} AS trade_date FROM price_bars WHERE symbol <> ''"

BARS = f"""
SELECT symbol, trade_date, bar_id, {NUMERIC_COLUMNS}
FROM ({DATED_FEED})
WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
    AND {IS_COMPLETE_BAR}"""

UNIVERSE = """
SELECT symbol, row_number() OVER (ORDER BY min(entry_no)) - 1 AS list_pos,
       min(entry_no) AS entry_no, count(*) AS n_entries
FROM (SELECT entry_no,
             CASE WHEN NOT json_valid(entry_json) THEN NULL
                  WHEN json_type(entry_json, '$.ticker') = 'VARCHAR'
                  THEN json_extract_string(entry_json, '$.ticker') END AS symbol
      FROM ticker_entries)
WHERE symbol <> ''
GROUP BY symbol"""

FLAGS = f"""
SELECT ticker AS symbol, sentiment_date, max(sentiment) AS sentiment, count(*) AS n_lines,
       count(DISTINCT sentiment) = 2 AS conflicting
FROM (SELECT *,
             CASE WHEN regexp_full_match(date_text, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
                   AND date_text NOT LIKE '%0000' THEN try_strptime(date_text, '%m/%d/%Y')::DATE
                  WHEN length(date_text) = 10 THEN {parse_date_prefix_sql("date_text")} END AS sentiment_date
      FROM sentiment_rows)
WHERE sentiment_date IS NOT NULL AND ticker <> '' AND sentiment IN (0, 1)
GROUP BY ticker, sentiment_date"""

STORIES = """
SELECT symbol, link, min(published) AS published,
       first(media ORDER BY hit_id) AS media, first(headline ORDER BY hit_id) AS headline
FROM news_hits
WHERE symbol <> '' AND link <> ''
GROUP BY symbol, link"""
