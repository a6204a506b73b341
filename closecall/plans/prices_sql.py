"""DuckDB SQL for the results of the price jobs."""

from closecall.plans.market_sql import (
    BARS,
    IS_COMPLETE_BAR,
    DATED_FEED,
    NUMERIC_COLUMNS,
    UNIVERSE,
    parse_date_prefix_sql,
)

BARS_INGEST = BARS

LATEST_FILES = """
SELECT *, file_name[:-5] AS symbol
FROM price_files
WHERE file_name LIKE '_%.csv'
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY written_at DESC, file_id DESC) = 1"""

FILE_LINES = rf"""
WITH numbered AS (
    SELECT symbol, file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split_regex(csv_text, '\r?\n') AS lines FROM ({LATEST_FILES}))),
fields AS (
    SELECT *, string_split(line, ',') AS f,
           [if(regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(x AS DOUBLE), NULL)
            FOR x IN string_split(line, ',')] AS d
    FROM numbered WHERE line_no > 1 AND line <> ''),
typed AS (
    SELECT symbol, file_id, line_no, {parse_date_prefix_sql("f[1]")} AS trade_date,
           d[2] AS open_price, d[3] AS high_price, d[4] AS low_price, d[5] AS close_price,
           if(regexp_full_match(f[6], '[+-]?\d+'), try_cast(f[6] AS BIGINT), NULL) AS volume,
           d[7] AS dividends, d[8] AS stock_splits
    FROM fields)
SELECT *, trade_date IS NOT NULL AND {IS_COMPLETE_BAR} AS good FROM typed"""

PRICE_FILES_LOAD = f"""
SELECT symbol, trade_date, file_id, {NUMERIC_COLUMNS}
FROM ({FILE_LINES})
WHERE good
QUALIFY line_no = max(line_no) OVER (PARTITION BY symbol, trade_date)"""

BARS_REFRESH_MERGE = f"""
WITH stored AS (SELECT symbol, trade_date, {NUMERIC_COLUMNS} FROM ({BARS})),
     fresh AS (SELECT symbol, trade_date, {NUMERIC_COLUMNS} FROM ({PRICE_FILES_LOAD}))
SELECT *, 'kept' AS action FROM stored ANTI JOIN fresh USING (symbol, trade_date)
UNION ALL SELECT *, 'inserted' FROM fresh ANTI JOIN stored USING (symbol, trade_date)
UNION ALL SELECT *, 'unchanged' FROM (FROM fresh INTERSECT FROM stored)
UNION ALL SELECT *, 'updated'
          FROM (FROM fresh EXCEPT FROM stored) SEMI JOIN stored USING (symbol, trade_date)"""

PRICE_HISTORY_EXPORT = f"""
SELECT symbol, trade_date, {NUMERIC_COLUMNS}
FROM ({BARS}) JOIN ({UNIVERSE}) USING (symbol)
WHERE trade_date >= '2010-01-16' AND trade_date < '2024-04-16'"""

BARS_QUALITY_REPORT = f"""
WITH judged AS (
    SELECT *,
           CASE WHEN copy_no > 1 THEN 'repeat'
                WHEN trade_date IS NULL THEN 'bad_date'
                WHEN rank() OVER (PARTITION BY symbol, trade_date
                                  ORDER BY fetched_at DESC, bar_id DESC) > 1 THEN 'superseded'
                WHEN {IS_COMPLETE_BAR} THEN 'bar'
                ELSE 'incomplete' END AS fate
    FROM (SELECT *, row_number() OVER (PARTITION BY bar_id) AS copy_no FROM ({DATED_FEED})))
SELECT symbol, count(*) AS n_rows,
       count(*) FILTER (fate = 'repeat') AS n_repeats,
       count(*) FILTER (fate = 'bad_date') AS n_bad_date,
       count(*) FILTER (fate = 'superseded') AS n_superseded,
       count(*) FILTER (fate = 'incomplete') AS n_incomplete,
       count(*) FILTER (fate = 'bar') AS n_bars,
       count(*) FILTER (fate = 'bar' AND open_price = 0) AS n_zero_open,
       count(*) FILTER (fate = 'bar' AND high_price < low_price) AS n_inverted,
       (max(gap) FILTER (fate = 'bar'))::INT AS longest_gap_days
FROM (SELECT *, trade_date - lag(trade_date) OVER (PARTITION BY symbol, fate ORDER BY trade_date) AS gap
      FROM judged)
GROUP BY symbol"""

BAR_RESTATEMENTS = f"""
SELECT symbol, trade_date, count(*) AS n_versions,
       count(*) FILTER (close_price <> previous) AS n_changes,
       first(close_price ORDER BY fetched_at, bar_id) AS first_close,
       last(close_price ORDER BY fetched_at, bar_id) AS last_close,
       max(close_price) - min(close_price) AS close_spread
FROM (SELECT *, lag(close_price) OVER (PARTITION BY symbol, trade_date
                                       ORDER BY fetched_at, bar_id) AS previous
      FROM (SELECT DISTINCT * FROM ({DATED_FEED}))
      WHERE trade_date IS NOT NULL AND isfinite(close_price))
GROUP BY symbol, trade_date
HAVING count(DISTINCT close_price) > 1"""

CORPORATE_ACTIONS = f"""
SELECT symbol, trade_date, dividends > 0 AS is_dividend, stock_splits NOT IN (0, 1) AS is_split,
       dividends, stock_splits, close_price - previous AS daily_change,
       if(dividends > 0 AND previous > 0, dividends / previous, NULL) AS dividend_yield,
       (trade_date - lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date))::INT
           AS days_since_last
FROM (SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous
      FROM ({BARS}))
WHERE dividends > 0 OR stock_splits NOT IN (0, 1)"""
