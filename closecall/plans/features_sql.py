"""DuckDB SQL for the results of the feature jobs."""

from closecall.plans.market_sql import (
    BARS,
    FLAGS,
    UNIVERSE,
    explode_date_range_sql,
    build_features_sql,
)
from closecall.plans.prices_sql import BARS_REFRESH_MERGE

PRICE_FEATURES = build_features_sql(BARS)

MODEL_FEATURES = build_features_sql(
    f"FROM ({BARS}) WHERE trade_date BETWEEN '2010-01-16' AND '2024-04-16'"
)

SENTIMENT_FEATURES = build_features_sql(
    f"""FROM ({BARS}) JOIN ({FLAGS}) USING (symbol)
        WHERE trade_date = sentiment_date AND trade_date BETWEEN '2023-04-07' AND '2024-04-06'""",
    keep="sentiment",
)

_REBUILT_FEATURES = build_features_sql(
    BARS_REFRESH_MERGE,
    keep="bool_or(action IN ('inserted', 'updated')) OVER (series ROWS 6 PRECEDING) AS affected",
)

FEATURES_REFRESH = f"""
SELECT rebuilt.* EXCLUDE (open_price, high_price, low_price, volume, affected),
       stored.close_price IS NULL AS is_new
FROM ({_REBUILT_FEATURES}) rebuilt LEFT JOIN ({PRICE_FEATURES}) stored USING (symbol, trade_date)
WHERE affected"""

LAST_KNOWN_SENTIMENT = f"""
SELECT bars.symbol, trade_date, close_price, sentiment_date, sentiment,
       (trade_date - sentiment_date)::INT AS age_days
FROM ({BARS}) bars
ASOF LEFT JOIN ({FLAGS}) flags ON bars.symbol = flags.symbol AND trade_date >= sentiment_date"""

TRAIN_HOLDOUT_SETS = f"""
SELECT symbol, trade_date,
       if(row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
              <= count(*) OVER (PARTITION BY symbol) * 4 // 5, 'train', 'holdout') AS split,
       open_price, high_price, low_price, close_price, volume, open_close_change, day_range,
       daily_change, moving_avg, dividend_flag, split_flag
FROM ({MODEL_FEATURES})"""

NEXT_CLOSE_TRAINING_SET = f"""
SELECT *,
       CASE sign(row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
                 - count(*) OVER (PARTITION BY symbol) * 4 // 5)
            WHEN -1 THEN 'train' WHEN 0 THEN 'purged' ELSE 'holdout' END AS split
FROM (SELECT symbol, trade_date, close_price,
             lead(trade_date) OVER series AS label_date, lead(close_price) OVER series AS next_close
      FROM ({MODEL_FEATURES})
      WINDOW series AS (PARTITION BY symbol ORDER BY trade_date))
WHERE label_date IS NOT NULL"""

WALK_FORWARD_SPLITS = f"""
WITH grid AS (SELECT symbol, {explode_date_range_sql("'2024-03-17'", "'2024-04-16'")} AS as_of FROM ({UNIVERSE})),
known AS (
    SELECT grid.symbol, as_of, count(trade_date) AS n_rows, list(trade_date ORDER BY trade_date) AS dates
    FROM grid LEFT JOIN ({MODEL_FEATURES}) past ON past.symbol = grid.symbol AND trade_date <= as_of
    WHERE isodow(as_of) <= 5
    GROUP BY ALL)
SELECT symbol, as_of, n_rows, n_rows * 4 // 5 AS n_train, n_rows - n_train AS n_holdout,
       dates[n_train] AS train_end, dates[n_rows] AS last_date,
       n_train >= 1 AND last_date >= as_of - 60 AS eligible
FROM known"""

FUTURE_FEATURE_ROWS = f"""
SELECT symbol, {explode_date_range_sql("'2024-04-18'", "'2024-04-22'")} AS future_date,
       trade_date AS source_date, open_price, high_price, low_price, close_price, volume,
       open_close_change, day_range, dividend_flag, split_flag,
       close_price AS lag_close, 0::DOUBLE AS daily_change, close_price AS moving_avg
FROM (FROM ({MODEL_FEATURES}) QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol))"""
