"""DuckDB SQL for the pick jobs that do not require a trained model."""

from closecall.plans.features_sql import (
    MODEL_FEATURES,
    PRICE_FEATURES,
    WALK_FORWARD_SPLITS,
)
from closecall.plans.market_sql import BARS, UNIVERSE
from closecall.plans.sentiment_sql import build_window_scores_sql

_BASELINE_FORECASTS = f"""
SELECT as_of, symbol, list_pos, moving_avg AS predicted_close, open_price AS actual_open,
       close_price AS actual_close, close_price - open_price AS actual_change,
       round(moving_avg - close_price, 6) AS delta
FROM ({WALK_FORWARD_SPLITS}) JOIN ({MODEL_FEATURES}) USING (symbol) JOIN ({UNIVERSE}) USING (symbol)
WHERE eligible AND trade_date = last_date"""

_BASELINE_SIGNALS = f"""
SELECT * EXCLUDE (n_pos, n_neu, n_neg, n_stories),
       CASE WHEN score IS NULL THEN 1
            WHEN score >= 0.7 THEN if(delta >= 0, 1.5, 0.5)
            WHEN score >= 0.3 THEN 1
            ELSE if(delta >= 0, 0.5, 1.5) END::DOUBLE AS gain,
       delta * gain AS signal
FROM ({build_window_scores_sql(_BASELINE_FORECASTS, "as_of - 7", "as_of")})"""

BASELINE_PICK_REPORTS = f"""
SELECT * EXCLUDE (list_pos),
       (row_number() OVER (report ORDER BY signal DESC, list_pos) = 1)::INT AS predicted_buy,
       (row_number() OVER (report ORDER BY signal, list_pos) = 1)::INT AS predicted_sell,
       (actual_change = max(actual_change) OVER report)::INT AS actual_buy,
       (actual_change = min(actual_change) OVER report)::INT AS actual_sell
FROM ({_BASELINE_SIGNALS})
WINDOW report AS (PARTITION BY as_of)"""

SENTIMENT_GAIN_EFFECT = f"""
SELECT as_of, count(*) AS n_symbols, count(*) FILTER (score IS NULL) AS n_no_news,
       count(*) FILTER (gain = 1.5) AS n_raised, count(*) FILTER (gain = 0.5) AS n_lowered,
       first(symbol ORDER BY signal DESC, list_pos) AS buy_with,
       first(symbol ORDER BY signal, list_pos) AS sell_with,
       first(symbol ORDER BY delta DESC, list_pos) AS buy_without,
       first(symbol ORDER BY delta, list_pos) AS sell_without,
       buy_with <> buy_without OR sell_with <> sell_without AS changed
FROM ({_BASELINE_SIGNALS})
GROUP BY as_of"""

PICK_SHORTLIST = f"""
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY as_of ORDER BY relative_signal DESC, list_pos) AS buy,
           row_number() OVER (PARTITION BY as_of ORDER BY relative_signal, list_pos) AS sell
    FROM (SELECT *, signal / actual_close AS relative_signal
          FROM ({_BASELINE_SIGNALS}) WHERE actual_close > 0))
SELECT as_of, side, place::INT AS pick_rank, symbol, actual_close, signal, relative_signal
FROM (UNPIVOT ranked ON buy, sell INTO NAME side VALUE place)
WHERE place <= 10"""

LISTED_MOVES = f"""
SELECT trade_date, symbol, list_pos, close_price - open_price AS actual_change
FROM ({BARS}) JOIN ({UNIVERSE}) USING (symbol)"""

DAILY_ACTUAL_MOVERS = f"""
SELECT trade_date, symbol, actual_change,
       (actual_change = max(actual_change) OVER same_day)::INT AS actual_buy,
       (actual_change = min(actual_change) OVER same_day)::INT AS actual_sell,
       count(*) OVER same_day AS n_symbols
FROM ({LISTED_MOVES})
WINDOW same_day AS (PARTITION BY trade_date)
QUALIFY actual_buy + actual_sell > 0"""

_CANDIDATES = f"""
SELECT trade_date, symbol, close_price,
       row_number() OVER (same_day ORDER BY signal DESC, list_pos) = 1 AS buy,
       row_number() OVER (same_day ORDER BY signal, list_pos) = 1 AS sell,
       change = max(change) OVER same_day AS best, change = min(change) OVER same_day AS worst
FROM (SELECT *, round(moving_avg - close_price, 6) AS signal, close_price - open_price AS change
      FROM ({PRICE_FEATURES}) JOIN ({UNIVERSE}) USING (symbol))
WINDOW same_day AS (PARTITION BY trade_date)"""

PICK_HIT_RATE = f"""
SELECT date_trunc('month', trade_date)::DATE AS month_start, count(DISTINCT trade_date) AS n_days,
       count(*) FILTER (buy AND best) AS buy_best, count(*) FILTER (buy AND worst) AS buy_worst,
       count(*) FILTER (sell AND best) AS sell_best, count(*) FILTER (sell AND worst) AS sell_worst
FROM ({_CANDIDATES})
GROUP BY ALL"""

PICK_FORWARD_RETURNS = f"""
WITH exits AS (
    SELECT candidates.*, max(bars.trade_date) AS exit_date,
           arg_max(bars.close_price, bars.trade_date) AS exit_close
    FROM ({_CANDIDATES}) candidates
    LEFT JOIN ({BARS}) bars ON bars.symbol = candidates.symbol
         AND bars.trade_date BETWEEN candidates.trade_date + 1 AND candidates.trade_date + 6
    GROUP BY ALL),
moves AS (
    SELECT *, avg(move) OVER (PARTITION BY trade_date) AS market_return
    FROM (SELECT *, if(close_price > 0, exit_close / close_price - 1, NULL) AS move FROM exits))
SELECT trade_date, side, symbol, close_price, exit_date, exit_close,
       if(side = 'buy', move, -move) AS pick_return, market_return
FROM (UNPIVOT moves ON buy, sell INTO NAME side VALUE picked)
WHERE picked"""
