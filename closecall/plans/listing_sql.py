"""DuckDB SQL for the results of the listing jobs."""

from closecall.plans.market_sql import BARS, FLAGS, STORIES, UNIVERSE

UNIVERSE_LOAD = UNIVERSE

UNIVERSE_TOP_SYMBOLS = f"""
SELECT symbol, list_pos, count(trade_date) AS n_bars, max(trade_date) AS last_date,
       arg_max(close_price, trade_date) AS last_close
FROM ({UNIVERSE}) LEFT JOIN ({BARS}) USING (symbol)
WHERE list_pos < 10
GROUP BY symbol, list_pos"""

UNIVERSE_COVERAGE = f"""
WITH universe AS ({UNIVERSE}), bars AS ({BARS}), flags AS ({FLAGS}), stories AS ({STORIES})
SELECT symbol,
       symbol IN (SELECT symbol FROM universe) AS listed,
       (SELECT count(*) FROM bars WHERE symbol = known.symbol) AS n_bars,
       (SELECT max(trade_date) FROM bars WHERE symbol = known.symbol) AS last_bar_date,
       (SELECT count(*) FROM stories WHERE symbol = known.symbol) AS n_stories,
       (SELECT count(*) FROM flags WHERE symbol = known.symbol) AS n_flag_days,
       (SELECT count(*) FROM bars JOIN flags USING (symbol)
        WHERE symbol = known.symbol AND trade_date = sentiment_date) AS n_bars_with_flag
FROM (SELECT symbol FROM universe UNION SELECT symbol FROM bars
      UNION SELECT symbol FROM flags UNION SELECT symbol FROM stories) known"""
