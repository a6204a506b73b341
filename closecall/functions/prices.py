"""Price features derived from a single bar or a trailing window of bars."""

from typing import Literal

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from closecall.settings import MOVING_AVG_BARS

SplitRule = Literal["not_one", "event"]


def trade_date_window() -> WindowSpec:
    """Return a per-symbol window ordered by trade date. One bar per date keeps partition size bounded."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def all_finite(*col_names: str) -> Column:
    """Check that none of the given columns is null, NaN or infinite."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    predicate = " AND ".join(
        f"abs(double({name})) < double('inf')" for name in col_names
    )
    return F.expr(f"({predicate}) IS TRUE")


def open_close_change(open_price: Column, close_price: Column) -> Column:
    """Return the open-to-close change as a fraction of the open, or null if the open is 0."""
    return F.try_divide(close_price - open_price, open_price)


def actual_change(open_price: Column, close_price: Column) -> Column:
    """Return the open-to-close change in price units."""
    return close_price - open_price


def day_range(high_price: Column, low_price: Column) -> Column:
    """Return the daily high-low range."""
    return high_price - low_price


def dividend_flag(dividends: Column) -> Column:
    """Return 1 on days with a dividend, otherwise 0."""
    return (dividends > 0).cast("int")


def split_flag(stock_splits: Column, rule: SplitRule = "not_one") -> Column:
    """Return 1 on days with a stock split, otherwise 0.

    The models use ``not_one``, which flags any ratio other than 1 and therefore flags every day on
    markets that encode no split as 0. ``event`` flags actual splits only.
    """
    no_split_values = {"not_one": [1.0], "event": [0.0, 1.0]}[rule]
    return (~stock_splits.isin(no_split_values)).cast("int")


def lag_close(close_price: Column, window: WindowSpec) -> Column:
    """Return the previous bar's close regardless of date gaps, or null for the first bar."""
    return F.lag(close_price).over(window)


def daily_change(close_price: Column, window: WindowSpec) -> Column:
    """Return the close minus the previous bar's close."""
    return close_price - lag_close(close_price, window)


def moving_avg(
    close_price: Column, window: WindowSpec, n_bars: int = MOVING_AVG_BARS
) -> Column:
    """Return the mean close over the last ``n_bars`` bars, or all available bars if there are fewer."""
    return F.avg(close_price).over(window.rowsBetween(1 - n_bars, 0))


def predicted_delta(prediction: Column, close_price: Column) -> Column:
    """Return the predicted change in price units."""
    return prediction - close_price


def baseline_delta(prediction: Column, close_price: Column) -> Column:
    """Return the change predicted by an average, rounded so floating-point error cannot affect signs or ties."""
    return F.round(predicted_delta(prediction, close_price), 6)
