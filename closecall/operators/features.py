"""Feature engineering for historical daily bars and future forecast dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.functions import prices
from closecall.functions.dates import future_dates
from closecall.operators.bars import BAR_KEY
from closecall.operators.keyed import get_latest_per_key
from closecall.session import repartition_evenly
from closecall.settings import FORECAST_DAYS, MOVING_AVG_BARS, PRICE_INPUTS

BAR_INPUTS = ["open_price", "high_price", "low_price", "close_price", "volume"]
DERIVED_FEATURES = [
    "open_close_change",
    "day_range",
    "dividend_flag",
    "split_flag",
    "lag_close",
    "daily_change",
    "moving_avg",
]
FEATURE_COLUMNS = [*BAR_KEY, *BAR_INPUTS, *DERIVED_FEATURES]


def build_features(
    bars: DataFrame, keep: Sequence[str] = (), split_rule: prices.SplitRule = "not_one"
) -> DataFrame:
    """Build one feature row per clean bar, passing through the extra columns in ``keep``.

    Each symbol's first bar and bars that open at 0 are dropped, but still feed later lags and averages.
    """
    window = prices.trade_date_window()
    close = F.col("close_price")
    window_features = {
        "lag_close": prices.lag_close(close, window),
        "daily_change": prices.daily_change(close, window),
        "moving_avg": prices.moving_avg(close, window),
    }
    # Add these in a second step, after the window shuffle, to keep them out of the shuffled data.
    row_features = {
        "open_close_change": prices.open_close_change(F.col("open_price"), close),
        "day_range": prices.day_range(F.col("high_price"), F.col("low_price")),
        "dividend_flag": prices.dividend_flag(F.col("dividends")),
        "split_flag": prices.split_flag(F.col("stock_splits"), split_rule),
    }
    return (
        repartition_evenly(bars, "symbol")
        .withColumns(window_features)
        .withColumns(row_features)
        .filter("lag_close IS NOT NULL AND open_price != 0")
        .select(*FEATURE_COLUMNS, *keep)
    )


def build_affected_features(bars: DataFrame, changed_bars: DataFrame) -> DataFrame:
    """Rebuild the feature rows that depend on ``changed_bars``, which must be a subset of ``bars``."""
    lookback_window = prices.trade_date_window().rowsBetween(1 - MOVING_AVG_BARS, 0)
    flagged_bars = bars.join(
        changed_bars.selectExpr(*BAR_KEY, "true AS changed"), BAR_KEY, "left"
    )
    flagged_bars = repartition_evenly(flagged_bars, "symbol").withColumn(
        "affected", F.max("changed").over(lookback_window)
    )
    return (
        build_features(flagged_bars, keep=["affected"])
        .filter("affected")
        .drop("affected")
    )


def latest_features(features: DataFrame) -> DataFrame:
    """Return the latest feature row for each symbol."""
    return get_latest_per_key(features, ["symbol"], ["trade_date"])


def get_carry_forward_overrides() -> dict[str, Column]:
    """Return expressions for the features that change when a bar is carried forward."""
    close = F.col("close_price")
    return {"lag_close": close, "daily_change": F.lit(0.0), "moving_avg": close}


def carry_forward(features: DataFrame, dates: Column) -> DataFrame:
    """Carry each feature row forward to every date in the ``dates`` array, as ``future_date``."""
    return (
        features.withColumnRenamed("trade_date", "source_date")
        .withColumns(get_carry_forward_overrides())
        .withColumn("future_date", F.explode(dates))
    )


def forecast_dates(as_of: date, days: int = FORECAST_DAYS) -> Column:
    """Return the ``days`` dates after ``as_of``, except the first, which has no prior future row to lag."""
    return F.slice(future_dates(F.lit(as_of), days), 2, days)


def build_future_features(
    features: DataFrame, as_of: date, days: int = FORECAST_DAYS
) -> DataFrame:
    """Carry each symbol's latest feature row forward to the forecast dates."""
    return carry_forward(latest_features(features), forecast_dates(as_of, days))


def assemble_features(
    df: DataFrame,
    input_cols: Sequence[str] = PRICE_INPUTS,
    label_col: str = "close_price",
) -> DataFrame:
    """Add the ``label`` column and ``features`` vector that MLlib estimators expect."""
    values = F.array(*input_cols).cast("array<double>")
    return df.withColumns(
        {"label": F.col(label_col), "features": array_to_vector(values)}
    )
