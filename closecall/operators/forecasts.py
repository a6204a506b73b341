"""Forecasting with per-symbol models, including end-to-end training and scoring."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecall.functions import prices
from closecall.functions.metrics import regression_metrics
from closecall.operators.features import (
    build_features,
    get_carry_forward_overrides,
    forecast_dates,
    build_future_features,
    latest_features,
)
from closecall.operators.series_models import fit_per_series, predict, with_models
from closecall.operators.splits import is_recent, time_split, train_split
from closecall.session import repartition_evenly
from closecall.session import materialize
from closecall.settings import FORECAST_DAYS, MOVING_AVG_BARS, RECENT_DAYS, ModelSpec


def forecast(features: DataFrame, models: DataFrame, as_of: date) -> DataFrame:
    """Forecast the days after ``as_of``. Every day uses the same features, so the forecast is flat."""
    return predict(build_future_features(features, as_of), models).select(
        "symbol",
        "future_date",
        F.col("close_price").alias("last_close"),
        is_point_forecast(F.col("future_date"), as_of).alias("is_point"),
        "prediction",
        prices.predicted_delta(F.col("prediction"), F.col("close_price")).alias(
            "predicted_delta"
        ),
    )


def is_point_forecast(future_date: Column, as_of: date) -> Column:
    """Check whether ``future_date`` is the last day of the horizon, which is used as the point forecast."""
    return future_date == as_of + timedelta(FORECAST_DAYS)


def train_and_score_models(
    features: DataFrame, spec: ModelSpec, as_of: date, keep: Sequence[str] = ()
) -> DataFrame:
    """Train a model per symbol and score its ``holdout``, ``recent`` and ``forecast`` rows.

    Each symbol's holdout metrics are added to all of its rows. Forecast rows have a null close.
    """
    split_df = materialize(time_split(features))
    # Repartition explicitly: Spark sizes tasks by bytes, which underestimates the cost of scoring.
    scoring_rows = _build_scoring_rows(repartition_evenly(split_df, "symbol"), as_of)
    scored = (
        predict(scoring_rows, fit_per_series(train_split(split_df), spec))
        .withColumn("kind", F.explode("uses.kinds"))
        .withColumn("row_date", F.explode("uses.dates"))
    )
    holdout_close = F.expr("if(kind = 'holdout', close_price, NULL)")
    return scored.select(
        "symbol",
        "kind",
        "row_date",
        F.expr("if(kind = 'forecast', NULL, close_price) AS close_price"),
        *keep,
        "n_train",
        "prediction",
        *regression_metrics(
            F.col("prediction"), holdout_close, Window.partitionBy("symbol")
        ),
    )


def summarize_sentiment_study(
    features: DataFrame, scored: DataFrame, as_of: date
) -> DataFrame:
    """Summarize a ``train_and_score_models`` sentiment run per symbol: data stats, metrics and point forecast."""
    symbol_stats = features.groupBy("symbol").agg(
        F.count("*").alias("n_rows"),
        F.expr("count_if(sentiment = 1) AS n_flagged"),
        F.max("trade_date").alias("last_date"),
        F.max_by("close_price", "trade_date").alias("last_close"),
        F.max_by("sentiment", "trade_date").alias("last_sentiment"),
    )
    return (
        scored.filter(
            (F.col("kind") == "forecast") & is_point_forecast(F.col("row_date"), as_of)
        )
        .join(symbol_stats, "symbol")
        .selectExpr(
            *("symbol", "n_train", "n_rows - n_train AS n_holdout", "n_flagged"),
            *("last_date", "last_close", "last_sentiment"),
            *("rmse", "mae", "r2", "prediction AS predicted_close"),
        )
    )


def forecast_recursively(
    bars: DataFrame, models: DataFrame, steps: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast ``steps`` bars with next-close ``models``, feeding each prediction back as the next bar."""
    window = prices.trade_date_window()
    lags = (
        F.lag("close_price", offset).over(window)
        for offset in reversed(range(MOVING_AVG_BARS))
    )
    features = build_features(
        repartition_evenly(bars, "symbol").withColumn("closes", F.array(*lags)),
        keep=["closes"],
    )
    initial_state = latest_features(features).selectExpr(
        "*", "trade_date AS source_date", "close_price AS last_close"
    )
    state, prediction = with_models(initial_state, models)
    step_output = F.expr(
        "struct(close_price AS input_close, daily_change, moving_avg, predicted_close)"
    )
    next_bar = _build_next_bar_features()
    for step in range(steps):
        scored = state.withColumn("predicted_close", prediction)
        state = scored.withColumns({f"step_{step}": step_output, **next_bar})
    forecast_steps = F.array(*(f"step_{step}" for step in range(steps)))
    return state.select(
        "symbol", "source_date", "last_close", F.posexplode(forecast_steps)
    ).selectExpr("symbol", "pos + 1 AS step", "source_date", "last_close", "col.*")


def _build_scoring_rows(split_df: DataFrame, as_of: date) -> DataFrame:
    """Return each holdout, recent or carried-forward last row once, with its output kinds and dates in ``uses``."""
    historical_kinds = F.array_compact(
        F.array(
            F.when(F.col("split") == "holdout", "holdout"),
            F.when(is_recent(as_of, RECENT_DAYS), "recent"),
        )
    )
    is_last = F.expr("row_no = n_rows")
    is_carried = F.col("is_carried")
    overrides = {
        name: F.when(is_carried, value).otherwise(F.col(name))
        for name, value in get_carry_forward_overrides().items()
    }
    uses = F.struct(
        F.when(is_carried, F.lit(["forecast"]))
        .otherwise(historical_kinds)
        .alias("kinds"),
        F.when(is_carried, forecast_dates(as_of))
        .otherwise(F.array("trade_date"))
        .alias("dates"),
    )
    return (
        split_df.filter(
            (F.col("split") == "holdout") | is_recent(as_of, RECENT_DAYS) | is_last
        )
        .withColumn(
            "is_carried",
            F.explode(F.when(is_last, F.lit([False, True])).otherwise(F.lit([False]))),
        )
        .withColumns({**overrides, "uses": uses})
    )


def _build_next_bar_features() -> dict[str, Column]:
    """Build feature expressions for a bar that opens at the current close and closes at the prediction."""
    next_open = F.col("close_price")
    next_close = F.col("predicted_close")
    high = F.greatest(next_open, next_close)
    low = F.least(next_open, next_close)
    closes = F.array_append(F.slice("closes", 2, MOVING_AVG_BARS - 1), next_close)
    non_null_closes = F.array_compact(closes)
    return {
        "open_price": next_open,
        "high_price": high,
        "low_price": low,
        "close_price": next_close,
        "open_close_change": F.zeroifnull(
            prices.open_close_change(next_open, next_close)
        ),
        "day_range": prices.day_range(high, low),
        "lag_close": next_open,
        "daily_change": next_close - next_open,
        "moving_avg": F.aggregate(
            non_null_closes, F.lit(0.0), lambda acc, close: acc + close
        )
        / F.size(non_null_closes),
        "closes": closes,
    }
