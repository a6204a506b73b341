"""Backtest past forecasts and picks against actual outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.functions import prices
from closecall.functions.sentiment import DISAGREEMENT_GAIN, AGREEMENT_GAIN
from closecall.operators.features import build_features
from closecall.operators.picks import (
    extreme_change_aggs,
    predicted_pick_aggs,
    with_actual_change,
    with_priority,
)
from closecall.session import repartition_evenly
from closecall.settings import FORECAST_DAYS


def compute_monthly_hit_rate(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Count the days per month when the baseline's buy and sell picks were the best or worst mover."""
    return (
        _build_baseline_candidates(bars, universe)
        .groupBy("trade_date")
        .agg(*predicted_pick_aggs("actual_change", "signal"), *extreme_change_aggs())
        .groupBy(F.trunc("trade_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_days"),
            *(
                F.expr(f"count_if({side} = {extreme}_change) AS {side}_{extreme}")
                for side in ("buy", "sell")
                for extreme in ("best", "worst")
            ),
        )
    )


def compute_forward_returns(
    bars: DataFrame, universe: DataFrame, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Compute baseline pick and market returns per date, exiting at the last bar within ``horizon_days``."""
    forward_window = f"PARTITION BY symbol ORDER BY trade_date RANGE BETWEEN 1 FOLLOWING AND {horizon_days} FOLLOWING"
    exit_columns = {
        "exit_date": F.expr(f"last(trade_date) OVER ({forward_window})"),
        "exit_close": F.expr(f"last(close_price) OVER ({forward_window})"),
    }
    pick_fields = ["symbol", "close_price", *exit_columns]
    daily_picks = (
        _build_baseline_candidates(
            repartition_evenly(bars, "symbol").withColumns(exit_columns),
            universe,
            keep=list(exit_columns),
        )
        .selectExpr(
            "*", "if(close_price > 0, exit_close / close_price - 1, NULL) AS move"
        )
        .groupBy("trade_date")
        .agg(
            *predicted_pick_aggs(F.struct(*pick_fields, "move"), "signal"),
            F.avg("move").alias("market_return"),
        )
    )
    return _unpivot_returns_by_side(daily_picks, "trade_date", pick_fields)


def compute_reported_pick_returns(report: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute pick and market returns per report and side, flagging picks that match the actual one."""
    pick_sql_template = "max(struct(symbol, actual_{0} = 1 AS was_actual, move)) FILTER (WHERE predicted_{0} = 1) AS {0}"
    daily_picks = (
        _with_outcome(report, bars)
        .selectExpr(
            "*", "if(actual_close > 0, later_close / actual_close - 1, NULL) AS move"
        )
        .groupBy("as_of")
        .agg(
            *(F.expr(pick_sql_template.format(side)) for side in ("buy", "sell")),
            F.avg("move").alias("market_return"),
        )
    )
    return _unpivot_returns_by_side(daily_picks, "as_of", ["symbol", "was_actual"])


def compare_with_outcome(summary: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each forecast's error, the naive no-change error and whether the direction was correct."""
    return _with_outcome(summary, bars).selectExpr(
        "symbol",
        "as_of",
        "actual_close",
        "later_date",
        "later_close",
        "actual_close - later_close AS naive_error",
        "predicted_close",
        "predicted_close - later_close AS model_error",
        "sign(predicted_close - actual_close) = sign(later_close - actual_close) AS direction_hit",
    )


def measure_gain_effect(signals: DataFrame) -> DataFrame:
    """Count the signals raised or lowered by news sentiment per date, and flag changed picks."""
    return (
        signals.groupBy("as_of")
        .agg(
            F.count("*").alias("n_symbols"),
            F.expr("count_if(score IS NULL) AS n_no_news"),
            F.expr(f"count_if(gain = {AGREEMENT_GAIN}) AS n_raised"),
            F.expr(f"count_if(gain = {DISAGREEMENT_GAIN}) AS n_lowered"),
            *predicted_pick_aggs("symbol", "signal", "_with"),
            *predicted_pick_aggs("symbol", "delta", "_without"),
        )
        .selectExpr(
            "*", "buy_with != buy_without OR sell_with != sell_without AS changed"
        )
    )


def _with_outcome(
    forecasts: DataFrame, bars: DataFrame, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Add the date and close of the symbol's last bar within ``horizon_days`` after ``as_of``, if any."""
    outcomes = (
        bars.selectExpr("*", f"explode(sequence(1, {horizon_days})) AS lead_days")
        .groupBy("symbol", F.date_sub("trade_date", "lead_days").alias("as_of"))
        .agg(
            F.max("trade_date").alias("later_date"),
            F.max_by("close_price", "trade_date").alias("later_close"),
        )
    )
    return forecasts.join(outcomes, ["symbol", "as_of"], "left")


def _unpivot_returns_by_side(
    daily_picks: DataFrame, date_column: str, pick_fields: Sequence[str]
) -> DataFrame:
    """Unpivot each day's ``buy`` and ``sell`` structs into rows. A sell's return is its negated ``move``."""
    return daily_picks.unpivot(
        [date_column, "market_return"], ["buy", "sell"], "side", "pick"
    ).selectExpr(
        date_column,
        "side",
        *(f"pick.{name}" for name in pick_fields),
        "if(side = 'buy', pick.move, 0 - pick.move) AS pick_return",
        "market_return",
    )


def _build_baseline_candidates(
    bars: DataFrame, universe: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    signal = prices.baseline_delta(F.col("moving_avg"), F.col("close_price"))
    candidates = with_priority(build_features(bars, keep), universe)
    return with_actual_change(candidates).withColumn("signal", signal)
