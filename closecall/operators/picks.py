"""Trading signals and buy/sell picks across symbols.

A single date can contain every symbol, so its top and bottom symbols are found with a groupBy, which
partially aggregates before the shuffle, rather than a window partitioned by date. The results have one
or two narrow rows per calendar day regardless of input size, so they can be broadcast.

Ties are broken by listing order (lowest ``entry_no``).
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecall.functions import prices
from closecall.functions.sentiment import (
    sentiment_flag,
    sentiment_gain,
    sentiment_score,
)
from closecall.operators.bars import BAR_KEY
from closecall.operators.keyed import get_top_n_per_key
from closecall.operators.splits import is_model_eligible, get_history_as_of
from closecall.session import materialize
from closecall.settings import ClassWeights

PICK_FLAGS = ["predicted_buy", "predicted_sell", "actual_buy", "actual_sell"]


def with_priority(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Filter to the symbols in ``universe`` and add the ``entry_no`` tie-breaker."""
    return df.join(universe.select("symbol", "entry_no"), "symbol")


def with_actual_change(bars: DataFrame) -> DataFrame:
    """Add each bar's open-to-close price change."""
    change = prices.actual_change(F.col("open_price"), F.col("close_price"))
    return bars.withColumn("actual_change", change)


def get_latest_actuals(latest_rows: DataFrame) -> DataFrame:
    """Add ``actual_change`` to each history's latest row and rename its price columns for reporting."""
    return with_actual_change(latest_rows).withColumnsRenamed(
        {"open_price": "actual_open", "close_price": "actual_close"}
    )


def build_baseline_summary(features: DataFrame, calendar: Sequence[date]) -> DataFrame:
    """Return the moving-average forecast and its ``delta`` for each model-eligible symbol and date."""
    latest_rows = get_history_as_of(features, calendar).filter(
        is_model_eligible(F.col("trade_date"), F.col("as_of"))
    )
    delta = prices.baseline_delta(F.col("moving_avg"), F.col("actual_close"))
    return get_latest_actuals(latest_rows).select(
        "symbol",
        "as_of",
        F.col("moving_avg").alias("predicted_close"),
        "actual_open",
        "actual_close",
        "actual_change",
        delta.alias("delta"),
    )


def join_signals(summary: DataFrame, week_scores: DataFrame | None = None) -> DataFrame:
    """Join the trailing-week news ``score`` and scale ``delta`` by its ``gain`` to produce ``signal``."""
    if week_scores is None:
        scored = summary.withColumn("score", F.lit(None).cast("double"))
    else:
        scores = week_scores.selectExpr("symbol", "day AS as_of", "score")
        scored = summary.join(scores, ["symbol", "as_of"], "left")
    return with_signal(scored)


def with_delta(summary: DataFrame) -> DataFrame:
    """Add ``delta``, the change from the latest close to the model's forecast."""
    return summary.withColumn(
        "delta", prices.predicted_delta(F.col("predicted_close"), F.col("actual_close"))
    )


def with_signal(scored: DataFrame) -> DataFrame:
    """Add ``gain``, the multiplier for ``delta`` based on the news ``score``, and the resulting ``signal``."""
    gain = sentiment_gain(F.col("delta"), F.col("score"))
    return scored.withColumn("gain", gain).withColumn("signal", F.expr("delta * gain"))


def with_pick_flags(
    signals: DataFrame, group_cols: Sequence[str] = ("as_of",)
) -> DataFrame:
    """Add the four pick flags within each ``group_cols`` group (per date by default).

    Each group has one predicted buy and one predicted sell, chosen by ``signal``. Every symbol with the
    group's best or worst ``actual_change`` is an actual buy or sell.
    """
    picks = signals.groupBy(*group_cols).agg(
        *predicted_pick_aggs("symbol", "signal"), *extreme_change_aggs()
    )
    flags = {
        "predicted_buy": F.expr("int(symbol = buy)"),
        "predicted_sell": F.expr("int(symbol = sell)"),
        **actual_pick_flags(),
    }
    flagged = signals.join(F.broadcast(picks), list(group_cols)).withColumns(flags)
    return flagged.select(*signals.columns, *flags)


def compare_picks_by_weighting(
    summary: DataFrame,
    week_counts: DataFrame,
    series: DataFrame,
    weightings: Mapping[str, ClassWeights],
) -> DataFrame:
    """Compute each row's flag, signal and picks per ``weighting``, comparing picks to the first weighting.

    ``week_counts`` and ``series`` hold the class counts for the gain and the flag, and are joined once.
    With a row per symbol and day they are far larger than their source files, so they are never broadcast.
    """
    scores = [sentiment_score(weights) for weights in weightings.values()]
    join_keys = ["symbol", "as_of"]
    week_counts = week_counts.hint("merge")
    series = series.hint("merge")
    signals = with_signal(
        summary.join(
            week_counts.select("symbol", "day", F.array(*scores)).toDF(
                *join_keys, "scores"
            ),
            join_keys,
            "left",
        )
        .join(
            series.select("symbol", "sentiment_date", F.array(*scores)).toDF(
                *join_keys, "later"
            ),
            join_keys,
            "left",
        )
        .select("*", F.posexplode(F.lit(list(weightings))).alias("number", "weighting"))
        .withColumn("score", F.expr("scores[number]"))
        .withColumn(
            "sentiment",
            F.when(F.isnotnull("later"), sentiment_flag(F.expr("later[number]"))),
        )
    )
    picks = F.struct("predicted_buy", "predicted_sell")
    baseline = F.min_by(picks, "number").over(Window.partitionBy(join_keys))
    return with_pick_flags(materialize(signals), ["weighting", "as_of"]).withColumn(
        "pick_changed", picks != baseline
    )


def predicted_pick_aggs(
    value: Column | str, signal: str, suffix: str = ""
) -> list[Column]:
    """Return ``buy`` and ``sell`` aggregates: the ``value`` of the rows with the highest and lowest signal."""
    return [
        F.min_by(value, F.expr(f"struct(-{signal}, entry_no)")).alias(f"buy{suffix}"),
        F.min_by(value, F.expr(f"struct({signal}, entry_no)")).alias(f"sell{suffix}"),
    ]


def actual_pick_flags() -> dict[str, Column]:
    """Return flag columns marking rows whose change equals their date's ``best_change`` or ``worst_change``."""
    return {
        "actual_buy": F.expr("int(actual_change = best_change)"),
        "actual_sell": F.expr("int(actual_change = worst_change)"),
    }


def find_top_movers(listed_bars: DataFrame) -> DataFrame:
    """Return the bars with the best or worst change on each date, including ties."""
    changes = with_actual_change(listed_bars).select(*BAR_KEY, "actual_change")
    extremes = (
        changes.groupBy("trade_date")
        .agg(F.count("*").alias("n_symbols"), *extreme_change_aggs())
        .selectExpr(
            "*",
            "explode(array_distinct(array(best_change, worst_change))) AS actual_change",
        )
    )
    return (
        changes.join(F.broadcast(extremes), ["trade_date", "actual_change"])
        .withColumns(actual_pick_flags())
        .select(
            "trade_date",
            "symbol",
            "actual_change",
            "actual_buy",
            "actual_sell",
            "n_symbols",
        )
    )


def summarize_daily_movers(listed_bars: DataFrame) -> DataFrame:
    """Return each date's counts of traded and advancing symbols, and its single best and worst mover."""
    return (
        with_actual_change(listed_bars)
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("n_symbols"),
            F.expr("count_if(actual_change > 0) AS n_up"),
            *predicted_pick_aggs("symbol", "actual_change"),
            *extreme_change_aggs(),
        )
        .selectExpr(
            "trade_date",
            "n_symbols",
            "n_up",
            "buy AS best_symbol",
            "best_change",
            "sell AS worst_symbol",
            "worst_change",
        )
    )


def build_shortlist(signals: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` buys and sells per date, ranked by signal relative to price."""
    candidates = signals.filter("actual_close > 0").selectExpr(
        "*",
        "signal / actual_close AS relative_signal",
        "explode(array('buy', 'sell')) AS side",
    )
    order_by = [
        F.expr("if(side = 'buy', 0 - relative_signal, relative_signal)"),
        "entry_no",
    ]
    return get_top_n_per_key(
        candidates, ["as_of", "side"], order_by, n, "pick_rank"
    ).select(
        "as_of",
        "side",
        "pick_rank",
        "symbol",
        "actual_close",
        "signal",
        "relative_signal",
    )


def extreme_change_aggs() -> list[Column]:
    """Return the ``best_change`` and ``worst_change`` aggregates."""
    return [
        F.max("actual_change").alias("best_change"),
        F.min("actual_change").alias("worst_change"),
    ]
