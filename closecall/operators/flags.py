"""Validate and deduplicate the stored daily 0/1 sentiment flags, and join them to prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecall.functions.dates import parse_calendar_date
from closecall.functions.reuse import compute_once
from closecall.functions.prices import trade_date_window
from closecall.operators.bars import BAR_KEY

FLAG_KEY = ["symbol", "sentiment_date"]


def deduplicate_daily_flags(lines: DataFrame) -> DataFrame:
    """Deduplicate valid CSV lines to one flag per symbol and day. Conflicting reruns resolve to 1."""
    return (
        _validate_lines(lines)
        .filter("reason IS NULL")
        .groupBy(F.col("ticker").alias("symbol"), "sentiment_date")
        .agg(
            F.max("sentiment").alias("sentiment"),
            F.count("*").alias("n_lines"),
            F.expr("min(sentiment) != max(sentiment) AS conflicting"),
        )
    )


def rejected_flag_lines(lines: DataFrame) -> DataFrame:
    """Return the CSV lines that fail validation, with the rejection ``reason``."""
    return _validate_lines(lines).filter("reason IS NOT NULL").drop("sentiment_date")


def rename_to_bar_key(flags: DataFrame) -> DataFrame:
    """Select the flags with ``sentiment_date`` renamed to match the bars' join key."""
    return flags.selectExpr("symbol", "sentiment_date AS trade_date", "sentiment")


def join_sentiment(bars: DataFrame, flags: DataFrame) -> DataFrame:
    """Inner join bars to their same-day ``sentiment`` flag.

    Hint a sort-merge join: flags compress so well that Spark would otherwise broadcast millions of rows.
    """
    return bars.join(rename_to_bar_key(flags).hint("merge"), BAR_KEY)


def join_last_known_sentiment(bars: DataFrame, flags: DataFrame) -> DataFrame:
    """As-of join each bar to its symbol's latest flag, with no lookback limit, and add the flag's age."""
    timeline = bars.selectExpr("*", "true AS is_bar").unionByName(
        rename_to_bar_key(flags).selectExpr(
            "*", "trade_date AS sentiment_date", "false AS is_bar"
        ),
        allowMissingColumns=True,
    )
    as_of_window = (
        Window.partitionBy("symbol")
        .orderBy("trade_date", "is_bar")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = {
        name: F.last(name, True).over(as_of_window)
        for name in ("sentiment_date", "sentiment")
    }
    return (
        timeline.withColumns(forward_filled)
        .filter("is_bar")
        .selectExpr(
            *bars.columns,
            *forward_filled,
            "datediff(trade_date, sentiment_date) AS age_days",
        )
    )


def summarize_flag_runs(flags: DataFrame, bars: DataFrame) -> DataFrame:
    """Summarize each run of consecutive days with the same flag, including its price change."""
    # Gaps and islands: for a given symbol and flag, date minus row number is constant within a run.
    flag_window = trade_date_window().partitionBy("symbol", "sentiment")
    trading_day_filter = "FILTER (WHERE close_price IS NOT NULL)"
    return (
        rename_to_bar_key(flags)
        .join(bars.select(*BAR_KEY, "open_price", "close_price"), BAR_KEY, "left")
        .withColumn("spell", F.date_sub("trade_date", F.row_number().over(flag_window)))
        .groupBy("symbol", "sentiment", "spell")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.count("*").alias("n_days"),
            F.count("close_price").alias("n_bars"),
            F.expr(
                f"max_by(close_price, trade_date) {trading_day_filter} - min_by(open_price, trade_date) {trading_day_filter}"
            ).alias("price_change"),
        )
        .select(
            "symbol",
            "start_date",
            "end_date",
            "sentiment",
            "n_days",
            "n_bars",
            "price_change",
        )
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    reason = F.expr("""
        CASE WHEN sentiment_date IS NULL THEN if(date_text = 'Date', 'stray_header', 'bad_date')
             WHEN coalesce(ticker, '') = '' THEN 'no_ticker'
             WHEN (sentiment IN (0, 1)) IS NOT TRUE THEN 'bad_flag'
        END""")
    parsed_lines = lines.withColumn(
        "sentiment_date", compute_once(parse_calendar_date(F.col("date_text")))
    )
    return parsed_lines.withColumn("reason", reason)
