"""Clean the raw price feed into one bar per symbol and trading date, and audit its data quality.

The feed can have any number of rows per symbol, so it is first deduplicated by symbol and date.
That leaves at most one row per symbol and calendar day, which keeps per-symbol windows small.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecall.functions import prices
from closecall.functions.dates import extract_trade_date
from closecall.functions.reuse import compute_once
from closecall.operators.keyed import get_latest_per_key
from closecall.session import materialize, repartition_by_size

BAR_KEY = ["symbol", "trade_date"]
BAR_VERSION = ["fetched_at", "bar_id"]
BAR_NUMERIC_COLUMNS = [
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "dividends",
    "stock_splits",
]

_SALT_BUCKETS = 64


def bar_versions(feed: DataFrame) -> DataFrame:
    """Return the feed rows with a symbol and a valid date, including incomplete ones."""
    return (
        _with_trade_date(feed)
        .filter("symbol != '' AND trade_date IS NOT NULL")
        .select(*BAR_KEY, "bar_id", *BAR_NUMERIC_COLUMNS, "fetched_at")
    )


def get_latest_bar_versions(feed: DataFrame, is_parsed: bool = False) -> DataFrame:
    """Return the latest fetch per symbol and date, breaking ties by highest ``bar_id``.

    Set ``is_parsed`` if the feed has already been through ``bar_versions``.
    Putting the date first in the key leaves each task's rows sorted by date, which enables data skipping once written.
    """
    return get_latest_per_key(
        feed if is_parsed else bar_versions(feed), ["trade_date", "symbol"], BAR_VERSION
    )


def drop_incomplete(bars: DataFrame) -> DataFrame:
    """Keep only the bars whose numeric columns are all finite."""
    return bars.filter(prices.all_finite(*BAR_NUMERIC_COLUMNS))


def clean_bars(feed: DataFrame) -> DataFrame:
    """Return the latest bar per symbol and date, dropping the day if its latest fetch is incomplete."""
    # Check completeness first so numeric columns the caller does not select are pruned before the shuffle.
    versions = bar_versions(feed).withColumn(
        "complete", prices.all_finite(*BAR_NUMERIC_COLUMNS)
    )
    return (
        get_latest_per_key(versions, BAR_KEY, BAR_VERSION)
        .filter("complete")
        .drop("fetched_at", "complete")
    )


def rejected_bars(feed: DataFrame) -> DataFrame:
    """Return the feed rows that fail validation, with the rejection ``reason``."""
    reason = (
        F.when(F.expr("coalesce(symbol, '') = ''"), "no_symbol")
        .when(extract_trade_date(F.col("bar_time")).isNull(), "bad_date")
        .when(~prices.all_finite(*BAR_NUMERIC_COLUMNS), "incomplete")
    )
    return feed.withColumn("reason", reason).filter("reason IS NOT NULL")


def filter_feed_by_date(
    feed: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter the feed to dates from ``start`` (inclusive) to ``end`` (exclusive).

    ISO dates can be compared as strings, so the filter is pushed down to the Parquet scan.
    """
    if start is not None:
        feed = feed.filter(F.col("bar_time") >= start.isoformat())
    return feed if end is None else feed.filter(F.col("bar_time") < end.isoformat())


def get_price_history(
    feed: DataFrame, symbols: DataFrame | None = None, prefilter: bool = False
) -> DataFrame:
    """Return clean bars, optionally restricted to ``symbols``, which must be distinct.

    Set ``prefilter`` for a small set of symbols to filter the raw feed first. Otherwise the join
    runs after deduplication.
    """
    if symbols is None:
        return clean_bars(feed)
    if prefilter:
        return clean_bars(feed.join(symbols, "symbol", "left_semi"))
    return clean_bars(feed).join(symbols.select("symbol"), "symbol")


def profile_feed_quality(feed: DataFrame) -> DataFrame:
    """Report feed row counts by outcome, bar anomalies and the longest gap between bars per symbol.

    A day can be fetched any number of times, so rows are pre-aggregated in salt buckets to limit skew.
    """
    salted_key = [*BAR_KEY, "lane"]
    salted_rows = _with_trade_date(feed.filter("symbol != ''")).select(
        *BAR_KEY,
        F.pmod(F.xxhash64(*BAR_VERSION), F.lit(_SALT_BUCKETS)).alias("lane"),
        *BAR_VERSION,
        prices.all_finite(*BAR_NUMERIC_COLUMNS).alias("complete"),
        F.expr("open_price = 0").alias("zero_open"),
        F.expr("high_price < low_price").alias("inverted"),
    )
    version_counts = (
        repartition_by_size(salted_rows, *salted_key)
        .groupBy(salted_rows.columns)
        .agg(F.count("*").alias("n_copies"))
    )
    bucket_stats = version_counts.groupBy(salted_key).agg(
        F.sum("n_copies").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.max(F.struct(*BAR_VERSION, "complete", "zero_open", "inverted")).alias(
            "winner"
        ),
    )
    daily_stats = (
        repartition_by_size(bucket_stats, "symbol")
        .groupBy(BAR_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_versions").alias("n_versions"),
            F.max("winner").alias("winner"),
        )
        .selectExpr("*", "trade_date IS NOT NULL AS dated")
        .selectExpr("*", "dated AND winner.complete AS is_bar")
    )
    bar_date = F.when(F.col("is_bar"), F.col("trade_date"))
    preceding_window = prices.trade_date_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        daily_stats.withColumn(
            "gap", F.datediff(bar_date, F.max(bar_date).over(preceding_window))
        )
        .groupBy("symbol")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_rows - n_versions) AS n_repeats"),
            F.expr("sum(if(dated, 0, n_versions)) AS n_bad_date"),
            F.expr("sum(if(dated, n_versions - 1, 0)) AS n_superseded"),
            F.expr("count_if(dated AND NOT is_bar) AS n_incomplete"),
            F.expr("count_if(is_bar) AS n_bars"),
            F.expr("count_if(is_bar AND winner.zero_open) AS n_zero_open"),
            F.expr("count_if(is_bar AND winner.inverted) AS n_inverted"),
            F.expr("max(gap) AS longest_gap_days"),
        )
    )


def find_restatements(feed: DataFrame) -> DataFrame:
    """Find bars whose close differs between fetches, with the number of changes and the price spread.

    A day can be fetched any number of times, so to limit skew its versions are compared within each
    fetch hour first, then across hours.
    """
    versions = (
        bar_versions(feed)
        .filter(prices.all_finite("close_price"))
        .select(*BAR_KEY, *BAR_VERSION, "close_price")
    )
    restated = materialize(
        versions.groupBy(BAR_KEY)
        .agg(F.expr("max(close_price) - min(close_price) AS close_spread"))
        .filter("close_spread > 0")
        .select(F.struct(BAR_KEY).alias("bar"), "close_spread")
    )
    # Join on a struct: joining on the two key columns would carry a hot key's skewed partitioning downstream.
    group_columns = [*BAR_KEY, "close_spread"]
    version_segments = (
        versions.join(restated, F.struct(BAR_KEY) == F.col("bar"))
        .drop("bar")
        .distinct()
        .selectExpr(
            *group_columns,
            "struct(date(fetched_at) AS day, extract(HOUR FROM fetched_at) AS hour) AS fetch_hour",
            "struct(fetched_at, bar_id) AS version",
            "1L AS n_versions",
            "0L AS n_changes",
            "close_price AS first_close",
            "close_price AS last_close",
        )
    )
    hourly_segments = _merge_version_segments(
        version_segments, [*group_columns, "fetch_hour"], "version"
    )
    return _merge_version_segments(hourly_segments, group_columns, "fetch_hour").select(
        *BAR_KEY, "n_versions", "n_changes", "first_close", "last_close", "close_spread"
    )


def extract_dividends_and_splits(bars: DataFrame) -> DataFrame:
    """Return actual dividend and split events with the price change and days since the previous event."""
    window = prices.trade_date_window()
    close = F.col("close_price")
    dividends = F.col("dividends")
    events = bars.select(
        *BAR_KEY,
        prices.dividend_flag(dividends).cast("boolean").alias("is_dividend"),
        prices.split_flag(F.col("stock_splits"), "event")
        .cast("boolean")
        .alias("is_split"),
        "dividends",
        "stock_splits",
        prices.daily_change(close, window).alias("daily_change"),
        prices.lag_close(close, window).alias("lag_close"),
    ).filter("is_dividend OR is_split")
    return events.withColumns(
        {
            "dividend_yield": F.expr(
                "if(is_dividend AND lag_close > 0, dividends / lag_close, NULL)"
            ),
            "days_since_last": F.datediff(
                "trade_date", F.lag("trade_date").over(window)
            ),
        }
    ).drop("lag_close")


def _with_trade_date(feed: DataFrame) -> DataFrame:
    return feed.withColumn(
        "trade_date", compute_once(extract_trade_date(F.col("bar_time")))
    )


def _merge_version_segments(
    segments: DataFrame, group_columns: list[str], order_column: str
) -> DataFrame:
    """Merge consecutive version segments, counting a change at each boundary where the close differs."""
    previous_close = F.lag("last_close").over(
        Window.partitionBy(group_columns).orderBy(order_column)
    )
    return (
        segments.withColumn("seam_changes", previous_close != F.col("first_close"))
        .groupBy(group_columns)
        .agg(
            F.sum("n_versions").alias("n_versions"),
            F.expr("sum(n_changes) + count_if(seam_changes) AS n_changes"),
            F.min_by("first_close", order_column).alias("first_close"),
            F.max_by("last_close", order_column).alias("last_close"),
        )
    )
