"""News scores per symbol and date window, computed from stories with a ``polarity`` column.

Stories are pre-aggregated into counts per symbol and day. This removes the skew from heavily covered
symbols and avoids reprocessing each article for overlapping windows.
"""

from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecall.functions import sentiment
from closecall.functions.sentiment import POLARITY_COUNT_COLUMNS, COUNT_COLUMNS
from closecall.operators.date_ranges import sum_over_date_ranges
from closecall.session import fan_out
from closecall.settings import NEWS_DAYS, ClassWeights

Lookback = Literal["expanding", "trailing"]


def count_daily_stories(stories: DataFrame) -> DataFrame:
    """Count stories by class per symbol and day, skipping those without a publication date."""
    dated_stories = stories.filter("published IS NOT NULL")
    return dated_stories.groupBy("symbol", "published").agg(
        *sentiment.count_by_polarity()
    )


def compute_count_deltas(date_changes: DataFrame) -> DataFrame:
    """Return each story's count deltas: +1 on its ``published`` date and -1 on its ``old_date``."""
    return (
        date_changes.selectExpr(
            "symbol",
            "polarity",
            "stack(2, published, 1L, old_date, -1L) AS (published, n)",
        )
        .filter("published IS NOT NULL")
        .selectExpr(
            "symbol",
            "published",
            *(
                f"if(polarity = '{polarity}', n, 0) AS {name}"
                for polarity, name in POLARITY_COUNT_COLUMNS.items()
            ),
        )
    )


def with_score(counts: DataFrame, weights: ClassWeights = ClassWeights()) -> DataFrame:
    """Add ``n_stories`` and ``score``, computed from the three class counts."""
    return counts.withColumns(
        {
            "n_stories": sentiment.story_total(),
            "score": sentiment.sentiment_score(weights),
        }
    )


def score_windows(
    daily_counts: DataFrame, requests: DataFrame, weights: ClassWeights = ClassWeights()
) -> DataFrame:
    """Return each request with the story counts and score for its symbol and date range."""
    totals = sum_over_date_ranges(requests, daily_counts, COUNT_COLUMNS).select(
        *requests.columns, *COUNT_COLUMNS
    )
    return with_score(totals, weights)


def score_requests(
    matched_stories: DataFrame,
    requests: DataFrame,
    weights: ClassWeights = ClassWeights(),
) -> DataFrame:
    """Return each request with the counts and score of the ``matched_stories`` for its ``request_id``."""
    counts = matched_stories.groupBy("request_id").agg(*sentiment.count_by_polarity())
    return with_score(
        requests.join(counts, "request_id", "left").fillna(0, list(COUNT_COLUMNS)),
        weights,
    )


def score_trailing_weeks(
    daily_counts: DataFrame, weights: ClassWeights = ClassWeights()
) -> DataFrame:
    """Compute trailing-week counts and score per symbol and ``day``, omitting weeks without stories."""
    return with_score(
        daily_counts.selectExpr("*", f"explode(sequence(0, {NEWS_DAYS})) AS age")
        .groupBy("symbol", F.date_add("published", "age").alias("day"))
        .agg(*sentiment.sum_polarity_counts()),
        weights,
    )


def get_series_date_range(
    run_date: date, days: int, mode: Lookback
) -> tuple[date, date]:
    """Return the start and end dates of the series for a run covering ``days`` days.

    An ``expanding`` window spans from its date to the run date, so it includes future news; the run
    date itself has no such window. A ``trailing`` window is the week ending on its date.
    """
    end_date = {"expanding": run_date - timedelta(1), "trailing": run_date}[mode]
    return run_date - timedelta(days - 1), end_date


def build_sentiment_series(
    daily_counts: DataFrame,
    symbols: DataFrame,
    run_date: date,
    days: int,
    mode: Lookback,
    weights: ClassWeights = ClassWeights(),
) -> DataFrame:
    """Return the window counts, ``score`` and 0/1 ``sentiment`` for every symbol and calendar day."""
    start_date, end_date = get_series_date_range(run_date, days, mode)
    counts = (
        _fill_missing_days(
            daily_counts, symbols, start_date - timedelta(NEWS_DAYS), run_date
        )
        .select("symbol", "sentiment_date", *_window_counts(mode))
        .filter(F.col("sentiment_date").between(start_date, end_date))
    )
    return with_score(counts, weights).withColumn(
        "sentiment", sentiment.sentiment_flag(F.col("score"))
    )


def audit_lookahead_bias(
    daily_counts: DataFrame, symbols: DataFrame, run_date: date, days: int
) -> DataFrame:
    """Compare each symbol's expanding-window and trailing-window flags over the same days."""
    start_date, end_date = get_series_date_range(run_date, days, "expanding")
    counts = _fill_missing_days(
        daily_counts, symbols, start_date - timedelta(NEWS_DAYS), run_date
    ).select(
        "symbol",
        "sentiment_date",
        *_window_counts("expanding"),
        F.struct(*_window_counts("trailing")).alias("week"),
    )
    score = sentiment.sentiment_score()
    return (
        counts.filter(F.col("sentiment_date").between(start_date, end_date))
        .select("symbol", score.alias("later_score"), "week.*")
        .withColumn("known_score", score)
        .withColumn("later", sentiment.sentiment_flag(F.col("later_score")) == 1)
        .withColumn("known", sentiment.sentiment_flag(F.col("known_score")) == 1)
        .groupBy("symbol")
        .agg(
            F.expr("count_if(later AND known) AS n_both"),
            F.expr("count_if(later AND NOT known) AS n_only_expanding"),
            F.expr("count_if(known AND NOT later) AS n_only_trailing"),
            F.expr("count_if(NOT later AND NOT known) AS n_neither"),
            F.expr("count_if(later AND known_score IS NULL) AS n_hindsight"),
            F.expr("avg(abs(later_score - known_score)) AS mean_gap"),
        )
    )


def detect_band_changes(daily_counts: DataFrame) -> DataFrame:
    """Find the days on which a symbol's trailing-week score changes gain band.

    The score can only change when stories enter or leave the window, so only those days are
    evaluated, regardless of the gaps between them.
    """
    events = daily_counts.selectExpr(
        "*",
        f"stack(2, published, 1, date_add(published, {NEWS_DAYS + 1}), -1) AS (alert_date, sign)",
    )
    window = Window.partitionBy("symbol").orderBy("alert_date")
    running_counts = (
        F.expr(f"sum(sign * {name})").over(window).alias(name) for name in COUNT_COLUMNS
    )
    return (
        with_score(events.select("symbol", "alert_date", *running_counts).distinct())
        .withColumn("band", sentiment.score_band(F.col("score")))
        .withColumn("previous_band", F.lag("band", default="none").over(window))
        .filter("band != previous_band")
        .select("symbol", "alert_date", "previous_band", "band", "n_stories", "score")
    )


def compute_class_shares(stories: DataFrame) -> DataFrame:
    """Compute each symbol's class distribution, and its score with and without failed downloads."""
    percentages = {
        name.replace("n_", "pct_"): sentiment.polarity_ratio(F.col(name), 100.0)
        for name in COUNT_COLUMNS
    }
    return (
        aggregate_sentiment_by(stories, "symbol")
        .withColumns(
            {
                **percentages,
                "all_neutral": F.col("n_neu"),
                "n_neu": F.expr("n_neu - n_failed"),
            }
        )
        .withColumns(
            {
                "score_fetched": sentiment.sentiment_score(),
                "n_neu": F.col("all_neutral"),
            }
        )
        .select(
            "symbol", *COUNT_COLUMNS, *percentages, "n_failed", "score", "score_fetched"
        )
    )


def aggregate_sentiment_by(classified_stories: DataFrame, key: str) -> DataFrame:
    """Aggregate class counts, failed downloads and score by ``key``."""
    n_failed = F.expr("count_if(NOT fetched) AS n_failed")
    return with_score(
        classified_stories.groupBy(key).agg(n_failed, *sentiment.count_by_polarity())
    )


def compute_class_agreement(
    pairs: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Build the 3x3 confusion matrix of two columns: each cell's count and share of its ``first_col`` class."""
    cells = ", ".join(
        f"""struct('{first_class}' AS {first_col}, '{second_class}' AS {second_col},
                   count_if({first_col} = '{first_class}' AND {second_col} = '{second_class}') AS n_links,
                   count_if({first_col} = '{first_class}') AS n_first)"""
        for first_class in POLARITY_COUNT_COLUMNS
        for second_class in POLARITY_COUNT_COLUMNS
    )
    return (
        pairs.selectExpr(f"array({cells}) AS cells")
        .selectExpr("inline(cells)")
        .selectExpr(
            first_col, second_col, "n_links", "try_divide(n_links, n_first) AS share"
        )
    )


def _window_counts(mode: Lookback) -> list[Column]:
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("sentiment_date"))
    frame = {"expanding": (Window.unboundedPreceding, 0), "trailing": (0, NEWS_DAYS)}[
        mode
    ]
    window = newest_first.rowsBetween(*frame)
    return [F.sum(name).over(window).alias(name) for name in COUNT_COLUMNS]


def _fill_missing_days(
    daily_counts: DataFrame, symbols: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return counts for ``symbols`` on every day in the range, filling days without stories with zeros.

    Each symbol's counts are collected into one map, bounded by the length of the range, so rows for
    missing days are generated after the shuffle instead of being shuffled.
    """
    entries = F.collect_list(F.struct("published", F.struct(*COUNT_COLUMNS)))
    counts_by_day = (
        daily_counts.filter(F.col("published").between(start_date, end_date))
        .groupBy("symbol")
        .agg(F.map_from_entries(entries).alias("by_day"))
    )
    return (
        fan_out(
            symbols.select("symbol").join(counts_by_day, "symbol", "left"), "symbol"
        )
        .withColumn(
            "sentiment_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        .selectExpr("symbol", "sentiment_date", "by_day[sentiment_date] AS counts")
        .select("symbol", "sentiment_date", "counts.*")
        .fillna(0, list(COUNT_COLUMNS))
    )
