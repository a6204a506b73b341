"""Chronological train/holdout splits, computed once or for each date of a walk-forward run."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecall.functions.prices import trade_date_window
from closecall.settings import REPORT_DAYS, STALE_DAYS, TRAIN_FRACTION


def train_size(n_rows: Column, train_fraction: float = TRAIN_FRACTION) -> Column:
    """Return the number of training rows out of ``n_rows``; the rest are held out."""
    return F.floor(n_rows * train_fraction)


def with_split_sizes(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add a 1-based ``row_no`` in date order, plus each symbol's ``n_rows`` and ``n_train``."""
    window = trade_date_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "row_no": F.row_number().over(window),
            "n_rows": F.count("*").over(unbounded_window),
        }
    ).withColumn("n_train", train_size(F.col("n_rows"), train_fraction))


def time_split(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION, horizon: int = 0
) -> DataFrame:
    """Add split sizes and ``split``: each symbol's earliest rows are ``train`` and the rest ``holdout``.

    If labels come from ``horizon`` rows ahead, training rows whose label falls in the holdout
    are marked ``purged`` to prevent leakage.
    """
    split = F.expr(f"""
        CASE WHEN row_no > n_train THEN 'holdout'
             WHEN row_no + {horizon} > n_train THEN 'purged'
             ELSE 'train'
        END""")
    return with_split_sizes(df, train_fraction).withColumn("split", split)


def train_split(df: DataFrame) -> DataFrame:
    """Return the training rows of a ``time_split`` result."""
    return df.filter("split = 'train'")


def holdout_split(df: DataFrame) -> DataFrame:
    """Return the holdout rows of a ``time_split`` result."""
    return df.filter("split = 'holdout'")


def next_close_split(features: DataFrame, horizon: int = 1) -> DataFrame:
    """Label rows with the ``next_close`` from ``horizon`` rows later and split without leakage."""
    window = trade_date_window()
    labelled = features.withColumns(
        {
            "label_date": F.lead("trade_date", horizon).over(window),
            "next_close": F.lead("close_price", horizon).over(window),
        }
    )
    return time_split(labelled.filter("label_date IS NOT NULL"), horizon=horizon)


def is_recent(as_of: date, days: int) -> Column:
    """Check whether ``trade_date`` is between ``as_of - days`` and ``as_of``, inclusive."""
    return F.col("trade_date").between(as_of - timedelta(days), as_of)


def filter_recent_rows(df: DataFrame, as_of: date, days: int) -> DataFrame:
    """Filter to rows dated between ``as_of - days`` and ``as_of``, inclusive."""
    return df.filter(is_recent(as_of, days))


def build_as_of_calendar(run_date: date, days: int = REPORT_DAYS) -> list[date]:
    """Return the weekdays, including holidays, in the ``days`` calendar days ending on ``run_date``."""
    dates = (run_date - timedelta(offset) for offset in reversed(range(days)))
    return [day for day in dates if day.isoweekday() <= 5]


def mark_history_ends(features: DataFrame, calendar: Sequence[date]) -> DataFrame:
    """Add ``as_of_dates``, the calendar dates on which each row was the latest for its symbol.

    ``n_rows`` and ``n_train`` describe the history ending at that row. Features are backward-looking,
    so every as-of history is a prefix of the same series and no rows need to be duplicated.
    """
    window = trade_date_window()
    numbered = features.withColumns(
        {
            "n_rows": F.row_number().over(window).cast("long"),
            "next_date": F.lead("trade_date").over(window),
        }
    )
    as_of_dates = F.filter(
        date_array(calendar),
        lambda day: (day >= F.col("trade_date"))
        & ~(F.col("next_date") <= day).eqNullSafe(True),
    )
    is_superseded_at_start = F.col("next_date") <= min(calendar, default=date.max)
    return numbered.withColumns(
        {
            "n_train": train_size(F.col("n_rows")),
            "as_of_dates": F.when(is_superseded_at_start, date_array([])).otherwise(
                as_of_dates
            ),
        }
    ).drop("next_date")


def mark_requested_ends(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Mark rows as in ``mark_history_ends``, for the (symbol, as_of) pairs in ``requests``."""
    requests = requests.dropna().distinct()
    cumulative_window = Window.partitionBy("symbol").orderBy(
        F.coalesce("as_of", "trade_date"), F.isnotnull("as_of")
    )
    requested_features = features.join(requests.select("symbol").distinct(), "symbol")
    combined = requested_features.unionByName(requests, allowMissingColumns=True)
    return (
        combined.withColumn("n_rows", F.count("trade_date").over(cumulative_window))
        .withColumn(
            "as_of_dates",
            F.collect_list("as_of").over(Window.partitionBy("symbol", "n_rows")),
        )
        .filter("trade_date IS NOT NULL")
        .withColumn("n_train", train_size(F.col("n_rows")))
        .drop("as_of")
    )


def get_history_ends(marked_features: DataFrame) -> DataFrame:
    """Return the latest available row and split sizes for each symbol and marked ``as_of`` date."""
    return marked_features.withColumn("as_of", F.explode("as_of_dates")).drop(
        "as_of_dates"
    )


def get_history_as_of(features: DataFrame, calendar: Sequence[date]) -> DataFrame:
    """Return each symbol's latest row and split sizes as of each calendar date."""
    return get_history_ends(mark_history_ends(features, calendar))


def is_model_eligible(
    last_date: Column, as_of: Column, n_train: Column | None = None
) -> Column:
    """Check that a history has a training row and is not stale. ``n_train`` defaults to the column of that name."""
    n_train = F.col("n_train") if n_train is None else n_train
    return (n_train >= 1) & (last_date >= F.date_sub(as_of, STALE_DAYS))


def compute_history_sizes(
    marked_features: DataFrame, universe: DataFrame, calendar: Sequence[date]
) -> DataFrame:
    """Compute history row counts, last trade date and model eligibility for every listed symbol and date."""
    history_ends = get_history_ends(marked_features).selectExpr(
        "symbol", "as_of", "n_rows", "n_train", "trade_date AS last_date"
    )
    return (
        universe.select("symbol", F.explode(date_array(calendar)).alias("as_of"))
        .join(history_ends, ["symbol", "as_of"], "left")
        .fillna(0, ["n_rows", "n_train"])
        .withColumn("eligible", is_model_eligible(F.col("last_date"), F.col("as_of")))
    )


def build_walk_forward_plan(
    features: DataFrame, universe: DataFrame, calendar: Sequence[date]
) -> DataFrame:
    """Extend ``compute_history_sizes`` with each history's holdout size and last training date."""
    row_no = F.row_number().over(trade_date_window()).cast("long")
    train_end_dates = features.select(
        "symbol", row_no.alias("n_train"), F.col("trade_date").alias("train_end")
    )
    return (
        compute_history_sizes(mark_history_ends(features, calendar), universe, calendar)
        .join(train_end_dates, ["symbol", "n_train"], "left")
        .withColumn("n_holdout", F.expr("n_rows - n_train"))
        .select(
            "symbol",
            "as_of",
            "n_rows",
            "n_train",
            "n_holdout",
            "train_end",
            "last_date",
            "eligible",
        )
    )


def find_ineligible_symbols(
    marked_features: DataFrame, universe: DataFrame, calendar: Sequence[date]
) -> DataFrame:
    """Return the listed symbols that are ineligible for a model on each date, with the ``reason``."""
    reason = "CASE WHEN n_rows = 0 THEN 'no_history' WHEN n_train = 0 THEN 'too_short' ELSE 'stale' END"
    return (
        compute_history_sizes(marked_features, universe, calendar)
        .filter("NOT eligible")
        .selectExpr("as_of", "symbol", "n_rows", "last_date", f"{reason} AS reason")
    )


def date_array(days: Sequence[date]) -> Column:
    """Build an ``array<date>`` literal from ``days``."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"CAST(array({literals}) AS array<date>)")
