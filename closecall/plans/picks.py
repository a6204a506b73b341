"""Walk-forward jobs that produce daily buy and sell reports, and jobs that evaluate the picks."""

import logging
import math
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecall.operators import backtests, news_scores, picks, splits
from closecall.operators.date_ranges import sum_over_date_ranges
from closecall.operators.features import build_features
from closecall.operators.series_models import (
    filter_requests_by_date,
    pack_histories,
    explode_requested_ends,
    summarize_histories,
    build_walk_forward_summary,
)
from closecall.plans.market import MarketData
from closecall.plans.prices import merge_downloads
from closecall.session import alongside, materialize
from closecall.settings import (
    HISTORY_START,
    N_BATCHES,
    REPORT_DAYS,
    RUN_DATE,
    ClassWeights,
)
from closecall.sources.price_csv import write_bars
from closecall.sources.report_csv import (
    REPORT_COLUMNS,
    read_report,
    list_report_dates,
    write_report,
)
from closecall.sources.warehouse import Warehouse

DOWNLOADS_RUN_DATE = date(2024, 4, 26)

# Class weights for the sweep. The first entry is the baseline for comparison.
WEIGHTINGS = {
    "default": ClassWeights(),
    "plain": ClassWeights(1, 0, -1),
    "cautious": ClassWeights(1, 0.25, -2),
    "hopeful": ClassWeights(1.5, 0.5, -1),
}

_log = logging.getLogger(__name__)


def daily_pick_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = REPORT_DAYS,
    symbol_limit: int = 0,
    sentiment: bool = False,
    weights: ClassWeights = ClassWeights(),
    listing_file: str | None = None,
    stored: bool = False,
    instalments: int = N_BATCHES,
    in_parts: bool = False,
    redo: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Retrain each listed symbol's model for every weekday of the last ``days`` and write daily reports.

    ``symbol_limit`` selects the first N symbols (all if 0 or less) of the listing, optionally read from
    the JSON ``listing_file``. With ``sentiment``, each predicted price change is scaled by the trailing
    week's sentiment using the class ``weights``. With ``stored``, the bars and scored articles in
    ``output`` are reused if present. The job also exports each symbol's history as CSV and records the
    symbols ineligible for modelling. Each report is a single file, or part files with ``in_parts``.

    Dates are processed in up to ``instalments`` batches. Restarting the same run skips completed dates,
    unless ``redo`` is set or the listing file or a stored input has changed.
    """
    warehouse = Warehouse(spark, output)
    market = MarketData(spark, data_dir, listing_file, warehouse if stored else None)
    calendar = splits.build_as_of_calendar(run_date, days)
    if not calendar:
        raise ValueError(f"the {days} days up to {run_date} hold no weekday")
    sentiment_config = sentiment and list(map(float, weights))
    run = " ".join(
        [
            f"{run_date} symbols={max(symbol_limit, 0) or 'all'} sentiment={sentiment_config}",
            *market.substitutes(),
        ]
    )
    completed_dates = set() if redo else _get_completed_dates(warehouse, run)
    pending_dates = [as_of for as_of in calendar if as_of not in completed_dates]
    _log.info(
        "run %s: %d of %d dates to report", run, len(pending_dates), len(calendar)
    )
    if pending_dates:
        if redo and warehouse.table("picks").exists():
            empty_picks = warehouse.table("picks").read().limit(0)
            warehouse.table("picks").upsert(
                empty_picks, cleared=_create_dates_df(spark, pending_dates)
            )
        universe = market.universe(symbol_limit)
        # Writing many small files leaves cores idle, so overlap each batch's training with the preceding writes.
        with alongside(spark, 3) as submit:
            scores_future = submit(
                lambda: (
                    materialize(market.week_scores(run_date, days, weights))
                    if sentiment
                    else None
                )
            )
            history = materialize(
                market.history(run_date, universe, few=symbol_limit > 0)
            )
            write_futures = [submit(write_bars, history, warehouse.path("histories"))]
            packed_histories = materialize(
                pack_histories(
                    splits.mark_history_ends(build_features(history), pending_dates)
                )
            )
            write_futures.append(
                submit(
                    _store_ineligible_symbols,
                    warehouse,
                    explode_requested_ends(packed_histories),
                    universe,
                    pending_dates,
                )
            )
            for batch_dates in batched(
                pending_dates, math.ceil(len(pending_dates) / instalments)
            ):
                summary = picks.with_priority(
                    picks.with_delta(
                        summarize_histories(
                            filter_requests_by_date(packed_histories, batch_dates)
                        )
                    ),
                    universe,
                )
                signals = materialize(
                    picks.join_signals(summary, scores_future.result())
                )
                for future in write_futures:
                    future.result()
                write_futures = [
                    submit(
                        _publish_reports, warehouse, signals, batch_dates, run, in_parts
                    )
                ]
    report = _read_stored_picks(warehouse, calendar)
    return report.select(
        "as_of", *REPORT_COLUMNS, *(["score", "gain"] if sentiment else [])
    )


def daily_pick_reports_with_news(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = REPORT_DAYS,
    symbol_limit: int = 0,
    weights: ClassWeights = ClassWeights(),
    listing_file: str | None = None,
    stored: bool = False,
    instalments: int = N_BATCHES,
    in_parts: bool = False,
    redo: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write the daily reports with each predicted price change scaled by the trailing week's sentiment."""
    return daily_pick_reports(
        spark,
        data_dir,
        run_date=run_date,
        days=days,
        symbol_limit=symbol_limit,
        sentiment=True,
        weights=weights,
        listing_file=listing_file,
        stored=stored,
        instalments=instalments,
        in_parts=in_parts,
        redo=redo,
        output=output,
    )


def downloads_to_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    listing_file: str | None = None,
    downloads: str | None = None,
    run_date: date = DOWNLOADS_RUN_DATE,
    days: int = REPORT_DAYS,
    instalments: int = N_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Upsert the latest downloads into the stored bars, retrain the models and publish the reports.

    The listing and price files are read from ``listing_file`` and the ``downloads`` folder, defaulting
    to their source tables. If ``output`` has no bars table, it is initialized from the feed. ``n_fresh``
    counts the bars in each history that downloads inserted or updated. An interrupted run resumes,
    and a run's dates are reprocessed if the merge changed any bar.
    """
    warehouse = Warehouse(spark, output)
    merge_downloads(MarketData(spark, data_dir), warehouse, downloads)
    options = {
        "listing_file": listing_file,
        "instalments": instalments,
        "output": warehouse.folder,
    }
    daily_pick_reports(
        spark, data_dir, run_date=run_date, days=days, stored=True, **options
    )
    downloaded_bars = warehouse.table("bars").read().filter("bar_id IS NULL")
    report = _read_stored_picks(warehouse, splits.build_as_of_calendar(run_date, days))
    report = sum_over_date_ranges(
        report.withColumns(
            {"start_date": F.lit(HISTORY_START), "end_date": F.col("as_of")}
        ),
        downloaded_bars.selectExpr(
            "symbol", "trade_date AS published", "1L AS n_fresh"
        ),
        ["n_fresh"],
    )
    return report.select(
        "as_of", "symbol", "n_train", "last_date", "n_fresh", *REPORT_COLUMNS[1:]
    )


def series_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: list[str] | None = None,
    run_date: date = RUN_DATE,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Train on point-in-time history and forecast each weekday for ``symbols`` (default: all listed)."""
    market = MarketData(spark, data_dir)
    features = build_features(
        market.history(run_date, market.chosen(symbols), few=symbols is not None)
    )
    return build_walk_forward_summary(
        features, splits.build_as_of_calendar(run_date, days)
    )


def symbol_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    symbol: str | None = None,
    start: date | None = None,
    end: date | None = None,
    weights: ClassWeights = ClassWeights(),
) -> DataFrame:
    """Train up to each request's end date and return its forecast, sentiment score and signal.

    Pass ``symbol``, ``start`` and ``end`` (inclusive) for a single request; otherwise the requests table
    is used. A request that cannot be modelled keeps its score, is not ``eligible``, and has null prices and signal.
    """
    market = MarketData(spark, data_dir)
    join_keys = ["symbol", "as_of"]
    requests = market.requests(symbol, start, end)
    bars = market.bars(
        market.named(None if symbol is None else [symbol]), HISTORY_START, few=True
    )
    requested_ends = requests.selectExpr("symbol", "end_date AS as_of")
    marked_features = materialize(
        splits.mark_requested_ends(build_features(bars), requested_ends)
    )
    summary = picks.with_delta(
        summarize_histories(pack_histories(marked_features))
    ).drop("n_train")
    outlooks = picks.with_signal(
        news_scores.score_windows(market.daily_news(symbol=symbol), requests, weights)
        .withColumn("as_of", F.col("end_date"))
        .join(
            splits.get_history_ends(marked_features)
            .select(*join_keys, "n_train")
            .join(summary, join_keys, "left"),
            join_keys,
            "left",
        )
    )
    return outlooks.selectExpr(
        *(*requests.columns, "n_stories", "score", "coalesce(n_train, 0) AS n_train"),
        *(
            "last_date IS NOT NULL AS eligible",
            "actual_open",
            "actual_close",
            "actual_change",
        ),
        *(
            "predicted_close",
            "rmse",
            "if(last_date IS NULL, NULL, gain) AS gain",
            "signal",
        ),
    )


def class_weight_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Compare the daily sentiment flags and the model's picks across class weightings.

    Article scoring and model training run once and are shared by all weightings.
    """
    market = MarketData(spark, data_dir)
    summary = picks.with_delta(
        series_summary(spark, data_dir, run_date=run_date, days=days)
    )
    daily_news = materialize(market.daily_news(run_date, days))
    universe = market.universe()
    series = news_scores.build_sentiment_series(
        daily_news, universe, run_date, days, "expanding"
    )
    week_scores = news_scores.score_trailing_weeks(daily_news)
    return picks.compare_picks_by_weighting(
        picks.with_priority(summary, universe), week_scores, series, WEIGHTINGS
    ).select(
        *(
            "weighting",
            "as_of",
            "symbol",
            "actual_close",
            "predicted_close",
            "score",
            "sentiment",
        ),
        *("gain", "signal", "predicted_buy", "predicted_sell", "pick_changed"),
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Compare each walk-forward forecast with the realized close."""
    summary = series_summary(spark, data_dir, run_date=run_date, days=days)
    outcome_bars = MarketData(spark, data_dir).bars(start=run_date - timedelta(days))
    return backtests.compare_with_outcome(summary, outcome_bars)


def report_pick_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Read the published reports and compare their picks' returns with the market return.

    If ``output`` has no reports yet, the reports for ``run_date`` are written first.
    """
    warehouse = Warehouse(spark, output)
    reports_dir = warehouse.path("reports")
    if not list_report_dates(spark, reports_dir):
        daily_pick_reports(spark, data_dir, run_date=run_date, output=warehouse.folder)
    outcome_bars = MarketData(spark, data_dir).bars(
        start=min(list_report_dates(spark, reports_dir), default=run_date)
    )
    return backtests.compute_reported_pick_returns(
        read_report(spark, reports_dir), outcome_bars
    )


def baseline_pick_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = REPORT_DAYS,
    in_parts: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write daily reports from a moving-average forecast, as a baseline for the models."""
    signals = materialize(
        _compute_baseline_signals(MarketData(spark, data_dir), run_date, days)
    )
    report = picks.with_pick_flags(signals)
    report_with_null_rmse = report.withColumn("rmse", F.lit(None).cast("double"))
    write_report(
        report_with_null_rmse,
        Warehouse(spark, output).path("baseline_reports"),
        in_parts,
    )
    return report.select(
        *(
            "as_of",
            "symbol",
            "predicted_close",
            "actual_open",
            "actual_close",
            "actual_change",
        ),
        *("delta", "score", "gain", "signal", *picks.PICK_FLAGS),
    )


def sentiment_gain_effect(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Measure the effect of the sentiment gain on baseline signals and picks per report date."""
    return backtests.measure_gain_effect(
        _compute_baseline_signals(MarketData(spark, data_dir), run_date, days)
    )


def pick_shortlist(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = REPORT_DAYS,
    length: int = 10,
) -> DataFrame:
    """Rank each date's top buys and sells by price-normalized signal, to avoid bias toward expensive shares."""
    return picks.build_shortlist(
        _compute_baseline_signals(MarketData(spark, data_dir), run_date, days), length
    )


def daily_actual_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading day's best and worst listed symbols by open-to-close change."""
    market = MarketData(spark, data_dir)
    return picks.find_top_movers(market.bars(market.universe()))


def pick_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count by month how often the baseline's picks were the day's best or worst movers."""
    market = MarketData(spark, data_dir)
    return backtests.compute_monthly_hit_rate(market.bars(), market.universe())


def pick_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily baseline picks' returns over the forecast horizon with the market return."""
    market = MarketData(spark, data_dir)
    return backtests.compute_forward_returns(market.bars(), market.universe())


def _store_ineligible_symbols(
    warehouse: Warehouse, marked: DataFrame, universe: DataFrame, dates: Sequence[date]
) -> None:
    ineligible_symbols = splits.find_ineligible_symbols(marked, universe, dates)
    warehouse.table("unmodelled_symbols").upsert(
        ineligible_symbols, cleared=_create_dates_df(warehouse.spark, dates)
    )


def _publish_reports(
    warehouse: Warehouse,
    signals: DataFrame,
    dates: Sequence[date],
    run: str,
    in_parts: bool,
) -> None:
    """Write the reports for ``dates``. The picks table is written last because it marks them as completed."""
    report = picks.with_pick_flags(signals)
    write_report(report, warehouse.path("reports"), in_parts)
    warehouse.table("picks").upsert(
        report.withColumn("run", F.lit(run)),
        "",
        _create_dates_df(warehouse.spark, dates),
    )
    _log.info("reported %s to %s in %s", dates[0], dates[-1], warehouse.path("reports"))


def _create_dates_df(spark: SparkSession, dates: Sequence[date]) -> DataFrame:
    return spark.tvf.explode(splits.date_array(dates)).toDF("as_of")


def _read_stored_picks(warehouse: Warehouse, calendar: Sequence[date]) -> DataFrame:
    return (
        warehouse.table("picks")
        .read()
        .filter(F.col("as_of").between(calendar[0], calendar[-1]))
    )


def _get_completed_dates(warehouse: Warehouse, run: str) -> set[date]:
    table = warehouse.table("picks")
    if not table.exists():
        return set()
    date_rows = (
        table.read().filter(F.col("run") == run).select("as_of").distinct().collect()
    )
    return {row.as_of for row in date_rows} & list_report_dates(
        warehouse.spark, warehouse.path("reports")
    )


def _compute_baseline_signals(
    market: MarketData, run_date: date, days: int
) -> DataFrame:
    summary = picks.build_baseline_summary(
        market.features(run_date), splits.build_as_of_calendar(run_date, days)
    )
    listed_summary = picks.with_priority(summary, market.universe())
    return picks.join_signals(listed_summary, market.week_scores(run_date, days))
