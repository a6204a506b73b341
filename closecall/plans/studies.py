"""End-to-end pipelines that train a model per symbol and produce holdout metrics and a short forecast."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from closecall.operators import flags, forecasts
from closecall.operators.features import build_features
from closecall.plans.market import MarketData
from closecall.plans.prices import export_and_reload_histories
from closecall.plans.sentiment import flag_run_name, sentiment_series_append
from closecall.session import materialize
from closecall.settings import (
    HISTORY_START,
    RUN_DATE,
    SENTIMENT_MODEL,
    SERIES_DAYS,
    SLOW_MODEL,
    STUDY_DAYS,
    STUDY_GAP_DAYS,
    ClassWeights,
)
from closecall.sources.warehouse import Warehouse


def price_model_run(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: list[str] | None = None,
    start: date = HISTORY_START,
    end: date | None = None,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Run the price-only study for ``symbols`` (default: all) and export their price histories to CSV.

    The history covers ``start`` (inclusive) to ``end`` (exclusive). ``end`` defaults to the run date.
    """
    market = MarketData(spark, data_dir)
    history = market.bars(
        market.named(symbols),
        *_resolve_study_range(start, end or run_date, run_date),
        few=True,
    )
    exported_bars = export_and_reload_histories(
        history, Warehouse(spark, output).path("price_study/histories")
    )
    return forecasts.train_and_score_models(
        build_features(exported_bars), SLOW_MODEL, run_date
    )


def sentiment_model_run(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: list[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    run_date: date = RUN_DATE,
    sentiment_file: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the study with the daily sentiment flag as a twelfth feature and export the histories to CSV.

    Flags are read from ``sentiment_file`` (a CSV file or folder) or from the ``sentiment_rows`` table.
    The history defaults to the year ending nine days before the run date.
    """
    market = MarketData(spark, data_dir)
    history = market.bars(
        market.named(symbols), *_resolve_study_range(start, end, run_date), few=True
    )
    exported_bars = export_and_reload_histories(
        history, Warehouse(spark, output).path("sentiment_study/histories")
    )
    bars_with_sentiment = flags.join_sentiment(
        exported_bars, market.flags(sentiment_file)
    )
    features = build_features(bars_with_sentiment, keep=["sentiment"])
    return forecasts.train_and_score_models(
        features, SENTIMENT_MODEL, run_date, keep=["sentiment"]
    )


def news_to_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: list[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    run_date: date = RUN_DATE,
    weights: ClassWeights = ClassWeights(),
    output: str | None = None,
) -> DataFrame:
    """Build a sentiment flag CSV from raw news and use it to forecast ``symbols`` (default: all listed).

    A rerun with the same run date, symbols and weights reuses the completed flag file.
    """
    market = MarketData(spark, data_dir)
    run_name = flag_run_name(run_date, SERIES_DAYS, symbols, weights)
    run = Warehouse(spark, Warehouse(spark, output).path(f"news_study/{run_name}"))
    sentiment_series_append(
        spark,
        data_dir,
        symbols=symbols,
        run_date=run_date,
        weights=weights,
        output=run.folder,
    )
    history = market.bars(
        market.named(symbols), *_resolve_study_range(start, end, run_date), few=True
    )
    bars_with_sentiment = flags.join_sentiment(
        history, market.flags(run.path("sentiment_csv"))
    )
    features = materialize(build_features(bars_with_sentiment, keep=["sentiment"]))
    study = forecasts.train_and_score_models(features, SENTIMENT_MODEL, run_date)
    return forecasts.summarize_sentiment_study(features, study, run_date)


def _resolve_study_range(
    start: date | None, end: date | None, run_date: date
) -> tuple[date, date]:
    """Fill in missing bounds with defaults and cap the range so it includes no day after ``run_date``."""
    end = min(end or run_date - timedelta(STUDY_GAP_DAYS), run_date + timedelta(1))
    return start or end - timedelta(STUDY_DAYS), end
