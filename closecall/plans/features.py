"""Jobs that build feature tables and the training sets derived from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closecall.operators import features, flags, keyed, splits
from closecall.operators.bars import BAR_KEY
from closecall.operators.evaluation import compute_bin_edges
from closecall.operators.features import BAR_INPUTS, DERIVED_FEATURES
from closecall.plans.market import MarketData
from closecall.plans.prices import merge_downloads, get_or_build_bars
from closecall.session import materialize
from closecall.settings import (
    PRICE_INPUTS,
    REPORT_DAYS,
    RUN_DATE,
    SENTIMENT_STUDY_END,
    SENTIMENT_STUDY_START,
)
from closecall.sources.stored import StoredTable
from closecall.sources.warehouse import Warehouse

_BARS_LABEL = "bars-"


def price_features(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute the seven daily price features for all symbols and write the feature table."""
    market = MarketData(spark, data_dir)
    features_df = features.build_features(market.bars())
    return (
        Warehouse(spark, output)
        .table("features")
        .replace(features_df, market.feed_label())
    )


def sentiment_features(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = SENTIMENT_STUDY_START,
    end: date = SENTIMENT_STUDY_END,
) -> DataFrame:
    """Join the stored sentiment flags to the bars in ``[start, end)``, then compute features.

    The join runs first, so lags and moving averages skip days without a flag.
    """
    market = MarketData(spark, data_dir)
    bars_with_sentiment = flags.join_sentiment(
        market.bars(start=start, end=end), market.flags()
    )
    return features.build_features(bars_with_sentiment, keep=["sentiment"])


def features_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    downloads: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge the latest downloads into the stored bars and recompute only the affected feature rows.

    Tables missing from ``output`` are first built from the feed. The feature table records its source
    version of the bars table, so it also catches up after an interrupted run or another job's merge.
    """
    market = MarketData(spark, data_dir)
    warehouse = Warehouse(spark, output)
    get_or_build_bars(market, warehouse)
    bar_table = warehouse.table("bars")
    feature_table = warehouse.table("features")
    source_version = _resolve_source_version(feature_table, bar_table)
    merge_downloads(market, warehouse, downloads)

    changed_keys = bar_table.keys_upserted_after(source_version)
    histories = bar_table.read(changed_keys.select("symbol").distinct())
    new_features = materialize(
        features.build_affected_features(histories, changed_keys)
    )
    old_features = feature_table.read(new_features.select(BAR_KEY))
    latest_version = bar_table.last_write().number
    if latest_version > source_version:
        feature_table.upsert(
            new_features, f"{_BARS_LABEL}{latest_version}", cleared=changed_keys
        )
    return keyed.classify_upsert_actions(
        old_features, new_features, BAR_KEY, ["close_price"]
    ).selectExpr(
        *BAR_KEY, "close_price", *DERIVED_FEATURES, "action = 'inserted' AS is_new"
    )


def last_known_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each bar to the most recent stored sentiment flag, so days without a flag are kept."""
    market = MarketData(spark, data_dir)
    return flags.join_last_known_sentiment(
        market.bars().select(*BAR_KEY, "close_price"), market.flags()
    )


def train_holdout_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Split each symbol's history chronologically and write both sets with labels and feature vectors."""
    columns = [*BAR_KEY, "split", *PRICE_INPUTS]
    assembled_df = features.assemble_features(
        MarketData(spark, data_dir).model_rows(run_date).select(columns)
    )
    return (
        Warehouse(spark, output)
        .table("model_sets")
        .replace(assembled_df)
        .select(columns)
    )


def next_close_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    horizon: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Label feature rows with the close ``horizon`` rows ahead, split without leakage, and write the result."""
    label_columns = ["label_date", "next_close", "split"]
    labeled_df = splits.next_close_split(
        MarketData(spark, data_dir).features(run_date), horizon
    )
    table = Warehouse(spark, output).table("next_close_sets")
    stored_df = table.replace(
        labeled_df.select(*BAR_KEY, *PRICE_INPUTS, *label_columns)
    )
    return stored_df.select(*BAR_KEY, "close_price", *label_columns)


def walk_forward_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Build a walk-forward plan with the history size and split for each listed symbol and weekday."""
    market = MarketData(spark, data_dir)
    calendar = splits.build_as_of_calendar(run_date, days)
    return splits.build_walk_forward_plan(
        market.features(run_date), market.universe(), calendar
    )


def future_feature_rows(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Build feature rows for future dates by carrying each symbol's latest row forward."""
    future_df = features.build_future_features(
        MarketData(spark, data_dir).features(run_date), run_date
    )
    return future_df.select(
        "symbol", "future_date", "source_date", *BAR_INPUTS, *DERIVED_FEATURES
    )


def feature_bin_edges(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, bins: int = 64
) -> DataFrame:
    """Compute equal-frequency bin edges for each continuous feature over all training rows."""
    continuous_columns = [name for name in PRICE_INPUTS if not name.endswith("_flag")]
    return compute_bin_edges(
        splits.train_split(MarketData(spark, data_dir).model_rows(run_date)),
        continuous_columns,
        bins,
    )


def _resolve_source_version(feature_table: StoredTable, bar_table: StoredTable) -> int:
    """Return the features' source bars version, rebuilding them first if an incremental refresh is impossible."""
    label = feature_table.last_write().label if feature_table.exists() else ""
    if label.startswith(_BARS_LABEL):
        version = int(label.removeprefix(_BARS_LABEL))
    else:
        matching_write = bar_table.labels().get(label)
        version = matching_write.number if matching_write else None
    if version is None or bar_table.keys_upserted_after(version) is None:
        version = bar_table.last_write().number
        feature_table.replace(
            features.build_features(bar_table.read()), f"{_BARS_LABEL}{version}"
        )
    return version
