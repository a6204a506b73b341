"""Jobs that load, store, export and audit daily price bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closecall.operators import bars, keyed, price_files
from closecall.operators.bars import BAR_KEY, BAR_NUMERIC_COLUMNS
from closecall.plans.market import MarketData
from closecall.session import run_concurrently, materialize
from closecall.settings import HISTORY_START, RUN_DATE
from closecall.sources import price_csv
from closecall.sources.tables import validate_table_schema
from closecall.sources.warehouse import Warehouse


def bars_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate the price feed, store one valid bar per symbol and date, and quarantine invalid rows."""
    validate_table_schema(spark, data_dir, "price_bars")
    market = MarketData(spark, data_dir)
    warehouse = Warehouse(spark, output)
    valid_bars = market.bars()
    rejected_bars = bars.rejected_bars(market.table("price_bars"))
    stored_bars, _ = run_concurrently(
        spark,
        lambda: warehouse.table("bars").replace(valid_bars, market.feed_label()),
        lambda: warehouse.table("rejected_bars").replace(rejected_bars),
    )
    return stored_bars


def price_files_load(
    spark: SparkSession,
    data_dir: str,
    *,
    downloads: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load each symbol's latest raw CSV and quarantine invalid lines with their file name.

    Files are read from the ``downloads`` folder if given, otherwise from the ``price_files`` table.
    """
    lines = _parse_download_lines(MarketData(spark, data_dir), downloads)
    Warehouse(spark, output).table("rejected_price_lines").replace(
        price_files.get_rejected_lines(lines)
    )
    return price_files.deduplicate_file_bars(lines).drop("written_at")


def bars_refresh_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    downloads: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert the latest downloads into the stored bars and return every bar with its upsert action.

    If ``output`` has no bars table, it is initialized from the feed.
    """
    market = MarketData(spark, data_dir)
    warehouse = Warehouse(spark, output)
    stored_bars = get_or_build_bars(market, warehouse)
    actions = merge_downloads(market, warehouse, downloads)
    return keyed.union_retained_rows(actions, stored_bars, BAR_KEY).select(
        *BAR_KEY, *BAR_NUMERIC_COLUMNS, "action"
    )


def price_history_export(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: list[str] | None = None,
    start: date = HISTORY_START,
    end: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Write one CSV per symbol (default: all listed) from ``start`` (inclusive) to ``end`` (exclusive)."""
    market = MarketData(spark, data_dir)
    history = market.bars(market.chosen(symbols), start, end, few=symbols is not None)
    return export_and_reload_histories(
        history, Warehouse(spark, output).path("histories")
    )


def bars_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's feed rows by outcome and report the anomalies and gaps that distort features."""
    return bars.profile_feed_quality(MarketData(spark, data_dir).table("price_bars"))


def bar_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose close was restated between downloads, which can cause reruns to differ."""
    return bars.find_restatements(MarketData(spark, data_dir).table("price_bars"))


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dividend and stock split events with the daily price change for each."""
    return bars.extract_dividends_and_splits(MarketData(spark, data_dir).bars())


def get_or_build_bars(market: MarketData, warehouse: Warehouse) -> DataFrame:
    """Read the warehouse's bars table, building it from the feed if it does not exist."""
    table = warehouse.table("bars")
    return (
        table.read()
        if table.exists()
        else table.replace(market.bars(), market.feed_label())
    )


def merge_downloads(
    market: MarketData, warehouse: Warehouse, downloads: str | None
) -> DataFrame:
    """Upsert downloads into the stored bars, quarantine invalid lines and return the upsert actions.

    The upsert is skipped when no bars changed, so downstream outputs are not invalidated.
    Bars sourced from downloads have a null ``bar_id``.
    """
    stored_bars = get_or_build_bars(market, warehouse)
    lines = _parse_download_lines(market, downloads)
    downloaded_bars = price_files.deduplicate_file_bars(lines).selectExpr(
        *BAR_KEY, "CAST(NULL AS bigint) AS bar_id", *BAR_NUMERIC_COLUMNS
    )
    actions, _ = run_concurrently(
        market.spark,
        lambda: materialize(
            keyed.classify_upsert_actions(
                stored_bars, downloaded_bars, BAR_KEY, BAR_NUMERIC_COLUMNS
            )
        ),
        lambda: warehouse.table("rejected_price_lines").replace(
            price_files.get_rejected_lines(lines)
        ),
    )
    changed_bars = keyed.filter_changed_rows(actions)
    if not changed_bars.isEmpty():
        warehouse.table("bars").upsert(changed_bars)
    return actions


def export_and_reload_histories(history: DataFrame, output_dir: str) -> DataFrame:
    """Write ``history`` as per-symbol CSV files and read back only the exported symbols."""
    spark = history.sparkSession
    has_existing_files = price_csv.has_histories(spark, output_dir)
    history = materialize(history) if has_existing_files else history
    price_csv.write_bars(history, output_dir)
    exported_bars = price_csv.read_bars(spark, output_dir)
    if has_existing_files:
        return exported_bars.join(
            history.select("symbol").distinct(), "symbol", "left_semi"
        )
    return exported_bars


def _parse_download_lines(market: MarketData, downloads: str | None) -> DataFrame:
    if downloads:
        files = price_csv.read_download_folder(market.spark, downloads)
    else:
        files = market.table("price_files")
    return price_files.parse_lines(price_files.get_latest_files(files))
