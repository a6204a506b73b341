"""Jobs that load and inspect the symbol listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecall.operators import universe
from closecall.plans.market import MarketData
from closecall.sources.warehouse import Warehouse


def universe_load(
    spark: SparkSession,
    data_dir: str,
    *,
    listing_file: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Load the listing as an ordered symbol universe and write skipped entries to the warehouse.

    Entries are read from the JSON ``listing_file`` if given, otherwise from the ``ticker_entries`` table.
    """
    entries = MarketData(spark, data_dir, listing_file).listing()
    Warehouse(spark, output).table("skipped_entries").replace(
        universe.skipped_entries(entries)
    )
    universe_df = universe.with_list_pos(universe.deduplicate_symbols(entries))
    return universe_df.select("symbol", "list_pos", "entry_no", "n_entries")


def universe_top_symbols(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Summarize the price history of the first ``limit`` listed symbols, or of all if ``limit <= 0``."""
    market = MarketData(spark, data_dir)
    top_symbols = market.universe(limit)
    history_stats = (
        market.bars(top_symbols, few=limit > 0)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_bars"),
            F.max("trade_date").alias("last_date"),
            F.max_by("close_price", "trade_date").alias("last_close"),
        )
    )
    list_positions = universe.with_list_pos(top_symbols).select("symbol", "list_pos")
    return list_positions.join(history_stats, "symbol", "left").fillna(0, ["n_bars"])


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the listing, prices, news and flags to find symbols with missing inputs before a run."""
    market = MarketData(spark, data_dir)
    return universe.compute_input_coverage(
        market.universe(), market.bars(), market.stories(), market.flags()
    )
