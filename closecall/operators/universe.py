"""Build the universe of listed symbols. Listing order sets priority for limits and tie-breaking."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The ticker is read as a variant because a string field would also accept numbers and objects.
_ENTRY_SCHEMA = "ticker variant, unreadable string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_BLOCK_BITS = 18


def parse_entries(entries: DataFrame) -> DataFrame:
    """Parse the ``symbol`` from each listing entry, with a rejection ``reason`` if the entry is invalid."""
    parsed = entries.select(
        "*",
        F.inline(
            F.array(F.from_json("entry_json", _ENTRY_SCHEMA, _STRICT_JSON_OPTIONS))
        ),
    )
    # from_json stops after the first value, so count the values to detect trailing content.
    reason = F.expr("""
        CASE WHEN unreadable IS NOT NULL OR NOT json_array_length('[' || entry_json || ']') <=> 1
                  THEN 'not_a_json_object'
             WHEN NOT schema_of_variant(ticker) <=> 'STRING' THEN 'no_ticker'
             WHEN string(ticker) = '' THEN 'empty_ticker'
        END""")
    return parsed.select(
        *entries.columns, F.expr("string(ticker) AS symbol"), reason.alias("reason")
    )


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Return the ``entry_no`` and ``symbol`` of each valid entry, without deduplicating symbols."""
    return parse_entries(entries).filter("reason IS NULL").select("entry_no", "symbol")


def skipped_entries(entries: DataFrame) -> DataFrame:
    """Return entries that have no valid symbol, with the rejection ``reason``."""
    return parse_entries(entries).filter("reason IS NOT NULL").drop("symbol")


def deduplicate_symbols(entries: DataFrame) -> DataFrame:
    """Deduplicate valid entries by symbol, keeping the lowest ``entry_no`` as the universe's sort key."""
    return (
        filter_valid_entries(entries)
        .groupBy("symbol")
        .agg(F.min("entry_no").alias("entry_no"), F.count("*").alias("n_entries"))
    )


def limit_universe(universe: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` symbols in listing order, or all symbols if ``n <= 0``."""
    return universe.orderBy("entry_no").limit(n) if n > 0 else universe


def with_list_pos(universe: DataFrame) -> DataFrame:
    """Add ``list_pos``, each symbol's 0-based position in listing order.

    Row numbers are computed within ``entry_no`` blocks, so only the block counts go to a single partition.
    """
    blocks = universe.withColumn("block", F.shiftright("entry_no", _BLOCK_BITS))
    offsets = (
        blocks.groupBy("block")
        .agg(F.count("*").alias("n"))
        .selectExpr("block", "sum(n) OVER (ORDER BY block) - n AS n_before")
    )
    block_row_no = F.row_number().over(Window.partitionBy("block").orderBy("entry_no"))
    return (
        blocks.join(offsets, "block")
        .withColumn("list_pos", F.col("n_before") + block_row_no - 1)
        .drop("block", "n_before")
    )


def compute_input_coverage(
    universe: DataFrame, bars: DataFrame, stories: DataFrame, flags: DataFrame
) -> DataFrame:
    """Compute per-input coverage statistics for every symbol that appears in any input."""
    bar_days = bars.selectExpr("symbol", "trade_date AS day", "true AS has_bar")
    flag_days = flags.selectExpr("symbol", "sentiment_date AS day", "true AS has_flag")
    tagged_inputs = [
        bar_days.join(flag_days, ["symbol", "day"], "full"),
        universe.selectExpr("symbol", "true AS is_listed"),
        stories.selectExpr("symbol", "true AS is_story"),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_inputs,
        )
        .groupBy("symbol")
        .agg(
            F.expr("count(is_listed) > 0 AS listed"),
            F.expr("count(has_bar) AS n_bars"),
            F.expr("max(day) FILTER (WHERE has_bar) AS last_bar_date"),
            F.expr("count(is_story) AS n_stories"),
            F.expr("count(has_flag) AS n_flag_days"),
            F.expr("count_if(has_bar AND has_flag) AS n_bars_with_flag"),
        )
    )
