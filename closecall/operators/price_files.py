"""Parse raw per-symbol CSV downloads (one row per file) into price bars and rejected lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.functions.dates import extract_trade_date
from closecall.functions.prices import all_finite
from closecall.operators.bars import BAR_KEY, BAR_NUMERIC_COLUMNS
from closecall.operators.keyed import get_latest_per_key
from closecall.sources.price_csv import HISTORY_FIELDS

FILE_VERSION = ["written_at", "file_id"]

# Spark's CSV parser accepts padding, "NaN" and suffixes such as "1d", which are invalid in a download.
_NUMBER_PATTERNS_BY_TYPE = {
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "bigint": r"[+-]?[0-9]++",
}
_NUMBER_TYPES = {
    name: data_type
    for name, data_type in HISTORY_FIELDS.values()
    if name in BAR_NUMERIC_COLUMNS
}
_NUMBERS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _NUMBER_TYPES.items()
)
_NUMERIC_FIELDS_PATTERN = rf"\A[^,]*+,({','.join(_NUMBER_PATTERNS_BY_TYPE[data_type] for data_type in _NUMBER_TYPES.values())})(?:,|\z)"


def filter_symbol_files(files: DataFrame) -> DataFrame:
    """Filter to files named ``<symbol>.csv`` and extract ``symbol`` from the file name."""
    return files.filter(
        "endswith(file_name, '.csv') AND file_name != '.csv'"
    ).selectExpr("*", "left(file_name, length(file_name) - length('.csv')) AS symbol")


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file for each symbol, even if it is empty."""
    return get_latest_per_key(filter_symbol_files(files), ["symbol"], FILE_VERSION)


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into a row, with a rejection ``reason`` if it is invalid."""
    lines = (
        files.select(
            "*", F.posexplode(F.split("csv_text", r"\r?\n")).alias("position", "line")
        )
        .filter("position > 0 AND line != ''")
        .selectExpr(
            "symbol", "file_name", *FILE_VERSION, "position + 1 AS line_no", "line"
        )
    )
    numeric_fields = F.get(
        F.regexp_extract_all("line", F.lit(_NUMERIC_FIELDS_PATTERN)), 0
    )
    reason = F.when(F.isnull("trade_date"), "bad_date").when(
        ~all_finite(*BAR_NUMERIC_COLUMNS), "bad_numbers"
    )
    return lines.select(
        "*",
        extract_trade_date(F.col("line")).alias("trade_date"),
        F.inline(F.array(F.from_csv(numeric_fields, _NUMBERS_SCHEMA))),
    ).withColumn("reason", reason)


def deduplicate_file_bars(lines: DataFrame) -> DataFrame:
    """Deduplicate to one bar per file and date, keeping the last valid line."""
    valid_lines = lines.filter("reason IS NULL")
    return get_latest_per_key(valid_lines, [*BAR_KEY, "file_id"], ["line_no"]).select(
        *BAR_KEY, "file_id", *BAR_NUMERIC_COLUMNS, "written_at"
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines with their file, line number and rejection reason."""
    return lines.filter("reason IS NOT NULL").select(
        "file_id", "file_name", "line_no", "line", "reason"
    )


def file_status(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's bar count, rejected line count, date range and last close."""
    file_key = ["symbol", *FILE_VERSION]
    valid_filter = "FILTER (WHERE reason IS NULL)"
    file_stats = lines.groupBy(file_key).agg(
        F.expr(f"count(DISTINCT trade_date) {valid_filter} AS n_bars"),
        F.expr("count(reason) AS n_rejected"),
        F.expr(f"min(trade_date) {valid_filter} AS first_date"),
        F.expr(f"max(trade_date) {valid_filter} AS last_date"),
        F.expr(
            f"max_by(close_price, struct(trade_date, line_no)) {valid_filter} AS last_close"
        ),
    )
    return (
        files.select(file_key)
        .join(file_stats, file_key, "left")
        .fillna(0, ["n_bars", "n_rejected"])
    )
