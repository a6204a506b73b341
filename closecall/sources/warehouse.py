"""The output folder shared by jobs, and the layouts of its tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closecall.session import new_shared_folder
from closecall.sources.stored import TableLayout, StoredTable, MergeOnReadTable

_BAR_KEY_COLUMNS = ("symbol", "trade_date")

_TABLE_LAYOUTS = {
    # Written by batch jobs.
    "bars": TableLayout(_BAR_KEY_COLUMNS, time="trade_date"),
    "features": TableLayout(_BAR_KEY_COLUMNS, time="trade_date"),
    "flags": TableLayout(("symbol", "sentiment_date"), time="sentiment_date"),
    "flag_run": TableLayout(),
    "articles": TableLayout(("symbol", "link")),
    "scored_articles": TableLayout(
        ("link",), version=("fetched_at", "fetch_id"), bucket="link"
    ),
    "read_fetches": TableLayout(),
    "sampled_stories": TableLayout(("symbol", "link")),
    "model_sets": TableLayout(_BAR_KEY_COLUMNS),
    "next_close_sets": TableLayout(_BAR_KEY_COLUMNS),
    "models": TableLayout(("symbol",), bucket="symbol"),
    "model_changes": TableLayout(),
    "forecasts": TableLayout(("symbol",)),
    "picks": TableLayout(("as_of",), time="as_of"),
    "unmodelled_symbols": TableLayout(("as_of",), time="as_of"),
    # Maintained by streaming jobs.
    "bar_versions": TableLayout(
        _BAR_KEY_COLUMNS, version=("fetched_at", "bar_id"), time="trade_date"
    ),
    "bar_deliveries": TableLayout((*_BAR_KEY_COLUMNS, "bar_id"), time="trade_date"),
    "file_histories": TableLayout(
        ("symbol",), version=("written_at", "file_id"), bucket="symbol"
    ),
    "file_status": TableLayout(
        ("symbol",), version=("written_at", "file_id"), bucket="symbol"
    ),
    "latest_features": TableLayout(("symbol",), bucket="symbol"),
    "daily_movers": TableLayout(("trade_date",), time="trade_date"),
    "greatest_flags": TableLayout(
        _BAR_KEY_COLUMNS, version=("sentiment",), time="trade_date"
    ),
    "flagged_bars": TableLayout(_BAR_KEY_COLUMNS, time="trade_date"),
    "predictions": TableLayout(_BAR_KEY_COLUMNS, time="trade_date"),
    "stories": TableLayout(("symbol", "link"), bucket="link"),
    "daily_polarity": TableLayout(("symbol", "published"), bucket="symbol"),
    "sentiment_alerts": TableLayout(("symbol",), bucket="symbol"),
    "hits": TableLayout(time="seen_at"),
    "fetches": TableLayout(("link", "fetched_at", "fetch_id"), time="fetched_at"),
    "hit_pages": TableLayout(("hit_id",), bucket="hit_id"),
    # Quarantined input records, with the rejection reason.
    "rejected_bars": TableLayout(),
    "rejected_price_lines": TableLayout(),
    "rejected_flag_lines": TableLayout(),
    "skipped_entries": TableLayout(),
}


class Warehouse:
    """A folder of job outputs. Defaults to a new folder under the checkpoint root."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(folder or new_shared_folder(spark)).rstrip("/")
        self._tables: dict[str, StoredTable] = {}

    def path(self, name: str) -> str:
        """Return the path of output ``name`` in this warehouse."""
        return f"{self.folder}/{name}"

    def table(self, name: str, run_id: object = None) -> StoredTable:
        """Return a stored table, or a per-run instance of it if ``run_id`` (such as a run date) is given."""
        path = self.path(name if run_id is None else f"{name}/{run_id}")
        if path not in self._tables:
            self._tables[path] = StoredTable(self.spark, path, _TABLE_LAYOUTS[name])
        return self._tables[path]

    def rank_on_read(
        self, name: str, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Register table ``name`` as a ``MergeOnReadTable`` for subsequent lookups."""
        self._tables[self.path(name)] = MergeOnReadTable(
            self.spark, self.path(name), _TABLE_LAYOUTS[name], deduplicate
        )
