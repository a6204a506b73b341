"""Access to the input tables in a data directory and the base datasets shared by most jobs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecall.operators.articles import (
    PAGE_VERSION,
    extract_article,
    get_latest_pages,
    summarize_article,
)
from closecall.operators.bars import filter_feed_by_date, get_price_history
from closecall.operators.features import build_features
from closecall.operators.flags import deduplicate_daily_flags
from closecall.operators.news_scores import count_daily_stories, score_trailing_weeks
from closecall.operators.polarity import polarity_scores
from closecall.operators.splits import time_split
from closecall.operators.stories import deduplicate_stories, with_polarity
from closecall.operators.universe import limit_universe, deduplicate_symbols
from closecall.settings import HISTORY_START, NEWS_DAYS, ClassWeights
from closecall.sources.folders import Folder
from closecall.sources.listing import read_listing
from closecall.sources.sentiment_csv import read_sentiment
from closecall.sources.tables import read_table, table_path
from closecall.sources.warehouse import Warehouse


class MarketData:
    """Lazy views of the prices and news in ``data_dir``.

    A JSON ``listing_file`` overrides the listing table. If the ``stored`` warehouse contains bars or
    scored articles, they override the price feed and the raw pages, respectively.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        listing_file: str | None = None,
        stored: Warehouse | None = None,
    ) -> None:
        self.spark, self.data_dir = spark, data_dir
        self._listing_file = listing_file
        self._stored = stored

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    def feed_label(self) -> str:
        """Return a write label identifying the current state of the price feed."""
        return f"feed-{Folder(self.spark, table_path(self.data_dir, 'price_bars')).stamp()}"

    def substitutes(self) -> list[str]:
        """Return the version of each input override, so that a run can detect changes."""
        stored_tables = [
            name for name in ("bars", "scored_articles") if self._has_stored(name)
        ]
        listing_versions = (
            [f"listing={Folder(self.spark, self._listing_file).stamp()}"]
            if self._listing_file
            else []
        )
        return listing_versions + [
            f"{name}={self._stored.table(name).last_write().number}"
            for name in stored_tables
        ]

    def listing(self) -> DataFrame:
        """Read the raw listing entries."""
        return (
            read_listing(self.spark, self._listing_file)
            if self._listing_file
            else self.table("ticker_entries")
        )

    def universe(self, limit: int = 0) -> DataFrame:
        """Return the deduplicated listed symbols, or only the first ``limit`` if it is positive."""
        return limit_universe(deduplicate_symbols(self.listing()), limit)

    def chosen(self, symbols: list[str] | None) -> DataFrame:
        """Return the requested symbols, defaulting to the full universe."""
        return self.universe() if symbols is None else self.named(symbols)

    def requests(
        self,
        symbol: str | None = None,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Build a single request for a symbol and date range, or read the requests table if neither is given."""
        params = {"symbol": symbol, "start_date": start, "end_date": end}
        if all(value is None for value in params.values()):
            return self.table("sentiment_requests")
        if None in params.values():
            raise ValueError("a request needs a symbol, a start and an end")
        return (
            self.spark.range(1)
            .toDF("request_id")
            .withColumns({name: F.lit(params[name]) for name in params})
        )

    def named(self, symbols: list[str] | None) -> DataFrame | None:
        """Convert ``symbols`` to a DataFrame of distinct symbols; None (no filter) is passed through."""
        if symbols is None:
            return None
        symbol_array = F.lit(sorted(set(symbols))).cast("array<string>")
        return self.spark.tvf.explode(symbol_array).toDF("symbol")

    def bars(
        self,
        symbols: DataFrame | None = None,
        start: date | None = None,
        end: date | None = None,
        few: bool = False,
    ) -> DataFrame:
        """Return the cleaned bars for ``symbols`` in ``[start, end)``. ``few`` hints that the symbol set is small."""
        if not self._has_stored("bars"):
            return get_price_history(
                filter_feed_by_date(self.table("price_bars"), start, end), symbols, few
            )
        bars = self._stored.table("bars").read()
        bars = bars if start is None else bars.filter(F.col("trade_date") >= start)
        bars = bars if end is None else bars.filter(F.col("trade_date") < end)
        return bars if symbols is None else bars.join(symbols, "symbol", "left_semi")

    def history(
        self, run_date: date, symbols: DataFrame | None = None, few: bool = False
    ) -> DataFrame:
        """Return the bars available to models as of ``run_date``."""
        return self.bars(symbols, HISTORY_START, run_date + timedelta(1), few)

    def features(self, run_date: date, symbols: DataFrame | None = None) -> DataFrame:
        """Build feature rows from the price history as of ``run_date``."""
        return build_features(self.history(run_date, symbols))

    def model_rows(self, run_date: date) -> DataFrame:
        """Return the feature rows as of ``run_date``, split into training and holdout sets."""
        return time_split(self.features(run_date))

    def flag_lines(self, csv_path: str | None = None) -> DataFrame:
        """Read the raw appended sentiment rows from the input table, or from a CSV file or directory."""
        if csv_path:
            return read_sentiment(self.spark, csv_path, multiline=True)
        return self.table("sentiment_rows")

    def flags(self, csv_path: str | None = None) -> DataFrame:
        """Return the sentiment flags, deduplicated by symbol and day."""
        return deduplicate_daily_flags(self.flag_lines(csv_path))

    def page_texts(
        self, fetches: DataFrame | None = None, links: DataFrame | None = None
    ) -> DataFrame:
        """Extract the title and body from each link's latest fetch; ``fetches`` and ``links`` default to all."""
        fetches = self.table("news_pages") if fetches is None else fetches
        return extract_article(get_latest_pages(fetches, links))

    def articles(
        self, fetches: DataFrame | None = None, links: DataFrame | None = None
    ) -> DataFrame:
        """Return the page texts with their keywords and summaries."""
        return summarize_article(
            self.page_texts(fetches, links), self.table("stop_words")
        )

    def polarity(self, texts: DataFrame, **options) -> DataFrame:
        """Compute ``polarity_scores`` for ``texts`` using the lexicon and context words in ``data_dir``."""
        return polarity_scores(
            texts, self.table("lexicon_terms"), self.table("context_words"), **options
        )

    def scored_articles(self, fetches: DataFrame) -> DataFrame:
        """Build rows for the ``scored_articles`` table from ``fetches``."""
        return self.polarity(
            self.articles(fetches), keep=(*PAGE_VERSION, "title", "summary")
        )

    def stories(self) -> DataFrame:
        """Return the news search hits, deduplicated by symbol and link."""
        return deduplicate_stories(self.table("news_hits"))

    def classed(self, df: DataFrame, skip_other_pages: bool = False) -> DataFrame:
        """Join article polarity on ``link``. ``skip_other_pages`` saves work if ``df`` covers only some links."""
        if self._has_stored("scored_articles"):
            return with_polarity(df, self._stored.table("scored_articles").read())
        articles = self.articles(links=df if skip_other_pages else None)
        return with_polarity(df, self.polarity(articles))

    def daily_news(
        self, run_date: date | None = None, days: int = 0, symbol: str | None = None
    ) -> DataFrame:
        """Count stories by symbol, day and polarity, optionally for one ``symbol`` or the last ``days`` plus lookback."""
        stories = (
            self.stories()
            if symbol is None
            else self.stories().filter(F.col("symbol") == symbol)
        )
        if run_date is not None:
            stories = stories.filter(
                F.col("published").between(
                    run_date - timedelta(days + NEWS_DAYS), run_date
                )
            )
        return count_daily_stories(
            self.classed(stories, skip_other_pages=(run_date, symbol) != (None, None))
        )

    def week_scores(
        self,
        run_date: date | None = None,
        days: int = 0,
        weights: ClassWeights = ClassWeights(),
    ) -> DataFrame:
        """Return each day's trailing-week score, where available, optionally for the last ``days`` only."""
        scores = score_trailing_weeks(self.daily_news(run_date, days), weights)
        if run_date is None:
            return scores
        return scores.filter(F.col("day").between(run_date - timedelta(days), run_date))

    def _has_stored(self, name: str) -> bool:
        return self._stored is not None and self._stored.table(name).exists()
