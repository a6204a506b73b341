"""Streaming jobs over news search hits and page fetches."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.functions.sentiment import COUNT_COLUMNS, sum_polarity_counts
from closecall.operators import articles, news_scores, stories
from closecall.operators.page_matches import HOURS_AFTER, HOURS_BEFORE, match_pages
from closecall.operators.stories import STORY_KEY
from closecall.session import materialize
from closecall.streaming.job import StreamJob


class ArticleScoring(StreamJob):
    """Extract, summarise and score pages as they are fetched, keeping the latest page per link."""

    name = "stream_article_scoring"
    sources = ("news_pages",)

    def update(self, label: str, fetches: DataFrame) -> None:
        self.table("scored_articles").upsert(
            self.market.scored_articles(fetches), label
        )

    def result(self) -> DataFrame:
        scored = self.table("scored_articles").read()
        return scored.select(
            "link", "fetch_id", "title", "summary", "polarity", "compound"
        )


class DailyPolarity(StreamJob):
    """Incrementally maintain daily counts of positive, neutral and negative stories per symbol.

    Each micro-batch adds new stories to the counts and moves backdated stories to their earlier date.
    """

    name = "stream_daily_polarity"
    sources = ("news_hits",)

    @cached_property
    def classes(self) -> DataFrame:
        """Polarity lookup by link. Pages are a static input here, so they are scored once per job start."""
        return materialize(
            self.market.polarity(self.market.articles()).select("link", "polarity")
        )

    def update(self, label: str, hits: DataFrame) -> None:
        self.update_counts(label, hits)

    def update_counts(self, label: str, hits: DataFrame) -> DataFrame:
        """Upsert the stories and daily counts, and return the updated count rows."""
        story_table = self.table("stories")
        count_table = self.table("daily_polarity")
        incoming = stories.deduplicate_stories(
            hits.filter("published IS NOT NULL")
        ).select(*STORY_KEY, "published")
        existing = (
            story_table.read(incoming.select(STORY_KEY))
            if story_table.exists()
            else incoming.limit(0)
        )
        changed_stories = story_table.upsert(
            stories.with_polarity(
                stories.find_new_or_backdated(incoming, existing), self.classes
            ),
            label,
        )

        key_columns = ["symbol", "published"]
        partial_counts = news_scores.compute_count_deltas(changed_stories)
        if count_table.exists():
            partial_counts = partial_counts.unionByName(
                count_table.read(partial_counts.select(key_columns))
            )
        return count_table.upsert(
            partial_counts.groupBy(key_columns).agg(*sum_polarity_counts()), label
        )

    def result(self) -> DataFrame:
        counts = news_scores.with_score(self.table("daily_polarity").read())
        return counts.filter("n_stories > 0").select(
            "symbol", "published", *COUNT_COLUMNS, "score"
        )


class SentimentAlerts(DailyPolarity):
    """Emit an alert when a symbol's one-week score changes band. Late-arriving hits trigger a recompute."""

    name = "stream_sentiment_alerts"

    def update(self, label: str, hits: DataFrame) -> None:
        affected_symbols = self.update_counts(label, hits).select("symbol").distinct()
        alerts = news_scores.detect_band_changes(
            self.table("daily_polarity").read(affected_symbols)
        )
        self.table("sentiment_alerts").upsert(alerts, label, cleared=affected_symbols)

    def result(self) -> DataFrame:
        return self.table("sentiment_alerts").read()


class HitPageMatch(StreamJob):
    """Join each hit to its fetched page. Hits are emitted immediately and updated as pages arrive."""

    name = "stream_hit_page_match"
    sources = ("news_hits", "news_pages")

    def update(self, label: str, hits: DataFrame, fetches: DataFrame) -> None:
        new_hits, new_pages = self.upsert(
            label,
            hits=hits.filter("link != ''")
            .select("hit_id", "symbol", "link", "seen_at")
            .distinct(),
            fetches=articles.downloads(fetches)
            .select("fetch_id", "link", "fetched_at")
            .distinct(),
        )
        lookback, lookahead = (
            F.expr(f"INTERVAL {hours} HOURS") for hours in (HOURS_BEFORE, HOURS_AFTER)
        )

        # A new page affects hits within one join window. Rematching those hits needs pages one window further out.
        affected_ranges = new_pages.select(
            "link", F.col("fetched_at") - lookahead, F.col("fetched_at") + lookback
        )
        hit_ranges = (
            new_hits.selectExpr("link", "seen_at AS first", "seen_at AS last")
            .union(affected_ranges)
            .groupBy("link")
        )
        hit_ranges = materialize(
            hit_ranges.agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )
        fetch_ranges = hit_ranges.withColumns(
            {"first": F.col("first") - lookback, "last": F.col("last") + lookahead}
        )
        matches = match_pages(
            self._within("hits", "seen_at", hit_ranges),
            self._within("fetches", "fetched_at", fetch_ranges),
        )
        self.table("hit_pages").upsert(matches, label)

    def result(self) -> DataFrame:
        return self.table("hit_pages").read()

    def _within(
        self, table_name: str, time_column: str, time_ranges: DataFrame
    ) -> DataFrame:
        """Return stored rows within their link's range. ``time_ranges`` has one (link, first, last) row per link."""
        stored = self.table(table_name).read(
            periods=time_ranges.select("first", "last")
        )
        join_condition = (F.col("link") == F.col("touched")) & F.col(
            time_column
        ).between(F.col("first"), F.col("last"))
        return stored.join(
            time_ranges.withColumnRenamed("link", "touched").hint("merge"),
            join_condition,
            "left_semi",
        )
