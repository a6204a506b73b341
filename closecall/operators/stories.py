"""Deduplicate search hits into stories (one per symbol and link) and query them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecall.operators.articles import PAGE_VERSION
from closecall.operators.date_ranges import sum_over_date_ranges
from closecall.operators.keyed import skew_join, get_top_n_per_key

STORY_KEY = ["symbol", "link"]


def filter_valid_hits(hits: DataFrame) -> DataFrame:
    """Filter to hits with a non-empty symbol and link."""
    return hits.filter("symbol != '' AND link != ''")


def deduplicate_stories(hits: DataFrame) -> DataFrame:
    """Deduplicate hits by story key, keeping the earliest date and the first hit's outlet and headline."""
    return (
        filter_valid_hits(hits)
        .groupBy(STORY_KEY)
        .agg(
            F.min("published").alias("published"),
            F.min_by("media", "hit_id").alias("media"),
            F.min_by("headline", "hit_id").alias("headline"),
        )
    )


def find_new_or_backdated(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return ``incoming`` stories that are new or predate their ``existing`` record, with its ``old_date``."""
    existing_dates = existing.selectExpr(*STORY_KEY, "published AS old_date")
    return incoming.join(existing_dates, STORY_KEY, "left").filter(
        "old_date IS NULL OR published < old_date"
    )


def get_link_outlets(hits: DataFrame) -> DataFrame:
    """Return each link with the trimmed, lowercased ``outlet`` of its first hit."""
    outlet = "lower(trim(coalesce(min_by(media, hit_id), ''))) AS outlet"
    return hits.filter("link != ''").groupBy("link").agg(F.expr(outlet))


def with_polarity(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Add each link's ``polarity`` and a ``fetched`` flag; unfetched pages default to neutral."""
    return skew_join(df, scores.select("link", "polarity"), "link", "left").withColumns(
        {
            "fetched": F.isnotnull("polarity"),
            "polarity": F.expr("coalesce(polarity, 'neutral')"),
        }
    )


def search_news(stories: DataFrame, requests: DataFrame, page_size: int) -> DataFrame:
    """Return each request's latest ``page_size`` stories (ties broken by link) and total match count.

    At most ``page_size`` stories per day can appear on a page. These are numbered per symbol so that
    each page is a contiguous range of row numbers, which avoids joining a request to all of its matches.
    """
    day_key = ["symbol", "published"]
    dated_stories = stories.filter("published IS NOT NULL")
    daily_counts = dated_stories.groupBy(day_key).agg(F.count("*").alias("n_matches"))
    daily_counts = daily_counts.selectExpr(
        "*", f"least(n_matches, {page_size}) AS n_usable"
    )
    chronological_window = Window.partitionBy("symbol").orderBy(
        "published", F.desc("day_rank")
    )
    numbered_stories = get_top_n_per_key(
        dated_stories, day_key, ["link"], page_size, "day_rank"
    ).withColumn("story_no", F.row_number().over(chronological_window).cast("long"))
    return (
        sum_over_date_ranges(requests, daily_counts, ["n_matches", "n_usable"])
        .filter("n_matches > 0")
        .selectExpr(
            "*", f"explode(sequence(1, int(least(n_matches, {page_size})))) AS hit_rank"
        )
        .selectExpr("*", "n_usable_to_end - hit_rank + 1 AS story_no")
        .join(numbered_stories, ["symbol", "story_no"])
        .select("request_id", "hit_rank", *stories.columns, "n_matches")
    )


def sample_stories(stories: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Take a deterministic, uniform sample of up to ``sample_size`` stories per symbol."""
    sample_hash = F.xxhash64(F.lit(seed), *STORY_KEY)
    return get_top_n_per_key(
        stories.select(STORY_KEY),
        ["symbol"],
        [sample_hash, "link"],
        sample_size,
        "draw_no",
    )


def find_unfetched_links(hits: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return story links with no successful fetch, along with their attempt counts."""
    story_links = (
        deduplicate_stories(hits)
        .groupBy("link")
        .agg(F.count("*").alias("n_symbols"), F.min("published").alias("published"))
    )
    fetch_stats = fetches.groupBy("link").agg(
        F.expr("bool_or(html IS NOT NULL) AS fetched"),
        F.count_distinct("fetch_id").alias("n_attempts"),
        F.max_by("http_status", F.struct(*PAGE_VERSION)).alias("last_status"),
    )
    return (
        story_links.join(fetch_stats, "link", "left")
        .filter("fetched IS NOT TRUE")
        .drop("fetched")
        .fillna(0, ["n_attempts"])
    )


def estimate_news_reach(hits: DataFrame) -> DataFrame:
    """Count hits and estimate distinct links and outlets per symbol, by month and overall (``all``).

    The monthly theta sketches are merged for the total. They are exact up to 4,096 distinct values,
    and a merged sketch is unaffected by row order or duplicates.
    """
    monthly_sketches = (
        filter_valid_hits(hits)
        .filter("published IS NOT NULL")
        .groupBy("symbol", F.trunc("published", "month").alias("month"))
        .agg(
            F.count("*").alias("n_hits"),
            F.theta_sketch_agg("link").alias("links"),
            F.expr("theta_sketch_agg(nullif(media, '')) AS outlets"),
        )
    )
    return (
        monthly_sketches.selectExpr(
            "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period"
        )
        .groupBy("symbol", "period")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            F.theta_sketch_estimate(F.theta_union_agg("links")).alias("approx_links"),
            F.theta_sketch_estimate(F.theta_union_agg("outlets")).alias(
                "approx_outlets"
            ),
        )
    )
