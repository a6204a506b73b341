"""Jobs on news pages and search hits: text extraction, summaries, polarity, term counts and coverage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecall.operators import articles, keyed, news_scores, stories, terms, universe
from closecall.operators.full_polarity import extend_lexicon, full_polarity_scores
from closecall.operators.main_text import detect_main_text
from closecall.plans.market import MarketData
from closecall.sources.warehouse import Warehouse

FIRST_LOAD_END = datetime(2024, 4, 1)

_FETCH_KEY = ["link", "fetch_id"]


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and main text of each link's latest page."""
    return (
        MarketData(spark, data_dir)
        .page_texts()
        .select("link", "fetch_id", "title", "body_text")
    )


def main_text_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from pages of any layout, removing untagged boilerplate such as ads and menus."""
    return detect_main_text(
        articles.get_latest_pages(MarketData(spark, data_dir).table("news_pages"))
    )


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each article's ten most frequent terms, excluding stop words."""
    return (
        MarketData(spark, data_dir)
        .articles()
        .selectExpr("link", "posexplode_outer(keywords) AS (position, keyword)")
        .filter("position IS NOT NULL")
        .selectExpr("link", "position + 1 AS term_rank", "keyword.*")
    )


def article_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's five highest-ranked sentences as the summary used for polarity scoring."""
    return (
        MarketData(spark, data_dir).articles().select("link", "n_sentences", "summary")
    )


def article_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each summary with the lexicon and context rules, and classify its polarity."""
    market = MarketData(spark, data_dir)
    return market.polarity(market.articles())


def full_rule_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each summary with the full rule set, including emoticons, phrases and idioms."""
    market = MarketData(spark, data_dir)
    lookup_tables = market.table("lexicon_terms"), market.table("context_words")
    return full_polarity_scores(market.articles(), *lookup_tables)


def blog_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each blog post, removing ads and teasers between paragraphs."""
    return detect_main_text(
        articles.get_latest_pages(MarketData(spark, data_dir).table("blog_pages"))
    )


def blog_post_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each blog post's entire main text with the full rule set and the idiom and emoticon table."""
    market = MarketData(spark, data_dir)
    lexicon = extend_lexicon(market.table("lexicon_terms"), market.table("idiom_terms"))
    return full_polarity_scores(
        blog_post_text(spark, data_dir),
        lexicon,
        market.table("context_words"),
        "main_text",
    )


def article_records(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the article table with each story's date, outlet, title, text, summary and keywords."""
    market = MarketData(spark, data_dir)
    records = articles.build_article_table(market.stories(), market.articles())
    return Warehouse(spark, output).table("articles").replace(records)


def article_store_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_end: datetime = FIRST_LOAD_END,
    output: str | None = None,
) -> DataFrame:
    """Incrementally score and upsert pages fetched or delivered since the last run, and report the changes.

    If ``output`` has no scored articles yet, pages fetched before ``first_load_end`` (UTC) are loaded
    first. A page is new if it is missing from the log of processed fetches, regardless of arrival order.
    """
    market = MarketData(spark, data_dir)
    warehouse = Warehouse(spark, output)
    scored_table = warehouse.table("scored_articles")
    fetch_log = warehouse.table("read_fetches")
    fetches = market.table("news_pages")

    def load_batch(candidates: DataFrame) -> None:
        """Log the unprocessed candidates, then score them. A shared batch label makes both writes idempotent."""
        batch_label = f"load-{scored_table.last_write().number + 1 if scored_table.exists() else 0}"
        unprocessed_keys = candidates.select(_FETCH_KEY).distinct()
        if fetch_log.exists():
            unprocessed_keys = unprocessed_keys.join(
                fetch_log.read(), _FETCH_KEY, "left_anti"
            )
        pages = fetches.join(
            fetch_log.upsert(unprocessed_keys, batch_label), _FETCH_KEY, "left_semi"
        )
        scored_table.upsert(market.scored_articles(pages), batch_label)

    if not scored_table.exists():
        load_batch(fetches.filter(f"fetched_at < TIMESTAMP_NTZ '{first_load_end}'"))
    previous_snapshot = scored_table.read()
    has_incomplete_batch = fetch_log.labels().keys() > scored_table.labels().keys()
    if has_incomplete_batch:
        load_batch(fetches)
    load_batch(fetches)
    report_columns = ["link", "fetch_id", "polarity", "compound"]
    actions = keyed.classify_upsert_actions(
        previous_snapshot.select(report_columns),
        scored_table.read().select(report_columns),
        ["link"],
        ["fetch_id"],
    )
    return actions.selectExpr(
        *report_columns,
        "old.polarity AS old_polarity",
        "if(action = 'unchanged', 'kept', action) AS action",
    )


def news_search(
    spark: SparkSession, data_dir: str, *, page_size: int = 10
) -> DataFrame:
    """Return the first page of stories, newest first, for each symbol and date-range request."""
    market = MarketData(spark, data_dir)
    results = stories.search_news(
        market.stories(), market.table("sentiment_requests"), page_size
    )
    return results.select(
        "request_id", "hit_rank", "link", "published", "headline", "n_matches"
    )


def symbol_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag articles with the listed symbols they mention, to find news that the searches missed."""
    market = MarketData(spark, data_dir)
    listed_symbols = universe.filter_valid_entries(market.table("ticker_entries"))
    return terms.count_ticker_mentions(
        market.page_texts(), listed_symbols, market.table("news_hits")
    )


def summary_top_terms(
    spark: SparkSession, data_dir: str, *, n_terms: int = 50
) -> DataFrame:
    """Count the most frequent terms in each symbol's summaries for its word cloud."""
    market = MarketData(spark, data_dir)
    return terms.compute_term_frequencies(
        market.stories(), market.articles(), market.table("stop_words"), n_terms
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Estimate the most frequent terms across the corpus for a market-wide word cloud."""
    market = MarketData(spark, data_dir)
    return terms.find_frequent_terms(
        market.page_texts(), market.table("stop_words"), min_share
    )


def headline_polarity_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often headline and summary polarity agree, to assess whether page downloads are needed."""
    market = MarketData(spark, data_dir)
    hits = market.table("news_hits").filter("headline IS NOT NULL")
    headlines = keyed.get_top_n_per_key(hits, ["link"], ["hit_id"], 1, "hit_no").select(
        "link", "headline"
    )
    texts = (
        market.articles()
        .join(headlines, "link")
        .selectExpr(
            "link", "stack(2, 'summary', summary, 'headline', headline) AS (part, text)"
        )
    )
    polarity_pairs = (
        market.polarity(texts, text="text", key=("link", "part"))
        .groupBy("link")
        .pivot("part", ["summary", "headline"])
        .agg(F.first("polarity"))
        .toDF("link", "summary_polarity", "headline_polarity")
    )
    return news_scores.compute_class_agreement(
        polarity_pairs, "summary_polarity", "headline_polarity"
    )


def fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links to retry: those that default to neutral because no fetch has succeeded."""
    market = MarketData(spark, data_dir)
    return stories.find_unfetched_links(
        market.table("news_hits"), market.table("news_pages")
    )


def approx_news_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct article and outlet counts per symbol, by month and overall."""
    return stories.estimate_news_reach(MarketData(spark, data_dir).table("news_hits"))
