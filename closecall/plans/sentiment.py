"""Jobs that compute sentiment scores and daily flags from classified stories, and evaluate the scores."""

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecall.functions.sentiment import COUNT_COLUMNS
from closecall.operators import flags, keyed, news_returns, news_scores, stories, terms
from closecall.operators.flags import FLAG_KEY
from closecall.operators.news_scores import Lookback
from closecall.plans.market import MarketData
from closecall.session import materialize
from closecall.settings import REPORT_DAYS, RUN_DATE, SERIES_DAYS, ClassWeights
from closecall.sources.sentiment_csv import append_sentiment
from closecall.sources.warehouse import Warehouse


def window_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    symbol: str | None = None,
    start: date | None = None,
    end: date | None = None,
    weights: ClassWeights = ClassWeights(),
) -> DataFrame:
    """Compute a sentiment score from raw article pages for each requested symbol and date window.

    Pass ``symbol``, ``start`` and ``end`` (inclusive) for a single request; otherwise the requests table is used.
    """
    market = MarketData(spark, data_dir)
    return news_scores.score_windows(
        market.daily_news(symbol=symbol), market.requests(symbol, start, end), weights
    )


def first_page_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    page_size: int = 10,
    weights: ClassWeights = ClassWeights(),
) -> DataFrame:
    """Score each request using only the first page of search results that a reader would see."""
    market = MarketData(spark, data_dir)
    requests = market.table("sentiment_requests")
    first_page = stories.search_news(market.stories(), requests, page_size)
    classified_stories = market.classed(materialize(first_page), skip_other_pages=True)
    return news_scores.score_requests(classified_stories, requests, weights)


def sentiment_series_append(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: list[str] | None = None,
    run_date: date = RUN_DATE,
    days: int = SERIES_DAYS,
    weights: ClassWeights = ClassWeights(),
    redo: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Build daily 0/1 sentiment flags for ``symbols`` (default: all listed) and append them to the CSV.

    Each day's window extends from that day to the run date, so the flags have look-ahead bias.
    Restarting the same run resumes it without appending duplicate lines. With ``redo``, the flags
    are recomputed and appended again.
    """
    market = MarketData(spark, data_dir)
    warehouse = Warehouse(spark, output)
    run_name = flag_run_name(run_date, days, symbols, weights)
    table = warehouse.table("flag_run", run_name)
    if redo or not table.exists():
        series = _build_series(
            market, market.chosen(symbols), run_date, days, "expanding", weights
        )
        table.replace(series.select(*FLAG_KEY, "n_stories", "score", "sentiment"))
    version = table.last_write().number
    append_sentiment(
        table.read(),
        warehouse.path("sentiment_csv"),
        f"{run_name}-{version}" if version else run_name,
    )
    return table.read()


def sentiment_file_load(
    spark: SparkSession,
    data_dir: str,
    *,
    sentiment_file: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the appended flags, deduplicate by symbol and day, and quarantine malformed lines.

    Lines are read from the CSV file or folder ``sentiment_file``, defaulting to the ``sentiment_rows`` table.
    """
    lines = MarketData(spark, data_dir).flag_lines(sentiment_file)
    Warehouse(spark, output).table("rejected_flag_lines").replace(
        flags.rejected_flag_lines(lines)
    )
    return flags.deduplicate_daily_flags(lines)


def sentiment_series_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = REPORT_DAYS,
    weights: ClassWeights = ClassWeights(),
    output: str | None = None,
) -> DataFrame:
    """Recompute the latest flags and upsert them into the stored series, keyed by symbol and day.

    If ``output`` has no flags table, it is initialized from the appended lines.
    """
    market = MarketData(spark, data_dir)
    table = Warehouse(spark, output).table("flags")
    columns = [*FLAG_KEY, "sentiment"]
    stored_flags = (
        table.read()
        if table.exists()
        else table.replace(market.flags().select(columns))
    )
    series = _build_series(
        market, market.universe(), run_date, days, "expanding", weights
    )
    actions = materialize(
        keyed.classify_upsert_actions(
            stored_flags, series.select(columns), FLAG_KEY, ["sentiment"]
        )
    )
    table.upsert(keyed.filter_changed_rows(actions))
    merged_flags = keyed.union_retained_rows(actions, stored_flags, FLAG_KEY)
    return merged_flags.selectExpr(*columns, "old.sentiment AS old_sentiment", "action")


def trailing_sentiment_series(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = SERIES_DAYS,
    weights: ClassWeights = ClassWeights(),
) -> DataFrame:
    """Build daily scores and flags over a trailing one-week window to avoid look-ahead bias."""
    market = MarketData(spark, data_dir)
    series = _build_series(
        market, market.universe(), run_date, days, "trailing", weights
    )
    return series.select(*FLAG_KEY, *COUNT_COLUMNS, "score", "sentiment")


def sentiment_lookahead_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = SERIES_DAYS,
) -> DataFrame:
    """Measure look-ahead bias by comparing flags built from future news with point-in-time flags."""
    market = MarketData(spark, data_dir)
    return news_scores.audit_lookahead_bias(
        market.daily_news(run_date, days), market.universe(), run_date, days
    )


def polarity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's share of positive, neutral and negative news, and the effect of failed downloads."""
    market = MarketData(spark, data_dir)
    return news_scores.compute_class_shares(market.classed(market.stories()))


def media_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare news outlets by volume, sentiment and failed downloads. Each link counts once."""
    market = MarketData(spark, data_dir)
    link_outlets = stories.get_link_outlets(market.table("news_hits"))
    outlet_sentiment = news_scores.aggregate_sentiment_by(
        market.classed(link_outlets), "outlet"
    )
    return outlet_sentiment.selectExpr(
        "outlet", "n_stories AS n_links", "n_failed", *COUNT_COLUMNS, "score"
    )


def sentiment_driver_terms(
    spark: SparkSession, data_dir: str, *, n_terms: int = 5
) -> DataFrame:
    """Return the positive and negative lexicon terms that contribute most to each symbol's sentiment."""
    market = MarketData(spark, data_dir)
    lexicon = market.table("lexicon_terms")
    return terms.get_top_valence_terms(
        market.stories(), market.articles(), lexicon, n_terms
    )


def sampled_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_size: int = 100,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Estimate each symbol's score from a stored sample of its stories, scoring only the sampled pages."""
    market = MarketData(spark, data_dir)
    sampled_stories = stories.sample_stories(market.stories(), sample_size, seed)
    stored_sample = (
        Warehouse(spark, output).table("sampled_stories").replace(sampled_stories)
    )
    estimates = news_scores.aggregate_sentiment_by(
        market.classed(stored_sample, skip_other_pages=True), "symbol"
    ).selectExpr("symbol", "n_stories AS n_sampled", "score AS approx_score")
    return (
        market.stories()
        .groupBy("symbol")
        .agg(F.count("*").alias("n_stories"))
        .join(estimates, "symbol")
    )


def sentiment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored flags into runs of consecutive days with equal sentiment, with each run's price change."""
    market = MarketData(spark, data_dir)
    return flags.summarize_flag_runs(market.flags(), market.bars())


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-symbol correlation between the trailing week's sentiment score and the next return."""
    return news_returns.compute_return_correlation(
        _build_score_return_pairs(MarketData(spark, data_dir))
    )


def sentiment_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well each positive-sentiment threshold predicts a next-day price increase."""
    return news_returns.sweep_thresholds(
        _build_score_return_pairs(MarketData(spark, data_dir))
    )


def sentiment_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three class weights to returns, as an alternative to the manually chosen defaults."""
    return news_returns.fit_class_weights(
        _build_score_return_pairs(MarketData(spark, data_dir))
    )


def flag_run_name(
    run_date: date, days: int, symbols: list[str] | None, weights: ClassWeights
) -> str:
    """Return a folder name that identifies a run by the parameters that affect its flags."""
    base_name = f"{run_date}-{days}-{'listed' if symbols is None else _digest(sorted(set(symbols)))}"
    return (
        base_name
        if weights == ClassWeights()
        else f"{base_name}-{_digest(list(map(float, weights)))}"
    )


def _build_series(
    market: MarketData,
    symbols: DataFrame,
    run_date: date,
    days: int,
    mode: Lookback,
    weights: ClassWeights,
) -> DataFrame:
    daily_news = market.daily_news(run_date, days)
    return news_scores.build_sentiment_series(
        daily_news, symbols, run_date, days, mode, weights
    )


def _build_score_return_pairs(market: MarketData) -> DataFrame:
    return news_returns.build_score_return_pairs(market.bars(), market.week_scores())


def _digest(values: list) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]
