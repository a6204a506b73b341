"""Compare sketches, samples and fitted class weights with exact results."""

from datetime import date, datetime

import numpy as np
import pytest

from closecall.operators import news_returns, stories
from closecall.plans import (
    articles,
    articles_sql,
    features,
    features_sql,
    sentiment,
    sentiment_sql,
)
from closecall.settings import ClassWeights
from closecall.sources.warehouse import Warehouse
from tests.support import make_arrow_table, collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(values, estimate, quantile):
    assert np.isclose(values, estimate, rtol=0, atol=1e-9).any()
    assert (values < estimate - 1e-9).mean() <= quantile + 0.002
    assert (values <= estimate + 1e-9).mean() >= quantile - 0.002


def test_bin_edges_approximate_quantiles(spark, data_dir):
    train = run_sql(
        data_dir, f"FROM ({features_sql.TRAIN_HOLDOUT_SETS}) WHERE split = 'train'"
    )
    edges = features.feature_bin_edges(spark, data_dir).collect()
    assert len(edges) == 9 * 63 and {row.n_rows for row in edges} == {train.num_rows}
    for row in edges:
        assert_near_quantile(train[row.feature].to_numpy(), row.edge, row.edge_no / 64)


def test_frequent_terms_have_full_recall_and_bounded_count_error(spark, data_dir):
    exact_counts = dict(
        collect_sorted_rows(run_sql(data_dir, articles_sql.CORPUS_TERM_COUNTS))
    )
    total = sum(exact_counts.values())
    estimates = articles.approx_frequent_terms(spark, data_dir).collect()
    assert {row.term for row in estimates} >= {
        term for term, n in exact_counts.items() if n >= 0.001 * total
    }
    for row in estimates:
        assert row.n_tokens == total and exact_counts[row.term] >= 0.0005 * total
        assert abs(row.approx_n - exact_counts[row.term]) <= 0.0005 * total


def test_news_reach_is_exact_at_low_cardinality(spark, data_dir):
    sql = """SELECT symbol, period, count(*), count(DISTINCT link), count(DISTINCT nullif(media, ''))
             FROM (SELECT *, unnest([strftime(published, '%Y-%m'), 'all']) AS period FROM news_hits)
             WHERE symbol <> '' AND link <> '' AND published IS NOT NULL GROUP BY ALL"""
    assert collect_sorted_rows(
        articles.approx_news_reach(spark, data_dir)
    ) == collect_sorted_rows(run_sql(data_dir, sql))


def test_high_cardinality_news_reach_is_within_tolerance_and_ignores_duplicates(spark):
    rows = [
        (n, "A", f"link{n}", date(2024, 1, 1), None, None, datetime(2024, 1, 1))
        for n in range(30_000)
    ]
    hits = spark.createDataFrame(make_arrow_table("news_hits", rows))
    without_duplicates, with_duplicates = (
        collect_sorted_rows(
            stories.estimate_news_reach(df).select("approx_links", "approx_outlets")
        )
        for df in (hits.coalesce(1), hits.union(hits).repartition(7))
    )
    assert (
        without_duplicates
        == with_duplicates
        == [(pytest.approx(30_000, rel=0.05), 0)] * 2
    )


def test_sampled_score_matches_stored_sample(spark, awkward_dir, output):
    estimates = sentiment.sampled_sentiment(
        spark, awkward_dir, sample_size=25, output=output
    ).toPandas()
    classified = run_sql(awkward_dir, sentiment_sql.CLASSIFIED_STORIES).to_pandas()
    sample = (
        Warehouse(spark, output)
        .table("sampled_stories")
        .read()
        .toPandas()
        .merge(classified)
    )
    story_counts = classified.groupby("symbol").size()
    estimates = estimates.sort_values("symbol")
    assert (
        story_counts.min() < 25 < story_counts.max()
        and not sample.duplicated(["symbol", "link"]).any()
    )
    assert list(estimates.n_stories) == list(story_counts)
    assert list(estimates.n_sampled) == list(story_counts.clip(upper=25))
    assert list(estimates.approx_score) == pytest.approx(
        list(sample.groupby("symbol").weight.mean())
    )


def test_sampling_is_uniform_and_ignores_row_order(spark):
    stories_df = spark.range(4000).selectExpr(
        "string(id div 10) AS symbol", "string(id % 10) AS link"
    )
    sample = stories.sample_stories(stories_df, 5, seed=0)
    assert all(
        160 <= n <= 240 for _, n in collect_sorted_rows(sample.groupBy("link").count())
    )
    assert collect_sorted_rows(sample) == collect_sorted_rows(
        stories.sample_stories(stories_df.repartition(3), 5, seed=0)
    )


def test_fitted_weights_equal_least_squares(spark, data_dir):
    pairs = run_sql(data_dir, sentiment_sql.SCORE_RETURN_PAIRS).to_pandas()
    shares = pairs[["n_pos", "n_neu", "n_neg"]].div(pairs.n_stories, axis=0)
    fit = sentiment.sentiment_weight_fit(spark, data_dir).toPandas()
    assert list(fit.polarity) == ["positive", "neutral", "negative"] and set(
        fit.n_pairs
    ) == {len(pairs)}
    np.testing.assert_allclose(
        fit.weight, np.linalg.lstsq(shares, pairs.next_return)[0], rtol=1e-9
    )
    np.testing.assert_allclose(fit.mean_share, shares.mean())


def test_weights_are_null_when_class_shares_are_collinear(spark):
    rows = [(n, 3 * n, 7 - n, n / 10) for n in range(1, 7)]
    pairs = spark.createDataFrame(
        rows, "n_pos long, n_neu long, n_neg long, next_return double"
    )
    assert [row.weight for row in news_returns.fit_class_weights(pairs).collect()] == [
        None
    ] * 3


def test_window_sentiment_applies_custom_class_weights(spark, awkward_dir):
    scores = sentiment.window_sentiment(
        spark, awkward_dir, weights=ClassWeights(2, 0, -3)
    )
    rows = scores.where("n_stories > 0").collect()
    assert rows and all(
        row.score == (2 * row.n_pos - 3 * row.n_neg) / row.n_stories for row in rows
    )
