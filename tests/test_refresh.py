"""Check that incrementally refreshed tables match a full rebuild, including after a crash or rerun."""

from datetime import datetime
from pathlib import Path

import pytest

from closecall.plans import (
    articles,
    articles_sql,
    features,
    features_sql,
    prices,
    prices_sql,
    sentiment,
    sentiment_sql,
)
from closecall.plans.market_sql import build_features_sql
from closecall.sources.stored import StoredTable
from closecall.sources.warehouse import Warehouse
from tests.awkward import WORD_TABLES, generate_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    crash_at_call,
    write_tables,
)


@pytest.fixture
def refreshed(spark, awkward_dir, output, monkeypatch):
    """Provide a helper that crashes a job at a given upsert, resumes it, and returns the result of a rerun."""

    def crash_and_rerun(job, crash_at):
        crash_at_call(monkeypatch, StoredTable, "upsert", crash_at)
        with pytest.raises(SimulatedCrash):
            job(spark, awkward_dir, output=output)
        job(spark, awkward_dir, output=output)
        return job(spark, awkward_dir, output=output)

    return crash_and_rerun


@pytest.fixture
def assert_table(spark, awkward_dir, output):
    def assert_matches_sql(table_name, sql):
        expected = run_sql(awkward_dir, sql)
        assert_same_rows(
            Warehouse(spark, output)
            .table(table_name)
            .read()
            .select(expected.column_names),
            expected,
        )

    return assert_matches_sql


def test_bars_refresh_is_idempotent_after_crash(refreshed, assert_table):
    rerun = refreshed(prices.bars_refresh_merge, crash_at=1)
    assert {row.action for row in rerun.collect()} == {"kept", "unchanged"}
    assert_table(
        "bars", f"SELECT * EXCLUDE (action) FROM ({prices_sql.BARS_REFRESH_MERGE})"
    )


def test_features_refresh_is_idempotent_after_crash(refreshed, assert_table):
    assert refreshed(features.features_refresh, crash_at=2).isEmpty()
    assert_table("features", build_features_sql(prices_sql.BARS_REFRESH_MERGE))


@pytest.mark.parametrize("first_job", ["price_features", "features_refresh"])
def test_features_refresh_includes_bars_merged_by_another_job(
    spark, awkward_dir, tmp_path, output, assert_table, first_job
):
    feed_only_dir = write_tables(
        tmp_path / "feed", price_bars=generate_edge_case_tables()["price_bars"]
    )
    getattr(features, first_job)(spark, feed_only_dir, output=output)
    for job in (prices.bars_refresh_merge, features.features_refresh):
        job(spark, awkward_dir, output=output)
    assert_table("features", build_features_sql(prices_sql.BARS_REFRESH_MERGE))


def test_refresh_after_upstream_merge_returns_refreshed_rows_without_rebuild(
    spark, awkward_dir, output
):
    for job in (
        features.price_features,
        prices.bars_refresh_merge,
        features.features_refresh,
    ):
        result = job(spark, awkward_dir, output=output)
    assert_same_rows(result, run_sql(awkward_dir, features_sql.FEATURES_REFRESH))
    assert len(list(Path(output, "features").glob("*_replace_*"))) == 1


def test_sentiment_upsert_is_idempotent_after_crash(refreshed, assert_table):
    rerun = refreshed(sentiment.sentiment_series_upsert, crash_at=1)
    assert {row.action for row in rerun.collect()} == {"kept", "unchanged"}
    upsert_sql = sentiment_sql.SENTIMENT_SERIES_UPSERT
    assert_table(
        "flags", f"SELECT symbol, sentiment_date, sentiment FROM ({upsert_sql})"
    )


def test_articles_are_scored_once(spark, output, refreshed, assert_table):
    rerun = refreshed(articles.article_store_refresh, crash_at=2)
    assert {row.action for row in rerun.collect()} == {"kept"}
    assert_table("scored_articles", articles_sql.ARTICLE_POLARITY)
    scored_ids = [
        row.fetch_id
        for row in spark.read.parquet(f"{output}/scored_articles/*").collect()
    ]
    assert len(scored_ids) == len(set(scored_ids))


@pytest.mark.parametrize("first_id", [1, 9])
def test_late_arriving_page_is_scored_without_overwriting_newer_version(
    spark, tmp_path, output, first_id
):
    fetches = [(first_id, "a", datetime(2024, 4, 5), 200, "good")]
    late_fetches = [
        (2, "a", datetime(2024, 3, 1), 200, "bad"),
        (3, "b", datetime(2024, 3, 1), 200, "bad"),
    ]
    for name, pages in (("before", fetches), ("after", fetches + late_fetches)):
        data_dir = write_tables(tmp_path / name, news_pages=pages, **WORD_TABLES)
        result = articles.article_store_refresh(spark, data_dir, output=output)
    changes = collect_sorted_rows(result.select("link", "polarity", "action"))
    assert changes == [("a", "positive", "kept"), ("b", "negative", "inserted")]
