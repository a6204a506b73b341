"""Tests for consecutive job runs that share an output directory, with new downloads and different parameters."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from closecall.cli import main
from closecall.operators import splits
from closecall.plans import articles, picks, prices, sentiment, studies
from closecall.settings import RUN_DATE, ClassWeights
from closecall.sources.report_csv import read_report
from closecall.sources.stored import StoredTable
from tests.awkward import HEADER, WORD_TABLES
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_feed_row,
    collect_sorted_rows,
    crash_at_call,
    write_tables,
)

DAYS = [RUN_DATE - timedelta(days_ago) for days_ago in reversed(range(41))]
SEEN_AT = datetime(2024, 4, 20)
FEED = [
    make_feed_row(100 * n + i, symbol, day, 10.0 + i * (n + 2) % 7)
    for n, symbol in enumerate("ABC")
    for i, day in enumerate(DAYS)
] + [make_feed_row(900 + i, "TINY", day, 5.0) for i, day in enumerate(DAYS[:3])]
TABLES = {
    **WORD_TABLES,
    "price_bars": FEED,
    "ticker_entries": [(0, "0", '{"ticker": "B"}'), (1, "1", '{"ticker": "A"}')],
    "news_pages": [(1, "up", SEEN_AT, 200, "good")],
    "news_hits": [
        (i, "A", link, DAYS[-2], None, None, SEEN_AT)
        for i, link in enumerate(["up", "unfetched"])
    ],
    "sentiment_rows": [(str(day), "A", i % 2) for i, day in enumerate(DAYS)],
    "sentiment_requests": [
        (1, "A", DAYS[-5], RUN_DATE),
        (2, "A", None, RUN_DATE),
        (3, "C", DAYS[0], RUN_DATE + timedelta(60)),
        (4, "C", DAYS[0], RUN_DATE + timedelta(61)),
        (5, "A", DAYS[0], DAYS[1]),
        (6, None, DAYS[0], RUN_DATE),
        (7, "A", DAYS[0], None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("daily"), **TABLES)


def write_price_history(downloads_dir, symbol, *bars):
    downloads_dir.mkdir(exist_ok=True)
    lines = [
        f"{day},{open_price},99,0.5,{close},100,0,0" for day, open_price, close in bars
    ]
    (downloads_dir / f"{symbol}.csv").write_text("\n".join([HEADER, *lines]))
    return str(downloads_dir)


def list_part_files(*path):
    return set(Path(*path).rglob("part-*"))


def test_downloads_to_reports_is_idempotent_and_applies_corrections(
    spark, data_dir, tmp_path, output
):
    listing = tmp_path / "listing.json"
    downloads_dir = tmp_path / "downloads"
    listing.write_text(json.dumps({"7": {"ticker": "NEW"}, "3": {"ticker": "C"}}))
    write_price_history(downloads_dir, "NEW", *((day, 1, 3) for day in DAYS[-6:]))

    def run_job(name):
        inputs = [
            "--data",
            data_dir,
            "--listing-file",
            str(listing),
            "--downloads",
            str(downloads_dir),
        ]
        options = [
            "--run-date",
            str(RUN_DATE),
            "--days",
            "1",
            "--output",
            output,
            "--save",
            str(tmp_path / name),
        ]
        main(["downloads_to_reports", *inputs, *options])
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / name)).select(
                "symbol", "n_train", "last_date", "n_fresh"
            )
        )

    expected = [("C", 32, RUN_DATE, 0), ("NEW", 4, RUN_DATE, 6)]
    assert run_job("first") == expected
    report_files = list_part_files(output, "reports")
    assert (
        run_job("again") == expected
        and list_part_files(output, "reports") == report_files
    )

    write_price_history(
        downloads_dir, "C", (RUN_DATE, 1, 77), (RUN_DATE + timedelta(1), 1, 88)
    )
    assert run_job("corrected")[0] == ("C", 32, RUN_DATE, 1)
    assert collect_sorted_rows(
        read_report(spark, f"{output}/reports").select("symbol", "actual_close")
    ) == [("C", 77), ("NEW", 3)]


def test_outlooks_match_walk_forward_summary(spark, data_dir):
    outlooks = picks.symbol_outlook(spark, data_dir).toArrow()
    assert collect_sorted_rows(
        outlooks.select(
            ["request_id", "n_stories", "score", "n_train", "eligible", "gain"]
        )
    ) == [
        (1, 2, 0.625, 32, True, 1.0),
        (2, 0, None, 32, True, 1.0),
        (3, 0, None, 32, True, 1.0),
        (4, 0, None, 32, False, None),
        *((request_id, 0, None, 0, False, None) for request_id in (5, 6, 7)),
    ]
    summary = (
        picks.series_summary(spark, data_dir, symbols=["A", "C"], days=1)
        .drop("as_of")
        .toArrow()
    )
    assert set(
        collect_sorted_rows(outlooks.select(summary.column_names).drop_null())
    ) == set(collect_sorted_rows(summary))
    single_outlook = picks.symbol_outlook(
        spark, data_dir, symbol="A", start=DAYS[-5], end=RUN_DATE
    )
    assert collect_sorted_rows(single_outlook) == [
        (0, *collect_sorted_rows(outlooks)[0][1:])
    ]


def test_weight_sweep_matches_resumed_jobs_with_same_weights(
    spark, data_dir, output, monkeypatch
):
    options = {"days": 2, "weights": picks.WEIGHTINGS["hopeful"], "output": output}
    articles.article_store_refresh(spark, data_dir, output=output)
    crash_at_call(monkeypatch, picks, "write_report", 2)
    with pytest.raises(SimulatedCrash):
        picks.daily_pick_reports_with_news(spark, data_dir, stored=True, **options)
    completed_files = list_part_files(output, "reports")
    report = picks.daily_pick_reports_with_news(spark, data_dir, stored=True, **options)
    assert len(completed_files) == 1 and completed_files < list_part_files(
        output, "reports"
    )

    sweep = picks.class_weight_sweep(spark, data_dir, days=2)
    hopeful_df = sweep.filter("weighting = 'hopeful'")
    common_columns = [name for name in sweep.columns if name in report.columns]
    assert_same_rows(hopeful_df.select(common_columns), report.select(common_columns))
    flags = sentiment.sentiment_series_append(spark, data_dir, **options).select(
        "symbol", "sentiment"
    )
    assert (
        collect_sorted_rows(hopeful_df.select(flags.columns).dropna())
        == collect_sorted_rows(flags)
        == [("A", 1), ("B", 0)]
    )
    rows = sweep.collect()
    predictions = {row[:3]: (row.predicted_buy, row.predicted_sell) for row in rows}
    assert all(
        row.pick_changed == (predictions[row[:3]] != predictions["default", *row[1:3]])
        for row in rows
    )
    assert {(row.weighting, row.score) for row in rows if row.symbol == "A"} == {
        *(("default", 0.625), ("plain", 0.5), ("cautious", 0.625), ("hopeful", 1.0))
    }


def test_features_are_built_once_for_all_batches(spark, data_dir, monkeypatch):
    plans, summarize = [], picks.summarize_histories

    def summarize_spy(marked):
        plans.append(marked._jdf.queryExecution().analyzed().toString())
        return summarize(marked)

    monkeypatch.setattr(picks, "summarize_histories", summarize_spy)
    crash_at_call(monkeypatch, splits, "mark_history_ends", 2)
    assert (
        picks.daily_pick_reports(spark, data_dir, days=12, instalments=8).count() == 16
    )
    assert len(plans) == 8 and not any("Window" in plan for plan in plans)


def test_study_uses_isolated_histories_and_ignores_future_bars(
    spark, data_dir, tmp_path, output
):
    prices.price_history_export(spark, data_dir, output=output)
    exported = list_part_files(output, "histories")
    run_date = DAYS[30]
    study = studies.sentiment_model_run(
        spark, data_dir, run_date=run_date, output=output
    )
    assert list_part_files(output, "histories") == exported and not any(
        ".csv" in file for file in study.inputFiles()
    )

    as_of_dir = write_tables(
        tmp_path / "known",
        **TABLES | {"price_bars": [r for r in FEED if r[2][:10] <= str(run_date)]},
    )
    assert not study.isEmpty()
    assert_same_rows(
        study, studies.sentiment_model_run(spark, as_of_dir, run_date=run_date)
    )


def test_explicit_symbols_and_single_window(spark, data_dir):
    assert collect_sorted_rows(
        studies.news_to_forecast(spark, data_dir, symbols=["C"]).select("symbol")
    ) == [("C",)]
    window = {"symbol": "A", "start": date(2024, 4, 15), "end": date(2024, 4, 15)}
    assert (
        sentiment.window_sentiment(
            spark, data_dir, weights=ClassWeights(2, 1, 0), **window
        )
        .first()
        .score
        == 1.5
    )
    with pytest.raises(ValueError, match="a symbol, a start and an end"):
        sentiment.window_sentiment(spark, data_dir, symbol="A")


def test_redo_appends_new_flags_even_after_crash(spark, data_dir, output, monkeypatch):
    sentiment.sentiment_series_append(spark, data_dir, days=2, output=output)
    crash_at_call(monkeypatch, StoredTable, "replace", 1, once_done=True)
    with pytest.raises(SimulatedCrash):
        sentiment.sentiment_series_append(
            spark, data_dir, days=2, redo=True, output=output
        )
    sentiment.sentiment_series_append(spark, data_dir, days=2, output=output)
    assert spark.read.csv(f"{output}/sentiment_csv", header=True).count() == 4
