import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from closecall.functions import sentiment
from closecall.operators.picks import PICK_FLAGS, with_pick_flags
from closecall.plans import features_sql, market_sql, picks, picks_sql
from closecall.session import setting
from closecall.sources.price_csv import read_bars
from closecall.sources.report_csv import (
    REPORT_COLUMNS,
    REPORT_FIELDS,
    read_report,
    write_report,
)
from closecall.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_feed_row,
    collect_sorted_rows,
    run_sql,
    crash_at_call,
    write_tables,
)


def read_reports_by_date(output, subdir="reports"):
    files = sorted(Path(output, subdir).glob("as_of=*/*.csv"))
    by_date = {file.parent.name.removeprefix("as_of="): file for file in files}
    assert len(by_date) == len(files)
    return by_date


def test_predicted_picks_break_ties_by_listing_order_and_actual_picks_keep_ties(spark):
    rows = [
        (1, "B", 0, 3.0, 1.0),
        (1, "A", 1, 3.0, 2.0),
        (1, "D", 2, -1.0, 2.0),
        (1, "C", 3, -1.0, -4.0),
    ]
    schema = (
        "as_of int, symbol string, entry_no long, signal double, actual_change double"
    )
    report = with_pick_flags(
        spark.createDataFrame([*rows, (2, "LONE", 9, -5.0, 0.0)], schema)
    )
    assert collect_sorted_rows(report.select("symbol", *PICK_FLAGS)) == [
        ("A", 0, 0, 1, 0),
        ("B", 1, 0, 0, 0),
        ("C", 0, 0, 0, 1),
        ("D", 0, 1, 1, 0),
        ("LONE", 1, 1, 1, 1),
    ]


def test_sentiment_score_flag_and_gain_at_thresholds(spark):
    cases = [
        (0, 0, 0, None, 0, 1.0, 1.0),
        (0, 0, 10, -1.0, 0, 0.5, 1.5),
        (0, 10, 0, 0.25, 0, 0.5, 1.5),
        (4, 4, 2, 0.3, 0, 1.0, 1.0),
        (6, 4, 0, 0.7, 1, 1.5, 0.5),
        (7, 2, 1, 0.65, 0, 1.0, 1.0),
    ]
    counts = spark.createDataFrame(
        [case[:3] for case in cases], "n_pos long, n_neu long, n_neg long"
    )
    score = sentiment.sentiment_score()
    gains = [sentiment.sentiment_gain(F.lit(delta), score) for delta in (0.0, -0.1)]
    assert (
        collect_sorted_rows(
            counts.select("*", score, sentiment.sentiment_flag(score), *gains)
        )
        == cases
    )


def test_picks_with_news_write_reports_and_side_outputs(spark, awkward_dir, output):
    report = picks.daily_pick_reports_with_news(spark, awkward_dir, output=output)
    summary = picks.series_summary(spark, awkward_dir).drop("n_train")
    assert_same_rows(report.select(summary.columns), summary)
    scores = run_sql(
        awkward_dir,
        f"SELECT as_of, symbol, score FROM ({picks_sql.BASELINE_PICK_REPORTS})",
    )
    assert_same_rows(report.select(scores.column_names), scores)
    assert_same_rows(
        read_report(spark, f"{output}/reports"), report.drop("score", "gain")
    )

    listing = run_sql(
        awkward_dir, f"FROM ({market_sql.UNIVERSE}) ORDER BY list_pos"
    ).to_pandas()
    files = read_reports_by_date(output)
    assert len(files) == 22
    for as_of, rows in listing.merge(report.toPandas()).groupby("as_of"):
        header, *lines = csv.reader(
            files[str(as_of)].read_text(encoding="utf-8").splitlines()
        )
        assert header == list(REPORT_FIELDS) and [line[0] for line in lines] == list(
            rows.symbol
        )
        assert list(rows.signal) == list(
            (rows.predicted_close - rows.actual_close) * rows.gain
        )
        assert list(rows.index[rows.predicted_buy == 1]) == [rows.signal.idxmax()]
        assert list(rows.index[rows.predicted_sell == 1]) == [rows.signal.idxmin()]
        assert list(rows.actual_buy) == list(
            rows.actual_change == rows.actual_change.max()
        )
        assert list(rows.actual_sell) == list(
            rows.actual_change == rows.actual_change.min()
        )
    assert {row.gain for row in report.collect()} == {0.5, 1.0, 1.5}

    ineligible_sql = f"SELECT as_of, symbol FROM ({features_sql.WALK_FORWARD_SPLITS}) WHERE NOT eligible"
    unmodelled = Warehouse(spark, output).table("unmodelled_symbols").read()
    assert_same_rows(
        unmodelled.select("as_of", "symbol"), run_sql(awkward_dir, ineligible_sql)
    )
    assert {row.reason for row in unmodelled.collect()} == {
        "no_history",
        "too_short",
        "stale",
    }
    exported_symbols = {
        row.symbol for row in read_bars(spark, f"{output}/histories").collect()
    }
    assert exported_symbols == set(listing.symbol) - {"NOBARS"}


def test_resumed_run_reprocesses_only_incomplete_dates(
    spark, awkward_dir, output, monkeypatch
):
    def run_reports(days=6, **options):
        return picks.daily_pick_reports(
            spark, awkward_dir, days=days, symbol_limit=3, **options
        )

    crash_at_call(monkeypatch, picks, "write_report", 2)
    with pytest.raises(SimulatedCrash):
        run_reports(output=output)
    files_before = read_reports_by_date(output)
    assert list(files_before) == ["2024-04-11", "2024-04-12"]

    resumed = run_reports(output=output)
    files_after = read_reports_by_date(output)
    assert files_before.items() < files_after.items() and len(files_after) == 4
    assert_same_rows(resumed, run_reports())
    assert {row.symbol for row in resumed.collect()} == {"_X", "FLAT", "ÉCU"}
    assert resumed.where("signal != predicted_close - actual_close").isEmpty()

    run_reports(output=output)
    assert read_reports_by_date(output) == files_after

    # A backfill overwrites only its own date partition, and later bars do not affect that report.
    day = date(2024, 4, 12)
    backfilled = run_reports(run_date=day, days=1, output=output)
    assert [
        as_of
        for as_of, file in read_reports_by_date(output).items()
        if files_after[as_of] != file
    ] == [str(day)]
    assert_same_rows(backfilled, resumed.where(F.col("as_of") == day))


def test_report_part_files_preserve_listing_order(spark, output):
    measure_exprs = (f"0 AS {name}" for name in REPORT_COLUMNS[1:])
    key_exprs = [
        "DATE '2024-04-16' AS as_of",
        "-id AS entry_no",
        "string(id) AS symbol",
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        write_report(
            spark.range(100).selectExpr(*key_exprs, *measure_exprs),
            output,
            in_parts=True,
        )
    part_files = sorted(Path(output).glob("*/*.csv"))
    symbols = [
        int(line["Stock"])
        for file in part_files
        for line in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(part_files) > 1 and symbols == list(reversed(range(100)))


def test_rejects_date_range_without_weekdays(spark, awkward_dir):
    with pytest.raises(ValueError, match="no weekday"):
        picks.daily_pick_reports(spark, awkward_dir, run_date=date(2024, 4, 14), days=2)


def test_baseline_reports_use_standard_report_format(spark, awkward_dir, output):
    report = picks.baseline_pick_reports(spark, awkward_dir, days=2, output=output)
    written = read_report(spark, f"{output}/baseline_reports").drop("rmse")
    assert_same_rows(written, report.select(written.columns))
    assert list(read_reports_by_date(output, "baseline_reports")) == [
        "2024-04-15",
        "2024-04-16",
    ]


def test_published_pick_returns_match_hand_computed_values(spark, tmp_path, output):
    # Reports and prices are synthetic. C has no bar within six days, and no bars follow the second report date.
    reports = {
        "2024-03-01": [
            "A,1,1,10,1,1,1,0,0,0,0",
            "B,1,1,20,1,-1,0,1,0,1,0",
            "C,1,1,5,1,0,0,0,1,0,0",
        ],
        "2024-03-20": ["A,1,1,10,1,1,1,1,1,1,0"],
    }
    for day, lines in reports.items():
        partition_dir = Path(output, "reports", f"as_of={day}")
        partition_dir.mkdir(parents=True)
        (partition_dir / "report.csv").write_text(
            "\n".join([",".join(REPORT_FIELDS), *lines])
        )
    closes = [
        ("A", "03-04", 99.0),
        ("A", "03-07", 15.0),
        ("B", "03-04", 15.0),
        ("C", "03-08", 50.0),
    ]
    feed = [
        make_feed_row(i, symbol, f"2024-{day}", close)
        for i, (symbol, day, close) in enumerate(closes)
    ]
    returns = picks.report_pick_returns(
        spark, write_tables(tmp_path, price_bars=feed), output=output
    )
    assert collect_sorted_rows(returns) == [
        (date(2024, 3, 1), "buy", "A", False, 0.5, 0.125),
        (date(2024, 3, 1), "sell", "B", True, 0.25, 0.125),
        (date(2024, 3, 20), "buy", "A", True, None, None),
        (date(2024, 3, 20), "sell", "A", True, None, None),
    ]
