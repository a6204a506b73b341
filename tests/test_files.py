"""Tests for CSV and JSON exchange formats, schema validation and rejected records. Test data is synthetic."""

import os
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closecall.plans import listing, prices, prices_sql, sentiment
from closecall.sources.folders import Folder
from closecall.sources.price_csv import read_bars
from closecall.sources.sentiment_csv import read_sentiment
from closecall.sources.tables import SchemaMismatchError
from closecall.sources.warehouse import Warehouse
from tests.awkward import HEADER
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    make_feed_row,
    collect_sorted_rows,
    run_sql,
    crash_at_call,
    write_tables,
)


def test_ingest_quarantines_invalid_rows_and_is_idempotent(spark, tmp_path, output):
    feed = [
        make_feed_row(1, "A", "2024-01-02", 10.0),
        make_feed_row(2, "A", "2024-01-02", 11.0),
        make_feed_row(3, "A", "2024-01-03", 12.0),
        make_feed_row(4, "A", "2024-01-03", None),
        make_feed_row(5, "", "2024-01-04", 13.0),
        make_feed_row(6, "A", "2024-02-30", 14.0),
    ]
    data_dir = write_tables(tmp_path, price_bars=feed)
    for _ in range(2):
        assert collect_sorted_rows(
            prices.bars_ingest(spark, data_dir, output=output).select("bar_id")
        ) == [(2,)]
    rejected = (
        Warehouse(spark, output)
        .table("rejected_bars")
        .read()
        .select("bar_id", "reason")
    )
    assert collect_sorted_rows(rejected) == [
        (4, "incomplete"),
        (5, "no_symbol"),
        (6, "bad_date"),
    ]


def test_ingest_raises_on_schema_mismatch(spark, tmp_path):
    feed = make_arrow_table("price_bars", []).drop_columns(["volume", "dividends"])
    pq.write_table(
        feed.append_column("volume", pa.array([], pa.string())),
        tmp_path / "price_bars.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="volume should be bigint but is string; dividends .* absent",
    ):
        prices.bars_ingest(spark, str(tmp_path))


def test_export_overwrites_only_selected_symbol_partitions(spark, awkward_dir, output):
    all_rows = collect_sorted_rows(
        prices.price_history_export(spark, awkward_dir, output=output)
    )
    (file,) = Path(output, "histories", "symbol=B.EA").glob("*.csv")
    header, *lines = file.read_text().splitlines()
    assert header == HEADER and lines == sorted(lines)

    start = date(2024, 4, 1)
    reexported = prices.price_history_export(
        spark, awkward_dir, symbols=["AAA"], start=start, output=output
    )
    assert collect_sorted_rows(reexported) == [
        row for row in all_rows if row[0] == "AAA" and row[1] >= start
    ]
    expected = [row for row in all_rows if row[0] != "AAA" or row[1] >= start]
    assert collect_sorted_rows(read_bars(spark, f"{output}/histories")) == expected


def test_price_load_uses_latest_download_per_symbol(spark, tmp_path, output):
    downloads = {
        "monday/A B.csv": f"{HEADER}\n2024-01-02,1,1,1,1,1,0,0\n",
        "tuesday/A B.csv": f"{HEADER}\r\n2024-01-03 00:00:00+09:00,2,2,2,2,2,0,0\r\n2024-01-04,2,2",
        "tuesday/notes.txt": "none",
    }
    for mtime_offset, (name, text) in enumerate(downloads.items()):
        file = tmp_path / "downloads" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())
        os.utime(file, (1e9 + mtime_offset, 1e9 + mtime_offset))
    bars = prices.price_files_load(
        spark, str(tmp_path), downloads=str(tmp_path / "downloads"), output=output
    )
    assert collect_sorted_rows(bars.select("symbol", "trade_date", "close_price")) == [
        ("A B", date(2024, 1, 3), 2.0)
    ]
    rejected = (
        Warehouse(spark, output).table("rejected_price_lines").read().drop("file_id")
    )
    assert collect_sorted_rows(rejected) == [
        ("A B.csv", 3, "2024-01-04,2,2", "bad_numbers")
    ]


def test_price_load_quarantines_all_invalid_lines(spark, awkward_dir, output):
    prices.price_files_load(spark, awkward_dir, output=output)
    rejected = (
        Warehouse(spark, output)
        .table("rejected_price_lines")
        .read()
        .select("file_id", "line_no")
    )
    expected_sql = (
        f"SELECT file_id, line_no FROM ({prices_sql.FILE_LINES}) WHERE NOT good"
    )
    assert collect_sorted_rows(rejected) == collect_sorted_rows(
        run_sql(awkward_dir, expected_sql)
    )


def test_universe_load_preserves_listing_order_and_reports_skipped_entries(
    spark, tmp_path, output
):
    file = tmp_path / "listing.json"
    file.write_text(
        '{"2": {"ticker":"B"}, "7": {"ticker":7},\n"10": {"ticker":"A"}, "1": {"ticker":"C"}}'
    )
    universe = listing.universe_load(
        spark, str(tmp_path), listing_file=str(file), output=output
    )
    assert collect_sorted_rows(universe.select("list_pos", "symbol")) == [
        (0, "B"),
        (1, "A"),
        (2, "C"),
    ]
    skipped = Warehouse(spark, output).table("skipped_entries").read()
    assert collect_sorted_rows(skipped.select("entry_key", "reason")) == [
        ("7", "no_ticker")
    ]


@pytest.mark.parametrize(("limit", "n_symbols"), [(2, 2), (0, 18), (-1, 18)])
def test_non_positive_limit_returns_all_symbols(spark, awkward_dir, limit, n_symbols):
    top_symbols = listing.universe_top_symbols(spark, awkward_dir, limit=limit)
    assert sorted(row.list_pos for row in top_symbols.collect()) == list(
        range(n_symbols)
    )


def test_sentiment_load_parses_both_date_formats_and_quarantines_invalid_lines(
    spark, tmp_path, output
):
    lines = [
        *("Date,Ticker,Sentiment", "4/15/2024,A,0", "2024-04-15,A,1", "4/5/2024, a,1"),
        *(
            "Date,Ticker,Sentiment",
            "15/4/2024,A,1",
            "4/14/2024,,1",
            "4/13/2024,A,yes",
            "4/12/2024,A",
        ),
    ]
    file = tmp_path / "flags.csv"
    file.write_bytes("\r\n".join(lines).encode())
    flags = sentiment.sentiment_file_load(
        spark, str(tmp_path), sentiment_file=str(file), output=output
    )
    assert collect_sorted_rows(flags) == [
        (" a", date(2024, 4, 5), 1, 1, False),
        ("A", date(2024, 4, 15), 1, 2, True),
    ]
    rejected = Warehouse(spark, output).table("rejected_flag_lines").read().collect()
    reasons = Counter(row.reason for row in rejected)
    assert reasons == {"stray_header": 1, "bad_date": 1, "no_ticker": 1, "bad_flag": 2}


def test_sentiment_load_handles_quoted_multiline_fields(spark, tmp_path):
    file = tmp_path / "flags.csv"
    file.write_text(
        'Date,Ticker,Sentiment\n2024-01-02,"A\nB",1\n"bad\n2024-01-03,GHOST,1\n",C,1\n'
    )
    flags = sentiment.sentiment_file_load(
        spark, str(tmp_path), sentiment_file=str(file)
    )
    assert collect_sorted_rows(flags) == [("A\nB", date(2024, 1, 2), 1, 1, False)]


def test_append_recovers_from_crash_and_preserves_existing_files(
    spark, awkward_dir, output, monkeypatch
):
    def snapshot_files():
        return {
            file: file.read_bytes()
            for file in Path(output, "sentiment_csv").glob("*.csv")
        }

    first = sentiment.sentiment_series_append(
        spark, awkward_dir, symbols=["AAA"], days=3, output=output
    )
    files_before = snapshot_files()
    crash_at_call(monkeypatch, Folder, "rename", 1)
    with pytest.raises(SimulatedCrash):
        sentiment.sentiment_series_append(spark, awkward_dir, days=5, output=output)
    for _ in range(2):
        second = sentiment.sentiment_series_append(
            spark, awkward_dir, days=5, output=output
        )

    assert (first.count(), second.count()) == (
        2,
        18 * 4,
    ) and files_before.items() < snapshot_files().items()
    assert all(
        text.startswith(b"Date,Ticker,Sentiment\n")
        for text in snapshot_files().values()
    )
    expected = first.union(second).selectExpr(
        "string(sentiment_date)", "symbol", "sentiment"
    )
    assert collect_sorted_rows(
        read_sentiment(spark, f"{output}/sentiment_csv")
    ) == collect_sorted_rows(expected)


def test_single_day_sentiment_series_is_empty(spark, awkward_dir):
    assert sentiment.sentiment_series_append(spark, awkward_dir, days=1).isEmpty()
