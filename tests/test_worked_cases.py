"""Report tests with synthetic rows and hand-calculated results. Each covers a tie, a null and a boundary value."""

from datetime import date, datetime

import pytest

from closecall.cli import JOBS
from tests.awkward import WORD_TABLES
from tests.support import collect_sorted_rows, write_tables

NOON = datetime(2024, 2, 1, 12)


def jan(day):
    return date(2024, 1, day)


def bar(bar_id, symbol, day, close, opening=1.0, high=99.0, dividends=0.0, splits=0.0):
    """Build a price bar row. All bars share one fetch timestamp, so the highest bar_id breaks ties."""
    return (
        bar_id,
        symbol,
        f"2024-01-{day:02} 00:00:00",
        opening,
        high,
        0.5,
        close,
        1,
        dividends,
        splits,
        NOON,
    )


def make_hit_row(hit_id, symbol, link, published_date=None):
    return (hit_id, symbol, link, published_date, None, None, NOON)


def listing(*symbols):
    return [
        (i, str(i), f'{{"ticker": "{symbol}"}}') for i, symbol in enumerate(symbols)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: collect_sorted_rows(
        JOBS[job](spark, write_tables(tmp_path, **WORD_TABLES, **tables))
    )


def test_corporate_actions(run):
    feed = [
        bar(1, "A", 2, 0.0, dividends=1.0),
        bar(2, "A", 3, 8.0, dividends=1.0, splits=2.0),
        bar(3, "A", 4, 7.0, dividends=5.0),
        bar(4, "A", 4, 10.0, splits=1.0),
        bar(5, "A", 8, 9.0, dividends=2.5),
    ]
    assert run("corporate_actions", price_bars=feed) == [
        ("A", jan(2), True, False, 1.0, 0.0, None, None, None),
        ("A", jan(3), True, True, 1.0, 2.0, 8.0, None, 1),
        ("A", jan(8), True, False, 2.5, 0.0, -1.0, 0.25, 5),
    ]


def test_bars_quality_report(run):
    feed = [bar(1, "A", 2, 1.0, high=0.5)] * 2 + [
        bar(2, "A", 32, 1.0),
        bar(3, "A", 3, 1.0),
        bar(4, "A", 3, None),
    ]
    feed += [
        bar(5, "A", 9, 1.0, opening=0.0, high=0.4),
        bar(6, "B", 2, 1.0),
        bar(7, None, 2, 1.0),
    ]
    assert run("bars_quality_report", price_bars=feed) == [
        ("A", 6, 1, 1, 1, 1, 2, 1, 1, 7),
        ("B", 1, 0, 0, 0, 0, 1, 0, 0, None),
    ]


def test_bar_restatements(run):
    feed = [
        bar(i, "A", 2, close) for i, close in enumerate([5.0, 7.0, None, 7.0, 5.0])
    ] + [bar(1, "A", 2, 7.0)]
    feed += [bar(10, "A", 3, 5.0), bar(11, "A", 3, 5.0), bar(12, "A", 3, float("nan"))]
    assert run("bar_restatements", price_bars=feed) == [
        ("A", jan(2), 4, 2, 5.0, 5.0, 2.0)
    ]


def test_fetch_backlog(run):
    hits = [
        make_hit_row(1, "A", "failed", jan(5)),
        make_hit_row(2, "a", "failed", jan(3)),
        make_hit_row(3, "", "failed", jan(1)),
    ]
    hits += [make_hit_row(4, "A", "untried"), make_hit_row(5, "A", "blank")]
    pages = [
        (1, "failed", NOON, 500, None),
        *[(2, "failed", NOON, 404, None)] * 2,
        (3, "blank", NOON, 200, ""),
    ]
    assert run("fetch_backlog", news_hits=hits, news_pages=pages) == [
        ("failed", 2, jan(3), 2, 404),
        ("untried", 1, None, 0, None),
    ]


def test_sentiment_runs(run):
    flags = [(2, 1), (3, 0), (3, 1), (4, 0), (5, None), (6, 0)]
    feed = [
        bar(1, "A", 2, 5.0, opening=4.0),
        bar(2, "A", 3, 7.0),
        bar(3, "A", 4, 3.0),
        bar(4, "A", 5, 9.0),
    ]
    sentiment_rows = [(f"1/{day}/2024", "A", flag) for day, flag in flags]
    assert run("sentiment_runs", sentiment_rows=sentiment_rows, price_bars=feed) == [
        ("A", jan(2), jan(3), 1, 2, 2, 3.0),
        ("A", jan(4), jan(4), 0, 1, 1, 2.0),
        ("A", jan(6), jan(6), 0, 1, 0, None),
    ]


# On Jan 2, B and A tie for the buy pick with a signal of 1, and C is the sell pick. Jan 8 has only B; Jan 9 only C.
PICK_FEED = [
    *(bar(i, symbol, 1, 10.0) for i, symbol in enumerate("ABC")),
    bar(3, "A", 2, 8.0, opening=9.0),
    bar(4, "B", 2, 8.0, opening=6.0),
    bar(5, "C", 2, 16.0, opening=14.0),
    bar(6, "A", 3, None),
    bar(7, "B", 8, 12.0),
    bar(8, "C", 9, 4.0),
]


def test_pick_hit_rate(run):
    assert run(
        "pick_hit_rate", price_bars=PICK_FEED, ticker_entries=listing(*"BAC")
    ) == [(jan(1), 3, 3, 2, 3, 2)]


def test_pick_forward_returns(run):
    assert run(
        "pick_forward_returns", price_bars=PICK_FEED, ticker_entries=listing(*"BAC")
    ) == [
        (jan(2), "buy", "B", 8.0, jan(8), 12.0, 0.5, 0.5),
        (jan(2), "sell", "C", 16.0, None, None, None, 0.5),
        (jan(8), "buy", "B", 12.0, None, None, None, None),
        (jan(8), "sell", "B", 12.0, None, None, None, None),
        (jan(9), "buy", "C", 4.0, None, None, None, None),
        (jan(9), "sell", "C", 4.0, None, None, None, None),
    ]


def test_symbol_mentions(run):
    html = "<title>$ABC</title><body>ABC. abc ABC-B -ABC- ABCD ÉABC"
    pages = [
        (1, "x", NOON, 200, "ZZZ"),
        (2, "x", NOON, 200, html),
        (3, "x", NOON, None, None),
    ]
    tables = {
        "news_hits": [make_hit_row(1, "ABC", "x"), make_hit_row(2, None, "x")],
        "ticker_entries": listing("ABC", "ABC-B", "ZZZ"),
    }
    assert run("symbol_mentions", news_pages=pages, **tables) == [
        ("x", "ABC", 1, 2, True),
        ("x", "ABC-B", 0, 1, False),
    ]


def test_sentiment_threshold_sweep(run):
    # Jan 8 is the last day whose one-week lookback includes the Jan 1 articles; they score (1 + 0.25 + 0.25) / 3.
    hits = [
        make_hit_row(1, "A", "good", jan(1)),
        make_hit_row(2, "A", "y", jan(1)),
        make_hit_row(3, "A", "z", jan(1)),
        make_hit_row(4, "A", "undated"),
    ]
    feed = [
        bar(day, "A", day, close)
        for day, close in [(7, 4.0), (8, 4.0), (9, 6.0), (10, 60.0)]
    ]
    pages = [(1, "good", NOON, 200, "good")]
    actual = run(
        "sentiment_threshold_sweep", news_hits=hits, news_pages=pages, price_bars=feed
    )
    assert actual[:16] == [
        (threshold_tenths, 1, 1, 0, 0, 0.5, 0.25) for threshold_tenths in range(-10, 6)
    ]
    assert actual[16:] == [
        (threshold_tenths, 0, 0, 1, 1, None, None) for threshold_tenths in range(6, 11)
    ]
