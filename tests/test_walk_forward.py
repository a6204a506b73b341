"""Tests that walk-forward fits reuse each symbol's packed history without changing the results."""

from datetime import date

from closecall.operators import fit_tasks
from closecall.operators.series_models import (
    filter_requests_by_date,
    pack_histories,
    summarize_histories,
)
from closecall.operators.splits import build_as_of_calendar, mark_history_ends
from closecall.plans import picks
from closecall.session import materialize
from closecall.settings import ModelSpec
from tests.support import collect_sorted_rows


def test_batch_reads_one_row_per_symbol_without_sorting(
    spark, awkward_dir, monkeypatch
):
    batches = []
    monkeypatch.setattr(
        picks,
        "summarize_histories",
        lambda df: batches.append(df) or summarize_histories(df),
    )
    picks.daily_pick_reports(spark, awkward_dir, days=2, symbol_limit=3)
    assert [df.count() for df in batches] == [3, 3]
    plan = (
        summarize_histories(batches[0])._jdf.queryExecution().executedPlan().toString()
    )
    assert "Sort " not in plan and "Window " not in plan


def test_forecasts_are_independent_of_row_order_and_request_batching(
    spark, monkeypatch
):
    spec = ModelSpec(inputs=("open_price", "close_price"))
    calendar = build_as_of_calendar(date(2024, 2, 9), 5)
    key_exprs = [
        "'S' || id % 7 AS symbol",
        "date_add(DATE '2024-01-01', int(id DIV 7)) AS trade_date",
    ]
    features_df = spark.range(7 * 40).selectExpr(
        *key_exprs, "sin(id) AS open_price", "cos(id * id) AS close_price"
    )
    marked_df = mark_history_ends(features_df, calendar)
    expected = collect_sorted_rows(
        summarize_histories(pack_histories(marked_df, spec), spec)
    )

    monkeypatch.setattr(fit_tasks, "_REQUESTS_AT_ONCE", 4)
    packed_df = materialize(
        pack_histories(materialize(marked_df.orderBy("close_price")), spec)
    )
    first_df, second_df = (
        summarize_histories(filter_requests_by_date(packed_df, dates), spec)
        for dates in (calendar[:2], calendar[2:])
    )
    assert (
        len(expected) == 7 * 5
        and collect_sorted_rows(first_df.union(second_df)) == expected
    )
