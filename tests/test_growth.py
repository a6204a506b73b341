"""Check that task count, not task size, scales with the input, and that fanned-out rows are not broadcast."""

import re

import pytest

from closecall import session
from closecall.cli import JOBS
from closecall.operators import picks, pooled_model
from closecall.settings import ModelSpec
from closecall.sources.stored import TableLayout, StoredTable
from closecall.streaming.news import HitPageMatch
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)


@pytest.fixture
def small_portions(monkeypatch):
    """Treat every input as large and return the target partition size in bytes."""
    monkeypatch.setattr(session, "_SMALL_TASK_BYTES", 0)
    monkeypatch.setattr(session, "_PORTION_BYTES", 16, raising=False)
    return 16


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(df):
    return list(
        map(
            int,
            re.findall(
                r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", get_physical_plan(df)
            ),
        )
    )


def get_feed_size_bytes(spark, data_dir):
    return session.estimate_input_bytes(
        spark.read.parquet(f"{data_dir}/price_bars.parquet")
    )


def test_fit_task_count_scales_with_feed_size(spark, awkward_dir, small_portions):
    partition_counts = get_shuffle_partition_counts(
        JOBS["series_summary"](spark, awkward_dir)
    )
    assert (
        partition_counts[0] >= get_feed_size_bytes(spark, awkward_dir) // small_portions
        and partition_counts[0] not in partition_counts[1:]
    )


def test_class_weight_sweep_does_not_broadcast_daily_counts(
    spark, awkward_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        picks, "materialize", lambda df: plans.append(get_physical_plan(df)) or df
    )
    JOBS["class_weight_sweep"](spark, awkward_dir)
    assert len(re.findall(r"SortMergeJoin \[symbol#\d+, as_of#\d+\]", plans[0])) == 2


def test_version_ranking_partition_count_scales_with_table_size(
    spark, output, small_portions
):
    table = StoredTable(spark, output, TableLayout(("id",), version=("version",)))
    for version in (2, 1):
        table.upsert(spark.range(0, 5, 1, 1).selectExpr("id", f"{version} AS version"))
    latest_df = table.read(spark.range(3))
    assert get_shuffle_partition_counts(latest_df) == [
        session.estimate_input_bytes(latest_df) // (4 * small_portions)
    ]
    assert not re.search("WindowGroupLimit .* Partial", get_physical_plan(latest_df))
    assert collect_sorted_rows(latest_df) == [(0, 2), (1, 2), (2, 2)]


def test_pooled_model_repartitions_large_input_without_losing_rows(
    spark, small_portions, monkeypatch
):
    train = session.materialize(
        spark.range(0, 500, 1, 1).selectExpr("id AS volume", "id / 2 AS close_price")
    )
    monkeypatch.setattr(pooled_model.Pipeline, "fit", lambda _, df: df)
    fit_input = pooled_model.fit_gbt(train, ModelSpec(inputs=("volume",)))
    assert max(fit_input.rdd.glom().map(len).collect()) < 100
    assert collect_sorted_rows(fit_input) == collect_sorted_rows(train)


def test_hit_page_match_avoids_row_fanout(spark, awkward_dir, output, monkeypatch):
    job = HitPageMatch(spark, awkward_dir, output=output)
    plans = []
    monkeypatch.setattr(
        job.table("hit_pages"),
        "upsert",
        lambda df, label: plans.append(get_physical_plan(df)),
    )
    job.update("first", *map(job.market.table, job.sources))
    generators = re.findall(r"Generate .*", plans[0])
    assert generators and all(
        "stack(2, fetched_at" in generator for generator in generators
    )


def test_quality_report_partition_count_scales_with_feed_size(
    spark, awkward_dir, small_portions, monkeypatch
):
    monkeypatch.setattr(
        session, "_PORTION_BYTES", get_feed_size_bytes(spark, awkward_dir) // 20
    )
    report = JOBS["bars_quality_report"](spark, awkward_dir)
    assert get_shuffle_partition_counts(report) == [20, 20]
    assert_same_rows(
        report, run_sql(awkward_dir, get_reference_sql("bars_quality_report"))
    )
