import pytest
from pyspark.sql import functions as F

from closecall.sources.stored import MAX_UPSERTS, TableLayout, StoredTable
from tests.support import collect_sorted_rows


@pytest.fixture
def rows(spark):
    def make_df(*values):
        values_sql = ", ".join(map(repr, values))
        return spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS made(k, version, value)"
        ).coalesce(1)

    return make_df


def test_upsert_replaces_all_rows_per_key_and_preserves_earlier_snapshots(
    spark, output, rows
):
    table = StoredTable(spark, output, TableLayout(("k",)))
    snapshot_df = table.replace(
        rows(("a", 0, 1), ("a", 0, 2), ("b", 0, 3), ("c", 0, 4))
    )
    cleared_keys_df = rows(("a", 0, 0), ("b", 0, 0)).select("k")
    table.upsert(rows(("a", 0, 5), ("d", 0, 6), ("d", 0, 7)), cleared=cleared_keys_df)
    expected = [("a", 0, 5), ("c", 0, 4), ("d", 0, 6), ("d", 0, 7)]
    assert (
        collect_sorted_rows(StoredTable(spark, output, TableLayout(("k",))).read())
        == expected
    )
    assert collect_sorted_rows(
        table.read(rows(("b", 0, 0), ("c", 0, 0)).select("k"))
    ) == [("c", 0, 4)]
    table.compact()
    assert collect_sorted_rows(table.read()) == expected
    assert len({file.split("/")[-2] for file in table.read().inputFiles()}) == 1
    assert collect_sorted_rows(table.keys_upserted_after(0)) == [("a",), ("b",), ("d",)]
    table.replace(rows(("z", 0, 0)))
    assert table.keys_upserted_after(0) is None
    assert (
        collect_sorted_rows(table.read()) == [("z", 0, 0)] and snapshot_df.count() == 4
    )


def test_upsert_keeps_highest_version_and_tombstones_survive_compaction(
    spark, output, rows
):
    table = StoredTable(
        spark, output, TableLayout(("k",), version=("version",), time="k")
    )
    table.upsert(rows(("a", 5, 1), ("a", 4, 2), ("b", 1, 3)))
    assert collect_sorted_rows(table.read()) == [("a", 5, 1), ("b", 1, 3)]
    table.upsert(rows(("a", 3, 4)), cleared=rows(("b", 7, 0)).drop("value"))
    table.compact()
    table.upsert(rows(("a", 2, 5), ("b", 6, 6), ("c", 1, 7)))
    assert collect_sorted_rows(table.read()) == [("a", 5, 1), ("c", 1, 7)]


def test_labelled_write_is_idempotent(spark, output, rows):
    table = StoredTable(spark, output)
    table.upsert(rows(("a", 0, 1)), "batch-0")
    table.upsert(rows(("a", 0, 1)), "batch-1")
    table.compact()
    assert collect_sorted_rows(
        StoredTable(spark, output).upsert(rows(("x", 0, 9)), "batch-1")
    ) == [("a", 0, 1)]
    assert (
        collect_sorted_rows(table.read()) == [("a", 0, 1)] * 2
        and table.last_write().label == "batch-1"
    )
    with pytest.raises(ValueError):
        table.upsert(rows(("a", 0, 1)), "../elsewhere")


def test_read_ignores_uncommitted_writes(spark, output, rows):
    table = StoredTable(spark, output, TableLayout(("k",)))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(("a", 0, 1)))
    with pytest.raises(Exception, match="task lost"):
        table.upsert(
            spark.range(4).filter(F.assert_true(F.col("id") < 3, "task lost").isNull()),
            "retried",
        )
    no_marker_writer = rows(("a", 0, 2)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(f"{output}/00000001_upsert_retried_0123abcd")
    assert collect_sorted_rows(table.read()) == [("a", 0, 1)]
    table.upsert(rows(("a", 0, 3)), "retried")
    assert collect_sorted_rows(table.read()) == [("a", 0, 3)]


@pytest.mark.parametrize("partitioning", [{"time": "day"}, {"bucket": "day"}])
def test_small_batches_neither_read_nor_rewrite_untouched_partitions(
    spark, output, partitioning
):
    def make_monthly_df(start, end, value):
        dates_df = spark.range(start, end, numPartitions=1).selectExpr(
            "add_months(DATE '2020-01-01', id) AS day"
        )
        return dates_df.withColumn("value", F.lit(value))

    layout = TableLayout(("day",), **partitioning)
    table = StoredTable(spark, output, layout)
    table.replace(make_monthly_df(0, 24, -1))
    table.compact()
    initial_folders = set(table.live_folders())
    table.upsert(
        make_monthly_df(0, 0, 0), cleared=make_monthly_df(0, 1, 0).select("day")
    )
    for batch_id in range(MAX_UPSERTS + 1):
        table.upsert(make_monthly_df(23, 24, batch_id), f"batch-{batch_id}")

    table = StoredTable(spark, output, layout)
    assert (
        len(initial_folders) > 20
        and len(initial_folders - set(table.live_folders())) == 2
    )
    updated_df = table.read(
        make_monthly_df(0, 1, 0).union(make_monthly_df(23, 24, 0)).select("day")
    )
    assert not any(
        f"{folder}/" in file
        for folder in initial_folders
        for file in updated_df.inputFiles()
    )
    assert collect_sorted_rows(updated_df) == collect_sorted_rows(
        make_monthly_df(23, 24, MAX_UPSERTS)
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        make_monthly_df(1, 23, -1).union(updated_df)
    )
    assert table.read(make_monthly_df(30, 31, 0).select("day")).isEmpty()
