"""Check file and task counts when reading and writing many per-symbol CSV files."""

from pathlib import Path

import pytest

from closecall import session
from closecall.sources.price_csv import HISTORY_FIELDS, read_bars, write_bars
from tests.support import assert_same_rows

N_SYMBOLS = 60


@pytest.fixture(scope="module")
def bars(spark):
    numeric_exprs = [
        f"{dtype}(id / 7) AS {name}"
        for name, dtype in HISTORY_FIELDS.values()
        if dtype != "date"
    ]
    key_exprs = [
        f"'S' || id % {N_SYMBOLS} AS symbol",
        "date_add(DATE '2024-01-01', int(id)) AS trade_date",
    ]
    return session.materialize(
        spark.range(3 * N_SYMBOLS).selectExpr(*key_exprs, *numeric_exprs)
    )


def test_writes_one_file_per_symbol_and_reads_many_files_per_task(spark, bars, output):
    write_bars(bars, output)
    assert len(list(Path(output).glob("symbol=*/*"))) == N_SYMBOLS
    with session.setting(spark, "spark.sql.files.maxPartitionBytes", "4m"):
        loaded_bars = read_bars(spark, output)
        assert (
            loaded_bars.rdd.getNumPartitions()
            <= 3 * spark.sparkContext.defaultParallelism
        )
        assert_same_rows(loaded_bars, bars)


def test_large_input_is_written_with_multiple_tasks_per_core(
    spark, bars, output, monkeypatch
):
    monkeypatch.setattr(session, "_SMALL_TASK_BYTES", 0)
    write_bars(bars, output)
    files = list(Path(output).glob("symbol=*/*.csv"))
    assert len(files) == N_SYMBOLS
    assert (
        len({file.name.split("-")[1] for file in files})
        > 2 * spark.sparkContext.defaultParallelism
    )
