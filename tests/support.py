"""Helpers for building input tables and comparing results."""

import importlib.util
import itertools
import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from closecall.cli import JOBS
from closecall.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of input table ``name``."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``data_dir`` as Parquet, leaving unspecified tables empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def get_reference_sql(job: str) -> str | None:
    """Return the reference SQL for a job, or None if it has none."""
    module = f"{JOBS[job].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job.upper(), None
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, comparing float columns last so rounding noise does not affect the order."""
    table = _as_arrow(result)
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point noise."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    for got, wanted in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"
    assert actual.num_rows == expected.num_rows


def make_feed_row(
    bar_id: int, symbol: str, day: object, close: float | None, open_price: float = 1.0
) -> tuple:
    """Build a price feed row whose fetch timestamp increases with ``bar_id``."""
    fetched_at = datetime(2024, 5, 1) + timedelta(seconds=bar_id)
    return (
        bar_id,
        symbol,
        f"{day} 00:00:00-05:00",
        open_price,
        99.0,
        0.5,
        close,
        100,
        0.0,
        0.0,
        fetched_at,
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_at_call(
    monkeypatch, target: object, name: str, call_number: int, once_done: bool = False
) -> None:
    """Raise SimulatedCrash before the given call (1-based) to ``target.name``, or after it if ``once_done``."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def crashing_wrapper(*args, **kwargs):
        if not once_done and next(call_counter) == call_number:
            raise SimulatedCrash
        result = original(*args, **kwargs)
        if once_done and next(call_counter) == call_number:
            raise SimulatedCrash
        return result

    monkeypatch.setattr(target, name, crashing_wrapper)


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return got == wanted
