"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def compute_once(value: Column) -> Column:
    """Wrap ``value`` so downstream filters reuse its result instead of inlining and recomputing it."""
    return F.explode(F.array(value))


def bind_sql_variable(name: str, value_sql: str, body_sql: str) -> str:
    """Bind ``name`` to ``value_sql`` in ``body_sql``, so lambdas do not re-evaluate it per element."""
    return f"transform(array({value_sql}), {name} -> {body_sql})[0]"
