"""Regression metrics as aggregate expressions, so any number of models can be evaluated in one pass.

Each takes an optional window, in which case the metric is returned on every row of that window.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def rmse(error: Column, window: WindowSpec | None = None) -> Column:
    """Compute the root mean squared error, ignoring nulls."""
    return F.sqrt(_apply_window(F.avg(error * error), window))


def mae(error: Column, window: WindowSpec | None = None) -> Column:
    """Compute the mean absolute error, ignoring nulls."""
    return _apply_window(F.avg(F.abs(error)), window)


def r2(error: Column, label: Column, window: WindowSpec | None = None) -> Column:
    """Compute R-squared (1 - SSE/SST), which can be negative. Return null if the label is constant."""
    sse_ratio = F.try_divide(
        _apply_window(F.avg(error * error), window),
        _apply_window(F.var_pop(label), window),
    )
    return F.when(has_multiple_values(label, window), 1 - sse_ratio)


def has_multiple_values(value: Column, window: WindowSpec | None = None) -> Column:
    """Check for at least two distinct values. Unlike a variance check, this has no rounding error."""
    return _apply_window(F.min(value), window) < _apply_window(F.max(value), window)


def regression_metrics(
    prediction: Column, label: Column, window: WindowSpec | None = None
) -> list[Column]:
    """Return the ``rmse``, ``mae`` and ``r2`` columns, computed over rows with a non-null label."""
    error = prediction - label
    return [
        rmse(error, window).alias("rmse"),
        mae(error, window).alias("mae"),
        r2(error, label, window).alias("r2"),
    ]


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)
