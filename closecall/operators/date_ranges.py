"""Aggregate per-symbol daily measures over date ranges without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sum_over_date_ranges(
    requests: DataFrame, daily_measures: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum each measure per symbol from ``start_date`` to ``end_date``, inclusive.

    ``requests`` must have distinct rows, and ``daily_measures`` is keyed by ``symbol`` and ``published``.
    Each total is the difference of two cumulative sums, so any range costs two lookups.
    ``<measure>_to_end`` is the cumulative sum at ``end_date``. Null or reversed bounds produce zeros.
    """
    endpoints = requests.selectExpr(
        "*",
        """inline_outer(if(start_date <= end_date,
                           array(struct(end_date AS day, 1 AS sign),
                                 struct(date_sub(start_date, 1) AS day, -1 AS sign)),
                           NULL))""",
    )
    timeline = (
        daily_measures.selectExpr("symbol", "published AS day", *measures)
        .unionByName(endpoints.select("symbol", "day"), allowMissingColumns=True)
        .dropna(subset=["symbol", "day"])
        .groupBy("symbol", "day")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    cumulative_window = Window.partitionBy("symbol").orderBy("day")
    running_totals = timeline.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in measures}
    )
    return (
        endpoints.join(running_totals, ["symbol", "day"], "left")
        .groupBy(requests.columns)
        .agg(
            *(
                F.expr(f"coalesce(sum(sign * {name}), 0) AS {name}")
                for name in measures
            ),
            *(
                F.expr(f"coalesce(sum(if(sign > 0, {name}, 0)), 0) AS {name}_to_end")
                for name in measures
            ),
        )
    )
