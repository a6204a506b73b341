"""Evaluation and tuning of the news score as a predictor of the next return."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.functions.metrics import has_multiple_values
from closecall.functions.prices import trade_date_window
from closecall.functions.sentiment import (
    POLARITY_COUNT_COLUMNS,
    COUNT_COLUMNS,
    polarity_ratio,
)
from closecall.operators.bars import BAR_KEY

_SINGULARITY_TOLERANCE = 1e-14


def build_score_return_pairs(bars: DataFrame, week_scores: DataFrame) -> DataFrame:
    """Pair each bar's ``next_return`` with its trailing-week counts and score, dropping bars without news."""
    return (
        bars.withColumn("next_close", F.lead("close_price").over(trade_date_window()))
        .filter("close_price > 0 AND next_close IS NOT NULL")
        .selectExpr(*BAR_KEY, "next_close / close_price - 1 AS next_return")
        .join(week_scores.withColumnRenamed("day", "trade_date"), BAR_KEY)
    )


def compute_return_correlation(pairs: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of score and return per symbol; null if either is constant."""
    pearson = F.expr(
        "try_divide(covar_pop(score, next_return), stddev_pop(score) * stddev_pop(next_return))"
    )
    is_defined = has_multiple_values(F.col("score")) & has_multiple_values(
        F.col("next_return")
    )
    return pairs.groupBy("symbol").agg(
        F.count("*").alias("n_pairs"),
        F.expr("count_if(next_return > 0) AS n_up"),
        F.when(is_defined, F.round(pearson, 9)).alias("correlation"),
    )


def sweep_thresholds(pairs: DataFrame) -> DataFrame:
    """Measure how well the flag predicts a positive return at thresholds from -1 to 1 in steps of 0.1.

    Pairs are pre-aggregated into 21 score bands, and each threshold sums the bands at or above it.
    """
    bands = pairs.groupBy(F.expr("floor(score * 10)").alias("tenths")).agg(
        F.expr("count_if(next_return > 0) AS n_up"),
        F.expr("count_if(next_return <= 0) AS n_other"),
        F.sum("next_return").alias("returns"),
    )

    def sum_bands(measure: str, comparison: str, zero: str = "0L") -> str:
        matching_bands = (
            f"filter(bands, band -> band.tenths {comparison} threshold_tenths)"
        )
        return f"aggregate({matching_bands}, {zero}, (so_far, band) -> so_far + band.{measure})"

    return (
        bands.selectExpr("collect_list(struct(*)) AS bands")
        .selectExpr("bands", "explode(sequence(-10, 10)) AS threshold_tenths")
        .selectExpr(
            "threshold_tenths",
            f"{sum_bands('n_up', '>=')} AS n_flagged_up",
            f"{sum_bands('n_other', '>=')} AS n_flagged_other",
            f"{sum_bands('n_up', '<')} AS n_unflagged_up",
            f"{sum_bands('n_other', '<')} AS n_unflagged_other",
            f"{sum_bands('returns', '>=', '0D')} AS returns",
        )
        .selectExpr(
            "* EXCEPT (returns)",
            "try_divide(n_flagged_up, n_flagged_up + n_flagged_other) AS hit_rate",
            "try_divide(returns, n_flagged_up + n_flagged_other) AS mean_return",
        )
    )


def fit_class_weights(pairs: DataFrame) -> DataFrame:
    """Regress the return on the three class shares; weights are null if there is no unique solution.

    A single aggregation builds the least-squares normal equations, solved with Cramer's rule. Singularity
    is checked on the integer counts, which have the same rank as the shares and sum without rounding error.
    """
    classes = range(len(COUNT_COLUMNS))
    index_pairs = [(i, j) for i in classes for j in classes]
    sums = pairs.withColumns(
        {f"share_{i}": polarity_ratio(F.col(COUNT_COLUMNS[i])) for i in classes}
    ).selectExpr(
        "count(*) AS n_pairs",
        *(f"avg(share_{i}) AS mean_{i}" for i in classes),
        *(f"sum(share_{i} * next_return) AS target_{i}" for i in classes),
        *(f"sum(share_{i} * share_{j}) AS shares_{i}{j}" for i, j in index_pairs),
        *(
            f"sum(double({COUNT_COLUMNS[i]}) * {COUNT_COLUMNS[j]}) AS counts_{i}{j}"
            for i, j in index_pairs
        ),
    )
    shares = [[f"shares_{i}{j}" for j in classes] for i in classes]
    counts = [[f"counts_{i}{j}" for j in classes] for i in classes]
    target = [f"target_{i}" for i in classes]
    is_nonsingular = f"{_determinant(counts)} > {_SINGULARITY_TOLERANCE} * counts_00 * counts_11 * counts_22"
    solutions = (
        f"try_divide({_determinant([*shares[:i], target, *shares[i + 1 :]])}, {_determinant(shares)})"
        for i in classes
    )
    stack_args = ", ".join(
        f"'{polarity}', if({is_nonsingular}, {solution}, NULL), mean_{i}"
        for i, (polarity, solution) in enumerate(zip(POLARITY_COUNT_COLUMNS, solutions))
    )
    return sums.selectExpr(
        f"stack(3, {stack_args}) AS (polarity, weight, mean_share)", "n_pairs"
    )


def _determinant(matrix: Sequence[Sequence[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return (
        f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g})"
        f" + {c} * ({d} * {h} - {e} * {g}))"
    )
