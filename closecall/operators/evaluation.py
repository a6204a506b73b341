"""Model evaluation: baseline comparisons, model selection, and feature and error profiling."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecall.functions import metrics
from closecall.functions.prices import baseline_delta
from closecall.operators.bars import BAR_KEY
from closecall.operators.series_models import (
    compute_error_curves,
    fit_per_series,
    predict,
)
from closecall.operators.splits import holdout_split, train_size, train_split
from closecall.settings import ModelSpec

BASELINES = ("moving_avg", "lag_close")

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def compute_baseline_errors(holdout: DataFrame) -> DataFrame:
    """Compute per-symbol error metrics for the moving-average and previous-close baselines."""
    error = F.col("error")
    return (
        holdout.unpivot(
            ["symbol", "close_price"], list(BASELINES), "baseline", "prediction"
        )
        .withColumn("error", baseline_delta(F.col("prediction"), F.col("close_price")))
        .groupBy("symbol", "baseline")
        .agg(
            F.count("*").alias("n_holdout"),
            metrics.rmse(error).alias("rmse"),
            metrics.mae(error).alias("mae"),
            F.round(metrics.r2(error, F.col("close_price")), 9).alias("r2"),
        )
    )


def compute_baseline_error_percentiles(
    features: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute yearly percentiles of the moving average's absolute error relative to the close."""
    close = F.col("close_price")
    relative_error = F.abs(baseline_delta(F.col("moving_avg"), close)) / close
    return (
        features.filter(close > 0)
        .groupBy(F.year("trade_date").alias("trade_year"))
        .agg(
            F.count("*").alias("n_rows"),
            _quantiles(
                relative_error, [percentile / 100 for percentile in percentiles]
            ).alias("errors"),
        )
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(percentiles)), "errors")).alias(
                "pct", "rel_error"
            ),
        )
        .select("trade_year", "pct", "n_rows", "rel_error")
    )


def compute_bin_edges(
    df: DataFrame, input_cols: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute the inner edges of ``n_bins`` equal-frequency bins for each feature in one pass."""
    probabilities = [edge / n_bins for edge in range(1, n_bins)]
    quantile_exprs = (
        _quantiles(F.col(name).cast("double"), probabilities).alias(name)
        for name in input_cols
    )
    return (
        df.agg(F.count("*").alias("n_rows"), *quantile_exprs)
        .unpivot("n_rows", list(input_cols), "feature", "edges")
        .selectExpr("feature", "n_rows", "posexplode(edges) AS (position, edge)")
        .selectExpr("feature", "position + 1 AS edge_no", "n_rows", "edge")
    )


def with_overall_metrics(
    scored: DataFrame, label_col: str = "close_price"
) -> DataFrame:
    """Add dataset-wide regression metrics to every row."""
    overall_metrics = scored.agg(
        F.struct(*metrics.regression_metrics(F.col("prediction"), F.col(label_col)))
    )
    return scored.withColumn("overall", overall_metrics.scalar()).select(
        *scored.columns, "overall.*"
    )


def compute_one_step_errors(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Predict the next close on the holdout set, with per-symbol model and no-change baseline RMSE."""
    scored = predict(holdout_split(df), fit_per_series(train_split(df), spec))
    symbol_window = Window.partitionBy("symbol")
    return scored.select(
        *BAR_KEY,
        "close_price",
        "next_close",
        metrics.rmse(F.expr("close_price - next_close"), symbol_window).alias(
            "naive_rmse"
        ),
        "prediction",
        metrics.rmse(F.expr("prediction - next_close"), symbol_window).alias("rmse"),
    )


def run_sentiment_ablation(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Compare holdout predictions for ``spec`` with and without the ``sentiment`` feature."""
    specs = replace(spec, name="without"), replace(
        spec, name="with", inputs=(*spec.inputs, "sentiment")
    )
    models = fit_per_series(train_split(df), *specs).selectExpr(
        "*", "name = 'with' AND NOT element_at(input_constant, -1) AS flag_varies"
    )
    scored = predict(holdout_split(df), models, keep=["name", "flag_varies"])
    symbol_window = Window.partitionBy("symbol")
    prediction_exprs, rmse_exprs = [], {}
    for name in ("without", "with"):
        prediction_exprs.append(
            F.expr(
                f"max(prediction) FILTER (WHERE name = '{name}') AS prediction_{name}"
            )
        )
        rmse_exprs[f"rmse_{name}"] = metrics.rmse(
            F.expr(f"prediction_{name} - close_price"), symbol_window
        )
    return (
        scored.groupBy(*BAR_KEY, "close_price", "sentiment")
        .agg(F.bool_or("flag_varies").alias("flag_varies"), *prediction_exprs)
        .withColumns(rmse_exprs)
    )


def choose_preset(df: DataFrame, presets: Sequence[ModelSpec]) -> DataFrame:
    """Select the best preset per symbol, validating on the latest 20% of the training rows.

    Holdout RMSE is reported but not used for selection. Ties go to the earlier preset.
    """
    n_fit = train_size(F.col("n_train"))
    is_validation = (F.col("split") == "train") & (F.col("row_no") > n_fit)
    split_df = df.filter(n_fit >= 1).withColumn(
        "split", F.when(is_validation, "valid").otherwise(F.col("split"))
    )
    preset_order = F.array_position(
        F.lit([preset.name for preset in presets]), F.col("preset")
    )
    return (
        compute_error_curves(split_df, *presets)
        .withColumn("rmse", F.element_at("rmse", -1))
        .groupBy("symbol", F.col("name").alias("preset"))
        .agg(
            _metric_for_split("n_rows", "train").alias("n_fit"),
            _metric_for_split("n_rows", "valid").alias("n_valid"),
            _metric_for_split("rmse", "train").alias("fit_rmse"),
            _metric_for_split("rmse", "valid").alias("valid_rmse"),
            _metric_for_split("rmse", "holdout").alias("holdout_rmse"),
        )
        .withColumn("chosen", _is_first_per_symbol("valid_rmse", preset_order))
    )


def compute_staged_errors(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Compute per-symbol training and holdout RMSE after each tree, and flag the lowest holdout RMSE."""
    return (
        compute_error_curves(df.filter("n_train >= 1"), spec)
        .groupBy("symbol")
        .agg(
            _metric_for_split("n_rows", "train").alias("n_train"),
            _metric_for_split("n_rows", "holdout").alias("n_holdout"),
            _metric_for_split("rmse", "train").alias("train_rmse"),
            _metric_for_split("rmse", "holdout").alias("holdout_rmse"),
        )
        .selectExpr(
            "*",
            "posexplode(arrays_zip(train_rmse, holdout_rmse)) AS (position, errors)",
        )
        .selectExpr(
            "symbol", "position + 1 AS n_trees", "n_train", "n_holdout", "errors.*"
        )
        .withColumn("is_best", _is_first_per_symbol("holdout_rmse", "n_trees"))
    )


def _quantiles(value: Column, probabilities: Sequence[float]) -> Column:
    probability_array = F.expr(
        f"array({', '.join(f'{probability}D' for probability in probabilities)})"
    )
    return F.percentile_approx(value, probability_array, _QUANTILE_ACCURACY)


def _metric_for_split(metric: str, split: str) -> Column:
    return F.expr(f"max({metric}) FILTER (WHERE split = '{split}')")


def _is_first_per_symbol(*order_by: Column | str) -> Column:
    return F.row_number().over(Window.partitionBy("symbol").orderBy(*order_by)) == 1
