"""Train and apply independent per-symbol boosted-tree models, stored as table rows.

MLlib distributes a single model across a cluster, whereas this workload has many small models. Rows
are partitioned by symbol and each task fits the symbols in its partition. A symbol has one row per
trading day (about 250 a year), so its size is bounded by the date range, not by total data volume.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from closecall.functions.prices import trade_date_window
from closecall.functions.trees import TREES_TYPE, ensemble_prediction
from closecall.operators import boosting, fit_tasks
from closecall.operators.bars import BAR_KEY
from closecall.operators.features import get_carry_forward_overrides
from closecall.operators.picks import get_latest_actuals
from closecall.operators.splits import is_model_eligible, date_array, mark_history_ends
from closecall.session import repartition_evenly
from closecall.settings import QUICK_MODEL, ModelSpec

cloudpickle.register_pickle_by_value(boosting)
cloudpickle.register_pickle_by_value(fit_tasks)

MODEL_SCHEMA = f"""
    symbol string, name string, inputs array<string>, label string,
    n_trees int, max_depth int, max_bins int, step_size double,
    n_train bigint, train_end date, label_min double, label_max double, label_std double,
    train_rmse double, input_gain array<double>, input_constant array<boolean>, trees {TREES_TYPE}"""
_CURVE_SCHEMA = (
    "symbol string, name string, split string, n_rows bigint, rmse array<double>"
)
_WALK_FORWARD_SCHEMA = """
    symbol string, as_of_dates array<date>, n_train bigint, open_price double, close_price double,
    trade_date date, predicted_close double, rmse double"""


def fit_per_series(train_df: DataFrame, *specs: ModelSpec) -> DataFrame:
    """Fit one model per symbol and spec, returning its hyperparameters, inputs, training summary and trees."""
    rows = train_df.select(*BAR_KEY, *_get_required_columns(specs))
    return _apply_per_symbol(rows, fit_tasks.fit_models, specs, MODEL_SCHEMA)


def with_models(
    rows: DataFrame, models: DataFrame, keep: Sequence[str] = ()
) -> tuple[DataFrame, Column]:
    """Join rows to models on symbol and return the joined DataFrame and the prediction expression.

    Model inputs are resolved by name against the columns of ``rows``; evaluation fails if one is missing.
    The model table grows with the number of symbols, so it is sort-merge joined and never broadcast.
    """
    numeric_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    names_sql = ", ".join(map(repr, numeric_columns))
    values_sql = ", ".join(f"double(`{name}`)" for name in numeric_columns)
    position_sql = f"""int(coalesce(nullifzero(array_position(array({names_sql}), input)) - 1,
                                raise_error('the rows to score lack the model input ' || input)))"""
    model_sql = f"""struct(trees, sequence(1, max_depth) AS levels,
                       transform(inputs, input -> {position_sql}) AS positions)"""
    scoring_models = models.selectExpr("symbol", *keep, f"{model_sql} AS model")
    prediction = ensemble_prediction("model", f"array({values_sql})")
    return rows.join(scoring_models.hint("merge"), "symbol"), prediction


def predict(rows: DataFrame, models: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score each row with its symbol's models, adding ``prediction`` and the model columns in ``keep``."""
    joined, prediction = with_models(rows, models, keep)
    return joined.withColumn("prediction", prediction).drop("model")


def compute_error_curves(rows: DataFrame, *specs: ModelSpec) -> DataFrame:
    """Fit on the ``train`` split and return the RMSE after each tree, per symbol, spec and ``split``.

    Every symbol must have training rows, and they must precede its other rows.
    """
    rows = rows.select(*BAR_KEY, "split", *_get_required_columns(specs))
    return _apply_per_symbol(rows, fit_tasks.trace_errors, specs, _CURVE_SCHEMA)


def build_walk_forward_summary(
    features: DataFrame, calendar: Sequence[date], spec: ModelSpec = QUICK_MODEL
) -> DataFrame:
    """Return the latest prices, point forecast and holdout error for each eligible symbol and date."""
    return summarize_histories(
        pack_histories(mark_history_ends(features, calendar), spec), spec
    ).drop("last_date")


def pack_histories(
    marked_features: DataFrame, spec: ModelSpec = QUICK_MODEL
) -> DataFrame:
    """Aggregate feature rows marked with ``as_of_dates`` into one row per symbol.

    ``rows`` holds the model inputs and label for each date, sorted by date. ``requests`` has one entry
    per row that ends an as-of history, with that history's split sizes and forecast inputs. Once stored,
    the result can be reused across fits without grouping or sorting again.
    """
    overrides = get_carry_forward_overrides()
    future_inputs = F.array(*(overrides.get(name, name) for name in spec.inputs)).cast(
        "array<double>"
    )
    request = F.struct(
        *(
            "trade_date",
            "as_of_dates",
            "n_rows",
            "n_train",
            "open_price",
            "close_price",
        ),
        future_inputs.alias("future_inputs"),
    )
    # Build the structs before aggregating so they are collected as bytes rather than field by field.
    rows = repartition_evenly(marked_features, "symbol").select(
        "symbol",
        F.struct("trade_date", *_get_required_columns([spec])).alias("rows"),
        F.when(F.size("as_of_dates") > 0, request).alias("requests"),
    )
    return rows.groupBy("symbol").agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in rows.columns[1:])
    )


def explode_requested_ends(packed: DataFrame) -> DataFrame:
    """Explode packed histories into one row per request, with its dates and split sizes."""
    return packed.select("symbol", F.inline("requests"))


def filter_requests_by_date(packed: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Filter the requests in each packed history to the given as-of ``dates``."""
    return _filter_request_dates(
        packed, lambda _, as_of: F.array_contains(date_array(dates), as_of)
    )


def summarize_histories(packed: DataFrame, spec: ModelSpec = QUICK_MODEL) -> DataFrame:
    """Compute the walk-forward summary for the requests in histories packed for ``spec``.

    Each symbol's history is sent to its task once for all dates. See ``build_walk_forward_summary``.
    """
    eligible = _filter_request_dates(
        packed,
        lambda request, as_of: is_model_eligible(
            request.trade_date, as_of, request.n_train
        ),
    )
    results = _run_arrow_task(
        repartition_evenly(eligible, "symbol"),
        fit_tasks.walk_forward,
        [spec],
        _WALK_FORWARD_SCHEMA,
        packed=True,
    )
    return get_latest_actuals(results).select(
        "symbol",
        F.explode("as_of_dates").alias("as_of"),
        *(
            "n_train",
            "actual_open",
            "actual_close",
            "actual_change",
            "predicted_close",
            "rmse",
        ),
        F.col("trade_date").alias("last_date"),
    )


def plan_model_refresh(
    models: DataFrame, train_df: DataFrame, changed_bars: DataFrame
) -> DataFrame:
    """Return the refresh ``action`` and ``old_n_train`` for each symbol with a model or training rows.

    A model is kept if its training row count is unchanged and none of ``changed_bars``
    (symbol, trade_date) falls on or before the last training date.
    """
    train_stats = train_df.groupBy("symbol").agg(
        F.count("*").alias("n_train"), F.max("trade_date").alias("train_end")
    )
    action = """
        CASE WHEN old_n_train IS NULL THEN 'inserted'
             WHEN n_train IS NULL THEN 'deleted'
             WHEN n_train != old_n_train OR since <= train_end THEN 'refitted'
             ELSE 'kept'
        END"""
    return (
        train_stats.join(
            models.selectExpr("symbol", "n_train AS old_n_train"), "symbol", "full"
        )
        .join(
            changed_bars.groupBy("symbol").agg(F.min("trade_date").alias("since")),
            "symbol",
            "left",
        )
        .selectExpr(
            "symbol", f"{action} AS action", "coalesce(old_n_train, 0) AS old_n_train"
        )
    )


def compute_feature_importance(models: DataFrame) -> DataFrame:
    """Compute and rank each feature's share of its model's total gain (reduction in squared error)."""
    rank_window = Window.partitionBy("symbol").orderBy(F.desc("importance"), "feature")
    return (
        models.selectExpr(
            "symbol",
            "aggregate(input_gain, 0D, (total, gain) -> total + gain) AS total",
            "inline(arrays_zip(inputs, input_constant, input_gain)) AS (feature, is_constant, gain)",
        )
        .selectExpr(
            "symbol",
            "feature",
            "is_constant",
            "zeroifnull(try_divide(gain, total)) AS importance",
        )
        .withColumn("feature_rank", F.row_number().over(rank_window))
    )


def _apply_per_symbol(
    rows: DataFrame, task: fit_tasks.Task, specs: Sequence[ModelSpec], schema_ddl: str
) -> DataFrame:
    """Run ``task`` on each symbol's full history. Rows from the feature windows need no extra shuffle.

    The window that flags each symbol's last row also forces Spark to keep the symbol in one task.
    A repartition alone would not: after a join, AQE may drop it and use a local shuffle read.
    """
    flagged_rows = repartition_evenly(rows, "symbol").withColumn(
        "is_last", F.lead("trade_date").over(trade_date_window()).isNull()
    )
    return _run_arrow_task(
        flagged_rows.sortWithinPartitions(BAR_KEY), task, specs, schema_ddl
    )


def _run_arrow_task(
    rows: DataFrame,
    task: fit_tasks.Task,
    specs: Sequence[ModelSpec],
    schema_ddl: str,
    packed: bool = False,
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    spec_dicts = [asdict(spec) for spec in specs]
    run_partition = partial(
        fit_tasks.run_partition,
        task=task,
        specs=spec_dicts,
        schema=to_arrow_schema(schema),
        packed=packed,
    )
    return rows.mapInArrow(run_partition, schema)


def _filter_request_dates(
    packed: DataFrame, keep: Callable[[Column, Column], Column]
) -> DataFrame:
    """Filter each request's dates by ``keep(request, as_of)`` and drop requests with no dates left."""

    def filter_dates(request: Column) -> Column:
        return request.withField(
            "as_of_dates",
            F.filter(request.as_of_dates, lambda as_of: keep(request, as_of)),
        )

    requests = F.transform("requests", filter_dates)
    return packed.withColumn(
        "requests", F.filter(requests, lambda request: F.size(request.as_of_dates) > 0)
    )


def _get_required_columns(specs: Sequence[ModelSpec]) -> list[str]:
    return list(
        dict.fromkeys(name for spec in specs for name in (*spec.inputs, spec.label))
    )
