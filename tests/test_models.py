"""Check per-symbol and pooled models against per-symbol reference fits and on holdout data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from closecall.operators.boosting import fit_ensembles
from closecall.operators.features import build_features
from closecall.operators.pooled_model import fit_gbt
from closecall.operators.series_models import fit_per_series, predict
from closecall.plans import features_sql, market_sql, picks, sentiment_sql, studies
from closecall.plans.features import sentiment_features
from closecall.plans.market import MarketData
from closecall.session import setting
from closecall.settings import (
    QUICK_MODEL,
    RUN_DATE,
    SENTIMENT_MODEL,
    SLOW_MODEL,
    ModelSpec,
)
from tests.support import assert_same_rows, run_sql, crash_at_call


def group_by_symbol(table, order_by="trade_date"):
    return dict(list(table.to_pandas().sort_values(order_by).groupby("symbol")))


def collect_by_symbol(df, order_by="trade_date"):
    return group_by_symbol(df.toArrow(), order_by)


def split_train_holdout(rows):
    return rows[: len(rows) * 4 // 5], rows[len(rows) * 4 // 5 :]


def fit_reference_model(train, spec=QUICK_MODEL):
    """Fit a single-symbol model outside Spark and return its prediction function."""

    def to_feature_matrix(rows):
        return np.ascontiguousarray(rows[list(spec.inputs)].to_numpy(float).T)

    hyperparams = {
        name: getattr(spec, name)
        for name in ("n_trees", "max_depth", "max_bins", "step_size")
    }
    (model,) = fit_ensembles(
        [(to_feature_matrix(train), train[spec.label].to_numpy())], **hyperparams
    )
    return lambda rows, stage=-1: model.staged_predictions(to_feature_matrix(rows))[
        stage
    ]


def carry_forward_last_row(rows):
    return rows[-1:].assign(daily_change=0.0, moving_avg=rows.close_price)


def rms(errors):
    return np.sqrt(np.mean(np.square(errors)))


def assert_near(actual, expected):
    np.testing.assert_allclose(
        np.asarray(actual, float), np.asarray(expected, float), rtol=1e-9, atol=1e-9
    )


def assert_metrics(metrics, prediction, label):
    error = prediction - label.to_numpy()
    assert_near(metrics.rmse, rms(error))
    assert_near(metrics.mae, np.abs(error).mean())
    assert_near(
        metrics.r2,
        1 - rms(error) ** 2 / label.var(ddof=0) if label.nunique() > 1 else np.nan,
    )


@pytest.fixture(scope="module")
def features(spark, awkward_dir):
    """Return feature rows for each edge-case symbol with at least one training row."""
    histories = collect_by_symbol(MarketData(spark, awkward_dir).features(RUN_DATE))
    return {
        symbol: history for symbol, history in histories.items() if len(history) > 1
    }


def test_predictions_match_mllib_when_binning_is_equivalent(spark):
    rng = np.random.default_rng(0)
    rows = [
        (
            "A",
            date(2020, 1, 1) + timedelta(day),
            float(x),
            float(y),
            float(x * y + rng.normal()),
        )
        for day, (x, y) in enumerate(rng.integers(0, 12, (200, 2)))
    ]
    train = spark.createDataFrame(
        rows, "symbol string, trade_date date, x double, y double, z double"
    )
    spec = ModelSpec(inputs=("x", "y"), label="z", n_trees=4, max_depth=3)
    actual = predict(train, fit_per_series(train, spec))
    assert_same_rows(
        actual, fit_gbt(train, spec).transform(train).select(actual.columns)
    )


def test_models_ignore_row_order_and_batch_boundaries(spark, awkward_dir):
    features_df = MarketData(spark, awkward_dir).features(RUN_DATE)
    expected = sorted(fit_per_series(features_df, QUICK_MODEL).collect())
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert (
            sorted(fit_per_series(features_df.orderBy("volume"), QUICK_MODEL).collect())
            == expected
        )


def test_symbol_stays_in_one_partition_when_aqe_switches_to_broadcast_join(spark):
    date_expr = "date_add(DATE '2020-01-01', int(id)) AS trade_date"
    df = spark.range(0, 400, 1, 4).selectExpr(
        "string(id % 5) AS symbol", date_expr, "double(id) AS x"
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.autoBroadcastJoinThreshold", "1MB"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        unmatched_df = df.join(
            spark.range(1).selectExpr("string(id) AS symbol"), "symbol", "left_anti"
        )
        models = fit_per_series(
            unmatched_df, ModelSpec(inputs=("x",), label="x")
        ).collect()
    assert sorted((model.symbol, model.n_train) for model in models) == [
        (symbol, 80) for symbol in "1234"
    ]


def test_predict_raises_on_missing_input_column(spark, awkward_dir):
    features_df = MarketData(spark, awkward_dir).features(RUN_DATE)
    with pytest.raises(SparkRuntimeException, match="lack the model input volume"):
        predict(
            features_df.drop("volume"), fit_per_series(features_df, QUICK_MODEL)
        ).collect()


def test_walk_forward_equals_one_fit_per_symbol_and_date(spark, awkward_dir, features):
    eligible_splits = run_sql(
        awkward_dir, f"FROM ({features_sql.WALK_FORWARD_SPLITS}) WHERE eligible"
    )
    summary = picks.series_summary(spark, awkward_dir).toArrow()
    key_columns = ["symbol", "as_of", "n_train"]
    assert_same_rows(summary.select(key_columns), eligible_splits.select(key_columns))
    for row in summary.to_pandas().itertuples():
        history = features[row.symbol]
        train, holdout = split_train_holdout(history[history.trade_date <= row.as_of])
        model = fit_reference_model(train)
        last_row = holdout.iloc[-1]
        assert_near(row.predicted_close, model(carry_forward_last_row(holdout)))
        assert_near(row.rmse, rms(model(holdout) - holdout.close_price))
        assert (row.actual_open, row.actual_close) == (
            last_row.open_price,
            last_row.close_price,
        )
        assert row.actual_change == last_row.close_price - last_row.open_price


def test_backtest_compares_with_last_close_in_horizon(spark, awkward_dir):
    bars = group_by_symbol(run_sql(awkward_dir, market_sql.BARS))
    rows = picks.forecast_backtest(spark, awkward_dir).collect()
    assert {row.direction_hit for row in rows} == {True, False, None}
    for row in rows:
        history = bars[row.symbol]
        horizon_bars = history[
            history.trade_date.between(
                row.as_of + timedelta(1), row.as_of + timedelta(6)
            )
        ]
        if horizon_bars.empty:
            assert {
                row.later_date,
                row.later_close,
                row.naive_error,
                row.model_error,
            } == {None}
            continue
        realized_close = horizon_bars.close_price.iloc[-1]
        assert (row.later_date, row.later_close) == (
            horizon_bars.trade_date.max(),
            realized_close,
        )
        assert row.naive_error == row.actual_close - realized_close
        assert row.model_error == row.predicted_close - realized_close
        directions = np.sign(
            [row.predicted_close - row.actual_close, realized_close - row.actual_close]
        )
        assert row.direction_hit == (directions[0] == directions[1])


def assert_study_matches_reference(study, features, spec):
    results_by_symbol = collect_by_symbol(study, "row_date")
    assert results_by_symbol.keys() == {
        symbol for symbol, history in features.items() if len(history) > 1
    }
    for symbol, rows in results_by_symbol.items():
        history = features[symbol]
        train, holdout = split_train_holdout(history)
        model = fit_reference_model(train, spec)
        recent = history[history.trade_date >= date(2024, 3, 17)]
        for kind, subset in (("holdout", holdout), ("recent", recent)):
            assert list(rows[rows.kind == kind].row_date) == list(subset.trade_date)
            assert_near(rows[rows.kind == kind].prediction, model(subset))
        forecasts = rows[rows.kind == "forecast"]
        assert [day.day for day in forecasts.row_date] == [18, 19, 20, 21, 22]
        assert forecasts.close_price.isna().all() and set(rows.n_train) == {len(train)}
        assert_near(forecasts.prediction, model(carry_forward_last_row(history))[0])
        assert_metrics(rows, model(holdout), holdout.close_price)


def test_price_study_matches_reference(spark, awkward_dir, features):
    before_run_date = {
        symbol: rows[rows.trade_date < RUN_DATE] for symbol, rows in features.items()
    }
    assert_study_matches_reference(
        studies.price_model_run(spark, awkward_dir), before_run_date, SLOW_MODEL
    )


def test_news_study_reuses_sentiment_file(spark, awkward_dir, output, monkeypatch):
    flagged_bars_sql = f"""FROM ({market_sql.BARS}) JOIN ({sentiment_sql.SENTIMENT_SERIES_APPEND}) USING (symbol)
                       WHERE trade_date = sentiment_date AND trade_date <= '2024-04-06'"""
    bars = spark.createDataFrame(run_sql(awkward_dir, flagged_bars_sql))
    histories = collect_by_symbol(build_features(bars, keep=["sentiment"]))
    first_run = studies.news_to_forecast(spark, awkward_dir, output=output).toArrow()
    assert set(first_run["symbol"].to_pylist()) == {
        symbol for symbol, rows in histories.items() if len(rows) > 1
    }
    for row in first_run.to_pandas().itertuples():
        train, holdout = split_train_holdout(histories[row.symbol])
        model = fit_reference_model(train, SENTIMENT_MODEL)
        last_row = holdout.iloc[-1]
        assert (row.n_train, row.n_holdout) == (len(train), len(holdout))
        assert row.n_flagged == histories[row.symbol].sentiment.sum()
        assert (row.last_date, row.last_close) == (
            last_row.trade_date,
            last_row.close_price,
        )
        assert row.last_sentiment == last_row.sentiment
        assert_near(row.predicted_close, model(carry_forward_last_row(holdout)))
        assert_metrics(row, model(holdout), holdout.close_price)
    crash_at_call(monkeypatch, MarketData, "daily_news", 1)
    assert_same_rows(
        studies.news_to_forecast(spark, awkward_dir, output=output), first_run
    )


def split_next_close_data(history):
    train, holdout = split_train_holdout(
        history.assign(next_close=history.close_price.shift(-1))[:-1]
    )
    return train[:-1], holdout


@pytest.mark.parametrize(
    "fault", [{"n_trees": 0}, {"max_bins": 1}, {"max_depth": 30}, {"step_size": 0}]
)
def test_model_spec_rejects_invalid_hyperparameters(fault):
    with pytest.raises(ValueError):
        ModelSpec(**fault)
