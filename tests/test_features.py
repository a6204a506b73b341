from datetime import date

import pytest
from pyspark.sql import functions as F

from closecall.functions.metrics import regression_metrics
from closecall.operators import features, splits
from closecall.plans.features import train_holdout_sets
from closecall.settings import PRICE_INPUTS
from closecall.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows

# Day of January 2024, open, high, low and close.
PRICES = [
    (2, 10, 12, 9, 11),
    (3, 11, 13, 10, 12),
    (4, 12, 12, 9, 10),
    (5, 10, 15, 10, 15),
    (8, 16, 18, 15, 17),
    (9, 20, 20, 12, 13),
    (10, 16, 21, 15, 20),
    (11, 20, 21, 17, 18),
    (12, 20, 27, 19, 26),
]


@pytest.fixture(scope="module")
def bars(spark):
    rows = [
        ("A", date(2024, 1, day), *map(float, ohlc), 5, 0.0, float(day % 3))
        for day, *ohlc in PRICES
    ]
    columns = [
        "symbol",
        "trade_date",
        *features.BAR_INPUTS,
        "dividends",
        "stock_splits",
    ]
    return spark.createDataFrame(rows[::-1], columns)


def test_features_and_time_split_match_hand_computed_values(bars):
    split_df = splits.time_split(features.build_features(bars))
    assert collect_sorted_rows(
        split_df.select(
            F.day("trade_date"), "day_range", "daily_change", "moving_avg", "split"
        )
    ) == [
        (3, 3, 1, 11.5, "train"),
        (4, 3, -2, 11, "train"),
        (5, 5, 5, 12, "train"),
        (8, 3, 2, 13, "train"),
        (9, 8, -4, 13, "train"),
        (10, 6, 7, 14, "train"),
        (11, 4, -2, 15, "holdout"),
        (12, 8, 8, 17, "holdout"),
    ]


@pytest.mark.parametrize(
    ("rule", "flags"), [("not_one", [1, 0, 1]), ("event", [0, 0, 1])]
)
def test_stock_split_flags_for_ratios_0_1_and_2(bars, rule, flags):
    features_df = features.build_features(bars, split_rule=rule).orderBy("trade_date")
    assert [row.split_flag for row in features_df.take(3)] == flags


def test_future_features_match_features_of_forward_filled_bars(bars):
    last_day = date(2024, 1, 12)
    future_dates = F.explode(
        F.sequence(F.lit(date(2024, 1, 13)), F.lit(date(2024, 1, 18)))
    )
    filled_bars = bars.filter(F.col("trade_date") == last_day).withColumn(
        "trade_date", future_dates
    )
    future_df = features.build_future_features(features.build_features(bars), last_day)
    future_df = future_df.withColumnRenamed("future_date", "trade_date").select(
        features.FEATURE_COLUMNS
    )
    assert collect_sorted_rows(future_df) == collect_sorted_rows(
        features.build_features(filled_bars)
    )


def test_longer_horizon_purges_training_rows_with_labels_in_holdout(bars):
    split_df = splits.next_close_split(features.build_features(bars), horizon=2)
    assert collect_sorted_rows(
        split_df.select(F.day("trade_date"), F.day("label_date"), "split")
    ) == [
        (3, 5, "train"),
        (4, 8, "train"),
        (5, 9, "purged"),
        (8, 10, "purged"),
        (9, 11, "holdout"),
        (10, 12, "holdout"),
    ]


def test_regression_metrics_match_hand_computed_values(spark):
    rows = [("A", 20.0, 18.0), ("A", 18.0, 26.0), *[("FLAT", 1.0, 0.1)] * 3]
    predictions = spark.createDataFrame(
        rows, "symbol string, prediction double, close double"
    )
    metrics = regression_metrics(F.col("prediction"), F.col("close"))
    varying_metrics, flat_metrics = collect_sorted_rows(
        predictions.groupBy("symbol").agg(*metrics)
    )
    assert varying_metrics[1:] == pytest.approx((34**0.5, 5, -1.125))
    assert flat_metrics[3] is None


def test_calendar_skips_weekends():
    assert [day.day for day in splits.build_as_of_calendar(date(2024, 4, 14), 4)] == [
        11,
        12,
    ]
    assert len(splits.build_as_of_calendar(date(2024, 4, 16))) == 22


def test_stored_sets_contain_label_and_feature_vector_in_input_order(
    spark, awkward_dir, output
):
    train_holdout_sets(spark, awkward_dir, output=output)
    rows = Warehouse(spark, output).table("model_sets").read().collect()
    assert {row.split for row in rows} == {"train", "holdout"}
    for row in rows:
        assert (
            list(row.features) == [row[name] for name in PRICE_INPUTS]
            and row.label == row.close_price
        )
