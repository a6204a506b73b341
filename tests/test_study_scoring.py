from collections import Counter
from datetime import timedelta

from closecall.operators import forecasts
from closecall.plans.studies import price_model_run
from closecall.settings import RUN_DATE
from tests.support import make_feed_row, write_tables


def test_row_shared_across_kinds_or_dates_is_scored_once(spark, tmp_path, monkeypatch):
    feed = [
        make_feed_row(
            days_ago, "A", RUN_DATE - timedelta(days_ago), 10.0 + days_ago % 7
        )
        for days_ago in range(1, 42)
    ]
    scored_counts = []
    original_predict = forecasts.predict
    monkeypatch.setattr(
        forecasts,
        "predict",
        lambda df, models: scored_counts.append(df.count())
        or original_predict(df, models),
    )
    study_rows = price_model_run(
        spark, write_tables(tmp_path, price_bars=feed)
    ).collect()
    assert Counter(row.kind for row in study_rows) == {
        "holdout": 8,
        "recent": 30,
        "forecast": 5,
    }
    assert scored_counts == [31]
