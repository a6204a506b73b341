from dataclasses import asdict

import numpy as np
import pyarrow as pa

from closecall.operators import fit_tasks
from closecall.settings import ModelSpec

SPEC = asdict(ModelSpec(inputs=("volume", "close_price")))


def history(number):
    rng = np.random.default_rng(number)
    requests = [
        {"n_train": n * 4 // 5, "n_rows": n, "future_inputs": [0.5, 0.5]}
        for n in (39, 40, 41)
    ]
    columns = {
        "volume": number % 2 * rng.random(41),
        "close_price": rng.random(41),
        "request": [None] * 38 + requests,
    }
    return fit_tasks.SymbolHistory(
        pa.table({"symbol": [f"S{number}"] * 41, **columns}), SPEC
    )


def test_symbols_with_few_dates_are_batched_without_changing_forecasts(monkeypatch):
    histories = list(map(history, range(5)))
    unbatched = [
        result
        for series in histories
        for result in fit_tasks.walk_forward([series], SPEC)
    ]
    batch_sizes = []
    original_fit = fit_tasks.fit_ensembles
    monkeypatch.setattr(
        fit_tasks,
        "fit_ensembles",
        lambda batch, **spec: batch_sizes.append(len(batch))
        or original_fit(batch, **spec),
    )
    assert list(fit_tasks.walk_forward(histories, SPEC)) == unbatched
    assert batch_sizes == [10]


def test_symbol_is_scored_in_one_pass_with_per_date_models(monkeypatch):
    series, expected = history(1), []
    for request in series.rows["request"].drop_null().to_pylist():
        (model,) = fit_tasks._fit([(series, request["n_train"])], SPEC)
        errors = (model.staged_predictions(series.inputs)[-1] - series.label)[
            request["n_train"] : request["n_rows"]
        ]
        forecast = model.staged_predictions(np.transpose([request["future_inputs"]]))[
            -1, 0
        ]
        expected.append((forecast, np.sqrt(np.mean(errors**2))))
    calls = []
    original_predict = fit_tasks.Ensemble.staged_predictions
    monkeypatch.setattr(
        fit_tasks.Ensemble,
        "staged_predictions",
        lambda *args: calls.append(1) or original_predict(*args),
    )
    assert [
        (result["predicted_close"], result["rmse"])
        for result in fit_tasks.walk_forward([series], SPEC)
    ] == expected
    assert len(calls) == 1
