"""Executor-side training over Arrow batches. Partitions hold complete symbols, each sorted by date.

Specs are passed as plain dictionaries and nothing here imports Spark, so this module and ``boosting``
can be serialized with each task and the package need not be installed on the executors.
"""

from collections.abc import Callable, Iterator
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa

from closecall.operators.boosting import Ensemble, fit_ensembles

_TREE_SETTINGS = ("n_trees", "max_depth", "max_bins", "step_size")
_REQUESTS_AT_ONCE = 2**10
_SCORED_AT_ONCE = 12

Columns = pa.Table | dict[str, pa.Array | pa.ChunkedArray]


class SymbolHistory:
    """One symbol's rows in date order, with the input matrix (feature, row) and labels for a spec."""

    def __init__(self, rows: Columns, spec: dict) -> None:
        self.rows = rows
        self.symbol = rows["symbol"][0].as_py()
        self.inputs = np.array(
            [rows[name].to_numpy() for name in spec["inputs"]], dtype=float
        )
        self.label = rows[spec["label"]].to_numpy().astype(float)


Task = Callable[[list[SymbolHistory], dict], Iterator[dict]]


def run_partition(
    batches: Iterator[pa.RecordBatch],
    task: Task,
    specs: list[dict],
    schema: pa.Schema,
    packed: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Run ``task`` for every spec, keeping at most one batch plus one symbol in memory.

    If ``packed`` is true, each row holds a symbol's full history; otherwise it holds a single date.
    """
    for symbols in (
        _iter_symbol_groups(batches) if packed else _iter_complete_symbols(batches)
    ):
        for spec in specs:
            results = list(task([SymbolHistory(rows, spec) for rows in symbols], spec))
            if results:
                yield pa.RecordBatch.from_pylist(results, schema)


def fit_models(histories: list[SymbolHistory], spec: dict) -> Iterator[dict]:
    """Fit a model on each symbol's full history and yield its row of the model table."""
    for history, model in zip(
        histories, _fit([(history, None) for history in histories], spec)
    ):
        inputs, label = history.inputs, history.label
        yield {
            **spec,
            "symbol": history.symbol,
            "n_train": len(label),
            "train_end": history.rows["trade_date"][-1].as_py(),
            "label_min": label.min(),
            "label_max": label.max(),
            "label_std": (label - label[0]).std(),
            "train_rmse": _rmse(model.staged_predictions(inputs)[-1] - label),
            "input_gain": model.gain,
            "input_constant": inputs.min(axis=1).round(9)
            == inputs.max(axis=1).round(9),
            "trees": list(
                zip(
                    model.split_input.astype(np.int32),
                    model.threshold,
                    model.leaf_value,
                )
            ),
        }


def trace_errors(histories: list[SymbolHistory], spec: dict) -> Iterator[dict]:
    """Fit on the leading ``train`` rows and yield each split's RMSE after every tree."""
    splits = [history.rows["split"].to_numpy() for history in histories]
    models = _fit(
        [
            (history, np.sum(split == "train"))
            for history, split in zip(histories, splits)
        ],
        spec,
    )
    for history, split, model in zip(histories, splits, models):
        errors = model.staged_predictions(history.inputs) - history.label
        for split_name in dict.fromkeys(split):
            yield {
                "symbol": history.symbol,
                "name": spec["name"],
                "split": split_name,
                "n_rows": np.sum(split == split_name),
                "rmse": _rmse(errors[:, split == split_name]),
            }


def walk_forward(histories: list[SymbolHistory], spec: dict) -> Iterator[dict]:
    """Yield the holdout RMSE and forecast for each ``request``, using the first ``n_rows`` of its history.

    Requests with the same symbol and ``n_train`` have the same training rows, so they share a model.
    """
    requests = [
        (history, request)
        for history in histories
        for request in history.rows["request"].drop_null().to_pylist()
    ]
    train_windows = list(
        dict.fromkeys((history, request["n_train"]) for history, request in requests)
    )
    models = dict(zip(train_windows, _fit(train_windows, spec)))
    for history, pairs in groupby(requests, key=lambda pair: pair[0]):
        for batch in batched((request for _, request in pairs), _SCORED_AT_ONCE):
            yield from _score_requests(
                history,
                batch,
                [models[history, request["n_train"]] for request in batch],
            )


def _score_requests(
    history: SymbolHistory, requests: tuple[dict, ...], models: list[Ensemble]
) -> Iterator[dict]:
    """Score a batch of requests. Each request's inputs are its forecast row followed by its holdout rows."""
    holdouts = [slice(request["n_train"], request["n_rows"]) for request in requests]
    batch_slices = [slice(1, 1 + holdout.stop - holdout.start) for holdout in holdouts]
    batch_inputs = np.zeros(
        (
            len(requests),
            len(history.inputs),
            max(batch_slice.stop for batch_slice in batch_slices),
        )
    )
    for inputs, request, holdout, batch_slice in zip(
        batch_inputs, requests, holdouts, batch_slices
    ):
        inputs[:, 0], inputs[:, batch_slice] = (
            request["future_inputs"],
            history.inputs[:, holdout],
        )
    batch_predictions = Ensemble(*map(np.array, zip(*models))).staged_predictions(
        batch_inputs
    )[:, -1]
    for predictions, request, holdout, batch_slice in zip(
        batch_predictions, requests, holdouts, batch_slices
    ):
        rmse = _rmse(predictions[batch_slice] - history.label[holdout])
        yield {
            **request,
            "symbol": history.symbol,
            "predicted_close": predictions[0],
            "rmse": rmse,
        }


def _fit(
    train_windows: list[tuple[SymbolHistory, int | None]], spec: dict
) -> list[Ensemble]:
    training_sets = [
        (history.inputs, history.label[:n_train]) for history, n_train in train_windows
    ]
    return fit_ensembles(training_sets, **{name: spec[name] for name in _TREE_SETTINGS})


def _iter_complete_symbols(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.Table]]:
    """Yield the symbols completed in each batch (marked by ``is_last``), buffering the remaining rows."""
    pending = []
    for batch in batches:
        rows = pa.concat_tables([*pending, pa.table(batch)])
        offsets = [0, *np.flatnonzero(rows["is_last"]) + 1]
        pending = [rows[offsets[-1] :]]
        yield [rows[start:end] for start, end in pairwise(offsets)]


def _iter_symbol_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Columns]]:
    """Yield each batch's symbols in groups with roughly equal request counts."""
    for batch in batches:
        group_ids = batch["requests"].offsets.to_numpy() // _REQUESTS_AT_ONCE
        for _, row_indices in groupby(range(len(batch)), key=group_ids.__getitem__):
            yield [
                _unpack_symbol_columns(batch.slice(row_idx, 1))
                for row_idx in row_indices
            ]


def _unpack_symbol_columns(symbol: pa.RecordBatch) -> Columns:
    rows = pa.Table.from_struct_array(symbol["rows"].flatten())
    return dict(
        zip(rows.column_names, rows.columns),
        symbol=symbol["symbol"],
        request=symbol["requests"].flatten(),
    )


def _rmse(errors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.mean(errors**2, axis=-1))
