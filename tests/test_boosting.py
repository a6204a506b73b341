import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from closecall.operators.boosting import _Histograms, fit_ensembles

BOOSTING_PARAMS = {"n_trees": 10, "max_depth": 5, "max_bins": 64, "step_size": 0.25}


def fit(inputs, label, **overrides):
    return fit_ensembles([(inputs, label)], **{**BOOSTING_PARAMS, **overrides})[0]


def reference_tree_predictions(inputs, target, depth):
    """Return the fitted values of a regression tree built by exhaustive split search."""
    predictions = np.full(len(target), target.mean())
    splits = [column <= value for column in inputs for value in np.unique(column)[:-1]]
    if depth and splits:
        left = min(
            splits,
            key=lambda split: sum(
                mask.sum() * target[mask].var() for mask in (split, ~split)
            ),
        )
        for mask in (left, ~left):
            predictions[mask] = reference_tree_predictions(
                inputs[:, mask], target[mask], depth - 1
            )
    return predictions


@pytest.mark.parametrize("seed", range(5))
def test_matches_exhaustive_boosting_when_every_value_has_a_bin(seed):
    rng = np.random.default_rng(seed)
    inputs = rng.integers(0, 20, (4, 150)).astype(float)
    label = 100 + inputs[0] * inputs[1] + rng.normal(0, 10, 150)
    expected = [reference_tree_predictions(inputs, label, 4)]
    for _ in range(4):
        expected.append(
            expected[-1]
            + 0.25 * reference_tree_predictions(inputs, 2 * (label - expected[-1]), 4)
        )
    model = fit(inputs, label, n_trees=5, max_depth=4)
    np.testing.assert_allclose(model.staged_predictions(inputs), expected, rtol=1e-9)


def test_batched_fit_matches_individual_fits():
    rng = np.random.default_rng(1)
    random_walks = [
        size * rng.normal(size=(11, size)).cumsum(axis=1) for size in range(1, 400, 13)
    ]
    batched_models = fit_ensembles(
        [(inputs, inputs[3]) for inputs in random_walks], **BOOSTING_PARAMS
    )
    for inputs, model in zip(random_walks, batched_models, strict=True):
        for actual, expected in zip(model, fit(inputs, inputs[3])):
            np.testing.assert_array_equal(actual, expected)


def test_rare_binary_feature_gets_its_own_bin_and_all_gain():
    flag = (np.arange(1000) == 500).astype(float)
    inputs = np.array([np.arange(1000.0), 1 - flag])
    model = fit(inputs, 10 + 5 * flag)
    np.testing.assert_allclose(model.staged_predictions(inputs)[-1], 10 + 5 * flag)
    assert model.gain[1] == pytest.approx(model.gain.sum())


def test_constant_label_is_predicted_exactly_without_splits():
    inputs = np.random.default_rng(2).normal(size=(3, 90))
    model = fit(inputs, np.full(90, 10.1))
    assert np.isinf(model.threshold).all() and not model.gain.any()
    assert (model.staged_predictions(inputs) == 10.1).all()


def test_does_not_split_on_rounding_noise():
    steps = np.arange(200)
    noise = (steps + 1) * 0.1 - steps * 0.1
    assert len(set(noise)) > 1
    assert not fit(np.array([noise]), steps.astype(float)).gain.any()


def test_total_gain_equals_squared_error_reduction():
    inputs = np.random.default_rng(3).normal(size=(5, 500))
    label = 40 * inputs[0] + inputs[1] ** 2
    model = fit(inputs, label)
    squared_error = ((model.staged_predictions(inputs)[-1] - label) ** 2).sum()
    assert model.gain.sum() == pytest.approx(
        500 * label.var() - squared_error, rel=1e-4
    )


@pytest.mark.parametrize("level", [1e-4, 1.0, 1e25])
def test_fits_equally_well_at_any_price_level(level):
    label = level * (1000 + np.random.default_rng(4).normal(size=3000).cumsum())
    inputs = np.array([label])
    assert (
        fit(inputs, label).staged_predictions(inputs)[-1] - label
    ).std() < label.std() / 20


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    arrays(
        float, st.tuples(st.just(3), st.integers(1, 80)), elements=st.floats(-1e6, 1e6)
    )
)
def test_training_error_never_increases_and_max_bins_is_respected(dataset):
    inputs, label = dataset[:2].copy(), dataset[2]
    model = fit(inputs, label, max_bins=8)
    rmse = np.sqrt(((model.staged_predictions(inputs) - label) ** 2).mean(axis=1))
    assert (np.diff(rmse) <= 1e-6).all()
    for column in range(2):
        thresholds = model.threshold[model.split_input == column]
        assert len(np.unique(thresholds[np.isfinite(thresholds)])) <= 7


def test_split_search_skips_nodes_with_fewer_than_two_rows(monkeypatch):
    n_scored, fmin = [], np.fmin
    monkeypatch.setattr(
        np,
        "fmin",
        lambda score, *args, out: n_scored.append(score.size)
        or fmin(score, *args, out),
    )
    inputs = np.array([[1.0, 2.0, 3.0]])
    label = np.array([5.0, 6.0, 9.0])
    model = fit(inputs, label, n_trees=1)
    assert sum(n_scored) == 2 * BOOSTING_PARAMS["max_bins"]
    np.testing.assert_allclose(model.staged_predictions(inputs), [label])


def test_models_on_same_history_share_one_sort_without_data_leakage():
    sort_calls = []

    class ArgsortSpy(np.ndarray):
        def argsort(self, **kwargs):
            sort_calls.append(self.shape)
            return np.asarray(self).argsort(**kwargs)

    rng = np.random.default_rng(5)
    lengths = [230, 221, 250, 240]
    near_ties = rng.integers(0, 150, 300) * 0.7e-9
    inputs = np.array(
        [
            rng.normal(size=300).cumsum(),
            rng.integers(0, 66, 300),
            near_ties,
            np.arange(300) == 260,
        ]
    )
    label = inputs[0] + rng.normal(size=300)
    inputs_spy = inputs.view(ArgsortSpy)
    batched_models = fit_ensembles(
        [(inputs_spy, label[:length]) for length in lengths], **BOOSTING_PARAMS
    )
    assert sort_calls == [(4, 250)]
    for length, model in zip(lengths, batched_models, strict=True):
        for actual, expected in zip(model, fit(inputs[:, :length], label[:length])):
            np.testing.assert_array_equal(actual, expected)


def test_batched_models_build_contiguous_histograms_in_one_pass(monkeypatch):
    histograms = []
    count = _Histograms._count
    buffer_size = np.getbufsize()
    monkeypatch.setattr(
        _Histograms,
        "_count",
        lambda *args: histograms.append(count(*args)) or histograms[-1],
    )
    datasets = np.random.default_rng(6).normal(size=(60, 3, 40))
    fit_ensembles(
        [(inputs, inputs[0]) for inputs in datasets],
        **{**BOOSTING_PARAMS, "n_trees": 1, "max_depth": 1}
    )
    (root_histograms,) = histograms
    assert root_histograms.shape == (60, 3, 64) and root_histograms.flags.c_contiguous
    assert (root_histograms.imag == np.arange(1, 65).clip(max=40)).all()
    assert np.getbufsize() == buffer_size
