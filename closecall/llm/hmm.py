"""Forward and backward algorithms for a hidden Markov model over a batch of sequences (Rabiner, 1989).

Sequences are sorted by length and processed in lockstep, so each time step is one small matrix product.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from closecall.llm.arrays import lengths_to_offsets, find_run_offsets

_TOKENS_PER_BATCH = 2**19
_TOKENS_PER_CACHE_BLOCK = 2**12


class Hmm(NamedTuple):
    """Probabilities or expected counts: start[state], transitions[from, to], emissions[symbol, state]."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def stacked(self) -> np.ndarray:
        """Stack the three arrays vertically into one matrix with a column per state."""
        return np.vstack(self)


def compute_log10_likelihoods(
    model: Hmm, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the exact log10 likelihood of each non-empty sequence with the scaled forward algorithm."""
    positions, steps = _order_by_time_step(offsets)
    ordered_symbols = symbols[positions]
    scales = np.empty(len(symbols))
    belief = np.tile(model.start, (len(offsets) - 1, 1))
    ones = np.ones(len(model.start))
    for step in steps:
        joint = model.emissions.take(ordered_symbols[step], axis=0)
        joint *= belief[: len(joint)]
        scales[positions[step]] = scale = joint @ ones
        belief = (joint / scale[:, None]) @ model.transitions
    return np.add.reduceat(np.log10(scales), offsets[:-1])


def compute_expected_counts(
    model: Hmm, symbols: np.ndarray, offsets: np.ndarray
) -> Hmm:
    """Compute the expected start, transition and emission counts for the sequences.

    Sequences are processed in batches of bounded token count that reuse one scratch buffer.
    """
    float32_model = Hmm(*(np.ascontiguousarray(probs, np.float32) for probs in model))
    n_states = len(model.start)
    counts = Hmm(*(np.zeros(probs.shape) for probs in model))
    batch_bounds = find_run_offsets(offsets[:-1] // _TOKENS_PER_BATCH)
    scratch = np.empty(
        (2, np.diff(offsets[batch_bounds]).max(initial=0), n_states), np.float32
    )
    for start, end in pairwise(batch_bounds):
        positions, steps = _order_by_time_step(offsets[start : end + 1])
        ordered_symbols = symbols.take(positions).astype(np.intp, copy=False)
        _add_counts(
            counts, float32_model, ordered_symbols, steps, *scratch[:, : len(positions)]
        )
    return counts


def _add_counts(
    counts: Hmm,
    model: Hmm,
    ordered_symbols: np.ndarray,
    steps: list[slice],
    scaled_emissions: np.ndarray,
    forward: np.ndarray,
) -> None:
    start, transitions, emissions = model
    belief = np.tile(start, (steps[0].stop, 1))
    ones = np.ones_like(start)
    transposed_transitions = transitions.T.copy()
    for step in steps:
        step_emissions = emissions.take(
            ordered_symbols[step], axis=0, out=scaled_emissions[step], mode="clip"
        )
        belief = belief[: len(step_emissions)]
        step_emissions /= (
            np.dot(belief * step_emissions, ones)
            .repeat(len(start))
            .reshape(step_emissions.shape)
        )
        belief = np.dot(
            np.multiply(belief, step_emissions, out=forward[step]), transitions
        )

    # The backward pass overwrites ``forward`` with the state posterior at each position.
    transition_weights = np.zeros(transitions.shape)
    next_message = scaled_emissions[:0]
    for step in reversed(steps):
        non_final = slice(step.start, step.start + len(next_message))
        posterior = forward[non_final]
        step_emissions = scaled_emissions[non_final]
        backward = np.dot(next_message, transposed_transitions)
        transition_weights += np.dot(posterior.T, next_message)
        posterior *= backward
        step_emissions *= backward
        next_message = scaled_emissions[step]

    counts.start[:] += forward[steps[0]].sum(axis=0, dtype=float)
    counts.transitions[:] += transition_weights * transitions
    # Viewing pairs of floats as complex numbers accumulates two states per pass.
    view_dtype = float if len(start) % 2 else complex
    for chunk_start in range(0, len(ordered_symbols), _TOKENS_PER_CACHE_BLOCK):
        chunk = slice(chunk_start, chunk_start + _TOKENS_PER_CACHE_BLOCK)
        for emission_counts, posterior in zip(
            counts.emissions.view(view_dtype).T,
            forward[chunk].astype(float).view(view_dtype).T,
        ):
            np.add.at(emission_counts, ordered_symbols[chunk], posterior)


def _order_by_time_step(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return token positions in time-major order, longest sequence first, and the slice for each time step."""
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    positions = np.concatenate(
        [starts[:n] + time_step for time_step, n in enumerate(n_active.tolist())]
    )
    step_offsets = lengths_to_offsets(n_active).tolist()
    return positions, list(map(slice, step_offsets, step_offsets[1:]))
