"""Forward and backward algorithms for a hidden Markov model over discrete symbols, vectorized across sequences.

Sequences are split into segments that are processed in lockstep, so the number of NumPy calls depends on the
segment length and not on the number or length of the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from runlens.llm.arrays import concat_ranges

TRAINING_SEGMENT = 512
_SCORING_SEGMENT = 4096


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities ``start[state]``, ``transition[state, next state]``, ``emission[symbol, state]``, all positive."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, symbol_counts: np.ndarray, states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Create an initial model with sticky transitions and randomly perturbed symbol frequencies as emissions."""
        noise = np.random.default_rng(seed).lognormal(
            sigma=1.0, size=(len(symbol_counts), states)
        )
        emission = (symbol_counts[:, None] + 1) * noise
        transition = 0.98 * np.eye(states) + 0.02 / states
        return cls(
            np.full(states, 1 / states), transition, emission / emission.sum(axis=0)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Re-estimate the model from the summed ``expected_counts`` (M-step), with one pseudocount per row."""
        states = counts.shape[1]
        start = counts[0] + 1 / states
        transition = counts[1 : 1 + states] + 1 / states
        emission = counts[1 + states :]
        occupancy = emission.sum(axis=0) + 1
        emission = emission + occupancy / occupancy.sum()
        return cls(
            start / start.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=0),
        )

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the Baum-Welch expected counts (E-step) for the sequences delimited by ``offsets``.

        There is one column per state. Row 0 counts starts, the next rows count transitions from each state, and the
        rest count emissions of each symbol. Each segment of ``TRAINING_SEGMENT`` symbols is treated as independent.
        """
        states = len(self.start)
        start, transition, emission = (
            p.astype(np.float32) for p in (self.start, self.transition, self.emission)
        )
        starts, lengths, _ = _split_segments(offsets, TRAINING_SEGMENT)
        order = np.argsort(-lengths, kind="stable")
        priors = np.tile(start, (len(order), 1))
        steps = list(
            _forward(
                transition, emission, symbols, starts[order], lengths[order], priors
            )
        )

        counts = np.zeros((1 + states + len(emission), states))
        weighted_backward = np.empty((0, states), np.float32)
        for observations, state_probs, scales in reversed(steps):
            counts[1 : 1 + states] += (
                state_probs[: len(weighted_backward)].T @ weighted_backward
            )
            backward = np.ones_like(state_probs)
            np.matmul(
                weighted_backward, transition.T, out=backward[: len(weighted_backward)]
            )
            # From here on, the state probabilities are posteriors conditioned on the whole segment.
            state_probs *= backward
            weighted_backward = (
                emission.take(observations, axis=0) * backward / scales[:, None]
            )
        counts[0] = steps[0][1].sum(axis=0)
        counts[1 : 1 + states] *= transition
        observations = np.concatenate([step[0] for step in steps]).astype(np.intp)
        for state, state_probs in enumerate(
            np.concatenate([step[1] for step in steps]).T
        ):
            counts[1 + states :, state] = np.bincount(
                observations, state_probs, len(emission)
            )
        return counts

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence delimited by ``offsets``. Sequences must be non-empty.

        Each segment after the first is run once from every initial state. Weighting these runs by the state
        distribution after the preceding segments gives the same result as one forward pass over the whole sequence.
        """
        states = len(self.start)
        starts, lengths, sequence_ids = _split_segments(offsets, _SCORING_SEGMENT)
        is_first = starts == offsets[sequence_ids]
        later_ids = np.flatnonzero(~is_first)
        run_segments = np.append(np.flatnonzero(is_first), np.repeat(later_ids, states))
        priors = np.vstack(
            [
                np.tile(self.start, (len(offsets) - 1, 1)),
                np.tile(np.eye(states), (len(later_ids), 1)),
            ]
        )

        order = np.argsort(-lengths[run_segments], kind="stable")
        sorted_runs = (
            starts[run_segments[order]],
            lengths[run_segments[order]],
            priors[order],
        )
        log_probs = np.zeros(len(run_segments))
        final_probs = np.empty_like(priors)
        for _, state_probs, scales in _forward(
            self.transition, self.emission, symbols, *sorted_runs
        ):
            log_probs[: len(scales)] += np.log10(scales)
            final_probs[: len(scales)] = state_probs
        log_probs = log_probs[np.argsort(order)]
        final_probs = final_probs[np.argsort(order)]

        for i, sequence_id in enumerate(sequence_ids[later_ids]):
            runs = slice(
                len(offsets) - 1 + i * states, len(offsets) - 1 + (i + 1) * states
            )
            weights = (
                final_probs[sequence_id]
                @ self.transition
                * 10 ** (log_probs[runs] - log_probs[runs].max())
            )
            log_probs[sequence_id] += log_probs[runs].max() + np.log10(weights.sum())
            final_probs[sequence_id] = weights @ final_probs[runs] / weights.sum()
        return log_probs[: len(offsets) - 1]


def _split_segments(
    offsets: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split sequences into segments of at most ``max_length``; return their starts, lengths and sequence ids."""
    segment_counts = -(-np.diff(offsets) // max_length)
    sequence_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
    starts = offsets[sequence_ids] + max_length * concat_ranges(0, segment_counts)
    return (
        starts,
        np.minimum(offsets[sequence_ids + 1] - starts, max_length),
        sequence_ids,
    )


def _forward(
    transition: np.ndarray,
    emission: np.ndarray,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    priors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run the scaled forward algorithm over segments sorted by descending length.

    At each step, yields for the active segments: the observed symbols, the filtered state probabilities, and
    the scaling factors (the probability of each symbol given the preceding ones).
    """
    ones = np.ones(len(transition), transition.dtype)
    for step, n_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
    ):
        observations = symbols[starts[:n_active] + step]
        state_probs = emission.take(observations, axis=0)
        state_probs *= priors[:n_active]
        scales = state_probs @ ones
        state_probs /= scales[:, None]
        priors = state_probs @ transition
        yield observations, state_probs, scales
