"""A character-level bidirectional LSTM with CRF transitions (Huang, Xu and Yu 2015) in NumPy.

Input symbols have shape (position, window) and derived arrays have shape (position, feature,
window), so each time step is vectorised across all windows. Tag 0 is "outside".
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Vocabulary size: the ASCII characters plus a final symbol for all non-ASCII characters.
SYMBOLS = 129
OUTSIDE = 0

# Characters of the same shape (digit, letter, whitespace, other) share part of their embedding,
# which reduces the training data needed.
_SHAPE_TESTS = (str.isdigit, str.isalpha, str.isspace, bool)
SHAPES = np.array(
    [
        [test(c) for test in _SHAPE_TESTS].index(True)
        for c in [*map(chr, range(128)), "é"]
    ]
)


class StepState(NamedTuple):
    """LSTM inputs and activations at one time step, each of shape (direction, feature, window)."""

    inputs: np.ndarray
    gates: np.ndarray
    retained: np.ndarray
    squashed: np.ndarray
    hidden: np.ndarray


class Tagger(NamedTuple):
    """BiLSTM-CRF weights. `transitions[a, b]` is 0 for the same tag and negative for a change."""

    by_symbol: np.ndarray
    by_shape: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_tags: int,
        hidden_size: int,
        embedding_size: int,
        rng: np.random.Generator,
    ) -> Tagger:
        """Return a randomly initialised model that tags every character as outside."""
        recurrent = rng.normal(
            0, 0.2, (2, 4 * hidden_size, hidden_size + embedding_size + 1)
        )
        recurrent[:, hidden_size : 2 * hidden_size, -1] = 1
        weights = cls(
            np.zeros((embedding_size, SYMBOLS)),
            rng.normal(0, 1, (embedding_size, len(_SHAPE_TESTS))),
            recurrent,
            np.zeros((2, n_tags, hidden_size)),
            np.eye(n_tags, 1),
            3 * (np.eye(n_tags) - 1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag at each position of each window."""
        return self._scores(symbols, self._steps(symbols))

    def gradient(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, Tagger]:
        """Return the loss and its gradients, structured like the weights.

        The loss sums the negative log-likelihood of the tags with and without transitions. The
        second term makes "outside" score highest in plain text, so decoding can be skipped there.
        """
        steps = [StepState(*map(np.copy, step)) for step in self._steps(symbols)]
        scores = self._scores(symbols, steps)
        loss, grad_scores, grad_transitions = _crf_loss_and_gradients(
            scores, tags, self.transitions
        )
        emission_loss, grad_emissions, _ = _crf_loss_and_gradients(
            scores, tags, np.zeros_like(self.transitions)
        )
        grad_scores += grad_emissions
        grad_step_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1)
        grad_gates, grad_inputs = self._backwards(
            steps, self.output.mT @ grad_step_scores
        )

        input_symbols = np.stack([symbols, symbols[::-1]], axis=1).ravel()
        grad_embedded = np.moveaxis(grad_inputs[:, :, self.output.shape[2] : -1], 2, 0)
        grad_embeddings = np.array(
            [np.bincount(input_symbols, row.ravel(), SYMBOLS) for row in grad_embedded]
        )
        return loss + emission_loss, Tagger(
            grad_embeddings,
            grad_embeddings @ np.eye(len(_SHAPE_TESTS))[SHAPES],
            (grad_gates @ np.array([step.inputs for step in steps]).mT).sum(axis=0),
            (grad_step_scores @ np.array([step.hidden for step in steps]).mT).sum(
                axis=0
            ),
            grad_scores.sum(axis=(0, 2))[:, None],
            grad_transitions,
        )

    def _steps(self, symbols: np.ndarray) -> Iterator[StepState]:
        """Run the forward pass, yielding the state at each time step.

        Every step overwrites the same buffers, since allocating them costs more than filling them.
        """
        embeddings = self.by_symbol + self.by_shape[:, SHAPES]
        hidden_size = self.output.shape[2]
        n_windows = symbols.shape[1]
        buffer_sizes = (
            self.recurrent.shape[2],
            4 * hidden_size,
            hidden_size,
            hidden_size,
            hidden_size,
            hidden_size,
        )
        inputs, gates, retained_cell, cell_tanh, hidden, cell = (
            np.zeros((2, size, n_windows), embeddings.dtype) for size in buffer_sizes
        )
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        sigmoid_gates, inputs[:, -1] = gates[:, : 3 * hidden_size], 1
        for forward_symbols, backward_symbols in zip(symbols, symbols[::-1]):
            inputs[:, :hidden_size] = hidden
            embeddings.take(
                forward_symbols, axis=1, out=inputs[0, hidden_size:-1], mode="wrap"
            )
            embeddings.take(
                backward_symbols, axis=1, out=inputs[1, hidden_size:-1], mode="wrap"
            )
            # sigmoid(2x) = (tanh(x) + 1) / 2, so one tanh call activates all four gates.
            np.tanh(np.matmul(self.recurrent, inputs, out=gates), out=gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            np.multiply(forget_gate, cell, out=retained_cell)
            np.multiply(input_gate, candidate, out=cell)
            cell += retained_cell
            np.multiply(output_gate, np.tanh(cell, out=cell_tanh), out=hidden)
            yield StepState(inputs, gates, retained_cell, cell_tanh, hidden)

    def _scores(
        self, symbols: np.ndarray, steps: Iterator[StepState] | list[StepState]
    ) -> np.ndarray:
        scores = np.tile(self.output_bias, (len(symbols), 1, symbols.shape[1]))
        for pos, step in enumerate(steps):
            forward_scores, backward_scores = self.output @ step.hidden
            scores[pos] += forward_scores
            scores[-1 - pos] += backward_scores
        return scores

    def _backwards(
        self, steps: list[StepState], grad_outputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time, returning the gradients of each step's gates and inputs."""
        grad_gates = []
        grad_inputs = []
        grad_hidden = 0
        grad_cell = 0
        for step, grad_output in zip(reversed(steps), grad_outputs[::-1]):
            input_gate, forget_gate, output_gate, candidate = _split_gates(step.gates)
            grad_hidden = grad_hidden + grad_output
            grad_cell = grad_cell + grad_hidden * output_gate * (1 - step.squashed**2)
            grad_per_gate = [
                2 * grad_cell * candidate * input_gate * (1 - input_gate),
                2 * grad_cell * step.retained * (1 - forget_gate),
                2 * grad_hidden * step.hidden * (1 - output_gate),
                grad_cell * input_gate * (1 - candidate**2),
            ]
            grad_gates.append(np.concatenate(grad_per_gate, axis=1))
            grad_inputs.append(self.recurrent.mT @ grad_gates[-1])
            grad_hidden = grad_inputs[-1][:, : input_gate.shape[1]]
            grad_cell = grad_cell * forget_gate
        return np.array(grad_gates[::-1]), np.array(grad_inputs[::-1])


def fit_tagger(
    initial_tagger: Tagger,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    learning_rate: float = 0.03,
) -> Tagger:
    """Train with Adam on `n_steps` batches of (symbols, tags), decaying the learning rate to 0."""
    tagger = Tagger(*(weights.copy() for weights in initial_tagger))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger] for _ in range(2)
    )
    for step, (symbols, tags) in zip(range(1, n_steps + 1), batches):
        grads = tagger.gradient(symbols, tags)[1]
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        step_size = (
            learning_rate
            * min(1, 2 - 2 * step / n_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            tagger, grads, first_moments, second_moments
        ):
            clipped = grad / max(grad_norm / 5, symbols.shape[1])
            first_moment += 0.1 * (clipped - first_moment)
            second_moment += 0.01 * (clipped**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
        np.minimum(tagger.transitions, 0, out=tagger.transitions)
        np.fill_diagonal(tagger.transitions, 0)
    return tagger


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, is_continuation: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags for sequences that may span several windows.

    `is_continuation` marks windows that continue the previous one. Each window is decoded once for
    every possible preceding tag, then a Viterbi search across windows selects the best combination.
    Sequences start and end in the outside state.
    """
    n_positions, n_tags, n_windows = scores.shape
    best_scores = transitions[:, :, None] + scores[0]
    backpointers = np.zeros((n_positions, n_tags, n_tags, n_windows), np.int8)
    for pos in range(1, n_positions):
        candidate_scores = best_scores[:, :, None] + transitions[:, :, None]
        backpointers[pos] = candidate_scores.argmax(axis=1)
        best_scores = candidate_scores.max(axis=1) + scores[pos]

    start_scores = np.where(np.arange(n_tags) == OUTSIDE, 0, -np.inf)
    totals = np.zeros((n_windows, n_tags))
    window_backpointers = np.zeros((n_windows, n_tags), np.int8)
    for window in range(n_windows):
        path_scores = (totals[window - 1] if is_continuation[window] else start_scores)[
            :, None
        ] + best_scores[..., window]
        totals[window], window_backpointers[window] = path_scores.max(
            axis=0
        ), path_scores.argmax(axis=0)
    last_tags = (totals + transitions[:, OUTSIDE]).argmax(axis=1)
    for window in np.flatnonzero(is_continuation)[::-1]:
        last_tags[window - 1] = window_backpointers[window, last_tags[window]]

    window_indices = np.arange(n_windows)
    preceding_tags = window_backpointers[window_indices, last_tags]
    path = np.zeros((n_positions, n_windows), np.int8)
    for pos in reversed(range(n_positions)):
        path[pos], last_tags = (
            last_tags,
            backpointers[pos, preceding_tags, last_tags, window_indices],
        )
    return path


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(2, 4, -1, gates.shape[2]).swapaxes(0, 1)


def _crf_loss_and_gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients using forward-backward."""
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    alpha = np.empty_like(exp_scores)
    beta = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for pos in range(len(exp_scores)):
        unscaled_alpha = exp_scores[pos] * (
            exp_transitions.T @ alpha[pos - 1] if pos else 1
        )
        scales[pos] = unscaled_alpha.sum(axis=0)
        alpha[pos] = unscaled_alpha / scales[pos]
    exp_scores /= scales
    for pos in range(len(exp_scores) - 1, 0, -1):
        beta[pos - 1] = exp_transitions @ (exp_scores[pos] * beta[pos])

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    observed_transitions = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_transitions = exp_transitions * (
        alpha[:-1] @ (exp_scores * beta)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (one_hot * scores).sum()
        - (observed_transitions * transitions).sum()
    )
    return (
        loss,
        (alpha * beta - one_hot).astype(scores.dtype),
        expected_transitions - observed_transitions,
    )
