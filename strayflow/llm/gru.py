"""NumPy implementation of a GRU (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Each class is a contiguous range of symbol ids. ``END_SYMBOL`` ends a document and resets the hidden state. Text is
batched into parallel sequences (lanes): a window of symbols has shape (steps, lanes), a hidden state (width, lanes).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

END_SYMBOL = 0

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Network:
    """The network architecture. Parameters are stored in one flat array, which is averaged and updated as a whole."""

    width: int
    class_bounds: np.ndarray

    @property
    def _shapes(self) -> dict[str, tuple[int, int]]:
        width = self.width
        num_classes = len(self.class_bounds) - 1
        vocab_size = int(self.class_bounds[-1])
        return {
            "embedding": (vocab_size, width),
            "from_input": (3 * width, width),
            "from_state": (3 * width, width),
            "gate_bias": (3 * width, 1),
            "class_weights": (num_classes, width),
            "class_bias": (num_classes, 1),
            "symbol_weights": (vocab_size, width),
            "symbol_bias": (vocab_size, 1),
        }

    def named(self, parameters: np.ndarray) -> Weights:
        """Return the weight matrices by name, as views into the flat parameter array."""
        shapes = self._shapes
        parts = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }

    def initial(self, unigram_probs: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict ``unigram_probs`` regardless of context."""
        parameters = np.zeros(sum(map(math.prod, self._shapes.values())), np.float32)
        weights = self.named(parameters)
        rng = np.random.default_rng(seed)
        for name in ("embedding", "from_input", "from_state"):
            weights[name][:] = rng.normal(0, self.width**-0.5, weights[name].shape)
        # Spread the update gate biases so that units start with different memory timescales.
        weights["gate_bias"][: self.width, 0] = np.linspace(-1, 3, self.width)
        weights["class_bias"][:, 0] = np.log(
            np.add.reduceat(unigram_probs, self.class_bounds[:-1])
        )
        weights["symbol_bias"][:, 0] = np.log(unigram_probs)
        return parameters

    def predict(
        self,
        weights: Weights,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the natural log probability of each target in a window, and the final hidden state.

        Negative targets are padding. If ``grads`` is given, the gradient of the negative log-likelihood is
        backpropagated to the start of the window and accumulated into it.
        """
        embedded = weights["embedding"][inputs].transpose(0, 2, 1)
        input_proj = weights["from_input"] @ embedded + weights["gate_bias"]
        state_mask = (inputs != END_SYMBOL).astype(state.dtype)
        states, tape = self._run(weights["from_state"], state, input_proj, state_mask)
        outputs = states.transpose(0, 2, 1).reshape(-1, self.width)
        log_probs, output_grads = self._emit(weights, outputs, targets.ravel(), grads)
        if grads is not None:
            state_grads = output_grads.reshape(*inputs.shape, self.width).transpose(
                0, 2, 1
            )
            proj_grads = self._run_back(
                weights["from_state"],
                tape,
                state_mask,
                state_grads,
                grads["from_state"],
            )
            grads["gate_bias"][:, 0] += proj_grads.sum(axis=0).sum(axis=1)
            grads["from_input"] += (proj_grads @ embedded.transpose(0, 2, 1)).sum(
                axis=0
            )
            for unit, unit_grads in enumerate(
                (weights["from_input"].T @ proj_grads).transpose(1, 0, 2)
            ):
                grads["embedding"][:, unit] += np.bincount(
                    inputs.ravel(), unit_grads.ravel(), self.class_bounds[-1]
                )
        return log_probs.reshape(inputs.shape), states[-1]

    def _run(
        self,
        recurrent_weights: np.ndarray,
        state: np.ndarray,
        input_proj: np.ndarray,
        state_mask: np.ndarray,
    ):
        width = self.width
        states = np.empty((len(input_proj), *state.shape), state.dtype)
        tape = []
        for step, step_proj in enumerate(input_proj):
            prev_state = state * state_mask[step]
            recurrent = recurrent_weights @ prev_state
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (step_proj[: 2 * width] + recurrent[: 2 * width])
            )
            candidate = np.tanh(
                step_proj[2 * width :] + gates[width:] * recurrent[2 * width :]
            )
            state = np.add(
                candidate, gates[:width] * (prev_state - candidate), out=states[step]
            )
            tape.append((prev_state, gates, recurrent[2 * width :], candidate))
        return states, tape

    def _run_back(
        self, recurrent_weights, tape, state_mask, state_grads, recurrent_weight_grads
    ) -> np.ndarray:
        width, next_state_grad = self.width, 0
        proj_grads = np.empty(
            (len(tape), 3 * width, state_mask.shape[1]), state_mask.dtype
        )
        for step in reversed(range(len(tape))):
            prev_state, gates, recurrent_candidate, candidate = tape[step]
            state_grad = state_grads[step] + next_state_grad
            proj_grad = proj_grads[step]
            direct_grad = state_grad * gates[:width]
            proj_grad[2 * width :] = (state_grad - direct_grad) * (
                1 - candidate * candidate
            )
            proj_grad[:width] = state_grad * (prev_state - candidate)
            proj_grad[width : 2 * width] = proj_grad[2 * width :] * recurrent_candidate
            proj_grad[: 2 * width] *= gates * (1 - gates)
            recurrent_grad = np.concatenate(
                [proj_grad[: 2 * width], proj_grad[2 * width :] * gates[width:]]
            )
            recurrent_weight_grads += recurrent_grad @ prev_state.T
            next_state_grad = (
                direct_grad + recurrent_weights.T @ recurrent_grad
            ) * state_mask[step]
        return proj_grads

    def _emit(
        self,
        weights: Weights,
        outputs: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None,
    ):
        """Score the targets with one softmax over classes and another over the symbols in the target's class."""
        order = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
        sorted_outputs = outputs[order]
        symbols = targets[order]
        bounds = np.searchsorted(symbols, self.class_bounds)
        sorted_log_probs = np.zeros(len(order), outputs.dtype)
        sorted_grads = np.zeros_like(sorted_outputs)

        def apply_softmax(
            layer: str, units: slice, rows: slice, labels: np.ndarray
        ) -> None:
            layer_weights = weights[f"{layer}_weights"][units]
            label_idx = (labels, np.arange(len(labels)))
            scores = layer_weights @ sorted_outputs[rows].T
            scores += weights[f"{layer}_bias"][units]
            scores -= scores.max(axis=0)
            sorted_log_probs[rows] += scores[label_idx]
            exp_sums = np.exp(scores, out=scores).sum(axis=0)
            sorted_log_probs[rows] -= np.log(exp_sums)
            if grads is not None:
                scores /= exp_sums
                scores[label_idx] -= 1
                grads[f"{layer}_weights"][units] += scores @ sorted_outputs[rows]
                grads[f"{layer}_bias"][units, 0] += scores.sum(axis=1)
                sorted_grads[rows] += scores.T @ layer_weights

        apply_softmax(
            "class",
            slice(None),
            slice(None),
            np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)),
        )
        for (start, end), (low, high) in zip(
            pairwise(bounds.tolist()), pairwise(self.class_bounds.tolist())
        ):
            if end > start and high - low > 1:
                apply_softmax(
                    "symbol",
                    slice(low, high),
                    slice(start, end),
                    symbols[start:end] - low,
                )

        log_probs = np.zeros(len(targets))
        output_grads = np.zeros_like(outputs)
        log_probs[order] = sorted_log_probs
        if grads is not None:
            output_grads[order] = sorted_grads
        return log_probs, output_grads


class Trainer:
    """Trains a copy of the given parameters using truncated backpropagation through time and Adam."""

    def __init__(
        self,
        network: Network,
        parameters: np.ndarray,
        window_size: int,
        learning_rate: float,
    ):
        self.parameters = parameters.copy()
        self._network = network
        self._window = window_size
        self._rate = learning_rate
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._updates = 0

    def learn(self, symbols: np.ndarray, lanes: int) -> None:
        """Train for one pass over a document stream split into equal lanes, carrying the state across windows."""
        steps = -(-len(symbols) // lanes)
        inputs, targets = _pack_into_lanes(
            symbols, np.arange(len(symbols)), lanes, steps
        )
        gradient = np.zeros_like(self.parameters)
        state = np.zeros((self._network.width, lanes), np.float32)
        weights = self._network.named(self.parameters)
        grads = self._network.named(gradient)
        for window in (
            slice(start, start + self._window)
            for start in range(0, steps, self._window)
        ):
            gradient[:] = 0
            _, state = self._network.predict(
                weights, state, inputs[window], targets[window], grads
            )
            self._update(gradient / (self._window * lanes))

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        gradient /= max(1.0, float(np.linalg.norm(gradient)))
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        )
        self.parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-4)


def log_likelihoods(
    network: Network,
    parameters: np.ndarray,
    symbols: np.ndarray,
    bounds: np.ndarray,
    symbols_per_window: int = 8192,
) -> np.ndarray:
    """Return the natural log probability of each complete document in a ragged array.

    Documents are packed into lanes without being split, and the hidden state is carried across windows. Each result is
    therefore independent of the window size and of the other documents.
    """
    lengths = np.diff(bounds)
    steps = int(lengths.max())
    starts = np.zeros(len(lengths), np.int64)
    offset = 0
    for doc_idx in np.argsort(-lengths).tolist():
        if offset % steps + lengths[doc_idx] > steps:
            offset += -offset % steps
        starts[doc_idx] = offset
        offset += lengths[doc_idx]
    lanes = -(-offset // steps)
    positions = np.arange(len(symbols)) + np.repeat(starts - bounds[:-1], lengths)

    inputs, targets = _pack_into_lanes(symbols, positions, lanes, steps)
    weights = network.named(parameters)
    state = np.zeros((network.width, lanes), parameters.dtype)
    log_probs = np.empty((steps, lanes))
    window_size = max(1, symbols_per_window // lanes)
    for window in (
        slice(start, start + window_size) for start in range(0, steps, window_size)
    ):
        log_probs[window], state = network.predict(
            weights, state, inputs[window], targets[window]
        )
    return np.add.reduceat(log_probs.T.ravel()[positions], bounds[:-1])


def _pack_into_lanes(
    symbols: np.ndarray, positions: np.ndarray, lanes: int, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Place each symbol as a target at its lane-major position, with the preceding symbol as the input."""
    inputs = np.full(lanes * steps, END_SYMBOL, symbols.dtype)
    targets = np.full(lanes * steps, -1, symbols.dtype)
    inputs[positions[1:]], targets[positions] = symbols[:-1], symbols
    return inputs.reshape(lanes, steps).T.copy(), targets.reshape(lanes, steps).T.copy()
