"""A gated recurrent unit (GRU) network (Cho et al., 2014) for next-symbol prediction.

The output layer is a class-factored softmax (Goodman, 2001), so a prediction costs about twice the square root of the
vocabulary size. Sequences are processed in batches; arrays hold one column for each sequence and time step.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Window length for truncated backpropagation through time; the hidden state still carries across windows.
BPTT_STEPS = 16
# Symbols per window: large enough to amortise NumPy overhead, small enough to fit in the CPU cache.
WINDOW_SYMBOLS = 16_000
# Short streams use a smaller batch size, down to MIN_LANES, so that they still get MIN_UPDATES weight updates.
MIN_LANES, MIN_UPDATES = 8, 128
# Logits up to this magnitude can be exponentiated and summed in float32 without subtracting the maximum.
MAX_SAFE_LOGIT = 70


class Weights(NamedTuple):
    """Views into a flat parameter vector.

    Gates are stacked in the order update, reset, candidate. The last column of each output matrix is the bias.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    members: np.ndarray


class ForwardCache(NamedTuple):
    """Activations from the forward pass over one window, cached for the backward pass.

    ``after`` is indexed by (unit, step, sequence). The other arrays are time-major, so each step is a contiguous block.
    """

    gates: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


class Gru:
    """A GRU language model. Output class ``c`` contains the symbols in ``range(bounds[c], bounds[c + 1])``."""

    def __init__(
        self,
        bounds: np.ndarray,
        hidden_size: int,
        flat_weights: np.ndarray | None = None,
    ):
        self.bounds, self.hidden = bounds, hidden_size
        # The start-of-document input symbol, which also resets the hidden state.
        self.start = n = int(bounds[-1])
        self.class_of = np.repeat(
            np.arange(len(bounds) - 1, dtype=np.int16), np.diff(bounds)
        )
        self.shapes = [
            (3 * hidden_size, n + 1),
            (3 * hidden_size, hidden_size),
            (len(bounds) - 1, hidden_size + 1),
            (n, hidden_size + 1),
        ]
        self.flat = (
            np.zeros(sum(a * b for a, b in self.shapes), np.float32)
            if flat_weights is None
            else flat_weights
        )

    @classmethod
    def from_frequencies(cls, frequencies: np.ndarray, hidden_size: int) -> "Gru":
        """Initialise a network to predict roughly the given frequencies, which must be positive and descending."""
        n = len(frequencies)
        # Binning by square-root frequency puts frequent symbols in small classes, which are the cheapest to predict.
        cumulative = np.cumsum(np.sqrt(frequencies))
        class_starts = np.searchsorted(
            cumulative, np.linspace(0, cumulative[-1], int(n**0.5), endpoint=False)
        )
        network = cls(np.unique([*class_starts, n]), hidden_size)
        network.flat[:] = np.random.default_rng(0).normal(0, 0.1, len(network.flat))
        weights = network.views(network.flat)
        # Bias the update gates towards zero so that the hidden state retains context from the start of training.
        weights.inputs[:hidden_size] -= np.linspace(0, 3, hidden_size)[:, None]
        weights.classes[:, -1] = np.log(
            np.add.reduceat(frequencies, network.bounds[:-1]) / frequencies.sum()
        )
        weights.members[:, -1] = np.log(frequencies / frequencies.sum())
        return network

    def with_weights(self, flat_weights: np.ndarray) -> "Gru":
        """Return a network with the same architecture and the given weights."""
        return Gru(self.bounds, self.hidden, flat_weights)

    def views(self, flat: np.ndarray) -> Weights:
        """Return matrix views into a flat vector of weights or gradients."""
        parts = np.split(flat, np.cumsum([a * b for a, b in self.shapes])[:-1])
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self.shapes))
        )

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's log-likelihood (natural log), carrying its hidden state across all windows."""
        weights = self.views(self.flat)
        inputs = self._inputs(symbols, offsets)
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        totals = np.zeros(len(order))
        state = np.zeros((self.hidden, len(order)), self.flat.dtype)
        first_step = 0
        while n_active := np.count_nonzero(lengths > first_step):
            steps = np.arange(
                first_step, min(first_step + WINDOW_SYMBOLS // n_active + 1, lengths[0])
            )[:, None]
            indices = np.minimum(starts[:n_active] + steps, len(symbols) - 1)
            states = self._forward(weights, inputs[indices], state[:, :n_active]).after
            log_p, _ = self._predict(weights, states, symbols[indices].ravel())
            totals[order[:n_active]] += log_p.reshape(indices.shape).sum(
                0, np.float64, where=steps < lengths[:n_active]
            )
            state = states[:-1, -1]
            first_step = first_step + len(steps)
        return totals

    def train(
        self, symbols: np.ndarray, offsets: np.ndarray, optimiser: "Adam"
    ) -> None:
        """Train for one epoch, with one weight update per window.

        The concatenated documents are split into a batch of equal-length sequences.
        """
        inputs = self._inputs(symbols, offsets)
        n = len(symbols)
        batch_size = min(
            max(n // (BPTT_STEPS * MIN_UPDATES), MIN_LANES),
            WINDOW_SYMBOLS // BPTT_STEPS,
        )
        length = -(-n // batch_size)
        state = np.zeros((self.hidden, batch_size), self.flat.dtype)
        for start in range(0, length, BPTT_STEPS):
            indices = (
                np.arange(batch_size) * length
                + np.arange(start, min(start + BPTT_STEPS, length))[:, None]
            ) % n
            gradient, state = self.gradient(inputs[indices], symbols[indices], state)
            optimiser.step(self.flat, gradient / (batch_size * BPTT_STEPS))

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's negative log-likelihood and the final hidden state."""
        flat_gradients = np.zeros_like(self.flat)
        size = self.hidden
        weights = self.views(self.flat)
        gradients = self.views(flat_gradients)
        cache = self._forward(weights, inputs, state)
        _, d_outputs = self._predict(weights, cache.after, targets.ravel(), gradients)
        d_outputs = d_outputs.reshape(size, *inputs.shape)
        d_state = np.zeros_like(cache.before[0])
        d_hidden_proj = np.empty_like(cache.gates[0])
        state_masks = self._carried(inputs)
        d_update, d_reset, d_candidate_proj = np.split(d_hidden_proj, 3)
        for step in reversed(range(len(inputs))):
            gates = cache.gates[step]
            prev_state = cache.before[step]
            update = gates[:size]
            reset = gates[size:-size]
            candidate = gates[-size:]
            d_state += d_outputs[:, step]
            d_state_gated = d_state * update
            d_state -= d_state_gated
            np.multiply(d_state * update, candidate - prev_state, out=d_update)
            # From here on, the gate activations are overwritten in place with their gradients.
            d_candidate = np.multiply(
                d_state_gated, 1 - candidate * candidate, out=candidate
            )
            np.multiply(d_candidate, reset, out=d_candidate_proj)
            np.multiply(d_candidate_proj * cache.recalled[step], 1 - reset, out=d_reset)
            gates[:-size] = d_hidden_proj[:-size]
            gradients.recurrent[:] += d_hidden_proj @ prev_state.T
            d_state += weights.recurrent.T @ d_hidden_proj
            d_state *= state_masks[step]
        columns = inputs.ravel().astype(np.intp)
        for gate, row in enumerate(gradients.inputs):
            row[:] = np.bincount(
                columns, cache.gates[:, gate].astype(np.float64).ravel(), len(row)
            )
        return flat_gradients, cache.after[:-1, -1]

    def _inputs(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        inputs = np.roll(symbols, 1)
        inputs[offsets[:-1]] = self.start
        return inputs

    def _carried(self, inputs: np.ndarray) -> np.ndarray:
        return (inputs != self.start).astype(self.flat.dtype)

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> ForwardCache:
        size, (steps, batch_size) = self.hidden, inputs.shape
        prev_states, candidate_proj = np.empty(
            (2, steps, size, batch_size), state.dtype
        )
        gates = np.empty((steps, 3 * size, batch_size), state.dtype)
        states = np.ones((size + 1, steps, batch_size), state.dtype)
        # sigmoid(x) = (1 + tanh(x / 2)) / 2. Halving the weights once avoids halving every pre-activation.
        scale = np.repeat(np.array([0.5, 0.5, 1], state.dtype), size)[:, None]
        input_weights = weights.inputs * scale
        recurrent_weights = weights.recurrent * scale
        for step, state_mask in enumerate(self._carried(inputs)):
            input_weights.take(inputs[step], axis=1, out=gates[step], mode="clip")
            sigmoid_gates = gates[step, :-size]
            candidate = gates[step, -size:]
            hidden_proj = recurrent_weights @ np.multiply(
                state, state_mask, out=prev_states[step]
            )
            sigmoid_gates += hidden_proj[:-size]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate_proj[step] = hidden_proj[-size:]
            candidate += sigmoid_gates[size:] * hidden_proj[-size:]
            state = np.tanh(candidate, out=candidate) - prev_states[step]
            state *= sigmoid_gates[:size]
            state += prev_states[step]
            states[:-1, step] = state
        return ForwardCache(gates, prev_states, candidate_proj, states)

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        gradients: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log probabilities of the targets.

        If ``gradients`` is given, fill in its output layers and also return the loss gradient for the hidden states.
        """
        order = np.argsort(self.class_of[targets], kind="stable")
        states = states.reshape(len(states), -1).take(order, axis=1, mode="clip")
        targets = targets[order]
        classes = self.class_of[targets]
        class_offsets = np.searchsorted(classes, np.arange(len(self.bounds))).tolist()
        # Each softmax is (weight matrix name, matrix rows, state columns, target labels).
        softmaxes = [("classes", slice(None), slice(None), classes)]
        for (low, high), (start, end) in zip(
            pairwise(self.bounds.tolist()), pairwise(class_offsets)
        ):
            if high - low > 1 and end > start:
                softmaxes.append(
                    (
                        "members",
                        slice(low, high),
                        slice(start, end),
                        targets[start:end] - low,
                    )
                )

        # Hidden states lie in [-1, 1], so the L1 norms of the weight rows bound the logits.
        logit_bound = max(
            np.abs(matrix).sum(axis=1).max()
            for matrix in (weights.classes, weights.members)
        )
        log_p = np.zeros(len(targets), states.dtype)
        indices = np.arange(len(targets))
        d_states = np.zeros(
            (self.hidden if gradients else 0, len(targets)), states.dtype
        )
        for name, rows, columns, labels in softmaxes:
            matrix = getattr(weights, name)[rows]
            scores = matrix @ states[:, columns]
            if logit_bound > MAX_SAFE_LOGIT:
                scores -= scores.max(axis=0)
            target_indices = labels * np.intp(len(labels)) + indices[: len(labels)]
            target_logits = scores.take(target_indices)
            sum_exp = np.exp(scores, out=scores).sum(axis=0)
            log_p[columns] += target_logits - np.log(sum_exp)
            if gradients:
                scores *= 1 / sum_exp
                scores.ravel()[target_indices] -= 1
                getattr(gradients, name)[rows] = scores @ states[:, columns].T
                d_states[:, columns] += matrix[:, :-1].T @ scores
        inverse_order = np.empty_like(order)
        inverse_order[order] = indices
        return log_p[inverse_order], d_states.take(inverse_order, axis=1, mode="clip")


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015)."""

    def __init__(self, learning_rate: float):
        self.rate = learning_rate
        self.steps = 0
        self.mean = 0
        self.square = 0

    def step(self, weights: np.ndarray, gradient: np.ndarray) -> None:
        """Update the weights in place."""
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * gradient * gradient
        step_size = self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        weights -= step_size * self.mean / (np.sqrt(self.square) + 1e-5)
