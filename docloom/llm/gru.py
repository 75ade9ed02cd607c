"""A NumPy GRU language model (Cho et al., 2014) over a fixed symbol vocabulary.

The output is a class-factored softmax (Mikolov et al., 2011), so prediction cost scales roughly with the square
root of the vocabulary size. Documents are batched into parallel sequences (lanes) and processed one window of time
steps at a time. The hidden state carries over between windows and is reset after each end symbol. Backpropagation
through time (BPTT) is truncated at the start of each window.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np

from docloom.llm.batches import lengths_to_offsets, sum_segments

Weights = dict[str, np.ndarray]

# Time steps per truncated BPTT window.
WINDOW = 16

# Larger batches are faster per symbol. Short streams use fewer lanes so they still yield MIN_UPDATES updates.
MAX_LANES = 512
MIN_UPDATES = 100

# Symbols per window when scoring.
SCORED_AT_ONCE = 8192

# Adam hyperparameters: the moment decay rates (beta1, beta2) and the epsilon added to the denominator.
MOMENTUM, SMOOTHING, EPSILON = 0.9, 0.99, 1e-6

# Logits up to this magnitude need no max subtraction, as exp() neither overflows nor underflows in float32.
MAX_SAFE_LOGIT = 60


def _softmax(
    layer: np.ndarray, states: np.ndarray, targets: np.ndarray, compute_grad: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's log probability, given its row of ``states`` and a ``layer`` of shape (outputs, inputs).

    If ``compute_grad`` is set, the second result is the negative log probability's gradient w.r.t. the logits.
    """
    logits = layer @ states.T
    target_indices = np.arange(len(targets)) + len(targets) * targets
    if logits.max() > MAX_SAFE_LOGIT or logits[0].min() < -MAX_SAFE_LOGIT:
        logits -= logits.max(axis=0)
    log_p = logits.take(target_indices)
    exp_sums = np.ones(len(layer), layer.dtype) @ np.exp(logits, out=logits)
    if compute_grad:
        logits *= 1 / exp_sums
        logits.reshape(-1)[target_indices] -= 1
    return log_p - np.log(exp_sums), logits


def _sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values


@dataclass(frozen=True)
class Gru:
    """GRU language model. Output class ``c`` covers the symbols in ``[class_bounds[c], class_bounds[c + 1])``."""

    weights: Weights
    class_bounds: np.ndarray
    end_symbol: int

    @classmethod
    def untrained(cls, counts: np.ndarray, end_symbol: int, hidden_size: int) -> "Gru":
        """Initialise a model to the unigram distribution of ``counts``, which must be positive and sorted descending.

        Classes are balanced by the sum of the square roots of their counts, so frequent symbols get small classes.
        """
        sqrt_counts = np.sqrt(counts)
        classes = (
            (np.cumsum(sqrt_counts) - sqrt_counts)
            / sqrt_counts.sum()
            * math.ceil(math.sqrt(len(counts)) / 2)
        )
        class_sizes = np.unique_counts(classes.astype(int)).counts
        rng = np.random.default_rng(0)
        weights = {
            "embedding": rng.normal(0, 0.3, (len(counts), hidden_size)),
            "input": rng.normal(0, hidden_size**-0.5, (3 * hidden_size, hidden_size)),
            "state": rng.normal(0, hidden_size**-0.5, (3 * hidden_size, hidden_size)),
            # Spread the update gate biases over a range so that some units have long-term memory from the start.
            "gate_bias": np.concatenate(
                [np.linspace(-1, 3, hidden_size), np.zeros(2 * hidden_size)]
            )[:, None],
            "class": np.zeros((len(class_sizes), hidden_size)),
            "class_bias": np.log(
                sum_segments(counts, lengths_to_offsets(class_sizes)) / counts.sum()
            )[:, None],
            "symbol": np.zeros((len(counts), hidden_size)),
            "symbol_bias": np.log(counts / counts.sum())[:, None],
        }
        return cls(
            {name: value.astype(np.float32) for name, value in weights.items()},
            lengths_to_offsets(class_sizes),
            end_symbol,
        )

    def vector(self) -> np.ndarray:
        return np.concatenate([value.ravel() for value in self.weights.values()])

    def with_vector(self, vector: np.ndarray) -> "Gru":
        """Return a model whose weights are views into the flat parameter ``vector``."""
        parts = np.split(
            vector, np.cumsum([value.size for value in self.weights.values()])[:-1]
        )
        weights = {
            name: part.reshape(value.shape)
            for (name, value), part in zip(self.weights.items(), parts)
        }
        return Gru(weights, self.class_bounds, self.end_symbol)

    def _unroll(
        self, inputs: np.ndarray, state: np.ndarray, cache: list | None = None
    ) -> tuple:
        """Run the forward pass on ``inputs`` (steps, lanes). Return a hidden state row per input and the final state.

        Each row ends with a constant 1 for the output bias. If ``cache`` is given, the activations needed for
        backpropagation are appended to it.
        """
        w, hidden_size = self.weights, len(state)
        states = np.ones((*inputs.shape, hidden_size + 1), state.dtype)
        for step, symbols in enumerate(inputs):
            ended_lanes = np.flatnonzero(symbols == self.end_symbol)
            prev_state = state.copy()
            prev_state[:, ended_lanes] = 0
            embedded = w["embedding"].take(symbols, axis=0)
            input_proj = w["input"] @ embedded.T
            state_proj = w["state"] @ prev_state
            input_proj += w["gate_bias"]
            gates = input_proj[:-hidden_size]
            candidate = input_proj[-hidden_size:]
            gates += state_proj[:-hidden_size]
            update = _sigmoid_in_place(gates)[:hidden_size]
            reset = gates[hidden_size:]
            gated = reset * state_proj[-hidden_size:]
            candidate += gated
            state_delta = prev_state - np.tanh(candidate, out=candidate)
            state_delta *= update
            state = candidate + state_delta
            states[step, :, :-1] = state.T
            if cache is not None:
                cache.append(
                    (
                        embedded,
                        ended_lanes,
                        prev_state,
                        update,
                        reset,
                        gated,
                        candidate,
                        state_delta,
                    )
                )
        return states.reshape(-1, hidden_size + 1), state

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: Weights | None = None
    ) -> tuple:
        """Return the targets' log probabilities and, given a ``gradient`` to fill, the loss gradient w.r.t. states."""
        w = self.weights
        class_sizes = np.diff(self.class_bounds)
        compute_grad = gradient is not None
        class_layer, symbol_layer = (
            np.hstack([w[name], w[f"{name}_bias"]]) for name in ("class", "symbol")
        )
        classes = np.repeat(np.arange(len(class_sizes)), class_sizes).take(targets)
        log_p, d_class_logits = _softmax(class_layer, states, classes, compute_grad)

        order = np.argsort(
            classes.astype(np.min_scalar_type(len(class_sizes))), kind="stable"
        )
        row_offsets = lengths_to_offsets(
            np.bincount(classes, minlength=len(class_sizes))
        )
        sorted_states = states.take(order, axis=0)
        local_targets = (targets - self.class_bounds.take(classes)).take(order)
        log_p_in_class = np.zeros_like(log_p)
        d_symbol_layer = np.zeros_like(symbol_layer)
        d_sorted_states = np.zeros_like(states[:, :-1]) if compute_grad else None
        for c in np.flatnonzero((np.diff(row_offsets) > 0) & (class_sizes > 1)):
            rows = slice(row_offsets[c], row_offsets[c + 1])
            class_slice = slice(self.class_bounds[c], self.class_bounds[c + 1])
            log_p_in_class[rows], d_symbol_logits = _softmax(
                symbol_layer[class_slice],
                sorted_states[rows],
                local_targets[rows],
                compute_grad,
            )
            if compute_grad:
                np.matmul(
                    d_symbol_logits,
                    sorted_states[rows],
                    out=d_symbol_layer[class_slice],
                )
                np.matmul(
                    d_symbol_logits.T,
                    w["symbol"][class_slice],
                    out=d_sorted_states[rows],
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        log_p += log_p_in_class.take(inverse_order)
        if not compute_grad:
            return log_p, None
        for name, values in (
            ("class", d_class_logits @ states),
            ("symbol", d_symbol_layer),
        ):
            gradient[name][:], gradient[f"{name}_bias"][:] = (
                values[:, :-1],
                values[:, -1:],
            )
        return log_p, d_class_logits.T @ w["class"] + d_sorted_states.take(
            inverse_order, axis=0
        )

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple:
        """Return the summed negative log-likelihood, its flattened gradient and the final state for one window."""
        w = self.weights
        flat_gradient = np.zeros_like(self.vector())
        cache = []
        gradient = self.with_vector(flat_gradient).weights
        states, last_state = self._unroll(inputs, state, cache)
        log_p, d_states = self._predict(states, targets.ravel(), gradient)
        d_states = d_states.reshape(*inputs.shape, -1)
        d_state = np.zeros_like(state)
        d_embedded = np.empty((len(state), *inputs.shape), state.dtype)
        # d_proj holds the input projection's gradient, then the state projection's once its last third is reset-gated.
        d_proj = np.tile(d_state, (3, 1))
        lane_ones = np.ones(inputs.shape[1], state.dtype)
        d_update, d_reset, d_candidate = np.split(d_proj, 3)
        for step in reversed(range(len(inputs))):
            (
                embedded,
                ended_lanes,
                prev_state,
                update,
                reset,
                gated,
                candidate,
                state_delta,
            ) = cache.pop()
            d_state += d_states[step].T
            d_carry = d_state * update
            d_tanh_out = d_state - d_carry
            np.multiply(d_tanh_out, state_delta, out=d_update)
            np.multiply(d_tanh_out, 1 - candidate * candidate, out=d_candidate)
            d_candidate_proj = d_candidate * reset
            np.multiply(d_candidate - d_candidate_proj, gated, out=d_reset)
            gradient["input"] += d_proj @ embedded
            gradient["gate_bias"][:, 0] += d_proj @ lane_ones
            d_embedded[:, step] = w["input"].T @ d_proj
            d_candidate[:] = d_candidate_proj
            gradient["state"] += d_proj @ prev_state.T
            d_state = d_carry + w["state"].T @ d_proj
            d_state[:, ended_lanes] = 0
        symbols = inputs.ravel().astype(np.intp)
        for unit, values in enumerate(d_embedded):
            gradient["embedding"][:, unit] = np.bincount(
                symbols, values.ravel(), len(w["embedding"])
            )
        return -log_p.sum(dtype=np.float64), flat_gradient, last_state

    def _lanes(
        self, stream: np.ndarray, n_lanes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split a stream into lanes, padding by wrapping around. Return the inputs, targets and initial state."""
        inputs = np.insert(stream[:-1], 0, self.end_symbol)
        shape = (n_lanes, -(-len(stream) // n_lanes))
        return (
            np.resize(inputs, shape).T.copy(),
            np.resize(stream, shape).T.copy(),
            self._cleared(n_lanes),
        )

    def _cleared(self, n_lanes: int) -> np.ndarray:
        return np.zeros(
            (self.weights["state"].shape[1], n_lanes), self.weights["state"].dtype
        )

    def trained(self, stream: np.ndarray, lr_range: tuple[float, float]) -> "Gru":
        """Return a copy trained with Adam for one pass over concatenated documents, on a linear learning rate schedule."""
        n_lanes = min(max(len(stream) // (WINDOW * MIN_UPDATES), 1), MAX_LANES)
        inputs, targets, state = self._lanes(stream, n_lanes)
        params = self.vector()
        starts = range(0, len(inputs), WINDOW)
        model = self.with_vector(params)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for n_updates, (start, lr) in enumerate(
            zip(starts, np.linspace(*lr_range, len(starts)).tolist()), 1
        ):
            steps = slice(start, start + WINDOW)
            _, gradient, state = model.backpropagate(
                inputs[steps], targets[steps], state
            )
            gradient /= WINDOW * n_lanes
            first_moment += (1 - MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - SMOOTHING) * (gradient * gradient - second_moment)
            bias_corrected_lr = (
                lr * math.sqrt(1 - SMOOTHING**n_updates) / (1 - MOMENTUM**n_updates)
            )
            params -= (
                bias_corrected_lr * first_moment / (np.sqrt(second_moment) + EPSILON)
            )
        return model

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's natural log-likelihood. Documents are greedily packed, unsplit, into the shortest lane."""
        lengths = np.diff(offsets)
        n_lanes = min(len(symbols) // lengths.max(), MAX_LANES)
        lane_heap = [(0, lane) for lane in range(n_lanes)]
        doc_spans = [None] * len(lengths)
        for doc in np.argsort(-lengths, kind="stable"):
            start, lane = lane_heap[0]
            end = start + int(lengths[doc])
            doc_spans[doc] = lane, slice(start, end)
            heapq.heapreplace(lane_heap, (end, lane))
        n_steps = max(lane_heap)[0]
        window = SCORED_AT_ONCE // n_lanes
        state = self._cleared(n_lanes)
        lanes = np.full((n_lanes, 1 + n_steps), self.end_symbol, symbols.dtype)
        inputs = lanes[:, :-1]
        targets = lanes[:, 1:]
        log_p = np.empty((n_lanes, n_steps), state.dtype)
        for span, doc_symbols in zip(doc_spans, np.split(symbols, offsets[1:-1])):
            targets[span] = doc_symbols
        for start in range(0, n_steps, window):
            steps = slice(start, start + window)
            states, state = self._unroll(inputs[:, steps].T.copy(), state)
            log_p[:, steps] = (
                self._predict(states, targets[:, steps].T.ravel())[0]
                .reshape(-1, n_lanes)
                .T
            )
        return np.array([log_p[span].sum(dtype=np.float64) for span in doc_spans])
