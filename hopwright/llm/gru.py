"""A GRU language model with a class-factored softmax, run within a single task.

The probability of a symbol is P(class) * P(symbol | class), so each step evaluates a few dozen
outputs instead of thousands. Sequences are packed into parallel batch slots and processed one
window of steps at a time. The hidden state carries over between windows, but gradients do not
(truncated backpropagation through time, or BPTT). Arrays are laid out as (step, feature, batch).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# End-of-sequence symbol. It is also the next sequence's first input and resets the state to zero.
END_SYMBOL = 0

WINDOW = 16
MAX_BATCH_SIZE = 512
LEARNING_RATE = 0.02

# Short streams use a smaller batch size so that they still yield about this many updates.
_MIN_UPDATES = 128
_MIN_BATCH_SIZE = 16
_ADAM_BETAS = (0.9, 0.99)


class Weights(NamedTuple):
    """Views into one flat parameter vector.

    The last column of `from_input`, `to_class` and `to_symbol` is the bias.
    """

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    to_symbol: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations from the forward pass over one window, cached for the backward pass."""

    embedded: np.ndarray
    goes_on: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    after: np.ndarray


class GatedRecurrentNetwork:
    """A next-symbol prediction model, initialized to the unigram distribution of `frequencies`.

    Attributes:
        vector: the flat parameter vector. Assign to `vector[:]` to load different parameters.
    """

    def __init__(
        self, frequencies: np.ndarray, hidden_size: int, dtype: type = np.float32
    ) -> None:
        # Binning by square-root frequency puts common symbols in small classes (Mikolov et al., 2011).
        frequency_order = np.argsort(-frequencies, kind="stable")
        sqrt_freqs = np.sqrt(frequencies[frequency_order])
        scaled_cdf = (
            (np.cumsum(sqrt_freqs) - sqrt_freqs)
            / sqrt_freqs.sum()
            * math.isqrt(len(sqrt_freqs) // 4 + 1)
        )
        _, class_starts, classes = np.unique(
            scaled_cdf.astype(int), return_index=True, return_inverse=True
        )
        self._rank = np.argsort(frequency_order)
        self._class_of_rank = classes.astype(np.uint16)
        self._class_bounds = [*class_starts.tolist(), len(sqrt_freqs)]
        self._width = hidden_size
        self._shapes = Weights(
            embedding=(len(sqrt_freqs), hidden_size),
            from_input=(3 * hidden_size, hidden_size + 1),
            from_state=(3 * hidden_size, hidden_size),
            to_class=(len(class_starts), hidden_size + 1),
            to_symbol=(len(sqrt_freqs), hidden_size + 1),
        )
        n_params = sum(map(math.prod, self._shapes))
        self.vector = (
            np.random.default_rng(0)
            .normal(0, 0.5 / math.sqrt(hidden_size), n_params)
            .astype(dtype)
        )
        weights = self._views(self.vector)
        weights.to_class[:] = weights.to_symbol[:] = 0
        weights.to_class[:, -1] = np.log(
            np.add.reduceat(frequencies[frequency_order], class_starts)
        )
        weights.to_symbol[:, -1] = np.log(frequencies[frequency_order])
        # Spread the update gate biases so that initial memory timescales range from one step to dozens.
        weights.from_input[hidden_size : 2 * hidden_size, -1] = np.linspace(
            -2, 3, hidden_size
        )

    def score(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each of the sequences concatenated in `symbols`."""
        batch_size = int(np.clip(len(symbols) // lengths.max(), 1, MAX_BATCH_SIZE))
        slots, starts = _assign_batch_slots(lengths, batch_size)
        batch = np.full(
            (batch_size, (starts + lengths).max() + 1), END_SYMBOL, symbols.dtype
        )
        for slot, start, sequence in zip(
            slots, starts, np.split(symbols, np.cumsum(lengths))
        ):
            batch[slot, start + 1 : start + 1 + len(sequence)] = sequence
        log_probs = np.zeros(batch.shape, self.vector.dtype)
        state = np.zeros((self._width, batch_size), self.vector.dtype)
        for window_start, inputs, targets in _iter_bptt_windows(batch):
            window_log_probs, state = self.run(inputs, targets, state)
            log_probs[:, window_start : window_start + len(window_log_probs)] = (
                window_log_probs.T
            )
        spans = zip(slots, starts, starts + lengths)
        return np.array(
            [log_probs[slot, start:end].sum(dtype=float) for slot, start, end in spans]
        )

    def train(self, streams: Iterator[np.ndarray], rate: float = LEARNING_RATE) -> int:
        """Train for one epoch with Adam on streams of whole sequences and return the symbol count."""
        gradient, first_moment, second_moment = (
            np.zeros_like(self.vector) for _ in range(3)
        )
        n_updates = n_symbols = 0
        for stream in streams:
            n_symbols += len(stream)
            batch_size = int(
                np.clip(
                    len(stream) // (WINDOW * _MIN_UPDATES),
                    _MIN_BATCH_SIZE,
                    MAX_BATCH_SIZE,
                )
            )
            n_steps = math.ceil(len(stream) / batch_size)
            # Wrap around so that the last batch slot is padded from the start of the stream.
            padded_stream = np.resize(np.roll(stream, 1), batch_size * n_steps + 1)
            batch = np.lib.stride_tricks.sliding_window_view(
                padded_stream, n_steps + 1
            )[::n_steps]
            state = np.zeros((self._width, batch_size), self.vector.dtype)
            for _, inputs, targets in _iter_bptt_windows(batch):
                _, state = self.run(inputs, targets, state, gradient)
                n_updates += 1
                first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
                second_moment += (1 - _ADAM_BETAS[1]) * (
                    gradient * gradient - second_moment
                )
                bias_correction1, bias_correction2 = (
                    1 - beta**n_updates for beta in _ADAM_BETAS
                )
                # An epsilon of 1 prevents full-size updates for rare symbols.
                self.vector -= (
                    rate
                    / bias_correction1
                    * first_moment
                    / (np.sqrt(second_moment / bias_correction2) + 1)
                )
        return n_symbols

    def run(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-probabilities of one window's `targets` and the final hidden state.

        If given, `gradient` is overwritten with the gradient of the summed negative log-likelihood.
        """
        weights = self._views(self.vector)
        grads = None if gradient is None else self._views(gradient)
        cache = self._forward(weights, inputs, state)
        outputs = np.ones((*inputs.shape, self._width + 1), self.vector.dtype)
        outputs[:, :, :-1] = cache.after.transpose(0, 2, 1)
        outputs = outputs.reshape(inputs.size, -1)
        log_probs, grad_outputs = self._predict(
            weights, outputs, self._rank[targets].ravel(), grads
        )
        if grads is not None:
            grad_outputs = grad_outputs.reshape(*inputs.shape, -1)[:, :, :-1].transpose(
                0, 2, 1
            )
            self._backward(
                weights, inputs, cache, np.ascontiguousarray(grad_outputs), grads
            )
        return log_probs.reshape(inputs.shape), cache.after[-1]

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        hidden_size = self._width
        dtype = self.vector.dtype
        embedded = np.ones((*inputs.shape, hidden_size + 1), dtype)
        embedded[:, :, :-1] = weights.embedding.take(inputs, axis=0)
        gates = weights.from_input @ embedded.transpose(0, 2, 1)
        state_mask = (inputs != END_SYMBOL).astype(dtype)
        prev_states, gated_projections, next_states = np.empty(
            (3, len(inputs), *state.shape), dtype
        )
        for step, step_gates in enumerate(gates):
            state = np.multiply(state, state_mask[step], out=prev_states[step])
            state_projection = weights.from_state @ state
            sigmoid_gates, (reset, update, candidate) = step_gates[
                : 2 * hidden_size
            ], step_gates.reshape(3, hidden_size, -1)
            sigmoid_gates += state_projection[: 2 * hidden_size]
            _sigmoid_inplace(sigmoid_gates)
            candidate += np.multiply(
                reset, state_projection[2 * hidden_size :], out=gated_projections[step]
            )
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, update * (state - candidate), out=next_states[step]
            )
        return _ForwardCache(
            embedded, state_mask, prev_states, gated_projections, gates, next_states
        )

    def _predict(
        self,
        weights: Weights,
        outputs: np.ndarray,
        ranks: np.ndarray,
        grads: Weights | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log-probabilities of `ranks` and, given `grads`, the gradient w.r.t. `outputs`."""
        classes = self._class_of_rank[ranks]
        order = np.argsort(classes, kind="stable")
        group_ends = np.cumsum(
            np.bincount(classes, minlength=len(weights.to_class))
        ).tolist()
        sorted_outputs = outputs.take(order, axis=0)
        ranks = ranks[order]
        log_probs, grad_logits = _log_softmax_with_grad(
            weights.to_class @ sorted_outputs.T, classes[order], grads is not None
        )
        if grads is not None:
            grads.to_class[:] = grad_logits @ sorted_outputs
            grad_outputs = grad_logits.T @ weights.to_class
        for (start, end), (rank_start, rank_end) in zip(
            pairwise([0, *group_ends]), pairwise(self._class_bounds)
        ):
            symbol_weights = weights.to_symbol[rank_start:rank_end]
            class_outputs = sorted_outputs[start:end]
            symbol_log_probs, grad_logits = _log_softmax_with_grad(
                symbol_weights @ class_outputs.T,
                ranks[start:end] - rank_start,
                grads is not None,
            )
            log_probs[start:end] += symbol_log_probs
            if grads is not None:
                grads.to_symbol[rank_start:rank_end] = grad_logits @ class_outputs
                grad_outputs[start:end] += grad_logits.T @ symbol_weights
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            None if grads is None else grad_outputs.take(inverse_order, axis=0)
        )

    def _backward(
        self,
        weights: Weights,
        inputs: np.ndarray,
        window: _ForwardCache,
        errors: np.ndarray,
        grads: Weights,
    ) -> None:
        hidden_size = self._width
        grads.from_input[:] = grads.from_state[:] = 0
        grad_gates = np.empty_like(window.gates[0])
        grad_inputs = np.empty_like(errors)
        grad_reset, grad_update, grad_candidate = grad_gates.reshape(3, hidden_size, -1)
        grad_state = np.zeros_like(errors[0])
        for step in reversed(range(len(inputs))):
            reset, update, candidate = window.gates[step].reshape(3, hidden_size, -1)
            grad_state += errors[step]
            grad_carry = grad_state * update
            grad_state -= grad_carry
            np.multiply(grad_state, 1 - candidate * candidate, out=grad_candidate)
            np.multiply(grad_state, window.after[step] - candidate, out=grad_update)
            np.multiply(
                grad_candidate * window.recalled[step], 1 - reset, out=grad_reset
            )
            grads.from_input[:] += grad_gates @ window.embedded[step]
            np.matmul(weights.from_input[:, :-1].T, grad_gates, out=grad_inputs[step])
            grad_candidate *= reset
            grads.from_state[:] += grad_gates @ window.before[step].T
            grad_state = (
                grad_carry + weights.from_state.T @ grad_gates
            ) * window.goes_on[step]
        symbols = inputs.ravel().astype(np.intp)
        for feature in range(hidden_size):
            grad_by_symbol = np.bincount(
                symbols, grad_inputs[:, feature].ravel(), len(weights.embedding)
            )
            grads.embedding[:, feature] = grad_by_symbol

    def _views(self, vector: np.ndarray) -> Weights:
        parts = np.split(
            vector, np.cumsum([math.prod(shape) for shape in self._shapes])
        )
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )


def _iter_bptt_windows(
    batch: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each window's start step, inputs and targets from a batch with one row per slot."""
    for start in range(0, batch.shape[1] - 1, WINDOW):
        window_symbols = np.ascontiguousarray(
            batch[:, start : start + WINDOW + 1].T, np.intp
        )
        yield start, window_symbols[:-1], window_symbols[1:]


def _assign_batch_slots(
    lengths: np.ndarray, batch_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign sequences, longest first, to the least-loaded slot. Return slots and start steps."""
    slots, starts = np.empty((2, len(lengths)), np.int64)
    slot_heap = [(0, slot) for slot in range(batch_size)]
    for index in np.argsort(-lengths, kind="stable"):
        starts[index], slots[index] = start, slot = slot_heap[0]
        heapq.heapreplace(slot_heap, (start + int(lengths[index]), slot))
    return slots, starts


def _sigmoid_inplace(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _log_softmax_with_grad(
    logits: np.ndarray, targets: np.ndarray, compute_grad: bool
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each column's target log-probability and, optionally, the cross-entropy gradient."""
    flat_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(flat_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / sum_exp
        logits.ravel()[flat_indices] -= 1
    return target_logits - np.log(sum_exp), logits if compute_grad else None
