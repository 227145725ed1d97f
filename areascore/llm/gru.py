"""A bidirectional GRU for per-byte sequence labelling, implemented in numpy.

Each direction uses the hard sigmoid ``s(x) = clip(x / 4 + 1 / 2, 0, 1)`` and the softsign
``t(x) = x / (1 + |x|)``, which are much cheaper than sigmoid and tanh::

    update    = s(E_update[byte] + state @ U_update)
    reset     = s(E_reset[byte] + state @ U_reset)
    candidate = t(E_candidate[byte] + reset * (state @ U_candidate))
    state     = state + update * (candidate - state)

A softmax layer over both directions' hidden states gives the class probabilities at each position.
Time steps are vectorized across both directions and all texts in a batch, so each step takes only
a few operations on large arrays.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Right-pads short windows. Its embedding stays zero, so a zero hidden state remains zero.
PADDING = 256
N_SYMBOLS = 257
N_GATES = 3
GATE_SLOPE = 0.25
# Batch size, chosen so that one time step fits in a CPU core's cache.
TEXTS_AT_ONCE = 512
# Adam's decay rates and guard against division by zero (Kingma and Ba, 2015).
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8


class Network(NamedTuple):
    """The network weights, or their gradients.

    Shapes are ``embedding`` (gate, direction * symbol, unit), ``recurrent`` (gate, direction, unit,
    unit) and ``output`` (direction, class, unit). There are no biases, so bytes unseen in training
    favour no class.
    """

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray


class _Step(NamedTuple):
    gates: np.ndarray
    recalled: np.ndarray
    before: np.ndarray
    state: np.ndarray


def init_network(n_classes: int, units: int, rng: np.random.Generator) -> Network:
    def sample(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(units), shape).astype(np.float32)

    embedding = np.zeros((N_GATES, 2 * N_SYMBOLS, units), np.float32)
    return Network(
        embedding, sample(N_GATES, 2, units, units), sample(2, n_classes, units)
    )


def zero_state(network: Network, n_texts: int) -> np.ndarray:
    """Return the all-zero initial hidden state, of shape (direction, text, unit)."""
    return np.zeros((2, n_texts, network.embedding.shape[-1]), network.embedding.dtype)


def compute_logits(
    network: Network, windows: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.floating]:
    """Compute logits of shape (window, class, position) from symbols of shape (window, position).

    ``bounds`` delimits each text's consecutive windows, of which only the last is padded. Each
    direction carries its hidden state across those windows. To halve their size, the logits are
    quantized to int16 and returned with their scale factor.
    """
    # Hidden states lie in [-1, 1], so the L1 norm of the output weights bounds every logit.
    scale = (np.abs(network.output).sum(axis=(0, 2)).max() + 1) / 2**15
    output = network.output / scale
    logits = np.zeros(
        (len(windows), network.output.shape[1], windows.shape[1]), np.int16
    )
    longest_first = np.argsort(-np.diff(bounds), kind="stable")
    starts = bounds[longest_first]
    ends = bounds[longest_first + 1]
    state = zero_state(network, len(starts))
    for offset in range(np.diff(bounds).max(initial=0)):
        n_active = np.count_nonzero(starts + offset < ends)
        for batch_start in range(0, n_active, TEXTS_AT_ONCE):
            batch = slice(batch_start, min(batch_start + TEXTS_AT_ONCE, n_active))
            fwd_idx = starts[batch] + offset
            bwd_idx = ends[batch] - 1 - offset
            symbols = _bidirectional_indices(windows[fwd_idx].T, windows[bwd_idx].T)
            states = np.array(
                [step.state for step in _run(network, symbols, state[:, batch])]
            )
            state[:, batch] = states[-1]
            fwd_logits, bwd_logits = (
                (output @ states.mT).astype(np.int16).transpose(1, 3, 2, 0)
            )
            logits[fwd_idx] += fwd_logits
            logits[bwd_idx] += bwd_logits[..., ::-1]
    return logits, scale


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the second axis, in place."""
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def loss_and_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray, state: np.ndarray
) -> tuple[float, Network, np.ndarray]:
    """Return the mean cross-entropy per byte, its gradients and the final hidden state.

    ``windows`` has shape (position, window). Gradients use backpropagation through time.
    """
    symbols = _bidirectional_indices(windows, windows)
    steps = list(_run(network, symbols, state))
    states = np.stack([step.state for step in steps])
    logits = network.output @ states.mT
    probabilities = softmax(logits[:, 0] + logits[::-1, 1])
    one_hot = labels[:, None, :] == np.arange(probabilities.shape[1])[:, None]
    weights = ((windows != PADDING) / np.sum(windows != PADDING))[:, None, :].astype(
        states.dtype
    )
    loss = -np.sum(
        weights * one_hot * np.log(probabilities + np.finfo(states.dtype).tiny)
    )

    d_logits = (probabilities - one_hot) * weights
    d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_logits.mT @ network.output
    d_inputs = np.empty((len(steps), *steps[0].gates.shape), states.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    d_state = 0
    for position in reversed(range(len(steps))):
        (update, reset, candidate), candidate_projection, prev_state, _ = steps[
            position
        ]
        d_state = d_state + d_states[position]
        d_gates = d_inputs[position]
        d_gates[2] = d_state * update * (1 - np.abs(candidate)) ** 2
        d_gates[1] = d_gates[2] * candidate_projection * _gate_derivative(reset)
        d_gates[0] = d_state * (candidate - prev_state) * _gate_derivative(update)
        d_projections = d_gates.copy()
        d_projections[2] *= reset
        d_recurrent += prev_state.mT @ d_projections
        d_state = d_state * (1 - update) + (d_projections @ network.recurrent.mT).sum(
            axis=0
        )
    d_embedding = np.stack(
        [_sum_by_symbol(symbols, d_inputs[:, gate]) for gate in range(N_GATES)]
    )
    gradients = Network(d_embedding, d_recurrent, (d_logits @ states).sum(axis=0))
    return float(loss), gradients, steps[-1].state


class AdamOptimizer:
    """Updates a network in place, with gradients clipped to a global norm of one."""

    def __init__(self, network: Network) -> None:
        self._network = network
        self._means = [np.zeros_like(weights) for weights in network]
        self._squares = [np.zeros_like(weights) for weights in network]
        self._steps = 0

    def step(self, gradients: Network, learning_rate: float) -> None:
        self._steps += 1
        norm = max(1.0, np.sqrt(sum(np.sum(gradient**2) for gradient in gradients)))
        bias_correction = (1 - SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - MEAN_DECAY**self._steps
        )
        for weights, gradient, mean, mean_square in zip(
            self._network, gradients, self._means, self._squares
        ):
            mean += (1 - MEAN_DECAY) * (gradient / norm - mean)
            mean_square += (1 - SQUARE_DECAY) * ((gradient / norm) ** 2 - mean_square)
            weights -= (
                learning_rate
                * bias_correction
                * mean
                / (np.sqrt(mean_square) + EPSILON)
            )


def _bidirectional_indices(
    fwd_symbols: np.ndarray, bwd_symbols: np.ndarray
) -> np.ndarray:
    """Return embedding indices of shape (step, direction, window)."""
    return np.stack([fwd_symbols, bwd_symbols[::-1] + N_SYMBOLS], axis=1).astype(
        np.intp
    )


def _run(network: Network, symbols: np.ndarray, state: np.ndarray) -> Iterator[_Step]:
    embedding = network.embedding.copy()
    recurrent = network.recurrent.copy()
    embedding[:2] = GATE_SLOPE * embedding[:2] + 0.5
    recurrent[:2] *= GATE_SLOPE
    zero, one = map(embedding.dtype.type, (0, 1))
    for step_symbols in symbols:
        gates = embedding.take(step_symbols, axis=1, mode="clip")
        projections = state @ recurrent
        sigmoid_gates, candidate = gates[:2], gates[2]
        sigmoid_gates += projections[:2]
        sigmoid_gates.clip(zero, one, out=sigmoid_gates)
        candidate += sigmoid_gates[1] * projections[2]
        candidate /= np.abs(candidate) + one
        next_state = candidate - state
        next_state *= sigmoid_gates[0]
        next_state += state
        yield _Step(gates, projections[2], state, next_state)
        state = next_state


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return GATE_SLOPE * ((gate > 0) & (gate < 1))


def _sum_by_symbol(symbols: np.ndarray, values: np.ndarray) -> np.ndarray:
    units = values.shape[-1]
    flat_indices = (symbols[..., None] * units + np.arange(units)).ravel()
    sums = np.bincount(flat_indices, values.ravel(), 2 * N_SYMBOLS * units).reshape(
        -1, units
    )
    sums[[PADDING, N_SYMBOLS + PADDING]] = 0
    return sums.astype(values.dtype)
