"""A bidirectional GRU (Cho et al., 2014) that labels every byte in a window.

Windows are the columns of a (seq_len, batch_size) byte array, so each time step processes them all.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Pads a window past the end of its text. Padding leaves the hidden state unchanged.
PADDING = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))
_ADAM_DECAYS = (0.9, 0.99)


class GruNetwork(NamedTuple):
    """Network weights, indexed by direction and then by gate (update, reset, candidate)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class _TimeStep(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


def init_network(
    hidden_size: int, n_labels: int, rng: np.random.Generator
) -> GruNetwork:
    """Randomly initialize a network with `hidden_size` units in each direction."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 * hidden_size**-0.5, shape).astype(np.float32)

    input_weights = init_weights(2, 3, PADDING + 1, hidden_size)
    input_weights[:, 0, PADDING] = 1e4
    return GruNetwork(
        inputs=input_weights,
        recurrent=init_weights(2, 3, hidden_size, hidden_size),
        outputs=init_weights(2, n_labels, hidden_size),
        bias=np.zeros((n_labels, 1), np.float32),
    )


def predict_label_probabilities(network: GruNetwork, windows: np.ndarray) -> np.ndarray:
    """Return per-position label probabilities with shape (seq_len, n_labels, batch_size)."""
    return _softmax(
        network, windows, [_unroll(network, direction, windows) for direction in (0, 1)]
    )


def compute_loss_and_gradient(
    network: GruNetwork, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, GruNetwork]:
    """Return the mean cross-entropy loss against per-position `labels`, and its gradient."""
    seq_len, batch_size = windows.shape
    unrolled = [list(_unroll(network, direction, windows)) for direction in (0, 1)]
    d_logits = _softmax(network, windows, unrolled)
    target_idx = np.arange(seq_len)[:, None], labels, np.arange(batch_size)
    loss = -np.log(d_logits[target_idx] + 1e-30).mean()
    d_logits[target_idx] -= 1
    d_logits /= seq_len * batch_size

    grads = GruNetwork(*map(np.zeros_like, network))
    grads.bias[:, 0] = d_logits.sum((0, 2))
    for direction, time_order in enumerate(_DIRECTIONS):
        d_gates = _backpropagate(
            network, direction, unrolled[direction], d_logits[time_order], grads
        )
        unique_bytes = np.unique(windows)
        one_hot = (unique_bytes[:, None] == windows[time_order].ravel()).astype(
            d_logits.dtype
        )
        grads.inputs[direction][:, unique_bytes] = one_hot @ d_gates.reshape(
            3, seq_len * batch_size, -1
        )
    return float(loss), grads


def fit(
    network: GruNetwork,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    lr_schedule: Iterable[float],
) -> None:
    """Train in place, with one Adam step per (windows, labels) batch and its learning rate."""
    beta1, beta2 = _ADAM_DECAYS
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, ((windows, labels), lr) in enumerate(zip(batches, lr_schedule), 1):
        _, grads = compute_loss_and_gradient(network, windows, labels)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += (1 - beta1) * (grad - m)
            v += (1 - beta2) * (grad**2 - v)
            weights -= (
                lr * m / (1 - beta1**step) / (np.sqrt(v / (1 - beta2**step)) + 1e-8)
            )


def _unroll(
    network: GruNetwork, direction: int, windows: np.ndarray
) -> Iterator[_TimeStep]:
    input_weights = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    state = np.zeros((windows.shape[1], input_weights.shape[-1]), input_weights.dtype)
    for input_ids in windows[_DIRECTIONS[direction]]:
        gates = input_weights.take(input_ids, axis=1)
        hidden_proj = state @ recurrent_weights
        # Compute the sigmoid via the much faster tanh, in place to avoid temporary arrays.
        sigmoid_gates = gates[:2]
        sigmoid_gates += hidden_proj[:2]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        update, reset, candidate = gates
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, state - candidate
        state *= update
        state += candidate
        yield _TimeStep(prev_state, gates, hidden_proj[2], state)


def _softmax(
    network: GruNetwork, windows: np.ndarray, unrolled: list[Iterable[_TimeStep]]
) -> np.ndarray:
    scores = np.tile(network.bias, (len(windows), 1, windows.shape[1]))
    for output_weights, time_order, steps in zip(
        network.outputs, _DIRECTIONS, unrolled
    ):
        for step_scores, step in zip(scores[time_order], steps):
            step_scores += output_weights @ step.state.T
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _backpropagate(
    network: GruNetwork,
    direction: int,
    steps: list[_TimeStep],
    d_logits: np.ndarray,
    grads: GruNetwork,
) -> np.ndarray:
    """Backpropagate through time in one direction and return the gate pre-activation gradients."""
    recurrent_transposed = network.recurrent[direction].transpose(0, 2, 1)
    d_gates = np.empty((3, len(steps), *steps[0].state.shape), d_logits.dtype)
    d_state = np.zeros_like(steps[0].state)
    for t in reversed(range(len(steps))):
        prev_state, (update, reset, candidate), hidden_proj, state = steps[t]
        grads.outputs[direction] += d_logits[t] @ state
        d_state += d_logits[t].T @ network.outputs[direction]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_gates[:, t] = d_update, d_reset, d_candidate
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
        grads.recurrent[direction] += prev_state.T @ d_hidden_proj
        d_state = d_state * update + (d_hidden_proj @ recurrent_transposed).sum(axis=0)
    return d_gates
