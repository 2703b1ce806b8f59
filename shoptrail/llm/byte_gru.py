"""Training and inference for a bidirectional GRU that classifies each byte.

The cell follows Cho et al. (2014). The batch dimension is the last axis, so one time step for the
whole batch takes two matrix multiplications. ``byte_ids`` holds the input bytes by position, and
``mask`` is 1 for real bytes and 0 for padding.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Slices that order the time steps for the forward and backward directions.
_DIRECTIONS = slice(None), slice(None, None, -1)


class Weights(NamedTuple):
    """The byte embedding and the gate, candidate-state and output matrices for each direction."""

    embedding: np.ndarray
    gates: np.ndarray
    proposal: np.ndarray
    output: np.ndarray


class _StepActivations(NamedTuple):
    """Activations of one time step, saved for backpropagation."""

    gate_input: np.ndarray
    gates: np.ndarray
    proposal_input: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


def init_weights(
    num_labels: int, hidden_dim: int, embed_dim: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. The first embedding feature starts at 1 and acts as the bias."""

    def init_matrices(rows: int, columns: int) -> np.ndarray:
        return rng.normal(0, 0.7 / np.sqrt(columns), (2, rows, columns)).astype(
            np.float32
        )

    embedding = rng.normal(0, 1, (embed_dim, 256)).astype(np.float32)
    embedding[0] = 1
    gates = init_matrices(2 * hidden_dim, hidden_dim + embed_dim)
    # Initialize the update gate biases to cover time scales from two bytes to tens of bytes.
    gates[:, hidden_dim:, hidden_dim] = np.linspace(0, -2, hidden_dim)
    return Weights(
        embedding,
        gates,
        init_matrices(hidden_dim, hidden_dim + embed_dim),
        init_matrices(num_labels, hidden_dim),
    )


def predict_probabilities(
    weights: Weights, byte_ids: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return probabilities indexed by (position, label, sequence), with 0 at padded positions."""
    logits = np.zeros(
        (len(byte_ids), weights.output.shape[1], byte_ids.shape[1]),
        weights.output.dtype,
    )
    for direction, order in enumerate(_DIRECTIONS):
        steps = _unroll(weights, direction, byte_ids[order], mask[order])
        for step_logits, step in zip(logits[order], steps):
            step_logits += weights.output[direction] @ step.state
    return _softmax(logits, mask)


def compute_gradients(
    weights: Weights, byte_ids: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean per-byte cross-entropy by backpropagation through time.

    Each byte's target is the label of its sequence.
    """
    activations = [
        list(_unroll(weights, direction, byte_ids[order], mask[order]))
        for direction, order in enumerate(_DIRECTIONS)
    ]
    logits = sum(
        output @ np.stack([step.state for step in steps])[order]
        for output, steps, order in zip(weights.output, activations, _DIRECTIONS)
    )
    grad_logits = _softmax(logits, mask)
    grad_logits[:, labels, np.arange(len(labels))] -= mask
    grad_logits /= mask.sum()
    gradients = Weights(*map(np.zeros_like, weights))
    for direction, order in enumerate(_DIRECTIONS):
        time_steps = list(zip(activations[direction], mask[order], grad_logits[order]))
        grad_inputs = _backpropagate(weights, gradients, direction, time_steps)
        for feature, row in enumerate(gradients.embedding):
            row += np.bincount(
                byte_ids[order].ravel(), grad_inputs[:, feature].ravel(), 256
            )
    return gradients


def train(
    weights: Weights, batches: Iterable[tuple], learning_rates: Iterable[float]
) -> None:
    """Update ``weights`` in place with one Adam step per ``(byte_ids, mask, labels)`` batch."""
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        gradients = compute_gradients(weights, *batch)
        grad_norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        for param, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            gradient /= max(1.0, grad_norm)
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _unroll(
    weights: Weights, direction: int, byte_ids: np.ndarray, mask: np.ndarray
) -> Iterator[_StepActivations]:
    hidden_dim = weights.output.shape[2]
    state = np.zeros((hidden_dim, byte_ids.shape[1]), weights.output.dtype)
    for step_byte_ids, step_mask in zip(byte_ids, mask):
        embedded = weights.embedding.take(step_byte_ids, axis=1, mode="wrap")
        gate_input = np.concatenate([state, embedded])
        gates = weights.gates[direction] @ gate_input
        # Compute the sigmoid via tanh, which is much faster in NumPy.
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        proposal_input = np.concatenate([gates[:hidden_dim] * state, embedded])
        proposal = weights.proposal[direction] @ proposal_input
        np.tanh(proposal, out=proposal)
        delta = proposal - state
        delta *= gates[hidden_dim:]
        delta *= step_mask
        state = np.add(state, delta, out=delta)
        yield _StepActivations(gate_input, gates, proposal_input, proposal, state)


def _backpropagate(
    weights: Weights, gradients: Weights, direction: int, time_steps: list[tuple]
) -> np.ndarray:
    """Accumulate one direction's weight gradients and return the embedded inputs' gradients."""
    hidden_dim = weights.output.shape[2]
    grad_state, grad_inputs = 0, []
    for step, step_mask, grad_logits in reversed(time_steps):
        prev_state = step.gate_input[:hidden_dim]
        reset = step.gates[:hidden_dim]
        update = step.gates[hidden_dim:] * step_mask
        grad_state = grad_state + weights.output[direction].T @ grad_logits
        grad_proposal = grad_state * update * (1 - step.proposal**2)
        grad_proposal_input = weights.proposal[direction].T @ grad_proposal
        grad_reset = grad_proposal_input[:hidden_dim] * prev_state
        grad_update = grad_state * step_mask * (step.proposal - prev_state)
        grad_gates = (
            np.concatenate([grad_reset, grad_update])
            * 2
            * step.gates
            * (1 - step.gates)
        )
        grad_gate_input = weights.gates[direction].T @ grad_gates
        gradients.output[direction] += grad_logits @ step.state.T
        gradients.proposal[direction] += grad_proposal @ step.proposal_input.T
        gradients.gates[direction] += grad_gates @ step.gate_input.T
        grad_inputs.append(
            grad_proposal_input[hidden_dim:] + grad_gate_input[hidden_dim:]
        )
        grad_state *= 1 - update
        grad_state += (
            grad_proposal_input[:hidden_dim] * reset + grad_gate_input[:hidden_dim]
        )
    return np.stack(grad_inputs[::-1])


def _softmax(logits: np.ndarray, mask: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= (mask / logits.sum(axis=1))[:, None]
    return logits
