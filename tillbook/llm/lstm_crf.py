"""Training and inference for a small character-level BiLSTM-CRF, implemented in numpy.

Follows Huang, Xu and Yu, "Bidirectional LSTM-CRF models for sequence tagging" (2015), but replaces
tanh with softsign, which is five times faster in numpy. Arrays are time-major, with the batch of
windows on the last axis, and both directions are computed in the same step.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_EMBEDDING, _HIDDEN = 7, 8
_INPUT_SIZE = _EMBEDDING + _HIDDEN + 1
_INPUT, _FORGET, _OUTPUT, _CANDIDATE = (
    slice(n * _HIDDEN, (n + 1) * _HIDDEN) for n in range(4)
)
_GATES = slice(3 * _HIDDEN)

Weights = dict[str, np.ndarray]


def init_weights(vocab_size: int, num_tags: int, rng: np.random.Generator) -> Weights:
    weights = {
        "embedding": rng.normal(0, 0.3, (vocab_size, _EMBEDDING)),
        "cell": rng.normal(0, 0.3, (2, 4 * _HIDDEN, _INPUT_SIZE)),
        "emission": rng.normal(0, 0.3, (2, num_tags, _HIDDEN + 1)),
        "transition": 3 * np.eye(num_tags),
    }
    weights["cell"][:, _FORGET, -1] = 2
    return {name: values.astype(np.float32) for name, values in weights.items()}


def emissions(
    weights: Weights, symbols: np.ndarray, activations: list | None = None
) -> np.ndarray:
    """Compute emission scores (time, tag, window) for ``symbols`` (time, window).

    If ``activations`` is given, each step's values are appended to it for backpropagation.
    """
    (seq_len, batch_size), dtype = symbols.shape, weights["cell"].dtype
    scores = np.zeros((seq_len, len(weights["transition"]), batch_size), dtype)
    inputs = np.zeros((2, _INPUT_SIZE, batch_size), dtype)
    inputs[:, -1] = 1
    preactivations, gates = np.empty((2, 2, 4 * _HIDDEN, batch_size), dtype)
    cell_state, cell_activation = np.zeros((2, 2, _HIDDEN, batch_size), dtype)
    for step, step_symbols in enumerate(
        np.stack([symbols, symbols[::-1]], axis=1).copy()
    ):
        inputs[:, :_EMBEDDING] = (
            weights["embedding"].take(step_symbols, axis=0).swapaxes(1, 2)
        )
        _softsign(np.matmul(weights["cell"], inputs, out=preactivations), out=gates)
        gates[:, _GATES] += 1
        gates[:, _GATES] *= 0.5
        cell_state *= gates[:, _FORGET]
        cell_state += gates[:, _INPUT] * gates[:, _CANDIDATE]
        _softsign(cell_state, out=cell_activation)
        if activations is not None:
            activations.append(
                [
                    values.copy()
                    for values in (inputs, gates, cell_state, cell_activation)
                ]
            )
        np.multiply(gates[:, _OUTPUT], cell_activation, out=inputs[:, _EMBEDDING:-1])
        forward, backward = weights["emission"] @ inputs[:, _EMBEDDING:]
        scores[step] += forward
        scores[~step] += backward
    return scores


def _softsign(values: np.ndarray, out: np.ndarray) -> None:
    np.abs(values, out=out)
    out += 1
    np.divide(values, out, out=out)


def viterbi_decode(scores: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Return the Viterbi path (time, window) through the emission ``scores``."""
    best_scores = scores.copy()
    for step in range(1, len(best_scores)):
        best_scores[step] += (
            best_scores[step - 1][:, None] + transition[:, :, None]
        ).max(axis=0)
    tags = np.empty((len(best_scores), best_scores.shape[2]), np.uint8)
    tags[-1] = best_scores[-1].argmax(axis=0)
    for step in range(len(best_scores) - 2, -1, -1):
        tags[step] = (
            best_scores[step] + transition.take(tags[step + 1], axis=1)
        ).argmax(axis=0)
    return tags


def train(
    weights: Weights,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float = 0.04,
) -> None:
    """Train the weights in place with Adam, on batches of symbols and their true tags."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, num_steps + 1):
        _, grads = compute_loss_and_gradients(weights, *next_batch())
        grad_norm = np.sqrt(sum((grad**2).sum() for grad in grads.values()))
        step_size = (
            learning_rate
            * min(1, 2 * (1 - (step - 1) / num_steps))
            * (1 - 0.99**step) ** 0.5
        )
        for name, grad in grads.items():
            grad /= max(grad_norm, 1.0)
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad**2 - second_moments[name])
            weights[name] -= (
                step_size
                / (1 - 0.9**step)
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-6)
            )


def compute_loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the negative log likelihood of ``tags`` and its gradients.

    Gradients are computed by backpropagation through time.
    """
    activations: list = []
    scores = emissions(weights, symbols, activations)
    loss, grad_scores, grad_transition = _compute_crf_gradients(
        scores, weights["transition"], tags
    )
    inputs, gates, cell_state, cell_activation = map(np.stack, zip(*activations))
    prev_cell_state = np.concatenate([np.zeros_like(cell_state[:1]), cell_state[:-1]])
    grad_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1).astype(
        scores.dtype
    )

    gate_derivatives = (1 - np.abs(gates)) ** 2
    gate_derivatives[:, :, _GATES] = (
        0.5 * (1 - np.abs(2 * gates[:, :, _GATES] - 1)) ** 2
    )
    gate_multipliers = (
        gates[:, :, _CANDIDATE],
        prev_cell_state,
        cell_activation,
        gates[:, :, _INPUT],
    )
    grad_gates = gate_derivatives * np.concatenate(gate_multipliers, axis=2)
    dhidden_dcell = gates[:, :, _OUTPUT] * (1 - np.abs(cell_activation)) ** 2

    grad_hidden = weights["emission"][:, :, :-1].swapaxes(1, 2) @ grad_scores
    grad_inputs = np.zeros((len(inputs) + 1, *inputs.shape[1:]), inputs.dtype)
    grad_cell_state = np.zeros_like(prev_cell_state[0])
    cell_weights_t = weights["cell"].swapaxes(1, 2)
    for step in reversed(range(len(inputs))):
        upstream_grad = grad_hidden[step] + grad_inputs[step + 1][:, _EMBEDDING:-1]
        grad_cell_state += upstream_grad * dhidden_dcell[step]
        grad_gates[step] *= np.concatenate(
            [grad_cell_state, grad_cell_state, upstream_grad, grad_cell_state], axis=1
        )
        np.matmul(cell_weights_t, grad_gates[step], out=grad_inputs[step])
        grad_cell_state *= gates[step][:, _FORGET]

    grad_symbols = (
        grad_inputs[:-1, 0, :_EMBEDDING] + grad_inputs[-2::-1, 1, :_EMBEDDING]
    )
    grad_embedding = [
        np.bincount(
            symbols.ravel(), grad_symbols[:, dim].ravel(), len(weights["embedding"])
        )
        for dim in range(_EMBEDDING)
    ]
    hidden = np.concatenate(
        [gates[:, :, _OUTPUT] * cell_activation, inputs[:, :, -1:]], axis=2
    )
    return loss, {
        "embedding": np.column_stack(grad_embedding),
        "cell": (grad_gates @ inputs.swapaxes(2, 3)).sum(axis=0),
        "emission": (grad_scores @ hidden.swapaxes(2, 3)).sum(axis=0),
        "transition": grad_transition,
    }


def _compute_crf_gradients(
    scores: np.ndarray, transition: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF loss and its score and transition gradients (expected minus true counts)."""
    exp_scores = np.exp(scores, dtype=float)
    exp_transition = np.exp(transition, dtype=float)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    normalizers = np.empty_like(exp_scores[:, :1])
    for step in range(len(exp_scores)):
        if step:
            forward[step] *= exp_transition.T @ forward[step - 1]
        normalizers[step] = forward[step].sum(axis=0)
        forward[step] /= normalizers[step]
    exp_scores /= normalizers
    for step in range(len(exp_scores) - 1, 0, -1):
        backward[step - 1] = exp_transition @ (exp_scores[step] * backward[step])

    one_hot_tags = np.eye(len(exp_transition))[tags].swapaxes(1, 2)
    true_transitions = (one_hot_tags[:-1] @ one_hot_tags[1:].swapaxes(1, 2)).sum(axis=0)
    expected_transitions = exp_transition * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(normalizers).sum()
        - (scores * one_hot_tags).sum()
        - (transition * true_transitions).sum()
    )
    return (
        float(loss),
        forward * backward - one_hot_tags,
        expected_transitions - true_transitions,
    )
