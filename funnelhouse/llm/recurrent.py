"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Arrays use a batch-last layout so that each gate is contiguous. The two directions are stacked on an axis of size
two and computed together, with the second running over the reversed inputs.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(rng: np.random.Generator, n_inputs: int, n_hidden: int) -> Weights:
    weights = {
        "input": rng.normal(0, n_inputs**-0.5, (2, 3 * n_hidden, n_inputs)),
        "recurrent": rng.normal(0, 0.5 * n_hidden**-0.5, (2, 3 * n_hidden, n_hidden)),
        "gate_bias": np.zeros((2, 3 * n_hidden, 1)),
        "attention": np.zeros(2 * n_hidden),
        "output": rng.normal(0, 0.1, 2 * n_hidden),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights,
    inputs: np.ndarray,
    attention_mask: np.ndarray,
    training: bool = False,
) -> tuple[np.ndarray, Backward]:
    """Return one logit per sequence and a backward function, for ``inputs`` of shape (time, batch, features).

    Attention ignores positions where ``attention_mask`` is false. The backward function requires ``training=True``
    and maps the gradient of the logits to the gradients of the weights and inputs.
    """
    n_steps, batch_size, _ = inputs.shape
    n_hidden = weights["recurrent"].shape[2]
    gate_slice = slice(0, 2 * n_hidden)
    candidate_slice = slice(2 * n_hidden, None)
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1).swapaxes(2, 3)
    states = np.zeros((n_steps + 1, 2, n_hidden, batch_size), inputs.dtype)
    cache = []
    for step in range(n_steps):
        x_proj = weights["input"] @ bidir_inputs[step]
        x_proj += weights["gate_bias"]
        h_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(x_proj[:, gate_slice] + h_proj[:, gate_slice])
        candidate = np.tanh(
            x_proj[:, candidate_slice]
            + gates[:, n_hidden:] * h_proj[:, candidate_slice]
        )
        np.add(
            states[step],
            gates[:, :n_hidden] * (candidate - states[step]),
            out=states[step + 1],
        )
        if training:
            cache.append((gates, candidate, h_proj[:, candidate_slice]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = np.where(attention_mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,thb->hb", attention, outputs)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_pooled = np.outer(weights["output"], d_logits)
        d_scores = attention * np.einsum("hb,thb->tb", d_pooled, outputs - pooled)
        d_outputs = (
            attention[:, None] * d_pooled
            + d_scores[:, None] * weights["attention"][:, None]
        )
        d_states = np.stack(
            [d_outputs[:, :n_hidden], d_outputs[::-1, n_hidden:]], axis=1
        )

        d_x_proj = np.empty((n_steps, 2, 3 * n_hidden, batch_size), inputs.dtype)
        d_h_proj, d_state = np.empty_like(d_x_proj), 0
        for step in reversed(range(n_steps)):
            gates, candidate, candidate_h_proj = cache[step]
            update = gates[:, :n_hidden]
            reset = gates[:, n_hidden:]
            d_state = d_state + d_states[step]
            d_pre_tanh = d_state * update * (1 - candidate**2)
            d_gates = np.concatenate(
                [d_state * (candidate - states[step]), d_pre_tanh * candidate_h_proj],
                axis=1,
            )
            d_x_proj[step, :, gate_slice] = d_h_proj[step, :, gate_slice] = (
                d_gates * gates * (1 - gates)
            )
            d_x_proj[step, :, candidate_slice], d_h_proj[step, :, candidate_slice] = (
                d_pre_tanh,
                d_pre_tanh * reset,
            )
            d_state = (
                d_state * (1 - update)
                + weights["recurrent"].swapaxes(1, 2) @ d_h_proj[step]
            )

        d_bidir_inputs = d_x_proj.swapaxes(2, 3) @ weights["input"]
        gradients = {
            "input": (d_x_proj @ bidir_inputs.swapaxes(2, 3)).sum(axis=0),
            "recurrent": (d_h_proj @ states[:-1].swapaxes(2, 3)).sum(axis=0),
            "gate_bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tb,thb->h", d_scores, outputs),
            "output": pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return weights["output"] @ pooled + weights["output_bias"], backward


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-4
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / scale
            )
