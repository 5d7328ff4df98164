"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

See Cho et al. (2014) for the GRU and Yang et al. (2016) for the pooling. Sequences are batched: inputs
have shape (step, sequence, feature), and both directions are computed in each batched matrix product.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights. The output layer starts at zero, so an untrained network gives logit 0."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": np.zeros(2 * hidden_size),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


class ForwardPass:
    """A forward pass over a batch, exposing one logit per sequence in ``logits``.

    ``mask`` marks the non-padding steps, and each sequence must have at least one. Padding affects neither
    the hidden state nor the attention. :meth:`gradients` requires ``recorded=True``, which caches activations.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        recorded: bool = False,
    ):
        self._weights = weights
        self._inputs = inputs
        self._present = mask
        self._steps = []
        seq_len, batch_size = mask.shape
        hidden_size = weights["recurrent"].shape[2]
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        self._states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
        for step in range(seq_len):
            positions = [step, seq_len - 1 - step]
            input_proj = weights["input"] @ inputs[positions].mT + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, :hidden_size] + reset * hidden_proj[:, :hidden_size]
            )
            if recorded:
                self._steps.append(
                    (state, update, reset, candidate, hidden_proj[:, :hidden_size])
                )
            state = state + update * mask[positions, None] * (candidate - state)
            (
                self._states[positions[0], :hidden_size],
                self._states[positions[1], hidden_size:],
            ) = state

        scores = np.where(mask, weights["attention"] @ self._states, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._pooled = np.einsum("ts,ths->hs", self._attention, self._states)
        self.logits = weights["output"] @ self._pooled + weights["bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` through time and return the weight and input gradients."""
        weights = self._weights
        states = self._states
        attention = self._attention
        seq_len = len(states)
        hidden_size = weights["recurrent"].shape[2]
        grad_weights = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "gate_bias")
        }
        grad_weights |= {
            "output": self._pooled @ grad_logits,
            "bias": grad_logits.sum(keepdims=True),
        }
        grad_pooled = weights["output"][:, None] * grad_logits
        grad_attention = np.einsum("hs,ths->ts", grad_pooled, states)
        grad_scores = attention * (
            grad_attention - (attention * grad_attention).sum(axis=0)
        )
        grad_weights["attention"] = np.einsum("ts,ths->h", grad_scores, states)
        grad_states = (
            attention[:, None] * grad_pooled
            + weights["attention"][:, None] * grad_scores[:, None]
        )

        grad_inputs = np.zeros_like(self._inputs)
        grad_state = 0
        for step in reversed(range(seq_len)):
            positions = [step, seq_len - 1 - step]
            prev_state, update, reset, candidate, candidate_hidden_proj = self._steps[
                step
            ]
            grad_state = grad_state + np.stack(
                [
                    grad_states[positions[0], :hidden_size],
                    grad_states[positions[1], hidden_size:],
                ]
            )
            grad_candidate = grad_state * update * self._present[positions, None]
            grad_candidate_preact = grad_candidate * (1 - candidate**2)
            grad_update_preact = (
                grad_candidate * (candidate - prev_state) * (1 - update)
            )
            grad_reset_preact = (
                grad_candidate_preact * candidate_hidden_proj * reset * (1 - reset)
            )
            grad_input_proj = np.concatenate(
                [grad_candidate_preact, grad_update_preact, grad_reset_preact], axis=1
            )
            grad_hidden_proj = np.concatenate(
                [grad_candidate_preact * reset, grad_update_preact, grad_reset_preact],
                axis=1,
            )
            grad_weights["input"] += grad_input_proj @ self._inputs[positions]
            grad_weights["recurrent"] += grad_hidden_proj @ prev_state.mT
            grad_weights["gate_bias"] += grad_input_proj.sum(axis=2, keepdims=True)
            for position, gradient in zip(
                positions, grad_input_proj.mT @ weights["input"], strict=True
            ):
                grad_inputs[position] += gradient
            grad_state = (
                grad_state - grad_candidate + weights["recurrent"].mT @ grad_hidden_proj
            )
        return grad_weights, grad_inputs


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), updating the weights in place.

    Each weight array has its own learning rate, and all rates decay linearly to zero over ``steps`` steps.
    """

    def __init__(self, weights: Weights, learning_rates: dict[str, float], steps: int):
        self._weights = weights
        self._rates = learning_rates
        self._steps = steps
        self._count = 0
        self._means = {name: np.zeros_like(weights[name]) for name in learning_rates}
        self._squares = {name: np.zeros_like(weights[name]) for name in learning_rates}

    def step(self, gradients: Weights) -> None:
        """Apply one optimisation step using ``gradients``."""
        decay_factor = 1 - self._count / self._steps
        self._count += 1
        for name, learning_rate in self._rates.items():
            self._means[name] += 0.1 * (gradients[name] - self._means[name])
            self._squares[name] += 0.001 * (gradients[name] ** 2 - self._squares[name])
            m_hat = self._means[name] / (1 - 0.9**self._count)
            v_hat = self._squares[name] / (1 - 0.999**self._count)
            self._weights[name] -= (
                decay_factor * learning_rate * m_hat / (np.sqrt(v_hat) + 1e-6)
            )
