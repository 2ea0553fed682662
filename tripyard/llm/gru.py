"""A NumPy bidirectional GRU with attention pooling for scoring windows of vectors.

The cell follows Cho et al. (2014) and the pooling follows Yang et al. (2016). Arrays have shape
[step, direction, feature, window], so each operation is vectorized across windows and both
directions.
"""

from dataclasses import dataclass, field

import numpy as np

from tripyard.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]

_MASKED_LOGIT = np.float32(-1e4)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights so that large inputs get more attention and raise the score.

    With arbitrary initialization, the network may instead learn to rely on the inputs of normal
    windows and produce false positives on unfamiliar ones. The rows of each cell matrix hold the
    reset, update and candidate gates, in that order.
    """
    weights = {
        "input": abs(rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size))),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.full(2 * hidden_size, 4 / hidden_size),
        "output": np.full(2 * hidden_size, 4 / hidden_size),
        "offset": np.full(1, -4.0),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """Compute per-window `logits` from inputs [step, feature, window] and a mask [step, window]."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        training: bool = False,
    ):
        self._weights = weights
        self._inputs = _to_bidirectional(inputs)
        self._mask = _to_bidirectional(mask[:, None].astype(inputs.dtype))
        self._gates = []
        num_steps = len(inputs)
        hidden_size = weights["recurrent"].shape[2]
        num_windows = inputs.shape[2]

        self._states = np.zeros(
            (num_steps + 1, 2, hidden_size, num_windows), inputs.dtype
        )
        for step, state in enumerate(self._states[:-1]):
            input_proj = weights["input"] @ self._inputs[step]
            input_proj += weights["bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:] * self._mask[step]
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
            )
            np.add(state, update * (candidate - state), out=self._states[step + 1])
            if training:
                self._gates.append(
                    (reset, update, candidate, hidden_proj[:, -hidden_size:])
                )

        self._joined = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        attn_scores = np.where(mask, weights["attention"] @ self._joined, _MASKED_LOGIT)
        self._attention = np.exp(attn_scores - attn_scores.max(0))
        self._attention /= self._attention.sum(0)
        self._votes = weights["output"] @ self._joined
        self._pooled = (self._attention * self._votes).sum(0)
        self.logits = self._pooled + weights["offset"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the loss gradients for the weights and inputs."""
        weights, (num_steps, _, hidden_size, num_windows) = (
            self._weights,
            self._states[1:].shape,
        )
        d_step_logits = self._attention * d_logits
        d_attn_scores = d_step_logits * (self._votes - self._pooled)
        d_concat = weights["output"][:, None] * d_step_logits[:, None]
        d_concat += weights["attention"][:, None] * d_attn_scores[:, None]
        d_states = np.stack(
            [d_concat[:, :hidden_size], d_concat[::-1, hidden_size:]], axis=1
        )

        d_input_proj = np.empty(
            (num_steps, 2, 3 * hidden_size, num_windows), d_states.dtype
        )
        d_hidden_proj = np.empty_like(d_input_proj)
        d_state = 0
        for step in reversed(range(num_steps)):
            reset, update, candidate, hidden_proj = self._gates[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = (
                d_state * (candidate - self._states[step]) * update * (1 - update)
            )
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            np.concatenate(
                [d_reset, d_update, d_candidate], axis=1, out=d_input_proj[step]
            )
            np.concatenate(
                [d_reset, d_update, d_candidate * reset],
                axis=1,
                out=d_hidden_proj[step],
            )
            d_state = (
                d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj[step]
            )

        d_inputs = weights["input"].mT @ d_input_proj
        d_weights = {
            "input": (d_input_proj @ self._inputs.mT).sum(0),
            "recurrent": (d_hidden_proj @ self._states[:-1].mT).sum(0),
            "bias": d_input_proj.sum(0).sum(2, keepdims=True),
            "attention": np.einsum("sfw,sw->f", self._joined, d_attn_scores),
            "output": np.einsum("sfw,sw->f", self._joined, d_step_logits),
            "offset": d_logits.sum(keepdims=True),
        }
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


def _to_bidirectional(sequence: np.ndarray) -> np.ndarray:
    stacked = np.empty((len(sequence), 2, *sequence.shape[1:]), sequence.dtype)
    stacked[:, 0] = sequence
    stacked[:, 1] = stacked[::-1, 0]
    return stacked


@dataclass
class Adam:
    """Adam optimizer (Kingma and Ba, 2015)."""

    rate: float
    _steps: int = 0
    _means: Weights = field(default_factory=dict)
    _squares: Weights = field(default_factory=dict)

    def step(self, weights: Weights, gradients: Weights) -> None:
        """Update the weights in place."""
        self._steps += 1
        step_size = self.rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] = 0.9 * self._means.get(name, 0) + 0.1 * gradient
            self._squares[name] = 0.99 * self._squares.get(name, 0) + 0.01 * gradient**2
            weights[name] -= (
                step_size * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
