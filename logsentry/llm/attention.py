"""A single-layer causal self-attention network in NumPy, applied to batches of token windows."""

from dataclasses import dataclass
from math import gcd, log

import numpy as np

from logsentry.llm.learning import named_views, count_parameters

# Attention scores are clipped to this magnitude, so the softmax needs no max subtraction.
_MAX_SCORE = 30
# Maximum windows per chunk in matrix products, sized so that BLAS multiplies without copying.
_WINDOWS_PER_CHUNK = 32


@dataclass(frozen=True)
class Architecture:
    """Hyperparameters of the network.

    The network reads `window` tokens and predicts the next token at the last `stride` positions.
    Windows therefore overlap, and every token is predicted exactly once, with more than
    `window - stride` tokens of context. Training increases `embeddings` as its texts require.
    """

    window: int = 16
    stride: int = 12
    width: int = 16
    embeddings: int = 2048
    classes: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window or min(self.embeddings, self.classes) < 4:
            raise ValueError(
                "the stride must fit the window; embeddings and classes start at 4"
            )
        if self.width % 2:
            raise ValueError("the width must be even")

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return the shape of each parameter.

        With a single head, the query and key projections fuse into one matrix, as do the value
        and attention output projections.
        """
        return {
            "embedding": (self.embeddings, self.width),
            "position": (self.window, self.width),
            "query_key": (self.width, self.width),
            "value": (self.width, self.width),
            "output": (self.width, self.classes),
            "bias": (self.classes,),
        }

    def initial_weights(self, class_priors: np.ndarray) -> np.ndarray:
        """Return initial weights that predict the class priors regardless of context."""
        rng = np.random.default_rng(0)
        weights = rng.normal(0, 0.2, count_parameters(self.shapes())).astype(np.float32)
        params = named_views(weights, self.shapes())
        params["output"][:] = 0
        params["bias"][:] = np.log(np.maximum(class_priors, 1e-20))
        return weights


class WindowForwardPass:
    """A forward pass over `inputs`, which holds one window of embedding indices per row."""

    def __init__(
        self, architecture: Architecture, params: dict, inputs: np.ndarray
    ) -> None:
        window = architecture.window
        stride = architecture.stride
        width = architecture.width
        self._architecture = architecture
        self._model = params
        self._inputs = inputs
        self._states = states = params["embedding"].take(inputs, axis=0)
        states += params["position"]
        self._latest = states[:, -stride:].reshape(-1, width)
        # Unscaled scores would saturate within a few steps, and attention would stop learning.
        self._query_key = params["query_key"] / width
        self._queries = (self._latest @ self._query_key).reshape(-1, stride, width)
        self._keys = np.ascontiguousarray(states.transpose(0, 2, 1))
        self._attention = attention = self._queries @ self._keys
        np.exp(attention.clip(-_MAX_SCORE, _MAX_SCORE, out=attention), out=attention)
        attention *= np.tri(window, dtype=states.dtype)[-stride:]
        attention_rows = attention.reshape(-1, window)
        attention_rows *= (1 / (attention_rows @ np.ones(window, states.dtype)))[
            :, None
        ]
        self._context = (attention @ states).reshape(-1, width)
        hidden = self._context @ params["value"]
        hidden += self._latest
        self._hidden = np.tanh(hidden, out=hidden)
        self._odds = exp_logits = self._product(hidden, params["output"] / log(2))
        np.exp2(exp_logits, out=exp_logits)
        self._prior = np.exp(params["bias"])
        self._totals = exp_logits @ self._prior

    def log10_probabilities(self, targets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each target class (`stride` per window, flattened)."""
        exp_logits = self._odds.ravel().take(self._places(targets))
        return np.log10(exp_logits * self._prior.take(targets) / self._totals)

    def gradient(self, targets: np.ndarray, loss_mask: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy over the targets selected by `loss_mask`.

        Call this last, because it modifies the cached activations in place.
        """
        params = self._model
        states = self._states
        attention = self._attention
        stride = self._architecture.stride
        width = self._architecture.width
        loss_weights = (loss_mask / loss_mask.sum()).astype(states.dtype)
        # The gradient of the logits is `errors` scaled by `scale` per row and `prior` per column.
        # Both factors are applied to the smaller matrices that it is multiplied with instead.
        errors = self._odds
        scale = loss_weights / self._totals
        errors.ravel()[self._places(targets)] -= self._totals / self._prior.take(
            targets
        )
        scales = np.repeat(scale, width).reshape(-1, width)
        scaled_hidden = self._hidden * scales
        d_hidden = self._product(errors, (params["output"] * self._prior).T.copy())
        scales -= scaled_hidden * self._hidden
        d_hidden *= scales
        d_context = d_hidden @ params["value"].T.copy()
        expected_grad = np.einsum("ij,ij->i", d_context, self._context).reshape(
            -1, stride, 1
        )
        d_context = d_context.reshape(-1, stride, width)
        d_scores = d_context @ self._keys
        d_scores -= expected_grad
        d_scores *= attention
        d_queries = (d_scores @ states).reshape(-1, width)
        d_states = attention.transpose(0, 2, 1) @ d_context
        d_states += d_scores.transpose(0, 2, 1) @ self._queries
        d_latest = d_queries @ self._query_key.T.copy()
        d_latest += d_hidden
        d_states[:, -stride:] += d_latest.reshape(-1, stride, width)
        grads = {
            "embedding": _scatter_add_rows(
                d_states, self._inputs, len(params["embedding"])
            ),
            "position": d_states.sum(axis=0),
            "query_key": self._outer_sum(self._latest, d_queries) / width,
            "value": self._outer_sum(self._context, d_hidden),
            "output": self._outer_sum(scaled_hidden, errors) * self._prior,
            "bias": scale @ errors * self._prior,
        }
        return np.concatenate(
            [grads[name].ravel() for name in params], dtype=states.dtype
        )

    def _places(self, targets: np.ndarray) -> np.ndarray:
        return np.arange(0, self._odds.size, self._architecture.classes) + targets

    def _slabs(self, rows: np.ndarray) -> np.ndarray:
        rows_per_chunk = (
            gcd(len(self._inputs), _WINDOWS_PER_CHUNK) * self._architecture.stride
        )
        return rows.reshape(-1, rows_per_chunk, rows.shape[1])

    def _product(self, rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        return (self._slabs(rows) @ matrix).reshape(len(rows), -1)

    def _outer_sum(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (self._slabs(left).transpose(0, 2, 1) @ self._slabs(right)).sum(axis=0)


def _scatter_add_rows(
    vectors: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> np.ndarray:
    """Scatter-add vectors into rows, using a complex view to process two components at a time."""
    pairs = vectors.view(np.result_type(vectors.dtype, np.complex64))
    sums = np.zeros(n_rows * pairs.shape[-1], pairs.dtype)
    flat_indices = np.arange(len(sums)).reshape(n_rows, -1).take(row_indices, axis=0)
    np.add.at(sums, flat_indices.ravel(), pairs.ravel())
    return sums.view(vectors.dtype)
