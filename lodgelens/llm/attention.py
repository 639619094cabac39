"""A small causal self-attention language model in NumPy: one head, one layer and a class-factored output.

A softmax over the full vocabulary would cost a thousand times more than the rest of the model. Instead, the network
predicts the class of the next subword, and corpus counts give the subword's in-class probability (Goodman 2001).
Classes are contiguous id ranges with roughly equal token counts; when ids are in alphabetical order, the
subwords in a class have similar prefixes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from lodgelens.llm.tasks import lengths_to_offsets, offsets_to_parent_indices, ranges

_WINDOWS_PER_BATCH = 256

# Exponents within this bound cannot overflow or underflow in float32.
_MAX_EXPONENT = 30.0

# The float32 bit pattern of 1.0, and the increment to that pattern that corresponds to multiplying by e.
_BITS_OF_ONE = 127 << 23
_BITS_PER_UNIT = np.float32(2**23 / np.log(2))


@dataclass(frozen=True)
class AttentionConfig:
    """Model hyperparameters. Windows have ``context`` tokens and, when scoring, overlap by ``overlap`` tokens.

    Half of the ``embeddings`` rows are dedicated to the most frequent subwords; all other subwords share the rest.
    """

    width: int = 16
    context: int = 16
    overlap: int = 4
    classes: int = 64
    embeddings: int = 2048


@dataclass(frozen=True)
class AttentionModel:
    """Model weights plus each token id's embedding ``row``, class and in-class log probability (``log_share``).

    The last id is the text separator.
    """

    architecture: AttentionConfig
    row: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, config: AttentionConfig, seed: int
    ) -> "AttentionModel":
        """Initialise a model that predicts the smoothed unigram distribution regardless of context."""
        probs = (counts + 0.1) / (counts + 0.1).sum()
        class_of = np.unique(
            ((np.cumsum(probs) - probs / 2) * config.classes).astype(int),
            return_inverse=True,
        )[1]
        class_probs = np.bincount(class_of, probs)
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        n_dedicated = config.embeddings // 2
        row = np.where(rank < n_dedicated, rank, n_dedicated + rank % n_dedicated)

        shapes = _parameter_shapes(config, len(class_probs))
        weights = np.random.default_rng(seed).normal(
            0, config.width**-0.5, sum(a * b for a, b in shapes)
        )
        model = cls(
            config,
            row,
            class_of,
            np.log(probs / class_probs[class_of]),
            weights.astype(np.float32),
        )
        *_, w_output, bias = model.matrices(model.weights)
        w_output[:], bias[:, 0] = 0, np.log(class_probs / class_probs.max())
        return model

    def matrices(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat array into views: embeddings, positions, queries, keys, values, output and output bias."""
        n_fixed = sum(a * b for a, b in _parameter_shapes(self.architecture, 0))
        shapes = _parameter_shapes(
            self.architecture, (len(weights) - n_fixed) // (self.architecture.width + 1)
        )
        parts = np.split(weights, np.cumsum([a * b for a, b in shapes[:-1]]))
        return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]

    def log_probabilities(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability given the preceding tokens in its text.

        Text ``t`` is ``ids[bounds[t]:bounds[t + 1]]`` and ends with the separator.
        """
        matrices = self.matrices(self.weights)
        log_probs = self.log_share[ids]
        rows = self.row[np.roll(ids, 1)]
        classes = self.class_of[ids]
        for positions, mask in self._windows(bounds, self.architecture.overlap):
            hidden = _attention_forward(matrices, rows[positions])[-1]
            scored = positions[mask]
            odds = _class_odds(matrices, hidden.compress(mask.ravel(), axis=0))
            log_probs[scored] += np.log(
                odds[classes[scored], np.arange(len(scored))] / odds.sum(axis=0)
            )
        return log_probs

    def trained(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], rate: float
    ) -> tuple[np.ndarray, int]:
        """Run one epoch of Adam over ``(ids, bounds)`` batches and return the new weights and the token count."""
        weights = self.weights.copy()
        gradient, moment1, moment2 = np.zeros((3, len(weights)), np.float32)
        matrices = self.matrices(weights)
        gradients = self.matrices(gradient)
        steps = n_tokens = 0
        for ids, bounds in batches:
            n_tokens += len(ids)
            rows = self.row[np.roll(ids, 1)]
            classes = self.class_of[ids]
            for positions, mask in self._windows(
                bounds, 0, np.random.default_rng(n_tokens)
            ):
                compute_gradients(
                    gradients, matrices, rows[positions], classes[positions], mask
                )
                steps += 1
                # The 1e-20 terms stop the moments of unused weights from decaying to subnormals, which are slow.
                moment1 += 0.1 * (gradient + 1e-20 - moment1)
                moment2 += 0.01 * (gradient * gradient + 1e-20 - moment2)
                weights -= (
                    rate
                    * (1 - 0.99**steps) ** 0.5
                    / (1 - 0.9**steps)
                    * moment1
                    / (np.sqrt(moment2) + 1e-7)
                )
        return weights, n_tokens

    def _windows(
        self, bounds: np.ndarray, overlap: int, rng: np.random.Generator | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of window positions, with a mask that selects every token in exactly one window.

        Each window starts inside its text. Positions past the end of the text come last, so the causal mask hides them.
        """
        context = self.architecture.context
        stride = context - overlap
        offsets = np.arange(context)
        counts = np.maximum(-(-(np.diff(bounds) - overlap) // stride), 1)
        text_idx = offsets_to_parent_indices(lengths_to_offsets(counts))
        window_idx = ranges(np.zeros_like(counts), counts)
        order = (
            np.arange(len(text_idx)) if rng is None else rng.permutation(len(text_idx))
        )
        for start in range(0, len(order), _WINDOWS_PER_BATCH):
            batch = order[start : start + _WINDOWS_PER_BATCH, None]
            positions = bounds[text_idx[batch]] + window_idx[batch] * stride + offsets
            mask = (positions < bounds[text_idx[batch] + 1]) & (
                (window_idx[batch] == 0) | (offsets >= overlap)
            )
            yield np.minimum(positions, bounds[-1] - 1), mask


def compute_gradients(
    gradients: list[np.ndarray],
    matrices: list[np.ndarray],
    rows: np.ndarray,
    classes: np.ndarray,
    mask: np.ndarray,
) -> None:
    """Backpropagate the masked class cross-entropy, divided by the batch's position count, into ``gradients``."""
    _, _, w_query, w_key, w_value, w_output, _ = matrices
    inputs, w_qk, queries, values, attention, hidden = _attention_forward(
        matrices, rows
    )
    grad_logits = _class_odds(matrices, hidden)
    width = inputs.shape[1]
    loss_weights = (mask.ravel() / rows.size).astype(hidden.dtype)

    grad_logits *= loss_weights / grad_logits.sum(axis=0)
    grad_logits[classes.ravel(), np.arange(rows.size)] -= loss_weights
    grad_inputs = grad_logits.T @ w_output
    grad_attn_output = grad_inputs.reshape(values.shape)

    grad_scores = (grad_attn_output @ values.mT) * attention
    grad_scores -= attention * _row_sums(grad_scores)
    grad_values = (attention.mT @ grad_attn_output).reshape(inputs.shape)
    grad_queries = (grad_scores @ inputs.reshape(values.shape)).reshape(inputs.shape)
    grad_qk = inputs.T @ grad_queries * _score_scale(width)
    gradients[2][:], gradients[3][:] = grad_qk @ w_key, grad_qk.T @ w_query
    gradients[4][:] = inputs.T @ grad_values
    grad_inputs += grad_queries @ w_qk.T
    grad_inputs += grad_values @ w_value.T
    grad_inputs += (grad_scores.mT @ queries).reshape(inputs.shape)

    for dim, grad_dim in enumerate(grad_inputs.T):
        gradients[0][:, dim] = np.bincount(rows.ravel(), grad_dim, len(gradients[0]))
    gradients[1][:] = grad_inputs.reshape(values.shape).sum(axis=0)
    gradients[5][:], gradients[6][:, 0] = grad_logits @ hidden, grad_logits.sum(axis=1)


def _attention_forward(
    matrices: list[np.ndarray], rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the activations for a batch of windows. The last is the hidden state, with one row per position.

    The query and key matrices are fused into a single projection, so the inputs serve directly as the keys.
    """
    embeddings, position_embeddings, w_query, w_key, w_value, *_ = matrices
    windows = embeddings.take(rows, axis=0) + position_embeddings
    inputs = windows.reshape(rows.size, -1)
    w_qk = w_query @ w_key.T * _score_scale(inputs.shape[1])
    queries, values = (
        (inputs @ matrix).reshape(windows.shape) for matrix in (w_qk, w_value)
    )

    attention = _fast_exp(queries @ windows.mT)
    attention *= np.tri(rows.shape[1], dtype=attention.dtype)
    attention /= _row_sums(attention)
    return (
        inputs,
        w_qk,
        queries,
        values,
        attention,
        inputs + (attention @ values).reshape(inputs.shape),
    )


def _class_odds(matrices: list[np.ndarray], hidden: np.ndarray) -> np.ndarray:
    """Return unnormalised class probabilities, with one column per hidden state."""
    *_, w_output, bias = matrices
    logits = w_output @ hidden.T
    logits += bias
    return _fast_exp(logits)


def _fast_exp(exponents: np.ndarray) -> np.ndarray:
    """Approximate ``exp`` in place, for values that are normalised afterwards.

    Where NumPy has no vectorised ``exp``, it costs more than the rest of the model. For float32, this instead
    interpolates between powers of two by writing the result's bits directly (Schraudolph 1999). It overestimates
    by up to 6.2%, in both training and scoring, and probabilities still sum to one.
    """
    np.clip(exponents, -_MAX_EXPONENT, _MAX_EXPONENT, out=exponents)
    if exponents.dtype != np.float32:
        return np.exp(exponents, out=exponents)
    exponents *= _BITS_PER_UNIT
    bits = exponents.astype(np.int32)
    return np.add(bits, _BITS_OF_ONE, out=exponents.view(np.int32)).view(np.float32)


def _score_scale(width: int) -> float:
    """Return the scale factor for attention scores.

    Scores must change slowly, or attention collapses onto one position before the values have been learned.
    """
    return 1 / width


def _row_sums(matrices: np.ndarray) -> np.ndarray:
    """Broadcast each row's sum across that row. For rows this short, a matmul is faster than a reduction."""
    size = matrices.shape[-1]
    return (matrices.reshape(-1, size) @ np.ones((size, size), matrices.dtype)).reshape(
        matrices.shape
    )


def _parameter_shapes(config: AttentionConfig, n_classes: int) -> list[tuple[int, int]]:
    width = config.width
    embedding_shapes = [(config.embeddings, width), (config.context, width)]
    return [
        *embedding_shapes,
        *[(width, width)] * 3,
        (n_classes, width),
        (n_classes, 1),
    ]
