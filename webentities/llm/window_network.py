"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed a single softsign hidden layer. The output is a three-level hierarchical softmax:
over class groups, the classes in the target group, and the tokens in the target class (Goodman, "Classes for
Fast Maximum Entropy Training", 2001). An exact probability therefore needs only about fifty logits.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np

from webentities.llm.support.arrays import offsets, run_starts

_EMBEDDING_DIM = 16
_HIDDEN_DIM = 31
_BRANCHES = 12

# At this batch size, inputs and hidden activations fit in the CPU cache, and matrix products stay
# under one million multiplications, the threshold above which OpenBLAS copies the operands.
_WINDOW_BATCH_SIZE = 480

# A softmax denominator within this range has neither overflowed nor lost precision.
_SAFE_SOFTMAX_SUM_RANGE = 1e-20, 1e30

# (tree level, row slice within the batch, output slice, flat indices of the target logits)
_Softmax = tuple[int, slice, slice, np.ndarray]


class WindowNetwork:
    """Network architecture for a vocabulary with the given token ``counts``, sorted by frequency.

    Weights are exchanged between tasks as a single flat vector. A context window holds ``2 * radius`` token
    IDs, where the ID ``len(counts)`` marks a text boundary.
    """

    def __init__(self, counts: np.ndarray, radius: int):
        self._counts = counts
        # Binning by square-root frequency puts frequent tokens in small classes.
        mass = np.cumsum(np.sqrt(counts))
        self._classes = (
            np.cumsum(run_starts(np.ceil(mass * _BRANCHES**2 / mass[-1]))) - 1
        ).astype(np.uint8)
        # Each token's node ID at every tree level below the root. Node IDs index the rows of the output matrix.
        self._nodes, n_nodes = [], 0
        for nodes in (
            self._classes // _BRANCHES,
            self._classes,
            np.arange(len(counts)),
        ):
            self._nodes.append(nodes.astype(np.int64) + n_nodes)
            n_nodes = self._nodes[-1][-1] + 1
        # Per level and class: the first output row of its softmax and the number of outputs it covers.
        self._first_choices, self._n_choices = np.zeros(
            (2, 3, int(self._classes[-1]) + 1), np.int64
        )
        for level, (parents, nodes) in enumerate(
            pairwise([np.zeros(len(counts)), *self._nodes])
        ):
            for start, end in pairwise(
                [*np.flatnonzero(run_starts(parents)), len(counts)]
            ):
                classes = slice(self._classes[start], self._classes[end - 1] + 1)
                self._first_choices[level, classes] = nodes[start]
                self._n_choices[level, classes] = nodes[end - 1] + 1 - nodes[start]
        ends = self._first_choices + self._n_choices
        self._choices = [
            list(map(slice, *level))
            for level in zip(self._first_choices.tolist(), ends.tolist())
        ]
        self._shapes = [
            (len(counts) + 1, _EMBEDDING_DIM),
            (2 * radius * _EMBEDDING_DIM, _HIDDEN_DIM + 1),
            (n_nodes, _HIDDEN_DIM + 1),
        ]
        self._pairs = np.arange((len(counts) + 1) * _EMBEDDING_DIM // 2).reshape(
            len(counts) + 1, -1
        )

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return weights that predict the unigram distribution, so training only has to learn from context."""
        weights = np.zeros(
            sum(rows * columns for rows, columns in self._shapes), np.float32
        )
        embeddings, hidden_weights, outputs = self._layers(weights)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        outputs[:, -1] = np.log(
            sum(np.bincount(nodes, self._counts, len(outputs)) for nodes in self._nodes)
        )
        return weights

    def log_probabilities(
        self, weights: np.ndarray, windows: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each token given its context window."""
        order = np.argsort(self._classes[tokens], kind="stable")
        scores = _run_with_overflow_fallback(
            self._sorted_scores, weights, windows.take(order, axis=0), tokens[order]
        )
        return np.bincount(order, scores, len(tokens))

    def gradient(
        self, weights: np.ndarray, windows: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over the tokens."""
        order = np.argsort(self._classes[tokens], kind="stable")
        return _run_with_overflow_fallback(
            self._sorted_gradient, weights, windows.take(order, axis=0), tokens[order]
        )

    def _sorted_scores(
        self,
        weights: np.ndarray,
        windows: np.ndarray,
        tokens: np.ndarray,
        exp_sums: np.ndarray,
        shifted: bool,
    ) -> np.ndarray:
        embeddings, hidden_weights, outputs = self._layers(weights)
        target_logits = np.zeros_like(exp_sums)
        ones = np.ones(len(outputs), weights.dtype)
        for batch, softmaxes in self._parts(tokens):
            _, hidden, _ = _forward(embeddings, hidden_weights, windows[batch])
            batch_target_logits = target_logits[:, batch]
            batch_exp_sums = exp_sums[:, batch]
            for level, rows, output_slice, target_indices in softmaxes:
                logits, flat = _logits(outputs[output_slice], hidden[rows], shifted)
                batch_target_logits[level, rows] = flat[target_indices]
                np.exp(flat, flat)
                ones[output_slice].dot(logits, batch_exp_sums[level, rows])
        return (target_logits - np.log(exp_sums)).sum(axis=0)

    def _sorted_gradient(
        self,
        weights: np.ndarray,
        windows: np.ndarray,
        tokens: np.ndarray,
        exp_sums: np.ndarray,
        shifted: bool,
    ) -> np.ndarray:
        embeddings, hidden_weights, outputs = self._layers(weights)
        gradient = np.zeros(len(weights), weights.dtype)
        ones = np.ones(len(outputs), weights.dtype)
        grad_embeddings, grad_hidden_weights, grad_outputs = self._layers(gradient)
        # Scatter-add costs the same for complex and real values, so pack two weights into each complex number.
        complex_dtype = np.result_type(weights, np.complex64)
        grad_pairs = grad_embeddings.view(complex_dtype).reshape(-1)
        # The last hidden unit is a constant bias input, so no gradient flows through it.
        hidden_weights_t = hidden_weights.T.copy()
        hidden_weights_t[-1] = 0
        for batch, softmaxes in self._parts(tokens):
            inputs, hidden, scales = _forward(
                embeddings, hidden_weights, windows[batch]
            )
            grad_hidden = np.zeros(hidden.shape, hidden.dtype)
            batch_exp_sums = exp_sums[:, batch]
            for level, rows, output_slice, target_indices in softmaxes:
                softmax_weights = outputs[output_slice]
                softmax_inputs = hidden[rows]
                grad_logits, flat = _logits(softmax_weights, softmax_inputs, shifted)
                np.exp(flat, flat)
                grad_logits /= ones[output_slice].dot(
                    grad_logits, batch_exp_sums[level, rows]
                )
                flat[target_indices] -= 1
                # Only a softmax starting at the batch's first row can share rows or outputs with an earlier one.
                if rows.start:
                    grad_logits.dot(softmax_inputs, grad_outputs[output_slice])
                    grad_logits.T.dot(softmax_weights, grad_hidden[rows])
                else:
                    grad_outputs[output_slice] += grad_logits.dot(softmax_inputs)
                    grad_hidden[rows] += grad_logits.T.dot(softmax_weights)
            grad_hidden *= np.square(scales, scales)
            grad_hidden_weights += inputs.T @ grad_hidden
            pair_indices = self._pairs.take(windows[batch], axis=0)
            np.add.at(
                grad_pairs,
                pair_indices.ravel(),
                (grad_hidden @ hidden_weights_t).view(complex_dtype).ravel(),
            )
        grad_hidden_weights[:, -1] = 0
        return gradient

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        bounds = offsets([rows * columns for rows, columns in self._shapes])
        return [
            weights[start:end].reshape(shape)
            for (start, end), shape in zip(pairwise(bounds), self._shapes)
        ]

    def _parts(self, tokens: np.ndarray) -> Iterator[tuple[slice, list[_Softmax]]]:
        """Split class-sorted tokens into single-group batches and yield each batch's slice and softmaxes."""
        classes = self._classes[tokens]
        class_starts = np.searchsorted(
            classes, np.arange(self._n_choices.shape[1], dtype=classes.dtype)
        )
        groups = pairwise([*class_starts[::_BRANCHES].tolist(), len(tokens)])
        bounds = np.array(
            [start for group in groups for start in range(*group, _WINDOW_BATCH_SIZE)]
            + [len(tokens)]
        )
        # A run is the contiguous range of tokens of one class within one batch.
        starts = np.union1d(class_starts, bounds)
        sizes = np.diff(starts)
        run_classes = classes[starts[:-1]]
        batch_ids = bounds[1:].searchsorted(starts[1:])
        batch_starts = bounds[batch_ids]
        batch_sizes = np.diff(bounds)[batch_ids]

        # Compute the logit strides for each level and run, matching the memory layout of :func:`_logits`.
        first_rows = np.array([batch_starts, batch_starts, starts[:-1]])
        n_rows = np.array([batch_sizes, batch_sizes, sizes])
        n_outputs = self._n_choices[:, run_classes]
        out_strides = np.where(n_rows >= n_outputs, n_rows, 1)
        row_strides = np.where(n_rows >= n_outputs, 1, n_outputs)
        origins = (
            self._first_choices[:, run_classes] * out_strides + first_rows * row_strides
        )
        rows = np.arange(len(tokens))
        targets = [
            nodes.take(tokens) * out_stride.repeat(sizes)
            + rows * row_stride.repeat(sizes)
            - origin.repeat(sizes)
            for nodes, out_stride, row_stride, origin in zip(
                self._nodes, out_strides, row_strides, origins
            )
        ]

        runs = list(zip(run_classes.tolist(), pairwise(starts.tolist())))
        output_slices = self._choices
        for (first, end), run_range in zip(
            pairwise(bounds.tolist()), pairwise(starts.searchsorted(bounds).tolist())
        ):
            leaves = [
                (
                    2,
                    slice(start - first, stop - first),
                    output_slices[2][class_id],
                    targets[2][start:stop],
                )
                for class_id, (start, stop) in runs[slice(*run_range)]
            ]
            first_class, _ = runs[run_range[0]]
            ancestors = [
                (
                    level,
                    slice(None),
                    output_slices[level][first_class],
                    targets[level][first:end],
                )
                for level in (1, 0)
            ]
            yield slice(first, end), leaves + ancestors


def _run_with_overflow_fallback(
    step: Callable[..., np.ndarray],
    weights: np.ndarray,
    windows: np.ndarray,
    tokens: np.ndarray,
) -> np.ndarray:
    """Run ``step`` on raw logits, retrying with max-shifted logits if any softmax denominator is out of range."""
    # An unpickled array has its own dtype instance, which makes ``np.add.at`` many times slower.
    weights = weights.view(weights.dtype.type)
    exp_sums = np.empty((3, len(tokens)), weights.dtype)
    with np.errstate(all="ignore"):
        result = step(weights, windows, tokens, exp_sums, shifted=False)
    is_safe = (
        (_SAFE_SOFTMAX_SUM_RANGE[0] < exp_sums)
        & (exp_sums < _SAFE_SOFTMAX_SUM_RANGE[1])
    ).all()
    return result if is_safe else step(weights, windows, tokens, exp_sums, shifted=True)


def _forward(
    embeddings: np.ndarray, hidden_weights: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each window's inputs, hidden activations and the square roots of the softsign derivatives.

    The last activation is fixed at 1 as the bias input.
    """
    inputs = embeddings.take(windows, axis=0).reshape(-1, len(hidden_weights))
    hidden = inputs @ hidden_weights
    scales = np.abs(hidden)
    scales += 1
    hidden *= np.divide(1, scales, scales)
    hidden[:, -1] = 1
    return inputs, hidden, scales


def _logits(
    outputs: np.ndarray, hidden: np.ndarray, shifted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logits (one column per token) and a flat view. If ``shifted``, subtract each column's maximum.

    The longer axis is contiguous in memory because NumPy is slow on short inner loops.
    """
    logits = (
        outputs.dot(hidden.T)
        if len(hidden) >= len(outputs)
        else hidden.dot(outputs.T).T
    )
    if shifted:
        logits -= logits.max(axis=0)
    return logits, logits.ravel("K")
