"""Dynamic programming over the label chains of one batch of sentences, inside a task.

The tokens of a batch are regrouped by their position in the sentence, longest sentences first.
Every step of a recursion is then one NumPy operation across all sentences that reach that far.

``scores`` have one row per token and one column per label. ``transitions[a, b]`` is what label
``b`` earns for following label ``a``.
"""

from itertools import pairwise

import numpy as np


class ChainBatch:
    """The layout of a batch of sentences with the given numbers of tokens."""

    def __init__(self, lengths: np.ndarray):
        sentence = np.repeat(np.arange(len(lengths)), lengths)
        position = np.arange(len(sentence)) - (np.cumsum(lengths) - lengths)[sentence]
        self.n_before = position
        self.n_after = lengths[sentence] - 1 - position
        self.is_first, self.is_last = self.n_before == 0, self.n_after == 0

        widths = np.bincount(position, minlength=1)
        starts = np.cumsum(widths) - widths
        place_by_length = np.argsort(np.argsort(-lengths, kind="stable"))
        self._slots = starts[position] + place_by_length[sentence]
        self._firsts = slice(0, widths[0])
        self._steps = [
            (slice(before, before + width), slice(after, after + width))
            for (before, after), width in zip(
                pairwise(starts.tolist()), widths[1:].tolist()
            )
        ]

    def best_labels(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """The label numbers of each sentence's highest-scoring sequence (Viterbi).

        Totals are carried from the end and labels chosen from the start, so that among equal
        sequences the one with the lowest label at the first difference wins.
        """
        totals = self._by_position(scores)
        for before, after in reversed(self._steps):
            totals[:, before] += (transitions[:, :, None] + totals[None, :, after]).max(
                axis=1
            )
        labels = np.empty(len(scores), np.int32)
        labels[self._firsts] = totals[:, self._firsts].argmax(axis=0)
        for before, after in self._steps:
            labels[after] = (transitions[labels[before]] + totals[:, after].T).argmax(
                axis=1
            )
        return labels[self._slots]

    def marginals(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Each token's probability of each label, where a sequence weighs ``exp(total)``."""
        forward, backward = self._forward_backward(scores, transitions)
        return _softmax(forward + backward - scores.T).T

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The :meth:`marginals`, and how often each transition is expected in all sentences together."""
        forward, backward = self._forward_backward(scores, transitions)
        pairs = (
            forward[:, None, ~self.is_last]
            + transitions[:, :, None]
            + backward[None, :, ~self.is_first]
        )
        moves = _softmax(np.concatenate(pairs)).sum(axis=1).reshape(transitions.shape)
        return _softmax(forward + backward - scores.T).T, moves

    def _forward_backward(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """By label and token, the log weight of all sequences up to the token, and of all from it on."""
        forward = self._by_position(scores)
        backward = self._by_position(scores)
        for before, after in self._steps:
            forward[:, after] += _forward_step(forward[:, before], transitions)
        for before, after in reversed(self._steps):
            backward[:, before] += _forward_step(backward[:, after], transitions.T)
        return forward[:, self._slots], backward[:, self._slots]

    def _by_position(self, scores: np.ndarray) -> np.ndarray:
        regrouped = np.empty_like(scores)
        regrouped[self._slots] = scores
        return np.ascontiguousarray(regrouped.T)


def _forward_step(totals: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """One step of the forward recursion, rescaled so that long sentences lose no precision."""
    return _log_sum_exp(
        (totals - totals.max(axis=0))[:, None, :] + transitions[:, :, None]
    )


def _softmax(values: np.ndarray) -> np.ndarray:
    odds = np.exp(values - values.max(axis=0))
    return odds / odds.sum(axis=0)


def _log_sum_exp(values: np.ndarray) -> np.ndarray:
    highest = values.max(axis=0)
    return highest + np.log(np.exp(values - highest).sum(axis=0))
