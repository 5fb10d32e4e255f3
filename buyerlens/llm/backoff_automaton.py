"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, ACL 2003)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from buyerlens.llm.arrays import counts_to_offsets

_LANE_LENGTH = 64


@dataclass(frozen=True)
class NgramTable:
    """The n-grams of one order. (n-1)-grams are referenced by index in their own table; the empty n-gram is 0."""

    # For each n-gram: its history (all but the last word), its last word, and its suffix (all but the first word).
    history: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    # Training corpus statistics: occurrence count and number of distinct following words.
    count: np.ndarray
    followers: np.ndarray


class BackoffAutomaton:
    """Interpolated absolute discounting (Ney, Essen and Kneser, 1994) over a given unigram distribution.

    Each history is a state and each n-gram seen in training is an arc. A state's failure arc leads to its history
    without the first word, weighted by the probability mass reserved by discounting. The empty history has an arc
    for every word, so backoff always terminates there.
    """

    def __init__(
        self, orders: Sequence[NgramTable], unigram_probs: np.ndarray, discount: float
    ):
        self._memory = len(orders) - 1
        self._words = len(unigram_probs)
        state_offsets = counts_to_offsets(
            np.array([1, *(len(ngrams.word) for ngrams in orders[:-1])])
        )
        arcs = []
        weights = []
        targets = []
        failure_targets = [np.zeros(1, np.int64)]
        failure_weights = [np.ones(1)]

        probs = unigram_probs[orders[0].word]
        for history_len, ngrams in enumerate(orders):
            if history_len:
                history_counts = np.maximum(
                    orders[history_len - 1].count[ngrams.history], 1
                )
                discounted = np.maximum(ngrams.count - discount, 0) / history_counts
                probs = (
                    discounted
                    + failure_weights[-1][ngrams.history] * probs[ngrams.suffix]
                )
            seen = (
                np.flatnonzero(ngrams.count) if history_len else np.arange(self._words)
            )
            arcs.append(
                (state_offsets[history_len] + ngrams.history[seen]) * self._words
                + ngrams.word[seen]
            )
            weights.append(np.log10(probs[seen]))
            if history_len < self._memory:
                targets.append(state_offsets[history_len + 1] + seen)
                failure_targets.append(state_offsets[history_len] + ngrams.suffix)
                reserved_mass = (
                    discount * ngrams.followers / np.maximum(ngrams.count, 1)
                )
                failure_weights.append(
                    np.where(ngrams.followers > 0, reserved_mass, 1.0)
                )
            else:
                targets.append(state_offsets[history_len] + ngrams.suffix[seen])

        self._arcs = pd.Index(np.concatenate(arcs))
        self._weight = np.concatenate(weights)
        self._target = np.concatenate(targets)
        self._failure_weight = np.log10(np.concatenate(failure_weights))
        self._failure_target = np.concatenate(failure_targets)

    def traverse(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each word in a single left-to-right pass.

        A state depends only on the last n-1 words, so the input is split into fixed-length lanes for vectorized
        processing. Each lane starts n-1 words early to recover the final state of the previous lane.
        """
        lane_starts = np.arange(0, len(word_ids), _LANE_LENGTH)
        states = np.zeros(len(lane_starts), np.int64)
        weights = np.empty((len(lane_starts), _LANE_LENGTH))
        for offset in range(-self._memory, _LANE_LENGTH):
            step_weights = self._advance(
                states, word_ids.take(lane_starts + offset, mode="clip")
            )
            if offset >= 0:
                weights[:, offset] = step_weights
            else:
                states[lane_starts + offset < 0] = 0
        return weights.ravel()[: len(word_ids)]

    def _advance(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each state in place by one word and return the total weight of the arcs it traversed."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._words + word_ids[pending]
            )
            matched = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            pending = pending[arcs < 0]
            weights[matched] += self._weight[matched_arcs]
            states[matched] = self._target[matched_arcs]
            weights[pending] += self._failure_weight[states[pending]]
            states[pending] = self._failure_target[states[pending]]
        return weights
