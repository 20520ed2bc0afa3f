"""A linear-chain conditional random field that labels spans in a line using word-shape features.

Labels use BIO tagging: 0 is "outside", and each span kind has a "begin" and an "inside" label. A token's features
are the shapes of the surrounding tokens, plus their spellings if frequent in training, which is how cue words
such as "password" or "Dr" are learned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

from tillbook.llm.word_shapes import NUM_SHAPES, Tokens, tokenize

SHAPE_OFFSETS = (-2, -1, 0, 1, 2, 3)
SPELLING_OFFSETS = (-3, -2, -1, 0, 1, 2)
MIN_SPELLING_COUNT = 8

EPOCHS = 8
LINES_PER_STEP = 64
LEARNING_RATE = 0.3

# Transitions are regularised more than features. Large ones would extend a span through any long, uniform run.
WEIGHT_PENALTY = 0.01
TRANSITION_PENALTY = 0.5

_IMPOSSIBLE_SCORE = -1e4
_ROUNDING = 0.01
_TOKENS_PER_BATCH = 1 << 12


class Span(NamedTuple):
    """A labelled text span with code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Crf:
    """A CRF that scores a label sequence by summing ``weights[feature, label]`` and ``transitions[from, to]``."""

    kinds: Sequence[str]
    spellings: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[str], spans: Sequence[Sequence[Span]], seed: int = 0
    ) -> Crf:
        """Maximise the L2-regularised conditional likelihood of the labelled texts with AdaGrad on batches of lines."""
        tokens = tokenize(texts)
        kinds = sorted({span.kind for text_spans in spans for span in text_spans})
        spellings, counts = np.unique(tokens.spellings, return_counts=True)
        spellings = np.union1d(
            spellings[counts >= MIN_SPELLING_COUNT], [np.uint64(2**64 - 1)]
        )
        n_features = len(SHAPE_OFFSETS) * NUM_SHAPES + len(SPELLING_OFFSETS) * len(
            spellings
        )
        n_labels = 1 + 2 * len(kinds)
        model = cls(
            kinds,
            spellings,
            np.zeros((n_features, n_labels), np.float32),
            np.zeros((n_labels, n_labels)),
        )

        labels = np.zeros(len(tokens.starts), np.int64)
        for text_start, text_spans in zip(tokens.text_starts, spans):
            for kind, start, end in text_spans:
                first, stop = np.searchsorted(
                    tokens.starts, [text_start + start, text_start + end]
                )
                labels[first:stop] = (
                    2 * kinds.index(kind) + 1 + (np.arange(first, stop) > first)
                )
        model._train(tokens, labels, np.random.default_rng(seed))
        return model

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans in each text from its most probable label sequence."""
        tokens = tokenize(texts)
        labels = self.decode(tokens)
        kind_ids = (labels + 1) // 2
        is_continuation = (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1))
        first_tokens = np.flatnonzero((kind_ids > 0) & ~is_continuation)
        last_tokens = np.flatnonzero((kind_ids > 0) & ~np.roll(is_continuation, -1))
        text_ids = (
            np.searchsorted(tokens.text_starts, tokens.starts[first_tokens], "right")
            - 1
        )
        starts, ends = (
            offsets - tokens.text_starts[text_ids]
            for offsets in (tokens.starts[first_tokens], tokens.ends[last_tokens])
        )
        spans = [[] for _ in texts]
        for text_id, kind_id, start, end in zip(
            text_ids, kind_ids[first_tokens], starts.tolist(), ends.tolist()
        ):
            spans[text_id].append(Span(self.kinds[kind_id - 1], start, end))
        return spans

    def decode(self, tokens: Tokens) -> np.ndarray:
        """Return the exact Viterbi label sequence.

        A run of labelled tokens is on the best path only if it scores at least as high as "outside" would. An upper
        bound on each token's gain prunes nearly all of a text, leaving short independent runs that
        are decoded in one vectorised batch, regardless of line length.
        """
        word_ids = self._words(tokens)
        breaks = tokens.breaks
        outside_transition = self.transitions[0, 0]
        max_entry_gain = (self.transitions.max(axis=0) - outside_transition).astype(
            np.float32
        )
        gains = np.full(len(word_ids), _IMPOSSIBLE_SCORE)
        for positions in np.array_split(
            np.flatnonzero(~breaks), len(word_ids) // _TOKENS_PER_BATCH + 1
        ):
            outside_scores, *span_scores = self.emissions(tokens, word_ids, positions).T
            gains[positions] = (
                reduce(
                    np.maximum,
                    map(np.add, span_scores, max_entry_gain[1:]),
                    _IMPOSSIBLE_SCORE,
                )
                - outside_scores
            )
        prefix_sums = np.concatenate([[0], np.cumsum(gains)])
        max_run_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        positions = np.flatnonzero(
            (
                max_run_gain + self.transitions[:, 0].max() - outside_transition
                > -_ROUNDING
            )
            & ~breaks
        )

        labels = np.zeros(len(word_ids), np.int64)
        run_starts = np.flatnonzero(np.diff(positions, prepend=0) > 1)
        labels[positions] = viterbi(
            self.emissions(tokens, word_ids, positions), run_starts, self.transitions
        )
        return labels

    def emissions(
        self, tokens: Tokens, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the emission score of each label for the tokens at ``positions``."""
        first_feature, *other_features = self._features(tokens, word_ids, positions)
        scores = self.weights.take(first_feature, axis=0)
        for feature in other_features:
            scores += self.weights.take(feature, axis=0)
        return scores

    def _words(self, tokens: Tokens) -> np.ndarray:
        """Return each token's vocabulary index. Out-of-vocabulary tokens map to the last index."""
        indices = np.searchsorted(self.spellings, tokens.spellings)
        return np.where(
            self.spellings[indices] == tokens.spellings,
            indices,
            len(self.spellings) - 1,
        )

    def _features(
        self, tokens: Tokens, word_ids: np.ndarray, positions: np.ndarray
    ) -> list[np.ndarray]:
        shapes = [
            slot * NUM_SHAPES + tokens.shapes[positions + offset]
            for slot, offset in enumerate(SHAPE_OFFSETS)
        ]
        base = len(SHAPE_OFFSETS) * NUM_SHAPES
        vocab_size = len(self.spellings)
        return shapes + [
            base + slot * vocab_size + word_ids[positions + offset]
            for slot, offset in enumerate(SPELLING_OFFSETS)
        ]

    def _train(
        self, tokens: Tokens, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        word_ids = self._words(tokens)
        breaks = tokens.breaks
        line_boundaries = np.flatnonzero(np.diff(breaks)) + 1
        starts = line_boundaries[::2]
        stops = line_boundaries[1::2]
        by_length = np.argsort(stops - starts, kind="stable")
        batches = [
            by_length[i : i + LINES_PER_STEP]
            for i in range(0, len(by_length), LINES_PER_STEP)
        ]
        parameters = self.weights, self.transitions
        squared_grad_sums = [np.full_like(param, 1e-2) for param in parameters]
        for _ in range(EPOCHS):
            for lines in (batches[i] for i in rng.permutation(len(batches))):
                # Pad each line with its trailing line break, which can only be labelled "outside".
                padded_length = (stops - starts)[lines].max() + 1
                positions = np.minimum(
                    starts[lines] + np.arange(padded_length)[:, None], stops[lines]
                )
                scores = self.emissions(tokens, word_ids, positions).astype(np.float64)
                scores[breaks[positions], 1:] = _IMPOSSIBLE_SCORE
                emission_grad, transition_grad = likelihood_gradient(
                    scores, labels[positions], self.transitions
                )
                features = np.stack(self._features(tokens, word_ids, positions))
                weight_grad = np.stack(
                    [
                        np.bincount(
                            features.ravel(),
                            np.tile(column, len(features)),
                            len(self.weights),
                        )
                        for column in emission_grad.reshape(positions.size, -1).T
                    ],
                    axis=1,
                )
                weight_grad -= WEIGHT_PENALTY * self.weights
                transition_grad -= TRANSITION_PENALTY * self.transitions
                for param, squared_grad_sum, grad in zip(
                    parameters, squared_grad_sums, (weight_grad, transition_grad)
                ):
                    squared_grad_sum += grad**2
                    param += LEARNING_RATE * grad / np.sqrt(squared_grad_sum)


def likelihood_gradient(
    scores: np.ndarray, labels: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute log-likelihood gradients for ``scores[step, line, label]`` and the transitions using forward-backward.

    Each line starts with a transition from label 0.
    """
    exp_scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    exp_transitions = np.exp(transitions)
    one_hot = np.eye(len(transitions))
    forward = [one_hot[np.zeros(labels.shape[1], np.int64)]]
    for emission in exp_scores:
        unnormalised = forward[-1] @ exp_transitions * emission
        forward.append(unnormalised / unnormalised.sum(axis=1, keepdims=True))

    emission_grad = one_hot[labels]
    prev_one_hot = np.concatenate([forward[:1], emission_grad[:-1]])
    transition_grad = np.tensordot(prev_one_hot, emission_grad, axes=([0, 1], [0, 1]))
    backward = np.ones_like(exp_scores[0])
    for step in reversed(range(len(exp_scores))):
        forward_message = forward[step] @ exp_transitions
        backward_message = exp_scores[step] * backward
        backward_message /= (forward_message * backward_message).sum(
            axis=1, keepdims=True
        )
        emission_grad[step] -= forward_message * backward_message
        transition_grad -= forward[step].T @ backward_message * exp_transitions
        backward = backward_message @ exp_transitions.T
    return emission_grad, transition_grad


def viterbi(
    scores: np.ndarray, run_starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring labels for ``scores[token, label]``, assuming label 0 before and after each run."""
    lengths = np.diff(run_starts, append=len(scores))
    longest_first = np.argsort(-lengths)
    run_starts = run_starts[longest_first]
    lengths = lengths[longest_first]
    active_run_counts = np.searchsorted(
        -lengths, -np.arange(1, lengths.max(initial=1)), "left"
    )

    path_scores = scores.astype(np.float64)
    path_scores[run_starts] += transitions[0]
    for step, n_runs in enumerate(active_run_counts, 1):
        positions = run_starts[:n_runs] + step
        prev_scores = path_scores[positions - 1]
        max_incoming = np.full((n_runs, len(transitions)), -np.inf)
        for label, transition_scores in enumerate(transitions):
            np.maximum(
                max_incoming,
                prev_scores[:, label, None] + transition_scores,
                out=max_incoming,
            )
        path_scores[positions] += max_incoming

    labels = np.empty(len(scores), np.int64)
    last_tokens = run_starts + lengths - 1
    labels[last_tokens] = (path_scores[last_tokens] + transitions[:, 0]).argmax(axis=1)
    for step, n_runs in reversed(list(enumerate(active_run_counts))):
        positions = run_starts[:n_runs] + step
        labels[positions] = (
            path_scores[positions] + transitions.T[labels[positions + 1]]
        ).argmax(axis=1)
    return labels
