"""Vectorized tokenization and word shape features for batches of text.

A token is an alphanumeric run, any other visible character, or a newline. Its shape encodes its length, the
classes of its first and remaining characters, and whether it is adjacent to or repeats the previous token.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

# Number of newlines separating texts, equal to the maximum context distance of any feature.
REACH = 3

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_NOT_HEX = 8
_MARK = 16
_LENGTH_CLASS = np.searchsorted(
    [1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 19, 31], np.arange(33)
)
_WORD_SHAPES = 3 * 16 * 13
_LINE_BREAK = _WORD_SHAPES + ord("\n")
NUM_SHAPES = 4 * (_WORD_SHAPES + 128)

# Words are identified by their first eight characters, or the first four for very long words such as keys.
_SPELLING_MASK = np.array(
    [(1 << 8 * (min(length, 8) if length < 16 else 4)) - 1 for length in range(33)],
    np.uint64,
)


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of concatenated texts. ``text_starts`` holds each text's start offset in code points."""

    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    spellings: np.ndarray
    text_starts: np.ndarray

    @property
    def breaks(self) -> np.ndarray:
        return self.shapes >> 2 == _LINE_BREAK


def tokenize(texts: Sequence[str]) -> Tokens:
    sep = "\n" * REACH
    code_points = np.frombuffer(
        f"{sep}{sep.join(texts)}{sep}{sep}{' ' * 8}".encode("utf-32-le"), "<u4"
    )
    char_classes = _build_char_class_table().take(code_points, mode="clip")
    in_word = char_classes & (_MARK - 1) > 0
    is_continuation = np.concatenate([[False], in_word[1:] & in_word[:-1]])
    starts = np.flatnonzero((char_classes > 0) & ~is_continuation)
    ends = np.flatnonzero((char_classes[:-1] > 0) & ~is_continuation[1:]) + 1
    lengths = np.minimum(ends - starts, 32)
    first_class = char_classes[starts]

    rest_classes = (
        np.bitwise_or.reduceat(char_classes * is_continuation, starts)
        | first_class & _NOT_HEX
    )
    word_shapes = ((first_class & 7) >> 1 << 4 | rest_classes).astype(
        np.int64
    ) * 13 + _LENGTH_CLASS[lengths]
    shapes = np.where(
        first_class == _MARK,
        _WORD_SHAPES + np.minimum(code_points[starts], 127),
        word_shapes,
    )
    is_adjacent = np.concatenate([[False], starts[1:] == ends[:-1]]) & (
        code_points[starts - 1] != ord("\n")
    )

    case_folded = code_points.astype(np.uint8) | in_word.view(np.uint8) << 5
    byte_windows = np.ndarray(len(case_folded) - 7, "<u8", case_folded, strides=1)
    spellings = byte_windows[starts] & _SPELLING_MASK[lengths]
    is_repeat = (spellings == np.roll(spellings, 1)) & (
        first_class & (_LOWER | _UPPER) > 0
    )
    text_starts = np.cumsum([REACH, *(len(text) + REACH for text in texts[:-1])])
    return Tokens(
        starts, ends, shapes << 2 | is_repeat << 1 | is_adjacent, spellings, text_starts
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to its class. Higher code points use the last entry."""

    def classify(character: str) -> int:
        if character.isdecimal():
            return _DIGIT
        if character.isalpha():
            return (_UPPER if character.isupper() else _LOWER) | (
                0 if character in "abcdefABCDEF" else _NOT_HEX
            )
        return 0 if character.isspace() and character != "\n" else _MARK

    return np.array(
        [classify(chr(code_point)) for code_point in range(1 << 16)], np.uint8
    )
