"""Text normalisation to code point arrays, ignoring case, punctuation and extra whitespace."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillhouse.llm.text.arrays import sizes_to_offsets

SPACE_CODE_POINT = ord(" ")

# The odd integer nearest to 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


class NormalisedTexts:
    """Texts reduced to lowercase letters and digits, with one space between words and at each end.

    ``points`` holds the concatenated code points of all texts, and ``bounds`` their offsets.
    """

    def __init__(self, texts: pa.Array):
        padded = [f" {text} " for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        normalised = _build_normalisation_table(code_points).take(code_points)
        self._given_bounds = sizes_to_offsets([len(text) for text in padded])
        in_word = normalised != SPACE_CODE_POINT
        keep_mask = in_word | np.roll(in_word, 1)
        keep_mask[self._given_bounds[:-1]] = True
        self._origins = np.flatnonzero(keep_mask)
        self.points = normalised.take(self._origins)
        self.bounds = np.searchsorted(self._origins, self._given_bounds)

    def text_at(self, indexes: np.ndarray) -> np.ndarray:
        """Map each index into ``points`` to the index of the text that contains it."""
        return np.searchsorted(self.bounds, indexes, side="right") - 1

    def offsets_as_given(self, indexes: np.ndarray) -> np.ndarray:
        """Map each index into ``points`` to its character offset in the original text."""
        return self._origins[indexes] - self._given_bounds[self.text_at(indexes)] - 1

    def strings(self) -> list[str]:
        parts = np.split(self.points, self.bounds[1:-1])
        return [part.tobytes().decode("utf-32-le").strip() for part in parts]


def iter_ngram_hashes(code_points: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hash at every position, for n = 1 to ``max_length``. Use the high bits."""
    padded = np.concatenate([code_points, np.zeros(max_length, np.uint32)])
    hashes = np.ones(len(code_points), np.uint32)
    for offset in range(max_length):
        hashes = (
            hashes ^ (hashes >> 15) ^ padded[offset : offset + len(code_points)]
        ) * _HASH_MULTIPLIER
        yield hashes


def _build_normalisation_table(code_points: np.ndarray) -> np.ndarray:
    alphabet = [*range(128), *np.unique(code_points[code_points >= 128]).tolist()]
    table = np.zeros(alphabet[-1] + 1, np.uint32)
    table[alphabet] = [
        (
            ord(chr(point).lower()[0])
            if unicodedata.category(chr(point))[0] in "LMN"
            else SPACE_CODE_POINT
        )
        for point in alphabet
    ]
    return table
