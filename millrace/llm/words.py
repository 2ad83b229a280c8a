"""Vectorized word tokenization for batches of texts in any Unicode script."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import (
    sizes_to_offsets,
    hash_spans,
    mix64,
    concat_ranges,
    find_true_spans,
)

SPACE = ord(" ")


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of n texts, with a space before and after each, and their n + 1 offsets."""
    strings = texts.fill_null("").to_pylist()
    codepoints = np.frombuffer(
        " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    return codepoints, 1 + sizes_to_offsets(
        np.array([len(text) + 1 for text in strings], np.int64)
    )


def translate(
    codepoints: np.ndarray, map_char: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply `map_char` to every code point through a lookup table, calling it once per distinct value."""
    alphabet = np.concatenate(
        (np.arange(128), np.unique(codepoints[codepoints >= 128]))
    )
    lookup_table = np.zeros(alphabet.max() + 1, dtype)
    lookup_table[alphabet] = [
        map_char(chr(codepoint)) for codepoint in alphabet.tolist()
    ]
    return lookup_table[codepoints]


@dataclass(frozen=True)
class Words:
    """The lowercased words of a batch of texts, stored as spans over an array of code points.

    Word i is `letters[starts[i]:ends[i]]`. All characters between words are replaced with spaces.
    Text j begins at `letters[origins[j]]` and contains the words from `bounds[j]` up to `bounds[j + 1]`.
    """

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, codepoints: np.ndarray, text_offsets: np.ndarray, categories: str = "LMN"
    ) -> "Words":
        """Split code points into words: runs of the given Unicode categories (default: letters, marks and numbers)."""

        def normalize_character(character: str) -> int:
            return (
                ord(character.lower()[0])
                if unicodedata.category(character)[0] in categories
                else SPACE
            )

        letters = translate(codepoints, normalize_character, np.uint32)
        starts, ends = find_true_spans(letters != SPACE)
        return cls(
            letters, starts, ends, text_offsets, np.searchsorted(starts, text_offsets)
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.letters, self.starts, self.ends)

    def strings(self) -> pa.Array:
        tokens = pc.ascii_split_whitespace(
            pa.array([self.letters.tobytes().decode("utf-32-le")])
        ).values
        return tokens[1 : len(self.starts) + 1]


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word index of every word n-gram. N-grams never cross text boundaries."""
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - n + 1, 0))
    combined_hashes = word_hashes
    for shift in range(1, n):
        combined_hashes = (
            combined_hashes[:-1] * np.uint64(0xD6E8FEB86659FD93) + word_hashes[shift:]
        )
    return mix64(combined_hashes[starts]), starts
