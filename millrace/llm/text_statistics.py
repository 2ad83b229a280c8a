"""Text quality features, transformed to be roughly normally distributed within each type of text."""

import unicodedata

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import changes, offsets_to_segment_ids
from millrace.llm.words import Words, code_points, ngram_hashes, translate

# The ratio features, each with its approximate value in a few sentences of typical prose.
_BASELINE_RATIOS = {
    "capitals": 0.02,
    "digits": 0.0,
    "punctuation": 0.025,
    "symbols": 0.0,
    "line_breaks": 0.005,
    "short_words": 0.4,
    "commonest_word": 0.05,
    "repeated_words": 0.2,
    "repeated_triples": 0.0,
}
STATISTICS = ("words", "word_length", *_BASELINE_RATIOS)

# Additive smoothing: these pseudocounts of typical prose keep very short texts from producing extreme values.
_ADDED_WORDS = 30
_ADDED_LETTERS = 150
_ADDED_CHARACTERS = 185

_PLAIN, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _LINE_BREAK = range(6)
# Punctuation common in prose. Any other punctuation counts as a symbol.
_PROSE_PUNCTUATION = ".,;:?'\"()-’‘“”«»¿。、，"
_SHORT_WORD_LETTERS = 3
# High bits of the sort key that hold the text index. The word hash is truncated to fit the rest.
_TEXT_BITS = 24


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character == "\n":
        return _LINE_BREAK
    if character.isupper():
        return _CAPITAL
    if character.isspace() or category[0] in "LM":
        return _PLAIN
    if category[0] == "N":
        return _DIGIT
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _repeats(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate hashes per text, in total and for the most frequent hash, excluding first occurrences."""
    keys = np.sort(
        text_ids.astype(np.uint64) << (64 - _TEXT_BITS) | hashes >> _TEXT_BITS
    )
    group_starts = np.flatnonzero(changes(keys))
    repeat_counts = np.diff(group_starts, append=len(keys)) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, text_ids[group_starts], repeat_counts)
    return np.bincount(text_ids[group_starts], repeat_counts, n_texts), max_repeats


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` over each full text. Nulls are treated as empty.

    Sizes are log-transformed, and ratios use the arcsine square root transform to stabilize their variance.
    """
    codepoints, text_offsets = code_points(texts)
    words = Words.of(codepoints, text_offsets)
    char_classes = translate(codepoints, _classify_character, np.uint8)
    n_texts = len(texts)
    hashes = words.hashes()
    text_ids = offsets_to_segment_ids(words.bounds)
    word_lengths = words.ends - words.starts
    repeated_words, top_word_repeats = _repeats(hashes, text_ids, n_texts)
    trigrams, trigram_starts = ngram_hashes(hashes, words.bounds, 3)

    def ratio_feature(
        name: str, count: np.ndarray, total: np.ndarray, pseudocount: int
    ) -> np.ndarray:
        return np.arcsin(
            np.sqrt(
                (count + _BASELINE_RATIOS[name] * pseudocount) / (total + pseudocount)
            )
        )

    def char_feature(name: str, char_class: int) -> np.ndarray:
        count = np.diff(
            np.searchsorted(np.flatnonzero(char_classes == char_class), text_offsets)
        )
        return ratio_feature(name, count, np.diff(text_offsets) - 1, _ADDED_CHARACTERS)

    def word_feature(name: str, count: np.ndarray) -> np.ndarray:
        return ratio_feature(name, count, np.diff(words.bounds), _ADDED_WORDS)

    n_words = np.diff(words.bounds) + _ADDED_WORDS
    return np.column_stack(
        [
            np.log(n_words),
            np.log(
                (np.bincount(text_ids, word_lengths, n_texts) + _ADDED_LETTERS)
                / n_words
            ),
            char_feature("capitals", _CAPITAL),
            char_feature("digits", _DIGIT),
            char_feature("punctuation", _PUNCTUATION),
            char_feature("symbols", _SYMBOL),
            char_feature("line_breaks", _LINE_BREAK),
            word_feature(
                "short_words",
                np.bincount(text_ids, word_lengths <= _SHORT_WORD_LETTERS, n_texts),
            ),
            word_feature("commonest_word", top_word_repeats),
            word_feature("repeated_words", repeated_words),
            word_feature(
                "repeated_triples",
                _repeats(trigrams, text_ids[trigram_starts], n_texts)[0],
            ),
        ]
    )
