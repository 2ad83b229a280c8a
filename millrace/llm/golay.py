"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords, so nearby words decode to the same
index more often than not. Also decoding a word's neighbours at distance 1 gives one or six indices. Two words at
distance 2 always share an index: that of a word halfway between them.
"""

from itertools import combinations, product

import numpy as np

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12

# Bit offset and width of each fingerprint segment. Segments are zero-padded to 23 bits.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))


def _bit_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `max_flips` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    ]
    return np.array(masks, np.int64)


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return words


# The code is perfect, so error patterns of up to three bits map one-to-one to syndromes.
_ERRORS = _bit_flip_masks(_WORD_BITS, 3)
_ERROR_BY_SYNDROME = _ERRORS[np.argsort(_syndromes(_ERRORS))]


def nearby_codewords(words: np.ndarray, width: int, radius: int) -> np.ndarray:
    """Decode all words within Hamming distance `radius`, returning one row of codeword indices per input word."""
    flip_masks = _bit_flip_masks(width, radius)
    errors = _ERROR_BY_SYNDROME[_syndromes(words)[:, None] ^ _syndromes(flip_masks)]
    return (words[:, None] ^ flip_masks ^ errors) >> _CHECK_BITS


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row indices, keys) such that any two fingerprints within Hamming distance `max_distance` share a key.

    A key concatenates one codeword index from each of the three segments. Wherever the differing bits are, each
    fingerprint needs to flip at most half of them, so every distribution of that half across the segments is tried.
    At distance 2, one segment is decoded with radius 1 and the others with radius 0, giving at most 16 keys of 36 bits.
    """
    radius = (max_distance + 1) // 2
    n_fingerprints = len(fingerprints)
    key_arrays = []
    for segment_radii in product(range(radius + 1), repeat=len(_SEGMENTS)):
        if sum(segment_radii) == radius:
            keys = np.zeros((n_fingerprints, 1), np.int64)
            for (bit_offset, width), segment_radius in zip(_SEGMENTS, segment_radii):
                indices = nearby_codewords(
                    fingerprints >> bit_offset & ((1 << width) - 1),
                    width,
                    segment_radius,
                )
                keys = (keys[:, :, None] << _INDEX_BITS | indices[:, None, :]).reshape(
                    n_fingerprints, -1
                )
            key_arrays.append(keys)
    keys = np.sort(np.concatenate(key_arrays, axis=1))
    is_distinct = np.diff(keys, prepend=-1) != 0
    return np.nonzero(is_distinct)[0], keys[is_distinct]
