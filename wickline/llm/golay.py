"""Fuzzy hashing with the binary Golay code: 64-bit fingerprints within Hamming distance 4 share a bucket key.

The code is perfect: every 23-bit word is within distance 3 of exactly one of 4,096 codewords. Decoding a word and
its 23 neighbors yields one or six codeword indices. Words within distance 2 share a neighbor, and therefore an
index (Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant indexing", 2000).

Each fingerprint is split into two 23-bit segments and an 18-bit tail. Four bit errors fall into one of these cases:

1. One segment is error-free. Key: that segment.
2. Both have one or two errors, so a third of the tail is error-free. Key: an index of each segment, plus that third.
3. One has three errors, so the other has one and the tail has none. Key: an index of the other, plus the tail.

This yields 98 keys per fingerprint on average. Unrelated fingerprints collide at a rate of 2.5 per million pairs.
"""

import itertools

import numpy as np

MAX_DISTANCE = 4

_GENERATOR_POLYNOMIAL = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_SEGMENT_BITS = 23
_INDEX_BITS = 12
_CHECK_BITS = 11
_TAIL_BITS, _THIRD_BITS = 18, 6
_VALUE_BITS = 30
_SEGMENT_TABLE, _PAIR_TABLE, _TAIL_TABLE = 0, 2, 5


def _compute_parity_bits() -> np.ndarray:
    """Compute the parity bits (the polynomial remainder) for each codeword index."""
    remainders = np.arange(1 << _INDEX_BITS) << _CHECK_BITS
    for shift in reversed(range(_INDEX_BITS)):
        remainders ^= (remainders >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return remainders


_PARITY_TABLE = _compute_parity_bits()


def _syndrome(words: np.ndarray) -> np.ndarray:
    return _PARITY_TABLE[words >> _CHECK_BITS] ^ (words & (1 << _CHECK_BITS) - 1)


def _errors_by_syndrome() -> np.ndarray:
    error_positions = (
        positions
        for weight in range(4)
        for positions in itertools.combinations(range(_SEGMENT_BITS), weight)
    )
    errors = np.array(
        [sum(1 << position for position in positions) for positions in error_positions]
    )
    return errors[np.argsort(_syndrome(errors))]


_ERROR_PATTERNS = _errors_by_syndrome()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit word."""
    return (words ^ _ERROR_PATTERNS[_syndrome(words)]) >> _CHECK_BITS


def _compute_neighbor_offsets() -> np.ndarray:
    """Compute XOR offsets from a word's index to its neighbors' indices. By linearity, they depend only on the syndrome."""
    neighbors = decode(_ERROR_PATTERNS[:, None] ^ (1 << np.arange(_SEGMENT_BITS)))
    return np.array([np.resize(np.unique(indices), 6) for indices in neighbors])


_NEIGHBOR_OFFSETS = _compute_neighbor_offsets()


def neighbor_indices(words: np.ndarray) -> np.ndarray:
    """Return the six indices that each word and its neighbors decode to. If there is only one, it is repeated six times."""
    return decode(words)[:, None] ^ _NEIGHBOR_OFFSETS[_syndrome(words)]


def bucket_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all (key, fingerprint) entries for the signed 64-bit fingerprints."""
    *segments, tail = _parts(fingerprints)
    neighbors, tail = [neighbor_indices(segment) for segment in segments], tail[:, None]
    keys = np.hstack(
        [_segment_key(side, segments[side][:, None]) for side in range(2)]
        + [
            _pair_key(
                third_index,
                np.repeat(neighbors[0], 6, axis=1),
                np.tile(neighbors[1], 6),
                tail,
            )
            for third_index in range(3)
        ]
        + [_tail_key(side, neighbors[side], tail) for side in range(2)]
    )
    keys.sort(axis=1)
    is_distinct = np.diff(keys, axis=1, prepend=-1) != 0
    return keys[is_distinct], np.repeat(fingerprints, is_distinct.sum(axis=1))


def canonical_bucket_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Deterministically select one key shared by two close fingerprints, so only one bucket emits the pair."""
    *segments, tail = _parts(np.minimum(left, right))
    *errors, tail_errors = _parts(left ^ right)
    shared_indices = [
        decode(segment ^ (error & -error))
        for segment, error in zip(segments, errors, strict=True)
    ]
    matching_third = np.where(
        _extract_tail_third(tail_errors, 0) == 0,
        0,
        np.where(_extract_tail_third(tail_errors, 1) == 0, 1, 2),
    )
    error_counts = [np.bitwise_count(error) for error in errors]
    return np.select(
        [
            error_counts[0] == 0,
            error_counts[1] == 0,
            error_counts[1] == 3,
            error_counts[0] == 3,
        ],
        [_segment_key(side, segments[side]) for side in range(2)]
        + [_tail_key(side, shared_indices[side], tail) for side in range(2)],
        _pair_key(matching_third, *shared_indices, tail),
    )


def _parts(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    segment_mask = (1 << _SEGMENT_BITS) - 1
    tail_mask = (1 << _TAIL_BITS) - 1
    return (
        fingerprints & segment_mask,
        fingerprints >> _SEGMENT_BITS & segment_mask,
        fingerprints >> 2 * _SEGMENT_BITS & tail_mask,
    )


def _extract_tail_third(tail: np.ndarray, third_index: int | np.ndarray) -> np.ndarray:
    return tail >> third_index * _THIRD_BITS & (1 << _THIRD_BITS) - 1


def _segment_key(side: int, segment: np.ndarray) -> np.ndarray:
    return (_SEGMENT_TABLE + side) << _VALUE_BITS | segment


def _pair_key(
    third_index: int | np.ndarray,
    low_index: np.ndarray,
    high_index: np.ndarray,
    tail: np.ndarray,
) -> np.ndarray:
    return (
        (_PAIR_TABLE + third_index) << _VALUE_BITS
        | (low_index << _INDEX_BITS | high_index) << _THIRD_BITS
        | _extract_tail_third(tail, third_index)
    )


def _tail_key(side: int, index: np.ndarray, tail: np.ndarray) -> np.ndarray:
    return (_TAIL_TABLE + side) << _VALUE_BITS | index << _TAIL_BITS | tail
