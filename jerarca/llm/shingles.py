"""Hashes of word shingles and MinHash signatures of texts, with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: ASCII white space, which separates words.
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_random = np.random.default_rng(20240517)
_BYTE_VALUES = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse modulo 2**64."""
    return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, base)]))
                 for base in (_FACTOR, _INVERSE))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which ``slice_hash`` gives the hash of any slice of ``data``."""
    power, _ = _powers(1 << max(12, len(data).bit_length()))
    return np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[data] * power[:len(data)])])


def slice_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each slice of bytes from ``start`` to ``end``; equal slices hash alike anywhere."""
    _, inverse = _powers(1 << max(12, (len(sums) - 1).bit_length()))
    return mix((sums[end] - sums[start]) * inverse[start])


def hash_words(text: str) -> np.ndarray:
    """Hashes of the words of ``text`` in order, with A to Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    edge = np.diff(np.concatenate([[True], _IS_SPACE[data], [True]]).view(np.int8))
    return slice_hash(running_hash(data), np.flatnonzero(edge == -1), np.flatnonzero(edge == 1))


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run."""
    hashes = hash_words(text)
    if not len(hashes):
        return hashes
    runs = max(1, len(hashes) - words + 1)
    shingles = np.zeros(runs, np.uint64)
    for i in range(min(words, len(hashes))):
        shingles = mix(shingles + hashes[i:i + runs])
    return np.unique(shingles)


def signature(shingles: np.ndarray, symbols: int) -> np.ndarray:
    """One 16-bit symbol for each of ``symbols`` hash functions, from the least value over the set.

    Two sets agree in a symbol about as often as their members agree.
    """
    factors, offsets = _functions(symbols)
    least = np.full(symbols, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[None, at:at + 4096]
        least = np.minimum(least, (part * factors[:, None] + offsets[:, None]).min(1))
    return (mix(least) & np.uint64(0xFFFF)).astype(np.int32)


@lru_cache(maxsize=4)
def _functions(symbols: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(symbols)
    return (draw.integers(0, 1 << 63, symbols, np.uint64) * np.uint64(2) + np.uint64(1),
            draw.integers(0, 1 << 63, symbols, np.uint64))
