"""Hashes of words and word sequences for whole blocks of texts at once."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256, dtype=np.uint64)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts, and the number of words of each text.

    Words are the stretches between ASCII white space, with A-Z in lower case.
    A word's hash is a difference of running polynomial sums over the bytes.
    """
    encoded = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
    filled = ~SPACE[data]
    starts = np.flatnonzero(filled[1:] & ~filled[:-1]) + 1
    ends = np.flatnonzero(filled[:-1] & ~filled[1:]) + 1
    powers = np.full(len(data), BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.cumsum(BYTE_VALUES[data] * powers, dtype=np.uint64)
    powers = np.full(len(data), INVERSE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * powers[starts])
    bounds = np.cumsum([0] + [len(e) + 1 for e in encoded])
    return hashes, np.diff(np.searchsorted(starts, bounds + 1))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on, as far as there are so many."""
    count = max(0, len(words) - length + 1)
    found = np.full(count, length, np.uint64)
    for i in range(length):
        found = mix(found * BASE + words[i:i + count])
    return found


def distinct_shingles(texts: list[str], length: int) -> list[np.ndarray]:
    """Each text's sorted distinct word shingles; a shorter text has one, an empty one none."""
    words, sizes = word_hashes(texts)
    runs = sequence_hashes(words, length)
    out, at = [], 0
    for size in sizes.tolist():
        if size >= length:
            found = np.sort(runs[at:at + size - length + 1])
            out.append(found[np.append(True, found[1:] != found[:-1])])
        else:
            out.append(sequence_hashes(words[at:at + size], size) if size else words[:0])
        at += size
    return out
