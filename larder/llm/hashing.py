"""Word and word-sequence hashes for batches of texts, computed with numpy.

A word is a maximal run of bytes other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
All hashes are 64-bit polynomial sums modulo 2**64, passed through a mixing
step. They depend only on the content, so equal words or word sequences have
equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Texts are hashed in slices of about this many bytes, so memory stays bounded.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def mix_one(value: int) -> int:
    """``mix`` of one value, taken modulo 2**64."""
    x = value % _MODULUS
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 % _MODULUS
    x = (x ^ x >> 27) * 0x94D049BB133111EB % _MODULUS
    return x ^ x >> 31


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_VALUES[SPACE] = 0
_FOLD_CASE = np.arange(256, dtype=np.uint8)
_FOLD_CASE[65:91] += 32


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 .. size - 1 of the base and of its inverse modulo 2**64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, _MODULUS)):
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


_longest_powers = _powers(1)


def _powers_for(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Tables of at least ``size`` powers. The process keeps the longest that it needed."""
    global _longest_powers
    if len(_longest_powers[0]) < size:
        _longest_powers = _powers(1 << max(19, int(size).bit_length()))
    return _longest_powers


@dataclass
class Words:
    """The words of a slice of texts, text after text."""

    buffer: np.ndarray  # UTF-8 bytes of all texts, one space after each
    offsets: np.ndarray  # first byte of each text, and the total at the end
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, and the total at the end
    hashes: np.ndarray  # uint64 per word

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def split_words(texts: Sequence[str | None], fold_case: bool = False) -> Words:
    """Words of every text; a missing text has none. ``fold_case`` lower-cases A-Z."""
    encoded = [("" if t is None else t).encode("utf-8", "replace") for t in texts]
    buffer = np.frombuffer(b" ".join([*encoded, b""]) or b" ", dtype=np.uint8)
    if fold_case:
        buffer = _FOLD_CASE[buffer]
    solid = ~SPACE[buffer]
    edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
    if solid[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64)))
    first = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return Words(buffer, offsets, starts, ends, first, np.zeros(0, dtype=np.uint64))
    power, inverse = _powers_for(len(buffer))
    values = _BYTE_VALUES[buffer]
    values *= power[: len(buffer)]
    hashes = np.add.reduceat(values, starts) * inverse[starts]
    return Words(buffer, offsets, starts, ends, first, mix(hashes))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each position (may span texts)."""
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    return range_hashes(words, np.arange(len(words) - length + 1), length)


def range_hashes(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Hash of ``words[start : start + length]`` for many ranges."""
    power, inverse = _powers_for(len(words) + 1)
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * power[: len(words)], out=total[1:])
    return mix((total[starts + lengths] - total[starts]) * inverse[starts])


def slices(texts: Sequence[str | None], limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``limit`` characters, one text at least."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) if text is not None else 0
        if size >= limit:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


class KeyNumbers:
    """Numbers distinct 64-bit keys from 0 on, in the order in which they are added. The first bits of keys should be evenly spread."""

    def __init__(self, slot_bits: int, room: int = 0):
        self.count = 0
        self.keys = np.zeros(room, dtype=np.uint64)
        # Most keys are found by their first bits, the rest in a sorted list.
        self.shift = np.uint64(64 - slot_bits)
        self.slots = np.full(1 << slot_bits, -1, dtype=np.int32)
        self.other_keys = np.zeros(0, dtype=np.uint64)
        self.other_numbers = np.zeros(0, dtype=np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 where there is none."""
        number = self.slots[keys >> self.shift]
        if not self.count:
            return number
        missed = np.flatnonzero((self.keys[number] != keys) & (number >= 0))
        number[missed] = -1
        if len(self.other_keys) and len(missed):
            spot = np.minimum(np.searchsorted(self.other_keys, keys[missed]), len(self.other_keys) - 1)
            found = self.other_keys[spot] == keys[missed]
            number[missed[found]] = self.other_numbers[spot[found]]
        return number

    def add(self, keys: np.ndarray) -> None:
        """Number ``keys``, which are new, distinct and in ascending order."""
        numbers = np.arange(self.count, self.count + len(keys), dtype=np.int32)
        self.keys = put(self.keys, self.count, keys)
        self.count += len(keys)
        slot = keys >> self.shift
        free = self.slots[slot] < 0
        self.slots[slot[free]] = numbers[free]
        other = self.slots[slot] != numbers
        spots = np.searchsorted(self.other_keys, keys[other])
        self.other_keys = np.insert(self.other_keys, spots, keys[other])
        self.other_numbers = np.insert(self.other_numbers, spots, numbers[other])


def put(array: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """``array`` with ``values`` from place ``at`` on, made longer where they need it."""
    if at + len(values) > len(array):
        array = np.concatenate((array[:at], np.zeros(len(values), dtype=array.dtype)))
    array[at : at + len(values)] = values
    return array
