"""Token ids of whole texts, by the ``tokenizers`` library and a cache of text units.

A byte-level tokenizer splits a text before it merges bytes, and it always
splits where white space follows other characters. A word with the white space
before it is therefore encoded the same wherever it stands. The library encodes
each distinct unit once per worker process; numpy joins the texts' ids from them.
For the same reason the library gets new units joined to short texts, which takes
much less time than one call for each, and the ids are cut where a unit's bytes end.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import xxhash

from larder.llm.hashing import SPACE, KeyNumbers, Words, mix, put, slices, split_words

# Units and ids kept per worker process, at 16 bytes a unit and 4 an id. A full cache starts anew.
CACHE_UNITS = 1 << 21
CACHE_IDS = 12 << 20
SLOT_BITS = 22
# Texts are encoded in slices of about this many characters: working arrays take many times the room of their text.
SLICE_CHARS = 1 << 18
# New units that the library gets as one text.
UNITS_JOINED = 50

# UTF-8 lead bytes of the white space beyond the six ASCII characters that the
# split pattern also knows, with the bytes that may follow: U+001C to U+001F,
# U+0085, U+00A0, U+1680, U+2000 to U+205F, U+3000.
_OTHER_SPACE = {0x1C: None, 0x1D: None, 0x1E: None, 0x1F: None, 0xC2: (0x85, 0xA0), 0xE1: (0x9A,), 0xE2: (0x80, 0x81), 0xE3: (0x80,)}
_LEAD = np.zeros(256, dtype=bool)
_LEAD[list(_OTHER_SPACE)] = True

_GLUE = mix(np.arange(1000, 1256, dtype=np.uint64))
_NO_GLUE = np.uint64(0x5851F42D4C957F2D)


def tokenizer_file(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class UnitEncoder:
    """Encodes texts exactly as the library does with ``add_special_tokens=False``.

    So the string of a special token in a text becomes that token. ``end_id``, if
    given, follows the ids of each text.
    """

    def __init__(self, path: str, end_id: int | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Texts with one of these strings are left to the library whole.
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Special tokens are plain text inside units; other added tokens could reach from one joined unit into the next.
        self.joins = all(t.special for t in self.tokenizer.get_added_tokens_decoder().values())
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)  # bytes per id
        self.widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.end = [] if end_id is None else [end_id]
        self._forget()

    def _forget(self) -> None:
        self.units = KeyNumbers(SLOT_BITS, CACHE_UNITS)
        self.n_ids = 0  # places of ``ids`` in use
        self.at = np.zeros(CACHE_UNITS, dtype=np.int32)
        self.sizes = np.zeros(CACHE_UNITS, dtype=np.int32)
        self.ids = np.zeros(CACHE_IDS, dtype=np.uint32)

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids start (with the total at the end).

        A missing text counts as empty.
        """
        ids, sizes = [np.zeros(0, dtype=np.uint32)], [np.zeros(1, dtype=np.int64)]
        for part in slices(texts, SLICE_CHARS):
            part_ids, part_sizes = self._encode_slice(texts[part])
            ids.append(part_ids)
            sizes.append(part_sizes)
        return np.concatenate(ids), np.cumsum(np.concatenate(sizes))

    def _encode_slice(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        keys, begins, ends, closing = self._units(words)
        entry = self._entries(words.buffer, keys, begins, ends, closing)
        sizes = self.sizes[entry].astype(np.int64)
        total = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.at[entry] - total + sizes, sizes) + np.arange(total[-1])]
        per_text = np.add.reduceat(sizes, words.first[:-1] + np.arange(len(texts)))
        odd = sorted({*_texts_with_other_space(words), *(t for t, text in enumerate(texts) if text and any(m in text for m in self.marks))})
        if len(odd):
            pieces = np.split(ids, np.cumsum(per_text)[:-1])
            self.tokenizer.encode_special_tokens = False
            for t, encoding in zip(odd, self.tokenizer.encode_batch([texts[t] for t in odd], add_special_tokens=False)):
                pieces[t] = np.array(encoding.ids + self.end, dtype=np.uint32)
                per_text[t] = len(pieces[t])
            self.tokenizer.encode_special_tokens = True
            ids = np.concatenate(pieces)
        return ids, per_text

    def _units(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each word with the white space before it, and after each text's words its closing unit."""
        buffer, starts, ends, owner = words.buffer, words.starts, words.ends, words.text_of_word()
        before = words.offsets[owner]
        inner = owner[1:] == owner[:-1]
        before[1:][inner] = ends[:-1][inner]
        gap = starts - before
        glue = _GLUE[buffer[np.maximum(starts - 1, 0)]]
        glue[gap == 0] = _NO_GLUE
        for i in np.flatnonzero(gap > 1).tolist():
            glue[i] = xxhash.xxh64_intdigest(buffer[before[i] : starts[i]].tobytes())
        keys = mix(words.hashes + glue)

        tail_ends = words.offsets[1:] - 1
        tails = words.offsets[:-1].copy()
        filled = np.flatnonzero(words.counts() > 0)
        tails[filled] = ends[words.first[1:][filled] - 1]
        tail_keys = np.zeros(len(tails), dtype=np.uint64)
        for t in np.flatnonzero(tail_ends > tails).tolist():
            tail_keys[t] = xxhash.xxh64_intdigest(buffer[tails[t] : tail_ends[t]].tobytes(), seed=1)
        spots = words.first[1:]
        return (
            np.insert(keys, spots, tail_keys),
            np.insert(before, spots, tails),
            np.insert(ends, spots, tail_ends),
            np.insert(np.zeros(len(keys), dtype=bool), spots, True),
        )

    def _entries(self, buffer, keys, begins, ends, closing) -> np.ndarray:
        """The cache entry of every unit; the library encodes units that are new."""
        entry = self.units.find(keys)
        if entry.min(initial=0) >= 0:
            return entry
        if self.units.count >= CACHE_UNITS or self.n_ids >= CACHE_IDS:
            self._forget()
            entry[:] = -1
        new = np.flatnonzero(entry < 0)
        new_keys, at = np.unique(keys[new], return_index=True)
        at = new[at]
        ids, sizes = self._library_ids(buffer, begins[at], ends[at], closing[at])
        if self.end:
            ids = np.insert(ids, np.cumsum(sizes)[closing[at]], self.end[0])
            sizes = sizes + closing[at]
        self.at = put(self.at, self.units.count, self.n_ids + np.cumsum(sizes) - sizes)
        self.sizes = put(self.sizes, self.units.count, sizes)
        self.ids = put(self.ids, self.n_ids, ids)
        self.n_ids += len(ids)
        self.units.add(new_keys)
        return self.units.find(keys)

    def _library_ids(self, buffer, begins, ends, closing) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units and how many each has."""
        sizes = ends - begins
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        joined = buffer[np.repeat(begins - bounds[:-1], sizes) + np.arange(bounds[-1])].tobytes()
        if self.joins:
            # Only white space separates units, and closing white space is encoded as the end of a text.
            opens = ~SPACE[buffer[begins]]
            opens[1:] |= closing[:-1]
            opens[::UNITS_JOINED] = True
            ids = self._joined_ids(joined, np.append(bounds[:-1][opens], bounds[-1]))[0]
            reached = np.concatenate(([0], np.cumsum(self.widths[ids])))
            cuts = np.searchsorted(reached, bounds)
            if reached[-1] == bounds[-1] and (reached[cuts] == bounds).all():
                return ids, np.diff(cuts)
        return self._joined_ids(joined, bounds)

    def _joined_ids(self, joined: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The library's ids of the texts between ``bounds``, and how many each has."""
        at = bounds.tolist()
        found = [e.ids for e in self.tokenizer.encode_batch_fast([joined[a:b].decode("utf-8") for a, b in zip(at, at[1:])], add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], dtype=np.uint32), np.array([len(ids) for ids in found], dtype=np.int64)


def _texts_with_other_space(words: Words) -> list[int]:
    """Texts with white space that ``split_words`` takes for part of a word."""
    spots = np.flatnonzero(_LEAD[words.buffer])
    if not len(spots):
        return []
    lead, second = words.buffer[spots], words.buffer[np.minimum(spots + 1, len(words.buffer) - 1)]
    hit = np.zeros(len(spots), dtype=bool)
    for byte, following in _OTHER_SPACE.items():
        hit |= (lead == byte) & (True if following is None else np.isin(second, following))
    return np.unique(np.searchsorted(words.offsets, spots[hit], side="right") - 1).tolist()


@lru_cache(maxsize=2)
def encoder(path: str, end_id: int | None = None) -> UnitEncoder:
    """The worker process's encoder for one tokenizer file."""
    return UnitEncoder(path, end_id)
