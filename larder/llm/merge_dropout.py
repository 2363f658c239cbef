"""Varied, reproducible segmentations with a SentencePiece merge model.

Every word starts as characters and merges its best pair again and again.
Each candidate merge is left out for good if a hash of the seed, the document,
the place and the pair's extent says so. The same seed gives the same pieces
on every run; another one gives other pieces of the same text. Characters
outside the vocabulary become bytes, so decoding restores the text exactly.

A worker process remembers how each word merges when nothing is left out. Where
the hash drops none of these merges, the word has the same pieces, as every other
candidate comes later. Only the rest of the words merge anew.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.encoding import tokenizer_file
from larder.llm.hashing import KeyNumbers, mix, mix_one, put, range_hashes, slices

MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1
SPACE = "▁"  # stands for a space inside pieces
_NEVER = np.int32(2**31 - 1)
_LONG_WORD = 256  # characters from which a word gets an agenda of its own
_SLICE_CHARACTERS = 1 << 18  # worked on together, few enough for a processor's cache
# Words and their characters kept per worker process. A full cache starts anew.
_CACHE_WORDS = 1 << 20
_CACHE_CHARACTERS = 12 << 20
# A merge of places ``begin`` to ``end`` is hashed as begin * _BEGIN + end.
_BEGIN = 1_000_003
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class MergeModel:
    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.library.get_piece_size()
        self.pieces = [self.library.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) or self.library.is_unused(i))]
        ids = {self.pieces[i]: i for i in normal}
        self.byte_ids = np.array([self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int64)
        self.content = [b""] * size
        for i in normal:
            self.content[i] = self.pieces[i].replace(SPACE, " ").encode("utf-8")
        for b, i in enumerate(self.byte_ids.tolist()):
            self.content[i] = bytes([b])
        self.lengths = np.array([len(c) for c in self.content], dtype=np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.joined = np.frombuffer(b"".join(self.content), dtype=np.uint8)
        characters = sorted((ord(p), i) for p, i in ids.items() if len(p) == 1)
        self.character = np.full(0x110000, -1, dtype=np.int32)
        self.character[[c for c, _ in characters]] = [i for _, i in characters]
        ranked = sorted(normal, key=lambda i: (-self.library.get_score(i), i))
        merges = {}
        for rank, i in enumerate(ranked):
            piece = self.pieces[i]
            for k in range(1, len(piece)):
                left, right = ids.get(piece[:k]), ids.get(piece[k:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = (rank, i)
        self.merges = merges
        self.ranked = np.array(ranked, dtype=np.int32)
        pairs = np.fromiter(merges, dtype=np.uint64, count=len(merges)) * _SPREAD
        order = np.argsort(pairs)
        self.pairs = KeyNumbers(20)
        self.pairs.add(pairs[order])
        # The last one is for pairs that do not merge.
        self.ranks = np.append(np.array([rank for rank, _ in merges.values()], dtype=np.int32)[order], _NEVER)
        self._forget()

    def _forget(self) -> None:
        self.words = KeyNumbers(22, _CACHE_WORDS)
        self.word_at = np.zeros(_CACHE_WORDS, dtype=np.int32)
        self.known = np.zeros(_CACHE_CHARACTERS, dtype=np.int64)
        self.n_known = 0  # places of ``known`` in use

    def _candidates(self, left, right, extent, dropout: float) -> np.ndarray:
        """Rank of merging neighbours; ``_NEVER`` if there is no such merge or the hash drops it."""
        pair = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        rank = self.ranks[self.pairs.find(pair * _SPREAD)]
        if dropout > 0:
            rank[_dropped(extent, dropout)] = _NEVER
        return rank

    def _merge_long_word(self, symbol: list[int], offset: int, key: int, dropout: float) -> tuple[list[int], list[int]]:
        """Start and id of the pieces of one word, by a heap of all candidate merges. ``offset`` is its place in the text."""
        n, least = len(symbol), int(dropout * (2**64 - 1))
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank, agenda = [-1] * n, []  # rank of the merge of each symbol with the next one

        def consider(at: int) -> None:
            rank[at], middle = -1, end[at]
            if middle == n or symbol[at] < 0 or symbol[middle] < 0:
                return
            merge = self.merges.get(symbol[at] << 32 | symbol[middle])
            if merge and (dropout <= 0 or mix_one(key + (offset + at) * _BEGIN + offset + end[middle]) >= least):
                rank[at] = merge[0]
                heapq.heappush(agenda, merge[0] << 40 | at)

        for at in range(n):
            consider(at)
        while agenda:
            best = heapq.heappop(agenda)
            at = best & (1 << 40) - 1
            if rank[at] != best >> 40:
                continue  # one of the two has merged with another symbol since
            middle = end[at]
            symbol[at], end[at] = self.merges[symbol[at] << 32 | symbol[middle]][1], end[middle]
            rank[middle] = -1
            if end[at] < n:
                before[end[at]] = at
            consider(at)
            if before[at] >= 0:
                consider(before[at])
        starts, at = [], 0
        while at < n:
            starts.append(at)
            at = end[at]
        return starts, [symbol[k] for k in starts]

    def encode(self, texts: Sequence[str | None], keys: np.ndarray, dropout: float = DROPOUT) -> list[np.ndarray]:
        """Piece ids of each text; ``keys`` (uint64) seed the dropout of each. A missing or empty text has none."""
        found: list[np.ndarray] = []
        for part in slices(texts, _SLICE_CHARACTERS):
            found += self._encode_slice(texts[part], keys[part], dropout)
        return found

    def _encode_slice(self, texts: Sequence[str | None], keys: np.ndarray, dropout: float) -> list[np.ndarray]:
        # A space before the text makes its first word like any other; decoding takes it off again.
        marked = [" " + t if t else "" for t in texts]
        sizes = np.array([len(t) for t in marked], dtype=np.int64)
        codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
        if not len(codes):
            return [np.zeros(0, dtype=np.int64)] * len(texts)
        starts = np.cumsum(sizes) - sizes
        text = np.repeat(np.arange(len(texts)), sizes)
        space = codes == 32
        symbol = np.where(codes == ord(SPACE), -1, self.character[np.where(space, ord(SPACE), codes)]).astype(np.int64)
        opens = np.ones(len(codes), dtype=bool)
        opens[1:] = (space[1:] & ~space[:-1]) | (text[1:] != text[:-1])
        edges = np.append(np.flatnonzero(opens), len(codes))
        first, size = edges[:-1], np.diff(edges)
        # For each character the piece that starts there (below 0), or the extent of the merge that took it in.
        outcome = np.zeros(len(codes), dtype=np.int64)
        offset, seed = first - starts[text[first]], keys[text[first]]
        long = size > _LONG_WORD
        for w in np.flatnonzero(long).tolist():
            a, b = int(edges[w]), int(edges[w + 1])
            begins, merged = self._merge_long_word(symbol[a:b].tolist(), int(offset[w]), int(seed[w]), dropout)
            outcome[np.array(begins) + a] = -2 - np.array(merged)
        seed = seed + (offset * (_BEGIN + 1)).astype(np.uint64)
        if long.any():
            first, size, seed = first[~long], size[~long], seed[~long]
        places = _ranges(first, size)
        found = self._without_dropout(symbol, first, size, range_hashes(mix(codes + 1), first, size))
        if dropout > 0:
            word = np.repeat(np.arange(len(first)), size)
            taken = np.flatnonzero(found >= 0)
            again = np.zeros(len(first), dtype=bool)
            again[word[taken[_dropped(seed[word[taken]] + found[taken].astype(np.uint64), dropout)]]] = True
            found[again[word]] = self._merged(symbol[_ranges(first[again], size[again])], size[again], seed[again], dropout)
        outcome[places] = found
        at = np.flatnonzero(outcome < 0)
        symbol = -2 - outcome[at]
        unknown = np.flatnonzero(symbol < 0)
        if len(unknown):
            raw = [chr(c).encode("utf-8", "replace") for c in codes[at[unknown]].tolist()]
            repeat = np.ones(len(symbol), dtype=np.int64)
            repeat[unknown] = [len(r) for r in raw]
            at, symbol = np.repeat(at, repeat), np.repeat(symbol, repeat)
            symbol[symbol < 0] = self.byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        return np.split(symbol, np.searchsorted(at, starts[1:]))

    def _without_dropout(self, symbol, first, size, keys) -> np.ndarray:
        """The outcome of all words one after the other, as ``_merged`` gives it without dropout."""
        number = self.words.find(keys)
        if number.min(initial=0) < 0:
            if self.words.count >= _CACHE_WORDS or self.n_known >= _CACHE_CHARACTERS:
                self._forget()
                number[:] = -1
            new = np.flatnonzero(number < 0)
            new_keys, at = np.unique(keys[new], return_index=True)
            at = new[at]
            self.word_at = put(self.word_at, self.words.count, self.n_known + np.cumsum(size[at]) - size[at])
            self.known = put(self.known, self.n_known, self._merged(symbol[_ranges(first[at], size[at])], size[at], np.zeros(len(at), dtype=np.uint64), 0))
            self.n_known += int(size[at].sum())
            self.words.add(new_keys)
            number = self.words.find(keys)
        return self.known[_ranges(self.word_at[number], size)]

    def _merged(self, symbol, size, seed, dropout: float) -> np.ndarray:
        """Merge words that stand one after the other.

        Gives for each character -2 - id of the piece that starts there, or else the
        extent, counted from the start of its word, of the merge that took it in.
        """
        outcome = np.zeros(len(symbol), dtype=np.int64)
        first = np.cumsum(size) - size
        shift = first * (_BEGIN + 1)
        seed = seed - shift.astype(np.uint64)
        symbol = symbol.astype(np.int32)
        word = np.repeat(np.arange(len(size), dtype=np.int32), size)
        at = np.arange(len(symbol), dtype=np.int32)
        end = at + np.int32(1)
        rank = np.full(len(at), _NEVER, dtype=np.int32)
        fresh = np.flatnonzero(word[1:] == word[:-1])
        while len(at):
            if len(fresh):
                rank[fresh] = _NEVER
                fresh = fresh[(symbol[fresh] >= 0) & (symbol[fresh + 1] >= 0)]
                extent = (at[fresh].astype(np.int64) * _BEGIN + end[fresh + 1]).astype(np.uint64) + seed[word[fresh]] if dropout > 0 else None
                rank[fresh] = self._candidates(symbol[fresh], symbol[fresh + 1], extent, dropout)
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.minimum.reduceat(rank, first)
            count = np.diff(np.append(first, len(word)))
            best_here = np.repeat(best, count)
            busy = best_here < _NEVER
            done = np.flatnonzero(~busy)
            outcome[at[done]] = -2 - symbol[done].astype(np.int64)
            hit = np.flatnonzero(busy & (rank == best_here))
            if not len(hit):
                break
            hit = hit[np.concatenate(([True], word[hit][1:] != word[hit][:-1]))]  # the leftmost of equals
            symbol[hit], end[hit] = self.ranked[rank[hit]], end[hit + 1]
            outcome[at[hit + 1]] = at[hit].astype(np.int64) * _BEGIN + end[hit] - shift[word[hit]]
            busy[hit + 1] = False
            hit = (np.cumsum(busy) - 1)[hit]
            keep = np.flatnonzero(busy)
            symbol, end, at, word, rank = (x[keep] for x in (symbol, end, at, word, rank))
            rank[hit] = _NEVER
            before = hit[hit > 0] - 1
            before = before[word[before] == word[before + 1]]
            after = hit[hit < len(word) - 1]
            fresh = np.concatenate((before, after[word[after] == word[after + 1]]))
        return outcome

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` was given."""
        if not len(ids):
            return ""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        return self.joined[np.repeat(self.offsets[ids] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes().decode("utf-8")[1:]


def _dropped(extent: np.ndarray, dropout: float) -> np.ndarray:
    return mix(extent) < np.uint64(int(dropout * (2**64 - 1)))


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places ``first`` to ``first + size`` of each pair, one after the other."""
    ends = np.cumsum(size)
    return np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


@lru_cache(maxsize=1)
def merge_model(path: str) -> MergeModel:
    """The worker process's model."""
    return MergeModel(path)


def segmented(docs: DataFrame, model: str | None = None, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """The pieces of every whole text. Columns: doc_id, ids, lossless (whether they decode to the text).

    The dropout depends on ``seed``, the document's id and the place in the text.
    A missing text counts as empty and has no pieces.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = merge_model(tokenizer_file(model, MODEL))
        for batch in batches:
            for k in range(0, len(batch), 500):
                rows = batch.iloc[k : k + 500]
                keys = mix(rows["doc_key"].to_numpy(dtype=np.int64).view(np.uint64))
                texts = rows["text"].tolist()
                ids = pieces.encode(texts, keys, dropout)
                yield pd.DataFrame({"doc_id": rows["doc_id"], "ids": ids, "lossless": [pieces.decode(i) == (t or "") for i, t in zip(ids, texts)]})

    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64(F.lit(seed), F.col("doc_id")).alias("doc_key"))
    return narrow.mapInPandas(encode, "doc_id bigint, ids array<int>, lossless boolean")
