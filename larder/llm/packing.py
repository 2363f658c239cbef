"""Packing of token pieces into sequences of a fixed length.

Each piece goes where the sum over all residual gaps of the squared number of
open sequences with that gap becomes smallest. This keeps gaps of many
sizes open, so later pieces find a place that fits exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.encoding import encoder, tokenizer_file
from larder.llm.scratch import written
from larder.llm.token_files import END_ID, TOKENIZER

CAPACITY = 1024

# Pieces that one task packs. At this size the few sequences that a group
# leaves partly filled are well below a thousandth of all.
GROUP_PIECES = 50_000


def place(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces first."""
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    open_with = np.zeros(capacity + 1, dtype=np.int64)  # number of open sequences per gap
    closed = np.full(capacity + 1, 1 << 40, dtype=np.int64)  # 0 where such a sequence exists
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Half the change of the sum for every gap from ``size`` on; an exact fit leaves no gap behind.
        change = open_with[: capacity - size] - open_with[size:capacity] + closed[size:capacity]
        gap = size + int(change.argmin()) if len(change) else capacity
        if gap == capacity or change[gap - size] > open_with[capacity - size]:
            gap, target = capacity, count
            count += 1
        else:
            target = stacks[gap].pop()
            open_with[gap] -= 1
            if not open_with[gap]:
                closed[gap] = 1 << 40
        bins[i], offsets[i] = target, capacity - gap
        left = gap - size
        if left:
            stacks[left].append(target)
            open_with[left] += 1
            closed[left] = 0
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose column ``length`` is 1 to ``capacity``.

    ``pieces`` is read twice, so it should be a written table. Its other columns
    stay; it must not have the two new ones. Pieces are dealt evenly by hash into
    groups of about ``GROUP_PIECES``, each packed by one task.
    """
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))

    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = place(group["length"].to_numpy(dtype=np.int64), capacity)
        return group.drop(columns="_group").assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups))).groupBy("_group").applyInPandas(packed, schema)


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """The ids of each document in pieces of at most ``capacity``; of a longer one only the first may be shorter.

    Columns: doc_id, piece (from 0), start, length, ids (little-endian unsigned
    32-bit). A missing text counts as empty and gives one piece with ``end_id``.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_file(tokenizer, TOKENIZER), end_id).encode
        for batch in batches:
            for k in range(0, len(batch), 500):
                rows = batch.iloc[k : k + 500]
                ids, at = encode(rows["text"].tolist())
                sizes = np.diff(at)
                counts = -(-sizes // capacity)
                row = np.repeat(np.arange(len(rows)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                first = (sizes - (counts - 1) * capacity)[row]
                start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
                length = np.where(piece == 0, first, capacity)
                raw, begin = ids.astype("<u4").tobytes(), at[row] + start
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].array[row], "piece": piece, "start": start, "length": length,
                    "ids": [raw[4 * a : 4 * (a + n)] for a, n in zip(begin.tolist(), length.tolist())],
                })

    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return narrow.mapInPandas(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. The
    checksum lets a loader verify the ids that it cuts from the token files.
    """
    pieces = token_pieces(docs, capacity, tokenizer, end_id)
    return pack(written(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"), capacity)
