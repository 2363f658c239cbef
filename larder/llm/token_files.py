"""Token ids in compressed binary blocks, in document order.

A token file is a folder with two Parquet tables. ``codebook`` holds the code
length of every id that occurs; ``blocks`` holds runs of whole documents whose
ids are written with one canonical Huffman code. Code lengths come from the
counts of all ids and are limited, so one table lookup decodes one id. Blocks
are independent of each other, and a bit offset for every ``CHECKPOINT`` ids
lets a reader decode all runs of a block side by side.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.encoding import encoder, tokenizer_file
from larder.llm.scratch import shared_folder, written

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
BLOCK_TOKENS = 1 << 20
CHECKPOINT = 256
# Ids that are coded at once, a multiple of CHECKPOINT: working arrays take several times the room of their ids.
CODED_AT_ONCE = 1 << 16
LONGEST_CODE = 18

_RAW = "part int, block int, first_doc bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, ids binary"
_CODED = "part int, block int, first_doc bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, payload binary, checkpoints binary"


# Code construction

def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits (0: the id does not occur), by package-merge."""
    lengths = np.zeros(len(counts), dtype=np.uint8)
    symbols = np.flatnonzero(counts)
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    longest = max(longest, int(len(symbols) - 1).bit_length())
    weights = counts[symbols].astype(np.int64)
    packages, single = np.zeros(0, dtype=np.int64), []
    for _ in range(longest):
        merged = np.concatenate((weights, packages))
        order = np.argsort(merged, kind="stable")
        single.append(order < len(weights))
        merged = merged[order]
        packages = merged[0 : len(merged) // 2 * 2 : 2] + merged[1::2]
    take, ranked = 2 * len(weights) - 2, np.zeros(len(weights), dtype=np.uint8)
    for leaves in reversed(single):
        count = int(leaves[:take].sum())
        ranked[:count] += 1
        take = 2 * (take - count)
    lengths[symbols] = ranked
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Codes per id, ids in order of their codes, and the longest length."""
    symbols = np.flatnonzero(lengths)
    symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
    width = int(lengths.max(initial=1))
    spans = np.int64(1) << (width - lengths[symbols].astype(np.int64))
    codes = np.zeros(len(lengths), dtype=np.uint64)
    codes[symbols] = (np.cumsum(spans) - spans) >> (width - lengths[symbols].astype(np.int64))
    return codes, symbols, width


def encode_block(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, bytes]:
    """The bits of all ids in 32-bit words, and the bit offset of every ``CHECKPOINT``-th id."""
    if not len(ids):
        return b"", b""
    total = int(lengths[ids].sum(dtype=np.int64))
    words = np.zeros((total - int(lengths[ids[-1]]) >> 5) + 2, dtype=np.uint64)
    offsets, done = [], 0
    for k in range(0, len(ids), CODED_AT_ONCE):
        some = ids[k : k + CODED_AT_ONCE]
        sizes = lengths[some].astype(np.int64)
        begin = done + np.cumsum(sizes) - sizes
        word = begin >> 5
        placed = codes[some] << (64 - (begin & 31) - sizes).astype(np.uint64)
        runs = np.concatenate(([0], np.flatnonzero(np.diff(word)) + 1))
        # Codes are shorter than a word: only the last one that starts in a word reaches the next word.
        words[word[runs]] += np.add.reduceat(placed >> np.uint64(32), runs)
        words[word[runs] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), runs)
        offsets.append(begin[::CHECKPOINT])
        done = int(begin[-1] + sizes[-1])
    return words.astype("<u4").tobytes(), np.concatenate(offsets).astype("<u8").tobytes()


def decode_block(payload: bytes, checkpoints: bytes, n: int, ids_of_code: np.ndarray, sizes_of_code: np.ndarray, width: int) -> np.ndarray:
    """The ``n`` ids of a block. All runs between checkpoints advance together."""
    if not n:
        return np.zeros(0, dtype=np.uint32)
    words = np.concatenate((np.frombuffer(payload, dtype="<u4"), np.zeros(CHECKPOINT, dtype=np.uint32))).astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at = np.frombuffer(checkpoints, dtype="<u8").astype(np.int64)
    out = np.zeros((CHECKPOINT, len(at)), dtype=np.uint32)
    for step in range(min(CHECKPOINT, n)):
        code = (pairs[at >> 5] >> (64 - width - (at & 31)).astype(np.uint64)) & np.uint64((1 << width) - 1)
        out[step] = ids_of_code[code]
        at += sizes_of_code[code]
        np.minimum(at, (len(pairs) - 1) * 32, out=at)
    return out.T.reshape(-1)[:n]


# Writing

def _compressed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pack = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        batch["text"] = [pack.compress((t or "").encode("utf-8", "replace")) for t in batch["text"]]
        yield batch


def _raw_blocks(path: str | None, end_id: int):
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_file(path, TOKENIZER), end_id).encode
        part, block = TaskContext.get().partitionId(), 0
        doc_ids, sizes, held, count = [], [], [], 0
        unpack, pack = zstandard.ZstdDecompressor(), zstandard.ZstdCompressor(level=1)

        def row() -> pd.DataFrame:
            return pd.DataFrame({
                "part": [part], "block": [block], "first_doc": pd.array([doc_ids[0]], dtype="Int64"), "n_tokens": [count],
                "doc_ids": [doc_ids], "doc_tokens": [sizes], "ids": [pack.compress(np.concatenate(held).astype("<u4"))],
            })

        for batch in batches:
            keys = [None if pd.isna(d) else int(d) for d in batch["doc_id"]]
            for k in range(0, len(batch), 500):
                ids, at = encode([unpack.decompress(t).decode("utf-8") for t in batch["text"].iloc[k : k + 500]])
                for d, a, b in zip(keys[k : k + 500], at[:-1].tolist(), at[1:].tolist()):
                    doc_ids.append(d)
                    sizes.append(b - a)
                    held.append(ids[a:b])
                    count += b - a
                    if count >= BLOCK_TOKENS:
                        yield row()
                        doc_ids, sizes, held, count, block = [], [], [], 0, block + 1
        if doc_ids:
            yield row()

    return blocks


def _unpacked(ids: bytes) -> np.ndarray:
    """The ids of a raw block. They travel compressed, as a task's blocks reach Python in one batch."""
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(ids), dtype="<u4")


def _histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for raw in batch["ids"]:
            counts = np.bincount(_unpacked(raw))
            if len(counts) > len(total):
                counts[: len(total)] += total
                total = counts
            else:
                total[: len(counts)] += counts
    ids = np.flatnonzero(total)
    yield pd.DataFrame({"id": ids, "n": total[ids]})


def _coded_blocks(lengths: np.ndarray):
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = canonical_codes(lengths)[0]
        for batch in batches:
            for k in range(len(batch)):
                row = batch.iloc[k : k + 1].copy()
                payload, checkpoints = encode_block(_unpacked(row.pop("ids").iloc[0]), lengths, codes)
                yield row.assign(payload=[payload], checkpoints=[checkpoints])

    return blocks


def write_token_files(docs: DataFrame, folder: str | None = None, tokenizer: str | None = None, end_id: int = END_ID) -> str:
    """Encode ``docs`` (doc_id, text) and write their ids in ascending doc_id order.

    ``folder`` must be new; by default it is one in the session's shared folder.
    Returns the folder. A missing text counts as empty, so its document holds only
    ``end_id``. Documents without an id come first; rows that repeat an id stand
    next to each other. Other columns are ignored. An empty table gives empty files.
    """
    spark = docs.sparkSession
    folder = folder or f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = narrow.mapInPandas(_compressed, "doc_id bigint, text binary").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    raw = written(ordered.mapInPandas(_raw_blocks(tokenizer, end_id), _RAW), "token-blocks", codec="none")
    # At most one row per vocabulary entry reaches the driver.
    counted = raw.select("ids").mapInPandas(_histogram, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, dtype=np.int64)
    counts[counted["id"].to_numpy(dtype=np.int64)] = counted["n"].to_numpy(dtype=np.int64)
    lengths = code_lengths(counts)
    book = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(book, "id bigint, bits int").coalesce(1).write.parquet(f"{folder}/codebook")
    raw.mapInPandas(_coded_blocks(lengths), _CODED).write.option("compression", "none").parquet(f"{folder}/blocks")
    return folder


# Reading

def _decoded(lengths: np.ndarray):
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, symbols, width = canonical_codes(lengths)
        spans = np.int64(1) << (width - lengths[symbols].astype(np.int64))
        ids_of_code = np.zeros(1 << width, dtype=np.uint32)
        sizes_of_code = np.ones(1 << width, dtype=np.int64)
        ids_of_code[: spans.sum()] = np.repeat(symbols, spans)
        sizes_of_code[: spans.sum()] = np.repeat(lengths[symbols], spans)
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = decode_block(row.payload, row.checkpoints, row.n_tokens, ids_of_code, sizes_of_code, width)
                raw, ends = ids.astype("<u4").tobytes(), np.cumsum(row.doc_tokens)
                starts = ends - row.doc_tokens
                yield pd.DataFrame({
                    "part": row.part, "block": row.block,
                    "doc_id": pd.array([None if pd.isna(d) else int(d) for d in row.doc_ids], dtype="Int64"), "at": starts,
                    "ids": [raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())],
                })

    return documents


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's ids (little-endian unsigned 32-bit) and how many ids all documents before it have.

    Columns: doc_id, start, ids.
    """
    book = spark.read.parquet(f"{folder}/codebook").toPandas()
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, dtype=np.uint8)
    lengths[book["id"].to_numpy(dtype=np.int64)] = book["bits"].to_numpy()
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row per writing task: the ids in all parts before it.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"), F.min(F.struct(F.col("block"), F.col("first_doc"))).alias("first"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy(F.col("first.first_doc").asc_nulls_first(), "part")) - F.col("n")).alias("before"))
    inside = Window.partitionBy("part").orderBy("block")
    starts = (
        blocks.select("part", "block", (F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("inside"))
        .join(before, "part")
        .select("part", "block", (F.col("before") + F.col("inside")).alias("block_start"))
    )
    schema = "part int, block int, doc_id bigint, at bigint, ids binary"
    return (
        blocks.mapInPandas(_decoded(lengths), schema)
        .join(F.broadcast(starts), ["part", "block"])  # one row per million ids
        .select("doc_id", (F.col("block_start") + F.col("at")).alias("start"), "ids")
    )
