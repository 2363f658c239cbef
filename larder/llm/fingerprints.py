"""Document fingerprints that add up.

A fingerprint is a sum of vectors, one per paragraph, modulo powers of two. The
order of paragraphs does not matter, and a paragraph can be added to or taken
from a fingerprint without the rest of the text. A paragraph's vector has two
parts: ``EXACT`` wide numbers hashed from the whole paragraph, which tell
texts apart, and ``LANES`` small ones in which each three-word window adds 1 or
-1 to one lane, so that the distance of two fingerprints estimates how much of
the texts differs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.hashing import mix, slices, split_words
from larder.llm.scratch import written

EXACT = 2  # numbers modulo 2**64
LANES = 128  # numbers modulo 2**16
WINDOW = 3


def vectors(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The exact part (uint64) and the lanes (int64, before the modulus) of each text. A missing text is empty."""
    exact = np.zeros((len(texts), EXACT), dtype=np.uint64)
    lanes = np.zeros((len(texts), LANES), dtype=np.int64)
    for part in slices(texts):
        words = split_words(texts[part])
        n, owner = len(words.hashes), words.text_of_word()
        line = np.cumsum(words.buffer == 10)[words.starts] if n else np.zeros(0, dtype=np.int64)
        line = line + owner
        # Words of the window that starts at each word, up to the paragraph's end.
        width = np.ones(n, dtype=np.int64)
        unit = words.hashes.copy()
        for k in range(1, WINDOW):
            same = (line[k:] == line[: n - k]) if n > k else np.zeros(0, dtype=bool)
            spot = np.flatnonzero(same)
            unit[spot] = unit[spot] * np.uint64(0x100000001B3) + words.hashes[spot + k]
            width[spot] += 1
        opens = np.ones(n, dtype=bool)
        opens[1:] = line[1:] != line[:-1]
        used = (width == WINDOW) | opens
        unit, owner = mix(unit[used]), owner[used]
        lane = (unit % np.uint64(LANES)).astype(np.int64)
        sign = np.where(unit >> np.uint64(63), 1.0, -1.0)
        count = part.stop - part.start
        lanes[part] = np.bincount(owner * LANES + lane, sign, count * LANES).reshape(count, LANES).astype(np.int64)
        for k, text in enumerate(texts[part], part.start):
            total = [0] * EXACT
            for paragraph in text.split("\n") if text else ():
                raw = paragraph.encode("utf-8", "replace")
                for e in range(EXACT):
                    total[e] += xxhash.xxh3_64_intdigest(raw, seed=e)
            exact[k] = [t % (1 << 64) for t in total]
    return exact, lanes


def as_text(exact: np.ndarray, lanes: np.ndarray) -> list[str]:
    """Hexadecimal fingerprints."""
    return [a.tobytes().hex() + b.tobytes().hex() for a, b in zip(exact.astype(">u8"), (lanes & 0xFFFF).astype(">u2"))]


def _parts(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = bytes.fromhex(fingerprint)
    return np.frombuffer(raw[: 8 * EXACT], dtype=">u8").astype(np.uint64), np.frombuffer(raw[8 * EXACT :], dtype=">u2").astype(np.int64)


def combine(fingerprint: str, other: str, sign: int = 1) -> str:
    """The fingerprint with the paragraphs of ``other`` added, or taken away with ``sign`` -1."""
    (a, b), (c, d) = _parts(fingerprint), _parts(other)
    return as_text((a + c if sign > 0 else a - c)[None], (b + sign * d)[None])[0]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated share of common windows, 0 to 1, between the vectors of two lists of texts. 1 for equal fingerprints."""
    size = (a[1] ** 2).sum(axis=1) + (b[1] ** 2).sum(axis=1)
    share = 1 - ((a[1] - b[1]) ** 2).sum(axis=1) / np.maximum(size, 1)
    share = np.where(size > 0, np.clip(share, 0, 1), 0.0)
    return np.where((a[0] == b[0]).all(axis=1) & (a[1] == b[1]).all(axis=1), 1.0, share)


def fingerprint(docs: DataFrame, output: str = "_fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` in ``output``."""

    @F.pandas_udf("string")
    def digest(texts: pd.Series) -> pd.Series:
        return pd.Series(as_text(*vectors(texts.tolist())))

    return docs.withColumn(output, digest(F.col("text").cast("string")))


# Comparison with an edited copy and with the following document

_COMPARED = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def _compare(ids: list, texts: list[str], following: list[str]) -> pd.DataFrame:
    import hashlib

    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following)]
    own, changed = vectors(texts), vectors(edited)
    after = vectors(following[-1:])
    after = tuple(np.concatenate((o[1:], a)) for o, a in zip(own, after))
    return pd.DataFrame({
        "doc_id": pd.array(ids, dtype="Int64"), "n_chars": [len(t) for t in texts],
        "edited_sha256": [hashlib.sha256(e.encode("utf-8", "replace")).hexdigest() for e in edited],
        "fingerprint": as_text(*own), "edited_fingerprint": as_text(*changed),
        "near_edited": likeness(own, changed), "near_next": likeness(own, after),
    })


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pack = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        yield batch.assign(text=[pack.compress((t or "").encode("utf-8", "replace")) for t in batch["text"]])


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each row with the next one. The last row of a task waits; the first and last texts go along for that."""
    unpack, pack = zstandard.ZstdDecompressor(), zstandard.ZstdCompressor(level=1)
    part, held_id, held = TaskContext.get().partitionId(), None, None

    def edge(place: int, doc_id, text: str) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": pd.array([doc_id], dtype="Int64"), "part": [part], "place": [place], "edge": [pack.compress(text.encode("utf-8", "replace"))]})

    for batch in batches:
        for k in range(0, len(batch), 500):
            rows = batch.iloc[k : k + 500]
            ids = [None if pd.isna(d) else int(d) for d in rows["doc_id"]]
            texts = [unpack.decompress(t).decode("utf-8") for t in rows["text"]]
            if held is None:
                yield edge(0, ids[0], texts[0])
            else:
                ids, texts = [held_id, *ids], [held, *texts]
            if len(texts) > 1:
                yield _compare(ids[:-1], texts[:-1], texts[1:])
            held_id, held = ids[-1], texts[-1]
    if held is not None:
        yield edge(1, held_id, held)


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, and how alike its edited copy and the next document are.

    Documents are taken in ascending doc_id order (missing ids first, repeated ids
    by content); the first follows the last. In the edited copy the last half of the
    characters is replaced by as many from the start of the next document, or all of
    them. Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next.
    """
    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = narrow.mapInPandas(_packed, "doc_id bigint, text binary").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    columns = [c.split()[0] for c in _COMPARED.split(", ")]
    kinds = {"n_chars": "Int64", "part": "Int32", "place": "Int32", "edited_sha256": object, "fingerprint": object, "edited_fingerprint": object}

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _walk(batches):
            yield frame.reindex(columns=[*columns, "part", "place", "edge"]).astype(kinds)

    rows = written(ordered.mapInPandas(walk, f"{_COMPARED}, part int, place int, edge binary"), "fingerprints")
    # Two rows per task: each last document meets the first one of the next task.
    edges = rows.where("edge is not null").select("doc_id", "part", "place", "edge")
    order = Window.orderBy(F.col("doc_id").asc_nulls_first(), "part", "place")
    first = edges.orderBy(F.col("doc_id").asc_nulls_first(), "part", "place").limit(1).select(F.col("edge").alias("first_edge"))
    open_ends = (
        edges.withColumn("next_edge", F.lead("edge").over(order)).where("place = 1")
        .join(F.broadcast(first)).select("doc_id", "edge", F.coalesce("next_edge", "first_edge").alias("next_edge"))
    )

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for doc_id, text, following in batch.itertuples(index=False):
                yield _compare([None if pd.isna(doc_id) else int(doc_id)], [unpack.decompress(text).decode("utf-8")], [unpack.decompress(following).decode("utf-8")])

    return rows.where("edge is null").select(*columns).unionByName(open_ends.mapInPandas(close, _COMPARED))
