"""Removal of long passages that an earlier document already has.

Documents are parsed against all documents with a smaller id, as in relative
Lempel-Ziv coding. Every document is an indexed reference: places chosen by the
text's own hashes (at least one in each window of ``WINDOW`` words) are keyed
together with everything a window around them can cover. Where all of it
occurs in an earlier document, the parse takes it whole; such places in a row
form one long factor. At the ends of factors, where only a part may match,
single windows are looked up. The result is exact: a word is removed if and
only if a window around it also occurs in an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.hashing import Words, mix, range_hashes, sequence_hashes, slices, split_words
from larder.llm.packed_text import packed, unpacked
from larder.llm.scratch import remove, written

WINDOW = 50
GRAM = 20  # words that a place's hash covers
_REACH = WINDOW - GRAM + 1  # places in a window, of which the one with the least hash counts


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every window inside one text, the place that stands for it, and the hashes of all places."""
    n = len(words.hashes)
    if n < WINDOW:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    grams = sequence_hashes(words.hashes, GRAM)
    least, place, width = grams, np.arange(len(grams)), 1
    while width < _REACH:
        step = min(width, _REACH - width)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.where(later, least[step:], least[:-step])
        width += step
    starts = np.arange(n - WINDOW + 1)
    inside = starts + WINDOW <= words.first[1:][words.text_of_word()[: len(starts)]]
    return starts[inside], place[: len(starts)][inside], grams


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for part in slices(texts):
            words = split_words(texts[part])
            _, place, grams = _windows(words)
            at = np.unique(place)
            owner = words.text_of_word()[at] if len(at) else at
            begin = np.maximum(at - _REACH + 1, words.first[owner])
            end = np.minimum(at + WINDOW, words.first[owner + 1])
            around = range_hashes(words.hashes, begin, end - begin) if len(at) else grams
            rows = batch.iloc[part].iloc[owner]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(), "text_hash": rows["text_hash"].to_numpy(), "at": (at - words.first[owner]).astype(np.int32),
                "place": grams[at].view(np.int64), "around": mix(around + (at - begin).astype(np.uint64)).view(np.int64),
            })


def _factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of windows that lie in an earlier document (``n`` starts from ``at`` on), and windows to look up (``n`` null)."""
    for batch in batches:
        texts = unpacked(batch["_packed"])
        for part in slices(texts):
            rows, words = batch.iloc[part], split_words(texts[part])
            starts, place, grams = _windows(words)
            state = np.zeros(len(words.hashes) + 1, dtype=np.int8)
            for k, spots in enumerate(rows["spots"]):
                for spot in spots:
                    state[words.first[k] + spot["at"]] = 2 if spot["whole"] else 1
            found = state[place] if len(place) else np.zeros(0, dtype=np.int8)
            owner = words.text_of_word()
            ids, hashes = rows["doc_id"].to_numpy(), rows["text_hash"].to_numpy()

            whole = starts[found == 2]
            cut = np.flatnonzero((np.diff(whole) != 1) | (np.diff(owner[whole]) != 0)) + 1 if len(whole) else np.zeros(0, dtype=np.int64)
            first = np.concatenate(([0], cut)).astype(np.int64) if len(whole) else cut
            count = np.diff(np.append(first, len(whole)))
            whole = whole[first]
            ask, by = starts[found == 1], place[found == 1]
            at = np.concatenate((whole, ask)).astype(np.int64)
            of = owner[at] if len(at) else at
            asked = range_hashes(words.hashes, ask, WINDOW).view(np.int64) if len(ask) else ask
            yield pd.DataFrame({
                "doc_id": ids[of], "text_hash": hashes[of], "at": (at - words.first[of]).astype(np.int32),
                "n": pd.array([*count.tolist(), *[None] * len(ask)], dtype="Int32"),
                "window": pd.array([*[None] * len(whole), *asked.tolist()], dtype="Int64"),
                "place": pd.array([*[None] * len(whole), *grams[by].view(np.int64).tolist()], dtype="Int64"),
            })


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, counts, removed = unpacked(batch.pop("_packed")), [], []
        spans = batch.pop("_spans").tolist()
        for part in slices(texts):
            words = split_words(texts[part])
            counts += words.counts().tolist()
            for k in range(part.start, part.stop):
                a, b = words.first[k - part.start], words.first[k - part.start + 1]
                gone = np.zeros(b - a, dtype=bool)
                for span in spans[k] if spans[k] is not None else ():
                    gone[span["at"] : span["at"] + span["n"] + WINDOW - 1] = True
                removed.append(int(gone.sum()))
                if removed[-1]:
                    starts = np.append(words.starts[a:b], words.offsets[k - part.start + 1] - 1)
                    edges = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
                    lead = words.buffer[words.offsets[k - part.start] : starts[0]].tobytes()
                    kept = [words.buffer[starts[x] : starts[y]].tobytes() for x, y in zip(edges[0::2].tolist(), edges[1::2].tolist())]
                    texts[k] = (lead + b"".join(kept)).decode("utf-8")
        yield batch.assign(text=pd.Series(texts, index=batch.index, dtype=object), _n_words=counts, _n_removed=removed)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with passages of earlier documents cut out of ``text``.

    Two columns are added: ``_n_words``, the words before, and ``_n_removed``. White
    space around kept words stays. Rows without an id keep all their words and
    are no reference; rows with the same id are none for each other. A missing text
    stays missing. ``docs`` is read three times.
    """
    keyed = docs.select("*", F.xxhash64(F.col("text").cast("string")).alias("_text_hash"))
    source = keyed.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("_text_hash").alias("text_hash"), F.col("text").cast("string").alias("text"))
    places = written(source.mapInPandas(_places, "doc_id bigint, text_hash bigint, at int, place bigint, around bigint"), "places")

    shared = places.groupBy("place").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("place")
    candidates = places.join(shared, "place")
    earliest = candidates.groupBy("place", "around").agg(F.min("doc_id").alias("earliest"))
    spots = (
        candidates.join(earliest, ["place", "around"])
        .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("at", (F.col("earliest") < F.col("doc_id")).alias("whole"))).alias("spots"))
    )
    parsed = written(
        source.select("doc_id", "text_hash", packed(F.col("text")).alias("_packed")).join(spots, ["doc_id", "text_hash"])
        .mapInPandas(_factors, "doc_id bigint, text_hash bigint, at int, n int, window bigint, place bigint"),
        "factors",
    )
    remove(places)
    asked = parsed.where("n is null").select("doc_id", "text_hash", "at", "window", "place")
    answers = asked.groupBy("window", "place").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("window", "place", "low")
    single = asked.join(answers, ["window", "place"]).where("low < doc_id").select("doc_id", "text_hash", "at", F.lit(1).alias("n"))
    spans = (
        parsed.where("n is not null").select("doc_id", "text_hash", "at", "n").unionByName(single)
        .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("at", "n")).alias("_spans"))
        .select(F.col("doc_id").alias("_span_doc"), F.col("text_hash").alias("_span_hash"), "_spans")
    )
    others = [f for f in docs.schema.fields if f.name != "text"]
    joined = keyed.withColumn("_packed", packed(F.col("text"))).drop("text").join(
        spans, (F.col("doc_id").cast("bigint") == F.col("_span_doc")) & (F.col("_text_hash") == F.col("_span_hash")), "left"
    ).select(*(F.col(f"`{f.name}`") for f in others), "_packed", "_spans")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return joined.mapInPandas(_cut, f"{schema}, text string, _n_words bigint, _n_removed bigint")
