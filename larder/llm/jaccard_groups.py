"""Groups of near-duplicate documents: an exact Jaccard join in metric space.

Documents are sets of word shingles, and the Jaccard distance is a metric. Two
documents without a common shingle are at distance 1 from each other, where no
pivot can tell them apart. So regions start from shingles: documents whose
rarest shingles contain the same one share a region, and any two similar
documents share at least one. In each region one document is the pivot. All
documents within the threshold of the pivot are in its group at once. For the
others, the triangle inequality leaves only partners whose distance to the
pivot differs from theirs by less than the threshold, on either side of the
pivot's border. Only pairs of different groups are compared, as others add nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.hashing import mix, sequence_hashes, slices, split_words
from larder.llm.packed_text import packed_texts, unpacked
from larder.llm.scratch import remove, written

# Counters that estimate how common a shingle is. Any order of shingles gives
# exact results; rare ones first keeps regions small.
COUNTERS = 1 << 16
# Bits of the filters that hold back rows which a shuffle does not need. Their size is fixed; a fuller one lets more rows through.
FILTER_BITS = 1 << 26
_BITMAP = 1 << 15  # bits that Spark gathers in one bitmap
# 64-bit words of parity bits per set, which rule out most pairs without their texts.
PARITY_WORDS = 16


def shingle_sets(texts: list[str | None], length: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z in lower case.

    A text with fewer than ``length`` words has its whole sequence as one shingle,
    one without words none.
    """
    sets: list[np.ndarray] = []
    for part in slices(texts):
        words = split_words(texts[part], fold_case=True)
        grams = sequence_hashes(words.hashes, length)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if b - a >= length:
                sets.append(np.unique(grams[a : b - length + 1]))
            else:
                short = words.hashes[a:b]
                sets.append(mix(sequence_hashes(short, len(short)) + np.uint64(len(short))) if len(short) else short)
    return sets


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(48)).astype(np.int64)


def _commonness(docs: DataFrame, length: int) -> np.ndarray:
    """Documents per counter, summed over the whole table; ``COUNTERS`` rows reach Spark's driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            sets = shingle_sets(batch["text"].tolist(), length)
            total += np.bincount(_counter(np.concatenate([np.zeros(0, dtype=np.uint64), *sets])), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"counter": used, "n": total[used]})

    rows = docs.select("text").mapInPandas(count, "counter int, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(COUNTERS, dtype=np.int64)
    total[rows["counter"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return total


def _described(docs: DataFrame, length: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document: a key of its shingle set, the set's size, parity bits, and the rarest shingles that similar sets cannot all miss."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, rare, sizes, bits = [], [], [], []
            for shingles in shingle_sets(batch["text"].tolist(), length):
                n = len(shingles)
                order = np.lexsort((shingles, shared.value[_counter(shingles)]))
                rare.append(shingles[order[: n - (percent * n + 99) // 100 + 1 if n else 0]].view(np.int64))
                keys.append(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64)))
                sizes.append(n)
                odd = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
                bits.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "set_key": keys, "n": sizes, "bits": bits, "rare": rare})

    return docs.mapInPandas(describe, "doc_id bigint, text_hash bigint, set_key bigint, n int, bits array<bigint>, rare array<bigint>")


def _first_meeting(other: str, percent: int) -> Column:
    """Whether two members of a region can be similar if the region's shingle is the rarest that they share.

    Neither set then has the other's rarer shingles. If they share a rarer one,
    they meet in that one's region.
    """
    most = F.least(F.col("n") - F.col("place"), F.col(f"{other}n") - F.col(f"{other}place"))
    return 100 * most >= percent * (F.col("n") + F.col(f"{other}n") - most)


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that their parity bits do not rule out, with the documents ``of_a``, ``of_b`` that have these sets.

    A bit differs only if the sets differ in a shingle of that bit, so differing
    bits never outnumber the shingles that one set alone has.
    """
    one = sets.select(F.col("set_key").alias("a"), F.col("n").alias("n_a"), F.col("bits").alias("bits_a"), F.struct("doc_id", "text_hash").alias("of_a"))
    two = sets.select(F.col("set_key").alias("b"), F.col("n").alias("n_b"), F.col("bits").alias("bits_b"), F.struct("doc_id", "text_hash").alias("of_b"))
    differing = sum((F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    fits = (100 + percent) * F.greatest(differing, F.abs(F.col("n_a") - F.col("n_b"))) <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return pairs.join(one, "a").join(two, "b").where(fits).select("a", "b", "of_a", "of_b")


def _filter_of(rows: DataFrame, *key: str) -> tuple[Broadcast, Column]:
    """A bitmap of the keys of ``rows``, and the place of a row's key in it. It has every such key and few others."""
    place = F.pmod(F.xxhash64(*key), F.lit(FILTER_BITS))
    found = rows.select(place.alias("place")).groupBy(F.floor(F.col("place") / _BITMAP).alias("part")).agg(F.bitmap_construct_agg(F.col("place") % _BITMAP).alias("bits"))
    bits = np.zeros((FILTER_BITS // _BITMAP, _BITMAP // 8), dtype=np.uint8)
    for r in found.toLocalIterator():
        bits[r["part"]] = np.frombuffer(r["bits"], dtype=np.uint8)
    return rows.sparkSession.sparkContext.broadcast(bits.ravel()), place


def _packed_if_in(rows: DataFrame) -> Column:
    """The packed text of every document of ``rows`` (doc_id, text_hash), and null for nearly all others."""
    shared, place = _filter_of(rows, "doc_id", "text_hash")

    @F.pandas_udf("binary")
    def pack(texts: pd.Series, places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return packed_texts(texts.where(shared.value[at >> 3] >> (at & 7) & 1 == 1, None))

    return pack(F.col("text"), place)


def _one_row_a_set(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """The rare shingles of each set once. Only sets that several documents have are shuffled for it."""
    shared, place = _filter_of(sets.where("copies > 1"), "set_key")

    @F.pandas_udf("boolean")
    def repeated(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series(shared.value[at >> 3] >> (at & 7) & 1 == 1)

    rows = rows.select("set_key", "rare", repeated(place).alias("repeated"))
    return rows.where("not repeated").select("set_key", "rare").unionByName(rows.where("repeated").groupBy("set_key").agg(F.first("rare").alias("rare")))


def _distances(pairs: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Size of the intersection and the union for pairs of sets ``a`` and ``b``. Only the texts of these sets move."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 1000):
                rows = batch.iloc[k : k + 1000]
                known = dict(zip([*rows["a"], *rows["b"]], [*rows["text_a"], *rows["text_b"]]))
                sets = dict(zip(known, shingle_sets(unpacked(pd.Series(list(known.values()), dtype=object)), length)))
                common = [len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in zip(rows["a"], rows["b"])]
                union = [len(sets[a]) + len(sets[b]) - c for a, b, c in zip(rows["a"], rows["b"], common)]
                yield pd.DataFrame({"a": rows["a"].to_numpy(), "b": rows["b"].to_numpy(), "common": common, "either": union})

    pairs = possible = written(pairs, "pairs")
    needed = pairs.select(F.explode(F.array("of_a", "of_b")).alias("of")).select("of.*")
    # Both joins read the same shuffle of the texts; those that no pair needs are null there.
    texts = docs.select("doc_id", "text_hash", _packed_if_in(needed).alias("packed")).groupBy("doc_id", "text_hash").agg(F.first("packed").alias("packed"))
    for side in ("a", "b"):
        of = texts.select(F.col("doc_id").alias(f"doc_{side}"), F.col("text_hash").alias(f"hash_{side}"), F.col("packed").alias(f"text_{side}"))
        pairs = pairs.withColumns({f"doc_{side}": F.col(f"of_{side}.doc_id"), f"hash_{side}": F.col(f"of_{side}.text_hash")}).join(of, [f"doc_{side}", f"hash_{side}"]).drop(f"doc_{side}", f"hash_{side}", f"of_{side}")
    distances = written(pairs.mapInPandas(measure, "a bigint, b bigint, common int, either int"), "distances")
    remove(possible)
    return distances


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b). Columns: node, component.

    Every round takes the smallest label among a node's neighbours, then that label's own label.
    """
    both = written(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.col("component").alias("old"), F.least("component", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("beyond"))
        after = written(lower.join(jump, "low", "left").select("node", "old", F.least("low", F.coalesce("beyond", "low")).alias("component")), "labels")
        remove(labels)
        if not after.where("component < old").limit(1).count():
            remove(both)
            return after.select("node", "component")
        labels = after


def _groups(links: DataFrame, sets: DataFrame) -> DataFrame:
    """The smallest document id that each set reaches by ``links``. Columns: set_key, group_id."""
    first = sets.select(F.col("set_key").alias("a"), F.col("doc_id").alias("x"))
    second = sets.select(F.col("set_key").alias("b"), F.col("doc_id").alias("y"))
    found = components(links.join(first, "a").join(second, "b").select(F.col("x").alias("a"), F.col("y").alias("b")))
    return sets.join(found, F.col("doc_id") == F.col("node"), "left").select("set_key", F.coalesce("component", "doc_id").alias("group_id"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` with the group that it belongs to.

    Two documents are linked if their common shingles are at least ``percent`` of
    all shingles that either has; groups are everything reachable by links.
    Columns: doc_id, text_hash (``xxhash64`` of the text), n_shingles, component_id
    (the group's smallest doc_id). Documents without words are linked with nothing;
    rows without an id get no component_id. ``docs`` is read four times.
    """
    source = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_hash"), F.col("text").cast("string").alias("text"))
    described = written(_described(source, shingle_words, percent, _commonness(source, shingle_words)), "shingle-sets")
    usable = described.where("n > 0 and doc_id is not null")
    # Equal sets are one member, which the row with the smallest id stands for.
    sets = written(
        usable.groupBy("set_key").agg(F.min(F.struct("doc_id", "text_hash")).alias("of"), F.first("n").alias("n"), F.first("bits").alias("bits"), F.count("*").alias("copies"))
        .select("set_key", "of.doc_id", "of.text_hash", "n", "bits", "copies"),
        "sets",
    )
    # Most rare shingles have one member only, so what moves for them is kept narrow.
    rare = _one_row_a_set(usable, sets)
    region = Window.partitionBy("region")
    member = rare.select("set_key", F.posexplode("rare").alias("place", "region")).withColumn("members", F.count("*").over(region))
    member = shared = written(member.where("members > 1").drop("members"), "region-members")
    # The pivot is the member with the fewest rare shingles of its own: close to many others, so most need no further partner.
    central = member.groupBy("set_key").count().join(sets.select("set_key", "n"), "set_key").select("set_key", "n", (F.col("count") / F.col("n")).alias("central"))
    member = member.join(central, "set_key")
    pivot = F.max(F.struct("central", "set_key", "n", "place")).over(region)
    members = member.withColumn("of", pivot).select("region", "set_key", "n", "place", F.col("of.set_key").alias("pivot"), F.col("of.n").alias("pivot_n"), F.col("of.place").alias("pivot_place"))
    members = written(members, "regions")
    remove(shared)
    linked = 100 * F.col("common") >= percent * F.col("either")

    # Everyone against the pivot of each of their regions.
    to_pivot = members.where("set_key <> pivot").where(_first_meeting("pivot_", percent)).select(F.col("pivot").alias("a"), F.col("set_key").alias("b")).distinct()
    measured = _distances(_possible(to_pivot, sets, percent), source, shingle_words)
    groups = _groups(measured.where(linked), sets)

    # Within a region, only members of different groups can still add something.
    distance = F.map_from_entries(F.collect_list(F.struct(F.col("a"), 1 - F.col("common") / F.col("either"))))
    known = groups.join(measured.groupBy(F.col("b").alias("set_key")).agg(distance.alias("distances")), "set_key", "left")
    placed = (
        members.select("region", "set_key", "n", "place", "pivot").join(known, "set_key")
        .select("region", "set_key", "n", "place", "group_id", (F.col("set_key") == F.col("pivot")).alias("is_pivot"), F.col("distances")[F.col("pivot")].alias("distance"))
        .withColumn("pivot_group", F.max(F.when(F.col("is_pivot"), F.col("group_id"))).over(region))
    )
    # Both sides keep the same columns, so that one shuffle serves the join of a region with itself.
    outside = placed.where("group_id <> pivot_group").select("region", F.col("set_key").alias("other"), F.col("n").alias("other_n"), F.col("place").alias("other_place"), F.col("group_id").alias("other_group"), F.col("distance").alias("other_distance"), F.col("is_pivot").alias("other_is_pivot"))
    near = F.coalesce(F.abs(F.col("distance") - F.col("other_distance")) <= 1 - percent / 100 + 1e-9, F.lit(True))
    once = (F.col("group_id") == F.col("pivot_group")) | (F.col("set_key") < F.col("other"))
    rest = (
        placed.join(outside, "region").where((F.col("group_id") != F.col("other_group")) & once & ~F.col("is_pivot") & ~F.col("other_is_pivot") & near & _first_meeting("other_", percent))
        .select(F.least("set_key", "other").alias("a"), F.greatest("set_key", "other").alias("b")).distinct()
    )
    others = _distances(_possible(rest, sets, percent), source, shingle_words)
    remove(members)
    found = described.join(_groups(measured.unionByName(others).where(linked), sets), "set_key", "left").select(
        "doc_id", "text_hash", F.col("n").cast("bigint").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("group_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
    # The sets take far more room than the groups, which callers may keep for long.
    result = written(found, "groups")
    remove(described, sets, measured, others)
    return result


def one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Of rows that share an id one stays. Rows without an id all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, percent)
    kept = groups.where("component_id = doc_id").groupBy("doc_id").agg(F.min("text_hash").alias("_kept_hash")).withColumnRenamed("doc_id", "_kept_doc")
    hashed = docs.select("*", F.xxhash64(F.col("text").cast("string")).alias("_hash"), F.col("doc_id").cast("bigint").alias("_doc"))
    chosen = hashed.join(kept, (F.col("_doc") == F.col("_kept_doc")) & (F.col("_hash") == F.col("_kept_hash"))).dropDuplicates(["_kept_doc", "_kept_hash"])
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return chosen.select(*columns).unionByName(docs.where("doc_id is null").select(*columns))
