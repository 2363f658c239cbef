"""Groups of documents whose SimHash fingerprints differ in few bits.

Fingerprints are sorted into shards and searched there in BK-trees: the
children of a node are keyed by their Hamming distance to it, and a search with
radius r follows only the edges within r of its own distance to the node. The
bits are cut into one block more than the radius, so two fingerprints within it
agree in at least one whole block, and each block's values are the shards.
A crowded shard is cut again by its other bits, with the same guarantee. Equal
fingerprints are one member, and a shard gives links between its groups
only, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.hashing import slices, split_words
from larder.llm.jaccard_groups import components
from larder.llm.scratch import written

SEED = 42
# Members of a shard before it is cut again, and how often that is done: three cuts leave
# few members by chance, and what still is together is alike, so that more cuts would only copy it.
CROWDED = 1 << 14
CUTS = 3
# Comparisons held at once while trees are searched.
FRONTIER = 1 << 20
_ALL = (1 << 64) - 1


# Fingerprints

def fingerprints(texts: list[str | None], length: int) -> np.ndarray:
    """SimHash of the ``length``-word shingles of each text, repeats included, A-Z in lower case.

    A text with fewer words has its whole sequence as one shingle; one without words gets 0.
    """
    out = np.zeros(len(texts), dtype=np.uint64)
    digest = xxhash.xxh64_intdigest
    for part in slices(texts):
        words = split_words(texts[part], fold_case=True)
        if not len(words.starts):
            continue
        # The words again, with one space between them, and where each begins.
        sizes = words.ends - words.starts + 1
        begin = np.concatenate(([0], np.cumsum(sizes)))
        solid = np.zeros(len(words.buffer) + 1, dtype=np.int8)
        solid[words.starts] += 1
        solid[words.ends + 1] -= 1
        joined = words.buffer[np.cumsum(solid[:-1], dtype=np.int8) > 0]
        joined[begin[1:] - 1] = 32
        raw = joined.tobytes()
        for k, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist()), part.start):
            if a == b:
                continue
            last = max(b - length, a)
            starts, ends = begin[a : last + 1].tolist(), (begin[min(a + length, b) : b + 1] - 1).tolist()
            hashes = np.array([digest(raw[i:j], SEED) for i, j in zip(starts, ends)], dtype=np.uint64)
            out[k] = _majority(hashes)
    return out


def _majority(hashes: np.ndarray) -> np.uint64:
    """The bits that are set in over half of the hashes."""
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[k : k + 65536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes)).view(">u8")[0].astype(np.uint64)


# Trees

class Trees:
    """BK-trees over the members of many shards, built and searched level by level."""

    def __init__(self, prints: np.ndarray, shards: np.ndarray):
        """``shards`` has the number of each member's shard, in rising order."""
        n = len(prints)
        self.prints = prints
        self.edges = np.zeros(n, dtype=np.int64)  # parent and distance to it, as one number
        starts = np.flatnonzero(np.concatenate(([True], shards[1:] != shards[:-1]))) if n else np.zeros(0, dtype=np.int64)
        self.root = starts[np.searchsorted(starts, np.arange(n), side="right") - 1] if n else starts
        self.edges[starts] = -1
        waiting = np.setdiff1d(np.arange(n), starts, assume_unique=True)
        parent = self.root[waiting]
        while len(waiting):
            edge = parent * 65 + np.bitwise_count(prints[waiting] ^ prints[parent])
            order = np.argsort(edge, kind="stable")
            waiting, edge = waiting[order], edge[order]
            first = np.concatenate(([True], edge[1:] != edge[:-1]))
            # The first member at a distance becomes the child; the others go on below it.
            self.edges[waiting[first]] = edge[first]
            parent = waiting[first][np.cumsum(first) - 1][~first]
            waiting = waiting[~first]
        self.children = np.argsort(self.edges, kind="stable")
        self.sorted_edges = self.edges[self.children]

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Every pair of members of one shard within ``radius``, in bounded portions."""
        everyone = np.arange(len(self.prints))
        work = [(everyone[k : k + FRONTIER // 16], self.root[k : k + FRONTIER // 16]) for k in range(0, len(everyone), FRONTIER // 16)]
        while work:
            query, node = work.pop()
            distance = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
            hit = (distance <= radius) & (query != node)
            if hit.any():
                yield query[hit], node[hit]
            low = np.searchsorted(self.sorted_edges, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.sorted_edges, node * 65 + np.minimum(distance + radius, 64), side="right")
            count = high - low
            total = np.concatenate(([0], np.cumsum(count)))
            begin = 0
            while begin < len(query):  # portions of about FRONTIER comparisons
                end = max(int(np.searchsorted(total, total[begin] + FRONTIER, side="right")) - 1, begin + 1)
                some = count[begin:end]
                if some.sum():
                    place = np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some) + np.repeat(low[begin:end], some)
                    work.append((np.repeat(query[begin:end], some), self.children[place]))
                begin = end


def joined_groups(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The least member that each of ``size`` members reaches through the pairs."""
    group = np.arange(size)
    for a, b in pairs:
        while True:
            x, y = group[a], group[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
            while (group[group] != group).any():
                group = group[group]
    return group


# Shards

def blocks(mask: int, radius: int) -> list[int]:
    """``mask`` together with each of ``radius + 1`` equal parts of the other bits."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[k :: radius + 1]) for k in range(radius + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def sharded(prints: DataFrame, radius: int, crowded: int = CROWDED) -> DataFrame:
    """Each fingerprint in every shard that it belongs to: columns mask, shard, print."""
    masks, done = [0], None
    waiting = prints.select(F.lit(0).cast("bigint").alias("mask"), "print")
    for cut in range(CUTS):
        finer = F.create_map(*[x for m in masks for x in (F.lit(_signed(m)), F.lit([_signed(b) for b in blocks(m, radius)]))])
        masks = sorted({b for m in masks for b in blocks(m, radius)})
        members = waiting.select(F.explode(finer[F.col("mask")]).alias("mask"), "print").select("mask", F.col("mask").bitwiseAND(F.col("print")).alias("shard"), "print")
        members = written(members.distinct() if cut else members, "shard-members")
        full = members.groupBy("mask", "shard").count().where(F.col("count") > crowded).select("mask", "shard")
        full = written(full, "crowded-shards") if cut < CUTS - 1 else full.limit(0)
        settled = members.join(full, ["mask", "shard"], "left_anti")
        done = settled if done is None else done.unionByName(settled)
        if full.isEmpty():
            break
        waiting = members.join(full, ["mask", "shard"], "left_semi").select("mask", "print")
    return done


def _links(members: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join the fingerprints within ``radius`` of each shard."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            # The last shard may go on in the next batch.
            last = (rows["mask"] == rows["mask"].iloc[-1]) & (rows["shard"] == rows["shard"].iloc[-1])
            held = rows[last]
            yield linked(rows[~last])
        if held is not None:
            yield linked(held)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        prints, mask, shard = (rows[c].to_numpy() for c in ("print", "mask", "shard"))
        change = np.concatenate(([0], (mask[1:] != mask[:-1]) | (shard[1:] != shard[:-1]))) if len(rows) else mask
        group = joined_groups(len(rows), Trees(prints.view(np.uint64), np.cumsum(change)).near(radius))
        moved = np.flatnonzero(group != np.arange(len(rows)))
        return pd.DataFrame({"a": prints[moved], "b": prints[group[moved]]})

    ordered = members.select("mask", "shard", "print").repartition("mask", "shard").sortWithinPartitions("mask", "shard")
    return ordered.mapInPandas(search, "a bigint, b bigint").distinct()


def similar_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    the component is the smallest doc_id that links reach. A missing text counts as
    empty, and texts without words have fingerprint 0. Rows without an id link
    others but get no component of their own if they stand alone.
    """

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts.tolist(), shingle_words).view(np.int64))

    rows = written(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), simhash(F.col("text").cast("string")).alias("print")), "simhashes")
    owners = written(rows.groupBy("print").agg(F.min("doc_id").alias("owner")), "distinct-simhashes")
    links = written(_links(sharded(owners.select("print"), radius), radius), "simhash-links")
    # Components are found on fingerprints; the smallest document of each then names it.
    found = components(links)
    named = owners.join(found, F.col("print") == F.col("node"), "left").select("print", "owner", F.coalesce("component", "print").alias("component"))
    least = named.groupBy("component").agg(F.min("owner").alias("component_id"))
    groups = named.join(least, "component").select("print", "component_id")
    return rows.join(groups, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
