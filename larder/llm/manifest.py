"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Every row is a leaf. The leaves of a group stand in the order of their ids, and
every eight neighbours become one node until one is left; the groups' last
nodes are joined likewise. No sort is needed to find a leaf's place: bitmaps
hold the ids of each group, a directory of their bit counts says how many
ids lie before each bitmap, and the rank of an id within its bitmap does the
rest. Nodes then meet by (group, place), in slots of ``SPAN`` at a time.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.scratch import written

ARITY = 8
# Nodes that one call reduces, and the levels which that takes at most.
LEVELS = 4
SPAN = ARITY**LEVELS
# Ids per bitmap, and the parts of an id that the levels of the directory share.
BITS = 15
DIRECTORY = (17, 17)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 of the values in order, each with its length in bytes before it; a missing value counts as ``-``."""
    def part(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(c) for c in columns]).cast("binary"), 256)


def group_key(group: Column) -> Column:
    """A text that is never null and sorts as the groups do, the missing one first."""
    return F.coalesce(F.concat(F.lit("+"), group.cast("string")), F.lit(""))


# Places

def _before(bitmap: Column, bit: Column) -> Column:
    """How many bits of a bitmap are set before a place."""
    byte, rest = F.floor(bit / 8).cast("int"), (bit % 8).cast("int")
    last = F.conv(F.hex(F.substring(bitmap, byte + 1, F.lit(1))), 16, 10).cast("int")
    return F.bitmap_count(F.substring(bitmap, F.lit(1), byte)) + F.bit_count(last.bitwiseAND(F.call_function("shiftleft", F.lit(1), rest) - 1))


def placed(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, id, hash, ...) with ``place``, the number of rows of the tree before each, and the tree's ``size``.

    Rows are ordered by id, missing ids first. Rows that share an id are ordered
    by their hash; only these are sorted.
    """
    # Missing ids get a bitmap of their own before all others.
    chunk = F.coalesce(F.shiftright("id", BITS), F.lit(-(1 << (63 - BITS)) - 1)).alias("chunk")
    keyed = rows.withColumn("chunk", chunk).withColumn("bit", F.coalesce(F.col("id").bitwiseAND((1 << BITS) - 1), F.lit(0)))
    index = written(
        keyed.groupBy("tree", "chunk").agg(F.bitmap_construct_agg("bit").alias("ids"), F.count("*").alias("rows")),
        "id-bitmaps",
    )
    # Sums over neighbours, then over their parents: no task gets more than one parent's children.
    levels = index.select("tree", F.col("chunk").alias("part"), F.col("rows").alias("n"))
    tables = []
    for bits in (*DIRECTORY, 64):
        above = F.shiftright("part", bits) if bits < 64 else F.lit(0).cast("bigint")
        order = Window.partitionBy("tree", "above").orderBy("part")
        level = levels.withColumn("above", above)
        tables.append(level.withColumn("earlier", F.sum("n").over(order) - F.col("n")))
        levels = level.groupBy("tree", "above").agg(F.sum("n").alias("n")).withColumnRenamed("above", "part")
    first, second, third = tables
    offsets = (
        first.select("tree", F.col("part").alias("chunk"), "above", "earlier")
        .join(second.select("tree", F.col("part").alias("above"), F.col("above").alias("top"), F.col("earlier").alias("earlier_2")), ["tree", "above"])
        .join(third.select("tree", F.col("part").alias("top"), F.col("earlier").alias("earlier_3")), ["tree", "top"])
        .join(levels.select("tree", F.col("n").alias("size")), "tree")
        .select("tree", "chunk", (F.col("earlier") + F.col("earlier_2") + F.col("earlier_3")).alias("offset"), "size")
    )
    directory = written(index.join(offsets, ["tree", "chunk"]), "id-directory")
    found = keyed.join(directory.drop("rows"), ["tree", "chunk"]).withColumn("place", F.col("offset") + _before(F.col("ids"), F.col("bit")))
    repeating = directory.where(F.bitmap_count("ids") < F.col("rows")).select("tree", "chunk")
    if not repeating.isEmpty():
        found = _with_repeats(found, keyed.join(repeating, ["tree", "chunk"], "left_semi"))
    return found.select(*rows.columns, "place", "size")


def _with_repeats(found: DataFrame, crowded: DataFrame) -> DataFrame:
    """Places moved by the further rows of ids that a bitmap holds once. ``crowded`` has the rows of such bitmaps."""
    copies = written(crowded.groupBy("tree", "chunk", "bit").agg(F.count("*").alias("copies")).where("copies > 1"), "repeated-ids")
    # At most one entry per bit and bitmap.
    extra = copies.groupBy("tree", "chunk").agg(F.collect_list(F.struct("bit", (F.col("copies") - 1).alias("more"))).alias("extra"))
    lower = F.aggregate("extra", F.lit(0).cast("bigint"), lambda total, e: total + F.when(e["bit"] < F.col("bit"), e["more"]).otherwise(0))
    moved = found.join(extra, ["tree", "chunk"], "left").withColumn("place", F.col("place") + F.coalesce(lower, F.lit(0))).drop("extra")
    marked = moved.join(copies, ["tree", "chunk", "bit"], "left")
    same = Window.partitionBy("tree", "chunk", "bit").orderBy("hash")
    several = marked.where("copies is not null").withColumn("place", F.col("place") + F.row_number().over(same) - 1)
    return marked.where("copies is null").unionByName(several).drop("copies")


# Levels. A path has one step per level, "left*right": the hex hashes beside a node, which stands at the star.

def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _climb(hashes: list[str], size: int) -> tuple[str, list[list[str]]]:
    """The node above neighbours (all of one slot array), and the nodes of every level below it."""
    levels = []
    while size > 1 and len(levels) < LEVELS:
        levels.append(hashes)
        hashes = [_hash("".join(hashes[k : k + ARITY])) for k in range(0, len(hashes), ARITY)]
        size = -(-size // ARITY)
    return hashes[0], levels


def _steps(levels: list[list[str]]) -> list[str]:
    """The path of every node of the lowest level to the node above them all."""
    above = [""]
    for hashes in reversed(levels):
        paths = []
        for k in range(len(hashes)):
            begin = k - k % ARITY
            step = "".join(hashes[begin:k]) + "*" + "".join(hashes[k + 1 : begin + ARITY])
            paths.append(step + ";" + above[k // ARITY])
        above = paths
    return above


def folded(leaf: str, path: str) -> str:
    """The root that follows from a leaf and its path."""
    for step in path.split(";"):
        if step:
            leaf = _hash(step.replace("*", leaf))
    return leaf


def proof(path: str) -> str:
    """SHA-256 of all hashes of a path, from the leaf's neighbours to the root's children."""
    return _hash(path.replace("*", "").replace(";", ""))


_NODE = "tree string, place bigint, size bigint, hash string"
_PATH = "tree string, place bigint, path string, subroot string, root string"
def _slot_array() -> Column:
    return F.expr(f"place div {SPAN}")


def _reduced(nodes: DataFrame) -> DataFrame:
    """The nodes above ``nodes`` (tree, place, size, hash) after up to ``LEVELS`` levels."""

    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        tree, place, size = rows[["tree", "place", "size"]].iloc[0]
        top, _ = _climb(rows["hash"].tolist(), int(size))
        return pd.DataFrame({"tree": [tree], "place": [place // SPAN], "size": [-(-size // SPAN)], "hash": [top]})

    return nodes.select("tree", "place", "size", "hash").groupBy("tree", _slot_array()).applyInPandas(reduce, _NODE)


def _paths(rows: pd.DataFrame, above: pd.DataFrame) -> list[str]:
    """The paths to the root of one slot array in order of place, given that of the node above it."""
    _, levels = _climb(rows["hash"].tolist(), int(rows["size"].iloc[0]))
    return [path + above["path"].iloc[0] for path in (_steps(levels) if levels else [""])]


def _extended(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The path of every node; ``above`` has those of the nodes that ``_reduced`` gives."""

    def extend(rows: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        return rows[["tree", "place"]].assign(path=_paths(rows, parent), subroot=parent["subroot"].iloc[0], root=parent["root"].iloc[0])

    grouped = nodes.select("tree", "place", "size", "hash").groupBy("tree", _slot_array())
    return grouped.cogroup(above.groupBy("tree", "place")).applyInPandas(extend, _PATH)


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the nodes above them, tier by tier, until every tree has one."""
    tiers = [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 0
    while len(tiers) == 1 or size > 1:
        tiers.append(written(_reduced(tiers[-1]), "nodes"))
        size = -(-size // SPAN)
    return tiers


def manifest(docs: DataFrame, leaf: Column, claimed: Column, doc_id: str = "doc_id", group: str = "lang") -> DataFrame:
    """The tree over the leaves of all rows, and how each row's claimed leaf fares against its proof.

    ``leaf`` hashes a row as it was recorded, ``claimed`` as it is now. Columns:
    doc_id, leaf, subroot (of the row's group), root, proof_sha256, folded_root
    (from the claimed leaf and the recorded neighbours), verified. Rows without
    an id come first in their group, rows that share one in the order of their
    leaves; an empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("id"), group_key(F.col(group)).alias("tree"), leaf.alias("hash"), claimed.alias("claimed"))
    rows = written(rows.withColumn("claimed", F.when(F.col("claimed") != F.col("hash"), F.col("claimed"))), "leaves")
    tiers = _tiers(written(placed(rows), "placed-leaves"))
    # One node is left of each group, and these are the leaves of the uppermost tree.
    order = Window.partitionBy(F.lit("")).orderBy("tree")
    groups = tiers[-1].select(F.lit("").alias("tree"), (F.row_number().over(order) - 1).cast("bigint").alias("place"), F.count("*").over(Window.partitionBy(F.lit(""))).alias("size"), "hash", F.col("tree").alias("group"))
    groups = written(groups, "subroots")
    upper = _tiers(groups)
    paths = upper[-1].select("tree", "place", F.lit("").alias("path"), F.lit("").alias("subroot"), F.col("hash").alias("root"))
    for nodes in reversed(upper[:-1]):
        paths = written(_extended(nodes, paths), "paths")
    paths = groups.join(paths.select("place", "path", "root"), "place").select(F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("place"), "path", F.col("hash").alias("subroot"), "root")
    for nodes in reversed(tiers[1:-1]):
        paths = written(_extended(nodes, paths), "paths")

    def check(rows: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        found, root = _paths(rows, parent), parent["root"].iloc[0]
        ends = [folded(now or then, path) for now, then, path in zip(rows["claimed"], rows["hash"], found)]
        return pd.DataFrame({
            "doc_id": rows["id"].astype("Int64"), "leaf": rows["hash"], "subroot": parent["subroot"].iloc[0], "root": root,
            "proof_sha256": [proof(path) for path in found], "folded_root": ends, "verified": [end == root for end in ends],
        })

    # An id that is missing would turn its neighbours into doubles, so ids travel as text.
    leaves = tiers[0].withColumn("id", F.col("id").cast("string")).groupBy("tree", _slot_array())
    return leaves.cogroup(paths.groupBy("tree", "place")).applyInPandas(
        check, "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    )
