"""Co-occurrence counts of items within groups, without emitting pairs per group.

How many groups hold both item a and item b is the (a, b) cell of the Gram
matrix ``A^T A`` of the group-by-item incidence matrix A. Instead of joining
each group with itself (which emits k^2 rows for a group of k items, and all of
them in one task for a hot group), every task multiplies the incidence rows of
its own groups into a dense block of counts and Spark sums the partial blocks.

Items are spread over tiles by hash, a tile pair is the unit of work, and each
task holds one tile-pair block at a time, so memory per task is bounded by the
tile size whatever the number of items or the size of a group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.warehouse import shared_dir

PAIR_SCHEMA = "item_a long, item_b long, groups long"


def _block_counts(batches, tile_sizes: dict, chunk: int):
    """mapInPandas body: rows sorted by (ta, tb, grp) with columns
    ta, tb, grp, tile, pos. Yields (item_a, item_b, groups) where items are
    encoded as tile * 2**32 + pos."""
    carry = None
    state = {"pair": None, "block": None}

    def flush():
        pair, block = state["pair"], state["block"]
        if pair is None:
            return None
        ta, tb = pair
        if ta == tb:
            block = np.triu(block, k=1)
        a, b = np.nonzero(block)
        state["pair"], state["block"] = None, None
        if len(a) == 0:
            return None
        return pd.DataFrame({
            "item_a": (np.int64(ta) << 32) + a.astype(np.int64),
            "item_b": (np.int64(tb) << 32) + b.astype(np.int64),
            "groups": block[a, b].astype(np.int64),
        })

    def consume(rows: pd.DataFrame):
        out = []
        for (ta, tb), seg in rows.groupby(["ta", "tb"], sort=False):
            if state["pair"] != (ta, tb):
                done = flush()
                if done is not None:
                    out.append(done)
                state["pair"] = (ta, tb)
                state["block"] = np.zeros((tile_sizes[ta], tile_sizes[tb]), dtype=np.int64)
            codes, _ = pd.factorize(seg["grp"], sort=False)
            tiles = seg["tile"].to_numpy()
            pos = seg["pos"].to_numpy()
            n_groups = int(codes.max()) + 1 if len(codes) else 0
            for start in range(0, n_groups, chunk):
                sel = (codes >= start) & (codes < start + chunk)
                rows_c = codes[sel] - start
                m_a = np.zeros((min(chunk, n_groups - start), tile_sizes[ta]), dtype=np.float64)
                in_a = tiles[sel] == ta
                m_a[rows_c[in_a], pos[sel][in_a]] = 1.0
                if ta == tb:
                    m_b = m_a
                else:
                    m_b = np.zeros((m_a.shape[0], tile_sizes[tb]), dtype=np.float64)
                    in_b = tiles[sel] == tb
                    m_b[rows_c[in_b], pos[sel][in_b]] = 1.0
                state["block"] += np.rint(m_a.T @ m_b).astype(np.int64)
        return out

    for batch in batches:
        if carry is not None and len(carry):
            batch = pd.concat([carry, batch], ignore_index=True)
        if not len(batch):
            continue
        last = batch.iloc[-1]
        is_last = (batch["ta"] == last["ta"]) & (batch["tb"] == last["tb"]) & (batch["grp"] == last["grp"])
        carry = batch[is_last]
        for df in consume(batch[~is_last]):
            yield df
    if carry is not None and len(carry):
        for df in consume(carry):
            yield df
    done = flush()
    if done is not None:
        yield done


def cooccurrence(
    links: DataFrame,
    group_col: str,
    item_col: str,
    tile_items: int = 2048,
    chunk_groups: int = 1024,
    partitions: int | None = None,
) -> DataFrame:
    """For every unordered pair of different items (item_a < item_b) that
    share at least one group: the number of distinct groups holding both.

    ``links`` holds (group, item) rows, repeats allowed. The result carries
    the original item values in ``item_a`` and ``item_b`` and the count in
    ``groups``.
    """
    spark = links.sparkSession
    pairs = links.select(F.col(group_col).alias("grp"), F.col(item_col).alias("item")).where(
        F.col("grp").isNotNull() & F.col("item").isNotNull()
    ).distinct()

    # Index the items: a hash tile and a dense position inside the tile.
    items = pairs.select("item").distinct()
    n_items = items.count()
    if n_items < 2:
        return spark.createDataFrame([], "item_a string, item_b string, groups long").select(
            F.col("item_a").cast(links.schema[item_col].dataType),
            F.col("item_b").cast(links.schema[item_col].dataType),
            "groups",
        )
    n_tiles = max(1, math.ceil(n_items / tile_items))
    index = items.withColumn("tile", F.pmod(F.xxhash64("item"), F.lit(n_tiles)).cast("int"))
    index = index.withColumn(
        "pos", (F.row_number().over(Window.partitionBy("tile").orderBy("item")) - 1).cast("long")
    )
    # The item index is read three times; a reliable checkpoint computes it once.
    shared_dir(spark)
    index = index.checkpoint(eager=True)
    tile_sizes = {r["tile"]: r["n"] for r in index.groupBy("tile").agg(F.count("*").alias("n")).collect()}
    tile_sizes.update({t: tile_sizes.get(t, 1) for t in range(n_tiles)})

    # Item order decides which side of a pair is item_a: tile pairs (ta, tb)
    # with ta <= tb cover every pair once; the order of the original values is
    # restored after decoding.
    keyed = pairs.join(index, "item").select("grp", "tile", "pos")
    others = F.sequence(F.lit(0), F.lit(n_tiles - 1))
    keyed = keyed.withColumn("u", F.explode(others)).select(
        "grp", "tile", "pos",
        F.least("tile", "u").alias("ta"), F.greatest("tile", "u").alias("tb"),
    )
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = keyed.repartition(n_parts, "ta", "tb", "grp").sortWithinPartitions("ta", "tb", "grp")
    sizes = dict(tile_sizes)
    blocks = keyed.select("ta", "tb", "grp", "tile", "pos").mapInPandas(
        lambda it: _block_counts(it, sizes, chunk_groups), PAIR_SCHEMA
    )
    summed = blocks.groupBy("item_a", "item_b").agg(F.sum("groups").alias("groups"))

    code = (F.col("tile").cast("long") * F.lit(1 << 32) + F.col("pos")).alias("code")
    decode = index.select(code, "item")
    a = decode.withColumnRenamed("code", "item_a").withColumnRenamed("item", "value_a")
    b = decode.withColumnRenamed("code", "item_b").withColumnRenamed("item", "value_b")
    out = summed.join(a, "item_a").join(b, "item_b")
    return out.select(
        F.least("value_a", "value_b").alias("item_a"),
        F.greatest("value_a", "value_b").alias("item_b"),
        F.col("groups").cast("long").alias("groups"),
    )
