"""Pair counts from the tiled Gram product equal brute-force counting,
including a hot group holding a third of all rows and several tiles."""

import itertools
import random
from collections import Counter

import pytest

from larder.operators.cooccurrence import cooccurrence


def brute(rows):
    groups = {}
    for g, item in rows:
        if g is not None and item is not None:
            groups.setdefault(g, set()).add(item)
    counts = Counter()
    for items in groups.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    return counts


@pytest.mark.parametrize("tile_items,chunk", [(2048, 1024), (7, 3), (1, 2)])
def test_matches_brute_force(spark, tile_items, chunk):
    rnd = random.Random(7)
    items = [f"item{i:02d}" for i in range(40)]
    rows = []
    for g in range(300):
        for _ in range(rnd.randint(0, 6)):
            rows.append((g, rnd.choice(items)))
    # One hot group with a third of all rows, repeats included.
    rows += [(999, rnd.choice(items)) for _ in range(len(rows) // 2)]
    rows += [(None, "item01"), (5, None), (1, "item01"), (1, "item01")]
    df = spark.createDataFrame(rows, "g int, item string")
    got = {(r.item_a, r.item_b): r.groups for r in
           cooccurrence(df, "g", "item", tile_items=tile_items, chunk_groups=chunk, partitions=4).collect()}
    assert got == dict(brute(rows))


def test_numeric_items_and_tiny_input(spark):
    df = spark.createDataFrame([(1, 10), (1, 3), (2, 3), (2, 10), (2, 7)], "g int, item long")
    got = {(r.item_a, r.item_b): r.groups for r in cooccurrence(df, "g", "item").collect()}
    assert got == {(3, 10): 2, (3, 7): 1, (7, 10): 1}
    single = spark.createDataFrame([(1, 10)], "g int, item long")
    assert cooccurrence(single, "g", "item").collect() == []
