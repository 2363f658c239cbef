"""SimHash groups, the hash-tree manifest and whitening against plain versions, on small made-up rows."""

import hashlib
import random
import re
import sys
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

from larder.llm import manifest, simhash_groups, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, place string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Invented documents: copies, near copies, odd white space, missing values, a column named like an inner one."""
    rng = random.Random(5)
    names = [f"W{i}" for i in range(300)]
    base = [rng.choice(names) for _ in range(400)]
    texts = [None, "", " \n ", "One two", "one  TWO", "a b c d", "漢字 b\tc\r\nd e", " ".join(base), " ".join(base)]
    for k in range(30):
        changed = list(base)
        for _ in range(k % 4 + 1):
            changed[rng.randrange(400)] = "other"
        texts.append(" ".join(changed))
    texts += [" ".join(rng.choice(names) for _ in range(rng.randrange(3, 60))) for _ in range(60)]
    return [(i * 1000 + 7, t, ["en", "de", None, ""][i % 7 % 4], None if i % 5 == 0 else "s", None if t is None else len(t), "x") for i, t in enumerate(texts)]


def plain_simhash(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def smallest_reachable(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if group[b] < group[a] and linked(a, b):
                    group[a], changed = group[b], True
    return group


def test_simhash_groups_equal_brute_force(spark, rows):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups.similar_groups(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    prints = {r[0]: plain_simhash(r[1]) for r in rows}
    groups = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert len(set(groups.values())) < len(rows) - 20  # the near copies do meet


@pytest.mark.parametrize("crowded", [2, 50, 10_000])
def test_crowded_shards_lose_no_link(spark, crowded):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(8)]
    prints = sorted({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (1 << 64) - 1 for c in centres for _ in range(25)})
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    members = simhash_groups.sharded(spark.createDataFrame(signed, "print bigint"), 4, crowded)
    links = {(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash_groups._links(members, 4).collect()}
    assert all((a ^ b).bit_count() <= 64 for a, b in links)
    by_links = smallest_reachable(prints, lambda a, b: (a, b) in links or (b, a) in links)
    assert by_links == smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 4)


def test_simhash_of_an_empty_table_and_missing_ids(spark):
    assert simhash_groups.similar_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    got = simhash_groups.similar_groups(spark.createDataFrame([(None, "a b"), (3, "a  b"), (None, "alone here")], "doc_id bigint, text string")).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got if r.fingerprint == f"{plain_simhash('a b'):016x}") == [("3", 3), ("None", 3)]
    assert [r.component_id for r in got if r.fingerprint == f"{plain_simhash('alone here'):016x}"] == [None]


def levels(nodes):
    """Every level of a tree of eight, from the leaves to the root."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][k : k + 8])) for k in range(0, len(out[-1]), 8)])
    return out


def siblings(tree, place):
    found = []
    for nodes in tree[:-1]:
        begin = place - place % 8
        found += nodes[begin:place] + nodes[place + 1 : begin + 8]
        place //= 8
    return found


def check_manifest(spark, rows):
    def leaf(row, text):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], text)))

    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    claimed = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = manifest.manifest(docs, manifest.leaf_hash(*columns, F.col("text")), manifest.leaf_hash(*columns, claimed)).collect()
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row, row[1])))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: levels([h for *_, h in sorted(groups[lang])]) for lang in order}
    top = levels([trees[lang][-1][0] for lang in order])
    want = []
    for place, lang in enumerate(order):
        for k, (known, doc_id, own) in enumerate(sorted(groups[lang])):
            want.append((doc_id if known else None, own, trees[lang][-1][0], top[-1][0], sha("".join(siblings(trees[lang], k) + siblings(top, place)))))
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted([tuple(r[:5]) for r in got], key=key) == sorted(want, key=key)
    changed = {leaf(r, r[1]) for r in rows if r[0] is not None and r[0] % 3 == 0 and r[1] is not None and r[1] != r[1].lower()}
    assert all(r.verified == (r.leaf not in changed) == (r.folded_root == r.root) for r in got)
    assert changed and len(got) == len(rows)


def test_manifest_equals_a_plain_tree(spark, rows):
    check_manifest(spark, rows)


def test_manifest_of_many_rows_spread_and_repeated_ids(spark):
    rng = random.Random(2)
    ids = [*range(9000), *[rng.randrange(-(1 << 61), 1 << 61) * 3 for _ in range(300)], 5, 5, 5, 40000, 40000, None, None]
    check_manifest(spark, [(i, f"Text {k}", "en" if k % 3 else "fr", "s", k, "x") for k, i in enumerate(ids)])


def test_manifest_of_an_empty_table_and_one_row(spark):
    leaf = manifest.leaf_hash(F.col("doc_id"), F.col("text"))
    assert manifest.manifest(spark.createDataFrame([], SCHEMA), leaf, leaf).collect() == []
    (row,) = manifest.manifest(spark.createDataFrame([(1, "a", None)], "doc_id bigint, text string, lang string"), leaf, leaf).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == sha("1:11:a") and row.proof_sha256 == sha("") and row.verified


def test_whitening_equals_plain_covariance(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 12)) * np.linspace(1, 3, 12) + rng.normal(size=(4, 12))[rng.integers(0, 4, 300)]
    vectors = [[float(v) for v in np.float32(row)] for row in x]
    # Odd rows: copies, missing vectors and entries, infinite ones, another length, none.
    odd = [vectors[0], vectors[1], None, [None] + vectors[2][1:], [float("nan")] * 12, [float("inf")] + vectors[3][1:], [1.0, 2.0], []]
    big = (1 << 60) + 1
    table = spark.createDataFrame([(big + k, v, "mine") for k, v in enumerate(vectors + odd)], "vec_id bigint, embedding array<float>, x string").repartition(5)
    model = whitening.fit(table)
    assert model.n == 300 and model.identity_error < 1e-9
    whole = np.floor(256 * np.array(vectors)).astype(np.int64)
    values, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    got = {r.vec_id: r for r in whitening.whitened(table, model).collect()}
    assert len(got) == 308 and all(r.x == "mine" for r in got.values())
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-12) and np.isclose(model.total_variance, values.sum())
    want = (whole - whole.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([got[big + k]._white["values"] for k in range(300)])
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-9)
    assert [got[big + k]._white.deviation for k in range(300)] == [int(((300 * w - whole.sum(axis=0)) ** 2).sum()) for w in whole]
    assert got[big + 300]._white == got[big]._white and all(got[big + k]._white is None for k in range(302, 308))


def test_whitening_with_equal_variances_and_few_rows(spark):
    schema = "vec_id bigint, embedding array<double>"
    corners = spark.createDataFrame([(k, [1.0 if i == k % 3 else -1.0 if k > 2 and i == k - 3 else 0.0 for i in range(3)]) for k in range(6)], schema)
    corners = corners.unionByName(spark.createDataFrame([(9, [-1.0, 0.0, 0.0]), (10, [0.0, -1.0, 0.0]), (11, [0.0, 0.0, -1.0])], schema))
    model = whitening.fit(corners)
    assert len(model.variances) == 3 and model.identity_error < 1e-12
    for rows in ([], [(1, [1.0, 2.0])], [(1, None)]):
        table = spark.createDataFrame(rows, schema)
        assert len(whitening.fit(table).variances) == 0
        assert whitening.whitened(table, whitening.fit(table)).count() == len(rows)
    line = whitening.fit(spark.createDataFrame([(k, [float(k), 2.0 * k]) for k in range(5)], schema))
    assert len(line.variances) == 1 and np.isclose(line.total_variance, line.variances[0])
