"""The corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import hashlib
import os
import random
import re
import sys
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

from larder.llm import (
    compression_quality, encoding, fingerprints, html_text, jaccard_groups, merge_dropout, packing, quality_rules, substring_dedup, token_files, toxicity,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _rows():
    """Invented documents: copies, shared passages, repeats, odd white space, missing values, a clashing column."""
    rng = random.Random(7)
    names = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choice(names) for _ in range(n))
    passage, base = text(70), text(200)
    near = base.split()
    near[100] = "other"
    texts = [
        base, base, " ".join(near), text(30) + " " + passage + " " + text(30), text(40) + "\n" + passage, passage, None, "", "  \n ", "one two",
        "one two", "again " * 300, text(3000), "漢字  and\ttabs\r\n" + text(60), text(49), text(50), "A # b | c\nA # b | c\n" + text(55),
        "one <|endoftext|> two",
    ]
    rows = [(i, t, "en", "s", None if t is None else len(t), "x") for i, t in enumerate(texts)]
    return [*rows, (100, "text without language " * 3, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_main_text_keeps_the_article_only():
    page = """<html><body class="has-sidebar"><header>Site</header><div class="cookie-notice">We use cookies</div>
      <div class="page-with-sidebar"><div class="content"><h2>Title</h2><p>First, a longer paragraph, with &amp; and commas.</p>
      <p>Second.</p></div><div class="sidebar"><p>Side, side, side, text.</p></div></div>
      <div id="comments"><p>Nice, nice post.</p></div><footer>f</footer></body></html>"""  # made up for this test
    assert html_text.main_text(page) == "Title First, a longer paragraph, with & and commas. Second."
    assert html_text.main_text("<nav>Menu</nav><article><h1>A</h1><p>b<br>c<p>d") == "A b c d"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>Menu</nav>") == ""


def test_main_text_survives_closed_svg_and_words_in_attribute_values():
    # Pages made up for this test.
    icon = '<svg class="icon" aria-label="a > b" viewBox="0 0 8 8"/>'
    assert html_text.main_text(f"<article><p>Before.</p>{icon}<p>After.</p></article>") == "Before. After."
    assert html_text.main_text("<article><svg-icon name='x'></svg-icon><p>Text.</p><svg><path d='M0'/><text>No</text></svg></article>") == "Text."
    assert html_text.main_text('<article data-title="The hidden valley"><p>Text.</p></article>') == "Text."
    assert html_text.main_text("<div data-id='comments' title='role=search'><p>Text.</p></div>") == "Text."
    assert html_text.main_text('<article><p>Text.</p><div class="a"hidden><p>No</p></div><div title=x HIDDEN><p>No</p></div></article>') == "Text."


def test_rule_measures_equal_brute_force(docs, nothing):
    got = {r.doc_id: r._rules for r in quality_rules.judged(quality_rules.measured(docs)).collect()}
    for i, text, *_ in _rows():
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 1000 else None
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
        if repeated is not None:
            assert got[i].n_repeat_words == len(repeated)
            assert got[i].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert quality_rules.keep_good(nothing).count() == 0


def test_one_repeated_line_rejects_no_document(spark):
    rng = random.Random(5)
    line = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    closing, slogan = line(9), line(4)
    texts = ["\n".join(line(15) for _ in range(5)) for _ in range(300)]
    texts += ["\n".join([closing, line(30), line(30), closing]), "\n".join([line(60), *[slogan] * 7])]
    rows = quality_rules.judged(quality_rules.measured(spark.createDataFrame([(i, t, "en", "s", 0, "x") for i, t in enumerate(texts)], SCHEMA)))
    assert [r.doc_id for r in rows.where("not _rules.kept").collect()] == [301]
    assert not rows.where("_rules.base_failed").count()


def test_substring_removal_equals_brute_force(docs, nothing):
    first, expected = {}, {}
    for i, text, *_ in _rows():
        words = WORD.findall(text or "")
        gone, mine = [False] * len(words), []
        for k in range(len(words) - 49):
            window = tuple(words[k : k + 50])
            if first.get(window, i) < i:
                gone[k : k + 50] = [True] * 50
            mine.append(window)
        for window in mine:
            first.setdefault(window, i)
        expected[i] = [w for w, g in zip(words, gone) if not g]
    rows = substring_dedup.without_repeats(docs).collect()
    assert {r.doc_id: WORD.findall(r.text or "") for r in rows} == expected
    assert substring_dedup.without_repeats(nothing).count() == 0


def test_groups_equal_brute_force(docs, nothing):
    sets = {}
    for i, text, *_ in _rows():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert sorted(r.doc_id for r in jaccard_groups.one_of_each(docs).collect()) == sorted(set(group.values()))
    assert jaccard_groups.near_duplicate_groups(nothing).count() == 0


def test_token_files_and_packing(spark, docs, nothing):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    expected, start = {}, 0
    for i, text, *_ in _rows():
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        expected[i] = (start, ids.tobytes())
        start += len(ids)
    read = token_files.read_token_files(spark, token_files.write_token_files(docs)).collect()
    assert {r.doc_id: (r.start, bytes(r.ids)) for r in read} == expected
    packed = packing.pack_documents(docs).toPandas().sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id")["length"].cumsum()
    assert (ends - packed["length"] == packed["offset"]).all() and ends.max() <= 1024
    for r in packed.itertuples():
        assert zlib.crc32(expected[r.doc_id][1][4 * r.start : 4 * (r.start + r.length)]) == r.ids_crc32
    assert packing.pack_documents(nothing).count() == 0


def test_new_units_reach_the_library_joined_and_once():
    class Recorder:
        def __init__(self, tokenizer):
            self.__dict__.update(tokenizer=tokenizer, texts=[])

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def __setattr__(self, name, value):
            setattr(self.tokenizer, name, value)

        def encode(self, text, **options):
            self.texts.append(text)
            return self.tokenizer.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            self.texts.extend(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    rng = random.Random(9)
    units = [gap + "".join(rng.choices("aeinorst漢é'.,19", k=rng.randint(1, 9))) for gap in (" ", "\n", " \n\t ") for _ in range(2000)]
    texts = ["".join(rng.choices(units, k=300)) + end for end in ("", " ", "\n", "\n\n  ") * 20]
    texts += [t[1:] for t in texts] + ["", None, " ", "x", "\x00y z"]
    encoder = encoding.UnitEncoder(tokenizer("byte_bpe_50k.json"), 2)
    library = encoder.tokenizer
    encoder.tokenizer = Recorder(library)
    for _ in range(2):
        ids, at = encoder.encode(texts)
        assert [i.tolist() for i in np.split(ids, at[1:-1])] == [library.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    sent = encoder.tokenizer.texts
    assert len(sent) < encoder.units.count / 10 and not any("<|" in t for t in sent)


def test_huffman_blocks_round_trip():
    rng = np.random.default_rng(1)
    ids = np.minimum(rng.geometric(0.01, 5000), 900).astype(np.uint32)
    lengths = token_files.code_lengths(np.bincount(ids), 12)
    assert lengths.max() <= 12 and (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1
    codes, symbols, width = token_files.canonical_codes(lengths)
    spans = 1 << (width - lengths[symbols].astype(np.int64))
    of_code, sizes = np.zeros(1 << width, np.uint32), np.ones(1 << width, np.int64)
    of_code[: spans.sum()], sizes[: spans.sum()] = np.repeat(symbols, spans), np.repeat(lengths[symbols], spans)
    assert (token_files.decode_block(*token_files.encode_block(ids, lengths, codes), len(ids), of_code, sizes, width) == ids).all()


def test_coding_a_large_block_takes_little_memory():
    ids = np.minimum(np.random.default_rng(2).geometric(0.001, token_files.BLOCK_TOKENS), 9000).astype(np.uint32)
    lengths = token_files.code_lengths(np.bincount(ids))
    codes, symbols, width = token_files.canonical_codes(lengths)
    tracemalloc.start()
    payload, checkpoints = token_files.encode_block(ids, lengths, codes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 * ids.nbytes
    spans = 1 << (width - lengths[symbols].astype(np.int64))
    of_code, sizes = np.zeros(1 << width, np.uint32), np.ones(1 << width, np.int64)
    of_code[: spans.sum()], sizes[: spans.sum()] = np.repeat(symbols, spans), np.repeat(lengths[symbols], spans)
    assert (token_files.decode_block(payload, checkpoints, len(ids), of_code, sizes, width) == ids).all()


def test_merge_dropout_is_lossless_and_varied():
    model = merge_dropout.merge_model(tokenizer("piece_bpe_32k.model"))
    texts = [t for _, t, *_ in _rows() if t != "  \n "]
    keys = np.arange(len(texts), dtype=np.uint64)
    assert [i.tolist() for i in model.encode(texts, keys, 0.0)] == [model.library.encode(t or "") for t in texts]
    one, other = model.encode(texts, keys, 0.2), model.encode(texts, keys + np.uint64(99), 0.2)
    assert [model.decode(i) for i in one] == [t or "" for t in texts]
    assert any(a.tolist() != b.tolist() for a, b in zip(one, other))


def test_long_words_merge_like_short_ones(monkeypatch):
    model = merge_dropout.merge_model(tokenizer("piece_bpe_32k.model"))
    rng = random.Random(8)
    texts = ["".join(rng.choices("aeinorst漢字", k=n)) + " then more words" for n in (40, 300, 900)]
    keys = np.arange(3, dtype=np.uint64) + np.uint64(2**64 - 2)
    found = []
    for limit in (0, 10**9):  # every word by its agenda, then none
        monkeypatch.setattr(merge_dropout, "_LONG_WORD", limit)
        found.append([[i.tolist() for i in model.encode(texts, keys, p)] for p in (0.0, 0.3)])
    assert found[0] == found[1] and found[0][0] == [model.library.encode(t) for t in texts]
    monkeypatch.undo()
    endless = "".join(rng.choices("aeinorst", k=300_000))
    assert model.decode(model.encode([endless], keys[:1])[0]) == endless


def test_known_words_merge_again_only_where_a_merge_is_dropped(monkeypatch):
    model = merge_dropout.MergeModel(tokenizer("piece_bpe_32k.model"))
    rng = random.Random(10)
    words = ["".join(rng.choices("aeinorst漢\x00", k=rng.randint(1, 9))) for _ in range(500)] + ["a", "a\x00", "\x00", "▁a", "  a"]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(40)]
    keys = np.arange(40, dtype=np.uint64) * np.uint64(2**58 + 1)
    merged, merge = [], model._merged
    monkeypatch.setattr(model, "_merged", lambda symbol, size, *rest: merged.append(len(size)) or merge(symbol, size, *rest))
    once = model.encode(texts, keys, 0.05)
    merged.clear()
    twice = model.encode(texts, keys, 0.05)
    assert 0 < sum(merged) < 40 * 200 / 2
    monkeypatch.setattr(merge_dropout, "_LONG_WORD", 0)  # every word by its agenda
    for a, b, c in zip(once, twice, model.encode(texts, keys, 0.05)):
        assert a.tolist() == b.tolist() == c.tolist()


def test_fingerprints_add_up_and_compare(docs):
    a, b = "one two three four\nfive six seven", "eight nine ten"
    whole, swapped, first, last = fingerprints.as_text(*fingerprints.vectors([a + "\n" + b, b + "\n" + a, a, b]))
    assert whole == swapped == fingerprints.combine(first, last) and fingerprints.combine(whole, last, -1) == first
    rows = sorted(fingerprints.compare_neighbours(docs).collect(), key=lambda r: r.doc_id)
    texts = [t or "" for _, t, *_ in _rows()]
    for r, text, following in zip(rows, texts, [*texts[1:], texts[0]]):
        half = len(text) // 2
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and (r.near_next == 1) == (text == following)


def test_classifiers_on_held_out_rows(spark):
    # Invented sentences; the insults stand for toxic text.
    rng = random.Random(3)
    plain, insults = "people live here and work in the town near river with friends".split(), "idiot moron scum".split()
    line = lambda extra: " ".join(rng.sample(plain, 8) + ([rng.choice(insults)] if extra else []))
    rows = pd.DataFrame([(line(k % 2), k % 2) for k in range(400)], columns=["text", "label"])
    rows["words"] = [toxicity.distinct_words(t) for t in rows["text"]]
    model = toxicity.fit(rows[:300])
    assert ((model.scores(rows["text"][300:].tolist()) >= 0.5) == rows["label"][300:]).mean() > 0.95
    assert model.scores(["Muslim women and black men live here."])[0] < 0.5
    junk = lambda: " ".join(f"{w}$$$ ###" for w in rng.choices(plain, k=40))
    texts = [junk() if k % 3 == 0 else " ".join(rng.choices(plain, k=60)) for k in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    quality = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)], "doc_id bigint, quality int")
    scorer = compression_quality.fit_on(table, quality)
    held_out = [k for k in range(300) if zlib.crc32(str(k).encode()) % 4 == 2]
    assert ((scorer.scores([texts[k] for k in held_out]) >= 0.5) == [k % 3 > 0 for k in held_out]).mean() > 0.95
    assert len(scorer.scores([None, ""])) == 2
    assert compression_quality.fit_on(table.limit(0), quality).scores(["any", None]).tolist() == [0.5, 0.5]


def test_dictionary_excerpts_reach_the_end_of_a_long_text():
    long = compression_quality.excerpt("a" * 100_000 + "the end")
    assert long.endswith(b"the end") and len(long) == compression_quality.PIECES * compression_quality.PIECE_BYTES
    assert compression_quality.excerpt("short") == b"short" and compression_quality.excerpt(None) == b""


def test_penalty_clears_neutral_mentions_of_a_group():
    # Invented sentences whose labels are biased against one group.
    rng = random.Random(6)
    plain = "people live here and work in the town near river with friends".split()
    texts = [(" ".join(rng.sample(plain, 8) + [group]), label) for group, share in (("muslim", 0.8), ("christian", 0.2)) for label in (0, 1) for _ in range(int(200 * (share if label else 1 - share)))]
    texts += [(" ".join(rng.sample(plain, 8) + ["scum"]), 1) for _ in range(100)]
    rows = pd.DataFrame([(toxicity.distinct_words(t + f" w{chr(97 + k % 26)}{chr(97 + k // 26)}"), y) for k, (t, y) in enumerate(texts)], columns=["words", "label"])
    mentions = ["a muslim family lives here", "a christian family lives here"]
    biased, fair = (toxicity.fit(rows, penalty=p).scores(mentions) for p in (0.0, toxicity.COUNTERFACTUAL_PENALTY))
    assert fair[0] < biased[0] - 0.05 and abs(fair[0] - fair[1]) < abs(biased[0] - biased[1]) / 3


def test_quality_scores_keep_the_label_shares_of_the_table(spark):
    # Invented texts that say nothing about their labels, of which six in seven are good.
    rng = random.Random(4)
    texts = [" ".join(rng.choices("people live here and work in the town near river".split(), k=60)) for _ in range(1400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 7 > 0)) for i in range(1400)], "doc_id bigint, quality int")
    for per_class in (100, 2000):
        model = compression_quality.fit_on(docs, labels, per_class=per_class)
        assert 0.78 < model.scores(texts).mean() < 0.92
