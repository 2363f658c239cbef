"""Quality rules whose thresholds follow the data.

Every document gets a few measures. For each language and source, mergeable
quantile sketches of the measures give fences beyond which a document is
unlike the rest of its group. Groups with few documents use the merged
sketches of their language, or of everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.scratch import written

SPACES = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A document with fewer words, or with more than this share of them in repeated
# windows, is rejected without a look at its group.
LEAST_WORDS = 50
MOST_REPEATED = 0.5

# Fences lie this many quartile distances outside the quartiles, and at least
# this far from them, so that a group without any spread keeps small oddities.
FENCE = 3.0
MARGINS = {"symbols": 0.1, "repeated": 0.1, "duplicate_lines": 0.2, "capitals": 0.15, "word_length": 1.5}

# Documents a group needs for thresholds of its own.
LEAST_GROUP = 200


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("bigint")


# Words covered by three-word windows that occur twice or more. ``windows`` holds a hash per
# window; sorting them with their places brings equal ones together.
_REPEATED = """
CASE WHEN size(windows) < 2 OR size(array_distinct(windows)) = size(windows) THEN 0L ELSE
  aggregate(transform(array(
    sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i)))
  ), s -> transform(array(
    array_sort(transform(filter(s, (e, k) -> e.h = get(s, k - 1).h OR e.h = get(s, k + 1).h), e -> e.i))
  ), p -> aggregate(transform(p, (i, k) -> least(3L, coalesce(get(p, k + 1) - i, 3L))), 0L, (a, x) -> a + x))[0]),
  0L, (a, x) -> a + x)
END
"""


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def _longest_repeat(lines: Column) -> Column:
    """Words of the longest line that occurs twice or more. Sorting brings equal lines together."""
    again = lambda s: F.filter(s, lambda line, i: line == F.get(s, i - 1))
    longest = F.transform(F.array(F.sort_array(lines)), lambda s: F.array_max(F.transform(again(s), lambda line: F.size(_words(line)))))[0]
    return F.when(F.size(lines) == F.size(F.array_distinct(lines)), 0).otherwise(longest)


def measured(docs: DataFrame, output: str = "_rules") -> DataFrame:
    """``docs`` with a struct ``output`` of the measures of column ``text``. A missing text has no words."""
    text = F.coalesce(F.col("_row.text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES + " ", "")) > 0)
    # The rows' own columns stay in one struct, so that no name of theirs meets an inner one.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    base = rows.select("_row", _words(text).alias("_words"), lines.alias("_lines"))
    windows = F.expr(
        "CASE WHEN size(_words) < 3 THEN array() ELSE"
        " transform(sequence(2, size(_words) - 1), i -> xxhash64(_words[i - 2], _words[i - 1], _words[i])) END"
    )
    base = base.withColumn("windows", windows)
    # The generator keeps the optimizer from copying these expressions to every place that reads a measure.
    return base.select(
        *(F.col(f"_row.`{c}`") for c in docs.columns),
        F.explode(F.array(F.struct(
            F.size("_words").cast("bigint").alias("n_words"),
            F.length(F.translate(text, SPACES + " ", "")).cast("bigint").alias("word_chars"),
            _count_of(text, SYMBOLS).alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
            F.expr(_REPEATED).alias("n_repeat_words"),
            F.size("_lines").cast("bigint").alias("n_lines"),
            _count_of(text, CAPITALS).alias("n_capitals"),
            _longest_repeat(F.col("_lines")).cast("bigint").alias("n_longest_repeat"),
        ))).alias(output),
    )


def _rates(m: str) -> dict[str, Column]:
    words = F.greatest(F.col(f"{m}.n_words"), F.lit(1))
    return {
        "symbols": F.col(f"{m}.n_symbols") / words,
        "repeated": F.col(f"{m}.n_repeat_words") / words,
        "duplicate_lines": F.col(f"{m}.n_dup_lines") / F.greatest(F.col(f"{m}.n_lines"), F.lit(1)),
        "capitals": F.col(f"{m}.n_capitals") / F.greatest(F.col(f"{m}.word_chars"), F.lit(1)),
        "word_length": F.col(f"{m}.word_chars") / words,
    }


def _one_repeat(m: str) -> dict[str, Column]:
    """What the second occurrence of a document's longest repeated line adds to its rates.

    Most documents repeat nothing, so the fences of these rates lie near 0. In a short text one line reaches them.
    """
    words, lines = (F.greatest(F.col(f"{m}.{c}"), F.lit(1)) for c in ("n_words", "n_lines"))
    return {"repeated": 2 * F.col(f"{m}.n_longest_repeat") / words, "duplicate_lines": F.least(F.col(f"{m}.n_dup_lines"), F.lit(1)) / lines}


def base_failed(m: str = "_rules") -> Column:
    share = round(100 * MOST_REPEATED)
    return (F.col(f"{m}.n_words") < LEAST_WORDS) | (100 * F.col(f"{m}.n_repeat_words") > share * F.col(f"{m}.n_words"))


def thresholds(docs: DataFrame, m: str = "_rules") -> DataFrame:
    """Lower and upper fences per language and source, from the documents that pass the base rules.

    Columns: _lang, _source, and low_ and high_ for each rate.
    """
    rates = _rates(m)
    group = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_{c}") for c in ("lang", "source")]
    passed = docs.where(~base_failed(m)).select(*group, *(r.cast("double").alias(n) for n, r in rates.items()))
    own = written(passed.groupBy("_lang", "_source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(n).alias(n) for n in rates)), "rule-sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(n).alias(n) for n in rates)]
    by_lang = own.groupBy("_lang").agg(*merged).select("_lang", F.struct("n", *rates).alias("lang_level"))
    whole = own.agg(*merged).select(F.struct("n", *rates).alias("all_level"))
    chosen = (
        own.select("_lang", "_source", F.struct("n", *rates).alias("own_level"))
        .join(by_lang, "_lang")
        .crossJoin(F.broadcast(whole))  # one row
        .select("_lang", "_source", F.when(F.col("own_level.n") >= LEAST_GROUP, F.col("own_level")).when(F.col("lang_level.n") >= LEAST_GROUP, F.col("lang_level")).otherwise(F.col("all_level")).alias("level"))
    )
    fences = []
    for name, margin in MARGINS.items():
        low, high = (F.kll_sketch_get_quantile_double(f"level.{name}", F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(FENCE * (high - low), F.lit(margin))
        fences += [(low - reach).alias(f"low_{name}"), (high + reach).alias(f"high_{name}")]
    return chosen.select("_lang", "_source", *fences)


def judged(base: DataFrame, output: str = "_rules") -> DataFrame:
    """The rows of ``measured`` with ``base_failed`` and ``kept`` in the struct of measures.

    A document is kept if it passes the base rules and each of its rates lies
    within its group's fences; only the word length also has a lower one. One
    repeated line does not count against a document. A missing language or
    source forms a group like any other. ``base`` is read twice.
    """
    fences = written(thresholds(base, output), "rule-thresholds")
    key = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source")}
    within, spare = F.lit(True), _one_repeat(output)
    for name, rate in _rates(output).items():
        within = within & (rate <= F.col(f"_fences.high_{name}") + spare.get(name, F.lit(0.0)))
    within = within & (_rates(output)["word_length"] >= F.col("_fences.low_word_length"))
    fences = fences.select(F.col("_lang").alias("_fence_lang"), F.col("_source").alias("_fence_source"), F.struct(*fences.columns[2:]).alias("_fences"))
    joined = base.join(fences, (key["lang"] == F.col("_fence_lang")) & (key["source"] == F.col("_fence_source")), "left")
    failed = base_failed(output)
    verdict = F.col(output).withField("base_failed", failed).withField("kept", ~failed & F.coalesce(within, F.lit(True)))
    return joined.select(*(F.col(f"`{c}`") for c in base.columns if c != output), verdict.alias(output))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    return judged(written(measured(docs), "rule-measures")).where("_rules.kept").select(*(F.col(f"`{c}`") for c in docs.columns))
