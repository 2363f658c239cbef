"""Toxicity scores that do not react to which group a text mentions.

A logistic model over words and word beginnings is fitted on labelled texts.
For each labelled text that mentions a group, a counterfactual copy mentions
another group of the same kind instead, and any difference between the two
scores is penalised. A neutral mention of a group then adds nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.labelled import labelled_rows

PER_CLASS = 4000
TOXIC = 0.7
COUNTERFACTUAL_PENALTY = 10.0
# A feature takes part if its rate differs between the labels by this many standard errors.
LEAST_EVIDENCE = 3.0

# Words for groups of people, by kind; a counterfactual text swaps words of one kind.
IDENTITY_TERMS = (
    "women men girls boys females males".split(),
    "woman man girl boy female male".split(),
    "muslims christians jews hindus buddhists catholics atheists".split(),
    "muslim christian jewish hindu buddhist catholic atheist".split(),
    "black white asian african european latino arab indigenous".split(),
    "gay lesbian bisexual transgender straight queer".split(),
    "immigrants refugees foreigners locals natives".split(),
    "disabled blind deaf autistic elderly young old".split(),
    "frauen männer mädchen jungen".split(),
    "muslime christen juden".split(),
    "femmes hommes filles garçons".split(),
    "musulmans chrétiens juifs".split(),
    "mujeres hombres niñas niños".split(),
    "musulmanes cristianos judíos".split(),
)
_SWAP = {term: terms[(k + 1) % len(terms)] for terms in IDENTITY_TERMS for k, term in enumerate(terms)}
_WORD = re.compile(r"[^\W\d_]+")


def _features(words: set[str]) -> set[str]:
    """Words of three letters or more, and the first four and five letters of longer ones."""
    found = {w for w in words if len(w) > 2}
    found.update([w[:5] + "-" for w in words if len(w) > 5])
    found.update([w[:4] + "-" for w in words if len(w) > 5])
    return found


@dataclass
class ToxicityModel:
    bias: float
    weights: dict[str, float]

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        weights, known = self.weights, self.weights.keys()
        totals = [self.bias + sum(weights[f] for f in _features(set(_WORD.findall((t or "").lower()))) & known) for t in texts]
        return 1 / (1 + np.exp(-np.clip(np.array(totals, dtype=float), -30, 30)))


# Features of the terms above. They always take part, so that the penalty can act on them.
_IDENTITY = _features(set(_SWAP))


def _telling(features: list[np.ndarray], vocabulary: dict[str, int], label: np.ndarray) -> list[str]:
    """Features whose log odds differ clearly between the labels, and those of identity terms."""
    sizes = [int((label == v).sum()) for v in (0, 1)]
    counts = [np.bincount(np.concatenate([np.zeros(0, dtype=np.int64), *[f for f, y in zip(features, label) if y == v]]), minlength=len(vocabulary)) + 0.5 for v in (0, 1)]
    n, t = counts
    odds = np.log(t / (sizes[1] + 1 - t)) - np.log(n / (sizes[0] + 1 - n))
    telling = np.abs(odds) >= LEAST_EVIDENCE * np.sqrt(1 / n + 1 / t)
    return sorted(f for f, k in vocabulary.items() if telling[k] or f in _IDENTITY)


def fit(rows: pd.DataFrame, steps: int = 300, ridge: float = 0.02, penalty: float = COUNTERFACTUAL_PENALTY) -> ToxicityModel:
    """A model from columns words (see ``distinct_words``) and label. Repeated word lists count once.

    Without both labels every score is the labels' mean, or 0.
    """
    rows = rows.drop_duplicates(["words", "label"])
    if rows["label"].nunique() < 2:
        mean = min(max(float(rows["label"].mean()) if len(rows) else 0.0, 0.001), 0.999)
        return ToxicityModel(float(np.log(mean / (1 - mean))), {})
    vocabulary: dict[str, int] = {f: k for k, f in enumerate(sorted(_IDENTITY))}

    def numbers(found: set[str]) -> np.ndarray:
        return np.array(sorted(vocabulary.setdefault(f, len(vocabulary)) for f in found), dtype=np.int32)

    features = [numbers(_features(set(w.split()))) for w in rows["words"]]
    swapped = [(k, numbers(_features({_SWAP.get(x, x) for x in w.split()}))) for k, w in enumerate(rows["words"]) if not _SWAP.keys().isdisjoint(w.split())]
    y = rows["label"].to_numpy(dtype=float)
    names = _telling(features, vocabulary, y)
    index = np.full(len(vocabulary), -1)
    index[[vocabulary[f] for f in names]] = np.arange(len(names))

    def table(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        column = index[np.concatenate([np.zeros(0, dtype=np.int64), *sets])]
        return row[column >= 0], column[column >= 0]

    def total(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(places, values, size).astype(float)  # whole numbers if there are no places

    row, column = table(features)
    more_row, more = table([np.setdiff1d(s, features[k]) for k, s in swapped])
    less_row, less = table([np.setdiff1d(features[k], s) for k, s in swapped])
    cost = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    w, bias, squares, bias_square = np.zeros(len(names)), 0.0, np.full(len(names), 1e-8), 1e-8
    for _ in range(steps):  # gradient steps with a rate per weight
        p = 1 / (1 + np.exp(-np.clip(total(row, w[column], len(y)) + bias, -30, 30)))
        error = (p - y) * cost
        slope = total(column, error[row], len(w)) + ridge * w / len(y)
        if swapped:
            change = total(more_row, w[more], len(swapped)) - total(less_row, w[less], len(swapped))
            change *= 2 * penalty / len(swapped)
            slope += total(more, change[more_row], len(w)) - total(less, change[less_row], len(w))
        squares += slope**2
        bias_square += error.sum() ** 2
        w -= 0.1 * slope / np.sqrt(squares)
        bias -= 0.1 * error.sum() / np.sqrt(bias_square)
    return ToxicityModel(float(bias), {f: float(v) for f, v in zip(names, w) if abs(v) > 1e-3})


def distinct_words(text: str | None) -> str:
    """What the model looks at: the words of a text in lower case, each once, joined by spaces."""
    return " ".join(sorted(set(_WORD.findall((text or "").lower()))))


def fit_on(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> ToxicityModel:
    """Fit on up to ``PER_CLASS`` labelled documents of each class outside the held-out fold; whole texts, of which the words travel."""

    @F.pandas_udf("string")
    def words_of(texts: pd.Series) -> pd.Series:
        return texts.map(distinct_words)

    rows = labelled_rows(docs, labels, "toxic", folds, held_out, PER_CLASS)
    words = rows.select("doc_id", words_of("text").alias("words"), "label").toPandas()
    return fit(words.sort_values(["doc_id", "label"]).reset_index(drop=True))


def scored(docs: DataFrame, model: ToxicityModel, output: str = "_toxicity") -> DataFrame:
    """``docs`` with the probability (double ``output``) that a whole text is toxic. A missing text counts as empty."""
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(broadcast.value.scores(texts.tolist()))

    return docs.withColumn(output, score(F.col("text").cast("string")))
