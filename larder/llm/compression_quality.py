"""Quality scores from compression.

Two zstandard dictionaries are trained on good and on bad labelled texts. A
text that resembles good ones becomes smaller with the good dictionary. The
difference of the two sizes, divided by their sum, is turned into a
probability by a logistic curve, together with how well the text compresses at
all. The curve is fitted on labelled texts which the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.labelled import labelled_rows
from larder.llm.scratch import written

# Bounds of the labelled sample and of each dictionary.
PER_CLASS = 2000
DICTIONARY_BYTES = 112 << 10
# Of a text for the dictionaries, up to this many pieces of this size, spread over all of it, reach Spark's driver.
PIECES = 16
PIECE_BYTES = 512
SEGMENT_BYTES = 2048  # what the training takes over into a dictionary at a time
LEVEL = 3
GOOD = 0.7


@dataclass
class CompressionModel:
    good: bytes
    bad: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def __getstate__(self) -> tuple:
        return self.good, self.bad, self.weights

    def __setstate__(self, state: tuple) -> None:
        self.good, self.bad, self.weights = state

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        found = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            found.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
        return found

    def features(self, texts: Sequence[str | None]) -> np.ndarray:
        """Per whole text: 1, the normalised size difference, and the size per byte with the better dictionary."""
        good, bad = self._compressors
        rows = []
        for text in texts:
            raw = (text or "").encode("utf-8", "replace")
            g, b = len(good.compress(raw)), len(bad.compress(raw))
            rows.append((1.0, 10 * (b - g) / (b + g), min(g, b) / (len(raw) + 20)))
        return np.array(rows, dtype=float).reshape(-1, 3)

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.weights), -30, 30)))


def excerpt(text: str | None) -> bytes:
    """All of a short text, and equally spaced pieces of a long one."""
    raw = (text or "").encode("utf-8", "replace")
    if len(raw) <= PIECES * PIECE_BYTES:
        return raw
    return b"".join(raw[k : k + PIECE_BYTES] for k in np.linspace(0, len(raw) - PIECE_BYTES, PIECES).astype(int).tolist())


def dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=SEGMENT_BYTES, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(samples)[-DICTIONARY_BYTES:].ljust(8)


def calibrated(x: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float, float]:
    """Weights of the logistic curve from features to labels; row k stands for ``counts[k]`` documents.

    Without rows of both labels every score is the labels' mean, or 0.5.
    """
    if len(np.unique(labels)) < 2:
        mean = min(max(float(labels.mean()), 0.001), 0.999) if len(labels) else 0.5
        return float(np.log(mean / (1 - mean))), 0.0, 0.0
    counts, w, ridge = counts / counts.mean(), np.zeros(3), np.diag([1e-4, 1e-2, 1e-2])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (counts * (labels - p)) - ridge @ w)
    return tuple(float(v) for v in w)


def fit_on(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, per_class: int = PER_CLASS) -> CompressionModel:
    """Fit on up to ``per_class`` documents of each label outside the held-out fold.

    One half of them trains the dictionaries, the other the curve. Sizes for the
    curve are taken of whole texts, in Spark's tasks.
    """
    rows = written(labelled_rows(docs, labels, "quality", folds, held_out, per_class), "labelled-texts")
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))

    @F.pandas_udf("binary")
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([excerpt(t) for t in texts], dtype=object)

    build = rows.where(half == 0).select("doc_id", "label", cut("text").alias("excerpt")).toPandas().sort_values(["doc_id", "label"])
    good, bad = (dictionary([bytes(e) for e in build["excerpt"][build["label"] == value]]) for value in (1, 0))
    model = CompressionModel(good, bad)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.features(texts.tolist())), dtype=object)

    check = rows.where(half == 1).select("doc_id", "label", "weight", features("text").alias("features")).toPandas().sort_values(["doc_id", "label"])
    x = np.array(check["features"].tolist(), dtype=float).reshape(-1, 3)
    model.weights = calibrated(x, check["label"].to_numpy(dtype=float), check["weight"].to_numpy(dtype=float))
    return model


def scored(docs: DataFrame, model: CompressionModel, output: str = "_quality") -> DataFrame:
    """``docs`` with the probability (double ``output``) that a whole text is good. A missing text counts as empty."""
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(broadcast.value.scores(texts.tolist()))

    return docs.withColumn(output, score(F.col("text").cast("string")))


def keep_good(docs: DataFrame, model: CompressionModel, least: float = 0.5) -> DataFrame:
    """The documents that are likelier good than bad, with all their columns."""
    return scored(docs, model).where(F.col("_quality") >= least).drop("_quality")
