"""Bounded samples of labelled documents for fitting small models on Spark's driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, per_class: int) -> DataFrame:
    """Up to ``per_class`` texts of each label (0 and 1) outside the held-out fold, as columns text, label and weight.

    The weight is how many labelled documents of the whole table a row stands for,
    so that the labels keep their shares however many rows were left out.

    Rows are taken in the order of a hash of their id, so the sample does not
    depend on file order. Texts are whole, so callers reduce them in Spark's tasks
    to what their model needs. Of rows that share an id one is taken.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1) & (fold(F.col("doc_id"), folds) != held_out)).distinct()
    totals = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    order = [F.xxhash64("doc_id"), "doc_id", "label"]
    chosen = None
    for value in (0, 1):
        part = usable.where(F.col("label") == value).orderBy(*order).limit(per_class).withColumn("weight", F.lit(max(totals.get(value, 0) / per_class, 1.0)))
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"), F.first("weight").alias("weight"))
