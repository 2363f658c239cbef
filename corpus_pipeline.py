"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import compression_quality, jaccard_groups, packing, quality_rules, substring_dedup
from larder.llm.scratch import written
from larder.sources.tables import read_table


def follow_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the base rules and the thresholds of their language and source."""
    return quality_rules.keep_good(docs)


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that compress like good ones. The model is fitted on labelled rows of the whole table."""
    model = compression_quality.fit_on(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return compression_quality.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_groups.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; a document that is nothing else goes."""
    cut = substring_dedup.without_repeats(docs).where("_n_words = 0 or _n_removed < _n_words")
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", F.when(F.col("_n_removed") > 0, length).otherwise(F.col("n_chars"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", follow_quality_rules),
    ("quality classifier", classify_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        if number:
            docs = written(docs, "stage")
        docs = stage(spark, docs, sf_dir)
    return docs
