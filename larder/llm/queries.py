"""Corpus queries over a folder of tables: documents, pages and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    compression_quality, fingerprints, html_text, jaccard_groups, manifest, merge_dropout, packing, quality_rules, simhash_groups, substring_dedup, token_files, toxicity,
    whitening,
)
from larder.llm.labelled import fold
from larder.llm.scratch import written
from larder.sources.tables import read_table


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page and its length in characters."""
    texts = html_text.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of every document, and whether rules and group thresholds keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    measures = written(quality_rules.measured(docs).drop("text"), "rule-measures")
    return quality_rules.judged(measures).select("doc_id", "_rules.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good. A quarter of the ids stays out of the fit."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = compression_quality.fit_on(docs, labels, folds=4, held_out=2)
    rows = compression_quality.scored(docs.select("doc_id", "text"), model)
    return rows.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), F.col("_quality").alias("score"), (F.col("_quality") >= compression_quality.GOOD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic. A third of the ids stays out of the fit."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit_on(docs, labels, folds=3, held_out=1)
    rows = toxicity.scored(docs.select("doc_id", "text"), model)
    return rows.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), F.col("_toxicity").alias("score"), (F.col("_toxicity") >= toxicity.TOXIC).cast("int").alias("predicted"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of each document's ids, as read back from new token files."""
    files = token_files.write_token_files(read_table(spark, folder, "documents"))
    tokens = token_files.read_token_files(spark, files)
    return tokens.select("doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, compared with an edited copy and with the next document."""
    return fingerprints.compare_neighbours(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a checksum of the rest."""
    rows = substring_dedup.without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\x0c\r", " " * 5), " "), "")
    return rows.select(
        "doc_id", F.col("_n_words").alias("n_words"), F.col("_n_removed").alias("n_removed"),
        F.sha2(F.array_join(words, " ").cast("binary"), 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document: at least 85 of 100 four-word shingles in common, directly or through others."""
    groups = jaccard_groups.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A varied segmentation of every document, and whether it decodes to the text."""
    rows = merge_dropout.segmented(read_table(spark, folder, "documents"))
    return rows.select("doc_id", F.size("ids").cast("bigint").alias("n_pieces"), "ids", "lossless")


def documents_alike_by_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document's four-word shingles, and its group: at most four bits apart, directly or through others."""
    return simhash_groups.similar_groups(read_table(spark, folder, "documents"), shingle_words=4, radius=4)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's leaf in a hash tree over all of them, checked after a third of the ids had their text lower-cased."""
    docs = read_table(spark, folder, "documents")
    text = F.col("text").cast("string")
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.translate(text, manifest.UPPER, manifest.LOWER)).otherwise(text)
    leaves = [manifest.leaf_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), t) for t in (text, tampered)]
    return manifest.manifest(docs, *leaves)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in the four directions in which embeddings vary most, scaled to unit variance."""
    table = read_table(spark, folder, "embeddings")
    model = whitening.fit(table)
    rows = whitening.whitened(table.select("vec_id", "embedding"), model).where("_white is not null")
    share = F.lit([float(v / model.total_variance) for v in model.variances] or None).cast("array<double>")
    return rows.select("vec_id", "_white.deviation", F.posexplode("_white.values").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        share[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
