"""Bronze stage: landed search pages to flat, first-seen recipe rows.

A landed body is parsed once with an explicit schema; the two nested recipe
arrays are kept as JSON text. Copies of a landed attempt are identical, so
operators either project to narrow columns before removing copies, or use
order-insensitive aggregates for which copies make no difference; page bodies
themselves are never shuffled to remove copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.json_text import json_object
from larder.operators.crawl import PAGE_KEY, UNKNOWN_AXIS_RANK, axis_rank
from larder.rules import DEFAULT_GRID, NUTRIENT_API_NAMES, SearchGrid
from larder.sources.schemas import NUTRIENT_DECIMAL, PAGE


def results(search_responses: DataFrame) -> DataFrame:
    """One row per result element of every status-200 attempt whose body
    parses and holds a results array, with its 0-based position. Copies of
    an attempt are not removed here."""
    parsed = search_responses.where(F.col("http_status") == 200).select(
        "attempt_id", *PAGE_KEY, "attempt", "fetched_at", json_object(F.col("body"), PAGE).alias("p"))
    return parsed.select(
        "attempt_id", *PAGE_KEY, "attempt", "fetched_at", F.col("p.code").alias("code"),
        F.posexplode(F.col("p.results")).alias("position", "r"),
    ).withColumn("position", F.col("position").cast("int"))


def page_scan(search_responses: DataFrame) -> DataFrame:
    """(attempt, position) -> axis, offset and recipe id, copies once."""
    return (
        results(search_responses)
        .select("attempt_id", "position", "batch_id", "cuisine", "diet", "offset",
                F.col("r.id").alias("recipe_id"))
        .dropDuplicates(["attempt_id", "position"])
    )


def nutrient_columns(result: str = "r") -> list[F.Column]:
    """The eight bronze nutrient columns of a result struct: the amount of the
    first entry whose name matches ignoring case (even a null amount)."""
    entries = F.col(f"{result}.nutrition.nutrients")
    cols = []
    def named(key: str):
        return lambda n: F.lower(n["name"]) == key

    for col, api_name in NUTRIENT_API_NAMES.items():
        match = F.filter(entries, named(api_name.lower()))
        cols.append(F.get(match, 0)["amount"].cast(NUTRIENT_DECIMAL).alias(col))
    return cols


def nutrient_lookup(search_responses: DataFrame) -> DataFrame:
    return (
        results(search_responses)
        .select("attempt_id", "position", F.col("r.id").alias("recipe_id"), *nutrient_columns())
        .dropDuplicates(["attempt_id", "position"])
    )


def _joined_tags(col: F.Column) -> F.Column:
    return F.when(F.size(col) > 0, F.array_join(col, ", "))


def _has_elements(col: F.Column) -> F.Column:
    return F.coalesce(F.json_array_length(col) > 0, F.lit(False))


def bronze_flatten(search_responses: DataFrame) -> DataFrame:
    return (
        results(search_responses)
        .select(
            "attempt_id", "position", F.col("r.id").alias("recipe_id"), F.col("r.title").alias("title"),
            _joined_tags(F.col("r.cuisines")).alias("cuisines"),
            _joined_tags(F.col("r.diets")).alias("diets"),
            _has_elements(F.col("r.analyzedInstructions")).alias("has_instructions"),
            _has_elements(F.col("r.extendedIngredients")).alias("has_ingredients"),
            F.col("cuisine").alias("cuisine_filter"),
        )
        .dropDuplicates(["attempt_id", "position"])
    )


def bronze_columns() -> list[F.Column]:
    """The bronze columns of a result row (before the load stamp): the two
    nested arrays stay JSON text, a missing one stored as '[]'."""
    return [
        F.col("r.id").alias("recipe_id"),
        F.col("r.title").alias("title"),
        _joined_tags(F.col("r.cuisines")).alias("cuisines"),
        _joined_tags(F.col("r.diets")).alias("diets"),
        *nutrient_columns(),
        F.coalesce(F.col("r.analyzedInstructions"), F.lit("[]")).alias("instructions_raw"),
        F.coalesce(F.col("r.extendedIngredients"), F.lit("[]")).alias("extended_ingredients"),
        F.col("cuisine").alias("cuisine_filter"),
        F.col("diet").alias("diet_filter"),
        F.col("batch_id"),
        F.col("fetched_at").alias("extracted_at"),
    ]


def sighting_order(grid: SearchGrid = DEFAULT_GRID) -> F.Column:
    """Crawl order of a sighting: batch, axis rank, offset, position, attempt."""
    rank = F.coalesce(axis_rank(F.col("cuisine"), F.col("diet"), grid), F.lit(UNKNOWN_AXIS_RANK))
    return F.struct(F.col("batch_id"), rank.alias("axis_rank"), F.col("offset"), F.col("position"),
                    F.col("attempt_id"))


def final_status(search_responses: DataFrame) -> DataFrame:
    """Status of the final (highest-numbered) attempt of every page."""
    narrow = search_responses.select(*PAGE_KEY, "attempt", "http_status")
    return narrow.groupBy(*PAGE_KEY).agg(F.max_by("http_status", "attempt").alias("final_status"))


def join_pages(rows: DataFrame, pages: DataFrame, keys=PAGE_KEY, how: str = "inner") -> DataFrame:
    """Joins on ``keys`` (the page key by default) with nulls equal to nulls."""
    p = pages.select(*[F.col(k).alias(f"_p_{k}") for k in keys],
                     *[c for c in pages.columns if c not in keys])
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(p[f"_p_{k}"])
        cond = c if cond is None else cond & c
    return rows.join(p, cond, how).drop(*[f"_p_{k}" for k in keys])


def first_seen_dedup(search_responses: DataFrame) -> DataFrame:
    """First sighting of each recipe id in crawl order, over pages whose final
    attempt has status 200, with the number of sightings."""
    scan = page_scan(search_responses).where(F.col("recipe_id").isNotNull())
    good = final_status(search_responses).where(F.col("final_status") == 200).drop("final_status")
    sightings = join_pages(scan, good)
    first = sightings.groupBy("recipe_id").agg(
        F.min(F.struct(sighting_order().alias("o"), F.col("cuisine").alias("cuisine_filter"))).alias("f"),
        F.count("*").alias("sightings"),
    )
    return first.select(
        "recipe_id", F.col("f.o.attempt_id").alias("attempt_id"), F.col("f.o.position").alias("position"),
        F.col("f.o.batch_id").alias("batch_id"), F.col("f.cuisine_filter").alias("cuisine_filter"),
        F.col("sightings").cast("long").alias("sightings"),
    )


def bronze_append(first_seen: DataFrame, bronze: DataFrame) -> DataFrame:
    """First-seen recipes whose id bronze does not hold yet."""
    return first_seen.join(bronze.select("recipe_id"), "recipe_id", "left_anti")
