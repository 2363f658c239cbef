"""Silver stage: decode, clean, validate and conform bronze recipe rows.

Every operator here is row-local (no shuffle) except the reports that
aggregate. The nested JSON text of a bronze row is decoded once into typed
arrays and cleaned with array transforms inside the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.cleaning import (
    instructions_text as build_instructions_text,
    invalid_reason,
    normalize_tags,
    normalize_unit,
    rounded_nutrients,
)
from larder.functions.json_text import json_array
from larder.functions.names import NameRules, with_clean_names
from larder.functions.text import py_strip
from larder.rules import NUTRIENTS
from larder.sources.schemas import ANY_ARRAY, INGREDIENT_ENTRIES, INSTRUCTION_GROUPS


def decode_groups(col: str = "instructions_raw") -> F.Column:
    """Instruction groups of a JSON text column; null or malformed gives []."""
    return json_array(F.col(col), INSTRUCTION_GROUPS)


def decode_entries(col: str = "extended_ingredients") -> F.Column:
    """Ingredient entries of a JSON text column; null or malformed gives []."""
    return json_array(F.col(col), INGREDIENT_ENTRIES)


def json_decode(bronze: DataFrame) -> DataFrame:
    """Element counts of the two JSON columns per bronze row (a lone object
    counts as one element; null, malformed or non-array text as zero)."""
    return bronze.select(
        "recipe_id", "batch_id", "loaded_at",
        F.size(json_array(F.col("instructions_raw"), ANY_ARRAY)).alias("instruction_groups"),
        F.size(json_array(F.col("extended_ingredients"), ANY_ARRAY)).alias("ingredient_entries"),
    )


def tag_normalize(bronze: DataFrame) -> DataFrame:
    """Clean, ordered, distinct cuisine and diet tag arrays per bronze row."""
    return bronze.select(
        "recipe_id", "loaded_at",
        normalize_tags(F.col("cuisines"), lowercase=False).alias("cuisine_tags"),
        normalize_tags(F.col("diets"), lowercase=True).alias("diet_tags"),
    )


def ingredient_entries(bronze: DataFrame) -> DataFrame:
    """One row per decoded ingredient entry, with its position in the row."""
    return bronze.select(
        "recipe_id", "batch_id", "loaded_at",
        F.posexplode(decode_entries()).alias("pos", "entry"),
    ).select("recipe_id", "batch_id", "loaded_at", "pos", "entry.*")


def unit_normalize(bronze: DataFrame) -> DataFrame:
    """Each distinct raw unit spelling with its normalized unit and use count.

    Uses are counted first (combined map-side), then each distinct spelling is
    normalized once.
    """
    counts = ingredient_entries(bronze).groupBy(F.col("unit").alias("raw_unit")).agg(F.count("*").alias("uses"))
    return counts.select("raw_unit", normalize_unit(F.col("raw_unit")).alias("unit"), "uses")


def ingredient_name_clean(bronze: DataFrame, rules: NameRules) -> DataFrame:
    """Each distinct raw ingredient name of bronze with its entry count, the
    cleaned name and the reject reason (exactly one of the two is set)."""
    counts = ingredient_entries(bronze).groupBy(F.col("nameClean").alias("raw_name")).agg(
        F.count("*").alias("entries"),
        F.count_distinct("recipe_id").alias("recipes"),
    )
    return with_clean_names(counts, "raw_name", rules).select(
        "raw_name", "name", "reject_reason", "entries", "recipes"
    )


def reject_reason_summary(bronze: DataFrame, rules: NameRules, examples: int = 3) -> DataFrame:
    """Rejected raw names per reason: entries, distinct names and the first
    few names in binary order as examples."""
    names = ingredient_name_clean(bronze, rules).where(F.col("reject_reason").isNotNull())
    w = Window.partitionBy("reject_reason").orderBy(F.asc_nulls_first("raw_name"))
    first = names.withColumn("i", F.row_number().over(w)).where(F.col("i") <= examples)
    sample = first.groupBy("reject_reason").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "raw_name"))), lambda s: s["raw_name"]).alias("examples")
    )
    totals = names.groupBy("reject_reason").agg(
        F.sum("entries").alias("entries"), F.count("*").alias("distinct_names")
    )
    return totals.join(sample, "reject_reason").select("reject_reason", "entries", "distinct_names", "examples")


def ingredient_extract(bronze: DataFrame, rules: NameRules) -> DataFrame:
    """Per bronze row, the cleaned ingredient list: entries with a non-zero
    id, cleaned names, the first entry of each name with its amount and
    normalized unit, in array order."""
    return with_ingredients(bronze.select("recipe_id", "batch_id", "loaded_at", "extended_ingredients"), rules).drop("extended_ingredients")


def instructions_text(bronze: DataFrame) -> DataFrame:
    """The joined instruction steps per bronze row."""
    return bronze.select("recipe_id", "loaded_at", build_instructions_text(decode_groups()).alias("instructions_text"))


def nutrient_round(bronze: DataFrame) -> DataFrame:
    """The eight nutrients rounded half to even to one decimal."""
    return bronze.select("recipe_id", "loaded_at", *rounded_nutrients())


def with_validation(bronze: DataFrame) -> DataFrame:
    """Adds ``reason`` (null when valid) and ``valid``."""
    return bronze.withColumn("reason", invalid_reason(F.col("title"))).withColumn(
        "valid", F.col("reason").isNull()
    )


def validate_split(bronze: DataFrame) -> DataFrame:
    """Every bronze row marked valid or invalid with the reason."""
    return with_validation(bronze).select("recipe_id", "batch_id", "loaded_at", "valid", "reason")


def quarantine(bronze: DataFrame) -> DataFrame:
    """The invalid bronze rows with their reason, as stored in quarantine."""
    return with_validation(bronze).where(~F.col("valid")).drop("valid")


def quarantine_report(bronze: DataFrame) -> DataFrame:
    """Invalid rows and distinct recipes per (batch, reason)."""
    return (
        with_validation(bronze)
        .where(~F.col("valid"))
        .groupBy("batch_id", "reason")
        .agg(F.count("*").alias("rows"), F.count_distinct("recipe_id").alias("recipes"))
    )


def ingredient_lists(rows: DataFrame, key_cols: list[str], rules: NameRules) -> DataFrame:
    """Per key, the cleaned ingredient list (name, amount, unit) of its
    ``extended_ingredients`` in entry order.

    Entries without an id and rejected names drop out; of several entries with
    one cleaned name the first stays. Rows sharing a key must carry the same
    ingredient text. When ``rows`` is already hash-partitioned by the key (as
    latest versions are by recipe_id), only the step that finds first entries
    shuffles, and it spreads a very common name over all keys.
    """
    entries = rows.select(*key_cols, F.posexplode(decode_entries()).alias("pos", "e")).where("e.id <> 0")
    named = with_clean_names(entries.select(*key_cols, "pos", "e.*"), "nameClean", rules).where("name is not null")
    first = named.groupBy(*key_cols, "name").agg(
        F.min(F.struct("pos", "amount", normalize_unit(F.col("unit")).alias("unit"))).alias("e"))
    listed = F.sort_array(F.collect_list(F.struct("e.pos", "name", "e.amount", "e.unit")))
    return first.groupBy(*key_cols).agg(
        F.transform(listed, lambda x: F.struct(x["name"].alias("name"), x["amount"].alias("amount"), x["unit"].alias("unit"))).alias("ingredients"))


INGREDIENTS_TYPE = "array<struct<name:string,amount:double,unit:string>>"


def with_ingredients(rows: DataFrame, rules: NameRules, key: str | None = None) -> DataFrame:
    """``rows`` with the column ``ingredients``, [] where no entry is left.

    ``key`` names a column unique per row by which ``rows`` are already
    partitioned (recipe_id for latest versions). Without it, rows are keyed
    by recipe id and a digest of their ingredient text: copies share a key
    and a list, and their entries combine map-side before the shuffle.
    """
    keys = [key] if key else ["recipe_id", "__ingredients_key"]
    if not key:
        rows = rows.withColumn("__ingredients_key", F.sha2(F.coalesce("extended_ingredients", F.lit("")), 256))
    out = rows.join(ingredient_lists(rows, keys, rules), keys, "left")
    return out.withColumn("ingredients", F.coalesce("ingredients", F.array().cast(INGREDIENTS_TYPE))).drop("__ingredients_key")


def conform(bronze: DataFrame, rules: NameRules, keep: tuple[str, ...] = ("batch_id",), key: str | None = None) -> DataFrame:
    """Conformed form of every bronze row (valid or not), with ``reason``:
    stripped title, instructions text, rounded nutrients, tag arrays and the
    cleaned ingredient list. ``key`` as in ``with_ingredients``."""
    rows = with_validation(bronze)
    base = rows.select(
        "recipe_id", "loaded_at", *keep, "reason", "extended_ingredients",
        py_strip(F.coalesce(F.col("title"), F.lit(""))).alias("title"),
        build_instructions_text(decode_groups()).alias("instructions_text"),
        *rounded_nutrients(),
        normalize_tags(F.col("cuisines"), lowercase=False).alias("cuisine_tags"),
        normalize_tags(F.col("diets"), lowercase=True).alias("diet_tags"),
    )
    return with_ingredients(base, rules, key).drop("extended_ingredients")


SILVER_CONFORM_COLUMNS = (
    "recipe_id", "loaded_at", "title", "instructions_text", *NUTRIENTS,
    "cuisine_tags", "diet_tags", "ingredients",
)


def silver_conform(bronze: DataFrame, rules: NameRules) -> DataFrame:
    """The conformed recipe of every valid bronze row (repeats kept)."""
    return conform(bronze, rules).where(F.col("reason").isNull()).select(*SILVER_CONFORM_COLUMNS)


def unknown_cuisine_tags(bronze: DataFrame, dim_cuisines: DataFrame) -> DataFrame:
    """Cuisine tags of bronze rows that name no cuisine of the dimension."""
    tags = bronze.select("recipe_id", F.explode(normalize_tags(F.col("cuisines"), lowercase=False)).alias("tag"))
    known = dim_cuisines.select(F.col("cuisine_name").alias("tag"))
    return (
        tags.join(known, "tag", "left_anti")
        .groupBy("tag")
        .agg(F.count("*").alias("rows"), F.count_distinct("recipe_id").alias("recipes"))
    )


VERSION_COLUMNS = (
    "title", "cuisines", "diets", *NUTRIENTS, "instructions_raw", "extended_ingredients", "cuisine_filter",
)


def bronze_duplicate_report(bronze: DataFrame) -> DataFrame:
    """Recipe ids held more than once: rows, distinct versions (all columns
    but the lineage ones, nulls equal), first and last load time.

    The two JSON text columns enter the version key as SHA-256 digests, so
    the distinct count shuffles fixed-size keys instead of whole documents.
    """
    key = F.struct(*[
        F.sha2(F.col(c), 256).alias(c) if c in ("instructions_raw", "extended_ingredients") else F.col(c)
        for c in VERSION_COLUMNS
    ])
    return (
        bronze.groupBy("recipe_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(key).alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("rows") > 1)
    )
