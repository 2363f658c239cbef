"""Silver stage queries over a folder of tables, as (spark, folder) functions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from larder.functions.names import NameRules
from larder.operators import silver
from larder.plans.run_log import log_events
from larder.sources.tables import Tables
from larder.sources.warehouse import Warehouse


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    return silver.json_decode(Tables(spark, folder).bronze_recipes)


def tag_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return silver.tag_normalize(Tables(spark, folder).bronze_recipes)


def unit_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return silver.unit_normalize(Tables(spark, folder).bronze_recipes)


def ingredient_name_clean(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return silver.ingredient_name_clean(t.bronze_recipes, NameRules.read(t.name_rules))


def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return silver.reject_reason_summary(t.bronze_recipes, NameRules.read(t.name_rules))


def ingredient_extract(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return silver.ingredient_extract(t.bronze_recipes, NameRules.read(t.name_rules))


def instructions_text(spark: SparkSession, folder: str) -> DataFrame:
    return silver.instructions_text(Tables(spark, folder).bronze_recipes)


def nutrient_round(spark: SparkSession, folder: str) -> DataFrame:
    return silver.nutrient_round(Tables(spark, folder).bronze_recipes)


def validate_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze row marked valid or not. The invalid rows go to the
    quarantine table of a new warehouse, and their count to its job log."""
    bronze = Tables(spark, folder).bronze_recipes
    wh = Warehouse.fresh(spark, seed=folder, name="validate")
    invalid = wh.stage_append("quarantine", silver.quarantine(bronze))
    n = invalid.count()
    log_events(wh, "transform", datetime.now(timezone.utc), [("skip", {"subject": "invalid rows", "seen": n})])
    wh.publish()
    return silver.validate_split(bronze)


def silver_conform(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return silver.silver_conform(t.bronze_recipes, NameRules.read(t.name_rules))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    return silver.quarantine_report(Tables(spark, folder).bronze_recipes)


def unknown_cuisine_tags(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return silver.unknown_cuisine_tags(t.bronze_recipes, t.dim_cuisines)


def bronze_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return silver.bronze_duplicate_report(Tables(spark, folder).bronze_recipes)
