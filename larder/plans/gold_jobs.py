"""Gold jobs: build or refresh the four reports from the current silver tables.

The region pairs are materialized once per run and shared by the three
regional reports. All four reports are staged and then published in one
catalog entry, so readers see either the previous set or the new one.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from larder.operators import gold
from larder.plans.run_log import log_events
from larder.rules import EXCLUDED_INGREDIENTS, TOP_INGREDIENTS_PER_REGION, TOP_RECIPES_PER_NUTRIENT
from larder.sources.tables import SILVER_TABLES
from larder.sources.warehouse import Warehouse

RESULT_SCHEMA = "report string, rows long"


@dataclass(frozen=True)
class ReportSettings:
    """Lengths of the top lists, and ingredients too common to report."""

    ingredients_per_region: int = TOP_INGREDIENTS_PER_REGION
    recipes_per_nutrient: int = TOP_RECIPES_PER_NUTRIENT
    excluded_ingredients: tuple[str, ...] = EXCLUDED_INGREDIENTS


def _build(wh: Warehouse, settings: ReportSettings) -> dict[str, int]:
    silver = {name: wh.read(name) for name in SILVER_TABLES}
    pairs = wh.scratch("recipe_region", gold.recipe_region(silver["recipe_cuisines"], silver["dim_cuisines"]))
    pairs.createOrReplaceTempView("recipe_region")
    reports = {
        "top_ingredients_by_region": gold.top_ingredients_by_region(
            pairs, silver["recipe_ingredients"], silver["dim_ingredients"],
            settings.ingredients_per_region, settings.excluded_ingredients),
        "top_recipes_by_nutrient": gold.top_recipes_by_nutrient(
            silver["silver_recipes"], silver["recipe_ingredients"], silver["dim_ingredients"],
            settings.recipes_per_nutrient),
        "diet_options_by_region": gold.diet_options_by_region(pairs, silver["recipe_diets"], silver["dim_diets"]),
        "avg_nutrients_by_region": gold.avg_nutrients_by_region(pairs, silver["silver_recipes"]),
    }
    return {name: wh.stage(name, df).count() for name, df in reports.items()}


def _log(wh: Warehouse, counts: dict[str, int], action: str, when: datetime) -> None:
    log_events(wh, "gold", when, [("refresh", {"subject": name, "written": n, "action": action}) for name, n in sorted(counts.items())])


def gold_create_job(wh: Warehouse, settings: ReportSettings = ReportSettings()) -> dict[str, int]:
    """Builds every report from scratch, replacing any existing copy."""
    counts = _build(wh, settings)
    _log(wh, counts, "created", datetime.now(timezone.utc))
    wh.publish()
    return counts


def gold_refresh_job(wh: Warehouse, settings: ReportSettings = ReportSettings()) -> tuple[dict[str, int], str]:
    """Creates all reports when any is missing, else recomputes each from
    the current silver tables; the new set becomes visible at once."""
    action = "refreshed" if all(wh.published(name) for name in gold.REPORTS) else "created"
    counts = _build(wh, settings)
    _log(wh, counts, action, datetime.now(timezone.utc))
    wh.publish()
    return counts, action


def gold_create(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the reports into a new warehouse seeded with ``folder``."""
    wh = Warehouse.fresh(spark, seed=folder, name="gold")
    counts = gold_create_job(wh)
    return spark.createDataFrame(sorted(counts.items()), RESULT_SCHEMA)


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the scheduled refresh on a new warehouse seeded with ``folder``."""
    wh = Warehouse.fresh(spark, seed=folder, name="gold")
    counts, action = gold_refresh_job(wh)
    return spark.createDataFrame([(k, v, action) for k, v in sorted(counts.items())],
                                 "report string, rows long, action string")
