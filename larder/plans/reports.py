"""Gold report queries over a folder of silver tables.

Each function takes a Spark session and the folder holding the tables as
``<name>.parquet`` and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import gold
from larder.sources.tables import Tables


def recipe_region(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return gold.recipe_region(t.recipe_cuisines, t.dim_cuisines)


def region_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return gold.region_totals(gold.recipe_region(t.recipe_cuisines, t.dim_cuisines))


def top_ingredients_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    pairs = gold.recipe_region(t.recipe_cuisines, t.dim_cuisines)
    return gold.top_ingredients_by_region(pairs, t.recipe_ingredients, t.dim_ingredients)


def ingredient_frequency_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    pairs = gold.recipe_region(t.recipe_cuisines, t.dim_cuisines)
    return gold.ingredient_frequency_by_region(pairs, t.recipe_ingredients, t.dim_ingredients)


def ingredient_list(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return gold.ingredient_list(t.recipe_ingredients, t.dim_ingredients)


def top_recipes_by_nutrient(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return gold.top_recipes_by_nutrient(t.silver_recipes, t.recipe_ingredients, t.dim_ingredients)


def diet_options_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    pairs = gold.recipe_region(t.recipe_cuisines, t.dim_cuisines)
    return gold.diet_options_by_region(pairs, t.recipe_diets, t.dim_diets)


def avg_nutrients_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    pairs = gold.recipe_region(t.recipe_cuisines, t.dim_cuisines)
    return gold.avg_nutrients_by_region(pairs, t.silver_recipes)
