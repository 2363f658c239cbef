"""Analysis queries over a folder of silver tables, as (spark, folder) functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import analytics
from larder.operators.gold import recipe_region
from larder.sources.tables import Tables


def recipe_search(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.recipe_search(t.silver_recipes, t.recipe_diets, t.dim_diets, t.recipe_cuisines, t.dim_cuisines)


def high_protein_by_diet(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.high_protein_by_diet(t.silver_recipes, t.recipe_diets, t.dim_diets)


def avg_nutrients_by_diet(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.avg_nutrients_by_diet(t.silver_recipes, t.recipe_diets, t.dim_diets)


def avg_nutrients_by_cuisine(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.avg_nutrients_by_cuisine(t.silver_recipes, t.recipe_cuisines, t.dim_cuisines)


def cuisine_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.cuisine_cooccurrence(t.recipe_cuisines, t.dim_cuisines)


def ingredient_pairs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.ingredient_pairs(t.recipe_ingredients, t.dim_ingredients)


def recipe_wide(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.recipe_wide(
        t.silver_recipes, t.recipe_cuisines, t.dim_cuisines, t.recipe_diets, t.dim_diets,
        t.recipe_ingredients, t.dim_ingredients,
    )


def calorie_histogram_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.calorie_histogram_by_region(recipe_region(t.recipe_cuisines, t.dim_cuisines), t.silver_recipes)


def approx_distinct_ingredients_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    pairs = recipe_region(t.recipe_cuisines, t.dim_cuisines)
    return analytics.approx_distinct_ingredients_by_region(pairs, t.recipe_ingredients)


def approx_nutrient_quantiles_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    pairs = recipe_region(t.recipe_cuisines, t.dim_cuisines)
    return analytics.approx_nutrient_quantiles_by_region(pairs, t.silver_recipes)


def approx_top_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.approx_top_ingredients(t.recipe_ingredients, t.dim_ingredients)


def recipes_without_region(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.recipes_without_region(t.silver_recipes, t.recipe_cuisines, t.dim_cuisines)


def unit_usage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.unit_usage(t.recipe_ingredients)


def recipes_from_pantry(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.recipes_from_pantry(t.silver_recipes, t.recipe_ingredients, t.dim_ingredients)
