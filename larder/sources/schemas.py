"""Explicit schemas of the landed search pages and of the JSON text columns.

Bodies are decoded with ``from_json`` against these schemas rather than
inferred. The two nested recipe arrays are declared as strings in the page
schema so that their JSON text is kept whole for the bronze table, and are
decoded with the typed array schemas in the silver stage.
"""

from __future__ import annotations

from pyspark.sql import types as T

NUTRIENT_ENTRY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("amount", T.DecimalType(28, 10)),
])

RESULT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("cuisines", T.ArrayType(T.StringType())),
    T.StructField("diets", T.ArrayType(T.StringType())),
    T.StructField("nutrition", T.StructType([
        T.StructField("nutrients", T.ArrayType(NUTRIENT_ENTRY)),
    ])),
    T.StructField("analyzedInstructions", T.StringType()),
    T.StructField("extendedIngredients", T.StringType()),
])

PAGE = T.StructType([
    T.StructField("code", T.LongType()),
    T.StructField("results", T.ArrayType(RESULT)),
    T.StructField("offset", T.LongType()),
    T.StructField("number", T.LongType()),
    T.StructField("totalResults", T.LongType()),
])

# Only the page fields needed to classify an attempt and count its results.
PAGE_STATUS = T.StructType([
    T.StructField("code", T.LongType()),
    T.StructField("results", T.ArrayType(T.StructType([T.StructField("id", T.LongType())]))),
    T.StructField("totalResults", T.LongType()),
])

INSTRUCTION_GROUPS = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("steps", T.ArrayType(T.StructType([
        T.StructField("number", T.LongType()),
        T.StructField("step", T.StringType()),
    ]))),
]))

INGREDIENT_ENTRIES = T.ArrayType(T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("nameClean", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("unit", T.StringType()),
]))

# Any JSON array, elements kept as text; used to count elements.
ANY_ARRAY = T.ArrayType(T.StringType())

SEARCH_RESPONSES = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("cuisine", T.StringType()),
    T.StructField("diet", T.StringType()),
    T.StructField("offset", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

NUTRIENT_DECIMAL = T.DecimalType(28, 10)
SILVER_DECIMAL = T.DecimalType(20, 1)

BRONZE_RECIPES = T.StructType([
    T.StructField("recipe_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("cuisines", T.StringType()),
    T.StructField("diets", T.StringType()),
    *[T.StructField(c, NUTRIENT_DECIMAL) for c in (
        "calories_kcal", "protein_g", "fat_g", "carbs_g", "fiber_g", "sugar_g", "sodium_mg", "iron_mg")],
    T.StructField("instructions_raw", T.StringType()),
    T.StructField("extended_ingredients", T.StringType()),
    T.StructField("cuisine_filter", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])
