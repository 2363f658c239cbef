"""Gold reports over the silver dimensional model.

All reports are region-, diet- or nutrient-level aggregates. The heavy input
is ``recipe_ingredients`` (the largest table, with one very common ingredient);
it is reduced to distinct (recipe, name) pairs, removing repeats map-side
before the first shuffle, and aggregated with map-side partial counts, so
neither a hot ingredient nor a heavily repeated recipe lands in one task. Rankings use
``row_number`` followed by a filter, which Spark turns into a per-partition
``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.cleaning import round_half_up
from larder.operators.ordering import running_total
from larder.rules import (
    EXCLUDED_INGREDIENTS,
    NUTRIENT_LABELS,
    NUTRIENTS,
    TOP_INGREDIENTS_PER_REGION,
    TOP_RECIPES_PER_NUTRIENT,
)


def percent_half_up(count, total) -> F.Column:
    """100 * count / total rounded half away from zero to two decimals, exact
    for non-negative integers: hundredths = (20000 * c + t) div (2 * t)."""
    c = F.col(count).cast("long") if isinstance(count, str) else count
    t = F.col(total).cast("long") if isinstance(total, str) else total
    q = F.call_function("div", F.lit(20000) * c + t, F.lit(2) * t)
    return (q.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")


def decimal_mean(col: str) -> F.Column:
    """Mean of the non-null values in exact decimals, rounded half away from
    zero to two decimals (null if none)."""
    return round_half_up(F.avg(F.col(col).cast("decimal(28,10)")), 2, 20)


def recipe_region(recipe_cuisines: DataFrame, dim_cuisines: DataFrame) -> DataFrame:
    """Distinct (recipe_id, region) pairs through the recipe's cuisines."""
    regions = dim_cuisines.where(F.col("region").isNotNull()).select("cuisine_id", "region")
    return (
        recipe_cuisines.select("recipe_id", "cuisine_id")
        .join(regions, "cuisine_id")
        .select("recipe_id", "region")
        .dropDuplicates(["recipe_id", "region"])
    )


def region_totals(pairs: DataFrame) -> DataFrame:
    """Distinct recipes per region over recipe_region pairs (the pairs are
    distinct, so a partial-aggregated count is exact)."""
    return pairs.groupBy("region").agg(F.count("*").alias("total_recipes"))


def recipe_ingredient_names(recipe_ingredients: DataFrame, dim_ingredients: DataFrame) -> DataFrame:
    """Distinct (recipe_id, ingredient_name) pairs of the known ingredients."""
    return (
        recipe_ingredients.select("recipe_id", "ingredient_id")
        .join(dim_ingredients.select("ingredient_id", "ingredient_name"), "ingredient_id")
        .select("recipe_id", "ingredient_name")
        .dropDuplicates(["recipe_id", "ingredient_name"])
    )


def ingredient_shares(
    pairs: DataFrame,
    recipe_ingredients: DataFrame,
    dim_ingredients: DataFrame,
    excluded: tuple[str, ...] = (),
) -> DataFrame:
    """Every (region, ingredient_name) with its recipe count, the region total
    and the share in percent."""
    names = recipe_ingredient_names(recipe_ingredients, dim_ingredients)
    if excluded:
        names = names.where(~F.col("ingredient_name").isin(list(excluded)))
    counts = (
        names.join(pairs, "recipe_id")
        .groupBy("region", "ingredient_name")
        .agg(F.count("*").alias("recipe_count"))
    )
    return counts.join(region_totals(pairs), "region").withColumn("frequency_pct", percent_half_up("recipe_count", "total_recipes"))


def top_ingredients_by_region(
    pairs: DataFrame,
    recipe_ingredients: DataFrame,
    dim_ingredients: DataFrame,
    n: int = TOP_INGREDIENTS_PER_REGION,
    excluded: tuple[str, ...] = EXCLUDED_INGREDIENTS,
) -> DataFrame:
    """The n most common ingredients per region, excluded names left out."""
    w = Window.partitionBy("region").orderBy(F.desc("recipe_count"), F.asc("ingredient_name"))
    freq = ingredient_shares(pairs, recipe_ingredients, dim_ingredients, tuple(excluded))
    return freq.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= n).select(
        "region", "rank", "ingredient_name",
        F.col("recipe_count").cast("long").alias("recipe_count"),
        F.col("total_recipes").cast("long").alias("total_recipes"),
        "frequency_pct",
    )


def ingredient_frequency_by_region(
    pairs: DataFrame, recipe_ingredients: DataFrame, dim_ingredients: DataFrame
) -> DataFrame:
    """The full ingredient share table per region, no exclusion or cutoff.

    All tasks sort a share of the table, whatever the number of regions."""
    freq = ingredient_shares(pairs, recipe_ingredients, dim_ingredients, ())
    ranked = running_total(freq, ["region"], [F.desc("recipe_count"), F.asc("ingredient_name")], F.lit(1), "rank")
    return ranked.select(
        "region", "ingredient_name",
        F.col("recipe_count").cast("long").alias("recipe_count"),
        F.col("total_recipes").cast("long").alias("total_recipes"),
        "frequency_pct", "rank",
    )


def ingredient_list(recipe_ingredients: DataFrame, dim_ingredients: DataFrame) -> DataFrame:
    """Per recipe, its ingredient names (one per link) sorted and joined with ', '."""
    return (
        recipe_ingredients.select("recipe_id", "ingredient_id")
        .join(dim_ingredients.select("ingredient_id", "ingredient_name"), "ingredient_id")
        .groupBy("recipe_id")
        .agg(F.array_join(F.sort_array(F.collect_list("ingredient_name")), ", ").alias("ingredients"))
    )


def top_recipes_by_nutrient(
    silver_recipes: DataFrame,
    recipe_ingredients: DataFrame,
    dim_ingredients: DataFrame,
    n: int = TOP_RECIPES_PER_NUTRIENT,
    labels: dict[str, str] = NUTRIENT_LABELS,
) -> DataFrame:
    """The n recipes with the highest value of each nutrient.

    One unpivot and one ranked window select at most ``8 * n`` winners; the
    wide text columns and ingredient lists are fetched for those winners only.
    """
    long = (
        silver_recipes.select("recipe_id", *labels)
        .unpivot("recipe_id", list(labels), "column", "nutrient_value")
        .where(F.col("nutrient_value").isNotNull())
    )
    label_map = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    w = Window.partitionBy("column").orderBy(F.desc("nutrient_value"), F.asc("recipe_id"))
    winners = (
        long.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= n)
        .select(label_map[F.col("column")].alias("nutrient"), "rank", "recipe_id", "nutrient_value")
    )
    # At most len(labels) * n rows: a proven bound, so broadcasting is safe.
    winners = F.broadcast(winners)
    ids = winners.select("recipe_id").distinct()
    texts = silver_recipes.select("recipe_id", "title", "instructions_text").join(F.broadcast(ids), "recipe_id")
    lists = ingredient_list(
        recipe_ingredients.join(F.broadcast(ids), "recipe_id", "left_semi"), dim_ingredients
    )
    return (
        winners.join(texts, "recipe_id", "left")
        .join(lists, "recipe_id", "left")
        .select(
            "nutrient", "rank", "recipe_id", "title",
            F.col("nutrient_value").cast("decimal(20,1)").alias("nutrient_value"),
            "ingredients", "instructions_text",
        )
    )


def diet_options_by_region(pairs: DataFrame, recipe_diets: DataFrame, dim_diets: DataFrame) -> DataFrame:
    """Distinct recipes per (diet, region), regions ranked within each diet."""
    diets = recipe_diets.select("recipe_id", "diet_id").join(dim_diets.select("diet_id", "diet_name"), "diet_id")
    counts = (
        diets.join(pairs, "recipe_id")
        .groupBy("diet_name", "region")
        .agg(F.count_distinct("recipe_id").alias("recipe_count"))
    )
    w = Window.partitionBy("diet_name").orderBy(F.desc("recipe_count"), F.asc("region"))
    return counts.select(
        "diet_name", F.row_number().over(w).cast("long").alias("rank"), "region",
        F.col("recipe_count").cast("long").alias("recipe_count"),
    )


def nutrient_means(joined: DataFrame, keys: list[str], nutrients=NUTRIENTS) -> DataFrame:
    """Recipe count and exact decimal means of each nutrient per key."""
    return joined.groupBy(*keys).agg(
        F.count_distinct("recipe_id").cast("long").alias("recipe_count"),
        *[decimal_mean(c).alias(f"avg_{c}") for c in nutrients],
    )


def avg_nutrients_by_region(pairs: DataFrame, silver_recipes: DataFrame) -> DataFrame:
    """Recipe count and mean of each nutrient per region."""
    joined = pairs.join(silver_recipes.select("recipe_id", *NUTRIENTS), "recipe_id")
    return nutrient_means(joined, ["region"])


REPORTS = (
    "top_ingredients_by_region",
    "top_recipes_by_nutrient",
    "diet_options_by_region",
    "avg_nutrients_by_region",
)


def gold_reports(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four gold reports from the silver tables (by table name)."""
    pairs = recipe_region(silver["recipe_cuisines"], silver["dim_cuisines"])
    return {
        "top_ingredients_by_region": top_ingredients_by_region(
            pairs, silver["recipe_ingredients"], silver["dim_ingredients"]),
        "top_recipes_by_nutrient": top_recipes_by_nutrient(
            silver["silver_recipes"], silver["recipe_ingredients"], silver["dim_ingredients"]),
        "diet_options_by_region": diet_options_by_region(pairs, silver["recipe_diets"], silver["dim_diets"]),
        "avg_nutrients_by_region": avg_nutrients_by_region(pairs, silver["silver_recipes"]),
    }


# Reference SQL (DuckDB, tables as views under their names) stating what each
# report returns; the tests compare the DataFrame results with these.

RECIPE_REGION_SQL = """
SELECT DISTINCT rc.recipe_id, dc.region
FROM recipe_cuisines rc JOIN dim_cuisines dc ON rc.cuisine_id = dc.cuisine_id
WHERE dc.region IS NOT NULL
"""

REGION_TOTALS_SQL = f"""
WITH rr AS ({RECIPE_REGION_SQL})
SELECT region, count(DISTINCT recipe_id) AS total_recipes FROM rr GROUP BY region
"""

_FREQUENCY_CTE = f"""
rr AS ({RECIPE_REGION_SQL}),
tot AS (SELECT region, count(DISTINCT recipe_id) AS total_recipes FROM rr GROUP BY region),
cnt AS (
  SELECT rr.region, di.ingredient_name, count(DISTINCT ri.recipe_id) AS recipe_count
  FROM rr JOIN recipe_ingredients ri ON ri.recipe_id = rr.recipe_id
  JOIN dim_ingredients di ON di.ingredient_id = ri.ingredient_id
  {{where}}
  GROUP BY rr.region, di.ingredient_name
),
ranked AS (
  SELECT cnt.region, cnt.ingredient_name, cnt.recipe_count, tot.total_recipes,
    CAST(CAST((20000 * cnt.recipe_count + tot.total_recipes) // (2 * tot.total_recipes) AS DECIMAL(20,0))
         * 0.01 AS DECIMAL(10,2)) AS frequency_pct,
    row_number() OVER (PARTITION BY cnt.region
                       ORDER BY cnt.recipe_count DESC, cnt.ingredient_name COLLATE "binary" ASC) AS rank
  FROM cnt JOIN tot ON cnt.region = tot.region
)
"""

TOP_INGREDIENTS_BY_REGION_SQL = (
    "WITH " + _FREQUENCY_CTE.replace("{where}", "WHERE di.ingredient_name NOT IN ('salt')")
    + """
SELECT region, CAST(rank AS BIGINT) AS rank, ingredient_name, recipe_count, total_recipes, frequency_pct
FROM ranked WHERE rank <= 5
"""
)

INGREDIENT_FREQUENCY_BY_REGION_SQL = (
    "WITH " + _FREQUENCY_CTE.replace("{where}", "")
    + """
SELECT region, ingredient_name, recipe_count, total_recipes, frequency_pct, CAST(rank AS BIGINT) AS rank
FROM ranked
"""
)

INGREDIENT_LIST_SQL = """
SELECT ri.recipe_id,
       string_agg(di.ingredient_name, ', ' ORDER BY di.ingredient_name COLLATE "binary") AS ingredients
FROM recipe_ingredients ri JOIN dim_ingredients di ON di.ingredient_id = ri.ingredient_id
GROUP BY ri.recipe_id
"""

TOP_RECIPES_BY_NUTRIENT_SQL = f"""
WITH long AS (
  {" UNION ALL ".join(
      f"SELECT '{label}' AS nutrient, recipe_id, {col} AS v FROM silver_recipes WHERE {col} IS NOT NULL"
      for col, label in NUTRIENT_LABELS.items())}
),
ranked AS (
  SELECT nutrient, recipe_id, v,
         row_number() OVER (PARTITION BY nutrient ORDER BY v DESC, recipe_id ASC) AS rank
  FROM long
),
lists AS ({INGREDIENT_LIST_SQL})
SELECT r.nutrient, CAST(r.rank AS BIGINT) AS rank, r.recipe_id, s.title,
       CAST(r.v AS DECIMAL(20,1)) AS nutrient_value, l.ingredients, s.instructions_text
FROM ranked r
JOIN (SELECT DISTINCT ON (recipe_id) recipe_id, title, instructions_text FROM silver_recipes) s
  ON s.recipe_id = r.recipe_id
LEFT JOIN lists l ON l.recipe_id = r.recipe_id
WHERE r.rank <= 5
"""

DIET_OPTIONS_BY_REGION_SQL = f"""
WITH rr AS ({RECIPE_REGION_SQL}),
cnt AS (
  SELECT dd.diet_name, rr.region, count(DISTINCT rr.recipe_id) AS recipe_count
  FROM rr JOIN recipe_diets rd ON rd.recipe_id = rr.recipe_id
  JOIN dim_diets dd ON dd.diet_id = rd.diet_id
  GROUP BY dd.diet_name, rr.region
)
SELECT diet_name,
       CAST(row_number() OVER (PARTITION BY diet_name ORDER BY recipe_count DESC, region COLLATE "binary")
            AS BIGINT) AS rank,
       region, recipe_count
FROM cnt
"""


def mean_sql(col: str) -> str:
    """Exact half-up mean of a one-decimal, non-negative column in DuckDB."""
    s10 = f"sum(CAST(round({col} * 10) AS HUGEINT))"
    n = f"count({col})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST((10 * 2 * {s10} + {n}) // (2 * {n}) AS DECIMAL(38,0))"
        f" * 0.01 AS DECIMAL(20,2)) END AS avg_{col}"
    )


AVG_NUTRIENTS_BY_REGION_SQL = f"""
WITH rr AS ({RECIPE_REGION_SQL})
SELECT rr.region, count(DISTINCT s.recipe_id) AS recipe_count,
       {", ".join(mean_sql(c) for c in NUTRIENTS)}
FROM rr JOIN silver_recipes s ON s.recipe_id = rr.recipe_id
GROUP BY rr.region
"""


GOLD_CREATE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS rows FROM ({sql}) r"
    for name, sql in (
        ("top_ingredients_by_region", TOP_INGREDIENTS_BY_REGION_SQL),
        ("top_recipes_by_nutrient", TOP_RECIPES_BY_NUTRIENT_SQL),
        ("diet_options_by_region", DIET_OPTIONS_BY_REGION_SQL),
        ("avg_nutrients_by_region", AVG_NUTRIENTS_BY_REGION_SQL),
    )
)

# A refresh into a warehouse that holds no reports yet creates all four.
GOLD_REFRESH_SQL = f"SELECT report, rows, 'created' AS action FROM ({GOLD_CREATE_SQL}) g"
