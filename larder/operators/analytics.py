"""Further analyses of the silver model: search, rankings, co-occurrence,
denormalized export, histograms and approximate dashboard figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.cooccurrence import cooccurrence
from larder.operators.gold import nutrient_means, recipe_region
from larder.rules import EXCLUDED_INGREDIENTS, NUTRIENTS


def recipe_search(
    silver_recipes: DataFrame,
    recipe_diets: DataFrame,
    dim_diets: DataFrame,
    recipe_cuisines: DataFrame,
    dim_cuisines: DataFrame,
    diet: str = "gluten free",
    region: str = "Mediterranean",
    min_protein_g: float = 20,
    max_carbs_g: float = 40,
) -> DataFrame:
    """Recipes of a diet and a region within protein and carbohydrate limits.

    The nutrient limits are pushed into the silver scan; the diet and region
    become semi-joins, so each recipe appears once.
    """
    in_diet = recipe_diets.join(dim_diets.where(F.col("diet_name") == diet), "diet_id").select("recipe_id")
    in_region = recipe_region(recipe_cuisines, dim_cuisines).where(F.col("region") == region).select("recipe_id")
    return (
        silver_recipes.where(
            (F.col("protein_g") >= F.lit(min_protein_g).cast("decimal(20,1)"))
            & (F.col("carbs_g") <= F.lit(max_carbs_g).cast("decimal(20,1)"))
        )
        .join(in_diet, "recipe_id", "left_semi")
        .join(in_region, "recipe_id", "left_semi")
        .select("recipe_id", "title", "protein_g", "carbs_g", "calories_kcal")
    )


def high_protein_by_diet(
    silver_recipes: DataFrame, recipe_diets: DataFrame, dim_diets: DataFrame, n: int = 5
) -> DataFrame:
    """The n highest-protein recipes of each diet (ties by recipe_id)."""
    linked = (
        recipe_diets.select("recipe_id", "diet_id")
        .join(dim_diets.select("diet_id", "diet_name"), "diet_id")
        .select("diet_name", "recipe_id")
        .dropDuplicates()
        .join(silver_recipes.where(F.col("protein_g").isNotNull()).select("recipe_id", "title", "protein_g"),
              "recipe_id")
    )
    w = Window.partitionBy("diet_name").orderBy(F.desc("protein_g"), F.asc("recipe_id"))
    return (
        linked.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= n)
        .select("diet_name", "rank", "recipe_id", "title", "protein_g")
    )


def avg_nutrients_by_diet(silver_recipes: DataFrame, recipe_diets: DataFrame, dim_diets: DataFrame) -> DataFrame:
    """Recipe count and exact mean of each nutrient per diet."""
    linked = (
        recipe_diets.select("recipe_id", "diet_id")
        .join(dim_diets.select("diet_id", "diet_name"), "diet_id")
        .select("diet_name", "recipe_id")
        .dropDuplicates()
        .join(silver_recipes.select("recipe_id", *NUTRIENTS), "recipe_id")
    )
    return nutrient_means(linked, ["diet_name"])


def avg_nutrients_by_cuisine(
    silver_recipes: DataFrame, recipe_cuisines: DataFrame, dim_cuisines: DataFrame
) -> DataFrame:
    """Recipe count and exact mean of each nutrient per cuisine, with its region."""
    linked = (
        recipe_cuisines.select("recipe_id", "cuisine_id")
        .join(dim_cuisines.select("cuisine_id", "cuisine_name", "region"), "cuisine_id")
        .select("cuisine_name", "region", "recipe_id")
        .dropDuplicates()
        .join(silver_recipes.select("recipe_id", *NUTRIENTS), "recipe_id")
    )
    means = nutrient_means(linked, ["cuisine_name", "region"])
    return means.select("cuisine_name", "region", "recipe_count", *[f"avg_{c}" for c in NUTRIENTS])


def cuisine_cooccurrence(recipe_cuisines: DataFrame, dim_cuisines: DataFrame) -> DataFrame:
    """Distinct recipes per unordered pair of different cuisine names."""
    links = recipe_cuisines.select("recipe_id", "cuisine_id").join(
        dim_cuisines.select("cuisine_id", "cuisine_name"), "cuisine_id"
    )
    pairs = cooccurrence(links, "recipe_id", "cuisine_name")
    return pairs.select(
        F.col("item_a").alias("cuisine_a"), F.col("item_b").alias("cuisine_b"), F.col("groups").alias("recipes")
    )


def ingredient_pairs(
    recipe_ingredients: DataFrame,
    dim_ingredients: DataFrame,
    n: int = 100,
    excluded: tuple[str, ...] = EXCLUDED_INGREDIENTS,
) -> DataFrame:
    """The n ingredient pairs found together in the most recipes."""
    links = recipe_ingredients.select("recipe_id", "ingredient_id").join(
        dim_ingredients.select("ingredient_id", "ingredient_name"), "ingredient_id"
    )
    if excluded:
        links = links.where(~F.col("ingredient_name").isin(list(excluded)))
    pairs = cooccurrence(links, "recipe_id", "ingredient_name").select(
        F.col("item_a").alias("name_a"), F.col("item_b").alias("name_b"), F.col("groups").alias("recipes")
    )
    # A global top-n: Spark keeps n rows per partition and merges them.
    top = pairs.orderBy(F.desc("recipes"), F.asc("name_a"), F.asc("name_b")).limit(n)
    w = Window.orderBy(F.desc("recipes"), F.asc("name_a"), F.asc("name_b"))
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "name_a", "name_b", "recipes")


def _sorted_names(links: DataFrame, name_col: str, out: str) -> DataFrame:
    return links.groupBy("recipe_id").agg(F.array_sort(F.collect_set(name_col)).alias(out))


def recipe_wide(
    silver_recipes: DataFrame,
    recipe_cuisines: DataFrame,
    dim_cuisines: DataFrame,
    recipe_diets: DataFrame,
    dim_diets: DataFrame,
    recipe_ingredients: DataFrame,
    dim_ingredients: DataFrame,
) -> DataFrame:
    """One denormalized row per silver recipe with sorted, distinct cuisine,
    region, diet and ingredient names (empty arrays when there are none)."""
    cuisines = recipe_cuisines.select("recipe_id", "cuisine_id").join(
        dim_cuisines.select("cuisine_id", "cuisine_name", "region"), "cuisine_id"
    )
    cuisine_lists = cuisines.groupBy("recipe_id").agg(
        F.array_sort(F.collect_set("cuisine_name")).alias("cuisines"),
        F.array_sort(F.collect_set("region")).alias("regions"),
    )
    diet_lists = _sorted_names(
        recipe_diets.select("recipe_id", "diet_id").join(dim_diets.select("diet_id", "diet_name"), "diet_id"),
        "diet_name", "diets",
    )
    ingredient_lists = _sorted_names(
        recipe_ingredients.select("recipe_id", "ingredient_id").join(
            dim_ingredients.select("ingredient_id", "ingredient_name"), "ingredient_id"),
        "ingredient_name", "ingredients",
    )
    empty = F.array().cast("array<string>")
    out = (
        silver_recipes.select("recipe_id", "title", "calories_kcal", "protein_g")
        .join(cuisine_lists, "recipe_id", "left")
        .join(diet_lists, "recipe_id", "left")
        .join(ingredient_lists, "recipe_id", "left")
    )
    return out.select(
        "recipe_id", "title", "calories_kcal", "protein_g",
        F.coalesce("cuisines", empty).alias("cuisines"),
        F.coalesce("regions", empty).alias("regions"),
        F.coalesce("diets", empty).alias("diets"),
        F.coalesce("ingredients", empty).alias("ingredients"),
        F.size(F.coalesce("ingredients", empty)).alias("n_ingredients"),
    )


def calorie_histogram_by_region(pairs: DataFrame, silver_recipes: DataFrame) -> DataFrame:
    """Distinct recipes per region and 100-kcal calorie bin."""
    cal = silver_recipes.where(F.col("calories_kcal").isNotNull()).select("recipe_id", "calories_kcal")
    return (
        pairs.join(cal, "recipe_id")
        .withColumn("bin_start", (F.floor(F.col("calories_kcal") / 100) * 100).cast("long"))
        .groupBy("region", "bin_start")
        .agg(F.count_distinct("recipe_id").alias("recipes"))
    )


def approx_distinct_ingredients_by_region(pairs: DataFrame, recipe_ingredients: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of the distinct ingredient ids used per region.

    Each task keeps one fixed-size sketch per region, so neither the hot
    ingredient nor a big region concentrates rows anywhere.
    """
    return (
        pairs.join(recipe_ingredients.select("recipe_id", "ingredient_id"), "recipe_id")
        .groupBy("region")
        .agg(F.approx_count_distinct("ingredient_id", 0.01).cast("long").alias("est_ingredients"))
    )


def approx_nutrient_quantiles_by_region(pairs: DataFrame, silver_recipes: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of each nutrient per region,
    from mergeable quantile summaries (rank error at most n / 10000)."""
    long = (
        pairs.join(silver_recipes.select("recipe_id", *NUTRIENTS), "recipe_id")
        .unpivot(["region", "recipe_id"], list(NUTRIENTS), "nutrient", "value")
        .where(F.col("value").isNotNull())
        .withColumn("value", F.col("value").cast("double"))
    )
    q = F.percentile_approx("value", [0.5, 0.9], 10000)
    return (
        long.groupBy("region", "nutrient")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select("region", "nutrient", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_top_ingredients(
    recipe_ingredients: DataFrame, dim_ingredients: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Ingredients holding at least ``min_share`` of all links, with counts.

    Counts are combined map-side per ingredient, so they are exact at the cost
    of one small shuffle; the share test needs the total, one scalar count.
    """
    total = recipe_ingredients.count()
    counts = recipe_ingredients.groupBy("ingredient_id").agg(F.count("*").alias("links"))
    heavy = counts.where(F.col("links") >= F.lit(total * min_share))
    names = dim_ingredients.groupBy("ingredient_id").agg(F.min("ingredient_name").alias("ingredient_name"))
    return heavy.join(names, "ingredient_id", "left").select(
        "ingredient_id", "ingredient_name", F.col("links").cast("long").alias("est_links")
    )


def recipes_without_region(
    silver_recipes: DataFrame, recipe_cuisines: DataFrame, dim_cuisines: DataFrame
) -> DataFrame:
    """Silver recipes with no region pair, and whether they have any cuisine link."""
    pairs = recipe_region(recipe_cuisines, dim_cuisines).select("recipe_id")
    without = silver_recipes.select("recipe_id", "title").join(pairs, "recipe_id", "left_anti")
    # Two semi/anti joins instead of a distinct over all links.
    linked = without.join(recipe_cuisines.select("recipe_id"), "recipe_id", "left_semi").withColumn(
        "has_cuisine", F.lit(True))
    unlinked = without.join(recipe_cuisines.select("recipe_id"), "recipe_id", "left_anti").withColumn(
        "has_cuisine", F.lit(False))
    return linked.unionByName(unlinked)


PANTRY = ("salt", "olive oil", "garlic", "onion", "butter", "water", "sugar", "all purpose flour", "egg", "black pepper", "milk", "lemon juice")


def recipes_from_pantry(
    silver_recipes: DataFrame, recipe_ingredients: DataFrame, dim_ingredients: DataFrame,
    pantry: tuple[str, ...] = PANTRY, max_missing: int = 2,
) -> DataFrame:
    """Recipes that lack at most ``max_missing`` ingredients of a pantry, and which.

    Ingredients are counted first, which combines before the shuffle; names are
    gathered only for the recipes that stay, so no list is longer than the limit.
    """
    names = dim_ingredients.select("ingredient_id", "ingredient_name", (~F.col("ingredient_name").isin(*pantry)).alias("lacking"))
    used = recipe_ingredients.select("recipe_id", "ingredient_id").join(names, "ingredient_id").select("recipe_id", "ingredient_name", "lacking").distinct()
    counts = used.groupBy("recipe_id").agg(F.count("*").cast("int").alias("n_ingredients"), F.count_if("lacking").alias("n_missing"))
    fitting = counts.where(F.col("n_missing") <= max_missing)
    lists = used.where("lacking").join(fitting.where("n_missing > 0").select("recipe_id"), "recipe_id", "left_semi").groupBy("recipe_id").agg(
        F.sort_array(F.collect_list("ingredient_name")).alias("missing"))
    return silver_recipes.select("recipe_id", "title").join(fitting, "recipe_id").join(lists, "recipe_id", "left").select(
        "recipe_id", "title", "n_ingredients", F.coalesce("missing", F.array().cast("array<string>")).alias("missing"))


def unit_usage(recipe_ingredients: DataFrame) -> DataFrame:
    """Links, distinct recipes and non-null amounts per normalized unit."""
    return recipe_ingredients.groupBy("unit").agg(
        F.count("*").alias("links"),
        F.count_distinct("recipe_id").alias("recipes"),
        F.count("amount").alias("amounts"),
    )


# Reference SQL (DuckDB) for the analyses with one exact answer.

RECIPE_SEARCH_SQL = """
SELECT s.recipe_id, s.title, s.protein_g, s.carbs_g, s.calories_kcal
FROM silver_recipes s
WHERE s.protein_g >= 20 AND s.carbs_g <= 40
  AND s.recipe_id IN (SELECT rd.recipe_id FROM recipe_diets rd JOIN dim_diets d ON d.diet_id = rd.diet_id
                      WHERE d.diet_name = 'gluten free')
  AND s.recipe_id IN (SELECT rc.recipe_id FROM recipe_cuisines rc JOIN dim_cuisines c ON c.cuisine_id = rc.cuisine_id
                      WHERE c.region = 'Mediterranean')
"""

HIGH_PROTEIN_BY_DIET_SQL = """
WITH linked AS (
  SELECT DISTINCT d.diet_name, s.recipe_id, s.title, s.protein_g
  FROM recipe_diets rd JOIN dim_diets d ON d.diet_id = rd.diet_id
  JOIN silver_recipes s ON s.recipe_id = rd.recipe_id
  WHERE s.protein_g IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY diet_name ORDER BY protein_g DESC, recipe_id) AS rank FROM linked
)
SELECT diet_name, CAST(rank AS BIGINT) AS rank, recipe_id, title, protein_g FROM ranked WHERE rank <= 5
"""


def _means_sql(keys: str, joined: str) -> str:
    from larder.operators.gold import mean_sql

    return (
        f"SELECT {keys}, count(DISTINCT recipe_id) AS recipe_count, "
        f"{', '.join(mean_sql(c) for c in NUTRIENTS)} FROM ({joined}) j GROUP BY {keys}"
    )


AVG_NUTRIENTS_BY_DIET_SQL = _means_sql(
    "diet_name",
    "SELECT DISTINCT d.diet_name, s.* FROM recipe_diets rd JOIN dim_diets d ON d.diet_id = rd.diet_id "
    "JOIN silver_recipes s ON s.recipe_id = rd.recipe_id",
)

AVG_NUTRIENTS_BY_CUISINE_SQL = _means_sql(
    "cuisine_name, region",
    "SELECT DISTINCT c.cuisine_name, c.region, s.* FROM recipe_cuisines rc "
    "JOIN dim_cuisines c ON c.cuisine_id = rc.cuisine_id JOIN silver_recipes s ON s.recipe_id = rc.recipe_id",
)

CUISINE_COOCCURRENCE_SQL = """
WITH l AS (SELECT DISTINCT rc.recipe_id, c.cuisine_name FROM recipe_cuisines rc
           JOIN dim_cuisines c ON c.cuisine_id = rc.cuisine_id)
SELECT a.cuisine_name AS cuisine_a, b.cuisine_name AS cuisine_b, count(DISTINCT a.recipe_id) AS recipes
FROM l a JOIN l b ON a.recipe_id = b.recipe_id AND a.cuisine_name COLLATE "binary" < b.cuisine_name COLLATE "binary"
GROUP BY 1, 2
"""

INGREDIENT_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT ri.recipe_id, d.ingredient_name AS name FROM recipe_ingredients ri
           JOIN dim_ingredients d ON d.ingredient_id = ri.ingredient_id WHERE d.ingredient_name NOT IN ('salt')),
p AS (SELECT a.name AS name_a, b.name AS name_b, count(DISTINCT a.recipe_id) AS recipes
      FROM l a JOIN l b ON a.recipe_id = b.recipe_id AND a.name COLLATE "binary" < b.name COLLATE "binary"
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY recipes DESC, name_a COLLATE "binary", name_b COLLATE "binary") AS rank
      FROM p)
SELECT CAST(rank AS BIGINT) AS rank, name_a, name_b, recipes FROM r WHERE rank <= 100
"""

RECIPE_WIDE_SQL = """
WITH c AS (SELECT rc.recipe_id,
                  list_sort(list_distinct(list(d.cuisine_name))) AS cuisines,
                  list_sort(list_distinct(list(d.region) FILTER (WHERE d.region IS NOT NULL))) AS regions
           FROM recipe_cuisines rc JOIN dim_cuisines d ON d.cuisine_id = rc.cuisine_id GROUP BY rc.recipe_id),
di AS (SELECT rd.recipe_id, list_sort(list_distinct(list(d.diet_name))) AS diets
       FROM recipe_diets rd JOIN dim_diets d ON d.diet_id = rd.diet_id GROUP BY rd.recipe_id),
i AS (SELECT ri.recipe_id, list_sort(list_distinct(list(d.ingredient_name))) AS ingredients
      FROM recipe_ingredients ri JOIN dim_ingredients d ON d.ingredient_id = ri.ingredient_id GROUP BY ri.recipe_id)
SELECT s.recipe_id, s.title, s.calories_kcal, s.protein_g,
       coalesce(c.cuisines, []) AS cuisines, coalesce(c.regions, []) AS regions,
       coalesce(di.diets, []) AS diets, coalesce(i.ingredients, []) AS ingredients,
       CAST(len(coalesce(i.ingredients, [])) AS INTEGER) AS n_ingredients
FROM silver_recipes s LEFT JOIN c ON c.recipe_id = s.recipe_id
LEFT JOIN di ON di.recipe_id = s.recipe_id LEFT JOIN i ON i.recipe_id = s.recipe_id
"""

CALORIE_HISTOGRAM_BY_REGION_SQL = """
WITH rr AS (SELECT DISTINCT rc.recipe_id, c.region FROM recipe_cuisines rc
            JOIN dim_cuisines c ON c.cuisine_id = rc.cuisine_id WHERE c.region IS NOT NULL)
SELECT rr.region, CAST(100 * floor(s.calories_kcal / 100) AS BIGINT) AS bin_start,
       count(DISTINCT s.recipe_id) AS recipes
FROM rr JOIN silver_recipes s ON s.recipe_id = rr.recipe_id
WHERE s.calories_kcal IS NOT NULL
GROUP BY 1, 2
"""

RECIPES_WITHOUT_REGION_SQL = """
SELECT s.recipe_id, s.title,
       EXISTS (SELECT 1 FROM recipe_cuisines rc WHERE rc.recipe_id = s.recipe_id) AS has_cuisine
FROM silver_recipes s
WHERE s.recipe_id NOT IN (SELECT rc.recipe_id FROM recipe_cuisines rc JOIN dim_cuisines c
                          ON c.cuisine_id = rc.cuisine_id WHERE c.region IS NOT NULL)
"""

UNIT_USAGE_SQL = """
SELECT unit, count(*) AS links, count(DISTINCT recipe_id) AS recipes, count(amount) AS amounts
FROM recipe_ingredients GROUP BY unit
"""

RECIPES_FROM_PANTRY_SQL = f"""
WITH used AS (
  SELECT DISTINCT recipe_id, ingredient_name, ingredient_name NOT IN ({", ".join(f"'{p}'" for p in PANTRY)}) AS lacking
  FROM recipe_ingredients JOIN dim_ingredients USING (ingredient_id)
)
SELECT recipe_id, title, CAST(count(*) AS INTEGER) AS n_ingredients,
       coalesce(list(ingredient_name ORDER BY ingredient_name COLLATE "binary") FILTER (WHERE lacking), []) AS missing
FROM used JOIN silver_recipes USING (recipe_id)
GROUP BY recipe_id, title HAVING count(*) FILTER (WHERE lacking) <= 2
"""
