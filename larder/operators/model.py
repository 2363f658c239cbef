"""Silver dimensional model: read mark, latest versions, dimension upserts,
bridges, the type-1 recipe upsert and integrity checks.

Plain Parquet has no MERGE, so every merge is expressed as "old rows not
touched by the increment, plus the new rows" (an anti-join and a union) and
written as a new table version. All merges are idempotent: replaying the same
increment produces the same tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.names import NameRules
from larder.operators.silver import VERSION_COLUMNS, conform, with_validation
from larder.rules import CUISINE_REGION, NUTRIENTS, SILVER_PIPELINE
from larder.sources.schemas import SILVER_DECIMAL
from larder.sources.tables import bounded_broadcast
from larder.sources.warehouse import shared_dir

# A dimension of this size or less is broadcast to the joins that use it.
DIMENSION_BROADCAST_ROWS = 250_000

SILVER_RECIPE_COLUMNS = ("recipe_id", "title", "instructions_text", *NUTRIENTS, "updated_at")


# -- read mark -----------------------------------------------------------------

def read_mark(sync_state: DataFrame, pipeline: str = SILVER_PIPELINE) -> datetime | None:
    """The stored read mark of ``pipeline`` (None when there is no row)."""
    row = sync_state.where(F.col("pipeline") == pipeline).agg(F.max("last_loaded_at")).first()
    return row[0] if row else None


def incremental_scan(bronze: DataFrame, mark: datetime | None) -> DataFrame:
    """Bronze rows landed strictly after the mark (all rows without a mark).

    The mark is a literal, so the filter reaches the Parquet scan.
    """
    if mark is None:
        return bronze
    return bronze.where(F.col("loaded_at") > F.lit(mark))


def watermark_advance(
    sync_state: DataFrame, increment: DataFrame, pipeline: str = SILVER_PIPELINE
) -> DataFrame:
    """The new sync state: the greatest loaded_at read for ``pipeline`` (the
    old mark when nothing was read); other pipelines unchanged."""
    spark = sync_state.sparkSession
    old = read_mark(sync_state, pipeline)
    newest = increment.agg(F.max("loaded_at")).first()[0]
    mark = newest if newest is not None else old
    others = sync_state.where(F.col("pipeline") != pipeline).select("pipeline", "last_loaded_at")
    if mark is None:
        return others
    row = spark.createDataFrame([(pipeline, mark)], "pipeline string, last_loaded_at timestamp")
    return others.unionByName(row)


# -- versions ------------------------------------------------------------------

def version_order() -> F.Column:
    """Order of bronze versions of one recipe: later loaded_at, then greater
    batch_id, then later extracted_at; remaining ties (same load, different
    content) are broken by the content columns, nulls lowest."""
    return F.struct("loaded_at", "batch_id", "extracted_at", *VERSION_COLUMNS)


def latest_of(versions: DataFrame, order: F.Column, *also: str) -> DataFrame:
    """Per recipe (and value of the columns ``also``), the row that is last in ``order``."""
    return versions.groupBy("recipe_id", *also).agg(F.max_by(F.struct(*versions.columns), order).alias("v")).select("v.*")


def latest_valid_versions(increment: DataFrame, *also: str) -> DataFrame:
    """Per recipe (and value of the columns ``also``), its latest valid bronze row of the increment.

    ``max_by`` is combined map-side, so replayed copies of a recipe collapse
    before the shuffle and a recipe with very many rows never concentrates
    them in one task.
    """
    valid = with_validation(increment).where(F.col("valid")).drop("valid", "reason")
    return latest_of(valid, version_order(), *also)


def latest_conformed(increment: DataFrame, rules: NameRules) -> DataFrame:
    """The conformed latest valid version of each recipe of the increment.

    The versions come out of an aggregate on recipe_id, so the ingredient
    cleaning keyed by recipe_id reuses that partitioning."""
    return conform(latest_valid_versions(increment), rules, key="recipe_id")


# -- dimensions ----------------------------------------------------------------

def dim_cuisines_seed(dim_cuisines: DataFrame, regions: dict = CUISINE_REGION) -> DataFrame:
    """Existing rows unchanged plus each missing cuisine of ``regions`` with
    ids max + 1, + 2, ... in the map's order."""
    spark = dim_cuisines.sparkSession
    existing = dim_cuisines.select("cuisine_id", "cuisine_name", "region")
    # Which seed names exist: at most len(regions) rows come back.
    seed = spark.createDataFrame([(n,) for n in regions], "cuisine_name string")
    present = {r[0] for r in seed.join(existing, "cuisine_name", "left_semi").collect()}
    top = existing.agg(F.max("cuisine_id")).first()[0] or 0
    added = [(name, region) for name, region in regions.items() if name not in present]
    rows = [(int(top) + i + 1, name, region) for i, (name, region) in enumerate(added)]
    new = spark.createDataFrame(rows, "cuisine_id long, cuisine_name string, region string")
    return existing.unionByName(new)


def dense_index(df: DataFrame, order_col: str, start: int) -> DataFrame:
    """Numbers the rows of ``df`` by ``order_col`` (start, start + 1, ...)
    without moving them to one task: a distributed sort, per-partition counts
    (one small row per partition) and per-partition offsets."""
    shared_dir(df.sparkSession)
    ordered = df.orderBy(order_col).withColumn("__pid", F.spark_partition_id()).withColumn(
        "__mid", F.monotonically_increasing_id()
    )
    # A reliable checkpoint fixes the partitioning and numbering that the
    # offsets refer to, even when executors are lost and tasks rerun.
    ordered = ordered.checkpoint(eager=True)
    counts = sorted((r["__pid"], r["n"]) for r in ordered.groupBy("__pid").agg(F.count("*").alias("n")).collect())
    offsets, total = {}, start
    for pid, n in counts:
        offsets[pid] = total
        total += n
    if not offsets:
        return ordered.drop("__pid", "__mid").withColumn("__index", F.lit(None).cast("long"))
    offset_map = F.create_map(*[F.lit(x) for kv in offsets.items() for x in kv])
    within = F.col("__mid") - (F.col("__pid").cast("long") * F.lit(1 << 33))
    return ordered.withColumn("__index", (offset_map[F.col("__pid")] + within).cast("long")).drop("__pid", "__mid")


def dim_upsert(dim: DataFrame, names: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Existing dimension rows unchanged plus each new name of ``names`` (one
    string column) with id = max existing id + its rank in binary name order.
    Existing keys never change and names are never removed."""
    existing = dim.select(id_col, name_col)
    new = (
        names.select(F.col(names.columns[0]).alias(name_col))
        .where(F.col(name_col).isNotNull())
        .distinct()
        .join(existing.select(name_col), name_col, "left_anti")
    )
    top = existing.agg(F.max(id_col)).first()[0] or 0
    indexed = dense_index(new, name_col, int(top) + 1)
    return existing.unionByName(indexed.select(F.col("__index").alias(id_col), name_col))


def new_diet_names(latest: DataFrame) -> DataFrame:
    return latest.select(F.explode("diet_tags").alias("diet_name"))


def new_ingredient_names(latest: DataFrame) -> DataFrame:
    return latest.select(F.explode("ingredients.name").alias("ingredient_name"))


# -- bridges -------------------------------------------------------------------

def cuisine_bridge(latest: DataFrame, dim_cuisines: DataFrame) -> DataFrame:
    """(recipe, cuisine) links for cuisine tags naming a known cuisine."""
    dim = bounded_broadcast(dim_cuisines.select("cuisine_id", F.col("cuisine_name").alias("tag")),
                            DIMENSION_BROADCAST_ROWS)
    return (
        latest.select("recipe_id", F.explode("cuisine_tags").alias("tag"))
        .join(dim, "tag")
        .select("recipe_id", "cuisine_id")
        .distinct()
    )


def diet_bridge(latest: DataFrame, dim_diets: DataFrame) -> DataFrame:
    """(recipe, diet) links over the open diet vocabulary."""
    dim = bounded_broadcast(dim_diets.select("diet_id", F.col("diet_name").alias("tag")), DIMENSION_BROADCAST_ROWS)
    return (
        latest.select("recipe_id", F.explode("diet_tags").alias("tag"))
        .join(dim, "tag")
        .select("recipe_id", "diet_id")
        .distinct()
    )


def ingredient_bridge(latest: DataFrame, dim_ingredients: DataFrame) -> DataFrame:
    """(recipe, ingredient) links with the amount and normalized unit of the
    first entry of each cleaned name."""
    entries = latest.select("recipe_id", F.explode("ingredients").alias("i")).select(
        "recipe_id", F.col("i.name").alias("ingredient_name"), F.col("i.amount").alias("amount"),
        F.col("i.unit").alias("unit"),
    )
    return entries.join(dim_ingredients.select("ingredient_id", "ingredient_name"), "ingredient_name").select(
        "recipe_id", "ingredient_id", F.col("amount").cast(T.DoubleType()).alias("amount"), "unit"
    )


def bridge_replace(bridge: DataFrame, touched: DataFrame, links: DataFrame) -> DataFrame:
    """Every link of a touched recipe replaced by its new links; links of
    untouched recipes (orphans included) kept as they are."""
    kept = bridge.join(touched.select("recipe_id"), "recipe_id", "left_anti")
    return kept.unionByName(links.select(*bridge.columns)).dropDuplicates()


# -- recipes -------------------------------------------------------------------

def conformed_recipe_rows(latest: DataFrame, updated_at: datetime | None) -> DataFrame:
    """Silver recipe rows of conformed versions; ``updated_at`` is the run's
    single time."""
    stamp = F.lit(updated_at).cast("timestamp") if updated_at is not None else F.lit(None).cast("timestamp")
    return latest.select(
        "recipe_id", "title", "instructions_text",
        *[F.col(c).cast(SILVER_DECIMAL).alias(c) for c in NUTRIENTS],
        stamp.alias("updated_at"),
    )


def recipe_upsert(silver: DataFrame, latest: DataFrame, updated_at: datetime) -> DataFrame:
    """Type-1 upsert: touched recipes take every column of their new version
    (nulls too) and the run time; the others keep their row."""
    rows = conformed_recipe_rows(latest, updated_at)
    kept = silver.select(*SILVER_RECIPE_COLUMNS).join(rows.select("recipe_id"), "recipe_id", "left_anti")
    return kept.unionByName(rows)


# -- checks --------------------------------------------------------------------

def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the declared keys, unique names, not-null columns and
    foreign keys, one row per (table, rule, column), zeros included."""
    checks: list[DataFrame] = []

    def primary_key(table, cols):
        # Rows whose key occurs more than once, plus every row with a null key part.
        has_null = F.lit(False)
        for c in cols:
            has_null = has_null | F.col(c).isNull()
        grouped = tables[table].groupBy(*cols).agg(F.count("*").alias("n"))
        v = grouped.agg(F.coalesce(F.sum(F.when(has_null | (F.col("n") > 1), F.col("n")).otherwise(0)),
                                   F.lit(0)).alias("violations"))
        checks.append(v.select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
                               F.lit(",".join(cols)).alias("column_name"), "violations"))

    def unique(table, col):
        df = tables[table].where(F.col(col).isNotNull())
        v = df.groupBy(col).agg(F.count("*").alias("n")).where(F.col("n") > 1).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
        checks.append(v.select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
                               F.lit(col).alias("column_name"), "violations"))

    def not_null(table, col):
        v = tables[table].agg(F.count_if(F.col(col).isNull()).alias("violations"))
        checks.append(v.select(F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"),
                               F.lit(col).alias("column_name"), "violations"))

    def foreign_key(table, col, target, target_col):
        ref = tables[target].select(F.col(target_col).alias(col)).distinct()
        v = tables[table].join(ref, col, "left_anti").agg(F.count("*").alias("violations"))
        checks.append(v.select(F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"),
                               F.lit(col).alias("column_name"), "violations"))

    primary_key("bronze_recipes", ["recipe_id"])
    primary_key("silver_recipes", ["recipe_id"])
    for dim, idc, namec in (("dim_cuisines", "cuisine_id", "cuisine_name"), ("dim_diets", "diet_id", "diet_name"),
                            ("dim_ingredients", "ingredient_id", "ingredient_name")):
        primary_key(dim, [idc])
        unique(dim, namec)
        not_null(dim, namec)
    for bridge, dim, idc in (("recipe_cuisines", "dim_cuisines", "cuisine_id"),
                             ("recipe_diets", "dim_diets", "diet_id"),
                             ("recipe_ingredients", "dim_ingredients", "ingredient_id")):
        primary_key(bridge, ["recipe_id", idc])
        foreign_key(bridge, "recipe_id", "silver_recipes", "recipe_id")
        foreign_key(bridge, idc, dim, idc)
    not_null("silver_recipes", "title")
    not_null("bronze_recipes", "batch_id")
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("table_name", "rule", "column_name", F.col("violations").cast("long").alias("violations"))


def missed_by_mark(bronze: DataFrame, mark: datetime | None, silver: DataFrame) -> DataFrame:
    """Bronze rows at or before the mark for recipes silver lacks, per
    (recipe, batch, loaded_at), valid only if every copy is valid."""
    if mark is None:
        early = bronze.where(F.lit(False))
    else:
        early = bronze.where(F.col("loaded_at") <= F.lit(mark))
    return (
        with_validation(early)
        .join(silver.select("recipe_id"), "recipe_id", "left_anti")
        .groupBy("recipe_id", "batch_id", "loaded_at")
        .agg(F.bool_and("valid").alias("valid"))
    )
