"""The bronze-to-silver jobs and the silver merge queries.

``silver_sync`` is the incremental job: read the bronze rows after the stored
mark, conform and validate them, merge dimensions, recipes and bridges,
publish all silver tables together, then advance the mark. It runs over a
``Warehouse``, whose unpublished tables fall back to a seed folder.

The ``(spark, folder)`` functions at the end compute single merge steps over a
folder of tables without writing anything.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.names import NameRules
from larder.operators import model, silver, versions
from larder.operators.ordering import running_total
from larder.plans.run_log import log_events
from larder.rules import SILVER_PIPELINE
from larder.sources.tables import Tables
from larder.sources.warehouse import Warehouse

SUMMARY_SCHEMA = "rows_read long, rows_valid long, rows_skipped long, recipes_upserted long, new_mark timestamp"


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _together(*steps: Callable[[], object]) -> list:
    """The results of steps that don't need each other. Small merges mostly wait for their jobs to start."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(step)) for step in steps]]


def _grown_dimension(wh: Warehouse, name: str, names: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """The dimension with every new name of ``names``; staged only if there is one."""
    dim = wh.read(name)
    if names.where(F.col(name_col).isNotNull()).join(dim.select(name_col), name_col, "left_anti").isEmpty():
        return dim
    return wh.stage(name, model.dim_upsert(dim, names, id_col, name_col))


def merge_increment(wh: Warehouse, increment: DataFrame, run_time: datetime, guard_versions: bool = False,
                    conformed: DataFrame | None = None) -> dict:
    """Conforms ``increment`` and merges it into the silver tables of ``wh``;
    stages (does not publish) every changed table. Returns the counts.

    With ``guard_versions`` a recipe is only replaced by a version that is
    later than the one it was built from (kept in ``silver_versions``), so
    increments may arrive in any order, as micro-batches of a stream do.
    Without it, ``conformed`` can give the increment's valid versions as already
    conformed, one per recipe and load time.
    """
    stats = silver.with_validation(increment).agg(
        F.count("*").alias("rows_read"),
        F.count_if(F.col("valid")).alias("rows_valid"),
        F.max("loaded_at").alias("new_mark"),
    ).first()
    versions = model.latest_valid_versions(increment) if conformed is None else model.latest_of(conformed, F.col("loaded_at"))
    if guard_versions:
        versions = versions.withColumn("version", model.version_order())
        stored = wh.read_optional("silver_versions")
        if stored is not None:
            versions = versions.join(stored.withColumnRenamed("version", "stored"), "recipe_id", "left").where(
                F.col("stored").isNull() | (F.col("version") > F.col("stored"))).drop("stored")
        versions = guarded = wh.scratch("latest_versions", versions)
    if conformed is None:
        versions = silver.conform(versions.drop("version"), NameRules.read(wh.read_optional("name_rules")), key="recipe_id")
    latest = wh.scratch("latest_conformed", versions)
    upserted = latest.count()
    if guard_versions:
        stored = wh.read_optional("silver_versions")
        new_versions = guarded.select("recipe_id", "version")
        if stored is not None:
            new_versions = stored.join(new_versions.select("recipe_id"), "recipe_id", "left_anti").unionByName(
                new_versions)
        wh.stage("silver_versions", new_versions)

    def add_invalid() -> None:
        # Invalid rows go to the insert-only quarantine once, however often the
        # increment is replayed.
        invalid = silver.quarantine(increment)
        old_q = wh.read_optional("quarantine")
        if old_q is not None:
            key = ["recipe_id", "batch_id", "loaded_at", "reason"]
            invalid = invalid.join(old_q.select(*key).distinct(), key, "left_anti")
        wh.stage_append("quarantine", invalid)

    touched = latest.select("recipe_id")

    def replace_links(name: str, links: DataFrame) -> None:
        wh.stage_merge(name, "recipe_id", touched, lambda old: model.bridge_replace(old, touched, links))

    def merge_cuisines() -> None:
        dim = wh.stage("dim_cuisines", model.dim_cuisines_seed(wh.read("dim_cuisines")))
        replace_links("recipe_cuisines", model.cuisine_bridge(latest, dim))

    def merge_diets() -> None:
        dim = _grown_dimension(wh, "dim_diets", model.new_diet_names(latest), "diet_id", "diet_name")
        replace_links("recipe_diets", model.diet_bridge(latest, dim))

    def merge_ingredients() -> None:
        dim = _grown_dimension(wh, "dim_ingredients", model.new_ingredient_names(latest), "ingredient_id", "ingredient_name")
        replace_links("recipe_ingredients", model.ingredient_bridge(latest, dim))

    def merge_recipes() -> None:
        wh.stage_merge("silver_recipes", "recipe_id", touched, lambda old: model.recipe_upsert(old, latest, run_time))

    _together(merge_ingredients, merge_diets, merge_cuisines, merge_recipes, add_invalid)
    return {
        "rows_read": int(stats["rows_read"]),
        "rows_valid": int(stats["rows_valid"]),
        "rows_skipped": int(stats["rows_read"]) - int(stats["rows_valid"]),
        "recipes_upserted": int(upserted),
        "new_mark": stats["new_mark"],
    }


def silver_sync_job(wh: Warehouse, run_time: datetime | None = None, upto: datetime | None = None,
                    pipeline: str = SILVER_PIPELINE, unread: DataFrame | None = None, conformed: DataFrame | None = None) -> dict:
    """One incremental run: rows after the mark (and at or before ``upto`` if
    given) are merged and published, then the mark moves to the greatest
    loaded_at read. A replay after a crash between the two publishes merges
    the same rows again and yields the same tables.

    Several runs in a row can share ``unread``, a copy of the bronze rows after
    the first mark, and their ``conformed`` versions, as ``merge_increment`` takes them."""
    run_time = run_time or _now()
    sync_state = wh.read("sync_state")
    mark = model.read_mark(sync_state, pipeline)

    def of_this_run(rows: DataFrame) -> DataFrame:
        rows = model.incremental_scan(rows, mark)
        return rows if upto is None else rows.where(F.col("loaded_at") <= F.lit(upto))

    increment = of_this_run(wh.read("bronze_recipes") if unread is None else unread)
    counts = merge_increment(wh, increment, run_time, conformed=None if conformed is None else of_this_run(conformed))
    log_events(wh, "transform", run_time, [
        ("batch", {"seen": counts["rows_read"], "written": counts["recipes_upserted"]}), ("skip", {"subject": "invalid rows", "seen": counts["rows_skipped"]})])
    wh.publish()
    # The mark moves only after the merge is visible.
    new_state = model.watermark_advance(sync_state, increment, pipeline)
    wh.stage("sync_state", new_state)
    wh.publish()
    counts["new_mark"] = model.read_mark(wh.read("sync_state"), pipeline)
    return counts


def summary_frame(spark: SparkSession, counts: dict) -> DataFrame:
    return spark.createDataFrame(
        [(counts["rows_read"], counts["rows_valid"], counts["rows_skipped"], counts["recipes_upserted"],
          counts["new_mark"])],
        SUMMARY_SCHEMA,
    )


def catch_up_rounds(wh: Warehouse, increment: DataFrame, n: int) -> Iterator[tuple[int, datetime, datetime]]:
    """Rows, first and last loaded_at of each round of a bounded catch-up.

    A round takes the remaining rows at or before the n-th smallest remaining
    loaded_at, so rows sharing a timestamp stay together. Rows are counted per
    timestamp and summed up once; each round then jumps to the first total that
    is n greater, which a filter on a sorted table finds. Only that row
    reaches Spark's driver.
    """
    per_time = increment.groupBy("loaded_at").agg(F.count("*").alias("rows")).withColumn("all", F.lit(1))
    totals = running_total(per_time, ["all"], ["loaded_at"], F.col("rows"), "total")
    totals = wh.scratch("catch-up", totals.select("loaded_at", "rows", "total").repartitionByRange("total").sortWithinPartitions("total"))
    end = F.struct("total", "loaded_at")
    done = 0
    while True:
        ahead = totals.where(F.col("total") > done)
        found = ahead.agg(F.min("loaded_at").alias("first"), F.min(F.when(F.col("total") >= done + n, end)).alias("full"), F.max(end).alias("last")).first()
        if found["first"] is None:
            return
        total, last = found["full"] or found["last"]
        yield total - done, found["first"], last
        done = total


def silver_catch_up_job(wh: Warehouse, n: int = 500, pipeline: str = SILVER_PIPELINE) -> list[tuple]:
    """Drains bronze in bounded rounds, merging and advancing the mark after
    each. Returns (round, rows, first_loaded_at, last_loaded_at) per round.

    Rows are cleaned once for all rounds, and kept in load order, so that a round
    reads only its own. A round never splits a load time, so one version per recipe
    and load time is enough."""
    mark = model.read_mark(wh.read("sync_state"), pipeline)

    def in_load_order(name: str, rows: DataFrame) -> DataFrame:
        return wh.scratch(name, rows.repartitionByRange("loaded_at").sortWithinPartitions("loaded_at"))

    increment = in_load_order("unread", model.incremental_scan(wh.read("bronze_recipes"), mark))
    versions = model.latest_valid_versions(increment, "loaded_at")
    conformed = in_load_order("conformed", silver.conform(versions, NameRules.read(wh.read_optional("name_rules"))))
    out = []
    for i, (rows, first, last) in enumerate(catch_up_rounds(wh, increment, n), start=1):
        silver_sync_job(wh, upto=last, pipeline=pipeline, unread=increment, conformed=conformed)
        out.append((i, rows, first, last))
    return out


def silver_rebuild_job(wh: Warehouse, run_time: datetime | None = None,
                       pipeline: str = SILVER_PIPELINE) -> DataFrame:
    """Rebuilds every silver table from all of bronze, ignoring the mark and
    the current silver content, and resets the mark to the greatest
    loaded_at. Keys are assigned afresh in name order."""
    spark = wh.spark
    run_time = run_time or _now()
    bronze = wh.read("bronze_recipes")
    latest = wh.scratch("rebuild_versions", model.latest_conformed(bronze, NameRules.read(wh.read_optional("name_rules"))))
    empty_dim = spark.createDataFrame([], "cuisine_id long, cuisine_name string, region string")
    dim_cuisines = wh.stage("dim_cuisines", model.dim_cuisines_seed(empty_dim))
    dim_diets = wh.stage("dim_diets", model.dim_upsert(
        spark.createDataFrame([], "diet_id long, diet_name string"), model.new_diet_names(latest),
        "diet_id", "diet_name"))
    dim_ingredients = wh.stage("dim_ingredients", model.dim_upsert(
        spark.createDataFrame([], "ingredient_id long, ingredient_name string"),
        model.new_ingredient_names(latest), "ingredient_id", "ingredient_name"))
    recipes = wh.stage("silver_recipes", model.conformed_recipe_rows(latest, run_time))
    wh.stage("recipe_cuisines", model.cuisine_bridge(latest, dim_cuisines))
    wh.stage("recipe_diets", model.diet_bridge(latest, dim_diets))
    wh.stage("recipe_ingredients", model.ingredient_bridge(latest, dim_ingredients))
    wh.publish()
    mark = bronze.agg(F.max("loaded_at")).first()[0]
    state = wh.read("sync_state").where(F.col("pipeline") != pipeline).select("pipeline", "last_loaded_at")
    if mark is not None:
        state = state.unionByName(spark.createDataFrame([(pipeline, mark)], "pipeline string, last_loaded_at timestamp"))
    wh.stage("sync_state", state)
    wh.publish()
    return recipes


# -- queries over a folder -------------------------------------------------------

def _increment(t: Tables) -> DataFrame:
    return model.incremental_scan(t.bronze_recipes, model.read_mark(t.sync_state))


def _latest(t: Tables) -> DataFrame:
    return model.latest_conformed(_increment(t), NameRules.read(t.name_rules))


def incremental_scan(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _increment(t).select("recipe_id", "batch_id", "loaded_at")


def watermark_advance(spark: SparkSession, folder: str) -> DataFrame:
    """The new sync state after a sync on a new warehouse seeded with
    ``folder``: the mark is saved only after the merge is published."""
    wh = Warehouse.fresh(spark, seed=folder, name="watermark")
    silver_sync_job(wh)
    return wh.read("sync_state")


def dim_cuisines_seed(spark: SparkSession, folder: str) -> DataFrame:
    return model.dim_cuisines_seed(Tables(spark, folder).dim_cuisines)


def dim_upsert(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    latest = _latest(t)
    return model.dim_upsert(t.dim_diets, model.new_diet_names(latest), "diet_id", "diet_name")


def ingredient_dim_upsert(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    latest = _latest(t)
    return model.dim_upsert(t.dim_ingredients, model.new_ingredient_names(latest), "ingredient_id", "ingredient_name")


def cuisine_bridge(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return model.cuisine_bridge(_latest(t), t.dim_cuisines)


def diet_bridge(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    latest = _latest(t)
    dims = model.dim_upsert(t.dim_diets, model.new_diet_names(latest), "diet_id", "diet_name")
    return model.diet_bridge(latest, dims)


def ingredient_bridge(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    latest = _latest(t)
    dims = model.dim_upsert(t.dim_ingredients, model.new_ingredient_names(latest), "ingredient_id", "ingredient_name")
    return model.ingredient_bridge(latest, dims)


def recipe_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The new silver recipe table after merging the increment into a new
    warehouse seeded with ``folder``; its bridges are replaced in the same
    publish."""
    wh = Warehouse.fresh(spark, seed=folder, name="recipe-upsert")
    increment = model.incremental_scan(wh.read("bronze_recipes"), model.read_mark(wh.read("sync_state")))
    merge_increment(wh, increment, _now())
    wh.publish()
    return wh.read("silver_recipes")


def bridge_replace(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    latest = _latest(t)
    return model.bridge_replace(t.recipe_cuisines, latest.select("recipe_id"), model.cuisine_bridge(latest, t.dim_cuisines))


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    names = ("bronze_recipes", "silver_recipes", "dim_cuisines", "dim_diets", "dim_ingredients",
             "recipe_cuisines", "recipe_diets", "recipe_ingredients")
    return model.integrity_audit({n: t.get(n) for n in names})


def recipe_history(spark: SparkSession, folder: str) -> DataFrame:
    return versions.recipe_history(Tables(spark, folder).bronze_recipes)


def silver_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return versions.silver_reconcile(t.bronze_recipes, t.silver_recipes, model.read_mark(t.sync_state))


def missed_by_mark(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return model.missed_by_mark(t.bronze_recipes, model.read_mark(t.sync_state), t.silver_recipes)


# -- jobs run on a new warehouse seeded from a folder ------------------------------

def silver_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the incremental job on a new warehouse seeded with ``folder``."""
    wh = Warehouse.fresh(spark, seed=folder, name="silver-sync")
    return summary_frame(spark, silver_sync_job(wh))


def silver_catch_up_batches(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.fresh(spark, seed=folder, name="silver-catch-up")
    rounds = silver_catch_up_job(wh, 500)
    return spark.createDataFrame(
        rounds, "round int, rows long, first_loaded_at timestamp, last_loaded_at timestamp")


def silver_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.fresh(spark, seed=folder, name="silver-rebuild")
    return silver_rebuild_job(wh).drop("updated_at")
