"""The resumable bronze ingest and the crawl queries.

``bronze_ingest_job`` turns landed search responses into new bronze rows:

1. reduce landed attempts to one outcome per page (narrow rows only);
2. count a page when no page of its batch failed before it in crawl order;
3. skip axes already recorded complete;
4. keep the first sighting of every recipe id in crawl order and drop ids
   bronze already holds (bronze is insert-only, so a rerun adds nothing);
5. append the new rows, record newly completed axes with their new-row
   counts and write the batch ledger.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import bronze, crawl
from larder.plans.run_log import log_events
from larder.rules import DEFAULT_GRID, SearchGrid
from larder.sources.tables import Tables
from larder.sources.warehouse import Warehouse

BRONZE_INGEST_COLUMNS = (
    "recipe_id", "title", "cuisines", "diets", "calories_kcal", "protein_g", "fat_g", "carbs_g", "fiber_g",
    "sugar_g", "sodium_mg", "iron_mg", "cuisine_filter", "batch_id",
)
BRONZE_COLUMNS = (
    "recipe_id", "title", "cuisines", "diets", "calories_kcal", "protein_g", "fat_g", "carbs_g", "fiber_g",
    "sugar_g", "sodium_mg", "iron_mg", "instructions_raw", "extended_ingredients", "cuisine_filter",
    "batch_id", "extracted_at", "loaded_at",
)


def counted_pages(outcomes: DataFrame, completed_axes: DataFrame | None, grid: SearchGrid = DEFAULT_GRID) -> DataFrame:
    """Pages whose results are ingested: no page of the batch failed before
    them in crawl order, and their axis is not yet complete."""
    pages = crawl.with_counted(outcomes, grid).where("counted").drop("counted")
    if completed_axes is not None:
        done = completed_axes.select(F.col("cuisine").alias("c_done"), F.col("diet").alias("d_done")).distinct()
        cond = (crawl.stored_axis("cuisine") == F.col("c_done")) & (crawl.stored_axis("diet") == F.col("d_done"))
        pages = pages.join(done, cond, "left_anti")
    return pages


def ingest_frames(search_responses: DataFrame, bronze_recipes: DataFrame,
                  completed_axes: DataFrame | None, attempt_rows: DataFrame | None = None,
                  grid: SearchGrid = DEFAULT_GRID) -> dict[str, DataFrame]:
    """The new bronze rows (first sightings absent from bronze) and the
    frames the bookkeeping needs. Nothing is written; ``attempt_rows`` may
    pass the narrow attempt rows already materialized."""
    if attempt_rows is None:
        attempt_rows = crawl.attempts(search_responses)
    outcomes = crawl.page_outcomes(attempt_rows)
    pages = counted_pages(outcomes, completed_axes, grid)
    final = pages.select(*crawl.PAGE_KEY, F.col("final_attempt").alias("attempt"))
    rows = bronze.join_pages(bronze.results(search_responses), final, (*crawl.PAGE_KEY, "attempt"))
    # The first sighting per id; min() is combined map-side, so copies and
    # repeated sightings of a recipe collapse before the shuffle.
    keyed = rows.where(F.col("r.id").isNotNull()).select(
        F.col("r.id").alias("recipe_id"),
        F.struct(bronze.sighting_order(grid).alias("o"), F.struct(*bronze.bronze_columns()).alias("row")).alias("s"),
    )
    first = keyed.groupBy("recipe_id").agg(F.min("s").alias("s")).select(
        "s.row.*", F.col("s.o.axis_rank").alias("axis_rank"))
    new = first.join(bronze_recipes.select("recipe_id"), "recipe_id", "left_anti")
    # Results without an id, counted on the narrow page rows.
    dropped = pages.agg(F.coalesce(F.sum("without_id"), F.lit(0)).alias("n"))
    return {"outcomes": outcomes, "pages": pages, "new": new, "dropped": dropped}


def completed_axes_update(pages: DataFrame, new_rows: DataFrame, completed_axes: DataFrame | None,
                          grid: SearchGrid = DEFAULT_GRID) -> DataFrame:
    """Axes completed by the counted pages (a page under a full page, or every
    offset full), not recorded before, with the count of new rows first seen
    on them."""
    n_offsets = grid.max_offset // grid.page_size + 1
    per_axis = pages.groupBy("batch_id", "cuisine", "diet").agg(
        F.max(F.col("results") < grid.page_size).alias("short"),
        F.count_distinct(F.when(F.col("results") == grid.page_size, F.col("offset"))).alias("full"),
        F.max("final_fetched_at").alias("completed_at"),
    ).where(F.col("short") | (F.col("full") == n_offsets))
    axes = per_axis.groupBy("cuisine", "diet").agg(F.max("completed_at").alias("completed_at"))
    written = new_rows.groupBy(F.col("cuisine_filter").alias("cuisine"), F.col("diet_filter").alias("diet")).agg(
        F.count("*").alias("rows_written"))
    cond = axes["cuisine"].eqNullSafe(written["cuisine"]) & axes["diet"].eqNullSafe(written["diet"])
    out = axes.join(written, cond, "left").select(
        crawl.stored_axis_of(axes["cuisine"]).alias("cuisine"), crawl.stored_axis_of(axes["diet"]).alias("diet"),
        "completed_at", F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"))
    if completed_axes is not None:
        out = out.join(completed_axes.select("cuisine", "diet").distinct(), ["cuisine", "diet"], "left_anti")
    return out


def ledger_rows(outcomes: DataFrame, attempt_rows: DataFrame, new_rows: DataFrame | None,
                running: bool = False) -> DataFrame:
    """One ledger row per batch of the landed attempts: start and finish
    time, pages, ok pages, status and rows written. With ``running`` the
    start rows of a run in progress (status 'running', no finish)."""
    times = attempt_rows.groupBy("batch_id").agg(
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    pages = outcomes.groupBy("batch_id").agg(
        F.count("*").alias("pages"), F.count_if(F.col("outcome") == "ok").alias("pages_ok"))
    out = times.join(pages, "batch_id", "left")
    if running:
        return out.select("batch_id", F.col("first_fetch").alias("started_at"),
                          F.lit(None).cast("timestamp").alias("finished_at"), F.lit("running").alias("status"),
                          F.lit(None).cast("long").alias("rows_written"))
    written = new_rows.groupBy("batch_id").agg(F.count("*").alias("rows_written"))
    status = F.when(F.col("pages_ok") < F.col("pages"), F.lit("quota_stopped")).otherwise(F.lit("success"))
    return out.join(written, "batch_id", "left").select(
        "batch_id", "first_fetch", "last_fetch", F.col("pages").cast("long").alias("pages"),
        F.col("pages_ok").cast("long").alias("pages_ok"), status.alias("status"),
        F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"))


def _replace_batches(ledger: DataFrame | None, rows: DataFrame) -> DataFrame:
    rows = rows.select("batch_id", "started_at", "finished_at", "status", "rows_written")
    if ledger is None:
        return rows
    return ledger.select(*rows.columns).join(rows.select("batch_id"), "batch_id", "left_anti").unionByName(rows)


def _open_batches(ledger: DataFrame | None, start: DataFrame) -> DataFrame:
    """The start rows of batches that no earlier run finished."""
    if ledger is None:
        return start
    finished = ledger.where(F.col("finished_at").isNotNull() & (F.col("status") != "failed"))
    return start.join(finished.select("batch_id"), "batch_id", "left_anti")


def bronze_ingest_job(wh: Warehouse, search_responses: DataFrame, run_time: datetime | None = None,
                      grid: SearchGrid = DEFAULT_GRID) -> dict:
    """Ingests landed responses into the warehouse's bronze table. Returns
    the appended rows (read back) and the counts; safe to rerun.

    ``grid`` holds the cuisines and diets searched, in crawl order. If the run
    raises, nothing of it is published and its open batches end as 'failed'.
    """
    run_time = run_time or datetime.now(timezone.utc)
    # Bodies are parsed once for the narrow attempt rows, which every
    # bookkeeping step reads, and once more for the results of counted pages.
    att = wh.scratch("attempts", crawl.attempts(search_responses))
    frames = ingest_frames(search_responses, wh.read("bronze_recipes"), wh.read_optional("completed_axes"), att, grid)
    # Start rows first: a batch in progress shows as running without a finish.
    ledger = wh.read_optional("pipeline_batches")
    opened = wh.scratch("opened", _open_batches(ledger, ledger_rows(frames["outcomes"], att, None, running=True)))
    wh.stage("pipeline_batches", _replace_batches(ledger, opened))
    wh.publish()
    try:
        return _append_new(wh, frames, att, run_time, grid)
    except Exception:
        wh.discard()
        failed = opened.withColumn("status", F.lit("failed")).withColumn("finished_at", F.lit(run_time).cast("timestamp"))
        wh.stage("pipeline_batches", _replace_batches(wh.read("pipeline_batches"), failed))
        wh.publish()
        raise


def _append_new(wh: Warehouse, frames: dict[str, DataFrame], att: DataFrame, run_time: datetime, grid: SearchGrid) -> dict:
    """Publishes the new rows together with the axes, the ledger and the log."""
    new = wh.scratch("bronze_new", frames["new"])
    appended = wh.stage_append("bronze_recipes", new.select(
        *[c for c in BRONZE_COLUMNS if c != "loaded_at"], F.lit(run_time).cast("timestamp").alias("loaded_at")))
    completed = completed_axes_update(frames["pages"], new, wh.read_optional("completed_axes"), grid)
    wh.stage_append("completed_axes", completed)
    # A batch's rows are counted in bronze, so a rerun that adds nothing keeps the count.
    held = wh.read("bronze_recipes").select("batch_id").unionByName(appended.select("batch_id"))
    finish = ledger_rows(frames["outcomes"], att, held).select(
        "batch_id", F.col("first_fetch").alias("started_at"), F.col("last_fetch").alias("finished_at"),
        "status", "rows_written")
    wh.stage("pipeline_batches", _replace_batches(wh.read_optional("pipeline_batches"), finish))
    dropped = int(frames["dropped"].first()["n"])
    written = appended.count()
    log_events(wh, "extract", run_time, [("run", {"subject": "ingested", "written": written}), ("skip", {"subject": "results without an id", "seen": dropped})])
    wh.publish()
    return {"appended": appended, "rows_written": written, "dropped": dropped}


def recovered_ledger(ledger: DataFrame, bronze_recipes: DataFrame, now: datetime) -> DataFrame:
    """The ledger with every run that is still open closed as 'failed', with the recipes that bronze has from it.

    Only for a time when no crawl is active. Finished runs stay as they are, so a
    second recovery changes nothing.
    """
    crashed = F.col("status") == "running"
    # Few runs are open: the planner broadcasts them, and other runs' rows never move.
    rows = bronze_recipes.select("batch_id", "recipe_id").join(ledger.where(crashed).select("batch_id"), "batch_id", "left_semi")
    written = rows.distinct().groupBy("batch_id").agg(F.count("recipe_id").alias("found"))
    return ledger.join(written, "batch_id", "left").select(
        "batch_id", "started_at",
        F.when(crashed, F.lit(now).cast("timestamp")).otherwise(F.col("finished_at")).alias("finished_at"),
        F.when(crashed, F.lit("failed")).otherwise(F.col("status")).alias("status"),
        F.when(crashed, F.coalesce("found", F.lit(0))).otherwise(F.col("rows_written")).cast("long").alias("rows_written"),
    )


def crash_recovery_job(wh: Warehouse, now: datetime | None = None) -> DataFrame:
    """Closes crashed crawl runs in the ledger of ``wh``. Their search axes stay open for the next crawl."""
    ledger = recovered_ledger(wh.read("pipeline_batches"), wh.read("bronze_recipes"), now or datetime.now(timezone.utc))
    written = wh.stage("pipeline_batches", ledger)
    wh.publish()
    return written


# -- queries over a folder --------------------------------------------------------

def page_scan(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.page_scan(Tables(spark, folder).search_responses)


def nutrient_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.nutrient_lookup(Tables(spark, folder).search_responses)


def bronze_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.bronze_flatten(Tables(spark, folder).search_responses)


def first_seen_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.first_seen_dedup(Tables(spark, folder).search_responses)


def bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    """Appends the first-seen recipes that bronze lacks, as full bronze rows,
    to the bronze table of a new warehouse seeded with ``folder``; returns
    (recipe_id, batch_id) of the rows actually written."""
    t = Tables(spark, folder)
    new = bronze.bronze_append(bronze.first_seen_dedup(t.search_responses), t.bronze_recipes)
    rows = bronze.results(t.search_responses).select(
        "attempt_id", "position", *bronze.bronze_columns()).dropDuplicates(["attempt_id", "position"])
    full = rows.join(new.select("attempt_id", "position"), ["attempt_id", "position"], "left_semi")
    wh = Warehouse.fresh(spark, seed=folder, name="bronze-append")
    stamp = F.lit(datetime.now(timezone.utc)).cast("timestamp").alias("loaded_at")
    written = wh.stage_append("bronze_recipes", full.select(*[c for c in BRONZE_COLUMNS if c != "loaded_at"], stamp))
    wh.publish()
    return written.select("recipe_id", "batch_id")


def pending_axes(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.pending_axes(crawl.axis_plan(spark), Tables(spark, folder).completed_axes)


def page_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    out = crawl.page_outcomes(crawl.attempts(Tables(spark, folder).search_responses))
    return out.select(*crawl.PAGE_KEY, "attempts", "final_status", "outcome", "results")


def axis_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and axis progress, recorded in a new warehouse seeded with ``folder``."""
    return axis_progress_job(Warehouse.fresh(spark, seed=folder, name="axis-progress"), Tables(spark, folder))


def axis_progress_job(wh: Warehouse, t: Tables) -> DataFrame:
    """Per batch and axis progress; axes found complete and not yet recorded
    are appended once to completed_axes, with their number of new recipes."""
    att = wh.scratch("attempts", crawl.attempts(t.search_responses))
    progress = wh.scratch("axis_progress", crawl.axis_progress(crawl.page_outcomes(att)))
    axis = [crawl.stored_axis("cuisine").alias("cuisine"), crawl.stored_axis("diet").alias("diet")]
    done = progress.where("complete").select(*axis).distinct()
    ends = crawl.page_outcomes(att).groupBy(*axis).agg(F.max("final_fetched_at").alias("completed_at"))
    # New recipes count for the axis that saw them first.
    new = bronze.bronze_append(bronze.first_seen_dedup(t.search_responses), t.bronze_recipes)
    rows = new.select("attempt_id").join(att, "attempt_id").groupBy(*axis).agg(F.count("*").alias("rows_written"))
    record = done.join(ends, ["cuisine", "diet"]).join(rows, ["cuisine", "diet"], "left").select(
        "cuisine", "diet", "completed_at", F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"))
    recorded = wh.read_optional("completed_axes")
    if recorded is not None:
        record = record.join(recorded.select("cuisine", "diet"), ["cuisine", "diet"], "left_anti")
    wh.stage_append("completed_axes", record)
    wh.publish()
    return progress


def batch_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One ledger row per landed batch. Start rows (status running, no
    finish) and then finish rows are written to pipeline_batches of a new
    warehouse seeded with ``folder``."""
    t = Tables(spark, folder)
    wh = Warehouse.fresh(spark, seed=folder, name="batch-ledger")
    att = wh.scratch("attempts", crawl.attempts(t.search_responses))
    outcomes = crawl.page_outcomes(att)
    start = ledger_rows(outcomes, att, None, running=True)
    wh.stage("pipeline_batches", _replace_batches(wh.read_optional("pipeline_batches"), start))
    wh.publish()
    new = bronze.bronze_append(bronze.first_seen_dedup(t.search_responses), t.bronze_recipes)
    ledger = wh.scratch("ledger", ledger_rows(outcomes, att, new))
    finish = ledger.select("batch_id", F.col("first_fetch").alias("started_at"),
                           F.col("last_fetch").alias("finished_at"), "status", "rows_written")
    wh.stage("pipeline_batches", _replace_batches(wh.read_optional("pipeline_batches"), finish))
    wh.publish()
    return ledger


def crawl_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    ids = bronze.page_scan(t.search_responses).select("attempt_id", "recipe_id")
    return crawl.crawl_coverage(crawl.attempts(t.search_responses), ids)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the ingest on a new warehouse seeded with ``folder``; returns the
    appended rows."""
    wh = Warehouse.fresh(spark, seed=folder, name="bronze-ingest")
    out = bronze_ingest_job(wh, Tables(spark, folder).search_responses)
    return out["appended"].select(*BRONZE_INGEST_COLUMNS)


def crash_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """The new ledger after a recovery on a new warehouse seeded with ``folder``."""
    return crash_recovery_job(Warehouse.fresh(spark, seed=folder, name="crash-recovery"))
