"""Restartable Structured Streaming versions of the ingest, silver and
monitoring jobs.

Every stream reads a table folder as a file stream, checkpoints in its
warehouse and runs with ``trigger(availableNow=True)``: it processes all data
present at start in bounded micro-batches and stops; a restart reads only
files it has not processed. A micro-batch replayed after a failure changes no
result: it is merged by key, or lands rows whose copies later steps ignore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators import bronze, crawl
from larder.plans.bronze_jobs import bronze_ingest_job
from larder.plans.silver_jobs import merge_increment
from larder.operators import model
from larder.rules import SILVER_PIPELINE
from larder.sources.schemas import BRONZE_RECIPES, SEARCH_RESPONSES
from larder.sources.tables import table_path
from larder.sources.warehouse import Warehouse


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over table ``name`` of ``folder``, stored either as a
    directory ``<name>.parquet/`` or as a single file of that name."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + f"{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def run_available(stream: DataFrame, each, wh: Warehouse, query: str, output_mode: str = "append") -> None:
    """Runs ``each`` over every micro-batch of the data available now."""
    q = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(each)
        .option("checkpointLocation", f"{wh.root}/_checkpoints/{query}")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def land_attempts(wh: Warehouse):
    """foreachBatch body: appends narrow attempt rows. Copies are left to the reader."""
    def each(batch: DataFrame, batch_id: int) -> None:
        wh.stage_append("landed_attempts", crawl.attempts(batch))
        wh.publish()
    return each


def crawl_outcomes_hourly_job(spark: SparkSession, folder: str, wh: Warehouse,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    source = table_stream(spark, folder, "search_responses", SEARCH_RESPONSES, max_files_per_trigger)
    run_available(source, land_attempts(wh), wh, "crawl_outcomes_hourly")
    landed = wh.read_optional("landed_attempts")
    if landed is None:
        return spark.createDataFrame([], "hour timestamp, class string, attempts long")
    return crawl.hourly_outcomes(landed.dropDuplicates(["attempt_id"]))


def crawl_outcomes_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch attempts per UTC hour and outcome class, from a stream over the
    landed responses; late rows are included, copies counted once."""
    return crawl_outcomes_hourly_job(spark, folder, Warehouse.fresh(spark, name="crawl-health"))


def approx_distinct_recipes_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming HyperLogLog++ estimate of the distinct recipe ids returned
    per crawl batch. Copies of an attempt cannot change a distinct count, so
    none are removed; the state is one sketch per batch."""
    wh = Warehouse.fresh(spark, name="recipes-per-batch")
    source = table_stream(spark, folder, "search_responses", SEARCH_RESPONSES, None)
    ids = bronze.results(source).select("batch_id", F.col("r.id").alias("recipe_id")).where(
        F.col("recipe_id").isNotNull())
    estimate = ids.groupBy("batch_id").agg(
        F.approx_count_distinct("recipe_id", 0.01).cast("long").alias("est_recipes"))

    def each(batch: DataFrame, batch_id: int) -> None:
        wh.stage("recipes_per_batch", batch)
        wh.publish()

    run_available(estimate, each, wh, "recipes_per_batch", output_mode="complete")
    out = wh.read_optional("recipes_per_batch")
    return out if out is not None else spark.createDataFrame([], "batch_id long, est_recipes long")


def bronze_stream_ingest_job(spark: SparkSession, folder: str, wh: Warehouse,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Lands the responses that are available, then ingests them in one run.

    Which pages count, and where a recipe was seen first, depends on pages that
    may land later. So micro-batches only append what they read, and bronze
    gets its rows once all of it has landed: the result does not depend on how
    the files were split or ordered. A run that stops in between is completed
    by the next one. A crawl batch that gets more responses after its ingest
    is ingested again, which adds only recipes that bronze lacks.
    """
    source = table_stream(spark, folder, "search_responses", SEARCH_RESPONSES, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        wh.stage_append("landed_responses", batch)
        wh.publish()

    run_available(source, each, wh, "bronze_ingest")
    landed, done = wh.read_optional("landed_responses"), wh.read_optional("ingested_attempts")
    if landed is not None:
        fresh = landed.select("attempt_id", "batch_id").distinct()
        if done is not None:
            fresh = fresh.join(done.select("attempt_id"), "attempt_id", "left_anti")
        fresh = wh.scratch("fresh_attempts", fresh)
        if not fresh.isEmpty():
            bronze_ingest_job(wh, landed.join(fresh.select("batch_id").distinct(), "batch_id", "left_semi"))
            wh.stage_append("ingested_attempts", fresh)
            wh.publish()
    return wh.read("bronze_recipes")


def bronze_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze rows appended by the stream: (recipe_id, batch_id, cuisine_filter)."""
    wh = Warehouse.fresh(spark, seed=folder, name="bronze-stream")
    before = spark.read.parquet(table_path(folder, "bronze_recipes")).select("recipe_id")
    after = bronze_stream_ingest_job(spark, folder, wh)
    return after.join(before, "recipe_id", "left_anti").select("recipe_id", "batch_id", "cuisine_filter")


def silver_stream_job(spark: SparkSession, folder: str, wh: Warehouse,
                      max_files_per_trigger: int | None = None, pipeline: str = SILVER_PIPELINE) -> DataFrame:
    """Merges bronze into silver micro-batch by micro-batch (from the start
    of bronze), keeping for every recipe its latest valid version whatever the
    order of arrival, and advances the mark after each merge."""
    source = table_stream(spark, folder, "bronze_recipes", BRONZE_RECIPES, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        from datetime import datetime, timezone

        counts = merge_increment(wh, batch, datetime.now(timezone.utc), guard_versions=True)
        wh.publish()
        state = wh.read("sync_state")
        old = model.read_mark(state, pipeline)
        mark = max([m for m in (old, counts["new_mark"]) if m is not None], default=None)
        if mark is not None:
            others = state.where(F.col("pipeline") != pipeline).select("pipeline", "last_loaded_at")
            row = spark.createDataFrame([(pipeline, mark)], "pipeline string, last_loaded_at timestamp")
            wh.stage("sync_state", others.unionByName(row))
            wh.publish()

    run_available(source, each, wh, "silver")
    return wh.read("silver_recipes")


def silver_stream(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.fresh(spark, seed=folder, name="silver-stream")
    return silver_stream_job(spark, folder, wh)
