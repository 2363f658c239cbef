"""Crawl bookkeeping over landed search responses: the search grid, page
outcomes, axis progress, batch ledger and coverage.

Landed attempts are reduced to narrow rows (page key, attempt, status, body
code and result count) right after the body is parsed, so every shuffle here
moves a few dozen bytes per attempt, never the page bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.json_text import json_object
from larder.rules import DEFAULT_GRID, NO_FILTER, SearchGrid
from larder.sources.schemas import PAGE_STATUS

PAGE_KEY = ("batch_id", "cuisine", "diet", "offset")
UNKNOWN_AXIS_RANK = 1 << 30


def axis_rank(cuisine: F.Column, diet: F.Column, grid: SearchGrid = DEFAULT_GRID) -> F.Column:
    """Crawl position of an axis (1-based): cuisines alone, diets alone, then
    each (cuisine, diet) pair cuisine-major. Null for axes outside the grid."""
    nc, nd = len(grid.cuisines), len(grid.diets)
    ci = F.array_position(F.array(*[F.lit(c) for c in grid.cuisines]), cuisine)
    di = F.array_position(F.array(*[F.lit(d) for d in grid.diets]), diet)
    rank = (
        F.when(cuisine.isNotNull() & diet.isNull() & (ci > 0), ci)
        .when(cuisine.isNull() & diet.isNotNull() & (di > 0), nc + di)
        .when((ci > 0) & (di > 0), nc + nd + (ci - 1) * nd + di)
    )
    return rank.cast("int")


def axis_plan(spark, grid: SearchGrid = DEFAULT_GRID) -> DataFrame:
    """The ordered search grid, one row per axis (a fixed-size table built
    from the grid parameters)."""
    rows = [(c, None) for c in grid.cuisines] + [(None, d) for d in grid.diets]
    rows += [(c, d) for c in grid.cuisines for d in grid.diets]
    plan = spark.createDataFrame(rows, "cuisine string, diet string")
    label = F.when(F.col("diet").isNull(), F.col("cuisine")).when(F.col("cuisine").isNull(), F.col("diet")).otherwise(
        F.concat_ws("+", "cuisine", "diet"))
    return plan.select(axis_rank(F.col("cuisine"), F.col("diet"), grid).alias("axis_rank"), "cuisine", "diet",
                       label.alias("label"))


def axis_pages(spark, grid: SearchGrid = DEFAULT_GRID) -> DataFrame:
    """Every (axis, offset) page of the grid: offsets 0, 100, ..., max_offset."""
    return axis_plan(spark, grid).withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(grid.max_offset), F.lit(grid.page_size))))


def stored_axis(col: str) -> F.Column:
    """An axis side as stored in completed_axes: null becomes '__none__'."""
    return stored_axis_of(F.col(col))


def stored_axis_of(col: F.Column) -> F.Column:
    return F.coalesce(col, F.lit(NO_FILTER))


def pending_axes(plan: DataFrame, completed_axes: DataFrame) -> DataFrame:
    """Axes of the plan with no completed_axes row; a null side of the plan
    matches the stored '__none__'."""
    done = completed_axes.select(F.col("cuisine").alias("c_done"), F.col("diet").alias("d_done")).distinct()
    cond = (stored_axis("cuisine") == F.col("c_done")) & (stored_axis("diet") == F.col("d_done"))
    return plan.join(done, cond, "left_anti").select(
        "axis_rank", "cuisine", "diet", "label")


def attempts(search_responses: DataFrame) -> DataFrame:
    """One narrow row per landed attempt (copies removed): page key, attempt,
    status, fetch time, whether the body is a JSON object, its code, results
    size and totalResults."""
    body = json_object(F.col("body"), PAGE_STATUS)
    narrow = search_responses.select(
        "attempt_id", *PAGE_KEY, "attempt", "http_status", "fetched_at",
        F.when(F.col("http_status") == 200, body).alias("b"),
    ).select(
        "attempt_id", *PAGE_KEY, "attempt", "http_status", "fetched_at",
        F.col("b").isNotNull().alias("is_object"),
        F.col("b.code").alias("code"),
        F.size(F.col("b.results")).alias("n_results"),
        F.size(F.filter(F.col("b.results"), lambda r: r.isNull() | r["id"].isNull())).alias("n_without_id"),
        F.col("b.totalResults").alias("total_results"),
    )
    return narrow.dropDuplicates(["attempt_id"]).withColumn(
        "n_results", F.when(F.col("n_results") >= 0, F.col("n_results"))).withColumn(
        "n_without_id", F.when(F.col("n_results") >= 0, F.col("n_without_id")))


def attempt_class(http_status: F.Column, code: F.Column) -> F.Column:
    """Class of one attempt: timeout, quota, rate_limited, server_error,
    api_error or ok."""
    return (
        F.when(http_status.isNull(), F.lit("timeout"))
        .when(http_status == 402, F.lit("quota"))
        .when(http_status == 429, F.lit("rate_limited"))
        .when(http_status != 200, F.lit("server_error"))
        .when(code.isNotNull() & (code != 200), F.lit("api_error"))
        .otherwise(F.lit("ok"))
    )


def page_outcomes(attempt_rows: DataFrame) -> DataFrame:
    """One outcome per page from its final (highest-numbered) attempt:
    quota (402), api_error (200 with a body code other than 200), exhausted
    (no response, 429 or another non-200 status, or 200 without a JSON object)
    or ok. An object without results is the end of its axis: ok with 0 results."""
    final = F.max_by(F.struct("http_status", "is_object", "code", "n_results", "n_without_id", "fetched_at", "attempt"), "attempt")
    pages = attempt_rows.groupBy(*PAGE_KEY).agg(
        final.alias("f"), F.count_distinct("attempt").cast("int").alias("attempts"))
    status, code = F.col("f.http_status"), F.col("f.code")
    outcome = (
        F.when(status == 402, F.lit("quota"))
        .when((status == 200) & code.isNotNull() & (code != 200), F.lit("api_error"))
        .when(status.isNull() | (status != 200) | ~F.col("f.is_object"), F.lit("exhausted"))
        .otherwise(F.lit("ok"))
    )
    return pages.select(
        *PAGE_KEY, "attempts", F.col("f.http_status").alias("final_status"), outcome.alias("outcome"),
        F.when(outcome == "ok", F.coalesce(F.col("f.n_results"), F.lit(0))).otherwise(0).cast("int").alias("results"),
        F.col("f.fetched_at").alias("final_fetched_at"),
        F.col("f.attempt").alias("final_attempt"),
        F.coalesce(F.col("f.n_without_id"), F.lit(0)).alias("without_id"),
    )


def with_counted(outcomes: DataFrame, grid: SearchGrid = DEFAULT_GRID) -> DataFrame:
    """``outcomes`` with ``counted``: whether the results of a page are used.

    Within a batch pages are ordered by axis rank, then offset; the first page
    that is not ok stops the batch, and it and every later page do not count.
    """
    ranked = outcomes.withColumn(
        "axis_rank", F.coalesce(axis_rank(F.col("cuisine"), F.col("diet"), grid), F.lit(UNKNOWN_AXIS_RANK)))
    order = F.struct("axis_rank", "offset")
    stops = ranked.where(F.col("outcome") != "ok").groupBy("batch_id").agg(F.min(order).alias("stop"))
    # One row per batch: the planner broadcasts it when it is small.
    return ranked.join(stops, "batch_id", "left").withColumn(
        "counted", F.col("stop").isNull() | (order < F.col("stop"))).drop("stop", "axis_rank")


def axis_progress(outcomes: DataFrame, grid: SearchGrid = DEFAULT_GRID) -> DataFrame:
    """Per batch and axis: counted pages and results, and whether the axis is
    complete (a counted page under a full page, or every offset counted
    full, which marks it truncated)."""
    marked = with_counted(outcomes, grid)
    full = grid.page_size
    n_offsets = grid.max_offset // grid.page_size + 1
    per_axis = marked.groupBy("batch_id", "cuisine", "diet").agg(
        F.count_if("counted").cast("int").alias("pages_counted"),
        F.coalesce(F.sum(F.when(F.col("counted"), F.col("results"))), F.lit(0)).cast("long").alias("results_counted"),
        F.max(F.col("counted") & (F.col("results") < full)).alias("short_page"),
        F.count_distinct(F.when(F.col("counted") & (F.col("results") == full), F.col("offset"))).alias("full_offsets"),
        F.max(F.when(F.col("counted") & (F.col("results") == full), F.col("offset"))).alias("max_full"),
        F.min(F.when(F.col("counted") & (F.col("results") == full), F.col("offset"))).alias("min_full"),
    )
    truncated = ~F.coalesce(F.col("short_page"), F.lit(False)) & (F.col("full_offsets") == n_offsets) & (
        F.col("min_full") == 0) & (F.col("max_full") == grid.max_offset)
    return per_axis.select(
        "batch_id", "cuisine", "diet", "pages_counted", "results_counted",
        (F.coalesce(F.col("short_page"), F.lit(False)) | truncated).alias("complete"),
        truncated.alias("truncated"),
    )


def crawl_coverage(attempt_rows: DataFrame, result_ids: DataFrame) -> DataFrame:
    """Per axis: greatest reported total, distinct retrieved ids, pages and
    full pages, and whether the API reported more than the page cap allows.

    ``result_ids`` holds (attempt_id, recipe_id) of the results of status-200
    attempts.
    """
    ok = attempt_rows.where((F.col("http_status") == 200) & F.col("n_results").isNotNull())
    pages = ok.groupBy("cuisine", "diet").agg(
        F.max("total_results").cast("long").alias("reported"),
        F.count_distinct("batch_id", "offset").alias("pages"),
        F.count_distinct(F.when(F.col("n_results") == 100, F.struct("batch_id", "offset"))).alias("full_pages"),
    )
    ids = (
        result_ids.where(F.col("recipe_id").isNotNull())
        .join(ok.select("attempt_id", "cuisine", "diet"), "attempt_id")
        .groupBy("cuisine", "diet")
        .agg(F.count_distinct("recipe_id").alias("retrieved"))
    )
    cond = pages["cuisine"].eqNullSafe(ids["cuisine"]) & pages["diet"].eqNullSafe(ids["diet"])
    return pages.join(ids, cond, "left").select(
        pages["cuisine"], pages["diet"], "reported",
        F.coalesce("retrieved", F.lit(0)).cast("long").alias("retrieved"),
        F.col("pages").cast("long").alias("pages"), F.col("full_pages").cast("long").alias("full_pages"),
        F.coalesce(F.col("reported") > 1000, F.lit(False)).alias("capped"),
    )


def hourly_outcomes(attempt_rows: DataFrame) -> DataFrame:
    """Attempts per UTC hour and class."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
    return (
        attempt_rows.select(hour.alias("hour"), attempt_class(F.col("http_status"), F.col("code")).alias("class"))
        .groupBy("hour", "class")
        .agg(F.count("*").alias("attempts"))
    )
