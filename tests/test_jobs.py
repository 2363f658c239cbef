"""Properties of the jobs: replays and reruns change nothing, bounded
catch-up equals one sync, the stream equals the batch semantics, refreshes
publish whole sets, and a staged table stays invisible until published."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from larder.functions.names import NameRules
from larder.operators import model, silver
from larder.plans import bronze_jobs, gold_jobs, silver_jobs
from larder.sources.tables import Tables
from larder.sources.warehouse import Warehouse
from larder.streaming import streams

FOLDER = "sf0.001"
RECIPE_COLUMNS = [c for c in model.SILVER_RECIPE_COLUMNS if c != "updated_at"]


def named_links(wh):
    """Bridges as names, so tables built with different key orders compare."""
    c = wh.read("recipe_cuisines").join(wh.read("dim_cuisines"), "cuisine_id").select("recipe_id", "cuisine_name")
    d = wh.read("recipe_diets").join(wh.read("dim_diets"), "diet_id").select("recipe_id", "diet_name")
    i = wh.read("recipe_ingredients").join(wh.read("dim_ingredients"), "ingredient_id").select(
        "recipe_id", "ingredient_name", "amount", "unit")
    return [sorted(map(tuple, x.collect()), key=repr) for x in (c, d, i)]


def recipes(wh):
    return sorted(map(tuple, wh.read("silver_recipes").select(*RECIPE_COLUMNS).collect()), key=repr)


@pytest.fixture(scope="module")
def synced(spark):
    wh = Warehouse.fresh(spark, seed=data_dir(FOLDER), name="sync")
    silver_jobs.silver_sync_job(wh)
    return wh


def test_replay_after_crash_between_merge_and_mark(spark, synced):
    wh = Warehouse.fresh(spark, seed=data_dir(FOLDER), name="crash")
    mark = model.read_mark(wh.read("sync_state"))
    increment = model.incremental_scan(wh.read("bronze_recipes"), mark)
    silver_jobs.merge_increment(wh, increment, datetime.now(timezone.utc))
    wh.publish()  # the merge is visible, the mark was never saved
    silver_jobs.silver_sync_job(wh)
    assert recipes(wh) == recipes(synced)
    assert named_links(wh) == named_links(synced)
    assert model.read_mark(wh.read("sync_state")) == model.read_mark(synced.read("sync_state"))


def test_second_sync_reads_nothing(spark, synced):
    before = recipes(synced)
    counts = silver_jobs.silver_sync_job(synced)
    assert counts["rows_read"] == 0 and recipes(synced) == before


def test_catch_up_rounds_equal_one_sync(spark, synced):
    wh = Warehouse.fresh(spark, seed=data_dir(FOLDER), name="catch-up")
    increment = model.incremental_scan(wh.read("bronze_recipes"), model.read_mark(wh.read("sync_state")))
    total = increment.count()
    rounds = silver_jobs.silver_catch_up_job(wh, n=20)
    assert sum(r[1] for r in rounds) == total and len(rounds) > 1
    for (_, rows, first, last), nxt in zip(rounds, rounds[1:] + [None]):
        assert first <= last and (nxt is None or last < nxt[2])
    assert recipes(wh) == recipes(synced)
    assert named_links(wh) == named_links(synced)


def test_stream_equals_latest_valid_versions(spark):
    folder = data_dir(FOLDER)
    t = Tables(spark, folder)
    got = sorted(map(tuple, streams.silver_stream(spark, folder).select(*RECIPE_COLUMNS).collect()), key=repr)
    rebuilt = silver_jobs.silver_rebuild(spark, folder).select(*RECIPE_COLUMNS)
    untouched = t.silver_recipes.select(*RECIPE_COLUMNS).join(rebuilt.select("recipe_id"), "recipe_id", "left_anti")
    want = sorted(map(tuple, rebuilt.unionByName(untouched).collect()), key=repr)
    assert got == want


def test_bronze_ingest_rerun_adds_nothing(spark):
    folder = data_dir(FOLDER)
    wh = Warehouse.fresh(spark, seed=folder, name="ingest")
    first = bronze_jobs.bronze_ingest_job(wh, Tables(spark, folder).search_responses)
    again = bronze_jobs.bronze_ingest_job(wh, Tables(spark, folder).search_responses)
    assert first["rows_written"] > 0 and again["rows_written"] == 0
    ids = wh.read("bronze_recipes").groupBy("recipe_id").count()
    seed_ids = Tables(spark, folder).bronze_recipes.groupBy("recipe_id").count()
    assert ids.count() == seed_ids.count() + first["rows_written"]
    ledger = wh.read("pipeline_batches").where(F.col("status") == "running").count()
    assert ledger == 0


def test_refresh_creates_then_refreshes(spark):
    wh = Warehouse.fresh(spark, seed=data_dir(FOLDER), name="gold")
    counts, action = gold_jobs.gold_refresh_job(wh)
    assert action == "created"
    again, action = gold_jobs.gold_refresh_job(wh)
    assert action == "refreshed" and again == counts


def test_staged_tables_are_invisible_until_published(spark):
    wh = Warehouse.fresh(spark, name="publish")
    wh.stage("a", spark.range(3))
    wh.stage("b", spark.range(5))
    reader = Warehouse(spark, wh.root)
    assert reader.read_optional("a") is None and reader.read_optional("b") is None
    wh.publish()
    reader = Warehouse(spark, wh.root)
    assert reader.read("a").count() == 3 and reader.read("b").count() == 5
    wh.stage_append("a", spark.range(2))
    wh.publish()
    assert Warehouse(spark, wh.root).read("a").count() == 5
    wh.stage("a", spark.range(1))
    wh.publish()
    assert Warehouse(spark, wh.root).read("a").count() == 1


def test_quarantine_is_written_once(spark, synced):
    n = synced.read("quarantine").count()
    expected = silver.quarantine(model.incremental_scan(
        Tables(spark, data_dir(FOLDER)).bronze_recipes,
        model.read_mark(Tables(spark, data_dir(FOLDER)).sync_state))).count()
    assert n == expected


def test_a_merge_rewrites_only_the_parts_it_touches(spark):
    wh = Warehouse.fresh(spark, name="merge", parts=8)
    wh.stage("t", spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v")))
    wh.publish()
    folders = lambda: {f.rsplit("/", 1)[0] for f in Warehouse(spark, wh.root).read("t").where("k is not null").inputFiles()}

    def merge(keys, value):
        new = spark.createDataFrame([(k, value) for k in keys], "k long, v string")
        wh.stage_merge("t", "k", new, lambda old: old.join(new, "k", "left_anti").unionByName(new.where("v is not null")))

    merge([3], "first")
    assert {r.v for r in Warehouse(spark, wh.root).read("t").collect()} == {"old"}  # not yet published
    wh.publish()
    before = folders()
    merge([42, 1000], "new")
    wh.publish()
    assert len(folders() & before) >= 6
    rows = {r.k: r.v for r in Warehouse(spark, wh.root).read("t").collect()}
    assert len(rows) == 101 and (rows[3], rows[42], rows[1000], rows[0]) == ("first", "new", "new", "old")
    merge([], "none")
    merge(list(rows), None)
    wh.publish()
    assert Warehouse(spark, wh.root).read("t").columns == ["k", "v"] and wh.read("t").isEmpty()
    merge([5], "again")
    wh.publish()
    assert [tuple(r) for r in wh.read("t").collect()] == [(5, "again")]


def test_recipe_upsert_query_equals_the_pure_upsert(spark):
    folder = data_dir(FOLDER)
    t = Tables(spark, folder)
    got = silver_jobs.recipe_upsert(spark, folder)
    latest = model.latest_conformed(model.incremental_scan(t.bronze_recipes, model.read_mark(t.sync_state)), NameRules.read(t.name_rules))
    want = model.recipe_upsert(t.silver_recipes, latest, datetime.now(timezone.utc))
    assert sorted(map(tuple, got.select(*RECIPE_COLUMNS).collect()), key=repr) == sorted(
        map(tuple, want.select(*RECIPE_COLUMNS).collect()), key=repr)
    touched = {r.recipe_id for r in latest.select("recipe_id").collect()}
    stamps = {r.updated_at for r in got.collect() if r.recipe_id in touched}
    assert len(stamps) == 1
    kept = {r.recipe_id: r.updated_at for r in t.silver_recipes.collect() if r.recipe_id not in touched}
    assert all(kept[r.recipe_id] == r.updated_at for r in got.collect() if r.recipe_id in kept)


def ingested(wh, before):
    new = wh.read("bronze_recipes").join(before.select("recipe_id"), "recipe_id", "left_anti")
    return sorted(map(tuple, new.select(*bronze_jobs.BRONZE_INGEST_COLUMNS).collect()), key=repr)


@pytest.mark.parametrize("order", ["fetched", "reversed", "shuffled"])
def test_bronze_stream_does_not_depend_on_file_arrival(spark, tmp_path, monkeypatch, order):
    """Files of one response table land one by one; the first run breaks off before its ingest."""
    seed = data_dir("sf0.01")
    t = Tables(spark, seed)
    want = sorted(map(tuple, bronze_jobs.bronze_ingest(spark, seed).collect()), key=repr)
    key = {"fetched": F.col("fetched_at"), "reversed": F.col("fetched_at").desc(), "shuffled": F.xxhash64("attempt_id")}[order]
    parts = t.search_responses.withColumn("part", F.ntile(4).over(Window.orderBy(key, "attempt_id"))).persist()

    def land(*numbers):
        for n in numbers:
            parts.where(F.col("part") == n).drop("part").coalesce(1).write.mode("append").parquet(f"{tmp_path}/search_responses.parquet")

    wh = Warehouse.fresh(spark, seed=seed, name="arrival")
    land(1, 2)
    with monkeypatch.context() as patch:
        patch.setattr(streams, "bronze_ingest_job", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            streams.bronze_stream_ingest_job(spark, str(tmp_path), wh, max_files_per_trigger=1)
    land(3, 4)
    wh = Warehouse(spark, wh.root, seed=seed)
    streams.bronze_stream_ingest_job(spark, str(tmp_path), wh, max_files_per_trigger=1)
    assert want and ingested(wh, t.bronze_recipes) == want
    streams.bronze_stream_ingest_job(spark, str(tmp_path), wh)
    assert ingested(wh, t.bronze_recipes) == want


def test_failed_ingest_closes_its_batches_and_a_rerun_completes_them(spark, monkeypatch):
    folder = data_dir(FOLDER)
    wh = Warehouse.fresh(spark, seed=folder, name="failing")
    responses = Tables(spark, folder).search_responses.withColumn("batch_id", F.col("batch_id") + 1_000_000)
    with monkeypatch.context() as patch:
        patch.setattr(bronze_jobs, "completed_axes_update", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            bronze_jobs.bronze_ingest_job(wh, responses)
    ours = lambda: {r.batch_id: (r.status, r.rows_written) for r in wh.read("pipeline_batches").where("batch_id > 1000000").collect()}
    assert ours() and {status for status, _ in ours().values()} == {"failed"}
    assert wh.read("bronze_recipes").where("batch_id > 1000000").isEmpty()
    done = bronze_jobs.bronze_ingest_job(wh, responses)
    finished = ours()
    assert {status for status, _ in finished.values()} <= {"success", "quota_stopped"}
    assert sum(rows for _, rows in finished.values()) == done["rows_written"] > 0
    bronze_jobs.bronze_ingest_job(wh, responses)
    assert ours() == finished


def test_axis_progress_records_new_rows(spark):
    folder = data_dir("sf0.01")
    wh = Warehouse.fresh(spark, seed=folder, name="axes")
    t = Tables(spark, folder)
    bronze_jobs.axis_progress_job(wh, t)
    recorded = wh.read("completed_axes").join(t.completed_axes.select("cuisine", "diet"), ["cuisine", "diet"], "left_anti")
    first = bronze_jobs.bronze.bronze_append(bronze_jobs.bronze.first_seen_dedup(t.search_responses), t.bronze_recipes).collect()
    axis = {r.attempt_id: (r.cuisine or "__none__", r.diet or "__none__") for r in t.search_responses.select("attempt_id", "cuisine", "diet").collect()}
    seen = [axis[r.attempt_id] for r in first]
    rows = recorded.collect()
    assert rows and all(r.rows_written == seen.count((r.cuisine, r.diet)) for r in rows)


def test_gold_settings_reach_the_reports(spark):
    wh = Warehouse.fresh(spark, seed=data_dir(FOLDER), name="gold-settings")
    gold_jobs.gold_create_job(wh, gold_jobs.ReportSettings(1, 2, ()))
    top = wh.read("top_ingredients_by_region")
    assert top.groupBy("region").count().where("count > 1").isEmpty()
    assert not top.where("ingredient_name = 'salt'").isEmpty()
    assert wh.read("top_recipes_by_nutrient").count() == 16
