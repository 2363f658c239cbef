"""Whole runs, recovery, bounded catch-up and the log, on made-up rows worked out by hand and on whole tables."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from larder.plans import bronze_jobs, scheduled, silver_jobs
from larder.sources.schemas import BRONZE_RECIPES
from larder.sources.tables import Tables
from larder.sources.warehouse import Warehouse

START = datetime(2025, 3, 1)


def bronze(spark, rows):
    """Bronze rows from (recipe_id, title, minutes after START, batch_id)."""
    full = [(i, title, *[None] * 10, "[]", "[]", None, batch, START, START + timedelta(minutes=m)) for i, title, m, batch in rows]
    return spark.createDataFrame(full, BRONZE_RECIPES)


def test_recovery_closes_open_runs_once(spark, tmp_path):
    ledger = [(1, START, None, "running", None), (2, START, START, "success", 9), (3, START, None, "running", None), (4, START, None, "Running", None)]
    spark.createDataFrame(ledger, "batch_id long, started_at timestamp, finished_at timestamp, status string, rows_written long").write.parquet(f"{tmp_path}/pipeline_batches.parquet")
    bronze(spark, [(1, "A", 0, 1), (1, "B", 1, 1), (2, "A", 2, 1), (3, "A", 3, 2), (4, "A", 4, 7)]).write.parquet(f"{tmp_path}/bronze_recipes.parquet")
    wh = Warehouse.fresh(spark, seed=str(tmp_path), name="recovery")
    now = datetime(2025, 4, 1)
    want = {(1, START, now, "failed", 2), (2, START, START, "success", 9), (3, START, now, "failed", 0), (4, START, None, "Running", None)}
    assert {tuple(r) for r in bronze_jobs.crash_recovery_job(wh, now).collect()} == want
    assert {tuple(r) for r in bronze_jobs.crash_recovery_job(wh).collect()} == want


def test_catch_up_never_splits_a_timestamp(spark):
    rng = random.Random(8)
    minutes = [rng.randrange(40) for _ in range(200)]
    wh = Warehouse.fresh(spark, name="rounds")
    for n in (1, 7, 60, 1000):
        left, want = sorted(minutes), []
        while left:
            last = left[min(n, len(left)) - 1]
            taken = [m for m in left if m <= last]
            want.append((len(taken), START + timedelta(minutes=taken[0]), START + timedelta(minutes=last)))
            left = left[len(taken):]
        assert list(silver_jobs.catch_up_rounds(wh, bronze(spark, [(i, "A", m, 1) for i, m in enumerate(minutes)]), n)) == want
    assert list(silver_jobs.catch_up_rounds(wh, bronze(spark, []), 5)) == []


@pytest.fixture(scope="module")
def whole_run(spark):
    folder = data_dir("sf0.01")
    wh = Warehouse.fresh(spark, seed=folder, name="whole-run")
    counts = scheduled.scheduled_run_job(wh, Tables(spark, folder).search_responses)
    return folder, wh, counts


def report(wh):
    return sorted(map(tuple, wh.read("avg_nutrients_by_region").collect()))


@pytest.mark.parametrize("broken", ["silver_sync_job", "gold_refresh_job"])
def test_a_run_that_broke_off_is_completed_by_the_next(spark, whole_run, monkeypatch, broken):
    folder, done, _ = whole_run
    wh = Warehouse.fresh(spark, seed=folder, name="broken-run")
    responses = Tables(spark, folder).search_responses
    with monkeypatch.context() as patch:
        patch.setattr(scheduled, broken, lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            scheduled.scheduled_run_job(wh, responses)
    scheduled.scheduled_run_job(wh, responses)
    assert report(wh) == report(done)
    assert wh.read("bronze_recipes").count() == done.read("bronze_recipes").count()


def test_catch_up_cleans_rows_once_for_all_rounds(spark, tmp_path, monkeypatch):
    """Recipe 1 changes within a round and again in a later one; recipe 2 ends with an invalid version."""
    rows = [(1, "A", 0, 1), (1, "B", 1, 1), (2, "C", 2, 1), (3, "D", 3, 1), (1, "E", 4, 1), (2, None, 5, 1), (1, "F", 5, 2), (1, "G", 5, 1)]
    bronze(spark, rows).write.parquet(f"{tmp_path}/bronze_recipes.parquet")
    t = Tables(spark, data_dir("sf0.001"))
    for name in ("sync_state", "silver_recipes", "dim_cuisines", "dim_diets", "dim_ingredients", "recipe_cuisines", "recipe_diets", "recipe_ingredients", "name_rules"):
        t.get(name).limit(0 if name != "name_rules" else 1000).write.parquet(f"{tmp_path}/{name}.parquet")
    calls, conform = [], silver_jobs.silver.conform
    monkeypatch.setattr(silver_jobs.silver, "conform", lambda *a, **k: calls.append(1) or conform(*a, **k))
    wh = Warehouse.fresh(spark, seed=str(tmp_path), name="clean-once")
    assert [r[:2] for r in silver_jobs.silver_catch_up_job(wh, 3)] == [(1, 3), (2, 5)]
    assert len(calls) == 1
    assert {(r.recipe_id, r.title) for r in wh.read("silver_recipes").collect()} == {(1, "F"), (2, "C"), (3, "D")}
