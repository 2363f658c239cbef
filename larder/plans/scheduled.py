"""The whole scheduled run: landed pages to bronze, bronze to silver, silver to reports."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import model
from larder.plans.bronze_jobs import bronze_ingest_job
from larder.plans.gold_jobs import ReportSettings, gold_refresh_job
from larder.plans.silver_jobs import silver_sync_job
from larder.rules import DEFAULT_GRID, SearchGrid
from larder.sources.tables import Tables
from larder.sources.warehouse import Warehouse


def load_time(wh: Warehouse) -> datetime:
    """The present, or just after the read mark and every stored row, so that the next sync reads what is loaded now."""
    stored = wh.read("bronze_recipes").agg(F.max("loaded_at")).first()[0]
    mark = model.read_mark(wh.read("sync_state"))
    # Spark hands out timestamps in the local zone without naming it.
    latest = [t.astimezone(timezone.utc) + timedelta(microseconds=1) for t in (stored, mark) if t is not None]
    return max([datetime.now(timezone.utc), *latest])


def scheduled_run_job(wh: Warehouse, search_responses: DataFrame, grid: SearchGrid = DEFAULT_GRID,
                      settings: ReportSettings = ReportSettings()) -> dict[str, int]:
    """Runs the three stages over ``wh``; each reads what the one before published. Returns their counts.

    Every stage publishes all of its tables at once and is safe to repeat: bronze
    takes no recipe twice, silver starts at the mark, and reports are made anew.
    So a run that broke off is completed by the next one, wherever it stopped.
    """
    ingested = bronze_ingest_job(wh, search_responses, load_time(wh), grid)
    synced = silver_sync_job(wh)
    reports, _ = gold_refresh_job(wh, settings)
    return {"recipes_found": ingested["rows_written"], "recipes_upserted": synced["recipes_upserted"], "report_rows": sum(reports.values())}


def scheduled_run(spark: SparkSession, folder: str) -> DataFrame:
    """The average nutrients per region after a scheduled run on a new warehouse seeded with ``folder``."""
    wh = Warehouse.fresh(spark, seed=folder, name="scheduled-run")
    scheduled_run_job(wh, Tables(spark, folder).search_responses)
    return wh.read("avg_nutrients_by_region")
