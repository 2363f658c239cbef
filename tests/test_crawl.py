"""Pages, axes and the ingest over made-up crawl runs worked out by hand."""

import json
from datetime import datetime, timedelta

from larder.operators import crawl
from larder.plans import bronze_jobs
from larder.sources.schemas import BRONZE_RECIPES, SEARCH_RESPONSES
from larder.sources.warehouse import Warehouse


def page(*ids, **more):
    return json.dumps({"results": [{"id": i, "title": f"R{i}"} for i in ids], **more})


# (cuisine, offset, attempt, status, body) of one run in fetch order. African, Asian and American are crawled in this order.
RUN = [
    ("Asian", 0, 1, 200, page(4)),
    ("African", 0, 1, 429, None),
    ("African", 0, 2, 200, page(1, 2)),
    ("American", 100, 1, 200, page(9)),
    ("American", 0, 1, 200, "oops"),
    ("Asian", 100, 1, 200, '{"totalResults": 7}'),
]


def landed(spark, run, batch=1):
    start = datetime(2025, 5, 1)
    rows = [(100 * batch + k, batch, c, None, o, a, s, b, start + timedelta(minutes=k)) for k, (c, o, a, s, b) in enumerate(run)]
    return spark.createDataFrame(rows, SEARCH_RESPONSES)


def outcomes(spark, run):
    rows = crawl.page_outcomes(crawl.attempts(landed(spark, run))).collect()
    return {(r.cuisine, r.offset): (r.outcome, r.results) for r in rows}


def test_a_page_needs_a_json_object(spark):
    bodies = [None, "oops", "[]", "null", "{} x", "{'results': []}", "{}", '{"results": null}', '{"code": 402}', page(1), page(1, code=200)]
    got = outcomes(spark, [("Thai", 100 * k, 1, 200, b) for k, b in enumerate(bodies)])
    bad, end = ("exhausted", 0), ("ok", 0)
    assert [got["Thai", 100 * k] for k in range(len(bodies))] == [bad] * 6 + [end, end, ("api_error", 0), ("ok", 1), ("ok", 1)]


def test_a_failed_page_stops_its_run_in_crawl_order(spark):
    progress = {r.cuisine: (r.pages_counted, r.results_counted, r.complete) for r in crawl.axis_progress(crawl.page_outcomes(crawl.attempts(landed(spark, RUN)))).collect()}
    # The broken first page of American stops it and its second page, though that was fetched before.
    assert progress == {"African": (1, 2, True), "Asian": (2, 1, True), "American": (0, 0, False)}


def test_ingest_counts_the_same_pages_and_closes_their_axes(spark, tmp_path):
    for name, schema in (("bronze_recipes", BRONZE_RECIPES), ("completed_axes", "cuisine string, diet string, completed_at timestamp, rows_written long"),
                         ("pipeline_batches", "batch_id long, started_at timestamp, finished_at timestamp, status string, rows_written long")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    wh = Warehouse.fresh(spark, seed=str(tmp_path), name="crawl")
    out = bronze_jobs.bronze_ingest_job(wh, landed(spark, RUN))
    assert sorted(r.recipe_id for r in out["appended"].collect()) == [1, 2, 4]
    assert sorted((r.cuisine, r.diet, r.rows_written) for r in wh.read("completed_axes").collect()) == [("African", "__none__", 2), ("Asian", "__none__", 1)]
    assert [(r.status, r.rows_written) for r in wh.read("pipeline_batches").collect()] == [("quota_stopped", 3)]
