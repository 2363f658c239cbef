"""Physical plans: filters and column pruning reach the Parquet scans,
top-n reports limit rows per partition before shuffling, and the core
queries run without Python evaluation."""

import contextlib
import io

import pytest

from conftest import data_dir
from larder.plans import analyses, bronze_jobs, reports, silver_jobs, silver_queries


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_mark_filter_is_pushed_to_the_scan(spark, folder):
    text = plan(silver_jobs.incremental_scan(spark, folder))
    assert "PushedFilters" in text and "GreaterThan(loaded_at" in text


def test_scans_read_only_needed_columns(spark, folder):
    text = plan(reports.top_ingredients_by_region(spark, folder))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert any("recipe_id:bigint,ingredient_id:bigint>" in s for s in schemas)
    assert not any("amount" in s or "unit" in s for s in schemas)


@pytest.mark.parametrize("query", [reports.top_ingredients_by_region, reports.top_recipes_by_nutrient,
                                   analyses.high_protein_by_diet])
def test_top_n_is_limited_per_partition(spark, folder, query):
    assert "WindowGroupLimit" in plan(query(spark, folder))


@pytest.mark.parametrize("query", [
    reports.top_ingredients_by_region, reports.avg_nutrients_by_region, analyses.recipe_wide,
    silver_queries.silver_conform, silver_queries.ingredient_name_clean, bronze_jobs.page_scan,
    bronze_jobs.first_seen_dedup, silver_jobs.recipe_upsert,
])
def test_no_python_evaluation(spark, folder, query):
    text = plan(query(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text
