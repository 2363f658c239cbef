"""Every query with one exact answer equals its reference SQL (DuckDB) on the
smallest tables and on the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from conftest import data_dir
from larder.operators import analytics, bronze_sql, gold, silver_sql
from larder.plans import analyses, bronze_jobs, gold_jobs, reports, silver_jobs, silver_queries
from larder.streaming import streams
from oracle import assert_same, duck

CASES = {
    "recipe_region": (reports.recipe_region, gold.RECIPE_REGION_SQL),
    "region_totals": (reports.region_totals, gold.REGION_TOTALS_SQL),
    "top_ingredients_by_region": (reports.top_ingredients_by_region, gold.TOP_INGREDIENTS_BY_REGION_SQL),
    "ingredient_list": (reports.ingredient_list, gold.INGREDIENT_LIST_SQL),
    "top_recipes_by_nutrient": (reports.top_recipes_by_nutrient, gold.TOP_RECIPES_BY_NUTRIENT_SQL),
    "diet_options_by_region": (reports.diet_options_by_region, gold.DIET_OPTIONS_BY_REGION_SQL),
    "avg_nutrients_by_region": (reports.avg_nutrients_by_region, gold.AVG_NUTRIENTS_BY_REGION_SQL),
    "ingredient_frequency_by_region": (reports.ingredient_frequency_by_region,
                                       gold.INGREDIENT_FREQUENCY_BY_REGION_SQL),
    "recipe_search": (analyses.recipe_search, analytics.RECIPE_SEARCH_SQL),
    "high_protein_by_diet": (analyses.high_protein_by_diet, analytics.HIGH_PROTEIN_BY_DIET_SQL),
    "avg_nutrients_by_diet": (analyses.avg_nutrients_by_diet, analytics.AVG_NUTRIENTS_BY_DIET_SQL),
    "avg_nutrients_by_cuisine": (analyses.avg_nutrients_by_cuisine, analytics.AVG_NUTRIENTS_BY_CUISINE_SQL),
    "cuisine_cooccurrence": (analyses.cuisine_cooccurrence, analytics.CUISINE_COOCCURRENCE_SQL),
    "ingredient_pairs": (analyses.ingredient_pairs, analytics.INGREDIENT_PAIRS_SQL),
    "recipe_wide": (analyses.recipe_wide, analytics.RECIPE_WIDE_SQL),
    "calorie_histogram_by_region": (analyses.calorie_histogram_by_region, analytics.CALORIE_HISTOGRAM_BY_REGION_SQL),
    "recipes_without_region": (analyses.recipes_without_region, analytics.RECIPES_WITHOUT_REGION_SQL),
    "unit_usage": (analyses.unit_usage, analytics.UNIT_USAGE_SQL),
    "gold_create": (gold_jobs.gold_create, gold.GOLD_CREATE_SQL),
    "gold_refresh": (gold_jobs.gold_refresh, gold.GOLD_REFRESH_SQL),
    "json_decode": (silver_queries.json_decode, silver_sql.JSON_DECODE_SQL),
    "tag_normalize": (silver_queries.tag_normalize, silver_sql.TAG_NORMALIZE_SQL),
    "instructions_text": (silver_queries.instructions_text, silver_sql.INSTRUCTIONS_TEXT_SQL),
    "nutrient_round": (silver_queries.nutrient_round, silver_sql.NUTRIENT_ROUND_SQL),
    "validate_split": (silver_queries.validate_split, silver_sql.VALIDATE_SPLIT_SQL),
    "quarantine_report": (silver_queries.quarantine_report, silver_sql.QUARANTINE_REPORT_SQL),
    "unit_normalize": (silver_queries.unit_normalize, silver_sql.UNIT_NORMALIZE_SQL),
    "unknown_cuisine_tags": (silver_queries.unknown_cuisine_tags, silver_sql.UNKNOWN_CUISINE_TAGS_SQL),
    "bronze_duplicate_report": (silver_queries.bronze_duplicate_report, silver_sql.BRONZE_DUPLICATE_REPORT_SQL),
    "incremental_scan": (silver_jobs.incremental_scan, silver_sql.INCREMENTAL_SCAN_SQL),
    "watermark_advance": (silver_jobs.watermark_advance, silver_sql.WATERMARK_ADVANCE_SQL),
    "dim_cuisines_seed": (silver_jobs.dim_cuisines_seed, silver_sql.DIM_CUISINES_SEED_SQL),
    "missed_by_mark": (silver_jobs.missed_by_mark, silver_sql.MISSED_BY_MARK_SQL),
    "dim_upsert": (silver_jobs.dim_upsert, silver_sql.DIM_UPSERT_SQL),
    "cuisine_bridge": (silver_jobs.cuisine_bridge, silver_sql.CUISINE_BRIDGE_SQL),
    "diet_bridge": (silver_jobs.diet_bridge, silver_sql.DIET_BRIDGE_SQL),
    "bridge_replace": (silver_jobs.bridge_replace, silver_sql.BRIDGE_REPLACE_SQL),
    "silver_rebuild": (silver_jobs.silver_rebuild, silver_sql.SILVER_REBUILD_SQL),
    "silver_sync": (silver_jobs.silver_sync, silver_sql.SILVER_SYNC_SQL),
    "integrity_audit": (silver_jobs.integrity_audit, silver_sql.INTEGRITY_AUDIT_SQL),
    "recipe_history": (silver_jobs.recipe_history, silver_sql.RECIPE_HISTORY_SQL),
    "silver_reconcile": (silver_jobs.silver_reconcile, silver_sql.SILVER_RECONCILE_SQL),
    "recipes_from_pantry": (analyses.recipes_from_pantry, analytics.RECIPES_FROM_PANTRY_SQL),
    "page_scan": (bronze_jobs.page_scan, bronze_sql.PAGE_SCAN_SQL),
    "nutrient_lookup": (bronze_jobs.nutrient_lookup, bronze_sql.NUTRIENT_LOOKUP_SQL),
    "bronze_flatten": (bronze_jobs.bronze_flatten, bronze_sql.BRONZE_FLATTEN_SQL),
    "first_seen_dedup": (bronze_jobs.first_seen_dedup, bronze_sql.FIRST_SEEN_DEDUP_SQL),
    "bronze_append": (bronze_jobs.bronze_append, bronze_sql.BRONZE_APPEND_SQL),
    "pending_axes": (bronze_jobs.pending_axes, bronze_sql.PENDING_AXES_SQL),
    "page_outcomes": (bronze_jobs.page_outcomes, bronze_sql.PAGE_OUTCOMES_SQL),
    "axis_progress": (bronze_jobs.axis_progress, bronze_sql.AXIS_PROGRESS_SQL),
    "batch_ledger": (bronze_jobs.batch_ledger, bronze_sql.BATCH_LEDGER_SQL),
    "crawl_coverage": (bronze_jobs.crawl_coverage, bronze_sql.CRAWL_COVERAGE_SQL),
    "crawl_outcomes_hourly": (streams.crawl_outcomes_hourly, bronze_sql.CRAWL_OUTCOMES_HOURLY_SQL),
    "bronze_ingest": (bronze_jobs.bronze_ingest, bronze_sql.BRONZE_INGEST_SQL),
    "bronze_stream_ingest": (streams.bronze_stream_ingest, bronze_sql.BRONZE_STREAM_INGEST_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, folder, con, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, folder), con, sql)
