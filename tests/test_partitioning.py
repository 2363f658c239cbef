"""Results do not depend on how many shuffle partitions the session uses."""

import pytest

from conftest import data_dir
from larder.plans import analyses, bronze_jobs, reports, silver_queries
from oracle import rows_of


@pytest.mark.parametrize("query", [
    reports.top_ingredients_by_region, reports.top_recipes_by_nutrient, analyses.ingredient_pairs,
    analyses.cuisine_cooccurrence, silver_queries.silver_conform, bronze_jobs.first_seen_dedup,
])
def test_same_result_for_any_partition_count(spark, query):
    folder = data_dir("odd")
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "7", "23"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(rows_of(query(spark, folder)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1] == results[2]
