"""Approximate queries stay within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from larder.operators.gold import recipe_region
from larder.plans import analyses
from larder.sources.tables import Tables
from larder.streaming import streams


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_distinct_ingredients_within_five_percent(spark, folder):
    t = Tables(spark, folder)
    pairs = recipe_region(t.recipe_cuisines, t.dim_cuisines)
    exact = dict(pairs.join(t.recipe_ingredients, "recipe_id").groupBy("region")
                 .agg(F.count_distinct("ingredient_id")).collect())
    est = dict(analyses.approx_distinct_ingredients_by_region(spark, folder).collect())
    assert est.keys() == exact.keys()
    for region, n in exact.items():
        assert abs(est[region] - n) <= 0.05 * n


def test_heavy_hitters(spark, folder):
    t = Tables(spark, folder)
    total = t.recipe_ingredients.count()
    exact = dict(t.recipe_ingredients.groupBy("ingredient_id").count().collect())
    got = {r.ingredient_id: r.est_links for r in analyses.approx_top_ingredients(spark, folder).collect()}
    for i, n in exact.items():
        if n >= 0.01 * total:
            assert i in got
        if n < 0.009 * total:
            assert i not in got
    for i, est in got.items():
        assert abs(est - exact[i]) <= 0.001 * total


def test_distinct_recipes_per_batch_stream(spark, folder):
    est = dict(streams.approx_distinct_recipes_per_batch(spark, folder).collect())
    from larder.operators import bronze
    exact = dict(bronze.results(Tables(spark, folder).search_responses)
                 .where(F.col("r.id").isNotNull()).groupBy("batch_id").agg(F.count_distinct("r.id")).collect())
    assert est.keys() == exact.keys()
    for b, n in exact.items():
        assert abs(est[b] - n) <= 0.05 * n
