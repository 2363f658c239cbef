"""The cleaning rules against cases worked out by hand."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from larder.functions.cleaning import normalize_tags, normalize_unit
from larder.functions.names import NameRules, with_clean_names
from larder.operators import silver
from larder.operators.gold import percent_half_up
from larder.sources.schemas import BRONZE_RECIPES

# Rules made up for the tests.
RULES = NameRules((
    ("prefix", "tins of "), ("prefix", "ripe "), ("marker", " if you like"), ("marker", " for frying"),
    ("opening", "now "), ("unit", "dl "), ("phrase", "stir well"),
))

# Raw name, cleaned name, reject reason.
NAME_CASES = [
    (None, None, "empty"),
    (' " " ', None, "empty"),
    ("\u2003Olive \t Oil\n", "olive oil", None),
    ('"Fresh" basil', "fresh basil", None),
    ("tins of ripe tomatoes", "tomatoes", None),
    ("very ripe plums", "very ripe plums", None),
    ("butter for frying if you like", "butter", None),
    ("salt, finely ground", "salt", None),
    ("chili (red)", "chili", None),
    ("tofu - one block", "tofu", None),
    ("semi-hard cheese", "semi-hard cheese", None),
    ("basmati rice-500g", "basmati rice", None),
    ("now add milk", None, "opening"),
    ("dl cream", None, "unit"),
    ("cream, stir well", None, "phrase"),
    ("6 eggs", None, "amount"),
    ("stock = water", None, "symbol"),
    ("boneless/skinless chicken", "boneless/skinless chicken", None),
    ("f water", None, "stray_letter"),
    ("to", None, "too_short"),
    ("x" * 61, None, "too_long"),
    ("x" * 60, "x" * 60, None),
]


def clean(spark, names, rules):
    rows = spark.createDataFrame(list(enumerate(names)), "i int, raw string")
    return [(r.name, r.reject_reason) for r in with_clean_names(rows, "raw", rules).orderBy("i").collect()]


def test_names(spark):
    got = clean(spark, [raw for raw, _, _ in NAME_CASES], RULES)
    assert got == [(name, reason) for _, name, reason in NAME_CASES]


def test_a_changed_rule_row_changes_the_names(spark):
    table = spark.createDataFrame([(2, "marker", " .*(x"), (1, "prefix", "Ripe "), (3, None, "y")], "rule_id long, kind string, pattern string")
    assert clean(spark, ["ripe figs .*(x tra"], NameRules.read(table)) == [("figs", None)]
    assert clean(spark, ["ripe figs"], NameRules.read(table.where("rule_id > 1"))) == [("ripe figs", None)]
    assert clean(spark, ["ripe figs"], NameRules.read(None)) == [("ripe figs", None)]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_most_raw_names_clean_to_known_ingredients(spark, sf):
    bronze, rules, known = (spark.read.parquet(f"{data_dir(sf)}/{n}.parquet") for n in ("bronze_recipes", "name_rules", "dim_ingredients"))
    rows = silver.ingredient_name_clean(bronze, NameRules.read(rules)).collect()
    assert all((r.name is None) != (r.reject_reason is None) for r in rows)
    names = {r.ingredient_name for r in known.collect()}
    entries = sum(r.entries for r in rows if r.name)
    assert sum(r.entries for r in rows if r.name in names) > 0.95 * entries


def test_units(spark):
    cases = ["T", "t", "Cup", "Tbsps", "tbsps", "Pinch", "  ", "", None, " grams ", "mL", "ML", "fluid ounces"]
    df = spark.createDataFrame([(c,) for c in cases], "u string")
    got = [r[0] for r in df.select(normalize_unit(F.col("u"))).collect()]
    assert got == ["tbsp", "tsp", "cups", "tbsp", "tbsps", "pinch", None, None, None, "g", "ml", "ml", "fl oz"]


def test_tags(spark):
    df = spark.createDataFrame([("italian, ITALIAN,, tex-mex", "Vegan, vegan"), (None, None),
                                ("\xa0middle eastern\x1f, o'neil", " Gluten Free ,")], "c string, d string")
    got = df.select(normalize_tags(F.col("c"), False), normalize_tags(F.col("d"), True)).collect()
    assert got[0][0] == ["Italian", "Tex-Mex"] and got[0][1] == ["vegan"]
    assert got[1][0] == [] and got[1][1] == []
    assert got[2][0] == ["Middle Eastern", "O'Neil"] and got[2][1] == ["gluten free"]


def bronze_rows(spark, *rows):
    """Bronze rows from (recipe_id, title, cuisines, diets, instructions_raw, extended_ingredients)."""
    when = datetime(2025, 10, 1)
    full = [(i, title, c, d, Decimal("0.25"), *[None] * 7, steps, entries, None, 1, when, when) for i, title, c, d, steps, entries in rows]
    return spark.createDataFrame(full, BRONZE_RECIPES)


def test_conformed_recipe(spark):
    # Made-up entries: ids 0 and null drop out, repeats keep the first entry, a rejected name goes.
    entries = json.dumps([
        {"id": 1, "nameClean": "salt", "amount": 1, "unit": "t"}, {"id": 2, "nameClean": "olive oil", "amount": 2, "unit": "T"},
        {"id": 3, "nameClean": "Olive Oil", "amount": 5, "unit": "cup"}, {"id": 0, "nameClean": "basil", "amount": 1, "unit": "g"},
        {"id": None, "nameClean": "thyme", "amount": 1, "unit": "g"}, {"id": -4, "nameClean": "tins of beans", "amount": None, "unit": " "},
        {"id": 5, "nameClean": "now stir", "amount": 1, "unit": "g"},
    ])
    steps = json.dumps([{"name": "", "steps": [{"number": 2, "step": " Boil.\u2003"}, {"step": None}, {"step": " "}]}, {"steps": None}, {"steps": [{"step": "Serve."}]}])
    bronze = bronze_rows(spark, (1, " Pasta\n", "italian, GREEK,italian", "Vegan", steps, entries), (2, "Soup", None, None, "[]", None), (3, " ", None, None, "[]", entries))
    got = {r.recipe_id: r for r in silver.silver_conform(bronze, RULES).collect()}
    assert sorted(got) == [1, 2]
    assert (got[1].title, got[1].instructions_text, got[1].calories_kcal) == ("Pasta", "Boil. Serve.", Decimal("0.2"))
    assert (got[1].cuisine_tags, got[1].diet_tags) == (["Italian", "Greek"], ["vegan"])
    assert [tuple(i) for i in got[1].ingredients] == [("salt", 1.0, "tsp"), ("olive oil", 2.0, "tbsp"), ("beans", None, None)]
    assert (got[2].instructions_text, got[2].ingredients) == (None, [])
    lists = {r.recipe_id: r.ingredients for r in silver.ingredient_extract(bronze, RULES).collect()}
    assert lists[1] == lists[3] == got[1].ingredients and lists[2] == []


# Made-up JSON texts of every kind, with the number of elements they hold.
JSON_TEXTS = [
    ('{"a": 1}', 1), ('[{"a": 1}, {"a": 2}]', 2), (" [1, null]\n", 2), ("[]", 0), ("5", 0), ('"x"', 0), ("null", 0), ("{oops", 0), (None, 0), ("", 0),
    ("[1,2] x", 0), ("['a']", 0), ("[1],[2]", 0), ("[1]],[[2]", 0), ('{"a": 1}, {"a": 2}', 0), ("[1", 0), ("[NaN]", 0),
]


def test_only_whole_json_values_count(spark):
    rows = bronze_rows(spark, *[(i, "x", None, None, text, text) for i, (text, _) in enumerate(JSON_TEXTS)])
    got = [(r.instruction_groups, r.ingredient_entries) for r in silver.json_decode(rows).orderBy("recipe_id").collect()]
    assert got == [(n, n) for _, n in JSON_TEXTS]
    good, bad = '[{"steps": [{"step": "Mix."}]}]', "[{'steps': [{'step': 'Mix.'}]}]"
    rows = bronze_rows(spark, *[(i, "x", None, None, text, None) for i, text in enumerate((good, good[1:-1], good + " x", bad))])
    assert [r.instructions_text for r in silver.instructions_text(rows).orderBy("recipe_id").collect()] == ["Mix.", "Mix.", None, None]


def test_percentages_of_large_totals(spark):
    rows = spark.createDataFrame([(50, 1_000_001), (23, 160), (1, 3_000_000_000), (2_999_999_999, 3_000_000_000)], "c long, t long")
    got = [str(r[0]) for r in rows.select(percent_half_up("c", "t")).collect()]
    assert got == ["0.00", "14.38", "0.00", "100.00"]
