"""Reference SQL (DuckDB, tables as views under their names) stating what the
silver cleaning, merge and audit queries return. The tests compare the
DataFrame results with these statements. Name cleaning is not restated here;
its tests compare with a plain per-row statement of the rules instead."""

from larder.functions.text import PY_WHITESPACE
from larder.rules import CUISINE_REGION, NUTRIENTS, UNIT_ALIASES

WS = "(" + " || ".join(f"chr({ord(c)})" for c in PY_WHITESPACE) + ")"


def strip(x):
    return f"trim({x}, {WS})"


def title(x):
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
            f"lambda p: upper(p[1]) || lower(p[2:])), '')")


def tags(x, lower):
    pieces = f"list_transform(string_split(coalesce({x}, ''), ','), lambda p: {('lower(' + strip('p') + ')') if lower else title(strip('p'))})"
    kept = f"list_filter({pieces}, lambda p: p <> '')"
    return f"list_filter({kept}, lambda p, i: list_position({kept}, p) = i)"


def json_array(x):
    return (f"CASE WHEN json_valid({x}) AND json_type(CAST({x} AS JSON)) = 'ARRAY' THEN CAST(CAST({x} AS JSON) AS JSON[]) "
            f"WHEN json_valid({x}) AND json_type(CAST({x} AS JSON)) = 'OBJECT' THEN [CAST({x} AS JSON)] "
            f"ELSE CAST([] AS JSON[]) END")


def count_elements(x):
    return (f"CAST(CASE WHEN json_valid({x}) AND json_type(CAST({x} AS JSON)) = 'ARRAY' THEN json_array_length(CAST({x} AS JSON)) "
            f"WHEN json_valid({x}) AND json_type(CAST({x} AS JSON)) = 'OBJECT' THEN 1 ELSE 0 END AS INTEGER)")


def instructions(x):
    steps = (f"flatten(list_transform({json_array(x)}, lambda g: CASE WHEN json_type(json_extract(g, '$.steps')) = 'ARRAY' "
             f"THEN CAST(json_extract(g, '$.steps') AS JSON[]) ELSE CAST([] AS JSON[]) END))")
    step_text = strip("json_extract_string(s, '$.step')")
    texts = f"list_filter(list_transform({steps}, lambda s: {step_text}), lambda t: t IS NOT NULL AND t <> '')"
    return f"CASE WHEN len({texts}) > 0 THEN array_to_string({texts}, ' ') END"


def rounded(c):
    return f"CAST(round_even({c}, 1) AS DECIMAL(20,1))"


def invalid_reason():
    neg = " OR ".join(f"coalesce(round_even({c}, 1) < 0, false)" for c in NUTRIENTS)
    return (f"CASE WHEN title IS NULL OR {strip('title')} = '' THEN 'blank_title' "
            f"WHEN {neg} THEN 'negative_nutrient' END")


JSON_DECODE_SQL = f"""
SELECT recipe_id, batch_id, loaded_at, {count_elements('instructions_raw')} AS instruction_groups,
       {count_elements('extended_ingredients')} AS ingredient_entries
FROM bronze_recipes
"""

TAG_NORMALIZE_SQL = f"""
SELECT recipe_id, loaded_at, {tags('cuisines', False)} AS cuisine_tags, {tags('diets', True)} AS diet_tags
FROM bronze_recipes
"""

INSTRUCTIONS_TEXT_SQL = f"""
SELECT recipe_id, loaded_at, {instructions('instructions_raw')} AS instructions_text FROM bronze_recipes
"""

NUTRIENT_ROUND_SQL = f"""
SELECT recipe_id, loaded_at, {", ".join(rounded(c) + " AS " + c for c in NUTRIENTS)} FROM bronze_recipes
"""

VALIDATE_SPLIT_SQL = f"""
SELECT recipe_id, batch_id, loaded_at, reason IS NULL AS valid, reason
FROM (SELECT *, {invalid_reason()} AS reason FROM bronze_recipes) b
"""

QUARANTINE_REPORT_SQL = f"""
SELECT batch_id, reason, count(*) AS rows, count(DISTINCT recipe_id) AS recipes
FROM (SELECT *, {invalid_reason()} AS reason FROM bronze_recipes) b
WHERE reason IS NOT NULL GROUP BY ALL
"""

ALIASES = "(VALUES " + ", ".join(f"('{k}', '{v}')" for k, v in UNIT_ALIASES.items()) + ") AS a(alias, unit)"

UNIT_NORMALIZE_SQL = f"""
WITH e AS (
  SELECT json_extract_string(x, '$.unit') AS raw_unit
  FROM (SELECT unnest({json_array('extended_ingredients')}) AS x FROM bronze_recipes) u
),
c AS (SELECT raw_unit, count(*) AS uses FROM e GROUP BY raw_unit),
s AS (SELECT raw_unit, uses, {strip('raw_unit')} AS st FROM c)
SELECT raw_unit,
  CASE WHEN raw_unit IS NULL OR st = '' THEN NULL
       ELSE coalesce((SELECT unit FROM {ALIASES} WHERE alias = st),
                     (SELECT unit FROM {ALIASES} WHERE alias = lower(st)), lower(st)) END AS unit,
  uses
FROM s
"""

UNKNOWN_CUISINE_TAGS_SQL = f"""
WITH t AS (SELECT recipe_id, unnest({tags('cuisines', False)}) AS tag FROM bronze_recipes)
SELECT tag, count(*) AS rows, count(DISTINCT recipe_id) AS recipes
FROM t WHERE tag NOT IN (SELECT cuisine_name FROM dim_cuisines WHERE cuisine_name IS NOT NULL)
GROUP BY tag
"""

VERSION_COLS = ["title", "cuisines", "diets", *NUTRIENTS, "instructions_raw", "extended_ingredients", "cuisine_filter"]

BRONZE_DUPLICATE_REPORT_SQL = f"""
SELECT recipe_id, count(*) AS rows, count(DISTINCT ({", ".join(VERSION_COLS)})) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM bronze_recipes GROUP BY recipe_id HAVING count(*) > 1
"""

MARK = "(SELECT max(last_loaded_at) FROM sync_state WHERE pipeline = 'bronze_to_silver_recipes')"
INCREMENT = f"SELECT * FROM bronze_recipes WHERE {MARK} IS NULL OR loaded_at > {MARK}"

INCREMENTAL_SCAN_SQL = f"SELECT recipe_id, batch_id, loaded_at FROM ({INCREMENT}) i"

WATERMARK_ADVANCE_SQL = f"""
SELECT pipeline, last_loaded_at FROM sync_state WHERE pipeline <> 'bronze_to_silver_recipes'
UNION ALL
SELECT 'bronze_to_silver_recipes', coalesce((SELECT max(loaded_at) FROM ({INCREMENT}) i), {MARK})
WHERE coalesce((SELECT max(loaded_at) FROM ({INCREMENT}) i), {MARK}) IS NOT NULL
"""

SEED = "(VALUES " + ", ".join(
    f"({i}, '{n}', {('NULL' if r is None else repr(r))})" for i, (n, r) in enumerate(CUISINE_REGION.items())
) + ") AS s(seq, cuisine_name, region)"

DIM_CUISINES_SEED_SQL = f"""
SELECT cuisine_id, cuisine_name, region FROM dim_cuisines
UNION ALL
SELECT (SELECT coalesce(max(cuisine_id), 0) FROM dim_cuisines) + row_number() OVER (ORDER BY seq),
       cuisine_name, region
FROM {SEED} WHERE cuisine_name NOT IN (SELECT cuisine_name FROM dim_cuisines WHERE cuisine_name IS NOT NULL)
"""

MISSED_BY_MARK_SQL = f"""
SELECT recipe_id, batch_id, loaded_at, bool_and(reason IS NULL) AS valid
FROM (SELECT *, {invalid_reason()} AS reason FROM bronze_recipes) b
WHERE {MARK} IS NOT NULL AND loaded_at <= {MARK}
  AND recipe_id NOT IN (SELECT recipe_id FROM silver_recipes WHERE recipe_id IS NOT NULL)
GROUP BY ALL
"""

LATEST_ORDER = ", ".join(["loaded_at DESC NULLS LAST", "batch_id DESC NULLS LAST", "extracted_at DESC NULLS LAST"]
                         + [f"{c} DESC NULLS LAST" for c in VERSION_COLS])

LATEST = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY recipe_id ORDER BY {LATEST_ORDER}) AS k
  FROM ({INCREMENT}) i WHERE {invalid_reason()} IS NULL
) x WHERE k = 1
"""

NEW_DIET_NAMES = f"SELECT DISTINCT unnest({tags('diets', True)}) AS diet_name FROM ({LATEST}) l"

DIM_UPSERT_SQL = f"""
SELECT diet_id, diet_name FROM dim_diets
UNION ALL
SELECT (SELECT coalesce(max(diet_id), 0) FROM dim_diets) + row_number() OVER (ORDER BY diet_name COLLATE "binary"),
       diet_name
FROM ({NEW_DIET_NAMES}) n WHERE diet_name NOT IN (SELECT diet_name FROM dim_diets WHERE diet_name IS NOT NULL)
"""

CUISINE_BRIDGE_SQL = f"""
SELECT DISTINCT l.recipe_id, d.cuisine_id
FROM (SELECT recipe_id, unnest({tags('cuisines', False)}) AS tag FROM ({LATEST}) x) l
JOIN dim_cuisines d ON d.cuisine_name = l.tag
"""

DIET_BRIDGE_SQL = f"""
SELECT DISTINCT l.recipe_id, d.diet_id
FROM (SELECT recipe_id, unnest({tags('diets', True)}) AS tag FROM ({LATEST}) x) l
JOIN ({DIM_UPSERT_SQL}) d ON d.diet_name = l.tag
"""

BRIDGE_REPLACE_SQL = f"""
SELECT DISTINCT recipe_id, cuisine_id FROM (
  SELECT recipe_id, cuisine_id FROM recipe_cuisines WHERE recipe_id NOT IN (SELECT recipe_id FROM ({LATEST}) l)
  UNION ALL
  {CUISINE_BRIDGE_SQL}
) b
"""

ALL_LATEST = LATEST.replace(f"({INCREMENT}) i", "bronze_recipes")

SILVER_REBUILD_SQL = f"""
SELECT recipe_id, {strip("coalesce(title, '')")} AS title, {instructions('instructions_raw')} AS instructions_text,
       {", ".join(rounded(c) + " AS " + c for c in NUTRIENTS)}
FROM ({ALL_LATEST}) l
"""

SILVER_SYNC_SQL = f"""
WITH i AS (SELECT *, {invalid_reason()} AS reason FROM ({INCREMENT}) x)
SELECT count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rows_skipped,
       count(DISTINCT recipe_id) FILTER (WHERE reason IS NULL) AS recipes_upserted,
       coalesce(max(loaded_at), {MARK}) AS new_mark
FROM i
"""


def _audit(table, rule, column, sql):
    return f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, CAST(({sql}) AS BIGINT) AS violations"


def _pk(table, cols):
    keys = ", ".join(cols)
    nulls = " OR ".join(f"{c} IS NULL" for c in cols)
    return _audit(table, "primary_key", ",".join(cols),
                  f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n, bool_or({nulls}) AS has_null "
                  f"FROM {table} GROUP BY {keys}) g WHERE n > 1 OR has_null")


def _unique(table, col):
    return _audit(table, "unique", col, f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} "
                                         f"WHERE {col} IS NOT NULL GROUP BY {col}) g WHERE n > 1")


def _not_null(table, col):
    return _audit(table, "not_null", col, f"SELECT count(*) FROM {table} WHERE {col} IS NULL")


def _fk(table, col, target, tcol):
    return _audit(table, "foreign_key", col,
                  f"SELECT count(*) FROM {table} t WHERE NOT EXISTS (SELECT 1 FROM {target} x WHERE x.{tcol} = t.{col})")


_checks = [_pk("bronze_recipes", ["recipe_id"]), _pk("silver_recipes", ["recipe_id"])]
for _dim, _id, _name in (("dim_cuisines", "cuisine_id", "cuisine_name"), ("dim_diets", "diet_id", "diet_name"),
                         ("dim_ingredients", "ingredient_id", "ingredient_name")):
    _checks += [_pk(_dim, [_id]), _unique(_dim, _name), _not_null(_dim, _name)]
for _bridge, _dim, _id in (("recipe_cuisines", "dim_cuisines", "cuisine_id"), ("recipe_diets", "dim_diets", "diet_id"),
                           ("recipe_ingredients", "dim_ingredients", "ingredient_id")):
    _checks += [_pk(_bridge, ["recipe_id", _id]), _fk(_bridge, "recipe_id", "silver_recipes", "recipe_id"),
                _fk(_bridge, _id, _dim, _id)]
_checks += [_not_null("silver_recipes", "title"), _not_null("bronze_recipes", "batch_id")]
INTEGRITY_AUDIT_SQL = "\nUNION ALL\n".join(_checks)


VERSION_ASC = LATEST_ORDER.replace("DESC NULLS LAST", "ASC NULLS FIRST")
CONTENT = ["title", "cuisines", "diets", *NUTRIENTS, "instructions_raw", "extended_ingredients"]


def _differing(columns, one, two):
    cases = ", ".join(f"CASE WHEN {one}.{c} IS DISTINCT FROM {two}.{c} THEN '{c}' END" for c in columns)
    return f"list_filter([{cases}], lambda c: c IS NOT NULL)"


RECIPE_HISTORY_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY recipe_id ORDER BY {VERSION_ASC}) AS k FROM bronze_recipes
),
opened AS (
  SELECT n.*, CASE WHEN b.k IS NULL THEN [] ELSE {_differing(CONTENT, "b", "n")} END AS changed
  FROM numbered n LEFT JOIN numbered b ON b.recipe_id = n.recipe_id AND b.k = n.k - 1
)
SELECT recipe_id, CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, batch_id, changed
FROM opened WHERE k = 1 OR len(changed) > 0
WINDOW w AS (PARTITION BY recipe_id ORDER BY k)
"""

SILVER_RECONCILE_SQL = f"""
WITH want AS (
  SELECT recipe_id, loaded_at, {strip("title")} AS title, {instructions('instructions_raw')} AS instructions_text,
         {", ".join(rounded(c) + " AS " + c for c in NUTRIENTS)}
  FROM ({ALL_LATEST}) l
),
compared AS (
  SELECT coalesce(w.recipe_id, s.recipe_id) AS recipe_id, w.loaded_at,
         CASE WHEN s.recipe_id IS NULL THEN 'missing' WHEN w.recipe_id IS NULL THEN 'unexplained' ELSE 'stale' END AS status,
         CASE WHEN s.recipe_id IS NULL OR w.recipe_id IS NULL THEN []
              ELSE {_differing(["title", "instructions_text", *NUTRIENTS], "w", "s")} END AS differing
  FROM want w FULL JOIN silver_recipes s ON w.recipe_id = s.recipe_id
)
SELECT recipe_id, status, differing, status <> 'unexplained' AND ({MARK} IS NULL OR loaded_at > {MARK}) AS pending
FROM compared WHERE status <> 'stale' OR len(differing) > 0
"""
