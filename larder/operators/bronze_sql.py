"""Reference SQL (DuckDB, tables as views under their names) stating what the
bronze and crawl queries return. The tests compare the DataFrame results with
these statements."""

from larder.rules import CUISINES, DIETS, NUTRIENT_API_NAMES

ATTEMPTS = """
SELECT DISTINCT ON (attempt_id) * FROM search_responses
"""

RESULTS = f"""
WITH a AS ({ATTEMPTS}),
p AS (
  SELECT attempt_id, batch_id, cuisine, diet, "offset", attempt, fetched_at, json_extract(body, '$.results') AS res
  FROM a
  WHERE http_status = 200 AND json_valid(body) AND json_type(json_extract(body, '$.results')) = 'ARRAY'
)
SELECT p.*, CAST(i AS INTEGER) AS position, json_extract(res, '$[' || i || ']') AS r
FROM p, range(CAST(json_array_length(res) AS BIGINT)) t(i)
"""

PAGE_SCAN_SQL = f"""
WITH r AS ({RESULTS})
SELECT attempt_id, position, batch_id, cuisine, diet, "offset", TRY_CAST(json_extract(r, '$.id') AS BIGINT) AS recipe_id
FROM r
"""


def nutrient_sql(label, api):
    return (f"(SELECT TRY_CAST(json_extract(n, '$.amount') AS DECIMAL(28,10)) FROM "
            f"(SELECT unnest(CAST(json_extract(r, '$.nutrition.nutrients') AS JSON[])) AS n, "
            f"generate_subscripts(CAST(json_extract(r, '$.nutrition.nutrients') AS JSON[]), 1) AS k) "
            f"WHERE lower(json_extract_string(n, '$.name')) = '{api.lower()}' ORDER BY k LIMIT 1) AS {label}")


NUTRIENTS = list(NUTRIENT_API_NAMES.items())

NUTRIENT_LOOKUP_SQL = f"""
WITH r AS ({RESULTS})
SELECT attempt_id, position, TRY_CAST(json_extract(r, '$.id') AS BIGINT) AS recipe_id,
  {", ".join(nutrient_sql(l, a) for l, a in NUTRIENTS)}
FROM r
"""


def joined(path):
    return (f"CASE WHEN json_type(json_extract(r, '{path}')) = 'ARRAY' AND json_array_length(json_extract(r, '{path}')) > 0 "
            f"THEN array_to_string(CAST(json_extract(r, '{path}') AS VARCHAR[]), ', ') END")


def has(path):
    return (f"coalesce(json_type(json_extract(r, '{path}')) = 'ARRAY' AND json_array_length(json_extract(r, '{path}')) > 0, false)")


BRONZE_FLATTEN_SQL = f"""
WITH r AS ({RESULTS})
SELECT attempt_id, position, TRY_CAST(json_extract(r, '$.id') AS BIGINT) AS recipe_id,
  json_extract_string(r, '$.title') AS title,
  {joined('$.cuisines')} AS cuisines, {joined('$.diets')} AS diets,
  {has('$.analyzedInstructions')} AS has_instructions, {has('$.extendedIngredients')} AS has_ingredients,
  cuisine AS cuisine_filter
FROM r
"""

CL = "[" + ", ".join(f"'{c}'" for c in CUISINES) + "]"
DL = "[" + ", ".join(f"'{d}'" for d in DIETS) + "]"
NC, ND = len(CUISINES), len(DIETS)
AXIS_RANK = (f"coalesce(CASE WHEN cuisine IS NOT NULL AND diet IS NULL AND list_position({CL}, cuisine) > 0 THEN list_position({CL}, cuisine) "
             f"WHEN cuisine IS NULL AND diet IS NOT NULL AND list_position({DL}, diet) > 0 THEN {NC} + list_position({DL}, diet) "
             f"WHEN list_position({CL}, cuisine) > 0 AND list_position({DL}, diet) > 0 "
             f"THEN {NC + ND} + (list_position({CL}, cuisine) - 1) * {ND} + list_position({DL}, diet) END, 1073741824)")

FINAL_STATUS = """
SELECT batch_id, cuisine, diet, "offset", arg_max(http_status, attempt) AS final_status
FROM search_responses GROUP BY ALL
"""

FIRST_SEEN_DEDUP_SQL = f"""
WITH s AS ({PAGE_SCAN_SQL}),
f AS ({FINAL_STATUS}),
g AS (
  SELECT s.* FROM s JOIN f
    ON s.batch_id = f.batch_id AND s.cuisine IS NOT DISTINCT FROM f.cuisine AND s.diet IS NOT DISTINCT FROM f.diet
   AND s."offset" = f."offset"
  WHERE f.final_status = 200 AND s.recipe_id IS NOT NULL
),
r AS (SELECT *, {AXIS_RANK} AS axis_rank FROM g),
o AS (
  SELECT *, row_number() OVER (PARTITION BY recipe_id ORDER BY batch_id, axis_rank, "offset", position, attempt_id) AS k,
         count(*) OVER (PARTITION BY recipe_id) AS sightings
  FROM r
)
SELECT recipe_id, attempt_id, position, batch_id, cuisine AS cuisine_filter, sightings FROM o WHERE k = 1
"""

BRONZE_APPEND_SQL = f"""
SELECT recipe_id, batch_id FROM ({FIRST_SEEN_DEDUP_SQL}) f
WHERE recipe_id NOT IN (SELECT recipe_id FROM bronze_recipes WHERE recipe_id IS NOT NULL)
"""

AXIS_PLAN = f"""
WITH c AS (SELECT unnest({CL}) AS cuisine), d AS (SELECT unnest({DL}) AS diet),
axes AS (
  SELECT cuisine, NULL::VARCHAR AS diet FROM c
  UNION ALL SELECT NULL::VARCHAR, diet FROM d
  UNION ALL SELECT cuisine, diet FROM c, d
)
SELECT CAST({AXIS_RANK} AS INTEGER) AS axis_rank, cuisine, diet,
       CASE WHEN diet IS NULL THEN cuisine WHEN cuisine IS NULL THEN diet ELSE cuisine || '+' || diet END AS label
FROM axes
"""

PENDING_AXES_SQL = f"""
SELECT * FROM ({AXIS_PLAN}) p
WHERE NOT EXISTS (SELECT 1 FROM completed_axes c
                  WHERE c.cuisine = coalesce(p.cuisine, '__none__') AND c.diet = coalesce(p.diet, '__none__'))
"""

ATTEMPT_ROWS = f"""
SELECT attempt_id, batch_id, cuisine, diet, "offset", attempt, http_status, fetched_at,
  http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON)) = 'OBJECT' AS is_object,
  CASE WHEN http_status = 200 AND json_valid(body) THEN TRY_CAST(json_extract(body, '$.code') AS BIGINT) END AS code,
  CASE WHEN http_status = 200 AND json_valid(body) AND json_type(json_extract(body, '$.results')) = 'ARRAY'
       THEN CAST(json_array_length(json_extract(body, '$.results')) AS INTEGER) END AS n_results,
  CASE WHEN http_status = 200 AND json_valid(body) THEN TRY_CAST(json_extract(body, '$.totalResults') AS BIGINT) END AS total_results
FROM ({ATTEMPTS}) a
"""

OUTCOMES = f"""
WITH t AS ({ATTEMPT_ROWS}),
p AS (
  SELECT batch_id, cuisine, diet, "offset", CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
         arg_max(http_status, attempt) AS final_status, arg_max(code, attempt) AS code,
         arg_max(n_results, attempt) AS n_results, arg_max(coalesce(is_object, false), attempt) AS is_object,
         max(attempt) AS final_attempt
  FROM t GROUP BY ALL
)
SELECT batch_id, cuisine, diet, "offset", attempts, final_status, final_attempt,
  CASE WHEN final_status = 402 THEN 'quota'
       WHEN final_status = 200 AND code IS NOT NULL AND code <> 200 THEN 'api_error'
       WHEN final_status IS NULL OR final_status <> 200 OR NOT is_object THEN 'exhausted'
       ELSE 'ok' END AS outcome,
  n_results
FROM p
"""

PAGE_OUTCOMES_SQL = f"""
SELECT batch_id, cuisine, diet, "offset", attempts, final_status, outcome,
       CAST(CASE WHEN outcome = 'ok' THEN coalesce(n_results, 0) ELSE 0 END AS INTEGER) AS results
FROM ({OUTCOMES}) o
"""

AXIS_PROGRESS_SQL = f"""
WITH o AS (SELECT *, {AXIS_RANK} AS axis_rank FROM ({PAGE_OUTCOMES_SQL}) x),
s AS (SELECT batch_id, min((axis_rank, "offset")) AS stop FROM o WHERE outcome <> 'ok' GROUP BY batch_id),
m AS (SELECT o.*, s.stop IS NULL OR (o.axis_rank, o."offset") < s.stop AS counted FROM o LEFT JOIN s USING (batch_id)),
a AS (
  SELECT batch_id, cuisine, diet,
    CAST(count(*) FILTER (WHERE counted) AS INTEGER) AS pages_counted,
    CAST(coalesce(sum(results) FILTER (WHERE counted), 0) AS BIGINT) AS results_counted,
    coalesce(bool_or(counted AND results < 100), false) AS short,
    count(DISTINCT "offset") FILTER (WHERE counted AND results = 100) AS full_offsets,
    min("offset") FILTER (WHERE counted AND results = 100) AS min_full,
    max("offset") FILTER (WHERE counted AND results = 100) AS max_full
  FROM m GROUP BY ALL
)
SELECT batch_id, cuisine, diet, pages_counted, results_counted,
  short OR (NOT short AND full_offsets = 10 AND min_full = 0 AND max_full = 900) AS complete,
  (NOT short AND full_offsets = 10 AND min_full = 0 AND max_full = 900) AS truncated
FROM a
"""

BATCH_LEDGER_SQL = f"""
WITH t AS ({ATTEMPT_ROWS}),
times AS (SELECT batch_id, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch FROM t GROUP BY batch_id),
pages AS (SELECT batch_id, count(*) AS pages, count(*) FILTER (WHERE outcome = 'ok') AS pages_ok
          FROM ({PAGE_OUTCOMES_SQL}) o GROUP BY batch_id),
w AS (SELECT batch_id, count(*) AS rows_written FROM ({BRONZE_APPEND_SQL}) b GROUP BY batch_id)
SELECT times.batch_id, first_fetch, last_fetch, pages, pages_ok,
  CASE WHEN pages_ok < pages THEN 'quota_stopped' ELSE 'success' END AS status,
  coalesce(w.rows_written, 0) AS rows_written
FROM times LEFT JOIN pages USING (batch_id) LEFT JOIN w USING (batch_id)
"""

CRAWL_COVERAGE_SQL = f"""
WITH t AS (SELECT * FROM ({ATTEMPT_ROWS}) x WHERE http_status = 200 AND n_results IS NOT NULL),
pg AS (
  SELECT cuisine, diet, max(total_results) AS reported, count(DISTINCT (batch_id, "offset")) AS pages,
         count(DISTINCT (batch_id, "offset")) FILTER (WHERE n_results = 100) AS full_pages
  FROM t GROUP BY ALL
),
ids AS (
  SELECT t.cuisine, t.diet, count(DISTINCT s.recipe_id) AS retrieved
  FROM t JOIN ({PAGE_SCAN_SQL}) s ON s.attempt_id = t.attempt_id
  WHERE s.recipe_id IS NOT NULL GROUP BY ALL
)
SELECT pg.cuisine, pg.diet, reported, coalesce(retrieved, 0) AS retrieved, pages, full_pages,
       coalesce(reported > 1000, false) AS capped
FROM pg LEFT JOIN ids ON pg.cuisine IS NOT DISTINCT FROM ids.cuisine AND pg.diet IS NOT DISTINCT FROM ids.diet
"""

CRAWL_OUTCOMES_HOURLY_SQL = f"""
SELECT CAST(date_trunc('hour', fetched_at) AS TIMESTAMPTZ) AS hour,
  CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status = 402 THEN 'quota'
       WHEN http_status = 429 THEN 'rate_limited' WHEN http_status <> 200 THEN 'server_error'
       WHEN code IS NOT NULL AND code <> 200 THEN 'api_error' ELSE 'ok' END AS class,
  count(*) AS attempts
FROM ({ATTEMPT_ROWS}) t GROUP BY ALL
"""

BRONZE_INGEST_SQL = f"""
WITH o AS (SELECT *, {AXIS_RANK} AS axis_rank FROM ({OUTCOMES}) x),
stops AS (SELECT batch_id, min((axis_rank, "offset")) AS stop FROM o WHERE outcome <> 'ok' GROUP BY batch_id),
counted AS (
  SELECT o.* FROM o LEFT JOIN stops USING (batch_id)
  WHERE (stops.stop IS NULL OR (o.axis_rank, o."offset") < stops.stop)
    AND NOT EXISTS (SELECT 1 FROM completed_axes c WHERE c.cuisine = coalesce(o.cuisine, '__none__')
                    AND c.diet = coalesce(o.diet, '__none__'))
),
r AS ({RESULTS}),
rows AS (
  SELECT r.* FROM r JOIN counted c ON r.batch_id = c.batch_id AND r.cuisine IS NOT DISTINCT FROM c.cuisine
    AND r.diet IS NOT DISTINCT FROM c.diet AND r."offset" = c."offset" AND r.attempt = c.final_attempt
),
ranked AS (
  SELECT *, TRY_CAST(json_extract(r, '$.id') AS BIGINT) AS recipe_id, {AXIS_RANK} AS axis_rank FROM rows
),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY recipe_id ORDER BY batch_id, axis_rank, "offset", position, attempt_id) AS k
  FROM ranked WHERE recipe_id IS NOT NULL
)
SELECT recipe_id, json_extract_string(r, '$.title') AS title,
  {joined('$.cuisines')} AS cuisines, {joined('$.diets')} AS diets,
  {", ".join(nutrient_sql(l, a) for l, a in NUTRIENTS)},
  cuisine AS cuisine_filter, batch_id
FROM firsts
WHERE k = 1 AND recipe_id NOT IN (SELECT recipe_id FROM bronze_recipes WHERE recipe_id IS NOT NULL)
"""

BRONZE_STREAM_INGEST_SQL = f"""
SELECT recipe_id, batch_id, cuisine_filter FROM ({BRONZE_INGEST_SQL}) i
"""
