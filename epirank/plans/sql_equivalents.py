"""Plain-SQL statements of what several jobs return, for cross-checking.

Each ``*_SQL`` constant is one DuckDB query over the input tables registered
as views under their own names (``series_rows``, ``payload_fetches``, ...).
The test suite runs them next to the Spark jobs and compares the rows.  They
restate each job's definition independently of its Spark plan: the same
rules (lenient vs strict cell parsing, exact-name joins, the two roundings),
written the obvious way.
"""

from __future__ import annotations

DEFAULT_FILE = "timeseries_confirmed_global.csv"

# ----------------------------------------------------------------- helpers


def _cast_long(x: str) -> str:
    """Lenient conversion: sign, digits, optional fraction -> integer part."""
    t = f"trim({x})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
        f"CASE WHEN regexp_extract({t}, '^[+-]?([0-9]*)', 1) = '' THEN '0' "
        f"ELSE regexp_extract({t}, '^[+-]?([0-9]*)', 1) END AS BIGINT) END)"
    )


def _truncate_number(x: str) -> str:
    """Strict conversion: any decimal number with optional exponent, truncated."""
    t = f"trim({x})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT) END)"
    )


def _pct(n: str, d: str) -> str:
    return f"(CASE WHEN {d} <> 0 THEN (CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE)) * 100 END)"


def _round_half_up(x: str) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"


def _round_binary(x: str) -> str:
    return f"CAST(printf('%.2f', {x}) AS DOUBLE)"


VALID_FETCHES = """
valid_fetches AS (
  SELECT fetch_id, fetched_at, body FROM payload_fetches
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
fetch_elements AS (
  SELECT v.fetch_id, v.fetched_at, CAST(t.i AS INTEGER) AS pos,
         json_extract(v.body, '$[' || t.i || ']') AS element
  FROM valid_fetches v, range(CAST(json_array_length(v.body) AS BIGINT)) t(i)
),
fetch_records AS (
  SELECT fetch_id, fetched_at, pos, element,
         json_extract_string(element, '$.name.common') AS country,
         json_extract_string(element, '$.cca3') AS cca3,
         TRY_CAST(json_extract_string(element, '$.population') AS BIGINT) AS population,
         json_extract_string(element, '$.region') AS region,
         json_extract_string(element, '$.subregion') AS subregion
  FROM fetch_elements
),
latest_fetch AS (
  SELECT fetch_id FROM valid_fetches ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1
),
latest_records AS (
  SELECT * FROM fetch_records WHERE fetch_id = (SELECT fetch_id FROM latest_fetch)
),
dimension AS (
  SELECT country, cca3 AS country_code, population, NULLIF(region, '') AS region
  FROM latest_records WHERE population IS NOT NULL
)"""


def _series(file_name: str = DEFAULT_FILE) -> str:
    return f"""
lines AS (
  SELECT r.row_id, NULLIF(r.country, '') AS country, r.cells, len(f.header) - 4 AS n_labels,
         f.header[5:] AS labels
  FROM series_rows r JOIN series_files f ON r.file_name = f.file_name
  WHERE r.file_name = '{file_name}'
),
latest AS (
  SELECT row_id, country, labels[n_labels] AS latest_label,
         CASE WHEN n_labels > 0 THEN cells[n_labels] END AS latest
  FROM lines
),
totals AS (
  SELECT country, CAST(SUM({_cast_long('latest')}) AS BIGINT) AS total_cases,
         CAST(COUNT(*) AS BIGINT) AS lines
  FROM latest GROUP BY country
),
positive AS (SELECT country, total_cases FROM totals WHERE total_cases > 0),
joined AS (
  SELECT p.country, p.total_cases, d.population, d.region
  FROM positive p JOIN dimension d ON p.country = d.country
),
rated AS (
  SELECT country, region, population, total_cases,
         {_round_half_up(_pct('total_cases', 'population'))} AS infection_rate_percentage
  FROM joined
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


CURATED_ORDER = (
    "infection_rate_percentage DESC NULLS LAST, country ASC NULLS LAST, "
    "region ASC NULLS LAST, population ASC NULLS LAST"
)

# ------------------------------------------------------------- series jobs

LATEST_COLUMN_SQL = _with(VALID_FETCHES, _series()) + "SELECT row_id, country, latest_label, latest FROM latest"

GROUP_SUM_SQL = _with(VALID_FETCHES, _series()) + "SELECT country, total_cases, lines FROM totals"

FILTER_POSITIVE_TOTAL_SQL = _with(VALID_FETCHES, _series()) + "SELECT country, total_cases FROM positive"

JOIN_TOTALS_TO_DIMENSION_SQL = (
    _with(VALID_FETCHES, _series()) + "SELECT country, total_cases, population, region FROM joined"
)

PROJECT_REPORT_SQL = _with(VALID_FETCHES, _series()) + "SELECT country, region, population, total_cases FROM joined"

PERCENTAGE_SQL = (
    _with(VALID_FETCHES, _series())
    + f"SELECT country, total_cases, population, {_pct('total_cases', 'population')} AS pct FROM joined"
)

ROUND_HALF_UP_SQL = (
    _with(VALID_FETCHES, _series())
    + f"SELECT pct, {_round_half_up('pct')} AS rounded FROM "
    + f"(SELECT {_pct('total_cases', 'population')} AS pct FROM joined)"
)

ROUND_BINARY_SQL = (
    _with(VALID_FETCHES, _series())
    + f"SELECT pct, {_round_binary('pct')} AS rounded FROM "
    + f"(SELECT {_pct('total_cases', 'population')} AS pct FROM joined) WHERE pct IS NOT NULL"
)

CURATED_RATE_REPORT_SQL = (
    _with(VALID_FETCHES, _series())
    + "SELECT country, region, population, total_cases, infection_rate_percentage FROM rated "
    + f"ORDER BY {CURATED_ORDER} LIMIT 20"
)

TOP_K_SQL = (
    _with(VALID_FETCHES, _series())
    + "SELECT CAST(row_number() OVER (ORDER BY "
    + CURATED_ORDER
    + ") AS INTEGER) AS rank, country, region, population, total_cases, infection_rate_percentage "
    + f"FROM rated ORDER BY {CURATED_ORDER} LIMIT 20"
)

CAST_LONG_SQL = (
    "SELECT raw, " + _cast_long("raw") + " AS value FROM "
    "(SELECT DISTINCT unnest(cells) AS raw FROM series_rows) WHERE raw IS NOT NULL"
)

TRUNCATE_NUMBER_SQL = (
    "SELECT raw, v AS value, v IS NOT NULL AS parses FROM (SELECT raw, "
    + _truncate_number("raw")
    + " AS v FROM (SELECT DISTINCT unnest(cells) AS raw FROM series_rows) WHERE raw IS NOT NULL)"
)

# ----------------------------------------------------------- payload jobs

FLATTEN_FIELDS_SQL = (
    _with(VALID_FETCHES)
    + "SELECT pos, country, cca3 AS country_code, population, region FROM latest_records"
)

DECODE_JSON_SQL = (
    _with(VALID_FETCHES) + "SELECT pos, country, cca3, population, region, subregion FROM latest_records"
)

REQUIRE_KEY_SQL = _with(VALID_FETCHES) + "SELECT pos, cca3 FROM latest_records WHERE cca3 <> ''"

FILTER_NOT_NULL_SQL = (
    _with(VALID_FETCHES) + "SELECT pos, population FROM latest_records WHERE population IS NOT NULL"
)

FILTER_DENOMINATOR_SQL = _with(VALID_FETCHES) + "SELECT pos, population FROM latest_records WHERE population <> 0"

CURATE_COUNTRY_DIMENSION_SQL = _with(VALID_FETCHES) + "SELECT country, country_code, population, region FROM dimension"

SCAN_DIMENSION_PARQUET_SQL = _with(VALID_FETCHES) + "SELECT country, population, region FROM dimension"

WRITE_PARTITIONED_PARQUET_SQL = (
    _with(VALID_FETCHES) + "SELECT region, CAST(COUNT(*) AS BIGINT) AS rows FROM dimension GROUP BY region"
)

DUPLICATE_RECORD_CODES_SQL = (
    _with(VALID_FETCHES)
    + "SELECT fetch_id, cca3, CAST(COUNT(*) AS INTEGER) AS copies, "
    + "CAST(COUNT(DISTINCT population) AS INTEGER) AS populations "
    + "FROM fetch_records WHERE cca3 <> '' GROUP BY fetch_id, cca3 HAVING COUNT(*) >= 2"
)

QUARANTINE_BAD_FETCHES_SQL = """
SELECT fetch_id, fetched_at, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL OR trim(body) = '' THEN 'empty_body'
            WHEN NOT json_valid(body) THEN 'invalid_json'
            ELSE 'not_array' END AS reason
FROM payload_fetches
WHERE NOT (http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY')
   OR body IS NULL
"""

# ------------------------------------------------------------- store jobs

BASENAME_SQL = "SELECT key, regexp_extract(key, '[^/]*$') AS name FROM object_inventory"

BUILD_KEY_SQL = "SELECT DISTINCT name, 'landing/series/' || name AS key FROM dir_listing"

DISTINCT_NAMES_SQL = (
    "SELECT DISTINCT regexp_extract(key, '[^/]*$') AS name FROM object_inventory "
    "WHERE starts_with(key, 'landing/series/')"
)

FILTER_MANIFEST_SQL = (
    "SELECT snapshot_id, name FROM dir_listing WHERE type = 'file' AND ends_with(name, '.csv')"
)

FILTER_SUFFIX_SQL = "SELECT key FROM object_inventory WHERE ends_with(key, '.json')"

LIST_OBJECTS_SQL = (
    "SELECT key, size, last_modified FROM object_inventory WHERE starts_with(key, 'landing/series/')"
)

DISCOVER_DATASET_SQL = (
    "SELECT min(key) AS key FROM object_inventory WHERE starts_with(key, 'landing/series/') "
    "AND contains(key, 'timeseries_confirmed_global.csv')"
)

_LATEST_RUN = """
runs AS (SELECT snapshot_id, min(listed_at) AS run_start FROM dir_listing GROUP BY snapshot_id),
latest_run AS (SELECT snapshot_id FROM runs ORDER BY run_start DESC, snapshot_id DESC LIMIT 1),
stored AS (
  SELECT DISTINCT regexp_extract(key, '[^/]*$') AS name FROM object_inventory
  WHERE starts_with(key, 'landing/series/')
),
offered AS (
  SELECT name, sha FROM dir_listing
  WHERE snapshot_id = (SELECT snapshot_id FROM latest_run) AND type = 'file' AND ends_with(name, '.csv')
)"""

ANTI_JOIN_NEW_SQL = _with(_LATEST_RUN) + "SELECT name, sha FROM offered WHERE name NOT IN (SELECT name FROM stored)"

SYNC_COUNTS_SQL = (
    _with(_LATEST_RUN)
    + "SELECT CAST(COUNT(*) AS BIGINT) AS source_files, "
    + "CAST(COUNT(*) FILTER (WHERE name NOT IN (SELECT name FROM stored)) AS BIGINT) AS new_files FROM offered"
)

_SYNC_RUNS = """
runs AS (SELECT snapshot_id, min(listed_at) AS run_start FROM dir_listing GROUP BY snapshot_id),
stored AS (
  SELECT DISTINCT regexp_extract(key, '[^/]*$') AS name FROM object_inventory
  WHERE starts_with(key, 'landing/series/')
),
offered AS (
  SELECT l.snapshot_id, r.run_start, l.name, l.sha FROM dir_listing l JOIN runs r USING (snapshot_id)
  WHERE l.type = 'file' AND ends_with(l.name, '.csv')
),
first_runs AS (
  SELECT name, arg_min(snapshot_id, (run_start, snapshot_id)) AS first_snapshot_id
  FROM offered WHERE name NOT IN (SELECT name FROM stored) GROUP BY name
)"""

SYNC_SERIES_FILES_SQL = (
    _with(_SYNC_RUNS) + "SELECT name, 'landing/series/' || name AS key, first_snapshot_id FROM first_runs"
)

SYNC_HISTORY_COUNTS_SQL = (
    _with(_SYNC_RUNS)
    + """
SELECT r.snapshot_id,
       CAST(row_number() OVER (ORDER BY r.run_start, r.snapshot_id) AS INTEGER) AS run_order,
       CAST(COUNT(o.name) AS BIGINT) AS source_files,
       CAST(COUNT(o.name) FILTER (WHERE f.first_snapshot_id = r.snapshot_id) AS BIGINT) AS new_files
FROM runs r
LEFT JOIN offered o ON o.snapshot_id = r.snapshot_id
LEFT JOIN first_runs f ON f.name = o.name
GROUP BY r.snapshot_id, r.run_start
"""
)

STALE_STORED_FILES_SQL = (
    _with(_SYNC_RUNS)
    + """,
landed AS (
  SELECT f.name, max(l.sha) AS landed_sha FROM first_runs f
  JOIN dir_listing l ON l.name = f.name AND l.snapshot_id = f.first_snapshot_id AND l.type = 'file'
  GROUP BY f.name
),
listed AS (
  SELECT l.name, l.snapshot_id, r.run_start, max(l.sha) AS sha
  FROM dir_listing l JOIN runs r USING (snapshot_id)
  WHERE l.type = 'file' GROUP BY l.name, l.snapshot_id, r.run_start
),
latest AS (
  SELECT name, arg_max(sha, (run_start, snapshot_id)) AS latest_sha,
         arg_max(snapshot_id, (run_start, snapshot_id)) AS latest_snapshot_id
  FROM listed GROUP BY name
)
SELECT d.name, d.landed_sha, t.latest_sha, t.latest_snapshot_id
FROM landed d JOIN latest t USING (name) WHERE d.landed_sha <> t.latest_sha
"""
)

ORPHAN_STORED_FILES_SQL = """
SELECT key, size, last_modified FROM object_inventory
WHERE starts_with(key, 'landing/series/') AND ends_with(regexp_extract(key, '[^/]*$'), '.csv')
  AND regexp_extract(key, '[^/]*$') NOT IN (SELECT name FROM dir_listing WHERE type = 'file')
"""

# ------------------------------------------------------------ record jobs

_LANDING = """
records_stored AS (
  SELECT DISTINCT regexp_extract(key, '[^/]*$') AS name FROM object_inventory
  WHERE starts_with(key, 'landing/records/')
),
landing AS (
  SELECT cca3, arg_min(fetch_id, (fetched_at, fetch_id, -pos)) AS fetch_id,
         arg_min(element, (fetched_at, fetch_id, -pos)) AS record
  FROM fetch_records
  WHERE cca3 <> '' AND cca3 || '.json' NOT IN (SELECT name FROM records_stored)
  GROUP BY cca3
)"""

INGEST_COUNTRY_RECORDS_SQL = (
    _with(VALID_FETCHES, _LANDING)
    + "SELECT cca3, 'landing/records/' || cca3 || '.json' AS key, fetch_id, CAST(record AS VARCHAR) AS record FROM landing"
)

POPULATION_HISTORY_SQL = (
    _with(VALID_FETCHES)
    + """,
per_code AS (
  SELECT fetch_id, fetched_at, cca3, arg_max(population, pos) AS population,
         max(pos) AS last_pos
  FROM fetch_records WHERE cca3 <> '' GROUP BY fetch_id, fetched_at, cca3
),
last_pop AS (
  SELECT p.fetch_id, p.fetched_at, p.cca3, r.population
  FROM per_code p JOIN fetch_records r ON r.fetch_id = p.fetch_id AND r.pos = p.last_pos
)
SELECT fetch_id, fetched_at, cca3, population,
       CASE WHEN prev_fetch IS NULL THEN NULL ELSE population IS DISTINCT FROM prev_pop END AS changed
FROM (
  SELECT *, lag(population) OVER w AS prev_pop, lag(fetch_id) OVER w AS prev_fetch
  FROM last_pop WINDOW w AS (PARTITION BY cca3 ORDER BY fetched_at, fetch_id)
)
"""
)

# ---------------------------------------------------------- quality jobs

UNMATCHED_SERIES_COUNTRIES_SQL = (
    _with(VALID_FETCHES, _series())
    + """
SELECT p.country, p.total_cases,
       (SELECT min(d.country) FROM dimension d
        WHERE lower(trim(d.country)) = lower(trim(p.country))) AS near_match
FROM positive p
WHERE p.country IS NULL OR p.country NOT IN (SELECT country FROM dimension WHERE country IS NOT NULL)
"""
)

APPROX_HEAVY_COUNTRIES_SQL = """
SELECT country, lines FROM (
  SELECT NULLIF(country, '') AS country, CAST(COUNT(*) AS BIGINT) AS lines,
         SUM(COUNT(*)) OVER () AS total
  FROM series_rows GROUP BY NULLIF(country, '')
) WHERE lines >= 0.01 * total
"""

# ------------------------------------------------ landed records and raw report


def _landed_fields() -> str:
    return """
landed_fields AS (
  SELECT 'landing/records/' || cca3 || '.json' AS key,
         json_extract_string(record, '$.name.common') AS country,
         json_extract_string(record, '$.cca3') AS cca3,
         TRY_CAST(json_extract_string(record, '$.population') AS BIGINT) AS population,
         json_extract_string(record, '$.region') AS region
  FROM landing
)"""


def _strict_totals(file_name: str = DEFAULT_FILE) -> str:
    return f"""
strict_totals AS (
  SELECT NULLIF(r.country, '') AS country,
         CAST(SUM({_truncate_number("r.cells[len(f.header) - 4]")}) AS BIGINT) AS total_cases
  FROM series_rows r JOIN series_files f ON r.file_name = f.file_name
  WHERE r.file_name = '{file_name}'
  GROUP BY NULLIF(r.country, '')
)"""


SCAN_JSON_RECORDS_SQL = _with(VALID_FETCHES, _LANDING, _landed_fields()) + (
    "SELECT key, country, cca3, population, region FROM landed_fields"
)

RAW_RATE_REPORT_SQL = _with(VALID_FETCHES, _LANDING, _landed_fields(), _strict_totals()) + f"""
SELECT l.country, l.region, l.population, t.total_cases,
       {_round_binary(_pct('t.total_cases', 'l.population'))} AS infection_rate_pct
FROM landed_fields l JOIN strict_totals t ON l.country = t.country
WHERE l.population <> 0
ORDER BY infection_rate_pct DESC, l.key ASC
LIMIT 20
"""

JOIN_RECORDS_TO_TOTALS_SQL = _with(VALID_FETCHES, _series()) + """
SELECT r.pos, r.cca3, r.country, r.population, r.region, t.total_cases
FROM latest_records r JOIN totals t ON r.country = t.country
"""

STABLE_TOP_K_SQL = _with(VALID_FETCHES, _series()) + f""",
last_pos AS (
  SELECT max(pos) AS pos FROM latest_records WHERE cca3 <> '' GROUP BY cca3
),
records_rated AS (
  SELECT r.cca3, r.country, t.total_cases, r.population,
         {_round_binary(_pct('t.total_cases', 'r.population'))} AS rate
  FROM latest_records r JOIN totals t ON r.country = t.country
  WHERE r.pos IN (SELECT pos FROM last_pos) AND t.total_cases IS NOT NULL AND r.population <> 0
)
SELECT CAST(row_number() OVER (ORDER BY rate DESC, cca3 ASC) AS INTEGER) AS rank,
       cca3, country, total_cases, population, rate
FROM records_rated ORDER BY rate DESC, cca3 ASC LIMIT 20
"""

# ------------------------------------------------------------- line checks

_ALL_LINES = f"""
all_lines AS (
  SELECT r.row_id, r.file_name, NULLIF(r.country, '') AS country,
         CAST(len(r.cells) AS INTEGER) AS cells, CAST(len(f.header) - 4 AS INTEGER) AS labels,
         CASE WHEN len(f.header) - 4 > 0 THEN r.cells[len(f.header) - 4] END AS latest
  FROM series_rows r JOIN series_files f ON r.file_name = f.file_name
)"""

VALIDATE_SERIES_ROWS_SQL = _with(_ALL_LINES) + f"""
SELECT row_id, file_name, problem, cells, labels FROM (
  SELECT row_id, file_name, cells, labels, unnest([
    CASE WHEN cells < labels THEN 'short' END,
    CASE WHEN cells > labels THEN 'long' END,
    CASE WHEN country IS NULL THEN 'blank_country' END,
    CASE WHEN {_cast_long('latest')} IS NULL THEN 'bad_latest' END,
    CASE WHEN {_truncate_number('latest')} IS NULL THEN 'not_number' END
  ]) AS problem
  FROM all_lines
) WHERE problem IS NOT NULL
"""

SERIES_CELL_QUALITY_SQL = f"""
WITH cells AS (
  SELECT r.file_name, f.header, unnest(r.cells) AS cell, generate_subscripts(r.cells, 1) AS position
  FROM series_rows r JOIN series_files f ON r.file_name = f.file_name
), parsed AS (
  SELECT file_name, header[position + 4] AS label, CAST(position AS INTEGER) AS position, trim(cell) AS trimmed,
         {_cast_long('cell')} AS lenient, {_truncate_number('cell')} AS strict
  FROM cells WHERE position <= len(header) - 4
)
SELECT file_name, label, position,
       CAST(COUNT(*) AS BIGINT) AS present,
       CAST(COUNT(*) FILTER (WHERE trimmed = '') AS BIGINT) AS blank,
       CAST(COUNT(*) FILTER (WHERE trimmed <> '' AND lenient IS NULL) AS BIGINT) AS lenient_null,
       CAST(COUNT(*) FILTER (WHERE strict IS NULL) AS BIGINT) AS not_number,
       CAST(COUNT(*) FILTER (WHERE lenient IS NOT NULL AND strict IS NOT NULL
                                 AND regexp_matches(trimmed, '[.eE]')) AS BIGINT) AS fractional,
       CAST(COUNT(*) FILTER (WHERE lenient < 0) AS BIGINT) AS negative
FROM parsed GROUP BY file_name, label, position
"""

RATE_REPORT_PER_DAY_SQL = _with(VALID_FETCHES) + f""",
day_cells AS (
  SELECT NULLIF(r.country, '') AS country, unnest(r.cells) AS cell,
         generate_subscripts(r.cells, 1) AS position, f.header
  FROM series_rows r JOIN series_files f ON r.file_name = f.file_name
  WHERE r.file_name = '{DEFAULT_FILE}'
),
day_totals AS (
  SELECT header[position + 4] AS label, position, country,
         CAST(SUM({_cast_long('cell')}) AS BIGINT) AS total_cases
  FROM day_cells WHERE position <= len(header) - 4
  GROUP BY header[position + 4], position, country
),
day_rated AS (
  SELECT t.label, t.country, d.region, d.population, t.total_cases,
         {_round_half_up(_pct('t.total_cases', 'd.population'))} AS infection_rate_percentage
  FROM day_totals t JOIN dimension d ON t.country = d.country
  WHERE t.total_cases > 0
)
SELECT label, rank, country, region, population, total_cases, infection_rate_percentage FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY label ORDER BY {CURATED_ORDER}) AS INTEGER) AS rank
  FROM day_rated
) WHERE rank <= 20
"""

# ----------------------------------------------------------------- notices

DEDUP_ARRIVAL_NOTICES_SQL = """
SELECT DISTINCT msg_id, event_time, received_at, event_name, object_key, object_size, etag
FROM arrival_notices
"""

ARRIVAL_REFRESH_TRIGGERS_SQL = """
SELECT DISTINCT msg_id, event_time, object_key,
       left(regexp_extract(object_key, '[^/]*$'), -5) AS cca3
FROM arrival_notices
WHERE starts_with(event_name, 'ObjectCreated:') AND starts_with(object_key, 'landing/records/')
  AND ends_with(object_key, '.json')
"""

# ----------------------------------------------------------- element texts

EXPLODE_JSON_ARRAY_SQL = _with(VALID_FETCHES) + (
    "SELECT fetch_id, pos, CAST(element AS VARCHAR) AS element FROM fetch_elements"
)

ENCODE_JSON_SQL = _with(VALID_FETCHES) + "SELECT pos, CAST(element AS VARCHAR) AS json FROM latest_records"

LAST_PER_KEY_SQL = _with(VALID_FETCHES) + """
SELECT cca3, CAST(max(pos) AS INTEGER) AS pos, CAST(arg_max(element, pos) AS VARCHAR) AS record
FROM latest_records WHERE cca3 <> '' GROUP BY cca3
"""

WRITE_KEYED_JSON_SQL = _with(VALID_FETCHES) + """
SELECT 'landing/records/' || cca3 || '.json' AS key, CAST(arg_max(element, pos) AS VARCHAR) AS record
FROM latest_records WHERE cca3 <> '' GROUP BY cca3
"""

# ------------------------------------------------------- rollups and trends

REGION_RATE_REPORT_SQL = _with(VALID_FETCHES, _series()) + f"""
SELECT region, is_total, countries, population, total_cases,
       {_round_half_up(_pct('total_cases', 'population'))} AS infection_rate_percentage
FROM (
  SELECT region, grouping(region) = 1 AS is_total, CAST(COUNT(*) AS BIGINT) AS countries,
         CAST(SUM(population) AS BIGINT) AS population, CAST(SUM(total_cases) AS BIGINT) AS total_cases
  FROM joined GROUP BY ROLLUP (region)
)
"""

DAILY_NEW_CASES_SQL = f"""
WITH day_cells AS (
  SELECT NULLIF(r.country, '') AS country, unnest(r.cells) AS cell,
         generate_subscripts(r.cells, 1) AS position, f.header
  FROM series_rows r JOIN series_files f ON r.file_name = f.file_name
  WHERE r.file_name = '{DEFAULT_FILE}'
), day_totals AS (
  SELECT country, position, header[position + 4] AS label,
         CAST(SUM({_cast_long('cell')}) AS BIGINT) AS total_cases
  FROM day_cells WHERE position <= len(header) - 4
  GROUP BY country, position, header[position + 4]
)
SELECT country, label, CAST(position AS INTEGER) AS position, total_cases, new_cases, new_cases < 0 AS revised
FROM (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN total_cases ELSE total_cases - lag(total_cases) OVER w END AS new_cases
  FROM day_totals WINDOW w AS (PARTITION BY country ORDER BY position)
)
"""


# ------------------------------------------------------------- CSV report


def _csv_field(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL THEN '' WHEN {x} = '' THEN '\"\"' "
        f"WHEN regexp_matches({x}, '[,\"\\r\\n]') THEN '\"' || replace({x}, '\"', '\"\"') || '\"' "
        f"ELSE {x} END)"
    )


WRITE_SINGLE_CSV_SQL = (
    "SELECT 0 AS line_no, 'country,region,population,total_cases,infection_rate_percentage' AS line UNION ALL "
    "SELECT CAST(row_number() OVER (ORDER BY " + CURATED_ORDER + ") AS INTEGER), "
    + _csv_field("country") + " || ',' || " + _csv_field("region") + " || ',' || "
    "CAST(population AS VARCHAR) || ',' || CAST(total_cases AS VARCHAR) || ',' || "
    "coalesce(CAST(infection_rate_percentage AS VARCHAR), '') FROM ("
    + CURATED_RATE_REPORT_SQL
    + ") report"
)
