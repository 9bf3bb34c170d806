"""Expected results in SQL (DuckDB dialect) for the queries that have one exact answer.

Each statement reads the tables registered as views under their own names (``history_lines``,
``snapshot_lines``, ``active_listings``) and states independently of the Spark code what a query
returns; the tests compare both. The shared steps - header, field split, trim, lenient numbers,
clean tables, hash side - are common table expressions built once below.
"""

from listing_forecast.constants import ACCEPTED_MAKES, ACCEPTED_YEARS
from listing_forecast.sources.layouts import HISTORY, SNAPSHOT


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _num(x: str) -> str:
    return rf"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST({x} AS DOUBLE) END"


def _in_list(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


MAKES = _in_list(ACCEPTED_MAKES)
YEARS = _in_list(ACCEPTED_YEARS)
SIDE = (
    "CASE WHEN ('0x' || substr(md5('42:' || vehicle_id), 1, 8))::BIGINT % 100 < 70 "
    "THEN 'train' ELSE 'test' END"
)


def _line_ctes(table: str, prefix: str, layout) -> str:
    fields = ",\n         ".join(
        f"{_trim(f'f[{pos + 1}]')} AS {name}" for name, pos in layout.fields
    )
    return f"""
{prefix}_first AS (
  SELECT file_name, line_no, value FROM {table} ORDER BY file_name, line_no LIMIT 1
),
{prefix}_header AS (
  SELECT max(CASE WHEN line_no = 1 THEN value END) AS h FROM {prefix}_first
),
{prefix}_split AS (
  SELECT l.file_name, l.line_no, l.value,
         coalesce(l.value = hh.h, false) AS is_header,
         regexp_replace(l.value, ',+$', '') AS stripped
  FROM {table} l CROSS JOIN {prefix}_header hh
),
{prefix}_fields AS (
  SELECT file_name, line_no, value, is_header,
         CASE WHEN strpos(value, ',') = 0 THEN 1
              WHEN stripped = '' THEN 0
              ELSE len(string_split(stripped, ',')) END AS n_fields,
         string_split(stripped, ',') AS f
  FROM {prefix}_split
),
{prefix}_parse_v AS (
  SELECT file_name, line_no, value,
         {fields}
  FROM {prefix}_fields
  WHERE NOT is_header AND n_fields >= {layout.min_fields}
),
{prefix}_parse AS (
  SELECT * EXCLUDE (value) FROM {prefix}_parse_v
)"""


COMMON = f"""WITH
{_line_ctes('history_lines', 'history', HISTORY)},
history_ingest_v AS (
  SELECT file_name, line_no, value, vehicle_id, dma_code, make_id, make_model_id, model_year,
         trim_id, total_vehicles, {_num('days')} AS days, {_num('mileage')} AS mileage,
         {_num('price')} AS price, {_num('photo_count')} AS photo_count,
         {_num('vdp_views')} AS vdp_views
  FROM history_parse_v
  WHERE {_num('days')} BETWEEN 1 AND 180 AND make_id IN {MAKES}
),
history_ingest AS (SELECT * EXCLUDE (value) FROM history_ingest_v),
heldout_rows AS (
  SELECT file_name, line_no, vehicle_id, dma_code, make_id, make_model_id, model_year, trim_id,
         days, coalesce(mileage, 0) AS mileage, coalesce(price, 0) AS price,
         coalesce(photo_count, 0) AS photo_count, coalesce(vdp_views, 0) AS vdp_views,
         {SIDE} AS side
  FROM history_ingest
),
forest_rows AS (
  SELECT *, {SIDE} AS side FROM history_ingest
  WHERE model_year IN {YEARS} AND mileage IS NOT NULL AND price IS NOT NULL
    AND photo_count IS NOT NULL AND vdp_views IS NOT NULL
),
{_line_ctes('snapshot_lines', 'snapshot', SNAPSHOT)},
snapshot_ingest AS (
  SELECT file_name, line_no, vehicle_id, dma_code, make_id, make_model_id, model_year,
         trim_id, total_vehicles, {_num('days')} AS days, {_num('mileage')} AS mileage,
         {_num('price')} AS price, {_num('photo_count')} AS photo_count
  FROM snapshot_parse
  WHERE {_num('days')} BETWEEN 1 AND 180 AND make_id IN {MAKES}
),
active_text AS (
  SELECT CAST(vehicle_id AS VARCHAR) AS vehicle_id, CAST(dma_code AS VARCHAR) AS dma_code,
         CAST(mileage AS VARCHAR) AS mileage, CAST(price AS VARCHAR) AS price,
         CAST(photo_count AS VARCHAR) AS photo_count, CAST(vdp_views AS VARCHAR) AS vdp_views,
         CAST(total_vehicles AS VARCHAR) AS total_vehicles,
         CAST(median_price AS VARCHAR) AS median_price, CAST(make_id AS VARCHAR) AS make_id,
         CAST(make_model_id AS VARCHAR) AS make_model_id,
         CAST(model_year AS VARCHAR) AS model_year, CAST(trim_id AS VARCHAR) AS trim_id
  FROM active_listings
),
active_required AS (
  SELECT * FROM active_text
  WHERE dma_code IS NOT NULL AND make_id IS NOT NULL AND make_model_id IS NOT NULL
    AND model_year IS NOT NULL AND trim_id IS NOT NULL AND mileage IS NOT NULL
    AND price IS NOT NULL AND photo_count IS NOT NULL AND vdp_views IS NOT NULL
    AND total_vehicles IS NOT NULL
),
active_ingest AS (
  SELECT vehicle_id, dma_code, make_id, make_model_id, model_year, trim_id,
         CAST(mileage AS DOUBLE) AS mileage, CAST(price AS DOUBLE) AS price,
         CAST(photo_count AS DOUBLE) AS photo_count, CAST(vdp_views AS DOUBLE) AS vdp_views,
         total_vehicles
  FROM active_required
  WHERE make_id IN {MAKES} AND model_year IN {YEARS}
),
category_pairs AS (
  SELECT 'dma_code' AS "column", dma_code AS value FROM heldout_rows WHERE side = 'train'
  UNION ALL SELECT 'make_id', make_id FROM heldout_rows WHERE side = 'train'
  UNION ALL SELECT 'make_model_id', make_model_id FROM heldout_rows WHERE side = 'train'
  UNION ALL SELECT 'model_year', model_year FROM heldout_rows WHERE side = 'train'
  UNION ALL SELECT 'trim_id', trim_id FROM heldout_rows WHERE side = 'train'
),
category_index AS (
  SELECT "column", value, n_rows,
         CAST(row_number() OVER (PARTITION BY "column" ORDER BY n_rows DESC, value) - 1 AS INTEGER)
           AS "index"
  FROM (SELECT "column", value, count(*) AS n_rows FROM category_pairs GROUP BY ALL)
)
"""

HISTORY_HEADER_REMOVAL = COMMON + """
SELECT file_name, line_no, value FROM history_fields WHERE NOT is_header"""

HISTORY_PARSE = COMMON + "SELECT * FROM history_parse"

HISTORY_SHORT_LINES = COMMON + """
SELECT file_name, line_no, value, CAST(n_fields AS INTEGER) AS n_fields
FROM history_fields WHERE NOT is_header AND n_fields < 15"""

SNAPSHOT_PARSE = COMMON + "SELECT * FROM snapshot_parse"

HISTORY_DUPLICATE_LINES = COMMON + """
SELECT value, count(*) AS n_lines, count(DISTINCT file_name) AS n_files
FROM history_fields WHERE NOT is_header
GROUP BY value HAVING count(*) >= 2"""

HISTORY_FILTER_REPORT = COMMON + f"""
, outcomes AS (
  SELECT CASE
    WHEN is_header THEN 'header'
    WHEN n_fields < 15 THEN 'short_line'
    WHEN NOT coalesce({_num(_trim('f[7]'))} BETWEEN 1 AND 180, false) THEN 'days_invalid'
    WHEN NOT coalesce({_trim('f[12]')} IN {MAKES}, false) THEN 'make_not_allowed'
    WHEN NOT coalesce({_trim('f[14]')} IN {YEARS}, false) THEN 'year_not_allowed'
    WHEN {_num(_trim('f[4]'))} IS NULL OR {_num(_trim('f[5]'))} IS NULL
      OR {_num(_trim('f[6]'))} IS NULL OR {_num(_trim('f[8]'))} IS NULL THEN 'numeric_missing'
    ELSE 'kept' END AS outcome
  FROM history_fields
)
SELECT o.outcome, count(x.outcome) AS n_lines
FROM (VALUES ('header'), ('short_line'), ('days_invalid'), ('make_not_allowed'),
             ('year_not_allowed'), ('numeric_missing'), ('kept')) o(outcome)
LEFT JOIN outcomes x ON x.outcome = o.outcome
GROUP BY o.outcome"""

HISTORY_INGEST = COMMON + "SELECT * FROM history_ingest"

SNAPSHOT_INGEST = COMMON + "SELECT * FROM snapshot_ingest"

ACTIVE_INGEST = COMMON + "SELECT * FROM active_ingest"

ACTIVE_MERGED_READ = COMMON + "SELECT * FROM active_listings"

ACTIVE_ORDINAL_PROJECTION = COMMON + "SELECT * FROM active_text"

REQUIRED_COLUMNS_FILTER = COMMON + "SELECT * FROM active_required"

DAYS_RANGE_FILTER = COMMON + f"""
SELECT file_name, line_no, vehicle_id, days FROM history_parse
WHERE {_num('days')} BETWEEN 1 AND 180"""

MAKE_ALLOW_FILTER = COMMON + f"""
SELECT file_name, line_no, vehicle_id, make_id FROM history_parse WHERE make_id IN {MAKES}"""

YEAR_ALLOW_FILTER = COMMON + f"""
SELECT file_name, line_no, vehicle_id, model_year FROM history_parse WHERE model_year IN {YEARS}"""

LENIENT_NUMERIC_CAST = COMMON + f"""
SELECT file_name, line_no, {_num('mileage')} AS mileage, {_num('price')} AS price,
       {_num('photo_count')} AS photo_count, {_num('days')} AS days,
       {_num('vdp_views')} AS vdp_views
FROM history_parse"""

ZERO_FILL_NUMERIC = COMMON + """
SELECT file_name, line_no, coalesce(mileage, 0) AS mileage, coalesce(price, 0) AS price,
       coalesce(photo_count, 0) AS photo_count, coalesce(vdp_views, 0) AS vdp_views
FROM history_ingest"""

DROP_INCOMPLETE_ROWS = COMMON + """
SELECT file_name, line_no, vehicle_id, mileage, price, photo_count, vdp_views, days
FROM history_ingest
WHERE mileage IS NOT NULL AND price IS NOT NULL AND photo_count IS NOT NULL
  AND vdp_views IS NOT NULL"""

HASH_TRAIN_TEST_SPLIT = COMMON + f"""
SELECT vehicle_id, {SIDE} AS side FROM (SELECT DISTINCT vehicle_id FROM history_ingest)"""

PREVIEW_ROWS = COMMON + """
SELECT file_name, line_no, vehicle_id, dma_code, days FROM history_parse
ORDER BY file_name, line_no LIMIT 20"""

DAYS_ON_SALE_BY_MARKET = COMMON + """
SELECT dma_code, count(*) AS n_rows, count(DISTINCT vehicle_id) AS n_vehicles,
       avg(days) AS mean_days, min(days) AS min_days, max(days) AS max_days
FROM history_ingest GROUP BY dma_code"""

DAYS_ON_SALE_BY_MAKE_YEAR = COMMON + """
SELECT make_id, model_year, count(*) AS n_rows, avg(days) AS mean_days, avg(price) AS mean_price
FROM history_ingest GROUP BY make_id, model_year"""

REPEATED_VEHICLE_REPORT = COMMON + """
SELECT vehicle_id, count(*) AS n_rows, count(DISTINCT value) AS n_lines_distinct,
       count(DISTINCT days) AS n_days_values, min(days) AS min_days, max(days) AS max_days
FROM history_ingest_v GROUP BY vehicle_id HAVING count(*) >= 2"""

ACTIVE_INVENTORY_BY_MARKET = COMMON + """
SELECT dma_code, count(*) AS n_rows, count(DISTINCT vehicle_id) AS n_vehicles,
       avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM active_ingest GROUP BY dma_code"""

SNAPSHOT_LATEST_PER_VEHICLE = COMMON + """
SELECT vehicle_id, file_name, line_no, days, price, mileage FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY file_name DESC, line_no) AS rn
  FROM snapshot_ingest
) WHERE rn = 1"""

CATEGORY_INDEX = COMMON + "SELECT * FROM category_index"

ONE_HOT_ENCODING = COMMON + """
SELECT "column", value,
       CAST(CASE WHEN "index" < count(*) OVER (PARTITION BY "column") - 1 THEN "index" END AS INTEGER)
         AS slot,
       CAST(count(*) OVER (PARTITION BY "column") - 1 AS INTEGER) AS width
FROM category_index"""

CATEGORY_CARDINALITY = COMMON + """
SELECT "column", n_values, n_values - 1 AS width,
       CAST(sum(n_values - 1) OVER () + 4 AS BIGINT) AS total_width
FROM (SELECT "column", count(*) AS n_values FROM category_index GROUP BY "column")"""

UNSEEN_ACTIVE_CATEGORIES = COMMON + """
, active_pairs AS (
  SELECT 'dma_code' AS "column", dma_code AS value FROM active_ingest
  UNION ALL SELECT 'make_id', make_id FROM active_ingest
  UNION ALL SELECT 'make_model_id', make_model_id FROM active_ingest
  UNION ALL SELECT 'model_year', model_year FROM active_ingest
  UNION ALL SELECT 'trim_id', trim_id FROM active_ingest
), train_pairs AS (
  SELECT 'dma_code' AS "column", dma_code AS value FROM forest_rows WHERE side = 'train'
  UNION ALL SELECT 'make_id', make_id FROM forest_rows WHERE side = 'train'
  UNION ALL SELECT 'make_model_id', make_model_id FROM forest_rows WHERE side = 'train'
  UNION ALL SELECT 'model_year', model_year FROM forest_rows WHERE side = 'train'
  UNION ALL SELECT 'trim_id', trim_id FROM forest_rows WHERE side = 'train'
)
SELECT a."column", a.value, count(*) AS n_rows
FROM active_pairs a
WHERE NOT EXISTS (
  SELECT 1 FROM train_pairs t WHERE t."column" = a."column" AND t.value = a.value
)
GROUP BY a."column", a.value"""

SCORED_VEHICLE_AUDIT = COMMON + """
SELECT count(*) AS n_rows, count(DISTINCT vehicle_id) AS n_vehicles,
       count(DISTINCT vehicle_id) AS n_keys
FROM active_ingest"""

EXPORT_KEY = COMMON + """
SELECT vehicle_id, '"demo::' || vehicle_id || '"' AS key
FROM (SELECT DISTINCT vehicle_id FROM active_ingest)"""


FEATURE_ASSEMBLY = COMMON + """
, layout AS (
  SELECT "column", value,
         CASE WHEN "index" < count(*) OVER (PARTITION BY "column") - 1 THEN "index" END AS slot,
         count(*) OVER (PARTITION BY "column") - 1 AS width
  FROM category_index
), blocks AS (
  SELECT "column", max(width) AS width,
         CASE "column" WHEN 'dma_code' THEN 0 WHEN 'make_id' THEN 1 WHEN 'make_model_id' THEN 2
                       WHEN 'model_year' THEN 3 ELSE 4 END AS pos
  FROM layout GROUP BY "column"
), offsets AS (
  SELECT "column", coalesce(sum(width) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING
                                             AND 1 PRECEDING), 0) AS start
  FROM blocks
), total AS (SELECT sum(width) AS w FROM blocks),
train AS (
  SELECT row_number() OVER () AS rid, * FROM heldout_rows WHERE side = 'train'
), pairs AS (
  SELECT rid, 'dma_code' AS "column", dma_code AS value FROM train
  UNION ALL SELECT rid, 'make_id', make_id FROM train
  UNION ALL SELECT rid, 'make_model_id', make_model_id FROM train
  UNION ALL SELECT rid, 'model_year', model_year FROM train
  UNION ALL SELECT rid, 'trim_id', trim_id FROM train
), entries AS (
  SELECT p.rid, o.start + l.slot AS i, 1.0 AS x
  FROM pairs p JOIN layout l ON l."column" = p."column" AND l.value = p.value
  JOIN offsets o ON o."column" = p."column"
  WHERE l.slot IS NOT NULL
  UNION ALL SELECT rid, (SELECT w FROM total) + 0, mileage FROM train WHERE mileage <> 0
  UNION ALL SELECT rid, (SELECT w FROM total) + 1, price FROM train WHERE price <> 0
  UNION ALL SELECT rid, (SELECT w FROM total) + 2, photo_count FROM train WHERE photo_count <> 0
  UNION ALL SELECT rid, (SELECT w FROM total) + 3, vdp_views FROM train WHERE vdp_views <> 0
), vectors AS (
  SELECT rid, list(CAST(i AS INTEGER) ORDER BY i) AS indices, list(x ORDER BY i) AS "values"
  FROM entries GROUP BY rid
)
SELECT t.file_name, t.line_no, CAST((SELECT w FROM total) + 4 AS INTEGER) AS size,
       coalesce(v.indices, []::INTEGER[]) AS indices, coalesce(v."values", []::DOUBLE[]) AS "values"
FROM train t LEFT JOIN vectors v ON v.rid = t.rid"""


def expected_sql() -> dict:
    """Query name to its expected-result SQL."""
    return {
        "history_header_removal": HISTORY_HEADER_REMOVAL,
        "history_parse": HISTORY_PARSE,
        "history_short_lines": HISTORY_SHORT_LINES,
        "snapshot_parse": SNAPSHOT_PARSE,
        "history_duplicate_lines": HISTORY_DUPLICATE_LINES,
        "history_filter_report": HISTORY_FILTER_REPORT,
        "history_ingest": HISTORY_INGEST,
        "snapshot_ingest": SNAPSHOT_INGEST,
        "active_ingest": ACTIVE_INGEST,
        "active_merged_read": ACTIVE_MERGED_READ,
        "active_ordinal_projection": ACTIVE_ORDINAL_PROJECTION,
        "required_columns_filter": REQUIRED_COLUMNS_FILTER,
        "days_range_filter": DAYS_RANGE_FILTER,
        "make_allow_filter": MAKE_ALLOW_FILTER,
        "year_allow_filter": YEAR_ALLOW_FILTER,
        "lenient_numeric_cast": LENIENT_NUMERIC_CAST,
        "zero_fill_numeric": ZERO_FILL_NUMERIC,
        "drop_incomplete_rows": DROP_INCOMPLETE_ROWS,
        "hash_train_test_split": HASH_TRAIN_TEST_SPLIT,
        "preview_rows": PREVIEW_ROWS,
        "days_on_sale_by_market": DAYS_ON_SALE_BY_MARKET,
        "days_on_sale_by_make_year": DAYS_ON_SALE_BY_MAKE_YEAR,
        "repeated_vehicle_report": REPEATED_VEHICLE_REPORT,
        "active_inventory_by_market": ACTIVE_INVENTORY_BY_MARKET,
        "snapshot_latest_per_vehicle": SNAPSHOT_LATEST_PER_VEHICLE,
        "category_index": CATEGORY_INDEX,
        "one_hot_encoding": ONE_HOT_ENCODING,
        "category_cardinality": CATEGORY_CARDINALITY,
        "unseen_active_categories": UNSEEN_ACTIVE_CATEGORIES,
        "scored_vehicle_audit": SCORED_VEHICLE_AUDIT,
        "export_key": EXPORT_KEY,
        "feature_assembly": FEATURE_ASSEMBLY,
        "stream_ingest_history_files": HISTORY_INGEST,
        "stream_market_days_summary": DAYS_ON_SALE_BY_MARKET,
    }
