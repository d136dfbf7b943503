"""Geocoder jobs: reply parsing, POI counts and the district-cache refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import geo, poi, tags
from bidscope.plans.sql_parts import LOG_WITH_CELLS
from bidscope.session import scratch_path
from bidscope.sources.adlog import read_adlog
from bidscope.sources.geocoder import parse_replies, reply_districts, reply_poi_rows
from bidscope.sources.tables import read_table, table_path


def _replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_replies(read_table(spark, base_dir, "regeo_replies"))


def regeo_reply_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored reply parsed into status, business-area names and POIs."""
    return _replies(spark, base_dir).select("cell", "fetched_at", "status", "areas", "pois")


def reply_business_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business-area names of each reply; empty for unusable replies."""
    return reply_districts(_replies(spark, base_dir)).select("cell", "fetched_at", "districts")


def reply_pois(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per point of interest of every well-formed reply."""
    return reply_poi_rows(_replies(spark, base_dir)).select(
        "cell", "fetched_at", "status", "businessarea", "type"
    )


def poi_area_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """POIs per business area over successful replies."""
    return poi.poi_area_counts(_replies(spark, base_dir))


def poi_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """POI type labels over successful replies."""
    return poi.poi_type_counts(_replies(spark, base_dir))


def poi_type_counts_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """POI type labels counted as first published, empty labels included."""
    return poi.poi_type_counts_joined(_replies(spark, base_dir))


def geo_cell_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells events fall in that the district cache lacks, one point each."""
    log = read_adlog(spark, table_path(base_dir, "adlog"))
    cache = geo.cache_table(read_table(spark, base_dir, "geo_cells"))
    return geo.cell_misses(log, cache)


def refresh_district_cache(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[str, str]:
    """Refresh the district cache and write it; returns the cells and pending paths.

    Writes the refreshed ``(cell, districts, source)`` table to
    ``<out_dir>/cells`` and the misses still awaiting a usable reply to
    ``<out_dir>/pending``.
    """
    log = read_adlog(spark, table_path(base_dir, "adlog"))
    cache = geo.cache_table(read_table(spark, base_dir, "geo_cells"))
    areas = reply_districts(_replies(spark, base_dir))
    cells, pending = geo.refresh_cache(log, cache, areas)
    cells_path, pending_path = f"{out_dir}/cells", f"{out_dir}/pending"
    cells.write.parquet(cells_path)
    pending.write.parquet(pending_path)
    return cells_path, pending_path


def geo_cell_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The district cache extended by answered misses, read back after writing."""
    cells_path, _ = refresh_district_cache(spark, base_dir, scratch_path(spark, "geo-cell-refresh"))
    return spark.read.parquet(cells_path)


def geo_cell_refresh_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """The district cache filled as first published: first reply per cell, failures as ""."""
    log = read_adlog(spark, table_path(base_dir, "adlog"))
    areas = reply_districts(_replies(spark, base_dir))
    return geo.refresh_cache_first_reply(log, read_table(spark, base_dir, "geo_cells"), areas)


def district_tags_after_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """District tags of in-range events against the refreshed cache."""
    cells_path, _ = refresh_district_cache(spark, base_dir, scratch_path(spark, "geo-cell-refresh"))
    refreshed = spark.read.parquet(cells_path)
    log = read_adlog(spark, table_path(base_dir, "adlog"))
    located = geo.with_districts(geo.with_cell(log), refreshed)
    return tags.explode_tags(located, tags.district_tags(F.col("districts")), ["sessionid"])


# --- Result SQL --------------------------------------------------------------

_AREAS_PATH = "$.regeocode.addressComponent.businessAreas"
_POIS_PATH = "$.regeocode.pois"

# Every reply with validity, status text, area names and POI objects.
_PARSED_REPLIES = f"""(SELECT cell, fetched_at, body, json_valid(body) AS valid,
  CASE WHEN json_valid(body) THEN body->>'$.status' END AS status,
  CASE WHEN json_valid(body) AND json_type(body, '{_AREAS_PATH}') = 'ARRAY' THEN
    list_transform(
      list_filter(json_extract(body, '{_AREAS_PATH}[*]'),
                  lambda x: json_type(x) = 'OBJECT' AND (x->>'$.name') IS NOT NULL),
      lambda x: x->>'$.name') END AS areas,
  CASE WHEN json_valid(body) AND json_type(body, '{_POIS_PATH}') = 'ARRAY' THEN
    list_filter(json_extract(body, '{_POIS_PATH}[*]'), lambda x: json_type(x) = 'OBJECT') END AS pois,
  json_valid(body) AND coalesce(json_type(body, '$.regeocode') = 'OBJECT', false) AS has_regeocode
FROM regeo_replies)"""

REGEO_REPLY_PARSE_SQL = f"""
SELECT cell, fetched_at, status, areas,
  list_transform(pois, lambda x: {{'businessarea': x->>'$.businessarea', 'type': x->>'$.type'}}) AS pois
FROM {_PARSED_REPLIES}"""

REPLY_BUSINESS_AREAS_SQL = f"""
SELECT cell, fetched_at,
  CASE WHEN valid AND status = '1' THEN coalesce(areas, []) ELSE [] END AS districts
FROM {_PARSED_REPLIES}"""

_POI_ROWS = f"""(SELECT cell, fetched_at, status, valid,
    p->>'$.businessarea' AS businessarea, p->>'$.type' AS type
  FROM (SELECT *, unnest(pois) AS p FROM {_PARSED_REPLIES} WHERE valid))"""

REPLY_POIS_SQL = f"SELECT cell, fetched_at, status, businessarea, type FROM {_POI_ROWS}"

POI_AREA_COUNTS_SQL = f"""
SELECT businessarea, count(*) AS ct FROM {_POI_ROWS}
WHERE status = '1' AND businessarea IS NOT NULL AND businessarea NOT IN ('', '[]')
GROUP BY businessarea"""

POI_TYPE_COUNTS_SQL = f"""
SELECT piece AS type, count(*) AS ct FROM (
  SELECT unnest(string_split(type, ';')) AS piece FROM {_POI_ROWS}
  WHERE status = '1' AND type IS NOT NULL)
WHERE piece <> '' GROUP BY piece"""

POI_TYPE_COUNTS_COMPAT_SQL = f"""
WITH j AS (
  SELECT CASE WHEN NOT has_regeocode THEN ''
              WHEN pois IS NOT NULL THEN array_to_string(list_filter(
                list_transform(pois, lambda x: x->>'$.type'), lambda t: t IS NOT NULL AND t <> ''), ';')
         END AS joined
  FROM {_PARSED_REPLIES} WHERE valid AND status = '1'),
k AS (SELECT joined, regexp_replace(joined, ';+$', '') AS trimmed FROM j WHERE joined IS NOT NULL),
pieces AS (
  SELECT '' AS piece FROM k WHERE joined = ''
  UNION ALL SELECT unnest(string_split(trimmed, ';')) FROM k WHERE joined <> '' AND trimmed <> '')
SELECT piece AS type, count(*) AS ct FROM pieces GROUP BY piece"""

_MISS_POINTS = f"""(SELECT cell, lon_d, lat_d FROM {LOG_WITH_CELLS}
  WHERE cell IS NOT NULL AND cell NOT IN (SELECT cell FROM geo_cells))"""

GEO_CELL_MISSES_SQL = f"""
WITH p AS (SELECT * FROM {_MISS_POINTS}),
m AS (SELECT cell, min(lon_d) AS lon FROM p GROUP BY cell)
SELECT m.cell, m.lon, min(p.lat_d) AS lat
FROM m JOIN p ON p.cell = m.cell AND p.lon_d = m.lon GROUP BY m.cell, m.lon"""

_REFRESHED_CELLS = f"""
WITH misses AS (SELECT DISTINCT cell FROM {_MISS_POINTS}),
rep AS (SELECT cell, fetched_at, coalesce(areas, []) AS areas FROM {_PARSED_REPLIES}
        WHERE valid AND status = '1' AND cell IN (SELECT cell FROM misses)),
latest AS (SELECT cell, max(fetched_at) AS ft FROM rep GROUP BY cell),
answered AS (
  SELECT rep.cell, list_sort(list_distinct(list_filter(flatten(list(rep.areas)), lambda x: x <> ''))) AS districts
  FROM rep JOIN latest ON rep.cell = latest.cell AND rep.fetched_at = latest.ft GROUP BY rep.cell),
cells AS (
  SELECT cell, list_filter(string_split(districts, ','), lambda x: x <> '') AS districts, 'cache' AS source
  FROM geo_cells
  UNION ALL SELECT cell, districts, 'reply' FROM answered)"""

GEO_CELL_REFRESH_SQL = _REFRESHED_CELLS + "\nSELECT cell, districts, source FROM cells"

DISTRICT_TAGS_AFTER_REFRESH_SQL = _REFRESHED_CELLS + f""",
r AS (SELECT * FROM {LOG_WITH_CELLS}),
t AS (SELECT DISTINCT r.rid, r.sessionid, 'SQ' || unnest(c.districts) AS tag
      FROM r JOIN cells c ON r.cell = c.cell)
SELECT sessionid, tag FROM t"""
