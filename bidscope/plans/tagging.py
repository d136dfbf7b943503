"""Tagging jobs: device IDs, geo cells, tag families, event tags and profiles.

Each job takes the Spark session and the folder holding the tables.  The
SQL constants below state each result over the raw tables for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import geo, profiles, tags
from bidscope.operators.dimensions import with_resolved_app
from bidscope.operators.user_ids import primary_user_key, user_id_list
from bidscope.plans.sql_parts import (
    FILLED_LOG_ROWS, LOG_WITH_CELLS, PRIMARY_USER_SQL, TAB_DICT, USER_IDS_SQL, WHITESPACE_DICT,
    utf16_length_sql,
)
from bidscope.sources.adlog import read_adlog
from bidscope.sources.dictionaries import load_app_dict_tab, load_app_dict_whitespace, load_stopwords
from bidscope.sources.tables import read_table, table_path


class TagInputs:
    """The log (that of the folder unless given) and the side tables every tagging job reads."""

    def __init__(self, spark: SparkSession, base_dir: str, log: DataFrame | None = None):
        self.log = log or read_adlog(spark, table_path(base_dir, "adlog"))
        self.app_dict = load_app_dict_whitespace(read_table(spark, base_dir, "app_dict_lines"))
        self.stopwords = load_stopwords(read_table(spark, base_dir, "stopword_lines"))
        self.geo_cells = read_table(spark, base_dir, "geo_cells")
        self.cache = geo.cache_table(self.geo_cells)

    def device_profiles(self) -> DataFrame:
        return profiles.device_profiles(self.log, self.app_dict, self.stopwords, self.cache)


def _family(spark: SparkSession, base_dir: str, family) -> DataFrame:
    log = read_adlog(spark, table_path(base_dir, "adlog"))
    return tags.explode_tags(log, family(), ["sessionid"])


def ad_slot_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad slot type and name tags of each event."""
    return _family(spark, base_dir, tags.ad_slot_tags)


def channel_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel tag (ad platform provider) of each event."""
    return _family(spark, base_dir, tags.channel_tags)


def os_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operating-system class tag of each event."""
    return _family(spark, base_dir, tags.os_tags)


def network_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network type tag of each event."""
    return _family(spark, base_dir, tags.network_tags)


def carrier_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carrier tag of each event."""
    return _family(spark, base_dir, tags.carrier_tags)


def region_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province and city tags of each event."""
    return _family(spark, base_dir, tags.region_tags)


def app_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """App tag of each event, the placeholder resolved by the tagging dictionary."""
    t = TagInputs(spark, base_dir)
    resolved = with_resolved_app(t.log, t.app_dict, "_app")
    return tags.explode_tags(resolved, tags.app_tags(F.col("_app")), ["sessionid"])


def keyword_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword tags of each event after the length and stop-word filters."""
    t = TagInputs(spark, base_dir)
    return tags.explode_tags(t.log, tags.keyword_tags(), ["sessionid"], t.stopwords)


def district_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business-district tags of in-range events from the district cache."""
    t = TagInputs(spark, base_dir)
    located = geo.with_districts(geo.with_cell(t.log), t.cache)
    return tags.explode_tags(located, tags.district_tags(F.col("districts")), ["sessionid"])


def district_tags_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """District tags as first published: a cached empty list yields the bare tag SQ."""
    t = TagInputs(spark, base_dir)
    located = geo.with_districts(geo.with_cell(t.log), t.geo_cells, "districts_text")
    return tags.explode_tags(
        located, tags.district_tags_from_text(F.col("districts_text")), ["sessionid"]
    )


def event_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full tag set of each event: all nine families."""
    t = TagInputs(spark, base_dir)
    return profiles.event_tag_rows(t.log, t.app_dict, t.stopwords, t.cache, ["sessionid"])


def event_primary_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary user key of each event."""
    log = read_adlog(spark, table_path(base_dir, "adlog"))
    return log.select("sessionid", primary_user_key().alias("user_key"))


def event_user_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-blank prefixed device ID of each event, in priority order."""
    log = read_adlog(spark, table_path(base_dir, "adlog"))
    return log.select("sessionid", user_id_list().alias("ids"))


def event_geo_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geohash cell of each event (null outside the national box)."""
    log = read_adlog(spark, table_path(base_dir, "adlog"))
    return geo.with_cell(log).select("sessionid", "cell")


def event_cell_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cached business districts of each event's cell."""
    t = TagInputs(spark, base_dir)
    located = geo.with_districts(geo.with_cell(t.log), t.cache)
    return located.select("sessionid", "cell", "districts")


def device_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag weights per primary device user."""
    return TagInputs(spark, base_dir).device_profiles()


def profile_text_pack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device profiles packed into one row per user: tag map and stored text."""
    return profiles.pack_profiles(device_profiles(spark, base_dir))


def tag_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audience size per tag: distinct identified device users holding it."""
    return profiles.tag_reach(device_profiles(spark, base_dir))


def tag_reach_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated audience size per tag in one pass over the tagged events."""
    t = TagInputs(spark, base_dir)
    keyed = t.log.withColumn("user_key", primary_user_key())
    rows = profiles.event_tag_rows(keyed, t.app_dict, t.stopwords, t.cache, ["user_key"])
    return profiles.tag_reach_approx(rows)


def click_prospects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who never clicked, scored by how much their tags resemble those of users who did."""
    t = TagInputs(spark, base_dir)
    return profiles.click_prospects(t.log, t.app_dict, t.stopwords, t.cache)


def stopword_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stop-word list, one row per distinct line."""
    return load_stopwords(read_table(spark, base_dir, "stopword_lines"))


def app_dict_tab_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report-form app dictionary."""
    return load_app_dict_tab(read_table(spark, base_dir, "app_dict_lines"))


def app_dict_space_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tagging-form app dictionary."""
    return load_app_dict_whitespace(read_table(spark, base_dir, "app_dict_lines"))


# --- Result SQL --------------------------------------------------------------

_CELL_NAMES = """(SELECT cell, unnest(string_split(districts, ',')) AS name FROM geo_cells)"""

# One row per log row and tag of every family (duplicates within a row included).
_ALL_TAG_ROWS = f"""
WITH r AS (SELECT * FROM {LOG_WITH_CELLS}),
fam AS (
  SELECT rid, sessionid, 'LC' || CASE WHEN adspacetype BETWEEN 0 AND 9 THEN '0' ELSE '' END
         || CAST(adspacetype AS VARCHAR) AS tag, 'slot' AS family FROM r
  UNION ALL SELECT rid, sessionid, 'LN' || adspacetypename, 'slot' FROM r
  UNION ALL SELECT r.rid, r.sessionid, 'APP' || CASE WHEN r.appname = '其他'
         THEN coalesce(d.dict_name, '未知') ELSE r.appname END, 'app'
    FROM r LEFT JOIN {WHITESPACE_DICT} d ON r.appid = d.appid
  UNION ALL SELECT rid, sessionid, 'CN' || CAST(adplatformproviderid AS VARCHAR), 'channel' FROM r
  UNION ALL SELECT rid, sessionid, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002'
         WHEN 3 THEN 'D00010003' ELSE 'D00010004' END, 'os' FROM r
  UNION ALL SELECT rid, sessionid, CASE networkmannername WHEN 'Wifi' THEN 'D00020001'
         WHEN '4G' THEN 'D00020002' WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004'
         ELSE 'D00020005' END, 'network' FROM r
  UNION ALL SELECT rid, sessionid, CASE ispname WHEN '移动' THEN 'D00030001'
         WHEN '联通' THEN 'D00030002' WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END, 'carrier' FROM r
  UNION ALL SELECT rid, sessionid, 'K' || t, 'keyword' FROM (
      SELECT rid, sessionid, unnest(string_split(keywords, '|')) AS t FROM r) k
    WHERE {utf16_length_sql('t')} BETWEEN 3 AND 8 AND t NOT IN (SELECT line FROM stopword_lines)
  UNION ALL SELECT rid, sessionid, 'ZP' || provincename, 'region' FROM r
  UNION ALL SELECT rid, sessionid, 'ZC' || cityname, 'region' FROM r
  UNION ALL SELECT r.rid, r.sessionid, 'SQ' || n.name, 'district'
    FROM r JOIN {_CELL_NAMES} n ON r.cell = n.cell WHERE n.name <> ''
)"""


def _family_sql(*families: str) -> str:
    names = ", ".join(f"'{f}'" for f in families)
    return (
        _ALL_TAG_ROWS
        + f"\nSELECT sessionid, tag FROM (SELECT DISTINCT rid, sessionid, tag FROM fam WHERE family IN ({names}))"
    )


AD_SLOT_TAGS_SQL = _family_sql("slot")
APP_TAGS_SQL = _family_sql("app")
CHANNEL_TAGS_SQL = _family_sql("channel")
OS_TAGS_SQL = _family_sql("os")
NETWORK_TAGS_SQL = _family_sql("network")
CARRIER_TAGS_SQL = _family_sql("carrier")
KEYWORD_TAGS_SQL = _family_sql("keyword")
REGION_TAGS_SQL = _family_sql("region")
DISTRICT_TAGS_SQL = _family_sql("district")
EVENT_TAGS_SQL = _family_sql(
    "slot", "app", "channel", "os", "network", "carrier", "keyword", "region", "district"
)

# Java-style split of the cached value: trailing empty names dropped, "" kept as one.
DISTRICT_TAGS_COMPAT_SQL = f"""
WITH r AS (SELECT * FROM {LOG_WITH_CELLS}),
v AS (SELECT r.rid, r.sessionid, g.districts AS d, regexp_replace(g.districts, ',+$', '') AS s
      FROM r JOIN geo_cells g ON r.cell = g.cell),
pieces AS (
  SELECT rid, sessionid, '' AS name FROM v WHERE d = ''
  UNION ALL SELECT rid, sessionid, unnest(string_split(s, ',')) FROM v WHERE d <> '' AND s <> '')
SELECT sessionid, 'SQ' || name AS tag FROM (SELECT DISTINCT rid, sessionid, name FROM pieces)"""

EVENT_PRIMARY_USER_SQL = f"SELECT sessionid, {PRIMARY_USER_SQL} AS user_key FROM {FILLED_LOG_ROWS}"

EVENT_USER_IDS_SQL = f"SELECT sessionid, {USER_IDS_SQL} AS ids FROM {FILLED_LOG_ROWS}"

EVENT_GEO_CELLS_SQL = f"SELECT sessionid, cell FROM {LOG_WITH_CELLS}"

EVENT_CELL_DISTRICTS_SQL = f"""
SELECT r.sessionid, r.cell,
  CASE WHEN g.cell IS NULL THEN NULL
       ELSE list_filter(string_split(g.districts, ','), lambda x: x <> '') END AS districts
FROM {LOG_WITH_CELLS} r LEFT JOIN geo_cells g ON r.cell = g.cell"""

_USER_TAG_ROWS = (
    _ALL_TAG_ROWS
    + f""",
u AS (SELECT rid, {PRIMARY_USER_SQL} AS user_key FROM {FILLED_LOG_ROWS}),
ut AS (SELECT DISTINCT fam.rid, u.user_key, fam.tag FROM fam JOIN u ON fam.rid = u.rid)"""
)

# CTEs ending in ``dp``: the device profiles.
DEVICE_PROFILE_CTES = _USER_TAG_ROWS + """,
dp AS (SELECT user_key, tag, count(*) AS weight FROM ut GROUP BY user_key, tag)"""

DEVICE_PROFILES_SQL = DEVICE_PROFILE_CTES + "\nSELECT user_key, tag, weight FROM dp"

TAG_REACH_SQL = _USER_TAG_ROWS + """
SELECT tag, count(DISTINCT CASE WHEN user_key <> '其他' THEN user_key END) AS users
FROM ut GROUP BY tag"""

PROFILE_TEXT_PACK_SQL = _USER_TAG_ROWS + """,
p AS (SELECT user_key, tag, count(*) AS weight FROM ut GROUP BY user_key, tag)
SELECT user_key, map_from_entries(list((tag, weight) ORDER BY tag)) AS tags,
  string_agg('(' || tag || ',' || CAST(weight AS VARCHAR) || ')', ',' ORDER BY tag) AS text
FROM p GROUP BY user_key"""

CLICK_PROSPECTS_SQL = _USER_TAG_ROWS + """,
e AS (SELECT row_number() OVER () AS rid, requestmode = 3 AND iseffective = 1 AS clicked FROM adlog),
c AS (SELECT DISTINCT user_key FROM u JOIN e ON u.rid = e.rid WHERE clicked),
p AS (SELECT DISTINCT ut.user_key, ut.tag, c.user_key IS NOT NULL AS clicker FROM ut LEFT JOIN c ON ut.user_key = c.user_key
      WHERE ut.user_key <> '其他'),
n AS (SELECT count(DISTINCT user_key) FILTER (clicker) AS a, count(DISTINCT user_key) FILTER (NOT clicker) AS b FROM p),
v AS (SELECT tag, ln(((count(*) FILTER (clicker) + 1) / (any_value(n.a) + 2)) / ((count(*) FILTER (NOT clicker) + 1) / (any_value(n.b) + 2))) AS worth
      FROM p, n GROUP BY tag)
SELECT user_key, sum(worth) AS score FROM p JOIN v ON p.tag = v.tag WHERE NOT clicker GROUP BY user_key"""

STOPWORD_LOAD_SQL = "SELECT DISTINCT line AS word FROM stopword_lines"
APP_DICT_TAB_LOAD_SQL = f"SELECT appid, dict_name FROM {TAB_DICT}"
APP_DICT_SPACE_LOAD_SQL = f"SELECT appid, dict_name FROM {WHITESPACE_DICT}"
