"""Identity jobs: the ID graph, its connected components and merged-user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.functions.times import day_of
from bidscope.operators import identity, profiles
from bidscope.plans.sql_parts import FILLED_LOG_ROWS, USER_IDS_SQL
from bidscope.plans.tagging import _ALL_TAG_ROWS, TagInputs
from bidscope.session import by_shuffle, materialise, scratch_path
from bidscope.sources import versions
from bidscope.sources.adlog import read_adlog
from bidscope.sources.tables import table_path


def _log_with_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.with_user_ids(read_adlog(spark, table_path(base_dir, "adlog")))


def identity_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges from each event's anchor ID to each of its IDs."""
    return identity.identity_edges(_log_with_ids(spark, base_dir))


def identity_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device ID with the smallest ID of its connected user."""
    return identity.identity_components(_log_with_ids(spark, base_dir))


def _anchor_vertices(t: TagInputs) -> tuple[DataFrame, DataFrame]:
    log = identity.with_user_ids(t.log)
    rows = profiles.event_tag_rows(log, t.app_dict, t.stopwords, t.cache, ["anchor"])
    return identity.identity_vertices(rows, log), log


def identity_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per anchor ID: summed tags of the events it anchors, plus their IDs at weight 0."""
    vertices, _ = _anchor_vertices(TagInputs(spark, base_dir))
    return vertices


def _anchor_weights(t: TagInputs) -> tuple[DataFrame, DataFrame]:
    log = identity.with_user_ids(t.log)
    rows = profiles.event_tag_rows(log, t.app_dict, t.stopwords, t.cache, ["anchor"])
    return identity.anchor_tag_weights(rows), log


def unified_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag weights per merged user, member IDs listed at weight 0."""
    return merged_profiles(TagInputs(spark, base_dir))


def merged_profiles(inputs: TagInputs) -> DataFrame:
    """Tag weights per merged user of the given log."""
    weights, log = _anchor_weights(inputs)
    components = identity.identity_components(log)
    members = components.select("id", "user_key", F.col("id").alias("key"))
    return identity.component_profiles(weights, members)


def unified_profiles_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged-user profiles as first published: IDs are linked by their 32-bit
    string hashes, so unrelated IDs with equal hashes merge."""
    weights, log = _anchor_weights(TagInputs(spark, base_dir))
    links = identity.identity_edges(log).withColumns({
        "anchor_hash": identity.java_string_hash(F.col("src")), "hash": identity.java_string_hash(F.col("dst"))
    })
    hashed = materialise(links.select(F.col("dst").alias("id"), "anchor_hash", "hash"))
    roots = identity.linked_components(hashed.select("anchor_hash", "hash").distinct(), "anchor_hash", "hash")
    ids = hashed.select("id", "hash").distinct()
    members = ids.join(by_shuffle(roots.withColumnRenamed("id", "hash")), "hash").select(
        "id", F.col("root").alias("user_key"), F.col("id").alias("key")
    )
    return identity.component_profiles(weights, members)


def fold_day(spark: SparkSession, links: DataFrame, map_dir: str, day: str | None) -> None:
    """Bring the ID map kept in ``map_dir`` up to date with one more day's ``(src, dst)`` links.

    Reads the latest map and the given links only.  The new map becomes a version
    of its own, and so do the IDs that it changed, with their old and new user,
    under ``changes``.  A map that is missing starts empty.
    """
    done = versions.complete_versions(spark, map_dir)
    number = max(done, default=0) + 1
    members = versions.read_latest(spark, map_dir)
    if members is None:
        members = spark.createDataFrame([], identity.MAP_SCHEMA)
    versions.write_version(identity.fold_links(members, links, day), map_dir, number)
    changed = versions.read_latest(spark, map_dir).where("changed")
    moves = changed.select("id", F.col("previous_key").alias("old_key"), F.col("user_key").alias("new_key"))
    versions.write_version(moves, f"{map_dir}/changes", number)


def identity_map_update(spark: SparkSession, base_dir: str, map_dir: str | None = None) -> DataFrame:
    """The lasting map from device IDs to users after folding in the log day by day, undated events first.

    Only the list of days reaches the driver.  The log is read once; each day's
    links are then a folder of their own.
    """
    map_dir = map_dir or scratch_path(spark, "identity-map")
    log = _log_with_ids(spark, base_dir).withColumn("day", day_of(F.col("requestdate")))
    links = log.select("day", F.col("anchor").alias("src"), F.explode("ids").alias("dst")).distinct()
    by_day = scratch_path(spark, "daily-links")
    links.write.partitionBy("day").parquet(by_day)
    saved = spark.read.schema("src string, dst string, day string").parquet(by_day)
    days = [r.day for r in saved.select("day").distinct().collect()]
    for day in sorted(days, key=lambda d: d or ""):
        fold_day(spark, saved.where(F.col("day").eqNullSafe(day)).drop("day"), map_dir, day)
    members = versions.read_latest(spark, map_dir)
    if members is None:
        members = spark.createDataFrame([], identity.MAP_SCHEMA)
    return members.select("id", "user_key", "since", "previous_key")


# --- Result SQL --------------------------------------------------------------

_ROW_IDS = f"""(SELECT rid, ids, ids[1] AS anchor FROM (
  SELECT rid, {USER_IDS_SQL} AS ids FROM {FILLED_LOG_ROWS}) WHERE len(ids) > 0)"""

IDENTITY_EDGES_SQL = f"SELECT DISTINCT anchor AS src, unnest(ids) AS dst FROM {_ROW_IDS}"

# Connected components by transitive closure over undirected links.
_COMPONENTS = f"""
links AS (
  SELECT DISTINCT a, b FROM (
    SELECT anchor AS a, unnest(ids) AS b FROM {_ROW_IDS}
    UNION ALL SELECT unnest(ids) AS a, anchor AS b FROM {_ROW_IDS})),
reach(id, r) AS (
  SELECT a, a FROM links
  UNION SELECT reach.id, links.b FROM reach JOIN links ON reach.r = links.a),
comp AS (SELECT id, min(r) AS user_key FROM reach GROUP BY id)"""

IDENTITY_COMPONENTS_SQL = f"WITH RECURSIVE {_COMPONENTS}\nSELECT id, user_key FROM comp"

_ANCHOR_TAG_ROWS = (
    _ALL_TAG_ROWS
    + f""",
a AS (SELECT rid, anchor, ids FROM {_ROW_IDS}),
anc AS (SELECT DISTINCT fam.rid, a.anchor, fam.tag FROM fam JOIN a ON fam.rid = a.rid),
v AS (
  SELECT anchor AS id, tag, sum(weight) AS weight FROM (
    SELECT anchor, tag, count(*) AS weight FROM anc GROUP BY anchor, tag
    UNION ALL SELECT DISTINCT anchor, unnest(ids) AS tag, 0 AS weight FROM a)
  GROUP BY anchor, tag)"""
)

IDENTITY_VERTICES_SQL = _ANCHOR_TAG_ROWS + "\nSELECT id, tag, CAST(weight AS BIGINT) AS weight FROM v"

# CTEs ending in ``up``: the merged-user profiles.
UNIFIED_PROFILE_CTES = (
    "WITH RECURSIVE "
    + _ANCHOR_TAG_ROWS.replace("WITH r AS", "r AS", 1).lstrip()
    + ","
    + _COMPONENTS
    + """,
up AS (SELECT comp.user_key, v.tag, CAST(sum(v.weight) AS BIGINT) AS weight
       FROM v JOIN comp ON v.id = comp.id GROUP BY comp.user_key, v.tag)"""
)

UNIFIED_PROFILES_SQL = UNIFIED_PROFILE_CTES + "\nSELECT user_key, tag, weight FROM up"


def java_hash_sql(col: str) -> str:
    """SQL for the JVM's String.hashCode over UTF-16 code units, as a signed 32-bit value."""
    units = (
        f"flatten(list_transform(regexp_extract_all({col}, '(?s).'), lambda ch: "
        "CASE WHEN unicode(ch) < 65536 THEN [unicode(ch)] ELSE "
        "[55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)] END))"
    )
    folded = f"list_reduce({units}, lambda acc, u: (acc * 31 + u) % 4294967296, CAST(0 AS BIGINT))"
    return f"(CASE WHEN {folded} >= 2147483648 THEN {folded} - 4294967296 ELSE {folded} END)"


# Components over hashed IDs: equal hashes are one vertex.
_HASHED_COMPONENTS = f"""
hlinks AS (
  SELECT DISTINCT a, b FROM (
    SELECT {java_hash_sql('anchor')} AS a, {java_hash_sql('m')} AS b
    FROM (SELECT anchor, unnest(ids) AS m FROM {_ROW_IDS})
    UNION ALL SELECT {java_hash_sql('m')}, {java_hash_sql('anchor')}
    FROM (SELECT anchor, unnest(ids) AS m FROM {_ROW_IDS}))),
hreach(id, r) AS (
  SELECT a, a FROM hlinks
  UNION SELECT hreach.id, hlinks.b FROM hreach JOIN hlinks ON hreach.r = hlinks.a),
hcomp AS (SELECT id AS h, min(r) AS user_key FROM hreach GROUP BY id)"""

UNIFIED_PROFILES_COMPAT_SQL = (
    "WITH RECURSIVE "
    + _ANCHOR_TAG_ROWS.replace("WITH r AS", "r AS", 1).lstrip()
    + ","
    + _HASHED_COMPONENTS
    + f"""
SELECT hcomp.user_key, v.tag, CAST(sum(v.weight) AS BIGINT) AS weight
FROM v JOIN hcomp ON {java_hash_sql('v.id')} = hcomp.h GROUP BY hcomp.user_key, v.tag"""
)
