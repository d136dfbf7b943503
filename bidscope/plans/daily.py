"""Daily operation: one day's raw lines through the whole chain, and lasting profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import history
from bidscope.plans import identity, ingest, reports, tagging
from bidscope.plans.exports import PROFILE_DAY, seeded_store, stored_form
from bidscope.plans.identity import IDENTITY_COMPONENTS_SQL, UNIFIED_PROFILE_CTES
from bidscope.plans.tagging import DEVICE_PROFILE_CTES
from bidscope.session import scratch_path
from bidscope.sources import profile_store
from bidscope.sources.adlog import fill_nulls
from bidscope.sources.dictionaries import load_app_dict_tab
from bidscope.sources.tables import read_table


def run_day(spark: SparkSession, base_dir: str, store: str, out_dir: str, day: str) -> None:
    """Type the day's raw lines, report on them and load their profiles into ``store``.

    ``out_dir`` receives the typed log (``log``), the lines too short to type
    (``rejects``) and the reports over all dimensions (``report``).  All lines
    belong to ``day``, whatever their request time.  Running a day again
    replaces its profiles by equal ones; it needs a new ``out_dir``.
    """
    log = fill_nulls(ingest.ingest_log_lines(spark, read_table(spark, base_dir, "adlog_lines"), out_dir))
    app_dict = load_app_dict_tab(read_table(spark, base_dir, "app_dict_lines"))
    reports.all_dimensions(log, app_dict).write.parquet(f"{out_dir}/report")
    inputs = tagging.TagInputs(spark, base_dir, log)
    for kind, rows in (("device", inputs.device_profiles()), ("unified", identity.merged_profiles(inputs))):
        profile_store.upsert_profiles(spark, stored_form(rows), store, day, kind)


def daily_log_run(
    spark: SparkSession, base_dir: str, store: str | None = None, day: str = PROFILE_DAY, out_dir: str | None = None
) -> DataFrame:
    """The profile store after a day's whole run; a new store starts with the stored history."""
    store = seeded_store(spark, base_dir, store)
    run_day(spark, base_dir, store, out_dir or scratch_path(spark, "daily-run"), day)
    return profile_store.read_store(spark, store)


def long_term_profiles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One lasting profile per user from all stored days, device keys moved to their merged user.

    Stored rows whose tags cannot be read are written to ``unreadable`` in
    ``out_dir``, the profiles to ``profiles``.
    """
    out_dir = out_dir or scratch_path(spark, "long-term-profiles")
    readable, unreadable = history.split_by_readability(read_table(spark, base_dir, "profile_history"))
    unreadable.write.parquet(f"{out_dir}/unreadable")
    members = identity.identity_components(spark, base_dir)
    history.long_term_profiles(readable, members).write.parquet(f"{out_dir}/profiles")
    return spark.read.parquet(f"{out_dir}/profiles")


REACH_SPAN = 7


def tag_reach_weekly(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each stored day: how many users carried each tag in the seven days up to it, estimated.

    The sketches of each kind, day and tag are kept in ``summaries`` in
    ``out_dir``; :func:`bidscope.operators.history.reach_of_spans` answers any
    other span from them, and a new day's sketches are appended to them.
    """
    summaries = f"{out_dir or scratch_path(spark, 'tag-reach')}/summaries"
    readable, _ = history.split_by_readability(read_table(spark, base_dir, "profile_history"))
    days = history.stored_days(readable)
    history.daily_reach(readable).write.partitionBy("key_kind", "day").parquet(summaries)
    saved = spark.read.schema("tag string, users binary, key_kind string, day string").parquet(summaries)
    return history.reach_of_spans(saved, days, REACH_SPAN)


# --- Result SQL --------------------------------------------------------------

_DEVICE_CTES = DEVICE_PROFILE_CTES.removeprefix(tagging._ALL_TAG_ROWS)

DAILY_LOG_RUN_SQL = f"""
WITH RECURSIVE adlog AS MATERIALIZED ({ingest.ADLOG_INGEST_SQL}),
{UNIFIED_PROFILE_CTES.removeprefix('WITH RECURSIVE ')}{_DEVICE_CTES},
n AS (
  SELECT user_key, key_kind, '{PROFILE_DAY}' AS day,
    string_agg('(' || tag || ',' || CAST(weight AS VARCHAR) || ')', ',' ORDER BY tag) AS tags
  FROM (SELECT user_key, 'device' AS key_kind, tag, weight FROM dp
        UNION ALL SELECT user_key, 'unified', tag, weight FROM up)
  GROUP BY user_key, key_kind)
SELECT user_key, key_kind, day, tags FROM n
UNION ALL SELECT DISTINCT user_key, key_kind, day, tags FROM profile_history h
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.user_key = h.user_key AND n.key_kind = h.key_kind AND n.day = h.day)"""

LONG_TERM_PROFILES_SQL = f"""
WITH h AS (
  SELECT user_key, key_kind, day, string_split(tags[2:-2], '),(') AS pieces FROM profile_history
  WHERE tags LIKE '(%)'),
p AS (
  SELECT user_key, key_kind, day, unnest(pieces) AS piece FROM h
  WHERE len(list_filter(pieces, lambda x: NOT regexp_full_match(x, '(?s).*,[0-9]{{1,18}}'))) = 0),
c AS ({IDENTITY_COMPONENTS_SQL})
SELECT key_kind, coalesce(c.user_key, p.user_key) AS user_key, regexp_replace(piece, ',[0-9]+$', '') AS tag,
  CAST(sum(CAST(regexp_extract(piece, '[0-9]+$') AS BIGINT)) AS BIGINT) AS weight,
  count(DISTINCT day) AS days, max(day) AS last_day
FROM p LEFT JOIN c ON p.user_key = c.id GROUP BY ALL"""

# The exact numbers that the estimates come close to.
TAG_REACH_WEEKLY_SQL = """
WITH h AS (
  SELECT user_key, key_kind, CAST(day AS DATE) AS day, string_split(tags[2:-2], '),(') AS pieces FROM profile_history
  WHERE tags LIKE '(%)' AND user_key <> '其他' AND regexp_full_match(day, '\\d{4}-\\d\\d-\\d\\d') AND TRY_CAST(day AS DATE) IS NOT NULL
    AND len(list_filter(string_split(tags[2:-2], '),('), lambda x: NOT regexp_full_match(x, '(?s).*,[0-9]{1,18}'))) = 0),
p AS (SELECT user_key, key_kind, day, unnest(pieces) AS piece FROM h),
t AS (SELECT DISTINCT user_key, key_kind, day, regexp_replace(piece, ',[0-9]+$', '') AS tag FROM p WHERE NOT regexp_matches(piece, ',0+$')),
d AS (SELECT DISTINCT key_kind, day FROM h)
SELECT d.key_kind, CAST(d.day AS VARCHAR) AS day, t.tag, count(DISTINCT t.user_key) AS users
FROM d JOIN t ON t.key_kind = d.key_kind AND t.day BETWEEN d.day - 6 AND d.day GROUP BY ALL"""
