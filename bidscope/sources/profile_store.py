"""The profile store: daily tag profiles per user, partitioned by kind and day.

A store row is ``(user_key, key_kind, day, tags)``, where ``tags`` is the
``(tag,n),(tag,n)`` text sorted by tag.  Device and merged-user profiles live side by
side under their kinds.

Loading profiles is an upsert: they replace the stored profiles of the same users,
kinds and days, and every other row stays.  A load writes each kind and day that it
touches anew, in the folder ``loads/load=<id>/key_kind=<kind>/day=<day>``, and then
notes in the table ``current``, with one file, that these folders hold them from now
on.  A load killed at any moment leaves every day readable as it was, and readers
scan only the folders that are current.  Superseded folders stay until someone
deletes them.  Run one writer per store at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.session import materialise
from bidscope.sources.versions import table_or_none

STORE_SCHEMA = "user_key string, tags string, key_kind string, day string"
STORE_COLUMNS = ["user_key", "key_kind", "day", "tags"]
PARTITION_COLUMNS = ["key_kind", "day"]
_CURRENT = "key_kind string, day string, load string, number long"


def _current(spark: SparkSession, path: str) -> DataFrame | None:
    return table_or_none(spark, f"{path}/current", _CURRENT)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The whole store as ``(user_key, key_kind, day, tags)``, all strings."""
    noted = _current(spark, path)
    if noted is None:
        raise FileNotFoundError(f"no profile store at {path}")
    if noted.isEmpty():
        return spark.createDataFrame([], STORE_SCHEMA).select(*STORE_COLUMNS)
    latest = noted.groupBy(*PARTITION_COLUMNS).agg(F.max_by("load", "number").alias("load"))
    rows = spark.read.schema(f"{STORE_SCHEMA}, load string").parquet(f"{path}/loads")
    # An empty kind or day reads back as null.
    same = [rows[c].eqNullSafe(latest[c]) for c in ("load", *PARTITION_COLUMNS)]
    return rows.join(latest, same, "left_semi").select(*STORE_COLUMNS)


def store_exists(spark: SparkSession, path: str) -> bool:
    return _current(spark, path) is not None


def _write(rows: DataFrame, path: str) -> None:
    """Write whole kinds and days, and only then make them current."""
    spark = rows.sparkSession
    load = uuid.uuid4().hex
    folder = f"{path}/loads/load={load}"
    (
        rows.select("user_key", "tags", *PARTITION_COLUMNS)
        .sortWithinPartitions(*PARTITION_COLUMNS)
        .write.partitionBy(*PARTITION_COLUMNS)
        .parquet(folder)
    )
    noted = _current(spark, path)
    number = 0 if noted is None else (noted.agg(F.max("number")).first()[0] or 0) + 1
    written = spark.read.schema(STORE_SCHEMA).parquet(folder).select(*PARTITION_COLUMNS).distinct()
    note = written.select(*PARTITION_COLUMNS, F.lit(load).alias("load"), F.lit(number).cast("long").alias("number"))
    note.coalesce(1).write.mode("append").parquet(f"{path}/current")


def create_store(spark: SparkSession, path: str, history: DataFrame | None = None) -> None:
    """Create the store if it does not exist, optionally seeded with stored profiles.

    ``history`` holds ``(user_key, key_kind, day, tags)``; repeated copies of
    a ``(user_key, key_kind, day)`` row are kept once.
    """
    if store_exists(spark, path):
        return
    if history is None:
        history = spark.createDataFrame([], STORE_SCHEMA)
    _write(history.dropDuplicates(["user_key", "key_kind", "day"]), path)


def upsert_days(spark: SparkSession, profiles: DataFrame, path: str) -> None:
    """Store profiles ``(user_key, key_kind, day, tags)`` of any kinds and days, all at once.

    Creates the store if needed.  Stored rows of the same users, kinds and
    days are replaced; all other rows are kept.
    """
    create_store(spark, path)
    new = materialise(profiles.select(*STORE_COLUMNS))
    touched = read_store(spark, path).join(new.select(*PARTITION_COLUMNS).distinct(), PARTITION_COLUMNS, "left_semi")
    kept = touched.join(new, ["user_key", *PARTITION_COLUMNS], "left_anti")
    _write(kept.select(*STORE_COLUMNS).unionByName(new), path)


def upsert_profiles(
    spark: SparkSession, profiles: DataFrame, path: str, day: str, key_kind: str
) -> None:
    """Store ``profiles`` (``user_key``, ``tags`` text) for one kind and day."""
    rows = profiles.select("user_key", "tags", F.lit(key_kind).alias("key_kind"), F.lit(day).alias("day"))
    upsert_days(spark, rows, path)
