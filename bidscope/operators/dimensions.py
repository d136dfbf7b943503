"""Report dimensions: decoded device and OS labels, and resolved app names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# App name that stands for "look the name up by app id".
PLACEHOLDER_APP = "其他"
# Name given when the dictionary lacks the app id.
UNKNOWN_APP = "未知"
# Device class labels: phone (code 1) and tablet (any other code).
PHONE = "手机"
TABLET = "平板"


def device_label(code: Column) -> Column:
    """手机 for device type 1, 平板 for anything else."""
    return F.when(code == 1, F.lit(PHONE)).otherwise(F.lit(TABLET))


def os_label(code: Column) -> Column:
    """android for client 1, ios for 2, wp for anything else."""
    return F.when(code == 1, F.lit("android")).when(code == 2, F.lit("ios")).otherwise(F.lit("wp"))


def decode_dimensions(log: DataFrame) -> DataFrame:
    """The eight report dimensions with device class and OS decoded."""
    return log.select(
        "sessionid", "provincename", "cityname", "ispname", "networkmannername",
        device_label(F.col("devicetype")).alias("devicetype"),
        os_label(F.col("client")).alias("client"),
        "appid", "appname",
    )


def with_resolved_app(
    log: DataFrame,
    app_dict: DataFrame,
    out_col: str = "resolved_name",
    lookup_key: Column | None = None,
) -> DataFrame:
    """Add ``out_col``: ``appname``, with the placeholder 其他 looked up.

    Only rows whose name is exactly 其他 are looked up, by ``appid`` or by
    ``lookup_key`` when given; a miss gives 未知 and an empty name is kept.
    Spark picks the join by the dictionary's measured size.
    """
    # Every row joins on a non-null key, so a shuffled join (when the
    # dictionary is too big to broadcast) spreads rows by app id instead of
    # sending all non-placeholder rows to the reducer of the null key.
    key = F.col("appid") if lookup_key is None else lookup_key
    probe = log.withColumn(
        "_lookup", F.when(F.col("appname") == PLACEHOLDER_APP, key).otherwise(F.col("appid"))
    )
    side = app_dict.select(F.col("appid").alias("_lookup"), F.col("dict_name").alias("_dict_name"))
    joined = probe.join(side, "_lookup", "left")
    resolved = F.when(
        F.col("appname") == PLACEHOLDER_APP, F.coalesce(F.col("_dict_name"), F.lit(UNKNOWN_APP))
    ).otherwise(F.col("appname"))
    return joined.withColumn(out_col, resolved).drop("_lookup", "_dict_name")
