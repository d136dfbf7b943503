"""Point-of-interest counts over reverse-geocoder replies.

Both counts are a flatten followed by one ``groupBy``, aggregated partially
before the shuffle.  A POI listed in two replies counts twice: replies are
not de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.functions.text import split_keep_inner


def poi_area_counts(parsed: DataFrame) -> DataFrame:
    """``(businessarea, ct)`` over POIs of usable replies, skipping "" and "[]" areas."""
    pois = parsed.where("usable").select(F.inline("pois"))
    named = pois.where(F.col("businessarea").isNotNull() & ~F.col("businessarea").isin("", "[]"))
    return named.groupBy("businessarea").agg(F.count(F.lit(1)).alias("ct"))


def poi_type_counts(parsed: DataFrame) -> DataFrame:
    """``(type, ct)``: each non-empty ``;``-separated piece of each POI type, repeats counted."""
    pois = parsed.where("usable").select(F.inline("pois"))
    pieces = pois.where(F.col("type").isNotNull()).select(
        F.explode(F.split("type", ";", -1)).alias("type")
    )
    return pieces.where(F.col("type") != "").groupBy("type").agg(F.count(F.lit(1)).alias("ct"))


def poi_type_counts_joined(parsed: DataFrame) -> DataFrame:
    """Type counts as first published: types joined per reply, then split again.

    Per usable reply, the non-empty types are joined with ``;``; a reply
    without ``regeocode`` joins to ``""``, and one whose ``regeocode`` lacks a
    POI list contributes nothing.  The joined text is split like the JVM's
    String.split, so inner empty pieces count, trailing ones do not and an
    empty text counts once as ``""``.
    """
    usable = parsed.where("usable")
    types = F.filter(
        F.transform("pois", lambda p: p["type"]), lambda t: t.isNotNull() & (t != "")
    )
    joined = (
        F.when(~F.col("has_regeocode"), F.lit(""))
        .when(F.col("pois").isNotNull(), F.array_join(types, ";"))
    )
    per_reply = usable.select(joined.alias("joined")).where(F.col("joined").isNotNull())
    pieces = per_reply.select(F.explode(split_keep_inner(F.col("joined"), ";")).alias("type"))
    return pieces.groupBy("type").agg(F.count(F.lit(1)).alias("ct"))
