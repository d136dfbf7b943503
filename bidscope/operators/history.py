"""Stored daily profiles: lasting profiles per user, and audience sizes over any span of days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.functions.times import valid_day
from bidscope.operators.user_ids import NO_USER

_PIECE = r"(?s)\A(.*),([0-9]{1,18})\z"


def split_by_readability(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store rows whose ``tags`` text can be read, with its ``pieces``, and the other rows as they are.

    The text is ``(tag,n),(tag,n)``.  A tag may hold commas and brackets; its
    weight is the 1 to 18 digits after the last comma.  One bad piece makes
    the whole row unreadable.
    """
    tags = F.col("tags")
    inner = F.substr(tags, F.lit(2), F.greatest(F.length(tags) - 2, F.lit(0)))
    marked = history.withColumn("pieces", F.split(inner, r"\),\(", -1))
    readable = F.coalesce(
        tags.startswith("(") & tags.endswith(")") & F.forall("pieces", lambda p: p.rlike(_PIECE)), F.lit(False)
    )
    return marked.where(readable), marked.where(~readable).drop("pieces")


def tag_entries(readable: DataFrame) -> DataFrame:
    """``(key_kind, user_key, day, tag, n)``: one row per tag of each readable store row."""
    pieces = readable.select("key_kind", "user_key", "day", F.explode("pieces").alias("piece"))
    return pieces.select(
        "key_kind", "user_key", "day",
        F.regexp_extract("piece", _PIECE, 1).alias("tag"),
        F.regexp_extract("piece", _PIECE, 2).cast("long").alias("n"),
    )


def long_term_profiles(readable: DataFrame, members: DataFrame) -> DataFrame:
    """``(key_kind, user_key, tag, weight, days, last_day)`` over all stored days.

    ``members`` is ``(id, user_key)``; a stored key found there as an ``id``
    moves to that user.  Kinds stay apart, since both count the same events.
    Weights are summed without decay; a sum beyond a long is null.  The days of
    a tag, no more than the store has, are gathered with its sum, in one shuffle.
    """
    owners = members.select(F.col("id").alias("user_key"), F.col("user_key").alias("owner"))
    weighed = tag_entries(readable.join(owners, "user_key", "left").withColumn("user_key", F.coalesce("owner", "user_key")))
    totals = weighed.groupBy("key_kind", "user_key", "tag").agg(
        F.sum(F.col("n").cast("decimal(38,0)")).try_cast("long").alias("weight"), F.collect_set("day").alias("seen")
    )
    return totals.select("key_kind", "user_key", "tag", "weight", F.size("seen").cast("long").alias("days"), F.array_max("seen").alias("last_day"))


# Sketches of 2^14 buckets err by less than 1 %, so 5 % is far outside what chance brings.
SKETCH_SIZE = 14


def _counted(readable: DataFrame) -> DataFrame:
    return readable.where(valid_day(F.col("day")).isNotNull() & (F.col("user_key") != NO_USER))


def stored_days(readable: DataFrame) -> DataFrame:
    """``(key_kind, day)`` of all rows that :func:`daily_reach` counts."""
    return _counted(readable).select("key_kind", "day").distinct()


def daily_reach(readable: DataFrame) -> DataFrame:
    """``(key_kind, day, tag, users)``: a sketch of the users that carried each tag on each day.

    Member IDs (weight 0), the pooled user without an ID and rows without a
    valid day don't count.  A day's sketches need that day's profiles alone.
    """
    carried = tag_entries(_counted(readable)).where("n > 0")
    return carried.groupBy("key_kind", "day", "tag").agg(F.hll_sketch_agg("user_key", F.lit(SKETCH_SIZE)).alias("users"))


def reach_of_spans(sketches: DataFrame, days: DataFrame, span: int) -> DataFrame:
    """``(key_kind, day, tag, users)``: estimated users of each tag in the ``span`` days up to each of ``days``.

    ``days`` holds ``(key_kind, day)``.  Each sketch goes to the days whose
    span holds it, and the sketches of a tag are merged there.
    """
    date = F.col("day").cast("date")
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(span - 1)), lambda i: F.date_add(date, i).cast("string")))
    spread = sketches.select("key_kind", ends.alias("day"), "tag", "users").join(days, ["key_kind", "day"])
    merged = spread.groupBy("key_kind", "day", "tag").agg(F.hll_union_agg("users").alias("users"))
    return merged.withColumn("users", F.hll_sketch_estimate("users"))
