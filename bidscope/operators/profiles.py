"""Audience profiles: event tags summed per user.

A profile weight is the number of the user's events that carry the tag, with
no decay or normalisation.  Profiles are kept long, one row per
``(user_key, tag)``, so aggregation keys on the pair: the pooled user 其他
(events without any device ID) spreads over many reducers instead of one,
and partial aggregation runs before the shuffle.  Only the final packing into
one row per user builds a collection, whose size is bounded by the number of
distinct tags of that user, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.operators import tags as T
from bidscope.operators.dimensions import with_resolved_app
from bidscope.operators.geo import with_cell, with_districts
from bidscope.operators.kpi import kpi_flag_columns
from bidscope.operators.user_ids import NO_USER, primary_user_key
from bidscope.session import materialise


def all_tags(app_col: str = "_app", districts_col: str = "districts"):
    """The union of the nine tag families for a resolved and geo-tagged event."""
    return F.concat(
        T.ad_slot_tags(),
        T.app_tags(F.col(app_col)),
        T.channel_tags(),
        T.os_tags(),
        T.network_tags(),
        T.carrier_tags(),
        T.keyword_tags(),
        T.region_tags(),
        T.district_tags(F.col(districts_col)),
    )


def prepare_for_tagging(log: DataFrame, app_dict: DataFrame, cache: DataFrame) -> DataFrame:
    """Resolve app names (into ``_app``) and attach cell districts."""
    resolved = with_resolved_app(log, app_dict, "_app")
    return with_districts(with_cell(resolved), cache)


def event_tag_rows(
    log: DataFrame,
    app_dict: DataFrame,
    stopwords: DataFrame,
    cache: DataFrame,
    keep: list[str],
) -> DataFrame:
    """One row per event and distinct tag over all nine families, with ``keep``."""
    prepared = prepare_for_tagging(log, app_dict, cache)
    return T.explode_tags(prepared, all_tags(), keep, stopwords)


def device_profiles(log: DataFrame, app_dict: DataFrame, stopwords: DataFrame, cache: DataFrame) -> DataFrame:
    """``(user_key, tag, weight)`` per primary device user."""
    keyed = log.withColumn("user_key", primary_user_key())
    rows = event_tag_rows(keyed, app_dict, stopwords, cache, ["user_key"])
    return rows.groupBy("user_key", "tag").agg(F.count(F.lit(1)).alias("weight"))


def daily_device_profiles(log: DataFrame, app_dict: DataFrame, stopwords: DataFrame, cache: DataFrame) -> DataFrame:
    """``(day, user_key, tag, weight)``: the device profiles of each ``day`` of the log, in one pass."""
    keyed = log.withColumn("user_key", primary_user_key())
    rows = event_tag_rows(keyed, app_dict, stopwords, cache, ["day", "user_key"])
    return rows.groupBy("day", "user_key", "tag").agg(F.count(F.lit(1)).alias("weight"))


def click_prospects(log: DataFrame, app_dict: DataFrame, stopwords: DataFrame, cache: DataFrame) -> DataFrame:
    """``(user_key, score)``: how much the tags of users who never clicked resemble those of users who did.

    A tag is worth the logarithm of its smoothed share among clickers over that
    among the others; a score sums the worth of a user's tags.  Every event has
    tags, so clicks are read from the same rows as the tags.
    """
    clicks = kpi_flag_columns("report")["clicks"]
    keyed = log.withColumns({"user_key": primary_user_key(), "clicks": clicks})
    rows = event_tag_rows(keyed, app_dict, stopwords, cache, ["user_key", "clicks"])
    # Saved before the pooled user is left out: the optimizer would copy the ID expression into every filter.
    carried = materialise(rows.groupBy("user_key", "tag").agg(F.max("clicks").alias("clicked"))).where(F.col("user_key") != NO_USER)
    users = carried.groupBy("user_key").agg(F.max("clicked").alias("clicker"))
    known = materialise(carried.select("user_key", "tag").join(users, "user_key"))
    sizes = users.agg(F.count(F.when(F.col("clicker") == 1, 1)).alias("clickers"), F.count(F.when(F.col("clicker") == 0, 1)).alias("others")).first()
    shares = [(F.count(F.when(F.col("clicker") == c, 1)) + 1) / F.lit(n + 2) for c, n in ((1, sizes.clickers), (0, sizes.others))]
    parts = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Dealt out again so that adaptive execution can split the users of a tag that most carry.
    worth = known.groupBy("tag").agg(F.log(shares[0] / shares[1]).alias("worth")).repartition(parts)
    return known.where("clicker = 0").join(worth, "tag").groupBy("user_key").agg(F.sum("worth").alias("score"))


def profile_text(entries):
    """``(tag,n),(tag,n)`` text of an array of ``(tag, weight)`` structs."""
    return F.array_join(
        F.transform(
            entries,
            lambda e: F.concat(F.lit("("), e["tag"], F.lit(","), e["weight"].cast("string"), F.lit(")")),
        ),
        ",",
    )


def pack_profiles(profiles: DataFrame, *keys: str) -> DataFrame:
    """One row per user and further ``keys``: ``tags`` map and the stored ``text`` form sorted by tag."""
    packed = profiles.groupBy("user_key", *keys).agg(
        F.sort_array(F.collect_list(F.struct("tag", "weight"))).alias("_entries")
    )
    return packed.select(
        "user_key", *keys,
        F.map_from_entries("_entries").alias("tags"),
        profile_text(F.col("_entries")).alias("text"),
    )


def tag_reach(profiles: DataFrame) -> DataFrame:
    """``(tag, users)``: distinct identified users per tag (其他 not counted).

    Profiles hold one row per ``(user_key, tag)``, so a plain count is exact.
    """
    return profiles.groupBy("tag").agg(
        F.count(F.when(F.col("user_key") != NO_USER, F.lit(1))).alias("users")
    )


def tag_reach_approx(tag_rows: DataFrame, log2_size: int = 13) -> DataFrame:
    """Estimated distinct identified users per tag in one pass over tagged events.

    Sketches are combined map-side, so no ``(user, tag)`` pairs are shuffled.
    They start small and grow to ``2 ** log2_size`` buckets, so rare tags stay
    cheap; 13 keeps estimates well within 5%.
    """
    users = F.when(F.col("user_key") != NO_USER, F.col("user_key"))
    return tag_rows.groupBy("tag").agg(F.hll_sketch_estimate(F.hll_sketch_agg(users, log2_size)).alias("users"))
