"""Ad orders: impressions before a click, reach by frequency, and what advertisers owe.

The first two jobs count events per user and order before anything else, so very active
devices and the pooled events without an ID stay small.  They never filter on
the user key: the events of the pooled user are counted and then left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.times import date_of, day_of, valid_time
from bidscope.operators import kpi
from bidscope.operators.user_ids import NO_USER, primary_user_key
from bidscope.sources.adlog import fill_nulls

def _seconds(text: Column) -> Column:
    """Seconds since 1970 of a valid time, every day having 24 hours."""
    hour, minute, second = [F.substring(text, at, 2).try_cast("int") for at in (12, 15, 18)]
    return F.unix_date(date_of(text)).cast("long") * 86400 + hour * 3600 + minute * 60 + second


def _impressions_and_clicks(log: DataFrame) -> DataFrame:
    flags = kpi.kpi_flag_columns("report")
    asked = F.col("requestdate")
    return log.where((flags["impressions"] == 1) | (flags["clicks"] == 1)).select(
        "sessionid", primary_user_key().alias("user_key"), "adorderid", asked.alias("clicked_at"),
        valid_time(asked).alias("at"),
        flags["impressions"].alias("impressions"), flags["clicks"].alias("clicks"),
    )


def click_attribution(log: DataFrame) -> DataFrame:
    """Per click: the user's impressions of the same order up to that second.

    ``seen`` is their number, ``last_seen`` the time of the latest and
    ``delay`` the seconds from it to the click.  Clicks without a valid time,
    a device ID or an order have none.

    Events are first counted per user, order and second.  The running totals
    then sort one row per second at most, however active a user is.
    """
    events = _impressions_and_clicks(log)
    keys = ["user_key", "adorderid", "at"]
    seconds = events.where("adorderid <> 0 AND at IS NOT NULL").groupBy(*keys).agg(F.sum("impressions").alias("n"))
    so_far = (
        Window.partitionBy("user_key", "adorderid").orderBy("at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = seconds.select(
        *keys,
        F.sum("n").over(so_far).alias("seen"),
        F.last(F.when(F.col("n") > 0, F.col("at")), ignorenulls=True).over(so_far).alias("last_seen"),
    )
    known = F.col("user_key") != NO_USER
    last_seen = F.when(known, F.col("last_seen"))
    return events.where("clicks = 1").join(totals, keys, "left").select(
        "sessionid", "user_key", "adorderid", "clicked_at",
        last_seen.alias("last_seen"),
        (_seconds(F.col("at")) - _seconds(last_seen)).alias("delay"),
        F.coalesce(F.when(known, F.col("seen")), F.lit(0)).cast("long").alias("seen"),
    )


def order_reach_frequency(log: DataFrame) -> DataFrame:
    """``(adorderid, frequency, users, clicks)``: users by how often they saw an order.

    Frequency 0 holds users who only clicked.  Events without a device ID or
    an order are left out.
    """
    per_user = _impressions_and_clicks(log).where("adorderid <> 0").groupBy("adorderid", "user_key").agg(
        F.sum("impressions").alias("frequency"), F.sum("clicks").alias("clicks")
    )
    known = F.col("user_key") != NO_USER
    return per_user.groupBy("adorderid", "frequency").agg(
        F.count(F.when(known, F.lit(1))).alias("users"), F.sum(F.when(known, F.col("clicks"))).alias("clicks")
    ).where("users > 0")


def advertiser_billing(stored_log: DataFrame) -> DataFrame:
    """What each advertiser owes per order, currency and day for won bids.

    Rows equal in all columns are copies of one event, which is billed once;
    ``copies`` and ``copies_spend`` are what the others would have added.
    Takes the log as stored, because a null and a zero make different events.
    """
    event = stored_log.columns
    wins = kpi.kpi_flag_columns("strict")["wins"] == 1
    # Nulls are filled for the rules only; the event itself goes on as it is.
    filled = fill_nulls(stored_log.withColumn("event", F.struct(*event)))
    counted = filled.where(wins).groupBy("event").agg(F.count(F.lit(1)).alias("n")).select("event.*", "n")
    further, time = F.col("n") - 1, F.col("requestdate")
    billed = fill_nulls(counted.withColumn("day", day_of(time)))
    return billed.groupBy("advertisersid", "adorderid", "cur", "day").agg(
        F.count(F.lit(1)).alias("events"),
        kpi.money_total(F.col("winprice")).alias("spend"),
        kpi.money_total(F.col("adpayment")).alias("cost"),
        F.sum(further).alias("copies"),
        kpi.money_total(F.col("winprice") * further).alias("copies_spend"),
    )
