"""Jobs on ad orders: what users saw before a click, how often they saw an order, and what advertisers owe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import orders
from bidscope.operators.user_ids import ID_COLUMNS
from bidscope.plans.sql_parts import PRIMARY_USER_SQL
from bidscope.sources.adlog import fill_nulls
from bidscope.sources.tables import read_table


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log with nulls filled, but request times as stored."""
    stored = read_table(spark, base_dir, "adlog").withColumnRenamed("requestdate", "stored")
    return fill_nulls(stored).withColumnRenamed("stored", "requestdate")


def click_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click with the last impression the same user had of the same order."""
    return orders.click_attribution(_log(spark, base_dir))


def order_reach_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order: how many users saw it how often, and their clicks."""
    return orders.order_reach_frequency(_log(spark, base_dir))


def advertiser_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each advertiser owes per order, currency and day, repeated log rows charged once."""
    return orders.advertiser_billing(read_table(spark, base_dir, "adlog"))


# --- Result SQL --------------------------------------------------------------

_IDS = ", ".join(f"coalesce({name}, '') AS {name}" for name, _ in ID_COLUMNS)

# Impressions and clicks (mode 2 and 3) with the user's key.
_SEEN_OR_CLICKED = f"""
WITH e AS (
  SELECT rid, sessionid, requestmode AS mode, adorderid, requestdate AS clicked_at, {PRIMARY_USER_SQL} AS user_key,
    CASE WHEN regexp_full_match(requestdate, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
         THEN TRY_CAST(requestdate AS TIMESTAMP) END AS t
  FROM (SELECT row_number() OVER () AS rid, sessionid, requestmode, requestdate, iseffective,
          coalesce(adorderid, 0) AS adorderid, {_IDS} FROM adlog)
  WHERE iseffective = 1 AND requestmode IN (2, 3))"""

CLICK_ATTRIBUTION_SQL = _SEEN_OR_CLICKED + """
SELECT c.sessionid, c.user_key, c.adorderid, c.clicked_at,
  strftime(max(i.t), '%Y-%m-%d %H:%M:%S') AS last_seen, date_diff('second', max(i.t), c.t) AS delay, count(i.t) AS seen
FROM (SELECT * FROM e WHERE mode = 3) c LEFT JOIN (SELECT * FROM e WHERE mode = 2) i
  ON i.user_key = c.user_key AND i.adorderid = c.adorderid AND i.t <= c.t AND c.adorderid <> 0 AND c.user_key <> '其他'
GROUP BY c.rid, c.sessionid, c.user_key, c.adorderid, c.clicked_at, c.t"""

ORDER_REACH_FREQUENCY_SQL = _SEEN_OR_CLICKED + """,
u AS (SELECT adorderid, user_key, count(*) FILTER (mode = 2) AS frequency, count(*) FILTER (mode = 3) AS clicks
      FROM e WHERE adorderid <> 0 AND user_key <> '其他' GROUP BY adorderid, user_key)
SELECT adorderid, frequency, count(*) AS users, CAST(sum(clicks) AS BIGINT) AS clicks FROM u GROUP BY adorderid, frequency"""

ADVERTISER_BILLING_SQL = """
WITH e AS (
  SELECT *, count(*) AS n FROM adlog
  WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 GROUP BY ALL),
d AS (
  SELECT coalesce(advertisersid, 0) AS advertisersid, adorderid, coalesce(cur, '') AS cur, n - 1 AS further,
    coalesce(winprice, 0) / 1000 AS spend, coalesce(adpayment, 0) / 1000 AS cost,
    CASE WHEN regexp_full_match(requestdate, '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d') AND TRY_CAST(requestdate AS TIMESTAMP) IS NOT NULL
         THEN requestdate[:10] END AS day
  FROM e)
SELECT advertisersid, adorderid, cur, day, count(*) AS events, sum(spend) AS spend, sum(cost) AS cost,
  CAST(sum(further) AS BIGINT) AS copies, sum(spend * further) AS copies_spend
FROM d GROUP BY advertisersid, adorderid, cur, day"""
