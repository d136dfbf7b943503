"""Report jobs over a data folder: event flags, KPI reports and region counts.

Each job takes the Spark session and the folder holding the tables and
returns a DataFrame.  Next to each job is SQL that states the same result
over the raw tables (registered as views under their names); the tests run
it on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import kpi
from bidscope.operators.dimensions import decode_dimensions, os_label, device_label, with_resolved_app
from bidscope.sources.adlog import read_adlog
from bidscope.sources.dictionaries import load_app_dict_tab
from bidscope.sources.tables import read_table, table_path
from bidscope.plans.sql_parts import TAB_DICT


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_adlog(spark, table_path(base_dir, "adlog"))


def event_kpi_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-event KPI flags and chargeable amounts under the report rules."""
    return kpi.event_kpi_flags(_log(spark, base_dir), "report")


def event_kpi_flags_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-event KPI flags under the strict rules; amounts charged on wins only."""
    return kpi.event_kpi_flags(_log(spark, base_dir), "strict")


def event_device_os_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report dimensions of each event with device class and OS decoded."""
    return decode_dimensions(_log(spark, base_dir))


def app_name_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's app name with the placeholder resolved by the report dictionary."""
    app_dict = load_app_dict_tab(read_table(spark, base_dir, "app_dict_lines"))
    resolved = with_resolved_app(_log(spark, base_dir), app_dict)
    return resolved.select("sessionid", "appid", "resolved_name")


def region_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per province and city."""
    return kpi.region_counts(_log(spark, base_dir))


def kpi_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI report per province and city."""
    return kpi.kpi_report(_log(spark, base_dir), ["provincename", "cityname"])


def kpi_by_region_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional KPI report whose wins ignore the order id."""
    return kpi.kpi_report(_log(spark, base_dir), ["provincename", "cityname"], compat=True)


def kpi_by_region_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine regional sums under the strict rules."""
    return kpi.kpi_report(_log(spark, base_dir), ["provincename", "cityname"], rules="strict")


def kpi_by_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI report per carrier name."""
    return kpi.kpi_report(_log(spark, base_dir), ["ispname"])


def kpi_by_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI report per network type name."""
    return kpi.kpi_report(_log(spark, base_dir), ["networkmannername"])


def kpi_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI report per decoded device class."""
    log = _log(spark, base_dir).withColumn("devicetype", device_label(F.col("devicetype")))
    return kpi.kpi_report(log, ["devicetype"])


def kpi_by_os(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI report per decoded operating system."""
    log = _log(spark, base_dir).withColumn("client", os_label(F.col("client")))
    return kpi.kpi_report(log, ["client"])


def _kpi_by_app(spark: SparkSession, base_dir: str, compat: bool) -> DataFrame:
    app_dict = load_app_dict_tab(read_table(spark, base_dir, "app_dict_lines"))
    key = F.lit("appid") if compat else None
    log = with_resolved_app(_log(spark, base_dir), app_dict, "_app", lookup_key=key)
    log = log.drop("appname").withColumnRenamed("_app", "appname")
    return kpi.kpi_report(log, ["appname"], compat=compat)


def kpi_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI report per resolved app name; apps sharing a name merge."""
    return _kpi_by_app(spark, base_dir, compat=False)


def kpi_by_app_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """App report as first published: every placeholder is looked up under the
    literal key ``appid`` and wins ignore the order id."""
    return _kpi_by_app(spark, base_dir, compat=True)


def kpi_all_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All six KPI reports from one scan of the log, as one long table."""
    return all_dimensions(_log(spark, base_dir), load_app_dict_tab(read_table(spark, base_dir, "app_dict_lines")))


def all_dimensions(log: DataFrame, app_dict: DataFrame) -> DataFrame:
    """All six KPI reports of a log as one long table.

    Each flagged event is expanded into one row per dimension and the six
    reports are one aggregation keyed by ``(dimension, name, city)``; partial
    aggregation happens before the shuffle, so the expansion costs no shuffle
    volume.
    """
    flagged = kpi.with_kpi_flags(with_resolved_app(log, app_dict, "_app"))
    no_city = F.lit(None).cast("string")

    def dim(label: str, name, city=no_city):
        return F.struct(F.lit(label).alias("dimension"), name.alias("name"), city.alias("city"))

    dims = F.array(
        dim("region", F.col("provincename"), F.col("cityname")),
        dim("carrier", F.col("ispname")),
        dim("network", F.col("networkmannername")),
        dim("device", device_label(F.col("devicetype"))),
        dim("os", os_label(F.col("client"))),
        dim("app", F.col("_app")),
    )
    measures = list(kpi.FLAG_COLUMNS) + ["spend_amount", "cost_amount"]
    expanded = flagged.select(F.inline(dims), *measures)
    keys = ["dimension", "name", "city"]
    agg = expanded.groupBy(*keys).agg(*kpi.kpi_aggregates("report"))
    return kpi.finish_report(agg, keys)


# --- Result SQL --------------------------------------------------------------

_FILLED_LOG = """(SELECT sessionid,
    coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
    coalesce(ispname, '') AS ispname, coalesce(networkmannername, '') AS networkmannername,
    coalesce(appid, '') AS appid, coalesce(appname, '') AS appname,
    coalesce(devicetype, 0) AS devicetype, coalesce(client, 0) AS client,
    coalesce(requestmode, 0) AS requestmode, coalesce(processnode, 0) AS processnode,
    coalesce(iseffective, 0) AS iseffective, coalesce(isbilling, 0) AS isbilling,
    coalesce(isbid, 0) AS isbid, coalesce(iswin, 0) AS iswin,
    coalesce(adorderid, 0) AS adorderid,
    coalesce(winprice, 0.0) AS winprice, coalesce(adpayment, 0.0) AS adpayment
  FROM adlog)"""

_TAB_DICT = TAB_DICT


def _report_sql(select_dims: str, group_dims: str, source: str, compat: bool = False) -> str:
    win = "isbilling = 1 AND iseffective = 1 AND iswin = 1" + ("" if compat else " AND adorderid <> 0")
    return f"""
SELECT {select_dims},
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
  CAST(sum(CASE WHEN {win} THEN 1 ELSE 0 END) AS BIGINT) AS wins,
  sum(CASE WHEN {win} THEN 1 ELSE 0 END)::DOUBLE
    / nullif(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END), 0) AS win_rate,
  CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
  CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
  sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END)::DOUBLE
    / nullif(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END), 0) AS click_rate,
  round(sum(CASE WHEN iseffective = 1 AND isbilling = 1 THEN winprice ELSE 0.0 END) / 1000.0, 9) AS spend,
  round(sum(CASE WHEN iseffective = 1 AND isbilling = 1 THEN adpayment ELSE 0.0 END) / 1000.0, 9) AS cost
FROM {source} GROUP BY {group_dims}"""


KPI_BY_REGION_SQL = _report_sql("provincename, cityname", "provincename, cityname", _FILLED_LOG)
KPI_BY_REGION_COMPAT_SQL = _report_sql(
    "provincename, cityname", "provincename, cityname", _FILLED_LOG, compat=True
)
KPI_BY_CARRIER_SQL = _report_sql("ispname", "ispname", _FILLED_LOG)
KPI_BY_NETWORK_SQL = _report_sql("networkmannername", "networkmannername", _FILLED_LOG)
KPI_BY_DEVICE_SQL = _report_sql(
    "CASE WHEN devicetype = 1 THEN '手机' ELSE '平板' END AS devicetype", "1", _FILLED_LOG
)
KPI_BY_OS_SQL = _report_sql(
    "CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE 'wp' END AS client", "1", _FILLED_LOG
)

_RESOLVED_LOG = f"""(SELECT l.*, CASE WHEN l.appname = '其他'
      THEN coalesce(d.dict_name, '未知') ELSE l.appname END AS resolved_name
  FROM {_FILLED_LOG} l LEFT JOIN {_TAB_DICT} d ON l.appid = d.appid)"""

_RESOLVED_LOG_COMPAT = f"""(SELECT l.*, CASE WHEN l.appname = '其他'
      THEN coalesce((SELECT dict_name FROM {_TAB_DICT} WHERE appid = 'appid'), '未知')
      ELSE l.appname END AS resolved_name
  FROM {_FILLED_LOG} l)"""

KPI_BY_APP_SQL = _report_sql("resolved_name AS appname", "resolved_name", _RESOLVED_LOG)
KPI_BY_APP_COMPAT_SQL = _report_sql(
    "resolved_name AS appname", "resolved_name", _RESOLVED_LOG_COMPAT, compat=True
)

KPI_ALL_DIMENSIONS_SQL = f"""
WITH r AS (SELECT * FROM {_RESOLVED_LOG}),
e AS (
  SELECT 'region' AS dimension, provincename AS name, cityname AS city, * FROM r
  UNION ALL SELECT 'carrier', ispname, NULL, * FROM r
  UNION ALL SELECT 'network', networkmannername, NULL, * FROM r
  UNION ALL SELECT 'device', CASE WHEN devicetype = 1 THEN '手机' ELSE '平板' END, NULL, * FROM r
  UNION ALL SELECT 'os', CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE 'wp' END, NULL, * FROM r
  UNION ALL SELECT 'app', resolved_name, NULL, * FROM r)
{_report_sql("dimension, name, city", "dimension, name, city", "e")}"""

KPI_BY_REGION_STRICT_SQL = f"""
SELECT provincename, cityname,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
  CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
  CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1
                AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
  round(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1
           AND adorderid <> 0 THEN winprice / 1000.0 ELSE 0.0 END), 9) AS spend,
  round(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1
           AND adorderid <> 0 THEN adpayment / 1000.0 ELSE 0.0 END), 9) AS cost
FROM {_FILLED_LOG} GROUP BY provincename, cityname"""

REGION_COUNTS_SQL = f"""
SELECT provincename, cityname, count(*) AS ct FROM {_FILLED_LOG} GROUP BY provincename, cityname"""

_FLAG_SQL = """
SELECT sessionid,
  CASE WHEN requestmode = 1 AND processnode {req} THEN 1 ELSE 0 END AS requests,
  CASE WHEN requestmode = 1 AND processnode {valid} THEN 1 ELSE 0 END AS valid_requests,
  CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END AS ad_requests,
  CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END AS bids,
  CASE WHEN {win} THEN 1 ELSE 0 END AS wins,
  CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END AS impressions,
  CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END AS clicks,
  CASE WHEN {charged} THEN winprice{scale} ELSE 0.0 END AS spend_amount,
  CASE WHEN {charged} THEN adpayment{scale} ELSE 0.0 END AS cost_amount
FROM """

EVENT_KPI_FLAGS_SQL = _FLAG_SQL.format(
    req=">= 1", valid=">= 2",
    win="iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0",
    charged="iseffective = 1 AND isbilling = 1", scale="",
) + _FILLED_LOG

_STRICT_WIN = "iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0"
EVENT_KPI_FLAGS_STRICT_SQL = _FLAG_SQL.format(
    req="IN (1, 2, 3)", valid="IN (2, 3)", win=_STRICT_WIN, charged=_STRICT_WIN, scale=" / 1000.0",
) + _FILLED_LOG

EVENT_DEVICE_OS_DECODE_SQL = f"""
SELECT sessionid, provincename, cityname, ispname, networkmannername,
  CASE WHEN devicetype = 1 THEN '手机' ELSE '平板' END AS devicetype,
  CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE 'wp' END AS client,
  appid, appname
FROM {_FILLED_LOG}"""

APP_NAME_RESOLVE_SQL = f"SELECT sessionid, appid, resolved_name FROM {_RESOLVED_LOG}"

APP_DICT_TAB_SQL = f"SELECT appid, dict_name FROM {_TAB_DICT}"
