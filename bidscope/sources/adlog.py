"""The ad event log: its 85-field schema, the Parquet scan and text ingest.

Every report and profile job reads the typed log.  Upstream ingest never
writes nulls (empty text stays ``""`` and bad numbers become 0), and the jobs
rely on that, so :func:`fill_nulls` restores the rule for Parquet written by
other loaders.  It is a single projection: Catalyst prunes the columns a job
does not use, so the scan still reads only what is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope.functions.parsing import double_or_null, int_or_null, lenient_double, lenient_int

# The 85 fields of an ad event, in file order, with their types
# (s = string, i = 32-bit int, d = double).
ADLOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "s"), ("advertisersid", "i"), ("adorderid", "i"), ("adcreativeid", "i"),
    ("adplatformproviderid", "i"), ("sdkversion", "s"), ("adplatformkey", "s"),
    ("putinmodeltype", "i"), ("requestmode", "i"), ("adprice", "d"), ("adppprice", "d"),
    ("requestdate", "s"), ("ip", "s"), ("appid", "s"), ("appname", "s"), ("uuid", "s"),
    ("device", "s"), ("client", "i"), ("osversion", "s"), ("density", "s"), ("pw", "i"),
    ("ph", "i"), ("longed", "s"), ("lat", "s"), ("provincename", "s"), ("cityname", "s"),
    ("ispid", "i"), ("ispname", "s"), ("networkmannerid", "i"), ("networkmannername", "s"),
    ("iseffective", "i"), ("isbilling", "i"), ("adspacetype", "i"), ("adspacetypename", "s"),
    ("devicetype", "i"), ("processnode", "i"), ("apptype", "i"), ("district", "s"),
    ("paymode", "i"), ("isbid", "i"), ("bidprice", "d"), ("winprice", "d"), ("iswin", "i"),
    ("cur", "s"), ("rate", "d"), ("cnywinprice", "d"), ("imei", "s"), ("mac", "s"),
    ("idfa", "s"), ("openudid", "s"), ("androidid", "s"), ("rtbprovince", "s"),
    ("rtbcity", "s"), ("rtbdistrict", "s"), ("rtbstreet", "s"), ("storeurl", "s"),
    ("realip", "s"), ("isqualityapp", "i"), ("bidfloor", "d"), ("aw", "i"), ("ah", "i"),
    ("imeimd5", "s"), ("macmd5", "s"), ("idfamd5", "s"), ("openudidmd5", "s"),
    ("androididmd5", "s"), ("imeisha1", "s"), ("macsha1", "s"), ("idfasha1", "s"),
    ("openudidsha1", "s"), ("androididsha1", "s"), ("uuidunknow", "s"), ("userid", "s"),
    ("iptype", "i"), ("initbidprice", "d"), ("adpayment", "d"), ("agentrate", "d"),
    ("lomarkrate", "d"), ("adxrate", "d"), ("title", "s"), ("keywords", "s"),
    ("tagid", "s"), ("callbackdate", "s"), ("channelid", "s"), ("mediatype", "i"),
]

_TYPES = {"s": T.StringType(), "i": T.IntegerType(), "d": T.DoubleType()}

ADLOG_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[code], True) for name, code in ADLOG_FIELDS]
)

_ZERO = {"s": "", "i": 0, "d": 0.0}


def fill_nulls(log: DataFrame) -> DataFrame:
    """Null text becomes ``""`` and a null number 0, for every log column present."""
    kinds = dict(ADLOG_FIELDS)
    cols: list[Column] = []
    for field in log.schema.fields:
        code = kinds.get(field.name)
        if code is None:
            cols.append(F.col(field.name))
        else:
            cols.append(F.coalesce(F.col(field.name), F.lit(_ZERO[code])).alias(field.name))
    return log.select(*cols)


def read_adlog(spark: SparkSession, path: str) -> DataFrame:
    """Scan the typed log from Parquet, with nulls replaced as ingest would."""
    return fill_nulls(spark.read.parquet(path))


def parse_log_lines(lines: DataFrame, line_col: str = "line", on_short: str = "fail") -> DataFrame:
    """Type raw comma-separated event lines into the 85-column log.

    Fields are split at every comma with empty fields kept; fields past the
    85th are ignored.  Integers follow ``Integer.parseInt`` and doubles
    ``Double.parseDouble``; anything unparsable becomes 0, so no value is
    null.  A line with fewer than 85 fields either fails the job
    (``on_short='fail'``) or is left out (``on_short='drop'``); use
    :func:`short_log_lines` to keep the rejected lines for inspection.
    """
    if on_short not in ("fail", "drop"):
        raise ValueError("on_short must be 'fail' or 'drop'")
    n = len(ADLOG_FIELDS)
    parts = lines.select(F.split(F.col(line_col), ",", -1).alias("_parts"))
    if on_short == "drop":
        parts = parts.where(F.size("_parts") >= n)
    else:
        parts = parts.select(
            F.when(
                F.size("_parts") >= n, F.col("_parts")
            ).otherwise(
                F.raise_error(F.concat(F.lit("log line with fewer than 85 fields: "),
                                       F.array_join("_parts", ",")))
            ).alias("_parts")
        )
    cols = []
    for i, (name, code) in enumerate(ADLOG_FIELDS):
        raw = F.get(F.col("_parts"), i)
        if code == "s":
            cols.append(raw.alias(name))
        elif code == "i":
            cols.append(lenient_int(raw).alias(name))
        else:
            cols.append(lenient_double(raw).alias(name))
    return parts.select(*cols)


def short_log_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that ingest cannot type because they hold fewer than 85 fields."""
    return lines.where(F.size(F.split(F.col(line_col), ",", -1)) < len(ADLOG_FIELDS))


FIELD_STATES = ("filled", "empty", "unreadable", "missing")


def field_audit(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per log field: how many raw values are filled, empty, unreadable or missing.

    Unreadable values are texts of number fields that ingest turns into 0;
    ``top_unreadable`` is the most frequent one, the smallest on a tie.  Lines
    too short to type count too.  All 85 fields are listed, also for no lines.
    """
    places = F.sequence(F.lit(0), F.lit(len(ADLOG_FIELDS) - 1))
    parts = lines.select(F.split(F.col(line_col), ",", -1).alias("parts"))
    values = parts.select(F.posexplode(F.transform(places, lambda i: F.get("parts", i))).alias("place", "value"))
    code, value = F.get(F.array(*[F.lit(c) for _, c in ADLOG_FIELDS]), F.col("place")), F.col("value")
    readable = (code == "s") | ((code == "i") & int_or_null(value).isNotNull()) | (
        (code == "d") & double_or_null(value).isNotNull()
    )
    state = (
        F.when(value.isNull(), "missing").when(value == "", "empty").when(readable, "filled").otherwise("unreadable")
    )
    unreadable = F.col("state") == "unreadable"
    counts = (
        values.withColumn("state", state)
        .groupBy("place", "state", F.when(unreadable, value).alias("bad"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("place")
        .agg(
            *[F.sum(F.when(F.col("state") == s, F.col("n"))).alias(s) for s in FIELD_STATES],
            F.min(F.when(unreadable, F.struct(-F.col("n"), "bad")))["bad"].alias("top_unreadable"),
        )
    )
    fields = lines.sparkSession.createDataFrame(
        [(i, name) for i, (name, _) in enumerate(ADLOG_FIELDS)], "place int, field string"
    )
    return fields.join(counts, "place", "left").select(
        (F.col("place") + 1).alias("position"), "field",
        *[F.coalesce(s, F.lit(0)).cast("long").alias(s) for s in FIELD_STATES], "top_unreadable",
    )
