"""Ingest jobs: raw comma-separated event lines into the typed Parquet log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.plans.sql_parts import is_double_sql, lenient_double_sql
from bidscope.session import scratch_path
from bidscope.sources import sinks
from bidscope.sources.adlog import ADLOG_FIELDS, field_audit, parse_log_lines, short_log_lines
from bidscope.sources.tables import read_table


def ingest_log_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Type the lines and scan the result.

    Writes the typed log to ``<out_dir>/log`` and the lines too short to type,
    unchanged, to ``<out_dir>/rejects``, so that no line is lost.
    """
    short_log_lines(lines).write.parquet(f"{out_dir}/rejects")
    sinks.write_parquet(parse_log_lines(lines, on_short="drop"), f"{out_dir}/log")
    return spark.read.parquet(f"{out_dir}/log")


def adlog_ingest(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, lines_path: str | None = None
) -> DataFrame:
    """Raw event lines typed into the 85-column log, written beside the rejected lines and read back.

    The lines come from the text files at ``lines_path`` if given, else from
    the folder's ``adlog_lines`` table.
    """
    lines = spark.read.text(lines_path).toDF("line") if lines_path else read_table(spark, base_dir, "adlog_lines")
    return ingest_log_lines(spark, lines, out_dir or scratch_path(spark, "adlog-ingest"))


def adlog_ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw event lines that hold fewer than 85 fields."""
    return short_log_lines(read_table(spark, base_dir, "adlog_lines"))


def ingest_field_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, empty and unreadable raw values per log field."""
    return field_audit(read_table(spark, base_dir, "adlog_lines"))


# --- Result SQL --------------------------------------------------------------

_FULL_WIDTH = "０１２３４５６７８９"


def _typed(i: int, name: str, code: str) -> str:
    raw = f"f[{i + 1}]"
    if code == "s":
        return f"{raw} AS {name}"
    if code == "i":
        digits = f"translate({raw}, '{_FULL_WIDTH}', '0123456789')"
        return (
            f"CASE WHEN regexp_matches({digits}, '^[+-]?[0-9]+$') "
            f"THEN coalesce(TRY_CAST({digits} AS INTEGER), 0) ELSE 0 END AS {name}"
        )
    return f"{lenient_double_sql(raw)} AS {name}"


ADLOG_INGEST_SQL = (
    "SELECT "
    + ",\n  ".join(_typed(i, name, code) for i, (name, code) in enumerate(ADLOG_FIELDS))
    + "\nFROM (SELECT string_split(line, ',') AS f FROM adlog_lines) WHERE len(f) >= 85"
)

ADLOG_INGEST_REJECTS_SQL = "SELECT line FROM adlog_lines WHERE len(string_split(line, ',')) < 85"

_FIELD_LIST = ", ".join(f"({i}, '{name}', '{code}')" for i, (name, code) in enumerate(ADLOG_FIELDS, 1))

INGEST_FIELD_AUDIT_SQL = f"""
WITH v AS (
  SELECT position, field, code, f[position] AS v, translate(f[position], '{_FULL_WIDTH}', '0123456789') AS digits
  FROM (SELECT string_split(line, ',') AS f FROM adlog_lines), (VALUES {_FIELD_LIST}) fields(position, field, code)),
s AS (
  SELECT position, field, v, CASE WHEN v IS NULL THEN 'missing' WHEN v = '' THEN 'empty'
    WHEN code = 'i' AND NOT (regexp_matches(digits, '^[+-]?[0-9]+$') AND TRY_CAST(digits AS INTEGER) IS NOT NULL)
      THEN 'unreadable'
    WHEN code = 'd' AND NOT {is_double_sql('v')} THEN 'unreadable' ELSE 'filled' END AS state
  FROM v),
top AS (
  SELECT position, v, row_number() OVER (PARTITION BY position ORDER BY count(*) DESC, v) AS place
  FROM s WHERE state = 'unreadable' GROUP BY position, v)
SELECT s.position, field, count(*) FILTER (state = 'filled') AS filled, count(*) FILTER (state = 'empty') AS empty,
  count(*) FILTER (state = 'unreadable') AS unreadable, count(*) FILTER (state = 'missing') AS missing,
  any_value(top.v) AS top_unreadable
FROM s LEFT JOIN top ON top.position = s.position AND top.place = 1 GROUP BY s.position, field"""
