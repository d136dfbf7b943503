"""Compare a Spark DataFrame with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

PROJECT_TABLES = (
    "adlog", "adlog_lines", "app_dict_lines", "stopword_lines", "geo_cells",
    "regeo_replies", "profile_history",
)


def duckdb_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``base_dir`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return round(value, digits) + 0.0
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return con.execute(sql).fetchall()


def assert_same_rows(spark_result: list[tuple], duck_result: list[tuple], digits: int = 6) -> None:
    """Multiset equality of rows; floats compared after rounding to ``digits``."""
    left = Counter(tuple(_norm(v, digits) for v in r) for r in spark_result)
    right = Counter(tuple(_norm(v, digits) for v in r) for r in duck_result)
    if left != right:
        only_left = list((left - right).elements())[:5]
        only_right = list((right - left).elements())[:5]
        raise AssertionError(
            f"rows differ: {sum(left.values())} vs {sum(right.values())} rows;\n"
            f"only in Spark: {only_left}\nonly in DuckDB: {only_right}"
        )
