"""Build small typed ad logs for tests from a few named fields per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.sources.adlog import ADLOG_FIELDS, ADLOG_SCHEMA, fill_nulls


def make_log(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A full 85-column log; fields not given are null, then filled as ingest would."""
    names = [name for name, _ in ADLOG_FIELDS]
    data = []
    for i, row in enumerate(rows):
        values = {"sessionid": f"s{i}", **row}
        data.append(tuple(values.get(name) for name in names))
    return fill_nulls(spark.createDataFrame(data, ADLOG_SCHEMA))
