"""Tables kept in numbered versions, of which readers only see complete ones.

A version is written to a new folder and then noted in the table ``complete``
beside it.  A job killed halfway leaves a folder that nobody reads, and nothing is
ever overwritten or deleted.  Writing a version that is complete does nothing, so a
repeated step counts once.  Folders that ``complete`` does not name, and those of old
versions, can be deleted at any time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or none where there is no such folder yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def complete_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """The number and the folder of each complete version."""
    noted = table_or_none(spark, f"{root}/complete", "version long, folder string")
    return {} if noted is None else dict(sorted(map(tuple, noted.collect())))


def write_version(df: DataFrame, root: str, version: int, again: bool = False) -> None:
    """Write ``df`` as the given version unless that one is complete.

    With ``again`` a complete version is written once more, for steps that must
    run; its rows have to be the same, since readers may take either copy.
    """
    spark = df.sparkSession
    if not again and version in complete_versions(spark, root):
        return
    folder = f"{root}/{version}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    note = spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"))
    # One row in one file appears at once or not at all.
    note.coalesce(1).write.mode("append").parquet(f"{root}/complete")


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest complete version, or none."""
    found = complete_versions(spark, root)
    return spark.read.parquet(found[max(found)]) if found else None
