"""Streaming reports over ad-log files as they arrive in a folder.

Two jobs, two state strategies:

* **Regional KPIs** keep one row of running sums per (province, city) in the
  streaming state store.  The state is bounded by the number of regions, so
  every micro-batch emits the complete, updated totals, each as a version of
  its own.  Readers take the latest complete one.  No watermark is set: late
  events (older request dates) count like any other, and nothing is dropped
  for lateness.
* **Device profiles** would need state for every (user, tag) pair, which
  grows with the audience.  Instead each micro-batch aggregates its own
  events and writes the partial weights as a version.  Every
  ``COMPACT_EVERY`` batches they are added to the sums of all batches before,
  so readers add up a bounded number of folders.

Progress lives in the checkpoint folder given to each job; a job restarted on
the same checkpoint resumes after the last committed batch.  A batch that was
written but not yet committed comes again with the same rows and number, and
stands for the same version, so each input file is counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bidscope.operators import kpi, profiles
from bidscope.sources.adlog import fill_nulls
from bidscope.sources.versions import complete_versions, read_latest, write_version

REGION_KEYS = ["provincename", "cityname"]
# Batches of partial profile weights between two compactions.
COMPACT_EVERY = 20


def read_log_stream(
    spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The typed ad log arriving as Parquet files in ``source_dir``, nulls filled."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return fill_nulls(reader.parquet(source_dir))


def regional_kpi_totals(log_stream: DataFrame) -> DataFrame:
    """Running regional KPI totals of a log stream (rates derived from the sums)."""
    flagged = kpi.with_kpi_flags(log_stream)
    agg = flagged.groupBy(*REGION_KEYS).agg(*kpi.kpi_aggregates("report"))
    return kpi.finish_report(agg, REGION_KEYS)


def start_regional_kpi_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint_dir: str,
    snapshot_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the regional KPI stream; each batch writes the totals so far to ``snapshot_dir``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    totals = regional_kpi_totals(read_log_stream(spark, source_dir, schema, max_files_per_trigger))

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        # Spark only commits the running sums of a batch whose rows were all read.
        write_version(batch, snapshot_dir, batch_id, again=True)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_snapshot)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_regional_kpi_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The latest regional KPI totals written by the stream."""
    totals = read_latest(spark, snapshot_dir)
    if totals is None:
        raise FileNotFoundError(f"no totals yet in {snapshot_dir}")
    return totals


def start_device_profile_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    app_dict: DataFrame,
    stopwords: DataFrame,
    cache: DataFrame,
    checkpoint_dir: str,
    partials_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the device profile stream; each batch writes its partial weights to ``partials_dir``."""
    log_stream = read_log_stream(spark, source_dir, schema, max_files_per_trigger)

    def write_partials(batch: DataFrame, batch_id: int) -> None:
        write_version(profiles.device_profiles(batch, app_dict, stopwords, cache), partials_dir, batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            compact_profiles(batch.sparkSession, partials_dir, batch_id)

    writer = log_stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        write_partials
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _summed(spark: SparkSession, partials_dir: str) -> tuple[DataFrame | None, list[str]]:
    """The sums of all compacted batches, and the folders of the batches after them."""
    compacted = complete_versions(spark, f"{partials_dir}/sums")
    last = max(compacted, default=-1)
    later = [folder for batch, folder in complete_versions(spark, partials_dir).items() if batch > last]
    return (spark.read.parquet(compacted[last]) if compacted else None), later


def read_device_profiles(spark: SparkSession, partials_dir: str) -> DataFrame:
    """Current device profiles: the partial weights of all batches summed."""
    sums, later = _summed(spark, partials_dir)
    if later:
        partials = spark.read.parquet(*later)
        sums = partials if sums is None else sums.unionByName(partials)
    if sums is None:
        raise FileNotFoundError(f"no profiles yet in {partials_dir}")
    return sums.groupBy("user_key", "tag").agg(F.sum("weight").alias("weight"))


def compact_profiles(spark: SparkSession, partials_dir: str, batch_id: int) -> None:
    """Keep the sums of all batches up to ``batch_id``, the latest one, in one folder."""
    write_version(read_device_profiles(spark, partials_dir), f"{partials_dir}/sums", batch_id)
