"""Both streams through a restart that repeats a batch, and through a compaction."""

from __future__ import annotations

import os

import pytest

from bidscope.plans import reports, tagging
from bidscope.session import scratch_path
from bidscope.streaming import reports as streams
from compare import assert_same_rows, spark_rows


@pytest.fixture
def arrivals(spark, sf0001):
    """The log split into six files that arrive in two waves."""
    log = spark.read.parquet(f"{sf0001}/adlog.parquet")
    landing = scratch_path(spark, "arrivals")
    first, second = log.randomSplit([1.0, 1.0], seed=3)
    first.repartition(3).write.parquet(landing)
    return landing, log.schema, lambda: second.repartition(3).write.mode("append").parquet(landing)


def _forget_last_commit(checkpoint: str) -> None:
    """What a job leaves that dies after writing a batch and before committing it."""
    commits = [int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()]
    for name in (f"{max(commits)}", f".{max(commits)}.crc"):
        if os.path.exists(path := f"{checkpoint}/commits/{name}"):
            os.remove(path)


def test_regional_totals_survive_a_repeated_batch(spark, sf0001, arrivals):
    landing, schema, land_rest = arrivals
    root = scratch_path(spark, "kpi-restart")

    def run():
        streams.start_regional_kpi_stream(spark, landing, schema, f"{root}/checkpoint", f"{root}/totals", 1).awaitTermination()

    with pytest.raises(FileNotFoundError):
        streams.read_regional_kpi_snapshot(spark, f"{root}/totals")
    run()
    before = spark_rows(streams.read_regional_kpi_snapshot(spark, f"{root}/totals"))
    _forget_last_commit(f"{root}/checkpoint")
    run()
    assert_same_rows(spark_rows(streams.read_regional_kpi_snapshot(spark, f"{root}/totals")), before)
    _forget_last_commit(f"{root}/checkpoint")
    land_rest()
    run()
    assert_same_rows(spark_rows(streams.read_regional_kpi_snapshot(spark, f"{root}/totals")), spark_rows(reports.kpi_by_region(spark, sf0001)))


def test_profiles_survive_repeats_and_compaction(spark, sf0001, arrivals, monkeypatch):
    monkeypatch.setattr(streams, "COMPACT_EVERY", 2)
    landing, schema, land_rest = arrivals
    root = scratch_path(spark, "profile-restart")
    t = tagging.TagInputs(spark, sf0001)

    def run():
        streams.start_device_profile_stream(
            spark, landing, schema, t.app_dict, t.stopwords, t.cache, f"{root}/checkpoint", f"{root}/partials", 1
        ).awaitTermination()

    with pytest.raises(FileNotFoundError):
        streams.read_device_profiles(spark, f"{root}/partials")
    run()
    _forget_last_commit(f"{root}/checkpoint")
    land_rest()
    run()
    # Batch 5 ended with a compaction, and now comes again.
    _forget_last_commit(f"{root}/checkpoint")
    run()
    sums, later = streams._summed(spark, f"{root}/partials")
    assert sums is not None and len(later) < 2
    assert_same_rows(spark_rows(streams.read_device_profiles(spark, f"{root}/partials")), spark_rows(t.device_profiles()))
