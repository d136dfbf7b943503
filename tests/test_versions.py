"""Loads and versions killed halfway: readers see the old state or the new one, never a mixture."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from bidscope.session import scratch_path
from bidscope.sources import profile_store, versions


@pytest.fixture
def dies_at(monkeypatch):
    """Makes the given write to Parquet fail, counting from 1, as if the job was killed there."""
    write = DataFrameWriter.parquet

    def arm(number: int) -> None:
        left = [number]

        def parquet(self, path, *args, **kwargs):
            left[0] -= 1
            if left[0] == 0:
                write(self, path, *args, **kwargs) if "/current" not in path and "/complete" not in path else None
                raise KeyboardInterrupt
            write(self, path, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", parquet)

    yield arm


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), "user_key string, key_kind string, day string, tags string")


@pytest.mark.parametrize("step", [1, 2])
def test_killed_load_leaves_every_day_as_it_was(spark, dies_at, monkeypatch, step):
    store = scratch_path(spark, "killed-store")
    old = [("a", "device", "d1", "(x,1)"), ("b", "device", "d1", "(y,1)"), ("a", "unified", "d1", "(x,1)"), ("a", "device", "d2", "(x,2)")]
    new = _rows(spark, ("a", "device", "d1", "(z,9)"), ("c", "device", "d2", "(z,9)"), ("c", "device", "d3", "(z,9)"))
    profile_store.create_store(spark, store, _rows(spark, *old, old[0]))
    dies_at(step)
    with pytest.raises(KeyboardInterrupt):
        profile_store.upsert_days(spark, new, store)
    monkeypatch.undo()
    read = lambda: sorted(tuple(r) for r in profile_store.read_store(spark, store).collect())
    assert read() == sorted(old)
    for _ in range(2):
        profile_store.upsert_days(spark, new, store)
        assert read() == sorted([*old[1:], *map(tuple, new.collect())])


def test_versions_count_once_complete(spark, dies_at, monkeypatch):
    root = scratch_path(spark, "versions")
    assert versions.read_latest(spark, root) is None
    versions.write_version(spark.range(3), root, 7)
    for step in (1, 2):
        dies_at(step)
        with pytest.raises(KeyboardInterrupt):
            versions.write_version(spark.range(5), root, 8)
        monkeypatch.undo()
        assert versions.read_latest(spark, root).count() == 3
    versions.write_version(spark.range(4), root, 8)
    versions.write_version(spark.range(9), root, 8)
    assert versions.read_latest(spark, root).count() == 4
    assert sorted(versions.complete_versions(spark, root)) == [7, 8]


def test_empty_store(spark):
    store = scratch_path(spark, "empty-store")
    with pytest.raises(FileNotFoundError):
        profile_store.read_store(spark, store)
    profile_store.create_store(spark, store)
    assert profile_store.read_store(spark, store).count() == 0
    profile_store.upsert_days(spark, _rows(spark), store)
    assert profile_store.read_store(spark, store).count() == 0
    profile_store.upsert_profiles(spark, spark.createDataFrame([("a", "(x,1)")], "user_key string, tags string"), store, "2026-11-30", "device")
    assert [tuple(r) for r in profile_store.read_store(spark, store).collect()] == [("a", "device", "2026-11-30", "(x,1)")]
