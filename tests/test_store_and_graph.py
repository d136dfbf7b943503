"""Profile store upserts, connected components against a union-find, laws."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from bidscope.operators import identity
from bidscope.operators.user_ids import primary_user_key
from bidscope.plans import geocoding, reports, tagging
from bidscope.plans import identity as identity_jobs
from bidscope.session import scratch_path
from bidscope.sources import profile_store


def test_upsert_keeps_other_users_and_days(spark):
    store = scratch_path(spark, "store-test")
    schema = "user_key string, tags string"
    profile_store.upsert_profiles(spark, spark.createDataFrame([("a", "(x,1)"), ("b", "(y,1)")], schema), store, "d1", "device")
    profile_store.upsert_profiles(spark, spark.createDataFrame([("a", "(x,2)")], schema), store, "d2", "device")
    profile_store.upsert_profiles(spark, spark.createDataFrame([("a", "(z,9)")], schema), store, "d1", "device")
    rows = sorted(tuple(r) for r in profile_store.read_store(spark, store).collect())
    assert rows == [("a", "device", "d1", "(z,9)"), ("a", "device", "d2", "(x,2)"), ("b", "device", "d1", "(y,1)")]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    n = 300
    edges = [(f"v{rng.randrange(n):03d}", f"v{rng.randrange(n):03d}") for _ in range(250)]
    # a long chain and a hub, the shapes that need the most rounds
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    edges += [("h000", f"h{i:03d}") for i in range(1, 80)]
    df = spark.createDataFrame(edges, "src string, dst string")
    loops = df.select("src", F.col("src").alias("dst"))
    comps = identity.linked_components(df.union(loops), "src", "dst")
    got = {r["id"]: r["root"] for r in comps.collect()}
    assert got == _union_find(edges)


def test_settled_vertices_leave_the_rounds(spark, monkeypatch):
    edges = [(f"s{i:03d}", f"s{i:03d}-{k}") for i in range(50) for k in range(4)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(30)]
    sizes = []

    def saved(df, materialise=identity.materialise):
        df = materialise(df)
        if df.columns == ["u", "v"]:
            sizes.append(df.count())
        return df

    monkeypatch.setattr(identity, "materialise", saved)
    repeated = spark.createDataFrame([*edges, *edges[:40], *((b, a) for a, b in edges[-9:])], "src string, dst string")
    got = [tuple(r) for r in identity.connected_components(repeated).collect()]
    assert sorted(got) == sorted(_union_find(edges).items())
    # The first table holds all edges; the 50 stars are complete from the start.
    assert sizes[0] == len(edges) and len(sizes) > 1 and max(sizes[1:]) <= 2 * 30


def test_components_of_no_edges(spark):
    assert identity.connected_components(spark.createDataFrame([("a", "a"), (None, "b")], "src string, dst string")).collect() == []


def _jvm_double(x: float) -> str:
    """The JVM's Double.toString for the finite values a report holds."""
    if x == 0:
        return "0.0"
    if 1e-3 <= abs(x) < 1e7:
        s = repr(x)
        return s if "." in s else s + ".0"
    exp = int(f"{x:e}".split("e")[1])
    for places in range(1, 18):
        mantissa = f"{x:.{places - 1}e}".split("e")[0]
        if float(f"{mantissa}e{exp}") == x:
            break
    if "." not in mantissa:
        mantissa += ".0"
    return f"{mantissa}E{exp}"


def test_reach_estimate_within_bound(spark, sf001):
    exact = {r["tag"]: r["users"] for r in tagging.tag_reach(spark, sf001).collect()}
    approx = {r["tag"]: r["users"] for r in tagging.tag_reach_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for tag, n in exact.items():
        assert abs(approx[tag] - n) <= max(2, 0.05 * n), tag


def test_profile_laws(spark, sf001):
    prof = tagging.device_profiles(spark, sf001)
    os_sum = prof.where(F.col("tag").startswith("D0001")).groupBy("user_key").agg(F.sum("weight").alias("w"))
    log = spark.read.parquet(f"{sf001}/adlog.parquet")
    rows = log.select(primary_user_key().alias("user_key")).groupBy("user_key").count()
    assert os_sum.join(rows, "user_key", "full").where("w IS NULL OR count IS NULL OR w <> count").count() == 0


def test_kpi_dimension_totals_agree(spark, sf001):
    rows = reports.kpi_all_dimensions(spark, sf001)
    totals = rows.groupBy("dimension").agg(*[F.sum(c).alias(c) for c in ("requests", "bids", "wins", "clicks")])
    distinct = totals.drop("dimension").distinct().count()
    assert distinct == 1
    region = reports.kpi_by_region(spark, sf001)
    assert region.where("requests < valid_requests OR valid_requests < ad_requests").count() == 0


def test_refreshed_tags_contain_cached_tags(spark, sf001):
    before = tagging.district_tags(spark, sf001)
    after = geocoding.district_tags_after_refresh(spark, sf001)
    assert before.exceptAll(after).count() == 0


def test_compat_merges_at_least_as_much(spark, sf001):
    exact = identity_jobs.unified_profiles(spark, sf001)
    compat = identity_jobs.unified_profiles_compat(spark, sf001)
    assert compat.agg(F.sum("weight")).first()[0] == exact.agg(F.sum("weight")).first()[0]
    assert compat.select("user_key").distinct().count() <= exact.select("user_key").distinct().count()
