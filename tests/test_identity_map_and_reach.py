"""The lasting ID map against a plain one that grows link by link, and audience sizes against exact ones."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bidscope.functions.times import day_of
from bidscope.operators import history, identity
from bidscope.plans import daily
from bidscope.plans import identity as identity_jobs
from bidscope.session import scratch_path
from bidscope.sources import versions
from bidscope.sources.adlog import read_adlog
from compare import duck_rows, duckdb_connection


def _folded(days):
    """``{id: (user, since, previous)}`` after folding in ``(day, links)`` in order."""
    groups: dict[str, set[str]] = {}
    known: dict[str, tuple] = {}
    for day, links in days:
        for a, b in links:
            both = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(both, both))
        for i, members in groups.items():
            user = min(members)
            if i not in known:
                known[i] = (user, day, None)
            elif known[i][0] != user:
                known[i] = (user, day, known[i][0])
    return known


def _map(df):
    return {r["id"]: (r["user_key"], r["since"], r["previous_key"]) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_folding_in_days_equals_one_growing_map(spark, seed):
    rng = random.Random(seed)
    days = []
    for day in (None, "2026-01-01", "2026-01-02"):
        pairs = [(f"v{rng.randrange(70):02d}", f"v{rng.randrange(70):02d}") for _ in range(18)]
        pairs += [(f"{day}", f"{day}{i}") for i in range(5)]
        days.append((day, pairs + [(a, a) for a, _ in pairs] + [(b, b) for _, b in pairs]))
    root = scratch_path(spark, "id-map")
    for day, links in days:
        edges = spark.createDataFrame(links, "src string, dst string").distinct()
        identity_jobs.fold_day(spark, edges, root, day)
    assert _map(versions.read_latest(spark, root)) == _folded(days)
    moved = versions.read_latest(spark, f"{root}/changes").collect()
    before = _folded(days[:-1])
    assert {(r["id"], r["old_key"], r["new_key"]) for r in moved} == {
        (i, before.get(i, (None,))[0], now[0]) for i, now in _folded(days).items() if before.get(i) != now
    }
    # The last day again: nothing moves.
    identity_jobs.fold_day(spark, edges, root, "2026-01-02")
    assert _map(versions.read_latest(spark, root)) == _folded(days)
    assert versions.read_latest(spark, f"{root}/changes").count() == 0


def test_only_links_between_users_take_part_in_rounds(spark, monkeypatch):
    """A day that joins no users saves its links once and nothing else."""
    links = spark.createDataFrame([("a", "a"), ("a", "b"), ("c", "c")], "src string, dst string")
    first = identity.fold_links(spark.createDataFrame([], identity.MAP_SCHEMA), links, "2026-01-01").localCheckpoint()
    saved, materialise = [], identity.materialise
    monkeypatch.setattr(identity, "materialise", lambda df: saved.append(df.count()) or materialise(df))
    again = identity.fold_links(first, links, "2026-01-02")
    assert _map(again) == _map(first) and again.where("changed").isEmpty()
    assert saved == [3, 0]


def test_map_of_the_log(spark, data_root):
    folder = f"{data_root}/odd"
    got = _map(identity_jobs.identity_map_update(spark, folder))
    log = identity.with_user_ids(read_adlog(spark, f"{folder}/adlog.parquet"))
    links = defaultdict(list)
    for day, anchor, ids in log.select(day_of(F.col("requestdate")), "anchor", "ids").collect():
        links[day] += [(anchor, i) for i in ids]
    assert got == _folded(sorted(links.items(), key=lambda d: d[0] or ""))
    assert {i: m[0] for i, m in got.items()} == {r["id"]: r["user_key"] for r in identity_jobs.identity_components(spark, folder).collect()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_weekly_reach_is_close(spark, data_root, name):
    folder = f"{data_root}/{name}"
    exact = {r[:3]: r[3] for r in duck_rows(duckdb_connection(folder), daily.TAG_REACH_WEEKLY_SQL)}
    got = {tuple(r)[:3]: r["users"] for r in daily.tag_reach_weekly(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())


def test_reach_of_large_audiences(spark):
    """Made-up profiles of 30,000 users, half of whom return on the second day."""
    users = spark.range(45_000).select(
        F.concat(F.lit("u"), F.col("id") % 30_000).alias("user_key"), F.lit("device").alias("key_kind"),
        F.when(F.col("id") < 30_000, "2026-02-27").otherwise("2026-03-01").alias("day"), F.lit("(a,1),(b,0)").alias("tags"),
    )
    odd = [("x", "device", "2026-02-30", "(a,1)"), ("x", "device", "2026-2-27", "(a,1)"), ("其他", "device", "2026-03-01", "(c,1)"), ("x", "device", "2026-03-01", "a,1")]
    readable, _ = history.split_by_readability(users.union(spark.createDataFrame(odd, users.schema)))
    sketches, days = history.daily_reach(readable), history.stored_days(readable)
    for span, expected in ((1, {"2026-02-27": 30_000, "2026-03-01": 15_000}), (3, {"2026-02-27": 30_000, "2026-03-01": 30_000})):
        got = {r["day"]: r["users"] for r in history.reach_of_spans(sketches, days, span).where("tag = 'a'").collect()}
        assert got == pytest.approx(expected, rel=0.03)
    assert history.reach_of_spans(sketches, days, 3).where("tag <> 'a'").count() == 0


def test_sums_beyond_a_long_are_null(spark):
    rows = [("a", "device", f"2026-01-{d:02d}", f"(x,{'9' * 18}),(y,1)") for d in range(1, 13)]
    readable, _ = history.split_by_readability(spark.createDataFrame(rows, "user_key string, key_kind string, day string, tags string"))
    members = spark.createDataFrame([], "id string, user_key string")
    assert {r["tag"]: r["weight"] for r in history.long_term_profiles(readable, members).collect()} == {"x": None, "y": 12}
