"""Reply parsing, POI counts and the cache refresh on hand-made replies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bidscope.operators import geo, poi
from bidscope.session import scratch_path
from bidscope.sources.geocoder import parse_replies, read_reply_lines, reply_districts
from logrows import make_log

# Made-up geocoder replies covering odd elements, numeric status, a failure
# and a reply without regeocode.
REPLIES = [
    '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"},[],{"name":"B"}]},'
    '"pois":[{"businessarea":"A","type":"food;cafe"},{"businessarea":[],"type":"food;food"}]}}',
    '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[[]]},"pois":[{"businessarea":"A","type":""}]}}',
    '{"status":"0","regeocode":{"pois":[{"businessarea":"Z","type":"shop"}]}}',
    '{"status":"1"}',
    '{"status":"1","regeocode":{"pois":[{"type":"x;;y;"}]',
]


def _parsed(spark, cells=None):
    t0 = dt.datetime(2026, 11, 24)
    cells = cells or [f"c{i}" for i in range(len(REPLIES))]
    rows = [(c, t0, b) for c, b in zip(cells, REPLIES)]
    return parse_replies(spark.createDataFrame(rows, "cell string, fetched_at timestamp, body string"))


def test_business_areas(spark):
    got = {r["cell"]: r["districts"] for r in reply_districts(_parsed(spark)).collect()}
    assert got == {"c0": ["A", "B"], "c1": [], "c2": [], "c3": [], "c4": []}


def test_poi_counts(spark):
    parsed = _parsed(spark)
    areas = {r[0]: r[1] for r in poi.poi_area_counts(parsed).collect()}
    assert areas == {"A": 2}
    types = {r[0]: r[1] for r in poi.poi_type_counts(parsed).collect()}
    assert types == {"food": 3, "cafe": 1}
    joined = {r[0]: r[1] for r in poi.poi_type_counts_joined(parsed).collect()}
    assert joined == {"food": 3, "cafe": 1, "": 2}


def test_invalid_body_gives_nulls(spark):
    row = _parsed(spark).where("cell = 'c4'").collect()[0]
    assert row["valid"] is False and row["status"] is None and row["pois"] is None


def test_refresh_is_idempotent(spark, sf001):
    log = spark.read.parquet(f"{sf001}/adlog.parquet")
    cache = geo.cache_table(spark.read.parquet(f"{sf001}/geo_cells.parquet"))
    areas = reply_districts(parse_replies(spark.read.parquet(f"{sf001}/regeo_replies.parquet")))
    cells, pending = geo.refresh_cache(log, cache, areas)
    cells = cells.cache()
    again, pending_again = geo.refresh_cache(log, cells.select("cell", "districts"), areas)
    assert again.count() == cells.count()
    assert again.where("source = 'reply'").count() == 0
    assert pending_again.count() == pending.count()
    assert cells.where(F.col("source") == "reply").count() > 0


def test_reply_text_files(spark):
    path = scratch_path(spark, "reply-lines")
    spark.createDataFrame([(b,) for b in REPLIES], "value string").coalesce(1).write.text(path)
    parsed = parse_replies(read_reply_lines(spark, path))
    assert {r[0]: r[1] for r in poi.poi_area_counts(parsed).collect()} == {"A": 2}


def test_first_reply_fill(spark):
    # Made-up events in three cells: one cached, two missing from the cache.
    log = make_log(spark, [
        {"longed": "116", "lat": "39"},
        {"longed": "90", "lat": "45"},
        {"longed": "100", "lat": "30"},
    ])
    cells = {r["sessionid"]: r["cell"] for r in geo.with_cell(log).collect()}
    cached, first_miss, second_miss = cells["s0"], cells["s1"], cells["s2"]
    geo_cells = spark.createDataFrame([(cached, "X,Y")], "cell string, districts string")
    t0, t1 = dt.datetime(2026, 11, 24), dt.datetime(2026, 11, 25)
    ok = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"N1"},{"name":"N2"}]}}}'
    later = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"L"}]}}}'
    failed = '{"status":"0","info":"DAILY_QUERY_OVER_LIMIT"}'
    replies = spark.createDataFrame(
        [(first_miss, t0, ok), (first_miss, t1, later), (second_miss, t0, failed),
         (second_miss, t1, ok), (cached, t0, later)],
        "cell string, fetched_at timestamp, body string",
    )
    areas = reply_districts(parse_replies(replies))
    got = {r["cell"]: (r["districts"], r["source"]) for r in geo.refresh_cache_first_reply(log, geo_cells, areas).collect()}
    assert got == {
        cached: ("X,Y", "cache"),
        first_miss: ("N1,N2", "reply"),
        second_miss: ("", "reply"),
    }


def test_first_reply_fill_on_tables(spark, sf001):
    log = spark.read.parquet(f"{sf001}/adlog.parquet")
    geo_cells = spark.read.parquet(f"{sf001}/geo_cells.parquet")
    replies = spark.read.parquet(f"{sf001}/regeo_replies.parquet")
    areas = reply_districts(parse_replies(replies))
    filled = geo.refresh_cache_first_reply(log, geo_cells, areas).cache()
    cached = {(r["cell"], r["districts"]) for r in geo_cells.collect()}
    assert {(r["cell"], r["districts"]) for r in filled.where("source = 'cache'").collect()} == cached
    misses = {r["cell"] for r in geo.cell_misses(log, geo.cache_table(geo_cells)).collect()}
    replied = {r["cell"] for r in replies.select("cell").distinct().collect()}
    assert {r["cell"] for r in filled.where("source = 'reply'").collect()} == misses & replied
    assert filled.select("cell").distinct().count() == filled.count()
