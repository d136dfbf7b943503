"""Hand-worked cases: strict replies, exact totals, clicks after impressions, lasting profiles, daily loads."""

from __future__ import annotations

from bidscope.operators import history, kpi, orders
from bidscope.sources.geocoder import parse_replies
from logrows import make_log

IMPRESSION = {"requestmode": 2, "iseffective": 1}
CLICK = {"requestmode": 3, "iseffective": 1}


def test_only_one_plain_json_document_is_valid(spark):
    # Made-up replies that lenient parsers accept.
    bodies = ['{"status":1},"end"] rubbish', "{'status':1}", '{"status":1} trailing', '{"status":1}{"status":2}', '{"status":1}] x', "", None, '{"status":1}']
    parsed = parse_replies(spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string"))
    assert [r["i"] for r in parsed.where("valid").collect()] == [7]


def test_text_that_looks_like_an_object_is_none(spark):
    body = r'{"regeocode":{"addressComponent":{"businessAreas":["{\"name\":\"fake\"}",{"name":"real"}]}}}'
    assert parse_replies(spark.createDataFrame([(body,)], "body string")).first()["areas"] == ["real"]


def test_totals_keep_small_prices_and_infinite_ones(spark):
    won = {"iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1, "adorderid": 1}
    log = make_log(spark, [
        {**won, "cityname": "a", "winprice": 1e-7}, {**won, "cityname": "b", "winprice": float("nan")},
        {**won, "cityname": "c", "winprice": 1e12}, {**won, "cityname": "c", "winprice": 0.1},
        {**won, "cityname": "c", "winprice": 0.2},
    ])
    for rules in ("report", "strict"):
        spend = {r["cityname"]: r["spend"] for r in kpi.kpi_report(log, ["cityname"], rules).collect()}
        assert spend["a"] == 1e-10 and spend["b"] != spend["b"] and spend["c"] == 1e9 + 0.0003


def test_click_follows_impressions_of_the_same_user_and_order(spark):
    def at(kind, time, order=7, imei="u"):
        return {**kind, "requestdate": time, "adorderid": order, "imei": imei}

    log = make_log(spark, [
        at(IMPRESSION, "2026-11-24 23:59:58"), at(IMPRESSION, "2026-11-24 23:59:58"),
        at(IMPRESSION, "2026-11-25 00:00:10"), at(IMPRESSION, "2026-11-24 00:00:00", imei="v"),
        at(CLICK, "2026-11-25 00:00:03"), at(CLICK, "2026-11-25 00:00:10"),
        at(CLICK, "2026-02-30 00:00:00"), at(CLICK, "2026-11-25 00:00:03", order=0),
        at(CLICK, "2026-11-25 00:00:03", imei=""),
    ])
    got = {r["sessionid"]: (r["last_seen"], r["delay"], r["seen"]) for r in orders.click_attribution(log).collect()}
    none = (None, None, 0)
    assert got == {
        "s4": ("2026-11-24 23:59:58", 5, 2), "s5": ("2026-11-25 00:00:10", 0, 3), "s6": none, "s7": none, "s8": none,
    }
    reach = {tuple(r) for r in orders.order_reach_frequency(log).collect()}
    assert reach == {(7, 3, 1, 3), (7, 1, 1, 0)}


def test_lasting_profiles_follow_merged_users(spark):
    stored = spark.createDataFrame([
        ("IMa", "device", "d1", "(K(x),y,2),(ZP,0)"), ("IMb", "device", "d2", "(K(x),y,3)"),
        ("IMa", "unified", "d1", "(ZP,1)"), ("IMc", "device", "d1", "(ZP,1),(bad)"), ("IMd", "device", "d1", ""),
    ], "user_key string, key_kind string, day string, tags string")
    readable, unreadable = history.split_by_readability(stored)
    assert {r["user_key"] for r in unreadable.collect()} == {"IMc", "IMd"}
    members = spark.createDataFrame([("IMb", "IMa"), ("IMa", "IMa")], "id string, user_key string")
    assert {tuple(r) for r in history.long_term_profiles(readable, members).collect()} == {
        ("device", "IMa", "K(x),y", 5, 2, "d2"), ("device", "IMa", "ZP", 0, 1, "d1"), ("unified", "IMa", "ZP", 1, 1, "d1"),
    }


def test_lasting_profiles_are_summed_in_one_shuffle(spark):
    stored = spark.createDataFrame(
        [("a", "device", "d2", "(x,1)"), ("a", "device", "d2", "(x,1)"), ("a", "device", "d1", "(x,1),(x,2)"), ("a", "device", None, "(x,1),(y,1)"), (None, "device", "d1", "(x,7)")],
        "user_key string, key_kind string, day string, tags string",
    )
    readable, _ = history.split_by_readability(stored)
    found = history.long_term_profiles(readable, spark.createDataFrame([], "id string, user_key string"))
    assert {tuple(r) for r in found.collect()} == {
        ("device", "a", "x", 6, 2, "d2"), ("device", "a", "y", 1, 0, None), ("device", None, "x", 7, 1, "d1"),
    }
    plan = found._jdf.queryExecution().sparkPlan().toString()
    # One partial and one final aggregation: days are not dealt out apart from the weights.
    assert plan.count("Aggregate(keys=[") == 2
