"""Hand-worked cases for KPI rules, parsing, tags, cells and identity."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidscope.functions.parsing import lenient_double, lenient_int
from bidscope.functions.text import is_non_blank, split_keep_inner, utf16_length
from bidscope.operators import geo, identity, kpi, profiles, tags
from bidscope.operators.dimensions import os_label, with_resolved_app
from bidscope.operators.user_ids import primary_user_key, user_id_list
from logrows import make_log

# Eight events in one region that separate the two rule sets and the
# order-id quirk: (requestmode, processnode, iseffective, isbilling, isbid,
# iswin, adorderid, winprice, adpayment).
KPI_EVENTS = [
    (1, 1, 0, 0, 0, 0, 0, 0.0, 0.0),
    (1, 2, 1, 1, 1, 0, 5, 1000.0, 500.0),
    (1, 3, 1, 1, 1, 1, 5, 2000.0, 1000.0),
    (1, 4, 1, 1, 1, 1, 0, 4000.0, 2000.0),
    (2, 0, 1, 1, 0, 1, 5, 8000.0, 4000.0),
    (3, 0, 1, 0, 0, 0, 0, 0.0, 0.0),
    (2, 0, 0, 1, 1, 1, 5, 16000.0, 8000.0),
    (2, 0, 1, 0, 0, 0, 0, 0.0, 0.0),
]
KPI_FIELDS = (
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid",
    "winprice", "adpayment",
)


@pytest.fixture(scope="module")
def kpi_log(spark):
    rows = [dict(zip(KPI_FIELDS, e), provincename="P", cityname="C") for e in KPI_EVENTS]
    return make_log(spark, rows)


def _report(log, **kw):
    return kpi.kpi_report(log, ["provincename", "cityname"], **kw).collect()[0].asDict()


def test_report_rules(kpi_log):
    r = _report(kpi_log)
    got = [r[c] for c in ("requests", "valid_requests", "ad_requests", "bids", "wins",
                          "impressions", "clicks", "spend", "cost")]
    assert got == [4, 3, 1, 3, 2, 2, 1, 15.0, 7.5]
    assert r["win_rate"] == pytest.approx(2 / 3)
    assert r["click_rate"] == pytest.approx(0.5)


def test_report_rules_compat_counts_order_zero(kpi_log):
    r = _report(kpi_log, compat=True)
    assert r["wins"] == 3
    assert r["win_rate"] == pytest.approx(1.0)


def test_strict_rules(kpi_log):
    r = _report(kpi_log, rules="strict")
    got = [r[c] for c in kpi.STRICT_REPORT_COLUMNS]
    assert got == [3, 2, 1, 2, 1, 3, 1, 2.0, 1.0]


def test_rates_null_without_divisor(spark):
    log = make_log(spark, [dict(zip(KPI_FIELDS, KPI_EVENTS[0]))])
    r = _report(log)
    assert r["win_rate"] is None and r["click_rate"] is None


def test_lenient_numbers(spark):
    ints = ["7", "+7", " 7", "1.5", "", "2147483648", "x", None, "１２"]
    doubles = [" 1.5 ", "1e3", "1d", "inf", "x", "NaN", "-Infinity", "", None, "\t2.5f"]
    df = spark.createDataFrame([(v,) for v in ints], "v string")
    assert [r[0] for r in df.select(lenient_int(F.col("v"))).collect()] == [7, 7, 0, 0, 0, 0, 0, 0, 12]
    df = spark.createDataFrame([(v,) for v in doubles], "v string")
    got = [r[0] for r in df.select(lenient_double(F.col("v"))).collect()]
    assert got[:5] == [1.5, 1000.0, 1.0, 0.0, 0.0]
    assert got[5] != got[5]
    assert got[6:] == [float("-inf"), 0.0, 0.0, 2.5]


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("ab😀",), ("\t",), ("　 ",), (" ",), ("null",), ("",)], "v string"
    )
    rows = df.select(utf16_length(F.col("v")), is_non_blank(F.col("v"))).collect()
    assert [r[0] for r in rows] == [4, 1, 2, 1, 4, 0]
    assert [r[1] for r in rows] == [True, False, False, True, True, False]
    parts = spark.createDataFrame([("a,,b,,",), ("",), (",,",), (",a",)], "v string")
    got = [r[0] for r in parts.select(split_keep_inner(F.col("v"), ",")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"]]


def _tags(df, column):
    return [r[0] for r in df.select(column).collect()]


def test_slot_os_network_tags(spark):
    log = make_log(spark, [
        {"adspacetype": 1, "client": 9, "networkmannername": "Wifi"},
        {"adspacetype": 12, "client": 1, "networkmannername": "WIFI"},
        {"adspacetype": 123, "client": None, "networkmannername": None},
    ])
    assert [t[0] for t in _tags(log, tags.ad_slot_tags())] == ["LC01", "LC12", "LC123"]
    assert _tags(log, tags.os_tags()) == [["D00010004"], ["D00010001"], ["D00010004"]]
    assert _tags(log, os_label(F.col("client"))) == ["wp", "android", "wp"]
    assert _tags(log, tags.network_tags()) == [["D00020001"], ["D00020005"], ["D00020005"]]


def test_app_tags_resolve_placeholder(spark):
    app_dict = spark.createDataFrame([("a1", "News")], "appid string, dict_name string")
    log = make_log(spark, [
        {"appname": "其他", "appid": "a1"},
        {"appname": "其他", "appid": "a2"},
        {"appname": "", "appid": "a1"},
        {"appname": "其他 ", "appid": "a1"},
    ])
    resolved = with_resolved_app(log, app_dict, "_app").orderBy("sessionid")
    assert [t[0] for t in _tags(resolved, tags.app_tags(F.col("_app")))] == [
        "APPNews", "APP未知", "APP", "APP其他 ",
    ]


def test_keyword_tags_length_and_stopwords(spark):
    log = make_log(spark, [{"keywords": "ab|abc|abc|abcdefgh|abcdefghi|电视剧|stop|a😀b|ab😀😀cd"}])
    stop = spark.createDataFrame([("stop",)], "word string")
    rows = tags.explode_tags(log, tags.keyword_tags(), ["sessionid"], stop).collect()
    assert sorted(r["tag"] for r in rows) == sorted(["Kabc", "Kabcdefgh", "K电视剧", "Ka😀b", "Kab😀😀cd"])


def test_cells_and_box(spark):
    log = make_log(spark, [
        {"longed": "116", "lat": "39"},
        {"longed": "90", "lat": "45"},
        {"longed": "73", "lat": "3"},
        {"longed": "136", "lat": "53"},
        {"longed": "72.99", "lat": "30"},
        {"longed": "", "lat": ""},
        {"longed": "NaN", "lat": "40"},
        {"longed": " 116.0d", "lat": "39"},
    ])
    cells = [r["cell"] for r in geo.with_cell(log).orderBy("sessionid").collect()]
    assert cells[0] == "wwfmze" and cells[1] == "y00000"
    assert cells[2] is not None and cells[3] is not None
    assert cells[4:7] == [None, None, None]
    assert cells[7] == "wwfmze"


def test_identity_keys(spark):
    # Made-up device IDs; event 3 has a tab as its IMEI, which is blank.
    events = [
        {"imei": "1", "mac": "2"},
        {"mac": "2", "idfa": "3"},
        {"imei": "\t", "idfa": "3"},
        {"androidid": "4", "imeimd5": "5"},
        {},
        {"imei": "Aa"},
        {"imei": "BB"},
    ]
    log = make_log(spark, [dict(e, client=1) for e in events])
    keys = [r[0] for r in log.orderBy("sessionid").select(primary_user_key()).collect()]
    assert keys == ["IM1", "MC2", "ID3", "AD4", "其他", "IMAa", "IMBB"]
    ids = [r[0] for r in log.orderBy("sessionid").select(user_id_list()).collect()]
    assert ids[3] == ["AD4", "IM5"] and ids[4] == []
    with_ids = identity.with_user_ids(log)
    comps = {r["id"]: r["user_key"] for r in identity.identity_components(with_ids).collect()}
    assert comps == {"IM1": "ID3", "MC2": "ID3", "ID3": "ID3", "AD4": "AD4", "IM5": "AD4",
                     "IMAa": "IMAa", "IMBB": "IMBB"}
    empty = spark.createDataFrame([], "appid string, dict_name string")
    stop = spark.createDataFrame([], "word string")
    cache = spark.createDataFrame([], "cell string, districts array<string>")
    rows = profiles.event_tag_rows(with_ids, empty, stop, cache, ["anchor"])
    members = identity.identity_components(with_ids).withColumn("key", F.col("id"))
    merged = identity.component_profiles(identity.anchor_tag_weights(rows), members)
    got = {(r["tag"]): r["weight"] for r in merged.where("user_key = 'ID3'").collect()}
    assert got["D00010001"] == 3
    assert got["IM1"] == 0 and got["MC2"] == 0 and got["ID3"] == 0
    assert merged.where("user_key = '其他'").count() == 0


def test_java_string_hash_collision(spark):
    df = spark.createDataFrame([("IMAa",), ("IMBB",), ("😀x",), ("",)], "s string")
    got = [r[0] for r in df.select(identity.java_string_hash(F.col("s"))).collect()]
    assert got[0] == got[1]
    assert got == [_java_hash(s) for s in ["IMAa", "IMBB", "😀x", ""]]


def test_java_string_hashes_come_in_batches(spark):
    texts = ["", "é" * 70, "😀" * 9, *[f"AD{i * 7919:040x}"[: i % 43] for i in range(300)], ""]
    hashed = spark.createDataFrame(enumerate(texts), "i int, s string").select("i", identity.java_string_hash(F.col("s")).alias("h"))
    assert dict(map(tuple, hashed.collect())) == dict(enumerate(map(_java_hash, texts)))
    # Built-in functions would walk each string character by character, many times slower.
    assert "ArrowEvalPython" in hashed._jdf.queryExecution().executedPlan().toString()


def _java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h
