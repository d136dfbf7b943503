"""Property tests of the column helpers against plain-Python references."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidscope.functions.geohash import GEOHASH_ALPHABET
from bidscope.functions.parsing import lenient_int
from bidscope.functions.text import WHITESPACE_CODES, is_non_blank, split_keep_inner, utf16_length
from bidscope.operators import geo
from logrows import make_log

SETTINGS = settings(max_examples=4, deadline=None)


def _jvm_parse_int(s: str) -> int:
    digits = s.translate(str.maketrans("０１２３４５６７８９", "0123456789"))
    if not re.fullmatch(r"[+-]?[0-9]+", digits):
        return 0
    value = int(digits)
    return value if -(2 ** 31) <= value < 2 ** 31 else 0


def _bisect_geohash(lon: float, lat: float) -> str:
    lon_lo, lon_hi, lat_lo, lat_hi = -180.0, 180.0, -90.0, 90.0
    bits = []
    for i in range(30):
        if i % 2 == 0:
            mid = (lon_lo + lon_hi) / 2
            bits.append(lon >= mid)
            lon_lo, lon_hi = (mid, lon_hi) if lon >= mid else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(lat >= mid)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
    out = ""
    for k in range(6):
        n = 0
        for b in bits[5 * k:5 * k + 5]:
            n = n * 2 + int(b)
        out += GEOHASH_ALPHABET[n]
    return out


number_text = st.text(alphabet="0123456789０１+- .e", max_size=12) | st.integers(
    min_value=-(2 ** 33), max_value=2 ** 33
).map(str)


@SETTINGS
@given(st.lists(number_text, min_size=1, max_size=200))
def test_lenient_int_matches_jvm_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_int(F.col("v"))).collect()]
    assert got == [_jvm_parse_int(v) for v in values]


blank_chars = [chr(c) for c in WHITESPACE_CODES] + ["\u00a0", "\u2007", "\u202f", "a", "😀"]


@SETTINGS
@given(st.lists(st.text(alphabet=blank_chars, max_size=6), min_size=1, max_size=200))
def test_blank_and_length_helpers(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(is_non_blank(F.col("v")), utf16_length(F.col("v"))).collect()
    whitespace = {chr(c) for c in WHITESPACE_CODES}
    assert [r[0] for r in rows] == [any(ch not in whitespace for ch in v) for v in values]
    assert [r[1] for r in rows] == [len(v.encode("utf-16-be")) // 2 for v in values]


def _jvm_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(st.text(alphabet="a;b ", max_size=8), min_size=1, max_size=200))
def test_split_matches_jvm(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(split_keep_inner(F.col("v"), ";")).collect()]
    assert got == [_jvm_split(v, ";") for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.floats(73, 136), st.floats(3, 53)), min_size=1, max_size=200))
def test_geohash_matches_bisection(spark, points):
    log = make_log(spark, [{"longed": repr(lon), "lat": repr(lat)} for lon, lat in points])
    got = [r["cell"] for r in geo.with_cell(log).orderBy("sessionid").collect()]
    order = sorted(range(len(points)), key=lambda i: f"s{i}")
    assert got == [_bisect_geohash(*points[i]) for i in order]
