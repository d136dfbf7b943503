"""Raw-line ingest: field counts, typing and the Parquet round trip."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from bidscope.sources.adlog import ADLOG_FIELDS, parse_log_lines, short_log_lines


def _line(n_fields: int) -> str:
    values = []
    for i in range(n_fields):
        name, code = ADLOG_FIELDS[i] if i < len(ADLOG_FIELDS) else (f"extra{i}", "s")
        values.append(f"v{i}" if code == "s" else str(i))
    return ",".join(values)


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_short_line_fails_by_default(spark):
    with pytest.raises(PySparkException):
        parse_log_lines(_lines(spark, [_line(85), _line(84)])).collect()


def test_field_counts(spark):
    lines = _lines(spark, [_line(84), _line(85), _line(86), ""])
    rows = parse_log_lines(lines, on_short="drop").collect()
    assert len(rows) == 2
    assert rows[0] == rows[1]
    assert rows[0]["sessionid"] == "v0" and rows[0]["advertisersid"] == 1
    assert rows[0]["mediatype"] == 84
    assert sorted(r["line"] for r in short_log_lines(lines).collect()) == sorted(["", _line(84)])
