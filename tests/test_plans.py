"""Plan checks: no Python in the plans, pruned Parquet reads, broadcast lookups."""

from __future__ import annotations

import re

import pytest

from bidscope.plans import geocoding, identity, reports, tagging


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    reports.kpi_by_region, reports.kpi_by_app, reports.kpi_all_dimensions, tagging.event_tags,
    tagging.device_profiles, tagging.profile_text_pack, geocoding.poi_type_counts,
    geocoding.geo_cell_misses, identity.identity_edges,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas", plan)


def test_report_reads_only_needed_columns(spark, sf0001):
    plan = _plan(reports.kpi_by_region(spark, sf0001))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    read = {c.split("#")[0] for c in scanned.split(",")}
    assert read == {
        "provincename", "cityname", "requestmode", "processnode", "iseffective", "isbilling",
        "isbid", "iswin", "adorderid", "winprice", "adpayment",
    }


def test_dictionary_and_stopwords_are_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" in _plan(reports.kpi_by_app(spark, sf0001))
    plan = _plan(tagging.event_tags(spark, sf0001))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
