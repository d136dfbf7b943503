"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

from bidscope.operators import geo, identity, kpi, profiles
from bidscope.sources.adlog import read_adlog
from bidscope.sources.dictionaries import load_app_dict_whitespace, load_stopwords
from compare import assert_same_rows, spark_rows


def test_results_survive_repartitioning(spark, sf001):
    log = read_adlog(spark, f"{sf001}/adlog.parquet")
    spread = log.repartition(13, "sessionid")
    app_dict = load_app_dict_whitespace(spark.read.parquet(f"{sf001}/app_dict_lines.parquet"))
    stop = load_stopwords(spark.read.parquet(f"{sf001}/stopword_lines.parquet"))
    cache = geo.cache_table(spark.read.parquet(f"{sf001}/geo_cells.parquet"))

    def jobs(df):
        with_ids = identity.with_user_ids(df)
        return [
            kpi.kpi_report(df, ["provincename", "cityname"]),
            kpi.kpi_report(df, ["ispname"], rules="strict"),
            profiles.device_profiles(df, app_dict, stop, cache),
            identity.identity_components(with_ids),
        ]

    for one, other in zip(jobs(log), jobs(spread)):
        assert_same_rows(spark_rows(one), spark_rows(other))
