"""Each job with reference SQL returns exactly the rows the SQL computes."""

from __future__ import annotations

import pytest

from lakewright.plans import jobs
from lakewright.plans.reference_sql import ORACLE_SQL

from rowcompare import assert_same


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, sf001, ORACLE_SQL[name])


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_odd_rows_match_reference_sql(spark, data_root, name):
    folder = f"{data_root}/odd"
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, folder, ORACLE_SQL[name])


@pytest.mark.parametrize("name", ["change_volume_by_hour", "pending_jobs", "stream_log_retention"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(getattr(jobs, name)(spark, sf001), sf001, ORACLE_SQL[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
