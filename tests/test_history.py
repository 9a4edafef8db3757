"""Run history: pending tables and failed attempts (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

D = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)
SCHEMA = ("table_name string, group_name string, scheduled_timestamp timestamp, start_timestamp timestamp, "
          "end_timestamp timestamp, duration_seconds bigint, is_success boolean, message string")


def _row(table, ok, end_h, group="g", day=D, msg=""):
    end = None if end_h is None else day + dt.timedelta(hours=end_h)
    return (table, group, day, day, end, None if end is None else 1, ok, msg)


def test_table_scan_pushes_its_predicate(spark, tmp_path):
    from pyspark.sql import functions as F

    from lakewright.sources.tables import table_scan

    path = str(tmp_path / "t")
    spark.range(100).withColumn("g", F.col("id") % 3).write.parquet(path)
    df = table_scan(spark, path, F.col("g") == 1)
    assert df.count() == 33
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PushedFilters" in plan and "EqualTo(g,1)" in plan


def test_contracts_latest_version_and_name_clash(spark):
    import datetime as dt
    import json

    import pytest

    from lakewright.contracts import load_contracts

    def doc(table, source, fields):
        return json.dumps({"table_name": table, "source_type": source, "constraint_keys": ["id"],
                           "schema": {"fields": [{"name": f, "type": "INTEGER"} for f in fields]}})

    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    schema = ("contract_id bigint, table_name string, source_type string, topic string, version int, "
              "effective_from timestamp, contract string")
    rows = [(1, "a", "MYSQL", "m.d.a", 1, t, doc("a", "MYSQL", ["id"])),
            (2, "a", "MYSQL", "m.d.a", 2, t + dt.timedelta(days=10), doc("a", "MYSQL", ["id", "x"]))]
    df = spark.createDataFrame(rows, schema)
    assert load_contracts(df)["a"].field_names == ["id", "x"]
    assert load_contracts(df, as_of=t + dt.timedelta(days=1))["a"].field_names == ["id"]
    clash = spark.createDataFrame(rows + [(3, "a", "POSTGRESQL", "p.d.a", 1, t, doc("a", "POSTGRESQL", ["id"]))], schema)
    with pytest.raises(ValueError):
        load_contracts(clash)
