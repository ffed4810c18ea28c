"""Physical plans: pruned scans, no Python in the hot path, and few shuffles."""

from __future__ import annotations

from pyspark.sql import functions as F

from adpulse.operators import ingest as ops
from adpulse.plans import analysis, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _tree(df) -> str:
    return _formatted(df).split("\n\n")[0]


def test_area_report_reads_few_columns_in_one_shuffle(spark, sf01):
    df = reports.kpis.area_kpis_independent(spark.read.parquet(f"{sf01}/adlog.parquet"))
    text = _formatted(df)
    read = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "title" not in read and "sessionid" not in read and "provincename" in read
    assert _tree(df).count("Exchange (") == 1
    assert "HashAggregate" in text and "Python" not in text


def test_ingest_has_no_shuffle_or_python(spark, sf01):
    typed = ops.parse_log(spark.read.parquet(f"{sf01}/adlog_lines.parquet"))
    text = _formatted(typed)
    assert "Exchange" not in text and "Python" not in text


def test_app_report_joins_aggregated_rows(spark, sf01):
    from adpulse.operators.dictionary import app_kpis

    log = spark.read.parquet(f"{sf01}/adlog.parquet")
    tree = _tree(app_kpis(log, reports.load_latest_dictionary(spark, sf01)))
    lines = tree.splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    # Below the join, the log side is summed (partial and final) before the lookup.
    assert sum("HashAggregate" in line for line in lines[join:]) >= 2
    assert sum("HashAggregate" in line for line in lines) >= 4
    assert "Python" not in tree


def test_sql_indicator_runs_without_python(spark, sf01):
    from adpulse.plans import sql

    df = sql.sql_indicator_area_kpis(spark, sf01)
    assert "Python" not in _formatted(df)


def test_area_counts_one_shuffle_two_columns(spark, sf01):
    df = reports.kpis.area_counts(spark.read.parquet(f"{sf01}/adlog.parquet"))
    text = _formatted(df)
    read = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert read.strip() == "ReadSchema: struct<provincename:string,cityname:string>"
    assert _tree(df).count("Exchange (") == 1


def test_rows_that_need_no_lookup_are_spread_over_tasks(spark):
    from adpulse.operators.dictionary import name_partials

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        partials = spark.range(400).selectExpr("concat('app', id) _own", "cast(null as string) _lookup_id", "id")
        partials = partials.union(spark.sql("select null, 'x1', 1000L"))
        names = spark.createDataFrame([("x1", "Named"), ("x2", "Other")], "appid string, appname string")
        named = name_partials(partials, names, "store").withColumn("task", F.spark_partition_id())
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        found = named.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {r.appName for r in found} == {f"app{i}" for i in range(400)} | {"Named"}
    assert len({r.task for r in found}) == int(spark.conf.get("spark.sql.shuffle.partitions"))
