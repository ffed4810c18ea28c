"""Writers keep their save-mode promises, and outputs read back as written."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from adpulse.plans import reports
from adpulse.sources import sinks
from tests.helpers import rows, same_rows

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


def _read(spark, url, table):
    return spark.read.jdbc(url, table, properties={**DERBY, "pushDownPredicate": "false"})


@pytest.fixture
def counts(spark):
    # Made-up area counts for the test.
    return spark.createDataFrame(
        [("P1", "C1", 4), ("", "", 1), (None, "C9", 2)], "provincename string, cityname string, cnt bigint"
    )


def test_jdbc_create_fails_when_table_exists(spark, counts):
    url = _url()
    sinks.write_jdbc_create(counts, url, "t", DERBY)
    assert same_rows(rows(_read(spark, url, "t")), rows(counts)) is None
    with pytest.raises(Exception):
        sinks.write_jdbc_create(counts, url, "t", DERBY)


def test_jdbc_overwrite_replaces(spark, counts):
    url = _url()
    sinks.write_jdbc_overwrite(counts, url, "t", DERBY)
    sinks.write_jdbc_overwrite(counts.limit(1), url, "t", DERBY)
    assert _read(spark, url, "t").count() == 1


def test_jdbc_append_adds_again(spark, counts):
    url = _url()
    sinks.write_jdbc_append(counts, url, "t", DERBY)
    sinks.write_jdbc_append(counts, url, "t", DERBY)
    assert _read(spark, url, "t").count() == 6


def test_jdbc_has_null_for_sums_that_are_no_number(spark):
    url = _url()
    sums = spark.createDataFrame([("a", 1.5), ("b", float("nan")), ("c", float("-inf")), ("d", None)], "k string, v double")
    sinks.write_jdbc_create(sums, url, "t", DERBY)
    assert sorted(rows(_read(spark, url, "t"))) == [("a", 1.5), ("b", None), ("c", None), ("d", None)]


def test_json_single_file(spark, counts, scratch):
    sinks.write_json_single(counts, f"{scratch}/j")
    parts = [f for f in spark.read.text(f"{scratch}/j").select(F.input_file_name()).distinct().collect()]
    assert len(parts) == 1
    back = spark.read.schema("provincename string, cityname string, cnt bigint").json(f"{scratch}/j")
    assert same_rows(rows(back), rows(counts)) is None
    with pytest.raises(Exception):
        sinks.write_json_single(counts, f"{scratch}/j")


def test_area_count_report_outputs_agree(spark, odd, scratch):
    log = spark.read.parquet(f"{odd}/adlog.parquet")
    url = _url()
    out = reports.run_area_count_report(log, f"{scratch}/json", url, "area_count", DERBY)
    back_json = spark.read.schema("provincename string, cityname string, cnt bigint").json(f"{scratch}/json")
    back_db = _read(spark, url, "area_count").select(
        "provincename", "cityname", F.col("cnt").cast("bigint")
    )
    assert same_rows(rows(back_json), rows(out)) is None
    assert same_rows(rows(back_db), rows(out)) is None
    assert sum(r.cnt for r in out.collect()) == log.count()


def test_compact_counts_refuse_overflow(spark):
    from adpulse.operators.kpis import area_counts_compact, checked_int

    df = spark.range(3).select(F.lit("P").alias("provincename"), F.lit("C").alias("cityname"))
    assert area_counts_compact(df).first().cnt == 3
    big = spark.createDataFrame([(3_000_000_000,), (7,)], "cnt bigint")
    assert big.where("cnt = 7").select(checked_int(F.col("cnt")).alias("c")).first().c == 7
    with pytest.raises(Exception):
        big.select(checked_int(F.col("cnt"))).collect()
