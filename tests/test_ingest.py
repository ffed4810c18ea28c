"""Ingest: line shapes, stored types, bzip2 files and partitioned folders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adpulse.operators import ingest as ops
from adpulse.schema import FIELD_COUNT, HEADER_LINE, LOG_COLUMNS, LOG_SCHEMA, NUMERIC_COLUMNS
from tests.helpers import rows


def _types(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def _line(**values):
    return ",".join(str(values.get(c, "")) for c in LOG_COLUMNS)


# Made-up line shapes for the test, including deliberately broken ones.
SHAPES = [
    ("", False),                          # empty line
    (",".join([""] * 84), False),         # 84 fields
    (",".join([""] * 85), True),          # 85 empty fields
    (",".join(["x"] * 86), True),         # 86 fields: the last is ignored
    (_line(sessionid="q", title='"a,b"'), True),  # quoted comma shifts later fields
    (HEADER_LINE, True),                  # header kept as data
]


def test_line_shapes(spark):
    lines = spark.createDataFrame([(v,) for v, _ in SHAPES], "value string")
    typed = ops.parse_log(lines)
    assert _types(typed.schema) == _types(LOG_SCHEMA)
    assert typed.count() == sum(1 for _, keep in SHAPES if keep)
    empty = typed.where(F.col("sessionid") == "").first()
    assert all(empty[c] in ("", 0, 0.0) for c in LOG_COLUMNS)
    header = typed.where(F.col("sessionid") == "sessionid").first()
    assert all(header[c] == 0 for c in NUMERIC_COLUMNS)
    shifted = typed.where(F.col("sessionid") == "q").first()
    assert shifted["title"] == '"a' and shifted["keywords"] == 'b"'
    assert not typed.where(F.col("adorderid").isNull() | F.col("winprice").isNull()).count()


def test_rejects_count_fields(spark):
    lines = spark.createDataFrame(
        [("f", i, v) for i, (v, _) in enumerate(SHAPES)], "file_name string, line_no bigint, value string"
    )
    got = {r.line_no: r.fields for r in ops.rejected_lines(lines).collect()}
    assert got == {0: 1, 1: 84}


def test_coercion_report_agrees_with_jdk(spark, sf001):
    """Empty and unparseable counts per column, recomputed value by value with the JDK."""
    from adpulse.schema import LOG_FIELDS

    lines = spark.read.parquet(f"{sf001}/adlog_lines.parquet")
    report = {r.column_name: (r.empty, r.bad) for r in ops.coercion_report(lines).collect()}
    assert list(report) == NUMERIC_COLUMNS
    jvm = spark.sparkContext._jvm
    kept = [r.value.split(",") for r in lines.collect() if r.value.count(",") + 1 >= 85]
    for i, (name, kind) in enumerate(LOG_FIELDS):
        if kind not in ("i", "d"):
            continue
        empty = bad = 0
        for fields in kept:
            text = fields[i]
            if text == "":
                empty += 1
                continue
            try:
                (jvm.java.lang.Integer.parseInt if kind == "i" else jvm.java.lang.Double.parseDouble)(text)
            except Exception:
                bad += 1
        assert report[name] == (empty, bad), name


def _write_files(spark, folder, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    df.coalesce(1).write.option("compression", "bzip2").text(folder)


def test_parse_log_splits_each_line_once(spark):
    full = "," * (FIELD_COUNT - 1)  # made-up lines for the test
    lines = spark.createDataFrame([(full,), (full[1:],), (full + "x",), (full + ",",), ("",), (None,)], "value string")
    parsed = ops.parse_log(lines)
    assert parsed.count() == 3
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
