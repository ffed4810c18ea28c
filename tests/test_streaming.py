"""Streaming jobs over deliveries in waves, restarted between waves.

Each finished stream must equal the batch job over everything delivered.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adpulse.functions import kpi
from adpulse.operators import dictionary as dic
from adpulse.operators import ingest as ops
from adpulse.operators import kpis
from adpulse.schema import LOG_COLUMNS, SUMMARY_COLUMNS
from adpulse.streaming import jobs
from adpulse.streaming.snapshots import publish_running_sums, read_latest_snapshot
from tests.helpers import rows, same_rows

WAVES = 3


@pytest.fixture(scope="module")
def delivered(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/adlog_lines.parquet")
    return lines.cache()


def _run_waves(spark, lines, landing, start):
    for wave in list(range(WAVES)) + [None]:
        if wave is not None:
            (
                lines.where(F.pmod(F.xxhash64("file_name"), F.lit(WAVES)) == wave)
                .repartition("file_name")
                .select("file_name", "value")
                .write.partitionBy("file_name")
                .option("compression", "bzip2")
                .text(f"{landing}/wave={wave}")
            )
        stream = jobs.log_lines_stream(spark, f"{landing}/wave=*/file_name=*/*.bz2", max_files_per_trigger=3)
        start(stream).awaitTermination()


def test_stream_ingest(spark, delivered, scratch):
    table, cp = f"{scratch}/table", f"{scratch}/cp"
    _run_waves(spark, delivered, f"{scratch}/landing", lambda s: jobs.start_ingest(s, table, cp))
    got = spark.read.parquet(table)
    assert got.columns == LOG_COLUMNS
    expected = ops.parse_log(delivered)
    assert same_rows(rows(got.select(*SUMMARY_COLUMNS)), rows(expected.select(*SUMMARY_COLUMNS))) is None


def test_stream_dedupe(spark, delivered, scratch):
    table, cp = f"{scratch}/table", f"{scratch}/cp"
    _run_waves(spark, delivered, f"{scratch}/landing", lambda s: jobs.start_dedupe_ingest(s, table, cp))
    got = spark.read.parquet(table).select(*SUMMARY_COLUMNS)
    distinct_lines = ops.drop_short_records(delivered).select("value").distinct()
    expected = ops.parse_log(distinct_lines).select(*SUMMARY_COLUMNS)
    assert same_rows(rows(got), rows(expected)) is None


def test_stream_area_reports(spark, delivered, scratch):
    counts_root, kpis_root = f"{scratch}/counts", f"{scratch}/kpis"
    _run_waves(spark, delivered, f"{scratch}/l1", lambda s: jobs.start_area_counts(s, counts_root, f"{scratch}/c1"))
    _run_waves(spark, delivered, f"{scratch}/l2", lambda s: jobs.start_area_kpis(s, kpis_root, f"{scratch}/c2"))
    typed = ops.parse_log(delivered)
    got_counts = read_latest_snapshot(spark, counts_root, "provincename string, cityname string, cnt bigint")
    assert same_rows(rows(got_counts), rows(kpis.area_counts(typed))) is None
    expected = kpis.area_kpis_independent(typed)
    got = read_latest_snapshot(spark, kpis_root, ", ".join(f"{n} {t}" for n, t in expected.dtypes))
    assert same_rows(rows(got), rows(expected)) is None


def test_stream_app_report(spark, delivered, sf001, scratch):
    store = spark.read.parquet(f"{sf001}/app_store.parquet")
    root = f"{scratch}/apps"
    _run_waves(spark, delivered, f"{scratch}/landing",
               lambda s: jobs.start_app_kpis_stored(s, store, root, f"{scratch}/cp"))
    expected = dic.app_kpis_stored(ops.parse_log(delivered), store)
    got = read_latest_snapshot(spark, root, ", ".join(f"{n} {t}" for n, t in expected.dtypes))
    assert same_rows(rows(got), rows(expected)) is None


def test_running_app_report_sends_no_store_through_the_driver(spark, delivered, sf001):
    store = spark.read.parquet(f"{sf001}/app_store.parquet")
    totals = dic.partial_by_name(ops.parse_log(delivered), [], kpi.measure_sums(kpi.EXCLUSIVE))
    plan = jobs._app_report(totals, store)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_log_stream_keeps_the_settings_of_its_session(spark, scratch):
    spark.range(1).select(F.lit("").alias("value")).write.text(f"{scratch}/landing")
    mine = spark.newSession()
    # A made-up setting of a file system for the test, and one of Spark's own.
    mine.conf.set("fs.made-up.endpoint", "here")
    mine.conf.set("spark.sql.files.minPartitionNum", "3")
    used = jobs.log_lines_stream(mine, f"{scratch}/landing").sparkSession.conf
    assert (used.get("fs.made-up.endpoint"), used.get("spark.sql.files.minPartitionNum")) == ("here", "3")


def test_batch_is_read_in_several_tasks_per_core(spark, scratch):
    # Made-up log lines for the test, in many small files.
    lines = spark.range(0, 80, 1, 80).select(F.lit(_timed("2026-05-14 10:05:00", 1)).alias("value"))
    lines.write.text(f"{scratch}/landing")
    table = f"{scratch}/table"
    jobs.start_ingest(jobs.log_lines_stream(spark, f"{scratch}/landing/*.txt"), table, f"{scratch}/cp").awaitTermination()
    written = spark.read.parquet(table)
    assert written.count() == 80
    assert written.select(F.input_file_name()).distinct().count() >= 2 * spark.sparkContext.defaultParallelism


def test_stream_dictionary_publish(spark, sf001, scratch):
    initial = spark.read.parquet(f"{sf001}/app_store.parquet")
    lines = spark.read.parquet(f"{sf001}/app_dict_lines.parquet")
    root, cp, landing = f"{scratch}/store", f"{scratch}/cp", f"{scratch}/landing"
    jobs.init_store(initial, root)
    # Later lines arrive first: the largest line_no must still win.
    order = lines.withColumn("wave", F.when(F.col("line_no") > F.lit(100), 0).otherwise(1))
    for wave in (0, 1, None):
        if wave is not None:
            order.where(F.col("wave") == wave).drop("wave").write.parquet(f"{landing}/wave={wave}")
        stream = spark.readStream.schema("line_no bigint, value string").parquet(f"{landing}/wave=*/*.parquet")
        jobs.start_dictionary_publish(stream, root, cp).awaitTermination()
    got = jobs.read_store_snapshot(spark, root)
    expected = dic.publish(initial, dic.latest_dictionary(dic.parse_dictionary(lines)))
    assert same_rows(rows(got), rows(expected)) is None


def _timed(t, i):
    # A made-up request line for the test.
    values = {"sessionid": f"s{i}", "requestdate": t, "requestmode": "1", "processnode": "3",
              "provincename": "P", "cityname": "C"}
    return ",".join(values.get(c, "") for c in LOG_COLUMNS)


def test_hourly_watermark(spark, scratch):
    waves = [
        ["2026-05-14 10:05:00", "2026-05-14 10:30:00", "2026-05-14 11:10:00"],
        ["2026-05-14 13:00:00", "2026-05-14 10:20:00"],
        ["2026-05-14 10:40:00", "2026-05-14 16:00:00"],
    ]
    landing, table, cp = f"{scratch}/landing", f"{scratch}/hourly", f"{scratch}/cp"
    n = 0
    for k, times in enumerate(waves + [[]]):
        if times:
            spark.createDataFrame([(_timed(t, n + i),) for i, t in enumerate(times)], "value string") \
                .coalesce(1).write.option("compression", "bzip2").text(f"{landing}/wave={k}")
            n += len(times)
        stream = jobs.log_lines_stream(spark, f"{landing}/wave=*/*.bz2")
        jobs.start_hourly_kpis(stream, table, cp, lateness="2 hours").awaitTermination()
    got = {r.hour: r.adRawReq for r in spark.read.parquet(table).collect()}
    # 10:40 arrives after the 10:00 hour closed and is dropped; 16:00 is still open.
    assert got == {"2026-05-14 10": 3, "2026-05-14 11": 1, "2026-05-14 13": 1}


def test_stop_midway_and_restart(spark, delivered, scratch):
    """A running query stopped after its first micro-batch resumes without loss or repeats."""
    import time

    landing, table, cp = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/cp"
    (
        delivered.repartition("file_name").select("file_name", "value")
        .write.partitionBy("file_name").option("compression", "bzip2").text(f"{landing}/wave=0")
    )
    source = f"{landing}/wave=*/file_name=*/*.bz2"
    running = jobs.start_ingest(jobs.log_lines_stream(spark, source, max_files_per_trigger=1), table, cp,
                                available_now=False, interval="2 seconds")
    deadline = time.time() + 120
    while time.time() < deadline and not any(p.get("numInputRows", 0) > 0 for p in running.recentProgress):
        time.sleep(0.5)
    running.stop()
    jobs.start_ingest(jobs.log_lines_stream(spark, source), table, cp).awaitTermination()
    got = spark.read.parquet(table).select(*SUMMARY_COLUMNS)
    expected = ops.parse_log(delivered).select(*SUMMARY_COLUMNS)
    assert same_rows(rows(got), rows(expected)) is None


@pytest.mark.parametrize("clicks_first", [True, False])
def test_click_attribution_in_any_order(spark, scratch, clicks_first):
    hour = 3_600_000
    schemas = {
        "shown": "impression_id long, order_id long, userid string, appid string, showntime long",
        "clicks": "click_id long, impression_id long, clicktime long",
    }
    shown = [(1, 7, "u", "a", 1000), (2, None, None, "", 2000), (None, 7, "u", "a", 1000), (3, 7, "u", "a", None)]
    clicks = [(10, 1, 1000), (11, 1, 1000 + hour), (12, 1, 1001 + hour), (13, 1, 999), (14, 2, 2500), (15, 9, 1000),
              (16, None, 1000), (17, 3, 1000), (18, 2, None)]
    deliveries = [("clicks", clicks), ("shown", shown)] if clicks_first else [("shown", shown), ("clicks", clicks)]
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}/part=0")
    for name, rows_of in [*deliveries, ("clicks", [])]:
        spark.createDataFrame(rows_of, schemas[name]).write.mode("append").parquet(f"{scratch}/{name}/part=1")
        both = [spark.readStream.schema(s).parquet(f"{scratch}/{n}/part=*/*.parquet") for n, s in schemas.items()]
        jobs.start_click_attribution(*both, f"{scratch}/table", f"{scratch}/cp").awaitTermination()
    assert sorted(rows(spark.read.parquet(f"{scratch}/table"))) == [
        (10, 1, 7, "u", "a", 0), (11, 1, 7, "u", "a", hour), (14, 2, None, None, "", 500)
    ]


def test_many_small_files_in_one_batch(spark, delivered, scratch):
    delivered.select("value").limit(400).repartition(8).write.text(f"{scratch}/landing")
    stream = jobs.log_lines_stream(spark, f"{scratch}/landing/*.txt", max_bytes_per_trigger=1 << 29)
    query = jobs.start_ingest(stream, f"{scratch}/table", f"{scratch}/cp")
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [400]


def test_running_reports_keep_no_state(spark, delivered, sf001, scratch):
    """A stored state reports on every partition from every task, however small the report is."""
    delivered.select("value").limit(400).write.text(f"{scratch}/landing")
    store = spark.read.parquet(f"{sf001}/app_store.parquet")
    starts = {
        "counts": lambda s, root, cp: jobs.start_area_counts(s, root, cp),
        "areas": lambda s, root, cp: jobs.start_area_kpis(s, root, cp),
        "apps": lambda s, root, cp: jobs.start_app_kpis_stored(s, store, root, cp),
    }
    for name, start in starts.items():
        query = start(jobs.log_lines_stream(spark, f"{scratch}/landing/*.txt"), f"{scratch}/{name}", f"{scratch}/{name}_cp")
        query.awaitTermination()
        assert query.recentProgress and all(not p["stateOperators"] for p in query.recentProgress)


def test_dedupe_state_has_a_bounded_number_of_parts(spark, delivered, scratch):
    delivered.select("value").limit(400).write.text(f"{scratch}/landing")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = jobs.start_dedupe_ingest(jobs.log_lines_stream(spark, f"{scratch}/landing/*.txt"), f"{scratch}/table",
                                     f"{scratch}/cp", state_partitions=3)
    query.awaitTermination()
    assert {op["numShufflePartitions"] for p in query.recentProgress for op in p["stateOperators"]} == {3}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_running_sums_count_every_batch_once(spark, scratch):
    def add(batch_id, *sums):
        return publish_running_sums(spark.createDataFrame(sums, "k string, n bigint"), ["k"], scratch, batch_id)

    add(0, ("x", 1), (None, 2))
    second = add(1, ("x", 10), (None, 20), ("y", 5))
    assert add(1, ("x", 10), (None, 20), ("y", 5)) == second  # the same batch once more, as after a restart
    assert set(rows(read_latest_snapshot(spark, scratch, "k string, n bigint"))) == {("x", 11), (None, 22), ("y", 5)}
    with pytest.raises(RuntimeError, match="no sums of batch 2"):
        add(3, ("x", 1))
