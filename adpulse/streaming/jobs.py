"""Streaming jobs over delivered log files and dictionary lines.

Each ``start_*`` function starts a query and returns its ``StreamingQuery``.
``available_now=True`` processes everything delivered so far and stops, which
suits scheduled runs; otherwise the query polls every ``interval``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions import kpi
from adpulse.functions.times import event_time
from adpulse.operators import dictionary as dic
from adpulse.operators import ingest as ops
from adpulse.operators.kpis import (
    APP_STORE_LAYOUT,
    AREA_KEYS,
    INDEPENDENT_LAYOUT,
    area_counts,
    area_kpis_independent,
    shape_report,
)
from adpulse.session import recommended_conf
from adpulse.streaming.snapshots import latest_snapshot, publish_running_sums, publish_snapshot


# Spark ignores files dated more than this before the newest one it has seen.
# Its own default of a week would drop files that are delivered late; this is a century.
MAX_FILE_AGE = "36500d"

# Tasks for each core that read a batch, and that list its folders.
TASKS_PER_CORE = 4


def _session_for_logs(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that lists and reads many log files in tasks of suitable size.

    By default Spark reads a batch in about one task per core, so a single task
    too many doubles the time, and lists every folder in a task of its own.  A
    source takes both settings from its session for as long as the stream runs,
    hence a session apart.
    """
    own = spark.newSession()
    tasks = str(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.files.minPartitionNum": tasks,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": tasks,
    } | spark.conf.getAll
    for key, value in settings.items():
        if own.conf.get(key, None) != value:  # all others come from the launch and cannot always be set again
            own.conf.set(key, value)
    return own


def log_lines_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                     max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Delivered log text as a stream of lines (``value``); ``source`` may be a glob.

    A limit in bytes suits catching up on many small files: every
    batch costs some seconds however little it holds.
    """
    reader = _session_for_logs(spark).readStream.format("text").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.load(source).select("value")


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


@contextmanager
def _settings(spark: SparkSession, most_partitions: int | None = None) -> Iterator[None]:
    """Settings for a log stream started inside; the stream keeps its own copy, the session gets its own back."""
    limit, partitions = "spark.sql.codegen.hugeMethodLimit", "spark.sql.shuffle.partitions"
    wanted = {limit: int(recommended_conf()[limit])}
    if most_partitions:
        wanted[partitions] = most_partitions
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, most in wanted.items():
            spark.conf.set(key, str(min(most, int(before[key]))))
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def start_ingest(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                 interval: str = "1 minute") -> StreamingQuery:
    """Append typed rows of kept lines to the Parquet table at ``table`` (exactly once)."""
    writer = (
        ops.parse_log(lines).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    with _settings(lines.sparkSession):
        return _trigger(writer, available_now, interval).start(table)


def start_dedupe_ingest(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                        interval: str = "1 minute", state_partitions: int = 100) -> StreamingQuery:
    """Append typed rows of kept lines whose text was never seen before.

    The state keeps a SHA-256 digest of each distinct line (32 bytes) rather
    than the line itself.  It has at most ``state_partitions`` parts, set when
    the stream first starts: each task of a batch reports on every part, so
    what Spark's driver receives grows with the square of their number.
    """
    kept = ops.drop_short_records(lines)
    distinct = kept.withColumn("_digest", F.unhex(F.sha2("value", 256))).dropDuplicates(["_digest"])
    writer = (
        ops.parse_log(distinct).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    with _settings(lines.sparkSession, state_partitions):
        return _trigger(writer, available_now, interval).start(table)


def _start_running_sums(lines: DataFrame, sums: Callable[[DataFrame], DataFrame], keys: list[str], root: str,
                        checkpoint: str, available_now: bool, interval: str,
                        report: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Publish ``sums`` of the log so far, or the ``report`` made from them, as snapshots under ``root``.

    Each batch adds its own sums to the snapshot before it.  That takes one
    small write, where Spark's state store would commit every partition.
    """
    totals = f"{root.rstrip('/')}/_sums" if report else root

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = publish_running_sums(sums(ops.parse_log(batch)), keys, totals, batch_id)
        if report:
            publish_snapshot(report(batch.sparkSession.read.parquet(path)), root, batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    with _settings(lines.sparkSession):
        return _trigger(writer, available_now, interval).start()


def start_area_counts(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                      interval: str = "1 minute") -> StreamingQuery:
    """Running record counts per province and city, published as snapshots under ``root``."""
    return _start_running_sums(lines, area_counts, AREA_KEYS, root, checkpoint, available_now, interval)


def start_area_kpis(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                    interval: str = "1 minute") -> StreamingQuery:
    """Running independent-rule area report, published as snapshots under ``root``."""
    return _start_running_sums(lines, area_kpis_independent, AREA_KEYS, root, checkpoint, available_now, interval)


def _app_report(totals: DataFrame, store: DataFrame) -> DataFrame:
    """The app report from running sums per (own name, id to look up).

    The store is joined by a shuffle.  It is read again for every batch, and a
    broadcast would send all of it through Spark's driver each time.
    """
    named = dic.name_partials(totals, store.hint("merge"), "store")
    sums = named.groupBy("appName").agg(*[F.sum(m).alias(m) for m in kpi.MEASURES])
    return shape_report(sums, [("appName", "appName")], APP_STORE_LAYOUT, "double")


def start_app_kpis_stored(lines: DataFrame, store: DataFrame, root: str, checkpoint: str,
                          available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Running exclusive-rule app report named from a fixed store snapshot.

    The running sums are keyed by (own name, id to look up), the size of the
    app catalogue; each batch names those keys from the store and sums them
    per name, so the stream itself never joins raw rows.
    """
    def partials(log: DataFrame) -> DataFrame:
        return dic.partial_by_name(log, [], kpi.measure_sums(kpi.EXCLUSIVE))

    return _start_running_sums(lines, partials, ["_own", "_lookup_id"], root, checkpoint, available_now, interval,
                               lambda totals: _app_report(totals, store))


def start_hourly_kpis(lines: DataFrame, table: str, checkpoint: str, lateness: str = "2 hours",
                      available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Independent KPIs per request hour, each hour appended once the watermark passes it.

    The watermark trails the newest request time seen by ``lateness``; lines
    for an hour already closed are dropped, and lines whose time cannot be read
    have no hour and are left out.
    """
    typed = ops.parse_log(lines).withColumn("event_time", event_time(F.col("requestdate")))
    hourly = (
        typed.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(*[e.alias(n) for n, e in kpi.measure_sums(kpi.INDEPENDENT).items()])
    )
    shaped = shape_report(
        hourly.withColumn("hour", F.date_format("w.start", "yyyy-MM-dd HH")),
        [("hour", "hour")], INDEPENDENT_LAYOUT,
    )
    writer = shaped.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(table)


def start_click_attribution(impressions: DataFrame, clicks: DataFrame, table: str, checkpoint: str,
                            within: str = "1 hour", lateness: str | None = None, available_now: bool = True,
                            interval: str = "1 minute") -> StreamingQuery:
    """Append each click that follows its impression by at most ``within`` to the Parquet table at ``table``.

    Both sides wait for each other in the state, so it does not matter which
    arrives first.  By default they wait for ever, and no delivery comes too
    late.  With ``lateness`` set, rows older than that behind the newest ones
    may be dropped, and the state keeps only what can still match; set it where
    the longest delay is known.
    """
    shown = impressions.where("showntime IS NOT NULL").select(
        F.col("impression_id").alias("_shown_id"), "order_id", "userid", "appid", "showntime",
        F.timestamp_millis("showntime").alias("_shown"),
    )
    clicked = clicks.where("clicktime IS NOT NULL").select(
        "click_id", "impression_id", "clicktime", F.timestamp_millis("clicktime").alias("_clicked")
    )
    if lateness:
        shown, clicked = shown.withWatermark("_shown", lateness), clicked.withWatermark("_clicked", lateness)
    in_time = F.expr(f"impression_id = _shown_id AND _clicked >= _shown AND _clicked <= _shown + INTERVAL {within}")
    matched = clicked.join(shown, in_time).select(
        "click_id", "impression_id", "order_id", "userid", "appid", (F.col("clicktime") - F.col("showntime")).alias("delay_ms")
    )
    writer = matched.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(table)


STORE_SCHEMA = "appid string, appname string, line_no bigint"


def init_store(initial: DataFrame, root: str) -> None:
    """Write the starting store as snapshot 0; entries from it rank below any dictionary line."""
    publish_snapshot(
        initial.select("appid", "appname", F.lit(None).cast("bigint").alias("line_no")), root, 0
    )


def start_dictionary_publish(dict_lines: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                             interval: str = "1 minute") -> StreamingQuery:
    """Upsert each batch of dictionary lines (``line_no``, ``value``) into the store under ``root``.

    Snapshot ``b + 1`` is snapshot ``b`` merged with batch ``b``: per id, the
    name of the largest ``line_no`` seen wins, whatever order lines arrive in.
    A replayed batch keeps the snapshot an earlier attempt committed, or
    rebuilds it from the same inputs.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        base = spark.read.schema(STORE_SCHEMA).parquet(latest_snapshot(spark, root, up_to=batch_id))
        latest = dic.latest_dictionary(dic.parse_dictionary(batch)).select("appid", "appname", "line_no")
        merged = base.unionByName(latest).groupBy("appid").agg(
            F.max_by("appname", F.coalesce("line_no", F.lit(-(1 << 62)))).alias("appname"),
            F.max("line_no").alias("line_no"),
        )
        publish_snapshot(merged, root, batch_id + 1)

    writer = dict_lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, interval).start()


def read_store_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete store snapshot as ``appid, appname``."""
    return spark.read.schema(STORE_SCHEMA).parquet(latest_snapshot(spark, root)).select("appid", "appname")
