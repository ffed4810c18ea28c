"""Session settings the jobs are tuned for.

``recommended_conf`` lists them; ``build_session`` applies them to a new
session.  On a cluster, size ``spark.sql.shuffle.partitions`` to the data
(about 128-256 MB of shuffle data per partition); adaptive execution then
coalesces small partitions and splits skewed ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Settings for the ad-log jobs.

    * Adaptive execution re-plans at runtime: it turns a shuffle join into a
      broadcast join when one side turns out small, splits skewed partitions
      (one app or province can hold a large share of the log) and coalesces
      small ones.
    * Lookup tables (the dictionary, the store, per-group sizes) are bounded by
      the app catalogue or the number of groups.  Spark measures each join
      side against the 64 MB broadcast threshold and broadcasts it only below
      that, so per-row lookups do not shuffle the log; larger sides get a
      shuffle join with skewed keys split.
    * ``hugeMethodLimit`` at the JVM's 8000-byte JIT limit makes Spark split
      the 85-column parse out of one generated method that would otherwise
      never be compiled to machine code.
    * The RocksDB state store keeps large streaming state (such as the digests
      of every distinct delivered line) off the JVM heap, and changelog
      checkpointing uploads only what changed in each micro-batch.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "64MB",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.codegen.hugeMethodLimit": "8000",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.parquet.compression.codec": "snappy",
    }


def build_session(app_name: str = "adpulse", master: str | None = None,
                  shuffle_partitions: int = 200, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings.

    ``extra`` settings (which may include static ones such as memory sizes) are
    given to the builder and always win.  The recommended settings are runtime
    SQL settings; each is applied only where the launch configuration (such as
    ``spark-submit --conf`` or ``spark-defaults.conf``) does not set the key.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    launched = spark.sparkContext.getConf()
    for key, value in recommended_conf(shuffle_partitions).items():
        if key not in (extra or {}) and not launched.contains(key):
            spark.conf.set(key, value)
    return spark
