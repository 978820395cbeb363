"""Session settings the library relies on, and where durable scratch data goes."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that change query semantics, applied once per session.
#  - javaCharsets lets decode() use any JVM charset, GBK included.
#  - codingErrorAction turns bytes that are invalid in that charset into U+FFFD
#    instead of failing the whole query; the log reader uses U+FFFD to mark a
#    file as undecodable (see jobtrail.sources.logs).
CHARSET_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the session-wide settings that log decoding needs.

    These are SQL settings, so they can be changed at runtime. DataFrames are
    lazy, so they must stay set until the last action on a decoded frame has
    run; the library therefore sets them and never resets them.
    """
    for key, value in CHARSET_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the cluster.

    Streaming checkpoints and lineage cuts go under this folder, which must be
    visible to every executor (HDFS, S3, a shared mount). It is read from
    ``spark.checkpoint.dir``; a session without it is a configuration error,
    because a machine-local folder would not survive the loss of a node.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    return root.rstrip("/")


def cluster_settings(shuffle_partitions: int = 2000) -> dict[str, str]:
    """Settings suggested for running the ledger jobs on a large cluster.

    - Adaptive execution re-plans joins and partition counts from runtime
      sizes: it broadcasts a join side only once that side is measured small,
      merges small shuffle partitions and splits skewed join partitions.
    - ``shuffle_partitions`` is the starting count before merging; size it
      so a partition holds a few hundred MB at the largest input.
    - Scan splits of 256 MB keep tasks large enough for whole log files.
    - The RocksDB state store keeps streaming state (per run and per key) off
      the JVM heap, with changelog checkpoints.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        **CHARSET_SETTINGS,
    }
