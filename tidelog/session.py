"""SparkSession construction and shared-folder settings.

On a cluster the session normally comes from ``spark-submit``; ``build_session``
only fills in settings the jobs rely on (UTC session time, adaptive execution
with skew-join splitting) without overriding anything already configured.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes. Adaptive execution re-plans joins and shuffle
# partition counts at run time; skew-join splitting protects the joins whose
# keys may be hot (one user or account can hold a large share of all rows).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast a join side only after it has been built and measured at run
    # time, never on a plan-time estimate.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Watermark-driven clean-up of de-duplication state happens with the next
    # data batch instead of an extra empty batch after every trigger.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Objects with a repeated field parse (the last value wins), as a lenient
    # JSON tree reader accepts them.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Checkpointed tables (the heavy-hitter summary) are removed once no
    # DataFrame refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tidelog", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults applied where unset."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints and lineage-cutting tables must live on storage every
    executor can reach, so the folder is read from the session rather than
    chosen here. Raises when the setting is missing.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    return folder.rstrip("/")
