"""Session settings and shared-folder helpers.

Jobs never pick a machine-local folder for intermediate or output data:
anything they persist goes below the session's ``spark.checkpoint.dir``,
which on a cluster names a folder every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings we recommend for large runs. AQE re-plans joins and shuffle
# partition counts from runtime sizes and splits skewed join partitions;
# the RocksDB state store keeps streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shuffle_partitions_for(shuffled_bytes: int, partition_bytes: int = 128 * 1024 ** 2,
                           minimum: int = 200) -> int:
    """A shuffle partition count that keeps each partition near ``partition_bytes``.

    Set it as ``spark.sql.shuffle.partitions`` (or as adaptive execution's
    initial partition number) for the largest shuffle of a job: adaptive
    execution merges partitions that turn out small, but never splits
    oversized ones outside skewed joins.
    """
    return max(minimum, -(-shuffled_bytes // partition_bytes))


def build_session(master: str = "local[*]", app_name: str = "marketlens",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings.

    ``shuffle_partitions`` should be sized so one partition holds about
    128 MB of shuffled data at the target scale; AQE coalesces the rest.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a job that must survive executor
    loss needs a folder that outlives any single machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        # Set with SparkContext.setCheckpointDir: Spark adds a folder of its own.
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example an HDFS or object-store path)")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/marketlens/{job}/{uuid.uuid4().hex}"
