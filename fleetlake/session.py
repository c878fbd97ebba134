"""Spark session construction and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing, skew
# splitting, broadcast switching) and UTC display of instants.  Results never
# depend on the session time zone; UTC only makes printed timestamps readable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "fleetlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def recommended_conf(input_bytes: int, total_cores: int,
                     target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings sized to the input: enough shuffle partitions that each holds
    about ``target_partition_bytes`` (adaptive execution merges partitions but
    never adds them, so the count must be large enough from the start), at
    least three per core, and scan splits of the same size."""
    partitions = max(3 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and job outputs below it.
    It must be storage every executor can reach; it is never guessed.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running jobs")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below :func:`shared_root` for one run of a job."""
    return f"{shared_root(spark)}/fleetlake/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``df.checkpoint()`` write under the shared root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))
