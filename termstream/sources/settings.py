"""Session settings for running the jobs on a cluster.

``cluster_settings`` returns a dict for ``SparkSession.builder.config(map=...)`` (or spark-submit
``--conf``) sized from the input volume: shuffle partitions of about ``target_partition_mb`` each,
adaptive execution with skew-join splitting and partition coalescing, and the RocksDB state store
for the streaming jobs, whose state (position de-duplication, running counts, comment versions)
outgrows executor heaps on long runs.
"""

from __future__ import annotations

import math

# Aim for shuffle partitions of about this size.
TARGET_PARTITION_MB = 256
MIN_SHUFFLE_PARTITIONS = 64


def shuffle_partitions(input_bytes: int, target_partition_mb: int = TARGET_PARTITION_MB) -> int:
    """Initial shuffle partition count for an input of ``input_bytes`` (AQE coalesces down)."""
    return max(MIN_SHUFFLE_PARTITIONS, math.ceil(input_bytes / (target_partition_mb << 20)))


# The state store for long-lived jobs, and removal of checkpoints that nothing refers to any more.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def cluster_settings(input_bytes: int, checkpoint_dir: str,
                     target_partition_mb: int = TARGET_PARTITION_MB) -> dict[str, str]:
    """Recommended settings for a run over ``input_bytes`` of input with a shared checkpoint folder."""
    return {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.shuffle.partitions": str(shuffle_partitions(input_bytes, target_partition_mb)),
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        **STREAMING_SETTINGS,
    }
