"""Session-level settings shared by the jobs: where written tables live.

Jobs that persist tables, checkpoints or streaming sinks write below the shared
folder the cluster names in ``spark.checkpoint.dir``.  Each call takes a fresh
sub-folder, so reruns never clobber a path another DataFrame still reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where none is named it is a folder of the warehouse, which all executors see too.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/lakemill-shared"
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the shared folder if needed."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/lakemill/{job}/{uuid.uuid4().hex}"


def cluster_settings(input_bytes: int, executors: int, cores_per_executor: int = 4) -> dict[str, str]:
    """Spark settings sized for a job reading ``input_bytes`` on ``executors`` executors.

    Adaptive execution re-plans at run time: it coalesces small shuffle partitions,
    splits skewed ones and turns joins into broadcasts only when a side's measured size
    is under the threshold.  The initial shuffle width is chosen so that no partition
    starts above about 256 MB, and never below twice the cluster's task slots.
    """
    slots = executors * cores_per_executor
    partitions = max(2 * slots, -(-input_bytes // (256 << 20)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 << 20),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.parquet.filterPushdown": "true",
    }
