"""Session construction and the shared working folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "clientele", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  scan_partition_bytes: str = "256m",
                  shuffle_partition_bytes: str = "128m") -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution stays on so Spark can coalesce small shuffle
    partitions, split skewed join partitions and switch to broadcast joins
    from runtime sizes. ``shuffle_partitions`` is the starting number of
    shuffle partitions; on a large cluster set it high (a few times the
    total cores, or input size over ``shuffle_partition_bytes``) and let
    adaptive execution merge partitions down to about
    ``shuffle_partition_bytes`` each. ``scan_partition_bytes`` caps the
    Parquet bytes one scan task reads. The web UI is off: batch jobs need
    no server.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", shuffle_partition_bytes)
               .config("spark.sql.files.maxPartitionBytes", scan_partition_bytes)
               .config("spark.sql.session.timeZone", "UTC"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh temporary folder; a cluster must name one,
    because a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="clientele-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/clientele/{job}/{uuid.uuid4().hex}"
