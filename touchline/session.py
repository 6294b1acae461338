"""A Spark session configured the way the path jobs expect.

On a cluster the session normally comes from the platform; this helper is for
local runs and tests. It pins the SQL time zone to UTC (the jobs do their own
calendar arithmetic, but CSV and display of timestamps follow the session),
turns on adaptive execution with skew-join splitting, and keeps the web UI off.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "touchline") -> SparkSession:
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the session's checkpoint folder; only when none is set, make a local one.

    A local folder is right for a single-machine session only; clusters set
    ``spark.checkpoint.dir`` to shared storage.
    """
    existing = checkpoint_dir(spark)
    if existing:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(existing)
        return spark.sparkContext.getCheckpointDir() or existing
    local = tempfile.mkdtemp(prefix="touchline-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def checkpoint_ready(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder: the session's, or in local mode a temporary one."""
    if checkpoint_dir(spark) is None and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints")
    return ensure_checkpoint_dir(spark)


def state_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's own state (stream progress, staged tables, ledgers).

    It lies under the session's checkpoint folder, which a cluster points at
    shared storage. Only a local-mode session without one gets a local folder.
    """
    root = checkpoint_ready(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


# Target bytes per task for scans and shuffles on a cluster.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Partition settings sized for ``input_bytes`` of hit files on ``cores`` executor cores.

    Shuffles start with about one partition per 256 MB of input (at least two
    waves of the cluster's cores); adaptive execution then coalesces small
    partitions to the same advisory size and splits skewed join partitions.
    Scans read splits of the same size, so a task's input fits its memory.
    """
    partitions = max(2 * cores, -(-input_bytes // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * TARGET_PARTITION_BYTES),
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int, cores: int) -> dict[str, str]:
    """Set :func:`scale_settings` on a running session and return them."""
    settings = scale_settings(input_bytes, cores)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
