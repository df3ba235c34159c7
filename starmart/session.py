"""Session helpers: recommended settings and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library is designed for.  Adaptive execution re-plans joins
# from runtime sizes and splits skewed join partitions (one customer may own a
# large share of all bookings); ANSI mode turns bad casts into errors.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def scale_settings(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for a job reading ``input_bytes`` of source data.

    The initial shuffle width gives about ``target_partition_bytes`` per
    partition for a shuffle as large as the input (the shuffled customer
    lookup is the largest), within bounds; adaptive execution then merges
    small partitions and splits skewed ones around the same size, so tasks
    fit executor memory at any scale.
    """
    partitions = max(200, min(100_000, -(-input_bytes // target_partition_bytes)))
    size = str(target_partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "starmart", extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written intermediate tables and checkpoints go there, never to a
    machine-local folder.  Only a local-mode session without the setting gets
    a fresh temporary folder, which is then also registered as its checkpoint
    folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="starmart-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/starmart/{purpose}-{uuid.uuid4().hex[:12]}"


def source_path(root: str, name: str) -> str:
    """Path of the Parquet table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str):
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(source_path(root, name))
