"""Session settings the analyses rely on, and a local session for development."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job expects: adaptive execution (runtime coalescing, skew-join
# splitting, broadcast only when a side's measured size is under the
# threshold), wall-clock timestamps pinned to UTC, and ANSI casts.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def local_session(
    cores: int = 8,
    shuffle_partitions: int | None = None,
    app: str = "visitlens",
    warehouse_dir: str | None = None,
) -> SparkSession:
    """A local session for tests, development and single-machine timing.

    The Spark UI stays off. A checkpoint folder is set only when the session
    has none, so a cluster's shared checkpoint folder always wins.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one if unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    is; without one the job stops, since executors can't read each other's disks.
    Only an unset local session (a test or a laptop) gets a fresh local folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="visitlens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder
