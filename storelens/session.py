"""Spark session settings and lineage helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall time for epochs and dates, adaptive
# execution for runtime join selection, partition coalescing and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Read splits and post-shuffle partitions of about 256 MB; adaptive execution
    # coalesces small ones and splits skewed join partitions.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "storelens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting it from the conf when only the conf names it."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "iterative jobs need a shared checkpoint folder: set spark.checkpoint.dir")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Reliable checkpoints survive executor loss, unlike local checkpoints.
    """
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def save_round(df: DataFrame) -> DataFrame:
    """Write one round of an iteration to the shared checkpoint folder and read it back.

    A checkpoint passes its estimated size on. Where rounds join their own results, that
    estimate grows exponentially until planning stands still. A written table has its true
    size, which also lets Spark broadcast small ones.
    """
    folder = f"{require_checkpoint_dir(df.sparkSession)}/round-{run_id()}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the tables the write jobs produce.

    ``spark.storelens.warehouse.dir`` wins; otherwise a folder inside the configured
    ``spark.checkpoint.dir``; otherwise Spark's own SQL warehouse folder. All three stay the
    same from one session to the next, so tables are found again and streams resume.
    """
    configured = spark.conf.get("spark.storelens.warehouse.dir", None)
    if configured:
        return configured.rstrip("/")
    # Not the session's own checkpoint folder, which is a new one inside the configured folder each time.
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return shared.rstrip("/") + "/storelens-warehouse"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/storelens"


def run_id() -> str:
    """A unique name for scratch folders of one run."""
    return uuid.uuid4().hex[:12]
