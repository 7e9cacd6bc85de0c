"""Session helpers: checkpoint folder and table access."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Default run clock for jobs that stamp rows: a fixed instant keeps reruns
# reproducible; callers pass their own run_ts in production.
DEFAULT_RUN_TS = datetime(2024, 3, 18, 12, 0, 0, tzinfo=timezone.utc)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``; the SparkContext is pointed at it if it
    has no checkpoint folder yet. A cluster must name a shared file system
    folder there, never a machine-local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if current is None:
        if not conf:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        sc.setCheckpointDir(conf)
        current = sc.getCheckpointDir()
    return conf or current


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def run_date_of(run_ts: datetime):
    """The UTC calendar day of a run timestamp."""
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    return run_ts.astimezone(timezone.utc).date()
