"""Session helpers: a local session for tests and the shared work folder.

Jobs that store stages or keep streaming checkpoints write under the folder
the cluster names in ``spark.checkpoint.dir``. Only a local session without
that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "inspectra") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stages and streaming state.

    Reads ``spark.checkpoint.dir``. A local session without it gets a fresh
    folder; a cluster session without it is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir"
    )
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_DIRS:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="inspectra-")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_DIRS[app], "rdd-checkpoints"))
    return _LOCAL_DIRS[app]


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """The same rows, computed once and kept as a table in the shared checkpoint folder.

    Later readers scan the stored files, so they neither repeat the work nor
    depend on the executors that did it.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    checkpoint_root(spark)
