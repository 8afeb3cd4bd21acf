"""SparkSession construction with the settings the jobs are planned for."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "basketry",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with AQE, skew-join splitting and UTC time.

    AQE coalesces small shuffle partitions, converts joins to broadcast when a
    side turns out small at run time, and splits skewed join partitions (a hot
    customer or product).  The web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lineage-cutting tables.

    A cluster names it in ``spark.checkpoint.dir``; that setting is used as
    given.  Only when it is unset (a local test session) a fresh folder under
    the system temporary directory is taken and recorded in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="basketry-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def fresh_folder(spark: SparkSession, tag: str) -> str:
    """A new, unused folder under the shared checkpoint root for a job's tables."""
    import uuid

    return f"{checkpoint_root(spark).rstrip('/')}/{tag}-{uuid.uuid4().hex[:12]}"


def written(frame: DataFrame, tag: str) -> DataFrame:
    """Write ``frame`` to a new folder under the shared checkpoint root and read
    it back, so that later steps neither compute it again nor depend on the
    executors that did."""
    path = fresh_folder(frame.sparkSession, tag)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
