"""Session helpers: the shared checkpoint folder and a session for command-line runs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which jobs also use for the tables they write.

    On a cluster this must be a shared folder named by ``spark.checkpoint.dir``; none is
    invented there. Only a local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is not None:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="docketlens-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder: ranking and sinks need it")
    return sc.getCheckpointDir()


def local_session(app: str = "docketlens", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for command-line runs and tests: AQE on, UI off, UTC timestamps."""
    return (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
