"""Session settings and the shared folder for checkpoints and written tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the analyses are designed for. Adaptive execution re-plans joins
#: from runtime sizes, coalesces small shuffle partitions and splits skewed
#: ones (a single customer can hold a tenth of all order lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tiffin",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, stream state and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). When neither is set and the session runs in local mode, a fresh
    temporary folder is created and registered; on a cluster an unset folder is
    an error, since a machine-local path would not survive a lost executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = tempfile.mkdtemp(prefix="tiffin-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique location under :func:`shared_dir` for one run's output."""
    return "/".join([shared_dir(spark), "tiffin", *parts, uuid.uuid4().hex])


def job_path(spark: SparkSession, job: str, source: str) -> str:
    """Where ``job`` keeps its table and progress for ``source``; the same on every call."""
    return "/".join([shared_dir(spark), "tiffin", job, hashlib.sha256(source.encode()).hexdigest()[:16]])
