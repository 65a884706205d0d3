"""Session construction and the shared work folder.

Jobs that persist artifacts (models, reports, versioned tables, stream checkpoints) write under
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be shared storage on a
cluster; it is only created here when the session runs in local mode and the setting is unset.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "churnwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and artifacts, from ``spark.checkpoint.dir``.

    Only a local-mode session with no setting gets a fresh temporary folder; a cluster session
    without the setting is an error, because a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="churnwise-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for artifacts derived from the tables in ``data_dir``.

    Artifacts of different input folders never collide: the folder name carries a digest of the
    input location. The library version is part of the path, so artifacts and stream checkpoints
    written by another version are never reused.
    """
    from churnwise import __version__
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([work_root(spark), "churnwise", __version__, digest, *parts])


def table_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """The place of a lasting table about the data in ``data_dir``, the same for all versions of the
    library and of the data."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([work_root(spark), "churnwise", "tables", digest, name])
