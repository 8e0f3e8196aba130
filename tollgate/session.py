"""Spark session settings and the shared work folder.

Jobs that write tables (ledger, quarantine, records) or cut lineage put their
files under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir``.  On a local session without that setting a fresh
private folder is created once per process, as tests do; on a cluster the
setting is required, because a machine-local folder is not visible to every
executor.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_lock = threading.Lock()
_local_dir: str | None = None

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "tollgate", **conf) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job output and lineage cuts."""
    global _local_dir
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    with _lock:
        if _local_dir is None:
            _local_dir = tempfile.mkdtemp(prefix="tollgate-")
            spark.sparkContext.setCheckpointDir(os.path.join(_local_dir, "checkpoints"))
    return _local_dir


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, never shared with another run."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str) -> str:
    """The fixed output folder of ``job``; reruns replace its content."""
    return f"{work_dir(spark)}/{job}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder (survives executor loss)."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_dir(spark)}/checkpoints")
    return df.checkpoint(eager=True)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, as ``--py-files`` would.

    Zips the installed package once per Spark application into the work
    folder and registers it with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    with _lock:
        if app in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        target = f"{work_dir(spark)}/pyfiles/{app}-{uuid.uuid4().hex}"
        local = target.startswith("/") or target.startswith("file:")
        folder = target.removeprefix("file:")
        if local:
            os.makedirs(folder, exist_ok=True)
            archive = os.path.join(folder, "tollgate.zip")
        else:
            archive = os.path.join(tempfile.mkdtemp(prefix="tollgate-pkg-"), "tollgate.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _dirs, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        sc.addPyFile(archive)
        _shipped.add(app)
