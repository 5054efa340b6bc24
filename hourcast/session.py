"""Session helpers: building a session and locating the shared work folder.

Jobs that must write tables (the readings table, quarantine tables, model
versions, stream sinks and checkpoints) write them under a *store* folder.
On a cluster this folder must be shared storage; it is taken, in order, from
the session setting ``spark.hourcast.store`` or from a ``hourcast-store`` folder
under ``spark.checkpoint.dir``.  Only a local-mode session with neither set
gets a fresh folder of its own under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "spark.hourcast.store"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app: str = "hourcast", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time and splits skewed join partitions.  The session time zone is
    pinned to UTC for display only: every job handles zoneless wall-clock
    times without depending on it.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set for a local session when missing."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage for the cluster"
            )
        configured = tempfile.mkdtemp(prefix="hourcast-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def store_root(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured
    root = checkpoint_dir(spark).rstrip("/")
    # Spark adds a per-application sub-folder to the configured checkpoint
    # folder; the store sits in the configured folder so that it outlives the
    # application (the registry and the readings table are long-lived)
    return os.path.join(os.path.dirname(root), "hourcast-store")


def new_run_id(prefix: str = "run") -> str:
    """A unique id for one job run, used to tag appended rows."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Tasks that run NumPy kernels (scoring, training) unpickle functions of
    this package, so executors must be able to import it.  The package is
    zipped once and distributed with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="hourcast-pyfiles-")
    archive = os.path.join(out_dir, "hourcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
