"""Session settings and the shared work folder used for checkpoints and written tables."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "postpulse",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Create or fetch a session with the settings every job here expects.

    UTC session time (all event times are UTC), AQE on so shuffle partitions are
    coalesced and skewed partitions split at run time, and Arrow for the few
    pandas-backed operators.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_DIR_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach; jobs
    refuse to run without it rather than fall back to a machine-local folder.
    In local mode, when it is unset, one temporary folder per application is used.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_CONF} must name a shared folder for checkpoints and job tables")
        app = sc.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="postpulse-")
            sc.setCheckpointDir(_LOCAL_ROOTS[app])
        root = _LOCAL_ROOTS[app]
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """Path of a fresh, never-used folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_python_code(spark: SparkSession) -> None:
    """Send this package to the executors once per application, as a zip file.

    Operators that run Python on executors then work without the package being
    installed on worker machines.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    root, name = os.path.split(package)
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix=f"{name}-code-"), name), "zip", root, name)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
