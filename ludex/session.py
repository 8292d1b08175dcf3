"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

WORK_DIR_CONF = "ludex.work.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ludex") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that functions which run
    in Python there can be imported even where the package isn't installed."""
    sc = spark.sparkContext
    if sc.applicationId not in _shipped:
        package = Path(__file__).resolve().parent
        if package.is_dir():
            sc.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp(prefix='ludex-')}/ludex", "zip", package.parent, package.name))
        _shipped.add(sc.applicationId)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder; it is read from the
    session. Only a local session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ludex jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ludex-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for the outputs of one job run.

    The base is ``ludex.work.dir`` when set, otherwise a folder beside the checkpoint data.
    Each call returns a path no earlier run used.
    """
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "-work"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def shared_dir(spark: SparkSession, name: str) -> str:
    """A stable folder under the work base for stores reused across runs (model bundles)."""
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "-work"
    return f"{base.rstrip('/')}/{name}"


def dataset_dir(spark: SparkSession, name: str, folder: str) -> str:
    """A stable store folder for one input dataset: reused by later runs over ``folder``,
    never by runs over other data."""
    digest = hashlib.md5(os.path.abspath(folder).encode()).hexdigest()[:12]
    return shared_dir(spark, f"{name}-{digest}")


def table_path(folder: str, name: str) -> str:
    """Path of one input table stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str):
    """Read one input table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))
