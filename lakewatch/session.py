"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that need durable intermediate storage (stream checkpoints, lake tables written
by a query, cut lineage) place it under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a fresh
temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "lakewatch") -> SparkSession:
    """A local session tuned for small inputs: UTC, AQE on, no UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-written tables.

    Read from ``spark.checkpoint.dir``.  When unset, a local session gets a new
    temporary folder (recorded back into the session); a cluster session must
    name one, because a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder: stream checkpoints and lake "
                "tables written by these jobs must survive the loss of an executor"
            )
        root = tempfile.mkdtemp(prefix="lakewatch-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root for one run of a job."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers of the session (once per context).

    Jobs with pandas steps pickle functions of this package by reference.  Spark serves the
    zip from this process to every executor, so no folder has to be shared for it.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="lakewatch-pkg-"), "lakewatch")
    spark.sparkContext.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package), os.path.basename(package)))
    _SHIPPED.add(app)
