"""Spark session settings and shared folders for jobs that write state.

Jobs that cut lineage, keep streaming state or write tables use the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "serieslake", checkpoint_dir: str | None = None
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, adaptive execution.

    ``checkpoint_dir`` sets ``spark.checkpoint.dir`` (a folder every executor
    can reach); it can only be given when the session is first built.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config(_CHECKPOINT_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session. A local session without the setting gets a private
    folder; a cluster without it is an error, since executors need a folder
    they all see.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="serieslake-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark)}/serieslake/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


#: Bytes that Spark hands to a Python worker at once when rows hold texts, files or blocks of vectors.
BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Keep Arrow batches of large rows small; a task holds several copies of one."""
    if int(spark.conf.get(_BATCH_SETTING).rstrip("b")) > BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, f"{BATCH_BYTES}b")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers.

    Jobs that run Python on executors (Arrow batches, pandas UDFs) call this
    once per SparkContext; Spark distributes the zipped package itself.
    """
    import shutil

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="serieslake-pyfiles-")
    archive = shutil.make_archive(os.path.join(out_dir, "serieslake"), "zip", os.path.dirname(pkg_dir), "serieslake")
    sc.addPyFile(archive)
    _SHIPPED.add(key)
