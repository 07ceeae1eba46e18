"""Session settings and shared work folders."""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions;
# the session time zone fixes how file times become calendar dates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


COLLECTION_PAUSE = 0.5
"""Seconds Spark gets to act on what a garbage collection found."""


def build_session(master: str | None = None, app_name: str = "bailwatch",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting itself is returned, not the sub-folder Spark makes in it for
    one application, so an application started later finds what an earlier
    one left. On a local master with no such setting a fresh folder is made
    and registered, which is what tests on one machine need; on a cluster the
    setting is required, since a machine-local folder would not survive the
    loss of that machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bailwatch-ckpt-"))
        root = sc.getCheckpointDir()
    return root


def work_folder(spark: SparkSession, name: str, unique: bool = False,
                scope: str | None = None) -> str:
    """A folder under the checkpoint root; ``scope`` (such as the input
    folder) gives each input its own sub-folder, so runs over different
    table sets never share an outbox; ``unique`` adds a per-run suffix."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}"
    if scope is not None:
        path = f"{path}/{hashlib.sha1(scope.encode('utf-8')).hexdigest()[:16]}"
    if unique:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark remove the shuffle files of finished queries.

    It does so when the garbage collector of its driver finds them unused. With
    much memory that is seldom, and the disks fill up between large steps. The
    latest query is found unused only by a second collection a moment later.
    """
    for _ in range(2):
        spark.sparkContext._jvm.System.gc()
        time.sleep(COLLECTION_PAUSE)


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint root and read back.

    Later steps then start from files every executor sees: lineage is cut, a
    lost executor costs no earlier step, and the rows are computed once.
    ``discard`` removes the files when nothing reads them any more.
    """
    spark = df.sparkSession
    path = work_folder(spark, f"steps/{name}", unique=True)
    df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    stored._stored_at = path
    return stored


def discard(df: DataFrame) -> None:
    """Remove the files behind a frame that ``store`` returned."""
    path = getattr(df, "_stored_at", None)
    if path:
        jvm = df.sparkSession._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        conf = df.sparkSession._jsc.hadoopConfiguration()
        target.getFileSystem(conf).delete(target, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by the Python workers of the session.

    Functions run on executors (the workbook decoder, pandas UDFs) live in
    this package; when it is not installed on the cluster, a zip of it is
    added with ``addPyFile``, once per application, as ``--py-files`` would.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile
    from pathlib import Path

    package = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="bailwatch-pkg-")
    archive = os.path.join(folder, "bailwatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for f in sorted(package.rglob("*")):
            if f.suffix in (".py", ".sql") and "__pycache__" not in f.parts:
                z.write(f, f.relative_to(package.parent).as_posix())
    sc.addPyFile(archive)
    _SHIPPED.add(app)
