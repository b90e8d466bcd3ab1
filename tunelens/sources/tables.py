"""Parquet tables of a catalog folder and shared output locations."""

from __future__ import annotations

import datetime
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

LISTINGS = "track_listings"
FEED_LINES = "feed_lines"
PLAYS = "track_plays"
THRESHOLDS = "genre_thresholds"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local session without one gets a fresh folder of its
    own, which is then also used as its checkpoint directory.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if conf:
        if not current:
            spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tunelens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_id() -> str:
    """A new, time-ordered name for one run's output folder."""
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"run-{now}-{uuid.uuid4().hex[:8]}"


def output_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder for one run's output ``name`` under ``root`` or the shared folder.

    Every run writes a new folder, so nothing written before is ever removed
    or overwritten; a reader of the returned folder sees one complete run.
    """
    base = (root or shared_dir(spark)).rstrip("/")
    return f"{base}/{name}/{run_id()}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new Parquet table at ``path`` (which must not exist yet)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def newest_run(spark: SparkSession, base: str) -> str:
    """The newest complete run folder under ``base``, or ``base`` itself if it holds none."""
    pattern, fs = _hadoop_path(spark, f"{base.rstrip('/')}/run-*/_SUCCESS")
    runs = sorted(s.getPath().getParent().toString() for s in fs.globStatus(pattern) or [])
    return runs[-1] if runs else base


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed_attempts(spark: SparkSession, root: str, batch: str = "*") -> list:
    pattern, fs = _hadoop_path(spark, f"{root.rstrip('/')}/batch_id={batch}/attempt=*/_SUCCESS")
    return list(fs.globStatus(pattern) or [])


def batch_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether a micro-batch already has a committed attempt folder under ``root``."""
    return bool(_committed_attempts(spark, root, str(batch_id)))


def batch_attempt_dir(root: str, batch_id: int) -> str:
    """A new attempt folder for a micro-batch's output."""
    return f"{root.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"


def committed_batch_dirs(spark: SparkSession, root: str) -> list[str]:
    """One committed attempt folder per micro-batch under ``root``, in batch order.

    A batch replayed after a failure may have left an uncommitted attempt
    (no ``_SUCCESS`` marker); it is ignored, so every batch counts once.
    """
    chosen: dict[int, str] = {}
    for status in _committed_attempts(spark, root):
        attempt = status.getPath().getParent()
        batch = int(attempt.getParent().getName().split("=", 1)[1])
        name = attempt.toString()
        if batch not in chosen or name < chosen[batch]:
            chosen[batch] = name
    return [chosen[b] for b in sorted(chosen)]


#: Batches per group of batch folders; each group opens with all earlier batches folded into one.
FOLD_EVERY = 50


def live_batch_dirs(spark: SparkSession, root: str) -> list[str]:
    """The folders that together hold the state of the log under ``root``.

    They are those of the newest group whose opening fold is complete, so a
    reader lists and reads a bounded number of batches however long the
    stream has run.
    """
    pattern, fs = _hadoop_path(spark, f"{root.rstrip('/')}/group=*")
    groups = sorted((int(s.getPath().getName().split("=", 1)[1])
                     for s in fs.globStatus(pattern) or []), reverse=True)
    for group in groups:
        folder = f"{root}/group={group}"
        if group == 0 or batch_committed(spark, folder, group * FOLD_EVERY - 1):
            return committed_batch_dirs(spark, folder)
    return []


def append_batch(spark: SparkSession, root: str, batch_id: int, rows: Callable[[], DataFrame],
                 folded: Callable[[], DataFrame]) -> str:
    """Commit ``rows()`` as one batch of the log under ``root``, once; return its folder.

    The first batch of a group first stores ``folded()``, the state of all
    earlier batches.  Both run only if that part is not committed yet, so a
    replayed batch changes nothing.
    """
    group = batch_id // FOLD_EVERY
    folder, fold_id = f"{root}/group={group}", group * FOLD_EVERY - 1
    if group and not batch_committed(spark, folder, fold_id):
        folded().write.parquet(batch_attempt_dir(folder, fold_id))
    if not batch_committed(spark, folder, batch_id):
        rows().write.parquet(batch_attempt_dir(folder, batch_id))
    return next(d for d in committed_batch_dirs(spark, folder) if f"/batch_id={batch_id}/" in d)
