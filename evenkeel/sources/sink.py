"""Writing result tables so that readers never see a half-written folder.

A table is a root folder holding numbered snapshots ``<seq>-<id>/``.  Each
write goes to a fresh snapshot folder; Spark's output committer puts a
``_SUCCESS`` marker in it only after every file is in place.  Readers take the
complete snapshot with the highest sequence number, so a write replaces the
table's contents whole, and a write that stops half-way is never read.
A rerun with the same sequence number finds the complete snapshot and does
nothing, which makes batch-numbered writes idempotent.

Old snapshots are kept; removing them is left to the storage's retention.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_SNAPSHOT = re.compile(r"^(\d{20})-([0-9a-f]{12})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool, int]]:
    """(name, is_dir, length) of each entry of a folder; empty if absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory()), int(s.getLen())) for s in fs.listStatus(p)]


def _snapshot_names(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(seq, folder) of every snapshot folder, complete or not, by one listing."""
    out = []
    for name, is_dir, _ in list_dir(spark, root):
        m = _SNAPSHOT.match(name)
        if is_dir and m:
            out.append((int(m.group(1)), f"{root}/{name}"))
    return sorted(out)


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def complete_snapshots(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(seq, path) of every complete snapshot of a table, oldest first."""
    return [(s, p) for s, p in _snapshot_names(spark, root) if _complete(spark, p)]


def latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """(seq, path) of the newest complete snapshot, of those numbered below ``before`` if given, or None.

    Checks folders from the newest down, so it usually costs one listing and
    one lookup however many snapshots the table has kept.
    """
    for seq, path in reversed(_snapshot_names(spark, root)):
        if (before is None or seq < before) and _complete(spark, path):
            return seq, path
    return None


def new_snapshot(root: str, seq: int | None = None) -> str:
    """The folder of a snapshot to be written under ``root``, by default the latest."""
    return f"{root}/{time.time_ns() if seq is None else seq:020d}-{uuid.uuid4().hex[:12]}"


def write_snapshot(
    df: DataFrame,
    root: str,
    seq: int | None = None,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new snapshot of the table at ``root``; return its folder.

    ``seq`` orders snapshots (default: the current time in nanoseconds).  If a
    complete snapshot with this ``seq`` exists already, nothing is written.
    """
    spark = df.sparkSession
    if seq is None:
        seq = time.time_ns()
    for s, path in _snapshot_names(spark, root):
        if s == seq and _complete(spark, path):
            return path
    path = new_snapshot(root, seq)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_snapshot(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete snapshot of the table at ``root``."""
    snap = latest_snapshot(spark, root)
    if snap is None:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return spark.read.format(fmt).load(snap[1])


def write_table(df: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``root`` with ``df`` and return the table read back."""
    path = write_snapshot(df, root, fmt=fmt)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path)


def read_parts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every row of an append-only output, which keeps one snapshot per batch under ``root``."""
    paths = [path for _, path in complete_snapshots(spark, root)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
