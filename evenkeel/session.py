"""Session-derived settings: the shared folder and partition counts.

Operators never change session settings; they only read them.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import SparkSession

# Largest side, in estimated bytes, that an operator sends whole to every task.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# Largest side, in rows, that an operator sends whole to every task.
DEFAULT_BROADCAST_ROWS = 20_000_000


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach: the session's checkpoint folder.

    Set ``spark.checkpoint.dir`` (or call ``setCheckpointDir``) to a shared
    file system path before running jobs that write tables or cut lineage.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return d.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's tables under the shared folder."""
    return "/".join([shared_dir(spark), "evenkeel", *parts])


def input_tag(path: str) -> str:
    """A short stable tag naming an input folder, to keep job outputs apart."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def partitions_for(rows: int, target_rows: int) -> int:
    """Partition count for ``rows`` rows at ``target_rows`` rows each, at least 1."""
    if target_rows < 1:
        raise ValueError("target_rows must be positive")
    return max(1, math.ceil(rows / target_rows))
