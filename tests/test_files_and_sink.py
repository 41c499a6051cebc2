"""Rewriting uneven files evenly, and snapshot tables seen only when complete."""

from __future__ import annotations

import gzip
import os
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from evenkeel.plans.files import make_splittable
from evenkeel.sources.sink import read_parts, read_snapshot, write_snapshot, write_table


def test_make_splittable_keeps_every_line_and_evens_files(spark):
    src = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "src"
    src.mkdir()
    # Made-up files of very different sizes, one of them gzip.
    want = []
    for name, n in [("big.txt.gz", 6000), ("mid.txt", 900), ("tiny.txt", 3), ("one.txt", 1)]:
        lines = [f"{name} {i} " + "x" * (i % 50) for i in range(n)]
        want += [(name, i + 1, line) for i, line in enumerate(lines)]
        data = ("\n".join(lines) + "\n").encode()
        (src / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    out_root = str(src.parent / "even")
    out = make_splittable(spark, str(src), out_root, target_bytes=40 * 1024)
    got = sorted((Path(r["file_path"]).name, r["line_no"], r["line"]) for r in out.collect())
    assert got == sorted(want)
    sizes = [r[1] for r in out.groupBy(F.input_file_name()).agg(F.sum(F.octet_length("line") + 1)).collect()]
    mean = sum(sizes) / len(sizes)
    assert len(sizes) >= 5 and all(mean / 2 <= s <= 2 * mean for s in sizes)
    assert (src / "big.txt.gz").exists() and len(os.listdir(src)) == 4


def test_half_written_snapshot_is_never_read(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    write_table(spark.range(3), root)
    # A snapshot folder with data but no completion marker, as a stopped write leaves it.
    partial = f"{root}/{99999999999999999999:020d}-{'0' * 12}"
    spark.range(100).write.parquet(partial)
    os.remove(f"{partial}/_SUCCESS")
    assert read_snapshot(spark, root).count() == 3
    write_snapshot(spark.range(5), root)
    assert read_snapshot(spark, root).count() == 5


def test_parts_are_read_together_and_incomplete_ones_are_not(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/parts"
    assert read_parts(spark, root, "id bigint").collect() == []
    for seq in range(3):
        write_snapshot(spark.range(seq * 10, seq * 10 + 2), root, seq=seq)
    # The same batch written again, as after a restart, adds nothing.
    write_snapshot(spark.range(10, 12), root, seq=1)
    spark.range(100).write.parquet(partial := f"{root}/{7:020d}-{'0' * 12}")
    os.remove(f"{partial}/_SUCCESS")
    assert sorted(r[0] for r in read_parts(spark, root, "id bigint").collect()) == [0, 1, 10, 11, 20, 21]
