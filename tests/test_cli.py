"""The command line runs a job and stores its result."""

from __future__ import annotations

import tempfile

from evenkeel.__main__ import jobs, main
from evenkeel.sources.sink import read_snapshot


def test_cli_runs_a_job(spark, sf001, capsys):
    assert "salted_join" in jobs() and "sum_by_key" in jobs()
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/totals"
    assert main(["sum_by_key", sf001, out]) == 0
    stored = read_snapshot(spark, out)
    assert stored.columns == ["key", "n_rows", "total_cents"]
    assert stored.count() == spark.read.parquet(f"{sf001}/left_pairs.parquet").select("key").distinct().count()
    assert main(["--list"]) == 0
    assert "salted_join" in capsys.readouterr().out
