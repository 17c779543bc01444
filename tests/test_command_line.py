"""The command-line runner."""

from __future__ import annotations

import os
import subprocess
import sys


def test_runner_writes_a_job_result(sf0001, tmp_path):
    out = str(tmp_path / "segments")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-m", "martcraft", "segment_summary", sf0001,
                           "--out", out, "--master", "local[2]"],
                          env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    import pyarrow.parquet as pq
    table = pq.read_table(out)
    assert set(table.column("segment").to_pylist()) <= {"VIP", "TOP_TIER", "REGULAR"}
    assert table.num_rows >= 1
