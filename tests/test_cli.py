"""The command line lists the jobs and runs one against a data folder."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]


def _run(*args):
    env = dict(os.environ, PYTHONPATH=str(REPO))
    return subprocess.run(
        [sys.executable, "-m", "devpulse", *args], capture_output=True, text=True, env=env,
        timeout=600, cwd=tempfile.mkdtemp(prefix="cli-"),
    )


def test_list_names_every_job():
    out = _run("--list")
    assert out.returncode == 0
    names = out.stdout.split()
    assert "agg_repo_activity" in names and "refresh_all" in names and len(names) >= 70


def test_runs_a_job_into_parquet(spark, sf0001):
    target = os.path.join(tempfile.mkdtemp(prefix="cli-out-"), "activity")
    out = _run("agg_repo_activity", sf0001, "--master", "local[2]", "--out", target)
    assert out.returncode == 0, out.stderr[-2000:]
    written = spark.read.parquet(target)
    assert written.columns[:2] == ["repo_id", "repo_full_name"]
    assert written.count() > 0
