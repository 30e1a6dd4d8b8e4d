"""The command-line runner: every job is listed, and a run writes the result."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import marquee

REPO = Path(marquee.__file__).resolve().parents[1]


def test_run_writes_the_result(small_dir, tmp_path):
    out = tmp_path / "owners"
    done = subprocess.run(
        [sys.executable, "-m", "marquee", "title_owners", small_dir, str(out), "--format", "json",
         "--master", "local[2]", "--conf", "spark.ui.enabled=false"],
        capture_output=True, text=True, timeout=600, cwd=REPO,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    lines = [line for f in out.glob("part-*") for line in f.read_text(encoding="utf-8").splitlines()]
    assert len(lines) == 60
