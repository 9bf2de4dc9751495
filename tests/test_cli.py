"""The command-line entry point, run in a separate process."""

import os
import subprocess
import sys

from sample_data import data

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_build_star_from_the_command_line(tmp_path):
    env = dict(os.environ, PYTHONPATH=REPO)
    cmd = [sys.executable, "-m", "starmart", "build-star", "--input", data("sf0.001"),
           "--output", str(tmp_path / "out")]
    done = subprocess.run(cmd, env=env, capture_output=True, text=True, timeout=900,
                          cwd=str(tmp_path))
    assert done.returncode == 0, done.stderr[-2000:]
    for name in ("dim_participant", "dim_time", "dim_viewer", "fact_vote", "vote_quarantine"):
        assert name in done.stdout
    builds = os.listdir(tmp_path / "out" / "builds")
    assert len(builds) == 1
    assert os.path.exists(tmp_path / "out" / "builds" / builds[0] / "published")
