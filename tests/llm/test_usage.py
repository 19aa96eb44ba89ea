"""Tests for the package's documented usage."""

import os
import re
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark import cloudpickle

from gatehouse.cli import main
from gatehouse.llm.hamming import find_component_roots
from gatehouse.llm.jobs import JOBS


def test_readme_example_runs(spark, data_root, tmp_path):
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    example = re.search(r"## Training data.*?```python\n(.*?)```", readme, re.DOTALL)[1]
    exec(example, {"spark": spark, "data": data_root / "sf0.001", "out": tmp_path})
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert sequences and all(len(row.ids) <= 4 * 4096 for row in sequences)


@pytest.mark.parametrize(
    ("name", "column"),
    [("chat_examples", "loss_start"), ("document_fingerprints", "fingerprint")],
)
def test_jobs_run_from_cli(spark, data_root, capsys, name, column):
    main(
        ["run", name, "--data", str(data_root / "sf0.001")],
        {job.__name__: job for job in JOBS},
    )
    assert column in capsys.readouterr().out


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        lambda: find_component_roots(np.zeros(3), np.array([0, -1, 3]), 4)
    )
    script = "import pickle, sys; sys.modules['gatehouse'] = None; "
    script += "print(pickle.load(sys.stdin.buffer)())"
    environment = os.environ | {"PYTHONPATH": ""}
    command = [sys.executable, "-c", script]
    stdout = subprocess.check_output(
        command, input=pickled_task, cwd=tmp_path, env=environment
    )
    assert stdout.strip() == b"[0 1 0]"
