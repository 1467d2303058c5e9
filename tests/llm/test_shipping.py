import subprocess
import sys

import numpy as np
from pyspark import cloudpickle

from meterloom.llm.text_memory import compute_adaptive_costs


def test_adaptive_scoring_runs_on_worker_without_library_installed(tmp_path):
    def compute_total_cost() -> float:
        data = np.frombuffer(b"to be or not " * 20, np.uint8)
        _, costs = compute_adaptive_costs(
            data,
            np.array([0, len(data)]),
            lambda positions: np.zeros((len(positions), 8), np.float32),
        )
        return float(costs.sum())

    worker_script = "import pickle, sys; sys.modules['meterloom'] = None; print(pickle.load(sys.stdin.buffer)())"
    stdout = subprocess.check_output(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(compute_total_cost),
        cwd=tmp_path,
    )
    assert float(stdout) == compute_total_cost()
