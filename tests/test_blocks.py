"""Tests for memory reuse in Python workers that repeatedly scan the same blocks."""

import subprocess
import sys
from pathlib import Path

PAGE_FAULT_SCRIPT = """
from resource import RUSAGE_SELF, getrusage
import numpy as np
from yieldcast.models.blocks import settle_worker

settle_worker()
faults = []
for _ in range(11):
    block = [np.ones(100_000) for _ in range(20)]
    del block
    faults.append(getrusage(RUSAGE_SELF).ru_minflt)
print(faults[-1] - faults[0])
"""


def test_configured_worker_reuses_memory_across_blocks():
    command = [sys.executable, "-c", PAGE_FAULT_SCRIPT]
    assert int(subprocess.check_output(command, cwd=Path(__file__).parents[1])) < 1_000
