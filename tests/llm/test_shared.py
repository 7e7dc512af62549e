"""Broadcast objects can be deserialized on workers that cannot import the library."""

from __future__ import annotations

import pickle
import subprocess
import sys
from types import SimpleNamespace

from zonalis.llm.quality_classifier import Ftrl
from zonalis.llm.shared import LazyBroadcast


def test_broadcast_pickles_class_by_value(tmp_path):
    payloads, learner = [], Ftrl(alpha=7)
    LazyBroadcast(
        SimpleNamespace(sparkContext=SimpleNamespace(broadcast=payloads.append)),
        lambda: learner,
    )
    worker_script = "import pickle as p, sys; print(p.loads(p.load(sys.stdin.buffer)['build'])().alpha)"
    command = [sys.executable, "-E", "-c", worker_script]
    assert (
        subprocess.check_output(command, input=pickle.dumps(payloads[0]), cwd=tmp_path)
        == b"7\n"
    )
