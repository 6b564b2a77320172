"""The in-worker code runs when the package is importable on the driver only."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

from .conftest import dataset

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_scoring_runs_from_another_working_directory(tmp_path):
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession
        from reelrank.plans import model_jobs, training_jobs
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .getOrCreate())
        print(model_jobs.recommend_all_users(spark, {dataset("sf0.001")!r}).count())
        print(training_jobs.warm_start_als(spark, {dataset("sf0.001")!r}).count())
        spark.stop()
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env,
                         capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-3000:]
    counts = [int(x) for x in out.stdout.split()]
    assert len(counts) == 2 and all(c > 0 for c in counts)


def test_every_module_imports_without_a_session(tmp_path):
    script = textwrap.dedent(f"""
        import importlib, pkgutil, sys
        sys.path.insert(0, {REPO!r})
        import reelrank
        for mod in pkgutil.walk_packages(reelrank.__path__, "reelrank."):
            importlib.import_module(mod.name)
        print("ok")
    """)
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, capture_output=True,
                         text=True, timeout=300)
    assert out.returncode == 0 and out.stdout.strip() == "ok", out.stderr[-3000:]
