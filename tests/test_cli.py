"""The command-line entry writes what the library functions compute. It runs in its own
process, since it stops its session when done."""

import os
import subprocess
import sys

from outlierlab.plans.detect import detect_outliers, load_spec
from outlierlab.plans.transactions import transaction_quarantine
from outlierlab.sources.tables import read_table
from tests.compare import compare_rows, spark_rows

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-m", "outlierlab", *args], cwd=REPO, env=env, capture_output=True, text=True, timeout=600
    )
    assert done.returncode == 0, done.stderr[-2000:]
    return done.stdout


def test_score_spec_and_quarantine(spark, sf_small, tmp_path):
    scores, quarantine = str(tmp_path / "scores"), str(tmp_path / "quarantine")
    out = _run("score-spec", "--input", sf_small, "--spec", "txn_amount", "--output", scores)
    assert "pass the rules" in out
    _run("quarantine", "--input", sf_small, "--output", quarantine)

    spec = load_spec(spark, sf_small, "txn_amount")
    want = detect_outliers(read_table(spark, sf_small, spec.table_name), spec)
    got = spark.read.parquet(scores).select(*want.columns)
    assert compare_rows(spark_rows(got), spark_rows(want)) == []

    want_q = transaction_quarantine(spark, sf_small)
    got_q = spark.read.parquet(quarantine).select(*want_q.columns)
    assert compare_rows(spark_rows(got_q), spark_rows(want_q)) == []


def test_score_delimited_files(spark, sf_small, tmp_path):
    files, scores = str(tmp_path / "landed"), str(tmp_path / "file_scores")
    spec = load_spec(spark, sf_small, "txn_amount")
    table = read_table(spark, sf_small, spec.table_name)
    columns = [c.name for c in sorted(spec.columns, key=lambda c: c.position)]
    keep = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    table.select(*columns).write.csv(files, sep=spec.delimiter, header=True, **keep)
    _run("score-spec", "--input", sf_small, "--spec", "txn_amount", "--output", scores, "--files", files)
    want = detect_outliers(table, spec)
    assert compare_rows(spark_rows(spark.read.parquet(scores).select(*want.columns)), spark_rows(want)) == []
