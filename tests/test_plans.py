"""Plan checks: built-in expressions only, pruned scans, no whole-table window."""

import pytest

from foldwise.operators import features, metrics, sampling

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [metrics.r2_score, metrics.oob_curve, features.engineer_features,
                                   features.one_hot_encode, features.fill_forward_backward_query,
                                   sampling.dedupe_rows, sampling.fold_leakage_report])
def test_no_python_and_no_single_partition_window(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(metrics.r2_score(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "model_predictions" in line]
    assert scans and all("model_uri" not in s and "scored_at" not in s for s in scans)
