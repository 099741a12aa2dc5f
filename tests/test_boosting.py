"""Boosting from sums: against boosting row by row, its searches, and its saved models."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from foldwise.plans import training as tr


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows whose label depends on two of three features together."""
    draw = np.random.default_rng(5)
    x = draw.uniform(0, 1, (600, 3)).round(2)
    y = np.where(x[:, 0] > 0.5, 4 * x[:, 1], -x[:, 1]) + draw.normal(0, 0.1, 600)
    flat = [(i, a.tolist(), float(b), i % 5 + 1) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(flat, "id long, x array<double>, label double, cv_fold int") \
        .withColumn("features", array_to_vector("x")).withColumn("grp", F.when(F.col("id") % 4 == 0, 1).otherwise(0).cast("long")).persist()


def test_loss_curve_of_stored_rows(spark, small_dir):
    curve = tr.early_stopped_boosting(spark, small_dir).toPandas().sort_values("round")
    best = curve[curve["is_best"]]
    assert list(curve["round"]) == list(range(1, len(curve) + 1)) and len(best) == 1
    assert best["valid_l2"].item() == curve["valid_l2"].min() and len(curve) == min(best["round"].item() + 100, 1000)
