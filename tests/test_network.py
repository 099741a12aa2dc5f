"""Networks trained by all tasks: their gradients, their independence of the partitions, and what they learn."""

import numpy as np
import pyarrow as pa

from foldwise.plans import network
from foldwise.plans import training as tr


def test_gradients_match_differences():
    draw, shape = np.random.default_rng(2), network.Shape(4, (3, 2))
    flat, x, y = draw.normal(size=4 * 5 + 5 + 5 + 2), draw.normal(size=(7, 4)), draw.normal(size=7)
    loss = lambda w: ((shape.predict(w, x) - y[:, None]) ** 2).sum() / 2
    steps = np.eye(len(flat)) * 1e-5
    assert np.allclose(shape.gradient(flat, x, y), [(loss(flat + s) - loss(flat - s)) / 2e-5 for s in steps], atol=1e-6)


def test_nested_cross_validation_on_stored_materials(spark, small_dir, scratch):
    scores = network.train_nested_cv_network(spark, small_dir, steps=5, out_dir=scratch).toPandas()
    n = tr.material_rows(spark, small_dir).where("split = 'train' and label is not null").count()
    assert sorted(scores["cv_fold"]) == list(range(1, 11)) and scores["n_valid"].sum() == n
    assert (scores["n_train"] + scores["n_valid"] == n).all() and scores["n_valid"].max() - scores["n_valid"].min() <= 1 and (scores["r2"] <= 1).all()
    assert spark.read.parquet(f"{scratch}/run_metrics").count() == 12


def test_rows_are_taken_in_small_pieces():
    batch = pa.record_batch([pa.array([1] * 1000), pa.array([[0.5, 1.0]] * 1000), pa.array([2.0] * 1000)], names=["cv_fold", "x", "label"])
    pieces = list(network._batches(iter([batch]), 2))
    assert max(len(x) for _, x, _ in pieces) == network.PIECE and sum(len(x) for _, x, _ in pieces) == 1000
