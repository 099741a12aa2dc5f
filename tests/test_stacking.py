"""Stacked members: weights against the closed form, and the laws of a ridge model."""

import numpy as np
import pytest

from foldwise.plans.stacking import train_stacking_model


@pytest.fixture()
def store(spark, scratch):
    """Made-up predictions of four members: the second repeats the first, the third never changes."""
    rng = np.random.default_rng(3)
    count = rng.integers(0, 300, 60)
    noisy = count + rng.normal(0, 20, 60)
    members = {"a": noisy, "b": noisy, "c": np.full(60, 0.1), "d": count * 0.5 + rng.normal(0, 5, 60)}
    rows = [("r", "trees", m, None, 1 + i % 2, "test", i, float(p)) for m, ps in members.items() for i, p in enumerate(ps)]
    rows += rows[:7]  # delivered twice
    rows[5] = rows[5][:-1] + (float("nan"),)
    rows = [r for r in rows if (r[2], r[6]) != ("a", 5)] + [rows[5]]
    rows += [("unlabelled", "trees", "a", None, 9, "test", 1, 4.0)]
    spark.createDataFrame(rows, "run_id string, family string, member string, replicate int, fold int, split string, "
                                "row_index long, prediction double").write.parquet(f"{scratch}/model_predictions.parquet")
    labels = [(1 + i % 2, "test", i, int(c)) for i, c in enumerate(count) if i >= 3]
    spark.createDataFrame(labels, "fold int, split string, row_index long, count long") \
        .write.parquet(f"{scratch}/rental_targets.parquet")
    used = [i for i in range(3, 60) if i != 5]
    return scratch, np.column_stack(list(members.values())), count, used


def test_weights_match_the_closed_form(spark, store):
    folder, x, y, used = store
    got = {r.member: r for r in train_stacking_model(spark, folder, out_dir=f"{folder}/out").collect()}
    centred, target = x[used] - x[used].mean(0), y[used] - y[used].mean()
    want = np.linalg.solve(centred.T @ centred + np.eye(4), centred.T @ target)
    assert [got[m].weight for m in "abcd"] == pytest.approx(want, abs=1e-9)
    assert got["a"].weight == pytest.approx(got["b"].weight) and got["c"].weight == pytest.approx(0, abs=1e-12)
    assert {r.n_rows for r in got.values()} == {len(used)} and {r.run_id for r in got.values()} == {"r"}
    scored = {r.row_index: r.prediction for r in spark.read.parquet(f"{folder}/out/predictions").collect()}
    assert sorted(scored) == [i for i in range(60) if i != 5]
    assert scored[0] == pytest.approx(got["a"].intercept + x[0] @ want)
