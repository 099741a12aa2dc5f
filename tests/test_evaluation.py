"""Scores on unseen records: importance of features, and records that never sit in both parts."""

import math

from foldwise.operators.sampling import clean_split, rebuild_clean_fold
from foldwise.plans import evaluation as ev
from foldwise.plans import models as md


def test_importance_finds_the_feature_that_matters(spark):
    # Made-up records: the label follows x, y is noise, k never changes.
    rows = spark.range(600).selectExpr("id % 97 AS x", "hash(id) % 50 AS y", "CAST(NULL AS STRING) AS k",
                                       "CAST(id % 97 * 3 + id % 2 AS DOUBLE) AS label")
    results = []
    for laid_out in (rows.repartition(7), rows.coalesce(1)):
        parts = clean_split(laid_out, (1, 5))
        train, test = (parts.where(f"split = '{s}'").drop("split") for s in ("train", "test"))
        model = ev.fit_on_records(train, md.base_regressor(1, num_trees=5))
        results.append({r.feature: r for r in ev.shuffled_scores(model, test, ["x", "y", "k"]).collect()})
    first, second = results
    assert first["x"].r2 > 0.9 and first["x"].r2_shuffled < 0.5
    assert first["k"].r2 == first["k"].r2_shuffled
    for f in first:
        assert abs(first[f].r2_shuffled - second[f].r2_shuffled) < 1e-9


def test_clean_fold_holds_each_record_once(spark, odd_dir, scratch):
    rows = rebuild_clean_fold(spark, odd_dir, out_dir=f"{scratch}/fold")
    n = rows.count()
    assert rows.drop("split").distinct().count() == n
    assert rows.where("split = 'test'").count() == math.ceil(n * 1378 / 13776)


def test_benchmark_pools_and_splits_records(spark, odd_dir):
    got = {r.dataset: r for r in ev.benchmark_datasets(spark, odd_dir, md.base_regressor(num_trees=3, max_depth=5)).collect()}
    assert set(got) == {"rental", "house", "material"}
    for name, rows in ev.dataset_records(spark, odd_dir).items():
        n = rows.distinct().count()
        assert (got[name].n_test, got[name].n_train + got[name].n_test) == (math.ceil(n * 1378 / 13776), n)
        assert 0.3 < got[name].r2 <= 1
