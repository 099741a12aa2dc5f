"""Learning building blocks: stopping rule, search draws, saved ensembles, bagging and CV laws."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldwise.functions.columns import r2_aggregates, r2_from_aggregates
from foldwise.functions.ordering import quantiles_within
from foldwise.plans import models as md
from foldwise.plans import training as tr


def test_r2_constant_label_rule(spark):
    exact = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "y double, p double")
    off = spark.createDataFrame([(2.0, 2.0), (2.0, 3.0)], "y double, p double")
    r2 = lambda df: df.agg(*r2_aggregates("y", "p")).select(r2_from_aggregates().alias("r2")).first()["r2"]
    assert r2(exact) == 1.0 and r2(off) == 0.0


def _planted(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 10, n)
    cat = rng.choice(["a", "b", " c"], n)
    y = 3 * x + np.where(cat == "a", 5.0, 0.0) + rng.normal(0, 0.5, n)
    pdf = pd.DataFrame({"fold": 1, "row_index": np.arange(n), "x": x, "cat": cat, "label": y})
    pdf.loc[::17, "x"] = np.nan
    pdf.loc[::23, "cat"] = None
    return spark.createDataFrame(pdf)


def test_learner_beats_mean_and_ensemble_round_trips(spark, scratch):
    rows = _planted(spark)
    columns = tr._features_of(rows)
    forest = md.pipeline(columns, [md.base_regressor(1)]).fit(rows)
    boosted = md.pipeline(columns, [md.gbt({"learning_rate": 0.3, "max_depth": 3}, 10, 1)]).fit(rows)
    model = md.WeightedEnsemble([("forest", forest, 0.7), ("boosted", boosted, 0.3)], inputs=columns)
    scored = model.transform(rows)
    r2 = scored.agg(*r2_aggregates("label", "prediction")).select(r2_from_aggregates()).first()[0]
    assert r2 > 0.5
    model.save(spark, f"{scratch}/model")
    loaded = md.WeightedEnsemble.load(spark, f"{scratch}/model")
    assert loaded.weights == model.weights and list(loaded.inputs) == list(columns)
    again = loaded.transform(rows).select("row_index", F.col("prediction").alias("again"))
    both = scored.join(again, "row_index").toPandas()
    assert len(both) == 400 and (both["prediction"] == both["again"]).all()


def test_fitting_reads_the_training_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        read.add(1)
        return x

    rows = _planted(spark, n=200).withColumn("label", counted(F.col("label").cast("double")))
    md.pipeline(tr._features_of(rows), [md.base_regressor(1, num_trees=2)]).fit(rows)
    assert read.value == 200
    assert not rows.is_cached


def test_bagging_oob_laws(spark):
    rows = _planted(spark, n=300)
    _, prep, indexed, n = tr._prepared_rental_rows(rows)
    reps = [1, 2, 3, 4]
    learners, oob, counts = tr.bag(indexed, n, reps, 0.8, 11, parallelism=4, num_trees=3)
    assert len(learners) == 4
    draws = tr.replicate_draws(indexed, n, reps, 0.8, 11).toPandas()
    assert (draws.groupby("replicate")["multiplicity"].sum() == math.floor(n * 0.8)).all()
    o = oob.toPandas()
    ords = indexed.select("_ordinal", "fold", "row_index").toPandas()
    drawn = draws.merge(ords, on="_ordinal")[["replicate", "fold", "row_index"]]
    assert drawn.merge(o, on=["replicate", "fold", "row_index"]).empty
    curve = tr.running_oob_r2(oob, reps).toPandas().set_index("replicate")["oob_r2"]
    means = o.groupby(["fold", "row_index"]).agg(p=("prediction", "mean"), y=("label", "first"))
    want = 1 - ((means["y"] - means["p"]) ** 2).sum() / ((means["y"] - means["y"].mean()) ** 2).sum()
    assert abs(curve.loc[4] - want) < 1e-9


def test_cross_validation_predicts_every_row_once(spark):
    rows = _planted(spark, n=200)
    scores, oof = tr.cross_validate_rows(rows, {"learning_rate": 0.3, "max_depth": 3}, k=5, seed=1, rounds=5,
                                         parallelism=4)
    s = scores.toPandas()
    assert s["n_valid"].sum() == 200 and s["n_valid"].max() - s["n_valid"].min() <= 1
    o = oof.toPandas()
    assert len(o) == 200 and not o.duplicated(["fold", "row_index"]).any()
    assert (s["r2"] <= 1).all()


def test_learners_take_many_levels_and_drop_columns_without_two_values(spark):
    rows = spark.range(200).select(
        F.lit(1).alias("fold"), F.col("id").alias("row_index"), F.concat(F.lit("level "), F.col("id") % 40).alias("text"),
        F.lit(None).cast("double").alias("empty"), F.lit(7).alias("constant"), (F.col("id") % 40).cast("double").alias("label"))
    model = md.pipeline(tr._features_of(rows), [md.base_regressor(1)]).fit(rows)
    assert model.stages[-1].numFeatures == 1
    scored = md.predict(model, rows).agg(*r2_aggregates("label", "prediction")).select(r2_from_aggregates()).first()[0]
    assert scored > 0.8
    with pytest.raises(ValueError, match="two different values"):
        flat = rows.drop("text")
        md.pipeline(tr._features_of(flat), [md.base_regressor(1)]).fit(flat)


def test_saved_hours_do_not_follow_the_session_time_zone(spark):
    rows = spark.range(240).select(F.lit(1).alias("fold"), F.col("id").alias("row_index"),
                                   F.timestamp_seconds(F.col("id") * 3600).alias("at"), (F.col("id") % 24).cast("double").alias("label"))
    model = md.pipeline(tr._features_of(rows), [md.base_regressor(1)]).fit(rows)
    here = md.predict(model, rows).orderBy("row_index").toPandas()["prediction"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        there = md.predict(model, rows).orderBy("row_index").toPandas()["prediction"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (here == there).all()


def test_quantiles_equal_those_of_whole_groups(spark):
    draw = np.random.default_rng(9)
    rows = pd.DataFrame({"g": draw.integers(0, 3, 500), "x": draw.integers(0, 40, 500) / 7})
    got = {r["g"]: r for r in quantiles_within(spark.createDataFrame(rows), ["g"], "x", [0.01, 0.5, 0.99]).collect()}
    for g, own in rows.groupby("g"):
        assert got[g]["n"] == len(own) and np.allclose(got[g]["quantiles"], own["x"].quantile([0.01, 0.5, 0.99]))
