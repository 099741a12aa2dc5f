"""Errors the jobs must raise, and reruns that must not add rows."""

import pytest
from pyspark.sql import functions as F
from foldwise.sources import fold_store, sinks
from foldwise.sources import tables as tb


def test_unknown_fold_is_an_error(spark, small_dir):
    with pytest.raises(fold_store.UnknownFold):
        fold_store.select_fold_split(spark, small_dir, fold=99)
    with pytest.raises(fold_store.UnknownFold):
        fold_store.load_fold(spark, small_dir, fold=99)


def test_schema_check_names_the_problem(spark, scratch):
    spark.createDataFrame([(1, "train", 0, "x")], "fold int, split string, row_index long, count string") \
        .write.parquet(f"{scratch}/rental_targets.parquet")
    with pytest.raises(tb.SchemaMismatch, match="count is string"):
        tb.read_table(spark, scratch, "rental_targets")


def test_null_or_nan_prediction_fails_before_writing(spark):
    # made-up predictions: one member has a NaN
    df = spark.createDataFrame([(1, 0.5), (2, float("nan"))], "row_index long, y_pred double")
    with pytest.raises(ValueError, match="null or NaN"):
        sinks.require_valid(df, "y_pred", "test prediction")
    rejected = sinks.member_rejections(
        df.withColumn("run_id", F.lit("r")).withColumn("member", F.lit("m")).withColumnRenamed("y_pred", "prediction"))
    assert rejected.first()["n_nan"] == 1


def test_lost_labels_are_quarantined(spark, odd_dir):
    kept, lost = fold_store.load_fold_parts(spark, odd_dir, 1)
    feats = tb.rental_features(spark, odd_dir).filter("fold = 1").count()
    assert kept.count() + lost.count() == feats
    labels = tb.rental_targets(spark, odd_dir).filter("fold = 1").select("fold", "split", "row_index")
    assert lost.join(labels, on=tb.POSITION, how="inner").count() == 0
    train_kept = kept.filter(F.col("split") == "train").select(*tb.POSITION)
    assert train_kept.join(labels, on=tb.POSITION, how="left_anti").count() == 0


def test_only_decimal_text_is_a_number(spark, small_dir, monkeypatch):
    from foldwise.operators import features
    from foldwise.sources import tables as tb
    # Made-up values in one text column; casts alone would take the last four as numbers.
    values = ["4", " 3 ", "-1.5e1", "x", "4d", "1f", "NaN", "Infinity"]
    rows = tb.rental_features(spark, small_dir).limit(1)
    made_up = spark.createDataFrame([(v,) for v in values], "made_up string")
    first = tb.RENTAL_TEXT[0]
    table = made_up.join(rows.drop(first), how="cross").withColumnRenamed("made_up", first)
    monkeypatch.setattr(tb, "rental_features", lambda *_: table)
    got = [r[first] for r in features.coerce_numeric(spark, small_dir).collect()]
    assert sorted(x for x in got if x is not None) == [-15.0, 3.0, 4.0] and got.count(None) == 5
