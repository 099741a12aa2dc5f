"""Judging a regressor on unseen records: feature importance, and a benchmark over the stored datasets."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import nan_to_null, quoted, r2_aggregates, r2_from_aggregates
from foldwise.operators.sampling import clean_split, hashed_rank, house_records
from foldwise.plans import models as md
from foldwise.plans.tuning import r2_of
from foldwise.sources import tables as tb

#: Training records of one partition.
PART_RECORDS = 100_000
#: R² that each dataset's models should reach.
TARGETS = {"rental": 0.9457, "house": 0.9896, "material": 0.9311}


def fit_on_records(train: DataFrame, regressor) -> PipelineModel:
    """Fit feature preparation and regressor on distinct records with a ``label``.

    Learners draw their samples partition by partition. Records are therefore dealt
    to partitions and ordered by their content, so that the same seed gives the same
    model however the input was laid out.
    """
    parts = math.ceil(train.count() / PART_RECORDS)
    names = [quoted(c) for c in train.columns]
    dealt = train.repartition(max(parts, 8), F.xxhash64(*names)).sortWithinPartitions(*names)
    features = md.feature_columns(train, ["label"])
    return md.pipeline(features, [regressor]).fit(dealt)


def shuffled_scores(model: PipelineModel, test: DataFrame, features: list[str], seed: int = 42) -> DataFrame:
    """R² of a model on ``test`` as it is (``r2``) and with one feature's values shuffled (``r2_shuffled``), per feature.

    All features are shuffled by one join: the records are put in a seeded random
    order, and each one takes the value of the next.
    """
    n = test.count()
    placed = hashed_rank(test, test.columns, seed, "shuffle")
    given = placed.select(F.pmod(F.col("_rank") - 1, F.lit(n)).alias("_rank"), *[quoted(c).alias(f"_new_{c}") for c in features])
    scored = md.predict(model, placed, "_plain").join(given, on="_rank")
    changed = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), *[
        quoted(f"_new_{c}" if c == f else c).alias(c) for c in features]) for f in features])).alias("_row")
    rows = scored.select("label", "_plain", changed).select("label", "_plain", "_row.*")
    # Both sums of a group meet its rows in the same order, so equal predictions have equal scores.
    scores = md.predict(model, rows, "_shuffled").groupBy("feature").agg(
        *r2_aggregates("label", "_plain", "plain"), *r2_aggregates("label", "_shuffled", "shuffled"))
    return scores.select("feature", F.col("plainn").alias("n_rows"), r2_from_aggregates("plain").alias("r2"),
                         r2_from_aggregates("shuffled").alias("r2_shuffled"))


def feature_importance(spark: SparkSession, tables_dir: str, regressor=None, seed: int = 42) -> DataFrame:
    """How far a regressor's R² on unseen house listings falls when one feature's values are shuffled."""
    records = clean_split(house_records(spark, tables_dir), seed=seed).withColumnRenamed(tb.HOUSE_LABEL, "label")
    train, test = (records.filter(F.col("split") == s).drop("split") for s in ("train", "test"))
    model = fit_on_records(train, regressor or md.base_regressor(seed))
    scores = shuffled_scores(model, test, tb.HOUSE_FEATURES, seed).collect()  # one row per feature
    r2 = scores[0]["r2"]
    return spark.createDataFrame(
        [(s["feature"], s["n_rows"], r2, r2 - (s["r2"] - s["r2_shuffled"]), s["r2"] - s["r2_shuffled"]) for s in scores],
        "feature string, n_rows bigint, r2 double, r2_shuffled double, importance double")


def dataset_records(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Features and ``label`` of each stored dataset: folds 1 to 10, both splits, labelled rows."""
    # Positions delivered twice give equal records, which are dropped with the others.
    rental = tb.read_table(spark, tables_dir, "rental_features").filter(F.col("fold").between(1, 10)) \
        .join(tb.rental_labels(spark, tables_dir), on=tb.POSITION).select(*tb.RENTAL_FEATURES, F.col("count").cast("double").alias("label"))
    material = tb.material_samples(spark, tables_dir).filter(F.col("fold").between(1, 10)).select(
        *tb.MATERIAL_FEATURES, F.col(tb.MATERIAL_LABEL).cast("double").alias("label"))
    records = {"rental": rental, "house": house_records(spark, tables_dir).withColumnRenamed(tb.HOUSE_LABEL, "label"),
               "material": material}
    return {name: rows.filter(nan_to_null("label").isNotNull()) for name, rows in records.items()}


def benchmark_datasets(spark: SparkSession, tables_dir: str, regressor=None, seed: int = 42) -> DataFrame:
    """R² of a regressor on unseen records of each stored dataset, beside the R² that its models should reach.

    Folds are pooled and repeated records dropped before the split, so no test record was trained on.
    """
    results = []
    for name, rows in dataset_records(spark, tables_dir).items():
        records = clean_split(rows, seed=seed)
        train, test = (records.filter(F.col("split") == s).drop("split") for s in ("train", "test"))
        n_test, r2 = r2_of(md.predict(fit_on_records(train, regressor or md.base_regressor(seed)), test))
        results.append((name, train.count(), n_test, r2, TARGETS[name]))
    return spark.createDataFrame(results, "dataset string, n_train bigint, n_test bigint, r2 double, target_r2 double")
