"""Stacking: a ridge model per run that learns how to combine its members' predictions.

Tasks add up the products of the members' predictions over their own rows, and
Spark adds up these sums, so only a members × members table per run is ever solved
in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.session import work_path
from foldwise.sources import tables as tb

ALPHA = 1.0


def complete_positions(preds: DataFrame) -> DataFrame:
    """``members``, ``base`` and ``predictions`` per run and test position that every member of the run predicts.

    The arrays follow the members' names; ``base`` is each member's smallest prediction.
    """
    finite = preds.filter((F.col("split") == "test") & (F.abs("prediction") < float("inf")))
    by_name = lambda value: F.array_sort(F.collect_list(F.struct("member", value)))
    runs = (finite.groupBy("run_id", "member").agg(F.min("prediction").alias("base"))
            .groupBy("run_id").agg(by_name("base").alias("_all")))
    positions = finite.groupBy("run_id", "fold", "row_index").agg(by_name("prediction").alias("_here"))
    return (positions.join(runs, on="run_id").where(F.size("_here") == F.size("_all"))
            .select("run_id", "fold", "row_index", F.col("_all.member").alias("members"),
                    F.col("_all.base").alias("base"), F.col("_here.prediction").alias("predictions")))


def _products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per run, the summed products of (1, predictions, label), one row per matrix row."""
    sums = {}
    for rows in batches:
        for run, group in rows.groupby("run_id"):
            x = np.column_stack([np.ones(len(group)), np.stack(group["shifted"]), group["count"]])
            sums[run] = sums.get(run, 0) + x.T @ x
    for run, table in sums.items():
        yield pd.DataFrame({"run_id": run, "i": range(len(table)), "products": list(table)})


def _ridge(alpha: float):
    def solve(cells: pd.DataFrame) -> pd.DataFrame:
        size = int(cells["i"].max()) + 1
        table = np.zeros((size, size))
        table[cells["i"], cells["j"]] = cells["total"]
        n, mean = table[0, 0], table[0] / table[0, 0]
        spread = table - n * np.outer(mean, mean)
        inner = slice(1, size - 1)
        weights = np.linalg.solve(spread[inner, inner] + alpha * np.eye(size - 2), spread[inner, -1])
        return pd.DataFrame({"run_id": cells["run_id"].iloc[:1], "weights": [weights],
                             "shifted_intercept": mean[-1] - mean[inner] @ weights, "n_rows": int(n)})
    return solve


def fit_stacking(positions: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Ridge weights and intercept per run, from complete positions with a ``count``; the intercept is not penalised.

    Runs without a labelled position have no row.
    """
    labelled = positions.where(F.col("count").isNotNull())
    # Sums of squares lose fewer digits when each prediction is counted from its member's base.
    shifted = F.zip_with("predictions", "base", lambda p, b: p - b).alias("shifted")
    products = labelled.select("run_id", shifted, F.col("count").cast("double")).mapInPandas(
        _products, "run_id string, i int, products array<double>")
    cells = (products.select("run_id", "i", F.posexplode("products").alias("j", "product"))
             .groupBy("run_id", "i", "j").agg(F.sum("product").alias("total")))
    fitted = cells.groupBy("run_id").applyInPandas(
        _ridge(alpha), "run_id string, weights array<double>, shifted_intercept double, n_rows bigint")
    members = labelled.groupBy("run_id").agg(F.first("members").alias("members"), F.first("base").alias("base"))
    back = F.aggregate(F.zip_with("weights", "base", lambda w, b: w * b), F.lit(0.0), lambda s, x: s + x)
    return fitted.join(members, on="run_id").select(
        "run_id", "members", "weights", (F.col("shifted_intercept") - back).alias("intercept"), "n_rows")


def train_stacking_model(spark: SparkSession, tables_dir: str, alpha: float = ALPHA,
                         out_dir: str | None = None) -> DataFrame:
    """Per run, ridge weights of its members, fitted on their test predictions against the labels.

    ``out_dir`` receives the models (``model``) and their predictions for every test
    position that all members of the run predict (``predictions``).
    """
    out_dir = out_dir or work_path(spark, "stacking")
    labels = tb.rental_targets(spark, tables_dir).filter(F.col("split") == "test").select("fold", "row_index", "count")
    complete_positions(tb.model_predictions(spark, tables_dir)).join(
        labels, on=["fold", "row_index"], how="left").write.parquet(f"{out_dir}/positions")
    positions = spark.read.parquet(f"{out_dir}/positions")
    fit_stacking(positions, alpha).write.parquet(f"{out_dir}/model")
    model = spark.read.parquet(f"{out_dir}/model")
    terms = F.zip_with("weights", "predictions", lambda w, p: w * p)
    positions.select("run_id", "fold", "row_index", "predictions").join(model, on="run_id").select(
        "run_id", "fold", "row_index", F.aggregate(terms, F.col("intercept"), lambda s, x: s + x).alias("prediction")
    ).write.parquet(f"{out_dir}/predictions")
    return model.select("run_id", F.explode(F.arrays_zip("members", "weights")).alias("_m"), "intercept", "n_rows").select(
        "run_id", F.col("_m.members").alias("member"), F.col("_m.weights").alias("weight"), "intercept", "n_rows")
