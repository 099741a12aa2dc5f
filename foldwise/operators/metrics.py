"""Scores of stored member predictions against the stored labels.

A pair is one member's prediction of one position joined to that position's
label on ``(fold, split, row_index)``: a shuffle join on a unique key, so no
key is hot even when one station or one member dominates. Every score is a
grouped aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import r2_aggregates, r2_from_aggregates, valid_number
from foldwise.functions.ordering import rank_within
from foldwise.sources import tables as tb


def prediction_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid predictions (not null, not NaN) paired with their label; unlabelled positions left out."""
    preds = tb.model_predictions(spark, tables_dir).filter(valid_number("prediction"))
    labels = tb.rental_labels(spark, tables_dir)
    return preds.join(labels, on=tb.POSITION, how="inner")


def r2_frame(pairs: DataFrame, group_cols: list[str], y: str = "count", p: str = "prediction") -> DataFrame:
    """``n`` and ``r2`` per group; a constant label scores 1 if every prediction is exact, else 0."""
    agg = pairs.groupBy(*group_cols).agg(*r2_aggregates(y, p))
    return agg.select(*group_cols, "n", r2_from_aggregates().alias("r2"))


def r2_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R² of every stored member's predictions against the rental labels, per run and member."""
    return r2_frame(prediction_pairs(spark, tables_dir), ["run_id", "member"])


R2_SCORE_SQL = """
WITH p AS (SELECT DISTINCT run_id, member, fold, split, row_index, prediction FROM model_predictions
           WHERE prediction IS NOT NULL AND NOT (prediction::VARCHAR = 'nan')),
     j AS (SELECT p.run_id, p.member, p.prediction, t.count::DOUBLE AS y
           FROM p JOIN rental_targets t USING (fold, split, row_index)
           WHERE t.count IS NOT NULL)
SELECT run_id, member, count(*) AS n,
       CASE WHEN min(y) = max(y) THEN CASE WHEN sum((y - prediction) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - prediction) ^ 2) / (var_pop(y) * count(*)) END AS r2
FROM j GROUP BY run_id, member
"""


def rmse_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared and root mean squared error per run and member."""
    pairs = prediction_pairs(spark, tables_dir)
    err = F.col("count") - F.col("prediction")
    agg = pairs.groupBy("run_id", "member").agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"))
    return agg.withColumn("rmse", F.sqrt("mse"))


RMSE_SCORE_SQL = """
WITH p AS (SELECT DISTINCT run_id, member, fold, split, row_index, prediction FROM model_predictions
           WHERE prediction IS NOT NULL AND NOT (prediction::VARCHAR = 'nan')),
     j AS (SELECT p.run_id, p.member, p.prediction, t.count::DOUBLE AS y
           FROM p JOIN rental_targets t USING (fold, split, row_index)
           WHERE t.count IS NOT NULL)
SELECT run_id, member, count(*) AS n, avg((y - prediction) ^ 2) AS mse, sqrt(avg((y - prediction) ^ 2)) AS rmse
FROM j GROUP BY run_id, member
"""


def r2_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R² per run, member and station; the hot station is one group, combined map-side."""
    stations = tb.read_table(spark, tables_dir, "rental_features").select(*tb.POSITION, "station_id") \
        .dropDuplicates(tb.POSITION)
    pairs = prediction_pairs(spark, tables_dir).join(stations, on=tb.POSITION, how="inner")
    return r2_frame(pairs, ["run_id", "member", "station_id"])


R2_BY_STATION_SQL = """
WITH p AS (SELECT DISTINCT run_id, member, fold, split, row_index, prediction FROM model_predictions
           WHERE prediction IS NOT NULL AND NOT (prediction::VARCHAR = 'nan')),
     s AS (SELECT DISTINCT fold, split, row_index, station_id FROM rental_features),
     j AS (SELECT p.run_id, p.member, s.station_id, p.prediction, t.count::DOUBLE AS y
           FROM p JOIN rental_targets t USING (fold, split, row_index) JOIN s USING (fold, split, row_index)
           WHERE t.count IS NOT NULL)
SELECT run_id, member, station_id, count(*) AS n,
       CASE WHEN min(y) = max(y) THEN CASE WHEN sum((y - prediction) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - prediction) ^ 2) / (var_pop(y) * count(*)) END AS r2
FROM j GROUP BY run_id, member, station_id
"""


def residual_histogram(spark: SparkSession, tables_dir: str, width: float = 10.0) -> DataFrame:
    """Counts of prediction errors per run and member in fixed-width buckets."""
    pairs = prediction_pairs(spark, tables_dir)
    bucket = (F.floor((F.col("prediction") - F.col("count")) / F.lit(width)) * F.lit(width)).cast("double")
    return pairs.groupBy("run_id", "member", bucket.alias("bucket_low")).agg(F.count(F.lit(1)).alias("n"))


RESIDUAL_HISTOGRAM_SQL = """
WITH p AS (SELECT DISTINCT run_id, member, fold, split, row_index, prediction FROM model_predictions
           WHERE prediction IS NOT NULL AND NOT (prediction::VARCHAR = 'nan'))
SELECT p.run_id, p.member, (floor((p.prediction - t.count) / 10) * 10)::DOUBLE AS bucket_low, count(*) AS n
FROM p JOIN rental_targets t USING (fold, split, row_index)
WHERE t.count IS NOT NULL GROUP BY ALL
"""


def _bagging_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = tb.model_predictions(spark, tables_dir).filter(
        (F.col("family") == "bagging") & valid_number("prediction"))
    return preds.groupBy("run_id", *tb.POSITION).agg(
        F.avg("prediction").alias("prediction"), F.count(F.lit(1)).alias("n_members"))


def out_of_bag_scores(means: DataFrame) -> DataFrame:
    """Score per run, from each position's mean out-of-bag ``prediction``, its ``n_members`` and its ``count``."""
    agg = means.groupBy("run_id").agg(*r2_aggregates("count", "prediction"),
                                      F.avg("n_members").alias("mean_members"))
    return agg.select("run_id", F.col("n").alias("n_rows"), "mean_members", r2_from_aggregates().alias("r2"))


def oob_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-bag R² per run: each position's mean out-of-bag prediction against its label."""
    labels = tb.rental_labels(spark, tables_dir)
    return out_of_bag_scores(_bagging_means(spark, tables_dir).join(labels, on=tb.POSITION))


OOB_SCORE_SQL = """
WITH p AS (SELECT DISTINCT run_id, member, fold, split, row_index, prediction FROM model_predictions
           WHERE family = 'bagging' AND prediction IS NOT NULL AND NOT (prediction::VARCHAR = 'nan')),
     m AS (SELECT run_id, fold, split, row_index, avg(prediction) AS prediction, count(*) AS k
           FROM p GROUP BY ALL),
     j AS (SELECT m.run_id, m.k, m.prediction, t.count::DOUBLE AS y FROM m JOIN rental_targets t USING (fold, split, row_index)
           WHERE t.count IS NOT NULL)
SELECT run_id, count(*) AS n_rows, avg(k) AS mean_members,
       CASE WHEN min(y) = max(y) THEN CASE WHEN sum((y - prediction) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - prediction) ^ 2) / (var_pop(y) * count(*)) END AS r2
FROM j GROUP BY run_id
"""


def oob_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and replicate r, the out-of-bag R² of running means over replicates up to r.

    Each position carries its own (at most one per replicate) predictions as
    a short array; the run's replicate list is joined on the run id, and the
    running mean at every replicate comes from array functions. The grid is
    positions × replicates, bounded by the replicate count.
    """
    preds = tb.model_predictions(spark, tables_dir).filter(
        (F.col("family") == "bagging") & valid_number("prediction"))
    labels = tb.rental_labels(spark, tables_dir)
    per_pos = (preds.groupBy("run_id", *tb.POSITION)
               .agg(F.collect_list(F.struct("replicate", "prediction")).alias("_preds"))
               .join(labels, on=tb.POSITION, how="inner"))
    reps = preds.select("run_id", "replicate").distinct().groupBy("run_id").agg(
        F.collect_set("replicate").alias("_reps"))
    grid = per_pos.join(reps, on="run_id", how="inner").select(
        "run_id", "count", "_preds", F.explode("_reps").alias("replicate"))
    upto = F.filter("_preds", lambda x: x["replicate"] <= F.col("replicate"))
    total = F.aggregate(upto, F.lit(0.0), lambda acc, x: acc + x["prediction"])
    scored = (grid.withColumn("_k", F.size(upto)).filter(F.col("_k") > 0)
              .withColumn("mean_pred", total / F.col("_k")))
    agg = scored.groupBy("run_id", "replicate").agg(*r2_aggregates("count", "mean_pred"))
    return agg.select("run_id", "replicate", F.col("n").alias("n_rows"), r2_from_aggregates().alias("r2"))


OOB_CURVE_SQL = """
WITH p AS (SELECT DISTINCT run_id, member, replicate, fold, split, row_index, prediction FROM model_predictions
           WHERE family = 'bagging' AND prediction IS NOT NULL AND NOT (prediction::VARCHAR = 'nan')),
     r AS (SELECT DISTINCT run_id, replicate FROM p),
     g AS (SELECT r.run_id, r.replicate, p.fold, p.split, p.row_index, avg(p.prediction) AS prediction
           FROM r JOIN p ON p.run_id = r.run_id AND p.replicate <= r.replicate GROUP BY ALL),
     j AS (SELECT g.run_id, g.replicate, g.prediction, t.count::DOUBLE AS y
           FROM g JOIN rental_targets t USING (fold, split, row_index)
           WHERE t.count IS NOT NULL)
SELECT run_id, replicate, count(*) AS n_rows,
       CASE WHEN min(y) = max(y) THEN CASE WHEN sum((y - prediction) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - prediction) ^ 2) / (var_pop(y) * count(*)) END AS r2
FROM j GROUP BY run_id, replicate
"""


def _test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.model_predictions(spark, tables_dir).filter(F.col("split") == "test")


def _member_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test predictions fully outer-joined with the truth of the folds each member predicted.

    The truth of a fold is copied once per member that predicted that fold
    (an equi-join with the small member-fold table), so every member meets
    the whole truth of its folds, matched or not. ``_p`` and ``_t`` mark
    which sides a row has.
    """
    preds = (_test_predictions(spark, tables_dir)
             .select("run_id", "member", "fold", "row_index", "prediction").withColumn("_p", F.lit(True)))
    member_folds = preds.select("run_id", "member", "fold").distinct()
    truth = tb.rental_targets(spark, tables_dir).filter(F.col("split") == "test").select(
        "fold", "row_index", F.col("count").alias("label"), F.lit(True).alias("_t"))
    member_truth = truth.join(member_folds, on="fold", how="inner")
    return preds.join(member_truth, on=["run_id", "member", "fold", "row_index"], how="full")


def pair_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test-split member's predictions paired with its folds' truth by position, unmatched kept."""
    return _member_truth(spark, tables_dir).select("run_id", "member", "fold", "row_index", "prediction", "label")


PAIR_PREDICTIONS_SQL = """
WITH p AS (SELECT DISTINCT run_id, member, fold, row_index, prediction FROM model_predictions WHERE split = 'test'),
     mf AS (SELECT DISTINCT run_id, member, fold FROM p),
     t AS (SELECT mf.run_id, mf.member, t.fold, t.row_index, t.count AS label
           FROM rental_targets t JOIN mf ON t.fold = mf.fold WHERE t.split = 'test')
SELECT coalesce(p.run_id, t.run_id) AS run_id, coalesce(p.member, t.member) AS member,
       coalesce(p.fold, t.fold) AS fold, coalesce(p.row_index, t.row_index) AS row_index,
       p.prediction, t.label
FROM p FULL JOIN t ON p.run_id = t.run_id AND p.member = t.member AND p.fold = t.fold AND p.row_index = t.row_index
"""


def evaluate_prediction_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test-split member: predicted and true row counts, a status, and R² when the sets match."""
    flagged = _member_truth(spark, tables_dir)
    y = F.col("label").cast("double")
    agg = flagged.groupBy("run_id", "member").agg(
        F.count("_p").alias("n_pred"), F.count("_t").alias("n_truth"),
        F.count_if(F.col("_p").isNull() | F.col("_t").isNull()).alias("_unmatched"),
        F.count_if(F.col("_p").isNotNull() & ~valid_number("prediction")).alias("_invalid"),
        *r2_aggregates(y, "prediction"))
    status = (F.when(F.col("_unmatched") > 0, "mismatch").when(F.col("_invalid") > 0, "invalid").otherwise("ok"))
    return agg.select("run_id", "member", "n_pred", "n_truth", status.alias("status"),
                      F.when(status == "ok", r2_from_aggregates()).alias("r2"))


EVALUATE_PREDICTION_FILE_SQL = """
WITH p AS (SELECT DISTINCT run_id, member, fold, row_index, prediction FROM model_predictions WHERE split = 'test'),
     mf AS (SELECT DISTINCT run_id, member, fold FROM p),
     t AS (SELECT mf.run_id, mf.member, t.fold, t.row_index, t.count::DOUBLE AS y
           FROM rental_targets t JOIN mf ON t.fold = mf.fold WHERE t.split = 'test'),
     j AS (SELECT coalesce(p.run_id, t.run_id) AS run_id, coalesce(p.member, t.member) AS member,
                  p.row_index AS pr, t.row_index AS tr, p.prediction, t.y
           FROM p FULL JOIN t ON p.run_id = t.run_id AND p.member = t.member AND p.fold = t.fold
                              AND p.row_index = t.row_index),
     a AS (SELECT run_id, member, count(pr) AS n_pred, count(tr) AS n_truth,
                  count(*) FILTER (WHERE pr IS NULL OR tr IS NULL) AS unmatched,
                  count(*) FILTER (WHERE pr IS NOT NULL AND (prediction IS NULL OR (prediction::VARCHAR = 'nan'))) AS invalid,
                  sum((y - prediction) ^ 2) AS sse, var_pop(y) * count(*) AS sst, min(y) AS ymin, max(y) AS ymax
           FROM j GROUP BY run_id, member)
SELECT run_id, member, n_pred, n_truth,
       CASE WHEN unmatched > 0 THEN 'mismatch' WHEN invalid > 0 THEN 'invalid' ELSE 'ok' END AS status,
       CASE WHEN unmatched > 0 OR invalid > 0 THEN NULL
            WHEN ymin = ymax THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sse / sst END AS r2
FROM a
"""


def prediction_sample(spark: SparkSession, tables_dir: str, every: int = 100) -> DataFrame:
    """Every ``every``-th test position of each run, numbered in (fold, row_index) order, all members."""
    preds = _test_predictions(spark, tables_dir)
    positions = preds.select("run_id", "fold", "row_index").distinct()
    numbered = rank_within(positions, ["run_id"], [F.col("fold"), F.col("row_index")], rank_col="ordinal")
    kept = numbered.filter(F.pmod(F.col("ordinal"), F.lit(every)) == 0)
    return preds.join(kept, on=["run_id", "fold", "row_index"], how="inner").select(
        "run_id", "ordinal", "fold", "row_index", "member", "prediction")


PREDICTION_SAMPLE_SQL = """
WITH p AS (SELECT DISTINCT run_id, member, fold, row_index, prediction FROM model_predictions WHERE split = 'test'),
     o AS (SELECT run_id, fold, row_index, row_number() OVER (PARTITION BY run_id ORDER BY fold, row_index) - 1 AS ordinal
           FROM (SELECT DISTINCT run_id, fold, row_index FROM p))
SELECT p.run_id, o.ordinal, p.fold, p.row_index, p.member, p.prediction
FROM p JOIN o USING (run_id, fold, row_index) WHERE o.ordinal % 100 = 0
"""
