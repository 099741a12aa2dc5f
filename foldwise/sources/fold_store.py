"""Fold stores: listing, loading, selecting, stacking and writing folds.

Features and labels pair on the position key ``(fold, split, row_index)``
instead of on row order, so a split with lost label rows is detected instead
of silently shifting every later label by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.session import work_path
from foldwise.sources import tables as tb

DATASET_LABELS = {"house": tb.HOUSE_LABEL, "material": tb.MATERIAL_LABEL}


def fold_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored (dataset, fold, split) with its stored feature rows and label rows."""
    rf = (tb.read_table(spark, tables_dir, "rental_features").groupBy("fold", "split")
          .agg(F.count(F.lit(1)).alias("n_feature_rows")))
    rt = (tb.read_table(spark, tables_dir, "rental_targets").groupBy("fold", "split")
          .agg(F.count(F.lit(1)).alias("n_label_rows")))
    rental = (rf.join(rt, on=["fold", "split"], how="left")
              .select(F.lit("rental").alias("dataset"), "fold", "split", "n_feature_rows",
                      F.coalesce("n_label_rows", F.lit(0)).alias("n_label_rows")))
    parts = [rental]
    for dataset, name, label in (("house", "house_listings", tb.HOUSE_LABEL),
                                 ("material", "material_samples", tb.MATERIAL_LABEL)):
        parts.append(tb.read_table(spark, tables_dir, name).groupBy("fold", "split").agg(
            F.count(F.lit(1)).alias("n_feature_rows"), F.count(label).alias("n_label_rows"))
            .select(F.lit(dataset).alias("dataset"), "fold", "split", "n_feature_rows", "n_label_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FOLD_CATALOG_SQL = """
WITH rf AS (SELECT fold, split, count(*) AS n FROM rental_features GROUP BY fold, split),
     rt AS (SELECT fold, split, count(*) AS n FROM rental_targets GROUP BY fold, split)
SELECT 'rental' AS dataset, rf.fold, rf.split, rf.n AS n_feature_rows, coalesce(rt.n, 0) AS n_label_rows
FROM rf LEFT JOIN rt ON rf.fold = rt.fold AND rf.split = rt.split
UNION ALL
SELECT 'house', fold, split, count(*), count(total_brl) FROM house_listings GROUP BY fold, split
UNION ALL
SELECT 'material', fold, split, count(*), count(critical_temp) FROM material_samples GROUP BY fold, split
"""


class UnknownFold(ValueError):
    """A fold number that the store does not hold."""


def _require_rows(df: DataFrame, message: str) -> None:
    if df.limit(1).count() == 0:
        raise UnknownFold(message)


def load_fold_parts(spark: SparkSession, tables_dir: str, fold: int = 1,
                    tolerant: bool = False) -> tuple[DataFrame, DataFrame]:
    """One fold's labelled rows and its quarantined rows (feature rows whose label was lost).

    A split without any label rows (a withheld test split) keeps its rows with
    a null label. In a split that has labels, a feature row without its label
    is quarantined rather than paired with the wrong one.
    """
    raw = tb.read_table(spark, tables_dir, "rental_features", tolerant).filter(F.col("fold") == fold)
    _require_rows(raw.filter(F.col("split") == "train"), f"fold {fold} has no stored training rows")
    feats = tb.distinct_positions(raw)
    labels = (tb.read_table(spark, tables_dir, "rental_targets", tolerant)
              .filter(F.col("fold") == fold).withColumn("_labelled", F.lit(True)))
    labelled_splits = labels.select("split").distinct().withColumn("_split_has_labels", F.lit(True))
    joined = (feats.join(labels, on=tb.POSITION, how="left")
              .join(F.broadcast(labelled_splits), on="split", how="left"))
    lost = F.col("_labelled").isNull() & F.col("_split_has_labels").isNotNull()
    cols = tb.POSITION + tb.RENTAL_FEATURES + ["count"]
    return joined.filter(~lost).select(*cols), joined.filter(lost).select(*tb.POSITION)


def load_fold(spark: SparkSession, tables_dir: str, fold: int = 1) -> DataFrame:
    """One rental fold as one labelled table keyed by position."""
    return load_fold_parts(spark, tables_dir, fold)[0]


def load_fold_query(spark: SparkSession, tables_dir: str, fold: int = 1, quarantine_dir: str | None = None
                    ) -> DataFrame:
    """Fold ``fold`` as one labelled table; feature rows whose label was lost go to a quarantine table."""
    labelled, lost = load_fold_parts(spark, tables_dir, fold)
    lost.write.mode("errorifexists").parquet(quarantine_dir or work_path(spark, f"quarantine-fold-{fold}"))
    return labelled


LOAD_FOLD_SQL = """
WITH f AS (SELECT DISTINCT * FROM rental_features WHERE fold = 1),
     l AS (SELECT * FROM rental_targets WHERE fold = 1),
     ls AS (SELECT DISTINCT split FROM l)
SELECT f.fold, f.split, f.row_index, f.station_id, f.recorded_at, f.season, f.year, f.month, f.hour,
       f.holiday, f.workingday, f.weather, f.temp, f.feel_temp, f.humidity, f.windspeed, l.count
FROM f LEFT JOIN l ON f.split = l.split AND f.row_index = l.row_index
WHERE l.row_index IS NOT NULL OR f.split NOT IN (SELECT split FROM ls)
"""


def load_all_folds(spark: SparkSession, tables_dir: str, tolerant: bool = False) -> DataFrame:
    """Every rental fold at once, labelled where a label row exists."""
    feats = tb.rental_features(spark, tables_dir, tolerant)
    labels = tb.rental_targets(spark, tables_dir, tolerant)
    return feats.join(labels, on=tb.POSITION, how="left").select(
        *tb.POSITION, *tb.RENTAL_FEATURES, "count")


LOAD_ALL_FOLDS_SQL = """
SELECT f.fold, f.split, f.row_index, f.station_id, f.recorded_at, f.season, f.year, f.month, f.hour,
       f.holiday, f.workingday, f.weather, f.temp, f.feel_temp, f.humidity, f.windspeed, l.count
FROM (SELECT DISTINCT * FROM rental_features) f
LEFT JOIN rental_targets l ON f.fold = l.fold AND f.split = l.split AND f.row_index = l.row_index
"""


def select_fold_split(spark: SparkSession, tables_dir: str, fold: int = 1, split: str = "test") -> DataFrame:
    """One named fold's rows of one split of the house listings; an unknown fold is an error."""
    df = tb.house_listings(spark, tables_dir)
    _require_rows(df.filter(F.col("fold") == fold), f"fold {fold} is not stored")
    return df.filter((F.col("fold") == fold) & (F.col("split") == split))


def select_fold_split_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_fold_split(spark, tables_dir, 1, "test")


SELECT_FOLD_SPLIT_SQL = "SELECT * FROM house_listings WHERE fold = 1 AND split = 'test'"


def union_train_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All training rows of every house-listing fold, each stored copy kept."""
    df = tb.house_listings(spark, tables_dir).filter(F.col("split") == "train")
    return df.select("fold", "row_index", *tb.HOUSE_FEATURES, tb.HOUSE_LABEL)


UNION_TRAIN_FOLDS_SQL = """
SELECT fold, row_index, city, area, rooms, bathroom, parking_spaces, animal, furniture, hoa_brl,
       rent_amount_brl, property_tax_brl, fire_insurance_brl, total_brl
FROM house_listings WHERE split = 'train'
"""


def union_test_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All test rows of every rental fold with their label where one is stored."""
    feats = tb.rental_features(spark, tables_dir).filter(F.col("split") == "test")
    labels = tb.rental_targets(spark, tables_dir).filter(F.col("split") == "test")
    return (feats.join(labels, on=tb.POSITION, how="left")
            .select("fold", "row_index", *tb.RENTAL_FEATURES, "count"))


UNION_TEST_FOLDS_SQL = """
SELECT f.fold, f.row_index, f.station_id, f.recorded_at, f.season, f.year, f.month, f.hour,
       f.holiday, f.workingday, f.weather, f.temp, f.feel_temp, f.humidity, f.windspeed, l.count
FROM (SELECT DISTINCT * FROM rental_features WHERE split = 'test') f
LEFT JOIN rental_targets l ON l.split = 'test' AND f.fold = l.fold AND f.row_index = l.row_index
"""


def pair_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored file, how feature positions and label rows pair."""
    f = (tb.read_table(spark, tables_dir, "rental_features").select(*tb.POSITION).distinct()
         .withColumn("_f", F.lit(1)))
    t = tb.rental_targets(spark, tables_dir).select(*tb.POSITION).withColumn("_t", F.lit(1))
    j = f.join(t, on=tb.POSITION, how="full")
    agg = j.groupBy("fold", "split").agg(
        F.count("_f").alias("n_features"), F.count("_t").alias("n_labels"),
        F.count(F.col("_f") + F.col("_t")).alias("n_paired"))
    status = (F.when(F.col("n_labels") == 0, "no_labels")
              .when((F.col("n_features") == F.col("n_labels")) & (F.col("n_labels") == F.col("n_paired")), "ok")
              .otherwise("mismatch"))
    return agg.withColumn("status", status)


PAIR_LABELS_SQL = """
WITH f AS (SELECT DISTINCT fold, split, row_index FROM rental_features),
     j AS (SELECT coalesce(f.fold, t.fold) AS fold, coalesce(f.split, t.split) AS split,
                  f.row_index AS fr, t.row_index AS tr
           FROM f FULL JOIN rental_targets t
             ON f.fold = t.fold AND f.split = t.split AND f.row_index = t.row_index)
SELECT fold, split, count(fr) AS n_features, count(tr) AS n_labels, count(fr + tr) AS n_paired,
       CASE WHEN count(tr) = 0 THEN 'no_labels'
            WHEN count(fr) = count(tr) AND count(tr) = count(fr + tr) THEN 'ok'
            ELSE 'mismatch' END AS status
FROM j GROUP BY fold, split
"""


def write_fold_store(df: DataFrame, out_dir: str, label_col: str, label_name: str = "target") -> None:
    """Write a labelled table as a fold store: features and labels apart, per fold and split.

    ``X`` holds every column but the label; ``y`` holds ``row_index`` and the
    label renamed ``target``, without rows whose label is null, so a split
    whose labels are all null gets no label component.
    """
    features = df.drop(label_col)
    labels = (df.filter(F.col(label_col).isNotNull())
              .select("fold", "split", "row_index", F.col(label_col).alias(label_name)))
    features.write.mode("errorifexists").partitionBy("fold", "split").parquet(f"{out_dir}/X")
    labels.write.mode("errorifexists").partitionBy("fold", "split").parquet(f"{out_dir}/y")


def read_fold_store(spark: SparkSession, out_dir: str, label_col: str, label_name: str = "target",
                    ) -> tuple[DataFrame, DataFrame]:
    x = spark.read.parquet(f"{out_dir}/X")
    y = spark.read.parquet(f"{out_dir}/y")
    return x, y


def write_fold_layout(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      verify: bool = True) -> DataFrame:
    """Write the house listings as a fold store and report each written component.

    The report is read back from the written store. With ``verify`` the store
    is rebuilt from its components and compared with the input, in both
    directions, and a difference fails the job.
    """
    src = tb.house_listings(spark, tables_dir)
    out_dir = out_dir or work_path(spark, "fold-store")
    write_fold_store(src, out_dir, tb.HOUSE_LABEL)
    x, y = read_fold_store(spark, out_dir, tb.HOUSE_LABEL)
    if verify:
        rebuilt = (x.join(y, on=["fold", "split", "row_index"], how="left")
                   .withColumnRenamed("target", tb.HOUSE_LABEL).select(*src.columns))
        original = src.select(*src.columns)
        if rebuilt.exceptAll(original).limit(1).count() or original.exceptAll(rebuilt).limit(1).count():
            raise AssertionError(f"fold store at {out_dir} does not read back as its input")
    xs = x.groupBy("fold", "split").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("component", F.lit("X"))
    ys = y.groupBy("fold", "split").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("component", F.lit("y"))
    return xs.unionByName(ys).select(F.col("fold").cast("int").alias("fold"), "split", "component", "n_rows")


WRITE_FOLD_LAYOUT_SQL = """
SELECT fold, split, 'X' AS component, count(*) AS n_rows FROM house_listings GROUP BY fold, split
UNION ALL
SELECT fold, split, 'y', count(total_brl) FROM house_listings GROUP BY fold, split HAVING count(total_brl) > 0
"""
