"""Reproducible holdout, k-fold and bootstrap samples, and fold hygiene.

Every draw depends only on a seed and each row's own key, never on the
partitioning or the row order, so a rerun after an executor loss draws the
same rows. Exact sizes (``ceil(n * test_size)`` held out, folds differing by
at most one row) come from a global rank that many tasks compute together
(:func:`foldwise.functions.ordering.rank_within`).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import seeded_hash
from foldwise.functions.ordering import rank_within, tasks_for
from foldwise.session import work_path
from foldwise.sources import tables as tb
from foldwise.sources.fold_store import write_fold_store

RECORD_COLS = [c for c in tb.RENTAL_FEATURES]
#: Neighbouring rows whose bootstrap draws are made together.
BLOCK = 4096


def hashed_rank(rows: DataFrame, key_cols: list[str], seed: int, purpose: str) -> DataFrame:
    """Rows with ``_rank``: their 0-based place in a seeded shuffle keyed by ``key_cols``."""
    keyed = rows.withColumn("_h", seeded_hash(seed, purpose, *key_cols))
    return rank_within(keyed, [], [F.col("_h")] + [F.col(c) for c in key_cols], rank_col="_rank").drop("_h")


def shuffle_parts(rows: DataFrame, key_cols: list[str], ends: Callable[[int], list[int]], seed: int, purpose: str) -> Column:
    """The part (0, 1, ...) that each row falls into when a seeded shuffle of the ``n`` rows is cut after ``ends(n)`` rows.

    No row is moved or sorted: rows are counted by the first 16 bits of their
    random number, and only the numbers next to a cut are looked at one by one.
    Rows that agree on ``key_cols`` stay together.
    """
    number = F.xxhash64(F.lit(seed), F.lit(purpose), *key_cols)
    head = F.shiftright(number, 48)
    counts = sorted(rows.groupBy(head.alias("head")).agg(F.count(F.lit(1))).collect())
    upto = np.cumsum([0] + [c for _, c in counts])
    cuts = [e for e in ends(int(upto[-1])) if e < upto[-1]]
    near = np.searchsorted(upto, cuts, side="right") - 1
    found = rows.where(head.isin([counts[i][0] for i in set(near.tolist())])).select(head, number).collect() if cuts else []
    inside: dict[int, list[int]] = {}
    for h, x in sorted(found):
        inside.setdefault(h, []).append(x)
    part = F.lit(0)
    for e, i in zip(cuts, near):
        part = part + (number >= F.lit(inside[counts[i][0]][e - int(upto[i])])).cast("int")
    return part


def holdout_frame(rows: DataFrame, key_cols: list[str], test_size: float = 0.10, seed: int = 42,
                  part_col: str = "part", names: tuple[str, str] = ("train", "holdout")) -> DataFrame:
    """Mark exactly ``ceil(n * test_size)`` rows as held out, chosen by a seeded shuffle."""
    n = rows.count()
    k = math.ceil(test_size * n)
    ranked = hashed_rank(rows, key_cols, seed, "holdout")
    return ranked.withColumn(part_col, F.when(F.col("_rank") < k, names[1]).otherwise(names[0])).drop("_rank")


def labelled_train_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labelled training positions ``(fold, row_index)`` of the rental store."""
    keys = tb.read_table(spark, tables_dir, "rental_features").filter(F.col("split") == "train") \
        .select("fold", "row_index").distinct()
    labels = tb.rental_labels(spark, tables_dir).filter(F.col("split") == "train").select("fold", "row_index")
    return keys.join(labels, on=["fold", "row_index"], how="left_semi")


def holdout_split(spark: SparkSession, tables_dir: str, test_size: float = 0.10, seed: int = 42) -> DataFrame:
    """Labelled rental training positions split into training and a reproducible 10% holdout."""
    rows = labelled_train_positions(spark, tables_dir)
    return holdout_frame(rows, ["fold", "row_index"], test_size, seed).select("fold", "row_index", "part")


def kfold_frame(rows: DataFrame, key_cols: list[str], k: int = 10, seed: int = 42,
                fold_col: str = "cv_fold") -> DataFrame:
    """Give each row one of ``k`` folds (1..k) whose sizes differ by at most one."""
    ranked = hashed_rank(rows, key_cols, seed, "kfold")
    return ranked.withColumn(fold_col, (F.pmod(F.col("_rank"), F.lit(k)) + 1).cast("int")).drop("_rank")


def labelled_house_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tb.house_listings(spark, tables_dir)
    return df.filter((F.col("split") == "train") & F.col(tb.HOUSE_LABEL).isNotNull())


def kfold_assign(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Labelled house-listing training rows assigned to ``k`` near-equal validation folds."""
    rows = labelled_house_train(spark, tables_dir).select("fold", "row_index")
    return kfold_frame(rows, ["fold", "row_index"], k, seed).select("fold", "row_index", "cv_fold")


def _draws_of_block(seed: int, replicate: int, n: int, m: int) -> Callable[[int], np.ndarray]:
    """How often each row of a block is drawn when ``m`` of ``n`` rows are drawn with replacement.

    The draws are shared out by halving the blocks again and again: how many fall
    into the first half follows a binomial distribution. So a task finds its own
    blocks' draws alone, and all blocks together have exactly ``m``.
    """
    def rows(first: int, end: int) -> int:
        return min(end * BLOCK, n) - first * BLOCK

    @lru_cache(4096)
    def in_first_half(first: int, end: int, drawn: int) -> int:
        share = rows(first, (first + end) // 2) / rows(first, end)
        return int(np.random.default_rng([seed, replicate, first, end]).binomial(drawn, share))

    @lru_cache(4)
    def block(b: int) -> np.ndarray:
        first, end, drawn = 0, -(-n // BLOCK), m
        while end - first > 1:
            half, left = (first + end) // 2, in_first_half(first, end, drawn)
            first, end, drawn = (first, half, left) if b < half else (half, end, drawn - left)
        size = rows(b, b + 1)
        return np.bincount(np.random.default_rng([seed, replicate, b]).integers(0, size, drawn), minlength=size)

    return block


def multiplicities(ordinal: Column, n: int, fraction: float, replicates: list[int], seed: int) -> Column:
    """For each of ``replicates``, how often its bootstrap sample draws the row with this ordinal (0 to ``n`` - 1).

    A sample has ``floor(n * fraction)`` draws with replacement. They depend on
    the seed, the replicate and the ordinal alone, so no draw is shuffled.
    """
    m = int(math.floor(n * fraction))
    if n == 0 or m == 0:
        raise ValueError("bootstrap sampling needs at least one row to draw")

    @F.pandas_udf("array<int>")
    def times(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        samples = [_draws_of_block(abs(seed), r, n, m) for r in replicates]
        for ordinals in batches:
            at = ordinals.to_numpy()
            out = np.empty((len(at), len(replicates)), np.int32)
            for b in np.unique(at // BLOCK).tolist():
                own = at // BLOCK == b
                for i, draws in enumerate(samples):
                    out[own, i] = draws(b)[at[own] % BLOCK]
            yield pd.Series(list(out))

    return times(ordinal)


def bootstrap_frame(rows: DataFrame, key_cols: list[str], n_replicates: int = 30, fraction: float = 0.8,
                    seed: int = 42) -> DataFrame:
    """``replicate``, ``key_cols`` and ``multiplicity`` of all rows in each bootstrap sample; 0 for a row it never drew.

    Each row gives one for every replicate, so the tasks are as many as these rows need.
    """
    keys = rows.select(*key_cols).persist(StorageLevel.MEMORY_AND_DISK)
    n = keys.count()
    indexed = rank_within(keys, [], [F.col(c) for c in key_cols], rank_col="_ordinal", num_partitions=tasks_for(keys, n * n_replicates))
    keys.unpersist()
    times = multiplicities(F.col("_ordinal"), n, fraction, list(range(1, n_replicates + 1)), seed)
    return indexed.select(*key_cols, F.posexplode(times).alias("_at", "multiplicity")).select(
        (F.col("_at") + 1).alias("replicate"), *key_cols, "multiplicity")


def bootstrap_sample(spark: SparkSession, tables_dir: str, n_replicates: int = 30, fraction: float = 0.8,
                     seed: int = 42) -> DataFrame:
    """Bootstrap replicates of the labelled rental training positions, as multiplicities."""
    rows = labelled_train_positions(spark, tables_dir)
    return bootstrap_frame(rows, ["fold", "row_index"], n_replicates, fraction, seed).filter("multiplicity > 0")


def oob_rows(spark: SparkSession, tables_dir: str, n_replicates: int = 30, fraction: float = 0.8,
             seed: int = 42) -> DataFrame:
    """Per bootstrap replicate, the labelled rental training positions it never drew."""
    rows = labelled_train_positions(spark, tables_dir)
    return bootstrap_frame(rows, ["fold", "row_index"], n_replicates, fraction, seed).filter("multiplicity = 0").drop("multiplicity")


def dedupe_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rental rows that repeat all features and the label, collapsed to their first stored copy.

    Grouping treats null as equal to null and NaN as equal to NaN. The first
    copy orders by fold, then train before test, then row_index. A record
    repeated very often stays cheap: the aggregate combines map-side.
    """
    rows = tb.rental_features(spark, tables_dir)
    labelled = rows.join(tb.rental_targets(spark, tables_dir), on=tb.POSITION, how="left")
    order = F.struct(F.col("fold"), F.when(F.col("split") == "train", 0).otherwise(1), F.col("row_index"))
    first = F.min_by(F.struct("fold", "split", "row_index"), order)
    grouped = labelled.groupBy(*tb.RENTAL_FEATURES, "count").agg(first.alias("_first"),
                                                                   F.count(F.lit(1)).alias("n_copies"))
    return grouped.select("_first.fold", "_first.split", "_first.row_index", "n_copies")


def fold_leakage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold, how many test records also sit in training rows of other folds or of their own."""
    rows = tb.rental_features(spark, tables_dir)
    train_folds = (rows.filter(F.col("split") == "train").groupBy(*RECORD_COLS)
                   .agg(F.collect_set("fold").alias("_train_folds")))
    test = rows.filter(F.col("split") == "test").select("fold", "row_index", *RECORD_COLS)
    cond = [test[c].eqNullSafe(train_folds[c]) for c in RECORD_COLS]
    joined = test.join(train_folds, on=cond, how="left").select(test["fold"], test["row_index"], "_train_folds")
    folds = F.coalesce(F.col("_train_folds"), F.array().cast("array<int>"))
    in_own = F.array_contains(folds, F.col("fold"))
    in_other = F.size(F.array_remove(folds, F.col("fold"))) > 0
    agg = joined.groupBy("fold").agg(F.count(F.lit(1)).alias("n_test"),
                                     F.count_if(in_other).alias("n_in_other_train"),
                                     F.count_if(in_own).alias("n_in_own_train"))
    return agg.withColumn("share_other", F.col("n_in_other_train") / F.col("n_test"))


#: Share of a clean fold's records that are held out: test records and all records.
CLEAN_FOLD_SHARE = (1378, 13776)


def clean_split(records: DataFrame, share: tuple[int, int] = CLEAN_FOLD_SHARE, seed: int = 42) -> DataFrame:
    """Distinct records with ``split``: ``ceil(n * share)`` of them are 'test', chosen by a seeded shuffle.

    The records are stored once with their place in the shuffle, a hash. The
    hash of the last test record then tells the parts apart, so no record moves.
    """
    spark, path = records.sparkSession, work_path(records.sparkSession, "clean-records")
    records.distinct().withColumn("_h", seeded_hash(seed, "clean-fold", *records.columns)).write.parquet(path)
    stored = spark.read.parquet(path)
    k = math.ceil(stored.count() * share[0] / share[1])
    last = last_hash(stored, k)
    if last is None:
        ranked = hashed_rank(stored.drop("_h"), records.columns, seed, "clean-fold")
        return ranked.withColumn("split", F.when(F.col("_rank") < k, "test").otherwise("train")).drop("_rank")
    return stored.withColumn("split", F.when(F.col("_h") <= last, "test").otherwise("train")).drop("_h")


def last_hash(rows: DataFrame, k: int) -> int | None:
    """The value up to which exactly ``k`` rows have their 60-bit hash ``_h``; None if equal hashes leave no such value."""
    if k == 0:
        return -1
    below, bucket = 0, F.shiftright("_h", 44)  # at most 2**16 buckets
    for b, n in sorted(tuple(r) for r in rows.groupBy(bucket).count().collect()):
        if below + n >= k:
            break
        below += n
    for h, n in sorted(tuple(r) for r in rows.where(bucket == b).groupBy("_h").count().collect()):
        below += n
        if below >= k:
            return h if below == k else None
    return None


def house_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features and label of the labelled house listings of folds 1 to 10, both splits."""
    return tb.house_listings(spark, tables_dir).filter(
        F.col("fold").between(1, 10) & F.col(tb.HOUSE_LABEL).isNotNull()).select(*tb.HOUSE_FEATURES, tb.HOUSE_LABEL)


def rebuild_clean_fold(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       share: tuple[int, int] = CLEAN_FOLD_SHARE, seed: int = 42, fold_number: int = 11) -> DataFrame:
    """A clean fold from the house listings: union folds 1-10, drop exact repeats, re-split.

    Rows equal in every feature and the label collapse to one (nulls compare
    equal); rows with equal features but different labels both stay. Exactly
    ``ceil(n * share)`` records are held out as test by a
    seeded shuffle. The fold is also written as a fold store (``out_dir``,
    by default a fresh folder under the shared work root) with the label
    named ``target``.
    """
    cols = tb.HOUSE_FEATURES + [tb.HOUSE_LABEL]
    out = clean_split(house_records(spark, tables_dir), share, seed)
    out_dir = out_dir or work_path(spark, "clean-fold")
    if out_dir:
        positioned = rank_within(out.withColumn("_h", seeded_hash(seed, "clean-fold-order", *cols)), ["split"],
                                 [F.col("_h")] + [F.col(c) for c in cols], rank_col="row_index").drop("_h")
        write_fold_store(positioned.withColumn("fold", F.lit(fold_number)), out_dir, tb.HOUSE_LABEL)
    return out.select(*cols, "split")


DEDUPE_ROWS_SQL = """
WITH r AS (SELECT DISTINCT ON (fold, split, row_index) * FROM rental_features),
     j AS (SELECT r.*, t.count, CASE WHEN r.split = 'train' THEN 0 ELSE 1 END AS split_order
           FROM r LEFT JOIN rental_targets t USING (fold, split, row_index))
SELECT arg_min(fold, (fold, split_order, row_index)) AS fold, arg_min(split, (fold, split_order, row_index)) AS split,
       arg_min(row_index, (fold, split_order, row_index)) AS row_index, count(*) AS n_copies
FROM j
GROUP BY station_id, recorded_at, season, year, month, hour, holiday, workingday, weather, temp, feel_temp,
         humidity, windspeed, count
"""


FOLD_LEAKAGE_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (fold, split, row_index) * FROM rental_features),
     t AS (SELECT * FROM r WHERE split = 'test'),
     tr AS (SELECT * FROM r WHERE split = 'train'),
     m AS (SELECT t.fold, t.row_index, coalesce(bool_or(tr.fold <> t.fold), false) AS other,
                  coalesce(bool_or(tr.fold = t.fold), false) AS own
           FROM t LEFT JOIN tr ON t.station_id IS NOT DISTINCT FROM tr.station_id AND t.recorded_at IS NOT DISTINCT FROM tr.recorded_at AND t.season IS NOT DISTINCT FROM tr.season AND t.year IS NOT DISTINCT FROM tr.year AND t.month IS NOT DISTINCT FROM tr.month AND t.hour IS NOT DISTINCT FROM tr.hour AND t.holiday IS NOT DISTINCT FROM tr.holiday AND t.workingday IS NOT DISTINCT FROM tr.workingday AND t.weather IS NOT DISTINCT FROM tr.weather AND t.temp IS NOT DISTINCT FROM tr.temp AND t.feel_temp IS NOT DISTINCT FROM tr.feel_temp AND t.humidity IS NOT DISTINCT FROM tr.humidity AND t.windspeed IS NOT DISTINCT FROM tr.windspeed
           GROUP BY t.fold, t.row_index)
SELECT fold, count(*) AS n_test, count(*) FILTER (WHERE other) AS n_in_other_train,
       count(*) FILTER (WHERE own) AS n_in_own_train, count(*) FILTER (WHERE other) / count(*) AS share_other
FROM m GROUP BY fold
"""
