"""Fitted feature preparation, fold by fold.

Every transform is fitted on a fold's training rows only and then applied to
both of its splits, so test rows never change fitted state. Fitted state is
a small table keyed by ``(fold, column)`` (vocabularies, medians, bounds);
applying it is a join or a projection, never a driver-side loop over rows.

Results are long, ``(fold, split, row_index, feature, value)``, because the
set of features differs from fold to fold.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import (FLOAT_TYPES, INTEGER_TYPES, assert_true, is_missing,
                                        nan_to_null, string_key, utc_parts)
from foldwise.functions.ordering import fill_forward_backward, quantiles_within, rank_within, tasks_for
from foldwise.session import checkpoint_root, work_path
from foldwise.sources import tables as tb

DATETIME_PARTS = ["year", "month", "day", "hour", "weekday"]
CATEGORICAL_SHARE = 0.05
#: Rows of one fold and text column are dealt to so many tasks when they meet the column's levels.
SALTS = 16


def _dtypes(df: DataFrame, cols: list[str]) -> dict[str, T.DataType]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return {c: types[c] for c in cols}


def _melt(df: DataFrame, keep: list[str], items: list[tuple[str, Column]], name_col: str,
          value_col: str) -> DataFrame:
    """One row per input row and item: ``keep`` columns, the item's name and its value."""
    pairs = [F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in items]
    return df.select(*keep, F.explode(F.array(*pairs)).alias("_item")).select(
        *keep, F.col("_item." + name_col).alias(name_col), F.col("_item." + value_col).alias(value_col))


def distinct_value_counts(df: DataFrame, group_cols: list[str], columns: dict[str, T.DataType],
                          nan_is_value: bool = False) -> DataFrame:
    """Exact distinct non-missing values per group and column, in one pass over the rows.

    Rows are melted to (group, column, value) and de-duplicated map-side
    before the shuffle, instead of one ``count_distinct`` per column (which
    Spark expands into one copy of every row per column). Columns with no
    present value get 0. NaN is missing unless ``nan_is_value``.
    """
    items = [(c, string_key(F.col(c), t, nan_is_value)) for c, t in columns.items()]
    melted = _melt(df, group_cols, items, "column_name", "_v").filter(F.col("_v").isNotNull())
    counts = (melted.distinct().groupBy(*group_cols, "column_name")
              .agg(F.count(F.lit(1)).alias("n_distinct")))
    grid = df.select(*group_cols).distinct().select(
        *group_cols, F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return (grid.join(counts, on=group_cols + ["column_name"], how="left")
            .withColumn("n_distinct", F.coalesce("n_distinct", F.lit(0)).cast("bigint")))


def categorical_flags(df: DataFrame, group_cols: list[str], columns: dict[str, T.DataType],
                      nan_is_value: bool = False) -> DataFrame:
    """Which columns are categorical: text always; integers with distinct < 5% of rows (strict).

    ``n_distinct`` counts distinct values; null is missing, and NaN too unless ``nan_is_value``.
    """
    counts = distinct_value_counts(df, group_cols, columns, nan_is_value)
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    text = [c for c, t in columns.items() if isinstance(t, T.StringType)]
    ints = [c for c, t in columns.items() if isinstance(t, INTEGER_TYPES)]
    is_cat = (F.col("column_name").isin(text) if text else F.lit(False)) | (
        (F.col("column_name").isin(ints) if ints else F.lit(False))
        & (F.col("n_distinct") < F.lit(CATEGORICAL_SHARE) * F.col("_n")))
    return counts.join(sizes, on=group_cols, how="inner").withColumn("is_categorical", is_cat).drop("_n")


def _rental_train(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = tb.rental_features(spark, tables_dir)
    return rows, rows.filter(F.col("split") == "train")


def infer_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold, which rental feature columns are categorical, from the fold's training rows."""
    rows, train = _rental_train(spark, tables_dir)
    return categorical_flags(train, ["fold"], _dtypes(rows, tb.RENTAL_FEATURES)).select(
        "fold", "column_name", "n_distinct", "is_categorical")


def vocabulary(train: DataFrame, group_cols: list[str], columns: dict[str, T.DataType],
               wanted: DataFrame | None = None) -> DataFrame:
    """Sorted distinct non-null training values per group and column with their 0-based rank.

    Integers rank numerically and text by code point. ``wanted`` (group columns
    and column_name, one row per group and column) limits it to some columns.
    """
    items = [(c, F.col(c).cast("string")) for c in columns]
    melted = _melt(train, group_cols, items, "column_name", "vkey").filter(F.col("vkey").isNotNull())
    if wanted is not None:
        melted = melted.join(F.broadcast(wanted), on=group_cols + ["column_name"], how="left_semi")
    melted = melted.distinct()
    ints = [c for c, t in columns.items() if isinstance(t, INTEGER_TYPES)]
    numeric_order = F.when(F.col("column_name").isin(ints), F.col("vkey").cast("bigint")) if ints else F.lit(None)
    ranked = rank_within(melted.withColumn("_ival", numeric_order), group_cols + ["column_name"],
                         [F.col("_ival"), F.col("vkey")], rank_col="code")
    return ranked.drop("_ival")


def _null_seen(train: DataFrame, group_cols: list[str], columns: list[str]) -> DataFrame:
    agg = train.groupBy(*group_cols).agg(*[F.max(F.col(c).isNull()).alias(c) for c in columns])
    items = [(c, F.col(c)) for c in columns]
    return _melt(agg, group_cols, items, "column_name", "had_null")


def encode_ordinal(rows: DataFrame, train: DataFrame, group_cols: list[str],
                   columns: dict[str, T.DataType], key_cols: list[str], wanted: DataFrame | None = None) -> DataFrame:
    """Ordinal codes of ``columns`` for all ``rows``, fitted on ``train``.

    code = rank in the training vocabulary; an unseen value gets -1; a null
    stays null if training had a null in that column, else gets -1. Returns
    ``key_cols + [column_name, code]``, for the columns in ``wanted`` as in :func:`vocabulary`.
    """
    vocab = vocabulary(train, group_cols, columns, wanted)
    nulls = _null_seen(train, group_cols, list(columns))
    items = [(c, F.col(c).cast("string")) for c in columns]
    melted = _melt(rows, key_cols, items, "column_name", "vkey")
    if wanted is not None:
        melted = melted.join(F.broadcast(wanted), on=group_cols + ["column_name"], how="left_semi")
    joined = (melted.join(vocab, on=group_cols + ["column_name", "vkey"], how="left")
              .join(F.broadcast(nulls), on=group_cols + ["column_name"], how="left"))
    code = (F.when(F.col("vkey").isNull(), F.when(F.col("had_null"), F.lit(None)).otherwise(F.lit(-1)))
            .otherwise(F.coalesce(F.col("code"), F.lit(-1)))).cast("bigint")
    return joined.select(*key_cols, "column_name", code.alias("code"))


def ordinal_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes for each fold's categorical rental columns, both splits, fitted on the training rows."""
    rows, train = _rental_train(spark, tables_dir)
    types = _dtypes(rows, tb.RENTAL_FEATURES)
    candidates = {c: t for c, t in types.items() if isinstance(t, (T.StringType,) + INTEGER_TYPES)}
    flags = categorical_flags(train, ["fold"], candidates).filter("is_categorical").select("fold", "column_name")
    return encode_ordinal(rows, train, ["fold"], candidates, tb.POSITION, flags).select(*tb.POSITION, "column_name", "code")


def expand_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, day, hour and weekday (Monday = 0) of the observation time, in UTC."""
    rows = tb.rental_features(spark, tables_dir)
    parts = utc_parts(F.col("recorded_at"), spark.conf.get("spark.sql.session.timeZone"))
    return rows.select(*tb.POSITION, *[parts[p].cast("int").alias(f"recorded_at_{p}") for p in DATETIME_PARTS])


# ---------------------------------------------------------------------------
# Tree feature preparation: categorical codes, datetime parts, constant removal
# ---------------------------------------------------------------------------

def _engineer_candidates(rows: DataFrame, session_tz: str) -> tuple[list[str], DataFrame]:
    """Rows with the datetime parts appended; the candidate feature names in their fixed order."""
    parts = utc_parts(F.col("recorded_at"), session_tz)
    with_parts = rows
    names = [c for c in tb.RENTAL_FEATURES if c != "recorded_at"]
    for p in DATETIME_PARTS:
        with_parts = with_parts.withColumn(f"recorded_at_{p}", parts[p].cast("bigint"))
        names.append(f"recorded_at_{p}")
    return names, with_parts


def fit_tree_features(train: DataFrame, names: list[str], raw_types: dict[str, T.DataType]
                      ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fitted state of the tree feature preparation, per fold, from the training rows.

    Returns ``state`` (fold, feature, is_categorical, kept), ``vocab`` (fold,
    feature, vkey, code) and ``nulls`` (fold, feature, had_null). One
    distinct-count pass serves both the categorical rule (text columns, and
    integers with few values) and the constant-column rule; the three small
    tables are checkpointed so applying them never refits.
    """
    types = _dtypes(train, names)
    cat_candidates = {c: t for c, t in raw_types.items() if isinstance(t, (T.StringType,) + INTEGER_TYPES)}
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    counts = distinct_value_counts(train, ["fold"], types)
    sizes = train.groupBy("fold").agg(F.count(F.lit(1)).alias("_n"))
    text = [c for c, t in cat_candidates.items() if isinstance(t, T.StringType)]
    ints = [c for c, t in cat_candidates.items() if isinstance(t, INTEGER_TYPES)]
    feature = F.col("column_name")
    is_cat = ((feature.isin(text) if text else F.lit(False))
              | ((feature.isin(ints) if ints else F.lit(False)) & (F.col("n_distinct") < CATEGORICAL_SHARE * F.col("_n"))))
    state = counts.join(sizes, on="fold").select(
        "fold", feature.alias("feature"), is_cat.alias("is_categorical"), (F.col("n_distinct") > 1).alias("kept"))
    checkpoint_root(train.sparkSession)
    state = state.checkpoint(eager=True)
    wanted = state.where("is_categorical").select("fold", F.col("feature").alias("column_name"))
    vocab = vocabulary(train, ["fold"], cat_candidates, wanted).withColumnRenamed("column_name", "feature")
    nulls = _null_seen(train, ["fold"], list(cat_candidates)).withColumnRenamed("column_name", "feature")
    vocab, nulls = vocab.checkpoint(eager=True), nulls.checkpoint(eager=True)
    train.unpersist()
    return state, vocab, nulls


def engineered_long(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Every candidate engineered feature of every rental row, per-fold fitted, and the fitted state.

    Columns: fold, split, row_index, feature, ord (position in the fixed
    feature order), value (double) and kept (false for a feature the fold
    drops as constant). Only categorical cells meet the vocabulary. The state
    is that of :func:`fit_tree_features`.
    """
    rows = tb.rental_features(spark, tables_dir)
    names, wide = _engineer_candidates(rows, spark.conf.get("spark.sql.session.timeZone"))
    raw_types = _dtypes(rows, tb.RENTAL_FEATURES)
    state, vocab, nulls = fit_tree_features(wide.filter(F.col("split") == "train"), names, raw_types)
    types = _dtypes(wide, names)
    cat_candidates = {c for c, t in raw_types.items() if isinstance(t, (T.StringType,) + INTEGER_TYPES)}

    items = []
    for i, c in enumerate(names):
        t = types[c]
        vkey = F.col(c).cast("string") if c in cat_candidates else F.lit(None).cast("string")
        num = nan_to_null(F.col(c)) if isinstance(t, FLOAT_TYPES) else (
            F.lit(None).cast("double") if isinstance(t, T.StringType) else F.col(c))
        items.append((c, F.struct(F.lit(i).alias("ord"), vkey.alias("vkey"), num.cast("double").alias("num"))))

    # state and nulls hold one row per (fold, feature): a size bound by construction
    def cells(of: list, categorical: bool) -> DataFrame:
        fitted = F.broadcast(state.where(F.col("is_categorical") == categorical))
        return _melt(wide, tb.POSITION, of, "feature", "_cell").join(fitted, on=["fold", "feature"]).select(
            *tb.POSITION, "feature", "kept", "_cell.ord", "_cell.vkey", "_cell.num")

    joined = (cells([x for x in items if x[0] in cat_candidates], True)
              .join(vocab, on=["fold", "feature", "vkey"], how="left")
              .join(F.broadcast(nulls), on=["fold", "feature"], how="left"))
    coded = (F.when(F.col("vkey").isNull(), F.when(F.col("had_null"), F.lit(None)).otherwise(F.lit(-1)))
             .otherwise(F.coalesce(F.col("code"), F.lit(-1)))).cast("double")
    coded = joined.select(*tb.POSITION, "feature", "ord", coded.alias("value"), "kept")
    plain = cells(items, False).select(*tb.POSITION, "feature", "ord", F.col("num").alias("value"), "kept")
    return coded.unionByName(plain), state


def engineer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree feature preparation per fold: categorical codes, datetime parts, constant columns removed."""
    long, _ = engineered_long(spark, tables_dir)
    return long.filter("kept").select(*tb.POSITION, "feature", "value")


def drop_constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold, which engineered rental features hold more than one distinct training value.

    Fails for a fold that keeps no column at all.
    """
    rows = tb.rental_features(spark, tables_dir)
    names, wide = _engineer_candidates(rows, spark.conf.get("spark.sql.session.timeZone"))
    train = wide.filter(F.col("split") == "train")
    counts = distinct_value_counts(train, ["fold"], _dtypes(wide, names))
    kept_per_fold = counts.groupBy("fold").agg(F.count_if(F.col("n_distinct") > 1).alias("_n_kept"))
    check = assert_true(F.col("_n_kept") > 0, "a fold keeps no feature column").cast("boolean")
    return counts.join(kept_per_fold, on="fold").select(
        "fold", "column_name", F.coalesce(check, F.col("n_distinct") > 1).alias("kept"))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One single-precision feature array per row, in the fold's fixed feature order (null -> NaN).

    A row stays whole: each categorical column meets its own vocabulary, which is
    sent to the rows while it is small, and no cell is shuffled to find its row again.
    """
    rows = tb.rental_features(spark, tables_dir)
    names, wide = _engineer_candidates(rows, spark.conf.get("spark.sql.session.timeZone"))
    raw_types, types = _dtypes(rows, tb.RENTAL_FEATURES), _dtypes(wide, names)
    state, vocab, nulls = fit_tree_features(wide.filter(F.col("split") == "train"), names, raw_types)
    path = work_path(spark, "vocabulary")  # a stored table's size is known before it is joined
    vocab.write.partitionBy("feature").parquet(path)
    entry = F.struct("feature", F.struct("is_categorical", "kept", "had_null"))
    fitted = state.join(nulls, on=["fold", "feature"], how="left").groupBy("fold").agg(
        F.map_from_entries(F.collect_list(entry)).alias("_fitted"))  # one row per fold
    wide, cells = wide.join(F.broadcast(fitted), on="fold"), []
    for c in names:
        own, t = F.col("_fitted")[c], types[c]
        value = F.lit(None) if isinstance(t, T.StringType) else nan_to_null(F.col(c)) if isinstance(t, FLOAT_TYPES) else F.col(c)
        value = value.cast("double")
        if isinstance(raw_types.get(c), (T.StringType,) + INTEGER_TYPES):
            codes = spark.read.schema("fold int, vkey string, code bigint, feature string").parquet(path).filter(F.col("feature") == c).select(
                F.col("fold").alias("_fold"), F.col("vkey").alias("_key"), F.col("code").alias("_code_" + c))
            wide = wide.join(codes, on=(F.col("fold") == F.col("_fold")) & (F.col(c).cast("string") == F.col("_key")), how="left").drop("_fold", "_key")
            unseen = F.when(F.col(c).isNull() & own["had_null"], F.lit(None)).otherwise(F.lit(-1))
            value = F.when(own["is_categorical"], F.coalesce("_code_" + c, unseen).cast("double")).otherwise(value)
        cells.append(F.struct(own["kept"].alias("kept"), value.cast("float").alias("v")))
    kept = F.filter(F.array(*cells), lambda x: x["kept"])
    features = F.transform(kept, lambda x: F.coalesce(x["v"], F.lit(float("nan")).cast("float")))
    return wide.select(*tb.POSITION, features.alias("features")).filter(F.size("features") > 0)


def align_to_model(spark: SparkSession, tables_dir: str, model_fold: int = 1) -> DataFrame:
    """Each fold's engineered test rows reshaped to the features a fold-``model_fold`` model expects.

    Expected features missing from a fold become 0; features the model does
    not know are dropped.
    """
    long, state = engineered_long(spark, tables_dir)
    expected = F.broadcast(state.filter((F.col("fold") == model_fold) & F.col("kept")).select("feature"))
    test = long.filter(F.col("split") == "test")
    aligned = test.join(expected, on="feature", how="left_semi")
    return aligned.select("fold", "row_index", "feature",
                          F.when(F.col("kept"), F.col("value")).otherwise(F.lit(0.0)).alias("value"))


# ---------------------------------------------------------------------------
# Imputation, clipping and conditional log
# ---------------------------------------------------------------------------

def _quantiles(rows: DataFrame, group_cols: list[str], cols: list[str], shares: list[float], prefix: str) -> DataFrame:
    """One row per group with an array of exact quantiles for each column, missing values left out."""
    items = [(c, nan_to_null(F.col(c).cast("double"))) for c in cols]
    long = quantiles_within(_melt(rows, group_cols, items, "column_name", "x"), group_cols + ["column_name"], "x", shares)
    return long.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("quantiles"))).alias(prefix + c) for c in cols])


def _median_fill(train: DataFrame, group_cols: list[str], cols: list[str], accuracy: int | None) -> DataFrame:
    if accuracy is None:
        exact = _quantiles(train, group_cols, cols, [0.5], "_med_")
        return exact.select(*group_cols, *[F.col("_med_" + c)[0].alias("_med_" + c) for c in cols])
    return train.groupBy(*group_cols).agg(
        *[F.percentile_approx(nan_to_null(F.col(c).cast("double")), 0.5, accuracy).alias("_med_" + c) for c in cols])


def impute_median_frame(train: DataFrame, group_cols: list[str], cols: list[str],
                        accuracy: int | None = None) -> DataFrame:
    """Missing values (null or NaN) become the group's training median of the column.

    Exact by default; with ``accuracy`` the median comes from a quantile
    sketch of fixed size (rank error ``n / accuracy``). Groups are few, like
    folds: their medians are broadcast.
    """
    meds = _median_fill(train, group_cols, cols, accuracy)
    joined = train.join(F.broadcast(meds), on=group_cols, how="left")
    for c in cols:
        joined = joined.withColumn(
            c, F.when(is_missing(F.col(c).cast("double")), F.col("_med_" + c)).otherwise(F.col(c).cast("double")))
    return joined.drop(*["_med_" + c for c in cols])


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing numeric rental features of each fold's training rows set to the training median."""
    _, train = _rental_train(spark, tables_dir)
    filled = impute_median_frame(train, ["fold"], tb.RENTAL_REAL)
    return filled.select("fold", "row_index", *tb.RENTAL_REAL)


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing text rental features set to the most frequent training value (ties: smallest)."""
    _, train = _rental_train(spark, tables_dir)
    modes = train.groupBy("fold").agg(*[F.mode(c, deterministic=True).alias("_mode_" + c) for c in tb.RENTAL_TEXT])
    joined = train.join(F.broadcast(modes), on="fold", how="left")
    return joined.select("fold", "row_index",
                         *[F.coalesce(F.col(c), F.col("_mode_" + c)).alias(c) for c in tb.RENTAL_TEXT])


def winsorize_frame(train: DataFrame, group_cols: list[str], cols: list[str],
                    lower_q: float = 0.01, upper_q: float = 0.99) -> DataFrame:
    """Median-impute, then clip each column to its interpolated lower and upper quantiles."""
    filled = impute_median_frame(train, group_cols, cols)
    bounds = _quantiles(filled, group_cols, cols, [lower_q, upper_q], "_b_")
    joined = filled.join(F.broadcast(bounds), on=group_cols, how="left")
    for c in cols:
        lo, hi = F.col("_b_" + c)[0], F.col("_b_" + c)[1]
        joined = joined.withColumn(c, F.when(F.col(c).isNull(), F.lit(None).cast("double"))
                                   .when(F.col(c) < lo, lo).when(F.col(c) > hi, hi).otherwise(F.col(c)))
    return joined.drop(*["_b_" + c for c in cols])


def winsorize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric rental features of each fold's training rows clipped to their 1st and 99th percentiles."""
    _, train = _rental_train(spark, tables_dir)
    clipped = winsorize_frame(train, ["fold"], tb.RENTAL_NUMERIC)
    return clipped.select("fold", "row_index", *[F.col(c).cast("double").alias(c) for c in tb.RENTAL_NUMERIC])


def _log_decisions(rows: DataFrame) -> DataFrame:
    """Per (fold, split) and numeric column: log1p applies only if every value is > 0."""
    agg = rows.groupBy("fold", "split").agg(
        *[F.count_if(is_missing(F.col(c).cast("double")) | (F.col(c) <= 0)).alias(c) for c in tb.RENTAL_NUMERIC])
    items = [(c, F.col(c)) for c in tb.RENTAL_NUMERIC]
    return _melt(agg, ["fold", "split"], items, "column_name", "n_nonpositive").withColumn(
        "applied", F.col("n_nonpositive") == 0)


def conditional_log1p(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored file, which numeric rental columns take log(1 + x): those with every value > 0."""
    rows = tb.rental_features(spark, tables_dir)
    return _log_decisions(rows).select("fold", "split", "column_name", "applied", "n_nonpositive")


# ---------------------------------------------------------------------------
# Indicators and parsing
# ---------------------------------------------------------------------------

def _text_levels(rows: DataFrame, cols: list[str], group_cols: list[str]) -> DataFrame:
    items = [(c, F.col(c)) for c in cols]
    return (_melt(rows, group_cols, items, "column_name", "level")
            .filter(F.col("level").isNotNull()).distinct())


def one_hot_long(rows: DataFrame, levels: DataFrame, cols: list[str], with_missing: bool) -> DataFrame:
    """One row per (position, indicator): 1 on the row's own level (or ``c_nan`` when null), else 0.

    ``levels`` is ``(fold, column_name, level)``. Rows meet the indicator
    list through an equi-join on (fold, column, salt), so the output has exactly
    one row per position and indicator, and a large fold is spread over SALTS tasks.
    """
    items = [(c, F.col(c)) for c in cols]
    melted = _melt(rows, tb.POSITION, items, "column_name", "val")
    indicators = levels.select("fold", "column_name", "level", F.lit(False).alias("_is_nan"))
    if with_missing:
        nan_rows = rows.select("fold").distinct().select(
            "fold", F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
        indicators = indicators.unionByName(
            nan_rows.select("fold", "column_name", F.lit(None).cast("string").alias("level"),
                            F.lit(True).alias("_is_nan")))
    melted = melted.withColumn("_salt", F.pmod(F.hash("row_index"), F.lit(SALTS)))
    indicators = indicators.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    joined = melted.join(indicators, on=["fold", "column_name", "_salt"], how="inner")
    hit = F.when(F.col("_is_nan"), F.col("val").isNull()).otherwise(F.col("val") == F.col("level"))
    name = F.concat(F.col("column_name"), F.lit("_"), F.when(F.col("_is_nan"), F.lit("nan")).otherwise(F.col("level")))
    return joined.select(*tb.POSITION, name.alias("indicator"), F.coalesce(hit, F.lit(False)).cast("int").alias("value"))


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators for every level of each text rental column seen in the fold, plus one for missing."""
    rows = tb.rental_features(spark, tables_dir)
    levels = _text_levels(rows, tb.RENTAL_TEXT, ["fold"])
    return one_hot_long(rows, levels, tb.RENTAL_TEXT, with_missing=True)


def one_hot_drop_first(spark: SparkSession, tables_dir: str, column: str = "weather") -> DataFrame:
    """Indicators for a text column without its first training level; null or unseen gives all zeros."""
    rows = tb.rental_features(spark, tables_dir)
    train = rows.filter(F.col("split") == "train")
    levels = rank_within(_text_levels(train, [column], ["fold"]), ["fold", "column_name"], [F.col("level")])
    kept = levels.filter(F.col("rank") > 0).drop("rank")
    return one_hot_long(rows, kept, [column], with_missing=False)


def preprocess_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conditional log of positive numeric columns, one-hot text columns, missing set to 0.

    The log is decided per (fold, split). Indicators cover the levels of
    both splits of the fold, so a test-only level gets its own column and is
    0 on every training row.
    """
    rows = tb.rental_features(spark, tables_dir)
    decisions = _log_decisions(rows).select("fold", "split", "column_name", "applied")
    items = [(c, F.col(c).cast("double")) for c in tb.RENTAL_NUMERIC]
    numeric = (_melt(rows, tb.POSITION, items, "column_name", "x")
               .join(F.broadcast(decisions), on=["fold", "split", "column_name"], how="left"))
    x = F.when(F.col("applied"), F.log1p(F.col("x"))).otherwise(F.col("x"))
    numeric = numeric.select(*tb.POSITION, F.col("column_name").alias("feature"),
                             F.coalesce(nan_to_null(x), F.lit(0.0)).alias("value"))
    levels = _text_levels(rows, tb.RENTAL_TEXT, ["fold"])
    text = one_hot_long(rows, levels, tb.RENTAL_TEXT, with_missing=True).select(
        *tb.POSITION, F.col("indicator").alias("feature"), F.col("value").cast("double").alias("value"))
    return numeric.unionByName(text)


#: What counts as a number in text; casts alone also take '4d', 'NaN' and 'Infinity'.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text rental columns parsed as numbers; blanks around a value are ignored, junk becomes null."""
    rows = tb.rental_features(spark, tables_dir)
    return rows.select(*tb.POSITION, *[
        F.when(F.trim(c).rlike(DECIMAL), F.expr(f"try_cast(trim({c}) AS DOUBLE)")).alias(c) for c in tb.RENTAL_TEXT])


def fill_forward_backward_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing real-valued rental features filled from the previous, else next, value in file order, else 0."""
    stored = tb.read_table(spark, tables_dir, "rental_features")
    tasks = tasks_for(stored, stored.count())
    rows = tb.distinct_positions(stored.select(*tb.POSITION, *tb.RENTAL_REAL).repartition(tasks, *tb.POSITION))
    rows = rows.select(*tb.POSITION, *[nan_to_null(F.col(c)).alias(c) for c in tb.RENTAL_REAL])
    return fill_forward_backward(rows, ["fold", "split"], "row_index", tb.RENTAL_REAL, num_partitions=tasks)


def label_scalers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Labelled rental positions and, per fold, the training label mean and population deviation.

    A labelled position is a label row whose position exists among the
    feature rows. A deviation of 0 acts as 1.
    """
    keys = tb.read_table(spark, tables_dir, "rental_features").select(*tb.POSITION).distinct()
    labelled = tb.rental_targets(spark, tables_dir).join(keys, on=tb.POSITION, how="left_semi")
    stats = (labelled.filter(F.col("split") == "train").groupBy("fold")
             .agg(F.avg(F.col("count").cast("double")).alias("mean"),
                  F.stddev_pop(F.col("count").cast("double")).alias("_sd")))
    stats = stats.select("fold", "mean", F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd")).alias("std"))
    return labelled, stats


def scale_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rental label standardised per fold by the training rows' mean and population deviation."""
    labelled, stats = label_scalers(spark, tables_dir)
    joined = labelled.join(F.broadcast(stats), on="fold", how="inner")
    return joined.select(*tb.POSITION, ((F.col("count") - F.col("mean")) / F.col("std")).alias("scaled"),
                         "mean", "std")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the transforms whose result is fixed by the data
# ---------------------------------------------------------------------------

def _nan_null(c: str) -> str:
    return f"CASE WHEN {c}::VARCHAR = 'nan' THEN NULL ELSE {c} END"


_DEDUPED = "WITH r AS (SELECT DISTINCT ON (fold, split, row_index) * FROM rental_features)"

EXPAND_DATETIME_SQL = _DEDUPED + """
SELECT fold, split, row_index, year(recorded_at)::INT AS recorded_at_year, month(recorded_at)::INT AS recorded_at_month,
       day(recorded_at)::INT AS recorded_at_day, hour(recorded_at)::INT AS recorded_at_hour,
       (isodow(recorded_at) - 1)::INT AS recorded_at_weekday
FROM r
"""

IMPUTE_MEDIAN_SQL = _DEDUPED + """, t AS (SELECT * FROM r WHERE split = 'train'),
m AS (SELECT fold, """ + ", ".join(f"median({_nan_null(c)}) AS m_{c}" for c in tb.RENTAL_REAL) + """
      FROM t GROUP BY fold)
SELECT t.fold, t.row_index, """ + ", ".join(f"coalesce({_nan_null('t.' + c)}, m.m_{c}) AS {c}" for c in tb.RENTAL_REAL) + """
FROM t JOIN m USING (fold)
"""

IMPUTE_MODE_SQL = _DEDUPED + """, t AS (SELECT * FROM r WHERE split = 'train'),
""" + ",\n".join(
    f"f_{c} AS (SELECT fold, arg_max({c}, (n, -rank)) AS mode_{c} FROM "
    f"(SELECT fold, {c}, count(*) AS n, dense_rank() OVER (PARTITION BY fold ORDER BY {c}) AS rank "
    f"FROM t WHERE {c} IS NOT NULL GROUP BY fold, {c}) GROUP BY fold)" for c in tb.RENTAL_TEXT) + """
SELECT t.fold, t.row_index, """ + ", ".join(f"coalesce(t.{c}, f_{c}.mode_{c}) AS {c}" for c in tb.RENTAL_TEXT) + """
FROM t """ + " ".join(f"LEFT JOIN f_{c} ON f_{c}.fold = t.fold" for c in tb.RENTAL_TEXT) + "\n"

CONDITIONAL_LOG1P_SQL = _DEDUPED + """
SELECT fold, split, column_name, n_nonpositive = 0 AS applied, n_nonpositive FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT fold, split, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c}::VARCHAR = 'nan' "
    f"OR {c} <= 0) AS n_nonpositive FROM r GROUP BY fold, split" for c in tb.RENTAL_NUMERIC) + "\n)\n"

COERCE_NUMERIC_SQL = _DEDUPED + """
SELECT fold, split, row_index, """ + ", ".join(f"CASE WHEN regexp_matches(trim({c}), '{DECIMAL}') THEN TRY_CAST(trim({c}) AS DOUBLE) END AS {c}" for c in tb.RENTAL_TEXT) + """
FROM r
"""

SCALE_TARGET_SQL = """
WITH l AS (SELECT t.* FROM rental_targets t SEMI JOIN (SELECT DISTINCT fold, split, row_index FROM rental_features) f
           USING (fold, split, row_index)),
     s AS (SELECT fold, avg(count) AS mean, CASE WHEN stddev_pop(count) = 0 THEN 1.0 ELSE stddev_pop(count) END AS std
           FROM l WHERE split = 'train' GROUP BY fold)
SELECT l.fold, l.split, l.row_index, (l.count - s.mean) / s.std AS scaled, s.mean, s.std FROM l JOIN s USING (fold)
"""

ONE_HOT_DROP_FIRST_SQL = _DEDUPED + """,
lv AS (SELECT fold, weather AS level, row_number() OVER (PARTITION BY fold ORDER BY weather) AS k
       FROM (SELECT DISTINCT fold, weather FROM r WHERE split = 'train' AND weather IS NOT NULL))
SELECT r.fold, r.split, r.row_index, 'weather_' || lv.level AS indicator,
       (r.weather IS NOT NULL AND r.weather = lv.level)::INT AS value
FROM r JOIN lv ON r.fold = lv.fold WHERE lv.k > 1
"""

ONE_HOT_ENCODE_SQL = _DEDUPED + """,
m AS (""" + "\nUNION ALL\n".join(
    f"SELECT fold, split, row_index, '{c}' AS column_name, {c} AS val FROM r" for c in tb.RENTAL_TEXT) + """),
lv AS (SELECT DISTINCT fold, column_name, val AS level FROM m WHERE val IS NOT NULL
       UNION ALL SELECT DISTINCT fold, column_name, NULL FROM m)
SELECT m.fold, m.split, m.row_index, m.column_name || '_' || coalesce(lv.level, 'nan') AS indicator,
       CASE WHEN lv.level IS NULL THEN (m.val IS NULL)::INT ELSE coalesce((m.val = lv.level)::INT, 0) END AS value
FROM m JOIN lv ON m.fold = lv.fold AND m.column_name = lv.column_name
"""

INFER_CATEGORICALS_SQL = _DEDUPED + """, t AS (SELECT * FROM r WHERE split = 'train'),
n AS (SELECT fold, count(*) AS n FROM t GROUP BY fold),
d AS (""" + "\nUNION ALL\n".join(
    f"SELECT fold, '{c}' AS column_name, count(DISTINCT {_nan_null(c) if c in tb.RENTAL_REAL else c}) AS n_distinct "
    f"FROM t GROUP BY fold" for c in tb.RENTAL_FEATURES) + """)
SELECT d.fold, d.column_name, d.n_distinct,
       CASE WHEN d.column_name IN ('season', 'year', 'holiday', 'workingday', 'weather') THEN true
            WHEN d.column_name IN ('station_id', 'month', 'hour') THEN d.n_distinct < 0.05 * n.n
            ELSE false END AS is_categorical
FROM d JOIN n USING (fold)
"""

_ENGINEERED = ([c for c in tb.RENTAL_FEATURES if c != "recorded_at"]
               + [f"recorded_at_{p}" for p in DATETIME_PARTS])
_PART_SQL = {"recorded_at_year": "year(recorded_at)", "recorded_at_month": "month(recorded_at)",
             "recorded_at_day": "day(recorded_at)", "recorded_at_hour": "hour(recorded_at)",
             "recorded_at_weekday": "isodow(recorded_at) - 1"}

DROP_CONSTANT_COLUMNS_SQL = _DEDUPED + """, t AS (SELECT * FROM r WHERE split = 'train')
""" + "\nUNION ALL\n".join(
    f"SELECT fold, '{c}' AS column_name, count(DISTINCT "
    f"{_PART_SQL.get(c, _nan_null(c) if c in tb.RENTAL_REAL else c)}) > 1 AS kept FROM t GROUP BY fold"
    for c in _ENGINEERED) + "\n"

WINSORIZE_FEATURES_SQL = _DEDUPED + """, t AS (SELECT * FROM r WHERE split = 'train'),
m AS (SELECT fold, """ + ", ".join(f"median({_nan_null(c)}) AS m_{c}" for c in tb.RENTAL_NUMERIC) + """
      FROM t GROUP BY fold),
f AS (SELECT t.fold, t.row_index, """ + ", ".join(
    f"coalesce({_nan_null('t.' + c)}, m.m_{c})::DOUBLE AS {c}" for c in tb.RENTAL_NUMERIC) + """
      FROM t JOIN m USING (fold)),
b AS (SELECT fold, """ + ", ".join(
    f"quantile_cont({c}, 0.01) AS lo_{c}, quantile_cont({c}, 0.99) AS hi_{c}" for c in tb.RENTAL_NUMERIC) + """
      FROM f GROUP BY fold)
SELECT f.fold, f.row_index, """ + ", ".join(
    f"CASE WHEN f.{c} < b.lo_{c} THEN b.lo_{c} WHEN f.{c} > b.hi_{c} THEN b.hi_{c} ELSE f.{c} END AS {c}"
    for c in tb.RENTAL_NUMERIC) + """
FROM f JOIN b USING (fold)
"""

FILL_FORWARD_BACKWARD_SQL = _DEDUPED + """
SELECT fold, split, row_index, """ + ", ".join(
    f"coalesce({_nan_null(c)}, last_value({_nan_null(c)} IGNORE NULLS) OVER (PARTITION BY fold, split ORDER BY row_index "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value({_nan_null(c)} IGNORE NULLS) OVER "
    f"(PARTITION BY fold, split ORDER BY row_index ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0.0) AS {c}"
    for c in tb.RENTAL_REAL) + """
FROM r
"""

PREPROCESS_FEATURES_SQL = _DEDUPED + """,
d AS (""" + "\nUNION ALL\n".join(
    f"SELECT fold, split, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c}::VARCHAR = 'nan' "
    f"OR {c} <= 0) = 0 AS applied FROM r GROUP BY fold, split" for c in tb.RENTAL_NUMERIC) + """),
n AS (""" + "\nUNION ALL\n".join(
    f"SELECT fold, split, row_index, '{c}' AS feature, {c}::DOUBLE AS x FROM r" for c in tb.RENTAL_NUMERIC) + """),
m AS (""" + "\nUNION ALL\n".join(
    f"SELECT fold, split, row_index, '{c}' AS column_name, {c} AS val FROM r" for c in tb.RENTAL_TEXT) + """),
lv AS (SELECT DISTINCT fold, column_name, val AS level FROM m WHERE val IS NOT NULL
       UNION ALL SELECT DISTINCT fold, column_name, NULL FROM m)
SELECT n.fold, n.split, n.row_index, n.feature,
       coalesce(CASE WHEN (CASE WHEN d.applied THEN ln(1 + n.x) ELSE n.x END)::VARCHAR = 'nan' THEN NULL
                     ELSE CASE WHEN d.applied THEN ln(1 + n.x) ELSE n.x END END, 0.0) AS value
FROM n JOIN d ON n.fold = d.fold AND n.split = d.split AND n.feature = d.column_name
UNION ALL
SELECT m.fold, m.split, m.row_index, m.column_name || '_' || coalesce(lv.level, 'nan') AS feature,
       (CASE WHEN lv.level IS NULL THEN (m.val IS NULL)::INT ELSE coalesce((m.val = lv.level)::INT, 0) END)::DOUBLE
FROM m JOIN lv ON m.fold = lv.fold AND m.column_name = lv.column_name
"""

_ORDINAL_CANDIDATES = tb.RENTAL_TEXT + tb.RENTAL_INTEGER

ORDINAL_ENCODE_SQL = _DEDUPED + """,
m AS (""" + "\nUNION ALL\n".join(
    f"SELECT fold, split, row_index, '{c}' AS column_name, {c}::VARCHAR AS v, "
    f"{c if c in tb.RENTAL_INTEGER else 'NULL'}::BIGINT AS iv FROM r" for c in _ORDINAL_CANDIDATES) + """),
n AS (SELECT fold, count(*) AS n FROM r WHERE split = 'train' GROUP BY fold),
d AS (SELECT fold, column_name, count(DISTINCT v) AS k FROM m WHERE split = 'train' GROUP BY fold, column_name),
cat AS (SELECT d.fold, d.column_name FROM d JOIN n USING (fold)
        WHERE d.column_name IN ('season', 'year', 'holiday', 'workingday', 'weather') OR d.k < 0.05 * n.n),
vocab AS (SELECT fold, column_name, v, dense_rank() OVER (PARTITION BY fold, column_name ORDER BY iv, v) - 1 AS code
          FROM (SELECT DISTINCT fold, column_name, v, iv FROM m WHERE split = 'train' AND v IS NOT NULL)),
nul AS (SELECT fold, column_name, bool_or(v IS NULL) AS had_null FROM m WHERE split = 'train' GROUP BY ALL)
SELECT m.fold, m.split, m.row_index, m.column_name,
       (CASE WHEN m.v IS NULL THEN CASE WHEN nul.had_null THEN NULL ELSE -1 END
             ELSE coalesce(vocab.code, -1) END)::BIGINT AS code
FROM m JOIN cat USING (fold, column_name) JOIN nul USING (fold, column_name)
LEFT JOIN vocab ON vocab.fold = m.fold AND vocab.column_name = m.column_name AND vocab.v = m.v
"""
