"""Column profiles of the fold stores, model routing and fold summaries.

Exact distinct counts melt the table to (column, value) and de-duplicate
map-side; the approximate forms use HyperLogLog and quantile sketches, whose
memory is fixed per column whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import FLOAT_TYPES, is_missing, nan_to_null, string_key
from foldwise.functions.ordering import rank_within, running_totals
from foldwise.operators.features import (CATEGORICAL_SHARE, _melt, categorical_flags,
                                         distinct_value_counts, impute_median_frame)
from foldwise.sources import tables as tb

FOLD_STORES = ["rental_features", "house_listings", "material_samples"]
APPROX_RSD = 0.01
QUANTILE_ACCURACY = 10000
EXACT_BELOW = 200


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def _missing_counts(df: DataFrame, table: str) -> DataFrame:
    types = _types(df)
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(is_missing(F.col(c), t)).alias(c) for c, t in types.items()])
    items = [(c, F.col(c)) for c in types]
    return (_melt(agg, ["_n"], items, "column_name", "n_missing")
            .select(F.lit(table).alias("table_name"), "column_name", F.col("_n").alias("n_rows"), "n_missing"))


def _finish_profile(base: DataFrame, types_by_table: dict[str, dict[str, T.DataType]], distinct_col: str) -> DataFrame:
    type_rows = [(t, c, dt.simpleString(), isinstance(dt, T.StringType),
                  isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)))
                 for t, cols in types_by_table.items() for c, dt in cols.items()]
    spark = base.sparkSession
    meta = spark.createDataFrame(type_rows, "table_name string, column_name string, data_type string, "
                                            "is_text boolean, is_integer boolean")
    joined = base.join(F.broadcast(meta), on=["table_name", "column_name"], how="inner")
    is_cat = F.col("is_text") | (F.col("is_integer") & (F.col(distinct_col) < CATEGORICAL_SHARE * F.col("n_rows")))
    return joined.withColumn("is_categorical", is_cat).drop("is_text", "is_integer")


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the three fold stores: type, rows, missing, distinct values, categorical or not.

    Per table: the categorical share of its columns and the largest distinct
    count. All stored rows count, repeats included.
    """
    parts, types_by_table = [], {}
    for name in FOLD_STORES:
        df = tb.read_table(spark, tables_dir, name, check=False)
        types = _types(df)
        types_by_table[name] = types
        distinct = distinct_value_counts(df.withColumn("table_name", F.lit(name)), ["table_name"], types)
        parts.append(_missing_counts(df, name).join(distinct, on=["table_name", "column_name"], how="inner"))
    base = parts[0]
    for p in parts[1:]:
        base = base.unionByName(p)
    prof = _finish_profile(base, types_by_table, "n_distinct")
    per_table = prof.groupBy("table_name").agg(
        F.avg(F.col("is_categorical").cast("double")).alias("cat_share"), F.max("n_distinct").alias("max_distinct"))
    return prof.join(per_table, on="table_name").select(
        "table_name", "column_name", "data_type", "n_rows", "n_missing", "n_distinct", "is_categorical",
        "cat_share", "max_distinct")


def approx_column_profile(spark: SparkSession, tables_dir: str, rsd: float = APPROX_RSD) -> DataFrame:
    """The column profile with HyperLogLog distinct counts (relative error ``rsd``).

    The table is melted to (column, value) and one sketch is kept per column
    in a grouped aggregate: memory per column is fixed, and wide tables do not
    build one huge aggregation buffer. Columns whose estimate is small are counted exactly in a second pass that
    only touches those columns; their distinct sets are small, so the pass
    combines map-side to almost nothing.
    """
    parts, types_by_table = [], {}
    for name in FOLD_STORES:
        df = tb.read_table(spark, tables_dir, name, check=False)
        types = _types(df)
        types_by_table[name] = types
        melted = _melt(df, [], [(c, string_key(F.col(c), t)) for c, t in types.items()], "column_name", "_v")
        est = {r["column_name"]: r["n"] for r in melted.groupBy("column_name").agg(
            F.approx_count_distinct("_v", rsd).alias("n")).collect()}
        small = {c: types[c] for c in types if est[c] <= EXACT_BELOW}
        rows = [(name, c, int(est[c])) for c in types]
        approx = spark.createDataFrame(rows, "table_name string, column_name string, n_distinct_approx bigint")
        if small:
            exact = distinct_value_counts(df.withColumn("table_name", F.lit(name)), ["table_name"], small)
            approx = (approx.join(exact, on=["table_name", "column_name"], how="left")
                      .select("table_name", "column_name",
                              F.coalesce("n_distinct", "n_distinct_approx").alias("n_distinct_approx")))
        parts.append(_missing_counts(df, name).join(approx, on=["table_name", "column_name"], how="inner"))
    base = parts[0]
    for p in parts[1:]:
        base = base.unionByName(p)
    prof = _finish_profile(base, types_by_table, "n_distinct_approx")
    return prof.select("table_name", "column_name", "data_type", "n_rows", "n_missing", "n_distinct_approx",
                       "is_categorical")


def route_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and fold, the booster family to tune first.

    The categorical-friendly family when more than 30% of the feature columns
    are categorical or some column has more than 50 distinct values, else
    the numeric one.
    """
    sources = [
        ("rental", tb.rental_features(spark, tables_dir), None),
        ("house", tb.house_listings(spark, tables_dir), tb.HOUSE_LABEL),
        ("material", tb.material_samples(spark, tables_dir), tb.MATERIAL_LABEL),
    ]
    out = None
    for dataset, df, label in sources:
        types = {c: t for c, t in _types(df).items() if c not in tb.POSITION and c != label}
        train = df.filter(F.col("split") == "train")
        flags = categorical_flags(train, ["fold"], types, nan_is_value=True)
        agg = flags.groupBy("fold").agg(F.avg(F.col("is_categorical").cast("double")).alias("cat_share"),
                                        F.max("n_distinct").alias("max_distinct"))
        agg = agg.select(F.lit(dataset).alias("dataset"), "fold", "cat_share", "max_distinct")
        out = agg if out is None else out.unionByName(agg)
    first = F.when((F.col("cat_share") > 0.3) | (F.col("max_distinct") > 50), "catboost").otherwise("lightgbm")
    return out.withColumn("first_family", first)


def dataset_summary(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """Per rental fold and split: positions, labelled positions, label mean and most frequent labels.

    A position is labelled if it has a label row, also one whose count is null.
    """
    feats = tb.rental_features(spark, tables_dir).select(*tb.POSITION)
    labels = tb.rental_targets(spark, tables_dir).withColumn("_labelled", F.lit(True))
    labelled = feats.join(labels, on=tb.POSITION, how="left")
    sizes = labelled.groupBy("fold", "split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("_labelled").alias("n_labelled"),
        F.avg(F.col("count").cast("double")).alias("label_mean"))
    freq = (labelled.filter(F.col("count").isNotNull()).groupBy("fold", "split", "count")
            .agg(F.count(F.lit(1)).alias("_freq")))
    ranked = rank_within(freq, ["fold", "split"], [F.col("_freq").desc(), F.col("count").asc()], rank_col="_r")
    tops = (ranked.filter(F.col("_r") < top).groupBy("fold", "split")
            .agg(F.array_sort(F.collect_list(F.struct("_r", "count"))).alias("_top")))
    joined = sizes.join(tops, on=["fold", "split"], how="left")
    labels = F.coalesce(F.transform("_top", lambda x: x["count"]), F.array().cast("array<bigint>"))
    return joined.select("fold", "split", "n_rows", "n_labelled", "label_mean", labels.alias("top_labels"))


def approx_median_impute(spark: SparkSession, tables_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per fold and real-valued rental column, an approximate training median and the values it fills.

    The median is a stored value whose rank is within ``n / accuracy`` of the
    middle; its sketch has a fixed size per column, unlike the exact median.
    """
    train = tb.rental_features(spark, tables_dir).filter(F.col("split") == "train")
    agg = train.groupBy("fold").agg(
        *[F.percentile_approx(nan_to_null(F.col(c)), 0.5, accuracy).alias("m_" + c) for c in tb.RENTAL_REAL],
        *[F.count_if(is_missing(F.col(c))).alias("k_" + c) for c in tb.RENTAL_REAL])
    items = [(c, F.struct(F.col("m_" + c).alias("fill_value"), F.col("k_" + c).alias("missing")))
             for c in tb.RENTAL_REAL]
    melted = _melt(agg, ["fold"], items, "column_name", "_s")
    return melted.select("fold", "column_name", "_s.fill_value",
                         F.when(F.col("_s.fill_value").isNull(), F.lit(0)).otherwise(F.col("_s.missing"))
                         .cast("bigint").alias("n_filled"))


def approx_winsorize(spark: SparkSession, tables_dir: str, accuracy: int = QUANTILE_ACCURACY,
                     lower_q: float = 0.01, upper_q: float = 0.99) -> DataFrame:
    """Per fold, approximate 1st and 99th percentile clipping bounds of each numeric rental column.

    Bounds come from quantile sketches (rank error ``n / accuracy``) after
    median imputation; the clipped counts are exact for the bounds returned.
    """
    train = tb.rental_features(spark, tables_dir).filter(F.col("split") == "train")
    filled = impute_median_frame(train, ["fold"], tb.RENTAL_NUMERIC, accuracy)
    bounds = filled.groupBy("fold").agg(
        *[F.percentile_approx(F.col(c), F.array(F.lit(lower_q), F.lit(upper_q)), accuracy).alias(c)
          for c in tb.RENTAL_NUMERIC])
    items = [(c, F.col(c)) for c in tb.RENTAL_NUMERIC]
    long_bounds = _melt(bounds, ["fold"], items, "column_name", "_b").select(
        "fold", "column_name", F.col("_b")[0].alias("lower"), F.col("_b")[1].alias("upper"))
    values = _melt(filled, ["fold"], [(c, F.col(c).cast("double")) for c in tb.RENTAL_NUMERIC], "column_name", "x")
    clipped = values.join(F.broadcast(long_bounds), on=["fold", "column_name"], how="inner").groupBy("fold", "column_name").agg(
        F.count_if((F.col("x") < F.col("lower")) | (F.col("x") > F.col("upper"))).alias("n_clipped"))
    return long_bounds.join(clipped, on=["fold", "column_name"], how="left").select(
        "fold", "column_name", "lower", "upper", F.coalesce("n_clipped", F.lit(0)).alias("n_clipped"))


DATASET_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT fold, split, row_index FROM rental_features),
     j AS (SELECT r.*, t.count, t.labelled IS NOT NULL AS labelled FROM r LEFT JOIN (SELECT *, true AS labelled FROM rental_targets) t USING (fold, split, row_index)),
     s AS (SELECT fold, split, count(*) AS n_rows, count(*) FILTER (WHERE labelled) AS n_labelled, avg(count) AS label_mean
           FROM j GROUP BY fold, split),
     fq AS (SELECT fold, split, count AS v, count(*) AS c FROM j WHERE count IS NOT NULL GROUP BY ALL),
     tp AS (SELECT fold, split, list(v ORDER BY c DESC, v ASC)[1:5] AS top FROM fq GROUP BY fold, split)
SELECT s.fold, s.split, s.n_rows, s.n_labelled, s.label_mean, coalesce(tp.top, []::BIGINT[]) AS top_labels
FROM s LEFT JOIN tp USING (fold, split)
"""


def _store_columns() -> dict[str, list[tuple[str, str]]]:
    """Column names and SQL type names of the three fold stores."""
    rental = [(f.name, f.dataType.simpleString()) for f in tb.RENTAL_FEATURES_SCHEMA.fields]
    house = [(f.name, f.dataType.simpleString()) for f in tb.HOUSE_SCHEMA.fields]
    material = ([("fold", "int"), ("split", "string"), ("row_index", "bigint"), ("number_of_elements", "bigint")]
                + [(c, "double") for c in tb.MATERIAL_FEATURES[1:]] + [(tb.MATERIAL_LABEL, "double")])
    return {"rental_features": rental, "house_listings": house, "material_samples": material}


def _q(c: str) -> str:
    return '"' + c + '"'


def _distinct_sql(c: str, dtype: str, nan_is_value: bool) -> str:
    if dtype == "double" and not nan_is_value:
        return f"count(DISTINCT CASE WHEN {_q(c)}::VARCHAR = 'nan' THEN NULL ELSE {_q(c)} END)"
    return f"count(DISTINCT {_q(c)})"


def _missing_sql(c: str, dtype: str) -> str:
    extra = f" OR {_q(c)}::VARCHAR = 'nan'" if dtype == "double" else ""
    return f"count(*) FILTER (WHERE {_q(c)} IS NULL{extra})"


def _column_profile_sql() -> str:
    parts = []
    for table, cols in _store_columns().items():
        for c, dtype in cols:
            cat = "true" if dtype == "string" else (
                f"{_distinct_sql(c, dtype, False)} < 0.05 * count(*)" if dtype in ("int", "bigint") else "false")
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{dtype}' AS data_type, "
                         f"count(*) AS n_rows, {_missing_sql(c, dtype)} AS n_missing, "
                         f"{_distinct_sql(c, dtype, False)} AS n_distinct, {cat} AS is_categorical FROM {table}")
    return ("WITH p AS (" + "\nUNION ALL\n".join(parts) + """),
t AS (SELECT table_name, avg(is_categorical::INT) AS cat_share, max(n_distinct) AS max_distinct
      FROM p GROUP BY table_name)
SELECT p.*, t.cat_share, t.max_distinct FROM p JOIN t USING (table_name)
""")


COLUMN_PROFILE_SQL = _column_profile_sql()


def _route_model_sql() -> str:
    sources = {"rental": ("(SELECT DISTINCT * FROM rental_features)", "rental_features", None),
               "house": ("house_listings", "house_listings", tb.HOUSE_LABEL),
               "material": ("material_samples", "material_samples", tb.MATERIAL_LABEL)}
    parts = []
    for dataset, (src, table, label) in sources.items():
        for c, dtype in _store_columns()[table]:
            if c in tb.POSITION or c == label:
                continue
            k = _distinct_sql(c, dtype, True)
            cat = "true" if dtype == "string" else (f"{k} < 0.05 * count(*)" if dtype in ("int", "bigint") else "false")
            parts.append(f"SELECT '{dataset}' AS dataset, fold, {k} AS k, {cat} AS is_cat "
                         f"FROM {src} WHERE split = 'train' GROUP BY fold")
    return ("WITH p AS (" + "\nUNION ALL\n".join(parts) + """)
SELECT dataset, fold, avg(is_cat::INT) AS cat_share, max(k) AS max_distinct,
       CASE WHEN avg(is_cat::INT) > 0.3 OR max(k) > 50 THEN 'catboost' ELSE 'lightgbm' END AS first_family
FROM p GROUP BY dataset, fold
""")


ROUTE_MODEL_SQL = _route_model_sql()


def scoring_shift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold and feature, how far the test rows lie from the training rows.

    Reports the missing shares, the test values that training never met (for
    numbers and times: outside its range) and the distance between the two
    distributions: total variation for text, Kolmogorov-Smirnov otherwise. Each
    value is counted once per split, and the counts are added up over ranges of
    values. Folds without rows in both splits are left out.
    """
    rows = tb.rental_features(spark, tables_dir)
    types = {c: t for c, t in _types(rows).items() if c in tb.RENTAL_FEATURES}

    def value(c: str, t: T.DataType) -> Column:
        cell = F.unix_micros(c) if isinstance(t, T.TimestampType) else F.col(c)
        own = "text" if isinstance(t, T.StringType) else "real" if isinstance(t, FLOAT_TYPES) else "whole"
        kinds = {"text": "string", "whole": "bigint", "real": "double"}
        return F.when(~is_missing(F.col(c), t), F.struct(
            *[(cell if k == own else F.lit(None)).cast(to).alias(k) for k, to in kinds.items()]))

    cells = _melt(rows, ["fold", "split"], [(c, value(c, t)) for c, t in types.items()], "column_name", "value")
    of = lambda split, there: F.count_if((F.col("split") == split) & (F.col("value").isNotNull() == F.lit(there)))
    counted = cells.groupBy("fold", "column_name", "value").agg(
        of("train", True).alias("train"), of("test", True).alias("test"),
        of("train", False).alias("no_train"), of("test", False).alias("no_test"))
    placed = running_totals(counted, ["fold", "column_name"], "value", ["train", "test"])
    is_text = F.col("value.text").isNotNull()
    share = lambda c, split: F.try_divide(F.col(c + split), F.col("_all_" + split))
    unknown = (F.col("train") == 0) & (is_text | F.col("_upto_train").isin(0, F.col("_all_train")))
    apart = placed.groupBy("fold", "column_name", "_all_train", "_all_test").agg(
        F.sum("no_train").alias("no_train"), F.sum("no_test").alias("no_test"),
        F.coalesce(F.sum(F.when(unknown, F.col("test"))), F.lit(0)).alias("n_new"),
        (F.sum(F.when(is_text, F.abs(share("", "train") - share("", "test")))) / 2).alias("variation"),
        F.max(F.when(F.col("value").isNotNull(), F.abs(share("_upto_", "train") - share("_upto_", "test")))).alias("steps"))
    missing = lambda split: F.try_divide(F.col("no_" + split), F.col("no_" + split) + F.col("_all_" + split))
    return apart.select(
        "fold", "column_name", missing("train").alias("missing_train"), missing("test").alias("missing_test"), "n_new",
        F.when(F.col("variation") > 1, 1.0).otherwise(F.coalesce("variation", "steps")).alias("distance")).where("missing_train IS NOT NULL AND missing_test IS NOT NULL")


SCORING_SHIFT_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental_features),
     x AS (SELECT fold, split, season, year, holiday, workingday, weather FROM r),
     y AS (SELECT fold, split, station_id::DOUBLE AS station_id, epoch_us(recorded_at)::DOUBLE AS recorded_at,
                  month::DOUBLE AS month, hour::DOUBLE AS hour,
                  CASE WHEN temp::VARCHAR <> 'nan' THEN temp END AS temp,
                  CASE WHEN feel_temp::VARCHAR <> 'nan' THEN feel_temp END AS feel_temp,
                  CASE WHEN humidity::VARCHAR <> 'nan' THEN humidity END AS humidity,
                  CASE WHEN windspeed::VARCHAR <> 'nan' THEN windspeed END AS windspeed FROM r),
     cells AS (SELECT fold, split, column_name, v AS word, NULL::DOUBLE AS number FROM x
               UNPIVOT INCLUDE NULLS (v FOR column_name IN (season, year, holiday, workingday, weather))
               UNION ALL
               SELECT fold, split, column_name, NULL, v FROM y
               UNPIVOT INCLUDE NULLS (v FOR column_name IN (station_id, recorded_at, month, hour, temp, feel_temp,
                                                            humidity, windspeed))),
     sizes AS (SELECT fold, column_name, count(*) FILTER (WHERE split = 'train') AS rows_train,
                      count(*) FILTER (WHERE split = 'test') AS rows_test,
                      count(coalesce(word, number::VARCHAR)) FILTER (WHERE split = 'train') AS n_train,
                      count(coalesce(word, number::VARCHAR)) FILTER (WHERE split = 'test') AS n_test,
                      min(number) FILTER (WHERE split = 'train') AS low, max(number) FILTER (WHERE split = 'train') AS high
               FROM cells GROUP BY ALL),
     counts AS (SELECT fold, column_name, word, number, count(*) FILTER (WHERE split = 'train') AS train,
                       count(*) FILTER (WHERE split = 'test') AS test
                FROM cells WHERE word IS NOT NULL OR number IS NOT NULL GROUP BY ALL),
     steps AS (SELECT *, sum(train) OVER w AS upto_train, sum(test) OVER w AS upto_test FROM counts
               WINDOW w AS (PARTITION BY fold, column_name ORDER BY number)),
     apart AS (SELECT fold, column_name,
                      coalesce(sum(test) FILTER (WHERE CASE WHEN word IS NOT NULL THEN train = 0
                                                            ELSE low IS NULL OR number < low OR number > high END), 0) AS n_new,
                      CASE WHEN any_value(n_train) > 0 AND any_value(n_test) > 0 THEN
                          CASE WHEN count(word) > 0 THEN sum(abs(train / n_train - test / n_test)) / 2
                               ELSE max(abs(upto_train / n_train - upto_test / n_test)) END END AS distance
               FROM steps JOIN sizes USING (fold, column_name) GROUP BY fold, column_name)
SELECT fold, column_name, 1 - n_train / rows_train AS missing_train, 1 - n_test / rows_test AS missing_test,
       coalesce(n_new, 0) AS n_new, distance
FROM sizes LEFT JOIN apart USING (fold, column_name) WHERE rows_train > 0 AND rows_test > 0
"""
