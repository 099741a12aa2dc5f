"""Writing predictions: headed CSV per member and a checked single-precision export.

Writes go to fresh folders and are committed by Spark's output committer, so
a failed job leaves no half-written result under the final name. Checks
(null or NaN predictions) run before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import valid_number
from foldwise.session import work_path
from foldwise.sources import tables as tb

CSV_SCHEMA = T.StructType([
    T.StructField("fold", T.IntegerType()), T.StructField("split", T.StringType()),
    T.StructField("row_index", T.LongType()), T.StructField("prediction", T.DoubleType()),
])


def write_member_csvs(preds: DataFrame, out_dir: str, members: list[str] = ("run_id", "member"),
                      order: list[str] = ("fold", "split", "row_index")) -> None:
    """One headed CSV dataset per member, rows in position order.

    The table is range-partitioned on (member, position) and sorted inside
    each range, so a large member is written by several tasks as ordered part
    files (part-00000, part-00001, ...) whose concatenation is in position
    order. Null is an empty field, NaN is written as ``NaN``.
    """
    keys = list(members) + list(order)
    n = int(preds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (preds.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
     .write.mode("errorifexists").partitionBy(*members)
     .option("header", True).option("nullValue", "").option("nanValue", "NaN")
     .csv(out_dir))


def read_member_csvs(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType(CSV_SCHEMA.fields + [T.StructField("run_id", T.StringType()),
                                               T.StructField("member", T.StringType())])
    return (spark.read.schema(schema).option("header", True).option("nullValue", "").option("nanValue", "NaN")
            .csv(out_dir))


def write_prediction_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each member's predictions written as a headed CSV in position order, then read back."""
    preds = tb.model_predictions(spark, tables_dir).select(
        "run_id", "member", "fold", "split", "row_index", "prediction")
    out_dir = out_dir or work_path(spark, "prediction-csv")
    write_member_csvs(preds, out_dir)
    return read_member_csvs(spark, out_dir).select("run_id", "member", "fold", "split", "row_index", "prediction")


def member_rejections(preds: DataFrame, member_key: list[str] = ("run_id", "member")) -> DataFrame:
    """Members with at least one null or NaN prediction, with their counts of each."""
    return (preds.groupBy(*member_key)
            .agg(F.count_if(F.col("prediction").isNull()).alias("n_null"),
                 F.count_if(F.col("prediction").isNotNull() & F.isnan("prediction")).alias("n_nan"))
            .filter((F.col("n_null") + F.col("n_nan")) > 0))


def export_float32(preds: DataFrame, out_dir: str, member_key: list[str] = ("run_id", "member")
                   ) -> tuple[DataFrame, DataFrame]:
    """Write accepted members' predictions as 32-bit floats; reject whole members with null or NaN.

    The per-member check is an aggregate joined back by member (one row per
    member), so a member holding a third of all rows is still checked by
    many tasks. Returns the export read back and the rejection report.
    """
    spark = preds.sparkSession
    rejected = member_rejections(preds, list(member_key))
    accepted = preds.join(rejected.select(*member_key), on=list(member_key), how="left_anti")
    accepted.withColumn("prediction", F.col("prediction").cast("float")) \
        .write.mode("errorifexists").parquet(f"{out_dir}/export")
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return spark.read.parquet(f"{out_dir}/export"), spark.read.parquet(f"{out_dir}/rejected")


def export_predictions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every member's predictions as single-precision values; members with null or NaN refused whole."""
    preds = tb.model_predictions(spark, tables_dir).select(
        "run_id", "member", "fold", "split", "row_index", "prediction")
    exported, _ = export_float32(preds, out_dir or work_path(spark, "prediction-export"))
    return exported.select("run_id", "member", "fold", "split", "row_index", "prediction")


EXPORT_PREDICTIONS_SQL = """
WITH p AS (SELECT DISTINCT run_id, member, fold, split, row_index, prediction FROM model_predictions),
     bad AS (SELECT DISTINCT run_id, member FROM p WHERE prediction IS NULL OR (prediction::VARCHAR = 'nan'))
SELECT run_id, member, fold, split, row_index, prediction::FLOAT AS prediction
FROM p ANTI JOIN bad USING (run_id, member)
"""

WRITE_PREDICTION_CSV_SQL = """
SELECT DISTINCT run_id, member, fold, split, row_index, prediction FROM model_predictions
"""


def require_valid(df: DataFrame, col: str, what: str) -> DataFrame:
    """Fail the job when any value of ``col`` is null or NaN; nothing downstream gets written."""
    bad = df.filter(~valid_number(col)).limit(1).count()
    if bad:
        raise ValueError(f"{what}: null or NaN in {col}")
    return df
