"""Reading one column of a prediction or label file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_column(spark: SparkSession, path: str, name: str | None = None, data_type: str = "double") -> DataFrame:
    """The column called exactly ``name`` of a headed CSV or Parquet file, as ``data_type``; otherwise the first one.

    The path's ending tells the format. An empty CSV field is null. Only the chosen
    column of a Parquet file is read.
    """
    kind = path.rstrip("/").rsplit(".", 1)[-1].lower()
    if kind == "csv":
        # Names come from the header line itself, because a header's names that differ in case only would be changed.
        header = spark.read.csv(path).first()
        names = list(header or [])
        df = spark.read.csv(path, header=True)
    elif kind == "parquet":
        df = spark.read.parquet(path)
        names = df.columns
    else:
        raise ValueError(f"{path} is neither a CSV nor a Parquet file")
    if not names:
        raise ValueError(f"{path} has no column")
    at = names.index(name) if name in names else 0
    return df.toDF(*[str(i) for i in range(len(names))]).select(F.col(str(at)).cast(data_type).alias(names[at]))
