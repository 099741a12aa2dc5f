"""Intermediate tables in the cluster's shared folder, and connected components over links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.session import work_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` under spark.checkpoint.dir and read it back.

    Later steps then read files that outlive any executor, once computed, and
    only the columns that they use.
    """
    path = work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b); root is the smallest node that links reach.

    Alternates two steps until the links stop changing: each node hands its
    smallest neighbour to its larger neighbours, then to its smaller ones.
    Links become stars around each root. A node with very many neighbours only
    takes part in minima and in joins that adaptive execution can split.
    """
    pair = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    now = stored(links.select(*pair("a", "b")).where("a > b").distinct(), "links")
    seen = None
    while (mark := tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != seen:
        seen = mark
        both = now.union(now.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        wide = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(low, "a")
        now = stored(near.select("a", F.col("low").alias("b"))
                     .union(near.where("b != low").select("b", "low")).distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select("b", "b").distinct())
