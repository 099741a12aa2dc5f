"""Samples whose work is spread over as many tasks as their rows need."""

import math

from pyspark.sql import functions as F

from foldwise.functions import ordering
from foldwise.operators import sampling


def test_bootstrap_draws_are_spread_over_tasks(spark, monkeypatch):
    rows = spark.range(1000).selectExpr("1 as fold", "id as row_index")
    few = sampling.bootstrap_frame(rows, ["fold", "row_index"], 10)
    monkeypatch.setattr(ordering, "TASK_ROWS", 500)
    many = sampling.bootstrap_frame(rows, ["fold", "row_index"], 10)
    assert many.select(F.spark_partition_id()).distinct().count() > 10
    assert few.exceptAll(many).count() == 0 and [r[1] for r in many.groupBy("replicate").agg(F.sum("multiplicity")).collect()] == [800] * 10


def test_clean_split_moves_records_once(spark):
    records = spark.range(997).selectExpr("id % 500 as a", "if(id % 7 = 0, null, 'x') as b")
    split = sampling.clean_split(records, (1, 10))
    n = records.distinct().count()
    assert split.where("split = 'test'").count() == math.ceil(n / 10) and split.count() == n
    ranked = sampling.hashed_rank(records.distinct(), records.columns, 42, "clean-fold").where(F.col("_rank") < math.ceil(n / 10))
    assert ranked.select("a", "b").exceptAll(split.where("split = 'test'").select("a", "b")).count() == 0
    assert "rangepartitioning" not in split._jdf.queryExecution().toString()


def test_last_hash_refuses_to_cut_equal_hashes(spark):
    rows = spark.createDataFrame([(5,), (7,), (7,), (2**59,)], "_h long")
    assert [sampling.last_hash(rows, k) for k in range(5)] == [-1, 5, None, 7, 2**59]


def test_a_shuffle_is_cut_exactly_and_alike_in_any_partitioning(spark):
    rows = spark.range(5003).selectExpr("id % 10 as fold", "if(id % 50 = 0, null, id) as row_index", "id as x")
    for cuts in ([501, 1000, 4000], [0, 5003], []):
        one, many = ({r["x"]: r["part"] for r in part.withColumn("part", sampling.shuffle_parts(part, part.columns, lambda n: cuts, 42, "t")).collect()}
                     for part in (rows.coalesce(1), rows.repartition(7)))
        inner = [c for c in cuts if c < 5003]
        sizes = [b - a for a, b in zip([0, *inner], [*inner, 5003])]
        assert one == many and [list(one.values()).count(i) for i in range(len(sizes))] == sizes
