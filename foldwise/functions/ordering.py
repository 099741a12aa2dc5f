"""Order-dependent work without one unpartitioned window.

A window over a whole table, or over one huge group, runs in a single task.
These helpers split the order into ranges that many tasks handle, then fix up
each range with small per-range tables (counts, carries), which hold one row
per range and never one row per input row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.session import checkpoint_root

#: Rows that one task sorts on average, at most.
TASK_ROWS = 2_000_000


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(df: DataFrame, n_rows: int) -> int:
    """Tasks for ``n_rows`` rows: as many as a shuffle has, and more if one would sort over ``TASK_ROWS`` rows."""
    return max(_num_partitions(df, None), math.ceil(n_rows / TASK_ROWS))


def rank_within(df: DataFrame, group_cols: list[str], order: list[Column | str],
                rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based ordinal of each row within its group, following ``order``.

    ``order`` must be a total order inside each group (add key columns to break
    ties). The table is range-partitioned on ``group_cols + order`` and sorted
    inside each range, so a group that spans several ranges is counted by
    several tasks; a small table of per-range counts turns local positions
    into group ordinals. The result does not depend on how the input was
    partitioned.

    The ranged rows are checkpointed to the shared checkpoint folder before
    they are counted and joined: range bounds come from a sample, and a
    recomputed input in another order could sample other bounds, so both
    uses must read the same materialised ranges.
    """
    n = _num_partitions(df, num_partitions)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sort_cols = [F.col(c) for c in group_cols] + order_cols
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(n, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("_rank_pos", F.monotonically_increasing_id())
              .withColumn("_rank_part", F.spark_partition_id())
              .checkpoint(eager=True))
    per_range = (ranged.groupBy("_rank_part", *group_cols)
                 .agg(F.count(F.lit(1)).alias("_rank_cnt"), F.min("_rank_pos").alias("_rank_first")))
    earlier = Window.partitionBy(*group_cols).orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_range
               .withColumn("_rank_off", F.coalesce(F.sum("_rank_cnt").over(earlier), F.lit(0)))
               .drop("_rank_cnt"))
    if not group_cols:  # one row per range, so the ranged rows stay where they are
        offsets = F.broadcast(offsets)
    joined = ranged.join(offsets, on=["_rank_part", *group_cols], how="inner")
    return (joined
            .withColumn(rank_col, F.col("_rank_off") + F.col("_rank_pos") - F.col("_rank_first"))
            .drop("_rank_part", "_rank_pos", "_rank_first", "_rank_off"))


def fill_forward_backward(df: DataFrame, group_cols: list[str], order_col: str,
                          value_cols: list[str], bucket_width: int = 65536,
                          default: float = 0.0, num_partitions: int | None = None) -> DataFrame:
    """Fill nulls from the previous present value, else the next one, else ``default``.

    Rows are cut into buckets of ``bucket_width`` consecutive ``order_col``
    values, so each window holds at most one bucket. A small table with one row
    per bucket carries the last present value into the next buckets. Only a null
    before all present values takes the next one, which is the group's first, so
    the rows are sorted in one direction only.

    The buckets are dealt to ``num_partitions`` tasks; :func:`tasks_for` gives a number that keeps each one small.
    """
    part = group_cols + ["_bucket"]
    keyed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)).cast("bigint")).repartition(
        _num_partitions(df, num_partitions), *part)
    present = {c: F.when(F.col(c).isNotNull(), F.col(order_col)) for c in value_cols}
    edges = keyed.groupBy(*part).agg(*[F.max_by(c, at).alias("_last_" + c) for c, at in present.items()],
                                     *[F.min_by(c, at).alias("_first_" + c) for c, at in present.items()])
    buckets = Window.partitionBy(*group_cols).orderBy("_bucket")
    earlier = buckets.rowsBetween(Window.unboundedPreceding, -1)
    whole = buckets.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carries = edges.select(*[F.col(c).alias("_of_" + c) for c in part], *[
        F.coalesce(F.last("_last_" + c, ignorenulls=True).over(earlier), F.first("_first_" + c, ignorenulls=True).over(whole),
                   F.lit(default)).alias("_carry_" + c) for c in value_cols])
    upto = Window.partitionBy(*part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.select(*[F.last(c, ignorenulls=True).over(upto).alias(c) if c in value_cols else F.col(c) for c in keyed.columns])
    filled = local.join(F.broadcast(carries), on=[F.col(c).eqNullSafe(F.col("_of_" + c)) for c in part])
    return filled.select(*[F.coalesce(c, "_carry_" + c).alias(c) if c in value_cols else F.col(c) for c in df.columns])


def running_totals(counted: DataFrame, group_cols: list[str], value_col: str, counts: list[str]) -> DataFrame:
    """Add each count's total over its group (``_all_<count>``) and up to the row's value (``_upto_<count>``).

    ``counted`` has one row per group and value. The values are cut into ranges
    that many tasks add up, and a small table of per-range sums turns them into
    totals of the group, so no task holds a whole group.
    """
    checkpoint_root(counted.sparkSession)
    ranged = (counted.repartitionByRange(_num_partitions(counted, None), *group_cols, value_col)
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    group = Window.partitionBy(*group_cols)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_part", *group_cols).agg(*[F.sum(c).alias("_sum_" + c) for c in counts])
    sums = sums.select("_part", *group_cols,
                       *[F.coalesce(F.sum("_sum_" + c).over(earlier), F.lit(0)).alias("_before_" + c) for c in counts],
                       *[F.sum("_sum_" + c).over(group).alias("_all_" + c) for c in counts])
    inside = Window.partitionBy("_part", *group_cols).orderBy(value_col)
    placed = ranged.join(sums, on=["_part", *group_cols])
    return placed.select(*counted.columns, *["_all_" + c for c in counts],
                         *[(F.col("_before_" + c) + F.sum(c).over(inside)).alias("_upto_" + c) for c in counts])


def quantiles_within(values: DataFrame, group_cols: list[str], value_col: str, shares: list[float]) -> DataFrame:
    """Exact quantiles of each group, interpolated linearly, without holding a group in one task.

    Equal values are counted first, and running totals of the counts place them
    within the group. Returns ``group_cols``, ``n`` and ``quantiles`` (one per
    share). Null values are left out, and with them groups without a value.
    """
    keys = [*group_cols, value_col]
    counted = values.where(F.col(value_col).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    placed = running_totals(counted, group_cols, value_col, ["n"]).drop("n").withColumnRenamed("_all_n", "n")
    at = [F.lit(float(q)) * (F.col("n") - 1) for q in shares]
    found = placed.groupBy(*group_cols, "n").agg(
        *[F.min(F.when(F.col("_upto_n") > F.floor(p), F.col(value_col))).alias(f"_low{i}") for i, p in enumerate(at)],
        *[F.min(F.when(F.col("_upto_n") > F.ceil(p), F.col(value_col))).alias(f"_high{i}") for i, p in enumerate(at)])

    def between(i: int, p: Column) -> Column:
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        return F.when(low == high, low).otherwise((F.ceil(p) - p) * low + (p - F.floor(p)) * high)

    return found.select(*group_cols, "n", F.array(*[between(i, p) for i, p in enumerate(at)]).alias("quantiles"))
