"""Mixing of sources to target weights by temperature, as a shuffled stream of documents.

Source shares are raised to one exponent between 0 (all equal) and 1 (as they
are). The exponent is bisected until the mix has the wanted entropy or no source
repeats too often. Each source then gets its part of the token budget: whole
passes over its documents and a last one cut short, each in its own random
order. The order is drawn by blocks, so that no source is ever sorted in one
task. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Wanted entropy of the mix, as a share of that of equal weights.
EVENNESS = 0.95
#: A source is passed over at most so often.
PASSES = 4.0
#: Documents of a source are dealt into so many blocks; only the one where the budget ends is sorted.
BLOCKS = 1 << 14
#: Bisection steps.
STEPS = 40


def _tokens(text: Column) -> Column:
    """Number of words."""
    return F.coalesce(F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")), F.lit(0)).cast("long")


def _with(value: Column, body) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)


def _weights(sizes: Column, exponent: Column) -> Column:
    """Normalised weights: sizes to the power of the exponent."""
    powers = _with(F.array_max(sizes), lambda top: F.transform(sizes, lambda x: F.pow(x / top, exponent)))
    return _with(powers, lambda own: _with(_sum(own), lambda total: F.transform(own, lambda x: x / total)))


def _fits(sizes: Column, exponent: Column, evenness: float, passes: float) -> Column:
    """Whether the mix at an exponent repeats no source too often."""
    return _with(_sum(sizes), lambda total: F.forall(
        F.zip_with(_weights(sizes, exponent), sizes, lambda w, x: w * total / x), lambda r: r <= passes))


def _entropy(weights: Column) -> Column:
    return -_sum(F.transform(weights, lambda w: F.when(w > 0, w * F.log(w)).otherwise(0.0)))


def _bisected(wanted) -> Column:
    """The largest exponent of [0, 1], to STEPS binary digits, for which `wanted` holds from 0 up to it."""
    return F.when(wanted(F.lit(1.0)), 1.0).otherwise(F.aggregate(
        F.sequence(F.lit(1), F.lit(STEPS)), F.lit(0.0), lambda low, k: F.when(
            wanted(low + F.pow(F.lit(0.5), k)), low + F.pow(F.lit(0.5), k)).otherwise(low)))


def source_weights(sizes: DataFrame, evenness: float = EVENNESS, passes: float = PASSES) -> DataFrame:
    """weight and passes of each source, from its tokens (source, tokens).

    The exponent is the largest at which the weights' entropy is at least
    `evenness` of its maximum; it is raised again as far as some source would be
    passed over more than `passes` times. Sources without tokens have weight 0.
    """
    rows = sizes.agg(F.array_sort(F.collect_list(F.struct("source", F.col("tokens").cast("double").alias("tokens")))).alias("all"))
    rows = rows.select("all", F.filter(F.transform("all", lambda r: r["tokens"]), lambda x: x > 0).alias("sizes"))
    size = F.col("sizes")
    even = _bisected(lambda e: _entropy(_weights(size, e)) >= evenness * F.log(F.size(size)) - 1e-12)
    rows = rows.select("all", "sizes", even.alias("even"),
                       (1 - _bisected(lambda d: _fits(size, 1 - d, evenness, passes))).alias("least"))
    rows = rows.select("all", "sizes", F.greatest("even", "least").alias("exponent"))
    rows = rows.select("all", "exponent", F.array_max("sizes").alias("top"),
                       _with(F.array_max(size), lambda top: _sum(F.transform(size, lambda x: F.pow(x / top, F.col("exponent"))))).alias("norm"),
                       _sum(size).alias("total"))
    one = rows.select(F.explode("all").alias("one"), "exponent", "top", "norm", "total")
    weight = F.when(F.col("one.tokens") > 0, F.pow(F.col("one.tokens") / F.col("top"), F.col("exponent")) / F.col("norm")).otherwise(0.0)
    return one.select(F.col("one.source").alias("source"), F.col("one.tokens").cast("long").alias("tokens"), "total",
                      "exponent", weight.alias("weight")) \
        .withColumn("passes", F.when(F.col("tokens") > 0, F.round(F.col("weight") * F.col("total") / F.col("tokens"), 9)).otherwise(0.0))


def mixed(docs: DataFrame, evenness: float = EVENNESS, passes: float = PASSES, seed: int = 1) -> DataFrame:
    """The rows of a training stream in which sources have their target weights.

    Returns the columns of `docs`, each row as often as it is passed over, with
    mix_tokens (its words), mix_pass (from 0), mix_block and mix_order: sorted by
    the last three the rows are the stream. The stream has as many tokens as
    `docs`, but for the rows where sources' budgets end: a row is in if its
    first token is. A null source is a source of its own. Rows without words
    never come, as they fill no budget. Repeated rows are dealt out on their own
    where their doc_id differs, else together. Columns named mix_... are replaced.
    """
    names = [c for c in docs.columns if not c.startswith("mix_")]
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select(*names, _tokens(F.col("text")).alias("mix_tokens"), key.alias("mix_source")).where("mix_tokens > 0")
    sizes = docs.select(key.alias("source"), _tokens(F.col("text")).alias("tokens")).groupBy("source").agg(F.sum("tokens").alias("tokens"))
    share = source_weights(sizes, evenness, passes).where("passes > 0").select(
        F.col("source").alias("mix_source"), F.floor("passes").cast("int").alias("mix_last"),
        ((F.col("passes") - F.floor("passes")) * F.col("tokens")).alias("mix_budget"))
    drawn = lambda p: F.xxhash64(F.lit(seed), p, F.col("doc_id"))

    # The last pass over a source ends within one block: blocks before it are whole, later ones out.
    last = docs.select(key.alias("mix_source"), "doc_id", _tokens(F.col("text")).alias("mix_tokens")).where("mix_tokens > 0") \
        .join(share, "mix_source").withColumn("draw", drawn(F.col("mix_last"))) \
        .select("mix_source", "mix_budget", "mix_tokens", "draw", F.pmod("draw", F.lit(BLOCKS)).alias("block"))
    blocks = last.groupBy("mix_source", "mix_budget", "block").agg(F.sum("mix_tokens").alias("tokens"))
    sums = blocks.groupBy("mix_source", "mix_budget").agg(F.array_sort(F.collect_list(F.struct("block", "tokens"))).alias("blocks"))
    start = F.aggregate("blocks", F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-1).cast("long").alias("block"), F.lit(0).cast("long").alias("before")),
                        lambda s, b: F.when(s["sum"] < F.col("mix_budget"), F.struct(
                            (s["sum"] + b["tokens"]).alias("sum"), b["block"].alias("block"), s["sum"].alias("before"))).otherwise(s))
    ends = sums.select("mix_source", "mix_budget", start.alias("end")).select(
        "mix_source", "mix_budget", F.col("end.block").alias("block"), F.col("end.before").alias("before"))
    split = last.select("mix_source", "block", "draw", "mix_tokens").join(ends, ["mix_source", "block"]) \
        .groupBy("mix_source", "mix_budget", "block", "before").agg(F.array_sort(F.collect_list(F.struct("draw", "mix_tokens"))).alias("rows"))
    cut = F.aggregate("rows", F.struct(F.col("before").alias("sum"), F.lit(None).cast("long").alias("draw")),
                      lambda s, r: F.when(s["sum"] < F.col("mix_budget"), F.struct(
                          (s["sum"] + r["mix_tokens"]).alias("sum"), r["draw"].alias("draw"))).otherwise(s))
    cuts = split.select("mix_source", F.col("block").alias("mix_cut_block"), cut["draw"].alias("mix_cut"))

    plan = share.join(cuts, "mix_source", "left").select("mix_source", "mix_last", "mix_cut_block", "mix_cut")
    out = rows.join(plan, "mix_source").withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.col("mix_last"))))
    out = out.withColumn("mix_order", drawn(F.col("mix_pass"))).withColumn("mix_block", F.pmod("mix_order", F.lit(BLOCKS)))
    within = (F.col("mix_block") < F.col("mix_cut_block")) | (F.col("mix_block") == F.col("mix_cut_block")) & (F.col("mix_order") <= F.col("mix_cut"))
    return out.where((F.col("mix_pass") < F.col("mix_last")) | within).select(*names, "mix_tokens", "mix_pass", "mix_block", "mix_order")


def training_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training stream over all documents, without their texts."""
    return mixed(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "source", "mix_tokens", "mix_pass", "mix_block", "mix_order")


def mixed_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """`docs` as a training stream with target weights of their sources."""
    return mixed(docs)
