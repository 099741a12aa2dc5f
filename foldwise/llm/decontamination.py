"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes some words of a short span and ignores the others, by a fixed
mask, so that a replaced word at an ignored position doesn't hide the match.
Seeds of documents and of benchmark items are joined, the spans around each
match are compared word by word, and matches that lie in line are put together.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Positions of a span of SPAN words that each mask compares.
MASKS = ((0, 1, 2, 4, 7), (0, 2, 3, 6, 7), (0, 1, 4, 5, 7))
SPAN = 8
#: A passage counts if so many of its words are the same, or SHARE in a hundred of the item's words if that is less.
WORDS = 13
#: ... and so many in a hundred of the words from its first to its last match.
SHARE = 80
#: Seeds of documents are first held against this many leading bits of the items' seeds.
FILTER_BITS = 22


def _spans(texts: DataFrame, key: str) -> DataFrame:
    """key, length, at and the hashes w0, w1, ... of SPAN words in a row, for every position of each text."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    hashed = texts.select(key, F.transform(words, lambda w: F.hash(w)).alias("w"))
    shifted = [F.slice("w", k + 1, F.size("w")).alias(f"w{k}") for k in range(SPAN)]
    spans = hashed.where(F.size("w") >= SPAN).select(key, F.size("w").alias("length"), F.posexplode(F.arrays_zip(*shifted)).alias("at", "span"))
    return spans.select(key, "length", "at", "span.*").where(F.col(f"w{SPAN - 1}").isNotNull())


def _seeds(spans: DataFrame) -> DataFrame:
    seeds = [F.xxhash64(F.lit(m), *[F.col(f"w{k}") for k in mask]) for m, mask in enumerate(MASKS)]
    return spans.withColumn("seed", F.explode(F.array(*seeds)))


def _with_longest(lines: DataFrame) -> DataFrame:
    """Adds same_words and low, the matches and the first match of the longest passage among the sorted positions `words`.

    A passage goes from the beginning of one run of matches to the end of the
    same or a later run, and SHARE in a hundred of its words match.
    """
    places = "sequence(0, size(words) - 1)"
    lines = lines.withColumn("starts", F.expr(f"filter({places}, i -> i = 0 or words[i] > words[i - 1] + 1)"))
    lines = lines.withColumn("ends", F.expr(f"filter({places}, i -> i = size(words) - 1 or words[i + 1] > words[i] + 1)"))
    last = f"array_max(filter(ends, b -> b >= a and (b - a + 1) * 100 >= (words[b] - words[a] + 1) * {SHARE}))"
    longest = F.expr(f"array_min(transform(starts, a -> named_struct('less', a - 1 - {last}, 'low', words[a])))")
    return lines.withColumn("longest", longest).withColumn("same_words", -F.col("longest.less")).withColumn("low", F.col("longest.low"))


def passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item: doc_id, item_id, first_word, same_words and item_words.

    Words are runs of letters and digits, in lower case. same_words counts the
    words that are equal at the same distance from the passage's beginning, at
    the position first_word of the document; item_words is the item's length.
    Of several passages of one item in a document the longest is returned, and
    the first of equally long ones. Items and texts that are null or have fewer
    than SPAN words match nothing. Items with equal texts all match. Rows with a
    null doc_id or item_id are left out; repeated rows count once.
    """
    items = _seeds(_spans(benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct(), "item_id"))
    items = items.select("seed", "item_id", F.col("length").alias("item_words"), F.col("at").alias("item_at"),
                         *[F.col(f"w{k}").alias(f"i{k}") for k in range(SPAN)])
    slot = lambda: F.shiftrightunsigned("seed", 64 - FILTER_BITS).alias("slot")
    # At most 2**FILTER_BITS numbers, however large the benchmark is.
    slots = F.broadcast(items.select(slot()).distinct())
    found = _seeds(_spans(docs.where("doc_id is not null and text is not null").select("doc_id", "text"), "doc_id"))
    found = found.withColumn("slot", slot()).join(slots, "slot", "left_semi").drop("slot", "length")
    same: Column = F.array(*[F.when(F.col(f"w{k}") == F.col(f"i{k}"), F.col("item_at") + k) for k in range(SPAN)])
    met = found.join(items, "seed").select("doc_id", "item_id", "item_words", (F.col("at") - F.col("item_at")).alias("shift"),
                                           F.explode(same).alias("word")).where("word is not null")
    lines = met.groupBy("doc_id", "item_id", "item_words", "shift").agg(
        F.array_sort(F.collect_set("word")).alias("words"))
    enough = F.least(F.lit(100 * WORDS), F.col("item_words") * SHARE)
    good = _with_longest(lines.where(F.size("words") * 100 >= enough)).where(F.col("same_words") * 100 >= enough)
    best = F.min(F.struct((-F.col("same_words")).alias("less"), (F.col("shift") + F.col("low")).alias("first_word"), "item_words"))
    return good.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.first_word", (-F.col("best.less")).alias("same_words"), "best.item_words")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    read = spark.read.parquet
    return passages(read(f"{tables_dir}/documents.parquet"), read(f"{tables_dir}/benchmark.parquet"))


def uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """`docs` without those that hold a passage of an item of the benchmark table."""
    leaks = passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
