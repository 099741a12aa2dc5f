"""Document fingerprints by winnowing.

Every run of GRAM characters is hashed, and in every window of WINDOW such runs
the smallest hash is chosen, the rightmost one if several are equal. Two texts
that share GRAM + WINDOW - 1 characters in a row share a chosen hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.words import _STEP, mix

GRAM = 16
#: Small, so that short texts have several chosen hashes too.
WINDOW = 16
#: Characters that one numpy pass works on.
RUN_CHARS = 1 << 18


def _sliding(x: np.ndarray, width: int, joined) -> np.ndarray:
    """`joined` over every `width` values in a row, in steps that double what is joined; width is a power of two."""
    k = 1
    while k < width and len(x):
        x = joined(x[:-k], x[k:], k)
        k *= 2
    return x


def _winnowed(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    points = mix(points + np.uint64(1))
    with np.errstate(over="ignore"):
        grams = _sliding(points, GRAM, lambda a, b, k: a * np.uint64(pow(_STEP, k, 2**64)) + b)
    sizes = np.array([len(t) for t in texts])
    first = np.cumsum(sizes) - sizes
    at = np.arange(len(points)) - np.repeat(first, sizes)
    # The smallest value has the smallest hash and then the largest position.
    low = np.uint64(2**32 - 1)
    keys = (mix(grams) & ~low) | (low - at[:len(grams)].astype(np.uint64))
    least = _sliding(keys, WINDOW, lambda a, b, k: np.minimum(a, b))
    for text, size, a in zip(texts, sizes.tolist(), first.tolist()):
        count = size - GRAM + 1
        if count >= WINDOW:
            own = least[a:a + count - WINDOW + 1]
            own = own[np.append(True, own[1:] != own[:-1])]
        elif count > 0:
            own = keys[a:a + count].min(keepdims=True)
        elif size:
            whole = np.sum(points[a:a + size] * np.arange(1, size + 1, dtype=np.uint64), keepdims=True, dtype=np.uint64)
            own = (mix(whole) & ~low) | low
        else:
            own = keys[:0]
        yield (own >> np.uint64(32)).astype(np.uint32), (low - (own & low)).astype(np.int64)


def winnow(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The chosen hashes of each text and their positions, in order.

    A text with fewer than GRAM characters has one hash, of the whole text, and
    an empty text none.
    """
    run, size = [], 0
    for t in texts:
        if run and size + len(t) > RUN_CHARS:
            yield from _winnowed(run)
            run, size = [], 0
        run.append(t)
        size += len(t)
    if run:
        yield from _winnowed(run)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common hashes among all distinct ones of two fingerprints; two empty ones are alike."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, hashes and positions of every row; a null text counts as empty and repeated rows give repeated results."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(winnow([t or "" for t in batch.column("text").to_pylist()]))
            yield pa.record_batch([batch.column("doc_id"), pa.array([h.astype(np.int64) for h, _ in found], pa.list_(pa.int64())),
                                   pa.array([p for _, p in found], pa.list_(pa.int64()))], names=["doc_id", "hashes", "positions"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, hashes array<long>, positions array<long>")


def beside_next(docs: DataFrame) -> DataFrame:
    """doc_id, text, part and ahead: every document, in parts that are sorted and where the next document follows each.

    The parts are ranges of doc_id. The first document of a part also closes the
    part before, with ahead set, and that of the first part closes the last. A
    null doc_id comes first; repeated ones are ordered by text.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.coalesce("doc_id", F.lit(-2**63))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = docs.select(place.alias("place")).repartitionByRange(parts, "place")
    firsts = np.sort([r[0] for r in ranges.groupBy(F.spark_partition_id()).agg(F.min("place")).select("min(place)").collect()])

    @F.pandas_udf("array<int>")
    def parts_of(places):
        """Twice the part's number; for a part's first document also twice the number of the part before, plus one."""
        at = np.searchsorted(firsts, places.to_numpy(), side="right") - 1
        starts = firsts[at] == places.to_numpy()
        return places.__class__([[2 * a, 2 * ((a - 1) % len(firsts)) + 1] if s else [2 * a] for a, s in zip(at.tolist(), starts.tolist())])

    dealt = docs.withColumn("code", F.explode(parts_of(place)))
    dealt = dealt.select("doc_id", "text", F.shiftright("code", 1).alias("part"), (F.col("code") % 2 == 1).alias("ahead"))
    return dealt.repartition("part").sortWithinPartitions("part", "ahead", "doc_id", "text")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last: list = []
    for batch in batches:
        rows = last + list(zip(*[batch.column(c).to_pylist() for c in ("doc_id", "text", "part", "ahead")]))
        last = rows[-1:]
        own = list(winnow([r[1] for r in rows]))
        pairs = [i for i in range(len(rows) - 1) if not rows[i][3] and rows[i][2] == rows[i + 1][2]]
        edited = []
        for i in pairs:
            text, cut = rows[i][1], len(rows[i][1]) // 4
            edited.append(text[:len(text) - cut] + rows[i + 1][1][:cut])
        out = []
        for i, text, (hashes, _) in zip(pairs, edited, winnow(edited)):
            mine = own[i][0]
            out.append((rows[i][0], len(rows[i][1]), hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest(),
                        mine.astype(">u4").tobytes().hex(), hashes.astype(">u4").tobytes().hex(),
                        likeness(mine, hashes), likeness(mine, own[i + 1][0])))
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        yield pa.record_batch([pa.array([r[k] for r in out], t) for k, t in enumerate(types)], names=names)


def edit_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fingerprints take an edit: each document against itself with its last quarter replaced, and against the next.

    The last quarter of the characters is replaced by as many from the beginning
    of the next document in order of doc_id, or by all it has. Fingerprints are
    the chosen hashes in order, eight hexadecimal digits each.
    """
    return beside_next(spark.read.parquet(f"{tables_dir}/documents.parquet")).mapInArrow(_compared, (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"))
