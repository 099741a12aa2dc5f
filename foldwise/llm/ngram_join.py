"""Near-duplicate documents: a Jaccard join of word n-gram sets by blocked matrix products.

Documents are rows of a sparse matrix whose columns are n-grams. Products of
all rows with all others are out of reach, so rows first meet by blocks of
columns: the columns are split into so many blocks that two sets which are
similar enough agree on at least one whole block. Rows that share the content
of a block, directly or through others, form a cluster, and every pair that can
link is inside one. Within clusters the product of rows accumulates overlap
counts block of columns by block, and pairs below the overlap that their sizes
demand are discarded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.stored import components, stored
from foldwise.llm.words import grouped, mix, normalised, shingle_sets

#: Each class of set sizes reaches to this multiple of the one before.
CLASS_GROWTH = 1.2
#: Column blocks beyond those that differences can touch, as a share of them.
SPARE = 0.5
#: So many of the commonest n-grams are kept out of column blocks, as they say least about what is alike.
COMMON = 1 << 18
#: Rows of one side of a matrix product; a larger cluster is dealt out as pairs of such blocks.
BLOCK_ROWS = 512
#: Columns of one step of a matrix product.
BLOCK_COLUMNS = 4096


def _size_classes() -> list[int]:
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, int(tops[-1] * CLASS_GROWTH)))
    return tops


_TOPS = np.array(_size_classes())


def block_keys(grams: np.ndarray, percent: int, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keys of a sorted n-gram set; sets with a Jaccard similarity of `percent` or more share a key or are equal.

    `common` are n-grams to leave aside, sorted, with their `counts`; which ones
    they are changes how many sets meet, not whether similar ones do.

    Let two such sets differ, the larger one having n n-grams. They differ in at
    most d = 2n(100-percent)/(100+percent) n-grams. Cut the range of hashes into
    r > d blocks: at least r - d blocks hold the same n-grams in both. Of these,
    r - d - e have any, where e is the smaller number of empty blocks. If that is
    positive, both sets' first d + 1 blocks, in any order that depends on their
    content alone, have one in common. The blocks with most n-grams come first,
    as unrelated sets hardly agree on those. If it isn't, both sets have r - d
    empty blocks or more. Such a set also gives its rarest n-grams as keys: as
    many as can't all be missing from the other set. The blocks depend on n's
    size class, so a set gives keys for each class that the larger set may be in.
    """
    n = len(grams)
    if not n:
        return grams
    keys = []
    at = np.minimum(np.searchsorted(common, grams), len(common) - 1) if len(common) else np.zeros(n, int)
    often = common[at] == grams if len(common) else np.zeros(n, bool)
    rare = grams[~often]
    lowest = None
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(rare + np.uint64(1)))])
    for c in range(np.searchsorted(_TOPS, n), np.searchsorted(_TOPS, 100 * n // percent) + 1):
        most = int(2 * _TOPS[c] * (100 - percent) // (100 + percent))
        if not most:
            continue
        ranges = most + 1 + int(SPARE * most)
        cut = np.searchsorted(rare, (np.arange(ranges, dtype=np.float64) * (2.0**64 / ranges)).astype(np.uint64))
        held = np.diff(cut, append=len(rare))
        full = np.flatnonzero(held)
        key = mix(total[cut[full] + held[full]] - total[cut[full]] + mix(full.astype(np.uint64) + np.uint64(c << 40)))
        order = (np.uint64(255) - np.minimum(held[full], 255).astype(np.uint64)) << np.uint64(56) | key >> np.uint64(8)
        keys.append(key[np.argsort(order)[:most + 1]])
        if len(full) <= most:
            if lowest is None:
                heavy = grams[often][np.argsort(counts[at[often]], kind="stable")]
                lowest = np.concatenate([rare, heavy])[:n - (percent * n + 99) // 100 + 1]
            keys.append(mix(lowest + np.uint64(c + 1)))
    return np.concatenate(keys) if keys else grams[:0]


def _often(width: int):
    """N-grams that come in several texts of a batch, with the number of those texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(normalised(batch.column("text")), width))
            gram, count = np.unique(np.concatenate(sets) if sets else np.zeros(0, np.uint64), return_counts=True)
            some = count > 3
            yield pa.record_batch([pa.array(gram[some].view(np.int64)), pa.array(count[some])], names=["gram", "n"])
    return run


def _common(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The COMMON n-grams that come in most documents, sorted by hash, and their counts."""
    top = docs.mapInArrow(_often(width), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")) \
        .where("n >= 32").orderBy(F.desc("n"), "gram").limit(COMMON).toArrow()
    gram, count = top["gram"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(gram)
    return gram[order], count[order]


def _described(width: int, percent: int, common):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("whole", pa.int64()),
                        ("keys", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, whole, keys = [], [], []
            for grams in shingle_sets(normalised(batch.column("text")), width):
                sizes.append(len(grams))
                whole.append(int(mix(np.sum(mix(grams), keepdims=True, dtype=np.uint64)).view(np.int64)[0]))
                keys.append(block_keys(grams, percent, *common.value).view(np.int64))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(whole, pa.int64()),
                                   pa.ListArray.from_arrays(pa.array(ends), flat)], schema=schema)
    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between consecutive rows of the same key; rows come sorted by key."""
    last_key, last_doc = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        key = np.concatenate([last_key, batch.column("key").to_numpy()])
        doc = np.concatenate([last_doc, batch.column("doc_id").to_numpy()])
        same = np.flatnonzero((key[1:] == key[:-1]) & (doc[1:] != doc[:-1]))
        pair = np.unique(np.stack([doc[same], doc[same + 1]]), axis=1)
        yield pa.record_batch([pa.array(pair[0]), pa.array(pair[1])], names=["a", "b"])
        last_key, last_doc = key[-1:], doc[-1:]


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Numbers of common n-grams of each left with each right set: a matrix product, block of columns by block."""
    sides = [(np.repeat(np.arange(len(s)), [len(x) for x in s]), np.concatenate(s)) for s in (left, right)]
    both = np.intersect1d(np.unique(sides[0][1]), np.unique(sides[1][1]), assume_unique=True)
    if left is right:
        gram, count = np.unique(sides[0][1], return_counts=True)
        both = gram[count > 1]
    out = np.zeros((len(left), len(right)), np.float32)
    placed = []
    for row, gram in sides:
        at = np.minimum(np.searchsorted(both, gram), max(0, len(both) - 1))
        there = both[at] == gram if len(both) else np.zeros(len(gram), bool)
        placed.append((row[there], at[there]))
    for low in range(0, len(both), BLOCK_COLUMNS):
        dense = []
        for (row, at), side in zip(placed, (left, right)):
            here = (at >= low) & (at < low + BLOCK_COLUMNS)
            m = np.zeros((len(side), min(BLOCK_COLUMNS, len(both) - low)), np.float32)
            m[row[here], at[here] - low] = 1
            dense.append(m)
        out += dense[0] @ dense[1].T
    if left is right:
        np.fill_diagonal(out, [len(x) for x in left])
    return out


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all that the matrix `linked` of left and right documents joins, at most one for each document."""
    found, free_left, free_right = [], np.ones(len(left), bool), np.ones(len(right), bool)
    for i in range(len(left)):
        if not free_left[i]:
            continue
        free_left[i] = False
        rows = [i]
        while rows:
            r = rows.pop()
            new = np.flatnonzero(linked[r] & free_right)
            free_right[new] = False
            found += [(int(left[r]), int(right[j])) for j in new]
            for j in new:
                more = np.flatnonzero(linked[:, j] & free_left)
                free_left[more] = False
                found += [(int(left[k]), int(right[j])) for k in more]
                rows += more.tolist()
    return [(a, b) for a, b in found if a != b]


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in grouped(batches, ["cluster", "i", "j"]):
            docs = t["doc_id"].to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in t["grams"].to_pylist()]
            block = t["block"].to_numpy()
            i, j = t["i"][0].as_py(), t["j"][0].as_py()
            at = np.flatnonzero(block == i), np.flatnonzero(block == j)
            left = [sets[k] for k in at[0]]
            right = left if i == j else [sets[k] for k in at[1]]
            if not left or not right:
                continue
            common = overlaps(left, right).astype(np.int64)
            size = [np.array([len(x) for x in s]) for s in (left, right)]
            linked = 100 * common >= percent * (size[0][:, None] + size[1][None, :] - common)
            links = _forest(linked, docs[at[0]], docs[at[1]])
            if links:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])
    return run


def _gram_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [s.tobytes() for s in shingle_sets(normalised(b.column("text")), width)]
            yield pa.record_batch([b.column("doc_id"), b.column("cluster"), b.column("blocks"), pa.array(sets, pa.binary())],
                                  names=["doc_id", "cluster", "blocks", "grams"])
    return run


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """For each document, how many word n-grams it has and the group of similar documents that it is in.

    Two documents link when the Jaccard similarity of their sets of `width`-word
    shingles is at least `percent` in a hundred. Returns doc_id, n_shingles and
    component_id, the smallest doc_id that links reach. A text with fewer words
    than `width` counts as one shingle. A null text or one without words has no
    shingle and links with nothing. Rows with a null doc_id link with nothing
    and have a null component_id. Repeated rows are one document that comes
    several times. Other columns of `docs` are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    common = docs.sparkSession.sparkContext.broadcast(_common(docs, width))
    each = stored(docs.mapInArrow(_described(width, percent, common), "doc_id long, n_shingles long, whole long, keys array<long>"),
                  "ngram-sets")
    sets = each.where("doc_id is not null and n_shingles > 0")
    equal = sets.groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("first"))
    firsts = sets.join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    postings = firsts.select(F.explode("keys").alias("key"), "doc_id")
    met = postings.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(_neighbours, "a long, b long")
    cluster = components(met)

    size = cluster.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = cluster.join(size, "root").select(F.col("node").alias("doc_id"), F.col("root").alias("cluster"), "blocks")
    # Both sides grow with the input, so neither is ever broadcast.
    rows = docs.join(placed.hint("merge"), "doc_id").mapInArrow(_gram_sets(width), "doc_id long, cluster long, blocks int, grams binary")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                       "block", "doc_id", "grams")
    links = rows.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j") \
        .mapInArrow(_linked(percent), "a long, b long")

    alike = sets.select("doc_id", "whole", "n_shingles").join(equal, ["whole", "n_shingles"])
    group = components(links).withColumnRenamed("node", "first")
    root = alike.join(group, "first", "left").select(
        F.col("doc_id"), F.coalesce("root", "first").alias("root")).distinct()
    return each.select("doc_id", "n_shingles").join(root, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles have a Jaccard similarity of at least 0.85."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), 4, 85)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates (five words, 0.8).

    Rows with a null doc_id stay, as they are in no group.
    """
    others = similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others.distinct(), "doc_id", "left_anti").select(docs.columns)
