"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions. For each of them every context of up to DEPTH
preceding bytes holds a Krichevsky-Trofimov estimate, and the estimates of all
depths are mixed by how well each explains the training texts. Every context of
the training texts counts, however rare it is.

A code is a byte with the DEPTH bytes before it, the nearest one highest, so
that codes with a shorter context in common are neighbours. Contexts that end
with the same NEAR bytes are weighted in one task, and what is shorter on the
driver. Texts are scored in blocks: a block asks once for each of its codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.language_id import held_out_fold
from foldwise.llm.stored import stored
from foldwise.llm.words import normalised, pieces, runs, word_hashes

#: Bytes of the longest contexts.
DEPTH = 5
#: Contexts are dealt to tasks by so many of their nearest bytes.
NEAR = 2
#: Bytes of text in a block, about.
BLOCK_BYTES = 1 << 25
#: A word is frequent if it is at least one in so many, so there are at most so many.
FREQUENT = 1 << 20


def _positions(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of some texts, where those to predict are, and the first of each text; a text ends with a line feed.

    Line feeds also stand for what comes before a text.
    """
    pad = b"\n" * DEPTH
    data = np.frombuffer(pad + pad.join(texts) + pad, np.uint8)
    sizes = np.array([len(t) for t in texts])
    first = DEPTH + np.cumsum(sizes + DEPTH) - sizes - DEPTH
    asked = data != 10
    asked[first + sizes] = True
    at = np.flatnonzero(asked)
    return data, at, np.searchsorted(at, first)


def _codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the bytes to predict, and the first one of each text."""
    data, at, first = _positions(texts)
    code = data.astype(np.int64)
    for k in range(1, DEPTH + 1):
        code[k:] |= data[:-k].astype(np.int64) << 8 * (DEPTH + 1 - k)
    return code[at], first


def _summed(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    code, which = np.unique(np.concatenate(codes), return_inverse=True)
    return code, np.bincount(which, np.concatenate(counts), len(code)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (kind 1) and of bytes after DEPTH others (kind 0), summed over a task's texts as far as they fit."""
    held: dict[int, tuple[list, list]] = {0: ([], []), 1: ([], [])}

    def sums(kind: int) -> pa.RecordBatch:
        code, count = _summed(*held[kind])
        held[kind] = ([code], [count])
        return pa.record_batch([pa.array(np.full(len(code), kind, np.int32)), pa.array(code.view(np.int64)), pa.array(count)],
                               names=["kind", "code", "times"])

    for batch in batches:
        texts = normalised(batch.column("text"))
        for some in runs(texts, 1 << 20):
            for kind, codes in ((0, _codes(some)[0].view(np.uint64)), (1, word_hashes(some)[0])):
                codes, count = np.unique(codes, return_counts=True)
                held[kind][0].append(codes)
                held[kind][1].append(count)
                if sum(map(len, held[kind][0])) > 4_000_000:
                    whole = sums(kind)
                    if whole.num_rows > 2_000_000:
                        yield whole
                        held[kind] = ([], [])
    for kind in held:
        if held[kind][0]:
            yield sums(kind)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x of at least 0.5, to about 1e-9."""
    low = np.ones_like(x)
    for k in range(6):
        low *= x + k
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - np.log(low)


def _explained(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that Krichevsky-Trofimov estimators give to decisions with these outcomes."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _next_one(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Estimated probability that the next outcome is a one."""
    return (ones + 0.5) / (zeros + ones + 1)


def _decided(code: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The k-th decisions of some codes: sorted nodes, their zeros and ones, and the node of each code.

    A node is a decision, one of 255, followed by a context, the nearest byte highest.
    """
    byte = code & 255
    node, which = np.unique((256 | byte) >> (8 - k) << 8 * DEPTH | code >> 8, return_inverse=True)
    ones = np.bincount(which, times * (byte >> (7 - k) & 1), len(node))
    return node, np.bincount(which, times, len(node)) - ones, ones, which


def _shortened(node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray, steps: int) -> tuple[tuple, list[tuple]]:
    """Nodes with contexts shorter by `steps` bytes, and for each step: nodes, the one of each longer context, weights and estimates.

    `below` is the log probability of a node's outcomes under the mix of its own
    estimate and those of longer contexts; the weight is that of its own.
    """
    path = []
    for _ in range(steps):
        node = node >> 8
        new = np.append(True, node[1:] != node[:-1])[:len(node)]
        start = np.flatnonzero(new)
        node, zeros, ones, parts = (node[start], *(np.add.reduceat(x, start) if len(start) else x for x in (zeros, ones, below)))
        alone = _explained(zeros, ones)
        below = np.logaddexp(alone, parts) - np.log(2)
        path.append((node, np.cumsum(new) - 1, np.exp(alone - np.log(2) - below), _next_one(zeros, ones)))
    return (node, zeros, ones, below), path


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of rows sorted by code, in parts that don't separate codes with the same NEAR nearest bytes."""
    held, size, most = [], 0, 1 << 18
    for batch in batches:
        held.append([c.to_numpy() for c in batch.columns])
        size += batch.num_rows
        if size > most:
            rows = [np.concatenate(c) for c in zip(*held)]
            near = rows[0] >> 8 * (DEPTH + 1 - NEAR)
            cut = np.searchsorted(near, near[-1])
            if cut:
                yield [c[:cut] for c in rows]
            held, size = [[c[cut:] for c in rows]], size - cut
            most = max(1 << 18, 2 * size)
    if size:
        yield [np.concatenate(c) for c in zip(*held)]


def _weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes with contexts of NEAR bytes, of codes and how often they come."""
    for code, times in _subtrees(batches):
        for k in range(8):
            node, zeros, ones, _ = _decided(code, times, k)
            found, _ = _shortened(node, zeros, ones, _explained(zeros, ones), DEPTH - NEAR)
            yield pa.record_batch([pa.array(x) for x in found], names=["node", "zeros", "ones", "below"])


def _shortest(counts: DataFrame) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For contexts of 0 to NEAR - 1 bytes: nodes, the mix of estimates up to there, and the weight that longer contexts have."""
    near = _by_subtree(counts.select("code", "times")).mapInArrow(_weighed, "node long, zeros double, ones double, below double")
    # There are at most 255 * 256**(NEAR - 1) nodes, however large the training texts are.
    rows = near.groupBy(F.shiftright("node", 8).alias("node")).agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).orderBy("node").toArrow()
    node, zeros, ones, below = (rows[c].to_numpy() for c in ("node", "zeros", "ones", "below"))
    _, path = _shortened(node << 8, zeros, ones, below, NEAR)
    out, mix, left = [], np.zeros(len(path[-1][0])), np.ones(len(path[-1][0]))
    for node, longer, weight, one in reversed(path):
        mix, left = mix + left * weight * one, left * (1 - weight)
        out.append((node, mix, left))
        mix, left = mix[longer], left[longer]
    return out


def _by_subtree(codes: DataFrame) -> DataFrame:
    return codes.repartition(F.shiftright("code", 8 * (DEPTH + 1 - NEAR))).sortWithinPartitions("code")


def byte_logs(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """Log10 probabilities of codes: block, code and log10 for every row of `asked` (block, code).

    `counts` has code and times, how often a code comes in the training texts.
    """
    shared = counts.sparkSession.sparkContext.broadcast(_shortest(counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, times, block in _subtrees(batches):
            new = np.append(True, codes[1:] != codes[:-1])
            start, row = np.flatnonzero(new), np.cumsum(new) - 1
            code, times = codes[start], np.add.reduceat(times, start)
            log10 = np.zeros(len(code))
            for k in range(8):
                node, zeros, ones, which = _decided(code, times, k)
                (top, *_), path = _shortened(node, zeros, ones, _explained(zeros, ones), DEPTH - NEAR)
                mix, left = np.zeros(len(top)), np.ones(len(top))
                for d, (known, known_mix, known_left) in enumerate(shared.value):
                    if len(known):
                        short = top >> 8 * (NEAR - d)
                        at = np.minimum(np.searchsorted(known, short), len(known) - 1)
                        there = known[at] == short
                        mix, left = np.where(there, known_mix[at], mix), np.where(there, known_left[at], left)
                for _, longer, weight, one in reversed(path):
                    mix, left = (mix + left * weight * one)[longer], (left * (1 - weight))[longer]
                one = (mix + left * _next_one(zeros, ones))[which]
                log10 += np.log10(np.where(code >> (7 - k) & 1, one, 1 - one))
            own = block >= 0
            yield pa.record_batch([pa.array(block[own]), pa.array(codes[own]), pa.array(log10[row[own]])], names=["block", "code", "log10"])

    both = counts.select("code", "times", F.lit(-1).alias("block")).union(asked.select("code", F.lit(0).cast("long"), "block"))
    return _by_subtree(both).mapInArrow(run, "block int, code long, log10 double")


def _distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for integers sorting is several times faster than the hash table of np.unique."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])[:len(x)]]


def _asked(block: pa.Table) -> pa.Table:
    """The distinct codes of a block of texts."""
    found = np.zeros(0, np.int64)
    for piece in pieces(block.to_batches()):
        own = [_distinct(_codes(some)[0]) for some in runs(normalised(piece.column("text")), 1 << 20)]
        found = _distinct(np.concatenate([found, *own]))
    return pa.table({"block": pa.array(np.full(len(found), block["block"][0].as_py(), np.int32)), "code": found})


def language_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of every row of `docs` (doc_id, text) by models of the texts of `training`.

    A text is its words with A-Z in lower case, and one end. Returns doc_id;
    n_tokens, its words and the end; n_known, those that training texts have;
    train_tokens, all tokens of training texts; base_score, the sum of the log10
    frequencies of its tokens, each counted once more than it comes; score, the
    log10 probability of the text under the context tree; and bits_per_byte, its
    code length. A null text is an empty one. Repeated rows give repeated
    results. Without training texts every byte decision is even.
    """
    spark = docs.sparkSession
    counts = stored(training.select("text").mapInArrow(_counted, "kind int, code long, times long")
                    .groupBy("kind", "code").agg(F.sum("times").alias("times")), "text-counts")
    ends = training.count()
    words = counts.where("kind = 1").select("code", "times")
    sums = words.agg(F.count("*"), F.coalesce(F.sum("times"), F.lit(0))).first()
    known, total = sums[0] + (ends > 0), sums[1] + ends
    frequent = words.where(F.col("times") * FREQUENT >= total)
    top = frequent.toArrow()
    order = np.argsort(top["code"].to_numpy().view(np.uint64))
    shared = spark.sparkContext.broadcast((top["code"].to_numpy().view(np.uint64)[order], np.log10(top["times"].to_numpy()[order] + 1.0)))
    end_value = float(np.log10(ends + 1.0))

    def run(block: pa.Table, logs: pa.Table) -> pa.Table:
        codes, values = shared.value
        log_codes, log10 = logs["code"].combine_chunks(), logs["log10"].to_numpy()
        out = []
        for batch in pieces(block.to_batches()):
            texts = normalised(batch.column("text"))
            scores = []
            for some in runs(texts, 1 << 21):
                code, begin = _codes(some)
                scores.append(np.add.reduceat(log10[pc.index_in(pa.array(code), log_codes).to_numpy()], begin))
            word, first = word_hashes(texts)
            at = np.minimum(np.searchsorted(codes, word), max(0, len(codes) - 1))
            there = codes[at] == word if len(codes) else np.zeros(len(word), bool)
            value = np.concatenate([[0.0], np.cumsum(np.where(there, values[at], 0.0) if len(codes) else np.zeros(len(word)))])
            seen = np.concatenate([[0], np.cumsum(there)])
            rare = pa.ListArray.from_arrays(pa.array((first - seen[first]).astype(np.int32)), pa.array(word[~there].view(np.int64)))
            out.append(pa.record_batch([
                batch.column("doc_id"), pa.array(np.diff(first) + 1), pa.array(np.diff(seen[first]) + (ends > 0)),
                pa.array(np.diff(value[first]) + end_value), pa.array(np.concatenate(scores)),
                pa.array(np.array([len(t) + 1 for t in texts], np.int64)), rare],
                names=["doc_id", "n_tokens", "known", "value", "score", "bytes", "rare"]))
        return pa.Table.from_batches(out)

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_BYTES))
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    asked = stored(dealt.groupBy("block").applyInArrow(_asked, "block int, code long"), "asked-codes")
    logs = byte_logs(counts.where("kind = 0"), asked)
    each = dealt.groupBy("block").cogroup(logs.groupBy("block")).applyInArrow(
        run, "doc_id long, n_tokens long, known long, value double, score double, bytes long, rare array<long>")
    each = stored(each.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rest = each.select("row", F.explode("rare").alias("code")).join(words.where(F.col("times") * FREQUENT < total), "code") \
        .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("times") + 1.0)).alias("extra"))
    joined = each.drop("rare").join(rest, "row", "left").fillna(0, ["more", "extra"])
    base = F.col("value") + F.col("extra") - F.col("n_tokens") * float(np.log10(total + known + 1.0))
    return joined.select("doc_id", "n_tokens", (F.col("known") + F.col("more")).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
                         base.alias("base_score"), "score", (-F.col("score") / F.log10(F.lit(2.0)) / F.col("bytes")).alias("bits_per_byte"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by models that have seen six of seven folds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    out = language_scores(docs, docs.where(~held_out_fold(7, 2)))
    return out.select("doc_id", held_out_fold(7, 2).alias("held_out"), *[c for c in out.columns if c != "doc_id"])
