"""Language identification by word frequencies, with character n-grams for unseen words.

A word that the model knows counts with its log frequency in each language. An
unseen word backs off: its longest character n-grams that the model knows count
instead, from five characters down to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.words import Run, pieces, runs

#: Labelled documents that are learned from, per language, as drawn by a hash of their id.
SAMPLE = 1500
#: Words and n-grams of two characters and more are known if the sample has them so often: once is as good as never.
LEAST_TIMES = 2
#: Length of the longest character n-grams.
LONGEST = 5

#: ASCII characters other than letters end a word.
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def letter_words(column: pa.Array) -> list[bytes]:
    """Texts in lower case with nothing but words and single spaces."""
    return [b" ".join(t.lower().encode().translate(_LETTERS).split()) if t else b"" for t in column.to_pylist()]


def _grams(run: Run, chars: np.ndarray, start: np.ndarray, end: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of the words [start, end) with a space on either side, and whose word each is of."""
    low = np.searchsorted(chars, start) - 1
    count = np.maximum(np.searchsorted(chars, end) + 1 - low - n + 1, 0)
    word = np.repeat(np.arange(len(start)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[word]
    return run.hashes(chars[at], chars[at + n]), word


def _chars(run: Run) -> np.ndarray:
    """First bytes of the characters, and the end."""
    return np.append(np.flatnonzero((run.data & 0xC0) != 0x80), len(run.data))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (n = 0) and n-grams by language."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        texts = np.array(letter_words(batch.column("text")), object)
        for lang in set(langs):
            for some in runs(texts[langs == lang].tolist()):
                run = Run(some)
                _, at, times = np.unique(run.hashes(run.start, run.end), return_index=True, return_counts=True)
                start, end = run.start[at], run.end[at]
                chars = _chars(run)
                for n in range(LONGEST + 1):
                    gram, word = _grams(run, chars, start, end, n) if n else (run.hashes(start, end), np.arange(len(at)))
                    gram, which = np.unique(gram, return_inverse=True)
                    count = np.bincount(which, times[word], len(gram)).astype(np.int64)
                    yield pa.record_batch([pa.array([lang] * len(gram)), pa.array(np.full(len(gram), n, np.int32)),
                                           pa.array(gram.view(np.int64)), pa.array(count)], names=["lang", "n", "gram", "times"])


class LanguageModel:
    """Log frequencies of known words and n-grams in each language."""

    def __init__(self, counts: pa.Table):
        self.languages = sorted(set(counts["lang"].to_pylist()))
        code = {lang: i for i, lang in enumerate(self.languages)}
        lang = np.array([code[x] for x in counts["lang"].to_pylist()], int)
        n, gram, times = (counts[c].to_numpy() for c in ("n", "gram", "times"))
        self.known = []
        for k in range(LONGEST + 1):
            own, which = np.unique(gram[n == k].view(np.uint64), return_inverse=True)
            table = np.full((len(own), len(code)), 0.3)
            np.add.at(table, (which, lang[n == k]), times[n == k])
            self.known.append((own, np.log(table / table.sum(0)).astype(np.float32)))

    def _look_up(self, n: int, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own, table = self.known[n]
        if not len(own):
            return np.zeros(len(gram), bool), np.zeros((len(gram), len(self.languages)), np.float32)
        at = np.minimum(np.searchsorted(own, gram), len(own) - 1)
        return own[at] == gram, table[at]

    def evidence(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the sum of its words' log frequencies in each language, and the number of words."""
        sums, sizes = [np.zeros((0, len(self.languages)))], [np.zeros(0, int)]
        for some in runs(texts):
            run = Run(some)
            word, at, which = np.unique(run.hashes(run.start, run.end), return_index=True, return_inverse=True)
            found, score = self._look_up(0, word)
            chars = _chars(run)
            for n in range(LONGEST, 0, -1):
                left = np.flatnonzero(~found)
                gram, of = _grams(run, chars, run.start[at[left]], run.end[at[left]], n)
                hit, value = self._look_up(n, gram)
                count = np.bincount(of[hit], minlength=len(left))
                for k in range(len(self.languages)):
                    score[left, k] = np.bincount(of[hit], value[hit, k], len(left)) / np.maximum(count, 1)
                found[left] = count > 0
            score[~found] = 0
            total = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(score[which], axis=0, dtype=np.float64)])
            sums.append(total[run.first[1:]] - total[run.first[:-1]])
            sizes.append(np.diff(run.first))
        return np.concatenate(sums), np.concatenate(sizes)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count words and n-grams of a sample of documents (doc_id, text, lang); rows without text or lang are left out."""
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, SAMPLE / n))]) if sizes else None
    if sizes:
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    counts = rows.mapInArrow(_counted, "lang string, n int, gram long, times long") \
        .groupBy("lang", "n", "gram").agg(F.sum("times").alias("times")).where((F.col("times") >= LEAST_TIMES) | (F.col("n") == 1))
    return LanguageModel(counts.toArrow())


def tell_languages(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text of a batch."""
    texts = letter_words(column)
    letters = np.array([t.translate(None, bytes(range(128, 256)) + b" ") != b"" or any(map(str.isalpha, t.decode()))
                        for t in texts], bool)
    if not model.languages or not texts:
        return np.full(len(texts), "und", object), np.zeros(len(texts))
    sums, sizes = model.evidence(texts)
    sums = sums / np.sqrt(np.maximum(sizes, 1))[:, None]
    score = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
    names = np.array(model.languages, object)[sums.argmax(1)]
    return np.where(letters, names, "und"), np.where(letters, score, 0.0)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score for every row, from its whole text alone.

    `score` is the share of lang_pred in the languages' likelihoods, whose
    exponent is divided by the root of the number of words. A null text or one
    without any letter gives `und` and 0, as does any text if no language was
    learned. A text of letters that the model has never seen gets the first
    language with an even score. Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            names, score = tell_languages(shared.value, batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                                  names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def held_out_fold(folds: int, fold: int) -> Column:
    """Whether a document is in `fold` of `folds`, by the CRC-32 of its id's digits."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model that has seen four of five folds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out_fold(5, 0)))
    return predict_languages(docs, model).select("doc_id", held_out_fold(5, 0).alias("held_out"), "lang_pred", "score")


def with_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str, least: float = 0.5) -> DataFrame:
    """Keep the documents whose language is told with a score of at least `least`; the model learns from `docs`.

    Documents without text or without a letter go. If no document has both a
    text and a language, nothing can be told and all go.
    """
    shared = spark.sparkContext.broadcast(learn_languages(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            names, score = tell_languages(shared.value, batch.column("text"))
            yield batch.filter(pa.array((names != "und") & (score >= least)))

    return docs.mapInArrow(run, docs.schema)
