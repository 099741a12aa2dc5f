"""Removal of repeated lines, exact or with one word changed, by a join of deletion neighbourhoods.

A line's neighbourhood is the line itself and what is left of it without any
one word. Two lines are one word apart exactly if their neighbourhoods meet: at
the same missing position if a word was replaced, or with one line being whole
if a word was added. In scripts without spaces between words each character
counts as a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.words import mix, pieces, powers_to, word_hashes

#: Lines with fewer words only go if they repeat exactly: one word is too much of them to be a small change.
LEAST_WORDS = 8
#: UTF-8 of Thai and Lao, Burmese, Khmer, Japanese kana, and Chinese characters.
UNSPACED = re.compile(rb"\xe0[\xb8-\xbb][\x80-\xbf]|\xe1(?:[\x80\x81\x9e\x9f][\x80-\xbf]|\x82[\x80-\x9f])|\xe3[\x81-\x83\x87\x90-\xbf][\x80-\xbf]"
                      rb"|[\xe4-\xe9][\x80-\xbf]{2}|\xef[\xa4-\xab][\x80-\xbf]|\xf0[\xa0-\xbf][\x80-\xbf]{2}")


def _spaced(text: bytes) -> bytes:
    return text if text.isascii() else UNSPACED.sub(rb" \g<0> ", text)


class _Lines:
    """The lines of some texts that aren't blank, with hashes of any part of them."""

    def __init__(self, texts: list[bytes | None]):
        lines = [_spaced(t or b"").split(b"\n") for t in texts]
        words, first = word_hashes([b" ".join(x.lower().split()) for own in lines for x in own])
        sizes = np.array([len(own) for own in lines], int)
        self.text = np.repeat(np.arange(len(texts)), sizes)
        self.number = np.arange(len(self.text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.start, self.size = first[:-1], np.diff(first)
        self.keep(self.size > 0)
        self._up, self._down = powers_to(len(words) + 1)
        self._total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self._up[:-1])])

    def keep(self, some: np.ndarray) -> None:
        self.text, self.number, self.start, self.size = (x[some] for x in (self.text, self.number, self.start, self.size))

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._total[end] - self._total[start]) * self._down[start]

    def whole(self) -> np.ndarray:
        return mix(self.part(self.start, self.start + self.size) + self.size.astype(np.uint64))

    def halves(self) -> np.ndarray:
        """Four keys of each line; lines that are one word apart have one in common.

        If the shorter line has n words, the change leaves either the first n//2
        words of both lines alike or the last n - n//2.
        """
        end = self.start + self.size
        keys = []
        for n in (self.size, self.size - 1):
            mark = n.astype(np.uint64) * np.uint64(2)
            keys += [mix(self.part(self.start, self.start + n // 2) + mark),
                     mix(self.part(end - (n - n // 2), end) + mark + np.uint64(1))]
        return np.stack(keys, axis=1)

    def neighbourhood(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, missing word (-1: none) and line of each member of the lines' neighbourhoods."""
        line = np.repeat(np.arange(len(self.size)), self.size)
        gone = np.arange(len(line)) - np.repeat(np.cumsum(self.size) - self.size, self.size)
        start = self.start[line]
        rest = self.part(start, start + gone) + self.part(start + gone + 1, start + self.size[line]) * self._up[gone]
        rest = mix(rest + (self.size[line] - 1).astype(np.uint64))
        whole = np.arange(len(self.size))
        return np.concatenate([self.whole(), rest]), np.concatenate([np.full(len(whole), -1), gone]), np.concatenate([whole, line])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        lines = _Lines(batch.column("text").cast(pa.binary()).to_pylist())
        long = lines.size >= LEAST_WORDS
        halves = lines.halves().view(np.int64)[long]
        ends = pa.array(np.append(0, np.cumsum(long) * 4).astype(np.int32))
        yield pa.record_batch([batch.column("place").take(pa.array(lines.text)), pa.array(lines.number.astype(np.int32)),
                               pa.array(lines.whole().view(np.int64)), pa.ListArray.from_arrays(ends, pa.array(halves.ravel()))],
                              names=["place", "line", "whole", "halves"])


def _meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines that share a key with another; rows come sorted by key."""
    held = None
    for batch in batches:
        t = pa.table(batch.columns, names=batch.schema.names)
        t = pa.concat_tables([held, t]) if held is not None else t
        key = t["key"].to_numpy()
        same = np.append(key[1:] == key[:-1], False)
        same[1:] |= same[:-1]
        yield from t.select(["place", "line"]).filter(pa.array(same)).combine_chunks().to_batches()
        held = t.slice(max(0, t.num_rows - 1))


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        lines = _Lines(batch.column("text").cast(pa.binary()).to_pylist())
        asked = batch.column("lines").to_pylist()
        lines.keep(np.array([n in own for own, n in zip((asked[t] for t in lines.text), lines.number.tolist())], bool))
        key, gone, of = lines.neighbourhood()
        yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(gone.astype(np.int32)),
                               batch.column("place").take(pa.array(lines.text[of])), pa.array(lines.number[of].astype(np.int32))],
                              names=["key", "gone", "place", "line"])


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with an earlier line one word apart; rows come sorted by key, missing word, place and line.

    Only the whole line of the current key and the first line of the current
    missing word are carried from batch to batch, however many rows a key has.
    """
    names = ["key", "gone", "place", "line"]
    held = [np.zeros(0, int)] * 4
    for batch in batches:
        key, gone, place, line = (np.concatenate([h, batch.column(c).to_numpy()]) for h, c in zip(held, names))
        n = len(key)
        if not n:
            continue
        of_key = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), np.arange(n), 0))
        new = np.append(True, (key[1:] != key[:-1]) | (gone[1:] != gone[:-1]))
        of_gone = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        whole = (gone[of_key] == -1) & (gone >= 0)
        after = (place > place[of_key]) | (place == place[of_key]) & (line > line[of_key])
        out = np.unique(np.concatenate([np.flatnonzero((of_gone < np.arange(n)) & (gone >= 0)), np.flatnonzero(whole & after),
                                        of_key[whole & ~after]]))
        yield pa.record_batch([pa.array(place[out]), pa.array(line[out].astype(np.int32))], names=["place", "line"])
        carry = np.unique([of_key[-1], of_gone[-1]])
        held = [x[carry].astype(int) for x in (key, gone, place, line)]


def _rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines that aren't among those to keep; blank lines stay."""
    for batch in pieces(batches):
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        kept = [set(k or ()) for k in batch.column("lines").to_pylist()]
        lines = _Lines(texts)
        gone: dict[int, set[int]] = {}
        for t, n in zip(lines.text.tolist(), lines.number.tolist()):
            if n not in kept[t]:
                gone.setdefault(t, set()).add(n)
        for t, numbers in gone.items():
            texts[t] = b"\n".join(x for n, x in enumerate(texts[t].split(b"\n")) if n not in numbers)
        at = batch.schema.get_field_index("text")
        removed = pa.array([len(gone.get(t, ())) for t in range(len(texts))], pa.int32())
        batch = batch.set_column(at, "text", pa.array(texts, pa.binary()).cast(batch.schema.field("text").type))
        yield batch.set_column(batch.schema.get_field_index("lines"), "removed_lines", removed)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` with each text's repeated lines removed, and removed_lines, their number.

    A line goes if an equal line comes earlier; if both have at least LEAST_WORDS
    words, also if they differ by one added, missing or replaced word. Letter
    case of A-Z and the amount of white space don't count, nor does white space
    beside characters of scripts without spaces between words, each of which is
    a word here. Earlier means in a document with a smaller doc_id or higher up
    in the same one. Blank lines and all others stay as they are.
    A null text stays null. Rows with a null doc_id come first in order. Of
    repeated rows with one doc_id and text, all keep the same lines. Other
    columns are kept; one named removed_lines is replaced.
    """
    names = [c for c in docs.columns if c != "removed_lines"]
    packed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("place"), "text",
                         F.struct(*[F.col(c) for c in names if c != "text"]).alias("others"))
    lines = packed.select("place", "text").mapInArrow(_described, "place long, line int, whole long, halves array<long>")
    firsts = lines.groupBy("whole").agg(F.min(F.struct("place", "line", "halves")).alias("first")).select("first.*")
    met = firsts.select(F.explode("halves").alias("key"), "place", "line").repartition("key").sortWithinPartitions("key") \
        .mapInArrow(_meeting, "place long, line int")
    asked = met.groupBy("place").agg(F.collect_set("line").alias("lines"))
    # This join and the last one read the same shuffled texts, as both use all their columns.
    near = packed.join(asked.hint("merge"), "place").mapInArrow(_neighbourhoods, "key long, gone int, place long, line int")
    later = near.repartition("key").sortWithinPartitions("key", "gone", "place", "line").mapInArrow(_later, "place long, line int")
    kept = firsts.select("place", "line").join(later.distinct(), ["place", "line"], "left_anti") \
        .groupBy("place").agg(F.collect_list("line").alias("lines"))
    whole = packed.join(kept.hint("merge"), "place", "left")
    others = packed.schema["others"].dataType.simpleString()
    rebuilt = whole.select("text", "others", "lines").mapInArrow(_rebuilt, f"text string, others {others}, removed_lines int")
    return rebuilt.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in names], "removed_lines")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its repeated lines removed."""
    return without_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def unrepeated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """`docs` without repeated lines; documents of which nothing but white space is left go."""
    clean = without_repeated_lines(docs).where("removed_lines = 0 or text rlike '\\\\S'")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)
