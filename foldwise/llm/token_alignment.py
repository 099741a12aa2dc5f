"""Which tokens of two tokenizers cover the same bytes of a text, and which pairs of tokens usually do.

Tokens are byte intervals. The tokens of both tokenizers are sorted by their
start, with the highest end so far beside each. A group ends where a start
reaches that end: there, tokens of both sides end. Within a group every token of
one side is linked with every token of the other.

Both tokenizers treat the text between two single spaces on its own, so each
distinct such unit of some megabytes of text is tokenized and aligned once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.words import pieces

#: The space before a unit, which follows a word.
UNIT = re.compile(r"(?<=\S) ")
#: Bytes of text that are tokenized together.
PIECE_BYTES = 1 << 22


class ByteTokenizer:
    """A byte-level BPE tokenizer, from the contents of its JSON file."""

    def __init__(self, contents: bytes):
        self.contents = contents
        vocabulary = json.loads(contents)["model"]["vocab"]
        # Visible characters stand for themselves, other bytes for the characters from U+0100 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for entry, i in vocabulary.items():
            self.bytes[i] = bytes(byte[c] for c in entry)

    @cached_property
    def _tokenizer(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(self.contents.decode())
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all units, each with a space before it, and how many each has.

        Many units are encoded as one text, as the end of a unit is also the end of a token.
        """
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        size = np.array(list(map(len, self.bytes)))
        for k in range(0, len(units), 1000):
            some = units[k:k + 1000]
            # White space at a unit's end would meet the next unit's.
            parts = [some] if not any(u[-1:].isspace() for u in some) else [[u] for u in some]
            for encoded, own in zip(self._tokenizer.encode_batch_fast([" " + " ".join(x) for x in parts], add_special_tokens=False), parts):
                ids.append(np.array(encoded.ids, np.int32))
                ends = np.cumsum([len(u.encode()) + 1 for u in own])
                counts.append(np.diff(np.searchsorted(np.cumsum(size[ids[-1]]), ends, "right"), prepend=0))
        return np.concatenate(ids), np.concatenate(counts)


class PieceTokenizer:
    """A sentencepiece tokenizer with byte fallback, from the contents of its model file. It puts a space before a text."""

    def __init__(self, contents: bytes):
        self.contents = contents
        size = self._tokenizer.get_piece_size()
        self.bytes = [bytes([int(p[3:5], 16)]) if self._tokenizer.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(map(self._tokenizer.id_to_piece, range(size)))]
        if any(b" " in b.lstrip(b" ") for b in self.bytes):
            raise ValueError("a piece of this model goes on after a space, so words can't be tokenized on their own")

    @cached_property
    def _tokenizer(self):
        from sentencepiece import SentencePieceProcessor
        return SentencePieceProcessor(model_proto=self.contents)

    def encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all units, each with a space before it, and how many each has."""
        ids = self._tokenizer.encode(units, num_threads=1)
        counts = np.array(list(map(len, ids)), np.int64)
        return np.fromiter(chain.from_iterable(ids), np.int32, counts.sum()), counts

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_tokenizer"}


def units_of(text: str) -> list[str]:
    """The text cut at spaces, without them, where both tokenizers end a token; white space at the end stays with the last word."""
    body = text.rstrip()
    units = UNIT.split(body)
    units[-1] += text[len(body):]
    return units


def groups_of(a_size: np.ndarray, b_size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of two token rows with these numbers of bytes over the same text."""
    end = np.concatenate([np.cumsum(a_size), np.cumsum(b_size)])
    start = end - np.concatenate([a_size, b_size])
    order = np.lexsort((end, start))
    top = np.maximum.accumulate(end[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.append(True, start[order][1:] >= top[:-1])[:len(order)]) - 1
    return group[:len(a_size)], group[len(a_size):]


def _spread(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range [first, first + size): its number, once for each member, and the members."""
    which = np.repeat(np.arange(len(size)), size)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + first[which]


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs."""
    values = np.sort(values)
    at = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[at], np.diff(at, append=len(values))


def _ends(size: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(size))


class Piece:
    """Some texts as numbers of distinct units, with each unit's tokens, and what follows from them.

    A text with a unit that a tokenizer changes has no tokens, nor has an empty one.
    """

    STORED = "a_ids", "a_count", "b_ids", "b_count", "units", "unit_count"
    SCHEMA = "piece long, doc_id array<long>, pair binary, docs binary, " + ", ".join(f"{name} binary" for name in STORED)

    def __init__(self, arrays: list[np.ndarray]):
        self.a_ids, self.a_count, self.b_ids, self.b_count, self.units, self.unit_count = arrays

    @classmethod
    def encoded(cls, texts: list[str | None], a: ByteTokenizer, b: PieceTokenizer) -> Piece:
        cut = [units_of(t) if t else [] for t in texts]
        rows = pa.array([u for own in cut for u in own], pa.string()).dictionary_encode()
        units, size = rows.indices.to_numpy(), np.array([len(own) for own in cut], np.int64)
        distinct = rows.dictionary.to_pylist()
        tokens, changed = [t.encode(distinct) for t in (a, b)], np.zeros(len(distinct), bool)
        for t, (ids, count) in zip((a, b), tokens):
            written = [t.bytes[i] for i in ids.tolist()]
            if b"".join(written) != "".join([" " + u for u in distinct]).encode():
                ends = _ends(count).tolist()
                changed |= np.array([b"".join(written[a:b]) != b" " + u.encode() for a, b, u in zip(ends, ends[1:], distinct)], bool)
        text = np.repeat(np.arange(len(size)), size)
        lost = np.bincount(text, changed[units], len(size)) > 0
        arrays = []
        for ids, count in tokens:
            arrays += [ids[~np.repeat(changed, count)], np.where(changed, 0, count)]
        return cls([x.astype(np.int32) for x in (*arrays, units[~lost[text]], np.where(lost, 0, size))])

    def align(self, a: ByteTokenizer, b: PieceTokenizer) -> None:
        """Find the groups of all units, and their links: unit, pair of ids and number of times."""
        sizes = [np.array([len(x) for x in t.bytes], np.int64)[ids] for t, ids in ((a, self.a_ids), (b, self.b_ids))]
        self.a_group, self.b_group = groups_of(*sizes)
        n = int(max(self.a_group.max(initial=-1), self.b_group.max(initial=-1))) + 1
        self.group_unit = np.zeros(n, np.int64)
        self.group_unit[self.a_group] = np.repeat(np.arange(len(self.a_count)), self.a_count)
        self.group_links = np.bincount(self.a_group, minlength=n) * np.bincount(self.b_group, minlength=n)
        # An id that a group has many times comes once here, so that long groups stay small.
        (a_own, a_times), (b_own, b_times) = (_distinct(g << 32 | ids) for g, ids in ((self.a_group, self.a_ids), (self.b_group, self.b_ids)))
        b_first = np.searchsorted(b_own >> 32, np.arange(n + 1))
        group = a_own >> 32
        left, right = _spread(b_first[group], b_first[group + 1] - b_first[group])
        self.link_unit, self.link_times = self.group_unit[group[left]], a_times[left] * b_times[right]
        pairs = (a_own[left] & 0xFFFFFFFF) << 32 | b_own[right] & 0xFFFFFFFF
        self.pairs, self.link_pair = np.unique(pairs, return_inverse=True)

    def documents_by_pair(self) -> np.ndarray:
        """How many texts have each pair linked."""
        first = np.searchsorted(self.link_unit, np.arange(len(self.a_count) + 1))
        text = np.repeat(np.arange(len(self.unit_count)), self.unit_count)
        own, _ = _distinct(text * len(self.a_count) + self.units)
        text, unit = np.divmod(own, max(1, len(self.a_count)))
        which, link = _spread(first[unit], first[unit + 1] - first[unit])
        seen, _ = _distinct(text[which] * len(self.pairs) + self.link_pair[link])
        return np.bincount(seen % max(1, len(self.pairs)), minlength=len(self.pairs))

    def by_text(self, value: np.ndarray) -> np.ndarray:
        """Sums over each text's units of a value of units."""
        ends = _ends(self.unit_count)
        total = _ends(value[self.units])
        return total[ends[1:]] - total[ends[:-1]]

    def by_unit(self, unit: np.ndarray, value: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.a_count), np.int64)
        np.add.at(out, unit, value)
        return out

    def group_texts(self) -> pa.Array:
        """The groups of each text, as `a1,a2|b1;a3|b2,b3`."""
        ids, group = np.concatenate([self.a_ids, self.b_ids]), np.concatenate([self.a_group, self.b_group])
        side = np.repeat([0, 1], [len(self.a_ids), len(self.b_ids)])
        order = np.lexsort((side, group))
        group, side = group[order], side[order]
        mark = np.where(group[1:] != group[:-1], 2, side[1:] != side[:-1])
        ends = _ends(self.a_count.astype(np.int64) + self.b_count)
        before = np.concatenate([[3], mark])[:len(ids)]
        before[ends[:-1][ends[:-1] < ends[1:]]] = 3  # a unit's first token
        written = pc.binary_join_element_wise(pa.array([",", "|", ";", ""]).take(pa.array(before)), pa.array(ids[order]).cast(pa.string()), "")
        units = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), written), "")
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(_ends(self.unit_count).astype(np.int32)), units.take(pa.array(self.units))), ";")


def _encoding(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = shared.value
        for k, batch in enumerate(pieces(batches, PIECE_BYTES)):
            if batch.num_rows:
                piece = Piece.encoded(batch.column("text").to_pylist(), a, b)
                piece.align(a, b)
                docs = piece.documents_by_pair()
                ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id"))
                arrays = [piece.pairs[docs > 0], docs[docs > 0], *[getattr(piece, name) for name in Piece.STORED]]
                yield pa.record_batch([pa.array([TaskContext.get().partitionId() << 32 | k]), ids, *[pa.array([x.tobytes()], pa.binary()) for x in arrays]],
                                      names=["piece", "doc_id", "pair", "docs", *Piece.STORED])
    return run


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, pair, docs in zip(*[batch.column(name).to_pylist() for name in ("piece", "pair", "docs")]):
            pair = np.frombuffer(pair, np.int64)
            yield pa.record_batch([pa.array(np.full(len(pair), number)), pa.array(pair >> 32), pa.array(pair & 0xFFFFFFFF),
                                   pa.array(np.frombuffer(docs, np.int64))], names=["piece", "a", "b", "docs"])


def _results(shared) -> Callable:
    def run(row: pa.Table, counts: pa.Table) -> pa.Table:
        piece = Piece([np.frombuffer(row[name][0].as_buffer(), np.int32) for name in Piece.STORED])
        piece.align(*shared.value)
        pair = counts["a"].to_numpy() << 32 | counts["b"].to_numpy()
        at = np.searchsorted(piece.pairs, pair)
        docs, best = np.zeros(len(piece.pairs), np.int64), np.zeros(len(piece.pairs), np.int64)
        docs[at], best[at] = counts["docs"].to_numpy(), counts["best"].to_numpy()
        of_link = piece.link_pair
        values = [piece.a_count, piece.b_count, np.bincount(piece.group_unit, minlength=len(piece.a_count)),
                  piece.by_unit(piece.group_unit, piece.group_links),
                  piece.by_unit(piece.link_unit, piece.link_times * (docs[of_link] == best[of_link])),
                  piece.by_unit(piece.link_unit, piece.link_times * docs[of_link])]
        return pa.table([row["doc_id"].combine_chunks().flatten(), *[pa.array(piece.by_text(v)) for v in values], piece.group_texts()],
                        names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
    return run


def contents(spark: SparkSession, path: str) -> bytes:
    """A file of some megabytes, from any store that Spark reads or from this machine."""
    if os.path.isfile(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """How the tokens of two tokenizers align in each row of `docs` (doc_id, text), with a space before the text.

    `byte_tokenizer` (side A) and `piece_tokenizer` (side B) are paths of a JSON
    and a model file. Returns doc_id; n_a and n_b, the numbers of tokens; n_groups;
    groups, the ids of each group as `a1,a2|b1;a3|b2,b3`; n_links, the number of
    pairs of tokens that share a group; count_sum, over all links, how many rows of
    `docs` have the same two ids linked; n_best, the links where no other id of
    side B is linked with that id of side A in more rows. Null and empty texts have
    no tokens, nor have those that a tokenizer changes: zeros and an empty `groups`.
    Repeated rows count each; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (ByteTokenizer(contents(docs.sparkSession, byte_tokenizer)), PieceTokenizer(contents(docs.sparkSession, piece_tokenizer))))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The shuffled pieces are read three times, for counting, for asking for the counts, and for the results.
    encoded = texts.mapInArrow(_encoding(shared), Piece.SCHEMA).repartition("piece")
    asked = encoded.mapInArrow(_pairs, "piece long, a long, b long, docs long")
    counts = asked.groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    # An id of side A has at most one row for each id of side B.
    counts = counts.withColumn("best", F.max("docs").over(Window.partitionBy("a")))
    answers = asked.select("piece", "a", "b").join(counts, ["a", "b"])
    return encoded.groupBy("piece").cogroup(answers.groupBy("piece")).applyInArrow(
        _results(shared), "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of every document between the byte-level and the sentencepiece vocabulary in `tokenizer_dir` (or TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
