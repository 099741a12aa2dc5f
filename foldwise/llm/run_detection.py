"""Periodic runs of words: stretches of a text in which a few words repeat over and over.

Squares (a word sequence twice in a row) are found in an enhanced suffix array,
which is a sorted list of suffixes with the lengths of their common prefixes.
Suffixes with a common prefix of d words are neighbours in it, as an interval.
If position i is in such an interval and i + d is in another part of it, then a
square of period d starts at i and ends where its run ends. Only suffixes outside
each interval's largest part are tested, as one of the two is always there.
Rotating a square to the left as far as the words allow gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.words import mix, pieces

#: A run has at least so many words, and repeats its period at least so many times.
LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Any run of that size has each sequence of so many of its words at least twice.
SEEN_TWICE = 5
#: Words that one suffix array is built of; a longer stretch comes alone.
WORDS_AT_ONCE = 1 << 17


def text_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and the index of each text's first one, and the end; null counts as empty."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, first = parts.flatten(), parts.offsets.to_numpy() - parts.offsets[0].as_py()
    full = pc.binary_length(words).to_numpy() > 0
    return words.filter(pa.array(full)), np.concatenate([[0], np.cumsum(full)])[first]


def _repeating(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches [start, end) of words that hold all runs: every SEEN_TWICE words in them are in the text again."""
    n = max(0, len(words) - SEEN_TWICE + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    key = mix(text[:n].astype(np.uint64))
    for j in range(SEEN_TWICE):
        key = mix(key ^ words[j:j + n].astype(np.uint64))  # two equal keys by chance only add a stretch
    inside = np.flatnonzero(text[:n] == text[SEEN_TWICE - 1:])
    order = inside[np.argsort(key[inside], kind="stable")]
    same = key[order[1:]] == key[order[:-1]]
    again = np.zeros(n + 2, np.int8)
    again[order[1:][same] + 1] = again[order[:-1][same] + 1] = 1
    # Two texts never share a stretch, as the last words of a text start no sequence of it.
    start, end = np.flatnonzero(np.diff(again) == 1), np.flatnonzero(np.diff(again) == -1) + SEEN_TWICE - 1
    long = end - start >= LEAST_WORDS
    return start[long], end[long]


def _block_ranks(words: np.ndarray) -> list[np.ndarray]:
    """For blocks of 1, 2, 4, ... words from each position, their rank among all blocks, until no two are equal."""
    ranks, size = [np.unique(words, return_inverse=True)[1]], 1
    while ranks[-1].max() + 1 < len(words):
        ahead = np.zeros(len(words), np.int64)
        ahead[:-size] = ranks[-1][size:] + 1
        ranks.append(np.unique(ranks[-1] * (len(words) + 1) + ahead, return_inverse=True)[1])
        size *= 2
    return ranks


def _common_prefixes(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at `a` and `b` have in common at their beginning."""
    at, shift = a.copy(), b - a
    for k in range(len(ranks) - 2, -1, -1):
        at += (ranks[k][at] == ranks[k][at + shift]).astype(np.int64) << k
    return at - a


def _smaller_parts(common: list[int]) -> np.ndarray:
    """Rows (start, end, left, right, depth) of all parts [start, end) of intervals [left, right) but the largest of each.

    `common` has the common prefix of each suffix of the array with the next one.
    """
    out: list[int] = []
    open_: list[tuple[int, list[int]]] = []
    for k, depth in enumerate([*common, 0], 1):
        start = k - 1
        while open_ and open_[-1][0] > depth:
            own, starts = open_.pop()
            sizes = [b - a for a, b in zip(starts, [*starts[1:], k])]
            largest = sizes.index(max(sizes))
            for i, (a, size) in enumerate(zip(starts, sizes)):
                if i != largest:
                    out += (a, a + size, starts[0], k, own)
            start = starts[0]
        if open_ and open_[-1][0] == depth:
            open_[-1][1].append(k)
        elif depth:
            open_.append((depth, [start, k]))
    return np.array(out, np.int64).reshape(-1, 5)


def repetitions(words: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs in `words`, of at least two repeats, with their smallest period.

    The last word must be unlike all others.
    """
    ranks = _block_ranks(words)
    place = ranks[-1]
    suffixes = np.argsort(place)
    parts = _smaller_parts(_common_prefixes(ranks, suffixes[:-1], suffixes[1:]).tolist())
    sizes = parts[:, 1] - parts[:, 0]
    start, end, left, right, depth = np.repeat(parts, sizes, axis=0).T
    at = suffixes[np.arange(len(start)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start]
    squares = []
    for side in (depth, -depth):
        other = at + side
        inside = (other >= 0) & (other < len(words))
        there = place[np.where(inside, other, 0)]
        branching = inside & (left <= there) & (there < right) & ((there < start) | (there >= end))
        squares.append(np.stack([np.minimum(at, other), depth], axis=1)[branching])
    begin, period = np.unique(np.concatenate(squares), axis=0).T
    stop = begin + 2 * period
    for k in range(len(ranks) - 2, -1, -1):  # rotate to the left
        before = begin - (1 << k)
        some = np.maximum(before, 0)
        begin = np.where((before >= 0) & (ranks[k][some] == ranks[k][some + period]), before, begin)
    found = np.stack([begin, stop, period], axis=1)[np.lexsort((period, stop, begin))]
    new = np.ones(len(found), bool)  # multiples of a period span the same words
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return found[new]


def long_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of the runs of LEAST_WORDS and LEAST_REPEATS in texts of word codes, by start and period."""
    start, end = _repeating(words, first)
    sizes = end - start
    found = [np.zeros((0, 3), np.int64)]
    batch = np.cumsum(sizes) // WORDS_AT_ONCE
    for some in np.split(np.arange(len(start)), np.flatnonzero(np.diff(batch)) + 1) if len(start) else ():
        size = sizes[some] + 1
        offset = np.cumsum(size) - size
        at = np.arange(size.sum()) + np.repeat(start[some] - offset, size)
        row = words[np.minimum(at, len(words) - 1)].astype(np.int64)
        row[offset + size - 1] = -1 - np.arange(len(some))  # a mark of its own ends each stretch
        runs = repetitions(row)
        runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * runs[:, 2])]
        runs[:, :2] += (start[some] - offset)[np.searchsorted(offset, runs[:, 0], "right") - 1][:, None]
        found.append(runs)
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words, first = text_words(batch.column("text"))
        runs = long_runs(words.dictionary_encode().indices.to_numpy(), first)
        start, end, period = runs.T
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, end, -1)
        kept = np.cumsum(change)[:-1] == 0
        ends = np.concatenate([[0], np.cumsum(kept)])[first]
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words.filter(pa.array(kept))), " ")
        own = np.searchsorted(start, first)
        low = first[np.searchsorted(first, start, "right") - 1]
        rows = pa.StructArray.from_arrays([pa.array(start - low), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
        yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(own.astype(np.int32)), rows), text],
                              names=["doc_id", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and text of every row of `docs` (doc_id, text), with each run cut to its first period.

    `runs` lists, by start, the number of a run's first word (from 0), its length
    in words and its smallest period. Runs are as long as their period allows and
    may overlap; a word stays if no run has it after its first period. The kept
    words are joined by single spaces. Words are what ASCII white space separates,
    compared exactly. Null and empty texts have no runs and an empty text.
    Repeated rows give repeated results; other columns are left out.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _collapsed, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")
