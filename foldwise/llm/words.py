"""Words and word sequences of whole texts as 64-bit hashes, in numpy.

Texts are handled as UTF-8 bytes. `normalised` lower-cases A-Z and separates
words by single spaces, so that later steps find words by one separator.
Hashes are 64 bits wide: among a billion distinct words the chance that any
two share a hash is about 3 %, and one such pair changes one word of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one numpy pass works on; its arrays then stay small.
RUN_BYTES = 1 << 19

_draw = np.random.default_rng(20240229)
_BYTE = _draw.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_BYTE[10] = _BYTE[32]  # a text's ends are like any other end of a word

_UP, _DOWN = powers(_STEP, RUN_BYTES + 8), powers(_BACK, RUN_BYTES + 8)


def powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hashes' base and of its inverse."""
    return (_UP[:n], _DOWN[:n]) if n <= len(_UP) else (powers(_STEP, n), powers(_BACK, n))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def normalised(column: pa.Array) -> list[bytes]:
    """Texts with A-Z in lower case and single spaces between words; null gives an empty text."""
    return [b" ".join(t.lower().split()) if t else b"" for t in column.cast(pa.binary()).to_pylist()]


def runs(texts: list[bytes], most: int = RUN_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts of about `most` bytes together; a longer text comes alone."""
    run, size = [], 0
    for t in texts:
        if run and size + len(t) > most:
            yield run
            run, size = [], 0
        run.append(t)
        size += len(t) + 1
    if run:
        yield run


def pieces(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in consecutive pieces of about `most` bytes of text, so that what is derived from a piece stays small."""
    for batch in batches:
        upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(upto // most)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


class Run:
    """Some texts as one byte array: where their words are, and hashes of any part of it."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        cut = np.flatnonzero((self.data == 32) | (self.data == 10))
        full = np.diff(cut) > 1
        self.start, self.end = cut[:-1][full] + 1, cut[1:][full]
        line = np.flatnonzero(self.data[cut] == 10)
        #: Index of each text's first word, and of the end.
        self.first = np.concatenate([[0], np.cumsum(full)])[line]
        self._up, self._down = powers_to(len(self.data) + 1)
        self._total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * self._up[:-1], out=self._total[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges [start, end), equal for equal bytes."""
        return mix((self._total[end] - self._total[start]) * self._down[start])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of normalised texts in order, and the first word's index of each text (and the end)."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for texts_of_run in runs(texts):
        run = Run(texts_of_run)
        hashes.append(run.hashes(run.start, run.end))
        counts.append(np.diff(run.first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """For each normalised text, the sorted distinct hashes of its runs of `width` words.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    words, first = word_hashes(texts)
    weight = powers(_STEP, width)[::-1]
    n = max(0, len(words) - width + 1)
    runs_of = np.zeros(n, np.uint64)
    for j in range(width):
        runs_of += words[j:j + n] * weight[j]
    runs_of = mix(runs_of)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            s = np.sort(runs_of[a:b - width + 1])
            keep = np.ones(len(s), bool)
            np.not_equal(s[1:], s[:-1], out=keep[1:])
            yield s[keep]
        elif b > a:
            yield mix(np.sum(words[a:b] * weight[:b - a], keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            yield words[:0]


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, of batches that are sorted by their keys."""
    held: list[pa.Table] = []

    def key(t: pa.Table, i: int) -> tuple:
        return tuple(t[k][i].as_py() for k in keys)

    for batch in batches:
        t = pa.Table.from_batches([batch])
        if not t.num_rows:
            continue
        new = np.zeros(t.num_rows, bool)
        for k in keys:
            v = t[k].combine_chunks().to_numpy(zero_copy_only=False)
            new[1:] |= v[1:] != v[:-1]
        if held and key(held[-1], held[-1].num_rows - 1) != key(t, 0):
            yield pa.concat_tables(held)
            held = []
        cuts = [0, *np.flatnonzero(new).tolist(), t.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if a and held:
                yield pa.concat_tables(held)
                held = []
            held.append(t.slice(a, b - a))
    if held:
        yield pa.concat_tables(held)
