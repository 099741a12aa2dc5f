"""Secrets in texts, found by one deterministic automaton for all rules.

The rules' patterns are compiled together: subset construction turns them into
states, equal states are merged, and one table holds each state's successor for
each byte. A text is read once, from its end to its beginning, because the
automaton then knows at every byte which rules match from there on. At these
places the rule's own pattern gives the end of the match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret. If `least` is set, the last group of `pattern` must have so many bytes."""
    kind: str
    pattern: str
    least: int = 0


#: Assigned values, cloud access keys and long hexadecimal numbers.
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    Rule("access", r"AKIA([A-Z0-9]+)", 16),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Keys whose issuers give them a known form, keys in files, and passwords in urls.
RULES = BASE_RULES + (
    Rule("github", r"gh[oprsu]_([A-Za-z0-9]+)", 36),
    Rule("slack", r"xox[abeoprs]-([A-Za-z0-9-]+)", 10),
    Rule("stripe", r"[rs]k_live_([A-Za-z0-9]+)", 16),
    Rule("google", r"AIza([A-Za-z0-9_-]+)", 35),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.([A-Za-z0-9_-]+)", 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("url_password", r"://[A-Za-z0-9._%+-]+:([A-Za-z0-9._%+!$&*-]+)@", 3),
)


class _Part(NamedTuple):
    """A part of a pattern: whether it can be empty, and the characters that it can begin and end with, as bits."""
    empty: bool
    begin: int
    end: int


class _Characters:
    """All characters of some patterns, each with the bytes it stands for and the characters that can come before it.

    Patterns may have literals, escapes, classes without negation, groups (also
    (?:...) and (?i:...)), alternatives and the quantifiers ? * + {m} {m,} {m,n}.
    """

    def __init__(self) -> None:
        self.bytes: list[set[int]] = []
        self.before: list[int] = []

    def add(self, pattern: str) -> _Part:
        self.pattern = pattern
        part, at = self._alternatives(0, False)
        if at != len(pattern) or part.empty:
            raise ValueError(f"not a pattern that matches text: {pattern}")
        return part

    def _joined(self, a: _Part, b: _Part) -> _Part:
        for k in range(b.begin.bit_length()):
            if b.begin >> k & 1:
                self.before[k] |= a.end
        return _Part(a.empty and b.empty, a.begin | (b.begin if a.empty else 0), b.end | (a.end if b.empty else 0))

    def _alternatives(self, at: int, fold: bool) -> tuple[_Part, int]:
        part, at = self._sequence(at, fold)
        while self.pattern[at:at + 1] == "|":
            other, at = self._sequence(at + 1, fold)
            part = _Part(part.empty or other.empty, part.begin | other.begin, part.end | other.end)
        return part, at

    def _sequence(self, at: int, fold: bool) -> tuple[_Part, int]:
        part = _Part(True, 0, 0)
        while at < len(self.pattern) and self.pattern[at] not in "|)":
            other, at = self._repeated(at, fold)
            part = self._joined(part, other)
        return part, at

    def _repeated(self, at: int, fold: bool) -> tuple[_Part, int]:
        start = at
        part, at = self._one(start, fold)
        count = re.compile(r"[?*+]|\{(\d+)(,?)(\d*)\}").match(self.pattern, at)
        if not count:
            return part, at
        if count[1]:
            low, high = int(count[1]), int(count[3]) if count[3] else None if count[2] else int(count[1])
        else:
            low, high = {"?": (0, 1), "*": (0, None), "+": (1, None)}[count[0]]
        whole = _Part(True, 0, 0)
        for k in range(max(low, 1) if high is None else high):
            one = part if k == 0 else self._one(start, fold)[0]
            if high is None and k == max(low, 1) - 1:
                self._joined(one, one)
            whole = self._joined(whole, one._replace(empty=one.empty or k >= low))
        return whole, count.end()

    def _one(self, at: int, fold: bool) -> tuple[_Part, int]:
        sign = re.compile(r"\((?:\?i?:)?|\[\^?|[.^$?*+{]|").match(self.pattern, at)[0]
        if sign.startswith("("):
            part, at = self._alternatives(at + len(sign), fold or sign == "(?i:")
            if self.pattern[at:at + 1] != ")":
                raise ValueError(f"a group is not closed: {self.pattern}")
            return part, at + 1
        if sign == "[":
            own, at = set(), at + 1
            while self.pattern[at] != "]":
                low, at = self._byte(at)
                high = low
                if self.pattern[at] == "-" and self.pattern[at + 1] != "]":
                    high, at = self._byte(at + 1)
                own.update(range(low, high + 1))
            at += 1
        elif sign:
            raise ValueError(f"{sign} is not supported at {at}: {self.pattern}")
        else:
            low, at = self._byte(at)
            own = {low}
        if fold:
            own |= {ord(x) for b in own if b < 128 for x in (chr(b).lower(), chr(b).upper())}
        self.bytes.append(own)
        self.before.append(0)
        bit = 1 << len(self.bytes) - 1
        return _Part(False, bit, bit), at

    def _byte(self, at: int) -> tuple[int, int]:
        if self.pattern[at] != "\\":
            return ord(self.pattern[at]), at + 1
        if self.pattern[at + 1] == "x":
            return int(self.pattern[at + 2:at + 4], 16), at + 4
        if self.pattern[at + 1].isalnum():
            raise ValueError(f"\\{self.pattern[at + 1]} is not supported: {self.pattern}")
        return ord(self.pattern[at + 1]), at + 2


def _bits(mask: int) -> Iterator[int]:
    while mask:
        low = mask & -mask
        yield low.bit_length() - 1
        mask ^= low


class Automaton:
    """The rules' common automaton, which reads texts from their end to their beginning.

    `step` has the next state for each state and byte, and `found` the rules that
    match from here on, as bits, for each state. Both have the states in order of
    their `found`, so that those from `first_hit` on have one.
    """

    def __init__(self, rules: tuple[Rule, ...]):
        chars = _Characters()
        parts = [chars.add(rule.pattern) for rule in rules]
        last = 0
        for part in parts:
            last |= part.end
        stands = [sum(1 << k for k, own in enumerate(chars.bytes) if b in own) for b in range(256)]
        kinds = sorted(set(stands))
        # A state is the set of characters that the text from here on can begin with, in some match.
        states, rows, todo = {0: 0}, [], [0]
        for state in todo:
            before = last
            for k in _bits(state):
                before |= chars.before[k]
            rows.append([states.setdefault(before & own, len(states)) for own in kinds])
            todo += list(states)[len(todo):]
        found = np.array([sum(1 << r for r, part in enumerate(parts) if state & part.begin) for state in states], np.int64)
        step = np.array(rows)
        # States are equal as long as they find the same and all their successors are equal.
        group, size = np.unique(found, return_inverse=True)[1], 0
        while size != group.max() + 1:
            size = group.max() + 1
            group = np.unique(np.column_stack([group, group[step]]), axis=0, return_inverse=True)[1].ravel()
        order = np.unique(group, return_index=True)[1]
        order = order[np.argsort(found[order], kind="stable")]
        place = np.empty(size, np.int64)
        place[group[order]] = np.arange(size)
        self.start = int(place[group[0]])
        self.found = found[order]
        self.first_hit = int(np.searchsorted(self.found, 1))
        self.step = place[group[step[order]]][:, [kinds.index(own) for own in stands]]


class SecretScanner:
    """Finds the matches of all rules in UTF-8 texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern.encode()) for rule in rules]
        automaton = Automaton(rules)
        # States are numbered by their place in one long list, so that a step is one addition and one look-up.
        self.start, self.first_hit = automaton.start << 8, automaton.first_hit << 8
        self.step = (automaton.step << 8).ravel().tolist()
        self.found = [list(_bits(int(mask))) for mask in automaton.found]

    def starts(self, text: bytes) -> list[tuple[int, int]]:
        """Places from which on rules match, from last to first, each with the automaton's state."""
        step, first_hit, state, hits = self.step, self.first_hit, self.start, []
        for left, byte in enumerate(reversed(text), 1):
            state = step[state + byte]
            if state >= first_hit:
                hits.append((len(text) - left, state >> 8))
        return hits

    def scan(self, text: bytes) -> list[tuple[int, int, int]]:
        """Start, rule and end of all matches, by start and rule; those of one rule don't overlap."""
        spans, ends = [], [0] * len(self.rules)
        for start, state in reversed(self.starts(text)):
            for r in self.found[state]:
                if start >= ends[r]:
                    match = self.patterns[r].match(text, start)
                    ends[r] = match.end()
                    if not self.rules[r].least or len(match[match.re.groups]) >= self.rules[r].least:
                        spans.append((start, r, match.end()))
        return spans


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and spans of every row of `docs` (doc_id, text): kind, start and end of each secret in the whole text.

    Positions count characters; the end is exclusive. Spans are sorted by start,
    then in the order of `rules`. Matches of one rule are taken from left to right
    and don't overlap; those with a value under the rule's `least` are then
    dropped. Different rules may find the same place. Null and empty texts have
    no spans, repeated rows repeated results; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(SecretScanner(rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = shared.value
        for batch in batches:
            kinds, places, ends = [], [], [0]
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                seen = before = 0
                for start, r, end in scanner.scan(text or b""):
                    before += len(text[seen:start].decode())
                    seen = start
                    kinds.append(scanner.rules[r].kind)
                    places.append((before, before + end - start))  # patterns match ASCII only
                ends.append(len(kinds))
            start, end = np.array(places, np.int64).reshape(-1, 2).T
            spans = pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(start), pa.array(end)], ["kind", "start", "end"])
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    listed = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    base = [rule.kind for rule in BASE_RULES]
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in base]
    of_base = "filter(spans, s -> s.kind in ({}))".format(", ".join(f"'{kind}'" for kind in base))
    return found.select("doc_id", *counts, F.sha2(F.expr(listed.format(of_base)), 256).alias("base_sha256"),
                        F.expr(listed.format("spans")).alias("spans"))
