"""Licence notices in documents, found by wording and confirmed by conditional compression.

Each known notice is aligned with the words of a text, wherever they stand in
its lines, so that missing and added words count least. A copy counts if few
words differ and if it compresses better with the notice as a raw dictionary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Usual wordings of licence notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC0-1.0": ["Licensed under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work."],
}
#: Every notice has one of these words.
CUES = r"(?i)licen[cs]e|permission|copyright|redistribut"
#: So many in a hundred of a notice's words must be in a copy, in order; it may add as many as it may lack.
SHARE = 85


WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def wording(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


def differences(notice: list[str], block: list[str]) -> tuple[list[str], list[str]]:
    """Words of the notice that the block lacks, and words inside the block's copy of the notice that it adds."""
    steps = [x for x in SequenceMatcher(None, notice, block, autojunk=False).get_opcodes()]
    equal = [k for k, x in enumerate(steps) if x[0] == "equal"]
    missing = [w for tag, a, b, _, _ in steps if tag != "equal" for w in notice[a:b]]
    added = [w for tag, _, _, a, b in steps[equal[0]:equal[-1]] if tag != "equal" for w in block[a:b]] if equal else []
    return missing, added


def _copies(notice: np.ndarray, words: np.ndarray) -> list[tuple[int, int]]:
    """First word and end of each stretch of `words` that may be a copy of the notice, the nearest of those that overlap.

    A row of the alignment holds, for each end, the differences so far in the
    high bits, and in the low ones how far before the last word the stretch begins.
    """
    one, n = 1 << 32, len(words)
    ends = np.arange(n + 1)
    row = n - ends
    for word in notice:
        lower = row + one
        lower[1:] = np.minimum(lower[1:], np.where(words == word, row[:-1], lower[1:]))
        row = np.minimum.accumulate(lower - ends * one) + ends * one
    differences, start = row >> 32, n - (row & (one - 1))
    found: list[tuple[int, int]] = []
    near = np.flatnonzero(differences * 100 <= 2 * (100 - SHARE) * len(notice))
    for end in near[np.argsort(differences[near], kind="stable")].tolist():
        if all(end <= a or start[end] >= b for a, b in found):
            found.append((int(start[end]), end))
    return found


class _Notices:
    def __init__(self):
        self.alone = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.known = [(name, wording(text)) for name, texts in NOTICES.items() for text in texts]
        self.number = {w: k for k, w in enumerate(sorted({w for _, own in self.known for w in own}))}
        self.numbers = [np.array([self.number[w] for w in own]) for _, own in self.known]
        self.with_notice = [zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
            " ".join(own).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for _, own in self.known]
        #: No copy has more words.
        self.longest = max(len(own) for _, own in self.known) * (200 - SHARE) // 100 + 1

    def near_cues(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Stretches of words that hold all copies, each around neighbouring cues."""
        start = end = 0
        for k in (k for k, w in enumerate(words) if re.search(CUES, w)):
            if k - self.longest > end:
                if end:
                    yield start, end
                start = k - self.longest
            end = k + self.longest
        if end:
            yield start, min(end, len(words))

    def of(self, text: str) -> list[tuple]:
        """First and last line, license, saved, missing, added and block of each notice in a text."""
        places = [m.span() for m in WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in places]
        found = []
        for start, end in self.near_cues(words):
            part = np.array([self.number.get(w, -1) for w in words[start:end]])
            for k, own in enumerate(self.numbers):
                if 100 * np.isin(own, part).sum() < SHARE * len(own):
                    continue
                for a, b in _copies(own, part):
                    copy = words[start + a:start + b]
                    missing, added = differences(self.known[k][1], copy)
                    raw = " ".join(copy).encode("utf-8", "surrogatepass")
                    size = len(self.alone.compress(raw))
                    saved = size - len(self.with_notice[k].compress(raw))
                    if saved > 0 and 100 * max(len(missing), len(added)) <= (100 - SHARE) * len(own):
                        found.append((2 * (len(missing) + len(added)) - len(own), start + a, start + b, k, saved / size, missing, added))
        # Of notices that share words of the text, the one with most words in common counts.
        kept: list[tuple] = []
        for x in sorted(found, key=lambda x: x[:4]):
            if all(x[2] <= y[1] or x[1] >= y[2] for y in kept):
                kept.append(x)
        out = []
        for _, a, b, k, saved, missing, added in sorted(kept, key=lambda x: x[1]):
            first, last = places[a][0], places[b - 1][1]
            line = text.count("\n", 0, first)
            out.append((line, line + text.count("\n", first, last), self.known[k][0], saved, " ".join(missing), " ".join(added), text[first:last]))
        return out


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    notices = _Notices()
    types = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.string(), pa.string(), pa.string()]
    for batch in batches:
        out = [(doc, *x) for doc, text in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "text")]) for x in notices.of(text)]
        yield pa.record_batch([pa.array([r[k] for r in out], t) for k, t in enumerate(types)],
                              names=["doc_id", "line", "last_line", "license", "saved", "missing", "added", "block"])


def license_notices(docs: DataFrame) -> DataFrame:
    """The licence notices in every text: doc_id, line, last_line, license, saved, missing, added and block.

    A notice can go over several lines, from `line` to `last_line`, and stand
    inside longer ones; `block` is its text. `saved` is the share of the
    compressed size that the notice as a dictionary saves; `missing` and `added`
    are the words in which the block's wording differs from the notice's. Null
    and empty texts have no notice. Repeated rows give repeated results, also
    with a null doc_id.
    """
    return docs.where(F.col("text").rlike(CUES)).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scanned, "doc_id long, line int, last_line int, license string, saved double, missing string, added string, block string")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All licence notices in the documents table."""
    return license_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
