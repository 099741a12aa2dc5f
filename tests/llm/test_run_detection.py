"""Runs of repeated words against a brute-force search over all stretches."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.run_detection import collapse_runs, long_runs


def brute_force(words):
    """All stretches with a period that no neighbouring word continues, with the smallest period."""
    n, found = len(words), {}
    for q in range(n, 0, -1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found[i, j + q] = q
            i = max(j, i) + 1
    return sorted((a, b, q) for (a, b), q in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=60), min_size=1, max_size=4), st.integers(1, 9), st.integers(1, 9))
def test_runs_equal_brute_force(texts, period, repeats):
    texts = [t + t[-period:] * repeats for t in texts]
    first = np.cumsum([0, *map(len, texts)])
    got = long_runs(np.array(sum(texts, []), np.int32), first)
    want = [(a + s, b + s, q) for t, s in zip(texts, first.tolist()) for a, b, q in brute_force(t)]
    assert list(map(tuple, got.tolist())) == sorted(want, key=lambda r: (r[0], r[2]))


def test_collapsed_texts(spark):
    rows = [(1, "go on go on go on go on now", 1), (2, None, 1), (3, " \t", 1), (4, "la " * 50_000, 1), (5, "no run here", 1),
            (5, "no run here", 1), (None, "a a a a a b b b b b b c", 1), (6, "a a a a a", 1), (7, "Da da da da da da da da", 1)]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.text) for r in got)) == [
        (0, [(5, 6, 1)], "a a a a a b c"), (1, [(0, 8, 2)], "go on now"), (2, [], ""), (3, [], ""), (4, [(0, 50_000, 1)], "la"),
        (5, [], "no run here"), (5, [], "no run here"), (6, [], "a a a a a"), (7, [], "Da da da da da da da da")]


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
