"""Token alignments against whole texts tokenized at once and pairs counted one by one."""

import os
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.token_alignment import ByteTokenizer, PieceTokenizer, align_tokens, units_of

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not os.path.isdir(FOLDER), reason="TOKENIZER_DIR names no folder")
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizers():
    return tuple(kind(open(path, "rb").read()) for kind, path in zip((ByteTokenizer, PieceTokenizer), FILES))


def whole(tokenizers, text):
    """Token ids of a whole text on both sides, or none if a side changes it."""
    a, b = tokenizers
    ids = a._tokenizer.encode(" " + text, add_special_tokens=False).ids, b._tokenizer.encode(text)
    same = text and all(b"".join(t.bytes[i] for i in own) == (" " + text).encode() for t, own in zip(tokenizers, ids))
    return ids if same else ([], [])


PARTS = [" ", "  ", "\n", "\t ", "word", "don't", "Hello,", "12345", "é", "日本語テキスト", "▁", " ", "<s>", "<|endoftext|>", "ah" * 20, "🙂", "\x1c", "̀", "x_y"]


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PARTS), min_size=1, max_size=12).map("".join), min_size=1, max_size=3))
def test_units_give_the_tokens_of_whole_texts(tokenizers, texts):
    for text in texts:
        want = whole(tokenizers, text)
        units = units_of(text)
        assert " ".join(units) == text
        if want[0]:
            assert [t.encode(units)[0].tolist() for t in tokenizers] == list(want)


def by_hand(tokenizers, texts):
    """n_a, n_b, n_groups, n_links, n_best, count_sum and groups of each text."""
    rows, counts = [], Counter()
    for text in texts:
        ids, groups = whole(tokenizers, text or ""), []
        ends = [set(), set()]
        for side, (t, own) in enumerate(zip(tokenizers, ids)):
            at = 0
            for i in own:
                ends[side].add(at := at + len(t.bytes[i]))
        cuts = sorted(ends[0] & ends[1])
        groups = [([], []) for _ in cuts]
        for side, (t, own) in enumerate(zip(tokenizers, ids)):
            at = k = 0
            for i in own:
                groups[k][side].append(i)
                at += len(t.bytes[i])
                k += at == cuts[k]
        links = [(a, b) for g in groups for a in g[0] for b in g[1]]
        counts.update(set(links))
        rows.append((ids, groups, links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(len(ids[0]), len(ids[1]), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
             ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)) for ids, groups, links in rows]


def test_alignments_equal_counting_by_hand(spark, tokenizers, small_dir):
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").limit(150).collect()]
    texts += [None, "", " ", "a ▁ b", "ah" * 2000, "same text", "same text", "  two  spaces  ", "end \n"]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    got = align_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_a long").repartition(3), *FILES).collect()
    assert [tuple(r)[1:] for r in sorted(got, key=lambda r: r.doc_id)] == by_hand(tokenizers, texts)


def test_no_documents_and_no_ids(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
    got = align_tokens(spark.createDataFrame([(None, "no id"), (1, None)], "doc_id long, text string"), *FILES).collect()
    assert sorted((r.doc_id or 0, r.n_a > 0) for r in got) == [(0, True), (1, False)]
