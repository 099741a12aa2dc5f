"""The corpus jobs against brute force, exact laws and held-out labels, on small made-up rows."""

import functools
import math
import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm import (context_tree, decontamination, fingerprints, language_id, license_scan, line_dedup, mixing,
                          ngram_join, toxicity, url_filter)
from foldwise.llm.stored import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, cluster string, key string"


def documents(spark, texts, lang="en"):
    """Documents with two more columns whose names the jobs also use."""
    return spark.createDataFrame([(i, t, lang, f"s{i % 3}", len(t or ""), "x", "y") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: unrelated ones, copies with a few words changed, and odd ones."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice(["ba", "do", "ri", "ke", "mu"]) for _ in range(3))
    out = [None, "", " \n\t ", "one", "Two words", "ba " * 5000, "ba " * 5000]
    for _ in range(12):
        base = [word() for _ in range(draw.randint(30, 90))]
        for changes in (0, 0, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = word()
            out.append(" ".join(copy))
    return out


def linked_groups(texts, width, percent):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80), (1, 50)])
def test_similar_documents_match_all_pairs(spark, texts, width, percent):
    got = ngram_join.similar_documents(documents(spark, texts), width, percent).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == linked_groups(texts, width, percent)


def test_large_clusters_are_joined_block_by_block(spark, texts, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 2)
    got = ngram_join.similar_documents(documents(spark, texts), 4, 85).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == linked_groups(texts, 4, 85)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def test_repeated_lines_match_brute_force(spark):
    draw = random.Random(2)
    lines = [[draw.choice("abcdefgh") * 3 for _ in range(draw.randint(n, 12))] for n in [6] * 12 + [1] * 4]
    texts = [None, ""]
    for _ in range(30):
        own = []
        for _ in range(draw.randint(1, 5)):
            line = list(draw.choice(lines))
            change = draw.randrange(5)
            at = draw.randrange(len(line))
            if change == 1:
                line[at] = "zz"
            elif change == 2:
                line.insert(at, "yy")
            elif change == 3:
                del line[at]
            own.append(" ".join(line).upper() if change == 4 else "  ".join(line))
        texts.append("\n".join(own))
    near = lambda a, b: a == b or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1 or any(
        len(x) == len(y) + 1 and any(x[:k] + x[k + 1:] == y for k in range(len(x))) for x, y in ((a, b), (b, a)))
    seen, want = [], []
    for t in texts:
        kept = []
        for line in (t or "").split("\n"):
            words = line.lower().split()
            if not words or not any(words == s or min(len(words), len(s)) >= line_dedup.LEAST_WORDS and near(words, s) for s in seen):
                kept.append(line)
            seen.append(words)
        want.append(None if t is None else "\n".join(kept))
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_short_lines_and_lines_without_spaces_go_if_they_repeat(spark):
    texts = ["All rights reserved.\n\nfirst", "second\n\nall  rights reserved.", "今天的天气非常好我们去公园\nวันนี้อากาศดีมาก",
             "今天的天气非常好我们去学园\nวันนี้อากาศดีมาก\n今天好", "今天坏\nthird"]
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i] for i in range(5)] == [texts[0], "second\n", texts[2], "今天好", texts[4]]


def test_passages_survive_replaced_words_and_leave_others_alone(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(5))
    item = [word() for _ in range(30)]
    changed = [w if k % 11 else word() for k, w in enumerate(item)]
    other = [word() for _ in range(50)]
    texts = [" ".join(other + item + other), " ".join(other[:7] + changed).upper(), " ".join(other + item[:8]), " ".join(other), None, ""]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): (r["first_word"], r["same_words"]) for r in decontamination.passages(documents(spark, texts), bench).collect()}
    assert set(got) == {(0, 1), (1, 1)} and got[0, 1] == (50, 30) and got[1, 1][1] >= 25


def test_passages_around_a_replaced_middle(spark):
    draw = random.Random(12)
    some = lambda n: ["".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(n)]
    item = some(60)
    # Ends of an item around other words; parts that are long enough only together; and parts too far apart for that.
    texts = [item[:20] + some(20) + item[40:], item[:9] + some(3) + item[12:21], some(4) + item[:9] + some(9) + item[18:27],
             item[:15] + some(25) + item[40:50] + some(2) + item[52:]]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {r["doc_id"]: (r["first_word"], r["same_words"]) for r in decontamination.passages(documents(spark, map(" ".join, texts)), bench).collect()}
    assert got == {0: (0, 20), 1: (0, 18), 3: (40, 18)}


def test_language_of_held_out_texts(spark):
    draw = random.Random(4)
    say = lambda parts: " ".join("".join(draw.choice(parts) for _ in range(3)) for _ in range(40))
    kinds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "tz", "ur"]}
    rows = [(i, say(kinds[k]), k) for i, k in enumerate(["aa", "bb"] * 40)]
    model = language_id.learn_languages(spark.createDataFrame([*rows, (None, None, None), (99, "", "aa")], "doc_id long, text string, lang string"))
    asked = [(0, say(kinds["aa"])), (1, say(kinds["bb"])), (2, None), (3, ""), (4, "12 !?"), (5, "Ж")]
    got = {r["doc_id"]: r for r in language_id.predict_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [got[i]["lang_pred"] for i in range(5)] == ["aa", "bb", "und", "und", "und"] and got[5]["lang_pred"] != "und"
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_mix_reaches_its_evenness_and_budget(spark):
    sizes = spark.createDataFrame([("a", 9000), ("b", 500), ("c", 500), ("d", 0)], "source string, tokens long")
    rows = {r["source"]: r for r in mixing.source_weights(sizes, 0.9, 100.0).collect()}
    w = np.array([rows[s]["weight"] for s in "abc"])
    assert abs(w.sum() - 1) < 1e-9 and abs(-(w * np.log(w)).sum() - 0.9 * np.log(3)) < 1e-6 and rows["d"]["weight"] == 0
    assert max(r["passes"] for r in mixing.source_weights(sizes, 1.0, 2.0).collect()) <= 2.0 + 1e-6
    docs = spark.createDataFrame([(i, "w " * 10, "a" if i % 10 else None) for i in range(1000)], "doc_id long, text string, source string")
    got = mixing.mixed(docs, 0.95, 8.0).toPandas()
    assert abs(got.mix_tokens.sum() - 10000) <= 20
    for _, own in got.groupby(got.source.fillna("")):
        count = own.doc_id.value_counts()
        assert count.max() - count.min() <= 1 and not own.duplicated(["doc_id", "mix_pass"]).any()


def test_weights_of_a_thousand_sources(spark):
    sizes = spark.createDataFrame([(f"s{i}", 10 + i * i) for i in range(1000)], "source string, tokens long")
    w = np.array([r["weight"] for r in mixing.source_weights(sizes, 0.97, 1e9).collect()])
    assert abs(w.sum() - 1) < 1e-9 and abs(-(w * np.log(w)).sum() - 0.97 * np.log(1000)) < 1e-6


def test_winnowing_guarantee_and_rightmost_ties():
    draw = random.Random(6)
    random_text = lambda n: "".join(draw.choice("abcdé 😀") for _ in range(n))
    shared = random_text(fingerprints.GRAM + fingerprints.WINDOW - 1)
    for _ in range(20):
        a, b = (set(h.tolist()) for h, _ in fingerprints.winnow([random_text(draw.randrange(300)) + shared + random_text(50) for _ in range(2)]))
        assert a & b
    (_, at), (short, _), (none, _) = fingerprints.winnow(["a" * 200, "abc", ""])
    assert at.tolist() == list(range(fingerprints.WINDOW - 1, 200 - fingerprints.GRAM + 1)) and len(short) == 1 and not len(none)


def test_short_near_copies_share_chosen_hashes():
    draw = random.Random(13)
    random_text = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    for n in range(41, 400):
        text = random_text(n)
        (a, _), (b, _) = fingerprints.winnow([text, text[:n - n // 4] + random_text(n // 4)])
        assert fingerprints.likeness(a, b) > 0


def test_next_document_follows_across_parts(spark, tmp_path):
    texts = [f"{i} " * (i % 7) for i in range(50)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    import hashlib
    got = {r["doc_id"]: r["edited_sha256"] for r in fingerprints.edit_likeness(spark, str(tmp_path)).collect()}
    for i, t in enumerate(texts):
        cut = len(t) // 4
        assert got[i] == hashlib.sha256((t[:len(t) - cut] + texts[(i + 1) % 50][:cut]).encode()).hexdigest()


def test_url_rules_and_templates(spark):
    urls = ["http://A.Example.NET/en/1", "http://x.net/a", "http://b.example.com/de/2?q", "http://org/fr/1#x", "http://net", None, "no scheme", "://h"]
    got = {r["page_id"]: r for r in url_filter.judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [got[i]["rule"] for i in range(8)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None]
    assert got[0]["host"] == "a.example.net" and got[2]["path"] == "/de/2" and (got[5]["host"], got[6]["path"], got[7]["host"]) == ("", "", "h")


def template_tree(pages, template="", level=0):
    """Templates of one host's pages (path segments, blocked or None), told by recursion over lists."""
    paths = {tuple(p) for p, _ in pages}
    if len(pages) < url_filter.SUPPORT or max(map(len, paths)) <= level or len(paths) < 2:
        return [(p, template + "/**" * (len(p) > level)) for p, _ in pages]
    of = lambda p: p[level] if len(p) > level else ""
    branches = {}
    for p, blocked in pages:
        branches.setdefault(of(p), []).append(blocked)
    groups, last = [], None
    stats = []
    for segment, own in branches.items():
        if len(own) >= url_filter.SUPPORT and 100 * len(own) >= len(pages):
            labels = [b for b in own if b is not None]
            share = (sum(labels) + 0.5) / (len(labels) + 1)
            stats.append((len(labels) >= url_filter.SUPPORT, share, segment, share * (1 - share) / (len(labels) + 1)))
    for known, share, segment, error in sorted(stats):
        if known and last and share - last[0] <= url_filter.ALIKE * (error + last[1]) ** 0.5:
            groups[-1].append(segment)
        else:
            groups.append([segment])
        last = (share, error) if known else None
    groups.append([s for s in branches if not any(s in g for g in groups)])
    out = []
    for k, group in enumerate(groups):
        some = [(p, b) for p, b in pages if of(p) in group]
        if some:
            out += template_tree(some, template + "/" + ("*" if k == len(groups) - 1 else "|".join(sorted(group))), level + 1)
    return out


def test_templates_match_recursion_at_any_depth(spark):
    draw = np.random.default_rng(8)
    paths = [["abcd"[min(3, int(draw.exponential()))] if draw.random() < 0.9 else str(k) for _ in range(draw.integers(0, 7))] for k in range(500)]
    rules = {"h.test/a/": "block", "h.test/b/": "allow", "h.test/c/a/": "block", "h.test/c/b/": "block", "h.test/c/c/": "allow"}
    pages = spark.createDataFrame([(i, "http://h.test/" + "/".join(p)) for i, p in enumerate(paths)], "page_id long, url string")
    got = url_filter.judged_urls(pages, rules).collect()
    label = lambda rule: None if rule is None else int(rules[rule] == "block")
    expected = template_tree([([s for s in r["path"].split("/") if s], label(r["rule"])) for r in got])
    assert len(got) == 500 and max(r["template"].count("/") for r in got) > 4
    assert sorted(("/".join(p), t) for p, t in expected) == sorted(("/".join(s for s in r["path"].split("/") if s), r["template"]) for r in got)


def test_urls_are_blocked_on_labelled_evidence_only(spark):
    rules = {"bad.test/": "block", "mixed.test/x/y/z/w/ads/1": "block", "mixed.test/x/y/z/w/news/1": "allow"} | {f"s{k}.test/": "block" for k in range(30)}
    urls = [f"http://bad.test/p/{k}" for k in range(100)] + [f"http://unknown.test/p/{k}" for k in range(20)]
    urls += [f"http://mixed.test/x/y/z/w/{kind}/{k}" for kind in ("ads", "news") for k in range(100, 200)]
    urls += [f"http://mixed.test/x/y/z/w/{kind}/{k}" for kind in ("ads", "news") for k in range(200, 240)]
    urls += [f"http://s{k}.test/casino/{i}" for k in range(30) for i in range(6)] + [f"http://new.test/casino/{i}" for i in range(6)]
    got = url_filter.judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    told = lambda part: {r["verdict"] for r in got if r["rule"] is None and part in r["host"] + r["path"]}
    assert told("unknown.test") == {"allow"}  # another host's blocked pages say nothing about it
    assert told("w/ads/") == {"block"} and told("w/news/") == {"allow"}  # the fifth segment decides
    assert told("new.test") == {"block"}  # thirty hosts have the template, all blocked


def test_byte_probabilities_sum_to_one_and_learn(spark):
    docs = documents(spark, ["the cat sat on the mat"] * 30 + [None, "", "Zé"])
    counts = docs.select("text").mapInArrow(context_tree._counted, "kind int, code long, times long").groupBy("kind", "code").sum("times")
    counts = counts.where("kind = 0").withColumnRenamed("sum(times)", "times")
    contexts = counts.select((F.shiftright("code", 8)).alias("context")).union(spark.createDataFrame([(0x7A7A7A7A7A,), (0x2071717171,)], "context long"))
    asked = contexts.distinct().crossJoin(spark.range(256)).select(F.lit(0).alias("block"), (F.shiftleft("context", 8) + F.col("id")).alias("code"))
    sums = context_tree.byte_logs(counts, asked).groupBy(F.shiftright("code", 8)).agg(F.sum(F.pow(F.lit(10.0), "log10")).alias("sum")).toPandas()["sum"]
    assert len(sums) > 20 and np.allclose(sums, 1, atol=1e-4)
    asked = spark.createDataFrame([(0, "the cat sat"), (1, "qxz jvk wpq")], "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in context_tree.language_scores(asked, docs).collect()}
    assert got[0] > got[1] + 5


def test_rare_contexts_count_in_a_large_corpus(spark):
    texts = ["the cat sat on the mat"] * 2000 + ["quick zebras jump"] * 2
    asked = ["quick zebras jump", "the cat jumps", "", "Zé"]
    counts = {}
    for text, times in ((texts[0], 2000), (texts[-1], 2)):
        data = b"\n" * 5 + text.encode() + b"\n"
        for i in range(5, len(data)):
            counts[data[i - 5:i], data[i]] = counts.get((data[i - 5:i], data[i]), 0) + times

    def outcomes(context, decision):
        """Zeros and ones of a decision, given as the bits before it, after a context."""
        out = [0, 0]
        for (before, byte), times in counts.items():
            bits = f"{byte:08b}"
            if before.endswith(context) and bits.startswith(decision):
                out[int(bits[len(decision)])] += times
        return out

    @functools.cache
    def weighted(context, decision):
        zeros, ones = outcomes(context, decision)
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(context) == 5:
            return own, own
        longer = {before[4 - len(context):] for before, _ in counts if before.endswith(context)}
        return own, np.logaddexp(own, sum(weighted(c, decision)[1] for c in longer)) - math.log(2)

    def chance_of_one(context, decision, length=0):
        zeros, ones = outcomes(context[5 - length:], decision)
        own = (ones + 0.5) / (zeros + ones + 1)
        if length == 5:
            return own
        alone, both = weighted(context[5 - length:], decision)
        share = math.exp(alone - math.log(2) - both)
        return share * own + (1 - share) * chance_of_one(context, decision, length + 1)

    def score(text):
        data, total = b"\n" * 5 + text.encode().lower() + b"\n", 0.0
        for i in range(5, len(data)):
            bits = f"{data[i]:08b}"
            for k in range(8):
                one = chance_of_one(data[i - 5:i], bits[:k])
                total += math.log10(one if bits[k] == "1" else 1 - one)
        return total

    got = {r["doc_id"]: r["score"] for r in context_tree.language_scores(documents(spark, asked), documents(spark, texts)).collect()}
    assert np.allclose([got[i] for i in range(len(asked))], [score(t) for t in asked], atol=1e-4)


def test_licence_wording(spark):
    texts = ["a\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.", "The license of this poem is mine.", None, ""]
    got = {(r["doc_id"], r["line"], r["license"]) for r in license_scan.license_notices(documents(spark, texts)).collect()}
    assert got == {(0, 1, "MIT"), (1, 0, "CC-BY-NC-4.0")}


def test_every_notice_is_found_wrapped_or_inside_a_long_line():
    draw = random.Random(9)
    other = lambda n: " ".join("".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    notices = license_scan._Notices()
    for name, texts in license_scan.NOTICES.items():
        for text in texts:
            wrapped = "/*\n * " + "\n * ".join(textwrap.wrap(text, 40)) + "\n */\n" + other(50)
            (line, last, license, *_), = notices.of(wrapped)
            assert (line, last, license) == (1, len(textwrap.wrap(text, 40)), name)
            (_, _, license, _, missing, added, block), = notices.of(f"{other(4000)} {text} {other(4000)}")
            assert license == name and not missing and not added and block in text
    both = f"{other(9)} Released under the MIT License. Licensed under CC BY 4.0. {other(9)}"
    assert [x[2] for x in notices.of(both)] == ["MIT", "CC-BY-4.0"]


def test_network_gradients_match_differences():
    draw = np.random.default_rng(1)
    net = toxicity.Network()
    inputs, words, labels = draw.normal(size=(9, 2)).astype(np.float32), draw.integers(0, 9, (5, toxicity.WINDOW)), np.array([0, 1, 1, 0, 1], np.float32)

    def loss():
        odds = net.forward(inputs, words).astype(float)
        return np.mean(np.log1p(np.exp(odds)) - labels * odds)

    for name, grad in net.gradients(inputs, words, labels).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        value = net.p[name][at]
        net.p[name][at] = value + 1e-2
        high = loss()
        net.p[name][at] = value - 1e-2
        low = loss()
        net.p[name][at] = value
        assert abs((high - low) / 2e-2 - grad[at]) < 2e-3 + 0.03 * abs(grad[at]), name


def test_every_window_of_a_text_is_scored():
    draw, network = np.random.default_rng(6), toxicity.Network()
    evidence = np.zeros((9, 2), np.float32)
    evidence[:3] = draw.uniform(0.5, 1, (3, 2))  # the other words, and the last row for no word, tell nothing
    sizes = [0, 1, 31, 32, 33, 90, 400, 70]
    texts = [draw.choice(8, n, p=[0.01] * 3 + [0.97 / 5] * 5) for n in sizes[:-1]] + [np.full(70, 5)]
    first = np.concatenate([[0], np.cumsum(sizes)])
    got = toxicity.text_odds(network, evidence, np.concatenate(texts).astype(int), first)
    for text, odds in zip(texts, got):
        full = np.append(text, [8] * max(0, toxicity.WINDOW - len(text))).astype(int)
        every = np.stack([full[k:k + toxicity.WINDOW] for k in range(len(full) - toxicity.WINDOW + 1)])
        assert np.isclose(odds, network.forward(evidence, every).max(), atol=1e-5)


def test_toxic_texts_are_told_by_one_word(spark):
    draw = random.Random(8)
    plain = lambda n: [draw.choice("abcdefgh") * draw.randint(2, 6) for _ in range(n)]
    # "vile..." stands for an insult in this made-up language.
    rows = []
    for i in range(300):
        words = plain(60)
        if i % 3 == 0:
            words[draw.randrange(60)] = "vile" + draw.choice(["ra", "no", "ti"])
        rows.append(" ".join(words))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (201, None)]
                                   + [(i, i % 2) for i in range(1000, 30_000)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(documents(spark, rows + [None, ""]), labels).collect()}
    assert np.mean([(got[i] >= 0.7) == (i % 3 == 0) for i in range(200, 300)]) > 0.95 and got[300] < 0.7 and got[301] < 0.7


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).where("doc_id < 0")
    assert not ngram_join.similar_documents(docs).collect() and not line_dedup.without_repeated_lines(docs).collect()
    assert not mixing.mixed(docs).collect() and not license_scan.license_notices(docs).collect() and not fingerprints.beside_next(docs).collect()
    assert not language_id.with_known_language(spark, docs, "").collect() and not context_tree.language_scores(docs, docs).collect()
    assert not toxicity.toxicity_scores(docs, spark.createDataFrame([], "doc_id long, toxic int")).collect()
    assert not decontamination.passages(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert not url_filter.judged_urls(spark.createDataFrame([], "page_id long, url string")).collect()
