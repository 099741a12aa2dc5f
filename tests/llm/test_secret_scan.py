"""The automaton against the rules' patterns on their own. All credentials here are made up for the tests."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.secret_scan import RULES, Automaton, Rule, SecretScanner, find_secrets

SCANNER = SecretScanner()


def one_by_one(text, rules=RULES):
    """The spans by a search for each rule."""
    spans = []
    for r, rule in enumerate(rules):
        for m in re.finditer(rule.pattern.encode(), text):
            if not rule.least or len(m[m.re.groups]) >= rule.least:
                spans.append((m.start(), r, m.end()))
    return sorted(spans)


PIECES = ["password", "PassWd", "api_key", "apikey", "token", "secret", ":", "=", " ", "'", '"', "AKIA", "A1B2C3D4", "0123456789abcdef", "abcdef",
          "ghp_", "xoxb-", "sk_live_", "AIza", "eyJ", ".", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "://", "@", "é", "\n", "Zx9" * 6]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=30))
def test_scan_equals_separate_searches(parts):
    text = "".join(parts).encode()
    assert SCANNER.scan(text) == one_by_one(text)


@pytest.mark.parametrize("pattern", ["a{2}b", "(?:ab|c)+d", "x(?:a|bc)*y{1,3}", "a?b?c", "[a-c]{2,}d", "(ab?){2,3}c", r"\[a\]|\x62+"])
def test_automaton_finds_all_starts(pattern):
    rules = (Rule("own", pattern),)
    scanner, own = SecretScanner(rules), re.compile(pattern.encode())
    for text in (b"aabbccdd[a]xyyabab", b"xabcyyy cd ababcd abcd", b"abaabbaabcababc", b"ccaad" * 4):
        assert [at for at, _ in scanner.starts(text)][::-1] == [i for i in range(len(text)) if own.match(text, i)]


def test_equal_states_are_merged():
    assert len(Automaton((Rule("own", "ab|cb"),)).found) == len(Automaton((Rule("own", "[ac]b"),)).found)


@pytest.mark.parametrize("pattern", ["a*", "[^a]", "a.b", "(a", r"\d", ""])
def test_unsupported_patterns_are_refused(pattern):
    with pytest.raises(ValueError):
        Automaton((Rule("own", pattern),))


def test_documents(spark):
    rows = [(1, "é password=abc token: 'abcdef12' end", 0), (2, None, 0), (3, "", 0), (4, "x " * 100_000 + "AKIA" + "Q" * 16, 0),
            (5, "deadbeef" * 3, 0), (5, "deadbeef" * 3, 0), (None, "no secret here", 0), (6, "token: token: abcdef", 0)]
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()
    assert sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in got) == [
        (0, []), (1, [("assign", 15, 31)]), (2, []), (3, []), (4, [("access", 200_000, 200_020)]), (5, [("hex", 0, 24)]), (5, [("hex", 0, 24)]), (6, [])]
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
