"""Quality rules on texts made up for the test, against plain counts."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from hearthledger.llm.quality import accepted, base_rules, default_rules, judged, ordered_rules

PROSE = " ".join(f"word{i}" for i in range(80))
TEXTS = [
    PROSE, None, "", " \t", "too short", PROSE + " # $ %" * 40, "a b c d " * 30, " ".join("abcdefghijklmnopqrst"[i % 20] * 30 + str(i) for i in range(60)),
    " " * 300 + "<!DOCTYPE html>" + PROSE, "\n<HTML> " + PROSE, PROSE + " <html>", "\n".join([PROSE, *["same line"] * 90]), PROSE, " ".join(f"w{i}" for i in range(200_000)),
]


def plain(text: str | None) -> tuple:
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = Counter(x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(lines.values()) - len(lines), len(repeated)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int, kept string")


def test_measures_and_verdicts(docs):
    got = {r.doc_id: r for r in judged(docs).collect()}
    for i, text in enumerate(TEXTS):
        n, chars, symbols, same, again = measures = plain(text)
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == measures
        base = n < 50 or 100 * again > 50 * n
        markup = re.match(r"\s*<(!doctype|html|\?xml)", text or "", re.I)
        good = symbols * 10 <= n and 2 * n <= chars <= 15 * n and same * 10 <= 8 * ((text or "").count("\n") + 1) and not markup
        assert (got[i].base_failed, got[i].kept) == (base, good and not base), i
    assert {i for i, r in got.items() if r.kept} == {0, 10, 12, 13}


def test_the_cascade_keeps_the_same_documents_as_they_came(docs):
    kept = accepted(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.n_words, r.kept) for r in kept.collect()) == [(i, 5, "x") for i in (0, 10, 12, 13)]
    assert accepted(docs.limit(0)).count() == judged(docs.limit(0)).count() == 0


def test_every_rule_is_placed(docs):
    rules = base_rules() | default_rules()
    assert sorted(ordered_rules(docs, rules)) == sorted(rules)
