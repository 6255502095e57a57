"""Shared openings of conversations, made up for the test, against a plain tree."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from hearthledger.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, name string, depth int"


def plain(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends, children, totals = defaultdict(set), defaultdict(list), defaultdict(set), {}
    for c, turns in talks.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    out = set()
    for node in sorted(members, key=len, reverse=True):
        below = [totals[x] for x in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(x[0] for x in below) or 1, own + sum(x[1] for x in below))
        done = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), *totals[node], done))
    return out


@pytest.mark.parametrize("longest", [1, 5, 37])
def test_openings(spark, longest):
    # Conversation 0 is the longest; many share its opening, some are equal.
    first = [("user" if i % 2 == 0 else "assistant", f"é{i % 3}") for i in range(longest)]
    talks = {c: first[: 1 + c * 7 % longest] + [("user", f"own {c % 4}")] * (c % 3) for c in range(1, 40)} | {0: first}
    rows = [(c, i, r, t, "x", 1) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    got = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows[::-1], SCHEMA)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(talks)


def test_nulls_repeats_and_silent_conversations(spark):
    huge = "long text " * 200_000
    rows = [(1, None, "user", "a"), (1, 0, None, None), (2, 5, "user", "a"), (2, 5, "user", "a"), (3, 1, "user", huge), (None, 1, "user", "a")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    talks = {1: [("user", "a"), ("", "")], 2: [("user", "a")] * 2, 3: [("user", huge)]}
    assert {tuple(r) for r in prefix_trie(turns).collect()} == plain(talks)
    ids = spark.createDataFrame([(3,), (9,), (9,), (7,), (None,)], "conv_id long")
    assert {tuple(r) for r in prefix_trie(turns, ids).collect()} == plain(talks | {7: [], 9: []})
    assert {tuple(r) for r in prefix_trie(turns.limit(0), ids).collect()} == plain({3: [], 7: [], 9: []})
    assert prefix_trie(turns.limit(0)).count() == 0
