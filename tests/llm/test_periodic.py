"""Runs of repeating words against a plain search, on random and on awkward texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from hearthledger.llm.jobs import periodic_runs
from hearthledger.llm.periodic import periodic, without_periodic_runs


def plain(values: list, least: int, times: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(values) // times + 1):
        i = 0
        while i + q < len(values):
            j = i
            while j + q < len(values) and values[j] == values[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, times * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_all_runs_of_random_sequences():
    for seed in range(1500):
        r = random.Random(seed)
        values = [r.randrange(r.randint(1, 4)) for _ in range(r.randint(0, 60))]
        if values and seed % 2:
            a, p = r.randrange(len(values)), r.randint(1, 8)
            values = [v if i < a else values[min(a + (i - a) % p, len(values) - 1)] for i, v in enumerate(values)]
        least, times = r.choice([2, 5, 12]), r.choice([2, 3])
        got = periodic(np.array(values, np.uint64), least, times)
        assert [tuple(map(int, x)) for x in got] == plain(values, least, times), values


def test_texts(spark):
    long = " ".join(f"w{i}" for i in range(50_000)) + " end" * 30_000
    loop = "a b c " * 10
    texts = [None, "", " \n", "a " * 23, "a " * 24, loop, loop, f"x {loop} y {loop}", long, "b c " * 12 + "b"]
    rows = [(i, t, "en", 3, 4) for i, t in enumerate(texts)] + [(None, loop, "en", 3, 4), (5, loop, "en", 3, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int, kept int").coalesce(1)
    got = sorted(without_periodic_runs(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    assert len(got) == len(rows)
    for r in got:
        words = (loop if r.doc_id is None else texts[r.doc_id] or "").split()
        if r.doc_id == 8:
            assert [tuple(x) for x in r.runs] == [(50_000, 30_000, 1)] and len(r.kept.split()) == 50_001
            continue
        assert r.n_words == len(words) and [tuple(x) for x in r.runs] == plain(words, 24, 3)
        gone = {i for x in r.runs for i in range(x.start + x.period, x.start + x.length)}
        assert r.kept == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert without_periodic_runs(docs.limit(0)).count() == 0


def test_strongest_run(spark):
    text = "a b " * 12 + "x " + "c d e " * 12 + "y " + "f g " * 12
    docs = spark.createDataFrame([(1, text), (2, "none here")], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in periodic_runs(docs).select("doc_id", "n_runs", "start", "length", "period", "exponent_milli").collect()}
    assert got == {1: (3, 0, 24, 2, 12000), 2: (0, None, None, None, None)}
    assert periodic_runs(docs.where(F.lit(False))).count() == 0
