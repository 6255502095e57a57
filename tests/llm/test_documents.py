"""Corpus operators against plain versions on small invented texts with nulls, blanks, ties and repeated rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthledger.llm.groups import connected
from hearthledger.llm.licenses import scanned
from hearthledger.llm.lines import without_repeated_lines
from hearthledger.llm.mixing import leaf_budgets, mixed
from hearthledger.llm.ngram_join import ngram_groups
from hearthledger.llm.packing import choose_cuts, pack
from hearthledger.llm.quality import judged
from hearthledger.llm.repeats import without_repeats
from hearthledger.llm.toxicity import scored, train
from hearthledger.llm.vector_search import top_inner_products
from hearthledger.llm import warc
from hearthledger.llm.warc import archived, merge_runs

SCHEMA = "doc_id long, text string, lang string, key long, n long, marks string"


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 10**6, n)]


def texts() -> list[str | None]:
    long = words(1, 200)
    near = [*long[:100], "changed", *long[101:]]
    return [" ".join(long), None, "", " \t\n", " ".join(near), " ".join(long).upper(), "one two", "One  two", " ".join(words(2, 60) + long[50:80])]


@pytest.fixture(scope="module")
def docs(spark):
    # Invented texts; the extra columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "en", 1, 2, "x") for i, t in enumerate(texts())], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_connected_groups(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 41), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected(edges).collect()} == {(i, 1) for i in range(1, 31)} | {(i, 40) for i in (40, 41, 50)}


def test_near_copies_link(docs, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_groups(docs).collect()}
    assert got == {0: (196, 0), 1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (196, 0), 5: (196, 0), 6: (1, 6), 7: (1, 6), 8: (86, 8)}
    assert ngram_groups(empty).count() == 0


def test_repeated_passages_are_cut(docs, empty):
    first, want = {}, {}
    for i, t in enumerate(texts()):
        w = (t or "").split()
        starts = [k for k in range(len(w) - 19) if first.setdefault(tuple(w[k : k + 20]), (i, k)) < (i, k)]
        gone = {k + j for k in starts for j in range(20)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r.doc_id: tuple(r)[1:] for r in without_repeats(docs).collect()} == want
    assert without_repeats(empty).count() == 0


def test_repeated_rows_do_not_cut_each_other(spark):
    text = " ".join(words(6, 50))
    rows = [(1, text), (1, text), (2, f"new {text}")]
    for parts in (1, 3):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        assert sorted((r.doc_id, r.n_removed, r.kept) for r in without_repeats(docs).collect()) == [(1, 0, text), (1, 0, text), (2, 50, "new")]


def test_repeated_lines_are_removed(spark, empty):
    line = " ".join(words(3, 40))
    docs = spark.createDataFrame([(2, f"{line.upper()}.\nshort\n{line} end"), (1, f"{line}\nshort"), (3, None), (None, line)], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in without_repeated_lines(docs).collect()}
    assert got[1] == (f"{line}\nshort", 0) and got[3] == (None, 0) and got[None] == (line, 0)
    assert got[2] == ("", 3)
    assert without_repeated_lines(empty).count() == 0


def test_cuts_cost_least():
    # Sequences of up to 8 tokens: ending at 7 and 15 wastes one token, any other choice more.
    assert choose_cuts(np.array([3, 7, 10, 14, 15]), np.zeros(5, int), 8) == [7, 15]


def test_packed_pieces_hold_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack(docs, path, length=64).collect()
    for i, t in enumerate(texts()):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]] and sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    assert pack(empty, path).count() == 0


def test_quality_measures_and_verdicts(spark, empty):
    good = " ".join(words(4, 80))
    rows = [(1, good), (2, "a b c a b c"), (3, None), (4, " ".join(w + "###" for w in words(5, 80))), (5, "x y\nx y\n\n")]
    got = {r.doc_id: r for r in judged(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].kept for i in range(1, 6)] == [True, False, False, False, False]
    assert got[2].n_repeat_words == 6 and got[4].n_symbols == 240 and got[5].n_dup_lines == 1 and got[3].n_words == 0
    assert judged(empty).count() == 0


def test_licence_notices(spark, empty):
    rows = [(1, "Licensed under CC BY-NC 4.0. CC BY!"), (2, "all rights were reserved"), (3, None), (4, "GNU General Public License, version 3")]
    got = {r.doc_id: r for r in scanned(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (9, 2, 2, 7, "cc-by")
    assert "cc-by-nc-4.0" in got[1].labels and "gpl-3" in got[4].labels and got[4].base_labels == "gpl"
    assert (got[2].n_base, got[2].labels, got[3].n_words, got[3].score) == (0, "", 0, 0.0)
    assert scanned(empty).count() == 0


def test_toxicity_on_held_out_texts(spark, docs, empty):
    rows = [(i, " ".join(words(i, 30) + ["nasty"] * (i % 2)), i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    got = scored(labelled.where("doc_id >= 300"), train(labelled, labelled.where("doc_id < 300"))).join(labelled, "doc_id")
    assert got.where("predicted = label").count() >= 95
    weights = train(labelled, labelled.limit(0))
    assert scored(docs, weights).where("score between 0 and 1").count() == 9 and scored(empty, weights).count() == 0


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 100.0), ("b", "x", 100.0)], "top string, low string, room double")
    got = {(r.top, r.low): r.budget for r in leaf_budgets(leaves, ["top", "low"], {}, F.lit(120.0)).collect()}
    assert got == {("a", "x"): 10.0, ("a", "y"): 50.0, ("b", "x"): 60.0}


def test_unlisted_values_take_part_and_barred_ones_hold_nothing_back(spark):
    rows = [("a", "x", 100.0), ("a", None, 40.0), ("a", "new", 40.0), ("b", "off", 500.0), ("b", "x", 20.0), ("c", "off", 90.0), ("d", "x", 300.0)]
    leaves = spark.createDataFrame(rows, "top string, low string, room double")
    weights = {"low": {"x": 3.0, "y": 1.0, "off": 0.0}}
    for total, want in ((140.0, (45.0, 7.5, 7.5, 0.0, 20.0, 0.0, 60.0)), (1090.0, (100.0, 40.0, 40.0, 0.0, 20.0, 0.0, 300.0))):
        got = {(r.top, r.low): r.budget for r in leaf_budgets(leaves, ["top", "low"], weights, F.lit(total)).collect()}
        assert got == pytest.approx({row[:2]: budget for row, budget in zip(rows, want, strict=True)})


def test_mix_takes_no_document_twice_in_an_epoch(docs, empty):
    got = mixed(docs, ["lang"], {}, share=2.0, epochs=2).collect()
    assert len(got) == len({(r.doc_id, r.epoch) for r in got}) == 12
    assert mixed(empty, ["lang"], {}).count() == 0


def test_nearest_vectors(spark):
    random = np.random.default_rng(4)
    # Few different components, so many scores are equal; one is near the largest double.
    rows = [(i, random.integers(-2, 3, 3).astype(float).tolist()) for i in range(70)] + [(100, [1e307, 0.5, 0.0]), (101, [-1e307, 0.01, 1.0])]
    left_out = [(120, None), (121, [None, 1.0, 1.0]), (122, [float("nan"), 1.0, 1.0]), (140, [float("inf"), 1.0, 1.0])]
    # The extra columns have names that the operator uses itself.
    table = spark.createDataFrame([(*r, 7, 8) for r in rows + left_out], "vec_id long, embedding array<double>, size int, score int")
    got = {tuple(r) for r in top_inner_products(table, F.col("vec_id") % 20 == 0, k=5).select("query_id", "rank", "vec_id", "score").collect()}
    whole = {i: [int(x * 64 // 1) if abs(x) < 1e300 else int(x) * 64 for x in v] for i, v in rows}
    want = set()
    for q in (i for i in whole if i % 20 == 0):
        score = {i: min(max(sum(x * y for x, y in zip(whole[q], v, strict=True)), -(2**63)), 2**63 - 1) for i, v in whole.items() if i != q}
        want |= {(q, n, i, score[i]) for n, i in enumerate(sorted(score, key=lambda i: (-score[i], i))[:5], 1)}
    assert got == want
    assert top_inner_products(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_archives_round_trip(spark):
    html = "<p>WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\né</p>\n"
    rows = [(3, "http://b.example/", html), (1, "http://a.example/x", html), (2, None, None), (4, "http://a.example/x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("captured", F.lit("2026-01-01T00:00:00Z"))
    got = archived(pages).collect()
    assert {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in got} == {
        1: (len(html.encode()), "response", None), 3: (len(html.encode()), "revisit", 1), 2: (0, "response", None), 4: (0, "revisit", 2),
    }
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)


def test_runs_merge_in_order():
    runs = [[(x, 0, 0) for x in r] for r in ([1, 4, 9], [], [2, 4], [0], [5, 6, 7])]
    assert [e[0] for e in merge_runs(runs)] == [0, 1, 2, 4, 4, 5, 6, 7, 9] and not list(merge_runs([]))


def test_archives_are_cut_by_bytes_and_name_plain_addresses(spark, tmp_path):
    # Pages made up for the test, each with a third of what an archive takes.
    rows = [(i, f"https://example.org/a b/{i}?q=%20x&y=é", f"{i}" * 600) for i in range(1, 10)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("captured", F.lit("2026-01-01T00:00:00Z")).coalesce(1)
    warc.write_archives(pages, str(tmp_path / "archives"), 3000)
    files = list((tmp_path / "archives").rglob("*.txt"))
    records = [list(warc.parse_archive(f.read_bytes())) for f in files]
    assert len(files) >= 3 and max(map(len, records)) <= 3
    assert {head["WARC-Target-URI"] for found in records for head, _ in found} == {f"https://example.org/a%20b/{i}?q=%20x&y=%C3%A9" for i in range(1, 10)}
