"""Licence notices in great number and within each other, on texts made up for the test."""

from __future__ import annotations

from hearthledger.llm.licenses import scanned


def test_a_text_may_hold_very_many_notices(spark):
    notice = "Licensed under the Apache License, Version 2.0. All rights reserved. "
    docs = spark.createDataFrame([(1, notice * 50_000), (2, notice), (2, notice), (3, None)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_base, r.last_word, r.labels, r.score) for r in scanned(docs).collect())
    labels = "apache-2.0,reserved"
    assert got == [(1, 50_000, 549_997 + 0, labels, 0.95), (2, 1, 8, labels, 0.95), (2, 1, 8, labels, 0.95), (3, 0, None, "", 0.0)]


def test_a_notice_within_a_longer_one_gives_no_label(spark):
    texts = ["under the GNU Lesser General Public License v2.1 only", "BSD 3-Clause License", "MIT License and the GNU GPL license, then the BSD 3-Clause License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in scanned(docs).collect()}
    assert got == {0: "gpl,lgpl-2.1", 1: "bsd-3-clause", 2: "bsd-3-clause,gpl,mit"}
