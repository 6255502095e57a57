"""Lines with up to a fifth of their words changed are found, on invented words."""

from __future__ import annotations

import numpy as np

from hearthledger.llm.lines import without_repeated_lines


def test_every_line_within_the_limit_is_found(spark):
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(list("abcdefghijklmnop"), rng.integers(2, 9)))
    rows = []
    for n in (5, 9, 10, 14, 20, 50, 100):
        for percent in (1, 5, 10, 20) * 3:
            line = [word() for _ in range(n)]
            near = list(line)
            for at in sorted(rng.choice(n, max(1, n * percent // 100), replace=False), reverse=True):
                # Lines of fewer than five words are not compared, so the shortest lose none.
                near[at : at + 1] = [] if n > 5 and rng.random() < 0.3 else [word()]
            # One word in four replaced is too much.
            far = [word() if i % 4 == 0 else w for i, w in enumerate(line)]
            rows += [(len(rows), " ".join(line), 0), (len(rows) + 1, " ".join(near), 1), (len(rows) + 2, " ".join(far), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, near int")
    assert without_repeated_lines(docs).where("n_removed <> near").count() == 0


def test_short_lines_repeat_exactly(spark):
    # Lines made up for the test; numbers and marks tell short lines apart.
    texts = ["All rights reserved.\n12\n---\nsee page 3\n", "ALL  rights reserved.\n13\n---\nsee page 4", "x\nAll rights reserved\n12\r\nsee page 3", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in without_repeated_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("13\n---\nsee page 4", 1), 2: ("x\nAll rights reserved", 2), 3: (None, 0), 4: ("", 0)}
