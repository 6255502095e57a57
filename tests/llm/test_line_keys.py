"""Keys by which lines meet: similar lines share one, lines with only word pairs in common do not."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hearthledger.llm.lines import _word_runs


def _keys(lines: list[list[int]]) -> list[set[int]]:
    """The keys of each line, given as numbers of invented words."""
    texts = pa.array(["".join(chr(0x0800 + w) for w in line) for line in lines])
    found = [set() for _ in lines]
    for batch in _word_runs(80)(iter([pa.record_batch([texts, pa.array(range(len(lines)))], names=["words", "node"])])):
        for key, node in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found[node].add(key)
    return found


def test_lines_with_only_pairs_in_common_do_not_meet():
    one = list(range(40))
    # The same pairs of words in another order.
    other = [w for at in range(38, -1, -2) for w in (at, at + 1)]
    a, b = _keys([one, other])
    assert a and b and not a & b


def test_lines_within_the_limit_share_a_key():
    rng = np.random.default_rng(3)
    lines = []
    for n in [*range(5, 31), 60, 101] * 20:
        line = rng.integers(0, 50000, n).tolist()
        near = list(line)
        for _ in range(n // 5):
            at = int(rng.integers(0, len(near)))
            # Words are replaced or added, so the longer line allows for every change.
            near[at : at + int(rng.integers(0, 2))] = [int(rng.integers(0, 50000))]
        lines += [line, near]
    keys = _keys(lines)
    assert all(a & b for a, b in zip(keys[::2], keys[1::2], strict=True))
