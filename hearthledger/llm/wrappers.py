"""Main text of web pages, found by wrappers inferred for each host.

A wrapper is a regular expression without alternatives over the blocks and
texts of a host's pages. It starts as the first page and is aligned with one
page after the other: what only some pages have becomes optional, neighbours
of one form become a repeated group, and texts that differ become slots. Pages
are folded into wrappers where they are read, so only one small wrapper per
task and host is sent on, however many pages a host has. The wrapper tells
which block of the host's pages holds the article and which of its texts are
the same everywhere and so belong to the site.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.page_tree import LEAST, MANY, NAME, PARTS, SIZE, TEXT, holds, page_tree, tag_of
from hearthledger.llm.words import slices
from hearthledger.sources.tables import stored

# A text is the site's own if it is on every page and at least so many pages differ otherwise.
DIFFERENT = 10
# Wrappers of this many hosts are kept open at a time.
HOSTS = 2000
_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())


def _names(parts: list[list]) -> list[str]:
    return [p[NAME] for p in parts]


def _joined(a: list, b: list, least: int) -> list:
    """One node for two of the same name."""
    text = a[TEXT] if a[TEXT] == b[TEXT] else None
    return [a[NAME], least, a[MANY] | b[MANY], a[SIZE] + b[SIZE], text, aligned(a[PARTS], b[PARTS])]


def _group(parts: list[list], least: int) -> list:
    return [f"({' '.join(_names(parts))})", least, 1, sum(p[SIZE] for p in parts), None, parts]


def repeated(parts: list[list]) -> list[list]:
    """The parts with neighbouring repetitions of one or more of them folded into groups.

    Parts that come back in no fixed order become one repeated group in which
    each is optional, so the result has every name once, however long the list.
    """
    out: list[list] = []
    names: list[str] = []
    group = -1
    for part in parts:
        out.append(part)
        names.append(part[NAME])
        if part[NAME][0] == "(":
            group = len(out) - 1
            continue
        # Does the end of the list repeat the group before it, or what stands just before it?
        after = len(out) - group - 1
        if group >= 0 and after == len(out[group][PARTS]) and names[group + 1 :] == _names(out[group][PARTS]):
            pairs = [_joined(x, y, min(x[LEAST], y[LEAST])) for x, y in zip(out[group][PARTS], out[group + 1 :], strict=True)]
            out[group:], names[group + 1 :] = [_group(pairs, 1)], []
            continue
        length = next((k for k in range(1, min(after, len(out) // 2 + 1)) if names[-1 - k] == names[-1]), None)
        if length is None or 2 * length > after or names[-length:] != names[-2 * length : -length]:
            continue
        pairs = [_joined(x, y, max(x[LEAST], y[LEAST])) for x, y in zip(out[-2 * length : -length], out[-length:], strict=True)]
        if length == 1:
            pairs[0][MANY] = 1
            out[-2:], names[-2:] = pairs, names[-1:]
        else:
            out[-2 * length :] = [_group(pairs, 1)]
            names[-2 * length :] = [out[-1][NAME]]
            group = len(out) - 1
    return _named_once(out)


def _named_once(parts: list[list]) -> list[list]:
    held = [p[PARTS] if p[NAME][0] == "(" else [p] for p in parts]
    counts = Counter(x[NAME] for h in held for x in h)
    again = [i for i, h in enumerate(held) if any(counts[x[NAME]] > 1 for x in h)]
    if not again:
        return parts
    first, end = again[0], again[-1] + 1
    found: dict[str, list] = {}
    for x in (x for h in held[first:end] for x in h):
        found[x[NAME]] = _joined(found[x[NAME]], x, 0) if x[NAME] in found else [x[NAME], 0, *x[MANY:]]
    return [*parts[:first], _group(list(found.values()), max(p[LEAST] for p in parts[first:end])), *parts[end:]]


def folded(node: list) -> list:
    """A page's own wrapper: its tree with repetitions folded, texts that differ left out."""
    return [*node[:PARTS], repeated([folded(p) for p in node[PARTS]])]


def aligned(a: list[list], b: list[list]) -> list[list]:
    """An expression for both sequences of parts; what only one of them has becomes optional."""
    first, second = _names(a), _names(b)
    if first == second:
        return [_joined(x, y, min(x[LEAST], y[LEAST])) for x, y in zip(a, b, strict=True)]
    out = []
    for kind, i, i_end, j, j_end in SequenceMatcher(None, first, second, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_joined(x, y, min(x[LEAST], y[LEAST])) for x, y in zip(a[i:i_end], b[j:j_end], strict=True)]
        else:
            out += [[p[NAME], 0, *p[MANY:]] for p in a[i:i_end] + b[j:j_end]]
    return repeated(out)


def expression(node: list) -> str:
    """A wrapper as a readable regular expression."""
    inner = " ".join(expression(p) for p in node[PARTS])
    if node[NAME] == "#":
        text = "#" if node[TEXT] is None else json.dumps(node[TEXT], ensure_ascii=False)
    elif not node[NAME]:
        text = inner
    elif node[NAME][0] == "(":
        text = f"({inner})"
    else:
        text = f"<{node[NAME]}>({inner})"
    return text + {(1, 0): "", (0, 0): "?", (1, 1): "+", (0, 1): "*"}[node[LEAST], node[MANY]]


def _size(node: list) -> int:
    return node[SIZE] if node[NAME] == "#" else sum(_size(p) for p in node[PARTS])


def _open(parts: list[list]) -> list[list]:
    """The parts with groups replaced by what they hold."""
    return [x for p in parts for x in (_open(p[PARTS]) if p[NAME][:1] == "(" else [p])]


def _tagged(node: list, tag: str, path: str = "") -> list[tuple[str, list]]:
    """Paths and nodes of the outermost elements with a tag."""
    found = []
    for p in _open(node[PARTS]):
        here = f"{path}/{p[NAME]}"
        found += [(here, p)] if tag_of(p) == tag else _tagged(p, tag, here)
    return found


def regions(wrapper: list) -> list[tuple[str, list]]:
    """The blocks that hold the article: elements made for it, else the smallest block with most of the text."""
    whole = _size(wrapper)
    for tag in ("article", "main"):
        found = _tagged(wrapper, tag)
        if found and 2 * sum(_size(p) for _, p in found) >= whole:
            return found
    path, node = "", wrapper
    while True:
        parts = _open(node[PARTS])
        inner = [p for p in parts if p[NAME] != "#" and tag_of(p) not in _TEXT]
        top = max(inner, key=_size, default=None)
        # A headline that every page has beside the largest block belongs to the article as well.
        beside = [p for p in parts if p is not top and p[LEAST]]
        if top is None or 3 * _size(top) < 2 * _size(node) or any(tag_of(p) == "h1" or holds(p, frozenset({"h1"})) for p in beside):
            return [(path, node)]
        path, node = f"{path}/{top[NAME]}", top


def _own_texts(node: list, path: str) -> list[str]:
    """Texts that every page of the host has at one place, each after its path."""
    found = []
    for p in node[PARTS]:
        if p[LEAST] and not p[MANY]:
            found += [f"{path} {p[TEXT]}"] if p[NAME] == "#" and p[TEXT] is not None else _own_texts(p, f"{path}/{p[NAME]}" if p[NAME] != "#" else path)
    return found


def _texts(node: list, path: str, wanted: set[str] | None, own: set[str]) -> list[str]:
    """Texts of a page in order, below the wanted paths (None: all), without the site's own."""
    found = []
    for p in node[PARTS]:
        if p[NAME] == "#":
            if wanted is None and f"{path} {p[TEXT]}" not in own:
                found.append(p[TEXT])
        else:
            here = f"{path}/{p[NAME]}"
            found += _texts(p, here, None if wanted is None or here in wanted else wanted, own)
    return found


def main_text(page: list, paths: list[str], own: list[str]) -> str:
    """The article of a page by its host's wrapper, or by the page's own where that finds nothing."""
    found = _texts(page, "", None if "" in paths else set(paths), set(own))
    if not found:
        paths = [path for path, _ in regions(folded(page))]
        found = _texts(page, "", None if "" in paths else set(paths), set(own))
    return "\n\n".join(found)


def _both(a: tuple[list, list], b: tuple[list, list]) -> tuple[list, list]:
    """The wrapper of both, and marks of the first few different pages."""
    return _joined(a[0], b[0], 1), sorted({*a[1], *b[1]})[:DIFFERENT]


def _rows(found: dict[str, tuple[list, list]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(found), pa.string()), pa.array([json.dumps(w) for w in found.values()], pa.string())], names=["host", "wrapper"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wrappers of the hosts of each task's pages."""
    found: dict[str, tuple[list, list]] = {}
    for piece in slices(batches, "html"):
        for host, html in zip(piece.column("host").to_pylist(), piece.column("html").to_pylist(), strict=True):
            new = folded(page_tree(html)), [zlib.crc32(html.encode())]
            found[host] = _both(found[host], new) if host in found else new
        if len(found) >= HOSTS:
            yield _rows(found)
            found = {}
    yield _rows(found)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The final wrapper of each host, from rows in order of host."""
    last, wrapper = None, None
    for batch in batches:
        found = []
        for host, text in zip(batch.column("host").to_pylist(), batch.column("wrapper").to_pylist(), strict=True):
            new = tuple(json.loads(text))
            if host == last:
                wrapper = _both(wrapper, new)
            else:
                found += [(last, wrapper)] if wrapper else []
                last, wrapper = host, new
        yield _rules(found)
    yield _rules([(last, wrapper)] if wrapper else [])


def _rules(found: list[tuple[str, tuple[list, list]]]) -> pa.RecordBatch:
    chosen = [regions(wrapper) for _, (wrapper, _) in found]
    own = [[t for path, node in c for t in _own_texts(node, path)] if len(marks) >= DIFFERENT else [] for c, (_, (_, marks)) in zip(chosen, found, strict=True)]
    return pa.record_batch(
        [
            pa.array([host for host, _ in found], pa.string()),
            pa.array([[path for path, _ in c] for c in chosen], pa.list_(pa.string())),
            pa.array(own, pa.list_(pa.string())),
            pa.array([expression(wrapper) for _, (wrapper, _) in found], pa.string()),
        ],
        names=["host", "paths", "own", "expression"],
    )


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each host (pages: host, html, without nulls).

    Returns host, paths (the blocks that hold the article), own (texts of the
    site itself inside them) and expression, the wrapper in readable form.
    """
    found = pages.select("host", "html").mapInArrow(_read, "host string, wrapper string")
    return (
        found.repartition("host")
        .sortWithinPartitions("host", "wrapper")
        .mapInArrow(_merged, "host string, paths array<string>, own array<string>, expression string")
    )


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, "html"):
        columns = [piece.column(c).to_pylist() for c in ("html", "paths", "own")]
        texts = [main_text(page_tree(html), paths, own) for html, paths, own in zip(*columns, strict=True)]
        yield pa.record_batch([piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The article of each page (page_id long, url, html) as plain text.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out. Each block of the article is one
    paragraph with single spaces; paragraphs are parted by a blank line.
    Returns page_id, url and text.

    A null or blank page, or one without an article, has an empty text. Pages
    without a host in their url count as one host. Cut-off pages and pages of
    any length are read whole. Repeated rows are returned as often as they
    occur, null ids as they come; an empty table gives no rows; other columns
    are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"), host.alias("host"))
    rules = stored(host_wrappers(pages), "wrappers").select("host", "paths", "own")
    return pages.join(rules, "host").select("page_id", "url", "html", "paths", "own").mapInArrow(_extracted, "page_id long, url string, text string")
