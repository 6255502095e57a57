"""Web pages as trees of blocks and texts, without what surrounds an article.

A node is a list [name, least, many, size, text, parts]. The name is a tag
with its classes, or ``#`` for text; ``least`` is 0 where it may be missing and
``many`` 1 where it may repeat; ``size`` counts characters outside of links.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

NAME, LEAST, MANY, SIZE, TEXT, PARTS = range(6)

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*+(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is no markup, or not shown as text.
_OPAQUE = frozenset("script style title textarea iframe noscript noembed noframes xmp template svg math object canvas audio video".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr option q ruby rt rp s samp select small span strike strong sub sup time tt u var".split()
)
# Elements that end an open one of the same list when they begin.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_LISTS = frozenset("ul ol dl table menu select".split())
_ARTICLE = frozenset({"article", "main"})

# Elements, class names and roles of what surrounds an article.
_AROUND = frozenset("nav footer aside form button select menu dialog fieldset".split())
_AROUND_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar sidebar widget complementary
    footer contentinfo copyright cookie cookies consent gdpr notice popup modal overlay alert dialog
    comment comments reply replies respond disqus share sharing social follow related recommended
    newsletter subscribe subscription signup login search""".split()
)
# These belong to the article where they stand inside it.
_HEADS = frozenset({"header", "masthead", "banner"})
_NEGATING = frozenset({"has", "no", "with", "without", "hide"})
# Elements nested deeper become neighbours, as in browsers; their text stays.
DEPTH = 100


def _around(tag: str, attributes: dict[str, str], inside: bool) -> bool:
    """Whether an element belongs to what surrounds an article."""
    if tag in _AROUND or (tag == "header" and not inside):
        return True
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')} {attributes.get('role', '')}".split():
        words = [w.lower() for w in _WORD.findall(name)]
        if words and words[0] not in _NEGATING and any(w in _AROUND_WORDS or (w in _HEADS and not inside) for w in words):
            return True
    return False


def page_tree(html: str) -> list:
    """The blocks and texts of a page. White space in a text is one space; character references are decoded."""
    root = ["", 1, 0, 0, None, []]
    # Open elements: tag, node (None for inline ones), surrounding or hidden.
    open_: list[tuple[str, list | None, bool]] = []
    counts: Counter[str] = Counter()
    nodes = [root]
    run: list[str] = []
    plain = left_out = 0

    def end_text() -> None:
        nonlocal plain
        if run:
            text = " ".join("".join(run).split())
            if text:
                nodes[-1][PARTS].append(["#", 1, 0, min(plain, len(text)), text, []])
            run.clear()
        plain = 0

    def close(upto: int) -> None:
        nonlocal left_out
        if any(node is not None for _, node, _ in open_[upto:]):
            end_text()
        while len(open_) > upto:
            tag, node, out = open_.pop()
            counts[tag] -= 1
            left_out -= out
            if node is not None and nodes[-1] is node:
                nodes.pop()

    def close_last(tags: set[str] | frozenset[str], stop: frozenset[str]) -> None:
        if any(counts[t] for t in tags):
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] in tags:
                    return close(i)
                if open_[i][0] in stop:
                    return None
        return None

    at = 0
    while at < len(html):
        found = _TAG.search(html, at)
        piece = html[at : found.start() if found else len(html)]
        if piece and not left_out:
            piece = unescape(piece) if "&" in piece else piece
            run.append(piece)
            if not counts["a"]:
                plain += len(piece)
        if not found:
            break
        at = found.end()
        ending, tag, rest = found.groups()
        tag = (tag or "").lower()
        if not tag or tag in ("html", "head", "body"):
            continue
        if ending:
            if counts[tag] and tag in _INLINE:
                # An inline end tag reaches no further than its block.
                for i in range(len(open_) - 1, -1, -1):
                    if open_[i][1] is not None:
                        break
                    if open_[i][0] == tag:
                        close(i)
                        break
            elif counts[tag]:
                close_last({tag}, frozenset())
            continue
        if tag in _OPAQUE:
            if not rest.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag in _VOID:
            if tag == "hr":
                end_text()
            elif tag == "br" and not left_out:
                run.append(" ")
            continue
        attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(rest)} if rest else {}
        block = tag not in _INLINE
        if block:
            close_last({"p"}, frozenset({"button", "table", "object"}))
        if tag in _ENDS:
            close_last(_ENDS[tag], _LISTS)
        hidden = bool(rest and _HIDDEN.search(rest))
        out = hidden or _around(tag, attributes, counts["article"] + counts["main"] > 0)
        node = None
        if block:
            end_text()
            classes = "".join(f".{c}" for c in sorted({re.sub(r"\d+", "", c) for c in attributes.get("class", "").split()}) if c)
            node = [tag + classes, 1, 0, 0, None, []]
            if len(nodes) < DEPTH:
                nodes[-1][PARTS].append(node)
                # What surrounds an article is kept apart for now: it may hold the article itself.
                if out and not hidden:
                    node[NAME], out = "!" + node[NAME], False
                nodes.append(node)
        open_.append((tag, node, out))
        counts[tag] += 1
        left_out += out
    end_text()
    return _without_surroundings(root)


def tag_of(node: list) -> str:
    return node[NAME].lstrip("!").partition(".")[0]


def holds(node: list, tags: frozenset[str]) -> bool:
    """Whether an element with one of the tags lies in the node."""
    return any(tag_of(x) in tags or holds(x, tags) for x in node[PARTS] if x[NAME] != "#")


def _without_surroundings(node: list) -> list:
    parts = []
    for part in node[PARTS]:
        if part[NAME][0] == "!":
            around_all = holds(part, _ARTICLE) or (tag_of(part) == "form" and holds(part, frozenset({"h1"})))
            if not around_all:
                continue
            part[NAME] = part[NAME][1:]
        parts.append(part if part[NAME] == "#" else _without_surroundings(part))
    node[PARTS] = parts
    return node
