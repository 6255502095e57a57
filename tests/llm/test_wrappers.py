"""Main text of web pages made up for the test."""

from __future__ import annotations

import pytest

from hearthledger.llm.page_tree import page_tree
from hearthledger.llm.wrappers import aligned, expression, folded, main_texts, regions, repeated


def text_of(html: str) -> list[str]:
    found = []

    def walk(node):
        for p in node[-1]:
            found.append(p[4]) if p[0] == "#" else walk(p)

    walk(page_tree(html))
    return found


def test_blocks_and_references():
    assert text_of("<p>a <b>b</b>\n c&nbsp;&amp;amp; d<br>e<p>f &lt;g&gt; 1 < 2</p>h") == ["a b c &amp; d e", "f <g> 1 < 2", "h"]
    assert text_of("<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>") == ["a", "b", "c", "d", "e", "f"]
    assert text_of('<script>var t="</p>";</script><STYLE>p{}</STYLE ><title>t</title><!-- <p>x</p> --><p title="a > b">y</p><script>open') == ["y"]
    assert text_of("<p>cut off <a href='x") == ["cut off"]
    assert text_of("x" + "<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>end") == ["x", "deep", "end"]
    assert text_of("") == text_of(" \n") == []


def test_surroundings_are_left_out():
    html = """<header><h1>Site</h1></header><nav>menu</nav><div class="cookie-notice">ok?</div><div class="has-sidebar">
      <article><header><h1>Title</h1></header><p>Text <button>Share</button> goes on</p><aside>see also</aside>
      <form>mail <input></form><div id="comments">first!</div></article><div class="sidebar-left">links</div></div><footer>end</footer>"""
    assert text_of(html) == ["Title", "Text goes on"]
    assert text_of("<form><h1>All in a form</h1><p>text</p></form>") == ["All in a form", "text"]


def wrapper(*pages: str) -> list:
    whole = folded(page_tree(pages[0]))
    for page in pages[1:]:
        whole[-1] = aligned(whole[-1], folded(page_tree(page))[-1])
    return whole


def test_alignment_gives_optional_and_repeated_groups():
    assert expression(wrapper("<h1>a</h1><p>b</p>", "<h1>a</h1><p>c</p><p>d</p>")) == '<h1>("a") <p>(#)+'
    assert expression(wrapper("<h1>a</h1><p>b</p>", "<h1>c</h1><h2>d</h2><p>b</p>")) == '<h1>(#) <h2>("d")? <p>("b")'
    assert expression(wrapper("<dl><dt>a<dd>b<dt>c<dd>d<dt>e<dd>f</dl>")) == "<dl>((<dt>(#) <dd>(#))+)"
    mixed = "".join(f"<{t}>x</{t}>" for t in ["h2", "p", "p", "h2", "pre", "p", "pre", "h2"] * 1000)
    assert expression(wrapper("<h1>a</h1><p>b</p>", f"<h1>a</h1>{mixed}<hr><footer>c</footer>")) == '<h1>("a") (<p>(#)* <h2>("x")* <pre>("x")?)*'
    assert [p[0] for p in repeated([["a", 1, 0, 1, None, []] for _ in range(50)])] == ["a"]


@pytest.fixture(scope="module")
def site() -> list[str]:
    # No element marks the article; its block is the one with most of the text.
    return [
        f"<div class=top>Site</div><div class=wrap><div class=links>{'<a href=x>link</a> ' * 9}</div><div class=body><h1>Title {i}</h1>"
        f"<p>Read our rules.</p><div>{''.join(f'<p>{i} text {k} of some length</p>' for k in range(2 + i % 4))}</div></div></div><div>Imprint</div>"
        for i in range(30)
    ]


def test_article_without_its_own_element(site):
    assert [path for path, _ in regions(wrapper(*site))] == ["/div.wrap/div.body"]


def test_pages(spark, site):
    article = "<nav>x</nav><article><h1>H</h1><p>only</p></article>"
    rows = [(i, f"http://one.example/{i}", html, 7, "x") for i, html in enumerate(site)]
    odd = [(90, None, article), (91, "", None), (92, "no url", " "), (93, "https://two.example:80/", article), (93, "https://two.example:80/", article), (None, "http://one.example/z", article)]
    long = "<article>" + "<p>word</p>" * 100_000 + "</article>"
    pages = spark.createDataFrame([*rows, *[(*r, 7, "x") for r in odd], (94, "http://three.example", long, 7, "x")], "page_id long, url string, html string, host int, paths string")
    got = sorted([tuple(r) for r in main_texts(pages).collect()], key=str)
    want = [(i, url, "\n\n".join([f"Title {i}", *[f"{i} text {k} of some length" for k in range(2 + i % 4)]])) for i, url, *_ in rows]
    want += [(i, url, "H\n\nonly" if html == article else "") for i, url, html in odd]
    want.append((94, "http://three.example", "\n\n".join(["word"] * 100_000)))
    assert got == sorted(want, key=str)
    assert main_texts(pages.limit(0)).count() == 0
