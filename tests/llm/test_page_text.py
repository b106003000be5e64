"""Main text of pages whose layout the labeller was not trained on, and of broken markup."""

import re
from random import Random

import numpy as np
import pytest

from carryover.llm import block_labeller, page_text
from carryover.llm.html_blocks import read_blocks

# A made-up page: scripts that hold tags, unclosed elements, references, and comments below the article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">About us</a></li></ul></nav><!-- ad --><div class="ad">Buy shoes now.</div>
<article><h1>Fish &amp; chips</h1><p><b>The   fish
is fresh.<br>Really.<p>The <a href="/c">chips</a> cost &pound;2 &lt; &#8364;3.</p><p></p></article>
<div class="cookie-notice"><p>We use cookies.</p></div><form><p>Subscribe by email</p></form>
<section id="comments"><div class="comment"><p>Great post, thanks</p></div></section>
<footer>&copy; example.com &middot; imprint</footer></body></html>"""


def test_article_without_its_surroundings(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<p", "x"), (5, "u", PAGE[:-20], "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in page_text.extract(pages).collect()}
    want = "Fish & chips\n\nThe fish is fresh. Really.\n\nThe chips cost £2 < €3."
    assert got[1].text == got[5].text == want and got[1].n_chars == len(want)
    assert [(got[i].text, got[i].n_chars) for i in (2, 3)] == [("", 0)] * 2
    assert len(got) == 5
    assert page_text.extract(pages.limit(0)).count() == 0


# Made-up news text for pages written by hand.
FIRST = "The committee met on Tuesday to discuss the new bridge across the river, which has been closed since the flood in March."
SECOND = "Engineers said that repairs would take at least six months, and that the cost had doubled since the first estimate was made."
BODIES = {
    "no end of head": "<html><head><title>T</title><body><nav><a href=/>Home</a></nav><article><p>{}</p><p>{}</p></article></body></html>",
    "drawing": "<html><head></head><body><article><p>{} <svg/></p><p>{}</p></article></body></html>",
    "unknown class": '<body><nav><ul><li><a href=/>Home</a></li><li><a href=/b>About</a></li></ul></nav><div class="prose"><h1>Bridge repairs</h1><p>{}</p><p>{}</p></div>'
    "<footer>© 2020 Example</footer></body>",
    "table layout": "<body><table><tr><td><a href=/>Home</a></td></tr><tr><td><p>{}</p><p>{}</p></td></tr><tr><td>Copyright 2001</td></tr></table></body>",
    "no class": "<body><div><a href=/>Home</a> <a href=/b>About</a></div><div><p>{}</p><p>{}</p></div><div>Copyright 2020 Example</div></body>",
}
HEADING = re.compile("<h1>(.*?)</h1>")


@pytest.mark.parametrize("body", BODIES.values(), ids=BODIES)
def test_unfamiliar_pages(body):
    blocks = read_blocks(body.format(FIRST, SECOND))
    said = block_labeller.trained().is_main([block_labeller.vectors(blocks)])[0]
    assert [b.text for b, main in zip(blocks, said) if main] == [*HEADING.findall(body), FIRST, SECOND]


def test_unclosed_elements_share_their_paths():
    blocks = read_blocks("<div class=a>x " * 100_000)
    assert len(blocks) == 100_000 and len({id(b.path) for b in blocks}) == 1


def test_labels_of_unseen_pages():
    rng, right, total = Random(77), 0, 0
    labeller = block_labeller.trained()
    for _ in range(200):
        html, main = block_labeller.made_page(rng)
        blocks = read_blocks(html)
        said = labeller.is_main([block_labeller.vectors(blocks)])[0]
        right += int(np.sum(said == [b.text in main for b in blocks]))
        total += len(blocks)
    assert right / total > 0.995


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    pages = [rng.random((n, block_labeller.WIDTH)).astype(np.float32) for n in (3, 5, 1)]
    x, mask = block_labeller.padded(pages)
    side = block_labeller.Lstm(rng)
    side.w, side.u = side.w.astype(np.float64), side.u.astype(np.float64)
    x, mask, keep = x.astype(np.float64), mask.astype(np.float64), []
    weight = rng.random((*x.shape[:2], block_labeller.HIDDEN))
    side.forward(x, mask, keep)
    dw, du = side.backward(x, mask, keep, weight)
    for values, grad in ((side.w, dw), (side.u, du)):
        for _ in range(10):
            at = tuple(rng.integers(0, n) for n in values.shape)
            old = values[at]
            sums = []
            for shift in (1e-3, -1e-3):
                values[at] = old + shift
                sums.append(float((side.forward(x, mask).astype(np.float64) * weight).sum()))
            values[at] = old
            assert abs((sums[0] - sums[1]) / 2e-3 - grad[at]) < 2e-2 * max(1.0, abs(grad[at]))
