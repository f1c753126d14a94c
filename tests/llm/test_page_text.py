"""Main text of web pages: made-up pages with known text, and the network's gradients."""

import numpy as np
import pytest

from tenderlens.llm import page_text
from tenderlens.llm.layouts import MARK, example_pages

# Invented pages, written for this test.
PAGES = {
    """<html><head><title>T</title><style>p{}</style><script>var a = "</p><p>no</p>";</script></head><body>
    <header><a href="/">Site</a></header><nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
    <main><h1>River &amp; bridge</h1><p>The  bridge\n over&nbsp;the river <b>opened</b> today.<p>It is <a href="#">240 m</a> long.
    <div class="advertisement">Buy boats now</div><ul><li>Steel</li><li>Stone</li></ul></main>
    <section id="comments"><h3>2 comments</h3><p>I walked over it with my whole family and we liked it very much.</p></section>
    <footer>&copy; Site</footer></body></html>""":
        "River & bridge\n\nThe bridge over the river opened today.\n\nIt is 240 m long.\n\nSteel\n\nStone",
    """<div class="cookie-banner"><p>We use cookies.</p><button>OK</button></div><article><h1>Short</h1><p>One.</p><form><label>Name</label>
    <input><button>Send</button></form><p>Two &lt;b&gt; three.</p></article><aside><h4>Related</h4><a href="x">Another story</a></aside>""":
        "Short\n\nOne.\n\nTwo <b> three.",
    "<nav><a href='/'>Home</a></nav><footer>Contact</footer>": "",
    "": "",
    "<script>unclosed": "",
}


def test_known_pages(spark):
    rows = [(i, f"u{i}", html, 1) for i, html in enumerate(PAGES)] + [(None, None, None, 2), (0, "u0", next(iter(PAGES)), 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int").repartition(3)
    got = page_text.extract_text(pages).collect()
    texts = list(PAGES.values())
    assert len(got) == len(rows)
    assert all(r.text == ("" if r.page_id is None else texts[r.page_id]) and r.n_chars == len(r.text) for r in got)
    assert page_text.extract_text(pages.limit(0)).collect() == []


def test_long_page():
    html = "<nav><a href='/'>Home</a></nav><article>" + "<p>Some words of the story stand here.</p>" * 20_000 + "</article><footer>Contact</footer>"
    text, = page_text.main_texts([html], page_text.default_labeller())
    assert text.count("\n\n") == 19_999


def test_held_out_layouts():
    model, right, pages = page_text.default_labeller(), 0, example_pages(200, seed=7)
    for page in pages:
        blocks = page_text.read_blocks(page)
        main = model.chances(page_text.Inputs([[(text.replace(MARK, ""), *rest) for text, *rest in blocks]])) > 0.5
        right += all((MARK in text) == keep for (text, *_), keep in zip(blocks, main))
    assert right / len(pages) > 0.97


def test_gradients():
    pages = [page_text.read_blocks(page) for page in example_pages(6, seed=3)]
    labels = np.array([MARK in text for blocks in pages for text, *_ in blocks], np.float32)
    inputs, model = page_text.Inputs(pages), page_text.Labeller()
    model.weights = {name: w.astype(np.float64) for name, w in model.weights.items()}

    def loss():
        chance = model.chances(inputs)
        return -np.mean(np.where(labels, np.log(chance), np.log(1 - chance)))

    grads = model.gradients(inputs, labels)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        model.weights[name][at] += 1e-3
        up = loss()
        model.weights[name][at] -= 2e-3
        down = loss()
        model.weights[name][at] += 1e-3
        assert (up - down) / 2e-3 == pytest.approx(grad[at], rel=0.02), name
