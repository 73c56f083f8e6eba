import html
import itertools
import re

import numpy as np
import pytest

from pricecast.llm import extraction
from pricecast.llm.pages import parse_page

# Invented page with boxes of every kind around and inside an unnamed article.
PAGE = """<title>T</title><div id="top-menu"><a href=x>Home</a></div><div class="layout"><div class="col">
<h1>Big  title</h1><p>Short.<p>Long text with &eacute;t&eacute; &amp;\nmore <i>words</i>, that runs on<br>for a while.</p>
<script>var a = "<p>no</p>";</script><div class="ad-slot">Buy our things now and save a lot of money today, friends.</div>
<ul><li>point one<li>point two</ul><aside>Read also: another story that is good.</aside></div>
<div class="cookie-banner"><p>We use cookies to improve the site. Accept them all now.</p></div>
<div id="comments"><div class="comment"><p>I liked this story a lot, thank you for writing it down.</p></div></div>
<form><label>Name</label><select><option>one</select></form></div><footer>&copy; us</footer>"""
TEXT = "Big title\nShort.\nLong text with été & more words, that runs on for a while.\npoint one\npoint two"


@pytest.fixture(scope="module")
def model():
    return extraction.fit_pages()


def test_marginals_equal_the_sum_over_all_states(model):
    nodes = parse_page("<div><p>one</p><nav>two</nav></div><p>three")
    joined, parents, levels = model._joined([nodes])
    unary = np.linspace(-1, 1.5, len(nodes))
    found, _, kinds = model._marginals(joined, parents, levels, unary)
    total = np.zeros((len(nodes), 2))
    for states in itertools.product((0, 1), repeat=len(nodes)):
        energy = sum(u * s for u, s in zip(unary, states))
        energy += sum(model.edges[kinds[i], states[parents[i]], states[i]] for i in range(1, len(nodes)))
        total[range(len(nodes)), states] += np.exp(energy)
    assert found == pytest.approx(total[:, 1] / total.sum(axis=1))


def test_boxes_around_and_inside_the_article_are_left_out(spark, model):
    pages = [PAGE, None, "", "<", "plain text", "<p>" * 3000 + "deep", PAGE, "<div>" * 3000 + "x <b>y" + " z" * 50_000]
    table = spark.createDataFrame([(i, p, "x") for i, p in enumerate(pages)], "page_id int, html string, main_text string")
    found = [r.main_text for r in extraction.with_main_text(table, model).orderBy("page_id").collect()]
    assert found[0] == found[6] == TEXT
    assert found[1:4] == ["", "", found[3]] and found[5] in ("", "deep")
    assert extraction.with_main_text(table.limit(0), model).count() == 0


def test_articles_of_all_pages_are_whole(spark, sf001):
    sources = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for row in extraction.extract_pages(spark, sf001).collect():
        article = re.search("<article>(.*)</article>", sources[row.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert row.text == "\n".join(b for b in blocks if b)
        assert row.n_chars == len(row.text)


@pytest.mark.parametrize("tag", ["button", "select", "object", "canvas", "svg"])
def test_an_unclosed_hidden_element_ends_with_the_one_around_it(tag):
    def texts(page):
        return [n.text for n in parse_page(page) if n.text]

    assert texts(f"<div><{tag}>Menu</div><article>Story</article>") == ["Story"]
    assert texts(f"<div><{tag}><div>Menu</div>more</{tag}>Story</div>") == ["Story"]
    assert texts("<p>Let <math><mi>x</mi></math> be") == ["Let x be"]
