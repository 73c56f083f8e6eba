"""Main text of web pages by a tree-structured graphical model.

Every text run of a page is content or not, and so is every element: it holds content
or none.  Potentials on nodes
come from tag names, class names and the shape of the text, potentials on edges from
how parents and children agree.  Messages passed from the leaves to the root and back
give each run's exact marginal, so a short paragraph is kept for the article around it
and an advert inside the article is not.

The model is trained on labelled pages that are laid out by rule: boxes of every usual
kind, with the names that web sites give them, around and inside an article.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.pages import Node, parse_page
from pricecast.sources.tables import read_table

#: Boxes that don't belong to the article: element, then class names to choose from.
SURROUNDINGS = {
    "nav": "menu navigation navbar nav breadcrumb breadcrumbs pagination pager toc links",
    "ul": "menu nav tabs links tags categories breadcrumb share social",
    "header": "header masthead top site banner logo branding",
    "footer": "footer bottom colophon copyright legal site credits imprint",
    "aside": "sidebar side widget related recommended popular trending rail more teaser",
    "form": "search login signup newsletter subscribe contact form comment",
    "section": "comments responses discussion related newsletter reviews replies promo",
    "ol": "comments commentlist comment replies thread",
    "div": "menu navigation navbar breadcrumb header masthead footer copyright sidebar widget related recommended "
    "popular trending cookie cookies consent notice gdpr privacy alert message modal popup overlay subscribe paywall "
    "newsletter ad ads adv advert advertisement sponsored sponsor promo promotion commercial banner login search "
    "signup comments comment respond disqus replies discussion reactions share social tags author disclaimer toolbar "
    "skip warning",
}
#: Boxes that hold the article; many have no telling name.
ARTICLES = {
    "article": "post article entry hentry story",
    "main": "main content",
    "section": "content article body text",
    "div": "content post entry article body story text main page column container wrapper row inner",
    "td": "content text",
}


def _labelled_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A page laid out by chance, and whether each of its text runs is content."""
    labels: list[bool] = []

    def words(low: int, high: int) -> str:
        return " ".join("w" * rng.randint(2, 9) for _ in range(rng.randint(low, high))) + rng.choice([".", ".", "", "!", ":"])

    def run(tag: str, content: bool, low: int, high: int, linked: float = 0.0) -> str:
        labels.append(content)
        text = words(low, high)
        return f"<{tag}>" + (f"<a href=x>{text}</a>" if rng.random() < linked else text) + f"</{tag}>"

    def opened(kinds: dict[str, str], unnamed: float) -> tuple[str, str]:
        tag = rng.choice([*kinds, "div"])
        name = " ".join(rng.sample(kinds[tag].split(), rng.choice([1, 1, 2])))
        attribute = "" if rng.random() < unnamed else f" {rng.choice(['class', 'class', 'id', 'role'])}='{name.replace(' ', '-')}'"
        return f"<{tag}{attribute}>", f"</{tag}>"

    def surrounding() -> str:
        start, end = opened(SURROUNDINGS, 0.0)
        if start.startswith(("<nav", "<header", "<footer", "<aside", "<form")) and rng.random() < 0.4:
            start = start.split(" ")[0].rstrip(">") + ">"
        inner = rng.choice(["li", "li", "p", "p", "div"])
        low, high, linked = rng.choice([(1, 3, 0.9), (1, 12, 0.2), (5, 60, 0.1)])
        inside = [run(rng.choice(["h2", "h3", "h1"]), False, 1, 5)] if rng.random() < 0.3 else []
        inside += [run(inner, False, low, high, linked) for _ in range(rng.randint(1, 6))]
        return start + "".join(inside) + end

    def article() -> str:
        start, end = opened(ARTICLES, 0.5)
        parts = [run("h1", True, 1, 12)] if rng.random() < 0.8 else []
        if parts and rng.random() < 0.2:
            parts = ["<header>", *parts, "</header>"]
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 12])):
            kind = rng.random()
            if kind < 0.1:
                parts.append(surrounding())
            elif kind < 0.2:
                parts.append(rng.choice(["<ul>", "<ol>"]) + "".join(run("li", True, 1, 20, 0.1) for _ in range(rng.randint(1, 5))) + "</ul></ol>")
            elif kind < 0.3:
                parts.append("<table><tr>" + "".join(run("td", True, 1, 5) for _ in range(3)) + "</tr></table>")
            else:
                tag = rng.choice(["p"] * 8 + ["h2", "h3", "blockquote", "pre", "div"])
                parts.append(run(tag, True, 1, rng.choice([3, 40, 150]), 0.03))
        inner = rng.choice(["", "", "<div>"])
        return start + inner + "".join(parts) + inner.replace("<", "</") + end

    boxes = [surrounding() for _ in range(rng.randint(0, 4))] + [article()]
    boxes += [surrounding() for _ in range(rng.randint(0, 4))]
    body = "".join(boxes)
    for _ in range(rng.randint(0, 2)):
        body = f"<div class='{rng.choice(['wrapper', 'container', 'page', 'row', 'inner', 'site', '', '', ''])}'>{body}</div>"
    return f"<html><body>{body}</body></html>", labels


class PageModel:
    """Node weights by feature, edge weights by kind of child and the two states."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.edges = np.zeros((2, 2, 2))

    def _marginals(self, nodes: list[Node], parents: np.ndarray, levels: list[np.ndarray], unary: np.ndarray):
        """Sum-product messages up and down; P(content) of each node and of each (parent, node) pair."""
        kind = np.array([n.text is not None for n in nodes], dtype=int)
        edge = self.edges[kind]
        belief = np.zeros((len(nodes), 2))
        belief[:, 1] = unary
        up = np.zeros((len(nodes), 2))
        for level in reversed(levels[1:]):
            up[level] = np.logaddexp(*np.moveaxis(edge[level] + belief[level][:, None, :], 2, 0))
            np.add.at(belief, parents[level], up[level])
        pair = np.zeros((len(nodes), 2, 2))
        for level in levels[1:]:
            above = belief[parents[level]] - up[level]
            joint = above[:, :, None] + edge[level] + belief[level][:, None, :]
            joint -= joint.max(axis=(1, 2), keepdims=True)
            joint = np.exp(joint)
            pair[level] = joint / joint.sum(axis=(1, 2), keepdims=True)
            belief[level] += np.logaddexp(*np.moveaxis(above[:, :, None] + edge[level], 1, 0))
        return 1.0 / (1.0 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -35, 35))), pair, kind

    @staticmethod
    def _joined(pages: list[list[Node]]) -> tuple[list[Node], np.ndarray, list[np.ndarray]]:
        """All pages as one forest, its parents and its nodes by depth."""
        nodes = [n for page in pages for n in page]
        first = np.repeat(np.cumsum([0, *map(len, pages)])[:-1], list(map(len, pages)))
        parents = np.array([n.parent for n in nodes], dtype=int) + first
        depth = np.array([n.depth for n in nodes], dtype=int)
        order = np.argsort(depth, kind="stable")
        return nodes, parents, np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)

    def content(self, pages: list[list[Node]]) -> list[list[str]]:
        """The text runs of each page that are content, in page order."""
        if not pages:
            return []
        nodes, parents, levels = self._joined(pages)
        weight = self.weights.get
        unary = np.array([sum([weight(f, 0.0) for f in n.features]) for n in nodes])
        chosen = iter((self._marginals(nodes, parents, levels, unary)[0] > 0.5).tolist())
        return [[n.text for n, keep in zip(page, chosen) if keep and n.text is not None] for page in pages]

    def train(self, pages: list[list[Node]], labels: list[list[bool]], steps: int = 200, rate: float = 0.1) -> None:
        """Maximum likelihood: observed minus expected counts of features and of edge states.

        An element is content if any of its text is.
        """
        nodes, parents, levels = self._joined(pages)
        truth = np.zeros((len(nodes), 2))
        of_run = iter([x for page in labels for x in page])
        for i, n in enumerate(nodes):
            if n.text is not None:
                truth[i, int(next(of_run))] = len(n.text)
        for level in reversed(levels[1:]):
            np.add.at(truth, parents[level], truth[level])
        state = (truth[:, 1] > 0).astype(int)
        names = sorted({f for n in nodes for f in n.features})
        number = {f: i for i, f in enumerate(names)}
        rows = np.repeat(np.arange(len(nodes)), [len(n.features) for n in nodes])
        columns = np.array([number[f] for n in nodes for f in n.features])
        theta, inner = np.zeros(len(names)), np.concatenate(levels[1:])
        kinds = np.array([n.text is not None for n in nodes], dtype=int)
        seen = np.zeros((2, 2, 2))
        np.add.at(seen, (kinds[inner], state[parents[inner]], state[inner]), 1)
        moments = [[np.zeros_like(theta), np.zeros_like(theta)], [np.zeros((2, 2, 2)), np.zeros((2, 2, 2))]]
        for step in range(1, steps + 1):
            unary = np.bincount(rows, theta[columns], len(nodes))
            p, pair, _ = self._marginals(nodes, parents, levels, unary)
            expected = np.zeros((2, 2, 2))
            np.add.at(expected, kinds[inner], pair[inner])
            gradients = (
                np.bincount(columns, (state - p)[rows], len(names)) - 0.3 * theta, seen - expected - 0.3 * self.edges
            )
            for value, gradient, moment in zip((theta, self.edges), gradients, moments):
                moment[0] += 0.1 * (gradient - moment[0])
                moment[1] += 0.01 * (gradient**2 - moment[1])
                scale = rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                value += scale * moment[0] / (np.sqrt(moment[1]) + 1e-9)
        self.weights = dict(zip(names, theta.tolist()))


def fit_pages(pages: int = 1_000, seed: int = 1) -> PageModel:
    """Train on so many labelled pages."""
    rng = random.Random(seed)
    drawn = [_labelled_page(rng) for _ in range(pages)]
    model = PageModel()
    model.train([parse_page(html) for html, _ in drawn], [labels for _, labels in drawn])
    return model


def with_main_text(pages: DataFrame, model: PageModel, html: str = "html") -> DataFrame:
    """Add ``main_text``: the content blocks of the whole page, one per line.

    Null and empty pages, and pages without content, get an empty text.  Other
    columns stay; one already named ``main_text`` is replaced.
    """

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts: list[str] = []
            for at in range(0, len(batch), 100):
                parsed = [parse_page(page) for page in batch.iloc[at : at + 100]]
                texts += ["\n".join(runs) for runs in model.content(parsed)]
            yield pd.Series(texts, dtype=object)

    return pages.withColumn("main_text", main_text(F.col(html)))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages, fit_pages()).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars")
    )
