"""Parsing of HTML pages into trees of block elements and runs of text."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
#: Elements whose text is never shown as text of the page.
_HIDDEN = frozenset(
    "script style title noscript template textarea select button svg iframe object canvas audio video".split()
)
#: Hidden elements that hold plain text, so that only their own end tag ends them.
_PLAIN = frozenset("script style title textarea iframe".split())
#: A start tag ends an open element of these kinds, up to the given container.
_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
}
_name_parts = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall


@dataclass
class Node:
    """An element (``text`` is None) or a run of text; ``parent`` is -1 for the root."""

    parent: int
    depth: int
    features: list[str]
    text: str | None = None
    linked: int = 0


@dataclass
class _Run:
    pieces: list[str] = field(default_factory=list)
    linked: int = 0


def _size(n: int) -> str:
    return "none" if n < 1 else "few" if n < 4 else "some" if n < 12 else "many" if n < 40 else "long"


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, 0, ["tag:page"])]
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.hidden: list[str] = []
        self.links = 0
        self.run = _Run()

    def end_run(self) -> None:
        text = " ".join("".join(self.run.pieces).split())
        if text:
            tag, parent = self.open[-1]
            linked = 4 * self.run.linked // max(len(text), 1)
            features = [
                "run", f"in:{tag}", f"words:{_size(text.count(' ') + 1)}", f"linked:{min(linked, 4)}",
                "sentence" if text[-1] in ".!?:\"')…" else "no sentence",
            ]
            self.nodes.append(Node(parent, self.nodes[parent].depth + 1, features, text, self.run.linked))
        self.run = _Run()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if tag == "body":
                self.hidden.clear()
            elif tag == self.hidden[-1] or (self.hidden[-1] not in _PLAIN and tag in _BLOCKS | _HIDDEN and tag != "hr"):
                self.hidden.append(tag)
            return
        if tag in _HIDDEN:
            self.hidden.append(tag)
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.run.pieces.append(" ")
        elif tag in _BLOCKS:
            self.end_run()
            if self.open[-1][0] == "p":
                self.open.pop()
            closes, container = _ENDS.get(tag, ((), ()))
            for k in range(len(self.open) - 1, 0, -1) if closes else ():
                if self.open[k][0] in closes:
                    del self.open[k:]
                if k >= len(self.open) or self.open[k][0] in container:
                    break
            if tag == "hr":
                return
            named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
            features = [f"tag:{tag}", *{f"name:{w.lower()}" for w in _name_parts(named)}]
            parent = self.open[-1][1]
            self.nodes.append(Node(parent, self.nodes[parent].depth + 1, features))
            self.open.append((tag, len(self.nodes) - 1))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
                return
            if self.hidden[-1] in _PLAIN:
                return
            if tag in self.hidden:
                while self.hidden.pop() != tag:
                    pass
                return
            if all(tag != name for name, _ in self.open):
                return
            self.hidden.clear()  # an element around the hidden one ends, and so do both
        if tag == "a":
            self.links = 0
        elif tag in _BLOCKS:
            self.end_run()
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] == tag:
                    del self.open[k:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.run.pieces.append(data)
            self.run.linked += self.links * len(data)


def parse_page(html: str | None) -> list[Node]:
    """The page's elements and text runs in page order; parents come before their children.

    Character references are decoded and white space in a run becomes one
    space.  Unclosed and misnested tags are mended the way browsers do it, to
    the extent that blocks of text need it.  A null page has a root only.
    """
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    builder.end_run()
    _add_shares(builder.nodes)
    return builder.nodes


def _add_shares(nodes: list[Node]) -> None:
    """Describe each element by its share of the page's text and by how much of that is linked."""
    size, linked = [0] * len(nodes), [0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        node = nodes[i]
        if node.text is not None:
            size[i], linked[i] = len(node.text), node.linked
        size[node.parent] += size[i]
        linked[node.parent] += linked[i]
    for i, node in enumerate(nodes):
        if node.text is None:
            share = size[i] / (size[0] or 1)
            kind = "all" if share > 0.9 else "most" if share > 0.5 else "much" if share > 0.2 else "some" if share > 0.05 else "little"
            node.features += [f"share:{kind}", f"links:{4 * linked[i] // (size[i] or 1)}"]
