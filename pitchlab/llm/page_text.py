"""Main text of web pages from a probabilistic model of the page tree.

Each block element of a page is either part of the main text or not. How an
element looks (tag, class names, length, links) speaks for one or the other,
and parents and children mostly agree. Passing messages from the leaves to the
root and back gives every element's probability of being main text, given the
whole page. The model's tables are counted on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from pitchlab.llm.labelled_pages import pages as labelled_pages

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("button canvas datalist head iframe math noscript object option script select "
                   "style svg template textarea title".split())
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
ENDS_ITSELF = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
               "td": ("td", "th"), "th": ("td", "th")}
_STOPS = frozenset("article aside body div dl main ol section table ul".split())
_NAME = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class Page(HTMLParser):
    """The block elements of a page in document order, and its text blocks.

    ``parent``, ``tag`` and ``names`` describe the elements (parents come
    first); ``texts`` holds ``(element, text)`` for every run of text that no
    block boundary interrupts. Broken markup is closed the way browsers do.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag = [-1], ["html"]
        self.names: list[set[str]] = [set()]
        self.marks: list[set[str]] = [set()]
        self.letters, self.linked = [0], [0]
        self.texts: list[tuple[int, str]] = []
        self.stack = [("html", 0)]
        self.open: Counter[str] = Counter()  # how often each tag is in the stack
        self.run: list[str] = []
        self.silent: str | None = None
        self.in_head = self.bodied = False
        self.links = 0
        self.feed(html)
        self.close()
        self.end_run()

    def end_run(self) -> None:
        if self.run:
            text = _SPACE.sub(" ", "".join(self.run)).strip()
            self.run = []
            if text:
                self.texts.append((self.stack[-1][1], text))

    def leave(self, depth: int) -> None:
        """Close everything deeper than ``depth`` entries of the stack."""
        if any(tag in BLOCKS for tag, _ in self.stack[depth:]):
            self.end_run()
        self.links -= sum(tag == "a" for tag, _ in self.stack[depth:])
        self.open.subtract(tag for tag, _ in self.stack[depth:])
        del self.stack[depth:]

    def parse_html_declaration(self, i):
        # Pages carry conditional comments and other sections that no parser knows.
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def find(self, tags: tuple[str, ...], stops: frozenset[str]) -> int | None:
        if not any(self.open[tag] for tag in tags):
            return None
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[depth][0]
            if tag in tags:
                return depth
            if tag in stops:
                return None
        return None

    def handle_starttag(self, tag, attrs):
        # A head may lack its end tag: what cannot stand in it ends it.
        if self.in_head and (tag == "body" or self.silent == "head" and tag not in IN_HEAD):
            self.silent, self.in_head = None, False
        if self.silent in (None, "head") and tag in SILENT:
            self.in_head = self.in_head or tag == "head"
            self.silent = tag
            return
        if self.silent:
            return
        if tag == "body" and self.bodied:
            return
        if tag in BLOCKS and tag not in ("html", "body"):
            self.need_body()
        if tag in BLOCKS:
            for closed, stops in ((("p",), _STOPS), (ENDS_ITSELF.get(tag, ()), _STOPS)):
                depth = self.find(closed, stops) if closed else None
                if depth:
                    self.leave(depth)
            self.end_run()
        elif tag == "br":
            self.run.append(" ")
        if tag in VOID:
            return
        node = self.stack[-1][1]
        if tag in BLOCKS and tag != "html":
            node = self.add_node(node, tag, {k: v or "" for k, v in attrs})
        self.bodied = self.bodied or tag == "body"
        self.links += tag == "a"
        self.stack.append((tag, node))
        self.open[tag] += 1

    def add_node(self, parent: int, tag: str, found: dict[str, str]) -> int:
        self.parent.append(parent)
        self.tag.append(tag)
        told = " ".join(found.get(k, "") for k in ("class", "id", "role")).lower()
        self.names.append(set(_NAME.findall(told)) if told.strip() else set())
        self.marks.append({k for k in found if k in ("data-main", "data-extra")})
        self.letters.append(0)
        self.linked.append(0)
        return len(self.tag) - 1

    def need_body(self) -> None:
        """Content that comes before any body tag opens the body, as in browsers."""
        if not self.bodied:
            self.handle_starttag("body", [])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in SILENT:
            self.handle_endtag(tag)
        elif tag == self.silent:
            self.silent = "head" if self.in_head else None

    def handle_endtag(self, tag):
        if self.silent:
            if tag == "html" or self.in_head and tag == "head":
                self.silent, self.in_head = None, False
            elif tag == self.silent:
                self.silent = "head" if self.in_head else None
            return
        depth = self.find((tag,), frozenset() if tag in _STOPS else _STOPS)
        if depth:
            self.leave(depth)

    def handle_data(self, data):
        if not self.silent:
            if not data.isspace():
                self.need_body()
            self.run.append(data)
            node, size = self.stack[-1][1], len(data) if not data.isspace() else 0
            self.letters[node] += size
            if self.links:
                self.linked[node] += size


def features(page: Page) -> list[list[str]]:
    """What speaks for or against each element: tag, names, length and links."""
    whole, links = list(page.letters), list(page.linked)
    for node in range(len(whole) - 1, 0, -1):
        whole[page.parent[node]] += whole[node]
        links[page.parent[node]] += links[node]
    out = []
    for node, tag in enumerate(page.tag):
        size, share = whole[node], links[node] / max(whole[node], 1)
        out.append([f"tag {tag}", *(f"name {n}" for n in page.names[node]),
                    f"size {min(max(size.bit_length(), 4), 8) // 4}",
                    f"links {0 if share < 0.2 else 1 if share < 0.6 else 2}"])
    return out


class TreeModel:
    """Potentials of the tree: evidence per feature, and parent against child."""

    def __init__(self, pages: list[str], smooth: float = 0.1):
        seen = (Counter(), Counter())
        nodes, steps = [0, 0], [[smooth, smooth], [smooth, smooth]]
        for page in map(Page, pages):
            main: list[int] = []
            for node, found in enumerate(features(page)):
                above = main[page.parent[node]] if node else 0
                marks = page.marks[node]
                main.append(0 if "data-extra" in marks else 1 if "data-main" in marks else above)
                nodes[main[node]] += 1
                seen[main[node]].update(found)
                if node:
                    steps[above][main[node]] += 1
        self.evidence = {
            f: math.log((seen[1][f] + smooth) / (nodes[1] + 2 * smooth))
            - math.log((seen[0][f] + smooth) / (nodes[0] + 2 * smooth))
            for f in seen[0] | seen[1]}
        self.step = [[n / sum(row) for n in row] for row in steps]

    def marginals(self, page: Page) -> list[float]:
        """Probability of each element to be main text (sum-product, exact)."""
        (stay_out, go_in), (go_out, stay_in) = self.step
        evidence = self.evidence
        odds = [math.exp(max(-30.0, min(30.0, sum(evidence.get(f, 0.0) for f in found))))
                for found in features(page)]
        n, parent = len(odds), page.parent
        # below[v]: what the part under v says, as weights for out and in.
        below = [(1 / (1 + o), o / (1 + o)) for o in odds]
        sent = [(1.0, 1.0)] * n
        for v in range(n - 1, 0, -1):
            out, main = below[v]
            up = (stay_out * out + go_in * main, go_out * out + stay_in * main)
            sent[v] = up
            a, b = below[parent[v]]
            a, b = a * up[0], b * up[1]
            below[parent[v]] = (a / (a + b), b / (a + b))
        chance = [0.0] * n
        whole = [(1.0, 0.0)] * n  # the root itself is never main text
        for v in range(1, n):
            a, b = whole[parent[v]]
            a, b = a / max(sent[v][0], 1e-300), b / max(sent[v][1], 1e-300)
            out = (a * stay_out + b * go_out) * below[v][0]
            main = (a * go_in + b * stay_in) * below[v][1]
            whole[v] = (out / (out + main), main / (out + main))
            chance[v] = whole[v][1]
        return chance


def main_text(html: str | None, model: TreeModel) -> str:
    """The blocks of main text in page order, one per line; empty if none.
    Text without any markup is no page."""
    if not html or "<" not in html:
        return ""
    page = Page(html)
    chance = model.marginals(page)
    return "\n".join(text for node, text in page.texts if chance[node] >= 0.5)


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
            html_col: str = "html", labelled: Sequence[str] = ()) -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` of every page.

    Pages are read whole. A null or empty page has an empty text. The model
    learns from invented layouts and from the ``labelled`` pages of the caller:
    html in which ``data-main`` marks elements of the main text and
    ``data-extra`` what doesn't belong to it within them.
    """
    model = TreeModel([*labelled_pages(), *labelled])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                texts = [main_text(h, model) for h in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()),
                     pa.array(map(len, texts), pa.int64())],
                    names=[id_col, url_col, "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select(id_col, url_col, html_col).mapInArrow(
        run, f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, text string, n_chars long")
