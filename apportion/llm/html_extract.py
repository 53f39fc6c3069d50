"""Main text of web pages from a graphical model on the page's tree.

Every block element is a node that is either content or boilerplate. A node's own evidence is its tag,
its class, id and role words, its length and its share of link text. Parent and child are tied by
potentials. Messages pass up and down the tree once, which gives every node's exact probability of
being content. Evidence weights and ties are learned from labelled pages. Names that page authors commonly
use start with a weight, as if they had been seen on a few pages; enough labelled pages overrule it.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.tables import read

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    # Quotes hold an attribute's value only right after the equals sign.
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*)?|[^>=])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre search section summary table tbody td tfoot th"
    " thead tr ul button label option".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BREAKS = frozenset(("br", "hr"))
# A start tag of the key closes an open element of the value that no boundary shields.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
BOUNDARIES = frozenset("article aside body div footer form header main nav ol section table td th ul".split())

# Names that authors give to the parts of a page, as tags or as words of classes, ids and roles.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs button captcha comment comments"
    " consent contentinfo cookie cookies dialog disclaimer discussion disqus footer form header login menu modal nav"
    " navbar navigation newsletter notice notices notification pager pagination popup promo promotion promoted related"
    " replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription tags"
    " teaser toolbar tracking widget widgets complementary".split())
CONTENT_NAMES = frozenset("article main".split())
PLAIN_TAGS = (BLOCKS | {"html"}) - BOILERPLATE_NAMES - CONTENT_NAMES
"""Tags that hold text of either kind, such as p or li, and so are no more than hints."""
BOILERPLATE_WEIGHT, CONTENT_WEIGHT = -60.0, 30.0
"""Weights of names that always start boilerplate, or content. Whole chains of weaker hints don't outweigh them."""
PRIOR_PAGES = 20
"""How many sightings the common names start with."""
WEAK_LIMIT = 0.4
"""Largest weight of length and link share. Only names can outweigh a long chain of such hints."""
MAX_TRAINING_PAGES = 500


@dataclass
class Node:
    """A block element: its parent, names, text and link text lengths, and the blocks of text it holds itself."""

    parent: int
    names: tuple[str, ...]
    size: int = 0
    linked: int = 0
    lines: list[int] = field(default_factory=list)


def parse(html: str) -> tuple[list[Node], list[str]]:
    """The block elements of a page in page order, and its lines of text with references decoded."""
    nodes, lines = [Node(-1, ("html",))], []
    stack: list[tuple[str, int]] = [("html", 0)]  # open elements and the block node each is in
    text: list[str] = []
    links = 0

    def flush() -> None:
        line = " ".join(unescape("".join(text)).split())
        text.clear()
        if line:
            node = nodes[stack[-1][1]]
            node.lines.append(len(lines))
            node.size += len(line)
            lines.append(line)

    end = 0
    for token in TOKEN.finditer(html):
        start = token.start()
        if start > end:
            piece = html[end:start]
            text.append(piece)
            if links:
                nodes[stack[-1][1]].linked += len(piece)
        end = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if token[2]:
            if not any(t == tag for t, _ in stack[1:]):
                continue
            if tag in BLOCKS:
                flush()
            while stack[-1][0] != tag:
                links -= stack.pop()[0] == "a"
            stack.pop()
            links -= tag == "a"
            continue
        if tag in BLOCKS or tag in BREAKS:
            flush()
        if tag in VOID:
            continue
        closes = CLOSES.get(tag) or ({"p"} if tag in BLOCKS else ())
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in closes:
                links -= sum(t == "a" for t, _ in stack[depth:])
                del stack[depth:]
                break
            if stack[depth][0] in BOUNDARIES:
                break
        links += tag == "a"
        if tag in BLOCKS:
            found = [w.lower() for m in NAMED.findall(token[4] or "") for w in NAME_WORD.findall("".join(m))]
            nodes.append(Node(stack[-1][1], (tag, *dict.fromkeys(found))))
            stack.append((tag, len(nodes) - 1))
        else:
            stack.append((tag, stack[-1][1]))
    rest = html[end:]
    text.append(rest.split("<", 1)[0] if re.search(r"<[a-zA-Z/!?]", rest) else rest)  # a tag cut short at the end
    flush()
    return nodes, lines


def _hints(node: Node) -> tuple[str, ...]:
    """Weak evidence: length and link share of the element's own text."""
    if not node.size:
        return ()
    return f"size {min(3, node.size.bit_length() // 3)}", f"links {min(3, 4 * node.linked // node.size)}"


Ties = tuple[tuple[float, float], tuple[float, float]]
"""Logarithm of each transition from a parent's state to its child's; boilerplate comes first."""


@dataclass
class PageModel:
    """Log-odds of the evidence, and the ties of elements without and with a boilerplate name.

    Content often holds a named advert or form, but rarely any other boilerplate.
    """

    names: dict[str, float]
    hints: dict[str, float]
    ties: tuple[Ties, Ties]

    def tie(self, node: Node) -> Ties:
        return self.ties[not BOILERPLATE_NAMES.isdisjoint(node.names)]

    def evidence(self, node: Node) -> float:
        strong = sum(self.names.get(n, 0.0) for n in node.names)
        return strong + sum(self.hints.get(h, 0.0) for h in _hints(node))

    def content_odds(self, nodes: list[Node]) -> list[float]:
        """Log-odds of content for every node, by one pass of messages up the tree and one down."""
        own = [self.evidence(n) for n in nodes]
        up = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            (bb, bc), (cb, cc) = self.tie(nodes[i])
            # What the subtree says about its parent: children are summed out in the log domain.
            up[i] = _log_add(cb, cc + own[i]) - _log_add(bb, bc + own[i])
            own[nodes[i].parent] += up[i]
        odds = own[:]
        for i in range(1, len(nodes)):
            (bb, bc), (cb, cc) = self.tie(nodes[i])
            rest = odds[nodes[i].parent] - up[i]  # the parent's belief without this subtree's message
            odds[i] = own[i] + _log_add(bc, cc + rest) - _log_add(bb, cb + rest)
        return odds


def _log_add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def learn(pages: Iterable[tuple[str, str]]) -> PageModel:
    """Fit the model on pages and their main texts; without pages, the prior alone remains.

    A name counts for what it changes: how often it starts content inside boilerplate, and boilerplate
    inside content. Where an element is like its parent, the tie explains it.
    """
    names, hints, ties = {True: Counter(), False: Counter()}, {True: Counter(), False: Counter()}, Counter()
    seen, turned = {True: Counter(), False: Counter()}, {True: Counter(), False: Counter()}  # by the parent's label
    for html, text in pages:
        nodes, lines = parse(html)
        wanted = Counter(text.split("\n"))
        # An element is content if most of the text below it is.
        good, total = [0] * len(nodes), [0] * len(nodes)
        for i in range(len(nodes) - 1, -1, -1):
            for line in nodes[i].lines:
                total[i] += len(lines[line])
                good[i] += len(lines[line]) * (wanted[lines[line]] > 0)
            if i:
                good[nodes[i].parent] += good[i]
                total[nodes[i].parent] += total[i]
        labels = [2 * g > t for g, t in zip(good, total)]
        for i, node in enumerate(nodes):
            if total[i]:
                names[labels[i]].update(node.names)
                hints[labels[i]].update(_hints(node))
                if i:
                    above = labels[node.parent]
                    seen[above].update(node.names)
                    if labels[i] != above:
                        turned[above].update(node.names)
                    ties[not BOILERPLATE_NAMES.isdisjoint(node.names), labels[node.parent], labels[i]] += 1

    def log_odds(counts: dict[bool, Counter], name: str) -> float:
        of = [(counts[k][name] + 1) / (sum(counts[k].values()) + 10) for k in (True, False)]
        return math.log(of[0] / of[1])

    def share(above: bool, name: str, common: frozenset[str]) -> float:
        return (turned[above][name] + PRIOR_PAGES * (name in common)) / (seen[above][name] + PRIOR_PAGES)

    weights = {}
    for name in {*names[True], *names[False], *BOILERPLATE_NAMES, *CONTENT_NAMES}:
        if name in PLAIN_TAGS:
            weights[name] = max(-WEAK_LIMIT, min(WEAK_LIMIT, log_odds(names, name)))
        else:
            weights[name] = (CONTENT_WEIGHT * share(False, name, CONTENT_NAMES)
                             + BOILERPLATE_WEIGHT * share(True, name, BOILERPLATE_NAMES))
    weak = {h: max(-WEAK_LIMIT, min(WEAK_LIMIT, log_odds(hints, h))) for h in {*hints[True], *hints[False]}}

    def tie(named: bool, prior: Ties) -> Ties:
        return tuple(tuple(math.log((ties[named, bool(a), bool(b)] + prior[a][b]) / (
            ties[named, bool(a), False] + ties[named, bool(a), True] + sum(prior[a]))) for b in (0, 1)) for a in (0, 1))

    return PageModel(weights, weak, (tie(False, ((950, 50), (10, 990))), tie(True, ((950, 50), (500, 500)))))


def extract(html: str | None, model: PageModel) -> str:
    """The lines of all content elements in page order, joined by newlines."""
    if not html:
        return ""
    nodes, lines = parse(html)
    kept = [i for node, odds in zip(nodes, model.content_odds(nodes)) if odds > 0 for i in node.lines]
    return "\n".join(lines[i] for i in sorted(kept))


def outlined_text(html: str) -> str | None:
    """Main text of a page that says itself where it is: what its article or main element holds.

    Parts inside it that carry a boilerplate name are left out. None if there is no such element.
    """
    nodes, lines = parse(html)
    state: list[bool] = []
    for node in nodes:
        above = state[node.parent] if node.parent >= 0 else False
        state.append((above or not CONTENT_NAMES.isdisjoint(node.names)) and BOILERPLATE_NAMES.isdisjoint(node.names))
    if not any(state):
        return None
    return "\n".join(lines[i] for i in sorted(i for node, on in zip(nodes, state) if on for i in node.lines))


def extract_pages(pages: DataFrame, model: PageModel, html: str = "html") -> DataFrame:
    """Add `text`, the main text, and `n_chars`, its length in code points, to every row.

    A null or empty page has an empty text, and so has one without content. Broken markup is read as far
    as it goes. Existing columns of the new names are replaced.
    """
    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([extract(h, model) for h in batch], dtype=object)

    return pages.withColumn("text", main_text(F.col(html))).withColumn("n_chars", F.length("text").cast("long"))


def labelled_pages(pages: DataFrame, html: str = "html", size: int = MAX_TRAINING_PAGES) -> list[tuple[str, str]]:
    """About `size` pages, drawn evenly, that outline their main text, with that text."""
    share = min(1.0, size / max(pages.count(), 1))
    rows = pages.where(F.col(html).rlike("(?i)<(article|main)[ >]")).sample(share, seed=3).select(html).collect()
    return [(r[0], text) for r in rows if (text := outlined_text(r[0])) is not None]


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, by a model learned from pages that outline theirs."""
    pages = read(spark, data_dir, "pages", "page_id", "url", "html")
    return extract_pages(pages, learn(labelled_pages(pages))).select("page_id", "url", "text", "n_chars")
