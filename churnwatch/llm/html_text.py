"""Main text of web pages by message passing over the tree of their elements.

A page becomes a tree: its block elements, and as leaves the blocks of text between their tags.  Each node is either
part of the article or not.  Features of a node (tag, words of class, id and role, share of text in links, length)
speak for one side, and potentials between parent and child say how far they agree.  Sum-product messages, first from
the leaves up and then down again, give every text block its exact marginal probability; blocks above one half stay.
Weights and potentials are learnt from the small labelled pages in ``EXAMPLES`` and from pages made of ``BESIDE`` and ``ARTICLE``.

Character references are decoded, white space inside a block becomes one space, and blocks are joined by one newline
in page order.  Inline elements and ``br`` don't end a block.  White space is what HTML takes for it: no-break spaces stay.
The labels of buttons are left out.

Defined cases: null, empty and text-free pages give an empty text; unclosed or stray tags are repaired as far as the
nesting of blocks needs it; a tag that never ends takes the rest of the page, as in a browser; rows are independent of one another; an empty table stays empty.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Elements whose content is never shown as text.  All that a head may hold is hidden or empty; anything else starts the body.
HIDDEN = ("script", "style", "template", "noscript", "svg", "iframe", "object", "canvas", "textarea", "select", "title")
BLOCKS = frozenset("""address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that end an open one of the named kinds, the first found, when they start, up to an element that holds such lists.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
HOLDERS = ("ul", "ol", "dl", "table")
#: Attributes.  Nothing here or below is tried twice, so that broken pages take no longer than others.
_REST = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+"
#: A slash closes an svg at once, but no other of the hidden elements.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])" + _REST + r"(?<=/)>|"
    r"<(?P<hidden>" + "|".join(HIDDEN) + r")(?=[\s/>])" + _REST + r"(?:>.*?(?:</(?P=hidden)\s*+>|\Z)|\Z)|<[!?][^>]*+(?:>|\Z)|"
    r"<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<rest>" + _REST + r")(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_SPACES = re.compile(r"[ \t\n\r\f\v]+")

#: Made-up pages to learn from.  A text block that starts with + belongs to the article.
EXAMPLES = [
    """<body><nav><ul><li><a href=1>Home</a><li><a href=2>News</a><li><a href=3>About</a></ul></nav><div class="ad">Buy a car today.</div>
    <article><h1>+A town by the lake</h1><p>+The town has a long history, and many people have come to see it.<p>+Short line.
    <ul><li>+first point of the list<li>+second point</ul></article><footer>&copy; a site, all rights reserved</footer></body>""",
    """<body><header class="site-header"><a href=1>Logo</a><p>The daily page</p></header><main><h1>+How rivers form</h1><p>+Water runs down
    the hills and cuts its way through the rock over many thousands of years.</p><div class="advert">Half price shoes, only now.</div>
    <blockquote>+A river is never the same twice.</blockquote><p>+See <a href=4>the map</a> for details of its way to the sea.</p></main>
    <aside class="sidebar"><h3>Most read</h3><p><a href=5>Ten tips for rain</a></p></aside><footer><p>Imprint</p></footer></body>""",
    """<body><div class="cookie-notice"><p>We use cookies to make this page better. Do you agree to that?</p></div><div id="menu"><a href=1>One</a>
    <a href=2>Two</a></div><div class="content"><h2>+Baking bread</h2><p>+Flour, water, salt and time are all that it takes to bake bread.</p>
    <pre>+500 g flour</pre></div><section id="comments"><h3>Comments</h3><div class="comment"><p>I tried it yesterday and it was very good, thank you!</p></div></section></body>""",
    """<body><div class="post"><h1>+Old clocks</h1><div class="post-body"><p>+Clocks of that time had one hand only, and nobody missed the other.</p>
    <table><tr><td>+1650<td>+one hand<tr><td>+1700<td>+two hands</table><p>+Yes.</p></div></div><div class="newsletter"><form><p>Leave your
    address here to get our letter each week.</p><label>Mail</label></form></div><div class="banner">Sale</div><div class="footer">Contact us</div></body>""",
    """<body><div role="navigation"><ul><li><a href=9>Start</a></li></ul></div><section class="article"><p>+It rained for three days, and on the fourth
    the river stood in the streets of the lower town.</p><p>+Nobody was hurt.</p><form><p>Was this page of any help to you? Please tell us what you think.</p></form></section>
    <div class="related"><p><a href=7>Another flood</a></p></div><div id="disqus_thread" class="comments"><ul><li>That was a hard week for all of us down there.</ul></div></body>""",
    """<body><p>+A page without any frame holds just its text, which may be long or short.</p><p>+The end.</p></body>""",
    """<body><div><div><p>+Plain boxes say nothing, but long sentences with few links are mostly the text itself.</p><p>+So it goes on and on, line after line.</p></div></div>
    <div class="notice"><p>This site will be down on Monday for some hours of work.</p></div><div class="promo sponsored"><p>Try our partner's new tea.</p></div>
    <div class="breadcrumb"><a href=1>Home</a> / <a href=2>Text</a></div><div class="share"><a href=3>Share</a></div></body>""",
    """<body><nav><p>Here you find the ways through all of our pages, from the first to the last of them, in good order.</p></nav><div class="ad">A car
    that never needs fuel, a house that never needs paint, and a garden that never needs water: buy all three of them now.</div><article><h1>+No</h1>
    <p>+Yes.</p><p>+Well.</p><ul><li>+a<li>+b</ul></article><aside><p>While you read, others look at the long list of stories that we keep here for
    them.</p></aside><footer>We have been making pages for people who like to read since the first day that there were any pages at all.</footer></body>""",
    """<body><div class="ads">All of our offers end tonight, and nobody knows whether they will ever come back to this page again.</div><main><p>+It is.</p>
    <p>+On the next day they went up the hill once more, and saw the whole of the valley lie in the sun below them.</p></main><div class="comments">
    <div class="comment"><p>I was there on that day as well, and I can tell you that it rained from morning to night without an end.</p></div></div>
    <div class="notice">The way in which we keep your data has changed, please read all about it before you go on with this page.</div>
    <form><p>Write down what you would like to read about, and we will send you a letter with all that we have found.</p></form></body>""",
]
#: Words that name what stands beside an article, and the article itself, in classes and ids.
BESIDE = """ad advert alert banner breadcrumb comment consent cookie discussion feedback footer login menu navigation newsletter notice
pagination popular privacy promo recommended related reply respond response share sidebar signup social sponsored subscribe survey toolbar
trending widget""".split()
ARTICLE = "article body content entry main post story text".split()


def _named_pages() -> Iterator[str]:
    """Labelled pages whose parts hold the same texts, lists and links, so that only names and tags tell them apart."""
    long = "It was a long way from there to the next town, and when they came to it, the gates had been closed for the night."
    for i, word in enumerate(BESIDE):
        name, tag, some = ARTICLE[i % len(ARTICLE)], ("div", "section")[i % 2], long[:2 + 3 * i]
        part = (f'{tag} class="{name}"', tag, "article", "main")[i // 2 % 4]
        inner = (f"<p>@{long}", f"<h3>@{some}</h3><p>@{long}<p><a href=1>@{some}</a><p>@Yes.<ul><li>@{some}<li>@a</ul>", f"<p>@{some}<p>@{long}")[i % 3]
        kept, left = inner.replace("@", "+"), inner.replace("@", "")
        yield f"""<body><nav><ul><li><a href=1>{long[:1 + i]}</a><li><a href=2>{some}</a></ul></nav><header>{left}</header>
            <{part}>{kept}</{part.split()[0]}><{tag} class="{word}">{left}</{tag}><{tag} id="{word}">{some}</{tag}>
            <aside>{left}</aside><footer>{some}</footer></body>"""
        yield f"""<body><{part}>{kept}<{tag} class="{word}">{left}</{tag}>{kept}</{part.split()[0]}></body>"""


class Page:
    """Nodes in page order: the parent and features of each, and the text of those that are text blocks."""

    def __init__(self, source: str):
        self.parents, self.features, self.texts = [-1], [("page",)], {}
        self._open: list[tuple[str, int]] = [("", 0)]
        self._places: dict[str, list[int]] = defaultdict(list)  # where in _open each tag stands
        self._button = False
        self._parts: list[str] = []
        self._linked, self._links = 0, 0
        at = 0
        for m in _MARKUP.finditer(source):
            if m.start() > at:
                self._text(source[at:m.start()])
            at = m.end()
            if m["tag"]:
                self._tag(m["tag"].lower(), bool(m["end"]), m["rest"])
        self._text(source[at:])
        self._flush()

    def _text(self, text: str) -> None:
        if text and not self._button:
            self._parts.append(text)
            self._linked += len(text) * (self._links > 0)

    def _tag(self, tag: str, ends: bool, rest: str) -> None:
        if tag == "a":
            self._links = 0 if ends else 1
        if tag == "br":
            self._parts.append(" ")
        if tag == "head":
            self._flush()
        if tag == "button":
            self._button = not ends
            self._parts.append(" ")
        if tag not in BLOCKS:
            return
        self._flush()
        self._links, self._button = 0, False
        if ends:
            if self._places[tag]:
                self._close(self._places[tag][-1])
            return
        if self._open[-1][0] == "p":
            self._close(len(self._open) - 1)
        if tag in CLOSES:
            holder = max((self._places[t][-1] for t in HOLDERS if self._places[t]), default=0)
            for t in CLOSES[tag]:
                if self._places[t] and self._places[t][-1] > holder:
                    self._close(self._places[t][-1])
                    break
        names = {w.removesuffix("s") for m in _NAMES.finditer(rest) for w in re.findall("[a-z]+", m[1].lower())} if rest else ()
        node = self._node(("<" + tag, *sorted("." + w for w in names)))
        if tag != "hr":
            self._places[tag].append(len(self._open))
            self._open.append((tag, node))

    def _close(self, place: int) -> None:
        while len(self._open) > place:
            self._places[self._open.pop()[0]].pop()

    def _node(self, features: tuple[str, ...]) -> int:
        self.parents.append(self._open[-1][1])
        self.features.append(features)
        return len(self.parents) - 1

    def _flush(self) -> None:
        raw = "".join(self._parts)
        text = _SPACES.sub(" ", html.unescape(raw)).strip(" ")
        if text:
            share = "linked" if 2 * self._linked > len(raw) else "free"
            self.texts[self._node(("text", share, f"{share}{min(max(len(text).bit_length(), 5), 8)}"))] = text
        self._parts, self._linked = [], 0


def marginals(parents: list[int], unary: list[float], agree: list[list[float]]) -> tuple[list[float], list[list[float]]]:
    """Probability that each node is article, and the expected number of (parent, child) label pairs.

    ``agree`` holds the positive potentials; a node's ``unary`` value is its log-odds without neighbours.
    """
    (a, b), (c, d) = agree
    n = len(parents)
    below, sent = list(unary), [0.0] * n
    for i in range(n - 1, 0, -1):  # a parent stands before its children
        e = math.exp(min(max(below[i], -30.0), 30.0))
        sent[i] = math.log((c + d * e) / (a + b * e))
        below[parents[i]] += sent[i]
    full, pairs = list(below), [[0.0, 0.0], [0.0, 0.0]]
    for i in range(1, n):
        e = math.exp(min(max(full[parents[i]] - sent[i], -30.0), 30.0))
        full[i] = below[i] + math.log((b + d * e) / (a + c * e))
        f = math.exp(min(max(below[i], -30.0), 30.0))
        total = a + b * f + c * e + d * e * f
        for p, q, w in ((0, 0, a), (0, 1, b * f), (1, 0, c * e), (1, 1, d * e * f)):
            pairs[p][q] += w / total
    return [1 / (1 + math.exp(-min(max(x, -30.0), 30.0))) for x in full], pairs


@lru_cache(1)
def train(rounds: int = 200, rate: float = 0.6, decay: float = 0.001) -> tuple[dict[str, float], list[list[float]]]:
    """Feature weights and potentials that make the labels of the example pages likely."""
    pages = []
    for source in (*EXAMPLES, *_named_pages()):
        page = Page(source)
        good, every = [0] * len(page.parents), [0] * len(page.parents)
        for i, text in page.texts.items():
            while i >= 0:  # an element counts as article if most of its text blocks do
                good[i] += text.startswith("+")
                every[i] += 1
                i = page.parents[i]
        pages.append((page, [int(2 * g > e) for g, e in zip(good, every)]))
    weights, squares = defaultdict(float), defaultdict(lambda: 1e-3)
    moves, move_squares = [[0.5, -0.5], [-0.5, 0.5]], [[1e-3] * 2 for _ in range(2)]
    for _ in range(rounds):
        step, move_step = defaultdict(float), [[0.0, 0.0], [0.0, 0.0]]
        for page, labels in pages:
            found, pairs = marginals(page.parents, [sum(weights[f] for f in fs) for fs in page.features],
                                     [[math.exp(x) for x in row] for row in moves])
            for fs, p, y in zip(page.features, found, labels):
                for f in fs:
                    step[f] += y - p
            for i in range(1, len(labels)):
                move_step[labels[page.parents[i]]][labels[i]] += 1
            for p in (0, 1):
                for q in (0, 1):
                    move_step[p][q] -= pairs[p][q]
        for f, g in step.items():
            g -= decay * weights[f]
            squares[f] += g * g
            weights[f] += rate * g / math.sqrt(squares[f])
        for p in (0, 1):
            for q in (0, 1):
                g = move_step[p][q] - decay * moves[p][q]
                move_squares[p][q] += g * g
                moves[p][q] += rate * g / math.sqrt(move_squares[p][q])
    return dict(weights), [[math.exp(x) for x in row] for row in moves]


def main_text(source: str, weights: dict[str, float], agree: list[list[float]]) -> str:
    page = Page(source)
    if not page.texts:
        return ""
    found, _ = marginals(page.parents, [sum(weights.get(f, 0.0) for f in fs) for fs in page.features], agree)
    return "\n".join(text for i, text in page.texts.items() if found[i] > 0.5)


def extract_text(pages: DataFrame, source: str = "html", out: str = "text") -> DataFrame:
    """Replace the source column by the main text of each page."""
    kept = [f for f in pages.schema.fields if f.name not in (source, out)]
    model = pages.sparkSession.sparkContext.broadcast(train())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                texts = [main_text(h.as_py() or "", *model.value) for h in rows.column(len(kept))]
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(texts, pa.string())], [*rows.schema.names[:-1], out])

    return pages.select(*(f"`{f.name}`" for f in kept), source).mapInArrow(run, T.StructType([*kept, T.StructField(out, T.StringType())]))
