"""Main text of web pages: a linear-chain conditional random field over the blocks of the page.

A page is cut into leaf blocks in page order. Each block is described by its ancestors' tags, classes,
ids and roles and by its text; the field is trained on labelled pages and labels all blocks of a page
together (Viterbi), since article text and page furniture both come in runs.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.sources.tables import read_table

#: Elements without page text. A formula's annotations repeat it in another notation and are never shown.
SKIPPED = frozenset(
    "head title script style noscript template svg iframe object canvas audio video select button textarea datalist "
    "annotation annotation-xml".split()
)
#: Elements that can stand in a head; any other one ends it, as pages may leave out its end tag.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: The parts of a formula that hold its text; a space parts them, so that the numbers of a fraction stay two.
_FORMULA_TEXT = frozenset("mi mn mo ms mtext".split())
#: Elements that run within a line; all others end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr "
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
    "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics annotation "
    "annotation-xml".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "nav ol p pre section table ul".split()
)
#: What can't stand in a skipped element whose end tag is missing, and so shows that it is over.
_CLOSES_SKIPPED = _CLOSES_PARAGRAPH | frozenset("body br button dd dt li select td th tr".split())
_SPACE = re.compile(r"\s+")
_NAME = re.compile(r"[a-z]+")


#: What a page's frame holds all of: the parts that may be its main text.
_MAIN_TAGS = frozenset(("article", "main"))
_FRAME_TAGS = frozenset(("div", "form", "section"))


@dataclass
class Block:
    """Text between two block borders, with the names of what it stands in and how much of it is links."""

    text: str
    names: frozenset[str]
    linked: int


class _Blocks(HTMLParser):
    """Cuts a page into blocks. ``endless`` numbers the skipped elements known to have no end tag."""

    def __init__(self, endless: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.endless = endless
        self.elements: list[tuple[str, int, frozenset[str]]] = []  # tag, place of the parent (-1: none) and names
        self.open: list[tuple[str, int]] = []  # tags and places in ``elements``
        self.tags: Counter[str] = Counter()  # of the open elements
        self.skipped: list[tuple[str, int]] = []  # the open skipped elements and their numbers
        self.unended: set[int] = set()
        self.count = 0
        self.links = 0
        self.parts: list[str] = []
        self.linked = 0
        self.found: list[tuple[str, int, int]] = []  # text, place of the element around it and linked characters

    def end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.found.append((text, self.open[-1][1] if self.open else -1, self.linked))
        self.parts, self.linked = [], 0

    def blocks(self) -> list[Block]:
        """The blocks, each with the names of all elements around it but the page's frame.

        The frame's classes, such as ``has-sidebar``, tell of the page and not of the text in it. It is the body
        and every plain element that holds all articles of the page and over half of its text.
        """
        size, mains = [0] * (len(self.elements) + 1), [0] * (len(self.elements) + 1)  # the last is the whole page
        for text, around, _ in self.found:
            size[around] += len(text)
        for place in range(len(self.elements) - 1, -1, -1):
            tag, parent, _ = self.elements[place]
            size[parent] += size[place]
            mains[parent] += mains[place] + (tag in _MAIN_TAGS)
        names = [frozenset()] * (len(self.elements) + 1)
        for place, (tag, parent, own) in enumerate(self.elements):
            holds_all = mains[place] == mains[-1] > 0 and 2 * size[place] > size[-1]
            if tag == "body" or tag in _FRAME_TAGS and holds_all:
                own = frozenset((f"<{tag}>",)) - {"<form>"}
            names[place] = names[parent] if own <= names[parent] else names[parent] | own
        return [Block(text, names[around], linked) for text, around, linked in self.found]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag in _CLOSES_SKIPPED:
            for name in [name for name, number in self.skipped if number in self.endless]:
                self.handle_endtag(name)
        if self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.handle_endtag("head")
        if tag in _FORMULA_TEXT:
            self.handle_data(" ")
        if tag in EMPTY:
            return
        if tag in _CLOSES_PARAGRAPH and self.tags["p"]:
            self.handle_endtag("p")
        if tag in ("li", "dt", "dd", "tr", "td", "th") and self.open and self.open[-1][0] == tag:
            self.handle_endtag(tag)
        names = {f"<{tag}>"}
        for key, value in attrs:
            if key in ("class", "id", "role", "aria-label") and value:
                names.update(_NAME.findall(value.lower()))
            elif key == "hidden" or key == "style" and value and "display:none" in value.replace(" ", ""):
                names.add("hidden")
        self.elements.append((tag, self.open[-1][1] if self.open else -1, frozenset(names)))
        self.open.append((tag, len(self.elements) - 1))
        self.tags[tag] += 1
        if tag in SKIPPED:
            self.skipped.append((tag, self.count))
            self.count += 1
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.tags[tag]:
            while True:
                name, _ = self.open.pop()
                self.tags[name] -= 1
                if name in SKIPPED:
                    _, number = self.skipped.pop()
                    if name != tag:
                        self.unended.add(number)
                self.links -= name == "a"
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if not self.skipped:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def page_blocks(html: str) -> list[Block]:
    """The leaf blocks of a page with text, in page order; character references are decoded.

    A skipped element without an end tag, such as a button, only hides text up to the next block. Which
    ones have none is known at the end of the page, so such a page is read a second time.
    """

    def read(endless: frozenset[int]) -> _Blocks:
        parser = _Blocks(endless)
        parser.feed(html)
        parser.close()
        parser.end_block()
        return parser

    page = read(frozenset())
    endless = page.unended.union(number for _, number in page.skipped)
    return (read(frozenset(endless)) if endless else page).blocks()


def block_features(block: Block) -> list[str]:
    size = len(block.text)
    words = block.text.count(" ") + 1
    return [
        *block.names,
        f"words:{min(words.bit_length(), 7)}",
        f"links:{min(3, 4 * block.linked // size)}",
        f"sentence:{block.text[-1] in '.!?…:;' and words > 3}",
    ]


class BlockField:
    """A two-label chain: weights per feature and label, and per pair of neighbouring labels."""

    def __init__(self, features: list[str]):
        self.index = {name: i for i, name in enumerate(features)}
        self.weights = np.zeros((len(features), 2))
        self.steps = np.zeros((2, 2))

    def scores(self, blocks: list[list[int]]) -> np.ndarray:
        return np.array([self.weights[b].sum(axis=0) for b in blocks]).reshape(-1, 2)

    def known(self, block: Block) -> list[int]:
        return [self.index[name] for name in block_features(block) if name in self.index]

    def label(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of all blocks together: 1 for main text."""
        if not blocks:
            return []
        scores = self.scores([self.known(b) for b in blocks])
        best, back = scores[0], []
        for own in scores[1:]:
            paths = best[:, None] + self.steps
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + own
        labels = [int(best.argmax())]
        for came in reversed(back):
            labels.append(int(came[labels[-1]]))
        return labels[::-1]

    def learn(self, blocks: list[list[int]], labels: list[int], rate: float, decay: float) -> None:
        """One gradient step on a page's log-likelihood, by the forward and backward sums."""
        scores, n = self.scores(blocks), len(blocks)
        ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
        ahead[0] = scores[0]
        for i in range(1, n):
            ahead[i] = scores[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + self.steps, axis=0)
        for i in range(n - 2, -1, -1):
            behind[i] = np.logaddexp.reduce(self.steps + (scores[i + 1] + behind[i + 1])[None, :], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        chance = np.exp(ahead + behind - total)
        self.weights *= 1 - rate * decay
        push = np.eye(2)[labels] - chance
        for features, slope in zip(blocks, push):
            self.weights[features] += rate * slope
        change = np.zeros((2, 2))
        for i in range(1, n):
            change -= np.exp(ahead[i - 1][:, None] + self.steps + (scores[i] + behind[i])[None, :] - total)
            change[labels[i - 1], labels[i]] += 1
        self.steps += rate * change


def train_field(pages: list[tuple[str, list[int]]], passes: int = 12, rate: float = 0.2, decay: float = 1e-4) -> BlockField:
    """Fit the field on pages with a label for each of their blocks (1: main text)."""
    parsed = [(page_blocks(html), labels) for html, labels in pages]
    field = BlockField(sorted({name for blocks, _ in parsed for b in blocks for name in block_features(b)}))
    known = [([field.known(b) for b in blocks], labels) for blocks, labels in parsed if blocks]
    for step in range(passes):
        for blocks, labels in known:
            field.learn(blocks, labels, rate / (1 + step / 4), decay)
    return field


#: How pages usually mark their main text and what surrounds it; the labelled pages are made of these.
MAIN_PARTS = (
    "<article>", "<main>", "<main><article>", '<div class="content">', '<div id="content">', '<div class="post entry">',
    '<div class="article body">', '<section class="story text">', '<div role="main">', '<div class="page">', "<div>",
)
OTHER_PARTS = (
    "<nav>", "<header>", "<footer>", "<aside>", "<form>", '<ul class="menu">', '<div class="nav navigation">',
    '<div class="menu">', '<div class="header">', '<div class="footer">', '<div class="sidebar widget">',
    '<div class="ad">', '<div class="ads advert advertisement">', '<div class="banner promo">',
    '<div class="sponsored sponsor">', '<div class="cookie consent">', '<div class="notice">', '<div class="alert popup">',
    '<div class="cookies gdpr privacy">', '<section class="comments">', '<div class="comment">', '<div id="comments">',
    '<ol class="comment list replies reply">', '<div class="related recommended">', '<div class="share social">',
    '<div class="newsletter subscribe signup">', '<div class="breadcrumb breadcrumbs">', '<div class="copyright legal">',
    '<div role="navigation">', '<div role="banner">', '<div role="contentinfo">', '<div role="complementary">',
    '<div class="hidden">', '<div class="login search">', '<div class="disqus discussion">',
)


def labelled_pages(count: int = 500, seed: int = 3) -> list[tuple[str, list[int]]]:
    """Pages composed of the usual parts, with the label of each block."""
    rng = random.Random(seed)

    def block(main: bool) -> str:
        text = " ".join("word" for _ in range(int(2 ** rng.uniform(0, 7 if main else 5))))
        text += rng.choice((".", ".", ".", "") if main else (".", "", ""))
        if rng.random() < (0.1 if main else 0.3):
            text = f'<a href="#">{text}</a>'
        tag = rng.choice(("p", "p", "p", "h1", "h2", "h3", "li", "div", "td", "blockquote", "pre"))
        return f"<{tag}>{text}</{tag}>"

    def part(opening: str, inside: str) -> str:
        return opening + inside + "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", opening)))

    def other() -> tuple[str, int]:
        inside = rng.choice((" ", "<br>")).join(block(False) for _ in range(rng.randint(1, 5)))
        if rng.random() < 0.4:
            inside = re.sub(r"</?(?!a\b)\w+>", "", inside)
        html = part(rng.choice(OTHER_PARTS), inside)
        return html, len(page_blocks(html))

    pages = []
    for _ in range(count):
        html, labels, body = "", [], ""
        for _ in range(rng.randint(0, 4)):
            furniture, n = other()
            html, labels = html + furniture, labels + [0] * n
        for _ in range(rng.randint(1, 10)):
            body += block(True)
            labels.append(1)
            if rng.random() < 0.25:
                furniture, n = other()
                body, labels = body + furniture, labels + [0] * n
        html += part(rng.choice(MAIN_PARTS), body)
        for _ in range(rng.randint(0, 4)):
            furniture, n = other()
            html, labels = html + furniture, labels + [0] * n
        pages.append((f"<html><body>{html}</body></html>", labels))
    return pages


@lru_cache(maxsize=1)
def default_field() -> BlockField:
    return train_field(labelled_pages())


def main_text(html: Column, field: BlockField | None = None) -> Column:
    """Main text of an HTML column, its blocks joined by one space; empty if none. Null counts as empty."""
    field = field or default_field()

    def extract(column: pa.Array) -> pa.Array:
        texts = []
        for value in column:
            blocks = page_blocks(value.as_py() or "")
            texts.append(" ".join(b.text for b, main in zip(blocks, field.label(blocks)) if main))
        return pa.array(texts, type=pa.string())

    return F.arrow_udf(extract, "string")(html)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, source_dir, "pages")
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
