"""Main text of web pages by a linear-chain conditional random field over the leaf blocks of the DOM.

A leaf block is the text between two block-level tags. Its features are the tags and the class and
id words of its ancestors, its text (length, links, punctuation), and where it lies: beside, below or
outside the page's heading and the element with the most running text. The field is trained on pages
laid out from labelled sections, with many of their names hidden so that it learns the layout, and
decoded with Viterbi, so a block's neighbours count too.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TRAIN_PAGES = 400      # laid-out pages a model is fitted on
MAIN = "\ue000"        # private-use mark in front of main texts of training pages

INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LANDMARKS = frozenset("head nav header footer aside article main form section dialog body".split())
# An opening tag of the key ends an open element of the values.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main menu nav ol p pre section table ul".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    path: tuple[str, ...]      # ancestors, outermost first, each "tag word word"
    place: tuple[int, ...] = ()   # the same elements by their number on the page
    parts: list[str] = field(default_factory=list)
    linked: int = 0            # characters inside links

    @property
    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


def leaf_blocks(html: str) -> list[Block]:
    """Split a page into its non-empty leaf blocks; unclosed and stray tags are tolerated."""
    blocks, stack, links, at, opened = [], [], 0, 0, 0
    block = Block(())

    def flush() -> None:
        nonlocal block
        if block.parts and not "".join(block.parts).isspace():
            blocks.append(block)
        block = Block(tuple(name for _, name, _ in stack), tuple(number for *_, number in stack))

    def add(text: str) -> None:
        if text:
            block.parts.append(text)
            block.linked += len(text) if links else 0

    for token in TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        if token["tag"] is None:
            continue
        tag, closing = token["tag"].lower(), bool(token["end"])
        if tag in INLINE:
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
            continue
        if closing:
            if any(tag == open_tag for open_tag, *_ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            ended = CLOSES.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
            while stack and stack[-1][0] in ended:
                stack.pop()
            words = " ".join(w for m in NAMES.finditer(token["attrs"]) for w in WORD.findall((m[1] or m[2] or m[3] or "").lower()))
            opened += 1
            stack.append((tag, f"{tag} {words}".strip(), opened))
        links = 0
        flush()
    add(html[at:])
    flush()
    return blocks


def path_features(path: tuple[str, ...]) -> list[str]:
    """Ancestor tags, their class and id words, and the two innermost landmarks."""
    names = [p.split(" ") for p in path]
    marks = [n[0] for n in names if n[0] in LANDMARKS][-2:]
    words = {f"word:{w}" for n in names for w in n[1:]}
    return sorted({f"tag:{n[0]}" for n in names} | words) + [
        f"own:{names[-1][0] if names else ''}", "marks:" + ">".join(marks)]


def container(block: Block) -> tuple[int, ...]:
    """The element that holds a block's own one; a heading's ``header`` doesn't count."""
    depth = max(0, len(block.path) - 1)
    while depth and block.path[depth - 1].split(" ")[0] in ("header", "hgroup"):
        depth -= 1
    return block.place[:depth]


def layout_features(blocks: list[Block], texts: list[str]) -> list[list[str]]:
    """Where each block lies from the heading and from the element with the most unlinked text.

    The heading is the first one with text beside it, so that the name of the site doesn't count.
    """
    sizes: dict[tuple[int, ...], int] = {}
    headings: list[tuple[str, tuple[int, ...], str]] = []
    for block, text in zip(blocks, texts, strict=True):
        tag, around = block.path[-1].split(" ")[0] if block.path else "", container(block)
        if tag in ("h1", "h2"):
            headings.append((tag, around, block.path[len(around) - 1].split(" ")[0] if around else ""))
        elif len(text) > 20 and block.linked < len(text) / 2:
            sizes[around] = sizes.get(around, 0) + len(text)
    _, heading, holder = min(headings, key=lambda h: (h[1] not in sizes, h[0]), default=("", None, ""))
    fullest = max(sizes, key=sizes.__getitem__, default=None)

    def side(block: Block, other: tuple[int, ...] | None) -> str:
        if other is None:
            return "none"
        if block.place[:len(other)] != other:
            return "outside"
        return "beside" if len(block.place) <= len(other) + 1 else "below"

    sides = [(side(b, heading), side(b, fullest)) for b in blocks]
    return [[f"heading:{h}", f"fullest:{f}", f"both:{h}:{f}", f"holder:{holder}:{h}"] for h, f in sides]


def text_features(block: Block, text: str) -> list[str]:
    long = "long" if len(text) > 120 else "medium" if len(text) > 30 else "short"
    share = block.linked / max(1, len(text))
    return ["bias", f"length:{long}", f"links:{'most' if share > 0.6 else 'some' if share > 0.1 else 'none'}",
            f"sentence:{text[-1:] in tuple('.!?…')}"]


@dataclass
class PageModel:
    """Log-odds of main text for each feature, and scores of neighbouring labels."""

    weights: dict[str, float]
    turns: np.ndarray
    known: dict[tuple[str, ...], float] = field(default_factory=dict)

    def emission(self, block: Block, text: str, layout: list[str]) -> float:
        if block.path not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            self.known[block.path] = sum(self.weights.get(f, 0.0) for f in path_features(block.path))
        return self.known[block.path] + sum(self.weights.get(f, 0.0) for f in text_features(block, text) + layout)

    def main_text(self, html: str) -> str:
        """Viterbi over the blocks; the texts labelled main, joined by spaces."""
        blocks = leaf_blocks(html)
        texts = [b.text for b in blocks]
        (aa, ab), (ba, bb) = self.turns.tolist()
        other = main = 0.0
        back = []
        for block, text, layout in zip(blocks, texts, layout_features(blocks, texts), strict=True):
            to_other, to_main = (other + aa, main + ba), (other + ab, main + bb)
            back.append((to_other[1] > to_other[0], to_main[1] > to_main[0]))
            other, main = max(to_other), max(to_main) + self.emission(block, text, layout)
        label, kept = main > other, []
        for text, came in zip(reversed(texts), reversed(back), strict=True):
            if label and text:
                kept.append(text)
            label = came[label]
        return " ".join(reversed(kept))


# Sections of the training pages: (opening tags, closing tags). Texts in the first group are main.
MAIN_WRAPS = (
    "<article>", "<main>", "<main><article>", '<div class="content">', '<div id="content"><div class="post">',
    '<div class="entry-content">', '<section class="article-body">', '<div class="page"><article class="story">',
    '<div class="main-text">', '<article class="post"><section>',
)
OTHER_WRAPS = (
    "<nav><ul>", '<ul class="menu">', '<header class="site-header">', "<header>", '<div id="header">', "<footer>",
    '<div class="footer">', "<aside>", '<div class="sidebar">', '<div class="ad">', '<div class="ads banner">',
    '<div class="advert sponsored">', '<div class="promo">', '<div class="cookie-notice">', '<div id="consent">',
    '<div class="notice">', '<div class="alert">', '<form class="search">', '<form id="newsletter">', '<div class="comments">',
    '<section id="comments"><article class="comment">', '<ol class="comment-list">', '<div class="related">',
    '<div class="share social">', '<div class="breadcrumb">', '<div class="popup modal">', '<div class="subscribe">',
)


def labelled_page(rng: random.Random, hidden: float | None = None) -> str:
    """Lay out one training page; its main texts begin with the mark.

    ``hidden`` is the share of class and id names that it lacks, by default none, some or all.
    """
    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choices("aeiourstln", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))
        return text.capitalize() + rng.choice(("", ".", ".", "."))

    def close(opened: str) -> str:
        return "".join(f"</{t}>" for t in reversed(re.findall(r"<(\w+)", opened)))

    def other() -> str:
        wrap, many = rng.choice(OTHER_WRAPS), rng.randint(1, 5)
        item = "li" if re.match("<(nav|ul|ol)", wrap) else rng.choice(("p", "div", "span", "p"))
        link = rng.random() < (0.9 if item == "li" else 0.2)
        texts = (words(1, 4) if link else words(2, 40) for _ in range(many))
        title = f"<h3>{words(1, 3)}</h3>" if rng.random() < 0.2 else ""
        return wrap + title + "".join(f"<{item}><a href=x>{t}</a></{item}>" if link else f"<{item}>{t}</{item}>" for t in texts) + close(wrap)

    site_title = rng.random() < 0.15   # the name of the site is a heading too

    def main() -> str:
        wrap = "" if rng.random() < 0.15 else rng.choice(MAIN_WRAPS)
        top = "h2" if site_title else "h1"
        parts = [f"<{top}>{MAIN}{words(1, 12)}</{top}>"] if rng.random() < 0.9 else [f"<p>{MAIN}{words(20, 60)}</p>"]
        if rng.random() < 0.2:
            parts = [f"<header>{parts[0]}</header>"]
        for _ in range(rng.randint(0, 9)):
            opened = rng.choice(("<p>", "<p>", "<p>", "<p>", "<h2>", "<li>", "<ul><li>", "<blockquote>", "<blockquote><p>", "<td>",
                                 "<table><tr><td>", "<pre>", "<div>"))
            parts.append(f"{opened}{MAIN}{words(1, 60)}{close(opened)}")
            if rng.random() < 0.08:
                parts.append(other())
        return wrap + "".join(parts) + close(wrap)

    before, after = ([other() for _ in range(rng.randint(0, 4))] for _ in range(2))
    if site_title:
        opened = rng.choice(("<header>", '<div id="header">', '<div class="top">'))
        before.insert(0, f"{opened}<h1>{words(1, 4)}</h1>{close(opened)}")
    outer = rng.choice(("", "", '<div class="wrapper">', '<div id="page">'))
    page = "<html><body>" + outer + "".join(before) + main() + "".join(after) + close(outer) + "</body></html>"
    hidden = rng.choice((0.0, 0.3, 1.0)) if hidden is None else hidden
    return re.sub(r' (?:class|id)="[^"]*"', lambda name: "" if rng.random() < hidden else name[0], page)


def fit(pages: list[str], steps: int = 900, rate: float = 0.1, penalty: float = 1e-4) -> PageModel:
    """Fit the field on marked pages by gradient ascent on the conditional likelihood."""
    chains, index = [], {}
    for page in pages:
        chain, blocks = [], leaf_blocks(page)
        plain = [b.text.replace(MAIN, "") for b in blocks]
        for block, text, layout in zip(blocks, plain, layout_features(blocks, plain), strict=True):
            names = path_features(block.path) + text_features(block, text) + layout
            chain.append(([index.setdefault(n, len(index)) for n in names], MAIN in block.text))
        chains.append(chain)
    longest = max(map(len, chains))
    y, there = np.zeros((2, longest, len(chains)), int)
    x = np.zeros((sum(map(len, chains)), len(index)), np.float32)   # one row for each block
    places = [(t, i) for i, chain in enumerate(chains) for t in range(len(chain))]
    for row, (t, i) in enumerate(places):
        features, y[t, i] = chains[i][t]
        x[row, features], there[t, i] = 1, 1
    places = tuple(np.array(places).T)
    pairs = there[1:, :, None, None] * np.eye(2)[y[:-1]][..., None] * np.eye(2)[y[1:]][..., None, :]
    weights, turns = np.zeros(len(index)), np.zeros((2, 2))
    moments = [np.zeros_like(weights), np.zeros_like(turns)]
    for _ in range(steps):
        score = np.zeros((*y.shape, 2))
        score[(*places, 1)] = x @ weights.astype(np.float32)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[t - 1][..., None] + turns, axis=1) + score[t]
            ahead[t] = np.where(there[t][:, None], step, ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(turns + (score[t + 1] + behind[t + 1])[:, None, :], axis=2)
            behind[t] = np.where(there[t + 1][:, None], step, 0)
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        main = np.exp(ahead[..., 1] + behind[..., 1] - total) * there
        both = np.exp(ahead[:-1, :, :, None] + turns + (score[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None])
        slopes = [(y - main)[places].astype(np.float32) @ x / len(chains) - penalty * weights,
                  (pairs - both * there[1:, :, None, None]).sum(axis=(0, 1)) / len(chains) - penalty * turns]
        for value, slope, moment in zip((weights, turns), slopes, moments, strict=True):
            moment += slope ** 2
            value += rate * slope / (np.sqrt(moment) + 1e-8) * 3
    return PageModel({n: float(weights[i]) for n, i in index.items()}, turns)


def train(pages: int = TRAIN_PAGES, seed: int = 5) -> PageModel:
    rng = random.Random(seed)
    return fit([labelled_page(rng) for _ in range(pages)])


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars. A NULL or empty page, or one without main text, gives
    an empty text; repeated rows are all kept; other columns are not read.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                some = batch.slice(part, 256)
                texts = [shared.value.main_text(html or "") for html in some.column("html").to_pylist()]
                yield pa.record_batch([some.column("page_id"), some.column("url"), pa.array(texts, pa.string()),
                                       pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
