"""Main text of web pages, told apart by a conditional random field over their blocks.

A page is read as a list of leaf blocks: runs of text that no block element interrupts.
Features of a block are the tags and class names around it and the look of its text.  A
linear-chain conditional random field labels the blocks of a page together, so that what
stands beside a block counts too.  It is trained in numpy on labelled pages, which are
composed from the layouts that sites commonly use.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table, slices

#: Elements whose content is never shown as text.
HIDDEN = ("script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select")
#: Elements that flow inside a block; every other element starts a new one.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an element closes when it starts right within it, as far as text is concerned.
CLOSES = {tag: tag for tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option")}

#: What follows a tag's name.  A tag that never ends reaches to the end of the page, so no
#: part of a page is read again and again.
_REST = r"""(?:[^>"']++|"[^"]*"|'[^']*'|["'])*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/]){_REST}(?<=/)>"
    rf"|<(?P<hidden>{'|'.join(HIDDEN)})(?=[\s/>])[^>]*+(?:>.*?(?:</(?P=hidden)\s*>|\Z)|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*+)(?P<rest>{_REST})(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.IGNORECASE)
_TOKEN = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A leaf block: its text, what is around it, its innermost element, and how much is links."""

    text: str
    around: frozenset[str]
    leaf: str
    linked: int


class OpenElements:
    """The elements open at a point of a page, with the number of times each name is around.

    Pages may nest very deeply, so a block does not list its ancestors but only their
    distinct names.
    """

    def __init__(self):
        self.stack: list[tuple[str, tuple[str, ...]]] = []
        self.tags: Counter = Counter()
        self.names: Counter = Counter()
        self.blocks: list[str] = []

    def open(self, tag: str, classes: tuple[str, ...]) -> None:
        self.stack.append((tag, classes))
        self.tags[tag] += 1
        if tag not in INLINE:
            self.names.update((tag, *classes))
            self.blocks.append(tag)

    def close(self, tag: str) -> None:
        """Close the innermost element of this tag and all that is open within it."""
        while self.tags[tag]:
            last, classes = self.stack.pop()
            self.tags[last] -= 1
            if last not in INLINE:
                self.blocks.pop()
                for name in (last, *classes):
                    self.names[name] -= 1
                    if not self.names[name]:
                        del self.names[name]
            if last == tag:
                break


def leaf_blocks(page: str) -> list[Block]:
    """Blocks of a page in order, references decoded and white space reduced to one space."""
    blocks: list[Block] = []
    around = OpenElements()
    parts: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, frozenset(around.names), around.blocks[-1] if around.blocks else "none", linked))
        parts.clear()
        linked = 0

    for match in _MARKUP.finditer(page):
        if match.start() > at:
            parts.append(page[at:match.start()])
            if around.tags["a"]:
                linked += match.start() - at
        at = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
        else:
            flush()
        if match["close"]:
            around.close(tag)
        elif tag not in VOID and not match["rest"].endswith("/"):
            if CLOSES.get(tag) and around.blocks and around.blocks[-1] == CLOSES[tag]:
                around.close(tag)
            names = _NAMES.findall(match["rest"])
            around.open(tag, tuple("." + t for n in names for t in _TOKEN.findall(n.lower())))
    parts.append(page[at:])
    flush()
    return blocks


def block_features(block: Block) -> list[str]:
    """Names of the features that hold for a block."""
    size, text = len(block.text), block.text
    share = min(1.0, block.linked / size)
    return ["any", *block.around, f"leaf:{block.leaf}",
            f"length:{min(6, size.bit_length() // 2)}", f"links:{round(share * 3)}",
            f"ends:{text[-1] in '.!?…»”'}", f"mark:{'©' in text}"]


@dataclass
class BlockModel:
    """Weights of a two-label chain: 0 for surroundings, 1 for main text."""

    index: dict[str, int]
    weights: np.ndarray
    change: np.ndarray

    def scores(self, blocks: list[Block]) -> np.ndarray:
        return np.array([self.weights[[self.index[f] for f in block_features(b) if f in self.index]].sum(axis=0)
                         for b in blocks])

    def label(self, blocks: list[Block]) -> list[int]:
        """The most probable labels of all blocks together, by the Viterbi algorithm."""
        (a, b), (c, d) = self.change.tolist()
        back, left, right = [], 0.0, 0.0
        for zero, one in self.scores(blocks).tolist():
            back.append((int(right + c > left + a), int(right + d > left + b)))
            left, right = zero + max(left + a, right + c), one + max(left + b, right + d)
        state, out = int(right > left), []
        for previous in reversed(back):
            out.append(state)
            state = previous[state]
        return out[::-1]


def _sentences(chance: random.Random, least: int, most: int) -> str:
    words = ["".join(chance.choices("abcdefghilmnoprstuvé", k=chance.randrange(2, 10))) for _ in range(chance.randrange(least, most))]
    # Articles can be lists, tables or shouting, so form alone must not decide.
    join, ending = chance.choice([(" ", "."), (" ", "."), (" ", ""), (" | ", ""), ("*** ", "#"), ("! ", "!!")])
    return join.join(words).capitalize() + ending


def labelled_page(chance: random.Random) -> tuple[str, list[int]]:
    """A page in one of the common layouts, with the label of each of its blocks."""
    markup: list[str] = []
    labels: list[int] = []

    def add(before: str, texts: list[str], after: str, label: int, item: str = "p") -> None:
        markup.append(before + "".join(f"<{item}>{t}</{item.split()[0]}>" for t in texts) + after)
        labels.extend([label] * len(texts))

    def links(least: int, most: int) -> list[str]:
        return [f'<a href="/x">{_sentences(chance, 1, 4)}</a>' for _ in range(chance.randrange(least, most))]

    def some(most: int, least: int = 1, longest: int = 40) -> list[str]:
        return [_sentences(chance, least, longest) for _ in range(chance.randrange(1, most))]

    extras = [
        lambda: add("<header>", some(3, 1, 8), "</header>", 0, "div"),
        lambda: add("<nav><ul>", links(2, 8), "</ul></nav>", 0, "li"),
        lambda: add('<div class="menu"><ul>', links(2, 8), "</ul></div>", 0, "li"),
        lambda: add(f'<div class="{chance.choice(["ad", "ads", "advert", "banner", "sponsored", "promo"])}">', some(3), "</div>", 0),
        lambda: add(f'<div class="{chance.choice(["cookie notice", "notice", "consent", "popup", "newsletter"])}">', some(3), "</div>", 0),
        lambda: add("<aside>", some(4), "</aside>", 0),
        lambda: add('<div id="sidebar">', some(4) + links(1, 4), "</div>", 0),
        lambda: add('<form action="/s">', some(3, 1, 12), "</form>", 0, "div"),
        lambda: add(f'<section class="{chance.choice(["related", "more links", "share", "sidebar"])}"><ul>', links(2, 6), "</ul></section>", 0, "li"),
    ]
    # What articles hold besides paragraphs; their form alone looks much like surroundings.
    insides = [
        lambda: add("<ul>", some(5, 1, 20), "</ul>", 1, "li"),
        lambda: add("<ol>", links(1, 6), "</ol>", 1, "li"),
        lambda: add("<ul>", links(1, 6), "</ul>", 1, "li"),
        lambda: add("<blockquote>", some(2), "</blockquote>", 1),
        lambda: add("<table><tr>", some(4, 1, 3), "</tr>", 1, "th") or add("<tr>", some(6, 1, 3), "</tr></table>", 1, "td"),
        lambda: add("<figure>", some(2, 1, 12), "</figure>", 1, "figcaption"),
        lambda: add(f'<div class="{chance.choice(["caption", "figure", "summary", "lead"])}">', some(2, 1, 12), "</div>", 1, chance.choice(["p", "div"])),
        lambda: add("<dl>", some(3, 1, 12), "</dl>", 1, chance.choice(["dt", "dd"])),
        lambda: add("", some(2, 1, 12), "", 1, chance.choice(["pre", "address", "div", "h3", "h4"])),
    ]
    comments = [
        lambda: add(f'<section class="{chance.choice(["comments", "comment list", "replies", "discussion"])}">', some(6), "</section>", 0),
        lambda: add('<div id="comments"><ol>', some(6), "</ol></div>", 0, "li"),
    ]
    for extra in chance.sample(extras, chance.randrange(0, 5)):
        extra()
    opened, closed = chance.choice([("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"),
                                    ('<div class="content">', "</div>"), ('<div class="post body">', "</div>"),
                                    ('<div id="article">', "</div>")])
    add(opened, [_sentences(chance, 1, 12)], "", 1, f"h{chance.randrange(1, 3)}")
    for _ in range(chance.randrange(1, 4)):
        part = chance.choice(["", "", "section", 'section class="part"', 'div class="text"'])
        markup.append(f"<{part}>" if part else "")
        if part and chance.random() < 0.6:
            add("", [_sentences(chance, 1, 8)], "", 1, "h2")
        add("", some(8, 1, 90), "", 1)
        for inside in chance.sample(insides, chance.choice([0, 0, 1, 2])):
            inside()
        markup.append(f"</{part.split()[0]}>" if part else "")
        if chance.random() < 0.35:
            chance.choice(extras[1:])()
    if chance.random() < 0.3:
        chance.choice(comments)()
    markup.append(closed)
    for extra in chance.sample(extras + comments, chance.randrange(0, 4)):
        extra()
    if chance.random() < 0.8:
        add(chance.choice(["<footer>", '<div class="footer">']), ["© " + _sentences(chance, 1, 15)], "", 0, "span")
        markup.append(chance.choice(["</footer>", "</div>"]) if chance.random() < 0.9 else "")
    return "<html><body>" + "".join(markup) + "</body></html>", labels


@lru_cache(maxsize=1)
def train_block_model(pages: int = 500, epochs: int = 6, seed: int = 4) -> BlockModel:
    """Fit the chain to labelled pages by stochastic gradient steps on its likelihood."""
    chance = random.Random(seed)
    samples = []
    for _ in range(pages):
        page, labels = labelled_page(chance)
        samples.append(([block_features(b) for b in leaf_blocks(page)], np.array(labels)))
    index = {f: i for i, f in enumerate(sorted({f for rows, _ in samples for row in rows for f in row}))}
    model = BlockModel(index, np.zeros((len(index), 2)), np.zeros((2, 2)))
    coded = [([np.array([index[f] for f in row]) for row in rows], labels) for rows, labels in samples]
    for epoch in range(epochs):
        chance.shuffle(coded)
        rate = 0.3 / (1 + epoch)
        for rows, labels in coded:
            score = np.array([model.weights[row].sum(axis=0) for row in rows])
            single, double = _marginals(score, model.change)
            error = np.eye(2)[labels] - single
            for row, step in zip(rows, error, strict=True):
                model.weights[row] += rate * step
            seen = np.zeros((2, 2))
            np.add.at(seen, (labels[:-1], labels[1:]), 1)
            model.change += rate * 0.1 * (seen - double)
        model.weights *= 0.999
    return model


def _marginals(score: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label, and expected number of each change, by forward and backward sums."""
    count, step = len(score), np.exp(change)
    local = np.exp(score - score.max(axis=1, keepdims=True))
    forward, backward = np.empty((count, 2)), np.ones((count, 2))
    forward[0] = local[0] / local[0].sum()
    for k in range(1, count):
        forward[k] = forward[k - 1] @ step * local[k]
        forward[k] /= forward[k].sum()
    for k in range(count - 2, -1, -1):
        backward[k] = step @ (local[k + 1] * backward[k + 1])
        backward[k] /= backward[k].sum()
    single = forward * backward
    double = np.zeros((2, 2))
    for k in range(count - 1):
        pair = forward[k][:, None] * step * (local[k + 1] * backward[k + 1])[None]
        double += pair / pair.sum()
    return single / single.sum(axis=1, keepdims=True), double


def main_text(page: str, model: BlockModel) -> str:
    """The blocks of a page labelled as main text, joined by an empty line."""
    blocks = leaf_blocks(page)
    if not blocks:
        return ""
    return "\n\n".join(b.text for b, label in zip(blocks, model.label(blocks), strict=True) if label)


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of every page, and ``n_chars``, its length in code points.

    A null or empty page, and one without main text, gives an empty text.  ``keep`` names
    the other columns to return, by default all; columns called like the new ones are
    replaced.
    """
    added = ["text", "n_chars"]
    kept = [c for c in (pages.columns if keep is None else keep) if c not in added]
    schema = pages.select(*kept).schema.add("text", "string").add("n_chars", "long")

    model = train_block_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "__html"):
                texts = [main_text(page or "", model) for page in part.column("__html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                    names=[*kept, *added])

    return pages.select(*kept, F.col(html_col).alias("__html")).mapInArrow(run, schema)


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, source_dir, "pages"), keep=["page_id", "url"])
