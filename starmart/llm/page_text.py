"""Extracts the main text of web pages by classifying their blocks in two passes.

The first pass decides what it can from a block alone: much link text means a menu, a
long block with many stop words is prose, and elements that serve as menus, forms,
adverts and the like say so by their tag or their names. The second pass gives every
block that is left, mostly short ones, the label of its nearest decided neighbour.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from in is it not of on or that the this to was with
als auch auf das dem den der des die ein eine für im ist mit nicht sich und von zu
au aux avec ce dans du elle en est et la le les ne par pas pour qui que sur un une
al como con de del el es las lo los más no para por se su una y
""".split())

LONG_CHARS = 100
STOP_WORD_SHARE = 0.15
LINK_SHARE = 0.5

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that start and end a block.
BLOCKS = HEADINGS | frozenset("""
address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer
form header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open one of the same kind.
SELF_ENDING = frozenset("a dd dt li option p td th tr".split())
#: Elements that never hold main text.
SIDE_TAGS = frozenset("""
aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title
""".split())
#: Words in the class, id or role of elements that never hold main text.
SIDE_NAMES = frozenset("""
ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disclaimer disqus footer form gdpr login menu modal nav navbar navigation
newsletter notice notices notification pagination popup promo promotion related replies respond search share
sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())
#: Such words describe the page, not the element, after one of these: "has-sidebar".
ABOUT_OTHERS = frozenset("has is no with without".split())

#: Comments, elements whose content isn't markup, tags, declarations. What is never closed lasts to the end of
#: the page, and nothing is read twice, so that broken pages take no longer than others.
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+(?:>|\Z)"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})
    |[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]++)))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORDS = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """A stretch of text between the borders of block elements."""

    side: bool
    article: int
    heading: bool
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


def _is_side(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in SIDE_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main"):
        return False
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key in ("hidden", "inert") or (key == "aria-hidden" and value == "true"):
            return True
        if key in ("class", "id", "role"):
            for name in value.split():
                parts = [part.lower() for part in _NAME_PARTS.findall(name)]
                if parts and parts[0] not in ABOUT_OTHERS and not SIDE_NAMES.isdisjoint(parts):
                    return True
    return False


class _Page:
    """Deals the text of a page into blocks, element by element."""

    def __init__(self, source: str) -> None:
        self.blocks: list[Block] = []
        self.articles = 0
        # Open elements: tag, tag of the side element around, number of the article around (0: none).
        self.open: list[tuple[str, str, int]] = [("", "", 0)]
        self.counts: Counter[str] = Counter()
        self.begin("")
        at = 0
        for markup in _MARKUP.finditer(source):
            self.add(source[at : markup.start()])
            at = markup.end()
            _, end, tag, attributes = markup.groups()
            if end:
                self.close(tag.lower())
            elif tag:
                self.start(tag.lower(), attributes)
        self.add(source[at:])

    def begin(self, tag: str) -> None:
        _, side, article = self.open[-1]
        self.blocks.append(Block(side > "", article, tag in HEADINGS))

    def add(self, text: str) -> None:
        if text:
            text = html.unescape(text)
            self.blocks[-1].pieces.append(text)
            if self.counts["a"]:
                self.blocks[-1].link_chars += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.blocks[-1].pieces.append(" ")
            return
        if tag in SELF_ENDING and self.open[-1][0] == tag:
            self.close(tag)
        elif tag in BLOCKS:
            self.close("p")
        _, outer_side, article = self.open[-1]
        side = outer_side or (tag if _is_side(tag, attributes, article > 0) else "")
        if tag in ("article", "main") and not article and (not side or side == "form"):
            # Some sites wrap whole pages in a form, the article included.
            self.articles += 1
            side, article = "", self.articles
        self.open.append((tag, side, article))
        self.counts[tag] += 1
        if tag in BLOCKS or side != outer_side:
            self.begin(tag)

    def close(self, tag: str) -> None:
        if not self.counts[tag]:
            return
        _, side, _ = self.open[-1]
        name = ""
        while name != tag:
            name, _, _ = self.open.pop()
            self.counts[name] -= 1
        if tag in BLOCKS or side != self.open[-1][1]:
            self.begin("")


def blocks_of(source: str) -> list[Block]:
    """The blocks of a page that have text, white space collapsed."""
    blocks = _Page(source).blocks
    for block in blocks:
        block.text = " ".join("".join(block.pieces).split())
    return [block for block in blocks if block.text]


def _first_pass(blocks: list[Block]) -> list[bool | None]:
    """True for main text, false for anything else, none where a block alone doesn't tell."""
    labels: list[bool | None] = []
    long = []
    for i, block in enumerate(blocks):
        if block.side or block.link_chars > LINK_SHARE * len(block.text):
            labels.append(False)
            continue
        labels.append(None)
        if len(block.text) >= LONG_CHARS:
            long.append(i)
            words = _WORDS.findall(block.text.lower())
            if sum(word in STOP_WORDS for word in words) >= STOP_WORD_SHARE * max(len(words), 1):
                labels[i] = True
    # A page without prose in a known language is judged by length alone.
    if not any(labels):
        for i in long:
            labels[i] = True
    return labels


def _second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Labels for all blocks, undecided ones from their nearest decided neighbour.

    A heading goes with what follows it. Within an article element only blocks of that
    article count as neighbours, and side elements in it don't; where none is decided, its
    blocks are main text. Of two neighbours at the same distance, main text wins.
    """
    def nearest(order: range) -> list[tuple[float, bool | None]]:
        last: dict[int, tuple[int, bool]] = {}
        found: list[tuple[float, bool | None]] = [(float("inf"), None)] * len(blocks)
        for i in order:
            article = blocks[i].article
            if article in last:
                at, label = last[article]
                found[i] = (abs(i - at), label)
            if labels[i] is not None and not (article and blocks[i].side):
                last[article] = (i, labels[i])
        return found

    before, after = nearest(range(len(blocks))), nearest(range(len(blocks) - 1, -1, -1))
    decided = []
    for block, label, earlier, later in zip(blocks, labels, before, after):
        if label is None:
            if block.heading and later[1] is not None:
                label = later[1]
            elif earlier[1] is None and later[1] is None:
                label = True
            else:
                label = min(earlier, later, key=lambda found: (found[0], not found[1]))[1]
        decided.append(label)
    return decided


def main_text(source: str | None) -> str:
    """The main text of one page; empty if it has none."""
    blocks = blocks_of(source or "")
    kept = _second_pass(blocks, _first_pass(blocks))
    # A page with an article has its main text there.
    if any(keep and block.article for keep, block in zip(kept, blocks)):
        kept = [keep and block.article > 0 for keep, block in zip(kept, blocks)]
    return " ".join(block.text for keep, block in zip(kept, blocks) if keep)


@F.pandas_udf(T.StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Main text of every page: ``row`` (a struct of all input columns) and ``text``.

    Blocks are joined by one space in the order of the page, with character references
    decoded and white space collapsed. Null and empty pages, and pages without main text,
    give an empty text. Repeated rows are treated alike, and an empty table gives an empty
    result. Pages of any length are read whole, in time proportional to it.
    """
    return pages.select(F.struct("*").alias("row"), _main_texts(F.col(html_col)).alias("text"))
