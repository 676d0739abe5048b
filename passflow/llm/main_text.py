"""The main text of web pages, by the distribution of text over line blocks.

Markup is stripped into lines, one for each block of the page. The text
lengths of a few lines in a row are summed, links not counted. Where these sums
surge above the page's own level, main text begins; where they dive below it,
it ends. Lines in page furniture (menus, footers, adverts, comments and the
like) are left out first, so an article that they interrupt stays whole.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from passflow.llm.shared import bound_batches

#: Elements whose content isn't text for readers.
SILENT = {"script", "style", "noscript", "template", "iframe", "object", "svg", "math", "canvas", "audio", "video", "head", "title"}
#: Elements around an article rather than in it.
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "fieldset", "label", "textarea"}
#: Words in class, id or role that mark such elements.
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement advertisements advertising banner banners sponsor sponsored promo promos promotion promotions "
    "nav navs navbar navigation menu menus breadcrumb breadcrumbs header headers masthead footer footers sidebar sidebars aside "
    "complementary contentinfo search comment comments commentlist respond replies discussion disqus cookie cookies consent gdpr notice "
    "notices notification alert alerts popup popups modal overlay newsletter subscribe subscription signup login paywall share sharing "
    "social related recommended recommendations widget widgets toolbar pagination pager hidden".split()
)
#: Words that may stand beside them in a name; others make it the name of something else, such as "related-work".
PLAIN_WORDS = set(
    "area articles bar block bottom box buttons center column container content group icons inner item items left link links list main "
    "mobile outer page panel placeholder posts primary right row secondary section site slot stories thread top unit wrap wrapper".split()
)
#: Elements that stand on lines of their own.
BLOCKS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold an article as a whole.
CONTENT = {"article", "main"}

ATTRIBUTES = r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+"
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|title)\b" + ATTRIBUTES + r">.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)(" + ATTRIBUTES + r")>|<[!?][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
SPACE = re.compile(r"\s+")
#: What sentences end with.
ENDS = ".!?:\u2026\"'\u201d"


def _is_furniture(tag: str, attributes: str) -> bool:
    if tag in FURNITURE or tag in SILENT:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    if HIDDEN.search(attributes):
        return True
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
    for name in names.split():
        words = {word.rstrip("0123456789") for word in re.split("[-_]+", name)} - {""}
        if words & FURNITURE_WORDS and words <= FURNITURE_WORDS | PLAIN_WORDS:
            return True
    return False


@dataclass
class Line:
    """A line's text, the content element it stands in (0: none, -1: page furniture), its length without links, and whether it is a heading."""

    text: str
    place: int
    own: int
    heading: bool


class OpenTags:
    """The elements open at a point of the page, each with the place around it."""

    def __init__(self):
        self.tags: list[tuple[str, int]] = []
        self.at: dict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = []

    def open(self, tag: str, place: int) -> None:
        self.at[tag].append(len(self.tags))
        if tag in BLOCKS:
            self.blocks.append(len(self.tags))
        self.tags.append((tag, place))

    def close(self, tag: str, place: int) -> int:
        """End the last such element and what was left open inside; the place outside it.

        A stray end closes nothing, nor does that of an inline element around an open block.
        """
        if not self.at[tag] or tag not in BLOCKS and self.blocks and self.blocks[-1] > self.at[tag][-1]:
            return place
        start = self.at[tag][-1]
        while len(self.tags) > start:
            tag, place = self.tags.pop()
            self.at[tag].pop()
            if tag in BLOCKS:
                self.blocks.pop()
        return place


def page_lines(page: str) -> list[Line]:
    """The page's text line by line."""
    lines: list[Line] = []
    parts: list[str] = []
    tags = OpenTags()
    place, contents, at, linked = 0, 0, 0, 0

    def end_line() -> None:
        nonlocal linked
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            heading = any(tags.at[f"h{i}"] for i in range(1, 7))
            lines.append(Line(text, place, max(0, len(text) - linked), heading))
        parts.clear()
        linked = 0

    # Nothing after the last ">" can be a tag.
    for m in TAG.finditer(page, 0, page.rfind(">") + 1):
        parts.append(page[at : m.start()])
        if tags.at["a"]:
            linked += m.start() - at
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS or tag in SILENT or tag in FURNITURE:
            end_line()
        if tag in VOID:
            continue
        if m[2]:
            place = tags.close(tag, place)
        elif tag in BLOCKS or tag in SILENT or tag in FURNITURE or tag == "a" or m[4]:
            if tag == "p" and tags.tags and tags.tags[-1][0] == "p":  # a paragraph ends the one before
                place = tags.close("p", place)
            tags.open(tag, place)
            if place >= 0 and _is_furniture(tag, m[4]):
                if tag != "header" or place == 0:  # the heading of an article is part of it
                    end_line()
                    place = -1
            elif place == 0 and tag in CONTENT:
                contents += 1
                place = contents
    parts.append(page[at:])
    end_line()
    return lines


def main_text(page: str, width: int = 3, level: float = 0.05) -> str:
    """The text from the first surge to the last dive, as one line.

    Text surges where the next ``width`` lines hold more than the page's level,
    a share of its fullest such block, and dives where they no longer do. If
    the page marks its articles, only lines inside them carry weight, however
    short, and only they are kept. Otherwise links carry none, and the short
    lines at either end stay if they are headings or end like a sentence.
    """
    lines = [line for line in page_lines(page) if line.place >= 0]
    marked = any(line.place > 0 for line in lines)
    weights = [(len(line.text) if line.place > 0 else 0) if marked else line.own for line in lines]
    blocks = [sum(weights[i : i + width]) for i in range(len(lines))]
    least = 0 if marked else level * max(blocks, default=0)
    high = [i for i, block in enumerate(blocks) if block > least]
    if not high:  # nothing but links
        return " ".join(line.text for line in lines)
    first, end = high[0], min(len(lines), high[-1] + width)

    def belongs(i: int) -> bool:
        return weights[i] > least or not marked and (lines[i].heading or weights[i] > 0 and lines[i].text[-1] in ENDS)

    while first < end and not belongs(first):
        first += 1
    while end > first and not belongs(end - 1):
        end -= 1
    return " ".join(line.text for line in lines[first:end] if line.place > 0 or not marked)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of each page's main text.

    Character references are decoded, white space is one space, and blocks are
    joined by one. A null or empty page, or one without text, has an empty
    text. Repeated rows give equal results, an empty table none.
    """
    bound_batches(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py() or "") for p in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    narrow = pages.selectExpr("cast(page_id as long) as page_id", "url", "html")
    return narrow.mapInArrow(run, "page_id long, url string, text string, n_chars long")
