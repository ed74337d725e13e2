"""Main text of web pages by tag-path ratios.

Text of the same kind sits under the same tag path, from the root of a page
to the leaf. For each path of a page the amount of text and of punctuation
per block is added up. Ratios are smoothed over neighbouring paths, fused
within the section that holds them, and compared with the best section:
articles have long, punctuated blocks; menus and notices do not. Elements
and class names that usually hold something else (``nav``, ``sidebar``) only
lower the ratio of their section, so a page wrapped in one keeps its article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wordcast.llm.batches import bound_text_batches

#: A section counts as main text from this share of the best section's ratio.
LEAST_SHARE = 0.25
#: One punctuation mark weighs as much as so many characters.
MARK_WEIGHT = 10
#: What is left of a section's ratio for each element around it that usually holds no main text.
DOUBT = 0.01

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<svg(?:\s[^>]*)?/>|<svg(?=[\s>]).*?</svg\s*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_MARK = re.compile(r"[.,;:!?…。，、；：！？]")

#: Elements that run on within a block of text.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a section of a page.
_SECTION = frozenset("article aside body div footer form header main nav section table".split())
#: Elements that are no text of the page.
_CONTROLS = frozenset("button head select".split())
#: Elements that usually hold no main text. A page has none if its best section lies in one of these but a form.
_ASIDE = frozenset("aside dialog footer form menu nav".split())
#: Names, or first parts of names, in class, id or role of elements that usually hold no main text.
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer"
    " header menu modal nav navbar navigation newsletter notice popup promo related respond share sidebar social"
    " sponsor sponsored subscribe toolbar widget".split()
)
#: Open elements that a start tag ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class _Element:
    """An open element. Equal tag paths have equal numbers."""

    name: str
    path: int
    section: int


@dataclass
class _Block:
    path: int
    section: int
    heading: bool
    parts: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return self.parts[0]


@dataclass
class _Ratio:
    """What the blocks of one tag path hold together."""

    blocks: int = 0
    weight: float = 0.0


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "article", "main") or "=" not in attributes:
        return False
    names = " ".join("".join(match) for match in _NAMED.findall(attributes)).lower()
    return any(re.split("[-_]", name, maxsplit=1)[0] in _ASIDE_NAMES for name in names.split())


@dataclass
class _Section:
    """How far a section is trusted to hold main text, and whether it lies in a menu, footer or the like."""

    trust: float = 1.0
    apart: bool = False


def page_blocks(page: str) -> tuple[list[_Block], list[_Section]]:
    """Blocks of text of a page in order, and its sections."""
    paths: dict[tuple[int, str], int] = {}
    opened = [_Element("", 0, 0)]
    count: Counter[str] = Counter()  # open elements by name
    sections = [_Section()]
    blocks = [_Block(0, 0, False)]
    at = 0

    def close(depth: int) -> None:
        for element in opened[depth:]:
            count[element.name] -= 1
        del opened[depth:]

    def new_block() -> None:
        if blocks[-1].parts:
            blocks.append(_Block(0, 0, False))
        block, inner = blocks[-1], opened[-1]
        block.path, block.section, block.heading = inner.path, inner.section, any(count[name] for name in _HEADINGS)

    for tag in _TAG.finditer(page):
        silent = any(count[name] for name in _CONTROLS)
        if tag.start() > at and not silent:
            blocks[-1].parts.append(page[at : tag.start()])
        at = tag.end()
        if not tag[3]:
            continue
        name = tag[3].lower()
        if name == "br":
            if not silent:
                blocks[-1].parts.append(" ")
            continue
        if tag[2]:
            if count[name]:
                depth = len(opened) - 1
                while opened[depth].name != name:
                    depth -= 1
                close(depth)
        elif name not in _VOID:
            if name not in _INLINE:
                ends = _ENDS.get(name, ())
                for depth in range(len(opened) - 1, 0, -1):
                    if opened[depth].name in ends or opened[depth].name == "p":
                        close(depth)
                    elif opened[depth].name not in _INLINE:
                        break
            section, in_article = opened[-1].section, bool(count["article"] or count["main"])
            aside = _is_aside(name, tag[4], in_article)
            if aside or name in _SECTION and not in_article:
                outer = sections[section]
                apart = outer.apart or name in _ASIDE and name != "form"
                sections.append(_Section(outer.trust * (DOUBT if aside else 1), apart))
                section = len(sections) - 1
            path = paths.setdefault((opened[-1].path, name), len(paths) + 1)
            opened.append(_Element(name, path, section))
            count[name] += 1
        if name not in _INLINE:
            new_block()
    blocks[-1].parts.append(page[at:])
    for block in blocks:
        block.parts = [" ".join(html.unescape("".join(block.parts)).split())]
    blocks = [block for block in blocks if block.text]
    for block, following in zip(blocks[-2::-1], blocks[:0:-1]):
        if block.heading and sections[block.section] == sections[following.section]:  # a heading belongs to what it heads
            block.section = following.section
    return blocks, sections


def section_ratios(blocks: list[_Block]) -> dict[int, float]:
    """Fused ratio of each section: the best of its paths, smoothed over their neighbours in it."""
    ratios: dict[int, _Ratio] = {}  # by path alone, so that blocks in sections of their own count together
    for block in blocks:
        ratio = ratios.setdefault(block.path, _Ratio())
        ratio.blocks += 1
        ratio.weight += len(block.text) + MARK_WEIGHT * len(_MARK.findall(block.text))
    order = list(dict.fromkeys((block.section, block.path) for block in blocks))
    raw = [ratios[path].weight / ratios[path].blocks for _, path in order]
    fused: dict[int, float] = {}
    for i, (section, _) in enumerate(order):
        near = [raw[j] for j in (i - 1, i, i + 1) if 0 <= j < len(order) and order[j][0] == section]
        fused[section] = max(fused.get(section, 0.0), sum(near) / len(near))
    return fused


def main_text(page: str) -> str:
    """Main text of one page: its blocks, joined by line feeds."""
    blocks, sections = page_blocks(page)
    ratios = {section: ratio * sections[section].trust for section, ratio in section_ratios(blocks).items()}
    best = max(ratios, key=ratios.get, default=0)
    if sections[best].apart:
        return ""
    return "\n".join(block.text for block in blocks if ratios[block.section] >= LEAST_SHARE * ratios[best])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "") for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"]
        )


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Main text of every page: ``page_id, url, text``, one row for each row.

    The article stays, without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and reader comments. Character references
    are decoded, white space within a block becomes one space, and blocks are
    joined by line feeds in page order. A null or empty page, or one without
    such text, gives an empty text. Ids and urls may be null or repeat; other
    columns are ignored.
    """
    bound_text_batches(pages.sparkSession)
    return pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.col(html_col).cast("string").alias("html"),
    ).mapInArrow(_extract, "page_id long, url string, text string")
