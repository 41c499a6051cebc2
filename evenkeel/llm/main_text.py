"""The main text of web pages by tag-path ratios.

Every piece of text hangs at the end of a path of tags.  Texts on one path
are laid out alike, so a page is judged path by path: how much text and
punctuation a path carries per piece, smoothed with the neighbouring pieces
and fused into one ratio.  Paths below a threshold are furniture.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that run inside a line of text; all others end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rt rp "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Tags whose contents are never part of the main text.
_FURNITURE = frozenset(
    "head script style noscript template nav footer aside button select textarea input option "
    "iframe object svg canvas audio video dialog menu".split()
)
#: Words in a class, id or role that mark furniture.
_FURNITURE_NAMES = frozenset(
    "ad ads adv advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav "
    "navbar navigation newsletter notice pagination pager popup promo promoted related replies reply "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Names that mark an advert, be it longer than the article or inside a line of text.
_ADVERT_NAMES = frozenset("ad ads adv advert advertisement advertising promo promoted sponsor sponsored".split())
#: Words that say where or how large a part is, not what it holds.
_LAYOUT_NAMES = frozenset(
    "area bar block bottom box button buttons container content form inner items left links list main "
    "outer page panel posts right section signup site slot top unit wrap wrapper".split()
)
#: Starts of names that mark a discussion, which may well be longer than the article.
_DISCUSSION = re.compile(r"(?:^|\s)(?:comments?|disqus|repl(?:y|ies))(?![a-z])")
_CONTENT = frozenset(("article", "main"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PAGE = frozenset(("", "html", "body"))
_PUNCTUATION = re.compile(r"[.,;:!?。，、！？؟،।]")
#: How much more a path counts that runs through a marked article.
_MARKED_WEIGHT = 4.0


@dataclass(slots=True)
class _Element:
    """An element of a page; ``parent`` is its parent's place in the list of all elements."""

    tag: str
    parent: int
    path: int
    #: Never part of the main text, like all that the element holds.
    out: bool = False
    #: Looks like furniture, but by name only.
    named: bool = False
    #: The outermost ``article`` or ``main`` around or at this element, 0 if there is none.
    article: int = 0


class _Block(NamedTuple):
    """A piece of text, the innermost element that holds it, and how much of it is linked."""

    element: int
    text: str
    linked: int


def _names(attrs: dict[str, str]) -> str:
    return " ".join(attrs.get(k, "") for k in ("class", "id", "role")).lower()


def _says_furniture(names: str) -> bool:
    """Whether one of several names speaks of furniture with at least half of its telling words."""
    for name in names.split():
        words = [w for w in re.split(r"[^a-z]+", name) if w and w not in _LAYOUT_NAMES]
        if words and 2 * sum(w in _FURNITURE_NAMES for w in words) >= len(words):
            return True
    return False


class _Blocks(HTMLParser):
    """Collects a page's blocks of text with the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", 0, 0)]
        self.paths: dict[tuple[int, str], int] = {}
        self.open = [0]
        self.blocks: list[_Block] = []
        self.pieces: list[str] = []
        self.muted: list[str] = []
        self.linked = 0
        self.links = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text and not self.elements[self.open[-1]].out:
            self.blocks.append(_Block(self.open[-1], text, self.linked))
        self.pieces, self.linked, self.muted = [], 0, []

    def _element(self, tag: str, attrs: dict[str, str]) -> _Element:
        """A new element under the innermost open one."""
        parent = self.open[-1]
        around = self.elements[parent]
        label = f"{tag}.{attrs['class']}" if attrs.get("class") else tag
        path = self.paths.setdefault((around.path, label), len(self.paths) + 1)
        new = _Element(tag, parent, path, out=around.out, article=around.article)
        if tag in _PAGE:
            return new
        # The id of a heading repeats its words.
        names = _names(attrs if tag not in _HEADINGS else attrs | {"id": ""})
        new.out |= tag in _FURNITURE or tag == "header" and not around.article
        new.out |= "hidden" in attrs or bool(_DISCUSSION.search(names)) or not _ADVERT_NAMES.isdisjoint(names.split())
        new.named = tag == "form" or _says_furniture(names)
        if tag in _CONTENT and not new.article and not new.out and not new.named:
            new.article = len(self.elements)
        return new

    def _leave_furniture(self) -> None:
        """An unclosed menu or advert ends where the article begins."""
        first = next((k for k, i in enumerate(self.open) if self.elements[i].out or self.elements[i].named), None)
        if first is not None:
            del self.open[first:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        given = {k: v or "" for k, v in attrs}
        if tag in _INLINE:
            advert = "hidden" in given or not _ADVERT_NAMES.isdisjoint(given.get("class", "").lower().split())
            if tag not in _VOID and (self.muted or advert):
                self.muted.append(tag)
            self.links += tag == "a"
            self.pieces.append(" " if tag == "br" else "")
            return
        self._end_block()
        self.links = 0
        if tag in _VOID:
            return
        if tag == "body" or tag in _CONTENT and not self.elements[self.open[-1]].article and not _says_furniture(_names(given)):
            self._leave_furniture()
        elif tag in ("p", "li") and self.elements[self.open[-1]].tag == tag:
            self.open.pop()
        self.elements.append(self._element(tag, given))
        self.open.append(len(self.elements) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE:
            self.links = max(0, self.links - (tag == "a"))
            if self.muted and self.muted[-1] == tag:
                self.muted.pop()
            return
        if any(self.elements[i].tag == tag for i in self.open):
            self._end_block()
            self.links = 0
            while self.elements[self.open.pop()].tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.muted:
            return
        self.pieces.append(data)
        self.linked += len(data.strip()) if self.links else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    def within(self, chosen: set[int]) -> list[bool]:
        """Per element, whether it is one of ``chosen`` or lies in one."""
        inside = [False] * len(self.elements)
        for i, element in enumerate(self.elements):
            inside[i] = i in chosen or i > 0 and inside[element.parent]
        return inside

    def content(self) -> list[_Block]:
        """The blocks outside furniture.

        A form, or a container with a name of furniture, is a mere wrapper if
        it holds most of the unlinked text of the article or page around it.
        """
        marked = any(self.elements[b.element].article for b in self.blocks)
        held = [0] * len(self.elements)
        for element, text, linked in self.blocks:
            if self.elements[element].article or not marked:
                held[element] += max(0, len(text) - linked)
        for i in range(len(held) - 1, 0, -1):
            held[self.elements[i].parent] += held[i]
        furniture = {i for i, e in enumerate(self.elements) if e.named and 2 * held[i] <= held[e.article]}
        left_out = self.within(furniture)
        return [block for block in self.blocks if not left_out[block.element]]


def _path_ratios(blocks: list[_Block], elements: list[_Element]) -> dict[int, float]:
    """Per path: text and punctuation per block, smoothed over neighbours, less what is linked.

    In a marked article links are sources rather than menus, so linked text counts there.
    """
    marked = np.array([elements[b.element].article > 0 for b in blocks])
    size = np.array([len(b.text) if m else max(0, len(b.text) - 2 * b.linked) for b, m in zip(blocks, marked, strict=True)], float)
    stops = np.array([len(_PUNCTUATION.findall(b.text)) for b in blocks], float)
    kernel = np.array([0.25, 0.5, 0.25])
    smoothed = np.convolve(size, kernel)[1:-1] * (1 + np.convolve(stops, kernel)[1:-1])
    # Fused with the block's own text, so that a short line next to the article gains little.
    fused = (smoothed * size * (1 + stops)) ** 0.25
    fused *= np.where(marked, _MARKED_WEIGHT, 1.0)
    held: dict[int, list[float]] = {}
    for block, value, own in zip(blocks, fused.tolist(), size.tolist(), strict=True):
        held.setdefault(elements[block.element].path, []).append(value if own else 0.0)
    return {path: sum(values) / len(values) for path, values in held.items()}


def page_text(html: str, share: float = 0.4) -> str:
    """The main text of a page: its content blocks in order, joined by spaces.

    Menus, forms, notices, adverts and comments are left out by tag or name.
    Of the other blocks those are content whose path has a ratio of at least
    ``share`` of the best path's.  They also bring in what belongs to them:
    the whole article where the page marks one, else headings and unlinked
    blocks in the same container.
    """
    page = _Blocks()
    page.feed(html)
    page.close()
    blocks, elements = page.content(), page.elements
    if not blocks:
        return ""
    ratios = _path_ratios(blocks, elements)
    best = max(ratios, key=ratios.__getitem__)
    paths = {path for path, ratio in ratios.items() if ratio > 0 and ratio >= share * ratios[best]}
    chosen = [b for b in blocks if elements[b.element].path in paths]
    articles = {elements[b.element].article for b in chosen} - {0}
    if any(elements[b.element].article for b in chosen if elements[b.element].path == best):
        return " ".join(b.text for b in blocks if elements[b.element].article in articles)
    around = {elements[b.element].parent for b in chosen}
    near = page.within({i for i in around if elements[i].tag not in _PAGE})

    def belongs(block: _Block) -> bool:
        element = elements[block.element]
        if element.path in paths:
            return True
        if element.tag in _HEADINGS:
            return near[block.element] or element.parent in around
        return near[block.element] and 2 * block.linked < len(block.text)

    return " ".join(b.text for b in blocks if belongs(b))


def main_text(html: Column) -> Column:
    """The main text of a column of whole pages; empty for null or text-free pages."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([page_text(p.as_py() or "") for p in pages], pa.string())

    return extract(html)
