"""Text blocks of HTML pages, each with its place in the page's tree."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr").split())
HIDDEN = frozenset("script style template noscript title head svg iframe object".split())

# Any other tag, or text, ends a head whose end tag was left out.
IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())

# An opening tag on the left ends an open element on the right that was never closed.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}

# Elements that a forgotten end tag inside them cannot leave open.
CONTAINERS = frozenset(("article aside body div footer form header html main nav ol section table td th ul "
                        "blockquote fieldset dialog").split())


@dataclass
class Element:
    tag: str
    name: str
    words: frozenset[str]


@dataclass
class Block:
    text: str
    elements: tuple[Element, ...]
    shape: str

    @property
    def path(self) -> str:
        return ">".join(e.name for e in self.elements)


@dataclass
class Page:
    title: str = ""
    links: list[str] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


class _Reader(HTMLParser):
    """Collects runs of text between block-level tags; inline tags do not break a run."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page, self.open, self.parts, self.shape = Page(), [], [], []
        self.hidden = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            place = tuple(e for e in self.open if e.tag not in INLINE)
            self.page.blocks.append(Block(text, place, ",".join(self.shape)))
        self.parts, self.shape = [], []

    def pop(self, at: int) -> None:
        self.hidden -= sum(e.tag in HIDDEN for e in self.open[at:])
        del self.open[at:]

    def close_head(self) -> None:
        for at, e in enumerate(self.open):
            if e.tag == "head":
                self.pop(at)
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden and (tag == "body" or self.open[-1].tag == "head" and tag not in IN_HEAD):
            self.close_head()
        if tag in INLINE:
            self.shape.append(tag)
            if tag == "br":
                self.parts.append(" ")
        else:
            self.flush()
            ends = CLOSES.get(tag, set()) | {"p"}
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at].tag in ends:
                    self.pop(at)
                    break
                if self.open[at].tag in CONTAINERS:
                    break
        values = {name: value or "" for name, value in attrs} if attrs else {}
        if tag == "a" and values.get("href"):
            self.page.links.append(values["href"])
        if tag not in VOID:
            styles = values.get("class", "").split()
            marks = " ".join([*styles, values.get("id", ""), values.get("role", "")]) if values else ""
            self.open.append(Element(tag, ".".join([tag, *sorted(styles)]),
                                     frozenset(re.findall("[a-z]+", marks.lower())) if marks else frozenset()))
            self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                self.pop(at)
                break
            if tag in INLINE and self.open[at].tag not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.hidden and self.open[-1].tag == "head" and not data.isspace():
            self.close_head()
        if not self.hidden:
            self.parts.append(data)
        elif self.open[-1].tag == "title":
            self.page.title += data


def read_page(html: str | None) -> Page:
    """Blocks, title and links of a page; none for null, empty or text-free pages."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    reader.page.title = " ".join(reader.page.title.split())
    return reader.page
