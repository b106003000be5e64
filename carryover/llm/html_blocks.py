"""Blocks of text in a web page, with the tags they stand under."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

#: Elements that stand inside a line of text; every other element starts a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text a reader never sees as text of the page.
HIDDEN = set("button datalist head iframe noscript object option script select style svg template textarea title".split())
#: Elements that end when another of the same kind starts beside them.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: What may stand in the head of a page; any other element ends it, as its end tag may be left out.
IN_HEAD = set("base link meta noscript object script style template title".split())
#: Elements nested deeper than this become siblings, as in browsers.
DEEPEST = 512
NAME = re.compile(r"[a-z]+")


@dataclass(slots=True)
class Block:
    """One leaf of the page: its text, the letters of it inside links, and the different names on the path to it."""

    text: str
    linked: int
    path: tuple[str, ...]


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        #: Open elements, each with all names down to it; those that add no name share their parent's.
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.hidden = self.links = self.linked = 0
        self.parts: list[str] = []

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(text, self.linked, self.open[-1][1] if self.open else ()))
            self.parts.clear()
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in IN_HEAD and self.open and self.open[-1][0] == "head":
            self.close_last()
        if tag in VOID:
            if tag not in INLINE:
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            # An unclosed paragraph, with any inline element left open in it, ends where a block starts.
            while self.open and (self.open[-1][0] in INLINE or self.open[-1][0] == "p" or self.open[-1][0] in SIBLINGS.get(tag, ())):
                self.close_last()
        if len(self.open) == DEEPEST:
            self.close_last()
        path = self.open[-1][1] if self.open else ()
        if tag not in INLINE:
            names = [tag]
            for key, value in attrs:
                if key in ("class", "id", "role") and value:
                    names += [f".{n}" for n in NAME.findall(value.lower())]
            new = dict.fromkeys(n for n in names if n not in path)
            path = (*path, *new) if new else path
        self.open.append((tag, path))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # Only drawings can be closed by their own start tag; browsers read "<div/>" as "<div>".
        if tag == "svg":
            self.close_last()

    def close_last(self) -> None:
        tag, _ = self.open.pop()
        self.hidden -= tag in HIDDEN
        self.links -= tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if any(tag == t for t, _ in self.open):
            while self.open[-1][0] != tag:
                self.close_last()
            self.close_last()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def read_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, with references decoded and white space made single.

    Broken markup is read as far as it goes: unclosed elements end with
    their parent, end tags without a start are ignored.
    """
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks
