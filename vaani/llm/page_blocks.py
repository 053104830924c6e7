"""HTML pages as sequences of text blocks, each with the path of tags that leads to it."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import Iterator, NamedTuple

# A comment, a tag (quotes only count behind '='), or another declaration; each may be cut off by the page's end.
MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)
                         |(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)
                          (?P<attributes>(?:=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|[^>])*+)(?:>|\Z)
                         |[!?/][^>]*(?:>|\Z))""", re.DOTALL | re.VERBOSE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is never text of the page.
HIDDEN = set("script style noscript template iframe object svg math select textarea".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
             "small span strike strong sub sup time tt u var wbr".split())
# A new element of these ends an open one of the same set, up to the list or table that holds it.
SIBLINGS = {tag: group for group in ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for tag in group}
HOLDERS = set("ul ol dl table tbody thead".split())


class Block(NamedTuple):
    path: tuple  # (path of the parent or None, names of the element)
    text: str
    linked: float  # share of the text inside links


def element_names(tag: str, attributes: str) -> tuple[str, ...]:
    """An element's tag and the words of its class, id and role."""
    named = " ".join("".join(found) for found in NAMES.findall(attributes)).lower()
    return f"<{tag}>", *WORD.findall(named)


def text_blocks(page: str | None) -> Iterator[Block]:
    """The text of a page, cut where its block elements begin and end.

    Character references are decoded and white space becomes single spaces;
    blocks without text are left out. Unclosed, misplaced and cut-off tags are
    read as browsers do, in time proportional to the page's length.
    """
    page = page or ""
    root: tuple = (None, ())
    stack, is_open = [("", root)], Counter()  # (tag, path) of the open elements
    paths: dict[tuple, tuple] = {}  # one object for equal elements in one parent
    pieces: list[tuple[str, bool]] = []

    def close(tag: str) -> None:
        while is_open[tag]:
            last, _ = stack.pop()
            is_open[last] -= 1
            if last == tag:
                break

    def finished() -> Iterator[Block]:
        text = " ".join("".join(piece for piece, _ in pieces).split())
        if text:
            linked = sum(len(piece) for piece, link in pieces if link) / sum(len(piece) for piece, _ in pieces)
            path = next(path for tag, path in reversed(stack) if tag not in INLINE)
            yield Block(path, text, linked)
        pieces.clear()

    at = 0
    while at < len(page):
        found = MARKUP.search(page, at)
        text = page[at:found.start() if found else len(page)]
        if text:
            pieces.append((html.unescape(text), is_open["a"] > 0))
        if not found:
            break
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag in HIDDEN and not found["end"]:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            pieces.append((" ", False))
        elif tag:
            if tag not in INLINE:
                yield from finished()
            if found["end"]:
                close(tag)
            elif tag not in VOID:
                if tag not in INLINE:
                    close("p")
                for last, _ in reversed(stack) if tag in SIBLINGS else ():
                    if last in SIBLINGS[tag]:
                        close(last)
                    if last in SIBLINGS[tag] or last in HOLDERS:
                        break
                key = id(stack[-1][1]), tag, found["attributes"]
                if key not in paths:
                    paths[key] = stack[-1][1], element_names(tag, found["attributes"])
                stack.append((tag, paths[key]))
                is_open[tag] += 1
    yield from finished()
