"""Leaf text blocks of a web page with the elements around them."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: Elements that format words inside a block; every other tag ends one.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind closes.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
#: Attributes up to the end of a tag. Quotes open only right after an equals sign; elsewhere they are plain characters.
ATTRIBUTES = r"""(?:[^>=]|=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)*+"""
#: Comments, empty drawings and elements without prose are passed over; then tags, declarations and text.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<svg(?=[\s/>]){ATTRIBUTES}(?<=/)>"
    rf"|<(script|style|title|noscript|template|svg|textarea|select|button|iframe)(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1\s*>|$)"
    rf"|<(/?)([a-z][^\s/>]*+)({ATTRIBUTES})>|<[!?][^>]*>|([^<]+|<)", re.S | re.I)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Block(NamedTuple):
    """White space of `text` is folded; `path` has the elements around it, outermost first, as tag and names."""

    text: str
    path: tuple[tuple[str, str], ...]
    linked: int


def leaf_blocks(page: str | None) -> list[Block]:
    """The non-empty text blocks of a page in order. Broken, unclosed and cut markup is read as far as it goes."""
    blocks: list[Block] = []
    path: list[tuple[str, str]] = []
    parts: list[str] = []
    linked, in_link = 0, False

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, tuple(path), min(linked, len(text))))
        parts.clear()
        linked = 0

    for match in TOKEN.finditer(page or ""):
        _, end, tag, attributes, text = match.groups()
        if text:
            parts.append(text := html.unescape(text))  # a character reference doesn't go on behind a tag
            linked += len(text) * in_link
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not end
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        if end:
            depth = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
            if depth is not None:
                del path[depth:]
        elif tag not in EMPTY:
            if tag in SIBLINGS and path and path[-1][0] == tag:
                path.pop()
            names = " ".join(filter(None, (x for found in NAMES.findall(attributes) for x in found))) if attributes else ""
            path.append((tag, names.lower()))
    close()
    return blocks
