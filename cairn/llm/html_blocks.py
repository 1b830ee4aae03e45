"""Web pages as sequences of text blocks, each with the path of tags above it."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# What may stand in a tag after its name. Quotes only count where a value begins.
_ATTRIBUTES = r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*+"
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)({_ATTRIBUTES})>|<[!?][^>]*>", re.DOTALL)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Tags that stand within a line of text and do not end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# Tags whose content is no text of the page. Within the first two, nothing but their end tag counts.
RAW = frozenset(("script", "style"))
SILENT = frozenset("noscript template svg math iframe object".split())
_SILENT_TAG = re.compile(rf"<(/?)({'|'.join(sorted(SILENT))})\b{_ATTRIBUTES}(?<!/)>", re.IGNORECASE)
# Tags that may stand in a head; any other ends it.
HEAD = frozenset("head title meta link base script style noscript template".split())
# Tags that end a drawing or formula left open.
_PAGE_TAG = re.compile(r"</?(?:p|div|h[1-6]|ul|ol|dl|li|dd|dt|table|pre|blockquote|span|img|br|hr|a|b|i|em|strong|body|"
                       r"main|article|section|header|footer|nav|aside|form|td|tr|th|button|figure)\b", re.IGNORECASE)
# Tags without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class Block(NamedTuple):
    """``path`` holds the tags above the text and the words of their class, id and role;
    ``linked`` is the share of its characters within links."""

    path: tuple[str, ...]
    text: str
    linked: float


def _silent_ends(html: str) -> dict[int, int]:
    """Where each silent element that has an end tag begins and ends."""
    begun: dict[str, list[int]] = {name: [] for name in SILENT}
    ends = {}
    for tag in _SILENT_TAG.finditer(html):
        own = begun[tag[2].lower()]
        if not tag[1]:
            own.append(tag.start())
        elif own:
            ends[own.pop()] = tag.end()
    return ends


def _raw_end(html: str, name: str, at: int) -> int:
    """Where the end tag ends. Without one, a script or style goes on to the end of the page."""
    end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(html, at)
    return end.end() if end else len(html) if name in RAW else at


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in page order, with references decoded and white space made single.

    A head ends where the first thing stands that it cannot hold, and a silent element that is
    never closed hides no text after it."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    linked, links, at, in_head, silent_ends = 0, 0, 0, False, _silent_ends(html)

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            path = tuple(name for _, names in stack for name in names)
            blocks.append(Block(path, text, min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    while token := _TOKEN.search(html, at):
        pieces.append(html[at:token.start()])
        linked += links and token.start() - at
        in_head = in_head and not pieces[-1].strip()
        at = token.end()
        end, name, rest = token[1], (token[2] or "").lower(), token[3]
        if not name:
            continue
        in_head = (in_head or name == "head") and name in HEAD and not (end and name == "head")
        if name in RAW or in_head and name == "title":
            if not end and not rest.endswith("/"):
                at = _raw_end(html, name, at)
        elif name in SILENT:
            if token.start() in silent_ends:
                at = silent_ends[token.start()]
            elif name in ("svg", "math") and not end and not rest.endswith("/"):
                after = _PAGE_TAG.search(html, at)
                at = after.start() if after else at
        elif name == "head":
            continue
        elif name in INLINE:
            if name == "a":
                links = 0 if end else 1
            elif name == "br":
                pieces.append(" ")
        else:
            close()
            names = [n for n, _ in stack]
            if end:
                if name in names:
                    del stack[len(names) - 1 - names[::-1].index(name):]
            elif name not in EMPTY:
                if name in ("p", "li", "tr", "td", "dt", "dd", "option") and names and names[-1] in (name, "p"):
                    stack.pop()
                marks = " ".join(a or b or c for a, b, c in _NAMES.findall(rest)).lower()
                stack.append((name, (name, *re.split(r"[^a-z]+", marks)) if marks else (name,)))
    pieces.append(html[at:])
    close()
    return blocks
