"""The text blocks of an HTML page, each with the elements around it.

A *leaf block* is text that no block-level tag interrupts.  Inline tags are part
of the line, a line break counts as white space, and comments, scripts, styles
and the page title are no text at all.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>",
    re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_UNSEEN = frozenset("script style title textarea template noscript iframe svg".split())
#: An open element of the first kind ends where one of the second begins.
_IMPLIED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass(slots=True)
class Block:
    text: str
    around: tuple[str, ...]
    linked: int
    """Characters inside links."""


def blocks(page: str | None) -> list[Block]:
    """The page's leaf blocks in order, without empty ones.

    Character references are decoded and white space runs become one space.
    Ancestors are named by tag (``nav``) and by the words of their class, id and
    role (``.menu``), outermost first.
    """
    page = page or ""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    names: tuple[str, ...] = ()
    parts: list[str] = []
    linked = links = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            out.append(Block(text, names, linked))
        parts.clear()
        linked = 0

    while m := _TOKEN.search(page, at):
        if m.start() > at:
            text = page[at : m.start()]
            parts.append(html.unescape(text) if "&" in text else text)
            linked += len(text) if links else 0
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag in _INLINE:
            links = max(0, links + (-1 if m["close"] else 1)) if tag == "a" else links
        else:
            flush()
            links = 0
            if m["close"]:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == tag:
                        del stack[i:]
                        break
            elif tag in _UNSEEN:
                end = None if m["rest"].endswith("/") else re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>|\Z", re.IGNORECASE).search(page, at)
                at = end.end() if end else at
            elif tag not in _VOID:
                if stack and (stack[-1][0] == "p" or stack[-1][0] in _IMPLIED.get(tag, ())):
                    stack.pop()
                found = [a or b or c for a, b, c in _NAMES.findall(m["rest"])] if m["rest"] else []
                stack.append((tag, (tag, *["." + w for f in found for w in re.split(r"[^a-z]+", f.lower()) if w])))
            names = tuple(n for _, own in stack for n in own)
    parts.append(html.unescape(page[at:]))
    flush()
    return out
