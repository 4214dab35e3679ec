"""Cuts HTML into its blocks of text, each with the elements it stands in."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# Their content is not text of the page.
SKIPPED = "script|style|template|noscript|svg|iframe|object|textarea|select"
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp
small span strike strong sub sup time tt u var wbr input br meta link""".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An opening tag ends an open element of these kinds.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
P_ENDERS = frozenset("""address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre
section table ul""".split())
LIMITS = frozenset("ul ol table dl body article section div main td th blockquote".split())

# Of the skipped elements only an svg can close itself; a slash in the tag of the others means nothing.
MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|svg\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    rf"|(?P<skip>{SKIPPED})\b[^>]*+(?:>.*?(?:</(?P=skip)\b[^>]*+>|\Z)|\Z)|[!?][^>]*+(?:>|\Z)"
    r"|(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z))",
    re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NAME_PART = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """``path`` has the tags and class words of the elements around, outermost first."""
    text: str
    path: tuple[str, ...]
    linked: int  # characters inside links


def page_blocks(page: str | None) -> list[Block]:
    """All blocks with text in page order; references are decoded and white space becomes one space.

    Elements that are never closed, and markup that is cut off at the end
    of the page, are handled as browsers do in the common cases.
    """
    page = page or ""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append(Block(text, tuple(x for _, names in stack for x in names), linked))
        parts.clear()
        linked = 0

    for m in MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        tag = m["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not m["end"]
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        if m["end"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        ended = ENDS.get(tag) or ({"p"} if tag in P_ENDERS else ())
        if ended:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in ended:
                    del stack[i:]
                    break
                if stack[i][0] in LIMITS:
                    break
        if tag not in EMPTY:
            more = m["more"]
            names = [x for found in NAMES.findall(more) for x in NAME_PART.findall("".join(found).lower())] if "=" in more else []
            stack.append((tag, (f"<{tag}>", *names)))
    if at < len(page):
        parts.append(page[at:])
        linked += (len(page) - at) * in_link
    close()
    return blocks
