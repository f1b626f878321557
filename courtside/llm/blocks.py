"""Text blocks of web pages: what stands between two block-level tags, with the path of tags above it."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

#: Tags that stand inside a line of text and end no block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Tags without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag of these ends an open one of the same kind.
SIBLINGS = frozenset("p li dt dd tr td th option".split())

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|template|noscript|title)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<[a-z/!?][^>]*>?"""
    r"""|(?P<text>[^<]+|<)""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """White space in ``text`` is single blanks; ``path`` has the tags and names above it, outermost first."""

    text: str
    path: tuple[str, ...]
    linked: float


def page_blocks(page: str | None) -> list[Block]:
    """Blocks of a page in order, those without text left out.  Scripts, styles and comments are no text."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = 0
    in_link = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            path = tuple(name for tag, names in stack if tag not in INLINE for name in (tag, *names))
            found.append(Block(text, path, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page or ""):
        text = token["text"]
        if text is not None:
            parts.append(text)
            linked += len(text) if in_link else 0
            continue
        tag = (token["tag"] or "").lower()
        if not tag or tag in ("br", "wbr"):
            parts.append(" " if tag == "br" else "")
            continue
        if tag == "a":
            in_link = 0 if token["end"] else 1
        if tag not in INLINE:
            close()
        if token["end"]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                del stack[at:]
        elif tag not in VOID:
            if tag in SIBLINGS:
                at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in INLINE), None)
                if at is not None and stack[at][0] == tag:
                    del stack[at:]
            names = [n for m in _NAMES.findall(token["rest"]) for n in _WORD.findall("".join(m).lower())]
            stack.append((tag, tuple(names)))
    close()
    return found
