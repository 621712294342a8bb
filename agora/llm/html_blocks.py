"""Cut a web page into text blocks, each with the path of tags around it."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# A quote opens a value only right after an equals sign.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<skip>script|style|noscript|template|svg|iframe|title|textarea|select)\b.*?(?:</(?P=skip)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>=]++|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]+")
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark picture q s samp small source span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags that end an open one of the same kind, as their end tags may be left out.
SELF_ENDING = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
               "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
CONTAINERS = frozenset("article aside body div footer form header main nav ol section table ul dl".split())


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int


def page_blocks(html: str | None) -> list[Block]:
    """Text blocks in page order, white space inside them made single spaces.

    ``path`` holds the names, classes, ids and roles of the elements around a
    block, ``linked`` its characters inside links.
    """
    html = html or ""
    blocks: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    path: tuple[str, ...] = ()
    parts: list[str] = []
    linked, at, in_link = 0, 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(path, text, linked))
        parts.clear()
        linked = 0

    for tag in TAG.finditer(html):
        if tag.start() > at:
            parts.append(unescape(html[at:tag.start()]))
            linked += len(parts[-1]) if in_link else 0
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            in_link = max(0, in_link + (-1 if tag["end"] else 1)) if name == "a" else in_link
            continue
        close()
        in_link = 0
        if name in VOID:
            continue
        if tag["end"]:
            found = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name), None)
            if found is not None:
                del open_tags[found:]
        else:
            ended = SELF_ENDING.get(name, ("p",) if name in CONTAINERS else ())
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] in ended:
                    del open_tags[k:]
                    break
                if open_tags[k][0] in CONTAINERS:
                    break
            named = " ".join(" ".join(filter(None, m)) for m in NAMES.findall(tag["rest"])) if tag["rest"] else ""
            open_tags.append((name, (name, *WORD.findall(named.lower()))))
        path = tuple(dict.fromkeys(word for _, words in open_tags for word in words))
    parts.append(unescape(html[at:]))
    close()
    return blocks
