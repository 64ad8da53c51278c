"""Split an HTML page into text blocks and describe each by hashed features.

A block is the text between two tags that start or end a paragraph, cell, list
item, heading or other box; tags inside a line do not end it.  Broken pages are
read as browsers do: what is open is closed by the next tag that cannot stand
inside it, and a comment, script or tag that never ends takes the rest of the
page.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

PATH_SLOTS, WORD_SLOTS = 8192, 8192
# Feature numbers: the path's elements, the innermost element, the words, then sizes.
OWN, WORDS = PATH_SLOTS, 2 * PATH_SLOTS
SIZES = WORDS + WORD_SLOTS
FEATURES = SIZES + 48

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base col embed hr input link meta param source track".split())
# Elements whose content is not text of the page.
SKIPPED = set("button canvas iframe noembed noframes noscript object script select style svg template textarea title".split())
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes"}
# What an opening tag closes first.
CLOSES = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "tr": {"p", "td", "th", "tr"}}

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
BROKEN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORD = re.compile(r"[^\W\d_]+|©")


class Block(NamedTuple):
    text: str
    path: int  # the set of hashed names of all elements around the block, as bits
    own: int  # that of the innermost one
    linked: int  # characters inside links


@lru_cache(1 << 16)
def _names(tag: str, attributes: str) -> int:
    """An element's tag and the words of its class, id and role, as bits."""
    words = {tag} | {word for value in NAMES.findall(attributes) for word in re.findall("[a-z]+", value.lower())}
    return sum(1 << slot for slot in {zlib.crc32(word.encode()[::-1]) % PATH_SLOTS for word in words})


def split_page(page: str | None) -> list[Block]:
    """The blocks of a page that have text, in order; white space is one blank."""
    page = page or ""
    blocks, pieces, linked, in_link = [], [], 0, False
    stack, open_tags, endless = [("", 0, 0)], Counter(), set()

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, stack[-1][1], stack[-1][2], linked))
        pieces.clear()
        linked = 0

    def add_text(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw)
        pieces.append(text)
        linked += len(text) if in_link else 0

    at = 0
    while (start := page.find("<", at)) >= 0:
        add_text(page[at:start])
        following = page[start + 1 : start + 2]
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        if following in ("!", "?") or (following == "/" and not page[start + 2 : start + 3].isalpha()):
            at = page.find(">", start) + 1 or len(page)
            continue
        if not (following == "/" or (following.isascii() and following.isalpha())):
            pieces.append("<")
            at = start + 1
            continue
        found = TAG.match(page, start) or BROKEN_TAG.match(page, start)
        if not found:
            at = len(page)
            break
        at, closing, tag = found.end(), found[1], found[2].lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                pieces.append(" ")
            continue
        if tag in SKIPPED and not closing:
            closed = None if tag in endless else re.compile(f"</{tag}\\b[^>]*>?", re.I).search(page, at)
            if closed or tag in RAW:
                at = closed.end() if closed else len(page)
                pieces.append(" ")
                continue
            endless.add(tag)
        end_block()
        in_link = False
        if closing:
            if open_tags[tag]:
                while (last := stack.pop()[0]) != tag:
                    open_tags[last] -= 1
                open_tags[tag] -= 1
        elif tag not in VOID:
            while stack[-1][0] in CLOSES.get(tag, {"p"}):
                open_tags[stack.pop()[0]] -= 1
            names = _names(tag, found[3] if "=" in found[3] else "")
            stack.append((tag, stack[-1][1] | names, names))
            open_tags[tag] += 1
    add_text(page[at:])
    end_block()
    return blocks


@lru_cache(1 << 16)
def _word_slot(word: str) -> int:
    return WORDS + zlib.crc32(word.encode()) % WORD_SLOTS


@lru_cache(1 << 12)
def _slots(bits: int) -> list[int]:
    return [slot for slot, bit in enumerate(reversed(f"{bits:b}")) if bit == "1"]


def features(block: Block) -> tuple[list[int], list[float]]:
    """Numbers of a block's features and the weight of each."""
    path, words = _slots(block.path), [_word_slot(word) for word in WORD.findall(block.text.lower())]
    sizes = [len(words).bit_length(), 32 + min(4, 4 * block.linked // max(len(block.text), 1)), 40 + block.text.endswith((".", "!", "?", "…", ":"))]
    own = [OWN + slot for slot in _slots(block.own)]
    plain = path + own + [SIZES + size for size in sizes]
    return plain + words, [1.0] * len(plain) + [1 / (len(words) + 6)] * len(words)
