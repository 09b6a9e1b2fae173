"""Parse possibly malformed HTML into a tree of block elements and text runs in linear time."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Tags that create a node, by node kind. All other tags are inline and only create a node if they have a cue.
KIND_TAGS = {
    "text": "",
    "inline": "",
    "page": "html body",
    "division": "div center details summary fieldset hgroup address",
    "section": "section",
    "article": "article",
    "main": "main",
    "frame": "header footer nav aside form menu dialog",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "quote": "blockquote pre figure figcaption caption",
    "list": "ul ol dl table thead tbody tfoot tr",
    "item": "li dt dd td th",
}
# Tag names and class, id or role tokens that hint at an element's purpose, by cue.
CUE_TOKENS = {
    "content": "article content main post entry story body text prose",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar links",
    "header": "header masthead banner hdr head top topbar logo brand branding",
    "footer": "footer foot ftr contentinfo copyright legal colophon bottom",
    "sidebar": "aside sidebar side complementary widget widgets rail related recommended popular trending teaser",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice notification alert popup modal dialog overlay paywall disclaimer",
    "form": "form search login signin signup register subscribe subscription newsletter",
    "comment": "comment comments commentlist reply replies respond responses discussion thread feedback",
    "byline": "share sharing social byline author meta tags dateline",
}
KINDS, CUES = list(KIND_TAGS), list(CUE_TOKENS)

_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(KIND_TAGS.values()) for tag in tags.split()
}
_CUE_BY_TOKEN = {
    token: 1 << cue
    for cue, tokens in enumerate(CUE_TOKENS.values())
    for token in tokens.split()
}
_TEXT, _INLINE, _PAGE = (KINDS.index(kind) for kind in ("text", "inline", "page"))
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "template svg select button object canvas audio video datalist".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects very long digit strings in int(), and they are not valid code points anyway.
_OVERSIZED_CHAR_REF_RE = re.compile(r"&#\d{100,};?")


class Node(NamedTuple):
    """An element or a text run. ``cues`` is a bitmask with one bit per entry of ``CUES``."""

    parent: int
    kind: int
    cues: int
    chars: int
    link_chars: int
    marks: int


class _OpenElement(NamedTuple):
    """An entry in the stack of open elements, with its innermost enclosing node and block."""

    tag: str
    node: int
    block: str
    in_link: bool
    hidden: bool


class Dom:
    """A parsed page with ``nodes`` in document order and ``texts`` keyed by node index. Node 0 is the root."""

    def __init__(self, page: str):
        self.nodes = [Node(0, _PAGE, 0, 0, 0, 0)]
        self.texts: dict[int, str] = {}
        self._open = [_OpenElement("", 0, "", False, False)]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = 0

        parts = iter(_MARKUP_RE.split(page.removeprefix("\ufeff")))
        self._add_text(next(parts))
        for _, slash, tag, attributes, text in zip(*[parts] * 5, strict=True):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_run()

    def _add_text(self, text: str) -> None:
        if not self._open[-1].hidden:
            text = (
                html.unescape(_OVERSIZED_CHAR_REF_RE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._run.append(text)
            self._link_chars += len(text) * self._open[-1].in_link

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _SKIPPED_TAGS and attributes.endswith("/"):
            self._add_text(" " if tag in ("br", "hr") else "")
            return
        is_block = tag in _KIND_BY_TAG
        while is_block and (
            (block := self._open[-1].block) == "p"
            or block in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._end(block)
        parent = self._open[-1]
        cues, hidden = _parse_attributes(attributes) if attributes else (0, False)
        hidden = hidden or parent.hidden or tag in _SKIPPED_TAGS
        node = parent.node
        if (is_block or cues > 1) and not hidden:
            self._end_run()
            node = len(self.nodes)
            cues = cues | _CUE_BY_TOKEN.get(tag, 0) * (tag != "body")
            self.nodes.append(
                Node(parent.node, _KIND_BY_TAG.get(tag, _INLINE), cues, 0, 0, 0)
            )
        block = tag if is_block or tag in _SKIPPED_TAGS else parent.block
        self._open.append(
            _OpenElement(tag, node, block, parent.in_link or tag == "a", hidden)
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self._add_text(" " if tag in ("p", "br") else "")
            return
        while True:
            if self._open[-1].node != self._open[-2].node:
                self._end_run()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            self.texts[len(self.nodes)] = text
            counts = (
                len(text),
                min(self._link_chars, len(text)),
                text.count(".") + text.count(","),
            )
            self.nodes.append(Node(self._open[-1].node, _TEXT, 0, *counts))
        self._run, self._link_chars = [], 0


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the cue bitmask for an element's attributes and whether the element is hidden."""
    cues, hidden = 0, False
    for name, value in _ATTRIBUTE_RE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for token in _NAME_TOKEN_RE.findall(value):
                cues |= _CUE_BY_TOKEN.get(token.lower(), 0)
        hidden = (
            hidden
            or name == "hidden"
            or name == "style"
            and bool(_HIDDEN_STYLE_RE.search(value))
        )
    return cues, hidden
