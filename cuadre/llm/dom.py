"""Lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

TEXT, ROOT = "#text", "#root"
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
BLOCK_TAGS = (
    *HEADING_TAGS,
    *"""address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul""".split(),
)

_BLOCK_TAG_SET = frozenset(BLOCK_TAGS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
# Elements whose content is not rendered as text. Raw text elements contain no markup either.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Tree:
    """A parsed page, stored as parallel lists with one entry per node in pre-order (root is 0).

    ``names`` holds an element's class, id, role and itemprop. ``texts`` holds a leaf's text, with
    character references decoded and whitespace collapsed, and ``linked`` counts its characters
    inside links. ``controls`` counts the form controls directly inside an element. A single
    ``<br>`` becomes a space and two in a row end a block. Content that a browser doesn't render,
    such as scripts and hidden elements, is omitted.
    """

    def __init__(self, html: str) -> None:
        self.parents = [0]
        self.depths = [0]
        self.tags = [ROOT]
        self.names = [""]
        self.texts = [""]
        self.linked = [0]
        self.controls = Counter()
        # Stack of open elements: the tag, plus the block, link and hidden state to restore on close.
        self._open: list[tuple[str, int, bool, bool]] = []
        self._levels: dict[str, list[int]] = {}
        self._block = 0
        self._in_link = False
        self._hidden = False
        self._parts: list[str] = []
        self._link_chars, self._after_break = 0, False

        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos = match.end()
            closing_slash, tag, attributes = match.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag and (tag := tag.lower()) in _RAW_TEXT_END_PATTERNS:
                self.controls[self._block] += tag in _FORM_CONTROL_TAGS
                if not attributes.endswith("/"):
                    pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._hidden:
            self._parts.append(
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._after_break = self._after_break and text.isspace()
            if self._in_link:
                self._link_chars += len(self._parts[-1].strip())

    def _add_node(self, tag: str, name: str, text: str, link_chars: int) -> None:
        self.parents.append(self._block)
        self.depths.append(self.depths[self._block] + 1)
        self.tags.append(tag)
        self.names.append(name)
        self.texts.append(text)
        self.linked.append(link_chars)

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._add_node(TEXT, "", text, min(self._link_chars, len(text)))
            self._parts, self._link_chars, self._after_break = [], 0, False

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.controls[self._block] += 1
        if tag in _VOID_TAGS:
            if tag == "hr" or tag == "br" and self._after_break:
                self._end_block()
            elif tag == "br":
                self._parts.append(" ")
                self._after_break = True
            return
        if (
            tag in ("html", "head", "body")
            or tag in _SKIPPED_TAGS
            and attributes.endswith("/")
        ):
            return
        is_block = tag in _BLOCK_TAG_SET
        if is_block:
            self._end_block()
            self._end_implied(tag)
        elif tag == "a" and self._in_link:
            self._end(tag)

        self._levels.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, self._block, self._in_link, self._hidden))
        name = ""
        if attributes and (is_block or "hidden" in attributes or "none" in attributes):
            attrs = {
                key.lower(): "".join(groups)
                for key, *groups in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            name = " ".join(
                attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
            )
            self._hidden |= "hidden" in attrs or bool(
                _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
            )
        self._hidden |= tag in _SKIPPED_TAGS
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if is_block:
            self._add_node(tag, name, "", 0)
            self._block = len(self.tags) - 1

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            levels[-1] if (levels := self._levels.get(tag)) else -1 for tag in tags
        )

    def _end_implied(self, tag: str) -> None:
        current_tag = self.tags[self._block]
        if (
            current_tag == "p"
            or current_tag in HEADING_TAGS
            and tag in (*HEADING_TAGS, "p")
        ):
            self._end(current_tag)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (
                level := self._innermost(tags_to_close)
            ) >= 0 and level > self._innermost(scope_tags):
                self._close_from(level)

    def _end(self, tag: str) -> None:
        levels = self._levels.get(tag)
        if tag in _BLOCK_TAG_SET:
            self._end_block()
        elif levels and self._open[levels[-1]][1] != self._block and "-" not in tag:
            # An inline element can't close a block opened inside it, unless it hides that block.
            if not self._hidden:
                self._in_link &= tag != "a"
                return
        if levels:
            self._close_from(levels[-1])

    def _close_from(self, level: int) -> None:
        while len(self._open) > level:
            tag, self._block, self._in_link, self._hidden = self._open.pop()
            self._levels[tag].pop()
