"""Tokenize an HTML page into the start and end tags of its block elements and the text between them.

A token is a hash of its role: its DOM path of tags and class names. The same tag or text at two different paths
yields different tokens, while the same path on two pages of a site yields the same token.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import xxhash

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Block elements used for text structure rather than page layout.
TEXT_BLOCKS = HEADINGS | set(
    "address blockquote caption dd details dl dt figcaption figure li ol p pre summary tbody tfoot th thead tr"
    " ul".split()
)
# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = set(
    "aside audio button dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer masthead"
    " menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar"
    " social sponsor sponsored subscribe widget".split()
)
BLOCKS = (
    TEXT_BLOCKS
    | BOILERPLATE_TAGS
    | set("article center div fieldset form header main section table td".split())
)
# Open elements that each start tag implicitly closes, in addition to the paragraph that any block closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
         | (iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
         | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
         | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_ROOT_ROLE = 0


@dataclass(eq=False, slots=True)
class Element:
    """A block element that spans ``page.texts[first:stop]``.

    ``name`` identifies the element by its role plus the number of preceding elements with the same role.
    """

    tag: str
    role: int
    parent: Element | None
    first: int
    stop: int = 0
    name: int = 0
    is_article: bool = False
    in_article: bool = False
    in_main: bool = False
    is_furniture: bool = False
    looks_like_furniture: bool = False


class Text(NamedTuple):
    """The decoded, whitespace-normalized text of one block, with its link density."""

    token: int
    element: Element
    content: str
    link_share: float


class Page:
    """A page's ``tokens``, ``elements`` and ``texts`` in document order. Parses any string and closes unclosed tags."""

    def __init__(self, markup: str):
        self.tokens, self.texts = [_ROOT_ROLE], []
        self.elements = [Element("", _ROOT_ROLE, None, 0)]
        self.role_counts, self._open_tags, self._current = (
            Counter([_ROOT_ROLE]),
            Counter(),
            self.elements[0],
        )
        self._parts = []
        self._linked_parts = []
        in_link = False

        pieces = _MARKUP.split(markup.removeprefix("\ufeff"))
        for text, closing, tag, attributes in zip(
            pieces[::5], pieces[2::5], pieces[3::5], pieces[4::5]
        ):
            self._add(text, in_link)
            tag = tag and tag.lower()
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag in BLOCKS or tag in ("br", "hr"):
                self._end_text()
                if closing:
                    in_link = False
                    self._end(tag)
                elif tag in BLOCKS and not (tag == "svg" and attributes.endswith("/")):
                    self._start(tag, attributes)
        self._add(pieces[-1], in_link)
        self._end_text()
        while self._current:
            self._pop()

    def _add(self, text: str, in_link: bool) -> None:
        if text:
            self._parts.append(_decode_references(text))
            if in_link:
                self._linked_parts.append(self._parts[-1])

    def _end_text(self) -> None:
        if self._parts:
            if words := "".join(self._parts).split():
                content = " ".join(words)
                link_words = "".join(self._linked_parts).split()
                link_share = sum(map(len, link_words)) / (len(content) - len(words) + 1)
                self.tokens.append(_hash_token(content, self._current.role + 1))
                self.texts.append(
                    Text(self.tokens[-1], self._current, content, link_share)
                )
            self._parts, self._linked_parts = [], []

    def _start(self, tag: str, raw_attrs: str) -> None:
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        while self._current.tag in tags_to_close or (
            self._current.tag == "p" and tag not in BOILERPLATE_TAGS
        ):
            self._pop()
        attrs = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs.lower())
        }
        words = (
            re.findall("[a-z]+", f"{attrs.get('class', '')} {attrs.get('id', '')}")
            if attrs
            else []
        )
        parent = self._current
        element = Element(
            tag,
            _hash_token(" ".join([tag, *words]), parent.role),
            parent,
            len(self.texts),
        )
        element.is_article = tag == "article" or attrs.get("itemprop") == "articlebody"
        element.in_article = parent.in_article or element.is_article
        element.in_main = (
            parent.in_main or element.is_article or "main" in (tag, attrs.get("role"))
        )
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        element.is_furniture = (
            is_hidden
            or tag in BOILERPLATE_TAGS
            or attrs.get("role") in BOILERPLATE_ROLES
        )
        is_page_header = "header" in (tag, *words) and not element.in_main
        # By HTML convention, a nested <article> is a comment on the enclosing article.
        is_comment = tag == "article" and parent.in_article
        element.looks_like_furniture = (
            is_page_header
            or is_comment
            or tag == "form"
            or not BOILERPLATE_WORDS.isdisjoint(words)
        )
        element.name = element.role + self.role_counts[element.role]
        self.role_counts[element.role] += 1
        self.elements.append(element)
        self.tokens.append(element.role)
        self._open_tags[tag] += 1
        self._current = element

    def _end(self, tag: str) -> None:
        n_open = self._open_tags[tag]
        while n_open and self._open_tags[tag] == n_open:
            self._pop()

    def _pop(self) -> None:
        element = self._current
        element.stop = len(self.texts)
        self.tokens.append(element.role + 1)
        self._open_tags[element.tag] -= 1
        self._current = element.parent


def _hash_token(value: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(value.encode(), seed) >> 2


def _decode_references(text: str) -> str:
    # Replace oversized numeric references first: they are not valid characters and can exceed int()'s digit limit.
    return (
        html.unescape(re.sub(r"&#\d{100,};?", "\ufffd", text)) if "&" in text else text
    )
