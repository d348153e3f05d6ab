"""Apply a site's template to a page to validate class nesting and extract the content of its slots."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pixelyard.llm.html_page import HEADINGS, TEXT_BLOCKS, Element, Page, Text

# Per-character multipliers for a slot's article score: text marked as main content, text inside repeated
# containers, and static text shared by many pages.
MAIN_WEIGHT = 4.0
BOXED_WEIGHT = 0.25
FIXED_WEIGHT = 0.05
# A mostly static slot with at least this many static text blocks is treated as a duplicated article.
COPIED_TEXTS = 3


class TokenClass(NamedTuple):
    """Ordered tokens that occur equally often on each page of a host, identified by that occurrence vector."""

    vector: int
    tokens: Sequence[int]
    repeats: bool
    has_text: bool


class Template:
    """A host's token classes and mean slot weights. With no classes, only the page's own structure is used."""

    def __init__(
        self,
        classes: Sequence[TokenClass] = (),
        slot_weights: Mapping[int, float] | None = None,
    ):
        self._places = {
            token: (eq_class, pos)
            for eq_class in classes
            for pos, token in enumerate(eq_class.tokens)
        }
        self._slot_weights = slot_weights or {}

    def nest(self, page: Page) -> dict[int, tuple[int | None, bool]]:
        """Return the parent class and validity of each class on the page.

        A class is valid if each repetition has its tokens in order and does not span a token of an enclosing class.
        """
        parents, invalid, stack = {}, set(), []
        for eq_class, pos in filter(None, map(self._places.get, page.tokens)):
            depth = next(
                (
                    index
                    for index, (open_class, _) in enumerate(stack)
                    if open_class is eq_class
                ),
                len(stack),
            )
            expected_pos = stack[depth][1] if depth < len(stack) else 0
            invalid.update(open_class.vector for open_class, _ in stack[depth + 1 :])
            del stack[depth:]
            parents.setdefault(eq_class.vector, stack[-1][0].vector if stack else None)
            if pos != expected_pos:
                invalid.add(eq_class.vector)
            if pos + 1 < len(eq_class.tokens):
                stack.append((eq_class, pos + 1))
        return {
            vector: (parent, vector not in invalid)
            for vector, parent in parents.items()
        }

    def slot_weights(self, page: Page) -> dict[int, float]:
        """Return the non-zero article scores of the page's slots, keyed by slot name."""
        weights = self._weigh_slots(page, self._furniture(page))
        return {slot.name: weight for slot, weight in weights.items() if weight}

    def main_text(self, page: Page) -> str:
        """Return the text of the page's main slot with template text removed, one line per block."""
        boilerplate = self._furniture(page)
        weights = self._weigh_slots(page, boilerplate)
        candidates = [
            slot for slot, weight in weights.items() if weight or slot.is_article
        ]
        if not candidates:
            return ""
        slot = max(
            candidates,
            key=lambda slot: self._slot_weights.get(slot.name, weights[slot]),
        )
        texts = [
            text
            for text in self._extent(page, slot, boilerplate)
            if not _is_menu_entry(text)
        ]

        static = [
            text
            for text in texts
            if text.token in self._places and not _is_marked_title(text)
        ]
        mostly_static = 2 * _total_length(static) > _total_length(texts)
        is_copy = mostly_static and (
            len(static) >= COPIED_TEXTS
            or all(text.token in self._places for text in texts)
        )
        excluded_tokens = set() if is_copy else {text.token for text in static}
        return "\n".join(
            text.content for text in texts if text.token not in excluded_tokens
        )

    def _class_of(self, element: Element) -> TokenClass | None:
        return self._places.get(element.role, [None])[0]

    def _titles(self, page: Page, boilerplate: set[Element]) -> list[int]:
        """Return the indices of the text blocks that are candidates for the article title."""
        return [
            index
            for index, text in enumerate(page.texts)
            if text.element.tag == "h1"
            and text.element not in boilerplate
            and text.token not in self._places
        ]

    def _furniture(self, page: Page) -> set[Element]:
        """Return the page's boilerplate elements and their descendants.

        A repeating class with static text, such as "Reply", is treated as a list of comments or teasers. CSS class
        hints are ignored on wrappers, which contain the main element or the article's title and paragraphs.
        """
        main_ancestors = _with_ancestors(
            element for element in page.elements if element.tag == "main"
        )
        lengths, n_titles, n_paragraphs = [0], [0], [0]
        for text in page.texts:
            lengths.append(lengths[-1] + len(text.content))
            n_titles.append(n_titles[-1] + (text.element.tag == "h1"))
            n_paragraphs.append(n_paragraphs[-1] + (text.element.tag == "p"))

        def is_wrapper(element: Element) -> bool:
            length, titles, paragraphs = (
                s[element.stop] - s[element.first]
                for s in (lengths, n_titles, n_paragraphs)
            )
            is_large = element.in_main or 2 * length > lengths[-1]
            return element in main_ancestors or (
                titles > 0 and paragraphs > 0 and is_large
            )

        boilerplate = set()
        for element in page.elements:
            eq_class = self._class_of(element)
            is_record = (
                eq_class
                and eq_class.repeats
                and eq_class.has_text
                and element.tag != "p"
            )
            is_candidate = element.looks_like_furniture or is_record
            if (
                element.is_furniture
                or element.parent in boilerplate
                or (is_candidate and not is_wrapper(element))
            ):
                boilerplate.add(element)
        return boilerplate

    def _weigh_slots(
        self, page: Page, boilerplate: set[Element]
    ) -> dict[Element, float]:
        """Score each slot (a template container that occurs once per page), assigning text to its innermost slot.

        If exactly one of several elements with the same role contains a title, each is a layout slot, not a list item.
        """
        title_ancestors = _with_ancestors(
            page.texts[index].element for index in self._titles(page, boilerplate)
        )
        layout_roles = {
            role
            for role, n in Counter(element.role for element in title_ancestors).items()
            if n == 1
        }
        list_roles = {
            role for role, n in page.role_counts.items() if n > 1
        } - layout_roles
        slots, list_descendants, weights = {}, set(), {}
        for element in page.elements:
            if element in boilerplate:
                continue
            eq_class = self._class_of(element)
            parent = element.parent
            is_eligible = (
                not self._places
                or element.is_article
                or element.role in layout_roles
                or (eq_class and not eq_class.repeats)
            )
            if parent is None or (
                is_eligible
                and element.tag not in TEXT_BLOCKS
                and element.role not in list_roles
            ):
                slots[element], weights[element] = element, 0.0
            else:
                slots[element] = slots[parent]
                if parent in list_descendants or (
                    parent.role in list_roles and parent.tag != "section"
                ):
                    list_descendants.add(element)
        for text in page.texts:
            if text.element not in boilerplate:
                weight = (
                    len(text.content)
                    * (1 - text.link_share)
                    * (MAIN_WEIGHT if text.element.in_main else 1)
                )
                weight *= BOXED_WEIGHT if text.element in list_descendants else 1
                weights[slots[text.element]] += weight * (
                    FIXED_WEIGHT if text.token in self._places else 1
                )
        return weights

    def _extent(
        self, page: Page, slot: Element, boilerplate: set[Element]
    ) -> list[Text]:
        """Return the texts of the enclosing article or main element, or from the preceding title to the slot's end."""
        main_elements, ancestor = [], slot
        while ancestor.in_main:
            main_elements.insert(0, ancestor)
            ancestor = ancestor.parent
        article = max(
            main_elements, key=lambda element: element.is_article, default=None
        )
        first, stop = (article or slot).first, (article or slot).stop
        title_indices = [
            index for index in self._titles(page, boilerplate) if index < stop
        ]
        if title_indices and not slot.in_article:
            first = min(first, title_indices[-1])
        return [
            text for text in page.texts[first:stop] if text.element not in boilerplate
        ]


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _is_marked_title(text: Text) -> bool:
    return text.element.tag == "h1" and text.element.in_main


def _is_menu_entry(text: Text) -> bool:
    return (
        text.link_share > 0.8
        and text.element.tag != "p"
        and text.element.tag not in HEADINGS
    )


def _total_length(texts: Sequence[Text]) -> int:
    return sum(len(text.content) for text in texts)
