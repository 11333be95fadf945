"""Main content extraction for one page using its host's template: class nesting and article slot selection."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Container, Mapping, Sequence
from typing import NamedTuple

from tillroll.llm.markup import (
    CONTAINER_TAGS,
    FURNITURE,
    HEADER,
    PARAGRAPH_TAGS,
    SUSPECT,
    Outline,
)

ARTICLE_TAGS = ("article", "main")
# Descend into an element, discarding its siblings, if it holds more than this share of their combined text.
MAIN_CONTENT_SHARE = 0.6
# Template text is down-weighted so that it only matters when there is no page-specific text.
TEMPLATE_TEXT_WEIGHT = 0.01


class ContentStats(NamedTuple):
    """Character counts for an element's subtree: page-specific text, template text and link text."""

    varying: int
    fixed: int
    linked: int

    @property
    def weight(self) -> float:
        return self.varying + TEMPLATE_TEXT_WEIGHT * self.fixed

    @property
    def is_menu(self) -> bool:
        return self.linked > self.varying + self.fixed


class Placement(NamedTuple):
    """The `order` of a class's tokens on a page, and the `parent` class it is nested in, if any."""

    order: tuple[int, ...]
    parent: int | None


def nest_classes(
    tokens: Sequence[int], token_to_class: Mapping[int, int]
) -> dict[int, Placement]:
    """Return the placement of each class that is valid on a page with these `tokens`.

    A class is valid if its tokens always repeat in the same order and each occurrence lies between two
    consecutive tokens of the enclosing class.
    """
    tokens = [token for token in tokens if token in token_to_class]
    sequences = defaultdict(list)
    for token in tokens:
        sequences[token_to_class[token]].append(token)
    orders = {
        class_id: list(dict.fromkeys(sequence))
        for class_id, sequence in sequences.items()
    }
    orders = {
        class_id: order
        for class_id, order in orders.items()
        if sequences[class_id] == _repeat_order(order, sequences[class_id])
    }

    parents, stack = {}, [None]
    for token in tokens:
        if (order := orders.get(class_id := token_to_class[token])) is None:
            continue
        if token == order[0]:
            parents.setdefault(class_id, stack[-1])
            stack.append(class_id)
        while stack[-1] != class_id:
            del orders[stack.pop()]
        if token == order[-1]:
            stack.pop()

    def find_valid_ancestor(class_id: int) -> int | None:
        while (class_id := parents[class_id]) is not None and class_id not in orders:
            continue
        return class_id

    return {
        class_id: Placement(tuple(order), find_valid_ancestor(class_id))
        for class_id, order in orders.items()
    }


class Page:
    """An outline with per-element stats in `contents`, excluding boilerplate. `template_tokens` marks template text."""

    def __init__(self, outline: Outline, template_tokens: Container[int]):
        self._elements = outline.elements
        self._fixed = template_tokens
        is_boilerplate = _flag_boilerplate(outline)
        self._blocks = [
            block for block in outline.blocks if not is_boilerplate[block.element]
        ]
        char_counts = [[0, 0, 0] for _ in self._elements]
        for block in self._blocks:
            char_counts[block.element][block.token in template_tokens] += (
                len(block.text) - block.linked
            )
            char_counts[block.element][2] += block.linked
        for index in range(len(char_counts) - 1, 0, -1):
            child = char_counts[index]
            parent = char_counts[self._elements[index].parent]
            parent[:] = parent[0] + child[0], parent[1] + child[1], parent[2] + child[2]
        self.contents = list(map(ContentStats._make, char_counts))

    def main_text(self, role_stats: Mapping[int, ContentStats]) -> str:
        """Return the text of the main slot. `role_stats` holds the host's mean stats for each template role."""
        stats = [
            role_stats.get(element.role, page_stats)
            for element, page_stats in zip(self._elements, self.contents)
        ]
        slot = self._main_slot(stats)
        included = {slot}
        for index, element in enumerate(self._elements[slot + 1 :], slot + 1):
            # A link list unique to this article is content, not navigation.
            may_be_menu = element.tag in CONTAINER_TAGS and (
                element.role in role_stats or self._elements[slot].tag != "article"
            )
            is_menu = (
                may_be_menu
                and stats[index].is_menu
                and 2 * stats[index].weight <= stats[slot].weight
            )
            if element.parent in included and not is_menu:
                included.add(index)
        blocks = [block for block in self._blocks if block.element in included]

        # Keep template text if it dominates the slot: the pages that share it are duplicates of one article.
        if stats[slot].varying > stats[slot].fixed:
            blocks = [
                block for block in blocks if block.token not in self._fixed
            ] or blocks
        if blocks and not any(
            self._elements[block.element].tag == "h1" for block in blocks
        ):
            preceding = (
                block
                for block in self._blocks
                if block.element < slot and block.token not in self._fixed
            )
            blocks = [
                b
                for b in preceding
                if self._elements[b.element].tag == "h1" and not b.linked
            ][-1:] + blocks
        return "\n\n".join(block.text for block in blocks)

    def _main_slot(self, stats: Sequence[ContentStats]) -> int:
        """Find the main slot by descending from the root while one non-repeating container holds most of the text."""
        children = defaultdict(list)
        role_counts = Counter(element.role for element in self._elements)
        contains_article = [element.tag in ARTICLE_TAGS for element in self._elements]
        for index in range(len(self._elements) - 1, 0, -1):
            parent = self._elements[index].parent
            children[parent].append(index)
            contains_article[parent] |= contains_article[index]
        prose_containers = {
            (
                self._elements[block.element].parent
                if self._elements[block.element].tag in PARAGRAPH_TAGS
                else block.element
            )
            for block in self._blocks
            if block.token not in self._fixed and 2 * block.linked < len(block.text)
        }

        slot = 0
        while children[slot] and self._elements[slot].tag != "article":
            best_child = max(children[slot], key=lambda child: stats[child].weight)
            element, weight = self._elements[best_child], stats[best_child].weight
            direct_weight = self.contents[slot].weight - sum(
                self.contents[child].weight for child in children[slot]
            )
            total_weight = direct_weight + sum(
                stats[child].weight for child in children[slot]
            )
            is_dominant = (
                element.tag in CONTAINER_TAGS
                and weight > MAIN_CONTENT_SHARE * total_weight
            )
            is_standalone = (
                role_counts[element.role] == 1 and slot not in prose_containers
            )
            if not (is_dominant and (is_standalone or contains_article[best_child])):
                break
            slot = max(
                (
                    child
                    for child in children[slot]
                    if self._elements[child].role == element.role
                ),
                key=lambda child: self.contents[child].weight,
            )
        return slot


def _repeat_order(order: list[int], sequence: Sequence[int]) -> list[int]:
    return order * (len(sequence) // len(order))


def _flag_boilerplate(outline: Outline) -> list[bool]:
    """Return whether each element is boilerplate, based on its own markup or that of an ancestor.

    A header inside an article counts as content. A form or an element with a suspect class is exempt
    if it contains an h1 and most of the page's text, since it is then a page wrapper.
    """
    elements = outline.elements
    text_lengths = [0] * len(elements)
    has_heading = [element.tag == "h1" for element in elements]
    for block in outline.blocks:
        text_lengths[block.element] += len(block.text)
    for index in range(len(elements) - 1, 0, -1):
        text_lengths[elements[index].parent] += text_lengths[index]
        has_heading[elements[index].parent] |= has_heading[index]

    is_boilerplate, in_article = [False], [False]
    for index, (_, tag, parent, hint) in enumerate(elements[1:], 1):
        in_article.append(in_article[parent] or tag in ARTICLE_TAGS)
        is_boilerplate.append(
            is_boilerplate[parent]
            or hint == FURNITURE
            or (hint == HEADER and not in_article[index])
            or (
                hint == SUSPECT
                and not (
                    has_heading[index] and 2 * text_lengths[index] > text_lengths[0]
                )
            )
        )
    return is_boilerplate
