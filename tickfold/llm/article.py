"""Match a page against its site template and extract the article from the content slots."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass

from tickfold.llm.html_tree import HEADING_TAGS, PROSE_TAGS, TextBlock, Element, Page

_ARTICLE_TAGS = ("article", "main")
_ARTICLE_BONUS = 3
_MENU_LINK_SHARE, _MENU_LINKS = 0.8, 3
# Captions that identify a container as boilerplate.
_CAPTION = re.compile(
    r"[\W\d]*(advertisement|(reader |user )?comments?|leave a (comment|reply)|sponsored"
    r"|related( articles| posts| stories)?|share( this( \w+)?)?)[\W\d]*",
    re.IGNORECASE,
)


class Template:
    """A site's token equivalence classes and the typical amount of variable text per element.

    ``entries`` have ``class_id``, ``token`` and ``weight``, in page order within each class. The
    optional ``nested`` key is the part of the weight contributed by nested containers.
    """

    def __init__(self, entries: Iterable[dict] = ()):
        self.classes: dict[int, list[int]] = defaultdict(list)
        self.class_of: dict[int, int] = {}
        self.weights: dict[int, float] = {}
        self._nested: dict[int, float] = {}
        for entry in entries:
            self.classes[entry["class_id"]].append(entry["token"])
            self.class_of[entry["token"]] = entry["class_id"]
            self.weights[entry["token"]] = entry["weight"]
            self._nested[entry["token"]] = entry.get("nested", 0)

    def misfits(self, page: Page) -> set[int]:
        """Return the classes that are out of order or improperly nested in an earlier class."""
        known_tokens = [
            (token, self.class_of[token])
            for token in page.tokens
            if token in self.class_of
        ]
        tokens_by_class = defaultdict(list)
        for token, class_id in known_tokens:
            tokens_by_class[class_id].append(token)
        invalid_classes = {
            class_id
            for class_id, tokens in tokens_by_class.items()
            if tokens
            != self.classes[class_id] * (len(tokens) // len(self.classes[class_id]))
        }
        stack = []
        for token, class_id in known_tokens:
            if class_id in invalid_classes:
                continue
            if token == self.classes[class_id][0]:
                stack.append(class_id)
            while stack[-1] != class_id:
                invalid_classes.add(stack.pop())
            if token == self.classes[class_id][-1]:
                stack.pop()
        return invalid_classes

    def usual_weights(
        self, page: Page, page_weights: Counter[Element]
    ) -> dict[Element, float]:
        """Return each element's site-wide weight, excluding nested containers from other layouts.

        Elements missing from the template fall back to ``page_weights``.
        """
        site_weights = {}
        nested_weights = defaultdict(float)
        for element in reversed(page.elements):
            weight = self.weights.get(element.role, page_weights.get(element, 0))
            if weight:
                missing_weight = (
                    self._nested.get(element.role, 0) - nested_weights[element]
                )
                weight -= min(max(missing_weight, 0), weight)
                nested_weights[element.parent] += weight / 2
            site_weights[element] = weight
        return site_weights

    def fixed_blocks(
        self, page: Page, ignored_classes: Container[int] = ()
    ) -> set[TextBlock]:
        """Return the static template blocks, excluding any that share a role with variable text."""
        variable_roles = {
            block.element.role
            for block in page.blocks
            if block.token not in self.class_of
            or self.class_of[block.token] in ignored_classes
        }
        return {
            block for block in page.blocks if block.element.role not in variable_roles
        }


@dataclass
class _Content:
    """Aggregate text and link statistics for an element and its descendants."""

    blocks: int = 0
    chars: int = 0
    linked_chars: float = 0
    links: int = 0
    has_title: bool = False

    def add(self, other: "_Content") -> None:
        self.blocks += other.blocks
        self.chars += other.chars
        self.linked_chars += other.linked_chars
        self.links += other.links
        self.has_title |= other.has_title

    def is_menu(self) -> bool:
        return (
            self.links >= _MENU_LINKS
            and self.linked_chars > _MENU_LINK_SHARE * self.chars
        )


def _contents(page: Page) -> dict[Element, _Content]:
    contents = {element: _Content() for element in page.elements}
    for block in page.blocks:
        char_count = len(block.text)
        is_title = block.element.tag == "h1"
        block_content = _Content(
            1, char_count, char_count * block.link_share, block.links, is_title
        )
        contents[block.element].add(block_content)
    for element in reversed(page.elements[1:]):
        contents[element.parent].add(contents[element])
    return contents


class ContentSlots:
    """The text of a page, excluding marked boilerplate, menus and static template text."""

    def __init__(self, page: Page, template: Template):
        self._page, self._template = page, template
        self._contents = _contents(page)
        self._kinds = Counter(element.kind for element in page.elements)
        self._fixed = template.fixed_blocks(page)
        self._in_article = self._within(
            e for e in page.elements if e.tag in _ARTICLE_TAGS
        )
        self._furniture = self._within(self._furniture_roots())
        self._blocks = [
            block for block in page.blocks if block.element not in self._furniture
        ]

    def weights(self) -> Counter[Element]:
        """Weight each element by its variable, non-link text, discounted by nesting depth."""
        return self._weights_of(
            block for block in self._blocks if block not in self._fixed
        )

    def article(self) -> str:
        """Return the title and text of the main content slot, one block per line."""
        slot, site_weight = self._main_slot()
        blocks, class_by_token = self._blocks_of(slot), self._template.class_of
        # Duplicates of an article with rare markup form their own class within a site's slot.
        if site_weight and self._fixed.issuperset(blocks):
            duplicate_classes = {class_by_token[block.token] for block in blocks} - {
                class_by_token.get(slot.role)
            }
            self._fixed = self._template.fixed_blocks(self._page, duplicate_classes)
            blocks = self._blocks_of(slot)
        # Keep template text if it dominates: the site's pages are then duplicates of one article.
        if (
            sum(len(block.text) for block in blocks if block in self._fixed)
            < site_weight
        ):
            blocks = self._without_fixed(blocks)
        return "\n".join(block.text for block in blocks)

    def _blocks_of(self, slot: Element) -> list[TextBlock]:
        subtree = self._within([slot])
        blocks = [block for block in self._blocks if block.element in subtree]
        if blocks and slot.tag != "article":
            blocks = self._title_before(slot, blocks) + blocks
        return blocks

    def _within(self, roots: Iterable[Element]) -> set[Element]:
        subtree_elements = set(roots)
        for element in self._page.elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _furniture_roots(self) -> Iterator[Element]:
        """Yield menus and marked or captioned containers that don't wrap the article or title."""
        root, *elements = self._page.elements
        captioned = set(self._captioned())
        protected = set()
        for element in reversed(elements):
            content = self._contents[element]
            has_most_text = 2 * content.chars > self._contents[root].chars
            wraps_title = content.has_title and (
                has_most_text or element in self._in_article
            )
            if wraps_title or element.tag == "main" or element in protected:
                protected.add(element.parent)
            elif element.is_marked or element in captioned:
                yield element
            elif content.is_menu() and element.tag != "p":
                yield element

    def _captioned(self) -> Iterator[Element]:
        """Yield containers whose first block is a boilerplate caption such as "Comments"."""
        seen = set()
        for block in self._page.blocks:
            container = (
                block.element.parent
                if block.element.tag in PROSE_TAGS
                else block.element
            )
            if (
                container not in seen
                and container.tag not in _ARTICLE_TAGS
                and _CAPTION.fullmatch(block.text)
            ):
                yield container
            seen.add(container)

    def _weights_of(self, blocks: Iterable[TextBlock]) -> Counter[Element]:
        weights: Counter[Element] = Counter()
        for block in blocks:
            weights[block.element] += len(block.text) * (1 - block.link_share)
        for element in reversed(self._page.elements[1:]):
            if element in weights:
                propagated_weight = (
                    weights.pop(element)
                    if element.tag in PROSE_TAGS
                    else weights[element] / 2
                )
                weights[element.parent] += propagated_weight
        return weights

    def _main_slot(self) -> tuple[Element, float]:
        """Find the element with the most text by site-wide weight, falling back to page weight."""
        page_weights = self.weights()
        weights_with_fixed = (
            self._weights_of(self._blocks) if self._fixed else page_weights
        )
        site_weights = self._template.usual_weights(self._page, page_weights)

        def estimate_weight(element: Element) -> float:
            weight = site_weights[element]
            # A role based only on position is less reliable, since an optional sibling shifts it.
            return (
                weight
                if self._kinds[element.kind] == 1
                else math.sqrt(weight * page_weights[element])
            )

        def score_candidate(element: Element) -> tuple[float, float]:
            is_likely_article = (
                element in self._in_article or element in titled_prose_containers
            )
            bonus = _ARTICLE_BONUS if is_likely_article else 1
            return bonus * estimate_weight(element), bonus * weights_with_fixed[element]

        candidates = [
            element for element in self._page.elements if element not in self._furniture
        ]
        title_parents = {
            element.parent for element in candidates if element.tag == "h1"
        }
        if title_parents & self._in_article:
            candidates = [
                element for element in candidates if element in self._in_article
            ]
        # A title boosts its container's score only if it has a sibling paragraph.
        titled_prose_containers = title_parents & {
            element.parent for element in candidates if element.tag == "p"
        }
        path = [max(candidates, key=score_candidate)]
        while path[-1].parent:
            path.append(path[-1].parent)
        container = next(
            element for element in path if not self._is_part(element, title_parents)
        )
        return next(
            (element for element in path if element.tag == "article"), container
        ), estimate_weight(path[0])

    def _is_part(self, element: Element, title_parents: set[Element]) -> bool:
        """Return whether the element is one of several similar sections or paragraphs of a text."""
        content = self._contents[element]
        if self._kinds[element.kind] == 1:
            return False
        if element.tag == "section" or content.blocks == 1:
            return True
        return element.parent in title_parents and not content.has_title

    def _title_before(self, slot: Element, blocks: list[TextBlock]) -> list[TextBlock]:
        """Return the nearest preceding title if it is variable text, even in the slot's header."""
        if any(block.element.tag == "h1" for block in blocks):
            return []
        excluded = self._furniture - (self._within([slot]) if slot.parent else set())
        preceding_blocks = self._page.blocks[: self._page.blocks.index(blocks[0])]
        titles = [
            block
            for block in preceding_blocks
            if block.element.tag == "h1" and block.element not in excluded
        ]
        return [
            title
            for title in titles[-1:]
            if title.link_share < 1 and title not in self._fixed
        ]

    def _without_fixed(self, blocks: list[TextBlock]) -> list[TextBlock]:
        """Drop static template blocks, except headings that directly precede retained text."""
        retained_blocks, should_keep = [], False
        for block in reversed(blocks):
            should_keep = block not in self._fixed or (
                should_keep and block.element.tag in HEADING_TAGS
            )
            if should_keep:
                retained_blocks.append(block)
        return retained_blocks[::-1]
