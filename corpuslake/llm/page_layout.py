"""Locate a page's main content from its markup and DOM structure.

Names in markup are often missing, generated or misleading, so they are checked against the position
of the headline and the prose. The result is an input to the block classifier, not a final label.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from enum import Enum, auto
from itertools import accumulate

from corpuslake.llm.html_blocks import BOILERPLATE_TAGS, TextBlock, Element, ElementRole

# Layout containers, as opposed to content elements such as paragraphs, lists and quotes.
_PAGE_TAGS = frozenset(["", "body", "html"])
_CONTAINER_TAGS = _PAGE_TAGS | frozenset("article div form main section td".split())
_POST_TAGS = frozenset("article div li section".split())
_NON_WRAPPER_TAGS = BOILERPLATE_TAGS - {"form"}

_MAX_BYLINE_WORDS = 8
_MAX_DOM_DISTANCE = 6


class Zone(Enum):
    """The page region that a block belongs to. ``FURNITURE`` means boilerplate."""

    ARTICLE = auto()
    UNDECIDED = auto()
    BESIDE_ARTICLE = auto()
    FURNITURE = auto()


def classify_block_zones(blocks: list[TextBlock]) -> list[Zone]:
    """Return the zone of each block of a page, in time linear in the page size.

    On a page with no headline or article markup, every block is ``FURNITURE`` or ``UNDECIDED``.
    """
    layout = _Layout(blocks)
    markup_zones = layout.declared_zones(wrappers=set())
    if all(markup_zones[index] is Zone.FURNITURE for index in layout.headlines):
        markup_zones = layout.declared_zones(layout.wrappers())
    best_zone = Zone.ARTICLE if Zone.ARTICLE in markup_zones else Zone.UNDECIDED
    refined = layout.narrowed(
        [i for i, zone in enumerate(markup_zones) if zone is best_zone], best_zone
    )
    return [
        zone if zone is Zone.FURNITURE else refined.get(index, Zone.BESIDE_ARTICLE)
        for index, zone in enumerate(markup_zones)
    ]


class _Layout:
    """The elements that contain text, parents first. Blocks are identified by index in the page."""

    def __init__(self, blocks: list[TextBlock]):
        self.blocks = blocks
        self.headlines = [
            index for index, block in enumerate(blocks) if block.is_headline
        ]
        indexed_blocks = list(enumerate(blocks))
        first_block = _first_block_by_element(indexed_blocks)
        last_block = _first_block_by_element(reversed(indexed_blocks))
        self.span = {
            element: range(first, last_block[element] + 1)
            for element, first in first_block.items()
        }
        self.box, self.article = self._nearest(_CONTAINER_TAGS), self._nearest(
            {"article"}
        )
        self._prose_before = list(
            accumulate((block.prose for block in blocks), initial=0)
        )

    def declared_zones(self, wrappers: set[Element]) -> list[Zone]:
        """Return each block's zone from its enclosing markup, ignoring the names of ``wrappers``."""
        zones = {None: Zone.UNDECIDED}
        zone_outside_header = {}
        in_form = set()
        for element in self.span:
            zone = parent_zone = zones[element.parent]
            if element.tag == "main":
                zone = Zone.ARTICLE
            elif (
                element.role in (ElementRole.HEADER, ElementRole.FURNITURE)
                and element not in wrappers
            ):
                zone = Zone.FURNITURE
            elif element.role is ElementRole.ARTICLE or element.tag == "article":
                # Some sites wrap the whole page in a form.
                if parent_zone is not Zone.FURNITURE or element.parent in in_form:
                    zone = Zone.ARTICLE
            zones[element] = zone
            if zone is Zone.FURNITURE and parent_zone is not Zone.FURNITURE:
                if element.role is ElementRole.HEADER:
                    zone_outside_header[element] = parent_zone
                if element.tag == "form":
                    in_form.add(element)
            elif zone is Zone.FURNITURE:
                if (
                    element.parent in zone_outside_header
                    and element.role is not ElementRole.FURNITURE
                ):
                    zone_outside_header[element] = zone_outside_header[element.parent]
                if element.parent in in_form and element.role is ElementRole.PLAIN:
                    in_form.add(element)

        def resolve_zone(block: TextBlock) -> Zone:
            outer_zone = zone_outside_header.get(block.element)
            is_article_heading = (
                outer_zone
                and block.is_heading
                and (outer_zone is Zone.ARTICLE or block.is_title)
            )
            return outer_zone if is_article_heading else zones[block.element]

        return [resolve_zone(block) for block in self.blocks]

    def wrappers(self) -> set[Element]:
        """Find elements wrapping the headline and its text, which may have names like ``sidebar``."""
        headline = self._headline(self.headlines)
        if headline is None:
            return set()
        block = self.blocks[headline]
        high_confidence = block.is_title or self.article[block.element] is not None

        def is_wrapper(element: Element) -> bool:
            prose = self._prose(element)
            has_most_prose = 2 * prose > self._prose_before[-1]
            return has_most_prose or (
                high_confidence and prose > 0 and element.role is not ElementRole.HEADER
            )

        return {
            node
            for node in block.element.lineage()
            if node.tag not in _NON_WRAPPER_TAGS and is_wrapper(node)
        }

    def narrowed(self, candidates: list[int], markup_zone: Zone) -> dict[int, Zone]:
        """Refine the zones of blocks in ``markup_zone``. Omitted blocks are outside the article."""
        headline = self._headline(i for i in candidates if self.blocks[i].is_headline)
        if headline is None and markup_zone is Zone.UNDECIDED:
            return dict.fromkeys(candidates, markup_zone)
        following = [index for index in candidates if index >= (headline or 0)]
        body = self._body(following, headline)

        if article_blocks := self._own_article(candidates, headline, body):
            zones = dict.fromkeys(article_blocks, Zone.ARTICLE)
        elif headline is None:
            zones = dict.fromkeys(candidates, Zone.ARTICLE)
        else:
            core, nearby = self._reach(following, headline, body)
            zones = dict.fromkeys(
                candidates if markup_zone is Zone.ARTICLE else [], Zone.UNDECIDED
            )
            zones |= dict.fromkeys(nearby, markup_zone) | dict.fromkeys(
                core, Zone.ARTICLE
            )

        body_end = max(index for index in following if self._box_of(index) is body)
        zones |= dict.fromkeys(self._threads(after=body_end), Zone.BESIDE_ARTICLE)
        if headline is None:
            preceding = (index for index in self.headlines if index < candidates[0])
            headline = max(
                (i for i in preceding if self.blocks[i].is_title), default=None
            )
        return zones if headline is None else zones | {headline: Zone.ARTICLE}

    def _headline(self, indices: Iterable[int]) -> int | None:
        def rank_key(index: int) -> tuple:
            block = self.blocks[index]
            in_article = self.article[block.element] is not None
            next_prose = sum(
                next_block.prose for next_block in self.blocks[index + 1 : index + 2]
            )
            return block.is_title, block.element.tag == "h1", in_article, next_prose

        return max(indices, key=rank_key, default=None)

    def _body(self, indices: list[int], headline: int | None) -> Element:
        """Find the container with the most direct prose, halved per DOM step from the headline."""
        prose = Counter()
        for index in indices:
            prose[self._box_of(index)] += self.blocks[index].prose
        if headline is None:
            return max(prose, key=prose.get)
        headline_container = self._box_of(headline)
        return max(
            prose,
            key=lambda node: prose[node]
            / 2 ** headline_container.steps_to(node, _MAX_DOM_DISTANCE),
        )

    def _own_article(
        self, candidates: list[int], headline: int | None, body: Element
    ) -> list[int]:
        """Return the main ``article`` element's blocks. Others are teasers or, if nested, comments."""
        anchors = [body] if headline is None else [self.blocks[headline].element, body]
        for article in filter(None, map(self.article.get, anchors)):
            direct_blocks = [
                i for i in candidates if self.article[self.blocks[i].element] is article
            ]
            if any(self.blocks[index].prose for index in direct_blocks):
                return direct_blocks
            subtree_blocks = [
                index for index in candidates if index in self.span[article]
            ]
            if any(self.blocks[index].prose for index in subtree_blocks):
                return subtree_blocks
        return []

    def _reach(
        self, following: list[int], headline: int, body: Element
    ) -> tuple[list, list]:
        """Return the core headline and body blocks, and their possible continuations.

        Continuations lie between core blocks, or in containers similar to one on the path to the body.
        """
        path = set()
        for element in body.lineage():
            path.add(element)
            if headline in self.span[element]:
                break
        core = [i for i in following if i in self.span[body] or self._box_of(i) in path]
        signatures = {element.look for element in path if _may_be_continued(element)}
        similar_elements = (
            e for e in self.span if e.look in signatures and e not in path
        )
        continuations = {
            index for node in similar_elements for index in self.span[node]
        }
        outer_container = element.parent and self.box[element.parent]

        def is_nearby(index: int) -> bool:
            in_outer_container = (
                self._box_of(index) is outer_container
                and outer_container.tag not in _PAGE_TAGS
            )
            return index < core[-1] or index in continuations or in_outer_container

        return core, list(filter(is_nearby, following))

    def _threads(self, after: int) -> list[int]:
        """Find reader comments and their heading: similar containers with a byline, then prose."""
        posts = defaultdict(list)
        for element, span in self.span.items():
            if span.start > after and len(span) > 1 and element.tag in _POST_TAGS:
                first = self.blocks[span.start]
                if _is_byline(first) and self._prose(element) > 2 * first.prose:
                    posts[element.look].append(span)
        indices = []
        for first, *rest in posts.values():
            if rest and not (indices and first.start <= indices[-1]):
                has_heading = self.blocks[first.start - 1].is_heading
                indices.extend(range(first.start - has_heading, rest[-1].stop))
        return indices

    def _nearest(
        self, tags: frozenset[str] | set[str]
    ) -> dict[Element | None, Element | None]:
        nearest = {None: None}
        for element in self.span:
            nearest[element] = (
                element if element.tag in tags else nearest[element.parent]
            )
        return nearest

    def _box_of(self, index: int) -> Element:
        return self.box[self.blocks[index].element]

    def _prose(self, element: Element) -> int:
        span = self.span[element]
        return self._prose_before[span.stop] - self._prose_before[span.start]


def _first_block_by_element(
    indexed_blocks: Iterable[tuple[int, TextBlock]],
) -> dict[Element, int]:
    """Map each element to the index of the first block in its subtree, parents first."""
    first_block = {}
    for index, block in indexed_blocks:
        element, unvisited = block.element, []
        while element is not None and element not in first_block:
            unvisited.append(element)
            element = element.parent
        first_block.update(dict.fromkeys(reversed(unvisited), index))
    return first_block


def _may_be_continued(element: Element) -> bool:
    """Return whether an element is distinctive enough to match continuations against.

    Table cells and top-level containers without a class look alike regardless of their content.
    """
    if element.classes or element.tag == "section":
        return True
    return element.tag == "div" and element.parent.tag not in _PAGE_TAGS


def _is_byline(block: TextBlock) -> bool:
    return block.words <= _MAX_BYLINE_WORDS and not (
        block.is_heading or block.ends_sentence
    )
