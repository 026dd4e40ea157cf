"""Main content extraction: select the text blocks that make up a page's article.

The search descends into the highest-scoring container until a node's own body text scores at least
as high as each of its child containers. From that core node it walks back up the tree, adding titles
and continuations of the text. Within the selected extent, headings, lists and tables are kept
intact, and only boilerplate, static notices and link-heavy containers are removed.
"""

from collections.abc import Mapping

from tenorwise.llm.html_blocks import HEADING_TAGS, PARAGRAPH_TAGS, TEXT_TAG
from tenorwise.llm.page_regions import MAX_BYLINE_CHARS, PageRegions
from tenorwise.llm.templates import FoldedPage, has_own_text
from tenorwise.llm.wrappers import Pattern

# An untitled container is selected on its own if it outscores every sibling by more than this factor.
DOMINANCE_RATIO = 1.5


def extract_article_text(
    folded_page: FoldedPage, wrappers: Mapping[str, Pattern]
) -> str:
    """Extract a page's article text using its groups' ``wrappers``. Ties go to the first region."""
    blocks = _ArticleExtent(
        PageRegions(folded_page.page, folded_page.evidence(wrappers))
    ).blocks()
    if not blocks and wrappers and not any(map(has_own_text, wrappers.values())):
        # Pages that differ only in boilerplate are duplicates, not pure template: retry without wrappers.
        return extract_article_text(folded_page, {})
    return " ".join(folded_page.page.words[block] for block in blocks)


class _ArticleExtent:
    """The DOM subtrees that make up an article. ``taken`` holds their root nodes."""

    def __init__(self, regions: PageRegions):
        self.regions = regions
        self.page = regions.page
        self.tags = regions.tags
        self.core = self._core()
        self.taken: list[int] = []
        self.has_headline = self.has_title = self.is_whole = False
        core_child, container = None, self.core
        while core_child != 0:
            self._widen(container, core_child)
            core_child = container
            container = self.page.parents[container]

    def _core(self) -> int:
        regions, core = self.regions, 0
        while True:
            candidates = (
                node for node in regions.children[core] if regions.weight[node]
            )
            containers = [node for node in candidates if not regions.is_running(node)]
            best = max(containers, key=regions.score, default=None)
            if best is None or regions.running_score(core) >= regions.score(best):
                return core
            core = best

    def _widen(self, container: int, core_child: int | None) -> None:
        """Add the children of ``container`` that belong to the article.

        ``core_child`` is the child that contains the core node, or None if ``container`` is the core.
        """
        regions = self.regions
        children = [
            node for node in regions.children[container] if regions.blocks[node]
        ]
        is_frame, title = regions.is_frame(container), self._title_among(
            children, core_child
        )
        selected, anchors, include_siblings = [], [], False
        if title and (self.is_whole or is_frame and not regions.is_running(title)):
            selected, title = [self._heading_of(title)], None
        if not self.is_whole and (core_child is None or title or not is_frame):
            anchors = [
                node
                for node in children
                if node == title or self._is_prose(node, core_child)
            ]
            include_siblings = bool(anchors) or regions.in_article[container]
        if is_frame and anchors:
            anchors += [
                node for node in children if node > anchors[0] and self._continues(node)
            ]
        if core_child is not None:
            anchors += [core_child, *self._kin(core_child, children, is_frame)]

        first = min(anchors, default=0)
        last = max(anchors, default=0)
        for node in children:
            is_content_sibling = (
                include_siblings and not is_frame and not regions.is_appendage(node)
            )
            if node != core_child and (first <= node <= last or is_content_sibling):
                selected.append(node)
        self.taken += selected
        self.has_headline |= any(regions.headlines[node] for node in selected)
        first_content = next(
            (n for n in selected if regions.weight[n] or regions.titles[n]), None
        )
        if first_content and (core_child is None or first_content < core_child):
            self.has_title = bool(
                title or regions.titles[regions.first_text(first_content)]
            )
        is_titled_container = self.has_headline and not regions.in_article[container]
        self.is_whole |= self.tags[container] == "article" or is_titled_container

    def _title_among(self, children: list[int], core_child: int | None) -> int | None:
        """Find the nearest node before ``core_child`` with the headline, or else with only headings."""
        regions = self.regions
        if self.has_headline:
            return None
        preceding = (
            children
            if core_child is None
            else [node for node in reversed(children) if node < core_child]
        )
        candidates = [node for node in preceding if regions.headlines[node]]
        if not self.has_title and core_child is not None:
            candidates += [
                node
                for node in preceding
                if regions.titles[node]
                and (
                    regions.in_header[node]
                    or regions.titles[node] == regions.blocks[node]
                )
            ]
        return next(iter(candidates), None)

    def _heading_of(self, subtree: int) -> int:
        """Return the last heading in ``subtree``, or its container if that has only prose and titles."""
        regions, parents = self.regions, self.page.parents
        titles = regions.headlines if regions.headlines[subtree] else regions.titles
        heading = parents[
            max(n for n in range(subtree, regions.ends[subtree]) if titles[n])
        ]
        container = max(parents[heading], subtree)
        text_nodes = [
            node
            for node in range(container, regions.ends[container])
            if self.page.words[node]
        ]
        is_prose = all(
            regions.weight[node] or regions.titles[node] for node in text_nodes
        )
        return container if is_prose else heading

    def _is_prose(self, node: int, core_child: int | None) -> bool:
        """Check whether a node is non-template body text.

        In ancestors of the core node, short bare text such as a date or author name is excluded.
        """
        is_byline = (
            core_child
            and self.tags[node] == TEXT_TAG
            and len(self.page.words[node]) <= MAX_BYLINE_CHARS
        )
        return (
            bool(self.regions.weight[node])
            and self.regions.is_running(node)
            and not is_byline
        )

    def _is_chapter(self, node: int) -> bool:
        starts_with_title = self.regions.titles[self.regions.first_text(node)] > 0
        return self.tags[node] == "section" and starts_with_title

    def _continues(self, node: int) -> bool:
        is_text = self.regions.has_flow(node) or self._is_chapter(node)
        return is_text and not self.regions.is_appendage(node)

    def _kin(self, core_child: int, children: list[int], is_frame: bool) -> list[int]:
        """Return the siblings of ``core_child`` that are part of the same article."""
        regions = self.regions
        slots = self.regions.evidence.slots
        markups = self.page.markups
        if self.tags[core_child] == "article" or self.is_whole and is_frame:
            return []
        siblings = [
            node
            for node in children
            if node != core_child
            and regions.weight[node]
            and not regions.is_running(node)
            if self.tags[node] != "article"
            if regions.is_appendage(core_child) or not regions.is_appendage(node)
        ]

        def repeats_pattern(node: int) -> bool:
            """Check whether ``node`` matches the wrapper pattern of ``core_child`` down to the core."""
            if (
                slots[node] is not slots[core_child]
                or markups[node].classes != markups[core_child].classes
            ):
                return False
            is_layout = (
                is_frame and not markups[node].name and regions.blocks[core_child] > 1
            )
            is_static = regions.first_text(node) in regions.evidence.fixed
            has_core_slot = slots[self.core] in slots[node : regions.ends[node]]
            return has_core_slot and not is_static and (self.has_title or not is_layout)

        related = list(filter(repeats_pattern, siblings))
        if self.tags[core_child] == "section":
            related += filter(self._is_chapter, siblings)
        if siblings and not (self.has_title or self.is_whole):
            min_score = regions.score(core_child) / DOMINANCE_RATIO
            candidates = [node for node in siblings if regions.score(node) >= min_score]
            all_single_block = candidates and all(
                regions.blocks[node] == 1 for node in (core_child, *candidates)
            )
            related += (
                [node for node in siblings if regions.blocks[node] == 1]
                if all_single_block
                else candidates
            )
        return related

    def blocks(self) -> list[int]:
        """Return the text nodes in the extent that belong to the article, in document order."""
        regions = self.regions
        page = self.page
        slots = self.regions.evidence.slots
        # Map each node to its enclosing unit: a whole heading, paragraph, list or table, or a text
        # node directly inside a container.
        unit_by_node = {}
        for subtree in sorted(self.taken):
            for node in range(subtree, regions.ends[subtree]):
                if page.parents[node] in unit_by_node:
                    unit_by_node[node] = unit_by_node[page.parents[node]]
                elif self.tags[node] == "table" or regions.is_running(node):
                    unit_by_node[node] = node
        text_nodes = [
            node
            for node in unit_by_node
            if page.words[node] and not regions.dropped[node]
        ]
        content_nodes = [node for node in text_nodes if regions.weight[node]]
        non_link_slots = {
            slots[node]
            for node in content_nodes
            if 2 * page.plain[node] >= len(page.words[node])
        }

        def should_keep(node: int, is_next_kept: bool) -> bool:
            unit = unit_by_node[node]
            if regions.titles[node]:
                return True
            if unit == node:
                is_byline = (
                    regions.in_header[node]
                    and len(page.words[node]) <= MAX_BYLINE_CHARS
                )
                return (
                    regions.own_blocks[node] > 0
                    and slots[node] in non_link_slots
                    and not is_byline
                )
            if (
                not regions.weight[page.parents[unit]]
                and slots[node] not in non_link_slots
            ):
                return False
            if regions.own_blocks[unit] or self.tags[unit] in HEADING_TAGS:
                return regions.own_blocks[unit] > 0 or is_next_kept
            is_plain_paragraph = (
                self.tags[unit] in PARAGRAPH_TAGS and not page.markups[unit].name
            )
            is_within_content = (
                regions.in_article[node] or content_nodes[0] < node < content_nodes[-1]
            )
            return (
                is_plain_paragraph
                and is_within_content
                and regions.weight[page.parents[unit]] > 0
            )

        article_nodes, is_kept = [], False
        for text_node in reversed(text_nodes):
            if is_kept := should_keep(text_node, is_kept):
                article_nodes.append(text_node)
        return article_nodes[::-1]
