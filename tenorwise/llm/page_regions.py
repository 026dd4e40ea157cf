"""Score a page's containers by how much of their text varies from page to page.

Markup is only a prior. A class name that marks a container as boilerplate is trusted unless the
article could not be anywhere else, and an ``article`` element only doubles the score.
"""

from collections.abc import Iterable
from itertools import accumulate

from tenorwise.llm.html_blocks import (
    HEADING_TAGS,
    RUNNING_TEXT_TAGS,
    TEXT_TAG,
    ContentHint,
    Page,
    hint_of_name,
)
from tenorwise.llm.templates import TemplateEvidence

# Score multipliers for a container that has a run of paragraphs, a title, or an article or main
# element, and for secondary content: a header, a comment thread or a widget with a fixed title.
FLOW_PRIOR = 6
TITLE_PRIOR = 3
SEMANTIC_PRIOR = 2
APPENDAGE_PRIOR = 1 / 3

# Maximum length of a byline, such as an author name or a date.
MAX_BYLINE_CHARS = 48

CONTAINER_TAGS = frozenset("article div form main section".split())

# Layout elements, whose children are independent regions rather than continuous text.
_LAYOUT_TAGS = frozenset("#page html body table tbody tr".split())
_NON_BYLINE_TAGS = frozenset("h1 h2 h3 p blockquote pre".split())


class _SubtreeSums:
    """Subtree totals of a per-node value, backed by prefix sums."""

    def __init__(self, ends: list[int], values: Iterable[float]):
        self._ends = ends
        self._sums = [0, *accumulate(values)]

    def __getitem__(self, node: int) -> float:
        return self._sums[self._ends[node]] - self._sums[node]


class PageRegions:
    """The nodes of a page, with content statistics for each subtree.

    Attributes:
        ends: for each node, the index of the first node after its subtree.
        dropped: whether the node or one of its ancestors is boilerplate.
        weight: the amount of varying text in the subtree, excluding links and boilerplate.
        blocks, own_blocks: the number of non-boilerplate text blocks, and how many of those are
            not fixed template text.
        headlines, titles: how many of the latter are ``h1`` headings, and headings of any level.
    """

    def __init__(self, page: Page, evidence: TemplateEvidence):
        self.page, self.evidence = page, evidence
        self.tags = [markup.tag for markup in page.markups]
        self.nodes = nodes = range(len(self.tags))
        self.children: list[list[int]] = [[] for _ in nodes]
        self.ends = [node + 1 for node in nodes]
        self._next_text = [0] * (len(nodes) + 1)
        for node in nodes[1:]:
            self.children[page.parents[node]].append(node)
        for node in reversed(nodes):
            self.ends[page.parents[node]] = max(
                self.ends[page.parents[node]], self.ends[node]
            )
            self._next_text[node] = (
                node if page.words[node] else self._next_text[node + 1]
            )
        self._all_blocks = self._tally(map(bool, page.words))
        self.in_article = self._inside(tag == "article" for tag in self.tags)
        self.in_header = self._inside(
            markup.hint is ContentHint.HEADER for markup in page.markups
        )
        self._in_masthead = self._inside(
            markup.hint is ContentHint.HEADER and self.is_frame(parent)
            for markup, parent in zip(page.markups, page.parents)
        )
        # Two passes: drop definite boilerplate first, then classify ambiguous markup from the rest.
        self._measure(
            self._inside(
                markup.hint is ContentHint.FURNITURE for markup in page.markups
            )
        )
        self._measure(self._inside(map(self._is_furniture, nodes)))

    def first_text(self, node: int) -> int:
        """Return the first text block of an element, which must contain at least one."""
        return self._next_text[node]

    def is_frame(self, node: int) -> bool:
        """Return whether an element is a layout wrapper, whose children need not be related."""
        has_all_blocks = self._all_blocks[node] == self._all_blocks[0]
        return not self.in_article[node] and (
            self.tags[node] in _LAYOUT_TAGS or has_all_blocks
        )

    def is_running(self, node: int) -> bool:
        """Return whether a node is running text. Data tables qualify, but layout tables do not."""
        if self.tags[node] != "table":
            return self.tags[node] in RUNNING_TEXT_TAGS
        descendants = list(self.children[node])
        for child in descendants:
            descendants += (
                self.children[child]
                if self.tags[child] in ("thead", "tbody", "tr")
                else []
            )
        if any(self.tags[child] in ("th", "caption") for child in descendants):
            return True
        is_flat = all(
            self.blocks[child] <= 1 for child in descendants if self.tags[child] == "td"
        )
        return is_flat and self.page.parents[node] in self._with_prose

    def is_appendage(self, node: int) -> bool:
        """Return whether a container is mostly comments or teasers, or starts with such a label."""
        if self.tags[node] not in CONTAINER_TAGS or self.headlines[node]:
            return False
        leading_text = self.page.words[self.first_text(node)]
        has_label = (
            len(leading_text) <= MAX_BYLINE_CHARS
            and hint_of_name(leading_text) is ContentHint.LIKELY_FURNITURE
        )
        is_section = (
            self.tags[node + 1] in ("h2", "h3") and self.evidence.times[node] > 1
        )
        is_thread = 2 * self._in_records[node] > self.weight[node] and not is_section
        return has_label or is_thread

    def has_flow(self, node: int) -> bool:
        """Return whether an element contains a run of paragraphs."""
        return self._flows[node] > 0

    def score(self, container: int) -> float:
        """Score how likely ``container`` is to hold the article, relative to its siblings."""
        first_block = self.first_text(container)
        is_template_text = first_block in self.evidence.fixed or (
            self.headlines[0] and first_block not in self.evidence.varying
        )
        is_widget = (
            self.tags[container + 1] in HEADING_TAGS
            and is_template_text
            and not self.headlines[container]
        )
        if is_widget or self.in_header[container] or self.is_appendage(container):
            prior = APPENDAGE_PRIOR
        else:
            prior = TITLE_PRIOR if self._has_title(container) else 1
        prior *= FLOW_PRIOR if self.has_flow(container) else 1
        return (
            self._once[container]
            * prior
            * (SEMANTIC_PRIOR if self._semantic[container] else 1)
        )

    def running_score(self, container: int) -> float:
        """Return the :meth:`score` of the running text directly under ``container``."""
        text_children = list(filter(self.is_running, self.children[container]))
        prior = TITLE_PRIOR if any(map(self._has_title, text_children)) else 1
        prior *= FLOW_PRIOR if any(map(self._is_paragraph, text_children)) else 1
        return sum(self._once[child] for child in text_children) * prior

    def _has_title(self, node: int) -> bool:
        return (self.headlines if self.headlines[0] else self.titles)[node] > 0

    def _tally(self, values: Iterable[float]) -> _SubtreeSums:
        return _SubtreeSums(self.ends, values)

    def _inside(self, flags: Iterable[bool]) -> list[bool]:
        """Return, for each node, whether it or any of its ancestors is set in ``flags``."""
        propagated = list(flags)
        for node, parent in enumerate(self.page.parents):
            propagated[node] = propagated[node] or propagated[parent]
        return propagated

    def _measure(self, dropped: list[bool]) -> None:
        page = self.page
        evidence = self.evidence
        tags = self.tags
        parents = self.page.parents
        self.dropped = dropped
        is_block = [
            bool(words) and not is_dropped
            for words, is_dropped in zip(page.words, dropped)
        ]
        text_sizes = [
            size * included for size, included in zip(evidence.usual, is_block)
        ]
        is_content = [
            included and node not in evidence.fixed
            for node, included in enumerate(is_block)
        ]
        is_title = [
            included and self._can_be_title(node)
            for node, included in enumerate(is_content)
        ]
        self.weight, self.blocks = self._tally(text_sizes), self._tally(is_block)
        self.own_blocks, self.titles = self._tally(is_content), self._tally(is_title)
        self.headlines = self._tally(
            t and tags[p] == "h1" for t, p in zip(is_title, parents)
        )

        # Down-weight repeated records so that the whole list counts as a single record.
        scales, paragraph_counts, self._with_prose = (
            [1.0] * len(tags),
            [0] * len(tags),
            set(),
        )
        for node, parent in enumerate(parents):
            scales[node] = scales[parent]
            if evidence.times[node] > 1 and not dropped[node]:
                scales[node] /= evidence.times[node] if self._is_record(node) else 1
                paragraph_counts[parent] += scales[node] == 1 and self._is_paragraph(
                    node
                )
            if text_sizes[node] and tags[parent] in _NON_BYLINE_TAGS:
                self._with_prose.add(parents[parent])
        self._flows = self._tally(paragraph_counts)
        self._once = self._tally(
            size * scale for size, scale in zip(text_sizes, scales)
        )
        self._in_records = self._tally(
            size * (scale < 1) for size, scale in zip(text_sizes, scales)
        )
        self._semantic = self._tally(
            tag in ("article", "main") and scale == 1 and not is_dropped
            for tag, scale, is_dropped in zip(tags, scales, dropped)
        )

    def _can_be_title(self, text_node: int) -> bool:
        """Return whether a text block is a heading, rather than just a link or the site name."""
        tag = self.tags[self.page.parents[text_node]]
        if tag not in HEADING_TAGS:
            return False
        is_known_content = (
            text_node in self.evidence.varying or self.in_article[text_node]
        )
        if self.page.plain[text_node]:
            return is_known_content or not self._in_masthead[text_node]
        return is_known_content and (tag == "h1" or self.in_header[text_node])

    def _is_paragraph(self, node: int) -> bool:
        is_repeated = self.evidence.times[node] > 1 and self.tags[node] in (
            "p",
            "div",
            TEXT_TAG,
        )
        return is_repeated and self.blocks[node] == 1 and self.weight[node] > 0

    def _is_record(self, node: int) -> bool:
        """Return whether a repeated element starts with a byline or link, like a comment or teaser."""
        if (
            self.tags[node] not in ("article", "div", "li", "section")
            or self.headlines[node]
        ):
            return False
        first_block = self.first_text(node)
        is_short = len(self.page.words[first_block]) <= MAX_BYLINE_CHARS
        is_byline = (
            is_short
            and self.tags[self.page.parents[first_block]] not in _NON_BYLINE_TAGS
        )
        return self._all_blocks[node] > 1 and (
            is_byline or not self.page.plain[first_block]
        )

    def _is_furniture(self, node: int) -> bool:
        match self.page.markups[node].hint:
            case ContentHint.NONE:
                return False
            case ContentHint.HEADER:
                return not (self.in_article[node] or self.titles[node])
            case ContentHint.LIKELY_FURNITURE:
                return not (
                    self.tags[node] in CONTAINER_TAGS and self._holds_the_article(node)
                )
        return True

    def _holds_the_article(self, container: int) -> bool:
        """Return whether a container has all of the page's article signals, regardless of its name."""
        if self.headlines[container] < self.headlines[0] or not self.weight[container]:
            return False
        if (
            self.headlines[container]
            and self.first_text(container) in self.evidence.varying
        ):
            return True
        has_most_text = 2 * self._once[container] > self._once[
            0
        ] and not self.is_appendage(container)
        has_title = (
            self.headlines[container] > 0
            or self.titles[container] == self.titles[0] > 0
        )
        is_page_form = self.tags[container] == "form" and self.has_flow(container)
        return has_most_text and (
            has_title or is_page_form or self._semantic[container] > 0
        )
