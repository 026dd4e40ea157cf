"""Group a host's pages by template and derive per-node features from each group's wrapper.

Each page belongs to four groups within its host: pages with the same outermost containers, pages
with the same named containers throughout, pages with the same containers ignoring names, and all
pages. Each group has its own wrapper, so what is learned about a template does not depend on how
many other pages the host has. The broader groups are fallbacks for pages with few similar pages,
for example when a container has a different id on every page, or when a page is the only one
without comments. Every page is aligned with all four wrappers.
"""

from collections.abc import Mapping
from functools import cached_property
from typing import NamedTuple

from tenorwise.llm.html_blocks import HEADING_TAGS, Page
from tenorwise.llm.wrappers import (
    MARKED,
    Pattern,
    is_container,
    named_labels,
    tag_labels,
    hash_text,
)

HOST_TEMPLATE_KEY = "host"

# Group kinds whose pages are aligned by named labels. The others are aligned by tag only.
NAMED_KINDS = ("outline", "named")


class TemplateEvidence(NamedTuple):
    """Features of a page's nodes, derived from the other pages in its template groups.

    Attributes:
        slots: for each node, the part of the page's own pattern that it maps to.
        fixed: text nodes with the same text and position on every page of some group.
        varying: the remaining text nodes in positions that every page of some group fills.
        usual: each text node's non-link character count, scaled to its slot's mean; 0 if fixed.
        times: for each node, the mean number of same-label siblings, including itself.
    """

    slots: list[Pattern]
    fixed: set[int]
    varying: set[int]
    usual: list[float]
    times: list[float]


class FoldedPage:
    """A page with its single-page patterns and template group keys."""

    def __init__(self, page: Page):
        self.page = page
        self._names = named_labels(page)
        self._tags = tag_labels(page)
        self._named = Pattern.of(page, self._names)

    @cached_property
    def keys(self) -> tuple[str, ...]:
        return (
            _make_template_key("outline", self._outline()),
            _make_template_key("named", self._box_paths(self._names)),
            _make_template_key("unnamed", self._box_paths(self._tags)),
            HOST_TEMPLATE_KEY,
        )

    def patterns(self) -> dict[tuple[str, ...], Pattern]:
        """Return the name-based and tag-based patterns, keyed by the groups that use each."""
        return {
            self.keys[:2]: self._named,
            self.keys[2:]: Pattern.of(self.page, self._tags),
        }

    def evidence(self, wrappers: Mapping[str, Pattern]) -> TemplateEvidence:
        """Align the page with its groups' ``wrappers``, which must be in ``keys`` order."""
        page = self.page
        text_hashes = {
            node: hash_text(text) for node, text in enumerate(page.words) if text
        }
        group_results, named_matches = [], []
        for key, wrapper in wrappers.items():
            is_named = key.startswith(NAMED_KINDS)
            parts = wrapper.matches(page, self._names if is_named else self._tags)
            constant = {
                node
                for node, digest in text_hashes.items()
                if digest in parts[node].constants
            }
            on_all_pages = {
                node for node in text_hashes if parts[node].pages == wrapper.pages
            }
            group_results.append((constant, on_all_pages - constant))
            named_matches += [parts] * is_named

        all_varying = set().union(*(varying for _, varying in group_results))
        template_nodes = (
            constant
            for constant, varying in group_results
            if not self._are_copies(constant, varying, all_varying)
        )
        fixed = set().union(*template_nodes)

        slots = self._named.matches(page, self._names)
        best_matches = slots
        for parts in reversed(named_matches):
            best_matches = [
                part if part.pages else fallback
                for part, fallback in zip(parts, best_matches)
            ]
        fixed_slots = {slots[node] for node in fixed}
        scaled_chars = [0.0] * len(slots)
        for node in text_hashes.keys() - fixed:
            if non_link_chars := page.plain[node]:
                mean_chars = (
                    0
                    if slots[node] in fixed_slots
                    else best_matches[node].chars / best_matches[node].pages
                )
                scaled_chars[node] = (
                    non_link_chars * mean_chars / slots[node].chars or non_link_chars
                )
        mean_repeats = [part.seen / part.holders for part in best_matches]
        return TemplateEvidence(
            slots, fixed, all_varying - fixed, scaled_chars, mean_repeats
        )

    def _are_copies(
        self, constant: set[int], varying: set[int], all_varying: set[int]
    ) -> bool:
        """Return whether a group contains duplicates of one article rather than a shared template.

        This is the case when all titles are constant within the group, and at least one of them
        varies in a broader group or is the ``h1`` of an ``article`` element.
        """
        tags, parents = self._tags, self.page.parents
        titles = {
            node for node in constant | varying if tags[parents[node]] in ("h1", "h2")
        }
        return titles.isdisjoint(varying) and any(
            node in all_varying
            or tags[parents[node]] == "h1"
            and self._is_in_article(node)
            for node in titles
        )

    def _is_in_article(self, node: int) -> bool:
        markups = self.page.markups
        parents = self.page.parents
        container = parents[parents[node]]
        return "article" in (markups[container].tag, markups[parents[container]].tag)

    def _box_paths(self, labels: list[str]) -> set[str]:
        paths = [""]
        for parent, label in zip(self.page.parents[1:], labels[1:]):
            is_running_text = not is_container(label)
            paths.append(
                paths[parent]
                if is_running_text
                else f"{hash_text(paths[parent] + label):x}"
            )
        return set(paths)

    def _outline(self) -> set[str]:
        """Return the outermost container labels, down to the first level with more than one."""
        outline, current = set(), self._named
        while True:
            containers = [
                label
                for label in current.parts
                if is_container(label) and label != "head"
            ]
            outline.update(containers)
            if len(containers) != 1:
                return outline
            current = current.parts[containers[0]]


def _make_template_key(kind: str, paths: set[str]) -> str:
    return f"{kind}:{hash_text(' '.join(sorted(paths))):x}"


def has_own_text(wrapper: Pattern) -> bool:
    """Return whether any non-link text varies outside headings and marked boilerplate."""
    is_eligible = []
    for parent, label, part in wrapper.walk():
        is_content = not label.endswith(MARKED) and label not in HEADING_TAGS
        is_eligible.append(is_content and (parent is None or is_eligible[parent]))
        if is_eligible[-1] and part.varies and part.chars:
            return True
    return False
