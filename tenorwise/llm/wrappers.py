"""Wrapper induction: infer union-free regular expressions over tags and text by aligning pages.

Based on Crescenzi, Mecca and Merialdo (2001). Each page is represented by the most specific
expression that matches it, with any number of same-label siblings collapsed into one repeated part.
Two expressions are generalised by aligning them level by level. Text that differs becomes a slot.
Running text missing from one side becomes optional, and parts that appear in different orders form
a repeated group. A container missing from one side becomes a wildcard for any markup, so a wrapper
does not grow with the number of pages. No step depends on the number of pages, siblings or levels.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence, Set
from dataclasses import dataclass, field
from typing import Self

import xxhash

from tenorwise.llm.html_blocks import (
    HEADING_TAGS,
    RUNNING_TEXT_TAGS,
    TEXT_TAG,
    ContentHint,
    Page,
)

ANY_MARKUP = "#any"

# Label suffix for elements whose markup identifies them as a header or boilerplate.
MARKED = "!"


@dataclass(slots=True, eq=False, repr=False)
class Pattern:
    """A text node or an element with child ``parts`` keyed by label, plus statistics across pages.

    Attributes:
        reach: index of the last sibling this part may follow. If that sibling comes after this
            part, they form a repeated group.
        pages, holders, seen: number of pages containing this part, number of parent elements
            containing it, and total number of occurrences.
        chars: total number of non-link characters.
        wordings: number of distinct texts per page, summed over all pages.
        constants: hashes of the texts that appear in this position on every page.
    """

    reach: int = 0
    pages: int = 0
    holders: int = 0
    seen: int = 0
    chars: int = 0
    wordings: int = 0
    constants: Set[int] = frozenset()
    parts: dict[str, "Pattern"] = field(default_factory=dict)

    @classmethod
    def of(cls, page: Page, labels: Sequence[str]) -> Self:
        """Build the pattern for a single page, given one label per node."""
        root = cls(
            pages=1, holders=1, seen=1, constants={hash_text("\n".join(page.words))}
        )
        patterns, positions, last_parent = [root], {}, {}
        max_positions = [0] * len(labels)
        for node in range(1, len(labels)):
            parent = page.parents[node]
            siblings = patterns[parent].parts
            if (part := siblings.get(labels[node])) is None:
                part = siblings[labels[node]] = cls(pages=1, constants=set())
                positions[part] = len(siblings) - 1
            max_positions[parent] = max(max_positions[parent], positions[part])
            part.reach = max(part.reach, max_positions[parent])
            part.holders += last_parent.get(part) != parent
            part.seen += 1
            last_parent[part] = parent
            if page.words[node]:
                part.chars += page.plain[node]
                part.constants.add(hash_text(page.words[node]))
                part.wordings = len(part.constants)
            patterns.append(part)
        return root

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize a pattern produced by :meth:`to_json`."""
        patterns = []
        for parent, label, *stats, constants in json.loads(text):
            patterns.append(cls(*stats, frozenset(constants)))
            if parent is not None:
                patterns[parent].parts[label] = patterns[-1]
        return patterns[0]

    def to_json(self) -> str:
        """Serialize the pattern as a flat JSON list of its parts."""
        rows = [
            (
                *location,
                p.reach,
                p.pages,
                p.holders,
                p.seen,
                p.chars,
                p.wordings,
                sorted(p.constants),
            )
            for *location, p in self.walk()
        ]
        return json.dumps(rows, separators=(",", ":"))

    @property
    def is_of_one_page(self) -> bool:
        """Whether only duplicates of one page were aligned, so no template can be inferred."""
        return bool(self.constants)

    @property
    def varies(self) -> bool:
        """Whether any page has non-constant text in this position."""
        return self.wordings > self.pages * len(self.constants)

    def walk(self) -> list[tuple[int | None, str, "Pattern"]]:
        """Return ``(parent index, label, part)`` for every part, in breadth-first order."""
        entries = [(None, "#page", self)]
        for index, (_, _, pattern) in enumerate(entries):
            entries += [(index, *part) for part in pattern.parts.items()]
        return entries

    def shape(self) -> int:
        """Hash the labels and groups. Merging patterns of the same shape is order-independent."""
        return hash_text(
            str([(parent, label, p.reach) for parent, label, p in self.walk()])
        )

    def matches(self, page: Page, labels: Sequence[str]) -> list["Pattern"]:
        """Return the part aligned with each page node, or an empty pattern for unmatched nodes."""
        parts = [self]
        for parent, label in zip(page.parents[1:], labels[1:]):
            parts.append(parts[parent].parts.get(label, _EMPTY_PATTERN))
        return parts

    def groups(self) -> Iterator[list[str]]:
        """Yield the labels of parts that repeat together. Other parts form singleton groups."""
        group, reach = [], 0
        for position, (label, part) in enumerate(self.parts.items()):
            group.append(label)
            if (reach := max(reach, part.reach)) <= position:
                yield group
                group = []

    def expression(self) -> str:
        """Render the pattern as a regular expression.

        ``#slot`` is variable text, ``#fixed`` is constant text and ``#any`` is any markup.
        """
        rendered = {}
        for _, label, pattern in reversed(self.walk()):
            child_exprs = []
            for group in pattern.groups():
                parts = [pattern.parts[label] for label in group]
                if len(parts) > 1:
                    child_exprs.append(
                        f"({''.join(f'({rendered.pop(part)})?' for part in parts)})+"
                    )
                    continue
                is_optional = parts[0].holders < pattern.seen and group != [ANY_MARKUP]
                quantifier = ("", "+", "?", "*")[
                    2 * is_optional + (parts[0].seen > parts[0].holders)
                ]
                child_exprs.append(
                    f"({rendered.pop(parts[0])}){quantifier}"
                    if quantifier
                    else rendered.pop(parts[0])
                )
            leaf_exprs = {
                ANY_MARKUP: ANY_MARKUP,
                TEXT_TAG: "#slot" if pattern.varies else "#fixed",
            }
            rendered[pattern] = leaf_exprs.get(
                label, f"<{label}>{''.join(child_exprs)}</>"
            )
        return rendered[self]


_EMPTY_PATTERN = Pattern()


def hash_text(text: str) -> int:
    """Return the 63-bit hash that identifies a text in a wrapper."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def is_container(label: str) -> bool:
    """Return whether a label is template structure rather than author-written running text."""
    return label not in RUNNING_TEXT_TAGS


def tag_labels(page: Page) -> list[str]:
    """Label each node by tag, appending ``MARKED`` if it has a content hint."""
    return [
        m.tag if m.hint is ContentHint.NONE else m.tag + MARKED for m in page.markups
    ]


def named_labels(page: Page) -> list[str]:
    """Extend the tag labels with each node's name or, if unnamed, the kind of its first child."""
    labels = []
    next_nodes = zip([*page.markups[1:], None], [*page.parents[1:], None])
    for node, (markup, (next_markup, next_parent)) in enumerate(
        zip(page.markups, next_nodes)
    ):
        label = markup.tag
        if markup.name:
            label += f".{markup.name}"
        elif label in ("div", "section", "td") and next_parent == node:
            if next_markup.tag in HEADING_TAGS:
                label += ":headline" if next_markup.tag == "h1" else ":heading"
            elif next_markup.tag not in RUNNING_TEXT_TAGS:
                label += ":boxes"
        labels.append(label if markup.hint is ContentHint.NONE else label + MARKED)
    return labels


def generalise(a: Pattern, b: Pattern) -> Pattern:
    """Merge ``a`` and ``b`` into a pattern that matches every page matched by either."""
    root = _sum_pattern_stats(a, b)
    stack = [(root, a, b)]
    while stack:
        merged, a, b = stack.pop()
        for label, reach in _align_part_labels(a, b).items():
            part_a = a.parts.get(label, _EMPTY_PATTERN)
            part_b = b.parts.get(label, _EMPTY_PATTERN)
            part = merged.parts[label] = _sum_pattern_stats(part_a, part_b, reach)
            if part_a.parts or part_b.parts:
                stack.append((part, part_a, part_b))
    return root


def _sum_pattern_stats(a: Pattern, b: Pattern, reach: int = 0) -> Pattern:
    return Pattern(
        reach,
        a.pages + b.pages,
        a.holders + b.holders,
        a.seen + b.seen,
        a.chars + b.chars,
        a.wordings + b.wordings,
        a.constants & b.constants,
    )


def _align_part_labels(a: Pattern, b: Pattern) -> dict[str, int]:
    """Merge both patterns' child labels into one order, each with a ``reach`` that covers both."""
    a_reaches, b_reaches = (
        [(label, part.reach) for label, part in side.parts.items()] for side in (a, b)
    )
    if a_reaches == b_reaches:
        return dict(a_reaches)
    unmatched = a.parts.keys() ^ b.parts.keys()
    label_map = {
        label: ANY_MARKUP if label in unmatched and is_container(label) else label
        for label in (*a.parts, *b.parts)
    }

    # Insert each label found only in b after the closest preceding label shared by both patterns.
    a_labels = dict.fromkeys(map(label_map.get, a.parts))
    insert_after = defaultdict(list)
    last_shared = None
    for label in dict.fromkeys(map(label_map.get, b.parts)):
        if label in a_labels:
            last_shared = label
        else:
            insert_after[last_shared].append(label)
    order = insert_after[None] + [
        label for anchor in a_labels for label in (anchor, *insert_after[anchor])
    ]

    positions = {label: position for position, label in enumerate(order)}
    reaches = dict(positions)
    for side in (a, b):
        max_position = 0
        for group in side.groups():
            labels = [label_map[label] for label in group]
            max_position = max(max_position, *map(positions.get, labels))
            reaches |= {label: max(reaches[label], max_position) for label in labels}
    return reaches
