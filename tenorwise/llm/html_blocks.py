"""Parse malformed HTML into a well-formed tree of block elements and text, of any depth."""

import html
import re
from collections import Counter
from enum import Enum, auto
from typing import NamedTuple

from tenorwise.llm.shipping import BoundedCache

# Pages that share a template repeat the same start tags, so parsed tags are cached.
TAG_CACHE_SIZE = 4096

TEXT_TAG = "#text"

# Running text elements: headings, paragraphs, and the lists and figures that appear among them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = frozenset("address blockquote p pre".split())
LIST_TAGS = frozenset(
    "dd details dl dt figcaption figure hgroup li ol summary ul".split()
)
RUNNING_TEXT_TAGS = HEADING_TAGS | PARAGRAPH_TAGS | LIST_TAGS | {TEXT_TAG}

# Inline elements, which do not end a text block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable page text.
SKIPPED_TAGS = "script style title textarea noscript template iframe svg".split()
# Open elements that a start tag implicitly closes. Any block also closes an open <p> or <head>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
# Elements and ARIA roles that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside button dialog footer label menu nav select".split())
BOILERPLATE_ROLES = frozenset(
    "alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
# A class or id marks boilerplate or a header if it has these keywords and any others are generic.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies footer menu nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sharing sidebar social sponsor sponsored "
    "subscribe widget".split()
)
HEADER_WORDS = frozenset("header masthead".split())
GENERIC_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons col column container content "
    "entry form global icons inline inner item items js left link links list main mobile outer "
    "page panel post posts primary reader right section signup site slot sticky stories story text "
    "this title tools top unit user wrap wrapper".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|({'|'.join(SKIPPED_TAGS)})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    rf"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class ContentHint(Enum):
    """The content type suggested by an element's markup. ``FURNITURE`` means boilerplate."""

    NONE = auto()
    HEADER = auto()
    LIKELY_FURNITURE = auto()
    FURNITURE = auto()


class StartTag(NamedTuple):
    """A parsed start tag. ``name`` is its normalized first class, or else a container's id."""

    tag: str
    name: str = ""
    classes: str = ""
    hint: ContentHint = ContentHint.NONE


class Page(NamedTuple):
    """Elements and text blocks as indexed nodes in document order. Node 0 is the page root.

    Nodes are stored in pre-order, so a page can be traversed with a loop instead of recursion.

    Attributes:
        words: the text of each block; empty for an element.
        plain: the number of characters of that text that are outside links.
    """

    markups: list[StartTag]
    parents: list[int]
    words: list[str]
    plain: list[int]


def hint_of_name(name: str) -> ContentHint:
    """Classify a full class or id: ``share-bar`` is boilerplate, but ``market-share`` is not."""
    keywords = {word.lower() for word in _NAME_WORD_RE.findall(name)} - GENERIC_WORDS
    if not keywords or not keywords <= BOILERPLATE_WORDS | HEADER_WORDS:
        return ContentHint.NONE
    return (
        ContentHint.HEADER if keywords <= HEADER_WORDS else ContentHint.LIKELY_FURNITURE
    )


def _parse_start_tag(tag: str, attributes: str) -> StartTag:
    if tag in ("html", "body"):
        return StartTag(tag)
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    classes = attrs.get("class", "")
    role = attrs.get("role", "").lower()
    # Ignore the id of a heading or paragraph: it is an anchor generated from the element's text.
    names = classes.split() + (
        [] if tag in RUNNING_TEXT_TAGS else attrs.get("id", "").split()
    )
    hints = set(map(hint_of_name, names))
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or is_hidden:
        hint = ContentHint.FURNITURE
    elif tag == "form" or ContentHint.LIKELY_FURNITURE in hints:
        hint = ContentHint.LIKELY_FURNITURE
    elif tag == "header" or ContentHint.HEADER in hints and tag in ("div", "section"):
        hint = ContentHint.HEADER
    else:
        hint = ContentHint.NONE
    name = "-".join(_NAME_WORD_RE.findall(names[0])).lower() if names else ""
    return StartTag(role if role in ("article", "main") else tag, name, classes, hint)


_START_TAG_CACHE = BoundedCache(
    lambda start_tag: _parse_start_tag(*start_tag), TAG_CACHE_SIZE
)


class _OpenElement(NamedTuple):
    """An open element, with the node index and tag of the block that contains its content."""

    tag: str
    block: int
    block_tag: str
    in_link: bool


class _PageBuilder:
    """Builds page nodes from tags and text, implicitly closing unclosed elements."""

    _TEXT = StartTag(TEXT_TAG)

    def __init__(self):
        self.page = Page([StartTag("#page")], [0], [""], [0])
        self.stack = [_OpenElement("#page", 0, "#page", False)]
        self.open_tags = Counter()
        self.pending: list[str] = []
        self.unlinked: list[str] = []

    def text(self, raw: str) -> None:
        if "&" in raw:
            # Python rejects integers with thousands of digits, so truncate long character
            # references to eight digits, which is still out of range.
            raw = html.unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", raw))
        self.pending.append(raw)
        if not self.stack[-1].in_link:
            self.unlinked.append(raw.strip())

    def end_block(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                self._add(
                    self._TEXT, text, min(sum(map(len, self.unlinked)), len(text))
                )
            self.pending, self.unlinked = [], []

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            self.pending.append("" if tag in INLINE_TAGS else " ")
            return
        # Inside code blocks, a class such as "comment" is syntax highlighting, not boilerplate.
        is_code = attributes and (self.open_tags["pre"] or self.open_tags["code"])
        start_tag = _START_TAG_CACHE[tag, "" if is_code else attributes]
        if tag not in INLINE_TAGS:
            tags_to_close = "p", "head", *IMPLIED_END_TAGS.get(tag, ())
            while (enclosing_tag := self.stack[-1].block_tag) in tags_to_close:
                self.end(enclosing_tag)
        _, block, block_tag, in_link = self.stack[-1]
        if tag not in INLINE_TAGS or start_tag.hint is not ContentHint.NONE:
            self.end_block()
            is_attribution = tag == "footer" and block_tag in ("blockquote", "figure")
            block = self._add(StartTag("p") if is_attribution else start_tag)
            block_tag = tag
        is_link = tag == "a" and "href" in attributes.lower()
        self.stack.append(_OpenElement(tag, block, block_tag, in_link or is_link))
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        top = self.stack[-1]
        if not self.open_tags[tag]:
            self.pending.append("" if tag in INLINE_TAGS else " ")
        elif tag not in INLINE_TAGS:
            while self._pop() != tag:
                pass
        else:
            while top.tag in INLINE_TAGS and self._pop() != tag:
                top = self.stack[-1]

    def _add(self, start_tag: StartTag, text: str = "", non_link_chars: int = 0) -> int:
        for column, value in zip(
            self.page, (start_tag, self.stack[-1].block, text, non_link_chars)
        ):
            column.append(value)
        return len(self.page.parents) - 1

    def _pop(self) -> str:
        if self.stack[-1].block != self.stack[-2].block:
            self.end_block()
        tag = self.stack.pop().tag
        self.open_tags[tag] -= 1
        return tag


def parse_page(source: str) -> Page:
    """Parse a page into block elements and text, skipping scripts, styles and comments.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Missing end tags are implied, and unmatched end tags are ignored.
    """
    builder = _PageBuilder()
    offset = int(source.startswith("\ufeff"))
    for match in _MARKUP_RE.finditer(source):
        if match.start() > offset:
            builder.text(source[offset : match.start()])
        offset = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if tag:
            (
                builder.end(tag.lower())
                if is_end_tag
                else builder.start(tag.lower(), attributes)
            )
    builder.text(source[offset:])
    builder.end_block()
    return builder.page
