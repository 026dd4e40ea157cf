"""Synthetic websites in various markup styles, with the expected article text for each page."""

import random
import string
from dataclasses import dataclass
from itertools import product

from tenorwise.llm.article_slots import extract_article_text
from tenorwise.llm.html_blocks import parse_page
from tenorwise.llm.templates import FoldedPage
from tenorwise.llm.wrappers import generalise
from tests.llm.corpus import generate_language_text

# The semantic tag or CSS class a site can use to mark each page role.
ROLE_TAGS = {
    "top": "header",
    "menu": "nav",
    "side": "aside",
    "end": "footer",
    "story": "article",
}
ROLE_CLASSES = {
    "top": "site-header",
    "menu": "menu",
    "side": "sidebar",
    "end": "footer",
    "story": "post",
    "notice": "cookie-notice",
    "advert": "ad",
    "thread": "comments",
    "remark": "comment",
    "columns": "row",
}

MARKUP_STYLES = ("semantic", "named", "obscure", "bare", "table", "own_ids")
STORY_STYLES = ("plain", "rich", "sections", "breaks", "brief")


@dataclass(frozen=True)
class SiteTemplate:
    """A site's markup style, its article structure, and whether its boilerplate varies by page."""

    markup: str
    story: str
    varying_furniture: bool = False

    def page(self, seed: int) -> tuple[str, str]:
        """Return the HTML of one page and its expected article text."""
        return _PageBuilder(self, seed).build()


SITE_TEMPLATES = [
    SiteTemplate(*style)
    for style in product(MARKUP_STYLES, STORY_STYLES, (False, True))
]


def extract_host_articles(pages: list[str]) -> list[str]:
    """Infer wrappers for one host and use them to extract its articles, without Spark."""
    folded_pages = [FoldedPage(parse_page(html)) for html in pages]
    wrappers = {}
    for page in folded_pages:
        for keys, pattern in page.patterns().items():
            for key in keys:
                wrappers[key] = (
                    generalise(wrappers[key], pattern) if key in wrappers else pattern
                )
    shared = {
        key: wrapper for key, wrapper in wrappers.items() if not wrapper.is_of_one_page
    }
    return [
        extract_article_text(page, {k: shared[k] for k in page.keys if k in shared})
        for page in folded_pages
    ]


class _PageBuilder:
    def __init__(self, site: SiteTemplate, seed: int):
        self.site = site
        self.draw = random.Random(f"{site}{seed}")
        self.blocks = []

    def build(self) -> tuple[str, str]:
        wrap, boilerplate = self.box, self.furniture
        comments = "".join(
            wrap("remark", f"<b>{self.words(1, 2)}</b><p>{self.words(5, 60)}</p>")
            for _ in range(self.draw.choice((0, 1, 2, 6)))
        )
        comment_section = (
            wrap("thread", f"<h3>Readers say</h3>{comments}") if comments else ""
        )
        content = wrap("story", self.story()) + comment_section
        sidebar = f"<h3>About us</h3><p>{boilerplate(1, 40)}</p>{self.links(5)}"
        if self.site.markup == "table":
            columns = f"<table><tr><td>{sidebar}</td><td>{content}</td></tr></table>"
        else:
            columns = wrap("columns", content + wrap("side", sidebar))
        body = [
            wrap("notice", f"<p>{boilerplate(2, 25)}</p><button>OK</button>")
            * self.draw.randrange(2),
            wrap("top", f"<a href=/>The Site</a><p>{boilerplate(3, 8)}</p>"),
            wrap("menu", self.links(1)),
            columns,
            f"<form><p>{boilerplate(4, 12)}</p><input name=mail></form>",
            wrap("end", f"<p>&copy; {boilerplate(5, 15)}</p>"),
        ]
        head = "<head><title>The Site</title><script>var p = '<p>'</script></head>"
        return f"<html>{head}<body>{''.join(body)}</body></html>", " ".join(self.blocks)

    def story(self) -> str:
        style, block = self.site.story, self.block
        parts = [block("h1", 3, 9)]
        for _ in range(1 if style == "brief" else self.draw.randint(1, 5)):
            if style == "sections":
                parts.append(
                    f"<section>{block('h2', 2, 5)}{block('p')}{block('p')}</section>"
                )
            elif style == "breaks":
                parts.append(f"{self.text(20, 80)}<br><br>")
            else:
                parts.append(block("p", 8, 30) if style == "brief" else block("p"))
            if style == "rich":
                parts.append(self.inset())
        return "".join(parts)

    def inset(self) -> str:
        block = self.block
        match self.draw.randrange(6):
            case 0:
                return f"<ul>{block('li', 2, 9)}{block('li', 2, 9)}</ul>"
            case 1:
                return f"<blockquote>{block('p')}</blockquote>"
            case 2:
                return f"<table><tr>{block('td', 1, 3)}{block('td', 1, 3)}</tr></table>"
            case 3:
                return self.box("advert", f"<a href=/buy>{self.furniture(6, 9)}</a>")
            case 4:
                return block("pre")
            case _:
                return f"<h2 id={self.name()}>{self.text(2, 5)}</h2>{block('p')}"

    def box(self, role: str, inner_html: str) -> str:
        markup = self.site.markup
        if markup == "semantic" and role in ROLE_TAGS:
            return f"<{ROLE_TAGS[role]}>{inner_html}</{ROLE_TAGS[role]}>"
        if markup in ("bare", "table"):
            return f"<div>{inner_html}</div>"
        if markup == "own_ids" and role == "story":
            return f"<div id={self.name()}>{inner_html}</div>"
        css_class = f"x{role[::-1]}" if markup == "obscure" else ROLE_CLASSES[role]
        return f"<div class={css_class}>{inner_html}</div>"

    def block(self, tag: str, min_words: int = 20, max_words: int = 80) -> str:
        return f"<{tag}>{self.text(min_words, max_words)}</{tag}>"

    def text(self, min_words: int, max_words: int) -> str:
        self.blocks.append(self.words(min_words, max_words))
        first, *rest = self.blocks[-1].split()
        return "\n  ".join(
            [f"<a href=/more>{first}</a>" if len(rest) > 9 else first, *rest]
        )

    def links(self, n_words: int) -> str:
        items = (
            f"<li><a href=/{n}>{self.furniture(10 + n, n_words)}</a>" for n in range(6)
        )
        return f"<ul>{''.join(items)}</ul>"

    def furniture(self, block_id: int, n_words: int) -> str:
        variant = self.draw.randrange(5) if self.site.varying_furniture else 0
        return generate_language_text(
            string.ascii_lowercase, 10 * block_id + variant, n_words
        )

    def words(self, min_words: int, max_words: int) -> str:
        seed = self.draw.randrange(1000, 10**9)
        return generate_language_text(
            string.ascii_lowercase, seed, self.draw.randint(min_words, max_words)
        )

    def name(self) -> str:
        return "".join(self.draw.choices(string.ascii_lowercase, k=12))
