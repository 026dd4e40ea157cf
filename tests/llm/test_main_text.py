"""Test wrapper inference and article extraction on synthetic sites."""

import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorwise.llm import main_text, queries
from tenorwise.llm.article_slots import extract_article_text
from tenorwise.llm.html_blocks import TEXT_TAG, parse_page
from tenorwise.llm.main_text import extract_main_text, infer_wrappers
from tenorwise.llm.templates import FoldedPage
from tenorwise.llm.wrappers import Pattern, generalise, named_labels, tag_labels
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.layouts import LAYOUTS, PUBLISHER_LAYOUTS, render_layout
from tests.llm.sites import SITE_TEMPLATES, SiteTemplate, extract_host_articles

PAGE_SCHEMA = "page_id long, url string, html string"

# An article and its boilerplate in seven layouts: semantic tags, descriptive classes, obfuscated
# classes, bare divs, unmarked comments nested in the article, directly in the body, and a table.
TEMPLATES = {
    "semantic": """<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header>
        <h1>{title}</h1></header>{body}<div class="share-bar">{teaser}</div></article>
        <section id="comments">{comments}</section></main><aside>{teaser}</aside>
        <form><label>Mail</label><input></form><footer>All rights reserved</footer>""",
    "classes": """<div class="page has-sidebar"><div class="topMenu">{menu}</div>
        <div class="post post-{n}"><h1>{title}</h1><div class="entry">{body}</div></div>
        <div class="comments">{comments}</div><div class="sidebar"><p>{teaser}</p></div></div>""",
    "obscure": """<div class="qa">{menu}</div><div class="qb">{notice}</div><div class="qc">
        <div class="qd"><h1>{title}</h1>{body}<div class="qe">Follow us</div></div>
        <div class="qf">{comments}</div></div><div class="qg">{teaser}</div>""",
    "bare": """<div>{menu}</div>{banner}<div><h1>{title}</h1>{body}</div>
        <div><h3>Replies</h3>{comments}</div><div><p>{notice}</p></div>""",
    "nested": """{menu}<article><h1>{title}</h1>{body}<div class="qa">{comments}</div></article>""",
    "flat": """<div>{menu}</div><div class="qa">{teaser}</div><h1>{title}</h1>{body}
        <div class="qb">{comments}</div><div class="qc">{notice}</div>""",
    "table": """<table><tr><td>{notice}<tr><td>{menu}<td><h2>{title}</h2>{body}<td>{teaser}
        <tr><td>Imprint</table>""",
}


def page(template: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a generated page and its expected article text."""
    rng = random.Random(seed)

    def random_text(n_words: int) -> str:
        return generate_text(rng.random(), n_words)

    title = random_text(5)
    blocks = [random_text(rng.randint(15, 60)) for _ in range(rng.randint(1, 8))]
    block_formats = ["<p>{}</p>"] * 4 + [
        "<h3>{}</h3>",
        "<ul><li>{}</ul>",
        "<blockquote>{}</blockquote>",
    ]
    html = TEMPLATES[template].format(
        n=seed,
        title=title,
        body="".join(rng.choice(block_formats).format(block) for block in blocks),
        menu="<ul>"
        + "".join(f"<li><a href=/>{random_text(2)}</a>" for _ in range(seed % 5 + 3))
        + "</ul>",
        comments="".join(
            f"<div><h4>{random_text(2)}</h4><p>{random_text(70)}</p></div>"
            for _ in range(seed % 9)
        ),
        banner=f"<div>{random_text(8)}</div>" * (seed % 2),
        teaser=random_text(20),
        notice=generate_text(0, 400),
    )
    return f"<html><head><title>{title}</title></head><body>{html}", " ".join(
        [title, *blocks]
    )


def build_wrapper(*pages: str, labels=named_labels) -> Pattern:
    return reduce(
        generalise, (Pattern.of(page, labels(page)) for page in map(parse_page, pages))
    )


def extract_without_wrapper(html: str) -> str:
    return extract_article_text(FoldedPage(parse_page(html)), {})


def test_mismatches_generalise_to_slots_optionals_and_repetitions():
    wrapper = build_wrapper(
        "<h2>Books</h2><h3>Ann</h3><dl><dt>A<dd>1</dl><div>x</div>",
        "<h2>Books</h2><h3>Bo</h3><pre>New</pre><dl><dt>B<dd>2<dt>C<dd>3</dl><div>y</div><div>z",
    )
    assert wrapper.expression() == (
        "<#page><h2>#fixed</><h3>#slot</>(<pre>#slot</>)?"
        "<dl>((<dt>#slot</>)?(<dd>#slot</>)?)+</>(<div>#slot</>)+</>"
    )


def element_strategy(children):
    tags = st.sampled_from(["div", "div", "section", "ul", "h2"])
    return st.builds(
        lambda tag, inner: f"<{tag}>{''.join(inner)}</{tag}>", tags, children
    )


MARKUP_STRATEGY = st.recursive(
    st.sampled_from("ab"), lambda inner: element_strategy(st.lists(inner)), max_leaves=8
)


@pytest.mark.parametrize("labels", [named_labels, tag_labels])
@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(st.lists(MARKUP_STRATEGY, max_size=5).map("".join), min_size=1, max_size=4)
)
def test_wrapper_matches_every_training_page(labels, pages):
    def serialize(page, node: int = 0) -> str:
        children = (
            serialize(page, n)
            for n, parent in enumerate(page.parents)
            if n > parent == node
        )
        label = labels(page)[node]
        return "#slot" if label == TEXT_TAG else f"<{label}>{''.join(children)}</>"

    expression = build_wrapper(*pages, labels=labels).expression()
    regex = expression.replace("#fixed", "#slot").replace("#any", ".*")
    assert all(re.fullmatch(regex, serialize(parse_page(html))) for html in pages)


def test_wrapper_size_stays_bounded_with_page_specific_markup():
    expression = build_wrapper(
        *(SiteTemplate("own_ids", "rich").page(n)[0] for n in range(150))
    ).expression()
    assert (
        "#any" in expression
        and "<div.sidebar!>" in expression
        and expression.count("</>") < 50
    )


@pytest.mark.parametrize("tag", ["div id=", "x"])
def test_concatenates_thousands_of_uniquely_named_siblings(tag):
    names = ["".join(chr(97 + int(digit)) for digit in str(n)) for n in range(3000)]
    html = "".join(f"<{tag}{name}>{name}</{(tag + name).split()[0]}>" for name in names)
    assert extract_without_wrapper(html) == " ".join(names)
    assert extract_host_articles([html, html]) == [" ".join(names)] * 2


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a<b>b</b> &amp;lt; &#x41;&eacute;\n\t c<br>d<p>e", "ab &lt; Aé c d e"),
        ("<script>let s = '</p>x'</script><!-- <p>y --><style>p{}</style>z", "z"),
        (
            "<p title='a > b'>1 < 2</i></div> <span class=ad>a <span>b</span> c</span>!",
            "1 < 2 !",
        ),
        (
            "<article><p><a href=/>linked</a><p>text<p hidden>no</article>",
            "linked text",
        ),
        ("<div><div>one</div><div>much longer one</div></div>", "one much longer one"),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        ("&#" + "9" * 5000 + "; <a href='x", "�"),
    ],
    ids=[
        "inline",
        "scripts",
        "sloppy",
        "links",
        "div paragraphs",
        "no article",
        "deep",
        "broken",
    ],
)
def test_single_page_extraction(html, text):
    assert extract_without_wrapper(html) == text


@pytest.fixture(scope="module")
def sites(spark_without_broadcast):
    pages = [(name, n, *page(name, n)) for name in TEMPLATES for n in range(30)]
    rows = [
        (n, f"https://{name}.example/{n}", html, text) for name, n, html, text in pages
    ]
    return spark_without_broadcast.createDataFrame(
        rows, f"{PAGE_SCHEMA}, expected string"
    )


def test_extracts_articles_from_every_site(sites):
    actual = extract_main_text(sites).collect()
    assert (
        len(actual) == 210
        and [row.url for row in actual if row.text != row.expected] == []
    )


def test_wrappers_apply_to_unseen_pages_and_are_independent_of_partitioning(sites):
    train_df = sites.where("page_id < 15")
    wrappers_df = infer_wrappers(train_df)
    assert sorted(wrappers_df.collect()) == sorted(
        infer_wrappers(train_df.repartition(7)).collect()
    )
    actual = extract_main_text(sites.where("page_id >= 15"), wrappers_df).collect()
    assert [row.url for row in actual if row.text != row.expected] == []


def test_all_site_styles_and_multi_template_hosts(spark):
    hosts = [[site] for site in SITE_TEMPLATES]
    hosts += [
        [
            SiteTemplate(markup, "rich")
            for markup in ("semantic", "named", "obscure", "own_ids")
        ]
    ]
    hosts += [[SiteTemplate("named", "plain"), SiteTemplate("bare", "sections")]]
    rows = [
        (n, f"https://site{host_id}.example/{site.markup}/{n}", *site.page(n))
        for host_id, templates in enumerate(hosts)
        for site in templates
        for n in range(12 if len(templates) == 1 else 40)
    ]
    actual = extract_main_text(
        spark.createDataFrame(rows, f"{PAGE_SCHEMA}, expected string")
    ).collect()
    assert (
        len(actual) == len(rows)
        and [row.url for row in actual if row.text != row.expected] == []
    )


def story(seed: int, name: str = "story", beside: str = "") -> tuple[str, str]:
    """Return the HTML and article text of a page with a long notice and paragraphs in bare divs."""
    blocks = [
        generate_text(10 * seed + pos, 10 if pos else 60) for pos in range(2 + seed % 4)
    ]
    body = "".join(f"<div>{block}</div>" for block in blocks)
    notice = f"<div class=about-{name}>{name} {generate_text(0, 400)}</div>"
    return f"<html><body>{notice}<div class={name}>{body}</div>{beside}", " ".join(
        blocks
    )


def number_to_letters(n: int) -> str:
    return "".join(chr(113 + int(digit)) for digit in str(n))


def find_mismatched_urls(spark, **hosts: list[tuple[str, str]]) -> list[str]:
    """Return the URLs of pages in ``hosts`` whose extracted text differs from the expected text."""
    rows = [
        (n, f"https://{host}.example/{n}", *html_and_text)
        for host, pages in hosts.items()
        for n, html_and_text in enumerate(pages)
    ]
    actual = extract_main_text(
        spark.createDataFrame(rows, f"{PAGE_SCHEMA}, expected string")
    ).collect()
    assert len(actual) == len(rows)
    return [row.url for row in actual if row.text != row.expected]


def test_infers_template_regardless_of_its_frequency_on_host(spark):
    common_pages = [page("semantic", n) for n in range(1980)]
    hosts = {
        "percent": common_pages + [story(n) for n in range(20)],
        "few": common_pages[:600] + [story(n) for n in range(3)],
        "ids": common_pages[:600]
        + [story(n, beside=f"<div id={number_to_letters(n)}></div>") for n in range(6)],
        "many": [story(n, name=number_to_letters(n // 4)) for n in range(400)],
    }
    assert find_mismatched_urls(spark, **hosts) == []


def test_duplicates_of_article_with_unique_markup_do_not_form_template(spark):
    common_pages = [page("obscure", n) for n in range(1000)]
    html, text = page("obscure", 1000)
    html = html.replace(
        '<div class="qe">', '<table><tr><td>one cell</table><div class="qe">'
    )
    duplicates = [(html, f"{text} one cell")] * 13
    near_duplicates = [
        (html.replace('"qg">', f'"qg">{generate_text(n, 5)} '), duplicates[0][1])
        for n in range(13)
    ]
    assert (
        find_mismatched_urls(
            spark, exact=common_pages + duplicates, near=common_pages + near_duplicates
        )
        == []
    )


def test_detects_boilerplate_in_minority_templates(spark_without_broadcast):
    common_pages = [page("semantic", n) for n in range(180)]
    hosts = {
        name: common_pages + [page(name, n) for n in range(180, 200)]
        for name in TEMPLATES
    }
    other_templates = [name for name in TEMPLATES if name != "semantic"]
    hosts["six"] = [
        page(name, 100 * k + n)
        for k, name in enumerate(other_templates)
        for n in range(30)
    ]
    assert find_mismatched_urls(spark_without_broadcast, **hosts) == []


def test_rare_template_wrapper_applies_to_its_only_page_without_comments(spark):
    common_pages = [page("semantic", n) for n in range(1500)]
    assert (
        find_mismatched_urls(
            spark, rare=common_pages + [page("flat", n) for n in range(2000, 2015)]
        )
        == []
    )


@pytest.mark.parametrize("name", ["obscure", "table"])
def test_boilerplate_frequency_is_relative_to_pages_containing_its_region(name):
    pages = [page(name if n % 10 == 9 else "semantic", n) for n in range(100)]
    assert extract_host_articles([html for html, _ in pages]) == [
        text for _, text in pages
    ]


@pytest.mark.parametrize("bundle_bytes", [0, 1 << 30])
def test_extracted_text_is_independent_of_wrapper_bundle_size(
    spark, monkeypatch, bundle_bytes
):
    monkeypatch.setattr(main_text, "BUNDLE_BYTES", bundle_bytes)
    mixed_pages = [
        page(name, 100 * k + n) for k, name in enumerate(TEMPLATES) for n in range(20)
    ]
    assert find_mismatched_urls(spark, mixed=mixed_pages + [("", ""), (None, "")]) == []


def test_keeps_sibling_paragraphs_for_any_page_or_duplicate_count(spark):
    def build_two_paragraph_page(seed: int) -> tuple[str, str]:
        short = generate_text(2 * seed, 5)
        long = generate_text(2 * seed + 1, 50)
        return f"<div><div>{short}</div><div>{long}</div></div>", f"{short} {long}"

    hosts = {
        f"pages{size}": list(map(build_two_paragraph_page, range(size)))
        for size in (1, 2, 3, 50)
    }
    hosts |= {
        f"copies{size}": [build_two_paragraph_page(0)] * size for size in (2, 3, 50)
    }
    hosts["repeated"] = [page("obscure", n) for n in range(30)] + [
        page("obscure", 3)
    ] * 40
    assert find_mismatched_urls(spark, **hosts) == []


def test_extraction_is_exact_for_layouts_of_any_width_and_depth(spark, tmp_path):
    pages = [
        (name, *render_layout(layout, n))
        for name, layout in LAYOUTS.items()
        for n in range(8)
    ]
    rows = [
        (n, f"//{name.replace(' ', '-')}/", html)
        for n, (name, html, _) in enumerate(pages)
    ]
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    actual = queries.page_articles(spark, str(tmp_path)).collect()
    assert len(actual) == len(pages)
    assert {row.url for row in actual if row.text != pages[row.page_id][2]} == set()


@pytest.mark.parametrize("name", PUBLISHER_LAYOUTS)
def test_extraction_is_exact_for_publisher_layouts_at_any_page_count(name):
    pages, texts = zip(*(render_layout(PUBLISHER_LAYOUTS[name], n) for n in range(70)))
    for count in (5, 12, 70):
        assert extract_host_articles(pages[:count]) == list(texts[:count])


def test_selects_first_region_on_tie():
    assert (
        extract_without_wrapper(
            "<article><p>one text</article><article><p>two text</article>"
        )
        == "one text"
    )


def test_edge_case_rows(spark):
    paragraphs = [f"paragraph {n}" for n in range(30_000)]
    cases = {
        (1, "http://a.example/", None): "",
        (2, "http://a.example/", ""): "",
        (3, None, "<p>no host 🙂"): "no host 🙂",
        (None, "http://b.example/", "<p>".join(paragraphs)): " ".join(paragraphs),
        (
            4,
            "http://c.example/",
            "<nav>menu</nav><div>always the same</div>",
        ): "always the same",
    }
    pages = spark.createDataFrame([*cases, *[list(cases)[-1]] * 4], PAGE_SCHEMA)
    actual = extract_main_text(with_conflicting_columns(pages, "text")).collect()
    assert len(actual) == 9 and preserves_conflicting_columns(actual)
    assert all(
        (row.text, row.n_chars) == (cases[row[:3]], len(row.text)) for row in actual
    )
    assert extract_main_text(pages.limit(0)).collect() == []
