"""Synthetic page layouts modeled on common publishing systems.

Layout template syntax:

- ``[n]``: ``n`` random article words.
- ``[n-m]``: between ``n`` and ``m`` random article words.
- ``[=words]``: literal article text that is the same on every page.
- ``(n)``: ``n`` boilerplate words that vary between pages.
- ``(=n)``: ``n`` boilerplate words that are the same on every page.
- ``{...}``: content repeated one to four times.
"""

import random
import re
import string

from tests.llm.corpus import generate_language_text

BODY = "<p>[20-60]</p>{<p>[20-60]</p>}"
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>World</a><li><a href=/c>(2)</a></ul>"


def wrap_in_page(content: str) -> str:
    return (
        f"<html><body><nav>{MENU}</nav>{content}<footer>(=9) (3)</footer></body></html>"
    )


def build_article_page(inset: str) -> str:
    return wrap_in_page(f"<article><h1>[6]</h1>{BODY}{inset}</article>")


def story(inset: str) -> str:
    return wrap_in_page(
        f"<div class=story><h1>[6]</h1>{BODY}{inset}</div><div class=xq><p>(20)</div>"
    )


def number_to_letters(number: int) -> str:
    return "".join(chr(113 + int(digit)) for digit in str(number))


# HTML fragments that can follow the paragraphs inside an article's container element.
INSETS = {
    "section slug": "<section id=market-share><h2>[3]</h2><p>[30]</p></section>",
    "heading slug": "<h2 id=social-impact>[3]</h2><p>[30]</p><h2 id=cookies>[1]</h2><p>[9]</p>",
    "div paragraphs": "<div class=body><div class=para>[25]</div><div class=para>[25]</div></div>",
    "linked item": "<ul><li>[3]</li><li><a href=/x>[25]</a></li><li>[3]</li></ul>",
    "column head": "<table><tr><th>[=Year]<th>[=Total]</tr>{<tr><td>[1]<td>[1]</tr>}</table>",
    "fact box": "<div class=box><table><tr><td>[=Born]<td>[2]<tr><td>[=Died]<td>[2]</table></div>",
    "standing heading": "<h2>[=Conclusion]</h2><p>[20]</p>",
    "listing": "<pre><code>[4] <span class=comment>[5]</span></code></pre>",
    "quotation": "<blockquote><p>[15]</p><footer>[2]</footer></blockquote>",
    "figure": "<figure><img src=x><figcaption>[8]</figcaption></figure>",
    "advert": "<div class=ad-slot>(9)</div><p>[20]</p><div class=zz>(=6)</div>",
    "related links": "<div class=zz><h3>(=2)</h3><ul>{<li><a href=/y>(7)</a>}</ul></div>",
    "thread": "<div class=zz>{<div class=zy><b>(2)</b><p>(40)</p></div>}</div>",
}

LAYOUTS = {
    f"{name} in an article": build_article_page(inset) for name, inset in INSETS.items()
}
LAYOUTS |= {f"{name} in a div": story(inset) for name, inset in INSETS.items()}
LAYOUTS |= {
    "category class": wrap_in_page(
        f'<article class="post category-social"><h2>[6]</h2>{BODY}</article>'
    ),
    "furniture class": wrap_in_page(
        f'<article class="post sponsored"><h2>[6]</h2>{BODY}</article>'
    ),
    "furniture div": wrap_in_page(
        f"<div class=notice><h1>[6]</h1>{BODY}</div><div class=ad>(9)</div>"
    ),
    "teaser element": wrap_in_page(
        f"<div class=story><h1>[6]</h1>{BODY}</div><article><h3>(5)</h3><p>(25)</p></article>"
    ),
    "teaser first": wrap_in_page(
        f"<article><p>(20)</p></article><div class=story>{BODY}</div>"
    ),
    "lead": wrap_in_page(
        f"<article><header><h1>[6]</h1><p>[20]</p></header>{BODY}</article>"
    ),
}
for count in (1, 16, 17, 300):
    notices = "<div>(=12)</div>" * count
    LAYOUTS[f"{count} bare notices"] = (
        f"<body>{notices}<div><h1>[6]</h1>{BODY}</div></body>"
    )
    LAYOUTS[f"{count} notices like the text"] = (
        f"<body>{notices}<div>[20-60]</div></body>"
    )
for count in (64, 65, 300):
    notices = "".join(
        f"<div class={number_to_letters(n)}><p>(=12)</p></div>" for n in range(count)
    )
    LAYOUTS[f"{count} named notices"] = (
        f"<body>{notices}<div class=text>{BODY}</div></body>"
    )
for depth in (50, 70, 1500):
    nested = f"<nav>(9)</nav><div><h1>[6]</h1>{BODY}</div><footer>(9)</footer>"
    LAYOUTS[f"{depth} levels"] = "<div>" * depth + nested + "</div>" * depth


def render_layout(layout: str, seed: int) -> tuple[str, str]:
    """Render a layout and return the page HTML and its article text."""
    rng = random.Random(f"{layout}{seed}")
    article_blocks = []

    def generate_words(count_spec: str, seed: float) -> str:
        low, _, high = count_spec.partition("-")
        return generate_language_text(
            string.ascii_lowercase, seed, rng.randint(int(low), int(high or low))
        )

    def render_article_block(match: re.Match) -> str:
        article_blocks.append(
            match[1][1:]
            if match[1][0] == "="
            else generate_words(match[1], rng.random())
        )
        return article_blocks[-1]

    html = re.sub(
        r"\(=(\d+)\)", lambda match: generate_words(match[1], match.start()), layout
    )
    html = re.sub(
        r"\{(.*?)\}", lambda match: match[1] * rng.randint(1, 4), html, flags=re.DOTALL
    )
    html = re.sub(
        r"\(([\d-]+)\)", lambda match: generate_words(match[1], rng.random()), html
    )
    return re.sub(r"\[(.*?)\]", render_article_block, html), " ".join(article_blocks)


# Full-site layouts modeled on well-known publishing systems and hand-written pages.
PUBLISHER_LAYOUTS = {
    "blog": f"""<body class="single has-sidebar"><div id=page class=site><a href=#c>(=3)</a>
        <header id=masthead class=site-header><p class=site-title>
        <a href=/>(=2)</a></p>{MENU}</header>
        <div id=content><div id=primary><main><article class="post tag-share category-ads">
        <header class=entry-header><h1 class=entry-title>[6]</h1></header>
        <div class=entry-content>{BODY}<ol>{{<li>[5]</li>}}</ol>
        <div class=sharedaddy><h3>Share this:</h3>{MENU}</div></div>
        <footer class=entry-footer>(=2) <a href=/t>(1)</a></footer></article>
        <div id=comments class=comments-area><h2>(5)</h2><ol>{{<li><article>
        <p>(60)</p></article>}}</ol>
        </div></main></div><div id=secondary class=widget-area><section><h2>(=2)</h2><p>(30)</p>
        </section></div></div><div class=site-info>(=6)</div></div>""",
    "grid": f"""<div class=container><div class=row>{MENU}</div></div><div class=container>
        <div class=row><div class=col-md-8><h1>[6]</h1><p class=lead>[20]</p>{BODY}</div>
        <div class=col-md-4><div class=well><h4>(=2)</h4><p>(35)</p></div></div></div></div>
        <div class=container><div class=row><p>(=5) (4)</p></div></div>""",
    "news": f"""<div class=gdpr><p>(=40)</p><p>(=30)</p></div>
        <div class=hd>{MENU}</div><div class=pg>
        <div class=art><div class=art-hd><h1>[8]</h1><div class=standfirst>[25]</div></div>
        <div class=art-bd>{{<div class=txt><p>[20-50]</p></div><div class=txt><p>[20-50]</p></div>}}
        <div class=mpu>(=1)</div><div class=txt><p>[30]</p></div></div></div>
        <div class=rail><h2>(=2)</h2>{{<div class=card><h3><a href=/s>(8)</a>
        </h3><p>(25)</p></div>}}
        </div></div><div class=ft>(=20)</div>""",
    "manual": f"""<div class=related role=navigation>{MENU}</div><div class=document>
        <div class=body role=main><section id=start><h1>[4]</h1><p>[30]</p>
        {{<section id=user-menu-options><h2>[3]</h2>{BODY.replace("{", "").replace("}", "")}
        <div class=highlight><pre>[12]</pre></div></section>}}</section></div>
        <div class=sphinxside><h3>(=3)</h3><ul>{{<li><a href=#x>(3)</a>}}</ul></div></div>""",
    "wiki": f"""<div id=content><h1 id=firstHeading>[2]</h1><div id=bodyContent>
        <div id=siteSub>(=5)</div><div class=parser-output><table class=infobox>
        <tr><th>[=Area]<td>[2]<tr><th>[=People]<td>[2]</table>{BODY}<h2>[=History]</h2>{BODY}</div>
        <div id=catlinks><a href=/c>(2)</a></div></div></div><div id=panel>{MENU}</div>""",
    "tables": f"""<table><tr><td colspan=2><b>(=4)</b></td></tr><tr><td>{MENU}</td><td><h2>[5]</h2>
        <font>[40-90]<br><br>[40-90]</font></td></tr><tr>
        <td colspan=2>(=4) (3)</td></tr></table>""",
    "page form": f"""<body><form id=aspnetForm><div id=top>{MENU}</div><div id=ctl00_Main>
        <h1>[5]</h1>{BODY}</div><div id=ctl00_Right><p>(25)</p></div>
        <div id=btm>(=12)</div></form>""",
    "widgets": f"""<div class="header section"><div class="widget Header"><h1>(=3)</h1></div></div>
        <div class="main section"><div class="widget Blog"><div class="post hentry">
        <h3 class=post-title>[6]</h3>
        <div class=post-body>[60-150]<br>[60-150]</div></div></div></div>
        <div class="sidebar section"><div class="widget Text"><h2>(=2)</h2>(=40)</div></div>""",
    "utility classes": f"""<div id=root><div class="flex p-2">{MENU}</div><div class="flex gap-4">
        <div class="flex flex-col"><h1 class=text-xl>[6]</h1><div class=mt-4>{BODY}</div></div>
        <div class="flex w-64"><p class=text-sm>(22)</p></div></div>
        <div class="flex p-4">(=9)</div></div>""",
    "title above": f"""<header><a href=/>(=2)</a>{MENU}</header>
        <section class=hero><h1>[6]</h1></section>
        <div class=cols><div class=l>{MENU}<p>(15)</p></div><div class=c>{BODY}</div></div>""",
    "recipe": wrap_in_page(
        f"""<div class=recipe><h1>[4]</h1><p>[30]</p><div class=ingredients><h2>[=Ingredients]</h2>
        <ul><li>[3]</li>{{<li>[3]</li>}}</ul></div><div class=method>
        <h2>[=Method]</h2>{BODY}</div></div>"""
    ),
    "unclosed": f"""<body><div class=menu>{MENU}</div><h1>[5]</h1>
        <p>[30]{{<p>[30]}}<ul><li>[4]<li>[4]</ul>
        <p>[20]<hr><address>(=6)</address>""",
    "card list": wrap_in_page(
        f"""<main><article><h1>[6]</h1><p>[25-50]</p></article><section><h2>(=2)</h2>
        <article><h3>(6)</h3><p>(30)</p></article>{{<article><h3>(6)</h3><p>(30)</p></article>}}
        </section></main>"""
    ),
    "split body": wrap_in_page(
        f"""<div class=wrap><h1>[6]</h1><div class=intro>[30]</div><div class=part-one>{BODY}</div>
        <div class=promo>(15)</div><div class=part-two>{BODY}</div></div>"""
    ),
}
