"""Tests for HTML text extraction. All sites and pages, including malformed ones, are synthetic."""

import html
import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from signalmine.llm import queries
from signalmine.llm.html_extraction import extract_main_text
from signalmine.llm.html_layout import Layout
from signalmine.llm.html_tree import Page
from tests.llm import brute_force
from tests.llm.made_up_texts import prose
from tests.support import assert_same_rows

PAGES_DDL = "url string, html string"
WELCOME = "Welcome to our <b>site</b>"
SMALL_PRINT = "Printed on recycled pixels"
HTML_FRAGMENTS = '< > </ <p> </p> <li> <td> <b> </b> <div> </div> = " x &'.split()
HTML_FRAGMENTS += "<a> </a> <h1> <article> </article> <main> <header> <nav> <form> <svg> <title/>".split()

MARKUP_CASES = [
    (None, ""),
    ("", ""),
    ("just text, 1 < 2", "just text, 1 < 2"),
    (
        "<P>a &amp;lt; b&nbsp;&#233; \n c<P>in<i>line</i> <b>tags<br>next",
        "a &lt; b é c\ninline tags\nnext",
    ),
    (
        '<script>"</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
        "yes",
    ),
    ("<p>cut off <a href='x", "cut off"),
    (
        "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>",
        "one\ntwo\na\nb\nc",
    ),
    (
        "<header><h1>Site</h1></header><div id=cookieBanner>Accept</div><p>Stray</p>"
        "<article><header><h1>Title</h1></header><p>Body<span class='ad'>Buy</span></p>"
        "<aside>Also</aside><form><label>Mail</label></form><p hidden>Secret<p>End</article>"
        "<section id='comments'><article>First!</article></section><footer>Bye</footer>",
        "Title\nBody\nEnd",
    ),
    (
        "<form><div class='has-sidebar'><main><p>All wrapped</main><nav>Home</nav></form>",
        "All wrapped",
    ),
    (
        "<div><a>Home</a> | <a>About us</a></div><div>Read <a>this</a> first</div>",
        "Read this first",
    ),
    (
        "<div>Buy now</div><div><div><h1>Title</h1></div><div>The story, at some length</div></div>"
        "<div>Nice post</div>",
        "Buy now\nTitle\nThe story, at some length\nNice post",
    ),
    (
        "<div class=ad>Buy now</div><div><div><h1>Title</h1></div>"
        "<div>The story, at some length</div></div><div class=comment>Nice post</div>",
        "Title\nThe story, at some length",
    ),
    ("<!--><p>a<!---><p>b<!-- no --!><p>c</ no></>d", "a\nb\ncd"),
    ("<head><title>never closed</head><body><p>yes", "yes"),
    (
        "<script>no</script type=x><p>yes<noframes>no</noframes><datalist><option>no",
        "yes",
    ),
    (
        "<p>y<template><template>no</template><p>no</template>e</template><template/>s",
        "yes",
    ),
    ("<div><a name=top><div>One</div><div>Two</div></div>", "One\nTwo"),
    ("<div><a id=home HREF=/>Home</a></div><p>Text", "Text"),
    (
        "<p>Open the <span class=menu>File</span> tab<p><span class=share>Send",
        "Open the File tab",
    ),
    ("<p>a<p hidden=until-found>b<p style='DISPLAY : NONE'>no", "a\nb"),
    (
        "<p>a<p style=visibility:hidden>no<p style='backface-visibility:hidden'>b",
        "a\nb",
    ),
    (
        "<p>Text</p><ol class=commentlist><li>Hi</ol><div id=disqus_thread>Ho</div>",
        "Text",
    ),
    (f"<p>&#{'9' * 5000}; &#{'0' * 5000}233;", "\N{REPLACEMENT CHARACTER} é"),
    ("<div>" * 50_000 + "deep", "deep"),
    ("<p>word</p>" * 50_000, "\n".join(["word"] * 50_000)),
]

# Pages with misleading markup and the parts to extract. Titles and prose differ on each page.
ARTICLE_TEMPLATE = "<h1>{title}</h1><p>{prose}</p>"
MISLEADING_CASES = [
    (
        '<article class="post comments-open"><h2>{title}</h2><p>{prose}</p></article>',
        "title prose",
    ),
    (
        f'<article>{ARTICLE_TEMPLATE}<section id="related-work">{{more}}</section>',
        "title prose more",
    ),
    (
        f'<article>{ARTICLE_TEMPLATE}<div id="cookies"><p>{{more}}</p></div></article>',
        "title prose more",
    ),
    (
        f'{ARTICLE_TEMPLATE}<section id="social-history"><p>{{more}}</p></section>',
        "title prose more",
    ),
    (
        '<article><h2 id="binary-search">{title}</h2><h2 id="search">{more}</h2>',
        "title more",
    ),
    (
        '<h1>{title}</h1><div class="content-sidebar-wrap"><article><p>{prose}',
        "title prose",
    ),
    (
        '<h1>{title}</h1><p>{more}<div id="sidebar"><article>{prose}</div>',
        "title more prose",
    ),
    (
        f"<main><div>{ARTICLE_TEMPLATE}</div><article><p>{{more}}</p></article></main>",
        "title prose more",
    ),
    (
        "<main><div>{prose}</div><article><h1>{title}</h1>{more}</article>",
        "prose title more",
    ),
    ("<form><nav>{more}</nav><p>{prose}</p><label>Mail</label></form>", "prose"),
    ("<main><h1>{title}</h1><form><p>{prose}</p></form></main>", "title prose"),
    ("<svg><title/><text>{more}</text></svg><p>{prose}</p>", "prose"),
    ("<svg viewBox='0 0 1 1'><path d='M0 0'/><p>{prose}</p>", "prose"),
    (f"<nav><a href='/'>{{more}}</a>{ARTICLE_TEMPLATE}", "title prose"),
    (
        f"<div class='ad-wrapper'><article class='post comments'>{ARTICLE_TEMPLATE}",
        "title prose",
    ),
    (
        "<div><header><h1>{more}</h1></header><article><h2>{title}</h2>{prose}",
        "title prose",
    ),
    (
        "<div class='widget blog'><h3>{title}</h3><div>{prose}</div></div>",
        "title prose",
    ),
    (
        "<article><h1>{title}</h1><div class='menu'><p>{prose}</p></div></article>",
        "title prose",
    ),
    ("<div><header><h1>{title}</h1></header><p>{prose}</p></div>", "title prose"),
    (
        "<h1>{title}</h1><ul><li><a href='/'>{more}</a></ul><p>{prose}</p>",
        "title more prose",
    ),
    (
        f"<div><a>Home</a></div>{ARTICLE_TEMPLATE}<ul><li><a href='/'>{{more}}</a></ul>",
        "title prose more",
    ),
    ("<pre><span class='comment'>{more}</span></pre><p>{prose}</p>", "more prose"),
    ("<article><h1>{title}</h1></article><form><p>{prose}</p></form>", "title"),
    (
        "<article><h1>{title}</h1>{more}</article><aside><article>{prose}</aside>",
        "title more",
    ),
    ("<p>{more}</p><div id='comments'><article><p>{prose}</p></article></div>", "more"),
    ("<nav>{title}</nav><div class='cookie-banner'><p>{prose}</p></div>", ""),
]


def extract_page_texts(spark, rows, **options):
    pages = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], f"i long, {PAGES_DDL}"
    )
    pages = pages.selectExpr("*", "1 AS text", "2 AS host", "3 AS found")
    extracted_rows = sorted(extract_main_text(pages, **options).collect())
    assert all((row.host, row.found) == (2, 3) for row in extracted_rows)
    return [row.text for row in extracted_rows]


def make_non_semantic_page(body: str) -> str:
    return f"<div><div>{WELCOME}</div></div><div>{body}</div><div>{SMALL_PRINT}</div>"


def test_parses_markup_like_a_browser(spark):
    rows = [(None, page) for page, _ in MARKUP_CASES]
    assert extract_page_texts(spark, rows) == [text for _, text in MARKUP_CASES]


def test_extracts_full_article_split_across_containers(spark):
    articles = [
        (f"Title {i}", prose(i, 60), prose(-i, 40), f"By {i}") for i in range(1, 7)
    ]
    template = "<div><h1>{}</h1><p>{}</p></div><nav>Home</nav><div><p>{}</p></div><div>{}</div>"
    rows = [(None, template.format(*parts)) for parts in articles]
    rows += [
        ("//a.example/", make_non_semantic_page(template.format(*parts)))
        for parts in articles
    ]
    assert (
        extract_page_texts(spark, rows) == ["\n".join(parts) for parts in articles] * 2
    )


def test_removes_only_boilerplate_repeated_within_host(salting_spark):
    bodies = [[prose(i, 12), *["A quote on a few pages"] * (i < 5)] for i in range(60)]
    rows = [
        (
            f"https://user@Big.example:8080/{i}",
            make_non_semantic_page("".join(f"<p>{p}" for p in body)),
        )
        for i, body in enumerate(bodies)
    ]
    expected = ["\n".join(body) for body in bodies]
    rows += [rows[10]] * 100
    expected += [expected[10]] * 100
    for url in [
        "http://small.example/a",
        "http://small.example/b",
        *[None] * 3,
        *"abcd",
    ]:
        rows.append((url, make_non_semantic_page(str(len(rows)))))
        expected.append(f"Welcome to our site\n{len(expected)}\n{SMALL_PRINT}")
    assert extract_page_texts(salting_spark, rows) == expected


def test_article_element_text_is_removed_only_if_on_nearly_every_page(spark):
    def make_page(host, *paragraphs):
        return (
            f"//{host}/",
            f"<article>{''.join(f'<p>{p}</p>' for p in paragraphs)}</article>",
        )

    distinct_bodies = [
        [prose(i, 20), *["Half of us say this"] * (i % 2)] for i in range(10)
    ]
    near_duplicates = [[prose("shared", 90), str(i)] for i in range(10)]
    rows = [make_page("a.example", *body, "Follow us") for body in distinct_bodies]
    rows += [make_page("b.example", *body) for body in near_duplicates]
    assert extract_page_texts(spark, rows) == [
        "\n".join(body) for body in distinct_bodies + near_duplicates
    ]


def test_preserves_content_in_misleading_markup_with_or_without_host(spark):
    rows, expected = [], []
    for site, (template, expected_parts) in enumerate(MISLEADING_CASES):
        for i, url in enumerate([None, *[f"//site{site}.example/"] * 6]):
            parts = {
                "title": f"Title {i}",
                "prose": prose(i, 40),
                "more": prose(-i - 1, 6),
            }
            rows.append((url, template.format(**parts)))
            expected.append("\n".join(parts[name] for name in expected_parts.split()))
    assert list(zip(rows, extract_page_texts(spark, rows))) == list(zip(rows, expected))


def test_removes_repeated_notice_from_short_and_long_articles(spark):
    notice = f"<p>{prose('notice', 40)}</p>"
    rows = []
    expected = []
    templates = [
        "<h1>{title}</h1>{notice}<p>{own}</p>",
        "<p>{own}</p>{notice}",
        "{notice}<p>{own}</p>",
    ]
    for site, template in enumerate(templates):
        for i, n_words in enumerate([1, 2, 3, 5, 100, 200, 300, 400]):
            title, content = f"Title {i}", prose(i, n_words)
            body = template.format(title=title, notice=notice, own=content)
            rows.append((f"//site{site}.example/", f"<article>{body}</article>"))
            expected.append(f"{title}\n{content}" if "h1" in template else content)
    assert extract_page_texts(spark, rows) == expected


def test_removes_repeated_non_semantic_containers_with_varying_text(spark):
    rows, expected = [], []
    for i in range(12):
        title = f"Title {i}"
        content = prose(i, 2 if i < 4 else 90)
        comment = prose(-i - 1, 20)
        continuation = [f"The story of page {i} goes on here"] * (i == 7)
        page = (
            f"<div class='box{i}'>Offer {i}</div><article><h1>{title}</h1><p>{content}</article>"
            f"<section>{''.join(continuation)}</section><div class='talk'><p>{comment}</p></div>"
        )
        rows.append(("//a.example/", page))
        expected.append("\n".join([title, content, *continuation]))
    assert extract_page_texts(spark, rows) == expected


def test_generated_sites_match_reference_subtree_counts_per_host(salting_spark):
    """Each subtree is represented as a line of text or a tuple of subtrees."""
    rng = random.Random(0)

    def generate_tree(depth: int, shared: list):
        if shared and rng.random() < 0.5:
            return rng.choices(shared, [0.7**rank for rank in range(len(shared))])[0]
        if not depth or rng.random() < 0.4:
            return prose(rng.random(), rng.choice([3, 30]))
        return tuple(generate_tree(depth - 1, shared) for _ in range(rng.randint(1, 3)))

    def collect_subtrees(tree) -> set:
        return {tree}.union(
            *map(collect_subtrees, () if isinstance(tree, str) else tree)
        )

    def render(tree) -> str:
        is_leaf = isinstance(tree, str)
        return (
            f"<p>{tree}</p>" if is_leaf else f"<div>{''.join(map(render, tree))}</div>"
        )

    def extract_lines(tree, boilerplate: set) -> list[str]:
        if tree in boilerplate or isinstance(tree, str):
            return [tree] * (tree not in boilerplate)
        return [line for child in tree for line in extract_lines(child, boilerplate)]

    rows, expected, n_boilerplate = [], [], 0
    for site, n_pages in enumerate([1, 3, 4, 5, 8, 13, 40, 150]):
        shared = [generate_tree(2, []) for _ in range(8)]
        pages = [
            (generate_tree(2, shared), f"Page {i}", generate_tree(3, shared))
            for i in range(n_pages)
        ]
        counts = Counter(
            subtree for page in pages for subtree in collect_subtrees(page)
        )
        boilerplate = {
            subtree for subtree, n in counts.items() if n >= 4 and n / n_pages >= 0.3
        }
        rows += [(f"//site{site}.example/", render(page)) for page in pages]
        expected += ["\n".join(extract_lines(page, boilerplate)) for page in pages]
        n_boilerplate += len(boilerplate)
    assert extract_page_texts(salting_spark, rows) == expected and n_boilerplate > 10


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_arbitrary_malformed_html(parts):
    page = Page("".join(parts))
    assert page.elements[0].n_chars == sum(
        len(fragment.text.strip()) for fragment in page.fragments
    )
    assert all(line.text for line in Layout(page).lines)


def test_empty_input_returns_no_rows(spark):
    assert extract_page_texts(spark, []) == []


def test_extracts_articles_from_sample_pages(spark, larger_dir):
    expected = []
    for page_id, url, page in brute_force.read_table_rows(
        larger_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    actual = queries.page_texts(spark, larger_dir).collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    assert sum(row.n_template_blocks >= 3 for row in actual) > len(actual) / 2
