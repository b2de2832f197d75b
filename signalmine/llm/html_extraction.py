"""Extract the main text of web pages by removing each site's template.

Every block element's subtree is hashed, the hashes are counted per host, and subtrees that recur on
many of a host's pages are removed. The text of menus, ads and comments varies from page to page, so
the subtrees around the article are also counted by a structural hash that ignores their text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from signalmine.llm import tasks
from signalmine.llm.html_layout import Layout
from signalmine.llm.html_tree import Page
from signalmine.operators.skew import skew_lookup_join
from signalmine.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
# Sentinel that no subtree hashes to. Every page emits it, so it flags hosts with enough pages.
_ALL_PAGES_KEY = -1


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 4,
    min_share: float = 0.3,
    article_share: float = 0.8,
) -> DataFrame:
    """Replace ``html`` in (url, html) with ``text`` (one line per block) and ``n_template_blocks``.

    A subtree is part of the template if it appears on at least ``min_pages`` of its host's distinct
    pages and on at least ``min_share`` of them (``article_share`` inside an article or main
    element). It is removed regardless of how much text remains. Subtrees next to the article and
    link lists outside the main text are also removed if their structural hash recurs that often,
    whatever text they contain. ``n_template_blocks`` counts the blocks removed as recurring.

    Other boilerplate is removed only if the markup identifies it, and never if it wraps the main
    text. If the host is missing or has too few pages, single-page heuristics apply: those link
    lists are removed, as is content next to an article that contains most of the page's prose.

    Null and empty pages yield empty text; long or malformed pages are parsed in full. Duplicate
    articles, including duplicate rows, are counted once, but every row is returned. Empty input
    yields empty output. Other columns pass through unless they share a name with an output column.
    """
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit("")).alias("host")
    host_pages = pages.select(host, "html", struct("*").dropFields("html").alias("row"))
    templates = _find_site_templates(host_pages, min_pages, min_share).groupBy("host")
    is_pervasive = col("share") >= article_share
    # List size is bounded by the host's average number of subtrees per page / ``min_share``.
    templates = templates.agg(
        collect_list("subtree").alias("frequent"),
        collect_list(when(is_pervasive, col("subtree"))).alias("pervasive"),
    )

    def extract_batch(
        htmls: pa.Array, frequent: pa.Array, pervasive: pa.Array
    ) -> pa.Array:
        results = [
            _strip_template(
                _parse_layout(html),
                set(frequent_hashes or ()),
                set(pervasive_hashes or ()),
            )
            for html, frequent_hashes, pervasive_hashes in zip(
                *(c.to_pylist() for c in (htmls, frequent, pervasive))
            )
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "n_template_blocks": pa.int64()})
        )

    return_type = "struct<text string, n_template_blocks long>"
    extracted = tasks.apply_kernel(
        extract_batch, return_type, tasks.to_utf8_bytes("html"), "frequent", "pervasive"
    )
    joined = skew_lookup_join(
        host_pages, materialize(templates, "templates"), ["host"], "left"
    )
    row = col("row").withField("text", col("found.text"))
    row = row.withField("n_template_blocks", col("found.n_template_blocks"))
    return (
        joined.withColumn("found", extracted).select(row.alias("row")).select("row.*")
    )


def _find_site_templates(
    pages: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return (host, n_pages, subtree, share) for hashes that recur on enough distinct pages."""

    def fingerprint_page(html: bytes) -> tuple[int, list[int]]:
        layout = _parse_layout(html)
        hashes = {element.digest for element in layout.page.elements} - {None}
        hashes |= {
            element.frame
            for element, is_confident in layout.suspects.items()
            if is_confident
        }
        return xxh3_64_intdigest(layout.story().encode()) >> 1, [
            _ALL_PAGES_KEY,
            *sorted(hashes),
        ]

    def fingerprint_batch(htmls: pa.Array) -> pa.Array:
        arrow_type = pa.struct({"story": pa.int64(), "subtrees": pa.list_(pa.int64())})
        return pa.array(map(fingerprint_page, htmls.to_pylist()), arrow_type)

    return_type = "struct<story long, subtrees array<long>>"
    distinct_pages = (
        pages.filter(isnotnull("host") & (col("html") != ""))
        .select(
            "host",
            tasks.apply_kernel(
                fingerprint_batch, return_type, tasks.to_utf8_bytes("html")
            ).alias("outline"),
        )
        .groupBy("host", "outline.story")
        .agg(F.min("outline.subtrees").alias("subtrees"))
    )
    distinct_pages = materialize(distinct_pages, "page-outlines")
    page_counts = distinct_pages.groupBy("host").agg(count("*").alias("n_pages"))
    recurring = distinct_pages.select("host", explode("subtrees").alias("subtree"))
    recurring = (
        recurring.groupBy("host", "subtree").count().filter(col("count") >= min_pages)
    )
    return (
        skew_lookup_join(recurring, page_counts, ["host"], load=col("n_pages"))
        .withColumn("share", col("count") / col("n_pages"))
        .filter(col("share") >= min_share)
    )


def _parse_layout(html: bytes) -> Layout:
    return Layout(Page(html.decode(errors="replace")))


def _strip_template(
    layout: Layout, frequent: set[int], pervasive: set[int]
) -> tuple[str, int]:
    page, candidates = layout.page, layout.suspects
    recurring = page.below(
        lambda e: e.digest in frequent or (e in candidates and e.frame in frequent)
    )
    removed = page.below(lambda element: element.digest in pervasive) | (
        recurring - layout.named
    )
    template_blocks = {
        f.block for f in page.fragments if f.element in removed and f.text.strip()
    }
    if _ALL_PAGES_KEY not in frequent:
        removed = page.below(candidates.get)
    content_lines = (line.text for line in layout.lines if line.element not in removed)
    return "\n".join(content_lines), len(template_blocks)
