"""A lenient single-pass HTML parser that extracts block elements, subtree hashes and text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import batched
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from signalmine.llm.html_marks import BoilerplateKind, ContentRole, classify_element

# Matches comments, elements with non-rendered content (unless self-closed), tags and declarations.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | title(?=[\s/>])(?![^>]*/>) .*?(?=<(?:/title|/head|body)[\s/>]|\Z)
           | (script|style|textarea|noscript|noframes|noembed|iframe)(?=[\s/>])(?![^>]*/>)
             .*?(?=</\1[\s/>]|\Z)
           | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) (?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_FIRST_CLASS_PATTERN = re.compile(
    r"""\bclass\s*=\s*["']?\s*([^\s"'\d]*)""", re.IGNORECASE
)
_LINK_TARGET_PATTERN = re.compile(
    r"(?!.*\bhref\b).*\s(?:name|id)\s*=", re.IGNORECASE | re.DOTALL
)
# Eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_SELF_CLOSING_SUFFIXES = ("/", " /", '"/', "'/")

# Tag names, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th"}
)


@dataclass(slots=True, eq=False)
class Element:
    """A parsed HTML element with content and structural hashes.

    ``digest`` hashes the tags and text of a block's subtree, and is None if it has no text.
    ``frame`` is the structural hash. It covers only the tags and classes on the path to the
    element, so it is stable when a container's text changes between pages.
    """

    tag: str
    parent: Element | None = None
    role: ContentRole = ContentRole.PLAIN
    mark: BoilerplateKind | None = None
    frame: int = 0
    digest: int | None = None
    n_chars: int = 0
    has_end_tag: bool = False
    content: list[str] = field(default_factory=list)


class Fragment(NamedTuple):
    """A run of text between two tags. Fragments with the same ``block`` form one line."""

    text: str
    block: int
    element: Element
    is_link: bool


class Page:
    """A parsed HTML page with its ``elements`` in document order.

    Inline elements are included only if they have a content role or are marked as boilerplate.
    """

    def __init__(self, html: str):
        root = Element("")
        self.elements, self.fragments = [root], []
        self._open: list[tuple[str, Element]] = [("", root)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths, self._block = [0], 0

        leading_text, *tokens = _MARKUP_PATTERN.split(
            html.removeprefix("\N{BYTE ORDER MARK}")
        )
        self._add_text(leading_text)
        template_depth = 0
        for _, closing_slash, tag, raw_attrs, text in batched(tokens, 5):
            tag = tag and tag.lower()
            if tag == "template" and raw_attrs[-2:] not in _SELF_CLOSING_SUFFIXES:
                template_depth = (
                    max(template_depth - 1, 0) if closing_slash else template_depth + 1
                )
            if template_depth:
                continue
            if tag and closing_slash:
                self._end(tag)
            elif tag:
                self._start(tag, raw_attrs)
            if text:
                self._add_text(text)
        self._close_from(1)

    def below(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements that match ``predicate`` and all their descendants."""
        result: set[Element] = set()
        for element in self.elements:
            if element.parent in result or predicate(element):
                result.add(element)
        return result

    def _add_text(self, text: str) -> None:
        text, element = (
            unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)),
            self._open[-1][1],
        )
        self.fragments.append(
            Fragment(text, self._block, element, bool(self._depths["a"]))
        )
        if stripped := text.strip():
            element.content.append(stripped)
            element.n_chars += len(stripped)

    def _start(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in _BLOCK_TAGS
        depths = self._depths
        self._block += is_block or tag in ("br", "hr")
        if tag in _VOID_TAGS or (
            not is_block and raw_attrs[-2:] in _SELF_CLOSING_SUFFIXES
        ):
            return
        if tag == "a" and _LINK_TARGET_PATTERN.match(raw_attrs):
            return
        if is_block and depths["svg"] and not depths["foreignobject"]:
            self._close_from(depths["svg"][0])
        while is_block and self._open[self._block_depths[-1]][0] in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close_from(self._block_depths[-1])

        in_content = depths["article"] or depths["main"]
        in_code = depths["pre"] or depths["code"]
        role, boilerplate_kind = classify_element(
            tag, raw_attrs, bool(in_content), bool(in_code)
        )
        element = self._open[-1][1]
        if (
            element.tag == "p"
            and element.n_chars
            and boilerplate_kind is not BoilerplateKind.FOREIGN
        ):
            # Inline text within a sentence is not a menu or notice, regardless of its class name.
            boilerplate_kind = None
        if is_block or boilerplate_kind or role is not ContentRole.PLAIN:
            path_segment = " ".join(
                [tag, *_FIRST_CLASS_PATTERN.findall(raw_attrs if tag != "body" else "")]
            )
            structural_hash = (
                xxh3_64_intdigest(path_segment.encode(), element.frame) >> 1
            )
            element = Element(tag, element, role, boilerplate_kind, structural_hash)
            self.elements.append(element)
        element.content.append(f"<{tag}>")
        if is_block:
            self._block_depths.append(len(self._open))
        depths[tag].append(len(self._open))
        self._open.append((tag, element))

    def _end(self, tag: str) -> None:
        self._block += tag in _BLOCK_TAGS
        if self._depths[tag]:
            self._open[self._depths[tag][-1]][1].has_end_tag |= tag in _BLOCK_TAGS
            self._close_from(self._depths[tag][-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, element = self._open.pop()
            self._depths[tag].pop()
            if tag in _BLOCK_TAGS:
                self._block_depths.pop()
            if element is self._open[-1][1] or not element.n_chars:
                continue
            digest = xxh3_64_intdigest("\0".join(element.content).encode()) >> 1
            element.digest = digest if tag in _BLOCK_TAGS else None
            element.parent.content.append(str(digest))
            element.parent.n_chars += element.n_chars


def with_ancestors(elements: Iterable[Element | None]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    result: set[Element] = set()
    for element in elements:
        while element and element not in result:
            result.add(element)
            element = element.parent
    return result
