"""Single-page layout analysis that locates the main text without host-level statistics.

Elements that the markup identifies as boilerplate are dropped unless they contain the main text.
Anything else that looks like template is only a *candidate*, to be confirmed by per-host counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from signalmine.llm.html_marks import HEADINGS, BoilerplateKind, ContentRole
from signalmine.llm.html_tree import Element, Fragment, Page, with_ancestors

# Bit flags signalling that a page region is the main text, in increasing order of strength.
_HAS_HEADLINE, _HAS_ARTICLE = 1, 2


class Line(NamedTuple):
    """One block's fragments. ``is_links`` means it has links and no alphanumerics outside them."""

    element: Element
    fragments: list[Fragment]
    n_chars: int
    is_links: bool

    @property
    def text(self) -> str:
        return " ".join("".join(fragment.text for fragment in self.fragments).split())


class Layout:
    """A page's ``lines``, excluding marked boilerplate, and its candidate template subtrees.

    ``named`` holds the elements within an article or main element. ``suspects`` maps each template
    candidate to whether this page alone provides enough evidence to remove it.
    """

    def __init__(self, page: Page):
        self.page = page
        self.named = page.below(lambda element: element.role is not ContentRole.PLAIN)
        self._headlines = [element for element in page.elements if element.tag == "h1"]
        marked = self._marked_furniture()
        boilerplate = page.below(marked.__contains__)
        self.lines = list(
            _iter_lines(f for f in page.fragments if f.element not in boilerplate)
        )
        self._headlines = [
            element for element in self._headlines if element not in boilerplate
        ]

        self.suspects: dict[Element, bool] = defaultdict(bool)
        for role in (ContentRole.ARTICLE, ContentRole.MAIN):
            content_roots = [
                e for e in page.elements if e.role is role and e not in boilerplate
            ]
            for element, is_confident in self._beside(content_roots):
                self.suspects[element] |= is_confident
        self.suspects.update(dict.fromkeys(self._link_lists(), True))

    def story(self) -> str:
        """Return a deduplication key for the page that tolerates surrounding or added content.

        The key consists of the first line, longest line and headings of the article or main
        content. Pages without such content fall back to their full text.
        """
        lines = [line for line in self.lines if line.element in self.named]
        if lines:
            headings = (line for line in lines if line.element.tag in HEADINGS)
            lines = [lines[0], max(lines, key=attrgetter("n_chars")), *headings]
        return "\n".join(line.text for line in lines or self.lines)

    def _marked_furniture(self) -> set[Element]:
        """Return elements marked as boilerplate, except the main text's own header and wrappers."""
        elements = self.page.elements
        needs_title = len(self._headlines) == 1 and all(
            e.tag not in HEADINGS for e in self.named
        )
        title_path = with_ancestors(self._headlines if needs_title else [])

        def is_content_header(element: Element) -> bool:
            is_nested_title = element in title_path and element.parent.tag not in (
                "",
                "body",
            )
            return element.mark is BoilerplateKind.HEADER and (
                element in self.named or is_nested_title
            )

        marked = {
            element
            for element in elements
            if element.mark and not is_content_header(element)
        }
        marked -= with_ancestors(
            element for element in elements if element.role is ContentRole.MAIN
        )
        return marked - with_ancestors([self._wrapper(marked)])

    def _wrapper(self, marked: set[Element]) -> Element | None:
        """Return the element marked as boilerplate that actually wraps the main text, if any.

        It must have more prose than the unmarked content, and main-text signals at least as strong.
        An ad or comment qualifies only if it has a headline and the unmarked content does not.
        Without signals, the wrapper can be a form, an unclosed element, or a div or section with or
        under a heading.
        """
        owners: dict[Element | None, Element | None] = {None: None}
        signals = Counter()
        prose_chars = Counter({None: 0})
        tags = defaultdict(set)
        for element in self.page.elements:
            owner = owners[element] = (
                element if element in marked else owners[element.parent]
            )
            tags[owner].add(element.tag)
            if element.role is ContentRole.ARTICLE:
                signals[owner] |= _HAS_ARTICLE
            elif element.tag == "h1" or element.role is ContentRole.MAIN:
                signals[owner] |= _HAS_HEADLINE
        for text, _, element, is_link in self.page.fragments:
            if not is_link and element.tag not in HEADINGS:
                prose_chars[owners[element]] += len(text.strip())
        non_content = self.page.below(
            lambda e: e.mark is BoilerplateKind.FOREIGN and e in marked
        )

        def is_wrapper_candidate(owner: Element) -> bool:
            if prose_chars[None] and signals[owner] < signals[None]:
                return False
            if owner in non_content:
                return bool(signals[owner] & ~signals[None] & _HAS_HEADLINE)
            if signals[owner] or (
                signals[None] & _HAS_ARTICLE and owner not in self.named
            ):
                return bool(signals[owner])
            if (
                owner.tag in ("div", "section")
                and (tags[owner] | tags[None]) & HEADINGS
            ):
                return bool(tags[owner] & HEADINGS) or not prose_chars[None]
            return owner.tag == "form" or (not owner.has_end_tag and "p" in tags[owner])

        return max(
            (
                owner
                for owner in prose_chars
                if not owner or is_wrapper_candidate(owner)
            ),
            key=prose_chars.get,
        )

    def _beside(self, content_roots: list[Element]) -> Iterator[tuple[Element, bool]]:
        """Yield (element, is_confident) for the subtrees surrounding the article or main elements.

        The content roots must look like the main text, meeting at least two of these conditions:
        they contain a headline, no headline is outside them, no paragraph is outside them.
        ``is_confident`` is true if one root has more text than all the outside prose combined.
        """
        if not content_roots:
            return
        content_elements = self.page.below(set(content_roots).__contains__)
        outside_lines = [
            line
            for line in self.lines
            if line.element not in content_elements and not line.is_links
        ]
        signals = (
            any(headline in content_elements for headline in self._headlines),
            all(headline in content_elements for headline in self._headlines),
            all(line.element.tag != "p" for line in outside_lines),
        )
        if sum(signals) >= 2:
            is_confident = max(root.n_chars for root in content_roots) > sum(
                line.n_chars for line in outside_lines
            )
            content_tree = (
                with_ancestors([*content_roots, *self._headlines]) | content_elements
            )
            for element in self.page.elements:
                if (
                    element.parent in content_tree
                    and element not in content_tree
                    and element.n_chars
                ):
                    yield element, is_confident

    def _link_lists(self) -> list[Element]:
        """Return the link-only subtrees that precede the main text or are outside its container."""
        text_mask = [
            not line.is_links
            or line.element in self.named
            or line.element.tag in ("p", *HEADINGS)
            for line in self.lines
        ]
        if all(text_mask):
            return []
        n_lines = Counter(
            line.element for line, is_text in zip(self.lines, text_mask) if is_text
        )
        for element in reversed(self.page.elements):
            n_lines[element.parent] += n_lines[element]
        common_ancestors = (
            e for e in self.page.elements if 0 < n_lines[e] == n_lines[None]
        )
        *_, container = None, *(
            e for e in common_ancestors if e.tag not in ("p", *HEADINGS)
        )
        container_subtree = self.page.below(lambda element: element is container)
        n_leading = [*text_mask, True].index(True)
        candidates = with_ancestors(
            self._boxed(index)
            for index, line in enumerate(self.lines)
            if index < n_leading or line.element not in container_subtree
        )
        return [element for element in candidates if not n_lines[element]]

    def _boxed(self, index: int) -> Element:
        """Wrap a line in a synthetic element, since its current element may contain other text."""
        line = self.lines[index]
        wrapper = Element("", line.element, frame=line.element.frame ^ 1)
        self.page.elements.append(wrapper)
        self.lines[index] = line._replace(element=wrapper)
        return wrapper


def _iter_lines(fragments: Iterable[Fragment]) -> Iterator[Line]:
    for _, block in groupby(fragments, attrgetter("block")):
        block = list(block)
        if n_chars := sum(len(fragment.text.strip()) for fragment in block):
            is_link_only = any(fragment.is_link for fragment in block) and not any(
                any(map(str.isalnum, fragment.text))
                for fragment in block
                if not fragment.is_link
            )
            yield Line(block[0].element, block, n_chars, is_link_only)
