"""Classify HTML elements as content or boilerplate from their tags and attributes."""

from __future__ import annotations

import re
from enum import Enum, auto

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Tags whose text is never prose, and the tags and ARIA roles that indicate boilerplate.
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist label object select svg video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)

# Class and id keywords for ads and comments, other boilerplate, and generic layout, respectively.
_NON_CONTENT_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement comment commentlist comments disqus "
    "replies".split()
)
_BOILERPLATE_WORDS = frozenset(
    "alert banner breadcrumb breadcrumbs consent cookie cookies dialog footer gdpr masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related search share "
    "sidebar social sponsor sponsored subscribe topbar widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container form global icons inline "
    "inner item left link links list main mobile page panel posts primary reader right secondary "
    "section signup site slot stories thread top unit user wrap wrapper".split()
)
_MARKER_WORDS = _NON_CONTENT_WORDS | _BOILERPLATE_WORDS | _LAYOUT_WORDS | {"header"}


class ContentRole(Enum):
    """Whether the markup declares an element to be the main content or an article."""

    PLAIN = auto()
    MAIN = auto()
    ARTICLE = auto()


class BoilerplateKind(Enum):
    """An element's likely boilerplate category. Ads, comments and controls are ``FOREIGN``."""

    HEADER = auto()
    FURNITURE = auto()
    FOREIGN = auto()


def classify_element(
    tag: str, raw_attrs: str, in_content: bool, in_code: bool
) -> tuple[ContentRole, BoilerplateKind | None]:
    """Return an element's content role and its boilerplate kind, if any.

    ``in_content`` is true inside an article or main element, and ``in_code`` inside a code sample.

    A class or id matches only if all its words are marker words: ``cookie-banner`` matches, but
    ``related-work`` and ``comments-open`` do not.
    """
    if tag in ("html", "body"):
        return ContentRole.PLAIN, None
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    tag_and_role = (tag, attrs.get("role"))
    if "main" in tag_and_role:
        return ContentRole.MAIN, None
    is_article = "article" in tag_and_role or attrs.get("itemprop") == "articleBody"
    role = ContentRole.ARTICLE if is_article else ContentRole.PLAIN

    words = _extract_marker_words(attrs.get("id", ""))
    if in_content or tag == "section" or tag in HEADINGS:
        # These ids are anchors generated from heading text, so they can match by accident.
        words &= set() if tag in HEADINGS else _NON_CONTENT_WORDS
    if not in_code:
        words |= _extract_marker_words(attrs.get("class", ""))
    if tag in _CONTROL_TAGS or _is_hidden(attrs) or words & _NON_CONTENT_WORDS:
        return role, BoilerplateKind.FOREIGN
    if (
        tag in _BOILERPLATE_TAGS
        or attrs.get("role") in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    ):
        return role, BoilerplateKind.FURNITURE
    return role, (
        BoilerplateKind.HEADER if tag == "header" or "header" in words else None
    )


def _is_hidden(attrs: dict[str, str]) -> bool:
    """Return whether an element is hidden. Collapsed ``until-found`` content counts as visible."""
    has_hidden_style = "style" in attrs and bool(
        _HIDDEN_STYLE_PATTERN.search(attrs["style"])
    )
    return (
        has_hidden_style or attrs.get("hidden", "until-found").lower() != "until-found"
    )


def _extract_marker_words(names: str) -> set[str]:
    """Return the words from class names or ids that consist entirely of marker words."""
    words: set[str] = set()
    for name in names.split():
        parts = set(map(str.lower, _NAME_PART_PATTERN.findall(name)))
        if parts <= _MARKER_WORDS:
            words |= parts
    return words
