"""Keyword rules that distinguish licenses regardless of cosine similarity.

Licenses in the same family may differ only by a version number or a single condition. Picking the
most similar one could misclassify restricted text as permissive, so these keywords must match
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_union,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
)

from signalmine.llm.license_templates import ALL_RIGHTS_RESERVED

_CANONICAL_SPELLINGS = {"licence": "license", "noderivs": "noderivatives"}
# Conditions that a passage and a template must either both have or both lack.
_CONDITION_PATTERNS = (
    r"non\W*commercial|\bby\Wnc\b",
    r"no\W*deriv|\b(?:by|nc)\Wnd\b",
    r"share\W*alike|\b(?:by|nc)\Wsa\b",
    r"(?:lesser|library)\W+(?:general|gpl)|\blgpl",
    r"affero|\bagpl",
    r"advertising\W+materials",
    r"endorse\W+or\W+promote",
)
# Patterns for license family names and version numbers.
_FAMILY_PATTERN = r"\b(?:apache|artistic|boost|bsd|cc|commons|eclipse|gnu|isc|mit|mozilla|unlicense|zlib)\b|gpl"
_VERSION_PATTERN = (
    r"(?:(?:\bversion|\bv|gplv?)\W*+|\b(?=\d+\.\d|\d\W+clause))(\d+(?:\.\d+)?)"
)

_STATEMENT_PATTERN = (
    r"licensed\W+under|under\W+the\W+terms\W+of|\blicense\h*[:=]|@license|\bpublic\W+license"
    r"|\b(?:under|governed\W+by|covered\W+by|subject\W+to)\b[^;]{0,80}?(?:\blicense\b|gpl)"
    r"|\blicense\W+(?:version|v)?\W*\d|creative\W+commons|\bcc\W?(?:by\b|0)|public\W+domain"
    r"|permission\W+(?:is\W+(?:hereby\W+)?granted|to\W+(?:use|copy))|redistribution\W+and\W+use"
    r"|gpl\W?v?\d"
)
# Licenses also contain prohibitions, so this only applies to files with no matching license.
_PROHIBITION_PATTERN = (
    r"\b(?:do|may|must|shall)\W+not\W+(?:be\W+)?(?:copied|(?:re)?distributed?)"
    r"(?:\h*(?:[.,;!\n]|\z)|\W+(?:or|outside|this|without)\b)"
    r"|unauthori[sz]ed\W+(?:copying|distribution|reproduction|use)\b[^.;]{0,120}?"
    r"(?:prohibited|forbidden)"
)
_OTHER_FAMILY_PATTERN = (
    r"(?:licensed|released)\W+under\W++(?:the\W+|an?\W+)?+(?!this|same|terms|following|license)"
    rf"(?:(?!{_FAMILY_PATTERN}|\bthis\b)[^;,]){{1,60}}?\blicense\b"
)
_LICENSE_FILE_REF_PATTERN = r"found\W+in\W+the\W+(?:license|copying)\S*\W+file"
_RESTRICTION_PATTERN = (
    r"\b(?:commercial|academic|educational|evaluation|internal|personal|research)"
    r"\W+(?:uses?|purposes?)\W+only"
    r"|\b(?:not|no)\W+(?:\w+\W+){0,4}?commercial(?:ly|\W+(?:use|purpose))"
    r"|commercial\W+use\W+(?:\w+\W+){0,3}?(?:prohibited|forbidden|requires)"
    r"|commons\W+clause|good\W+not\W+evil|proprietary\W+and\W+confidential"
    r"|confidential\W+and\W+proprietary"
)
_SPDX_TAG_PATTERN = (
    r"spdx-license-identifier:\h*([\w(][\w.()-]*(?:\h+(?:and|or|with)\h+[\w.()-]+)*)"
)


def normalise_license_text(text: Column | str) -> Column:
    """Lowercase the text, standardise spellings and strip "only"/"or later" version suffixes."""
    normalised_text = lower(text)
    for variant, canonical in _CANONICAL_SPELLINGS.items():
        normalised_text = replace(normalised_text, lit(variant), lit(canonical))
    return regexp_replace(normalised_text, r"(?<=\d)(?:-only\b|-or-later\b|\+)", "")


def conditions(normalised_text: Column) -> Column:
    """Return a bitmask of the license conditions found in the normalised text."""
    return sum(
        normalised_text.rlike(pattern).cast("int") * 2**bit
        for bit, pattern in enumerate(_CONDITION_PATTERNS)
    )


def extract_families_and_versions(normalised_text: Column) -> Column:
    """Extract license families and versions. A match must contain all of those in its template."""
    versions = regexp_extract_all(normalised_text, lit(_VERSION_PATTERN), 1)
    versions = transform(versions, lambda version: regexp_replace(version, r"\.0$", ""))
    return array_union(
        regexp_extract_all(normalised_text, lit(_FAMILY_PATTERN), 0), versions
    )


def claims(normalised_text: Column) -> Column:
    """Extract licensing claims from a file's normalised passages, independent of any template.

    In the returned struct, ``states`` is true if the file states its own terms instead of referring
    to a license file, ``restricts`` if it restricts usage, and ``names_other`` if it names a
    license from an unknown family. ``tags`` holds its SPDX expressions.
    """
    has_restriction = normalised_text.rlike(_RESTRICTION_PATTERN)
    spdx_tags = regexp_extract_all(normalised_text, lit(_SPDX_TAG_PATTERN), 1)
    has_grant = (
        normalised_text.rlike(_STATEMENT_PATTERN)
        & ~normalised_text.rlike(_LICENSE_FILE_REF_PATTERN)
    ) | (size(spdx_tags) > 0)
    states_terms = (
        has_grant | has_restriction | normalised_text.rlike(_PROHIBITION_PATTERN)
    )
    flags = {
        "states": states_terms,
        "restricts": has_restriction,
        "names_other": normalised_text.rlike(_OTHER_FAMILY_PATTERN),
    }
    return struct(
        *(value.alias(name) for name, value in flags.items()), spdx_tags.alias("tags")
    )


def contradicts_license(file_claims: Column, license_id: Column) -> Column:
    """Check whether a file's :func:`claims` conflict with ``license_id`` being its only license."""
    is_restrictive = license_id.contains("-NC-") | (license_id == ALL_RIGHTS_RESERVED)
    return (
        (size(array_remove(file_claims["tags"], lower(license_id))) > 0)
        | (file_claims["restricts"] & ~is_restrictive)
        | (file_claims["names_other"] & lower(license_id).rlike(_FAMILY_PATTERN))
    )
