"""Detect each file's license from its header, falling back to the nearest ancestor license file.

License-related passages are compared with templates by cosine similarity over sparse TF-IDF vectors
of unigrams and bigrams. IDF is computed over the licenses rather than the corpus, where the most
popular license's terms would get the lowest weights. Each distinct passage is scored once.

The scan is conservative: unknown license terms are reported as unrecognised, never as the most
similar license.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    max_by,
    md5,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from signalmine.functions.arrays import with_pushdown_barrier
from signalmine.llm import license_terms
from signalmine.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from signalmine.operators.skew import skew_lookup_join, repartition_across_tasks
from signalmine.scratch import materialize
from signalmine.session import create_local_df

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][^.]*|\.lesser)?(\.(txt|md|rst))?$"
)
_GRANT_KEYWORD_PATTERN = (
    r"licen[cs](?!or)|rights reserved|public domain|permission|redistribut"
    r"|creative commons|cc[ -]?(by|0)"
)
_KEYWORD_PATTERN = (
    rf"(?i)co(?:pyright|mmercial|mmons clause|nfidential)|gpl|licen[cs]or|{_GRANT_KEYWORD_PATTERN}"
    r"|(?:use|purpose)s?\W+only|unauthori[sz]ed|not\W+(?:be\W+)?(?:copied|distribute)"
)
# A paragraph ends at a line without letters or digits, so bare comment markers count as blank.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
_COPYRIGHT_HOLDER_PATTERN = r"(copyright|©)[ (c)©]*[0-9]{4}[^.\n]*"
_WORD_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]++"
_AS_IS_PATTERN = rf"\bas{_SEPARATOR_PATTERN}is\b"
_WARRANTY_PATTERN = r"warrant|liab|damages"
# Match one character of a sentence with no grant keywords, and the end of that sentence.
_SENTENCE_CHAR_PATTERN = (
    rf"(?!{_GRANT_KEYWORD_PATTERN}|{_PARAGRAPH_BREAK_PATTERN})(?:[^.]|\.(?=\w))"
)
_SENTENCE_END_PATTERN = rf"(?:\.(?!\w)|(?={_PARAGRAPH_BREAK_PATTERN})|\z)"
# Warranty disclaimers are similar across licenses and often longer than the grant. A disclaimer
# starts with "as is" and continues while sentences have no grant keywords and either disclaim
# warranty or are uppercase.
_DISCLAIMER_PATTERN = (
    rf"(?i)\bth(?:is|e){_SEPARATOR_PATTERN}software{_SEPARATOR_PATTERN}is{_SEPARATOR_PATTERN}provided{_SEPARATOR_PATTERN}"
    rf"(?:by\b(?:(?!{_AS_IS_PATTERN}|provided){_SENTENCE_CHAR_PATTERN})*+)?{_AS_IS_PATTERN}"
    rf"(?:(?:{_SEPARATOR_PATTERN})?+(?:(?!{_WARRANTY_PATTERN}){_SENTENCE_CHAR_PATTERN})*+(?:{_WARRANTY_PATTERN})(?:{_SENTENCE_CHAR_PATTERN})*+{_SENTENCE_END_PATTERN}"
    rf"|(?:(?!(?-i:[\p{{Ll}}\p{{Lo}}])){_SENTENCE_CHAR_PATTERN})*+{_SENTENCE_END_PATTERN})*+"
)


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.7
) -> DataFrame:
    """Detect the license of each file in (repo, path, text).

    Replaces ``text`` with ``license``, ``similarity``, ``license_path`` and ``inherited``.

    A file's own license comes from the matching passage that shares the most terms with a template
    (license, text). A grant takes precedence over "all rights reserved". A match must also have the
    template's family, version and conditions, such as NonCommercial.

    A file gets ``NOASSERTION`` if it states terms or is a license file but matches no template, or
    if an SPDX tag, an extra restriction or a second, unknown license contradicts the match. Only
    files that state no terms inherit a license. They use the nearest license file in their own or
    an ancestor folder, even if it is unrecognised. Ties are broken by license name, then path.

    All four columns are null if no license applies. Files with null or empty text can only inherit,
    and long texts are not truncated. A null ``repo`` is treated as a separate repository, and a
    null ``path`` belongs to no folder. Duplicate rows are preserved, and empty input returns an
    empty result. Other columns pass through unless they share a name with an output column.
    """
    path_parts = array_remove(array_remove(split("path", "/"), ""), ".")
    is_license_file = coalesce(try_element_at(path_parts, lit(-1)), lit("")).rlike(
        _LICENSE_FILE_PATTERN
    )
    folder = F.slice(
        array_prepend(path_parts, col("repo").cast("string")), 1, size(path_parts)
    )
    scanned = files.select(
        struct("*").dropFields("text").alias("row"),
        # These IDs are nondeterministic; materializing them below keeps them stable.
        monotonically_increasing_id().alias("file"),
        folder.alias("folder"),
        is_license_file.alias("declares"),
        with_pushdown_barrier(_extract_passages(col("text"), is_license_file)).alias(
            "passages"
        ),
    )
    normalised_text = with_pushdown_barrier(
        license_terms.normalise_license_text(array_join("passages", ";\n"))
    )
    scanned = scanned.withColumn("plain", normalised_text)
    scanned = scanned.withColumn("claims", license_terms.claims(col("plain"))).drop(
        "plain"
    )
    scanned = materialize(scanned, "license-passages")

    if templates is None:
        templates = create_local_df(
            files.sparkSession, TEMPLATES, "license string, text string"
        )
    passages = scanned.select("file", explode("passages").alias("text"))
    matches = materialize(
        _match_templates(passages, templates, min_similarity), "license-matches"
    )
    matches_by_file = skew_lookup_join(
        passages.select("file", _passage_key()), matches, ["passage"]
    ).groupBy("file")
    classified = scanned.drop("passages").join(
        matches_by_file.agg(F.min("match").alias("match")), "file", "left"
    )
    is_valid_match = ~license_terms.contradicts_license(
        col("claims"), col("match.license")
    )
    classified = classified.withColumn("match", when(is_valid_match, col("match")))
    has_own_license = isnotnull("match") | col("declares") | col("claims.states")
    own_license = when(
        has_own_license, struct(isnull("match"), "match", col("row.path"))
    )
    classified = materialize(
        classified.withColumn("own", own_license).drop("match", "claims"),
        "own-licenses",
    )

    effective_license = coalesce("own", "nearest")
    license_id = coalesce(effective_license["match"]["license"], lit(UNRECOGNISED))
    output_row = (
        col("row")
        .withField("license", when(effective_license.isNotNull(), license_id))
        .withField("similarity", -effective_license["match"]["dissimilarity"])
        .withField("license_path", effective_license["path"])
        .withField("inherited", when(effective_license.isNotNull(), isnull("own")))
    )
    resolved = skew_lookup_join(
        classified,
        _find_nearest_license_files(classified),
        ["folder"],
        "left",
        load=col("count"),
    )
    return resolved.select(output_row.alias("row")).select("row.*")


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Extract candidate passages for template matching.

    Candidates are the lines and paragraphs containing a license keyword, the concatenation of those
    paragraphs and, for license files, the full text.
    """

    def split_and_filter(separator: str) -> Column:
        return F.filter(
            split(text, separator), lambda part: part.rlike(_KEYWORD_PATTERN)
        )

    def build_passages(paragraphs: Column) -> Column:
        full_texts = array(array_join(paragraphs, "\n\n"), when(is_license_file, text))
        return array_distinct(
            concat(split_and_filter("\n"), paragraphs, array_compact(full_texts))
        )

    return when(
        text.rlike(_KEYWORD_PATTERN),
        transform(array(split_and_filter(_PARAGRAPH_BREAK_PATTERN)), build_passages)[0],
    )


def _passage_key() -> Column:
    return md5("text").alias("passage")


def _with_normalised_text(texts: DataFrame) -> DataFrame:
    """Add ``plain``, the normalised ``text`` without disclaimers or copyright holders.

    Also adds its ``conditions`` bitmask and its license families and versions as ``names``.
    """
    normalised_text = license_terms.normalise_license_text(
        regexp_replace("text", _DISCLAIMER_PATTERN, "\n")
    )
    normalised_text = regexp_replace(normalised_text, _COPYRIGHT_HOLDER_PATTERN, "")
    return texts.withColumn(
        "plain", with_pushdown_barrier(normalised_text)
    ).withColumns(
        {
            "conditions": license_terms.conditions(col("plain")),
            "names": license_terms.extract_families_and_versions(col("plain")),
        }
    )


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Return (keys, term, tf) with the sublinear TF of each unigram and bigram in ``plain``."""
    words = texts.select(
        *keys, regexp_extract_all("plain", lit(_WORD_PATTERN), 0).alias("words")
    )
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda word, next_word: concat(word, lit(" "), next_word)
    )
    terms = words.select(
        *keys, explode(concat("words", array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _match_templates(
    passages: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return (passage, match) for passages that match a template. Better matches sort first."""
    templates = templates.select("license", "text").dropna().distinct()
    n_licenses = templates.select("license").distinct().count()

    def compute_idf(doc_freq: Column) -> Column:
        return 1 + log((1 + n_licenses) / (1 + doc_freq))

    def compute_normalised_tfidf(key: str) -> Column:
        weight = col("tf") * coalesce("idf", compute_idf(lit(0)))
        return weight / sqrt(F.sum(weight * weight).over(Window.partitionBy(key)))

    templates = templates.withColumn("template", xxhash64("license", "text"))
    templates = materialize(
        _with_normalised_text(templates).coalesce(1), "license-templates"
    )
    template_terms = _compute_term_frequencies(
        templates, "template", "license", "conditions"
    )
    idf = template_terms.groupBy("term").agg(
        compute_idf(count_distinct("license")).alias("idf")
    )
    required_conditions = col("conditions").alias("needs")
    template_weight = compute_normalised_tfidf("template").alias("unit")
    postings = (
        template_terms.join(idf, "term")
        .withColumn("posting", struct("template", required_conditions, template_weight))
        .groupBy("term", "idf")
        .agg(collect_list("posting").alias("postings"))
    )

    distinct_passages = (
        passages.select("text").distinct().select("text", _passage_key())
    )
    distinct_passages = materialize(
        _with_normalised_text(
            repartition_across_tasks(distinct_passages, "passage")
        ).drop("text"),
        "passages",
    )
    passage_terms = _compute_term_frequencies(
        repartition_across_tasks(distinct_passages, "passage"), "passage", "conditions"
    )
    candidates = (
        skew_lookup_join(
            passage_terms,
            materialize(postings.coalesce(1), "license-terms"),
            ["term"],
            "left",
        )
        .withColumn("own_unit", compute_normalised_tfidf("passage"))
        .select("passage", "conditions", "own_unit", inline("postings"))
        .filter(col("conditions") == col("needs"))
        .groupBy("passage", "template")
        .agg(
            (-F.round(F.sum(col("own_unit") * col("unit")), 9)).alias("dissimilarity"),
            (-count("*")).alias("shortness"),
        )
        .filter(col("dissimilarity") <= -min_similarity)
    )
    required_names = templates.select(
        "template", "license", col("names").alias("wanted")
    )
    candidates = candidates.join(
        distinct_passages.select("passage", "names"), "passage"
    )
    candidates = skew_lookup_join(candidates, required_names, ["template"])
    candidates = candidates.filter(size(array_except("wanted", "names")) == 0)
    closest = F.min(struct("dissimilarity", "license", "shortness")).alias("closest")
    match = struct(
        col("license") == ALL_RIGHTS_RESERVED, "shortness", "dissimilarity", "license"
    )
    best_matches = (
        candidates.groupBy("passage").agg(closest).select("passage", "closest.*")
    )
    return best_matches.select("passage", match.alias("match"))


def _find_nearest_license_files(classified: DataFrame) -> DataFrame:
    """Return (folder, count, nearest) for each folder covered by a license file.

    ``nearest`` is the scan result of the deepest license file in the folder or its ancestors.
    """
    license_files = classified.filter("declares").groupBy(
        col("folder").alias("ancestor")
    )
    license_files = materialize(
        license_files.agg(F.min("own").alias("declared")), "license-files"
    )
    prefixes = transform("folder", lambda _, depth: F.slice("folder", 1, depth + 1))
    ancestors = (
        classified.groupBy("folder").count().withColumn("ancestor", explode(prefixes))
    )
    nearest = max_by("declared", size("ancestor")).alias("nearest")
    folder_licenses = (
        skew_lookup_join(ancestors, license_files, ["ancestor"])
        .groupBy("folder", "count")
        .agg(nearest)
    )
    return materialize(folder_licenses, "folder-licenses")
