"""Record linkage: detect patients with multiple ids and drugs with multiple spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    size,
    struct,
    substr,
    when,
)

from signalmine.graph.components import connected_components
from signalmine.operators.reports import union_by_name, get_stratum_columns
from signalmine.operators.skew import skew_lookup_join, repartition_across_tasks
from signalmine.scratch import materialize

# Two cases belong to the same patient if any of their rows match on one of these keys.
CASE_LINK_KEYS = (("isr",), ("mfr_sndr", "mfr_num"))

_MAX_UNHASHED_KEY_LENGTH = 32
# An edit code is one of these sentinels, or the 1-based position of a substituted character.
_NAME_IS_LONGER, _OFFER_IS_LONGER = -1, -2


def duplicate_case_groups(baskets: DataFrame) -> DataFrame:
    """Find duplicate baskets with the same stratum, drugs and reactions.

    Returns (isr, stratum columns, first_isr, group_size).
    """
    stratum_columns = get_stratum_columns(baskets)
    reports = baskets.filter((size("drug_names") > 0) & (size("codes") > 0)).select(
        "isr", struct(*stratum_columns, "drug_names", "codes").alias("content")
    )
    groups = reports.groupBy("content").agg(
        F.min("isr").alias("first_isr"), count("*").alias("group_size")
    )
    group_size = col("group_size")
    duplicates = skew_lookup_join(
        reports, groups.filter(group_size > 1), ["content"], load=group_size
    )
    return duplicates.select(
        "isr", *(f"content.{name}" for name in stratum_columns), "first_isr", group_size
    )


def link_cases(demographics: DataFrame) -> DataFrame:
    """Return (case_id, patient_id, n_cases), linking cases transitively on ``CASE_LINK_KEYS``.

    Cases that share a key value are each linked to their smallest case id rather than pairwise, so
    the number of edges grows only linearly.
    """
    cases = demographics.dropna(subset="case_id")
    edges = []
    for key in CASE_LINK_KEYS:
        case_keys = cases.select("case_id", *key).dropna()
        groups = case_keys.groupBy(*key).agg(
            F.min("case_id").alias("first_case"),
            F.max("case_id").alias("last_case"),
            count("*").alias("n_rows"),
        )
        shared_keys = groups.filter(col("first_case") < col("last_case"))
        matched_cases = skew_lookup_join(
            case_keys, shared_keys, key, load=col("n_rows")
        )
        edges.append(matched_cases.select("case_id", "first_case"))
    patients = connected_components(
        materialize(union_by_name(*edges).distinct(), "case-links")
    )
    return (
        cases.select("case_id")
        .distinct()
        .join(patients.withColumnRenamed("node", "case_id"), "case_id", "left")
        .select(
            "case_id",
            coalesce("component", "case_id").alias("patient_id"),
            coalesce("size", lit(1)).alias("n_cases"),
        )
    )


def drug_name_corrections(drugs: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Suggest corrections for rare drug names at edit distance 1 from common ones.

    Returns (name, n_reports, suggestion, suggestion_reports). A suggestion needs at least
    ``min_ratio`` times as many reports as the name. Symmetric delete matching avoids pairwise
    comparison: names one edit apart share a key made by deleting a character, and each key keeps
    only its most reported name, the only one that could be suggested.
    """
    if min_ratio <= 1:
        raise ValueError(f"min_ratio must be above 1, not {min_ratio}")
    report_drugs = drugs.select("isr", "name").dropna().distinct()
    names = report_drugs.groupBy("name").agg(count("*").alias("n_reports"))
    # A name has two keys per character, so key rows carry an id instead of the name.
    # Materialize to keep the ids stable.
    names = materialize(names.withColumn("id", monotonically_increasing_id()), "names")
    n_reports = col("n_reports")
    candidate_reports = -col("offer.rank")
    candidates = (
        _with_edit_keys(
            names.filter(n_reports >= min_ratio), _OFFER_IS_LONGER, _NAME_IS_LONGER
        )
        .groupBy("stem", "edit")
        .agg(F.min(struct((-n_reports).alias("rank"), "name")).alias("offer"))
    )
    best_candidates = (
        # Names sharing a key differ in one character, so there are no hot keys. The hint prevents
        # a broadcast join, since Spark estimates exploded rows at their pre-explode size.
        _with_edit_keys(
            repartition_across_tasks(names), _NAME_IS_LONGER, _OFFER_IS_LONGER
        )
        .join(candidates.hint("merge"), ["stem", "edit"])
        .filter(candidate_reports >= n_reports * min_ratio)
        .groupBy("id")
        .agg(F.min("offer").alias("offer"))
    )
    return names.join(best_candidates, "id").select(
        "name",
        n_reports,
        col("offer.name").alias("suggestion"),
        candidate_reports.alias("suggestion_reports"),
    )


def _with_edit_keys(
    names: DataFrame, edit_if_longer: int, edit_if_shorter: int
) -> DataFrame:
    """Add (stem, edit) join keys, where a stem is the name with at most one character deleted."""
    name, position = col("name"), col("cut")
    stem = concat(left(name, position - 1), substr(name, position + 1))
    edits = when(position == 0, array(lit(edit_if_shorter))).otherwise(
        array(lit(edit_if_longer), position)
    )
    return (
        names.withColumn("cut", explode(sequence(lit(0), length(name))))
        .withColumn("stem", _hash_if_long(stem))
        .select(*names.columns, "stem", explode(edits).alias("edit"))
    )


def _hash_if_long(text: Column) -> Column:
    """Hash long strings so that a name's total key size is not quadratic in its length."""
    return when(length(text) <= _MAX_UNHASHED_KEY_LENGTH, text).otherwise(
        sha2(text, 256)
    )
