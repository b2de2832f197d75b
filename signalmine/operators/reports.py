"""Assemble reports from the demographics, drugs and reactions tables.

The central table holds *baskets*: one row per complete report and stratum, with its sets of drugs
and reactions. Values are deduplicated before the shuffle, so basket size is bounded by the number
of distinct drugs and reactions, however many duplicate rows a report has.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    inline,
    least,
    lit,
    size,
    struct,
    when,
)

from signalmine.functions.arrays import expand_value_counts, collect_sorted_set
from signalmine.functions.text import clean_name
from signalmine.operators.cohort import (
    assign_strata,
    filter_cohort,
    first_report_per_case,
)
from signalmine.operators.skew import SkewedKeys, crowded_keys, salted_many_to_many_join
from signalmine.operators.subsets import explode_subsets
from signalmine.settings import Cohort

# Primary suspect, secondary suspect and interacting; the remaining role is concomitant.
SUSPECT_ROLES = ("PS", "SS", "I")
# Drug lists up to this size yield too few pairs to justify a shuffle across tasks.
MAX_SHORT_LIST_SIZE = 32

_NON_STRATUM_COLUMNS = {
    "isr",
    "case_id",
    "drug_names",
    "codes",
    "drug",
    "reac",
    "n_reports",
}


def get_stratum_columns(df: DataFrame) -> list[str]:
    """Return the stratum columns of selected reports, baskets, drug-reaction rows or their counts."""
    return [name for name in df.columns if name not in _NON_STRATUM_COLUMNS]


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def report_baskets(
    demographics: DataFrame,
    drugs: DataFrame,
    reactions: DataFrame,
    cohort: Cohort = Cohort(),
    keep_nulls: bool = False,
) -> DataFrame:
    """Build the baskets (isr, stratum columns, drug_names, codes) that all counts are based on.

    A report is included if it represents a case in the cohort and has both drug and reaction rows,
    even ones with null names. With ``keep_nulls``, such a null is the last element of its set.
    """
    cohort_reports = filter_cohort(demographics, cohort.min_year, cohort.max_age)
    representatives = first_report_per_case(cohort_reports, cohort.representative)
    stratified = assign_strata(cohort_reports, cohort.strata)
    return assemble_baskets(stratified, representatives, drugs, reactions, keep_nulls)


def assemble_baskets(
    stratified: DataFrame,
    representatives: DataFrame,
    drugs: DataFrame,
    reactions: DataFrame,
    keep_nulls: bool = False,
) -> DataFrame:
    """Build baskets for complete reports in ``stratified`` whose ``isr`` is in ``representatives``.

    Every input is reduced to one row per ``isr`` before it is joined, so the joins reuse that
    partitioning and have no hot keys.
    """
    basket_key = struct("isr", *get_stratum_columns(stratified))
    basket_keys = stratified.groupBy("isr").agg(collect_set(basket_key).alias("heads"))

    def collect_per_report(df: DataFrame, column: str, output_column: str) -> DataFrame:
        values = collect_sorted_set(column)
        if keep_nulls:
            has_null = bool_or(col(column).isNull())
            values = when(has_null, array_append(values, lit(None))).otherwise(values)
        return df.groupBy("isr").agg(values.alias(output_column))

    return (
        basket_keys.join(representatives.select("isr").distinct(), "isr", "left_semi")
        .join(collect_per_report(drugs, "name", "drug_names"), "isr")
        .join(collect_per_report(reactions, "code", "codes"), "isr")
        .select(inline("heads"), "drug_names", "codes")
    )


def baskets_from_rows(drug_reaction_rows: DataFrame) -> DataFrame:
    """Fold the output of :func:`drug_reaction_rows` back into baskets."""
    return drug_reaction_rows.groupBy(
        "isr", *get_stratum_columns(drug_reaction_rows)
    ).agg(
        collect_sorted_set("drug").alias("drug_names"),
        collect_sorted_set("reac").alias("codes"),
    )


def cogroup_reports(
    selected: DataFrame, drugs: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Return (isr, drug_names, codes, strata, is_complete) for every isr found in any input.

    Unlike a basket's sets, the arrays keep duplicates and nulls. Each stratum is encoded as its
    values joined by ``$``. Duplicates are pre-aggregated into counts before grouping by report.
    """
    stratum = concat_ws("$", *get_stratum_columns(selected))
    sources = {
        "drug_names": drugs.select("isr", col("name").alias("entry")),
        "codes": reactions.select("isr", col("code").alias("entry")),
        "strata": selected.select("isr", stratum.alias("entry")),
    }
    rows = union_by_name(
        *(df.withColumn("source", lit(i)) for i, df in enumerate(sources.values()))
    )
    value_counts = (
        rows.filter(col("isr").isNotNull()).groupBy("isr", "source", "entry").count()
    )
    value_count = struct("entry", "count")
    array_columns = [
        expand_value_counts(collect_list(when(col("source") == i, value_count))).alias(
            name
        )
        for i, name in enumerate(sources)
    ]
    reports = value_counts.groupBy("isr").agg(*array_columns)
    return reports.withColumn("is_complete", least(*map(size, sources)) > 0)


def filter_complete_reports(reports: DataFrame) -> DataFrame:
    """Keep the rows of :func:`cogroup_reports` that have entries from all three tables."""
    return reports.filter("is_complete").drop("is_complete")


def crowded_reports(
    selected: DataFrame, drugs: DataFrame, reactions: DataFrame
) -> SkewedKeys:
    """Find reports with high join fan-out, for reuse by the drug and drug-pair reaction joins."""
    return crowded_keys([selected, reactions, drugs], "isr")


def drug_reaction_rows(
    selected: DataFrame,
    drugs: DataFrame,
    reactions: DataFrame,
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    """Join selected reports, drugs and reactions into (drug, reac, isr, stratum columns)."""
    report_drugs = drugs.select("isr", col("name").alias("drug"))
    joined = salted_many_to_many_join(
        [*_select_strata_and_codes(selected, reactions), report_drugs], "isr", crowded
    )
    return joined.select("drug", "reac", "isr", *get_stratum_columns(selected))


def drug_pair_reaction_rows(
    selected: DataFrame,
    drugs: DataFrame,
    reactions: DataFrame,
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    """Join selected reports, drug pairs and reactions into (d1, d2, reac, isr, stratum columns)."""
    drug_lists = drugs.groupBy("isr").agg(
        collect_sorted_set("name").alias("drug_names")
    )
    key_counts, n_skewed_keys = crowded or crowded_keys([selected, reactions], "isr")
    # The drug side of the join has one row per report, however many drug rows the report had.
    key_counts = key_counts.withColumn(
        "sizes", array_append(F.slice("sizes", 1, 2), 1.0)
    )
    joined = salted_many_to_many_join(
        [*_select_strata_and_codes(selected, reactions), drug_lists],
        "isr",
        (key_counts, n_skewed_keys),
    )
    is_short = size("drug_names") <= MAX_SHORT_LIST_SIZE
    short_list_pairs = explode_subsets(
        joined.filter(is_short), "drug_names", 2, in_place=True
    )
    pairs = short_list_pairs.union(
        explode_subsets(joined.filter(~is_short), "drug_names", 2)
    )
    return pairs.select("d1", "d2", "reac", "isr", *get_stratum_columns(selected))


def _select_strata_and_codes(
    selected: DataFrame, reactions: DataFrame
) -> list[DataFrame]:
    reaction_codes = reactions.select("isr", col("code").alias("reac"))
    return [selected.select("isr", *get_stratum_columns(selected)), reaction_codes]


def filter_suspect_drugs(
    drugs: DataFrame, roles: Sequence[str] = SUSPECT_ROLES
) -> DataFrame:
    """Keep drugs reported as suspect, dropping concomitant medications."""
    return drugs.filter(col("role").isin(*roles))


def normalize_names(
    drugs: DataFrame, reactions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Normalize case and whitespace in drug names and reaction terms."""
    return (
        drugs.withColumn("name", clean_name("name")),
        reactions.withColumn("code", clean_name("code")),
    )
