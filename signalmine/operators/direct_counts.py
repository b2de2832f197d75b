"""Compute cell counts and totals directly from baskets.

Baskets are shuffled twice: by stratum to compute item marginals, and by reaction to explode and
count combinations. The far more numerous combinations are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    getbit,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from signalmine.functions.arrays import explode_range
from signalmine.operators.counts import (
    aggregate_actual_expected,
    count_reports_by_key,
    stratum_key,
)
from signalmine.operators.dealing import (
    TASK_COLUMN,
    PartitionPlan,
    StratumPartitionPlan,
    shuffle_and_explode_subsets,
    task_window,
    plan_reaction_partitions,
    salt_for_member,
    explode_local_subsets,
)
from signalmine.operators.reports import (
    baskets_from_rows,
    union_by_name,
    get_stratum_columns,
)
from signalmine.operators.subsets import drug_columns, explode_positions
from signalmine.scratch import materialize

_KINDS = _REPORT, _DRUG, _REACTION = range(3)
_ITEM_LIST_COLUMNS = ["_itself", "drug_names", "codes"]
_ITEM_KEY_COLUMNS = ["_stratum", "kind", "item"]
# Number of weights that use as much memory as the rest of an item's row.
_WEIGHTS_PER_ROW = 8
_WORD_BITS = 64
# High estimate of drugs per report; only used to decide which strata stay in a single task.
_DRUGS_PER_REPORT = 8


def count_cells(
    baskets: DataFrame, n_drugs: int = 2, min_support: int = 1, by_stratum: bool = False
) -> DataFrame:
    """Compute cell counts for ``n_drugs`` drugs and a reaction from materialized baskets.

    Combinations with fewer than ``min_support`` reports are dropped. All cells of a combination
    are produced by one task, which makes them cheap to aggregate. ``by_stratum`` trades that
    co-location for a smaller shuffle, unless support has to be counted across strata.
    """
    if by_stratum and min_support < 2:
        plan = StratumPartitionPlan(baskets, n_drugs)
        unsalted_cells = _count_unsalted_strata_cells(plan, n_drugs).select(
            *_cell_columns(baskets, n_drugs)
        )
        return (
            unsalted_cells.union(count_cells(plan.crowded, n_drugs))
            if plan.cuts_keys
            else unsalted_cells
        )
    cells = _build_cells(baskets, n_drugs, min_support, get_stratum_columns(baskets))
    return cells.select(*_cell_columns(baskets, n_drugs))


def count_totals(
    baskets: DataFrame, n_drugs: int = 2, min_support: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Compute actual and expected totals, for callers that do not need the cells.

    Equivalent to :func:`aggregate_actual_expected` applied to :func:`count_cells`. ``by`` lists
    stratum columns to group by. It may also include ``TASK_COLUMN``, which does not split any
    total, but lets a caller group a combination's totals without a shuffle.

    Combinations with fewer than ``min_support`` reports across all strata (usually the majority)
    are dropped before grouping. Sets of more than two drugs are built only from supported triples,
    so their number scales with the associations in the data, not the cube of the longest drug list.
    """
    if n_drugs == 1 and not by:
        return _single_drug_totals(baskets, min_support)
    group_columns = [name for name in by if name != TASK_COLUMN]
    totals = aggregate_actual_expected(
        _build_cells(baskets, n_drugs, min_support, group_columns),
        TASK_COLUMN,
        *group_columns,
    )
    return totals if TASK_COLUMN in by else totals.drop(TASK_COLUMN)


def daily_counts(drug_reaction_rows: DataFrame) -> DataFrame:
    """Compute cell counts using only drug-reaction rows.

    A stratum that fits in one task is counted in the task that computes its marginals, which
    avoids shuffling its baskets by reaction.
    """
    baskets = materialize(baskets_from_rows(drug_reaction_rows), "baskets")
    return count_cells(baskets, by_stratum=True)


def baskets_with_marginals(
    baskets: DataFrame,
    keep: Sequence[str] = (),
    weights: Column | None = None,
    n_weights: int = 1,
) -> DataFrame:
    """Return (isr, _stratum, ``keep``, total_count, drugs, reactions) per materialized basket.

    The last two are arrays of (item, n_reports), pairing each item with its count in the stratum.
    Drugs are sorted in ascending order. If ``weights`` gives an array of ``n_weights`` integers
    per basket, each count is an array of sums.
    """
    keyed = _with_stratum_key(baskets, stratum_key(baskets), keep)
    n_items = size(flatten(array(*_ITEM_LIST_COLUMNS)))
    plan = PartitionPlan(
        keyed, "_stratum", n_items * (1 + n_weights // _WEIGHTS_PER_ROW)
    )
    basket_weights = (
        array(lit(1).cast("long")) if weights is None else weights.cast("array<long>")
    )
    salted = plan.with_shares(keyed).withColumns(
        {"_share": salt_for_member("isr"), "weights": basket_weights}
    )
    salted = salted.withColumn("is_basket", lit(True))
    if plan.cuts_keys:
        salted = union_by_name(
            salted, _sum_across_salts(salted.filter(col("_shares") > 1), n_weights)
        )
    shuffled = plan.send(salted.drop("_shares"), packed=True)
    return _with_marginals(shuffled, keep, None if weights is None else n_weights).drop(
        TASK_COLUMN
    )


def drug_lists_by_reaction(baskets: DataFrame) -> DataFrame:
    """Explode :func:`baskets_with_marginals` output to one row per reaction, ready to shuffle."""
    return baskets.select(
        *baskets.drop("drugs", "reactions").columns,
        col("drugs.item").alias("drug_names"),
        col("drugs.n_reports").alias("drug_counts"),
        inline("reactions").alias("reac", "reac_count"),
    )


def _build_cells(
    baskets: DataFrame, n_drugs: int, min_support: int, keep: Sequence[str]
) -> DataFrame:
    if n_drugs < 1:
        raise ValueError(f"subsets need at least one element, not {n_drugs}")
    subset_size = min(n_drugs, 2)
    # When all stratum columns are kept, the stratum key would only add to the shuffle size.
    redundant_columns = (
        ["_stratum"] if set(keep) == set(get_stratum_columns(baskets)) else []
    )
    if n_drugs == subset_size:
        redundant_columns.append("isr")
    drug_lists = drug_lists_by_reaction(baskets_with_marginals(baskets, keep)).drop(
        *redundant_columns
    )
    plan = plan_reaction_partitions(
        baskets, subset_size, width=1 + n_drugs - subset_size
    )
    combinations = _filter_by_support(
        shuffle_and_explode_subsets(drug_lists, plan, subset_size, packed=True),
        subset_size,
        min_support,
    )
    if n_drugs > subset_size:
        combinations = _filter_by_support(
            _extend_combinations(combinations, n_drugs), n_drugs, min_support
        )
    return count_reports_by_key(
        combinations, combinations.drop("isr").columns, "dr_count"
    )


def _single_drug_totals(baskets: DataFrame, min_support: int) -> DataFrame:
    """Compute single-drug totals, salting skewed reactions by stratum to avoid copying drug lists.

    Each salt bucket yields at most one subtotal per drug for the final aggregation. A stratum is
    salted by drug only if its rows for that reaction alone would overload a task.
    """
    drug_lists = drug_lists_by_reaction(baskets_with_marginals(baskets)).drop("isr")
    plan = plan_reaction_partitions(baskets, 1)
    fits_in_task = col("reac_count") * _DRUGS_PER_REPORT <= plan.per_task
    pairs = shuffle_and_explode_subsets(
        drug_lists, plan, 1, packed=True, group=when(fits_in_task, col("_stratum"))
    )
    totals = aggregate_actual_expected(
        count_reports_by_key(pairs, pairs.columns, "dr_count"), TASK_COLUMN
    ).drop(TASK_COLUMN)
    is_supported = col("actual") >= min_support
    if plan.cuts_keys:
        subtotals = plan.with_shares(totals).filter(is_supported | (col("_shares") > 1))
        sums = (F.sum(name).alias(name) for name in ("actual", "expected"))
        totals = subtotals.groupBy("d1", "reac").agg(*sums)
    return totals.filter(is_supported)


def _count_unsalted_strata_cells(plan: StratumPartitionPlan, n_drugs: int) -> DataFrame:
    stratum_columns = get_stratum_columns(plan.whole)
    shuffled = _with_stratum_key(
        plan.send_whole(plan.whole),
        stratum_key(plan.whole),
        [TASK_COLUMN, *stratum_columns],
    )
    shuffled = shuffled.withColumns({"weights": array(lit(1)), "is_basket": lit(True)})
    drug_lists = drug_lists_by_reaction(
        _with_marginals(shuffled, stratum_columns)
    ).drop("isr", "_stratum")
    combinations = explode_local_subsets(drug_lists, n_drugs)
    return count_reports_by_key(combinations, combinations.columns, "dr_count")


def _cell_columns(baskets: DataFrame, n_drugs: int) -> list[str]:
    item_columns = [*drug_columns(n_drugs), "reac"]
    marginal_columns = (f"{name}_count" for name in ["total", *item_columns])
    return [*get_stratum_columns(baskets), *item_columns, "dr_count", *marginal_columns]


def _with_stratum_key(
    baskets: DataFrame, stratum: Column, keep: Sequence[str]
) -> DataFrame:
    with_report_item = baskets.withColumn("_itself", array(lit("")))
    return with_report_item.select(
        "isr", stratum.alias("_stratum"), *keep, *_ITEM_LIST_COLUMNS
    )


def _with_marginals(
    shuffled: DataFrame, keep: Sequence[str], n_weights: int | None = None
) -> DataFrame:
    """Add item counts to baskets partitioned by stratum, as arrays if ``n_weights`` is given.

    Non-basket rows carry the precomputed total of an item that spans multiple tasks.
    """
    # Add the hash as a column so that all the sums share one window.
    items = _explode_items(shuffled).withColumn("_hash", xxhash64(*_ITEM_KEY_COLUMNS))
    item_window = Window.partitionBy("_hash", TASK_COLUMN, *_ITEM_KEY_COLUMNS)
    sums = [F.sum(col("weights")[i]).over(item_window) for i in range(n_weights or 1)]
    weights = col("weights")
    weight, local_total = (
        (weights[0], sums[0]) if n_weights is None else (weights, array(*sums))
    )
    precomputed_total = first(when(col("is_basket").isNull(), weight), ignorenulls=True)
    n_reports = coalesce(precomputed_total.over(item_window), local_total)
    if n_weights is not None:
        n_reports = n_reports.cast("array<int>")
    items_with_counts = items.withColumn("n_reports", n_reports).filter("is_basket")
    return _regroup_into_baskets(
        items_with_counts, ["isr", TASK_COLUMN, "_stratum", *keep]
    )


def _explode_items(rows: DataFrame) -> DataFrame:
    """Explode each basket into one row per drug, one per reaction and one for the basket itself."""
    by_kind = rows.select(
        "*", posexplode(array(*_ITEM_LIST_COLUMNS)).alias("kind", "of_kind")
    )
    return by_kind.withColumn("item", explode("of_kind")).drop(
        *_ITEM_LIST_COLUMNS, "of_kind"
    )


def _sum_across_salts(rows: DataFrame, n_weights: int) -> DataFrame:
    """For each item in multiple salt buckets of a stratum, emit its total weight to each of them.

    Items are summed per stratum, with a bitmap tracking which buckets contain them. Summing per
    bucket would multiply the groups in every task that reads baskets by the number of buckets.
    """
    weight_columns = [f"weight{i}" for i in range(n_weights)]
    sums = (
        F.sum(col("weights")[i]).alias(name) for i, name in enumerate(weight_columns)
    )
    bit_index = col("_share") % _WORD_BITS
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    by_bitmap_word = _explode_items(rows).groupBy(
        *_ITEM_KEY_COLUMNS, (col("_share") - bit_index).alias("_first")
    )
    item_window = Window.partitionBy(*_ITEM_KEY_COLUMNS)
    totals = by_bitmap_word.agg(bit_or(bit_mask).alias("_holders"), *sums).withColumns(
        {
            "_n_holders": F.sum(bit_count("_holders")).over(item_window),
            "weights": array(
                *(F.sum(name).over(item_window) for name in weight_columns)
            ),
        }
    )
    replicated = totals.filter(col("_n_holders") > 1).withColumn(
        "_bit", explode_range(_WORD_BITS)
    )
    item_arrays = (
        when(col("kind") == kind, array("item")).alias(_ITEM_LIST_COLUMNS[kind])
        for kind in _KINDS
    )
    return replicated.filter(getbit("_holders", "_bit") == 1).select(
        "_stratum",
        (col("_first") + col("_bit")).alias("_share"),
        *item_arrays,
        "weights",
    )


def _regroup_into_baskets(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate items and their counts back into one row per basket."""
    kind = col("kind")
    entry = struct("item", "n_reports")
    return items.groupBy(*keys).agg(
        F.max(when(kind == _REPORT, col("n_reports"))).alias("total_count"),
        sort_array(collect_list(when(kind == _DRUG, entry))).alias("drugs"),
        collect_list(when(kind == _REACTION, entry)).alias("reactions"),
    )


def _filter_by_support(rows: DataFrame, n_drugs: int, min_support: int) -> DataFrame:
    """Keep the partitioned rows whose combination occurs at least ``min_support`` times."""
    if min_support < 2:
        return rows
    support = count("*").over(task_window(*drug_columns(n_drugs), "reac"))
    with_support = rows.withColumn("_support", support)
    return with_support.filter(col("_support") >= min_support).drop("_support")


def _extend_combinations(triples: DataFrame, n_drugs: int) -> DataFrame:
    """Build larger combinations from each report's triples that share a first drug and reaction."""
    group_columns = ["isr", *triples.drop("isr", "d2", "d2_count").columns]
    partner = struct(col("d2").alias("item"), col("d2_count").alias("n_reports"))
    groups = triples.groupBy(*group_columns).agg(
        sort_array(collect_list(partner)).alias("partners")
    )
    partner_columns = drug_columns(n_drugs)[1:]
    n_partners = size("partners")
    single_salt = {"_share": lit(0), "_shares": lit(1)}
    subsets, positions = explode_positions(
        groups.filter(n_partners >= len(partner_columns)).withColumns(single_salt),
        n_partners,
        len(partner_columns),
    )
    members = {
        name: col("partners")[position]
        for name, position in zip(partner_columns, positions)
    }
    return subsets.select(
        *group_columns,
        *(member["item"].alias(name) for name, member in members.items()),
        *(
            member["n_reports"].alias(f"{name}_count")
            for name, member in members.items()
        ),
    )
