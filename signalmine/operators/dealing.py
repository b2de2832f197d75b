"""Skew-aware partitioning of reports before they are exploded into combinations.

A report has far more combinations than items, so its drug list is shuffled once per reaction and
exploded afterwards. Later groupings whose keys include ``TASK_COLUMN`` need no further shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    broadcast,
    ceil,
    col,
    explode,
    first,
    get,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from signalmine.functions.arrays import choose, explode_range
from signalmine.functions.text import null_safe_join_key
from signalmine.operators.packed_rows import while_packed
from signalmine.operators.reports import union_by_name, get_stratum_columns
from signalmine.operators.subsets import drug_columns
from signalmine.schemas import TRIPLE_COLUMNS
from signalmine.scratch import materialize_with_metrics
from signalmine.session import get_shuffle_partitions
from signalmine.sources.filesystem import input_bytes

TASK_COLUMN = "_task"
# Target number of narrow rows per task, small enough to sort or group in memory.
ROWS_PER_TASK = 500_000
# Names compress so well that a default-sized input split holds more rows than a task can group.
SPLIT_BYTES = 12 << 20
SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}


def count_splits(*tables: DataFrame) -> int:
    """Return the number of ``SPLIT_BYTES`` splits needed for the input files of ``tables``."""
    return math.ceil(sum(map(input_bytes, tables)) / SPLIT_BYTES)


def small_task_conf(spark: SparkSession, *tables: DataFrame) -> dict[str, str]:
    """Extend ``SMALL_SPLIT_CONF`` to keep the shuffle partitions of ``tables`` equally small."""
    n_tasks = max(count_splits(*tables), get_shuffle_partitions(spark))
    return SMALL_SPLIT_CONF | {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_tasks),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SPLIT_BYTES),
    }


def estimate_num_tasks(spark: SparkSession, n_rows: float) -> int:
    """Estimate the number of tasks needed to process ``n_rows`` without spilling."""
    min_tasks = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(math.ceil(n_rows / ROWS_PER_TASK), min_tasks)


def salt_for_member(member: Column | str) -> Column:
    """Hash ``member`` into one of its key's ``_shares`` salt buckets."""
    return pmod(F.hash(member), col("_shares"))


def task_window(*keys: str) -> WindowSpec:
    """Return a window by task and ``keys``. The leading hash avoids most sort comparisons."""
    return Window.partitionBy(xxhash64(*keys), TASK_COLUMN, *keys)


class PartitionPlan:
    """A skew-aware partitioning by ``key``, where each input row produces ``load`` rows.

    A hot key, whose load exceeds one task's, is split into salt buckets that go to different tasks.
    There are fewer hot keys than tasks, and only those keys are broadcast.
    """

    def __init__(self, rows: DataFrame, key: str, load: Column) -> None:
        loads = rows.groupBy(key).agg(F.sum(load).alias("load"))
        loads, metrics = materialize_with_metrics(
            loads, "loads", total=F.sum("load"), most=F.max("load")
        )
        total_load = metrics["total"] or 1
        self.key = key
        self.n_tasks = estimate_num_tasks(rows.sparkSession, total_load)
        self.per_task = load_per_task = math.ceil(total_load / self.n_tasks)
        self.cuts_keys = (metrics["most"] or 0) > load_per_task
        n_salts = ceil(col("load") / load_per_task).cast("int").alias("_shares")
        hot_keys = loads.filter(col("load") > load_per_task)
        self._cut = hot_keys.select(col(key).alias("_key"), n_salts)

    def with_shares(self, rows: DataFrame) -> DataFrame:
        """Add ``_shares``, the number of salt buckets for the row's key."""
        if not self.cuts_keys:
            return rows.withColumn("_shares", lit(1))
        joined = rows.join(
            broadcast(self._cut), col(self.key).eqNullSafe(col("_key")), "left"
        )
        return joined.drop("_key").fillna(1, ["_shares"])

    def send(self, rows: DataFrame, packed: bool = False) -> DataFrame:
        """Repartition rows by key and salt (``_share``), adding the partition id as ``TASK_COLUMN``.

        ``packed`` rows take fewer bytes, but Spark cannot prune their unused columns.
        """
        partition_id = pmod(
            F.hash(self.key).cast("long") + col("_share"), lit(self.n_tasks)
        )
        assigned = rows.withColumn(TASK_COLUMN, partition_id.cast("int"))
        return (
            while_packed(assigned, self._move, TASK_COLUMN)
            if packed
            else self._move(assigned)
        )

    def _move(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.n_tasks, TASK_COLUMN)


class StratumPartitionPlan(PartitionPlan):
    """A partition plan for counting combinations of materialized baskets within each stratum.

    ``whole`` holds the baskets of strata that fit in one task; each is shuffled once with all its
    reactions. If ``cuts_keys`` is true, ``crowded`` holds the baskets of skewed strata, which the
    caller must partition by reaction instead.
    """

    def __init__(self, baskets: DataFrame, n_drugs: int) -> None:
        self._stratum = null_safe_join_key(*get_stratum_columns(baskets)).alias(
            "_stratum"
        )
        keyed = baskets.select("*", self._stratum)
        size = F.size("drug_names")
        super().__init__(
            keyed, "_stratum", size + (1 + choose(size, n_drugs)) * F.size("codes")
        )
        with_salt_counts = self.with_shares(keyed)
        is_unsalted = col("_shares") == 1
        self.whole = with_salt_counts.filter(is_unsalted).select(*baskets.columns)
        self.crowded = with_salt_counts.filter(~is_unsalted).select(*baskets.columns)

    def send_whole(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by stratum without salting, adding ``TASK_COLUMN``."""
        keyed = rows.select("*", self._stratum, lit(0).alias("_share"))
        return self.send(keyed).drop("_stratum", "_share")


def plan_reaction_partitions(
    baskets: DataFrame, n_drugs: int = 2, width: int = 1
) -> PartitionPlan:
    """Plan partitions of materialized baskets by ``reac``, weighting combinations by ``width``."""
    rows = baskets.select(
        F.size("drug_names").alias("size"), explode("codes").alias("reac")
    )
    return PartitionPlan(rows, "reac", choose(col("size"), n_drugs) * width)


def shuffle_drug_lists(
    rows: DataFrame,
    plan: PartitionPlan,
    n_drugs: int = 2,
    packed: bool = False,
    group: Column | None = None,
) -> DataFrame:
    """Replicate each row to the salt bucket of every drug that starts one of its combinations.

    Rows must have ``reac`` and ``drug_names``. Each bucket receives only the drugs it needs, and
    their ``drug_counts`` if present. A row with a non-null ``group`` is not replicated: it goes to
    that group's bucket with its full drug list.
    """
    names = col("drug_names")
    is_unsalted = col("_shares") == 1
    size, salt = F.size(names), col("_share")
    drug_salts = transform(
        F.slice(names, 1, size - (n_drugs - 1)), lambda name: salt_for_member(name)
    )
    drug_salts = when(is_unsalted, array(lit(0))).otherwise(drug_salts)
    salt_columns = {"_owners": drug_salts}
    if group is not None:
        salt_columns = {
            "_owners": when(group.isNull(), drug_salts).otherwise(
                array(salt_for_member(group))
            ),
            "_shares": when(group.isNull(), col("_shares")).otherwise(1),
        }
    salted = plan.with_shares(rows.filter(size >= n_drugs)).withColumns(salt_columns)
    replicated = salted.withColumn("_share", explode(array_distinct("_owners")))

    def prune_for_bucket(column: str) -> Column:
        if n_drugs == 1:
            pruned = F.filter(column, lambda _, i: col("_owners")[i] == salt)
        else:
            pruned = F.slice(column, array_position("_owners", salt).cast("int"), size)
        return when(is_unsalted, col(column)).otherwise(pruned)

    pruned_arrays = {
        name: prune_for_bucket(name)
        for name in ("drug_names", "drug_counts")
        if name in rows.columns
    }
    return plan.send(replicated.withColumns(pruned_arrays).drop("_owners"), packed)


def shuffle_and_explode_subsets(
    rows: DataFrame,
    plan: PartitionPlan,
    n_drugs: int = 2,
    packed: bool = False,
    group: Column | None = None,
) -> DataFrame:
    """Run :func:`shuffle_drug_lists` and explode into ``d1``, ..., co-locating equal combinations.

    If ``group`` is given, co-location is only guaranteed for rows with the same group value.
    """
    return _explode_assigned_subsets(
        shuffle_drug_lists(rows, plan, n_drugs, packed, group), n_drugs
    )


def explode_local_subsets(rows: DataFrame, n_drugs: int) -> DataFrame:
    """Explode already partitioned rows like :func:`shuffle_and_explode_subsets`, with no shuffle."""
    unsalted = rows.withColumns({"_share": lit(0), "_shares": lit(1)})
    return _explode_assigned_subsets(
        unsalted.filter(F.size("drug_names") >= n_drugs), n_drugs
    )


def _explode_assigned_subsets(rows: DataFrame, n_drugs: int) -> DataFrame:
    size = F.size("drug_names")
    rows = rows.withColumn("_at", explode_range(size - (n_drugs - 1)))
    rows = rows.filter(
        salt_for_member(get("drug_names", "_at")) == col("_share") % col("_shares")
    )
    for level, drug in enumerate(drug_columns(n_drugs)):
        if level:
            next_positions = sequence(col("_at") + 1, size - (n_drugs - level))
            rows = rows.withColumn("_at", explode(next_positions))
        rows = rows.withColumn(drug, get("drug_names", "_at"))
        if "drug_counts" in rows.columns:
            rows = rows.withColumn(f"{drug}_count", get("drug_counts", "_at"))
    return rows.drop("drug_names", "drug_counts", "_at", "_share", "_shares")


def join_triples_to_reports(
    baskets: DataFrame, triples: DataFrame, plan: PartitionPlan
) -> DataFrame:
    """Join ``triples``, which must be distinct, to the other columns of baskets containing them.

    Each triple is shuffled as its own basket, which co-locates it with its exploded reports.
    """
    triple_baskets = triples.select(
        "reac",
        array("d1", "d2").alias("drug_names"),
        struct(*triples.drop(*TRIPLE_COLUMNS).columns).alias("_wanted"),
    )
    report_reactions = baskets.withColumn("reac", explode("codes")).drop("codes")
    rows = shuffle_and_explode_subsets(
        union_by_name(report_reactions, triple_baskets), plan
    )
    rows = rows.withColumn(
        "_found", first("_wanted", ignorenulls=True).over(task_window(*TRIPLE_COLUMNS))
    )
    matched = rows.filter(col("_wanted").isNull() & col("_found").isNotNull())
    return matched.select("*", "_found.*").drop("_wanted", "_found")
