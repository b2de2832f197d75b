"""Tests for cluster scalability and reliability: skew handling, query plans and shared storage."""

import math
import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from signalmine.operators.ordering import with_row_number, with_running_sums
from signalmine.operators.reports import drug_pair_reaction_rows, drug_reaction_rows
from signalmine.operators.skew import (
    REUSE_PARTITIONING_CONF,
    skew_lookup_join,
    copartitioned_lookup_join,
    bitmap_anti_join,
)
from signalmine.operators.subsets import drug_combinations
from signalmine.plans.screen import detect_signals
from signalmine.queries import reports, scores
from signalmine.scratch import materialize, materialize_and_count, get_checkpoint_dir
from signalmine.session import with_defaults
from signalmine.sources.tables import read_report_tables
from tests.support import assert_same_rows, measure_shuffle_write


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(salting_spark):
    """Return fact and lookup DataFrames; 90% of fact keys are 0 and a few are null or unmatched."""
    key = when(col("id") < 2700, 0).when(col("id") < 2990, col("id") - 2700)
    fact_df = salting_spark.range(3000, numPartitions=100).select(
        key.alias("key"), "id"
    )
    return fact_df, salting_spark.range(200).select(
        col("id").alias("key"), lit("x").alias("v")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(skewed, how):
    fact_df, lookup_df = skewed
    assert_same_rows(
        skew_lookup_join(fact_df, lookup_df, ["key"], how),
        fact_df.join(lookup_df, "key", how),
    )


def test_salted_lookup_distributes_hot_key(skewed):
    fact_df, lookup_df = skewed
    assert largest_partition_fraction(fact_df.join(lookup_df, "key")) > 0.9
    assert (
        largest_partition_fraction(skew_lookup_join(fact_df, lookup_df, ["key"])) < 0.45
    )


def test_bitmap_anti_join_shuffles_only_candidate_matches(
    salting_spark, tmp_path, monkeypatch
):
    # A bitmap this small yields false positives, which the anti join must still retain.
    monkeypatch.setattr("signalmine.operators.skew.BITMAP_WORDS", 1)
    df = salting_spark.range(5000, numPartitions=2).selectExpr(
        "nullif(id div 50, 9) key", "id"
    )
    excluded_keys_df = salting_spark.range(95, 120).selectExpr("nullif(id, 110) AS key")
    expected = df.join(excluded_keys_df, "key", "left_anti").collect()

    def check_anti_join():
        assert_same_rows(bitmap_anti_join(df, excluded_keys_df, "key"), expected)

    assert (
        measure_shuffle_write(salting_spark, tmp_path / "log", check_anti_join)
        < 5000 / 3
    )


def test_copartitioned_lookups_share_one_salted_shuffle(
    salting_spark, skewed, tmp_path
):
    fact_df = skewed[0].selectExpr("*", "id % 7 a", "id % 11 b", "id % 53 c")
    groups_df = skewed[1]
    lookups = {
        name: groups_df.filter("key < 9").selectExpr(
            "key", f"explode(array(0L, 3L)) {name}", "v"
        )
        for name in "abc"
    }
    lookups = {
        name: df.withColumnRenamed("v", f"v{name}") for name, df in lookups.items()
    }
    expected_df = fact_df
    result_df = copartitioned_lookup_join(fact_df, "key", lookups)
    for name, lookup_df in lookups.items():
        expected_df = expected_df.join(lookup_df, ["key", name], "left")
    with with_defaults(salting_spark, REUSE_PARTITIONING_CONF):
        assert (
            3000
            < measure_shuffle_write(salting_spark, tmp_path / "log", result_df.collect)
            < 2 * 3000
        )
        assert largest_partition_fraction(result_df) < 0.45
        assert_same_rows(result_df.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize("hot_table", range(3))
@pytest.mark.parametrize(
    "rows_of_reports", [drug_reaction_rows, drug_pair_reaction_rows]
)
def test_hot_report_key_in_any_table_is_distributed(
    salting_spark, hot_table, rows_of_reports
):
    def make_table(index, column):
        # Single partition, two rows per report. In the hot table, report 0 has a third of the rows.
        ids_df = salting_spark.range(-300 * (index == hot_table), 600, numPartitions=1)
        return ids_df.selectExpr(
            "greatest(id, 0) div 2 AS isr", f"string(id) AS {column}"
        )

    result_df = rows_of_reports(
        *(make_table(*args) for args in enumerate(("gender", "name", "code")))
    )
    partition_counts = result_df.groupBy(spark_partition_id(), "isr").count().collect()
    hot_key_counts = [n for _, isr, n in partition_counts if isr == 0]
    rows_per_report = 8 if rows_of_reports is drug_reaction_rows else 4
    has_skewed_pairs = rows_of_reports is drug_pair_reaction_rows and hot_table == 1
    assert (
        sum(hot_key_counts)
        == (math.comb(302, 2) if has_skewed_pairs else 151) * rows_per_report
    )
    assert (
        sum(n for *_, n in partition_counts)
        == sum(hot_key_counts) + 299 * rows_per_report
    )
    assert max(hot_key_counts) <= sum(hot_key_counts) / 2


def test_large_report_is_expanded_across_tasks(salting_spark):
    drugs_df = salting_spark.range(60).select(
        lit(1).alias("isr"), col("id").alias("name")
    )
    assert largest_partition_fraction(drug_combinations(drugs_df, 3)) < 0.6


def test_row_numbers_and_running_sums_span_partitions(salting_spark):
    df = salting_spark.range(1000, numPartitions=7).withColumn("tie", col("id") < 900)
    assert_same_rows(
        with_row_number(df, [desc("id")], "rank", start=1).drop("tie"),
        [(i, 1000 - i) for i in range(1000)],
    )
    tied_df = with_row_number(df, ["tie"], "position").drop("id")
    assert_same_rows(tied_df, [(position >= 100, position) for position in range(1000)])
    sums_df = with_running_sums(df, ["id"], whole=col("id"), half=col("id") / 2).drop(
        "tie"
    )
    assert_same_rows(
        sums_df, [(i, i * (i + 1) // 2, i * (i + 1) / 4) for i in range(1000)]
    )


def test_task_retry_does_not_drop_or_duplicate_rows(skewed):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up failure, after the task has passed its rows on")

    fact_df, lookup_df = skewed
    joined_df = skew_lookup_join(
        fact_df.coalesce(5).mapInArrow(fail_on_first_attempt, fact_df.schema),
        lookup_df,
        ["key"],
    )
    flaky_df = joined_df.mapInArrow(fail_on_first_attempt, joined_df.schema)
    materialized_df, n_rows = materialize_and_count(flaky_df, "retried")
    assert (
        len(assert_same_rows(materialized_df, fact_df.join(lookup_df, "key"))) == n_rows
    )


def test_cohort_filter_and_column_pruning_are_pushed_down(spark, sample_dir, capsys):
    plan = get_query_plan(reports.report_baskets(spark, sample_dir), capsys)
    assert "EqualTo(age_code,YR)" in plan and "GreaterThanOrEqual(fda_dt,2008)" in plan
    assert (
        max(schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan)) <= 6
    )


def test_salting_preserves_column_pruning(salting_spark, sample_dir, capsys):
    plan = get_query_plan(
        reports.representative_reports(salting_spark, sample_dir), capsys
    )
    assert "_salt" in plan and "reporter_country" not in plan


def test_default_screen_runs_entirely_in_jvm(spark, sample_dir, capsys):
    plan = get_query_plan(
        detect_signals(*read_report_tables(spark, sample_dir)), capsys
    )
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_top_signals_apply_partial_limit_before_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(scores.top_signals_per_reaction(spark, sample_dir), capsys)
    assert "row_number(), 10, Partial" in plan


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
