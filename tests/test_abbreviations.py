"""Tests that screens encode names to reduce shuffle size and decode them in the output."""

import shutil

import pytest

from signalmine.operators import abbreviations, dealing
from signalmine.plans.screen import materialize_baskets
from signalmine.queries import screens, screens_sql
from signalmine.session import create_local_df
from signalmine.sources.tables import read_report_tables
from tests.support import assert_matches_sql, assert_same_rows, measure_shuffle_write

N_REPORTS = 2000
N_DRUGS = 4
N_REACTIONS = 2
NAME_BYTES = 128
TOTAL_NAME_BYTES = N_REPORTS * (N_DRUGS + N_REACTIONS) * NAME_BYTES

# Maximum bytes each query may shuffle per byte of names in its input reports.
MAX_SHUFFLE_RATIOS = {
    screens.three_drug_signals: 1,
    screens.signal_changes_last_quarter: 2,
    screens.detect_signals_fitted_prior: 1,
    screens.cleaned_name_signals: 1,
    screens.banded_strata_signals: 1,
    screens.single_drug_signals: 1,
}


@pytest.fixture(scope="module")
def long_names_dir(spark, empty_dir, tmp_path_factory):
    """Write synthetic reports with names drawn from a few hundred SHA-512 digests."""
    data_dir = tmp_path_factory.mktemp("names")
    ids = spark.range(N_REPORTS, numPartitions=1)
    reports = ids.selectExpr(
        "id AS isr", "if(id > 9, '2009Q1', '2009Q2') AS file_quarter"
    )
    demographic_exprs = (
        "isr case_id",
        "20 + isr % 50 age",
        "'YR' age_code",
        "'F' gender",
        "'20090101' fda_dt",
    )
    name_expr = "i -> sha2(string(pmod(hash(isr, i), 700)), 512)"
    tables = {
        "demographics": demographic_exprs,
        "drugs": [f"explode(transform(sequence(1, {N_DRUGS}), {name_expr})) AS name"],
        "reactions": [
            f"explode(transform(sequence(-{N_REACTIONS}, -1), {name_expr})) AS code"
        ],
    }
    for table, columns in tables.items():
        reports.selectExpr("*", *columns).write.parquet(f"{data_dir}/{table}.parquet")
    shutil.copy(f"{empty_dir}/priors.parquet", data_dir)
    return str(data_dir)


@pytest.mark.parametrize("query", MAX_SHUFFLE_RATIOS)
def test_shuffle_size_is_bounded_for_long_names(
    salting_spark, long_names_dir, tmp_path, query
):
    def run_query():
        query(salting_spark, long_names_dir).write.format("noop").mode(
            "overwrite"
        ).save()

    n_bytes = measure_shuffle_write(salting_spark, tmp_path / "log", run_query, "Bytes")
    assert n_bytes / TOTAL_NAME_BYTES < MAX_SHUFFLE_RATIOS[query]


def test_names_resembling_encoded_values_round_trip(spark, monkeypatch):
    monkeypatch.setattr(abbreviations, "COMMON_NAMES", 2)
    names = ["A", "A", "A", "B", "B", "ZZZ", "!ZZZ", "!", "", "é", None]
    drugs = create_local_df(
        spark, [(name, name) for name in names], "name string, real string"
    )
    reactions = drugs.withColumnRenamed("name", "code")
    encoding = abbreviations.NameEncoding(drugs, reactions)
    encoded_df, _ = encoding.shorten(drugs, reactions)
    assert encoded_df.select("name").distinct().count() == len(set(names))
    assert encoded_df.orderBy(encoded_df.name.desc()).first().real == "A"
    totals = encoded_df.selectExpr("name AS d1", "name AS reac", "real")
    assert_same_rows(encoding.spell_out(totals), [(name,) * 3 for name in names])


def test_signals_match_sql_when_few_names_are_encoded(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(abbreviations, "COMMON_NAMES", 5)
    assert assert_matches_sql(
        screens.detect_signals(spark, odd_dir), screens_sql.SIGNALS, odd_dir
    )


def test_basket_partition_count_scales_with_input_size(
    spark, long_names_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    monkeypatch.setattr(dealing, "SPLIT_BYTES", 20_000)
    baskets = materialize_baskets(*read_report_tables(session, long_names_dir))
    assert len(baskets.inputFiles()) > 6 and baskets.count() == N_REPORTS
