"""Tests that persisted stages keep shuffle volume and output size low."""

import gzip

import pytest

from signalmine import schemas
from signalmine.operators import counts, direct_counts
from signalmine.plans import stages
from signalmine.plans.run_folder import RunFolder
from signalmine.scratch import materialize
from signalmine.sources.tables import ReportTables
from tests.support import assert_same_rows, measure_shuffle_write

N_REPORTS, N_DRUGS, N_REACTIONS = 200, 2, 9
N_LISTS = N_REPORTS * N_REACTIONS


def make_report_tables(spark, copies: int = 1) -> ReportTables:
    """Build uniform reports across ten strata; report 0 lists each reaction ``copies`` times."""
    ids = spark.range(N_REPORTS, numPartitions=1).toDF("isr")
    demographic_exprs = (
        "isr case_id",
        "20 + isr % 10 age",
        "'YR' age_code",
        "'F' gender",
        "'20090101' fda_dt",
    )
    drug_expr = f"explode(transform(sequence(1, {N_DRUGS}), i -> 'D' || i)) AS name"
    sequence_expr = f"sequence(1, {N_REACTIONS} * if(isr = 0, {copies}, 1))"
    reaction_expr = (
        f"explode(transform({sequence_expr}, i -> 'R' || (i % {N_REACTIONS}))) AS code"
    )
    tables = (
        ids.selectExpr("isr", *exprs)
        for exprs in (demographic_exprs, [drug_expr], [reaction_expr])
    )
    return ReportTables(*(materialize(table, "reports") for table in tables))


def test_row_and_count_tables_share_report_shuffle(salting_spark, tmp_path):
    tables = make_report_tables(salting_spark)
    run = RunFolder(salting_spark, f"{tmp_path}/run")

    def write_tables():
        stages.write_rows_and_counts(tables, run)

    assert (
        measure_shuffle_write(salting_spark, tmp_path / "log", write_tables)
        < 3.5 * N_LISTS
    )
    assert not [
        table for table in salting_spark.catalog.listTables() if not table.isTemporary
    ]


@pytest.mark.parametrize("rows_per_task", [50, 500])
def test_skewed_report_preserves_all_rows(
    salting_spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(stages, "ROWS_PER_TASK", rows_per_task)
    run = RunFolder(salting_spark, str(tmp_path))
    *_, triple_counts = stages.write_rows_and_counts(
        make_report_tables(salting_spark, copies=10), run
    )
    assert [row.n_reports for row in triple_counts.collect()] == [
        N_REPORTS // 10
    ] * 10 * N_REACTIONS
    reaction_rows = [
        (f"R{code}", isr, "F", 20 + isr % 10, "20090101")
        for isr in [0] * 9 + list(range(N_REPORTS))
        for code in range(N_REACTIONS)
    ]
    expected_drug_rows = [
        (drug, *row) for drug in ("D1", "D2") for row in reaction_rows
    ]
    assert_same_rows(run.read(schemas.DRUG_REACTION_ROWS), expected_drug_rows)
    expected_pair_rows = [("D1", "D2", *row) for row in reaction_rows]
    assert_same_rows(run.read(schemas.DRUG_PAIR_REACTION_ROWS), expected_pair_rows)


def test_totals_are_written_as_sorted_gzipped_delimited_text(spark, tmp_path):
    run = RunFolder(spark, str(tmp_path))
    cells = stages.write_cells(make_report_tables(spark), run)
    stages.store_totals(cells, run)
    lines_per_file = [
        gzip.decompress(path.read_bytes()).split()
        for path in tmp_path.glob("totals/part-*")
    ]
    assert all(lines == sorted(lines) for lines in lines_per_file)
    assert sorted(sum(lines_per_file, [])) == [
        b"D1$D2$R%d$200$200.0" % code for code in range(N_REACTIONS)
    ]
    assert_same_rows(run.read(schemas.TOTALS), counts.aggregate_actual_expected(cells))


def test_cell_counts_for_small_strata_avoid_shuffle_by_reaction(
    salting_spark, tmp_path
):
    tables = make_report_tables(salting_spark)
    run = RunFolder(salting_spark, f"{tmp_path}/run")
    rows = stages.write_rows(tables, run)
    expected_cells = stages.write_cells(tables, run).collect()

    def assert_cells_match():
        assert_same_rows(direct_counts.daily_counts(rows), expected_cells)

    assert (
        measure_shuffle_write(salting_spark, tmp_path / "log", assert_cells_match)
        < N_LISTS / 2
    )
