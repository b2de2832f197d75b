"""Tests for the staged multi-item screen, which fits a prior for each itemset size."""

from collections import defaultdict

import pytest
from signalmine.queries import screens, shared_sql
from tests.made_up_tables import make_edge_case_tables, write_tables
from tests.support import run_sql


@pytest.fixture(scope="module")
def scored(spark, larger_dir):
    return screens.staged_multi_item_screen(spark, larger_dir)


@pytest.fixture(scope="module")
def by_size(scored):
    rows_by_size = defaultdict(list)
    for row in scored.collect():
        rows_by_size[row.n_drugs].append(row)
    return rows_by_size


def run_sql_on_totals(n_drugs, data_dir, *final_steps):
    base_ctes = shared_sql.build_population_ctes(), shared_sql.build_counting_ctes(
        n_drugs
    )
    return run_sql(shared_sql.build_query(*base_ctes, *final_steps), data_dir)[1]


def test_missing_initial_priors_return_no_rows(spark, scored, tmp_path):
    tables = {
        name: rows for name, rows in make_edge_case_tables().items() if name != "priors"
    }
    result_df = screens.staged_multi_item_screen(spark, write_tables(tmp_path, tables))
    assert result_df.isEmpty() and result_df.dtypes == scored.dtypes


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert screens.staged_multi_item_screen(spark, empty_dir).isEmpty()
