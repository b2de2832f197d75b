"""Shuffle volume scales with report items, as each task counts the combinations it expands."""

import gzip
import math
import shutil

import pytest

from signalmine.plans.stages import screen_tables
from signalmine.queries import inputs
from signalmine.schemas import DRUG_REACTION_ROWS
from signalmine.session import create_local_df
from signalmine.sources import stages
from signalmine.sources.tables import read_report_tables
from tests.support import assert_same_rows

N_REPORTS, N_DRUGS, N_REACTIONS = 9, 24, 10
N_TRIPLES = N_REPORTS * math.comb(N_DRUGS, 2) * N_REACTIONS


def run_staged_screen(spark, data_dir):
    return screen_tables(
        read_report_tables(spark, data_dir), inputs.create_run_folder(spark)
    )


@pytest.fixture(scope="module")
def long_reports_dir(spark, empty_dir, tmp_path_factory):
    """Write synthetic reports with long item lists. No two reports share a drug or a stratum."""
    data_dir = tmp_path_factory.mktemp("long")
    ids_df = spark.range(N_REPORTS, numPartitions=1)
    reports_df = ids_df.selectExpr(
        "id AS isr", "if(id < 6, '2009Q1', '2009Q2') AS file_quarter"
    )
    demographic_exprs = (
        "isr case_id",
        "20 + isr age",
        "'YR' age_code",
        "'F' gender",
        "'20090101' fda_dt",
    )
    exprs_by_table = {
        "demographics": demographic_exprs,
        "drugs": [
            f"explode(transform(sequence(1, {N_DRUGS}), i -> isr || 'D' || i)) AS name"
        ],
        "reactions": [
            f"explode(transform(sequence(1, {N_REACTIONS}), i -> 'R' || i)) AS code"
        ],
    }
    for name, exprs in exprs_by_table.items():
        reports_df.selectExpr("*", *exprs).write.parquet(f"{data_dir}/{name}.parquet")
    shutil.copy(f"{empty_dir}/priors.parquet", data_dir)
    return str(data_dir)


def test_large_stages_are_split_into_gzipped_delimited_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stages, "LINES_PER_GZIP", 2)
    # Every synthetic name starts with a byte-order mark, so each file starts with one too.
    rows = [("\N{BYTE ORDER MARK}A", "x", isr, "F", 40, "2009") for isr in range(5)]
    df = create_local_df(spark, rows, DRUG_REACTION_ROWS.ddl).coalesce(1)
    assert_same_rows(
        stages.write_and_reload_stage(df, f"{tmp_path}/rows", DRUG_REACTION_ROWS), rows
    )
    contents = [
        gzip.decompress(part.read_bytes())
        for part in sorted(tmp_path.glob("rows/part-*"))
    ]
    assert len(contents) == 3 and contents[-1].endswith(b"A$x$4$F$40$2009\n")
