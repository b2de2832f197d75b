"""Tests that stages run independently, resume after interruption, and match an end-to-end run."""

import pytest

from signalmine import schemas
from signalmine.cli import main
from signalmine.operators import direct_counts, reports
from signalmine.plans import intake, stages
from signalmine.plans.run_folder import RunFolder
from signalmine.plans.screen import detect_signals
from signalmine.prior import Prior
from signalmine.queries import inputs, screens_sql
from signalmine.settings import Scoring
from signalmine.sources.deliveries import read_delivery
from signalmine.sources.tables import read_report_tables
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def delivery(spark, odd_dir):
    return inputs.delivery(spark, odd_dir)


@pytest.fixture(scope="module")
def delivered_signals(spark, delivery):
    return detect_signals(*read_delivery(spark, delivery)).collect()


def test_interrupted_run_resumes_without_recomputing_counts(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = read_report_tables(spark, odd_dir)
    run = RunFolder(spark, str(tmp_path))
    stages.write_cells(tables, run)
    # Simulate partial output from a job that failed mid-write.
    partial_file = tmp_path / "totals" / "part-0"
    partial_file.parent.mkdir()
    partial_file.write_text("LEFT$OVER$ROW$50$0.5\nCUT$OF")
    with pytest.raises(FileNotFoundError):
        run.read(schemas.TOTALS)

    monkeypatch.setattr(reports, "report_baskets", pytest.fail)
    monkeypatch.setattr(direct_counts, "count_cells", pytest.fail)
    assert assert_matches_sql(
        stages.screen_tables(tables, run), screens_sql.SIGNALS, odd_dir
    )
    assert run.locate(schemas.TOTALS).endswith("totals.2") and partial_file.exists()


def test_completed_stage_rejects_different_inputs_or_settings(
    spark, odd_dir, sample_dir, tmp_path
):
    totals = inputs.registry_totals(spark, odd_dir)
    run = RunFolder(spark, str(tmp_path))
    stages.store_signals(totals, run)
    with pytest.raises(ValueError, match="other inputs or settings"):
        stages.store_signals(totals, run, Scoring(min_support=5))
    with pytest.raises(ValueError, match="other inputs or settings"):
        stages.store_signals(inputs.registry_totals(spark, sample_dir), run)


def test_signal_files_are_sorted_by_descending_score(
    salting_spark, sample_dir, tmp_path
):
    totals = inputs.registry_totals(salting_spark, sample_dir)
    stages.store_signals(totals, RunFolder(salting_spark, str(tmp_path)))
    part_files = sorted(tmp_path.glob("signals/part-*"))
    scores = [
        float(line.split("$")[6])
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    assert len(part_files) > 1 and scores == sorted(scores, reverse=True)


def test_merge_delivery_is_idempotent(spark, odd_dir, delivery, tmp_path):
    merged_once = intake.merge_delivery(
        read_report_tables(spark, odd_dir), delivery, f"{tmp_path}/once"
    )
    merged_twice = intake.merge_delivery(merged_once, delivery, f"{tmp_path}/twice")
    for expected_df, actual_df in zip(merged_once, merged_twice):
        assert assert_same_rows(actual_df, expected_df)
    assert {"2011Q1", "2011Q2"} < {
        row.file_quarter for row in merged_once.drugs.collect()
    }


def test_cli_staged_and_direct_counts_match(
    spark, delivery, delivered_signals, tmp_path, capsys
):
    staged_dir = f"{tmp_path}/slow"
    direct_dir = f"{tmp_path}/fast"
    main(["count", *delivery, staged_dir])
    main(["totals", staged_dir, staged_dir])
    main(["rows", *delivery, direct_dir])
    main(["cells", f"{direct_dir}/drug_reaction_rows", direct_dir])
    main(["cell-totals", f"{direct_dir}/cells", direct_dir])
    main(["compare", f"{direct_dir}/cells", f"{staged_dir}/cells", f"{tmp_path}/diff"])
    assert "0 cells differ" in capsys.readouterr().out
    for run_dir in (staged_dir, direct_dir):
        main(["score", f"{run_dir}/totals", run_dir])
        assert assert_same_rows(
            RunFolder(spark, run_dir).read(schemas.SIGNALS), delivered_signals
        )
    main(["graph", f"{direct_dir}/signals", f"{tmp_path}/drugs.gexf"])
    assert "<edge " in (tmp_path / "drugs.gexf").read_text()


def test_scoring_uses_fitted_prior(spark, delivery, tmp_path):
    end_to_end_dir = f"{tmp_path}/whole"
    staged_dir = f"{tmp_path}/steps"
    main(["screen", *delivery, end_to_end_dir, "--fit", "--starts", "4"])
    main(["squash", f"{end_to_end_dir}/totals", staged_dir])
    main(["fit", f"{staged_dir}/squashed", staged_dir, "--starts", "4"])
    main(
        [
            "score",
            f"{end_to_end_dir}/totals",
            staged_dir,
            "--prior-from",
            f"{staged_dir}/prior",
        ]
    )
    signals = (
        RunFolder(spark, run_dir).read(schemas.SIGNALS)
        for run_dir in (end_to_end_dir, staged_dir)
    )
    assert assert_same_rows(*signals, rel=1e-4)


@pytest.mark.parametrize("size", [1, 3])
def test_cli_sets_supports_custom_size_and_quantile_level(
    spark, delivery, tmp_path, size
):
    options = [
        "--size",
        str(size),
        "--level",
        "0.25",
        "--threshold",
        "0.5",
        "--min-support",
        "2",
    ]
    main(["sets", *delivery, str(tmp_path), *options])
    part_files = tmp_path.glob(f"signals_of_{size}_at_0.25/part-*")
    rows = [
        line.split("$")
        for path in part_files
        for line in path.read_text().split("\n")
        if line
    ]
    scoring = Scoring(min_support=2, threshold=0.5, level=0.25)
    expected = detect_signals(
        *read_delivery(spark, delivery), scoring=scoring, n_drugs=size
    )
    assert len(rows) == expected.count() > 0
    for *items, actual, expected, _, _, lower_bound in rows:
        cdf = brute_force.posterior_cdf(
            float(lower_bound), int(actual), float(expected), scoring.prior
        )
        assert len(items) == size + 1 and cdf == pytest.approx(0.25)


def test_cli_fit_uses_given_initial_prior_and_tolerance(
    spark, sample_dir, tmp_path, monkeypatch
):
    run = RunFolder(spark, str(tmp_path))
    calls = []
    original_fit_best = stages.fit_best

    def fit_best_spy(points, starts, tol):
        calls.append((starts, tol))
        return original_fit_best(points, starts, tol=tol)

    monkeypatch.setattr(stages, "fit_best", fit_best_spy)
    stages.store_squashed(inputs.registry_totals(spark, sample_dir), run)
    main(
        [
            "fit",
            f"{tmp_path}/squashed",
            str(tmp_path),
            *"--start 1 2 3 4 0.5 --tol 1e-3".split(),
        ]
    )
    assert (
        calls == [([Prior(1, 2, 3, 4, 0.5)], 1e-3)]
        and run.read(schemas.FITTED_PRIOR).count() == 1
    )
