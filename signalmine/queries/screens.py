"""End-to-end signal detection queries over report tables or raw files."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from signalmine.functions.posterior import credible_bound
from signalmine.model.bootstrap import signal_stability
from signalmine.model.likelihood import true_mixtures
from signalmine.model.permutation import N_SHUFFLES, calibrate_signals
from signalmine.operators import leave_out, subgroups
from signalmine.operators.abbreviations import NameEncoding
from signalmine.operators.cohort import filter_cohort
from signalmine.operators.compare import diff_signals
from signalmine.operators.dealing import small_task_conf
from signalmine.operators.direct_counts import count_totals
from signalmine.operators.reports import normalize_names, filter_suspect_drugs
from signalmine.operators.scoring import (
    filter_signals,
    min_support,
    rank_signals,
    score_triples,
)
from signalmine.operators.subsets import drug_columns
from signalmine.plans import screen, stages
from signalmine.plans.sets import screen_sets
from signalmine.prior import DEFAULT_PRIOR, RowPrior
from signalmine.queries import inputs
from signalmine.schemas import PRIOR_DDL, SIGNALS, TOTALS
from signalmine.scratch import SHUFFLE_CLEANUP_CONF, materialize, new_scratch_path
from signalmine.session import create_local_df, run_concurrently, with_defaults
from signalmine.settings import BANDED_STRATA, SCALE_SCORING, Cohort, Scoring, Strata
from signalmine.sources.stages import write_and_reload_stage, write_stage
from signalmine.sources.tables import in_last_quarter, read_report_tables

SET_SIZES = (1, 2, 3)
STRICT_SIGNAL_LEVEL = 0.01
_SCORED_SETS_DDL = (
    f"n_drugs int, drug_set string, reac string, actual bigint, expected double, {PRIOR_DDL}, "
    "ebgm double, eb05 double, eb01 double, is_signal boolean, is_strict_signal boolean"
)


def detect_signals(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Find drug pairs disproportionately reported with a reaction and write them in rank order."""
    signals_df = screen.detect_signals(
        *read_report_tables(spark, data_dir), scoring=scoring
    )
    # Materialize first: sorting scans its input twice, which would recompute the counts.
    signals_df = materialize(signals_df, "unranked-signals")
    return write_and_reload_stage(
        rank_signals(signals_df), new_scratch_path(spark, "signals"), SIGNALS
    )


def detect_signals_from_files(
    spark: SparkSession, data_dir: str, scoring: Scoring = SCALE_SCORING
) -> DataFrame:
    """Run the staged pipeline on raw text files, by default with the scale-parameterized bound."""
    delivery = inputs.delivery(spark, data_dir)
    return stages.screen_files(
        spark, delivery, new_scratch_path(spark, "run"), scoring=scoring
    )


def detect_signals_fitted_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every supported triple using a prior fitted to the same reports."""
    run_folder, (demographics_df, *item_dfs) = inputs.create_run_folder(
        spark
    ), read_report_tables(spark, data_dir)
    name_encoding = NameEncoding(*item_dfs)
    baskets_df = screen.materialize_baskets(
        demographics_df, *name_encoding.shorten(*item_dfs)
    )
    totals_df = min_support(count_totals(baskets_df, min_support=Scoring.min_support))
    totals_df = materialize(name_encoding.spell_out(totals_df), "totals")
    fit = stages.write_fit(
        stages.store_squashed(totals_df, run_folder),
        run_folder,
        inputs.priors(spark, data_dir),
    )
    prior = stages.get_fitted_prior(fit) or DEFAULT_PRIOR
    scored_df = materialize(score_triples(totals_df, prior), "scored")
    write_stage(
        rank_signals(filter_signals(scored_df)), run_folder.locate(SIGNALS), SIGNALS
    )
    return scored_df.select(
        *TOTALS.columns,
        *(lit(value).alias(name) for name, value in asdict(prior).items()),
        "ebgm",
        "eb05",
        (col("eb05") >= Scoring.threshold).alias("is_signal"),
    )


def single_drug_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect signals between single drugs and reactions."""
    signals_df = screen.detect_signals(*read_report_tables(spark, data_dir), n_drugs=1)
    return signals_df.withColumnRenamed("d1", "drug").drop("rr")


def three_drug_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect signals between three-drug combinations and reactions."""
    return screen.detect_signals(*read_report_tables(spark, data_dir), n_drugs=3).drop(
        "rr"
    )


def banded_strata_signals(
    spark: SparkSession, data_dir: str, strata: Strata = BANDED_STRATA
) -> DataFrame:
    """Detect signals using coarser strata: by default gender, ten-year age band and year."""
    tables = read_report_tables(spark, data_dir)
    return screen.detect_signals(*tables, Cohort(strata=strata)).drop("rr")


def latest_suspect_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect signals using only the suspect drugs in each case's latest report."""
    demographics_df, drugs_df, reactions_df = read_report_tables(spark, data_dir)
    cohort = Cohort(representative="latest")
    return screen.detect_signals(
        demographics_df, filter_suspect_drugs(drugs_df), reactions_df, cohort
    ).drop("rr")


def cleaned_name_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect signals after normalizing the case and padding of drug and reaction names."""
    demographics_df, drugs_df, reactions_df = read_report_tables(spark, data_dir)
    return screen.detect_signals(
        demographics_df, *normalize_names(drugs_df, reactions_df)
    ).drop("rr")


def signals_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signals detected among women or men, with the scores for both groups."""
    return subgroups.signals_by_gender(inputs.baskets(spark, data_dir))


def signal_emergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month in which each triple first became a signal."""
    return subgroups.signal_emergence(inputs.baskets(spark, data_dir))


def signal_case_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reports supporting each signal for clinical review."""
    tables = read_report_tables(spark, data_dir)
    baskets_df = screen.materialize_baskets(*tables)
    signals_df = materialize(screen.screen_baskets(baskets_df), "signals")
    return subgroups.signal_case_listing(
        signals_df, baskets_df, filter_cohort(tables.demographics)
    )


def masked_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify signals masked by another drug that dominates the reports for the same reaction."""
    return leave_out.masked_signals(inputs.baskets(spark, data_dir))


def signal_sender_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore signals leaving out one sender at a time to find those that depend on one sender."""
    tables = read_report_tables(spark, data_dir)
    baskets_df = screen.materialize_baskets(*tables)
    return leave_out.sender_dependence(baskets_df, filter_cohort(tables.demographics))


def signal_changes_last_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify signals as new, kept or dropped after adding the latest quarter of reports."""
    current_tables = read_report_tables(spark, data_dir)
    previous_tables = current_tables.filter(~in_last_quarter(*current_tables))
    detection_jobs = (
        partial(screen.detect_signals, *tables)
        for tables in (previous_tables, current_tables)
    )
    # Set the config around both jobs, or the first to finish would reset it while the other runs.
    with with_defaults(
        spark, small_task_conf(spark, *current_tables) | SHUFFLE_CLEANUP_CONF
    ):
        return diff_signals(*run_concurrently(spark, *detection_jobs))


def bootstrap_signal_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each signal recurs when cases are resampled and the prior is refitted."""
    return signal_stability(inputs.baskets(spark, data_dir))


def chance_signal_calibration(
    spark: SparkSession, data_dir: str, n_permutations: int = N_SHUFFLES
) -> DataFrame:
    """Calibrate signals against a null distribution built by permuting reactions within strata."""
    return calibrate_signals(inputs.baskets(spark, data_dir), n_permutations)


def staged_multi_item_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every supported set of one to three drugs, fitting a separate prior per set size.

    Signals are written at the 5% and 1% levels. Fitting is initialized from the candidate priors
    that are valid, non-degenerate mixtures. Returns an empty DataFrame if there are none.
    """
    initial_priors_df = true_mixtures(inputs.priors(spark, data_dir)).filter(
        RowPrior.from_columns().is_valid
    )
    if initial_priors_df.isEmpty():
        return create_local_df(spark, [], _SCORED_SETS_DDL)
    tables = read_report_tables(spark, data_dir)
    run_folder = inputs.create_run_folder(spark)
    stages.write_baskets(tables, run_folder)

    def score_drug_sets(n_drugs: int) -> DataFrame:
        run_screen = partial(
            screen_sets, tables, run_folder, n_drugs, starts=initial_priors_df
        )
        totals_df, prior, _ = run_screen(scoring=Scoring())
        run_screen(scoring=Scoring(level=STRICT_SIGNAL_LEVEL))
        return score_triples(totals_df, prior).select(
            lit(n_drugs).alias("n_drugs"),
            concat_ws("$", *drug_columns(n_drugs)).alias("drug_set"),
            "reac",
            "actual",
            "expected",
            *(lit(value).alias(name) for name, value in asdict(prior).items()),
            "ebgm",
            "eb05",
            credible_bound("actual", "expected", prior, STRICT_SIGNAL_LEVEL).alias(
                "eb01"
            ),
        )

    scored_dfs = run_concurrently(
        spark, *(partial(score_drug_sets, size) for size in SET_SIZES)
    )
    return reduce(DataFrame.union, scored_dfs).withColumns(
        {
            "is_signal": col("eb05") >= Scoring.threshold,
            "is_strict_signal": col("eb01") >= Scoring.threshold,
        }
    )
