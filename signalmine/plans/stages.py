"""Screening stages that persist their output, run independently and resume after interruption.

::

    reports ─┬─ five count tables ───────┬─ cells ─ totals ─┬───────────────────┬─ signals ─ graph
             ├─ drug-reaction rows ──────┤                  └─ squashed ─ prior ┘
             └─ baskets ─────────────────┘
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max

from signalmine import schemas
from signalmine.graph import network
from signalmine.graph.measures import select_k_core_nodes
from signalmine.model.fitting import TOLERANCE, fit_best, fit_from_candidates
from signalmine.operators import counts, direct_counts, reports
from signalmine.operators.cohort import (
    assign_strata,
    dedupe_cases,
    filter_cohort,
    first_report_per_case,
)
from signalmine.operators.dealing import (
    ROWS_PER_TASK,
    count_splits,
    small_task_conf,
    estimate_num_tasks,
)
from signalmine.operators.scoring import find_signals, rank_signals
from signalmine.operators.skew import REUSE_PARTITIONING_CONF, SkewedKeys
from signalmine.operators.squash import CUT_POINTS, select_fit_points, squash
from signalmine.plans.run_folder import RunFolder
from signalmine.prior import PARAMETERS, Prior
from signalmine.schemas import TableSpec
from signalmine.scratch import SHUFFLE_CLEANUP_CONF, materialize, materialize_bucketed
from signalmine.session import create_local_df, run_concurrently, with_defaults
from signalmine.settings import Cohort, Scoring
from signalmine.sources.deliveries import Delivery, read_delivery
from signalmine.sources.gexf import write_gexf, write_gexf_volumes
from signalmine.sources.stages import read_stage
from signalmine.sources.tables import ReportTables

ROW_TABLES = {
    schemas.DRUG_REACTION_ROWS: reports.drug_reaction_rows,
    schemas.DRUG_PAIR_REACTION_ROWS: reports.drug_pair_reaction_rows,
}
COUNT_TABLES = {
    schemas.STRATUM_COUNTS: counts.stratum_counts,
    schemas.DRUG_COUNTS: counts.drug_counts,
    schemas.REACTION_COUNTS: counts.reaction_counts,
    schemas.DRUG_REACTION_COUNTS: counts.drug_reaction_counts,
    schemas.TRIPLE_COUNTS: counts.triple_counts,
}


def screen_files(
    spark: SparkSession,
    delivery: Delivery,
    output: str,
    cohort: Cohort = Cohort(),
    scoring: Scoring = Scoring(),
    starts: Sequence[Prior] = (),
    tol: float = TOLERANCE,
) -> DataFrame:
    """Run the full screen, from folders of quarterly files to the ranked signals in ``output``.

    The intermediate counts, cells, totals and squashed table are also written. If ``starts`` is
    given, the prior is fitted from those starting points instead of being taken from ``scoring``.
    """
    run = RunFolder(spark, output)
    write_counts(read_delivery(spark, delivery), run, cohort)
    totals = totals_from_counts(spark, output, output)
    write_squashed = partial(store_squashed, totals, run, scoring.min_support)
    if not starts:
        return run_concurrently(
            spark, write_squashed, partial(store_signals, totals, run, scoring)
        )[1]
    prior = (
        get_fitted_prior(write_fit(write_squashed(), run, starts, tol)) or scoring.prior
    )
    return store_signals(totals, run, replace(scoring, prior=prior))


def screen_tables(
    tables: ReportTables,
    run: RunFolder,
    cohort: Cohort = Cohort(),
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Run the full screen with the fewest stages: report baskets, cells, totals and signals."""
    return store_signals(
        store_totals(write_cells(tables, run, cohort), run), run, scoring
    )


def write_rows(
    tables: ReportTables, run: RunFolder, cohort: Cohort = Cohort()
) -> DataFrame:
    """Write the drug-reaction rows of each report."""
    return _write_report_outputs(tables, run, cohort, [schemas.DRUG_REACTION_ROWS])[0]


def write_counts(
    tables: ReportTables, run: RunFolder, cohort: Cohort = Cohort()
) -> list[DataFrame]:
    """Write the five ``COUNT_TABLES``, counting a null name or code as a distinct item."""
    return _write_report_outputs(tables, run, cohort, [*COUNT_TABLES])


def write_rows_and_counts(
    tables: ReportTables, run: RunFolder, cohort: Cohort = Cohort()
) -> list[DataFrame]:
    """Like :func:`write_counts`, but also write both row tables, which trace counts to reports."""
    outputs = _write_report_outputs(tables, run, cohort, [*COUNT_TABLES, *ROW_TABLES])
    return outputs[: len(COUNT_TABLES)]


def _write_report_outputs(
    tables: ReportTables, run: RunFolder, cohort: Cohort, specs: Sequence[TableSpec]
) -> list[DataFrame]:
    """Write count and row tables concurrently, selecting the cohort only once for all of them."""
    demographics, *item_tables = tables
    stratified = assign_strata(
        filter_cohort(demographics, cohort.min_year, cohort.max_age), cohort.strata
    )
    # The cohort is read several times, so materialize text input to avoid parsing it repeatedly.
    is_text = not all(name.endswith(".parquet") for name in demographics.inputFiles())
    if is_text and not all(map(run.is_finished, specs)):
        stratified = materialize(stratified, "cohort")

    def build_count_inputs(
        deduped: DataFrame | None = None, *shared_item_tables: DataFrame
    ) -> list:
        if deduped is None:
            basket_inputs = (
                stratified,
                first_report_per_case(stratified, cohort.representative),
                *item_tables,
            )
        else:
            basket_inputs = deduped, deduped, *shared_item_tables
        return [
            materialize(
                reports.assemble_baskets(*basket_inputs, keep_nulls=True), "baskets"
            )
        ]

    def build_row_inputs() -> list:
        deduped, skewed_keys = run_concurrently(
            run.spark,
            partial(
                materialize, dedupe_cases(stratified, cohort.representative), "selected"
            ),
            partial(reports.crowded_reports, stratified, *item_tables),
        )
        return [deduped, *item_tables, skewed_keys]

    def has_pending_stages(builders: Mapping[TableSpec, Callable]) -> bool:
        return not all(run.is_finished(spec) for spec in specs if spec in builders)

    def write_tables(
        builders: Mapping[TableSpec, Callable], prepare: Callable[[], list]
    ) -> list[DataFrame]:
        matching_specs = [spec for spec in specs if spec in builders]
        shared_inputs = prepare() if has_pending_stages(builders) else []

        def run_stage(spec: TableSpec) -> DataFrame:
            return run.stage(
                spec, lambda *_: builders[spec](*shared_inputs), *tables, cohort
            )

        return run_concurrently(
            run.spark, *(partial(run_stage, spec) for spec in matching_specs)
        )

    with with_defaults(
        run.spark, small_task_conf(run.spark, *tables) | SHUFFLE_CLEANUP_CONF
    ):
        prepare_counts, prepare_rows = build_count_inputs, build_row_inputs
        if has_pending_stages(COUNT_TABLES) and has_pending_stages(ROW_TABLES):
            shared_inputs = _materialize_by_report(*build_row_inputs())
            prepare_counts, prepare_rows = (
                partial(build_count_inputs, *shared_inputs[:-1]),
                shared_inputs.copy,
            )
        jobs = partial(write_tables, COUNT_TABLES, prepare_counts), partial(
            write_tables, ROW_TABLES, prepare_rows
        )
        count_tables, row_tables = run_concurrently(run.spark, *jobs)
    return count_tables + row_tables


def _materialize_by_report(
    deduped: DataFrame, drugs: DataFrame, reactions: DataFrame, skewed_keys: SkewedKeys
) -> list:
    """Bucket the inputs by report, so that they are shuffled once for all downstream joins.

    Bucketing is skipped if any report has more than ``ROWS_PER_TASK`` rows in one table.
    """
    tables = deduped, drugs.select("isr", "name"), reactions.select("isr", "code")
    key_counts, n_skewed = skewed_keys
    if n_skewed and not key_counts.filter(array_max("sizes") > ROWS_PER_TASK).isEmpty():
        return [*tables, skewed_keys]
    spark = deduped.sparkSession
    n_buckets = max(count_splits(*tables), estimate_num_tasks(spark, 0))

    def bucket_by_report(table: DataFrame) -> DataFrame:
        return materialize_bucketed(
            table.dropna(subset="isr"), "by-report", "isr", n_buckets
        )

    return [
        *run_concurrently(
            spark, *(partial(bucket_by_report, table) for table in tables)
        ),
        skewed_keys,
    ]


def write_baskets(
    tables: ReportTables, run: RunFolder, cohort: Cohort = Cohort()
) -> DataFrame:
    """Write the cohort's complete reports as baskets."""
    return run.stage(schemas.BASKETS, reports.report_baskets, *tables, cohort)


def write_cells(
    tables: ReportTables, run: RunFolder, cohort: Cohort = Cohort()
) -> DataFrame:
    """Write the baskets and the cells computed from them."""
    return run.stage(
        schemas.CELLS, direct_counts.count_cells, write_baskets(tables, run, cohort)
    )


def cells_from_rows(spark: SparkSession, rows_folder: str, output: str) -> DataFrame:
    """Write the cells computed from stored drug-reaction rows."""
    rows = read_stage(spark, rows_folder, schemas.DRUG_REACTION_ROWS)
    return RunFolder(spark, output).stage(
        schemas.CELLS, direct_counts.daily_counts, rows
    )


def totals_from_counts(
    spark: SparkSession, counts_folder: str, output: str
) -> DataFrame:
    """Write the cells and totals computed from the output of :func:`write_counts`."""
    source = RunFolder(spark, counts_folder)
    run = RunFolder(spark, output)
    input_specs = (
        schemas.TRIPLE_COUNTS,
        schemas.STRATUM_COUNTS,
        schemas.DRUG_COUNTS,
        schemas.REACTION_COUNTS,
    )
    with with_defaults(spark, REUSE_PARTITIONING_CONF):
        cells = run.stage(
            schemas.CELLS, counts.attach_marginals, *map(source.read, input_specs)
        )
    return store_totals(cells, run)


def store_totals(cells: DataFrame, run: RunFolder) -> DataFrame:
    """Write actual and expected counts per triple, which yields nearly as many rows as cells."""
    return run.stage(replace(schemas.TOTALS, bulky=True), _sorted_totals, cells)


def _sorted_totals(cells: DataFrame) -> DataFrame:
    """Aggregate totals, sorted within partitions so they compress well at any task count."""
    return counts.aggregate_actual_expected(cells).sortWithinPartitions(
        *schemas.TRIPLE_COLUMNS
    )


def store_squashed(
    totals: DataFrame,
    run: RunFolder,
    min_support: int = Scoring.min_support,
    q: int = CUT_POINTS,
    exact: bool = True,
) -> DataFrame:
    """Write the squashed table."""
    return run.stage(schemas.SQUASHED, squash, totals, q, min_support, exact)


def write_fit(
    squashed: DataFrame,
    run: RunFolder,
    starts: Sequence[Prior] | DataFrame,
    tol: float = TOLERANCE,
) -> DataFrame:
    """Write the result of :func:`best_fit`."""
    return run.stage(schemas.FITTED_PRIOR, best_fit, squashed, starts, tol)


def best_fit(
    squashed: DataFrame, starts: Sequence[Prior] | DataFrame, tol: float
) -> DataFrame:
    """Fit from a list or table of ``starts`` and return the best prior with its log-likelihood.

    The result has one row, or is empty if there are no points to fit.
    """
    fit_fn = fit_from_candidates if isinstance(starts, DataFrame) else fit_best
    fit = fit_fn(select_fit_points(squashed), starts, tol=tol)
    if fit and fit.at_bounds:
        logging.getLogger(__name__).warning(
            "the fit ended at the bounds of %s", fit.at_bounds
        )
    rows = [(*astuple(fit.prior), fit.loglik)] if fit else []
    return create_local_df(squashed.sparkSession, rows, schemas.FITTED_PRIOR.ddl)


def get_fitted_prior(fit: DataFrame) -> Prior | None:
    """Return the prior from the output of :func:`write_fit`, or ``None`` if it is empty."""
    row = fit.select(*PARAMETERS).first()
    return Prior(*row) if row else None


def store_signals(
    totals: DataFrame, run: RunFolder, scoring: Scoring = Scoring()
) -> DataFrame:
    """Write the signals. Reading the files in filename order yields them in rank order."""
    return run.stage(schemas.SIGNALS, ranked_signals, totals, scoring)


def ranked_signals(totals: DataFrame, scoring: Scoring) -> DataFrame:
    """Return the signals in ``totals``, strongest first."""
    return rank_signals(find_signals(totals, scoring))


def export_graph(
    spark: SparkSession,
    signals_folder: str,
    output: str,
    measures: Sequence[str] = (),
    min_core: int = 1,
    volume_edges: int | None = None,
) -> None:
    """Export the network of stored signals as a GEXF file, excluding combination products.

    ``measures`` are written as node attributes. A ``min_core`` above 1 restricts the graph to its
    k-core, in which every drug has at least that many neighbors. If ``volume_edges`` is set,
    ``output`` is a folder of GEXF files with at most that many edges each.
    """
    signals = network.drop_combination_products(
        read_stage(spark, signals_folder, schemas.SIGNALS)
    )
    nodes = network.build_graph_nodes(signals)
    edges = network.build_graph_edges(signals)
    if measures or min_core > 1:
        edges = materialize(edges, "edges")
        nodes = select_k_core_nodes(nodes, edges, measures, min_core)
    edges = network.index_edges(edges, nodes)
    if volume_edges is None:
        write_gexf(nodes, edges, output, attributes=measures)
    else:
        write_gexf_volumes(nodes, edges, output, volume_edges, measures)
