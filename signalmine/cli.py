"""Screen drug-safety reports for drug-drug interactions.

Each job writes its stages to subfolders of OUTPUT, and picks up where it stopped if run again.
"""

from __future__ import annotations

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from signalmine import schemas
from signalmine.graph.measures import MEASURES
from signalmine.model.fitting import N_STARTS, TOLERANCE, random_starts
from signalmine.operators.squash import CUT_POINTS
from signalmine.plans import intake, stages
from signalmine.plans.incremental import RunningScreen
from signalmine.plans.run_folder import RunFolder
from signalmine.plans.sets import screen_sets
from signalmine.prior import DEFAULT_PRIOR, PARAMETERS, Prior
from signalmine.session import build_session
from signalmine.settings import BANDED_STRATA, EXACT_STRATA, Cohort, Scoring
from signalmine.sources.deliveries import Delivery, read_delivery
from signalmine.sources.stages import read_stage
from signalmine.streaming.ingest import DeliveryLoader

STRATA = {"exact": EXACT_STRATA, "banded": BANDED_STRATA}


def screen(spark: SparkSession, args: Namespace) -> None:
    """Run the whole screen, from quarterly files to ranked signals."""
    starts = _build_initial_priors(args) if args.fit else ()
    cohort = _build_cohort(args)
    scoring = _build_scoring_config(spark, args)
    stages.screen_files(
        spark, _build_input_paths(args), args.output, cohort, scoring, starts, args.tol
    )


def sets(spark: SparkSession, args: Namespace) -> None:
    """Screen single drugs, or sets of any size, against reactions."""
    tables = read_delivery(spark, _build_input_paths(args))
    run = RunFolder(spark, args.output)
    starts = _build_initial_priors(args) if args.fit else None
    screen_sets(
        tables,
        run,
        args.size,
        _build_cohort(args),
        _build_scoring_config(spark, args),
        starts,
        args.tol,
    )


def count(spark: SparkSession, args: Namespace) -> None:
    """Store the per-report rows and the five stratified count tables."""
    tables = read_delivery(spark, _build_input_paths(args))
    run = RunFolder(spark, args.output)
    stages.write_rows_and_counts(tables, run, _build_cohort(args))


def totals(spark: SparkSession, args: Namespace) -> None:
    """Turn the output of 'count' into cells, and actual and expected totals."""
    stages.totals_from_counts(spark, args.counts, args.output)


def rows(spark: SparkSession, args: Namespace) -> None:
    """Store only the drug-reaction rows, the input of 'cells'."""
    tables = read_delivery(spark, _build_input_paths(args))
    run = RunFolder(spark, args.output)
    stages.write_rows(tables, run, _build_cohort(args))


def cells(spark: SparkSession, args: Namespace) -> None:
    """Count cells straight from stored drug-reaction rows."""
    stages.cells_from_rows(spark, args.rows, args.output)


def cell_totals(spark: SparkSession, args: Namespace) -> None:
    """Sum a folder of cell files into totals."""
    intake.totals_from_cell_files(spark, args.cells, args.output)


def squash(spark: SparkSession, args: Namespace) -> None:
    """Compress stored totals into weighted bins."""
    totals_df = read_stage(spark, args.totals, schemas.TOTALS)
    run = RunFolder(spark, args.output)
    stages.store_squashed(
        totals_df, run, args.min_support, args.cut_points, not args.sketch
    )


def fit(spark: SparkSession, args: Namespace) -> None:
    """Fit the prior to a stored squashed table."""
    squashed_df = read_stage(spark, args.squashed, schemas.SQUASHED)
    run = RunFolder(spark, args.output)
    stages.write_fit(squashed_df, run, _build_initial_priors(args), args.tol).show(
        truncate=False
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score stored totals and keep the ranked signals."""
    totals_df = read_stage(spark, args.totals, schemas.TOTALS)
    run = RunFolder(spark, args.output)
    stages.store_signals(totals_df, run, _build_scoring_config(spark, args))


def graph(spark: SparkSession, args: Namespace) -> None:
    """Write the network of stored signals as the GEXF document, or folder of volumes, OUTPUT."""
    export_options = args.measures, args.min_core, args.volume_edges
    stages.export_graph(spark, args.signals, args.output, *export_options)


def compare(spark: SparkSession, args: Namespace) -> None:
    """List the cells in which two counting runs differ."""
    diff_df = intake.compare_cell_files(spark, args.new, args.old, args.output)
    print(f"{diff_df.count()} cells differ")


def validate(spark: SparkSession, args: Namespace) -> None:
    """Count the faulty lines of each quarterly file and quarantine them."""
    summary_df = intake.validate_delivery(spark, args.inbox, args.output).orderBy(
        "file_name"
    )
    print(*summary_df.columns, sep="\t")
    for row in summary_df.toLocalIterator():
        print(*row, sep="\t")


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the quarterly files that are new in a folder into typed tables."""
    DeliveryLoader(spark, args.output).watch(args.inbox, args.every).awaitTermination()


def update(spark: SparkSession, args: Namespace) -> None:
    """Add quarterly files to a running screen, recounting only the strata that they touch."""
    running_screen = RunningScreen(
        spark, args.output, _build_cohort(args), _build_scoring_config(spark, args)
    )
    running_screen.add(*read_delivery(spark, _build_input_paths(args)))
    print(f"{running_screen.signals.read().count()} signals")


OPTIONS = {
    "--min-year": dict(type=int, default=Cohort.min_year, help="first year of receipt"),
    "--max-age": dict(type=int, default=Cohort.max_age, help="highest plausible age"),
    "--report": dict(
        choices=["first", "latest"], default="first", help="stands for its case"
    ),
    "--strata": dict(
        choices=STRATA, default="exact", help="by age and day, or decade and year"
    ),
    "--min-support": dict(
        type=int, default=Scoring.min_support, help="reports a triple needs"
    ),
    "--threshold": dict(
        type=float, default=Scoring.threshold, help="EB05 that a signal needs"
    ),
    "--level": dict(
        type=float, default=Scoring.level, help="posterior mass below the bound"
    ),
    "--size": dict(type=int, default=3, help="drugs in a set"),
    "--posterior": dict(
        choices=["rate", "scale"], default="rate", help="reading of the bound"
    ),
    "--cap": dict(type=float, help="drop triples whose bound is above this"),
    "--prior": dict(
        type=float, nargs=5, metavar=PARAMETERS, help="score under this prior"
    ),
    "--prior-from": dict(
        metavar="FOLDER", help="score under the prior that 'fit' stored"
    ),
    "--fit": dict(
        action="store_true", help="score under a prior fitted to the same reports"
    ),
    "--starts": dict(type=int, default=N_STARTS, help="random starts of the fit"),
    "--start": dict(
        type=float, nargs=5, metavar=PARAMETERS, help="fit from here instead"
    ),
    "--tol": dict(
        type=float, default=TOLERANCE, help="gain in log-likelihood that ends the fit"
    ),
    "--seed": dict(type=int, default=0, help="seed of the random starts"),
    "--cut-points": dict(
        type=int, default=CUT_POINTS, help="cut points per actual count"
    ),
    "--sketch": dict(
        action="store_true", help="estimate the cut points instead of sorting"
    ),
    "--every": dict(
        metavar="INTERVAL", help="keep watching, such as every '5 minutes'"
    ),
    "--measures": dict(
        nargs="+", choices=MEASURES, default=(), help="attributes of the nodes"
    ),
    "--min-core": dict(
        type=int, default=1, help="partners that every drug shown must keep"
    ),
    "--volume-edges": dict(
        type=int, help="write a folder of documents with so many edges each"
    ),
}
_COHORT_OPTIONS = [*Delivery._fields, "--min-year", "--max-age", "--report", "--strata"]
_BOUND_OPTIONS = ["--threshold", "--level", "--posterior", "--cap"]
_SCORING_OPTIONS = ["--min-support", *_BOUND_OPTIONS, "--prior", "--prior-from"]
_FITTING_OPTIONS = ["--starts", "--seed", "--start", "--tol"]

# Positional input paths and options accepted by each job.
JOB_OPTIONS = {
    screen: [*_COHORT_OPTIONS, *_SCORING_OPTIONS, "--fit", *_FITTING_OPTIONS],
    sets: [*_COHORT_OPTIONS, *_SCORING_OPTIONS, "--size", "--fit", *_FITTING_OPTIONS],
    count: _COHORT_OPTIONS,
    totals: ["counts"],
    rows: _COHORT_OPTIONS,
    cells: ["rows"],
    cell_totals: ["cells"],
    squash: ["totals", "--min-support", "--cut-points", "--sketch"],
    fit: ["squashed", *_FITTING_OPTIONS],
    score: ["totals", *_SCORING_OPTIONS],
    graph: ["signals", "--measures", "--min-core", "--volume-edges"],
    compare: ["new", "old"],
    validate: ["inbox"],
    ingest: ["inbox", "--every"],
    update: [*_COHORT_OPTIONS, *_SCORING_OPTIONS],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(prog="signalmine", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, option_names in JOB_OPTIONS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for name in [*option_names, "output"]:
            subparser.add_argument(name, **OPTIONS.get(name, {"metavar": name.upper()}))
    args = parser.parse_args(argv)
    if (
        sum(bool(getattr(args, name, None)) for name in ("prior", "prior_from", "fit"))
        > 1
    ):
        parser.error("choose only one of --prior, --prior-from and --fit")
    args.job(build_session(), args)


def _build_input_paths(args: Namespace) -> Delivery:
    return Delivery(args.demographics, args.drugs, args.reactions)


def _build_cohort(args: Namespace) -> Cohort:
    return Cohort(args.min_year, args.max_age, args.report, STRATA[args.strata])


def _build_initial_priors(args: Namespace) -> list[Prior]:
    return [Prior(*args.start)] if args.start else random_starts(args.starts, args.seed)


def _build_scoring_config(spark: SparkSession, args: Namespace) -> Scoring:
    prior = Prior(*args.prior) if args.prior else DEFAULT_PRIOR
    if args.prior_from:
        prior = stages.get_fitted_prior(
            read_stage(spark, args.prior_from, schemas.FITTED_PRIOR)
        )
        if prior is None:
            raise ValueError(f"{args.prior_from} holds no prior")
    return Scoring(
        prior, args.min_support, args.threshold, args.posterior, args.cap, args.level
    )
