"""One-off screening from report tables to signals, without resumable stage outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from signalmine.operators.abbreviations import NameEncoding
from signalmine.operators.dealing import small_task_conf
from signalmine.operators.direct_counts import count_totals
from signalmine.operators.reports import report_baskets
from signalmine.operators.scoring import find_signals
from signalmine.scratch import materialize
from signalmine.session import with_defaults
from signalmine.settings import Cohort, Scoring


def materialize_baskets(
    demographics: DataFrame,
    drugs: DataFrame,
    reactions: DataFrame,
    cohort: Cohort = Cohort(),
) -> DataFrame:
    """Materialize the cohort's baskets to shared storage for operators that reread them."""
    spark = demographics.sparkSession
    with with_defaults(spark, small_task_conf(spark, demographics, drugs, reactions)):
        return materialize(
            report_baskets(demographics, drugs, reactions, cohort), "baskets"
        )


def screen_baskets(
    baskets: DataFrame, scoring: Scoring = Scoring(), n_drugs: int = 2
) -> DataFrame:
    """Find signals for combinations of ``n_drugs`` drugs and a reaction in materialized baskets."""
    return find_signals(count_totals(baskets, n_drugs, scoring.min_support), scoring)


def detect_signals(
    demographics: DataFrame,
    drugs: DataFrame,
    reactions: DataFrame,
    cohort: Cohort = Cohort(),
    scoring: Scoring = Scoring(),
    n_drugs: int = 2,
) -> DataFrame:
    """Find drug combinations reported with a reaction more often than expected under independence.

    The output columns are ``d1``, ``d2``, ..., ``reac``, ``actual``, ``expected``, ``rr``, ``ebgm``
    and ``eb05``.
    """
    encoding = NameEncoding(drugs, reactions)
    baskets = materialize_baskets(
        demographics, *encoding.shorten(drugs, reactions), cohort
    )
    return encoding.spell_out(screen_baskets(baskets, scoring, n_drugs))
