"""Empirical-Bayes screening of drug-safety reports for drug-drug interactions, on Spark."""

from signalmine.plans.run_folder import RunFolder
from signalmine.plans.screen import detect_signals
from signalmine.plans.stages import screen_files, screen_tables
from signalmine.prior import DEFAULT_PRIOR, TEXTBOOK_PRIOR, Prior
from signalmine.session import build_session
from signalmine.settings import (
    BANDED_STRATA,
    EXACT_STRATA,
    SCALE_SCORING,
    Cohort,
    Scoring,
)
from signalmine.sources.deliveries import Delivery, read_delivery
from signalmine.sources.tables import ReportTables, read_report_tables

__all__ = [
    "BANDED_STRATA",
    "DEFAULT_PRIOR",
    "EXACT_STRATA",
    "SCALE_SCORING",
    "TEXTBOOK_PRIOR",
    "Cohort",
    "Delivery",
    "Prior",
    "ReportTables",
    "RunFolder",
    "Scoring",
    "build_session",
    "detect_signals",
    "read_delivery",
    "read_report_tables",
    "screen_files",
    "screen_tables",
]
