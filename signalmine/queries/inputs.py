"""Input loaders shared across analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalmine.operators.scoring import min_support
from signalmine.plans.run_folder import RunFolder
from signalmine.plans.screen import materialize_baskets
from signalmine.scratch import new_scratch_path
from signalmine.settings import NO_STRATA, Cohort
from signalmine.sources.deliveries import Delivery, unpack_delivery
from signalmine.sources.tables import read_report_tables, read_table


def create_run_folder(spark: SparkSession) -> RunFolder:
    """Return an empty run folder at a new scratch path."""
    return RunFolder(spark, new_scratch_path(spark, "run"))


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the report baskets for the default cohort."""
    return materialize_baskets(*read_report_tables(spark, data_dir))


def unstratified_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize one basket per report for the default cohort, without stratification."""
    return materialize_baskets(
        *read_report_tables(spark, data_dir), Cohort(strata=NO_STRATA)
    )


def registry_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the triple totals supplied by an external registry."""
    return read_table(spark, data_dir, "registry_triples")


def supported_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry totals with at least three reports and a positive expected count."""
    return min_support(registry_totals(spark, data_dir))


def delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Unpack the archived delivery into three directories of text files."""
    lines = read_table(spark, data_dir, "delivery_lines")
    return unpack_delivery(lines, new_scratch_path(spark, "delivery"))


def priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the candidate priors, including invalid ones."""
    return read_table(spark, data_dir, "priors")
