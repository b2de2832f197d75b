"""Ingest, validate, merge and compare text files stored as tables of lines in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalmine.operators.compare import canonicalize_pairs
from signalmine.plans import intake
from signalmine.queries import inputs
from signalmine.schemas import SPECS_BY_FILE_PREFIX, TOTALS
from signalmine.scratch import new_scratch_path
from signalmine.sources.cell_files import parse_cells
from signalmine.sources.deliveries import read_delivery
from signalmine.sources.lines import read_lines, write_lines
from signalmine.sources.stages import write_and_reload_stage
from signalmine.sources.tables import read_report_tables, read_table


def ingest_demographic_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered demographics files into a typed table."""
    return _ingest(spark, data_dir, "DEMO")


def ingest_drug_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered drug files into a typed table."""
    return _ingest(spark, data_dir, "DRUG")


def ingest_reaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered reaction files into a typed table."""
    return _ingest(spark, data_dir, "REAC")


def validate_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each delivered file that a permissive load would drop or corrupt."""
    input_dir = _write_lines_to_files(read_table(spark, data_dir, "delivery_lines"))
    return intake.validate_delivery(spark, input_dir, new_scratch_path(spark, "run"))


def merge_delivery_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the stored report tables, and summarise each resulting report."""
    stored = read_report_tables(spark, data_dir)
    delivery = inputs.delivery(spark, data_dir)
    merged = intake.merge_delivery(stored, delivery, new_scratch_path(spark, "merged"))
    return intake.summarize_merge(stored, read_delivery(spark, delivery), merged)


def load_cell_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cell files of all runs into one typed table, with each drug pair in ascending order."""
    input_dir = _write_cell_files(spark, data_dir)
    intake.store_unreadable_lines(inputs.create_run_folder(spark), input_dir)
    lines = read_lines(spark, input_dir).withColumnRenamed("file_name", "run_name")
    return canonicalize_pairs(parse_cells(lines, "run_name"))


def totals_from_cell_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the new run's cell files into actual and expected counts per triple."""
    input_dir = _write_cell_files(spark, data_dir, "new")
    return intake.totals_from_cell_files(
        spark, input_dir, new_scratch_path(spark, "run")
    )


def compare_cell_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells whose row counts differ between the new and old runs."""
    new_dir, old_dir = (
        _write_cell_files(spark, data_dir, run_name) for run_name in ("new", "old")
    )
    return intake.compare_cell_files(
        spark, new_dir, old_dir, new_scratch_path(spark, "run")
    )


def store_and_reload_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the registry totals as delimited text and read them back as a downstream stage would."""
    return write_and_reload_stage(
        inputs.registry_totals(spark, data_dir),
        new_scratch_path(spark, "totals"),
        TOTALS,
    )


def _ingest(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    lines = read_table(spark, data_dir, "delivery_lines")
    spec = SPECS_BY_FILE_PREFIX[prefix]
    input_dir = _write_lines_to_files(lines.filter(col("file_name").startswith(prefix)))
    table = intake.ingest_files(
        spark, input_dir, new_scratch_path(spark, "tables"), spec
    )
    return table.select(*spec.columns)


def _write_cell_files(
    spark: SparkSession, data_dir: str, run_name: str | None = None
) -> str:
    """Write the cell lines of one run (default: all) to files named by run, and return the directory."""
    lines = read_table(spark, data_dir, "cell_lines").withColumnRenamed(
        "run_name", "file_name"
    )
    return _write_lines_to_files(
        lines.filter(col("file_name") == run_name) if run_name else lines
    )


def _write_lines_to_files(lines: DataFrame) -> str:
    output_dir = new_scratch_path(lines.sparkSession, "files")
    write_lines(lines, output_dir)
    return output_dir
