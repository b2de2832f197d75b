"""Ingestion jobs for external files: new deliveries and other registries' cell files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count_if, lit, when

from signalmine import schemas
from signalmine.functions.arrays import collect_sorted_set
from signalmine.operators.compare import diff_counts
from signalmine.operators.reports import union_by_name
from signalmine.operators.skew import bitmap_anti_join
from signalmine.plans.run_folder import RunFolder
from signalmine.plans.stages import store_totals
from signalmine.schemas import TableSpec
from signalmine.session import run_concurrently
from signalmine.sources.cell_files import (
    parse_nonempty_cells,
    parse_cells,
    unreadable_cell_lines,
)
from signalmine.sources.deliveries import (
    Delivery,
    classify_lines,
    count_line_classes,
    parse_rows,
)
from signalmine.sources.lines import read_lines
from signalmine.sources.tables import ReportTables


def validate_delivery(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Count each quarterly file's lines by class and quarantine the invalid lines."""
    classified = classify_lines(read_lines(spark, folder))
    is_invalid = col("line_class") != "ok"
    RunFolder(spark, output).stage(
        schemas.REJECTED_LINES, lambda lines: lines.filter(is_invalid), classified
    )
    return count_line_classes(classified)


def ingest_files(
    spark: SparkSession, folder: str, output: str, spec: TableSpec
) -> DataFrame:
    """Load a folder of one kind of quarterly file into its typed Parquet table."""
    lines = read_lines(spark, folder)
    return RunFolder(spark, output).stage(
        schemas.LOADED_TABLE_SPECS[spec], parse_rows, lines, spec
    )


def merge_delivery(
    existing: ReportTables, delivery: Delivery, output: str
) -> ReportTables:
    """Upsert a delivery into new copies of the three tables, replacing rows by report.

    The inputs are not modified, and a rerun writes only the tables that are still missing.
    """
    spark = existing.demographics.sparkSession
    run = RunFolder(spark, output)

    def upsert(table: DataFrame, lines: DataFrame, spec: TableSpec) -> DataFrame:
        incoming = parse_rows(lines, spec)
        unchanged = bitmap_anti_join(table, incoming, "isr")
        return unchanged.unionByName(incoming.select(*table.columns))

    stages = (
        partial(
            run.stage, target_spec, upsert, table, read_lines(spark, path), source_spec
        )
        for table, path, (source_spec, target_spec) in zip(
            existing, delivery, schemas.LOADED_TABLE_SPECS.items()
        )
    )
    return ReportTables(*run_concurrently(spark, *stages))


def summarize_merge(
    existing: ReportTables, incoming: ReportTables, merged: ReportTables
) -> DataFrame:
    """Return each report's merge status (inserted, replaced or kept), row counts and drugs."""
    rows = union_by_name(
        *(table.select("isr", lit("stored").alias("source")) for table in existing),
        *(table.select("isr", lit("delivered").alias("source")) for table in incoming),
        *(
            df.select("isr", lit(name).alias("source"))
            for name, df in merged._asdict().items()
        ),
    )

    def count_rows_from(source: str) -> Column:
        return count_if(col("source") == source)

    status = (
        when(count_rows_from("delivered") == 0, "kept")
        .when(count_rows_from("stored") == 0, "inserted")
        .otherwise("replaced")
    )
    summary = (
        rows.filter(col("isr").isNotNull())
        .groupBy("isr")
        .agg(
            status.alias("status"),
            *(count_rows_from(name).alias(f"n_{name}") for name in merged._fields),
        )
    )
    report_drugs = merged.drugs.groupBy("isr").agg(
        collect_sorted_set("name").alias("drug_names")
    )
    return summary.join(report_drugs, "isr", "left").withColumn(
        "drug_names", coalesce("drug_names", array())
    )


def totals_from_cell_files(
    spark: SparkSession, cells_folder: str, output: str
) -> DataFrame:
    """Write the totals for a folder of cell files and quarantine the unparseable lines."""
    run = RunFolder(spark, output)
    cells = parse_nonempty_cells(read_lines(spark, cells_folder))
    totals, _ = run_concurrently(
        spark,
        partial(store_totals, cells, run),
        partial(store_unreadable_lines, run, cells_folder),
    )
    return totals


def compare_cell_files(
    spark: SparkSession, new_folder: str, old_folder: str, output: str
) -> DataFrame:
    """Write the differences between two runs' cell files and quarantine the unparseable lines."""
    run = RunFolder(spark, output)
    folders = (new_folder, old_folder)
    cell_tables = [parse_cells(read_lines(spark, folder)) for folder in folders]
    differences, _ = run_concurrently(
        spark,
        partial(run.stage, schemas.CELL_DIFFERENCES, diff_counts, *cell_tables),
        partial(store_unreadable_lines, run, *folders),
    )
    return differences


def store_unreadable_lines(run: RunFolder, *cell_folders: str) -> DataFrame:
    """Quarantine unparseable cell file lines, recording the source folder and file of each."""
    lines = union_by_name(
        *(
            read_lines(run.spark, path).withColumn("folder", lit(path))
            for path in cell_folders
        )
    )
    return run.stage(schemas.UNREADABLE_LINES, unreadable_cell_lines, lines)
