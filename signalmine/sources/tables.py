"""Read the Parquet tables in a data directory, each stored as ``NAME.parquet``."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from signalmine.schemas import LOADED_TABLE_SPECS, PRIOR_DDL, TOTALS

TABLE_SCHEMAS = {
    **{spec.name: spec.ddl for spec in LOADED_TABLE_SPECS.values()},
    "delivery_lines": "line_id bigint, file_name string, line_text string",
    "cell_lines": "line_id bigint, run_name string, line_text string",
    "registry_triples": TOTALS.ddl,
    "priors": f"prior_id bigint, {PRIOR_DDL}",
    "age_edges": "age_code string, edge double",
}


class ReportTables(NamedTuple):
    """The three report tables, in the argument order used by every operator."""

    demographics: DataFrame
    drugs: DataFrame
    reactions: DataFrame

    def filter(self, condition: Column) -> ReportTables:
        return ReportTables(*(table.filter(condition) for table in self))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_report_tables(spark: SparkSession, data_dir: str) -> ReportTables:
    """Read the demographics, drugs and reactions tables."""
    return ReportTables(
        *(read_table(spark, data_dir, name) for name in ReportTables._fields)
    )


def in_last_quarter(*tables: DataFrame) -> Column:
    """Return a predicate matching the latest ``file_quarter`` across ``tables``."""
    quarters = reduce(
        DataFrame.union, (table.select("file_quarter") for table in tables)
    )
    return col("file_quarter").eqNullSafe(
        quarters.agg(F.max("file_quarter")).first()[0]
    )
