"""Explicit schemas for every table that is read or written. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema in file column order, and key columns if it supports updates.

    ``separator`` is the field delimiter for text files; if None, the table is stored as Parquet.
    ``locator`` is a SQL expression mapping the key to a non-null bigint. Batches are sorted by it
    to enable data skipping on key lookups. Keys updated together should have nearby values.
    ``bulky`` marks tables with more rows than there are reports; their text files are gzipped.
    """

    name: str
    ddl: str
    separator: str | None = "$"
    keys: tuple[str, ...] = ()
    locator: str | None = None
    bulky: bool = False

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


STRATUM_COLUMNS = ("gender", "age_bucket", "time_bucket")
TRIPLE_COLUMNS = ("d1", "d2", "reac")

# Schemas for the three quarterly file types, with fields in the agency's published order.
DEMOGRAPHICS = TableSpec(
    "demographics",
    "isr bigint, case_id bigint, if_cod string, foll_seq string, image string, event_dt string, "
    "mfr_dt string, fda_dt string, rept_code string, mfr_num string, mfr_sndr string, "
    "age bigint, age_code string, gender string, e_sub string, weight bigint, wt_code string, "
    "rept_dt string, occp_code string, death_dt string, to_mfr string, confid string, "
    "reporter_country string",
)
DRUGS = TableSpec(
    "drugs",
    "isr bigint, drug_seq bigint, role string, name string, vbm bigint, route string, "
    "dose_vbm string, dechal string, rechal string, lot bigint, exp_dt string, nda bigint",
)
REACTIONS = TableSpec("reactions", "isr bigint, code string")

# The file name prefix identifies which table a quarterly file belongs to.
SPECS_BY_FILE_PREFIX = {"DEMO": DEMOGRAPHICS, "DRUG": DRUGS, "REAC": REACTIONS}

# Schemas after ingestion, which adds the quarter of each row's source file.
LOADED_TABLE_SPECS = {
    spec: TableSpec(spec.name, f"{spec.ddl}, file_quarter string", None)
    for spec in SPECS_BY_FILE_PREFIX.values()
}
REJECTED_LINES = TableSpec(
    "quarantine", "file_name string, line_class string, line_text string", None
)

# Schemas for the intermediate tables passed between pipeline stages.
STRATUM_DDL = "gender string, age_bucket bigint, time_bucket string"
PAIR_DDL = "d1 string, d2 string"
PAIR_COUNTS_DDL = "d1_count bigint, d2_count bigint"
TRIPLE_DDL = f"{PAIR_DDL}, reac string"
PRIOR_DDL = "alpha1 double, beta1 double, alpha2 double, beta2 double, p double"

BASKETS = TableSpec(
    "reports",
    f"isr bigint, {STRATUM_DDL}, drug_names array<string>, codes array<string>",
    None,
)
DRUG_REACTION_ROWS = TableSpec(
    "drug_reaction_rows",
    f"drug string, reac string, isr bigint, {STRATUM_DDL}",
    bulky=True,
)
DRUG_PAIR_REACTION_ROWS = TableSpec(
    "drug_pair_reaction_rows", f"{TRIPLE_DDL}, isr bigint, {STRATUM_DDL}", bulky=True
)
STRATUM_COUNTS = TableSpec("stratum_counts", f"{STRATUM_DDL}, n_reports bigint")
DRUG_COUNTS = TableSpec(
    "drug_counts", f"{STRATUM_DDL}, drug string, n_reports bigint", bulky=True
)
REACTION_COUNTS = TableSpec(
    "reaction_counts", f"{STRATUM_DDL}, reac string, n_reports bigint", bulky=True
)
DRUG_REACTION_COUNTS = TableSpec(
    "drug_reaction_counts",
    f"{STRATUM_DDL}, drug string, reac string, n_reports bigint",
    bulky=True,
)
TRIPLE_COUNTS = TableSpec(
    "triple_counts", f"{STRATUM_DDL}, {TRIPLE_DDL}, n_reports bigint", bulky=True
)
CELLS = TableSpec(
    "cells",
    f"{STRATUM_DDL}, {TRIPLE_DDL}, dr_count bigint, total_count bigint, {PAIR_COUNTS_DDL}, "
    "reac_count bigint",
    bulky=True,
)
TOTALS = TableSpec(
    "totals", f"{TRIPLE_DDL}, actual bigint, expected double", keys=TRIPLE_COLUMNS
)
SQUASHED = TableSpec(
    "squashed", "actual bigint, bin int, expected double, weight bigint", ","
)
FITTED_PRIOR = TableSpec("prior", f"{PRIOR_DDL}, loglik double", ",")
SIGNALS = TableSpec(
    "signals", f"{TOTALS.ddl}, rr double, ebgm double, eb05 double", keys=TRIPLE_COLUMNS
)
CELL_DIFFERENCES = TableSpec(
    "cell_differences", f"{CELLS.ddl}, n_new bigint, n_old bigint"
)
UNREADABLE_LINES = TableSpec(
    "unreadable_lines", "folder string, file_name string, line_text string", None
)
