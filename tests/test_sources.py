"""Tests for file readers and writers. All data is synthetic, and some is deliberately malformed."""

import pytest
from pyspark.sql.functions import col

from signalmine.functions.text import calendar_day, clean_name, lenient_long
from signalmine.plans import intake
from signalmine.plans.run_folder import RunFolder
from signalmine.schemas import (
    CELLS,
    REACTIONS,
    REJECTED_LINES,
    TOTALS,
    UNREADABLE_LINES,
    TableSpec,
)
from signalmine.session import create_local_df
from signalmine.sources.deliveries import read_drugs, read_reactions
from signalmine.sources.lines import read_lines, write_lines
from signalmine.sources.stages import read_stage, write_and_reload_stage, write_stage
from tests.made_up_tables import EDGE_CASE_NAMES
from tests.support import assert_same_rows

PAIRS = TableSpec(
    "pairs", "shelf bigint, slot bigint, item string", keys=("shelf", "slot")
)


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            lenient_long,
            {" 42 ": 42, "+007.9": 7, "-4.": -4, "9223372036854775807": 2**63 - 1},
        ),
        (
            lenient_long,
            dict.fromkeys(["", ".5", "1e3", "4 2", "\t4", "4\r", str(2**63)]),
        ),
        (clean_name, {" aspirin  100 mg. ": "ASPIRIN 100 MG", "é": "É", " . ": None}),
        (
            calendar_day,
            dict.fromkeys(["20090229", "01152008", "2008011", "200801155", "UNKNOWN"]),
        ),
    ],
)
def test_text_functions(spark, function, cases):
    df = create_local_df(spark, [(text,) for text in cases], "text string")
    assert dict(df.select("text", function(col("text"))).collect()) == cases


def test_quarterly_files_are_parsed_permissively(spark, tmp_path):
    raw_reactions = b'ISR$PT\r\n1$RASH$\r\n\r\n2$ "A\rB\r\n3\nx$Y\n4.5$Z$more'
    (tmp_path / "REAC08Q1.TXT").write_bytes(raw_reactions)
    (tmp_path / "DRUG08Q1.TXT").write_bytes(
        b"1$7$PS$ASPIRIN$1$ORAL$5$ DOSE$Y$N$12$20100101$99\n"
    )
    expected_reactions = [(1, "RASH"), (2, ' "A\rB'), (3, None), (4, "Z")]
    assert_same_rows(read_reactions(spark, f"{tmp_path}/REAC*"), expected_reactions)
    shifted_drug_row = (
        1,
        7,
        "PS",
        "ASPIRIN",
        1,
        "ORAL",
        "5",
        " DOSE",
        "Y",
        None,
        "12",
        20100101,
    )
    assert_same_rows(read_drugs(spark, f"{tmp_path}/DRUG*"), [shifted_drug_row])


def test_malformed_lines_are_quarantined(spark, tmp_path):
    file_name = "REAC 100%+.TXT"
    reason_by_line = {
        "": "blank",
        "ISR$PT": "header",
        "x$A": "bad_isr",
        "1": "short",
        "1$A$$B": "long",
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / file_name).write_text(
        "\n".join([*reason_by_line, "1$A$$", "1$"])
    )
    summary_df = intake.validate_delivery(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_same_rows(summary_df, [(file_name, 7, 1, 1, 1, 1, 1, 2)])
    quarantine_df = RunFolder(spark, f"{tmp_path}/out").read(REJECTED_LINES)
    assert_same_rows(
        quarantine_df,
        [(file_name, reason, line) for line, reason in reason_by_line.items()],
    )


def test_unparseable_cell_lines_are_reported(spark, tmp_path):
    contents = {
        "new": "0\tF$40$2008$B$A$X$1$9$3$2$4\nF$cut",
        "old": "F$40.0$2008$A$B$X$1$9$2$3$4",
    }
    for version, text in contents.items():
        (tmp_path / version).mkdir()
        (tmp_path / version / "part-0").write_text(text)
    new_dir, old_dir, output_dir = (
        f"{tmp_path}/{name}" for name in ("new", "old", "out")
    )
    assert intake.compare_cell_files(spark, new_dir, old_dir, output_dir).isEmpty()
    assert_same_rows(
        RunFolder(spark, output_dir).read(UNREADABLE_LINES),
        [(new_dir, "part-0", "F$cut")],
    )


def test_stage_round_trip_is_lossless(spark, tmp_path):
    doubles = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, None]
    rows = [
        (name, name, name, None, doubles[i % 4])
        for i, name in enumerate(reversed(EDGE_CASE_NAMES))
    ]
    df = create_local_df(spark, rows, TOTALS.ddl).coalesce(1)
    assert_same_rows(
        write_and_reload_stage(df, f"{tmp_path}/totals", TOTALS), rows, rel=0, floor=0
    )


def test_stage_text_is_unquoted_and_unescaped(spark, tmp_path):
    df = create_local_df(spark, [(' "A", ', "B", None, 3, 0.5)], TOTALS.ddl)
    write_stage(df, f"{tmp_path}/totals", TOTALS)
    text = "".join(part.read_text() for part in tmp_path.glob("totals/part*"))
    assert text == ' "A", $B$$3$0.5\n'
    with pytest.raises(Exception, match="already exists"):
        write_stage(df, f"{tmp_path}/totals", TOTALS)


def test_write_stage_rejects_values_containing_delimiter(spark, tmp_path):
    df = create_local_df(spark, [("US$ 5", "B", "X", 3, 0.5)], TOTALS.ddl)
    with pytest.raises(Exception, match="totals.d1 cannot be stored as text"):
        write_stage(df, f"{tmp_path}/totals", TOTALS)


def test_read_stage_supports_legacy_cell_files(spark, tmp_path):
    (tmp_path / "part-0").write_text("0\tF$40.0$2008$A$B$X$1$9$2$3$4\n")
    with pytest.raises(FileNotFoundError, match="not marked as finished"):
        read_stage(spark, str(tmp_path), CELLS)
    cells_df = read_stage(spark, f"{tmp_path}/part-0", CELLS)
    assert_same_rows(cells_df, [("F", 40, "2008", "A", "B", "X", 1, 9, 2, 3, 4)])


@pytest.mark.parametrize("step", [1, -1])
def test_byte_order_mark_is_preserved_on_any_line(spark, tmp_path, step):
    lines = ["\N{BYTE ORDER MARK}1$X", "\N{BYTE ORDER MARK}2$Y", "3$Z"][::step]
    rows = [("REAC11Q1.TXT", line) for line in lines]
    lines_df = create_local_df(spark, rows, "file_name string, line_text string")
    write_lines(lines_df.coalesce(1), str(tmp_path))
    assert_same_rows(read_lines(spark, str(tmp_path)), rows)


def test_resume_rejects_input_file_modified_in_place(spark, tmp_path):
    source_file = tmp_path / "REAC11Q1 100%.TXT"
    run = RunFolder(spark, f"{tmp_path}/run")

    def run_stage():
        return run.stage(
            REACTIONS, lambda df: df, read_reactions(spark, str(source_file))
        )

    source_file.write_text("1$NAUSEA\n")
    assert run_stage().collect() == run_stage().collect() == [(1, "NAUSEA")]
    source_file.write_text("2$NAUSEA\n")
    with pytest.raises(ValueError, match="other inputs"):
        run_stage()
