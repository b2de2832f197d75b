"""Synthetic test tables covering edge cases. All rows and malformed lines are generated."""

import itertools
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from signalmine.schemas import SPECS_BY_FILE_PREFIX, TableSpec
from signalmine.sources.tables import TABLE_SCHEMAS

ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}

# Includes markup, padding, escapes, and a pair that sorts differently in UTF-8 and UTF-16.
EDGE_CASE_NAMES = [
    *(
        "A&B <1>",
        '"QUOTED',
        "IT'S, 2\"",
        " PADDED ",
        "padded.",
        "TWO  SPACES",
        " . ",
        "TAB\tBED",
    ),
    *(
        "BACK\\SLASH",
        "#HASH",
        "null",
        "0\tZERO",
        "\x00NUL",
        "COMBI/NATION",
        "É錠 50 µG",
        "L" * 400,
    ),
    *("\N{FULLWIDTH TILDE}", "\N{PILL}", "HOT", "HOTS", "OT", "H\N{PILL}T"),
    "\N{BYTE ORDER MARK}MARKED",
]
DRUG_NAMES = EDGE_CASE_NAMES + [f"DRUG{i:02}" for i in range(12)]
REACTION_CODES = [
    "0",
    " RASH",
    "rash",
    "A<B",
    "COMMON",
    *(f"REAC{i}" for i in range(12)),
]
QUARTERS = ["2008Q1", "2008Q2", "2009Q4"]


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write all tables as Parquet, empty if omitted. Rows are partial dicts or full tuples."""
    for name, ddl in TABLE_SCHEMAS.items():
        types = TableSpec(name, ddl).types
        schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in types.items()]
        )
        input_rows = tables.get(name, [])
        rows = [
            row if isinstance(row, dict) else dict(zip(types, row))
            for row in input_rows
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    return {
        **make_report_rows(rng, first_isr=1),
        "delivery_lines": delivery_lines(rng, make_report_rows(rng, first_isr=380)),
        "registry_triples": registry_triples(rng),
        "cell_lines": cell_lines(rng),
        "priors": [
            (1, 0.2, 0.1, 2.0, 4.0, 0.3),
            (2, 1e-6, 0.5, 30.0, 25.0, 0.9),
            (3, 3e-6, 1.8, 0.7, 0.7, 1.0),
            (4, 0.4, 0.5, 0.7, 1.9, 0.0),
            (5, 0.1, 0.0, 1.0, 1.0, 0.5),
            (6, 0.1, 1.0, -1.0, 1.0, 0.5),
            (7, 0.1, 1.0, 1.0, None, 0.5),
            (2**40, 0.1, 1.0, 1.0, 1.0, 1.5),
        ],
        "age_edges": [
            *(
                ("YR", edge)
                for edge in (40.0, 1.0, 40.0, None, 40.0, 60.5, 100.0, 100.0)
            ),
            *((None, 5.0), ("MON", None), ("HR", 3.0)),
        ],
    }


def make_report_rows(rng: random.Random, first_isr: int) -> dict[str, list[dict]]:
    """Generate 400 dirty reports with a known interaction and a hot stratum, case, drug and reaction."""
    tables = {"demographics": [], "drugs": [], "reactions": []}

    def with_noise(default, *alternatives):
        return rng.choice(alternatives) if rng.random() < 0.06 else default

    for number in range(first_isr, first_isr + 400):
        isr, quarter = number + 2**40 * (number % 50 == 0), rng.choice(QUARTERS)

        def add_rows(table, **values):
            row = {
                "isr": with_noise(isr, isr, None),
                "file_quarter": with_noise(quarter, *QUARTERS),
            }
            tables[table] += [row | values] * with_noise(1, 0, 2, 3)

        for _ in range(with_noise(1, 2)):
            fda_date = rng.choice(["20080115"] * 4 + ["20080229", "20090301"])
            fda_date = f"2010{number:04}" if number % 47 == 0 else fda_date
            add_rows(
                "demographics",
                case_id=with_noise(
                    rng.choice([number] * 5 + [1]), None, number - 1, -number
                ),
                fda_dt=with_noise(
                    fda_date,
                    None,
                    "2008",
                    "20071231",
                    "20090229",
                    "UNKNOWN",
                    "01152008",
                ),
                age=with_noise(rng.choice([40, 40, 40, 47]), None, -1, 0, 1, 100, 101),
                age_code=with_noise("YR", None, "yr", "MON"),
                gender=with_noise(rng.choice("FFM"), None, "f", "M ", "UNK"),
                death_dt=with_noise(None, "20090101"),
                mfr_sndr=with_noise("ACME", None, "OTHER"),
                mfr_num=with_noise(f"N{number}", None, f"N{number - 1}", "UNKNOWN"),
            )
        names = rng.sample(DRUG_NAMES, with_noise(rng.randint(1, 3), 0, 12)) + [
            "HOT"
        ] * (number % 3 == 0)
        codes = rng.sample(REACTION_CODES, with_noise(rng.randint(1, 2), 0, 6))
        codes += ["COMMON"] * (number % 3 == 1)
        if number % 13 == 0:
            names = ["A&B <1>", "\N{PILL}", "\N{FULLWIDTH TILDE}"]
            codes = ["0"]
        if number % 47 == 0:
            names, codes = ["DRUG00", "DRUG01"], ["REAC0"]
        if number % 97 == 0:
            names += ["HOTT", "HO", "HUT", "L" * 399]
        for name in with_noise(names, [None]):
            add_rows(
                "drugs",
                name=name,
                role=with_noise("PS", None, "C", "ps", "I"),
                drug_seq=number,
            )
        for code in with_noise(codes, [None], [None, *codes]):
            add_rows("reactions", code=code)
    return tables


def delivery_lines(rng: random.Random, tables: dict[str, list[dict]]) -> list[tuple]:
    malformed = [
        "",
        "\r",
        "\r\r",
        " ",
        "$",
        "ISR$CASE",
        "isr",
        '"',
        "12x$A",
        "1e3$A",
        ".5$A",
        "٣$A",
    ]
    numbers = [
        " +007.9 ",
        "-0.",
        "9223372036854775807",
        "9223372036854775808",
        "\t5",
        "5\r",
    ]
    lines = [("NOTES.TXT", "1$NOT A TABLE")]
    for prefix, spec in SPECS_BY_FILE_PREFIX.items():
        files = [f"{prefix}11Q1.TXT", f"{prefix}11Q2_001.TXT", f"{prefix} 5%+é=:.TXT"]
        texts = (
            malformed + numbers + [f"{number}${number}$X$Y\rZ" for number in numbers]
        )
        for row in tables[spec.name]:
            fields = (
                "" if row.get(name) is None else str(row[name]) for name in spec.columns
            )
            texts.append(
                "$".join(fields) + rng.choice(["", "\r", "$", "$$\r", "$$EXTRA"])
            )
        lines += [(rng.choice(files), text) for text in texts]
    return [(number, *line) for number, line in enumerate(lines)]


def registry_triples(rng: random.Random) -> list[tuple]:
    names = sorted((name for name in DRUG_NAMES if "\x00" not in name), key=str.encode)
    rows = []
    for (d1, d2), reac in itertools.product(
        itertools.combinations(names, 2), REACTION_CODES[:5]
    ):
        if rng.random() < (0.5 if "HOT" in (d1, d2) else 0.15):
            actual = rng.choice(
                [None, 0, 1, 2, 3, 3, 3, 3, 4, 5, 19, 20, 127, 128, 30_000]
            )
            expected = (actual or 1) * rng.lognormvariate(-0.5, 1.2)
            rows.append(
                (
                    d1,
                    d2,
                    reac,
                    actual,
                    rng.choice([None, 0.0, 1e-4, 0.05] + [expected] * 8),
                )
            )
    return rows + [("ALONE", "ONLY", "ONE", 77, 1.0)]


def cell_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for _ in range(200):
        d1, d2 = rng.sample(DRUG_NAMES[:9], 2)
        n, total, a, b, r = (rng.choice([0, 1, 2, 7, 999_999_999]) for _ in range(5))
        old = f"F$40.0$20080115${d1}${d2}$0${n}${total}${a}${b}${r}"
        new = f"0\tF$040$20080115${d2}${d1}$0${rng.choice([n] * 9 + [3])}${total}${b}${a}${r}"
        lines += [("old", old)] * rng.choice([0, 1, 1, 1, 2]) + [
            ("new", new),
            ("other run", old),
        ]
    valid = "M$40$2009$A$B$X$1$2$1$1$1"
    malformed = [
        "",
        valid + "$",
        valid + "\r",
        valid[:-2],
        valid + "0" * 9,
        valid.replace("$2$", "$null$"),
    ]
    malformed += [valid.replace("40", age) for age in ("40.5", "40.00", "-4", "")] + [
        "0\t" + valid[1:]
    ]
    lines += [
        (run, text) for run in ("old", "new") for text in [*malformed, "0\t0\t" + valid]
    ]
    return [(number, *line) for number, line in enumerate(lines)]
