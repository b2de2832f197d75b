"""Tests that row packing is lossless and reduces shuffle size during screening."""

from pyspark.sql import functions as F

from signalmine.operators import dealing
from signalmine.operators.direct_counts import count_totals
from signalmine.operators.packed_rows import while_packed
from signalmine.scratch import materialize
from signalmine.session import create_local_df
from tests.support import assert_same_rows, collect_rows, measure_shuffle_write


def repartition_packed(df):
    return while_packed(df, lambda packed_df: packed_df.repartition(2, "key"), "key")


def test_packed_rows_round_trip(spark):
    rows = [
        (1, "é", 2**63 - 1, ["A", "B"], [1, -(2**63)], 0.1),
        (1, "", 0, ["", ""], [], None),
        (2, "a\nb", -1, ["\n"], [3], 1.5),
        (3, None, 7, ["one\nmore"], [4], 2.5),
        (4, "null", None, [None, "A"], [None], 3.5),
        (5, " padded ", 8, None, [5, 6], 4.5),
        (None, None, None, None, None, None),
    ]
    ddl = "key int, text string, n long, names array<string>, counts array<long>, share double"
    df = create_local_df(spark, rows, ddl)
    assert repartition_packed(df).dtypes == df.dtypes
    assert_same_rows(repartition_packed(df), rows)


def test_packing_preserves_invalid_utf8_bytes(spark):
    # Deliberately invalid UTF-8.
    df = spark.range(1).selectExpr("id AS key", "string(unhex('41FF')) AS x")
    assert repartition_packed(df).select(F.hex("x")).first()[0] == "41FF"


def test_packing_reduces_count_totals_shuffle_bytes(spark, tmp_path, monkeypatch):
    items_sql = "array_sort(transform(sequence(1, {}), i -> hex(256 * i + pmod(hash(id, i), 256))))"
    columns = f"{items_sql.format(6)} AS drug_names", f"{items_sql.format(2)} AS codes"
    synthetic_df = spark.range(3000, numPartitions=1).selectExpr(
        "id isr", "id % 9 day", *columns
    )
    baskets_df = materialize(synthetic_df, "baskets")
    results = []

    def collect_totals():
        results.append(collect_rows(count_totals(baskets_df, min_support=3)))

    packed_bytes = measure_shuffle_write(
        spark, tmp_path / "packed", collect_totals, "Bytes"
    )
    monkeypatch.setattr(
        dealing, "while_packed", lambda df, shuffle_fn, key: shuffle_fn(df)
    )
    assert packed_bytes < 0.85 * measure_shuffle_write(
        spark, tmp_path / "plain", collect_totals, "Bytes"
    )
    assert assert_same_rows(*results)
