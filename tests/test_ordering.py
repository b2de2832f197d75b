"""Tests for row numbers derived from the order of sorted files."""

import pytest

from signalmine.operators.ordering import with_file_order_row_number


@pytest.mark.parametrize("split_bytes", ["2k", "128m"])
def test_row_numbers_follow_write_order_for_any_split_size(
    spark, tmp_path, split_bytes
):
    session = spark.newSession()
    path = f"{tmp_path}/lines"
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    # Later files have longer lines, and Spark reads the largest files first.
    session.range(1, 2001, numPartitions=7).selectExpr(
        "string(id * id * id)"
    ).write.text(path)
    numbered_df = with_file_order_row_number(session.read.text(path), "place", start=1)
    assert dict(numbered_df.collect()) == {str(i**3): i for i in range(1, 2001)}
