"""Dictionary encoding of drug and reaction names, which dominate a screen's shuffle size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    conv,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    substr,
)

from signalmine.operators.counts import get_item_columns
from signalmine.scratch import materialize

# Number of most frequent names that get a three-digit base-36 code. Only these are broadcast.
COMMON_NAMES = 32_768
# All other names are kept verbatim after this prefix, which sorts before all digits.
_VERBATIM_PREFIX = "!"


class NameEncoding:
    """A reversible encoding that gives the most frequent drug and reaction names short codes.

    More frequent names sort later. Combinations are partitioned by their first drug, which is
    therefore their rarest, so a drug that appears in most reports does not cause skew.
    """

    def __init__(self, drugs: DataFrame, reactions: DataFrame) -> None:
        names = (
            drugs.select("name").union(reactions.select("code")).toDF("_full").dropna()
        )
        common = (
            names.groupBy("_full")
            .count()
            .orderBy(desc("count"), "_full")
            .limit(COMMON_NAMES)
        )
        code_id = (36**3 - 1 - monotonically_increasing_id()).cast("string")
        encoded = conv(code_id, 10, 36).alias("_short")
        self._common = broadcast(
            materialize(common.select("_full", encoded), "abbreviations")
        )

    def shorten(
        self, drugs: DataFrame, reactions: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Encode the names in both tables, preserving nulls."""
        return self._shortened(drugs, "name"), self._shortened(reactions, "code")

    def spell_out(self, totals: DataFrame) -> DataFrame:
        """Decode the names in totals or signals and sort each row's drugs in ascending order."""
        result, (*drugs, reaction) = totals, get_item_columns(totals)
        for column in (*drugs, reaction):
            decoded = coalesce("_full", substr(column, lit(len(_VERBATIM_PREFIX) + 1)))
            joined = result.join(self._common, col(column) == col("_short"), "left")
            result = joined.withColumn(column, decoded).select(*totals.columns)
        sorted_drugs = sort_array(array(*drugs))
        return result.withColumns(
            {drug: sorted_drugs[i] for i, drug in enumerate(drugs)}
        )

    def _shortened(self, rows: DataFrame, column: str) -> DataFrame:
        encoded = coalesce("_short", concat(lit(_VERBATIM_PREFIX), column))
        joined = rows.join(self._common, col(column) == col("_full"), "left")
        return joined.withColumn(column, encoded).select(*rows.columns)
