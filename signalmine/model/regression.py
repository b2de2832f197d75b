"""Ridge logistic regression of a reaction on all drugs jointly.

Two-way tables are confounded by co-medication: a drug taken alongside a harmful one also appears
harmful. Regression estimates each drug's effect while controlling for the others.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from signalmine.operators.counts import reaction_counts
from signalmine.operators.ordering import with_row_number
from signalmine.operators.skew import skew_lookup_join
from signalmine.scratch import new_scratch_path
from signalmine.session import create_local_df, run_concurrently

# Caps the intercept, which is infinite for a reaction that appears in every report.
_SATURATED_LOG_ODDS = 50.0
_COEFFICIENTS_SCHEMA = "target int, index bigint, coefficient double, intercept double"


def estimate_adjusted_effects(
    baskets: DataFrame, n_targets: int = 5, min_reports: int = 10, penalty: float = 1.0
) -> DataFrame:
    """Return (reac, drug, n_drug, n_both, coefficient, intercept) for the most frequent reactions.

    ``baskets`` must be materialized and unstratified. Each drug in at least ``min_reports`` reports
    becomes a binary feature. The summed loss has an L2 penalty of ``penalty / 2`` times the sum of
    squared coefficients.
    """
    spark = baskets.sparkSession
    top_reactions = (
        reaction_counts(baskets).orderBy(desc("n_reports"), "reac").take(n_targets)
    )
    targets = [row.reac for row in top_reactions]
    has_target = [array_contains("codes", lit(reac)) for reac in targets]
    drug_counts = (
        baskets.withColumn("drug", explode("drug_names"))
        .groupBy("drug")
        .agg(
            count("*").alias("n_drug"),
            array(*map(count_if, has_target)).cast("array<long>").alias("n_both"),
        )
    )
    features = with_row_number(
        drug_counts.filter(col("n_drug") >= min_reports), ["drug"], "index"
    )

    fits = []
    if targets and (n_features := features.count()):
        examples = _build_training_examples(
            baskets, array(*has_target), features, n_features
        )
        # Spark minimises the mean loss, so the penalty is scaled down to match.
        strength = penalty / baskets.count()
        jobs = (
            partial(_fit_target_model, examples, target, strength)
            for target in range(len(targets))
        )
        fits = run_concurrently(spark, *jobs)

    coefficients = reduce(
        DataFrame.union, fits, create_local_df(spark, [], _COEFFICIENTS_SCHEMA)
    )
    reac = get(lit(targets).cast("array<string>"), "target").alias("reac")
    n_both = get("n_both", "target").alias("n_both")
    return features.join(coefficients, "index").select(
        reac, "drug", "n_drug", n_both, "coefficient", "intercept"
    )


def _build_training_examples(
    baskets: DataFrame, labels: Column, features: DataFrame, n_features: int
) -> DataFrame:
    """Materialize (labels, features), encoding each report's drugs as a sparse multi-hot vector."""
    report_drugs = baskets.select("isr", explode("drug_names").alias("drug"))
    indexed_df = skew_lookup_join(
        report_drugs, features.drop("n_both"), ["drug"], load=col("n_drug")
    )
    indices_df = indexed_df.groupBy("isr").agg(
        sort_array(collect_list("index")).alias("indices")
    )
    indices = coalesce("indices", array())
    sparse_type = lit(0)
    values = array_repeat(lit(1), size(indices))
    vector = struct(sparse_type, lit(n_features), indices, values)
    examples = baskets.join(indices_df, "isr", "left").select(
        labels.cast("array<double>").alias("labels"),
        vector.cast(VectorUDT.sqlType()).alias("features"),
    )
    # Spark SQL cannot build a vector, so write its struct to Parquet and read it back as VectorUDT.
    folder = new_scratch_path(baskets.sparkSession, "examples")
    examples.write.parquet(folder)
    schema = StructType([examples.schema["labels"]]).add("features", VectorUDT())
    return baskets.sparkSession.read.schema(schema).parquet(folder)


def _fit_target_model(examples: DataFrame, target: int, strength: float) -> DataFrame:
    estimator = LogisticRegression(
        family="binomial",
        regParam=strength,
        standardization=False,
        maxIter=500,
        tol=1e-4,
    )
    model = estimator.fit(
        examples.select("features", col("labels")[target].alias("label"))
    )
    weights = model.coefficients.toArray()
    intercept = float(
        np.clip(model.intercept, -_SATURATED_LOG_ODDS, _SATURATED_LOG_ODDS)
    )
    table = pa.table({"index": np.arange(len(weights)), "coefficient": weights})
    return examples.sparkSession.createDataFrame(table).select(
        lit(target), "*", lit(intercept)
    )
