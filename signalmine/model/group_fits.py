"""Fit a single-component prior per group for high-cardinality keys such as reactions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from signalmine.functions.marginal import log_truncated_nb_pmf
from signalmine.model import newton
from signalmine.model.fitting import MAX_ITERATIONS, summarize_points
from signalmine.model.likelihood import total_loglik
from signalmine.operators.skew import skew_lookup_join, repartition_across_tasks
from signalmine.scratch import materialize

PARAMETER_RANGE = (1e-6, 1000.0)

# Finer than the 3% spread of the narrowest gamma distribution allowed by PARAMETER_RANGE.
_RATIO_STEP = 0.02
_START_SHAPES = (0.3, 10.0)
_TOLERANCE = 1e-5
_GROUPS_PER_BATCH = 256


def fit_prior_per_group(
    points: DataFrame, key: str, n_min: int, min_rows: int = 10
) -> DataFrame:
    """Return (key, n_rows, alpha, beta, loglik) per group with total weight at least ``min_rows``.

    Each group is fitted on its grid summary, which bounds its size in a task even for a hot key.
    ``loglik`` is then computed exactly over all of the group's points.
    """
    bounds = np.log(PARAMETER_RANGE)

    def fit_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        n, e, w = (field.to_numpy() for field in batch["cells"].flatten().flatten())
        group_ids = np.repeat(np.arange(len(batch)), batch["cells"].value_lengths())

        def compute_curvature(
            active_groups: np.ndarray, thetas: np.ndarray
        ) -> newton.Curvature:
            is_active = np.isin(group_ids, active_groups)
            group_index = np.searchsorted(active_groups, group_ids[is_active])
            terms = newton.component_terms(
                n[is_active], e[is_active], *np.exp(thetas[group_index].T), n_min
            )
            sums = np.transpose(
                [np.bincount(group_index, term * w[is_active]) for term in terms]
            )
            return sums[:, 0], sums[:, 1:3], sums[:, [[3, 4], [4, 5]]]

        mean_log_ratio = np.bincount(group_ids, w * np.log(n / e)) / np.bincount(
            group_ids, w
        )
        best_thetas = np.zeros((len(batch), 2))
        best_logliks = np.full(len(batch), -np.inf)
        for shape in _START_SHAPES:
            initial_thetas = np.clip(
                np.log(shape) - np.outer(mean_log_ratio, [0, 1]), *bounds
            )
            fitted_thetas, logliks, _ = newton.climb(
                compute_curvature, initial_thetas, bounds, _TOLERANCE, MAX_ITERATIONS
            )
            improved = logliks > best_logliks
            best_thetas[improved], best_logliks[improved] = (
                fitted_thetas[improved],
                logliks[improved],
            )
        alpha, beta = np.exp(best_thetas.T).clip(*PARAMETER_RANGE)
        return pa.record_batch(
            {key: batch[key], "n_rows": batch["n_rows"], "alpha": alpha, "beta": beta}
        )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(all="ignore"):
            for batch in batches:
                for offset in range(0, len(batch), _GROUPS_PER_BATCH):
                    yield fit_batch(batch.slice(offset, _GROUPS_PER_BATCH))

    groups = (
        repartition_across_tasks(summarize_points(points, key, _RATIO_STEP), key)
        .groupBy(key)
        .agg(
            F.sum("w").cast("long").alias("n_rows"),
            sort_array(collect_list(struct("n", "e", "w"))).alias("cells"),
        )
        .filter(col("n_rows") >= min_rows)
    )
    schema = f"{key} {points.schema[key].dataType.simpleString()}, n_rows long"
    priors = groups.mapInArrow(fit_batches, f"{schema}, alpha double, beta double")
    return (
        skew_lookup_join(
            points, materialize(priors, "group-priors"), [key], load=col("n_rows")
        )
        .withColumn("loglik", log_truncated_nb_pmf("n", "e", "alpha", "beta", n_min))
        .groupBy(key, "n_rows", "alpha", "beta")
        .agg(total_loglik().alias("loglik"))
    )
