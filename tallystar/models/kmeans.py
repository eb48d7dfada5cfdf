"""Deterministic k-means clustering over numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.models.features import assemble_features
from tallystar.models.settings import SEED
from tallystar.session import run_concurrently

MIN_TASKS = 8
POINTS_PER_TASK = 1_000_000

# A run converges when no centroid moves further than this. Assumes features of roughly unit scale.
TOLERANCE = 0.01


def assign_clusters(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[Column],
    k: int,
    output_col: str,
    starts: int = 1,
    max_passes: int = 50,
) -> DataFrame:
    """Add a cluster ID, from 0 to ``k - 1``, as ``output_col``. ``df`` is read repeatedly and should be materialized.

    K-means can converge to a poor local optimum, so ``starts`` initializations run concurrently and the lowest-cost
    model is used. Initialization depends on partitioning and row order, so rows are repartitioned and sorted by
    their unique ``key``. This makes the result independent of file layout and executor count.
    """
    row_count = df.count()
    if row_count == 0:
        return df.withColumn(output_col, F.lit(0))
    features = assemble_features(feature_cols)
    train_df = (
        df.repartition(MIN_TASKS + row_count // POINTS_PER_TASK, key)
        .sortWithinPartitions(key)
        .select(features)
    )
    # The default block solver fails when there are fewer distinct points than centroids.
    options = {
        "k": k,
        "predictionCol": output_col,
        "maxIter": max_passes,
        "tol": TOLERANCE,
        "solver": "row",
    }
    estimators = [
        KMeans(seed=SEED + seed_offset, **options) for seed_offset in range(starts)
    ]
    models = run_concurrently(
        df.sparkSession, lambda estimator: estimator.fit(train_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(df.select("*", features)).drop("features")
