"""Cluster traders by trading behaviour for peer group comparison."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    ln,
    sqrt,
    stddev_pop,
)

from tapewatch.sources.scratch import materialize

_FEATURE_COLUMNS = ("log_trades", "mean_log_quantity", "large_share")
_STANDARDISED_COLUMNS = [f"{feature}_z" for feature in _FEATURE_COLUMNS]

# A feature with a standard deviation below this is constant up to floating-point noise.
_MIN_STDDEV = 1e-12

_MAX_ITERATIONS = 1000


def trader_peer_groups(
    trades: DataFrame,
    n_clusters: int = 4,
    min_trades: int = 10,
    large_quantity: int = 5_000,
    n_init: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Cluster traders by trade frequency and size, and compute each trader's distance to their centroid.

    Runs k-means on the standardised features with `n_init` different seeds and keeps the lowest-cost model.
    """
    features = materialize(
        trades.groupBy("trader_id")
        .agg(
            count("*").alias("trades"),
            avg(ln("quantity")).alias("mean_log_quantity"),
            avg((col("quantity") >= large_quantity).cast("int")).alias("large_share"),
        )
        .where(col("trades") >= min_trades)
        .withColumn("log_trades", ln("trades"))
    )
    clustered = _cluster(
        _standardise_features(features), n_clusters, range(seed, seed + n_init)
    )
    centroids = clustered.groupBy("peer_group").agg(
        *[avg(name).alias(f"{name}_centre") for name in _STANDARDISED_COLUMNS]
    )
    distance = sqrt(
        expr(
            " + ".join(
                f"pow({name} - {name}_centre, 2)" for name in _STANDARDISED_COLUMNS
            )
        )
    )
    # Broadcast the centroids, which have only one row per cluster.
    with_centroids = clustered.join(broadcast(centroids), "peer_group")
    return with_centroids.select(
        "trader_id", *_FEATURE_COLUMNS, "peer_group", distance.alias("peer_distance")
    )


def _standardise_features(features: DataFrame) -> DataFrame:
    moments = features.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in _FEATURE_COLUMNS]
    ).first()
    return features.withColumns(
        {
            name: (
                (col(feature) - mean) / stddev
                if (stddev or 0) > _MIN_STDDEV
                else lit(0.0)
            )
            for name, feature, (mean, stddev) in zip(
                _STANDARDISED_COLUMNS, _FEATURE_COLUMNS, moments
            )
        }
    )


def _cluster(traders: DataFrame, n_clusters: int, seeds: range) -> DataFrame:
    if traders.isEmpty():
        return traders.withColumn("peer_group", lit(0))
    assembled = VectorAssembler(
        inputCols=_STANDARDISED_COLUMNS, outputCol="features"
    ).transform(traders)
    # MLlib's block solver fails when there are fewer distinct feature vectors than clusters.
    estimator = KMeans(
        k=n_clusters, predictionCol="peer_group", maxIter=_MAX_ITERATIONS, solver="row"
    )
    models = [estimator.setSeed(seed).fit(assembled) for seed in seeds]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the peer groups did not settle in {_MAX_ITERATIONS} iterations"
        )
    return best_model.transform(assembled)
