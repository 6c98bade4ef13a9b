"""Clustering series by quote coverage, quote density and spread."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
    var_pop,
    when,
)

from tickloom.functions.prices import is_valid_quote, spread_bps
from tickloom.functions.times import count_whole_intervals
from tickloom.operators.resample import HOURLY_RESAMPLER
from tickloom.schemas import SERIES_KEY, SERIES_HOUR_KEY
from tickloom.sources.scratch import materialise

_FEATURE_COLUMNS = ("coverage_score", "density_score", "spread_score")


def compute_liquidity_metrics(ticks: DataFrame) -> DataFrame:
    """Return each series' share of hours with quotes, quotes per quoted hour, and mean spread."""
    hour_count = count("*")
    quote_count = F.sum("quotes")
    return (
        HOURLY_RESAMPLER.bucketed(ticks.filter(is_valid_quote()))
        .groupBy(*SERIES_HOUR_KEY)
        .agg(count("*").alias("quotes"), F.sum(spread_bps()).alias("spreads"))
        .groupBy(*SERIES_KEY)
        .agg(
            (
                hour_count
                / (count_whole_intervals(F.min("hour_ts"), F.max("hour_ts")) + 1)
            ).alias("coverage"),
            (quote_count / hour_count).alias("quotes_per_hour"),
            (F.sum("spreads") / quote_count).alias("spread_bps"),
        )
    )


def cluster_by_liquidity(
    ticks: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return ``compute_liquidity_metrics`` with a zero-based k-means ``cluster_id``.

    There are fewer than ``num_clusters`` clusters only if there are too few distinct points.
    """
    metrics_df = materialise(compute_liquidity_metrics(ticks))
    features_df = _standardise_features(metrics_df)
    if features_df is None:
        return metrics_df.withColumn("cluster_id", lit(0))
    vectors_df = VectorAssembler(
        inputCols=list(_FEATURE_COLUMNS), outputCol="features"
    ).transform(features_df)
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
    )
    clustered_df = materialise(
        kmeans.fit(vectors_df).transform(vectors_df).drop("features")
    )
    return _fill_empty_clusters(clustered_df, num_clusters).select(
        *metrics_df.columns, "cluster_id"
    )


def _standardise_features(metrics_df: DataFrame) -> DataFrame | None:
    """Add the z-scores used for clustering, or return None if every feature is constant."""
    features = (col("coverage"), ln("quotes_per_hour"), log1p("spread_bps"))
    moment_exprs = [
        struct(avg(feature), when(F.min(feature) < F.max(feature), stddev_pop(feature)))
        for feature in features
    ]
    moments = metrics_df.select(moment_exprs).first()
    if not any(stddev for _, stddev in moments):
        return None
    return metrics_df.withColumns(
        {
            name: (feature - mean) / stddev if stddev else lit(0.0)
            for name, feature, (mean, stddev) in zip(
                _FEATURE_COLUMNS, features, moments, strict=True
            )
        }
    )


def _fill_empty_clusters(clustered_df: DataFrame, num_clusters: int) -> DataFrame:
    """Fill each empty cluster with an extreme point from the cluster with the highest inertia."""
    point = struct(*_FEATURE_COLUMNS)
    inertia = count("*") * sum(var_pop(name) for name in _FEATURE_COLUMNS)
    while True:
        cluster_stats = (
            clustered_df.groupBy("cluster_id")
            .agg(
                inertia.alias("scatter"),
                F.min(point).alias("low"),
                F.max(point).alias("high"),
            )
            .collect()
        )
        unused_ids = set(range(num_clusters)) - {
            cluster.cluster_id for cluster in cluster_stats
        }
        splittable_clusters = [
            cluster for cluster in cluster_stats if cluster.low != cluster.high
        ]
        if not unused_ids or not splittable_clusters:
            return clustered_df
        extreme_point = max(
            splittable_clusters, key=lambda cluster: cluster.scatter
        ).high
        should_reassign = array(*_FEATURE_COLUMNS) == lit(list(extreme_point))
        clustered_df = clustered_df.withColumn(
            "cluster_id",
            when(should_reassign, min(unused_ids)).otherwise(col("cluster_id")),
        )
