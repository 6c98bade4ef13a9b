"""Anomaly detection: rank each series' hours by their deviation from that series' baseline.

Each hour has four features: price move, spread, tick count and price gap to the other venues.
The baseline is estimated per series: each feature's median and robust scale, and the correlations
between features. The score is the Mahalanobis distance from the baseline, so an hour also stands
out when every feature is plausible but their combination is not.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    least,
    lit,
    ln,
    log1p,
    percentile,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.functions.prices import (
    exact_mean,
    is_valid_quote,
    spread_bps,
    twice_midpoint,
)
from tickloom.functions.times import count_whole_intervals
from tickloom.operators.keyed import prepare_for_skew_join
from tickloom.operators.resample import HOURLY_RESAMPLER
from tickloom.plans.cross_venue import ASSET_PAIR_KEY
from tickloom.schemas import SERIES_KEY, SERIES_HOUR_KEY
from tickloom.sources.scratch import materialise

# Features are log-scaled. A minimum scale stops near-constant features from inflating z-scores.
_MIN_SCALE = {"move": 1e-4, "spread": 0.05, "activity": 0.15, "venue_gap": 1e-4}
_STANDARD_NORMAL_IQR = 1.349
# Shrink correlations as if this many uncorrelated hours had also been observed.
_PRIOR_HOURS = 24
# Clip z-scores to this limit when estimating correlations, so anomalies do not bias the baseline.
_TYPICAL_SCORE = 3.0


def rank_anomalous_hours(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the features, z-scores and ``anomaly_score`` of every hour with ticks.

    ``anomaly_rank`` is 1 for a series' most anomalous hour, and ``main_cause`` names the feature
    with the largest absolute z-score. Missing features are treated as having a z-score of 0.
    """
    hourly_df = materialise(
        _with_robust_z_scores(
            _with_venue_gap(materialise(_aggregate_hourly_features(ticks)), markets)
        )
    )
    z_scores = {name: zeroifnull(f"{name}_score") for name in _MIN_SCALE}
    causes = [
        struct(F.abs(score).alias("size"), lit(name).alias("measure"))
        for name, score in z_scores.items()
    ]
    rank_window = Window.partitionBy(*SERIES_KEY).orderBy(
        desc("anomaly_score"), "hour_ts"
    )
    factors_df = _compute_cholesky_factors(hourly_df, list(z_scores.values()))
    return (
        _with_mahalanobis_distance(
            hourly_df.join(factors_df, list(SERIES_KEY)), list(z_scores.values())
        )
        .withColumn("anomaly_rank", row_number().over(rank_window).cast("long"))
        .select(
            *hourly_df.columns,
            "anomaly_score",
            "anomaly_rank",
            when(col("anomaly_score") > 0, greatest(*causes).measure).alias(
                "main_cause"
            ),
        )
    )


def _aggregate_hourly_features(ticks: DataFrame) -> DataFrame:
    trade_price = when(col("last_price") > 0, col("last_price"))
    price = coalesce(
        exact_mean(when(is_valid_quote(), twice_midpoint())) / 2,
        exact_mean(trade_price),
    )
    return (
        HOURLY_RESAMPLER.bucketed(ticks)
        .groupBy(*SERIES_HOUR_KEY)
        .agg(
            count("*").alias("tick_count"),
            ln(price).alias("level"),
            avg(when(is_valid_quote(), spread_bps())).alias("spread_bps"),
        )
    )


def _with_venue_gap(hourly_df: DataFrame, markets: DataFrame) -> DataFrame:
    """Add the log ratio of each price to the other venues' for the same asset pair and hour."""
    enriched_df = hourly_df.join(markets, list(SERIES_KEY), "left")
    pair_hour_window = Window.partitionBy(*ASSET_PAIR_KEY, "hour_ts")
    other_venues_mean = try_divide(
        F.sum("level").over(pair_hour_window) - col("level"),
        count("*").over(pair_hour_window) - 1,
    )
    other_venues_df = (
        enriched_df.dropna(subset=[*ASSET_PAIR_KEY, "level"])
        .groupBy(*ASSET_PAIR_KEY, "hour_ts", "venue")
        .agg(avg("level").alias("level"))
        .select(
            *ASSET_PAIR_KEY, "hour_ts", "venue", other_venues_mean.alias("elsewhere")
        )
    )
    return enriched_df.join(
        prepare_for_skew_join(other_venues_df),
        [*ASSET_PAIR_KEY, "hour_ts", "venue"],
        "left",
    ).withColumn("venue_gap", col("level") - col("elsewhere"))


def _with_robust_z_scores(hourly_df: DataFrame) -> DataFrame:
    """Add each feature's deviation from the series median, in robust standard deviations."""
    series_window = Window.partitionBy(*SERIES_KEY)
    ordered_window = series_window.orderBy("hour_ts")
    elapsed_hours = count_whole_intervals(
        lag("hour_ts").over(ordered_window), "hour_ts"
    )
    features_df = hourly_df.withColumn(
        "log_return", col("level") - lag("level").over(ordered_window)
    ).withColumns(
        {
            # Random-walk volatility scales with sqrt(time), so larger moves are expected over gaps.
            "move": col("log_return") / sqrt(elapsed_hours),
            "spread": log1p("spread_bps"),
            "activity": log1p("tick_count"),
        }
    )
    quartiles = {
        f"{name}_quartiles": percentile(name, [0.25, 0.5, 0.75]).over(series_window)
        for name in _MIN_SCALE
    }

    def compute_z_score(name: str) -> Column:
        q1, median, q3 = (col(f"{name}_quartiles")[index] for index in range(3))
        scale = greatest((q3 - q1) / _STANDARD_NORMAL_IQR, lit(_MIN_SCALE[name]))
        return ((col(name) - median) / scale).alias(f"{name}_score")

    output_columns = ("log_return", "spread_bps", "tick_count", "venue_gap")
    return features_df.withColumns(quartiles).select(
        *SERIES_HOUR_KEY, *output_columns, *map(compute_z_score, _MIN_SCALE)
    )


def _cholesky_entry(row: int, column: int) -> Column:
    return col(f"factor_{row}_{column}")


def _compute_cholesky_factors(
    hourly_df: DataFrame, z_scores: list[Column]
) -> DataFrame:
    """Return the Cholesky factor of each series' z-score correlations, one column per entry."""
    limit = lit(_TYPICAL_SCORE)
    clipped = [least(greatest(score, -limit), limit) for score in z_scores]
    norms = [sqrt(F.sum(score * score) + _PRIOR_HOURS) for score in clipped]
    factors_df = hourly_df.groupBy(*SERIES_KEY).agg(
        *(
            (F.sum(clipped[a] * clipped[b]) / (norms[a] * norms[b])).alias(
                f"factor_{b}_{a}"
            )
            for a, b in combinations(range(len(z_scores)), 2)
        )
    )

    def partial_dot_product(row: int, column: int) -> Column:
        return sum(
            (
                _cholesky_entry(row, k) * _cholesky_entry(column, k)
                for k in range(column)
            ),
            lit(0.0),
        )

    # Decompose the correlation matrix in place, one matrix column at a time.
    for column in range(len(z_scores)):
        pivot = sqrt(1 - partial_dot_product(column, column))
        below_diagonal = {
            f"factor_{row}_{column}": (
                _cholesky_entry(row, column) - partial_dot_product(row, column)
            )
            / pivot
            for row in range(column + 1, len(z_scores))
        }
        factors_df = factors_df.withColumns(
            {f"factor_{column}_{column}": pivot, **below_diagonal}
        )
    return factors_df


def _with_mahalanobis_distance(
    hourly_df: DataFrame, z_scores: list[Column]
) -> DataFrame:
    """Whiten the z-scores by forward substitution and add their L2 norm as ``anomaly_score``."""
    whitened_scores: list[Column] = []
    for row, score in enumerate(z_scores):
        expected = sum(
            (_cholesky_entry(row, k) * x for k, x in enumerate(whitened_scores)),
            lit(0.0),
        )
        hourly_df = hourly_df.withColumn(
            f"surprise_{row}", (score - expected) / _cholesky_entry(row, row)
        )
        whitened_scores.append(col(f"surprise_{row}"))
    return hourly_df.withColumn(
        "anomaly_score", sqrt(sum(x * x for x in whitened_scores))
    )
