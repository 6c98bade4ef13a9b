"""Model-based imputation of missing hourly spot prices.

The model corrects a linear interpolation across each gap. Its features are the interpolation
residuals of related markets on other venues over the same hours (``*_bend``), and the series' own
quotes at the gap boundaries (``*_edges``). Related markets are first averaged into one index per
asset or asset pair, which avoids a pairwise join between markets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    ln,
    pmod,
    struct,
    when,
    zeroifnull,
)

from tickloom.functions.times import bucket_start
from tickloom.models.linear import PriceCorrection, downweight_outliers
from tickloom.models.quoted_hours import aggregate_hourly_quotes
from tickloom.operators.fill import Point, interpolate_at
from tickloom.operators.resample import explode_range
from tickloom.schemas import SERIES_KEY, SERIES_HOUR_KEY, SPOT
from tickloom.sources.scratch import materialise

# Use the closest reference tier with data: the same asset pair, then markets in the base and quote
# assets, then all markets with the same quote asset. The series' own boundary quotes matter less
# when the reference is closer, so each tier has its own weight for them.
PRIOR_MODEL = PriceCorrection(
    {
        "pair_bend": 1.0,
        "pair_edges": 0.0,
        "assets_bend": 0.5,
        "assets_edges": 0.5,
        "market_bend": 0.0,
        "market_edges": 1.0,
    }
)
_LEVEL_COLUMNS = ("pair_level", "base_level", "quote_level", "market_level")


def train(ticks: DataFrame, markets: DataFrame, model_path: str) -> None:
    """Fit a model on leave-one-out features for the quoted spot hours and save it."""
    observed_df = materialise(aggregate_hourly_quotes(ticks))
    _fit_and_save(
        _build_features(
            observed_df, observed_df.select(*SERIES_KEY, "hour").limit(0), markets
        ),
        model_path,
    )


def fill_gaps(ticks: DataFrame, markets: DataFrame, model_path: str) -> DataFrame:
    """Use the saved model to impute every missing spot hour between two quoted hours."""
    observed_df = materialise(aggregate_hourly_quotes(ticks))
    next_quoted_hour = lead("hour").over(
        Window.partitionBy(*SERIES_KEY).orderBy("hour")
    )
    intervals_df = observed_df.filter(col("venue") == SPOT).select(
        *SERIES_KEY, col("hour").alias("start"), next_quoted_hour.alias("end")
    )
    missing_df = explode_range(
        intervals_df, col("start") + 1, col("end") - 1, "hour", SERIES_KEY
    )
    return _predict_missing_prices(
        _build_features(observed_df, missing_df.drop("start", "end"), markets),
        model_path,
    )


def backtest(
    ticks: DataFrame, markets: DataFrame, held_out_hours: Sequence[int], model_path: str
) -> DataFrame:
    """Hold out the given UTC hours of each day's spot data, train on the rest, and predict them."""
    hourly_df = materialise(aggregate_hourly_quotes(ticks))
    is_held_out = (col("venue") == SPOT) & pmod("hour", lit(24)).isin(*held_out_hours)
    held_out_df = hourly_df.filter(is_held_out).select(
        *SERIES_KEY, "hour", col("price").alias("actual_price")
    )
    features_df = materialise(
        _build_features(hourly_df.filter(~is_held_out), held_out_df, markets)
    )
    _fit_and_save(features_df, model_path)
    return _predict_missing_prices(features_df, model_path, "actual_price")


def _fit_and_save(features_df: DataFrame, model_path: str) -> None:
    training_df = features_df.filter(col("price").isNotNull())
    PRIOR_MODEL.fit(training_df, "price", "linear_price").save(
        features_df.sparkSession, model_path
    )


def _predict_missing_prices(
    features_df: DataFrame, model_path: str, *passthrough_columns: str
) -> DataFrame:
    model = PriceCorrection.load(features_df.sparkSession, model_path)
    return features_df.filter(col("price").isNull()).select(
        *SERIES_HOUR_KEY,
        *passthrough_columns,
        "linear_price",
        model.apply("linear_price").alias("estimated_price"),
    )


def _build_features(
    observed_df: DataFrame, target_df: DataFrame, markets: DataFrame
) -> DataFrame:
    """Compute ``linear_price`` and the model features for spot hours between observed hours.

    Observed hours also get features, computed without their own quotes. Rows from ``target_df``
    have a null ``price``.
    """
    reference_df = observed_df.filter(col("venue") != SPOT)
    spot_df = observed_df.filter(col("venue") == SPOT).unionByName(
        target_df, allowMissingColumns=True
    )
    df = _with_index_levels(
        spot_df.join(markets, list(SERIES_KEY), "left"), reference_df, markets
    )
    df = _filter_between_known_hours(df)
    hour = col("hour")
    before = col("before")
    after = col("after")

    def interpolate(name: str) -> Column:
        return interpolate_at(
            hour, Point(before.hour, before[name]), Point(after.hour, after[name])
        )

    pair, base, quote, market = (
        col(level) - interpolate(level) for level in _LEVEL_COLUMNS
    )
    residuals = {
        "pair": pair,
        "assets": base - zeroifnull(quote),
        "market": zeroifnull(market),
    }
    boundary_estimate = interpolate_at(
        hour + 0.5,
        Point(before.close_at, before.close),
        Point(after.open_at, after.open),
    )
    boundary_feature = downweight_outliers(ln(boundary_estimate / interpolate("price")))

    closest_tier = coalesce(*(when(isnotnull(tier), tier) for tier in residuals))
    features = [
        when(closest_tier == tier, col(source_column)).alias(f"{tier}_{suffix}")
        for tier in residuals
        for suffix, source_column in (("bend", tier), ("edges", "edges"))
    ]
    return df.withColumns({**residuals, "edges": boundary_feature}).select(
        *target_df.columns,
        bucket_start(hour).alias("hour_ts"),
        "price",
        interpolate("price").alias("linear_price"),
        *features,
    )


def _filter_between_known_hours(df: DataFrame) -> DataFrame:
    """Keep rows between observed hours, adding the nearest ones as ``before`` and ``after``."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    observation = struct(
        "hour", "price", "open", "open_at", "close", "close_at", *_LEVEL_COLUMNS
    )
    neighbours = {
        "before": expr("lag(known) IGNORE NULLS").over(series_window),
        "after": expr("lead(known) IGNORE NULLS").over(series_window),
    }
    return (
        df.withColumn("known", when(isnotnull("price"), observation))
        .withColumns(neighbours)
        .dropna(subset=list(neighbours))
    )


def _with_index_levels(
    df: DataFrame, reference_df: DataFrame, markets: DataFrame
) -> DataFrame:
    """Add the hourly log price levels of the four reference indices related to each row."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    returns_df = materialise(
        reference_df.select(
            *SERIES_KEY,
            "hour",
            ln(col("price") / lag("price").over(series_window)).alias("move"),
            # Downweight returns over long gaps, which are poor estimates of the last hour's return.
            (1 / (col("hour") - lag("hour").over(series_window))).alias("weight"),
        ).join(markets, list(SERIES_KEY))
    )

    def build_index(name: str, *asset_columns: str) -> DataFrame:
        mean_return = F.sum(col("move") * col("weight")) / F.sum("weight")
        level = F.sum("move").over(Window.partitionBy(*asset_columns).orderBy("hour"))
        return (
            returns_df.groupBy(*asset_columns, "hour")
            .agg(zeroifnull(mean_return).alias("move"))
            .select(*asset_columns, "hour", level.alias(name))
        )

    for index_df in (
        build_index("pair_level", "base_asset", "quote_asset"),
        build_index("base_level", "base_asset"),
        build_index("quote_level", "base_asset").withColumnRenamed(
            "base_asset", "quote_asset"
        ),
        build_index("market_level", "quote_asset"),
    ):
        df = df.join(index_df, index_df.columns[:-1], "left")
    return df
