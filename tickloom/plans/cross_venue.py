"""Cross-venue comparisons of spot and perp markets for the same asset pair.

Listings are paired only where the perp market has data, so the cost for an asset pair with many
listings stays proportional to the rows it adds to the result.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, struct, when

from tickloom.functions.prices import exact_mean, is_valid_quote, twice_midpoint
from tickloom.operators.asof import asof_join
from tickloom.operators.keyed import prepare_for_skew_join, filter_by_keys
from tickloom.operators.resample import HOURLY_RESAMPLER
from tickloom.plans.hourly import compute_positive_hourly_means
from tickloom.schemas import PERP, SERIES_KEY, SERIES_HOUR_KEY, SPOT
from tickloom.sources.scratch import materialise

ASSET_PAIR_KEY = ["base_asset", "quote_asset"]


def compute_hourly_basis(ticks_df: DataFrame, markets_df: DataFrame) -> DataFrame:
    """Compute mean mid prices and the perp/spot ratio per market pair and hour with both quoted."""
    mids_df = (
        HOURLY_RESAMPLER.bucketed(ticks_df.filter(is_valid_quote()))
        .groupBy(*SERIES_HOUR_KEY)
        .agg((exact_mean(twice_midpoint()) / 2).alias("mid"))
        .join(markets_df, list(SERIES_KEY))
    )
    spot_df, perp_df = (
        _select_venue_prefixed(mids_df, venue, "mid") for venue in (SPOT, PERP)
    )
    return spot_df.join(perp_df, [*ASSET_PAIR_KEY, "hour_ts"]).select(
        "spot_symbol",
        "perp_symbol",
        "hour_ts",
        "spot_mid",
        "perp_mid",
        (col("perp_mid") / col("spot_mid")).alias("price_ratio"),
    )


def join_quotes_asof(
    ticks_df: DataFrame,
    markets_df: DataFrame,
    max_age: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """As-of join each perp quote to the latest spot quote within ``max_age``.

    ``crossed`` is true when either venue's bid exceeds the other's ask.
    """
    quotes_df = ticks_df.filter(is_valid_quote() & col("ts").isNotNull()).select(
        *SERIES_KEY,
        "ts",
        "poll_id",
        col("ask_price").alias("ask"),
        col("bid_price").alias("bid"),
    )
    perp_df = _select_venue_prefixed(quotes_df, PERP, "ts", "ask", "bid")
    spot_df = _select_venue_prefixed(quotes_df, SPOT, "ts", "poll_id", "ask", "bid")
    pairs_df = materialise(
        filter_by_keys(
            _select_venue_prefixed(markets_df, PERP), perp_df.select("perp_symbol")
        )
        .join(_select_venue_prefixed(markets_df, SPOT), ASSET_PAIR_KEY)
        .select("spot_symbol", "perp_symbol")
    )
    matched_df = asof_join(
        perp_df.join(pairs_df, "perp_symbol"),
        spot_df.join(pairs_df, "spot_symbol", "left_semi"),
        ["spot_symbol"],
        "perp_ts",
        "spot_ts",
        max_age,
    )
    is_crossed = (col("perp_bid") > col("spot_ask")) | (
        col("spot_bid") > col("perp_ask")
    )
    return matched_df.select(
        "spot_symbol",
        "perp_symbol",
        "poll_id",
        *(f"{venue}_{name}" for venue in (PERP, SPOT) for name in ("ts", "ask", "bid")),
        is_crossed.alias("crossed"),
    )


def fill_spot_gaps_from_perp(ticks_df: DataFrame, markets_df: DataFrame) -> DataFrame:
    """Impute missing hourly spot prices from the perp return since both venues last had a price."""
    prices_df = materialise(
        compute_positive_hourly_means(ticks_df).withColumnRenamed("last_price", "price")
    )
    min_perp_symbol = F.min("perp_symbol").alias("perp_symbol")
    reference_perps_df = (
        _select_venue_prefixed(markets_df, PERP)
        .groupBy(*ASSET_PAIR_KEY)
        .agg(min_perp_symbol)
    )
    spot_df = _select_venue_prefixed(prices_df, SPOT, "price")
    pairs_df = (
        filter_by_keys(
            _select_venue_prefixed(markets_df, SPOT), spot_df.select("spot_symbol")
        )
        .join(prepare_for_skew_join(reference_perps_df), ASSET_PAIR_KEY)
        .select("spot_symbol", "perp_symbol")
    )
    perp_df = _select_venue_prefixed(prices_df, PERP, "price").join(
        pairs_df, "perp_symbol"
    )

    spot_price = col("spot_price")
    perp_price = col("perp_price")
    anchor = col("anchor")
    series_window = Window.partitionBy("spot_symbol").orderBy("hour_ts")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    anchor_candidate = when(
        spot_price.isNotNull() & perp_price.isNotNull(),
        struct("hour_ts", spot_price, perp_price),
    )
    return (
        spot_df.join(perp_df, ["spot_symbol", "hour_ts"], "full")
        .withColumns(
            {
                "anchor": last(anchor_candidate, ignorenulls=True).over(series_window),
                "spot_end": F.max(when(spot_price.isNotNull(), col("hour_ts"))).over(
                    unbounded_window
                ),
            }
        )
        .filter(
            spot_price.isNull()
            & anchor.isNotNull()
            & (col("hour_ts") < col("spot_end"))
        )
        .select(
            "spot_symbol",
            "hour_ts",
            "perp_symbol",
            anchor.hour_ts.alias("anchor_ts"),
            (anchor.spot_price * perp_price / anchor.perp_price).alias("last_price"),
        )
    )


def _select_venue_prefixed(df: DataFrame, venue: str, *columns: str) -> DataFrame:
    """Filter to one venue and prefix ``symbol`` and ``columns`` with the venue name."""
    rename_map = {name: f"{venue}_{name}" for name in ("symbol", *columns)}
    return df.filter(col("venue") == venue).drop("venue").withColumnsRenamed(rename_map)
