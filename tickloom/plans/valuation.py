"""Daily valuation of every asset in a single currency, using spot market cross rates."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, struct

from tickloom.functions.prices import exact_mean
from tickloom.functions.times import utc_date
from tickloom.schemas import SERIES_KEY, SPOT
from tickloom.sources.scratch import materialise

_NODE_KEY = ["price_date", "asset"]


def compute_asset_prices(
    ticks: DataFrame, markets: DataFrame, currency: str
) -> DataFrame:
    """Compute the daily ``price`` and distance in ``hops`` of each asset reachable from ``currency``.

    Runs a breadth-first search over all dates at once, with one join per hop. An asset's price is
    the mean of the prices implied by its edges to the previous level. Each level is materialised
    to truncate the lineage and avoid recomputing earlier hops after an executor is lost.
    """
    edges = materialise(_build_conversion_edges(ticks, markets))
    roots = edges.select("price_date").distinct()
    roots = roots.withColumns(
        {"asset": lit(currency), "hops": lit(0).cast("long"), "price": lit(1.0)}
    )
    levels = [materialise(roots)]
    while not levels[-1].isEmpty():
        # Edges are bidirectional, so any visited neighbour is in one of the last two levels.
        recently_visited = reduce(DataFrame.unionByName, levels[-2:])
        next_level = (
            edges.join(levels[-1], _NODE_KEY)
            .groupBy("price_date", col("neighbour").alias("asset"))
            .agg(
                (F.max("hops") + 1).alias("hops"),
                avg(col("price") * col("factor")).alias("price"),
            )
            .join(recently_visited, _NODE_KEY, "left_anti")
        )
        levels.append(materialise(next_level))
    return reduce(DataFrame.unionByName, levels)


def _build_conversion_edges(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Build edges in both directions per priced market and date: ``neighbour = factor * asset``."""

    def build_edge(asset: str, neighbour: str, factor: Column) -> Column:
        return struct(
            col(asset).alias("asset"),
            col(neighbour).alias("neighbour"),
            factor.alias("factor"),
        )

    rate = col("rate")
    bidirectional_edges = array(
        build_edge("quote_asset", "base_asset", rate),
        build_edge("base_asset", "quote_asset", 1 / rate),
    )
    return (
        ticks.filter(
            (col("venue") == SPOT) & (col("last_price") > 0) & col("ts").isNotNull()
        )
        .groupBy(*SERIES_KEY, utc_date("ts").alias("price_date"))
        .agg(exact_mean("last_price").alias("rate"))
        .join(markets.filter(col("base_asset") != col("quote_asset")), list(SERIES_KEY))
        .select("price_date", inline(bidirectional_edges))
    )
