"""Incremental rebuilds of the standard series, limited to the pages that new ticks can affect.

Gap filling never crosses a page boundary, so a page depends only on its own hourly summaries and
its series' *extent*: the first and last tick timestamps. An extent row also records what the latest
change invalidated: specific pages, or all of them if the first hour moved (``renumbered``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    sequence,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType

from tickloom.functions.times import (
    bucket_number,
    bucket_start,
    floor_div,
    count_whole_intervals,
)
from tickloom.operators.resample import Resampler
from tickloom.plans.hourly import PAGE_HOURS, standard_fill
from tickloom.schemas import (
    HOURLY_SCHEMA,
    HOURLY_SUMMARIES_SCHEMA,
    LONG,
    SERIES_KEY,
    TIMESTAMP,
    WATCHLIST_SCHEMA,
    build_schema,
)

EXTENTS_SCHEMA = build_schema(
    WATCHLIST_SCHEMA,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    renumbered=BooleanType(),
    stale_pages=ArrayType(LONG),
)
_PAGE_RESAMPLER = Resampler(key=(*SERIES_KEY, "page"))


def update_extents(extents: DataFrame, new_summaries: DataFrame) -> DataFrame:
    """Return the extents of all series after merging in ``new_summaries``."""
    updates = new_summaries.groupBy(*SERIES_KEY).agg(
        *_bounds(), _collect_changed_hours()
    )
    bounds = {"first": least("first", "first_ts"), "last": greatest("last", "last_ts")}
    return _with_stale_pages(
        extents.join(updates, list(SERIES_KEY), "full").withColumns(bounds)
    )


def recompute_extents(
    extents: DataFrame, summaries: DataFrame, changed_hours: DataFrame
) -> DataFrame:
    """Recompute all extents from the full ``summaries``, invalidating pages for ``changed_hours``."""
    bounds = summaries.groupBy(*SERIES_KEY).agg(*_bounds())
    changes_by_series = changed_hours.groupBy(*SERIES_KEY).agg(_collect_changed_hours())
    joined = extents.join(bounds, list(SERIES_KEY), "full").join(
        changes_by_series, list(SERIES_KEY), "left"
    )
    return _with_stale_pages(joined)


def stale_pages(extents: DataFrame) -> DataFrame:
    """Return each stale ``page`` with its bounds; an empty page has ``last_hour < first_hour``."""
    all_pages = sequence(
        lit(0), _page_number(_last_hour_number("first_ts", "last_ts"), "first_ts")
    )
    pages = when(col("renumbered"), all_pages).otherwise(col("stale_pages"))
    first_hour = bucket_number("first_ts") + col("page") * PAGE_HOURS
    last_hour = least(
        first_hour + PAGE_HOURS - 1, _last_hour_number("first_ts", "last_ts")
    )
    return (
        extents.filter(col("stale_pages").isNotNull())
        .withColumn("page", explode_outer(pages))
        .withColumns(
            {
                "first_hour": bucket_start(first_hour),
                "last_hour": bucket_start(last_hour),
            }
        )
    )


def filter_to_stale_pages(df: DataFrame, extents: DataFrame) -> DataFrame:
    """Filter to rows in stale pages, adding ``page`` and ``beyond_end`` (past the series' end)."""
    stale_extents = extents.filter(col("stale_pages").isNotNull()).withColumnsRenamed(
        {"first_ts": "first", "last_ts": "last"}
    )
    hour = bucket_number("hour_ts")
    page_columns = {
        "page": _page_number(hour, "first"),
        "beyond_end": hour > _last_hour_number("first", "last"),
    }
    return (
        df.join(stale_extents, list(SERIES_KEY))
        .withColumns(page_columns)
        .filter(col("renumbered") | array_contains("stale_pages", col("page")))
        .select(*df.columns, *page_columns)
    )


def rebuild_stale_pages(summaries: DataFrame, extents: DataFrame) -> DataFrame:
    """Rebuild the standard series for stale pages; ``summaries`` must cover at least those pages."""
    observed = filter_to_stale_pages(
        summaries.select(*HOURLY_SUMMARIES_SCHEMA.names), extents
    )
    # Pad both ends with an empty summary so each page resamples as its own series over the right hours.
    boundary_rows = (
        stale_pages(extents)
        .filter(col("first_hour") <= col("last_hour"))
        .select(
            *_PAGE_RESAMPLER.key,
            explode(array("first_hour", "last_hour")).alias("hour_ts"),
        )
    )
    padded = observed.filter(~col("beyond_end")).unionByName(
        boundary_rows, allowMissingColumns=True
    )
    merged = _PAGE_RESAMPLER.merge(padded.repartition(*_PAGE_RESAMPLER.key))
    series = _PAGE_RESAMPLER.series(merged, standard_fill, spread=False)
    position = col("page") * PAGE_HOURS + col("hour_idx")
    return series.withColumn("hour_idx", position).select(*HOURLY_SCHEMA.names)


def _bounds() -> list[Column]:
    return [F.min("first_ts").alias("first"), F.max("last_ts").alias("last")]


def _collect_changed_hours() -> Column:
    return collect_set(bucket_number("hour_ts")).alias("touched")


def _last_hour_number(first_ts: str, last_ts: str) -> Column:
    return bucket_number(first_ts) + count_whole_intervals(first_ts, last_ts)


def _page_number(hour: Column, first_ts: str) -> Column:
    return floor_div(hour - bucket_number(first_ts), PAGE_HOURS)


def _with_stale_pages(joined: DataFrame) -> DataFrame:
    """Derive extents from the old ones joined with the new ``first``, ``last`` and ``touched``."""
    end_hours = (
        _last_hour_number("first_ts", "last_ts"),
        _last_hour_number("first", "last"),
    )
    tail_pages = sequence(*(_page_number(end_hour, "first") for end_hour in end_hours))
    pages = array_union(
        transform("touched", lambda hour: _page_number(hour, "first")), tail_pages
    )
    renumbered = ~bucket_number("first").eqNullSafe(bucket_number("first_ts"))
    return joined.filter(coalesce("first", "first_ts").isNotNull()).select(
        *SERIES_KEY,
        col("first").alias("first_ts"),
        col("last").alias("last_ts"),
        renumbered.alias("renumbered"),
        when(renumbered, array()).otherwise(pages).alias("stale_pages"),
    )
