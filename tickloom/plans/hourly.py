"""Standard and corrected variants of the hourly price series.

The *standard* series is what the hourly table has always stored. It preserves three behaviours
that its consumers rely on: it can omit the latest hour, fills empty perp hours with 0, and
interpolates spot hours within pages of 1,000. The *corrected* series has none of them.

Both are built from hourly summaries (``HOURLY_RESAMPLER.summarise(ticks)``), so the results are
identical for raw ticks, streaming aggregates and the summaries of expired ticks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnan,
    isnotnull,
    isnull,
    lead,
    lit,
    nullif,
    unix_micros,
    when,
    zeroifnull,
)

from tickloom.functions.prices import differs, finite_or_null, nan_to_null
from tickloom.functions.times import (
    HOUR,
    bucket_number,
    bucket_start,
    shift_timestamp,
    count_whole_intervals,
)
from tickloom.operators import fill
from tickloom.operators.keyed import keep_last
from tickloom.operators.resample import HOURLY_RESAMPLER, Resampler, explode_range
from tickloom.schemas import (
    HOURLY_SCHEMA,
    PERP,
    PRICE_COLUMNS,
    SERIES_KEY,
    SERIES_HOUR_KEY,
    SPOT,
)

PAGE_HOURS = 1000
STANDARD_FILL_POLICIES = {SPOT: fill.per_page(fill.linear, PAGE_HOURS), PERP: fill.zero}
PRICE_TOLERANCE = 1e-9


def standard_fill(slot: fill.FillContext) -> Column:
    """Apply the standard fill policy for each row's venue."""
    return coalesce(
        *(
            when(col("venue") == venue, policy(slot))
            for venue, policy in STANDARD_FILL_POLICIES.items()
        )
    )


def filter_standard_venues(df: DataFrame) -> DataFrame:
    """Filter to the venues that have a standard series."""
    return df.filter(col("venue").isin(*STANDARD_FILL_POLICIES))


def standard_series(summaries: DataFrame) -> DataFrame:
    """Build the standard series for spot and perp symbols, ignoring other venues."""
    series = HOURLY_RESAMPLER.series(
        filter_standard_venues(summaries), standard_fill, anchored=True
    )
    return series.select(*HOURLY_SCHEMA.names)


def corrected_series(summaries: DataFrame) -> DataFrame:
    """Build the corrected series for all venues; ``observed`` flags hours that contain a tick."""
    series = HOURLY_RESAMPLER.series(summaries, fill.linear)
    return series.select(
        *HOURLY_SCHEMA.names, (col("tick_count") > 0).alias("observed")
    )


def build_unfilled_page(summaries: DataFrame, first: int, last: int) -> DataFrame:
    """Return positions ``first`` to ``last`` of each series' standard hours, without filling."""
    page = HOURLY_RESAMPLER.series(
        summaries, fill.unfilled, anchored=True, positions=(first, last)
    )
    return page.select(*HOURLY_SCHEMA.names)


def replace_nan_with_null(stored: DataFrame) -> DataFrame:
    """Replace NaN prices with null in stored hourly rows."""
    return stored.withColumns({name: nan_to_null(name) for name in PRICE_COLUMNS})


def version_order() -> Column:
    """Return a sort key that orders an hour's stored rows by version, nulls first."""
    return coalesce("row_version", lit(-(2**63)))


def current_rows(stored: DataFrame) -> DataFrame:
    """Return the latest version of each stored hour, with NaN replaced by null."""
    return replace_nan_with_null(keep_last(stored, SERIES_HOUR_KEY, version_order()))


def with_initial_version(fresh: DataFrame) -> DataFrame:
    """Set ``row_version`` to 1 for the initial load of an hourly table."""
    return fresh.withColumn("row_version", lit(1))


def reconciled(stored: DataFrame, fresh: DataFrame, versions: DataFrame) -> DataFrame:
    """Merge to one row per hour: the fresh row if it differs, otherwise the latest stored row.

    Upserted rows get a version above all in ``versions``, so a late-arriving older version cannot
    overwrite them. ``change_kind`` is ``insert``, ``update``, ``delete`` for a stored hour marked
    ``superseded`` with no fresh row, ``tidy`` if only old versions or NaN are removed, or else null.
    ``rebuilt`` flags hours with a fresh row, and ``notable`` flags changes beyond rounding error.
    """
    value_columns = ("hour_idx", *PRICE_COLUMNS)
    projected = stored.select(
        *SERIES_HOUR_KEY, *value_columns, "row_version", "superseded"
    )
    target = keep_last(projected, SERIES_HOUR_KEY, version_order(), count_as="copies")
    source = fresh.selectExpr(
        *SERIES_HOUR_KEY, *(f"{name} AS new_{name}" for name in value_columns)
    )
    in_target = isnotnull("copies")
    in_source = isnotnull("new_hour_idx")
    values_differ = F.expr(
        " OR ".join(f"NOT {name} <=> new_{name}" for name in value_columns)
    )
    needs_upsert = in_source & (values_differ | isnull("row_version"))
    change_kind = (
        when(~in_target, "insert")
        .when(needs_upsert, "update")
        .when(~in_source & col("superseded"), "delete")
        .when(greatest(col("copies") > 1, *map(isnan, PRICE_COLUMNS)), "tidy")
    )
    prices_changed = (
        differs(nan_to_null(name), col(f"new_{name}"), PRICE_TOLERANCE)
        for name in PRICE_COLUMNS
    )
    next_version = versions.select(zeroifnull(F.max("row_version")) + 1).scalar()
    merge_exprs = {
        name: f"IF(new_hour_idx IS NULL, {name}, new_{name})" for name in value_columns
    }
    return replace_nan_with_null(
        target.join(source, list(SERIES_HOUR_KEY), "full").select(
            *SERIES_HOUR_KEY,
            *(F.expr(expr).alias(name) for name, expr in merge_exprs.items()),
            when(needs_upsert, next_version)
            .otherwise(col("row_version"))
            .alias("row_version"),
            change_kind.alias("change_kind"),
            in_source.alias("rebuilt"),
            greatest(F.expr("NOT hour_idx <=> new_hour_idx"), *prices_changed).alias(
                "notable"
            ),
        )
    )


def build_change_feed(changes: DataFrame) -> DataFrame:
    """Build a change feed from ``reconciled`` rows, with new values (old values for deletes)."""
    should_emit = col("change_kind").isin("insert", "update", "delete") & col("notable")
    return changes.filter(should_emit).select(*HOURLY_SCHEMA.names, "change_kind")


def interpolate_invalid_prices(hourly_prices: DataFrame) -> DataFrame:
    """Interpolate zero, null and non-finite prices over time; ``had_gap`` flags affected rows."""
    valid_prices = {
        name: nullif(finite_or_null(name), lit(0.0)) for name in PRICE_COLUMNS
    }
    with_gaps = hourly_prices.withColumns(valid_prices).withColumns(
        {
            "had_gap": greatest(*map(isnull, PRICE_COLUMNS)),
            "instant": unix_micros("hour_ts"),
        }
    )
    return fill.fill_nulls(with_gaps, SERIES_KEY, "instant", PRICE_COLUMNS).select(
        *HOURLY_SCHEMA.names, "had_gap"
    )


def fill_short_gaps(ticks: DataFrame, width: timedelta, max_gap: int) -> DataFrame:
    """Average last prices per bucket, interpolating only gaps of at most ``max_gap`` buckets."""
    current_point = fill.Point(bucket_number("bucket_ts", width), col("last_price"))
    next_point = fill.Point(bucket_number("next_ts", width), col("next_price"))
    is_short_gap = next_point.position - current_point.position - 1 <= max_gap
    last_bucket = when(is_short_gap, next_point.position - 1).otherwise(
        current_point.position
    )
    bucket = col("number")
    is_filled = bucket > current_point.position
    price = when(
        is_filled, fill.interpolate_at(bucket, current_point, next_point)
    ).otherwise(current_point.value)
    return explode_range(
        _pair_consecutive_priced_buckets(ticks, width),
        current_point.position,
        last_bucket,
        "number",
    ).select(
        *SERIES_KEY,
        bucket_start(bucket, width).alias("bucket_ts"),
        price.alias("last_price"),
        is_filled.alias("filled"),
    )


def find_gap_runs(ticks: DataFrame) -> DataFrame:
    """Find runs of hours with no last price within each series, with the prices before and after."""
    return (
        _pair_consecutive_priced_buckets(ticks, HOUR)
        .select(
            *SERIES_KEY,
            shift_timestamp("bucket_ts", HOUR).alias("gap_start"),
            col("next_ts").alias("gap_end"),
            (count_whole_intervals("bucket_ts", "next_ts") - 1).alias("gap_hours"),
            col("last_price").alias("price_before"),
            col("next_price").alias("price_after"),
        )
        .filter(col("gap_hours") > 0)
    )


def compute_positive_hourly_means(ticks: DataFrame) -> DataFrame:
    """Average the positive last prices per series and hour, omitting hours that have none."""
    summaries = HOURLY_RESAMPLER.summarise(ticks.filter(col("last_price") > 0))
    return HOURLY_RESAMPLER.means(summaries).select(*SERIES_HOUR_KEY, "last_price")


def _pair_consecutive_priced_buckets(ticks: DataFrame, width: timedelta) -> DataFrame:
    """Pair each bucket that has a last price with the next such bucket in its series."""
    resampler = Resampler(width, "bucket_ts", values=("last_price",))
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("bucket_ts")
    means = resampler.means(
        resampler.summarise(ticks.filter(col("last_price").isNotNull()))
    )
    return means.withColumns(
        {
            "next_ts": lead("bucket_ts").over(series_window),
            "next_price": lead("last_price").over(series_window),
        }
    )
