"""Tick table profiling and feed health metrics."""

from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    percentile_approx,
    pmod,
    size,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.prices import is_valid_quote, spread_bps
from tickloom.functions.times import (
    DAY,
    HOUR,
    POLL_INTERVAL,
    bucket_number,
    bucket_start,
    floor_div,
    to_micros,
    micros_between,
    utc_date,
    count_whole_intervals,
)
from tickloom.operators.ordered import with_row_number
from tickloom.schemas import PRICE_COLUMNS, SERIES_KEY

HOURS_PER_YEAR = 8760
# Limits the relative rank error to 1 / 2,000.
_QUANTILE_ACCURACY = 2000
# 2^15 hashes per sketch: exact up to that cardinality, then a standard error of about 0.55%.
_SKETCH_BITS = 15


def get_symbol_history(ticks_df: DataFrame, venue: str, symbol: str) -> DataFrame:
    """Return all ticks for one series, numbered in time order by ``tick_no``."""
    series_df = ticks_df.filter((col("venue") == venue) & (col("symbol") == symbol))
    return with_row_number(
        series_df, SERIES_KEY, ["ts", "poll_id", "landed_at", *PRICE_COLUMNS], "tick_no"
    )


def build_series_catalog(
    ticks_df: DataFrame, max_hours: int = HOURS_PER_YEAR
) -> DataFrame:
    """List every series with its time bounds and its anchored and covering lengths in hours.

    ``too_long`` flags series longer than ``max_hours``, usually caused by one outlier timestamp.
    """
    anchored_hours = zeroifnull(count_whole_intervals("first_ts", "last_ts") + 1)
    covering_hours = zeroifnull(
        bucket_number("last_ts") - bucket_number("first_ts") + 1
    )
    return _bounds(ticks_df).withColumns(
        {
            "anchored_hours": anchored_hours,
            "covering_hours": covering_hours,
            "too_long": covering_hours > max_hours,
        }
    )


def check_freshness(
    ticks_df: DataFrame, watchlist_df: DataFrame, stale_after: timedelta = 2 * HOUR
) -> DataFrame:
    """Return each watchlisted or stored series' ``status`` as of the table's latest ``landed_at``."""
    as_of_ts = ticks_df.select(F.max("landed_at")).scalar()
    status = (
        when(col("listed").isNull(), "unlisted")
        .when(col("last_ts").isNull(), "never_seen")
        .when(micros_between("last_ts", as_of_ts) > to_micros(stale_after), "stale")
        .otherwise("fresh")
    )
    listed_df = (
        _drop_null_symbols(watchlist_df)
        .select(*SERIES_KEY)
        .distinct()
        .withColumn("listed", lit(True))
    )
    return (
        _bounds(ticks_df)
        .join(listed_df, list(SERIES_KEY), "full")
        .withColumns({"tick_count": zeroifnull("tick_count"), "status": status})
        .select(*SERIES_KEY, "tick_count", "last_ts", "status")
    )


def compute_daily_health(
    ticks_df: DataFrame, late_after: timedelta = HOUR
) -> DataFrame:
    """Compute feed health metrics per series and landing date.

    Reports polling coverage, missing prices, duplicate timestamps and late arrivals.
    """
    delay_micros = micros_between("ts", "landed_at")
    slots_per_day = DAY // POLL_INTERVAL
    slot = pmod(bucket_number("landed_at", POLL_INTERVAL), lit(slots_per_day)).cast(
        "int"
    )
    # A day's slots fit in a bitmap of a few longs, which avoids the shuffle of a distinct count.
    polled_slots_sql = " + ".join(
        f"bit_count(bit_or(IF(slot DIV 64 = {word}, shiftleft(1L, slot - {64 * word}), 0)))"
        for word in range(ceil(slots_per_day / 64))
    )
    key_cols = [*SERIES_KEY, "landed_date"]
    arrivals_df = _drop_null_symbols(ticks_df).withColumns(
        {"landed_date": utc_date("landed_at"), "slot": slot}
    )
    duplicate_counts_df = arrivals_df.groupBy(*key_cols).agg(
        (count("ts") - count_distinct("ts")).alias("repeated_times")
    )
    totals_df = arrivals_df.groupBy(*key_cols).agg(
        count("*").alias("tick_count"),
        expr(polled_slots_sql).cast("long").alias("polled_slots"),
        count_if(greatest(*map(isnull, PRICE_COLUMNS))).alias("incomplete_ticks"),
        count_if(delay_micros > to_micros(late_after)).alias("late_ticks"),
        (F.max(delay_micros) / 1e6).alias("max_delay_seconds"),
    )
    return totals_df.join(duplicate_counts_df, key_cols).select(
        *key_cols,
        "tick_count",
        "polled_slots",
        "incomplete_ticks",
        "repeated_times",
        "late_ticks",
        "max_delay_seconds",
    )


def find_outages(ticks_df: DataFrame) -> DataFrame:
    """Find runs of consecutive polling slots in which a venue delivered no ticks for any symbol."""
    arrivals_df = ticks_df.select(
        "venue", "symbol", bucket_number("landed_at", POLL_INTERVAL).alias("slot")
    )
    # Collect each day's non-empty slots (at most 720) so the window processes one row per day.
    next_day_first_slot = lead(col("slots")[0]).over(
        Window.partitionBy("venue").orderBy("day")
    )
    next_slots = array_append(F.slice("slots", 2, size("slots")), next_day_first_slot)
    gaps_df = (
        arrivals_df.select("venue", "slot")
        .distinct()
        .groupBy("venue", floor_div(col("slot"), DAY // POLL_INTERVAL).alias("day"))
        .agg(sort_array(collect_list("slot")).alias("slots"))
        .withColumn("followers", next_slots)
        .select(
            "venue", inline(arrays_zip("slots", "followers")).alias("slot", "resumed")
        )
        .filter(col("resumed") > col("slot") + 1)
    )
    return (
        arrivals_df.join(gaps_df, ["venue", "slot"])
        .groupBy("venue", "slot", "resumed")
        .agg(count_distinct("symbol").alias("symbols_before"))
        .select(
            "venue",
            bucket_start(col("slot") + 1, POLL_INTERVAL).alias("gap_start"),
            bucket_start(col("resumed"), POLL_INTERVAL).alias("gap_end"),
            (col("resumed") - col("slot") - 1).alias("missed_slots"),
            "symbols_before",
        )
    )


def count_late_ticks_by_grace_period(ticks_df: DataFrame) -> DataFrame:
    """Count ticks per venue that would be late if each hour closed ``grace_hours`` after its end.

    Returns one row for each whole-hour grace period that some tick needs in order to be on time.
    """
    required_grace_hours = greatest(
        bucket_number("landed_at") - bucket_number("ts"), lit(0)
    )
    venue_window = Window.partitionBy("venue")
    total_count = F.sum("tick_count").over(venue_window)
    late_count = total_count - F.sum("tick_count").over(
        venue_window.orderBy("grace_hours")
    )
    return (
        _drop_null_symbols(ticks_df)
        .filter(col("ts").isNotNull())
        .groupBy("venue", required_grace_hours.alias("grace_hours"))
        .agg(count("*").alias("tick_count"))
        .withColumns({"late_ticks": late_count, "late_share": late_count / total_count})
    )


def estimate_spread_quantiles(ticks_df: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile spread per series, in basis points."""
    quantile_levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "spread", list(quantile_levels.values()), _QUANTILE_ACCURACY
    )
    return (
        _drop_null_symbols(ticks_df)
        .filter(is_valid_quote())
        .select(*SERIES_KEY, spread_bps().alias("spread"))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("quote_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(quantile_levels)
            ),
        )
    )


def estimate_distinct_observations(ticks_df: DataFrame) -> DataFrame:
    """Estimate distinct observations, symbols and rolling seven-day symbols per venue and day.

    Theta sketches keep the smallest hashes of a set, so neither duplicates nor row order affect
    an estimate, and daily sketches merge into weekly ones without a second scan.
    """
    rolling_7d_window = (
        Window.partitionBy("venue").orderBy(unix_date("tick_date")).rangeBetween(-6, 0)
    )

    def build_sketch(*columns: str) -> Column:
        return theta_sketch_agg(xxhash64(*columns), _SKETCH_BITS)

    weekly_sketch = theta_union_agg("symbols", _SKETCH_BITS).over(rolling_7d_window)
    return (
        _drop_null_symbols(ticks_df)
        .filter(col("ts").isNotNull())
        .groupBy("venue", utc_date("ts").alias("tick_date"))
        .agg(
            count("*").alias("tick_count"),
            theta_sketch_estimate(build_sketch("symbol", "ts")).alias(
                "observation_count"
            ),
            build_sketch("symbol").alias("symbols"),
        )
        .withColumns(
            {
                "symbol_count": theta_sketch_estimate("symbols"),
                "symbol_count_7d": theta_sketch_estimate(weekly_sketch),
            }
        )
        .drop("symbols")
    )


def _drop_null_symbols(df: DataFrame) -> DataFrame:
    return df.filter(col("symbol").isNotNull())


def _bounds(ticks_df: DataFrame) -> DataFrame:
    return (
        _drop_null_symbols(ticks_df)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("tick_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
