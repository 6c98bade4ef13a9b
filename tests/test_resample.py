from collections import defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.builders import column, make_dataframe, hour, tick
from tickloom.operators import fill
from tickloom.operators.resample import HOURLY_RESAMPLER, Resampler
from tickloom.plans.hourly import corrected_series, standard_series

# Input ticks, then the expected hourly prices of the standard spot, standard perp and corrected series.
CASES = {
    "mean and inner gap": (
        [("00:10", 10), ("00:40", 20), ("03:15", 45)],
        ([15, 25, 35, 45], [15, 0, 0, 45], [15, 25, 35, 45]),
    ),
    "last hour left out": (
        [("00:50", 10), ("03:10", 40)],
        ([10, 10, 10], [10, 0, 0], [10, 20, 30, 40]),
    ),
    "last tick exactly on a step": (
        [("00:30", 10), ("02:30", 30)],
        ([10, 20, 30], [10, 0, 30], [10, 20, 30]),
    ),
    "single tick": ([("05:59", 7)], ([7], [7], [7])),
    "leading null": (
        [("00:00", None), ("01:00", 10), ("03:00", 30)],
        ([None, 10, 20, 30], [0, 10, 0, 30], [None, 10, 20, 30]),
    ),
    "trailing null": (
        [("00:00", 10), ("02:00", None)],
        ([10, 10, 10], [10, 0, 0], [10, 10, 10]),
    ),
    "repeats count, nulls do not": (
        [("00:05", 10), ("00:05", 10), ("00:30", 40), ("00:45", None), (None, 99)],
        ([20], [20], [20]),
    ),
    "zero is a value": (
        [("00:00", 0), ("02:00", 10)],
        ([0, 5, 10], [0, 0, 10], [0, 5, 10]),
    ),
    "no price at all": (
        [("00:00", None), ("01:00", None)],
        ([None, None], [0, 0], [None, None]),
    ),
}


def group_prices_by_series(hourly_df):
    prices_by_series = defaultdict(list)
    for row in hourly_df.orderBy("hour_ts").collect():
        prices_by_series[row.venue, row.symbol].append(row.last_price)
        assert row.hour_idx == len(prices_by_series[row.venue, row.symbol])
    return prices_by_series


@pytest.fixture(scope="module")
def editions(spark):
    """Build the standard and corrected series from all cases at once to expose cross-series leaks."""
    ticks = [
        tick(ts, price, symbol, venue)
        for symbol, (samples, _) in CASES.items()
        for ts, price in samples
        for venue in ("spot", "perp", "other")
    ]
    summaries_df = HOURLY_RESAMPLER.summarise(
        make_dataframe(spark, [*ticks, tick("00:00", 1, symbol=None)])
    )
    return [
        group_prices_by_series(build_series(summaries_df))
        for build_series in (standard_series, corrected_series)
    ]


@pytest.mark.parametrize("case", CASES)
def test_resampled_prices_match_expected(editions, case):
    standard, corrected = editions
    actual = standard["spot", case], standard["perp", case], corrected["other", case]
    assert actual == CASES[case][1]


def test_standard_series_ignores_other_venues_and_null_symbols(editions):
    assert set(editions[0]) == {
        (venue, case) for venue in ("spot", "perp") for case in CASES
    }


def test_spot_interpolation_stops_at_hour_1000(spark):
    ticks_df = make_dataframe(
        spark, [tick(hour(0), 0), tick(hour(997), 997), tick(hour(1002), 1002)]
    )
    prices = column(
        standard_series(HOURLY_RESAMPLER.summarise(ticks_df)), "last_price", "hour_idx"
    )
    assert prices == [*range(998), 997, 997, None, None, 1002]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    columns=st.lists(
        st.lists(st.none() | st.integers(-50, 50), min_size=1, max_size=30),
        min_size=15,
        max_size=20,
    ),
    page_size=st.integers(2, 12),
)
def test_paged_interpolation_matches_pandas(spark, columns, page_size):
    ticks = [
        tick(hour(index), price, str(symbol))
        for symbol, prices in enumerate(columns)
        for index, price in enumerate(prices)
        if price is not None or index % 3 == 0 or index == len(prices) - 1
    ]
    fill_policy = fill.per_page(fill.linear, page_size)
    prices_by_series = group_prices_by_series(
        HOURLY_RESAMPLER.series(
            HOURLY_RESAMPLER.summarise(make_dataframe(spark, ticks)), fill_policy
        )
    )
    for symbol, prices in enumerate(columns):
        pages = pd.Series(prices, dtype=float).groupby(lambda index: index // page_size)
        actual = pd.Series(prices_by_series["spot", str(symbol)], dtype=float)
        pd.testing.assert_series_equal(
            actual, pages.transform(pd.Series.interpolate), rtol=1e-12
        )


def test_columns_are_interpolated_independently(spark):
    ticks = [tick("00:00", 0), tick("01:00", 100, ask_price=None), tick("04:00", 40)]
    hourly_df = HOURLY_RESAMPLER.series(
        HOURLY_RESAMPLER.summarise(make_dataframe(spark, ticks))
    )
    assert column(hourly_df, "ask_price", "hour_ts") == [0, 10, 20, 30, 40]
    assert column(hourly_df, "bid_price", "hour_ts") == [0, 100, 80, 60, 40]


def test_position_range_matches_slice_of_full_series(spark):
    summaries_df = HOURLY_RESAMPLER.summarise(
        make_dataframe(spark, [tick(hour(0), 0), tick(hour(10), 10)])
    )
    assert column(
        HOURLY_RESAMPLER.series(summaries_df, positions=(4, 6)), "last_price"
    ) == [3, 4, 5]


def test_merged_partial_summaries_match_full_aggregation(spark):
    ticks = [tick(f"00:{minute}", minute or None) for minute in range(0, 200, 7)]
    partial_dfs = [
        HOURLY_RESAMPLER.summarise(make_dataframe(spark, ticks[start::2]))
        for start in (0, 1)
    ]
    expected_df = HOURLY_RESAMPLER.summarise(make_dataframe(spark, ticks))
    merged_df = HOURLY_RESAMPLER.merge(partial_dfs[0].union(partial_dfs[1])).select(
        expected_df.columns
    )
    assert sorted(merged_df.collect()) == sorted(expected_df.collect())


def test_outlier_timestamp_produces_long_series_without_gaps(spark):
    ticks_df = make_dataframe(spark, [tick(datetime(1970, 1, 1), 1), tick(hour(0), 1)])
    hourly_df = HOURLY_RESAMPLER.series(HOURLY_RESAMPLER.summarise(ticks_df))
    num_hours = (hour(0) - datetime(1970, 1, 1)) // timedelta(hours=1) + 1
    totals = hourly_df.select(
        count("*"), F.sum("hour_idx"), F.sum("last_price")
    ).first()
    assert totals == (num_hours, num_hours * (num_hours + 1) // 2, num_hours)


def test_resampler_supports_custom_keys_interval_and_value_columns(spark):
    daily_resampler = Resampler(
        timedelta(days=1), "day", ("venue",), "landed_at", ("poll_id",)
    )
    ticks_df = make_dataframe(
        spark, [tick(hour(1), 1, "A", poll_id=2), tick(hour(50), 1, "B", poll_id=6)]
    )
    assert column(
        daily_resampler.series(daily_resampler.summarise(ticks_df)), "poll_id", "day"
    ) == [2, 4, 6]
