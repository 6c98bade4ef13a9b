"""Test that sketches and downsampling meet their error bounds on realistic and edge-case data."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, shiftright, timestamp_millis

from tests.awkward_data import write_edge_case_folder
from tests.builders import START_MILLIS
from tests.comparison import connect_duckdb
from tickloom.plans import feeds
from tickloom.queries import series, tick_checks
from tickloom.queries.shared_sql import POSITIVE_PRICES_CTE, TICKS_CTE


@pytest.fixture(scope="module", params=["realistic", "awkward"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "realistic":
        return data_dir
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


def query_rows_by_key(folder, sql):
    with connect_duckdb(folder) as connection:
        return {row[:2]: row[2:] for row in connection.sql(sql).fetchall()}


def test_spread_quantiles_are_within_rank_error_bound(spark, folder):
    exact = query_rows_by_key(
        folder,
        """SELECT venue, symbol, list_sort(list(
             20000 * (ask_price - bid_price)::DOUBLE / (ask_price::DOUBLE + bid_price)))
           FROM ticks WHERE symbol IS NOT NULL AND bid_price > 0 AND ask_price >= bid_price
           GROUP BY ALL""",
    )
    rows = tick_checks.approx_spread_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        (spreads,) = exact[row[:2]]
        assert row.quote_count == len(spreads)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert bisect_right(spreads, estimate * (1 + 1e-12)) >= (
                quantile - 0.005
            ) * len(spreads)
            assert bisect_left(spreads, estimate * (1 - 1e-12)) < (
                quantile + 0.005
            ) * len(spreads)


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = query_rows_by_key(
        folder,
        f"""WITH {TICKS_CTE}, days AS (SELECT *, ts::DATE AS day FROM usable)
        SELECT venue, day, count(*), count(DISTINCT (symbol, ts)), count(DISTINCT symbol),
               (SELECT count(DISTINCT symbol) FROM days week
                WHERE week.venue = days.venue AND week.day BETWEEN days.day - 6 AND days.day)
        FROM days GROUP BY venue, day""",
    )
    rows = tick_checks.approx_distinct_observations(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        assert row.tick_count == exact[row[:2]][0]
        assert row[3:] == pytest.approx(exact[row[:2]][1:], rel=0.05)


def test_duplicates_do_not_change_estimates_when_sketch_is_at_capacity(spark):
    ticks_df = spark.range(300_000).select(
        lit("spot").alias("venue"),
        shiftright("id", 1).cast("string").alias("symbol"),
        timestamp_millis(col("id") + START_MILLIS).alias("ts"),
    )
    duplicated_df = ticks_df.filter(col("symbol") > "5").union(ticks_df).repartition(3)
    baseline, with_duplicates = (
        feeds.estimate_distinct_observations(df).first()[3:]
        for df in (ticks_df, duplicated_df)
    )
    assert baseline == with_duplicates
    assert baseline == pytest.approx((300_000, 150_000, 150_000), rel=0.03)


def test_downsampled_series_reconstruct_hourly_prices_within_tolerance(spark, folder):
    exact = query_rows_by_key(
        folder,
        f"""WITH {TICKS_CTE}, {POSITIVE_PRICES_CTE}
        SELECT venue, symbol, list(epoch(hour_ts) ORDER BY hour_ts), list(price ORDER BY hour_ts)
        FROM priced GROUP BY ALL""",
    )
    rows = series.hourly_series_thinning(spark, folder).orderBy("hour_ts").collect()
    assert len(rows) < sum(len(times) for times, _ in exact.values())
    for key, (times, prices) in exact.items():
        downsampled = {
            row.hour_ts.timestamp(): row.last_price for row in rows if row[:2] == key
        }
        assert {times[0], times[-1]} <= set(downsampled) <= set(times)
        assert list(downsampled.values()) == pytest.approx(
            np.interp(list(downsampled), times, prices), rel=1e-12
        )
        interpolated = np.interp(times, list(downsampled), list(downsampled.values()))
        assert np.all(np.abs(interpolated / prices - 1) <= 0.005)
