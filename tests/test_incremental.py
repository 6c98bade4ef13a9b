"""Test that incremental refresh matches a full rebuild and rewrites only changed partitions."""

from datetime import date
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    column,
    to_decimal,
    make_dataframe,
    hour,
    make_hourly_row,
    tick,
    watchlist,
)
from tests.comparison import assert_same_rows
from tests.stops import stopping_at
from tickloom import schemas
from tickloom.jobs import maintenance, refresh, retention
from tickloom.jobs.incremental import IncrementalRefresh
from tickloom.operators.resample import HOURLY_RESAMPLER
from tickloom.plans.hourly import standard_series
from tickloom.sources.tables import Table, series_table, tick_table

NINETY_DAYS_IN_HOURS = 2160


@pytest.fixture
def ticks(spark, tmp_path):
    return tick_table(spark, tmp_path / "ticks")


@pytest.fixture
def hourly(spark, tmp_path):
    return series_table(spark, tmp_path / "hourly")


@pytest.fixture
def catch_up(spark, ticks, hourly):
    """Return a helper that appends ticks and runs an incremental refresh.

    The helper checks the result against a full rebuild and returns the rewritten week partitions.
    """

    def append_and_refresh(*new_ticks):
        files_before = set(hourly.created().read().inputFiles())
        ticks.append(make_dataframe(spark, new_ticks))
        IncrementalRefresh(hourly).follow(ticks)
        expected_df = standard_series(retention.summarise_full_history(ticks))
        assert_same_rows(
            hourly.read().drop("row_version").collect(), expected_df.collect()
        )
        removed_files = files_before - set(hourly.read().inputFiles())
        return sorted({path.split("week=")[1][:10] for path in removed_files})

    return append_and_refresh


def make_ticks_for_both_venues(event_time, price, **overrides):
    return [
        tick(event_time, price, venue=venue, **overrides) for venue in schemas.VENUES
    ]


def test_refresh_rewrites_only_changed_week_partitions(catch_up):
    hours = [
        *range(0, 990, 90),
        1020,
        *range(1100, NINETY_DAYS_IN_HOURS, 90),
        NINETY_DAYS_IN_HOURS,
    ]
    catch_up(
        *(
            row
            for offset in hours
            for row in make_ticks_for_both_venues(f"{offset}:20", offset + 1)
        )
    )

    assert catch_up(
        *make_ticks_for_both_venues(f"{NINETY_DAYS_IN_HOURS + 1}:22", 7)
    ) == ["2024-03-28"]
    assert catch_up(*make_ticks_for_both_venues("130:00", 7)) == ["2024-01-04"]
    # The gap from hour 900 to 1,020 crosses the first page boundary.
    assert catch_up(*make_ticks_for_both_venues("1005:00", 7)) == ["2024-02-08"]
    assert catch_up(tick(None, 1), tick("05:00", 1, None)) == []
    assert len(catch_up(*make_ticks_for_both_venues("-3:50", 7))) == 14


def test_refresh_handles_series_end_crossing_page_boundary(catch_up):
    catch_up(
        *make_ticks_for_both_venues("00:30", 1),
        *make_ticks_for_both_venues("1000:10", 2),
    )
    catch_up(*make_ticks_for_both_venues("00:05", 3))
    catch_up(*make_ticks_for_both_venues("3500:00", 4))


def test_refresh_matches_full_rebuild_for_random_batches(catch_up):
    rng = Random(5)

    def make_random_tick():
        event_time = (
            f"{rng.choice([0, 1, 998, 999, 1000, 1001, 2100])}:{rng.randrange(60)}"
        )
        series_key = rng.choice("ABCDEF"), rng.choice(schemas.VENUES)
        return tick(
            event_time, rng.randrange(9), *series_key, ask_price=rng.choice([None, 5])
        )

    for _ in range(3):
        catch_up(*(make_random_tick() for _ in range(25)))


def test_refresh_propagates_retractions_corrections_and_expiry(
    spark, tmp_path, ticks, catch_up
):
    history = [tick(hour(30 * n), 10 * n, poll_id=n) for n in (1, 2, 3, 4)]
    catch_up(*history, tick(hour(30), 1, "B", poll_id=1))

    maintenance.delete_by_keys(
        ticks, make_dataframe(spark, [{"poll_id": 1}]).select("poll_id")
    )
    catch_up(tick(hour(121), 50, poll_id=5))

    correction = {
        "correction_id": 1,
        "poll_id": 3,
        "symbol": "A",
        "last_price": to_decimal(99),
    }
    maintenance.correct_ticks(
        ticks, make_dataframe(spark, [correction], schemas.TICK_CORRECTIONS_SCHEMA)
    )
    retention.expire_ticks(ticks, str(tmp_path / "archive"), hour(72))
    catch_up(tick(hour(60), 60, poll_id=6))


def test_purge_permanently_deletes_series_history(
    spark, tmp_path, ticks, hourly, catch_up
):
    catch_up(tick("00:00", 10), tick("30:00", 10), tick("00:00", 1, "B"))
    retention.expire_ticks(ticks, str(tmp_path / "archive"), hour(24))
    maintenance.purge_symbols({"ticks": ticks, "hourly": hourly}, watchlist(spark, "A"))
    rows_per_file = [
        pq.ParquetFile(path).read().to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    assert {row.get("symbol") for rows in rows_per_file for row in rows} == {"B", None}

    catch_up(tick("32:00", 30))
    assert column(hourly.read_series("spot", "A"), "last_price") == [30]


def test_amend_history_updates_hourly_table_without_new_ticks(
    spark, tmp_path, ticks, hourly, catch_up
):
    catch_up(
        *(tick(hour(n), 10 * n, poll_id=n) for n in (1, 2, 4)),
        tick(None, 1, "B", poll_id=9),
    )
    catch_up(tick("00:00", 1, "B", poll_id=9))
    correction = {
        "correction_id": 1,
        "poll_id": 4,
        "symbol": "A",
        "last_price": to_decimal(60),
    }
    maintenance.amend_history(
        ticks,
        hourly,
        retracted=make_dataframe(spark, [{"poll_id": 1}]),
        corrections=make_dataframe(
            spark, [correction], schemas.TICK_CORRECTIONS_SCHEMA
        ),
        delisted=watchlist(spark, "B"),
    )
    assert column(hourly.read(), "last_price", "hour_idx") == [20, 40, 60]
    assert ticks.version() == 3
    rows_per_file = [
        pq.ParquetFile(path).read().to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    assert {row["symbol"] for rows in rows_per_file for row in rows} == {"A"}


def test_amend_history_retry_completes_and_preserves_later_ticks(
    spark, ticks, hourly, catch_up
):
    catch_up(tick("00:00", 10), tick("00:00", 1, "B", poll_id=2))
    amendments = {
        "retracted": make_dataframe(spark, [{"poll_id": 2}]),
        "delisted": watchlist(spark, "A"),
    }
    with stopping_at(IncrementalRefresh, "follow", call=2):
        maintenance.amend_history(ticks, hourly, **amendments, change_id="monday")
    ticks.append(make_dataframe(spark, [tick("02:00", 30)]))
    maintenance.amend_history(ticks, hourly, **amendments, change_id="monday")
    assert column(hourly.read(), "last_price") == [30]


def test_concurrent_refreshes_do_not_double_count_ticks(
    spark, ticks, hourly, catch_up, monkeypatch
):
    catch_up(tick("00:00", 10))
    ticks.append(make_dataframe(spark, [tick("00:01", 40)]))
    slow_job = IncrementalRefresh(hourly)
    original_last_followed = slow_job._last_followed

    def inject_concurrent_refresh(*args):
        monkeypatch.undo()
        stale_checkpoint = original_last_followed(*args)
        IncrementalRefresh(hourly).follow(ticks)
        ticks.append(make_dataframe(spark, [tick("00:02", 10)]))
        return stale_checkpoint

    monkeypatch.setattr(slow_job, "_last_followed", inject_concurrent_refresh)
    slow_job.follow(ticks)
    assert column(hourly.read(), "last_price") == [20]


def test_next_update_recovers_from_failure_between_summary_and_hourly_writes(
    spark, hourly
):
    job = IncrementalRefresh(hourly)
    job.add(
        HOURLY_RESAMPLER.summarise(make_dataframe(spark, [tick("00:00", 10)])), "first"
    )
    with stopping_at(Table, "rewrite", call=2):
        job.add(
            HOURLY_RESAMPLER.summarise(make_dataframe(spark, [tick("01:00", 20)])),
            "stopped",
        )
    job.add(
        HOURLY_RESAMPLER.summarise(make_dataframe(spark, [tick("00:00", 5, "B")])),
        "another",
    )
    assert column(hourly.read(), "last_price") == [5, 10, 20]


def test_full_refresh_rewrites_only_changed_week_partitions(spark, hourly):
    rows = [tick(hour(offset), 1) for offset in (0, 400)]
    refresh.upsert_hours(
        HOURLY_RESAMPLER.summarise(make_dataframe(spark, rows)), hourly
    )
    files_before = set(hourly.read().inputFiles())
    refresh.replace_series(
        HOURLY_RESAMPLER.summarise(make_dataframe(spark, rows)), hourly
    )
    maintenance.drop_superseded(hourly)
    assert set(hourly.read().inputFiles()) == files_before
    refresh.upsert_hours(
        HOURLY_RESAMPLER.summarise(make_dataframe(spark, [*rows, tick(hour(401), 2)])),
        hourly,
    )
    assert len(files_before - set(hourly.read().inputFiles())) == 1 < len(files_before)


def test_late_stale_version_does_not_supersede_refreshed_row(spark, hourly):
    hourly.append(
        make_dataframe(
            spark, [make_hourly_row(0, 9.0, version=9)], schemas.VERSIONED_HOURLY_SCHEMA
        )
    )
    summaries_df = HOURLY_RESAMPLER.summarise(
        make_dataframe(spark, [tick("00:00", 5), tick("01:00", 6)])
    )
    refresh.upsert_hours(summaries_df, hourly)
    late_rows = [make_hourly_row(0, 1.0, version=1), make_hourly_row(1, 8.0, version=8)]
    hourly.append(make_dataframe(spark, late_rows, schemas.VERSIONED_HOURLY_SCHEMA))
    maintenance.drop_superseded(hourly)
    assert column(hourly.read(), "last_price") == [5, 6]


def test_backfill_flags_only_rebuilt_hours(spark, hourly):
    rows = [tick("01:10", 10), tick("03:20", 30)]
    day = date(2024, 1, 1)
    refresh.upsert_hours(
        HOURLY_RESAMPLER.summarise(make_dataframe(spark, rows)), hourly
    )
    summaries_df = HOURLY_RESAMPLER.summarise(
        make_dataframe(spark, [*rows, tick("00:50", 5)])
    )
    for _ in range(2):
        flagged_df = refresh.backfill(summaries_df, hourly, day, day)
        assert column(flagged_df, "rebuilt", "hour_ts") == [True, True, True, False]
