"""Test that a completed run leaves each mislabelled tick in exactly one table: ticks or quarantine."""

import pytest

from tests.builders import column, make_dataframe, tick
from tests.comparison import assert_same_rows
from tests.stops import stopping_at
from tickloom.jobs.mislabelled import open_quarantine_table, quarantine_mislabelled
from tickloom.schemas import TICKS_SCHEMA
from tickloom.sources.tables import Table, tick_table

GENUINE_TICKS = [
    tick("01:00", 5, poll_id=2),
    tick("01:00", 5, poll_id=1),
    tick("30:00", 6, poll_id=3, ask_price=None),
    *(tick(None, 5, symbol) for symbol in "AB"),
    *(tick("02:00", None, symbol) for symbol in "AB"),
    tick("01:00", 5, None),
    tick("01:00", 5, "B", "perp"),
    tick("30:00", 6, "B"),
    tick("60:00", 5, "B"),
]
MISLABELLED_TICKS = [
    *[tick("01:00", 5, "A ", poll_id=7)] * 2,
    tick("30:00", 6, "B", poll_id=8, ask_price=None),
]
LATE_MISLABELLED_TICK = tick("01:00", 5, "C", poll_id=9)


@pytest.fixture
def ticks(spark, tmp_path):
    table = tick_table(spark, tmp_path / "ticks")
    table.append(make_dataframe(spark, GENUINE_TICKS + MISLABELLED_TICKS))
    return table


@pytest.fixture
def quarantine(spark, tmp_path):
    return open_quarantine_table(spark, tmp_path / "quarantine")


def assert_table_rows(table, expected_rows):
    assert_same_rows(
        table.read().select(*TICKS_SCHEMA.names).collect(),
        [row.values() for row in expected_rows],
    )


def test_quarantine_moves_only_mislabelled_ticks_and_is_idempotent(ticks, quarantine):
    unaffected_files = ticks.read(["2024-01-03"]).inputFiles()
    for _ in range(2):
        quarantine_mislabelled(ticks, quarantine, "spot", "A")
        assert_table_rows(ticks, GENUINE_TICKS)
        assert_table_rows(quarantine, MISLABELLED_TICKS)
        assert (ticks.version(), quarantine.version()) == (2, 1)
    assert column(quarantine.read(), "source_poll_id") == [1, 1, 3]
    assert ticks.read(["2024-01-03"]).inputFiles() == unaffected_files


@pytest.mark.parametrize(
    ("step", "call"), [("_publish", 1), ("_stage", 2), ("_publish", 2)]
)
def test_retry_after_failure_does_not_lose_or_duplicate_ticks(
    spark, ticks, quarantine, step, call
):
    with stopping_at(Table, step, call):
        quarantine_mislabelled(ticks, quarantine, "spot", "A")
    ticks.append(make_dataframe(spark, [LATE_MISLABELLED_TICK]))
    quarantine_mislabelled(ticks, quarantine, "spot", "A")
    assert_table_rows(ticks, GENUINE_TICKS)
    assert_table_rows(quarantine, [*MISLABELLED_TICKS, LATE_MISLABELLED_TICK])


def test_concurrently_appended_tick_is_deferred_to_next_run(
    spark, ticks, quarantine, monkeypatch
):
    original_append = quarantine.append

    def append_with_concurrent_ingest(*args):
        ticks.append(make_dataframe(spark, [LATE_MISLABELLED_TICK]))
        return original_append(*args)

    monkeypatch.setattr(quarantine, "append", append_with_concurrent_ingest)
    quarantine_mislabelled(ticks, quarantine, "spot", "A")
    assert_table_rows(ticks, [*GENUINE_TICKS, LATE_MISLABELLED_TICK])
    assert_table_rows(quarantine, MISLABELLED_TICKS)


def test_quarantine_rejects_second_source_table(spark, tmp_path, ticks, quarantine):
    quarantine_mislabelled(ticks, quarantine, "spot", "unknown")
    assert_table_rows(quarantine, [])
    other_table = tick_table(spark, tmp_path / "another").created()
    with pytest.raises(ValueError, match="another tick table"):
        quarantine_mislabelled(other_table, quarantine, "spot", "A")
