"""Check that every query with reference SQL returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_data import write_edge_case_folder
from tests.builders import write_data_folder
from tests.comparison import assert_matches_sql
from tickloom.queries import (
    hourly_checks,
    ingest,
    markets,
    refresh,
    series,
    streams,
    tables,
    tick_checks,
)

REFERENCE_SQL_BY_QUERY = {
    ingest.spot_tick_ingest: ingest.SPOT_TICKS_SQL,
    ingest.perp_tick_ingest: ingest.PERP_TICKS_SQL,
    ingest.poll_quarantine: ingest.REJECTED_POLLS_SQL,
    ingest.response_field_drift: ingest.FIELD_CENSUS_SQL,
    ingest.perp_symbol_mismatches: ingest.SYMBOL_MISMATCHES_SQL,
    ingest.quote_trade_pairing: ingest.PAIRED_TICKS_SQL,
    ingest.trade_tape: ingest.TRADE_TAPE_SQL,
    ingest.hourly_trade_vwap: ingest.HOURLY_VWAP_SQL,
    ingest.missed_trade_runs: ingest.MISSED_TRADES_SQL,
    series.spot_hourly_interpolated: series.SPOT_SERIES_SQL,
    series.perp_hourly_zero_filled: series.PERP_SERIES_SQL,
    series.hourly_with_gaps: series.UNFILLED_SERIES_SQL,
    series.hourly_interpolated_unpaged: series.CORRECTED_SERIES_SQL,
    series.hourly_page: series.SECOND_PAGE_SQL,
    series.quarter_hour_short_gap_fill: series.QUARTER_HOURS_SQL,
    series.calendar_rollups: series.CALENDAR_MEANS_SQL,
    series.hourly_ohlc: series.OHLC_SQL,
    series.hourly_time_weighted: series.TIME_WEIGHTED_SQL,
    series.hourly_revision_history: series.REVISION_HISTORY_SQL,
    series.hourly_clipped_means: series.CLIPPED_MEANS_SQL,
    refresh.hourly_refresh_upsert: refresh.UPSERTED_HOURS_SQL,
    refresh.hourly_refresh_replace: refresh.REPLACED_SERIES_SQL,
    refresh.polls_to_hourly: refresh.FULL_CYCLE_SQL,
    refresh.hourly_incremental_changes: refresh.CHANGED_HOURS_SQL,
    refresh.hourly_range_backfill: refresh.BACKFILLED_HOURS_SQL,
    refresh.zero_fill_repair: refresh.REPAIRED_PERP_HOURS_SQL,
    tables.symbol_tick_history: tables.SYMBOL_HISTORY_SQL,
    tables.ticks_by_poll_keys: tables.AUDITED_TICKS_SQL,
    tables.hourly_by_symbol_keys: tables.EXTRACTED_HOURS_SQL,
    tables.hourly_keep_last: tables.NEWEST_HOURS_SQL,
    tables.delete_ticks_by_keys: tables.UNRETRACTED_TICKS_SQL,
    tables.update_ticks_by_keys: tables.CORRECTED_TICKS_SQL,
    tables.purge_delisted_series: tables.PURGE_REPORT_SQL,
    tables.tick_changes_to_hourly: tables.AMENDED_SERIES_SQL,
    tables.mislabelled_tick_repair: tables.MISLABELLED_TICKS_SQL,
    tables.tick_retention_rollup: tables.ARCHIVED_SUMMARIES_SQL,
    tables.hourly_after_retention: tables.STANDARD_SERIES_SQL,
    tables.hourly_series_export: tables.EXPORT_CONTENTS_SQL,
    tick_checks.series_catalog: tick_checks.SERIES_CATALOG_SQL,
    tick_checks.tick_quarantine: tick_checks.REJECTED_TICKS_SQL,
    tick_checks.feed_health_daily: tick_checks.DAILY_HEALTH_SQL,
    tick_checks.missed_poll_slots: tick_checks.OUTAGES_SQL,
    tick_checks.grace_period_losses: tick_checks.GRACE_PERIOD_LOSSES_SQL,
    tick_checks.watchlist_freshness: tick_checks.FRESHNESS_SQL,
    tick_checks.frozen_price_runs: tick_checks.FROZEN_RUNS_SQL,
    tick_checks.price_spike_ticks: tick_checks.SPIKES_SQL,
    tick_checks.copied_series_pairs: tick_checks.COPIED_SERIES_SQL,
    hourly_checks.superseded_hourly_rows: hourly_checks.SUPERSEDED_ROWS_SQL,
    hourly_checks.hourly_gap_runs: hourly_checks.GAP_RUNS_SQL,
    hourly_checks.hourly_store_integrity: hourly_checks.STORE_INTEGRITY_SQL,
    hourly_checks.hourly_store_reconcile: hourly_checks.RECONCILIATION_SQL,
    hourly_checks.fill_policy_impact: hourly_checks.CORRECTION_IMPACT_SQL,
    hourly_checks.interpolation_backtest: hourly_checks.FILL_ERRORS_SQL,
    markets.cross_venue_basis: markets.HOURLY_BASIS_SQL,
    markets.cross_venue_asof_quotes: markets.ASOF_QUOTES_SQL,
    markets.cross_venue_gap_fill: markets.SPOT_GAPS_FROM_PERP_SQL,
    markets.asset_prices_by_cross_rates: markets.ASSET_PRICES_SQL,
    markets.rolling_mean_volatility: markets.ROLLING_DAY_SQL,
    markets.benchmark_beta: markets.BETAS_SQL,
    streams.stream_spot_ingest: ingest.SPOT_TICKS_SQL,
    streams.stream_perp_ingest: ingest.PERP_TICKS_SQL,
    streams.stream_poll_dedup: streams.DISTINCT_POLLS_SQL,
    streams.stream_quote_trade_pairing: streams.TIMELY_PAIRS_SQL,
    streams.stream_hourly_means: streams.HOURLY_MEANS_SQL,
    streams.stream_closed_hours: streams.CLOSED_HOURS_SQL,
    streams.stream_hourly_repair: tables.STANDARD_SERIES_SQL,
    streams.stream_polls_to_hourly: streams.SERIES_FROM_POLLS_SQL,
    streams.stream_hourly_upsert: streams.COUNTED_VERSIONS_SQL,
    streams.stream_latest_prices: streams.PRICE_BOARD_SQL,
    streams.stream_silence_alerts: streams.SILENCES_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Yield the selected comparisons as futures, run concurrently since small queries mostly wait."""
    dataset_dirs = {
        "realistic": data_dir,
        "awkward": write_edge_case_folder(tmp_path_factory.mktemp("awkward")),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }

    def compare_with_reference(query, dataset):
        assert_matches_sql(
            query(spark, dataset_dirs[dataset]),
            REFERENCE_SQL_BY_QUERY[query],
            dataset_dirs[dataset],
        )

    selected_cases = [
        (item.callspec.params["query"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare_with_reference, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, query, data):
    comparisons[query, data].result()
