"""Test the physical plan properties required for performance at scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from tests.builders import START, column, make_dataframe, tick
from tickloom.operators.keyed import filter_by_keys
from tickloom.operators.resample import HOURLY_RESAMPLER
from tickloom.plans import responses
from tickloom.plans.hourly import standard_series
from tickloom.queries import hourly_checks, ingest, markets, series, tick_checks
from tickloom.session import overridden
from tickloom.sources.datasets import load
from tickloom.sources.tables import series_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_hourly_series_scans_once_and_shuffles_only_aggregates(
    spark, data_dir, plan_of
):
    plan = plan_of(
        standard_series(HOURLY_RESAMPLER.summarise(load(spark, data_dir, "ticks")))
    )
    node_counts = {
        node: plan.count(node)
        for node in ("FileScan", "Exchange", "Sort ", "Join", "Python")
    }
    assert node_counts == {
        "FileScan": 1,
        "Exchange": 3,
        "Sort ": 1,
        "Join": 0,
        "Python": 0,
    }
    assert plan.index("Generate") < plan.index("Exchange")
    assert "partial_sum" in plan and "poll_id" not in plan
    assert re.search(r"PushedFilters: \[.*In\(venue", plan)


@pytest.mark.parametrize("to_ticks", [responses.spot_ticks, responses.perp_ticks])
def test_response_bodies_are_parsed_once_without_shuffle(
    spark, data_dir, plan_of, to_ticks
):
    plan = plan_of(to_ticks(load(spark, data_dir, "spot_polls")))
    assert plan.count("parseJson") == 1 and "Exchange" not in plan


def test_multi_decade_gap_is_fully_filled_across_partitions(spark):
    ticks_df = make_dataframe(spark, [tick(datetime(1970, 1, 20), 1), tick("00:00", 2)])
    partition_counts_df = (
        standard_series(HOURLY_RESAMPLER.summarise(ticks_df))
        .groupBy(spark_partition_id())
        .count()
    )
    counts = column(partition_counts_df, "count")
    assert sum(counts) == (START - datetime(1970, 1, 20)).days * 24 + 1
    assert max(counts) < sum(counts) / 3


def test_read_series_pushes_down_symbol_filter(spark, data_dir, tmp_path, plan_of):
    table = series_table(spark, tmp_path)
    table.append(load(spark, data_dir, "hourly_prices"))
    plan = plan_of(table.read_series("spot", "A"))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(symbol,A\)", plan)


def test_filter_by_keys_uses_adaptive_skew_join(spark, plan_of):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    input_df = spark.range(0, 300_000, numPartitions=16).select(
        skewed_key, xxhash64("id").alias("payload")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with overridden(spark, skew_join_conf):
        matched_df = filter_by_keys(input_df, input_df.select("key"))
        assert matched_df.toArrow().num_rows == 300_000
    assert "skew=true" in plan_of(matched_df)


@pytest.mark.parametrize(
    "query",
    [
        ingest.quote_trade_pairing,
        ingest.missed_trade_runs,
        series.hourly_time_weighted,
        series.hourly_revision_history,
        tick_checks.missed_poll_slots,
        tick_checks.watchlist_freshness,
        hourly_checks.superseded_hourly_rows,
        markets.cross_venue_basis,
        markets.cross_venue_asof_quotes,
        markets.benchmark_beta,
    ],
)
def test_plan_has_no_cartesian_product_global_window_or_python_udf(
    spark, data_dir, plan_of, query
):
    plan = plan_of(query(spark, data_dir))
    assert not re.search(
        r"Cartesian|NestedLoop|Python|Sort .*\n.*Exchange SinglePartition", plan
    )
