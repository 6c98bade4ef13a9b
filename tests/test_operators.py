"""Test operators against brute-force results, using low thresholds to exercise large-input paths."""

import re
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, groupby, pairwise
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, lit

from tests.builders import START, to_decimal, make_dataframe, make_hourly_row
from tests.comparison import assert_same_rows
from tickloom.operators import blocks, keyed, ordered, thinning
from tickloom.operators.asof import asof_join
from tickloom.operators.clipping import compute_clipped_means
from tickloom.operators.overlap import find_overlapping_pairs
from tickloom.operators.thinning import simplify_polyline
from tickloom.plans.hourly import reconciled
from tickloom.schemas import (
    LONG,
    PRICE_TYPE,
    STRING,
    TIMESTAMP,
    VERSIONED_HOURLY_SCHEMA,
    build_schema,
)


def table(spark, rows, **column_types):
    return make_dataframe(
        spark,
        [dict(zip(column_types, row, strict=True)) for row in rows],
        build_schema(**column_types),
    )


def test_filter_by_keys_handles_large_duplicate_and_empty_key_lists(spark):
    keys_df = table(spark, [(key,) for key in [*range(1, 4501), 7, None, -1]], id=LONG)
    assert keyed.filter_by_keys(spark.range(1, 5001), keys_df).count() == 4500
    assert keyed.filter_by_keys(spark.range(1, 5001), keys_df.limit(0)).count() == 0


def test_keep_last_takes_all_columns_from_latest_row(spark):
    versions = [("a", 1, 10, 1), ("a", 3, None, 3), ("a", 2, 11, None), ("b", 1, 20, 1)]
    input_df = table(spark, versions, key=STRING, version=LONG, x=LONG, y=LONG)
    latest_rows = keyed.keep_last(
        input_df, ["key"], "version", count_as="versions"
    ).collect()
    assert_same_rows(latest_rows, [("a", 3, None, 3, 3), ("b", 1, 20, 1, 1)])


def test_merge_prefers_incoming_rows_even_with_nulls(spark):
    stored_df = make_dataframe(
        spark,
        [make_hourly_row(0, 1.0, 1), make_hourly_row(1, 2.0, 2)],
        VERSIONED_HOURLY_SCHEMA,
    )
    incoming_df = make_dataframe(
        spark,
        [make_hourly_row(1, None, None), make_hourly_row(2, 3.0, None)],
        VERSIONED_HOURLY_SCHEMA,
    )
    merged_df = reconciled(
        stored_df.selectExpr("*", "false AS superseded"), incoming_df, stored_df
    )
    rows = merged_df.select(
        "hour_idx", "last_price", "row_version", "change_kind"
    ).collect()
    assert_same_rows(
        rows, [(1, 1.0, 1, None), (2, None, 3, "update"), (3, 3.0, 3, "insert")]
    )


def test_skewed_key_is_split_into_ordered_blocks(spark):
    input_df = spark.range(50_000, numPartitions=4).selectExpr(
        "id", "'hot' AS key", "0 AS same"
    )
    block_stats = (
        blocks.with_block_ids(input_df, ["key"], ["same", "id"], block_rows=500)
        .groupBy("_block")
        .agg(
            F.min("id").alias("low"),
            F.max("id").alias("high"),
            count("*").alias("size"),
        )
        .orderBy("_block")
        .collect()
    )
    assert sum(block.size for block in block_stats) == 50_000
    assert max(block.size for block in block_stats) < 5_000
    assert all(earlier.high < later.low for earlier, later in pairwise(block_stats))


@pytest.mark.parametrize("block_rows", [4, 100_000])
def test_row_number_sorts_nulls_last_and_numbers_duplicates_consecutively(
    spark, block_rows
):
    rng = Random(1)
    rows = [
        (rng.choice("ab"), *rng.choices([None, *range(9)], k=2)) for _ in range(300)
    ]
    rows += [("a", 4, 4)] * 150
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    expected = [
        (row_number, *row)
        for _, group in groupby(sorted_rows, key=lambda row: row[0])
        for row_number, row in enumerate(group, 1)
    ]
    input_df = table(spark, rows, key=STRING, x=LONG, y=LONG)
    numbered_df = ordered.with_row_number(
        input_df, ["key"], ["x", "y"], "number", block_rows
    )
    assert_same_rows(numbered_df.collect(), expected)


@pytest.mark.parametrize("block_rows", [3, 100_000])
def test_distinct_with_next_finds_next_row_across_blocks(spark, block_rows):
    times = sorted([*range(0, 200, 3), 30, 30, 90])
    input_df = table(
        spark, [(key, time) for key in "ab" for time in times], key=STRING, time=LONG
    )
    with_next_df = ordered.distinct_with_next(
        input_df, ["key"], ["time"], "next", block_rows
    )
    expected = [
        (key, *pair) for key in "ab" for pair in pairwise([*sorted(set(times)), None])
    ]
    assert_same_rows(
        with_next_df.select("key", "time", "next.time").collect(), expected
    )


def test_distinct_in_blocks_deduplicates_before_shuffle(spark, capsys):
    input_df = spark.range(300_000).selectExpr("'hot' AS key", "least(id, 99) AS x")
    distinct_df = blocks.distinct_in_blocks(input_df, ["key"], ["x"], block_rows=5_000)
    assert sorted(row.x for row in distinct_df.collect()) == list(range(100))
    distinct_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) == 100


def test_results_are_exact_when_input_exceeds_max_boundaries(spark):
    input_df = spark.range(blocks.MAX_BOUNDARIES + 5_000).withColumn("key", lit("hot"))
    totals_df = ordered.with_preceding_sum(
        input_df, ["key"], ["id"], lit(1), "before", block_rows=1
    )
    assert (
        totals_df.filter(col("before") == col("id")).count()
        == blocks.MAX_BOUNDARIES + 5_000
    )
    with_next_df = ordered.distinct_with_next(
        input_df, ["key"], ["id"], "next", block_rows=1
    )
    assert (
        with_next_df.filter("next.id = id + 1").count() == blocks.MAX_BOUNDARIES + 4_999
    )


@pytest.mark.parametrize("block_rows", [2, 15, 100_000])
def test_constant_runs_are_merged_across_blocks(spark, block_rows):
    rng = Random(2)
    rows, expected = [], []
    for key in "abc":
        values = [
            v for _ in range(60) for v in [rng.randrange(2)] * rng.choice([1, 1, 2, 9])
        ]
        rows += [(key, time, value) for time, value in enumerate(values)]
        runs = [
            list(run) for _, run in groupby(range(len(values)), key=values.__getitem__)
        ]
        for run_number, run in enumerate((run for run in runs if len(run) >= 5), 1):
            expected.append(
                (key, run_number, run[0], run[-1], len(run), values[run[0]])
            )
    rng.shuffle(rows)
    input_df = table(spark, rows, key=STRING, time=LONG, value=LONG)
    runs = ordered.find_constant_runs(
        input_df, ["key"], ["time"], ["value"], 5, block_rows
    )
    assert_same_rows(runs.collect(), expected)


@pytest.mark.parametrize("block_rows", [2, 100_000])
def test_asof_join_matches_brute_force(spark, block_rows):
    rng = Random(3)
    tolerance = timedelta(minutes=10)
    times = [None, *(START + timedelta(minutes=minute) for minute in range(0, 600, 5))]
    left_rows, right_rows = (
        [
            (rng.choice(["a", "b", None]), rng.choice(times), value)
            for value in range(size)
        ]
        for size in (400, 150)
    )
    left_rows += left_rows[:50]

    def find_asof_match(key, time):
        if key is None or time is None:
            return None, None
        candidates = [
            (t, value) for k, t, value in right_rows if k == key and t is not None
        ]
        return max(
            (c for c in candidates if time - tolerance <= c[0] <= time),
            default=(None, None),
        )

    joined_df = asof_join(
        table(spark, left_rows, key=STRING, asked=TIMESTAMP, request=LONG),
        table(spark, right_rows, key=STRING, offered=TIMESTAMP, offer=LONG),
        ["key"],
        "asked",
        "offered",
        tolerance,
        block_rows,
    )
    assert_same_rows(
        joined_df.collect(), [(*row, *find_asof_match(*row[:2])) for row in left_rows]
    )


def exact_sigma_clip(values):
    remaining, passes = [Fraction(value) for value in values], 0
    while True:
        mean = sum(remaining) / len(remaining)
        sum_of_squares = sum((value - mean) ** 2 for value in remaining)
        inliers = [
            value
            for value in remaining
            if (value - mean) ** 2 * (len(remaining) - 1) <= 9 * sum_of_squares
        ]
        if len(inliers) == len(remaining):
            return len(values), len(remaining), passes, float(mean)
        remaining, passes = inliers, passes + 1


@pytest.mark.parametrize("max_values_in_row", [2, 10_000])
def test_sigma_clipping_matches_exact_arithmetic(spark, max_values_in_row):
    rng = Random(4)
    groups = {
        "single": [5],
        "equal": [5] * 30,
        "exactly three sigmas": [0.3] * 17 + [0.2, 0.4],
        "just beyond": [0.3] * 18 + [0.2, 0.4],
        "one by one": [0] * 20 + [1, -100, 10_000],
        "tiny steps on a huge price": ["9999999999.00000001"] * 20
        + ["9999999999.00000002"],
        "huge outlier among tiny prices": ["0.000001"] * 20
        + ["0.00000101", "9999999999"],
        **{str(i): [rng.paretovariate(4) for _ in range(25)] for i in range(8)},
    }
    groups = {
        key: [to_decimal(value) for value in values] for key, values in groups.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    input_df = table(spark, rows, key=STRING, price=PRICE_TYPE)
    clipped_df = compute_clipped_means(input_df, ["key"], "price", 3, max_values_in_row)
    assert_same_rows(
        clipped_df.collect(), [(key, *exact_sigma_clip(v)) for key, v in groups.items()]
    )


def test_overlapping_pairs_match_brute_force(spark):
    rng = Random(5)
    items_by_owner = {
        (scope, f"o{owner}"): {i for i in range(14) if rng.random() < 0.9 / (1 + i / 3)}
        for scope in "xy"
        for owner in range(16)
    }
    items_by_owner |= {
        ("x", f"copy{owner}"): set(range(100, 140)) for owner in range(3)
    }
    expected = [
        (a[0], a[1], b[1], len(shared), min(shared), max(shared))
        for a, b in combinations(sorted(items_by_owner), 2)
        if a[0] == b[0] and len(shared := items_by_owner[a] & items_by_owner[b]) >= 3
    ]
    rows = [(*owner, item) for owner, items in items_by_owner.items() for item in items]
    owner_items_df = table(
        spark, rows + rows[:40], scope=STRING, name=STRING, item=LONG
    )
    pairs_df = find_overlapping_pairs(
        owner_items_df, ["scope"], "name", ["item"], 3, holders_per_task=4
    )
    assert_same_rows(pairs_df.collect(), expected)


def test_items_shared_by_all_owners_do_not_cause_join_explosion(spark):
    owners_df = spark.range(100_000).withColumn("scope", lit("x"))
    rare_item = greatest("id", lit(1))
    owner_items_df = owners_df.withColumn(
        "item", explode(array(lit(-1), lit(-2), rare_item))
    )
    pairs_df = find_overlapping_pairs(owner_items_df, ["scope"], "id", ["item"], 3)
    assert pairs_df.collect() == [("x", 0, 1, 3, -2, 1)]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(0, 30), st.integers(95, 105), min_size=1, max_size=9)
)
def test_simplify_polyline_finds_smallest_subset_within_tolerance(series):
    times, values = map(np.array, zip(*sorted(series.items()), strict=True))
    tolerance = 0.020001

    def is_valid_simplification(indices):
        interpolated = np.interp(times, times[indices], values[indices])
        has_endpoints = indices[0] == 0 and indices[-1] == len(times) - 1
        return has_endpoints and all(abs(interpolated - values) <= tolerance * values)

    retained_indices = simplify_polyline(times.tolist(), values.tolist(), tolerance)
    assert is_valid_simplification(retained_indices)
    for size in range(1, len(retained_indices)):
        assert not any(
            is_valid_simplification(list(subset))
            for subset in combinations(range(len(times)), size)
        )


def test_simplify_polyline_needs_few_scans_for_flat_series_with_jump():
    values = [1.0] * 8700 + [1.5] * 60
    with patch.object(
        thinning, "_admissible_ends", wraps=thinning._admissible_ends
    ) as scan_spy:
        assert simplify_polyline(range(len(values)), values, 0.005) == [
            0,
            8699,
            8700,
            8759,
        ]
    assert scan_spy.call_count < 10
