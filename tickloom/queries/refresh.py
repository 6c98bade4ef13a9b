"""Queries that refresh or repair the stored hourly table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.times import utc_instant
from tickloom.jobs import refresh
from tickloom.jobs.incremental import IncrementalRefresh
from tickloom.operators.resample import HOURLY_RESAMPLER
from tickloom.queries.shared_sql import (
    FRESH_HOURS_CTE,
    HOURLY_COLUMNS,
    NEW_TICKS_CTE,
    STORED_HOURS_CTE,
    TICKS_CTE,
    build_interpolation_cte,
    format_per_price,
    build_standard_series_cte,
)
from tickloom.queries.workspace import (
    create_hourly_table,
    create_seeded_hourly_table,
    stored_ticks,
    load_venue_polls,
)
from tickloom.schemas import HOURLY_SCHEMA
from tickloom.sources.datasets import load
from tickloom.sources.scratch import create_scratch_dir


def hourly_refresh_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed hours, as the scheduled refresh does, and return the hourly table."""
    hourly_table = create_seeded_hourly_table(spark, data_dir)
    refresh.upsert_hours(
        HOURLY_RESAMPLER.summarise(load(spark, data_dir, "ticks")), hourly_table
    )
    return hourly_table.read().select(*HOURLY_SCHEMA.names)


UPSERTED_HOURS_SQL = f"""WITH {FRESH_HOURS_CTE}, {STORED_HOURS_CTE}
SELECT * FROM fresh
UNION ALL SELECT {HOURLY_COLUMNS} FROM newest ANTI JOIN fresh USING (venue, symbol, hour_ts)"""


def hourly_refresh_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each series that has ticks, keep the others, and return the hourly table."""
    hourly_table = create_seeded_hourly_table(spark, data_dir)
    refresh.replace_series(
        HOURLY_RESAMPLER.summarise(load(spark, data_dir, "ticks")), hourly_table
    )
    return hourly_table.read().select(*HOURLY_SCHEMA.names)


REPLACED_SERIES_SQL = f"""WITH {FRESH_HOURS_CTE}, {STORED_HOURS_CTE}
SELECT * FROM fresh
UNION ALL SELECT {HOURLY_COLUMNS} FROM newest ANTI JOIN fresh USING (venue, symbol)"""


def polls_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both venues' polls into the tick history, then refresh and return the hourly table."""
    hourly_table = create_hourly_table(spark)
    refresh.run_ingest_and_refresh(
        load_venue_polls(spark, data_dir),
        load(spark, data_dir, "watchlist"),
        stored_ticks(spark, data_dir),
        hourly_table,
        load_id=data_dir,
    )
    return hourly_table.read().select(*HOURLY_SCHEMA.names)


FULL_CYCLE_SQL = f"""WITH {TICKS_CTE}, {NEW_TICKS_CTE},
all_ticks AS (SELECT * FROM t UNION ALL BY NAME SELECT * FROM new_ticks),
{build_standard_series_cte("fresh", "all_ticks")}
SELECT * FROM fresh"""


def hourly_incremental_changes(
    spark: SparkSession, data_dir: str, last_refresh: date = date(2024, 3, 25)
) -> DataFrame:
    """Return the hourly rows changed by applying ticks that arrived since ``last_refresh``."""
    ticks = load(spark, data_dir, "ticks")
    is_new = col("landed_at") >= utc_instant(last_refresh)
    job = IncrementalRefresh(create_hourly_table(spark))
    job.add(HOURLY_RESAMPLER.summarise(ticks.filter(~is_new)), "history")
    return job.add_and_list_changes(
        HOURLY_RESAMPLER.summarise(ticks.filter(is_new)), f"since {last_refresh}"
    )


_PRICE_CHANGED_EXPRS = format_per_price(
    "coalesce(abs(o.{p} - n.{p}) > 1e-9 * abs(n.{p}), (o.{p} IS NULL) <> (n.{p} IS NULL))"
)
CHANGED_HOURS_SQL = f"""WITH {FRESH_HOURS_CTE},
known_then AS (SELECT * FROM t WHERE landed_at < TIMESTAMP '2024-03-25'),
{build_standard_series_cte("earlier", "known_then")}
SELECT *, 'insert' AS change_kind FROM fresh ANTI JOIN earlier USING (venue, symbol, hour_ts)
UNION ALL SELECT *, 'delete' FROM earlier ANTI JOIN fresh USING (venue, symbol, hour_ts)
UNION ALL SELECT n.*, 'update' FROM fresh n JOIN earlier o USING (venue, symbol, hour_ts)
WHERE true IN (o.hour_idx <> n.hour_idx, {_PRICE_CHANGED_EXPRS})"""


def hourly_range_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 3),
    last_day: date = date(2024, 2, 14),
) -> DataFrame:
    """Backfill an inclusive date range from ticks and return the hourly table."""
    summaries = HOURLY_RESAMPLER.summarise(load(spark, data_dir, "ticks"))
    return refresh.backfill(
        summaries, create_seeded_hourly_table(spark, data_dir), first_day, last_day
    )


BACKFILLED_HOURS_SQL = f"""WITH {FRESH_HOURS_CTE}, {STORED_HOURS_CTE},
chosen AS (SELECT * FROM fresh WHERE hour_ts::DATE BETWEEN '2024-01-03' AND '2024-02-14')
SELECT *, true AS rebuilt FROM chosen
UNION ALL
SELECT {HOURLY_COLUMNS}, false FROM newest ANTI JOIN chosen USING (venue, symbol, hour_ts)"""


def zero_fill_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate zero-filled hours in the stored perp series without reading ticks."""
    hourly_prices = load(spark, data_dir, "hourly_prices")
    return refresh.repair_zero_fill(
        hourly_prices, create_scratch_dir(spark, "repaired")
    )


REPAIRED_PERP_HOURS_SQL = f"""WITH {STORED_HOURS_CTE},
present AS (
  SELECT venue, symbol, hour_ts, hour_idx,
         {format_per_price("CASE WHEN isfinite({p}) AND {p} <> 0 THEN {p} END AS {p}")}
  FROM newest WHERE venue = 'perp'),
marked AS (SELECT *, ask_price IS NULL OR bid_price IS NULL OR last_price IS NULL AS had_gap
           FROM present),
{build_interpolation_cte("repaired", "marked", "symbol", "epoch_us(hour_ts)")}
SELECT * FROM repaired"""
