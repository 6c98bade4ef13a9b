"""Queries for key-based lookups, table maintenance, retention and export."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom import schemas
from tickloom.jobs import export, maintenance, mislabelled, retention
from tickloom.jobs.incremental import IncrementalRefresh
from tickloom.operators.keyed import filter_by_keys
from tickloom.plans import feeds
from tickloom.plans.hourly import standard_series, replace_nan_with_null
from tickloom.queries import shared_sql
from tickloom.queries.shared_sql import (
    FRESH_HOURS_CTE,
    HOURLY_COLUMNS,
    STORED_HOURS_CTE,
    TICKS_CTE,
    format_per_price,
)
from tickloom.queries.workspace import (
    create_hourly_table,
    create_tick_table,
    create_seeded_hourly_table,
    stored_ticks,
)
from tickloom.schemas import HOURLY_SCHEMA, PERP, SPOT
from tickloom.sources.datasets import load, load_keys
from tickloom.sources.scratch import create_scratch_dir

TICK_RETENTION_CUTOFF = date(2024, 3, 1)
AMENDED_AT = datetime(2024, 3, 31, tzinfo=UTC)


def symbol_tick_history(
    spark: SparkSession, data_dir: str, venue: str = SPOT, symbol: str = "ZORVKRD"
) -> DataFrame:
    """Return a symbol's full tick history, numbered in timestamp order."""
    return feeds.get_symbol_history(load(spark, data_dir, "ticks"), venue, symbol)


SYMBOL_HISTORY_SQL = f"""WITH {TICKS_CTE}
SELECT row_number() OVER (ORDER BY ts, poll_id, landed_at, ask_price, bid_price, last_price)
         AS tick_no, *
FROM t WHERE venue = 'spot' AND symbol = 'ZORVKRD'"""


def ticks_by_poll_keys(
    spark: SparkSession, data_dir: str, key_list: str = "audit"
) -> DataFrame:
    """Return the ticks whose poll ID is in the given key list."""
    poll_keys_df = load_keys(spark, data_dir, key_list, "poll_id")
    return filter_by_keys(load(spark, data_dir, "ticks"), poll_keys_df)


AUDITED_TICKS_SQL = f"""WITH {TICKS_CTE}
SELECT * FROM t WHERE poll_id IN (SELECT poll_id FROM key_lists WHERE list_name = 'audit')"""


def hourly_by_symbol_keys(
    spark: SparkSession, data_dir: str, key_list: str = "extract"
) -> DataFrame:
    """Return stored hourly rows for the symbols in a key list, including superseded versions."""
    hourly_df = replace_nan_with_null(load(spark, data_dir, "hourly_prices"))
    matched_df = filter_by_keys(
        hourly_df, load_keys(spark, data_dir, key_list, "symbol")
    )
    return matched_df.select("row_version", *HOURLY_SCHEMA.names)


EXTRACTED_HOURS_SQL = f"""WITH {STORED_HOURS_CTE}
SELECT * FROM stored WHERE symbol IN (SELECT symbol FROM key_lists WHERE list_name = 'extract')"""


def hourly_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table deduplicated to the latest row version per series and hour."""
    hourly_table = create_seeded_hourly_table(spark, data_dir)
    maintenance.drop_superseded(hourly_table)
    return hourly_table.read()


NEWEST_HOURS_SQL = (
    f"WITH {STORED_HOURS_CTE} SELECT {HOURLY_COLUMNS}, row_version FROM newest"
)


def delete_ticks_by_keys(
    spark: SparkSession, data_dir: str, key_list: str = "retract"
) -> DataFrame:
    """Delete the ticks whose poll ID is in the given key list and return the remaining ticks."""
    tick_table = stored_ticks(spark, data_dir)
    maintenance.delete_by_keys(
        tick_table, load_keys(spark, data_dir, key_list, "poll_id")
    )
    return tick_table.read().select(*schemas.TICKS_SCHEMA.names)


UNRETRACTED_TICKS_SQL = f"""WITH {TICKS_CTE}
SELECT * FROM t ANTI JOIN (FROM key_lists WHERE list_name = 'retract') USING (poll_id)"""


def update_ticks_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a batch of price corrections and return the updated tick table."""
    tick_table = stored_ticks(spark, data_dir)
    maintenance.correct_ticks(tick_table, load(spark, data_dir, "tick_corrections"))
    return tick_table.read().select(*schemas.CORRECTED_TICKS_SCHEMA.names)


CORRECTED_TICKS_SQL = f"""WITH {TICKS_CTE},
fixes AS (FROM tick_corrections
          QUALIFY correction_id = max(correction_id) OVER (PARTITION BY poll_id, symbol))
SELECT t.* REPLACE ({format_per_price("coalesce(fixes.{p}, t.{p}) AS {p}")}), correction_id
FROM t LEFT JOIN fixes USING (poll_id, symbol)"""


def purge_delisted_series(
    spark: SparkSession, data_dir: str, key_list: str = "delist"
) -> DataFrame:
    """Purge symbols from the tick and hourly tables and report removed and retained row counts."""
    tables = {
        "ticks": stored_ticks(spark, data_dir),
        "hourly_prices": create_seeded_hourly_table(spark, data_dir),
    }
    return maintenance.purge_symbols(
        tables, load_keys(spark, data_dir, key_list, "symbol")
    )


PURGE_REPORT_SQL = """
WITH marked AS (
  SELECT *, symbol IN (SELECT symbol FROM key_lists WHERE list_name = 'delist') IS TRUE AS goes
  FROM (SELECT 'ticks' AS table_name, venue, symbol FROM ticks
        UNION ALL SELECT 'hourly_prices', venue, symbol FROM hourly_prices))
SELECT table_name, venue, count(*) FILTER (goes) AS rows_removed,
       count(*) FILTER (NOT goes) AS rows_kept,
       count(DISTINCT symbol) FILTER (goes) AS symbols_removed
FROM marked GROUP BY ALL"""


def tick_changes_to_hourly(
    spark: SparkSession, data_dir: str, amended_at: datetime = AMENDED_AT
) -> DataFrame:
    """Return the hourly table after applying retractions, corrections and a purge mid-ingestion.

    The changes apply to ticks that landed before ``amended_at``. Later ticks are appended
    unchanged.
    """
    ticks_df = load(spark, data_dir, "ticks")
    is_before_cutoff = col("landed_at") < amended_at
    tick_table = create_tick_table(spark)
    hourly_table = create_hourly_table(spark)
    refresh = IncrementalRefresh(hourly_table)
    tick_table.append(ticks_df.filter(is_before_cutoff))
    refresh.follow(tick_table)
    maintenance.amend_history(
        tick_table,
        hourly_table,
        retracted=load_keys(spark, data_dir, "retract", "poll_id"),
        corrections=load(spark, data_dir, "tick_corrections"),
        delisted=load_keys(spark, data_dir, "delist", "symbol"),
    )
    tick_table.append(ticks_df.filter(~is_before_cutoff))
    refresh.follow(tick_table)
    return hourly_table.read().select(*HOURLY_SCHEMA.names)


AMENDED_SERIES_SQL = f"""WITH {TICKS_CTE},
fixes AS (FROM tick_corrections
          QUALIFY correction_id = max(correction_id) OVER (PARTITION BY poll_id, symbol)),
remaining AS (
  SELECT * FROM t
  ANTI JOIN (SELECT poll_id FROM key_lists WHERE list_name = 'retract') USING (poll_id)
  ANTI JOIN (SELECT symbol FROM key_lists WHERE list_name = 'delist') USING (symbol)
  WHERE landed_at < TIMESTAMP '2024-03-31'),
amended AS (
  SELECT r.* REPLACE ({format_per_price("coalesce(fixes.{p}, r.{p}) AS {p}")})
  FROM remaining r LEFT JOIN fixes USING (poll_id, symbol)
  UNION ALL SELECT * FROM t WHERE landed_at >= TIMESTAMP '2024-03-31'),
{shared_sql.build_standard_series_cte("hours", "amended")}
SELECT * FROM hours"""


def mislabelled_tick_repair(
    spark: SparkSession, data_dir: str, venue: str = PERP, symbol: str = "XZORVK"
) -> DataFrame:
    """Quarantine and return ticks that duplicate the given series' prices under another symbol."""
    quarantine_table = mislabelled.open_quarantine_table(
        spark, create_scratch_dir(spark, "quarantine")
    )
    mislabelled.quarantine_mislabelled(
        stored_ticks(spark, data_dir), quarantine_table, venue, symbol
    )
    return quarantine_table.read().select(*schemas.TICKS_SCHEMA.names, "source_poll_id")


MISLABELLED_TICKS_SQL = f"""WITH {TICKS_CTE},
originals AS (SELECT ts, ask_price, bid_price, last_price, min(poll_id) AS source_poll_id
              FROM t WHERE venue = 'perp' AND symbol = 'XZORVK' GROUP BY ALL)
SELECT t.*, source_poll_id FROM t JOIN originals o
  ON t.ts = o.ts AND t.ask_price IS NOT DISTINCT FROM o.ask_price
 AND t.bid_price IS NOT DISTINCT FROM o.bid_price AND t.last_price IS NOT DISTINCT FROM o.last_price
WHERE venue = 'perp' AND symbol != 'XZORVK'
  AND coalesce(t.ask_price, t.bid_price, t.last_price) IS NOT NULL"""


def tick_retention_rollup(
    spark: SparkSession, data_dir: str, before: date = TICK_RETENTION_CUTOFF
) -> DataFrame:
    """Expire ticks older than ``before`` and return their archived hourly summaries."""
    tick_table = stored_ticks(spark, data_dir)
    return retention.expire_ticks(
        tick_table, create_scratch_dir(spark, "archive"), before
    )


ARCHIVED_SUMMARIES_SQL = f"""WITH {TICKS_CTE}
SELECT venue, symbol, hour_ts, count(*) AS tick_count, min(ts) AS first_ts, max(ts) AS last_ts,
       count(ask_price) AS ask_count, sum(ask_price) AS ask_sum,
       count(bid_price) AS bid_count, sum(bid_price) AS bid_sum,
       count(last_price) AS last_count, sum(last_price) AS last_sum
FROM usable WHERE ts < TIMESTAMP '2024-03-01' GROUP BY ALL"""


def hourly_after_retention(
    spark: SparkSession, data_dir: str, before: date = TICK_RETENTION_CUTOFF
) -> DataFrame:
    """Rebuild the standard hourly series from the archived summaries and the retained ticks."""
    tick_table = stored_ticks(spark, data_dir)
    retention.expire_ticks(tick_table, create_scratch_dir(spark, "archive"), before)
    return standard_series(retention.summarise_full_history(tick_table))


STANDARD_SERIES_SQL = f"WITH {FRESH_HOURS_CTE} SELECT * FROM fresh"


def hourly_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hourly table partitioned by series and return a summary of each partition."""
    export_dir = create_scratch_dir(spark, "export")
    export.export_series(load(spark, data_dir, "hourly_prices"), export_dir)
    return export.describe_export(spark, export_dir)


EXPORT_CONTENTS_SQL = f"""WITH {STORED_HOURS_CTE}
SELECT venue, symbol, count(*) AS hour_count, min(hour_ts) AS first_hour,
       max(hour_ts) AS last_hour, count(last_price) AS priced_hours
FROM newest GROUP BY ALL"""
