"""Row counts and control totals for reconciling a job's changes to the tick table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tickloom.functions.times import utc_date
from tickloom.schemas import PRICE_SUM_TYPE


def compute_daily_totals(ticks_df: DataFrame) -> DataFrame:
    """Count rows and sum last prices per venue and date of ``ts``, including null dates."""
    return ticks_df.groupBy("venue", utc_date("ts").alias("tick_date")).agg(
        count("*").alias("row_count"),
        F.sum("last_price").cast(PRICE_SUM_TYPE).alias("last_price_sum"),
    )


def build_load_report(stored_df: DataFrame, added_df: DataFrame) -> DataFrame:
    """Report row counts per venue and date before and after a load.

    ``stored_df`` is the table after the load, so it already includes ``added_df``.
    """
    report_df = _merge_row_counts(
        compute_daily_totals(stored_df), compute_daily_totals(added_df), "rows_added"
    )
    return report_df.withColumn(
        "rows_before", col("rows_after") - col("rows_added")
    ).select(
        "venue",
        "tick_date",
        "rows_before",
        "rows_added",
        "rows_after",
        "last_price_sum",
    )


def build_rewrite_report(
    stored_df: DataFrame, totals_before_df: DataFrame
) -> DataFrame:
    """Compare row counts per venue and date with an earlier ``compute_daily_totals`` result."""
    return _merge_row_counts(
        compute_daily_totals(stored_df), totals_before_df, "rows_before"
    )


def _merge_row_counts(
    totals_df: DataFrame, other_totals_df: DataFrame, count_col: str
) -> DataFrame:
    counts_df = other_totals_df.select(
        "venue", "tick_date", col("row_count").alias(count_col)
    )
    return (
        totals_df.unionByName(counts_df, allowMissingColumns=True)
        .groupBy("venue", "tick_date")
        .agg(
            zeroifnull(F.max(count_col)).alias(count_col),
            zeroifnull(F.max("row_count")).alias("rows_after"),
            F.max("last_price_sum").alias("last_price_sum"),
        )
    )
