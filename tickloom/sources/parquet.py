"""Parquet settings shared by tables and intermediate results."""

from pyspark.sql import DataFrame, DataFrameWriter

from tickloom.schemas import STRING

_OPTIONS = {
    # On tick data, zstd halves the file size compared with the default codec and is no slower.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Timestamps, IDs and prices have high cardinality, so dictionary encoding only slows writes.
    "parquet.enable.dictionary": "false",
}


def create_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Create a Parquet writer with light compression and dictionary encoding for strings only."""
    string_columns = [field.name for field in df.schema if field.dataType == STRING]
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": "true" for name in string_columns
    }
    return df.write.format("parquet").options(**_OPTIONS, **dictionary_options)
