"""Streaming sources over landed datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devpulse.sources.tables import schema_of


def file_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A dataset's Parquet files as a stream with the table's declared schema.

    The path is given as a one-name pattern so that it matches the dataset
    whether it is a folder of part files or a single file; every file that
    lands there later is picked up once, in arrival order.
    """
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pattern = f"{data_dir.rstrip('/')}/{table}.parque[t]"
    return reader.parquet(pattern)
