"""Tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderlens.sources.tables import SCHEMAS


def file_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of ``<folder>/<table>.parquet``, a file or a folder that new files are added to."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The pattern also finds a single file, which a stream cannot be opened on by its own path.
    return reader.parquet(f"{folder.rstrip('/')}/{table}.parque[t]")


def run_until_caught_up(writer: DataStreamWriter, state: str) -> None:
    """Process all files that are there now; progress is kept below ``state``."""
    writer.option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start().awaitTermination()
