"""Tables that batches change: every batch has a folder of its own, and the latest row of a key counts.

A batch that is processed again, after a stop at any point, writes its own folder
anew, so nothing is lost or counted twice and no batch rewrites what others wrote.
A table format with ``MERGE`` can take the same rows as upserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from orderlens.plans.store import read_or_empty

BATCH = "batch"


class ChangeTable:
    """Rows written batch by batch below ``folder``; ``key`` names the columns that identify a row."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str, key: tuple[str, ...] = ()):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = key

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write the rows of a batch, in place of an earlier attempt, and read them back."""
        path = f"{self.folder}/{BATCH}={batch_id}"
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def all_rows(self) -> DataFrame:
        """Every row of every batch, with its batch number."""
        return read_or_empty(self.spark, self.folder, StructType([*self.schema.fields]).add(BATCH, LongType()))

    def latest(self) -> DataFrame:
        """For each key the row that the latest batch wrote."""
        row = F.max_by(F.struct(*self.schema.fieldNames()), BATCH).alias("row")
        return self.all_rows().groupBy(*self.key).agg(row).select("row.*")
