"""Reading input tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Narrow rows that are broadcast at once.
BROADCAST_ROWS = 200_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table on shared storage and read it back.

    This cuts the lineage with files that outlive any executor, and gives
    values such as partition numbers one fixed evaluation.  What the write
    shuffled is not needed again and leaves the executors' disks at once.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def part_count(*tables: DataFrame) -> int:
    """Into how many parts materialized tables of narrow rows are cut, so that each part can be broadcast.

    Wide rows, such as texts, are looked up part by part.  They stay where they are,
    while a join with a whole large table would shuffle all of them at once.
    """
    return max(1, *(-(-table.count() // BROADCAST_ROWS) for table in tables))


def in_part(part: int, parts: int, *key: str) -> Column:
    """Whether a row belongs to this part, which its key decides."""
    return F.pmod(F.xxhash64(*key), F.lit(parts)) == part


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a materialized table of narrow rows for broadcast if it has at most ``max_rows``.

    The rows are counted first; a larger table is left to an ordinary shuffled
    join, whose skewed partitions Spark splits.
    """
    return F.broadcast(table) if table.count() <= max_rows else table
