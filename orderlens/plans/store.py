"""Publishing results as named tables.

Each write goes to a new folder; then one ``ALTER TABLE ... SET LOCATION`` makes it
the table's contents.  Readers find either the previous or the new version, never
a part of one, and a rerun replaces the contents instead of appending.  Nothing is
deleted: pruning old versions is left to the storage's retention policy.

The folder of every version is also recorded beside the versions, so a session whose
catalog does not know the table still finds the latest one.  Tables live below the
session's warehouse folder, which a cluster sets to shared storage.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_DATABASE = "orderlens"
VERSION = "path string, published_at timestamp"


def read_or_empty(spark: SparkSession, path: str, schema, file_format: str = "parquet") -> DataFrame:
    """The files below ``path``, or no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).format(file_format).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _folder(spark: SparkSession, name: str, database: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}.db/{name}"


def _layout(spark: SparkSession, table: str) -> tuple:
    details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return spark.table(table).dtypes, details.get("Num Buckets"), details.get("Bucket Columns")


def publish(
    df: DataFrame,
    name: str,
    database: str = DEFAULT_DATABASE,
    key: str | None = None,
    properties: dict[str, str] | None = None,
) -> int:
    """Write ``df`` as the new contents of ``database.name``; return its row count.

    With ``key`` the table is bucketed by that column into as many buckets as the
    session has shuffle partitions, so later joins and totals by the key need no
    exchange.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    version = uuid.uuid4().hex
    path = f"{_folder(spark, name, database)}/version-{version}"
    if key:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    else:
        writer = df.write
    table, written = f"{database}.{name}", f"{database}.{name}_{version}"
    writer.format("parquet").option("path", path).saveAsTable(written)
    rows = spark.table(written).count()
    if spark.catalog.tableExists(table) and _layout(spark, table) == _layout(spark, written):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.sql(f"DROP TABLE {written}")
    else:  # first version, or the columns have changed
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"ALTER TABLE {written} RENAME TO {table}")
    if properties:
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({pairs})")
    record = spark.createDataFrame([(path, datetime.datetime.now())], VERSION)
    record.coalesce(1).write.mode("append").json(f"{_folder(spark, name, database)}/versions")
    return rows


def published(df: DataFrame, name: str, database: str = DEFAULT_DATABASE, key: str | None = None) -> DataFrame:
    """Publish ``df`` and read the table back."""
    publish(df, name, database, key)
    return df.sparkSession.table(f"{database}.{name}")


def read_published(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> DataFrame | None:
    """The current version of a published table, or None if there is none."""
    if spark.catalog.tableExists(f"{database}.{name}"):
        return spark.table(f"{database}.{name}")
    versions = read_or_empty(spark, f"{_folder(spark, name, database)}/versions", VERSION, "json")
    latest = versions.agg(F.max_by("path", "published_at")).first()[0]
    return spark.read.parquet(latest) if latest else None


def run_report(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """One row per written result with its row count."""
    return spark.createDataFrame(counts, "result_name string, row_count bigint")
