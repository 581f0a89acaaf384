"""Conform the raw tables: declared schema, rejected rows, quarantine.

A row is rejected when it repeats an earlier row of its table exactly (one
copy is kept), when a key, status, purchase time or amount it carries is
NULL, or when an amount is negative.  Rows whose references point nowhere
are kept: deciding what to do with them is left to later jobs.  Values are
written unchanged.

Copies are collapsed with one aggregate per table, so a row repeated a
million times costs one map-side combine, and the quarantine keeps one row
per group of rejected copies with the number of copies it stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.store import DEFAULT_DATABASE, publish, read_published
from orderlens.sources.tables import SCHEMAS, Tables, read_table, table_path, tables_from_frames

# Columns that must be present (not NULL) wherever a table has them.
REQUIRED = (
    "order_id", "customer_id", "customer_unique_id", "product_id", "update_id",
    "order_status", "order_purchase_timestamp", "price", "freight_value", "payment_value",
)
# Amounts that must not be negative.
NON_NEGATIVE = ("price", "freight_value", "payment_value")


def rejection_reason(df: DataFrame) -> Column:
    """The first rule a row breaks, or NULL for a valid row."""
    reason = F.lit(None).cast("string")
    cols = set(df.columns)
    for c in reversed([c for c in NON_NEGATIVE if c in cols]):
        reason = F.when(F.col(c) < 0, F.lit(f"negative_{c}")).otherwise(reason)
    for c in reversed([c for c in REQUIRED if c in cols]):
        reason = F.when(F.col(c).isNull(), F.lit(f"null_{c}")).otherwise(reason)
    return reason


def conform_table(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split one raw table into its conformed rows and its quarantine.

    The quarantine holds the table's columns, ``reason`` and
    ``rejected_rows`` (how many stored rows the quarantine row stands for).
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_reason", rejection_reason(df))
    valid = grouped.filter(F.col("_reason").isNull())
    conformed = valid.select(*cols)
    invalid = grouped.filter(F.col("_reason").isNotNull()).select(
        *cols, F.col("_reason").alias("reason"), F.col("_copies").alias("rejected_rows")
    )
    repeats = valid.filter(F.col("_copies") > 1).select(
        *cols, F.lit("repeated_row").alias("reason"), (F.col("_copies") - 1).alias("rejected_rows")
    )
    return conformed, invalid.unionByName(repeats)


def check_columns(spark: SparkSession, location: str, name: str) -> None:
    """Fail if the stored table lacks a declared column, which would be read as NULL otherwise."""
    missing = set(SCHEMAS[name].fieldNames()) - set(spark.read.parquet(table_path(location, name)).columns)
    if missing:
        raise ValueError(f"{name} has no column {', '.join(sorted(missing))}")


def load_order_tables(
    spark: SparkSession,
    location: str,
    database: str = DEFAULT_DATABASE,
    tables: tuple[str, ...] = tuple(SCHEMAS),
) -> DataFrame:
    """Read, conform and publish each raw table plus its ``<table>_quarantine``.

    Returns one row per table: rows read, written and rejected.  The size of each
    conformed table is recorded for the optimizer.
    """
    counts = []
    for name in tables:
        check_columns(spark, location, name)
        raw = read_table(spark, location, name)
        conformed, quarantine = conform_table(raw)
        written = publish(conformed, name, database)
        spark.sql(f"ANALYZE TABLE {database}.{name} COMPUTE STATISTICS NOSCAN")
        publish(quarantine, f"{name}_quarantine", database)
        read = raw.count()
        counts.append((name, read, written, read - written))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint")


def conformed_tables(spark: SparkSession, database: str = DEFAULT_DATABASE) -> Tables:
    """The tables that ``load_order_tables`` wrote, for the analyses to read."""
    return tables_from_frames(spark, {name: read_published(spark, name, database) for name in SCHEMAS})


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per reason."""
    return quarantine.groupBy("reason").agg(F.sum("rejected_rows").alias("rows"))

