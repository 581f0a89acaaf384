"""The raw marketplace tables and the bundle the analyses read from.

A location holds one Parquet dataset per table (a file or a folder of files),
named after the table.  Tables are read with declared schemas, so a file whose
columns drift fails loudly instead of changing the analyses' types.

Input assumptions, as the analyses rely on them:

* ids, purchase timestamps and money amounts are not NULL; only the customer
  city and the product category may be missing;
* rows that repeat a table's key are exact copies of one delivered row, so
  every analysis counts such copies once (``distinct`` over the key and the
  columns it reads);
* an order line is one unit: there is no quantity column, and distinct lines
  of one order are separate purchases, never merged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT, INT, STRING = LongType(), IntegerType(), StringType()
MONEY, TS_NTZ = DecimalType(18, 2), TimestampNTZType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Declared schemas of the raw tables.
SCHEMAS: dict[str, StructType] = {
    "customer_records": _schema(
        ("customer_id", BIGINT), ("customer_unique_id", BIGINT), ("customer_zip_code_prefix", STRING),
        ("customer_city", STRING), ("customer_state", STRING),
    ),
    "shop_orders": _schema(
        ("order_id", BIGINT), ("customer_id", BIGINT), ("order_status", STRING),
        ("order_purchase_timestamp", TS_NTZ), ("order_approved_at", TS_NTZ),
        ("order_delivered_customer_date", TS_NTZ), ("order_estimated_delivery_date", TS_NTZ),
    ),
    "order_items": _schema(
        ("order_id", BIGINT), ("order_item_id", INT), ("product_id", BIGINT), ("seller_id", BIGINT),
        ("shipping_limit_date", TS_NTZ), ("price", MONEY), ("freight_value", MONEY),
    ),
    "products": _schema(
        ("product_id", BIGINT), ("product_category_name", STRING), ("product_name_length", INT),
        ("product_description_length", INT), ("product_photos_qty", INT), ("product_weight_g", INT),
        ("product_length_cm", INT), ("product_height_cm", INT), ("product_width_cm", INT),
    ),
    "order_payments": _schema(
        ("order_id", BIGINT), ("payment_sequential", INT), ("payment_type", STRING),
        ("payment_installments", INT), ("payment_value", MONEY),
    ),
    "order_status_updates": _schema(
        ("update_id", BIGINT), ("order_id", BIGINT), ("order_status", STRING),
        ("updated_at", TS_NTZ), ("received_at", TS_NTZ),
    ),
    "category_translation": _schema(
        ("product_category_name", STRING), ("product_category_name_english", STRING),
    ),
}

# Columns whose equality makes two rows copies of one delivered row.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "customer_records": ("customer_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "products": ("product_id",),
    "order_payments": ("order_id", "payment_sequential"),
    "order_status_updates": ("received_at", "update_id"),
    "category_translation": ("product_category_name",),
}

# The five tables the profiling analyses describe, in report order.
ANALYSED_TABLES = ("customer_records", "shop_orders", "order_items", "products", "order_payments")


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one raw table as stored, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def distinct_rows(df: DataFrame, table: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """The table's distinct rows, projected to ``columns``.

    The key columns are always kept in the projection, so copies collapse to
    one row while distinct rows that share other values stay apart.  The
    ``distinct`` is a hash aggregate with a map-side partial step, so even a
    row repeated millions of times is reduced before the shuffle.
    """
    cols = list(dict.fromkeys([*ROW_KEYS[table], *columns]))
    return df.select(*cols).distinct()


@dataclass
class Tables:
    """The raw tables of one location plus the conventions the analyses use.

    ``delivered_status`` is the status value that counts as a completed sale.
    Comparing the raw status with it (instead of relabelling) lets Spark push
    the filter into the Parquet scan.
    """

    spark: SparkSession
    location: str
    delivered_status: str = "delivered"
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def raw(self, name: str) -> DataFrame:
        """A table as stored, copies included."""
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.location, name)

    # Distinct-row views of the tables, narrowed to what analyses read.
    def customers(self, *columns: str) -> DataFrame:
        cols = columns or ("customer_unique_id", "customer_city", "customer_state")
        return distinct_rows(self.raw("customer_records"), "customer_records", cols)

    def orders(self, *columns: str, delivered_only: bool = False) -> DataFrame:
        df = self.raw("shop_orders")
        if delivered_only:
            df = df.filter(F.col("order_status") == F.lit(self.delivered_status))
        cols = columns or ("customer_id", "order_status", "order_purchase_timestamp")
        return distinct_rows(df, "shop_orders", cols)

    def items(self, *columns: str) -> DataFrame:
        cols = columns or ("product_id", "price", "freight_value")
        return distinct_rows(self.raw("order_items"), "order_items", cols)

    def products(self, *columns: str) -> DataFrame:
        cols = columns or ("product_category_name",)
        return distinct_rows(self.raw("products"), "products", cols)

    def payments(self, *columns: str) -> DataFrame:
        cols = columns or ("payment_value",)
        return distinct_rows(self.raw("order_payments"), "order_payments", cols)

    def status_updates(self, *columns: str) -> DataFrame:
        cols = columns or ("order_id", "order_status", "updated_at")
        return distinct_rows(self.raw("order_status_updates"), "order_status_updates", cols)

    def translation(self) -> DataFrame:
        return distinct_rows(
            self.raw("category_translation"), "category_translation", ("product_category_name_english",)
        )

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy of the bundle that reads some tables from given DataFrames."""
        merged = dict(self.overrides)
        merged.update(frames)
        return Tables(self.spark, self.location, self.delivered_status, merged)


def load_tables(spark: SparkSession, location: str, delivered_status: str = "delivered") -> Tables:
    """Bind the raw tables stored at ``location``."""
    return Tables(spark, location, delivered_status)


def tables_from_frames(spark: SparkSession, frames: dict[str, DataFrame], delivered_status: str = "delivered") -> Tables:
    """Bind tables given as DataFrames (for example read from a catalog)."""
    return Tables(spark, "", delivered_status, dict(frames))
