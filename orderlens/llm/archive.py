"""A content-addressed web archive: payloads stored once by SHA-256, headers apart.

The archive is two Parquet tables in one folder.  ``payloads`` holds each
different payload once under its digest.  ``headers`` holds the exact WARC
header block of every record with the digest it points to.  Joining the two gives
the original records back, and the digest is checked again on the way.

Null html is an empty payload.  Records with equal payloads of at least
``MIN_REVISIT_BYTES`` are one response, that of the smallest page_id (null last),
and revisits; a repeated row is a record of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import new_folder

MIN_REVISIT_BYTES = 100
CRLF = "\r\n"


def _header_block() -> Column:
    """WARC and HTTP headers of a record; a revisit carries no payload bytes of its own."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        "payload_bytes",
        F.lit(CRLF + CRLF),
    )
    revisit = F.col("record_type") == "revisit"
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    lines = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\\r\\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(
            revisit,
            F.concat(
                F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{CRLF}"),
                F.lit("WARC-Refers-To: <urn:page:"),
                F.coalesce(F.col("refers_to").cast("string"), F.lit("")),
                F.lit(">"),
            ),
        ),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), block_bytes),
    )
    return F.concat(lines, F.lit(CRLF + CRLF), http)


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into a new archive folder."""
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    hashed.select("digest", "payload").dropDuplicates(["digest"]).write.option("compression", "zstd").parquet(
        f"{folder}/payloads"
    )
    hashed.select(
        "page_id",
        "url",
        "digest",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.monotonically_increasing_id().alias("record"),
    ).write.parquet(f"{folder}/captures")
    captures = spark.read.parquet(f"{folder}/captures")
    order = F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", "record")
    firsts = (
        captures.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
    )
    revisit = F.col("first").isNotNull() & (F.col("first.record") != F.col("record"))
    typed = captures.join(firsts, "digest", "left").select(
        "page_id",
        "url",
        "digest",
        "payload_bytes",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first.page_id")).alias("refers_to"),
    )
    typed.select("page_id", "digest", _header_block().alias("header")).write.parquet(f"{folder}/headers")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: page_id, digest, header and full payload.

    Fails if a stored payload no longer has its digest.
    """
    stored = spark.read.parquet(f"{folder}/payloads")
    checked = stored.select(
        "digest",
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
        .alias("payload"),
    )
    return spark.read.parquet(f"{folder}/headers").join(checked, "digest")


def header_value(name: str) -> Column:
    """A field of the WARC part of ``header``, null if it is absent."""
    found = F.regexp_extract(F.substring_index("header", CRLF + CRLF, 1), f"(?m)^{name}: (.*?)\\r?$", 1)
    return F.nullif(found, F.lit(""))


def archive_report(pages: DataFrame) -> DataFrame:
    """Archive all pages in a new folder on shared storage and describe what reads back."""
    spark = pages.sparkSession
    folder = new_folder(spark, "archive")
    write_archive(pages, folder)
    return read_records(spark, folder).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.substring_index(header_value("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header_value("WARC-Type").alias("record_type"),
        F.nullif(F.regexp_extract(header_value("WARC-Refers-To"), "([0-9-]+)>", 1), F.lit(""))
        .cast("long")
        .alias("refers_to"),
    )
