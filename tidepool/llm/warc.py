"""A content-addressed archive of web captures.

The archive is two tables. ``payloads`` holds the bytes of every different payload once, under its
SHA-256 digest. ``records`` holds for each capture the exact header block of its WARC record and the
digest of its payload. Joining them on the digest gives back the original records byte for byte.
A capture whose payload another capture already has becomes a ``revisit`` record that refers to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.scratch import scratch_folder
from tidepool.sources.tables import read_input

# Shorter payloads are cheaper to keep than to refer to.
MIN_REVISIT_BYTES = 100
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, value: Column) -> Column:
    """A header line, or NULL for a NULL value; concat_ws leaves such lines out."""
    return F.concat(F.lit(f"{name}: "), value)


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, root: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write the captures ``pages`` (page_id, url, html) as an archive under the new folder ``root``.

    A NULL html is an empty payload. Of captures with equal payloads of at least
    ``MIN_REVISIT_BYTES`` bytes, that with the smallest page_id is the response and the others
    revisit it; repeated rows of that page_id are responses too. A capture without page_id has no
    record id, and never serves as the response for others unless none of them has one. Control
    characters in an url are left out of the header. The payload bytes are stored once either way.
    A digest that stands for two different payloads fails the write.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    captures = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    (
        captures.groupBy("digest")
        .agg(F.min("payload").alias("payload"), F.min(F.xxhash64("payload")).alias("low"), F.max(F.xxhash64("payload")).alias("high"))
        .select("digest", F.when(F.col("low") == F.col("high"), F.col("payload"))
                .otherwise(F.raise_error(F.lit("two payloads share a digest")).cast("binary")).alias("payload"))
        .write.parquet(f"{root}/payloads")
    )
    slim = captures.select("page_id", "url", "digest", F.octet_length("payload").alias("size"))
    first = slim.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first_page"))
    revisits = F.col("first_page").isNotNull() & ~F.col("first_page").eqNullSafe(F.col("page_id"))
    length = F.lit(len(HTTP_HEADER)) + F.when(revisits, 0).otherwise(F.col("size"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        _line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Date", F.lit(captured_at)),
        _line("WARC-Target-URI", F.regexp_replace("url", r"\p{Cntrl}", "")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("WARC-Refers-To", F.when(revisits, _record_id(F.col("first_page")))),
        _line("WARC-Profile", F.when(revisits, REVISIT_PROFILE)),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", length.cast("string")), F.lit("\r\n"),
    )
    records = slim.join(first, "digest", "left").select("digest", header.alias("header"))
    records.write.parquet(f"{root}/records")


def _field(name: str, pattern: str) -> Column:
    return F.nullif(F.regexp_extract("header", f"\r\n{name}: {pattern}\r\n", 1), F.lit(""))


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """The records of an archive: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``header`` and
    ``digest`` as their headers have them."""
    return spark.read.parquet(f"{root}/records").select(
        _field("WARC-Record-ID", "<urn:page:(-?[0-9]+)>").cast("long").alias("page_id"),
        _field("WARC-Target-URI", "([^\r\n]*)").alias("url"), _field("WARC-Type", "([a-z]+)").alias("record_type"),
        _field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"), "header", "digest",
    )


def rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The original captures: the columns of ``read_records``, the ``payload`` of each, for revisits
    that of the page they refer to, and the bytes of the WARC ``record``."""
    own = F.when(F.col("record_type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    record = F.concat(F.col("header").cast("binary"), F.lit(HTTP_HEADER).cast("binary"), own, F.lit("\r\n\r\n").cast("binary"))
    return read_records(spark, root).join(spark.read.parquet(f"{root}/payloads"), "digest").withColumn("record", record)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then rebuild all captures from the archive and report them, with size and digest
    computed anew from the rebuilt payload."""
    root = scratch_folder(spark, "web_archive")
    write_archive(read_input(spark, folder, "pages"), root)
    return rebuild(spark, root).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        "record_type", "refers_to",
    )
