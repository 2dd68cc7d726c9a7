"""WARC archives of web pages in which equal payloads are stored once.

Headers are grouped by payload digest.  The first page of each payload becomes a
``response`` record; the others become ``revisit`` records that refer to it and
carry no payload.  Archives are written and read by Spark's text source, so they
can lie in any store that Spark reaches, and split like other text files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.settings import cut_lineage

_RECORD_END = "\r\n\r\n"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# An extension field with a value that no page written before the archive can hold,
# so records can be told apart without reading files from their start.
_MARK = "Tidemark-Archive"


def base32_sha1(payload: Column) -> Column:
    """The bare upper-case base-32 SHA-1 digest of a binary column."""
    digits = F.sha1(payload)
    letters = []
    for i in range(32):  # five bits each, taken from the two hexadecimal digits around them
        digit, bit = divmod(5 * i, 4)
        pair = F.conv(F.substring(digits, digit + 1, 2), 16, 10).cast("int")
        value = F.shiftright(pair, 3 - bit).bitwiseAND(31)
        letters.append(F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), value + 1, F.lit(1)))
    return F.concat(*letters)


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` to pages.

    ``pages`` has ``page_id``, ``url`` and ``html``; the payload is ``html`` in
    UTF-8, empty for null.  Of equal payloads of at least ``least_bytes`` the
    page with the smallest id (null last) is the response and the others revisit
    it, repeated rows of that page included.  The html of revisits becomes null.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", "html").withColumn(
        "payload_bytes", F.octet_length(payload).cast("long")
    ).withColumn("payload_digest", base32_sha1(payload))
    long_enough = F.col("payload_bytes") >= least_bytes
    counted = pages.where(long_enough).groupBy("payload_digest", "page_id").agg(F.count("*").alias("rows"))
    first = F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "rows"))
    repeats = cut_lineage(
        counted.groupBy("payload_digest").agg(first.alias("first"), F.sum("rows").alias("all"))
        .where(F.col("all") > 1)
        .select(
            F.col("payload_digest").alias("_digest"), F.col("first.page_id").alias("_first"),
            (F.col("first.rows") > 1).alias("_tied"),
        ),
        "web_archive",
    )
    joined = pages.join(repeats, (F.col("payload_digest") == F.col("_digest")) & long_enough, "left")
    is_first = F.col("_digest").isNull() | F.equal_null("page_id", "_first")
    tied = F.coalesce(F.col("_tied") & is_first, F.lit(False))
    # Only repeated rows of a first page need an order among themselves.
    number = F.row_number().over(Window.partitionBy("payload_digest", "page_id").orderBy("url"))
    typed = joined.where(~tied).withColumn("_response", is_first).unionByName(
        joined.where(tied).withColumn("_response", number == 1)
    )
    return typed.select(
        "page_id", "url", F.when(F.col("_response"), F.coalesce("html", F.lit(""))).alias("html"),
        "payload_bytes", "payload_digest",
        F.when(F.col("_response"), "response").otherwise("revisit").alias("record_type"),
        F.when(~F.col("_response"), F.col("_first")).alias("refers_to"),
    )


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one record per page as plain WARC files to the new folder ``path``.

    Files aren't compressed: Spark compresses a file as one stream, while WARC
    tools expect each record to be compressed by itself.
    """
    mark = uuid.uuid4().hex
    name = lambda page_id: F.concat(F.lit(f"<urn:uuid:{uuid.UUID(mark)}#"), page_id.cast("string"), F.lit(">"))
    block = F.concat(F.lit(_HTTP_HEAD), F.coalesce("html", F.lit("")))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    head = [
        F.lit(f"WARC/1.1\r\n{_MARK}: {mark}\r\n"),
        field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", F.coalesce(name(F.col("page_id")), F.lit(f"<urn:uuid:{uuid.UUID(mark)}>"))),
        field("WARC-Date", F.lit(f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        field("Tidemark-Payload-Length", F.col("payload_bytes")),
        field("WARC-Profile", F.when(F.col("record_type") == "revisit", _IDENTICAL)),
        field("WARC-Refers-To", name(F.col("refers_to"))),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block)),
    ]
    record = F.concat(*(F.coalesce(line, F.lit("")) for line in head), F.lit("\r\n"), block)
    resolve_revisits(pages, least_bytes).select(record.alias("value")).write.option(
        "lineSep", _RECORD_END
    ).option("compression", "none").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of the one archive that ``write_archive`` wrote to the folder ``path``.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and
    ``payload_digest`` (of the full payload, for revisits too), ``refers_to``
    and ``html`` (null for revisits).
    """
    schema = (
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
        "refers_to long, html string"
    )
    mark = spark.read.text(path).where(F.col("value").startswith(f"{_MARK}: ")).first()
    if mark is None:
        return spark.createDataFrame([], schema)
    records = spark.read.option("lineSep", f"WARC/1.1\r\n{mark[0].strip()}\r\n").text(path).where("value != ''")
    head = F.substring_index("value", _RECORD_END, 1)
    field = lambda name, pattern="(.*)": F.nullif(
        F.regexp_extract(F.concat(F.lit("\n"), head), f"\n{name}: {pattern}", 1), F.lit("")
    )
    skipped = F.length(head) + len(_RECORD_END) + len(_HTTP_HEAD)
    html = F.substring(F.col("value"), skipped + 1, F.length("value") - skipped - len(_RECORD_END))
    return records.select(
        field("WARC-Record-ID", "<[^#>]*#(-?[0-9]+)>").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"),
        field("Tidemark-Payload-Length").cast("long").alias("payload_bytes"),
        field("WARC-Payload-Digest", "sha1:(.*)").alias("payload_digest"),
        field("WARC-Refers-To", "<[^#>]*#(-?[0-9]+)>").cast("long").alias("refers_to"),
        F.when(field("WARC-Type") == "response", html).alias("html"),
    )
