"""Web archives (WARC 1.1) without repeated payloads.

Pages are written as WARC records by Spark's own text writer: a record ends with two line
breaks, which serve as the writer's line separator. So archives can lie in any store
Spark writes to, and a lost task leaves no half-written file behind. Headers are shuffled
by payload digest; of equal payloads the one with the smallest id is stored as a response,
and the others become revisit records that refer to it.

Every record begins with a header that names its archive. Reading splits files at that
line, which no payload can hold by chance, so large files are read in parallel pieces.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.llm.staging import staged

MIN_REVISIT_BYTES = 100  # smaller payloads are stored again: a revisit would not be shorter
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _first_lines(archive: str) -> str:
    return f"WARC/1.1\r\nWARC-Archive-ID: <urn:uuid:{archive}>\r\n"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.url_encode(page_id.cast("string")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, captured_at: dt.datetime | None = None) -> str:
    """Write ``pages(page_id, url, html)`` as a new archive in folder ``path``; returns its id.

    The payload is the html in UTF-8; null counts as empty. Of records with equal payloads
    of at least 100 bytes, the one with the smallest ``page_id`` is a response and the others
    revisit it; smaller ones are all responses. Rows that repeat the smallest id with the same
    payload are responses too. A null url is left out of the headers, as are line breaks in it.
    An empty table gives an archive without records.
    """
    archive = str(uuid.uuid4())
    date = (captured_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select("page_id", "url", body.alias("payload")).withColumns(
        {"digest": F.sha2(F.col("payload").cast("binary"), 256), "bytes": F.octet_length("payload")}
    )
    # One row per repeated payload. Once written, its size is known, and Spark sends it to the
    # pages if it is small, or else shuffles them.
    originals = staged(
        pages.where(F.col("bytes") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "original"),
        "originals",
    )
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes").cast("string"), F.lit(_END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit(_first_lines(archive)),
        field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", _record_id(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.regexp_replace(F.col("url").cast("string"), r"[\r\n]+", "")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("WARC-Refers-To", F.when(revisit, _record_id(F.col("original")))),
        field("WARC-Profile", F.when(revisit, F.lit(_PROFILE))),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit(_END), F.col("block"),
    )
    written = pages.join(originals, "digest", "left").withColumn("block", block).select(record.alias("value"))
    written.write.option("lineSep", _END).text(path)
    return archive


def read_archive(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """The records of archive ``archive`` in folder ``path``.

    Returns ``record_id, record_type, url, digest, refers_to, payload``; ids are those of the
    pages. The payload is binary, and null for a revisit (see ``resolve_revisits``).
    """
    first = _first_lines(archive)
    raw = spark.read.option("lineSep", _END + first).text(path).where("value <> ''")
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?:^|\n){name}: ([^\r\n]*)", 1), F.lit(""))
    page = lambda name: F.url_decode(F.regexp_extract(field(name), "^<urn:page:(.*)>$", 1))
    parsed = raw.withColumn("head", F.substring_index(F.col("value"), _END, 1)).withColumn(
        "block",
        F.substr(F.col("value").cast("binary"), F.octet_length("head") + len(_END) + 1, field("Content-Length").cast("int")),
    )
    http_bytes = F.octet_length(F.substring_index(F.col("block").cast("string"), _END, 1)) + len(_END)
    return parsed.select(
        page("WARC-Record-ID").alias("record_id"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("url"),
        F.regexp_extract(field("WARC-Payload-Digest"), "^sha256:(.*)$", 1).alias("digest"),
        page("WARC-Refers-To").alias("refers_to"),
        F.when(field("WARC-Type") == "response", F.substr(F.col("block"), http_bytes + 1, F.octet_length("block"))).alias("payload"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Describe every record's full payload: revisits get their original response's.

    Returns ``record_id, record_type, url, refers_to, payload_bytes, payload_digest``; the
    digest is computed from the payload that was read.
    """
    described = records.withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)}
    ).drop("payload", "digest")
    responses = described.where("record_type = 'response'")
    originals = responses.dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    revisits = described.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    return responses.unionByName(revisits.join(originals, "refers_to", "left"))
