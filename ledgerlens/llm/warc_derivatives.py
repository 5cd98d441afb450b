"""Metadata and plain-text records derived from archived web responses.

Every response gives two records that refer to it: ``metadata`` (status, source
headers, title and links as JSON) and ``conversion`` (the page's text). Both keep
the response's address, date and payload digest. Record ids are derived from the
response's id, so a repeated build gives the same records.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.html_blocks import read_page
from ledgerlens.session import ship_package

CONTENT = {"metadata": "application/json", "conversion": "text/plain; charset=UTF-8"}


def split_message(message: str | None) -> tuple[str, list[list[str]], str]:
    """Status line, headers in order (names may repeat) and body of an HTTP message."""
    head, _, body = (message or "").partition("\r\n\r\n")
    status, *lines = head.split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return status, [[name.strip(), value.strip()] for name, _, value in pairs], body


def describe(uri: str | None, message: str | None) -> tuple[str, str]:
    """The contents of both records of a response."""
    status, headers, body = split_message(message)
    page = read_page(body)
    links = []
    for link in page.links:
        try:
            links.append(urljoin(uri or "", link))
        except ValueError:  # such as an unclosed bracket in a host
            links.append(link)
    about = {"status": status, "headers": headers, "title": page.title, "links": links}
    return json.dumps(about, ensure_ascii=False), "\n".join(b.text for b in page.blocks)


def _record_id(*parts: Column | str) -> Column:
    digest = F.md5(F.concat_ws("\n", *parts).cast("binary"))
    cuts = [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(digest, a, n) for a, n in cuts]), F.lit(">"))


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records per response: ``record_type``, ``record_id``, ``refers_to`` and contents.

    ``responses`` has ``record_id``, ``target_uri``, ``date``, ``payload_digest``
    and ``message`` (HTTP status line, headers and body); other columns pass
    through. A null or empty message gives records with empty contents.
    """
    ship_package(responses.sparkSession)
    kept = [c for c in responses.columns if c != "message"]
    own = ["record_type", "refers_to", "content_type", "content", "block_digest", "content_length"]
    rows = responses.select(F.struct(*kept).alias("row"), "target_uri", "message")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(*x) for x in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            about, text = zip(*found) if found else ([], [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(about, pa.string()), pa.array(text, pa.string())],
                                             names=["row", "metadata", "conversion"])

    schema = rows.select("row", F.lit("").alias("metadata"), F.lit("").alias("conversion")).schema
    records = rows.mapInArrow(run, schema).select("row", F.explode(F.array(
        *[F.struct(F.lit(k).alias("record_type"), F.lit(kind).alias("content_type"), F.col(k).alias("content"))
          for k, kind in CONTENT.items()])).alias("r"))
    body = F.col("r.content").cast("binary")
    return records.select(
        _record_id("row.record_id", "r.record_type").alias("record_id"), "r.record_type",
        F.col("row.record_id").alias("refers_to"),
        *[F.col(f"row.`{c}`") for c in kept if c not in ("record_id", *own)],
        "r.content_type", "r.content", F.concat(F.lit("sha256:"), F.sha2(body, 256)).alias("block_digest"),
        F.octet_length(body).cast("long").alias("content_length"))


def write_records(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC text files."""
    headers = {"WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
               "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Refers-To-Payload-Digest": "payload_digest",
               "WARC-Block-Digest": "block_digest", "Content-Type": "content_type", "Content-Length": "content_length"}
    lines = [F.concat(F.lit(f"{name}: "), F.col(c).cast("string")) for name, c in headers.items()]
    record = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), "content")
    records.select(record).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
