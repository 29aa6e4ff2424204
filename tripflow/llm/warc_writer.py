"""Write web pages to WARC archives, deduplicating identical payloads."""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import nullcontext
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import text_batch_slices
from tripflow.llm.sparse_join import bloom_filter_join
from tripflow.llm.warc_records import serialise_header, new_file, serialise_record
from tripflow.sources.storage import Storage
from tripflow.workspace import materialize

PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its absolute path. Raise ``FileExistsError`` if it is not empty."""
    storage = Storage(spark)
    if storage.list(folder):
        raise FileExistsError(f"{folder} is not empty.")
    storage.make_folder(folder)
    return storage.absolute(folder)


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _build_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["payload"] is None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or NO_URL
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["first_id"], page["digest"]) if is_revisit else None
        ),
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    return serialise_record(
        fields,
        serialise_header("HTTP/1.1 200 OK", http_headers) + (page["payload"] or b""),
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their ``payload``. Duplicates get a null payload and reference the original by ``first_id``."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads = pages.select("page_id", "url", payload.alias("payload"))
    payloads = payloads.withColumns(
        {"digest": F.sha2("payload", 256), "payload_bytes": F.length("payload")}
    )
    duplicates = (
        payloads.filter(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .filter("pages > 1 AND first_id IS NOT NULL")
    )
    joined = bloom_filter_join(
        payloads,
        materialize(duplicates, "recurring-payloads"),
        {"digest": F.col("digest")},
        "left",
    )
    return joined.withColumn(
        "payload", F.expr("IF(first_id IS NULL OR first_id = page_id, payload, NULL)")
    )


def _write_archive(
    path: str, records: Iterable[bytes], max_bytes: int, monolithic: bool, level: int
) -> int:
    """Write records until their uncompressed size reaches ``max_bytes``, and return the record count."""
    record_count = bytes_written = 0
    with new_file(path) as file, (
        gzip.GzipFile("", "wb", level, file, 0) if monolithic else nullcontext(file)
    ) as stream:
        for record in records:
            stream.write(
                record if monolithic else gzip.compress(record, level, mtime=0)
            )
            record_count, bytes_written = record_count + 1, bytes_written + len(record)
            if bytes_written >= max_bytes:
                break
    return record_count


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    monolithic: bool = False,
    level: int = 6,
) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``). Return the record count per ``archive``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest ID is written as a response and
    the rest as revisits of it. A ``monolithic`` archive is a single gzip stream, which is smaller but not
    splittable; otherwise each record is a gzip member. Task retries are idempotent and rewrite the same files.

    Null HTML becomes an empty payload, and large payloads are not truncated. A null or empty URL becomes
    ``about:blank``, and whitespace in URLs is percent-encoded. A null ID is omitted from its record and ranks last
    when choosing the response. Duplicate rows produce duplicate records. Other columns are ignored, and empty input
    writes no files.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice].to_pylist()
            for batch in batches
            for row_slice in text_batch_slices(batch["payload"])
        )
        records = (
            _build_page_record(page, date)
            for sub_batch in sub_batches
            for page in sub_batch
        )
        for file_index, first_record in enumerate(records):
            path = f"{folder}/pages-{TaskContext.get().partitionId():06}-{file_index:03}.warc.gz"
            record_count = _write_archive(
                path, chain([first_record], records), archive_bytes, monolithic, level
            )
            yield pa.record_batch({"archive": [path], "records": [record_count]})

    sorted_pages = _deduplicate_payloads(pages, min_revisit_bytes).sortWithinPartitions(
        "page_id", "digest", "url"
    )
    return materialize(
        sorted_pages.mapInArrow(write_partition, "archive string, records bigint"),
        "written-archives",
    )
