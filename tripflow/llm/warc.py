"""Make WARC archives splittable and read them through their indexes.

An archive compressed as a single gzip stream can only be read sequentially, by one task. Normalisation does that
once, rewriting each record as a separate gzip member and listing the members in a sidecar index. Any task can then
fetch any record, and filtering the index avoids reading the others.
"""

from __future__ import annotations

import gzip
import io
import json
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import warc_records as records
from tripflow.llm.batches import batch_slices
from tripflow.llm.warc_writer import PAGE_ID_FIELD, create_output_folder
from tripflow.operators.frames import join_aggregate, create_small_df
from tripflow.sources.storage import Storage, escape_glob
from tripflow.workspace import materialize

ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
INDEX_SUFFIX = ".idx"
INDEX_COLUMNS = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 16 + zlib.MAX_WBITS


def _copy_as_gzip_member(
    header: bytes, stream: BinaryIO, archive: BinaryIO, level: int
) -> dict:
    """Copy the record whose header was just read and return its index entry. Incomplete records are not written."""
    fields = records.parse_header_fields(header)
    offset = archive.tell()
    compressor = zlib.compressobj(level, wbits=GZIP_WINDOW)
    chunks = chain([header], records.read_block(stream, fields), [records.RECORD_END])
    archive.write(b"".join([*map(compressor.compress, chunks), compressor.flush()]))
    return {
        "offset": offset,
        "length": archive.tell() - offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
    }


def _rewrite_records(source: BinaryIO, archive: BinaryIO, level: int) -> Iterator[dict]:
    """Copy each record of a plain or gzip stream as one gzip member, and yield its index entry.

    Malformed data is skipped up to the next line that starts a record. The first such error is raised at the end.
    """
    is_gzip = source.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    source.seek(0)
    stream = (
        gzip.GzipFile(fileobj=source, mode="rb")
        if is_gzip
        else io.BufferedReader(source)
    )
    first_error = None
    while stream.peek(1):
        try:
            if header := records.read_header(stream):
                yield _copy_as_gzip_member(header, stream, archive, level)
        except records.CorruptArchiveError as error:
            first_error = first_error or error
    if first_error:
        raise first_error


def _normalise_archive(path: str, folder: str, level: int) -> dict:
    name = path.rpartition("/")[2]
    name = name if name.endswith(".gz") else f"{name}.warc.gz"
    report = {"archive": f"{folder}/{name}", "records": 0, "damage": None}
    with records.new_file(report["archive"] + INDEX_SUFFIX) as index:
        with records.open_file(path) as source, records.new_file(
            report["archive"]
        ) as archive:
            try:
                for entry in _rewrite_records(source, archive, level):
                    index.write(json.dumps({"archive": name, **entry}).encode() + b"\n")
                    report["records"] += 1
            except (
                records.CorruptArchiveError,
                gzip.BadGzipFile,
                zlib.error,
                EOFError,
            ) as error:
                report["damage"] = str(error)
    return report


def _list_archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's ``path``, partitioned by file size. Spark's scan skips empty files, so those are added."""
    patterns = ",".join(f"*{suffix}" for suffix in ARCHIVE_SUFFIXES)
    paths = spark.read.load(
        escape_glob(folder), "binaryFile", pathGlobFilter=f"{{{patterns}}}"
    ).select("path")
    files = (entry for entry in Storage(spark).list(folder) if not entry.is_folder)
    empty_files = [
        (file.path,)
        for file in files
        if file.name.endswith(ARCHIVE_SUFFIXES) and not file.size
    ]
    return (
        paths.union(create_small_df(spark, empty_files, {"path": "string"}))
        if empty_files
        else paths
    )


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite the ``.warc`` and ``.warc.gz`` files in ``source`` into a new ``target`` folder, each with an index.

    Headers and blocks are preserved byte for byte, and a task buffers one compressed record at a time. The
    index has one JSON line per record and is committed only after its archive.

    Returns each new ``archive`` with its ``records`` count and a ``damage`` error message, null for a valid file.
    After a corrupt record or invalid data, parsing resumes at the next line that starts a record, which may be
    embedded in the corrupt record's content. A corrupt gzip stream is read up to the error. An empty file produces
    an empty archive.
    """
    folder = create_output_folder(spark, target)
    report_schema = pa.schema(
        {"archive": pa.string(), "records": pa.int64(), "damage": pa.string()}
    )

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    _normalise_archive(path, folder, level)
                    for path in batch[0].to_pylist()
                ],
                report_schema,
            )

    reports = _list_archive_paths(spark, source).mapInArrow(
        normalise_partition, "archive string, records bigint, damage string"
    )
    return materialize(reports, "archives")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``INDEX_COLUMNS`` for every record in a folder of normalised archives."""
    folder = Storage(spark).absolute(folder)
    reader = spark.read.schema(INDEX_COLUMNS).options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return reader.json(escape_glob(folder)).withColumn(
        "archive", F.concat(F.lit(f"{folder}/"), "archive")
    )


def _fetch_records(entries: list[dict]) -> Iterator[dict]:
    for path, archive_entries in groupby(entries, itemgetter("archive")):
        with io.BufferedReader(
            records.open_file(path), records.CHUNK_BYTES // 8
        ) as archive:
            for entry in archive_entries:
                archive.seek(entry["offset"])
                record = io.BytesIO(
                    zlib.decompress(archive.read(entry["length"]), GZIP_WINDOW)
                )
                fields = records.parse_header_fields(records.read_header(record))
                payload = records.extract_payload(
                    fields, b"".join(records.read_block(record, fields))
                )
                yield {**entry, "headers": list(fields.items()), "payload": payload}


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the record ``headers`` (with lowercase names) and ``payload`` for any subset of index rows."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content_schema = pa.schema(
                {"headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
            )
            for row_slice in batch_slices(batch["length"].to_numpy()):
                fetched = list(_fetch_records(batch[row_slice].to_pylist()))
                yield pa.RecordBatch.from_pylist(
                    fetched, pa.unify_schemas([batch.schema, content_schema])
                )

    entries = index.select([column.split()[0] for column in INDEX_COLUMNS.split(", ")])
    return entries.mapInArrow(
        fetch_partition, f"{INDEX_COLUMNS}, headers map<string, string>, payload binary"
    )


def summarise_captures(records_df: DataFrame) -> DataFrame:
    """Return the ``page_id`` and the stored payload's size and SHA-256 for each response or revisit record.

    A revisit takes its size and digest from the response it ``refers_to``, or nulls if that is not in the input.
    """
    captures = records_df.filter("record_type IN ('response', 'revisit')").select(
        F.col("headers")[PAGE_ID_FIELD.lower()].try_cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        F.expr(
            "IF(record_type = 'revisit', headers['warc-refers-to'], record_id)"
        ).alias("response_id"),
    )
    captures = materialize(captures, "captures")
    responses = captures.filter("record_type = 'response'")
    original = F.min(
        F.struct(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    )
    originals = (
        responses.groupBy("response_id")
        .agg(original.alias("original"))
        .select("response_id", "original.*")
    )
    revisits = captures.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = join_aggregate(revisits, originals, "response_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")
