"""Write pages to WARC 1.1 archives (ISO 28500) and read them back.

Each record is a separate gzip member, so it can be fetched by offset and size. Tasks write uniquely named files, and
Spark commits a manifest of them to ``_files`` in the folder. Orphaned files from failed tasks are not in the manifest
and are never read. Executors access the folder through Arrow's file systems.
"""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelworks.llm.batches import CHUNK_BYTES, ROW_BYTES, Batches, iter_chunks
from reelworks.llm.capture_index import format_utc_timestamp
from reelworks.llm.corpus import text_or_empty
from reelworks.operators.relational import join_skew_aware, union_all, with_group_totals
from reelworks.sources.files import Folder

FILE_BYTES = 256 << 20
GZIP_LEVEL = 4
READ_BYTES = 16 << 10

NO_URL = "about:blank"
NO_DATE = "1970-01-01T00:00:00Z"
DATE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
BLANK_LINE = b"\r\n\r\n"

# Maps output columns to record header fields. Fields without the WARC prefix are specific to this library.
WARC_FIELDS = {
    "page_id": "Page-ID",
    "url": "WARC-Target-URI",
    "fetched_at": "WARC-Date",
    "record_type": "WARC-Type",
    "payload_bytes": "Payload-Length",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "Refers-To-Page-ID",
}


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or a record does not match its header."""


def write_archives(
    pages: DataFrame,
    folder: str,
    file_bytes: int = FILE_BYTES,
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record for each row of ``page_id``, ``url``, ``html`` and, if present, ``fetched_at`` in UTC.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    and the others as revisits. Rows that tie for that id are all responses, and null ids sort last. Null html becomes
    an empty payload, a null URL becomes ``about:blank``, a missing timestamp becomes the Unix epoch, and invalid URL
    characters are percent-encoded. Other columns are ignored. Fails if the folder already contains archives.
    """
    fetched_at = (
        format_utc_timestamp(pages, "fetched_at")
        if "fetched_at" in pages.columns
        else F.lit(None)
    )
    date = F.concat(F.translate(fetched_at, " ", "T"), F.lit("Z"))
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.make_valid_utf8("url"), F.lit(NO_URL)).alias("url"),
        F.coalesce(date, F.lit(NO_DATE)).alias("date"),
    )
    records = pages.select(
        capture.alias("capture"), text_or_empty("html").cast("binary").alias("text")
    )
    # Deduplicate on SHA-256, because the SHA-1 digest stored in the records is vulnerable to collision attacks.
    first_capture = F.min(F.when(F.isnotnull("capture.page_id"), F.col("capture")))
    records = with_group_totals(
        records.withColumn("content", F.sha2("text", 256)),
        ["content"],
        "capture",
        original=first_capture,
    )
    is_revisit = F.expr("NOT capture.page_id <=> original.page_id") & (
        F.length("text") >= min_revisit_bytes
    )
    records = records.select(
        "capture", "text", F.when(is_revisit, F.col("original")).alias("original")
    )

    target = Folder(pages.sparkSession, folder)
    records.mapInArrow(
        partial(_write, target.uri, file_bytes), "file string"
    ).write.parquet(target / "_files/list")


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read all records, returning the ``WARC_FIELDS`` columns plus ``file``, ``offset``, ``size`` and ``payload``.

    A revisit has a null payload, but its length and digest describe the full payload. The digest of every response is
    verified, and a corrupt archive fails the job.
    """
    source = Folder(spark, folder)
    manifest = spark.read.schema("file string").parquet(source / "_files/list")
    schema = (
        ", ".join(f"{name} string" for name in WARC_FIELDS)
        + ", file string, offset long, size long, payload binary"
    )
    records = manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        partial(_read, source.uri, with_payloads), schema
    )
    parsed_cols = {
        name: F.col(name).cast("long")
        for name in ("page_id", "payload_bytes", "refers_to")
    }
    parsed_cols["fetched_at"] = F.to_timestamp_ntz("fetched_at", F.lit(DATE_PATTERN))
    parsed_cols["payload_digest"] = F.substring_index("payload_digest", ":", -1)
    return (
        records.withColumns(parsed_cols)
        if with_payloads
        else records.withColumns(parsed_cols).drop("payload")
    )


def fetch_pages(requested: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Fetch ``page_id``, ``url``, ``fetched_at`` and the full ``payload`` for the ``requested`` rows of ``index``.

    Both inputs have the schema of ``read_archives`` without payloads. Only the required records are read, by offset,
    and payloads are never shuffled. A revisit resolves to the payload of its response, or null if that response is
    missing from the index. Duplicate rows are preserved, and other columns are ignored.
    """
    page_cols = ["page_id", "url", "fetched_at"]
    join_keys = ["refers_to", "payload_digest"]
    location = F.struct("file", "offset", "size")
    is_response = F.col("record_type").eqNullSafe("response")
    responses = index.where(is_response).withColumn("refers_to", F.col("page_id"))
    responses = responses.groupBy(join_keys).agg(F.min(location).alias("place"))
    requested_responses = requested.where(is_response).select(
        *page_cols, location.alias("place")
    )
    revisits = join_skew_aware(
        requested.where(~is_response).select(*page_cols, *join_keys),
        responses,
        join_keys,
    )
    page_locations = union_all([requested_responses, revisits]).select(
        "place.*", F.struct(*page_cols).alias("page")
    )

    schema = requested.select(
        *page_cols, F.lit(None).cast("binary").alias("payload")
    ).schema.toNullable()
    fetch = partial(
        _fetch_partition,
        Folder(requested.sparkSession, folder).uri,
        to_arrow_schema(schema),
    )
    # Include the page in the partition key to spread the revisits of a single response across tasks.
    partitioned = page_locations.repartitionByRange("file", "offset", "page")
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(fetch, schema)


def _payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(capture: dict, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, [*capture.values(), digest]))).urn}>"


def _serialise_record(capture: dict, text: bytes, original: dict | None) -> bytes:
    digest = _payload_digest(text)
    block = HTTP_HEADER_TEMPLATE % len(text) + (b"" if original else text)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": quote(capture["url"], string.punctuation),
        "WARC-Payload-Digest": digest,
        "Page-ID": capture["page_id"],
        "Payload-Length": len(text),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Target-URI": quote(original["url"], string.punctuation),
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + BLANK_LINE + block + BLANK_LINE, GZIP_LEVEL, wbits=31
    )


def _write(uri: str, file_bytes: int, batches: Batches) -> Batches:
    fs, folder = FileSystem.from_uri(uri)
    records = (
        _serialise_record(**row)
        for chunk in iter_chunks(batches)
        for row in chunk.to_pylist()
    )
    for first_record in records:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(
            f"{folder}/{file_name}", compression=None, buffer_size=1 << 20
        ) as stream:
            for record in chain([first_record], records):
                stream.write(record)
                if stream.tell() >= file_bytes:
                    break
        yield pa.record_batch({"file": [file_name]})


def _iter_gzip_members(
    stream: pa.NativeFile, file_name: str, offset: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, size and content of each gzip member in a stream that starts at ``offset`` in its file."""
    data = stream.read(READ_BYTES)
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        parts = []
        size = 0
        while not decompressor.eof:
            if not data:
                raise CorruptArchiveError(
                    f"{file_name} ends inside the record at {offset}"
                )
            parts.append(decompressor.decompress(data))
            size += len(data) - len(decompressor.unused_data)
            data = decompressor.unused_data or stream.read(READ_BYTES)
        yield offset, size, b"".join(parts)
        offset += size


def _parse_records(
    stream: pa.NativeFile, file_name: str, with_payloads: bool, start_offset: int = 0
) -> Iterator[tuple]:
    for offset, size, record in _iter_gzip_members(stream, file_name, start_offset):
        header, _, block = record.partition(BLANK_LINE)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        payload = block[: int(fields["Content-Length"])].partition(BLANK_LINE)[2]
        is_response = fields["WARC-Type"] == "response"
        if is_response and _payload_digest(payload) != fields["WARC-Payload-Digest"]:
            raise CorruptArchiveError(
                f"the record at {offset} of {file_name} does not match its digest"
            )
        yield *map(fields.get, WARC_FIELDS.values()), file_name, offset, size, (
            payload if is_response and with_payloads else None
        )


def _read(uri: str, with_payloads: bool, batches: Batches) -> Batches:
    fs, folder = FileSystem.from_uri(uri)
    extra_fields = {
        "file": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
        "payload": pa.binary(),
    }
    schema = pa.schema(dict.fromkeys(WARC_FIELDS, pa.string()) | extra_fields)
    for file_name in (name for batch in batches for name in batch["file"].to_pylist()):
        with fs.open_input_stream(
            f"{folder}/{file_name}", compression=None, buffer_size=1 << 20
        ) as stream:
            yield from _batch_by_payload_size(
                _parse_records(stream, file_name, with_payloads), schema
            )


def _fetch_partition(uri: str, schema: pa.Schema, batches: Batches) -> Batches:
    fs, folder = FileSystem.from_uri(uri)

    def iter_pages() -> Iterator[tuple]:
        for file_name, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
        ):
            if file_name is None:
                yield from ((*row["page"].values(), None) for row in rows)
                continue
            with fs.open_input_file(f"{folder}/{file_name}") as file:
                for (offset, size), group in groupby(
                    rows, itemgetter("offset", "size")
                ):
                    ((*_, payload),) = _parse_records(
                        pa.BufferReader(file.read_at(size, offset)),
                        file_name,
                        True,
                        offset,
                    )
                    yield from ((*row["page"].values(), payload) for row in group)

    return _batch_by_payload_size(iter_pages(), schema)


def _batch_by_payload_size(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    """Group rows into batches of about ``CHUNK_BYTES``, sized by the payload in each row's last field."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += ROW_BYTES + len(row[-1] or b"")
        if buffer_bytes >= CHUNK_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
