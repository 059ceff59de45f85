"""Read and write WARC archives of web pages, deduplicating payloads with revisit records."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pedalflow.llm.corpus import NULL_ID_RANK, sanitise_utf8
from pedalflow.llm.warc_format import encode_record, gzip_member, read_records
from pedalflow.operators.skew import salted_join
from pedalflow.sources.scratch import lookup_table

MIN_REVISIT_BYTES = 100
RECORDS_PER_ARCHIVE = 5_000
WHOLE_FILE_BYTES = 64 << 20
BATCH_BYTES = 4 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Append WARC archives to `output_dir`, writing one record per (page_id, url, html) row.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a
    response and the others as revisits that refer to it. Null ids sort last, and rows that tie for the smallest id
    are all responses. A null html becomes an empty payload, misencoded html is preserved byte for byte, and a null
    url becomes `about:blank`. Other columns are ignored.

    The files are multi-member gzip, despite being named by Spark's text writer. That writer supports any file
    system and prevents failed or retried tasks from leaving partial or duplicate archives.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        sanitise_utf8("url", "about:blank").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    originals = lookup_table(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    is_revisit = F.coalesce("page_id", F.lit(NULL_ID_RANK)) > F.col("original")
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = (
        salted_join(hashed_pages, originals, ["digest"], "copies", "left")
        .drop("copies")
        .withColumn("original", F.when(is_revisit, F.col("original")))
        .mapInArrow(partial(_encode_batches, date=date), "member binary")
    )
    writer = members.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_archive
    )
    writer.mode("append").text(output_dir, compression="none", lineSep="\0")


def read_archives(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the files under `path` as one row per gzip member: archive, offset, headers, payload, error.

    `error` is null only if the record is framed correctly and its digests match; no member is dropped. Spark reads
    files of up to `whole_file_bytes`. Larger files are streamed within the task through PyArrow's file systems.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    schema = from_arrow_schema(_RECORD_SCHEMA)
    small_files = files.where(F.col("length") <= whole_file_bytes).select(
        "path", F.col("content").alias("source")
    )
    large_files = files.where(F.col("length") > whole_file_bytes).select(
        "path", F.col("path").alias("source")
    )
    return small_files.mapInArrow(
        partial(_parse_record_batches, chunks_of=_in_memory_chunks), schema
    ).union(
        large_files.mapInArrow(
            partial(_parse_record_batches, chunks_of=_streamed_chunks), schema
        )
    )


def extract_archived_pages(records: DataFrame) -> DataFrame:
    """Extract pages from records written by `write_archives`. A corrupt record fails the job.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to, url and html. For a revisit, html is null
    and the size and SHA-256 of the full payload are read from its headers.
    """
    headers = F.col("headers")
    error_expr = F.raise_error(
        F.format_string("%s at byte %d: %s", "archive", "offset", "error")
    )
    is_response = headers["warc-type"] == "response"
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    declared_bytes = headers["payload-length"].cast("long")
    return records.where(
        F.when(F.col("error").isNull(), True).otherwise(error_expr)
    ).select(
        headers["page-id"].cast("long").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(is_response, F.sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        F.when(is_response, F.col("payload").cast("string")).alias("html"),
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _encode_page_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: bytes,
    original: int | None,
    date: str,
) -> bytes:
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest.hex()),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Content-Type": "application/http;msgtype=response",
        "Payload-Length": str(len(payload)),
    }
    if page_id is not None:
        headers["Page-ID"] = str(page_id)
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if original is None:
        return encode_record(headers, http_head.encode() + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest.hex()),
        "Refers-To-Page-ID": str(original),
    }
    return encode_record(headers | revisit_headers, http_head.encode())


def _strip_trailing_byte(member: bytes) -> bytes:
    """Strip the gzip member's trailing zero byte, which the text writer restores as its line separator.

    This is the most significant byte of the uncompressed size. At 16 MiB and above it is nonzero, so an empty
    member is appended first.
    """
    return (member if member[-1] == 0 else member + gzip_member(b""))[:-1]


def _encode_batches(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            members = [
                _strip_trailing_byte(_encode_page_record(**page, date=date))
                for page in batch[start:][:256].to_pylist()
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _in_memory_chunks(content: pa.BinaryScalar) -> Iterable[bytes]:
    return [memoryview(content.as_buffer())]


def _streamed_chunks(path: pa.StringScalar) -> Iterator[bytes]:
    file_system, file_path = pyarrow.fs.FileSystem.from_uri(
        quote(path.as_py(), "/:@").replace("s3a://", "s3://", 1)
    )
    with file_system.open_input_stream(file_path, compression=None) as stream:
        yield from iter(partial(stream.read, BATCH_BYTES), b"")


def _parse_record_batches(
    batches: Iterator[pa.RecordBatch], chunks_of: Callable[[pa.Scalar], Iterable[bytes]]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for archive, source in zip(
            batch["path"].to_pylist(), batch["source"], strict=True
        ):
            for record in read_records(chunks_of(source)):
                buffer.append({"archive": archive, **record._asdict()})
                buffered_bytes += len(record.payload) + 1024
                if buffered_bytes > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
