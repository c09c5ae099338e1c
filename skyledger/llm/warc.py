"""Write WARC archives with deduplicated payloads, and recover records from corrupt archives."""

import io
import string
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.warc_format import RECORD_END, Gap, encode_record, recover_records
from skyledger.operators.skew import broadcast_if_small, prepare_skew_join_lookup
from skyledger.sources.filesystem import children, finish_moves, escape_glob

# Spark's binaryFile reader loads files up to this size whole. Tasks stream larger files.
MAX_WHOLE_FILE_BYTES = 128 << 20

_PAGE_ID_HEADER = "X-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 8 << 20
_SCAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    records_per_file: int = 5_000,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per row to a new folder, by default as separate gzip members.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the largest id becomes the response, and the others become revisit
    records that refer to it. Spark's writer commits the files, so task retries add no duplicates.

    Null HTML is written as an empty payload, and a null URL as ``about:blank``. Null ids rank
    lowest. Rows that tie for the largest id all become responses with the same record id. Other
    columns are ignored. Empty input produces an archive with no records.
    """
    payload = coalesce(col(html_column).cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col(id_column).alias("page_id"),
        coalesce(make_valid_utf8(url_column), lit("about:blank")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    duplicates = (
        hashed_pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    is_revisit = col("response_id").isNotNull() & ~col("page_id").eqNullSafe(
        col("response_id")
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), hex_to_base32(col("sha1"))),
        "WARC-Refers-To": when(is_revisit, _record_id("response_id")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        _PAGE_ID_HEADER: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    records = (
        hashed_pages.join(broadcast_if_small(duplicates, weight=2), "content", "left")
        .withColumn("sha1", F.sha1("payload"))
        .select(
            struct(*(v.alias(name) for name, v in headers.items())).alias("headers"),
            "payload",
        )
    )
    _write_records(records, folder, compress, records_per_file)


def scan_archives(
    spark: SparkSession, folder: str, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Recursively scan ``*.warc`` and ``*.warc.gz`` files, returning one row per record or gap.

    Each row has its source ``file``, byte ``offset`` and ``length``. Records also have ``headers``,
    keyed by lowercase name, and a ``payload``. For gaps (unreadable byte ranges) both are null and
    ``damage`` names the failed check. Corruption never fails the job; only the affected records are
    lost. Files are read in parallel, and an empty file or folder produces no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True)
        .load(escape_glob(folder))
    )
    file_path = col("_metadata.file_path").alias("file")
    is_small = col("length") <= max_whole_file_bytes
    large_files = files.where(~is_small).select(
        file_path, lit(None).cast("binary").alias("content")
    )
    sources = (
        files.where(is_small).select(file_path, "content").unionByName(large_files)
    )
    return sources.mapInArrow(_scan_batches, from_arrow_schema(_SCAN_SCHEMA))


def recover_archives(
    spark: SparkSession, folder: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Scan corrupt archives once into a new Parquet table and return ``(records, gaps)``."""
    scan_results = scan_archives(spark, folder)
    scan_results.write.parquet(output)
    saved = spark.read.schema(scan_results.schema).parquet(escape_glob(output))
    is_valid = col("damage").isNull()
    return saved.where(is_valid).drop("damage"), saved.where(~is_valid).drop(
        "headers", "payload"
    )


def build_record_index(scan_results: DataFrame) -> DataFrame:
    """Return each valid record's identifiers, with the size and SHA-1 of its payload as read."""
    headers = col("headers")
    return (
        scan_results.where("damage IS NULL")
        .withColumn("sha1", F.sha1("payload"))
        .select(
            headers[_PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            hex_to_base32(col("sha1")).alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            headers["warc-record-id"].alias("record_id"),
            headers["warc-refers-to"].alias("original_id"),
        )
    )


def resolve_revisits(index: DataFrame) -> DataFrame:
    """Fill in each revisit's payload size, digest and ``refers_to`` from its original response.

    These are null if the response is missing. ``index`` comes from :func:`build_record_index` and
    is read several times, so materialise it first.
    """
    payload_columns = ("payload_bytes", "payload_digest")
    is_revisit = col("record_type") == "revisit"
    originals = index.where(~is_revisit).select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    )
    originals = prepare_skew_join_lookup(originals.dropDuplicates(["original_id"]))
    resolved = (
        index.where(is_revisit)
        .drop(*payload_columns)
        .join(originals, "original_id", "left")
    )
    combined = index.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)
    return combined.select("page_id", *payload_columns, "record_type", "refers_to")


def hex_to_base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 to uppercase Base32 (RFC 4648), in 40-bit groups."""
    groups = (
        lpad(conv(substring(sha1, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)
    )
    digits = string.digits + string.ascii_uppercase[:22]
    return translate(concat(*groups), digits, string.ascii_uppercase + "234567")


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a lookup."""
    name_hash = md5(concat_ws("/", "content", id_column))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_records(
    records: DataFrame, folder: str, compress: bool, records_per_file: int
) -> None:
    """Write ``headers`` and ``payload`` with Spark's text writer, to any filesystem it supports.

    The writer passes bytes through unchanged and appends a line separator, so each record's
    trailing bytes are stripped and used as that separator. A gzip member ends with the high byte of
    its size, which is 0 below 16 MiB. The rare larger member is followed by an empty member, which
    also ends with 0.
    """
    separator, suffix = (b"\0", ".warc.gz") if compress else (RECORD_END, ".warc")
    chunks = records.mapInArrow(
        _make_record_encoder(compress, separator), "value binary"
    )
    writer = chunks.select(col("value").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        folder, "none", separator.decode()
    )
    paths = (f"{folder}/{name}" for name in children(records.sparkSession, folder))
    finish_moves(
        records.sparkSession,
        ((src, src.removesuffix(".txt") + suffix) for src in paths),
    )


def _make_record_encoder(compress: bool, separator: bytes):
    def encode(headers: dict[str, str | None], payload: bytes) -> bytes:
        body = payload if headers["WARC-Type"] == "response" else b""
        chunk = encode_record(headers, _HTTP_HEAD % len(payload) + body)
        if compress:
            chunk = zlib.compress(chunk, level=3, wbits=31)
            chunk += b"" if chunk.endswith(separator) else zlib.compress(b"", wbits=31)
        return chunk.removesuffix(separator)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), 500):
                chunks = [
                    encode(**row) for row in batch[offset : offset + 500].to_pylist()
                ]
                yield pa.record_batch({"value": pa.array(chunks, pa.binary())})

    return encode_batches


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for file, content in zip(batch["file"].to_pylist(), batch["content"]):
            with _open_archive(file, content) as stream:
                for item in recover_records(stream):
                    rows.append(
                        {"file": file, "offset": item.offset, "length": item.length}
                    )
                    if isinstance(item, Gap):
                        rows[-1] |= {"damage": item.reason}
                    else:
                        rows[-1] |= {"headers": item.headers, "payload": item.payload}
                        buffered_bytes += len(item.block) + item.length
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                        rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def _open_archive(file: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    filesystem, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
    return io.BufferedReader(filesystem.open_input_file(path), _BATCH_BYTES)
