"""Read and write WARC files as a table of payload chunks, with one row per record id and chunk number.

Neither reads nor writes hold a whole payload in memory. Each chunk stores the cumulative size and SHA-1 of its payload,
so a record's last chunk describes the whole payload, and corruption is detected at the first affected chunk.
"""

import gzip
import io
import math
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.llm.warc_format import (
    Chunk,
    iter_chunks,
    build_http_header,
    read_records,
    iter_verified_data,
    write_record,
)
from logloom.operators.core.joins import null_safe_join
from logloom.session import Scratch, materialize, get_shuffle_partitions
from logloom.sources.folders import Location, resolve_arrow_path

CHUNK_BYTES = 32 << 10
ARCHIVE_BYTES = 1 << 30

_MIN_ARCHIVE_BYTES = 4 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512
_COMPRESSION_LEVEL = 1
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK_SCHEMA = "chunk_no int, is_last boolean, bytes_so_far bigint, digest_so_far string, data binary"
_RECORD_SCHEMA = "record_id string, page_id bigint, url string"


def chunk_pages(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Split pages into a chunk table with ``record_id``, ``page_id``, ``url`` and the fields of :class:`Chunk`.

    Text is encoded as UTF-8, and a null payload is treated as empty. The record id is derived from the page id, URL
    and payload.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    records = pages.select(
        F.col(id_column).cast("bigint").alias("page_id"),
        F.col(url_column).alias("url"),
        payload.alias("payload"),
    )
    record_key = F.to_json(
        F.struct("page_id", "url", F.xxhash64("payload").alias("payload"))
    )

    def split_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for record, payload in zip(
                _iter_rows(batch.drop_columns("payload")), batch["payload"]
            ):
                data = payload.as_buffer()
                yield from (
                    record + chunk
                    for chunk in iter_chunks(
                        pa.BufferReader(data), data.size, chunk_bytes
                    )
                )

    return _map_to_chunks(
        records.select(_record_id(record_key).alias("record_id"), "*"),
        split_payloads,
        f"{_RECORD_SCHEMA}, {_CHUNK_SCHEMA}",
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a chunk table as ``.warc.gz`` files in a new folder, and return each file's ``path`` and ``records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the record with the largest page id is
    written as a response and the others as revisits. Null ids rank lowest, and ties go to the largest record id. Each
    exact duplicate of a row is written as a revisit regardless of size. A null URL is written as ``about:blank``, and
    spaces and control characters in URLs are percent-encoded.

    Records are hash-partitioned into files by record id, so duplicate pages do not cause skew. Each file is renamed
    to its final path only once complete, and a retried task writes identical bytes.
    """
    spark = chunks.sparkSession
    if (target := Location(spark, folder)).glob("*.warc.gz"):
        raise FileExistsError(f"{target} already holds archives.")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    with Scratch(spark) as scratch:
        last_chunks = chunks.where("is_last").groupBy(
            "record_id", "page_id", "url", "bytes_so_far", "digest_so_far"
        )
        records, metrics = scratch.store_measured(
            last_chunks.agg(F.count("*").alias("copies")),
            total=F.sum(F.col("bytes_so_far") + _ROW_BYTES),
        )
        total_bytes = metrics["total"] or 1
        min_parallelism = min(
            get_shuffle_partitions(spark), math.ceil(total_bytes / _MIN_ARCHIVE_BYTES)
        )
        num_archives = max(math.ceil(total_bytes / archive_bytes), min_parallelism)
        archive_rows = _build_record_headers(records, min_revisit_bytes).unionByName(
            chunks.select("record_id", *Chunk._fields), True
        )
        archive_rows = archive_rows.select(
            F.pmod(F.hash("record_id"), F.lit(num_archives)).alias("archive"), "*"
        )
        sorted_rows = archive_rows.repartitionById(
            num_archives, "archive"
        ).sortWithinPartitions("archive", "record_id", "chunk_no")
        writer = _ArchiveWriter(str(target), date)
        return materialize(
            sorted_rows.mapInArrow(writer.write_all, "path string, records bigint")
        )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file under a folder."""
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.{warc,warc.gz}"}
    return (
        spark.read.format("binaryFile").options(**options).load(folder).select("path")
    )


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the files in column ``path`` into a chunk table that includes ``record_type`` and ``refers_to_record``.

    All record types are returned; ``page_id`` is null if the record has none. A corrupt file raises an error that
    includes its path. Each file is streamed by a single task.
    """

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (path,) in chain.from_iterable(map(_iter_rows, batches)):
            filesystem, fs_path = resolve_arrow_path(path)
            with io.BufferedReader(
                filesystem.open_input_stream(fs_path, compression=None), 1 << 20
            ) as raw_stream:
                stream = (
                    io.BufferedReader(gzip.GzipFile(fileobj=raw_stream))
                    if path.endswith(".gz")
                    else raw_stream
                )
                try:
                    for fields, chunk in read_records(stream, chunk_bytes):
                        page_id = (
                            int(fields["page-id"]) if "page-id" in fields else None
                        )
                        record = (
                            fields.get("warc-record-id"),
                            page_id,
                            fields.get("warc-target-uri"),
                        )
                        yield *record, fields.get("warc-type"), fields.get(
                            "warc-refers-to"
                        ), *chunk
                except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                    raise ValueError(f"{path} is damaged: {error}") from error

    paths = archives.select("path").repartition(
        get_shuffle_partitions(archives.sparkSession), "path"
    )
    return _map_to_chunks(
        paths,
        read_chunks,
        f"{_RECORD_SCHEMA}, record_type string, refers_to_record string, {_CHUNK_SCHEMA}",
    )


def page_records(chunks: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url`` per page.

    A revisit is joined to the page id, size and digest of the response it refers to, with size and digest computed
    from the bytes read. These are null if that response is missing from ``chunks``.
    """
    records = materialize(
        chunks.where("is_last AND record_type IN ('response', 'revisit')").drop("data")
    )
    payload_metadata = F.struct("bytes_so_far", "digest_so_far", "page_id")
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), payload_metadata.alias("original")
    )
    revisits = null_safe_join(
        records.where("record_type = 'revisit'"),
        responses,
        ["refers_to_record"],
        "left",
    )
    return (
        records.where("record_type = 'response'")
        .withColumn("original", payload_metadata)
        .unionByName(revisits)
        .select(
            "page_id",
            F.col("original.bytes_so_far").alias("payload_bytes"),
            F.col("original.digest_so_far").alias("payload_digest"),
            "record_type",
            F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
                "refers_to"
            ),
            "url",
        )
    )


def _record_id(record_key: Column) -> Column:
    """Derive a name-based UUID from the record key."""
    return F.regexp_replace(
        F.md5(record_key),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )


def _build_record_headers(records: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build each record's ``head`` row, which sorts before its chunks and identifies a revisit's original response."""
    payload_keys = ["digest_so_far", "bytes_so_far"]
    canonical_records = records.groupBy(*payload_keys).agg(
        F.max(F.struct("page_id", "record_id", "url")).alias("winner")
    )
    is_revisit = (F.col("winner.record_id") != F.col("record_id")) & (
        F.col("bytes_so_far") >= min_revisit_bytes
    )
    header = F.struct(
        "page_id",
        "url",
        *payload_keys,
        "copies",
        F.when(is_revisit, F.col("winner")).alias("response"),
    )
    return null_safe_join(records, canonical_records, payload_keys).select(
        "record_id", header.alias("head")
    )


class _ArchiveWriter:
    """Writes ``(archive, record_id, head, *chunk)`` rows, which must be sorted with each header before its chunks."""

    def __init__(self, folder: str, date: str):
        self._folder, self._date = folder, date

    def write_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive_id, rows in groupby(
            chain.from_iterable(map(_iter_rows, batches)), itemgetter(0)
        ):
            filesystem, folder = resolve_arrow_path(self._folder)
            filename = f"pages-{archive_id:06}.warc.gz"
            temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
            filesystem.create_dir(folder)
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                record_count = sum(
                    self._write_page(stream, record_rows)
                    for _, record_rows in groupby(rows, itemgetter(1))
                )
            filesystem.move(temp_path, f"{folder}/{filename}")
            yield pa.record_batch(
                {"path": [f"{self._folder}/{filename}"], "records": [record_count]}
            )

    def _write_page(self, stream: pa.NativeFile, record_rows: Iterator[tuple]) -> int:
        _, record_id, header, *_ = next(record_rows)
        self._write(
            stream,
            record_id,
            header,
            header["response"],
            iter_verified_data(Chunk(*row[3:]) for row in record_rows),
        )
        response = header["response"] or {"record_id": record_id, "url": header["url"]}
        for copy_index in range(1, header["copies"]):
            self._write(
                stream,
                f"<{uuid.uuid3(uuid.NAMESPACE_URL, f'{record_id}{copy_index}').urn}>",
                header,
                response,
                (),
            )
        return header["copies"]

    def _write(
        self,
        stream: pa.NativeFile,
        record_id: str,
        header: dict,
        response: dict | None,
        payload: Iterable[bytes],
    ) -> None:
        fields = {
            "WARC-Type": "revisit" if response else "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": self._date,
            "WARC-Target-URI": _target_uri(header["url"]),
            "WARC-Payload-Digest": f"sha1:{header['digest_so_far']}",
            "Page-ID": header["page_id"],
            "Content-Type": "application/http;msgtype=response",
        }
        http_header = build_http_header(header["bytes_so_far"])
        block = chain([http_header], payload)
        size = len(http_header) + header["bytes_so_far"]
        if response:
            block, size = [http_header], len(http_header)
            fields["WARC-Profile"], fields["WARC-Refers-To"] = (
                _REVISIT_PROFILE,
                response["record_id"],
            )
            fields["WARC-Refers-To-Target-URI"], fields["WARC-Refers-To-Date"] = (
                _target_uri(response["url"]),
                self._date,
            )
        write_record(stream, fields, block, size, _COMPRESSION_LEVEL)


def _target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _map_to_chunks(
    df: DataFrame,
    generate_rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``generate_rows`` and buffer its output into size-bounded batches. Each row must end with chunk data."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in generate_rows(batches):
            buffer.append(row)
            buffered_bytes += len(row[-1]) + _ROW_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)
