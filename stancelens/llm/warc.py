"""Write web pages as WARC 1.1 archives (ISO 28500), and read them back.

Each record is a separate gzip member, so readers can seek to any record. Headers depend only on the
input rows and arguments, so the same pages always produce byte-identical files.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stancelens.llm.documents import select_texts_with_id
from stancelens.llm.runtime import Batches, map_batches
from stancelens.llm.shards import (
    ShardFolder,
    compute_range_boundaries,
    range_partition_and_sort,
)
from stancelens.llm.words import CHUNK_BYTES, text_chunks
from stancelens.operators.spreading import join_lookup

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_HEADER_BYTES = 512
_READ_BYTES = 1 << 14
# Reserved URI characters and the percent sign, which must not be escaped.
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_MANIFEST_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 1 << 30,
    range_bytes: int | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page to the empty folder ``path``, ordered by id and dated ``date``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id gets a
    response record and the others get revisit records that refer to it. Each task writes about
    ``range_bytes`` of pages, rolling over to a new file when a record would push the compressed
    size past ``max_file_bytes``. Returns the manifest: ``file``, ``n_records``, ``n_bytes``,
    ``first_id``, ``last_id`` and ``sha256``.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``urn:page:ID``. A record
    over the file size limit gets its own file. Rows with duplicate ids are all written and never
    revisit one another; rows with a null id are dropped. Other columns are ignored. Empty input
    produces an empty manifest.
    """
    folder = ShardFolder.unused(pages.sparkSession, path)
    url = F.make_valid_utf8(F.col(url_column).cast("string")).alias("url")
    pages = select_texts_with_id(pages, id_column, html_column, url)
    # Each revisit marker sorts just before its page, which avoids shuffling the pages for a join.
    revisit_markers = _find_revisits(pages, min_revisit_bytes).withColumn(
        "text", F.lit("")
    )
    sorted_df = range_partition_and_sort(
        pages.unionByName(revisit_markers, allowMissingColumns=True),
        compute_range_boundaries(
            pages, F.octet_length("text") + _HEADER_BYTES, range_bytes
        ),
        F.col("original").isNull(),
        "url",
        "text",
    )
    write_partition = partial(_write_files, folder, date, max_file_bytes)
    return folder.commit(
        map_batches(sorted_df, write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the page records under ``path``, raising an error on any digest mismatch.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (the id of a revisit's
    response), ``payload`` (null for a revisit), ``payload_bytes`` and ``payload_digest`` (both for
    the full payload), and the ``file`` and ``offset`` at which the record starts.
    """
    folder = ShardFolder(spark, path)
    read_partition = partial(_read_files, folder)
    return map_batches(
        folder.file_tasks(spark), read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``id``, payload ``digest`` and ``original`` of each duplicate page."""
    digests = pages.where(F.octet_length("text") >= min_bytes).select(
        "id", "url", F.unhex(F.sha2("text", 256)).alias("digest")
    )
    originals = (
        digests.groupBy("digest")
        .agg(F.min(F.struct("id", "url")).alias("original"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    duplicates = join_lookup(digests.drop("url"), originals, "digest", "inner")
    return duplicates.where(F.col("id") > F.col("original.id"))


def _write_files(
    folder: ShardFolder, date: str, max_bytes: int, batches: Batches
) -> Batches:
    rows = chain.from_iterable(chunk.to_pylist() for chunk in text_chunks(batches))
    for range_id, range_rows in groupby(rows, key=itemgetter("range")):
        records = _iter_page_records(range_rows, date)
        entries, pending = [], next(records, None)
        while pending:
            file_name = f"pages-{range_id:07d}-{len(entries):05d}.warc.gz"
            entry = {
                "range": range_id,
                "file": file_name,
                "n_records": 0,
                "first_id": pending[0],
            }
            with folder.create(file_name) as file:
                checksum = hashlib.sha256(
                    warcinfo := _build_warcinfo_record(file_name, date)
                )
                n_bytes = file.write(warcinfo)
                while pending:
                    page_id, record = pending
                    if entry["n_records"] and n_bytes + len(record) > max_bytes:
                        break
                    entry["last_id"] = page_id
                    entry["n_records"] += 1
                    checksum.update(record)
                    n_bytes += file.write(record)
                    pending = next(records, None)
            entries.append(entry | {"n_bytes": n_bytes, "sha256": checksum.hexdigest()})
        yield pa.RecordBatch.from_pylist(entries, _MANIFEST_SCHEMA)


def _iter_page_records(rows: Iterable[dict], date: str) -> Iterator[tuple[int, bytes]]:
    for page_id, page_rows in groupby(rows, key=itemgetter("id")):
        originals = {}
        previous_row = None
        duplicate_index = 0
        for row in page_rows:
            if row["original"]:
                originals[row["digest"].hex()] = row["original"]
                continue
            previous_row, duplicate_index = row, (
                duplicate_index + 1 if row == previous_row else 0
            )
            yield page_id, _build_page_record(row, duplicate_index, originals, date)


def _build_page_record(
    page: dict, duplicate_index: int, originals: Mapping[str, dict], date: str
) -> bytes:
    payload = page["text"].encode()
    digest = hashlib.sha256(payload).hexdigest()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(
            page["id"], page["url"], digest, duplicate_index
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original := originals.get(digest):
        payload = b""
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["id"], original["url"], digest, 0
            ),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["id"],
        }
    return _serialize_record(
        fields, _serialize_header("HTTP/1.1 200 OK", http_headers) + payload
    )


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: stancelens\r\nformat: WARC File Format 1.1\r\n"
    )


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    headers = {
        **fields,
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Length": len(block),
    }
    return zlib.compress(
        _serialize_header("WARC/1.1", headers) + block + _DOUBLE_CRLF, wbits=_GZIP_WBITS
    )


def _serialize_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _DOUBLE_CRLF


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _escape_target_uri(page: dict) -> str:
    """Percent-encode the page's URL to prevent header injection."""
    return quote(page["url"] or f"urn:page:{page['id']}", safe=_URI_SAFE_CHARS)


def _labelled_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _read_files(folder: ShardFolder, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        rows, n_bytes = [], 0
        with folder.open(entry["file"]) as file:
            if file.size() != entry["n_bytes"]:
                raise ValueError(
                    f"{entry['file']} hasn't the size that its manifest states"
                )
            for offset, record in _iter_gzip_members(file):
                if row := _parse_record(record):
                    rows.append(row | {"file": entry["file"], "offset": offset})
                if (n_bytes := n_bytes + len(record)) >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_gzip_members(file: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
    """Yield the file offset and decompressed content of each gzip member."""
    stream = pa.BufferedInputStream(file, CHUNK_BYTES)
    buffer = b""
    offset = 0
    while buffer := buffer or stream.read(_READ_BYTES):
        start = offset
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"the record at offset {start} is cut short")
            chunks.append(decompressor.decompress(buffer))
            offset = offset + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield start, b"".join(chunks)


def _parse_record(record: bytes) -> dict | None:
    """Parse a response or revisit record into a row; return ``None`` for other record types."""
    fields, body = _parse_header(record)
    block = body[: int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != _labelled_digest(block):
        raise ValueError(f"record {fields['WARC-Record-ID']} fails its block digest")
    if fields["WARC-Type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _parse_header(block)
    is_response = fields["WARC-Type"] == "response"
    if is_response and fields["WARC-Payload-Digest"] != _labelled_digest(payload):
        raise ValueError(f"record {fields['WARC-Record-ID']} fails its payload digest")
    return {
        "page_id": int(fields["Page-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": None if is_response else int(fields["Refers-To-Page-ID"]),
        "payload": payload if is_response else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
    }


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_DOUBLE_CRLF)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
