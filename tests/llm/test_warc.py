import gzip
import hashlib
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from stancelens.llm.warc import read_warc, write_warc
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_random_text,
    records,
    table,
    with_clashing_columns,
)

DUPLICATE_HTML = "<p>" + "é" * 50 + "</p>"
# Synthetic URL and page body that attempt to inject WARC headers and records.
HEADER_INJECTION_PAGE = (
    "http://a.example/\r\nWARC-Type: revisit",
    "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
)
PAGES = [
    *((n, f"http://example.com/{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *(
        (100 + n, "http://example.com/ü b", " ".join(make_random_text(n, 30 * n)))
        for n in range(40)
    ),
    *((200 + n, None, DUPLICATE_HTML) for n in range(30)),
    (-1, "", DUPLICATE_HTML),
    (300, *HEADER_INJECTION_PAGE),
    *((n, "http://example.com/short", "y" * 99) for n in (301, 302)),
]
SMALL_FILE_OPTIONS = {"max_file_bytes": 3000, "range_bytes": 40_000}


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def read_warc_files(warc_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(warc_dir).glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    warc_dir = str(tmp_path_factory.mktemp("warc"))
    write_warc(
        with_clashing_columns(make_pages_df(spark, [*PAGES, (None, "u", "h")])),
        warc_dir,
        **SMALL_FILE_OPTIONS,
    )
    return warc_dir


def test_pages_round_trip_in_id_order_with_duplicates_as_revisits(spark, written):
    actual = records(read_warc(spark, written).orderBy("file", "offset"))
    for row, (page_id, _, html) in zip(actual, sorted(PAGES), strict=True):
        payload = (html or "").encode()
        is_revisit = 200 <= page_id < 230
        assert row["page_id"] == page_id
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == hashlib.sha256(payload).hexdigest()
        expected = ("revisit", -1, None) if is_revisit else ("response", None, payload)
        assert (row["record_type"], row["refers_to"], row["payload"]) == expected
        member = zlib.decompressobj(31).decompress(
            read_warc_files(written)[row["file"]][row["offset"] :]
        )
        assert f"\r\nPage-ID: {page_id}\r\n".encode() in member


def test_manifest_matches_files_and_size_limit_is_respected(spark, written):
    files = read_warc_files(written)
    manifest = records(spark.read.parquet(f"{written}/manifest"))
    assert {path.name for path in Path(written).iterdir()} == {"manifest", *files}
    assert len(manifest) == len(files) > len({entry["range"] for entry in manifest}) > 1
    for entry in manifest:
        assert entry["sha256"] == hashlib.sha256(files[entry["file"]]).hexdigest()
        assert entry["n_bytes"] <= 3000 or entry["n_records"] == 1


def test_output_is_independent_of_input_order_and_partitioning(spark, written, out_dir):
    write_warc(
        make_pages_df(spark, PAGES[::-1]).repartition(7), out_dir, **SMALL_FILE_OPTIONS
    )
    assert read_warc_files(out_dir) == read_warc_files(written)


def test_duplicate_rows_get_unique_record_ids_and_revisits_reference_a_response(
    spark, out_dir
):
    rows = (
        [(1, "u", DUPLICATE_HTML)] * 2
        + [(2, "u", DUPLICATE_HTML)] * 2
        + [(2, "u", "other")]
    )
    write_warc(make_pages_df(spark, rows), out_dir)
    record_types = sorted(
        read_warc(spark, out_dir).select("page_id", "record_type").collect()
    )
    assert (
        record_types == [(1, "response")] * 2 + [(2, "response")] + [(2, "revisit")] * 2
    )
    content = gzip.decompress(b"".join(read_warc_files(out_dir).values())).decode()
    headers = re.findall(r"WARC-Type: (\w+)\r\nWARC-Record-ID: (\S+)", content)
    assert len({record_id for _, record_id in headers}) == 6
    [referenced_id] = set(re.findall(r"WARC-Refers-To: (\S+)", content))
    assert ("response", referenced_id) in headers


def test_reading_corrupt_archive_raises(spark, out_dir):
    write_warc(make_pages_df(spark, PAGES[:5]), out_dir)
    [(name, content)] = read_warc_files(out_dir).items()
    Path(out_dir, name).write_bytes(content[:-40] + bytes(40))
    with pytest.raises(PythonException):
        read_warc(spark, out_dir).collect()


def test_empty_input_writes_no_warc_files(spark, out_dir):
    assert write_warc(make_pages_df(spark, []), out_dir).count() == 0
    assert read_warc(spark, out_dir).count() == 0
