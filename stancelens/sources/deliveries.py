"""Ingest raw deliveries: CSV files, ZIP archives of CSV files, and JSON Lines.

Each dataset may be a Parquet table ``NAME.parquet`` in a data directory, the files in its ``NAME``
subdirectory, or any file or directory of files with the dataset's expected extension.
"""

from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancelens.operators.spreading import join_lookup
from stancelens.sources import archives
from stancelens.sources.chunks import CHUNK_BYTES, chunk_contents, chunk_lines
from stancelens.sources.files import RawFiles, path_exists, summarize_blocks
from stancelens.sources.label_sheets import parse_sheets
from stancelens.sources.tables import read_table, table_path
from stancelens.sources.tweet_lines import parse_lines
from stancelens.workspace import materialize

FILE_PATTERNS = {
    "label_archives": "*.zip",
    "label_files": "*.csv{,.gz,.bz2}",
    "tweet_lines": "*.json{,l}{,.gz,.bz2}",
}
_NO_LINES = "empty"


class IngestBatch(NamedTuple):
    """File metadata and the records read from those files, sharing the join key ``source``.

    ``files`` has ``kind``, ``file_name``, a content ``digest`` and, if the file couldn't be opened,
    an ``error``.
    """

    files: DataFrame
    records: DataFrame


def find_delivered(spark: SparkSession, path: str, name: str) -> DataFrame | RawFiles:
    """Return the table or raw files for dataset ``name`` at ``path``."""
    if path_exists(spark, table_path(path, name)):
        return read_table(spark, path, name)
    if path_exists(spark, f"{path}/{name}"):
        return RawFiles(spark, f"{path}/{name}")
    if (
        path_exists(spark, path)
        and (raw_files := RawFiles(spark, path, FILE_PATTERNS[name])).exist()
    ):
        return raw_files
    raise FileNotFoundError(
        f"{path} has neither {name} nor files like {FILE_PATTERNS[name]}"
    )


def read_csv_files(
    delivered: DataFrame | RawFiles, chunk_bytes: int = CHUNK_BYTES
) -> IngestBatch:
    """Read CSV files, returning their metadata and the records from ``parse_sheets``."""
    if isinstance(delivered, RawFiles):
        chunks_df = materialize(chunk_lines(delivered.lines(), chunk_bytes))
        hashes_df = chunks_df.select(
            "sheet.source", "chunk", F.posexplode("line_hashes")
        )
        blocks_df = summarize_blocks(
            hashes_df.toDF("source", "block", "place", "line_hash")
        )
        files_df = materialize(_with_digests(delivered, blocks_df))
        empty_files_df = files_df.filter(F.col("digest") == _NO_LINES).withColumn(
            "content", F.lit("")
        )
        chunks_df = chunks_df.drop("line_hashes").unionByName(
            chunk_contents(empty_files_df)
        )
    else:
        sheets_df = delivered.withColumn("source", F.col("file_name"))
        chunks_df = chunk_contents(sheets_df, chunk_bytes)
        files_df = sheets_df.withColumn("digest", F.sha2("content", 256))
    return IngestBatch(
        _select_file_metadata(files_df, "csv"), materialize(parse_sheets(chunks_df))
    )


def read_archives(
    delivered: DataFrame | RawFiles, chunk_bytes: int = CHUNK_BYTES
) -> IngestBatch:
    """Read ZIP archives, returning their metadata and the rows from ``unpack``."""
    if isinstance(delivered, RawFiles):
        names_df = delivered.names()
        contents_df = delivered.contents()
    else:
        contents_df = delivered.withColumnRenamed("archive_name", "source")
        names_df = contents_df.select("source", F.col("source").alias("file_name"))
    unpacked_df = materialize(archives.unpack(contents_df, chunk_bytes))
    return IngestBatch(
        _select_file_metadata(
            names_df.join(archives.outcomes(unpacked_df), "source"), "zip"
        ),
        unpacked_df,
    )


def read_archived_sheets(
    delivered: DataFrame | RawFiles, chunk_bytes: int = CHUNK_BYTES
) -> IngestBatch:
    """Read ZIP archives and parse their CSV members with ``parse_sheets``."""
    files_df, unpacked_df = read_archives(delivered, chunk_bytes)
    return IngestBatch(
        files_df, materialize(parse_sheets(archives.csv_chunks(unpacked_df)))
    )


def read_lines(delivered: DataFrame | RawFiles) -> IngestBatch:
    """Read JSON Lines files, returning their metadata and the rows from ``parse_lines``.

    For raw files, lines are parsed in the tasks that read them to avoid storing or shuffling raw
    tweet text. ``line_id`` numbers the lines from 1 across all files in path order, and
    ``fetched_at`` is the file's modification time.
    """
    if isinstance(delivered, DataFrame):
        lines_df = delivered.withColumnRenamed("file_name", "source")
        checksum = F.sum(F.xxhash64("line_id", "line").cast("decimal(28)"))
        files_df = lines_df.groupBy("source").agg(
            F.md5(checksum.cast("string")).alias("digest")
        )
        files_df = files_df.withColumn("file_name", F.col("source"))
        return IngestBatch(
            _select_file_metadata(files_df, "jsonl"), materialize(parse_lines(lines_df))
        )
    parsed_df = materialize(parse_lines(delivered.lines()))
    line_offset = F.sum("n_lines").over(Window.orderBy("source", "block")) - F.col(
        "n_lines"
    )
    blocks_df = summarize_blocks(parsed_df).withColumn(
        "shift", line_offset + 1 - F.col("first_place")
    )
    blocks_df = materialize(blocks_df)
    numbered_df = join_lookup(
        parsed_df, blocks_df, ["source", "block"], "inner"
    ).select(
        (F.col("place") + F.col("shift")).alias("line_id"),
        "source",
        F.col("modified_at").alias("fetched_at"),
        *("line", "status", "tweet"),
    )
    return IngestBatch(
        _select_file_metadata(_with_digests(delivered, blocks_df), "jsonl"), numbered_df
    )


def _with_digests(raw_files: RawFiles, blocks_df: DataFrame) -> DataFrame:
    digests_df = blocks_df.select("source", "digest").distinct()
    return (
        raw_files.names()
        .join(digests_df, "source", "left")
        .fillna({"digest": _NO_LINES})
    )


def _select_file_metadata(files_df: DataFrame, kind: str) -> DataFrame:
    error = (
        F.col("error") if "error" in files_df.columns else F.lit(None).cast("string")
    )
    return files_df.select(
        "source", F.lit(kind).alias("kind"), "file_name", "digest", error.alias("error")
    )


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``stop_words`` table, falling back to Spark's English list if it is missing."""
    if path_exists(spark, table_path(data_dir, "stop_words")):
        return read_table(spark, data_dir, "stop_words")
    return spark.tvf.explode(
        F.lit(StopWordsRemover.loadDefaultStopWords("english"))
    ).toDF("word")
