"""Read input tables from a data directory.

Table ``NAME`` is either plain Parquet at ``NAME.parquet`` or a stored table ``NAME`` written by an
upstream job, so one job's output directory can be the next job's data directory.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stancelens.schemas import TABLE_SCHEMAS, find_schema_mismatches
from stancelens.sources.files import get_path_fingerprint
from stancelens.sources.store import StoredTable


class SchemaMismatch(ValueError):
    """Raised when a declared field is missing from a table or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a plain Parquet table, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with exactly its declared columns."""
    return _read(spark, data_dir, name, TABLE_SCHEMAS[name]).select(
        *TABLE_SCHEMAS[name].names
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = 1000
) -> DataFrame:
    """Read a plain Parquet table as a file stream, oldest files first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(data_dir, name))


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of an input table and validate that the declared schema is present.

    By contrast, ``read_table`` fills a missing field with nulls.
    """
    df = _read(spark, data_dir, name)
    if mismatches := find_schema_mismatches(df.schema, TABLE_SCHEMAS[name]):
        raise SchemaMismatch(f"table {name}: {'; '.join(mismatches)}")
    return df


def get_table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a short hash that changes with the table, or an empty string if it doesn't exist."""
    if folders := StoredTable(spark, f"{data_dir}/{name}").folders():
        return _get_write_fingerprint(folders[-1])
    return _hash_state(get_path_fingerprint(spark, table_path(data_dir, name)))


def find_changed_keys(
    spark: SparkSession, data_dir: str, name: str, key: str, fingerprint: str
) -> DataFrame | None:
    """Return the ``key`` of every row changed since ``fingerprint``, or ``None`` if unknown.

    ``fingerprint`` is an earlier result of ``get_table_fingerprint``.
    """
    table = StoredTable(spark, f"{data_dir}/{name}", TABLE_SCHEMAS[name])
    base_folder = next(
        (
            folder
            for folder in table.folders()
            if _get_write_fingerprint(folder) == fingerprint
        ),
        None,
    )
    return table.keys_since(base_folder, key) if base_folder else None


def _get_write_fingerprint(folder: str) -> str:
    return _hash_state(folder.rpartition("/")[2])


def _hash_state(state: str) -> str:
    return hashlib.sha256(state.encode()).hexdigest()[:10] if state else ""


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table, preferring the stored table to plain Parquet because it includes updates."""
    table = StoredTable(spark, f"{data_dir}/{name}", schema)
    if table.exists():
        return table.read()
    return spark.read.load(table_path(data_dir, name), "parquet", schema)
