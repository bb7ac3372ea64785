"""Test data builders and result comparison helpers. All test data is synthetic."""

import csv
import io
import math
import re
import zipfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stancelens.schemas import TABLE_SCHEMAS

# Large enough that IDs differing only in their last digits collide when cast to double.
BASE_ID = 790_000_000_000_000_000
START = datetime(2017, 1, 2, 12, tzinfo=timezone.utc)


def datetime_at(**offset) -> datetime:
    """Return ``START`` (a Monday at noon UTC) plus the given offset."""
    return START + timedelta(**offset)


def format_created_at(**offset) -> str:
    """Format ``START`` plus the given offset as a tweet ``created_at`` string."""
    return datetime_at(**offset).strftime("%a %b %d %H:%M:%S +0000 %Y")


def tweet(
    number,
    text="text",
    tags=(),
    author="ann",
    created_at=format_created_at(),
    lang="en",
) -> dict:
    """Build a tweet record. Its ID is ``BASE_ID + number`` for integers, else ``number`` as is."""
    return {
        "id_str": str(BASE_ID + number) if isinstance(number, int) else number,
        "created_at": created_at,
        "lang": lang,
        "full_text": text,
        "user": None if author is None else {"id_str": author, "screen_name": author},
        "entities": (
            None if tags is None else {"hashtags": [{"text": tag} for tag in tags]}
        ),
    }


def make_label(number, sentiment, message="text") -> dict:
    """Build a label row for tweet ``number``."""
    tweet_id = None if number is None else BASE_ID + number
    return {"tweetid": tweet_id, "sentiment": sentiment, "message": message}


def make_label_change(change_id, number, sentiment, **offset) -> dict:
    """Build a label change record for tweet ``number``."""
    return {
        "change_id": change_id,
        "tweetid": BASE_ID + number,
        "sentiment": sentiment,
        "changed_at": datetime_at(**offset),
    }


def make_tweet_line(line_id, text, file_name="fetch.jsonl", **offset) -> dict:
    """Build a row containing a raw tweet line and its ingestion metadata."""
    return {
        "line_id": line_id,
        "file_name": file_name,
        "fetched_at": datetime_at(**offset),
        "line": text,
    }


def make_zip_bytes(
    members: list[tuple[str, str | bytes]], compression=zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive from ``(path, content)`` pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for path, content in members:
            archive.writestr(path, content)
    return buffer.getvalue()


def parse_label_csv(text: str) -> list[tuple]:
    """Parse a label CSV with the standard library and return the valid rows."""
    columns = ("tweetid", "sentiment", "message")
    labels = []
    for row in csv.DictReader(io.StringIO(text.removeprefix("\ufeff"), newline="")):
        if None in row or None in row.values() or not row.keys() >= set(columns):
            continue
        *numeric_fields, message = (row[column] for column in columns)
        if all(re.fullmatch(r"(-?\d{1,18})?", field) for field in numeric_fields):
            labels.append(
                (*(int(n) if n else None for n in numeric_fields), message or None)
            )
    return labels


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the given input table."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_tuples(rows: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in rows.collect()]


def bag(rows: DataFrame | list) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def get_executed_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Measure the block's shuffle write bytes (``shuffled``) and task result bytes (``returned``).

    The yielded counter is populated only after the block exits.
    """
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway

    def iter_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = gateway.new_array(gateway.jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    metrics = Counter()
    yield metrics
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.update(shuffled=stage.shuffleWriteBytes(), returned=stage.resultSize())


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(
    result: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``result`` has the same column names, types and rows as the SQL query.

    Row order is ignored, and doubles are compared with a relative tolerance of 1e-9.
    """
    actual = _strip_timezones(result)
    expected = _strip_timezones(connection.sql(sql).to_arrow_table())
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, got.values(), wanted.values())), (got, wanted)


def _strip_timezones(table: pa.Table) -> pa.Table:
    dtypes = (
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def _sorted_rows(table: pa.Table) -> list[dict]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).to_pylist()


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
