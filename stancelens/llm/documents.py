"""Normalize input document DataFrames to the schema that the operators expect."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sanitize_text(column: str | Column) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_texts_with_id(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select ``id``, sanitized ``text`` and ``extra_columns`` from rows with a non-null id."""
    return docs.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
        *extra_columns
    )


def deduplicate_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Keep the row with the lowest ``text_tiebreaker`` for each id, dropping null ids."""
    docs_with_id = docs.filter(F.col(id_column).isNotNull())
    return first_per_key(docs_with_id, id_column, text_tiebreaker(text_column))


def text_tiebreaker(text_column: str) -> Column:
    """Hash the text to deterministically order different texts that share an id."""
    return F.xxhash64(sanitize_text(text_column))


def first_per_key(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Return the first row per ``key``. Each task shuffles only its local first row per key."""
    rank_column = unique_column_name(df, "place")
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    )
    return ranked.filter(F.col(rank_column) == 1).drop(rank_column)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, evaluating the struct only once."""
    temp_column = unique_column_name(df, "result")
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: F.col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def bundle_columns(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Select ``keep_columns`` and pack the rest into a ``bundle`` struct, hidden from operators."""
    other_columns = [
        quoted_col(name) for name in df.columns if name not in keep_columns
    ]
    return df.select(*keep_columns, F.struct(*other_columns).alias("bundle"))


def unbundle_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Reverse ``bundle_columns``, restoring the columns listed in ``names``."""
    bundled_names = df.schema["bundle"].dataType.names
    columns = (
        F.col("bundle")[name] if name in bundled_names else quoted_col(name)
        for name in names
    )
    return df.select(*columns).toDF(*names)
