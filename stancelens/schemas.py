"""Explicit schemas for the input tables, which avoid the extra scan needed for schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


LABELED_SCHEMA = make_struct(
    tweetid=LongType(), sentiment=IntegerType(), message=StringType()
)

TWEETS_SCHEMA = make_struct(
    id_str=StringType(),
    created_at=StringType(),
    lang=StringType(),
    full_text=StringType(),
    user=make_struct(id_str=StringType(), screen_name=StringType()),
    entities=make_struct(hashtags=ArrayType(make_struct(text=StringType()))),
)

CORPUS_SCHEMA = make_struct(
    sentiment=IntegerType(), tweetid=LongType(), tokens_clean=ArrayType(StringType())
)

TABLE_SCHEMAS = {
    "labeled": LABELED_SCHEMA,
    "tweets": TWEETS_SCHEMA,
    "tweet_lines": make_struct(
        line_id=LongType(),
        file_name=StringType(),
        fetched_at=TimestampType(),
        line=StringType(),
    ),
    "label_files": make_struct(file_name=StringType(), content=StringType()),
    "label_archives": make_struct(archive_name=StringType(), content=BinaryType()),
    "label_changes": make_struct(
        change_id=LongType(),
        tweetid=LongType(),
        sentiment=IntegerType(),
        changed_at=TimestampType(),
    ),
    "id_list": make_struct(tweetid=LongType()),
    "stop_words": make_struct(word=StringType()),
}


def find_schema_mismatches(
    actual: DataType, expected: DataType, path: str = ""
) -> list[str]:
    """Describe each expected field that is missing or has the wrong type, ignoring extra fields."""
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        mismatches = []
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name in actual.names:
                mismatches += find_schema_mismatches(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                mismatches.append(f"{field_path} is missing")
        return mismatches
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return find_schema_mismatches(actual.elementType, expected.elementType, path)
    if actual != expected:
        return [f"{path} is {actual.simpleString()}, not {expected.simpleString()}"]
    return []
