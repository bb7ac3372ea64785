"""Synthetic corpora and pure-Python reference implementations of shared operator logic."""

import random
import re

import duckdb
import pyarrow as pa

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "  leading and trailing  ",
    "It's 3.14, isn't it?\n\nYes,\tit is.\r\n",
    "no break  and  wide　\nspaces \u0085 here",
    "Ünïcödé ΟΔΟΣ é 猫が好き 🙂🙂 ▁marker \x00 nul",
    "a <|endoftext|> b, <|startoftext|>. <s> </s> <0x41>",
    "12345 67 8 !!! ???",
    "x" * 5000,
]


def make_random_text(seed, n_words, vocabulary=5000):
    """Return a list of random words. Different seeds give almost no n-gram overlap."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def make_documents_df(spark, texts, num_partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` pairs, or from texts with their index as the ID."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)]
    return table(spark, rows, doc_id=pa.int64(), text=pa.string()).repartition(
        num_partitions
    )


def make_embeddings_df(spark, rows, element_type=pa.float32()):
    return table(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(element_type)
    ).repartition(3)


def table(spark, rows, **column_types):
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = "id key start range place result rank score ids vector n_words kept others".split()
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in names), "1 AS `a.b`")


def records(df):
    return df.toArrow().to_pylist()


def find_connected_components(node_ids, edges):
    """Map each node to the minimum ID in its connected component."""
    components = {node: {node} for node in node_ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def connect_to_corpus(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection
