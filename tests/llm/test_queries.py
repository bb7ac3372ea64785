import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stancelens.llm import queries
from stancelens.llm.tokenizing import vocabulary_path
from tests.llm.support import connect_to_corpus, records
from tests.support import assert_matches_sql


def encode_documents(data_dir, vocabulary):
    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    encoded = tokenizer.encode_batch(docs["text"], add_special_tokens=False)
    return {
        doc_id: np.array(encoding.ids + [2], "<u4")
        for doc_id, encoding in zip(docs["doc_id"], encoded)
    }


@pytest.mark.parametrize(
    "name", ["nearest_by_inner_product", "repeated_passages", "archived_pages"]
)
def test_queries_match_reference_sql(spark, medium_dir, name):
    result = getattr(queries, name)(spark, medium_dir)
    sql = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(result.toArrow(), connect_to_corpus(medium_dir), sql)


def test_token_file_and_packed_piece_checksums_match_tokenizer_output(spark, small_dir):
    tokens_by_doc = encode_documents(small_dir, "byte_bpe_50k.json")
    starts = np.cumsum([0, *map(len, tokens_by_doc.values())]).tolist()
    expected = [
        (doc_id, start, len(tokens), zlib.crc32(tokens))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
    ]
    assert sorted(queries.token_file_index(spark, small_dir).collect()) == expected

    tokens_by_doc = encode_documents(small_dir, "word_bpe_49k.json")
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    assert all(
        p.ids_crc32 == zlib.crc32(tokens_by_doc[p.doc_id][p.start :][: p.length])
        for p in pieces
    )


def test_exact_duplicates_share_a_component(spark, small_dir):
    docs = queries.read_corpus_table(spark, small_dir, "documents")
    rows = records(queries.near_duplicates(spark, small_dir).join(docs, "doc_id"))
    n_distinct_texts = len({row["text"] for row in rows})
    assert len({(row["text"], row["component_id"]) for row in rows}) == n_distinct_texts
    assert (
        sum(row["kept"] for row in rows) <= n_distinct_texts < len(rows) == docs.count()
    )
    embeddings_df = queries.read_corpus_table(spark, small_dir, "embeddings")
    assert (
        queries.embedding_duplicates(spark, small_dir).count() == embeddings_df.count()
    )


def test_held_out_accuracy(spark, medium_dir):
    def compute_accuracy(query, table_name, prediction_col, label_col):
        df = query(spark, medium_dir).filter("held_out")
        df = df.join(queries.read_corpus_table(spark, medium_dir, table_name), "doc_id")
        return df.agg(
            F.avg((F.col(prediction_col) == F.col(label_col)).cast("int"))
        ).first()[0]

    assert (
        compute_accuracy(queries.predicted_languages, "documents", "lang_pred", "lang")
        > 0.98
    )
    assert (
        compute_accuracy(queries.toxicity_scores, "labels", "predicted", "toxic") > 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    for table_name, label_col, wrong_label in [
        ("documents", "lang", "xx"),
        ("labels", "toxic", 1),
    ]:
        corrupted_label = F.when(queries.is_held_out(), wrong_label).otherwise(
            F.col(label_col)
        )
        df = queries.read_corpus_table(spark, small_dir, table_name).withColumn(
            label_col, corrupted_label
        )
        df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    for fit in (queries.language_model, queries.toxicity_model):
        assert np.array_equal(
            fit(spark, small_dir).weights, fit(spark, str(tmp_path)).weights
        )


def test_every_document_is_encoded_losslessly(spark, small_dir):
    rows = records(queries.sentence_pieces(spark, small_dir))
    assert rows and all(
        row["lossless"] and row["n_pieces"] == len(row["piece_ids"]) for row in rows
    )
