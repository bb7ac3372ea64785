"""Queries that apply each operator in this package to a full table in a data directory.

The results are compact enough to audit a run: ids, counts, decisions and checksums. Where a query
can be expressed in SQL, the DuckDB equivalent is defined as a constant next to its function.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.documents import sanitize_text
from stancelens.llm.embedding_dedup import find_embedding_groups
from stancelens.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from stancelens.llm.near_dedup import find_near_duplicate_groups
from stancelens.llm.packing import pack_sequences, split_into_pieces
from stancelens.llm.substring_dedup import remove_duplicate_substrings
from stancelens.llm.token_files import read_token_files, write_token_files
from stancelens.llm.tokenizing import vocabulary_path
from stancelens.llm.top_k import quantize, top_inner_products
from stancelens.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from stancelens.llm.unigram import UnigramModel, encode_pieces
from stancelens.llm.warc import read_warc, write_warc
from stancelens.sources.tables import table_path
from stancelens.workspace import new_scratch_path

END_ID = 2
TOXIC_FROM = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner-product neighbors of each embedding whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("embedding")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


NEAREST_BY_INNER_PRODUCT_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""


def token_file_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each one's position and checksum."""
    output_path = out_dir or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, output_path, vocabulary_path("byte_bpe_50k.json"), END_ID)
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and duplicate group at a cosine similarity of at least 0.9."""
    return find_embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Pack the documents into sequences of 4,096 tokens."""
    return pack_sequences(
        docs, vocabulary_path("word_bpe_49k.json"), END_ID, capacity=4096
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the training sequences."""
    pieces = split_into_pieces(
        training_sequences(read_corpus_table(spark, data_dir, "documents"))
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50+ words, returning word counts and a hash of what remains."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(sanitize_text("text"), r" \s+|[\t-\r]\s*", " ")
    )
    return remove_duplicate_substrings(docs, window=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN md5(string_agg(word, ' ') OVER ahead) END AS w
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), repeats AS (
    SELECT *, w IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY w) AS repeats FROM windows
), marks AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marks USING (doc_id)
GROUP BY doc_id
"""


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record metadata."""
    output_path = out_dir or new_scratch_path(spark, "warc")
    write_warc(
        read_corpus_table(spark, data_dir, "pages"), output_path, min_revisit_bytes=100
    )
    return read_warc(spark, output_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN strlen(html) >= 100
            THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=3, threshold=0.85)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a classifier for ``labels.toxic`` on the training split."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity_model(docs.filter(~is_held_out()), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score`` and ``predicted`` label."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit a classifier for ``lang`` on the training split."""
    return fit_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~is_held_out())
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language, with the fraction of words in it as ``score``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return identify_languages(docs, language_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece ids and whether they decode back to the original text."""
    model = UnigramModel.load(vocabulary_path("piece_bpe_32k.model"))
    return encode_pieces(read_corpus_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "n_byte_pieces",
        "lossless",
    )
