"""Build training sequences from raw documents: filter, deduplicate and pack.

Each stage takes the session, the previous stage's output and the data directory, whose labels are
used to train the two filter models. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm import queries
from stancelens.llm.documents import bundle_columns, deduplicate_by_id, unbundle_columns
from stancelens.llm.language_id import identify_languages
from stancelens.llm.near_dedup import find_near_duplicate_groups
from stancelens.llm.substring_dedup import remove_duplicate_substrings
from stancelens.llm.toxicity import score_toxicity
from stancelens.workspace import IterationCheckpointer

MIN_LANGUAGE_SHARE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or no dominant language known to the model."""
    tagged = identify_languages(
        bundle_columns(docs, "text"), queries.language_model(spark, sf_dir)
    )
    return unbundle_columns(
        tagged.filter(F.col("lang_score") >= MIN_LANGUAGE_SHARE), docs.columns
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic. Null and empty texts are kept."""
    scored = score_toxicity(
        bundle_columns(docs, "text"), queries.toxicity_model(spark, sf_dir)
    )
    return unbundle_columns(
        scored.filter(F.col("toxicity") < queries.TOXIC_FROM), docs.columns
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group (5-word shingles, similarity threshold 0.8).

    Texts without words are all kept. Rows are deduplicated by id, and null ids are dropped.
    """
    groups = find_near_duplicate_groups(docs, shingle_words=5, threshold=0.8)
    duplicates = groups.filter(~F.col("kept")).select("doc_id")
    unique_docs = deduplicate_by_id(
        bundle_columns(docs, "doc_id", "text"), "doc_id", "text"
    )
    return unbundle_columns(
        unique_docs.join(duplicates, "doc_id", "left_anti"), docs.columns
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words found in a document with a lower id, and update ``n_chars``.

    Documents that lose all their words are dropped, while those that had none are kept. Rows are
    deduplicated by id, and null ids are dropped.
    """
    deduped = remove_duplicate_substrings(
        bundle_columns(docs, "doc_id", "text", "n_chars"), window=50
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.col("n_chars")
    retained = deduped.filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
    updated = retained.withColumn(
        "n_chars", F.when(is_unchanged, n_chars).otherwise(F.length("text"))
    )
    return unbundle_columns(updated, docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence of 4,096 token ids, with the document segments it contains.

    A null or empty text yields only the end token. Rows with duplicate ids are all packed.
    """
    return queries.training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, checkpointing each to the shared directory.

    Each checkpoint is released once the next is written, to avoid storing five corpus copies.
    """
    df = queries.read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        df = checkpointer.hand_on(stage(spark, df, sf_dir))
    return df
