import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stancelens.llm.queries import read_corpus_table
from stancelens.workspace import materialize
from tests.llm.support import records, with_clashing_columns
from tests.llm.test_toxicity import INSULTS, make_synthetic_text

CLEAN_DOCS = {n: make_synthetic_text(n, 200) for n in range(100)}
DUPLICATE_PASSAGE = " ".join(CLEAN_DOCS[2].split()[20:80])
BAD_DOCS_BY_STAGE = {
    "language_id": {200: None, 201: "", 202: "12 + 34"},
    "toxicity": {
        300 + n: make_synthetic_text(300 + n, 200, insult)
        for n, insult in enumerate(INSULTS * 25)
    },
    "near_dedup": {500: CLEAN_DOCS[0], 501: f"{CLEAN_DOCS[1].upper()} kalo"},
    "substring_dedup": {600: DUPLICATE_PASSAGE},
}
UNIQUE_PASSAGE = f"{make_synthetic_text(700, 100)} zu "


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    texts = CLEAN_DOCS | {700: UNIQUE_PASSAGE + DUPLICATE_PASSAGE}
    for bad_docs in BAD_DOCS_BY_STAGE.values():
        texts |= bad_docs
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "aa",
            "source": None,
            "n_chars": len(text or ""),
        }
        for doc_id, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in BAD_DOCS_BY_STAGE["toxicity"])}
        for doc_id in texts
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(pa.Table.from_pylist(docs), corpus_dir / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_its_bad_documents(spark, data_dir):
    docs = read_corpus_table(spark, data_dir, "documents")
    edge_case_docs = docs.filter("doc_id = 5").unionByName(
        docs.filter("doc_id = 6").drop("doc_id"), True
    )
    docs = with_clashing_columns(docs.union(edge_case_docs)).selectExpr(
        "*", "1 AS bundle", "1 AS toxicity"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        expected = {
            row["doc_id"]: row
            for row in records(docs)
            if row["doc_id"] not in BAD_DOCS_BY_STAGE[name]
        }
        if name == "near_dedup":
            del expected[None]
        if name == "substring_dedup":
            expected[700] |= {"text": UNIQUE_PASSAGE, "n_chars": len(UNIQUE_PASSAGE)}
        filtered_docs = materialize(stage(spark, docs, data_dir))
        assert filtered_docs.dtypes == docs.dtypes
        assert {row["doc_id"]: row for row in records(filtered_docs)} == expected
        docs = filtered_docs
    assert docs.count() == len(CLEAN_DOCS) + 1


def test_pipeline_packs_remaining_documents(spark, data_dir):
    sequences = records(corpus_pipeline.run_pipeline(spark, data_dir))
    assert {piece["doc_id"] for row in sequences for piece in row["pieces"]} == {
        *CLEAN_DOCS,
        700,
    }
    assert all(len(row["ids"]) == 4 * row["n_tokens"] <= 4 * 4096 for row in sequences)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, data_dir, name, stage):
    docs = read_corpus_table(spark, data_dir, "documents").filter("doc_id < 0")
    assert (
        stage(spark, docs.select("doc_id", "text", "n_chars"), data_dir).collect() == []
    )
