import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from stancelens.plans import words
from tests.support import bag, make_label, collect_tuples, write_tables

EDGE_CASE_WORDS = [
    '"quoted"',
    "it's",
    "back\\slash",
    "a,b",
    "\ufeffé",
    "🌊",
    "a\u2028b",
    "a\x00b",
    "null",
]


def test_corpus_is_evenly_partitioned_and_never_overwritten(spark, medium_dir, out_dir):
    n_rows = words.clean_corpus(spark, medium_dir, out_dir).count()

    def read_corpus_files():
        return {
            path: path.read_bytes() for path in Path(out_dir, "corpus").glob("*.json")
        }

    original_files = read_corpus_files()
    assert len(original_files) == 20
    assert all(
        abs(content.count(b"\n") - n_rows / 20) <= 8
        for content in original_files.values()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        words.clean_corpus(spark, medium_dir, out_dir)
    assert read_corpus_files() == original_files


def test_edge_case_words_round_trip_through_every_file_format(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, labeled=[make_label(1, 0, " ".join(EDGE_CASE_WORDS))], stop_words=[]
    )
    assert words.clean_corpus(spark, data_dir).first().tokens_clean == " ".join(
        EDGE_CASE_WORDS
    )
    assert bag(words.word_counts(spark, data_dir)) == bag(
        [(0, word, 1) for word in EDGE_CASE_WORDS]
    )
    report_df = words.keyword_report(spark, data_dir)
    assert [row.word for row in report_df.collect()] == sorted(EDGE_CASE_WORDS)


def test_ranking_is_saved_as_json_array_with_one_entry_per_class(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path, labeled=[make_label(1, 0, "the sea ice sea"), make_label(2, 2, "ice")]
    )
    words.top_words(spark, data_dir, out_dir)
    ranking_json = Path(out_dir, "word_ranking", "ranking.json").read_text()
    assert json.loads(ranking_json) == [{}, {"sea": 2, "ice": 1}, {}, {"ice": 1}]
    assert collect_tuples(words.keyword_report(spark, "no such folder", out_dir)) == [
        (0, "neutral", "ice", 1, 1),
        (0, "neutral", "sea", 2, 2),
        (2, "news", "ice", 1, 1),
    ]


def test_keyword_report_parses_single_quoted_ranking(spark, tmp_path):
    ranking = [
        {"it's": 3, 'say "a"': 2, "a\\x41'\"": 1},
        {},
        {"a\xa0b": 4, "\U000e0067": 5},
        {},
    ]
    (tmp_path / "ranking.txt").write_text(f"{ranking}\n\n")
    expected = [
        (index - 1, *entry)
        for index, counts in enumerate(ranking)
        for entry in counts.items()
    ]
    report_df = words.keyword_report(
        spark, "no such folder", ranking_file=f"{tmp_path}/ranking.txt"
    )
    assert bag(report_df.select("sentiment", "word", "frequency")) == bag(expected)
