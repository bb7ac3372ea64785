import json
from pathlib import Path

import pytest

from stancelens.plans import exploration, hashtags, timeline, words
from stancelens.plans.analysis import full_analysis_run, refresh_analysis
from stancelens.sources.outputs import Outputs
from stancelens.sources.store import StoredTable
from tests.support import BASE_ID, bag, connect, tweet, make_zip_bytes

FIGURES_SQL = f"""
SELECT 'language' AS report, NULL::INT AS sentiment, lang AS item, n
FROM ({exploration.COUNT_BY_LANGUAGE_SQL})
UNION ALL SELECT 'sentiment', sentiment, NULL, n FROM ({exploration.SENTIMENT_RANKING_SQL})
UNION ALL SELECT 'hashtag', sentiment, hashtag, frequency FROM ({hashtags.TOP_HASHTAGS_SQL})
UNION ALL SELECT 'month', sentiment, month::VARCHAR, n FROM ({timeline.MONTHLY_COUNTS_SQL})
UNION ALL SELECT 'day', sentiment, date::VARCHAR, n FROM ({timeline.DAILY_COUNTS_SQL})
UNION ALL SELECT 'word', sentiment, word, frequency FROM ({words.TOP_WORDS_SQL})
"""


def test_analysis_output_is_valid_input_for_downstream_jobs(spark, small_dir, out_dir):
    report_df = full_analysis_run(spark, small_dir, out_dir)
    expected_df = report_df.filter("report = 'word'").drop("report")
    assert bag(words.top_words(spark, out_dir).drop("rank")) == bag(expected_df)
    expected_df = report_df.filter("report = 'language'").select("item", "n")
    assert bag(exploration.count_by_language(spark, out_dir)) == bag(expected_df)


def test_analysis_recovers_from_repeated_write_failures(
    spark, tmp_path, out_dir, monkeypatch
):
    # Synthetic input files, each with one malformed part.
    label_csv = f"tweetid,sentiment,message\n{BASE_ID + 1},1,The ice\nbad\n"
    files = {
        "label_archives/a.zip": make_zip_bytes([("a.csv", label_csv)]),
        "label_archives/b.zip": b"no archive",
        "tweet_lines/a.jsonl": f"{json.dumps(tweet(1, tags=['Ice']))}\n{{cut".encode(),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)

    original_write = StoredTable._write
    interrupted_tables = set()

    def fail_first_write_per_table(table, *args):
        original_write(table, *args)
        if table.root not in interrupted_tables:
            interrupted_tables.add(table.root)
            Path(table.folders()[-1], "_SUCCESS").unlink()
            raise InterruptedError

    monkeypatch.setattr(StoredTable, "_write", fail_first_write_per_table)
    for attempt in range(30):
        try:
            report_df = full_analysis_run(spark, str(tmp_path), out_dir)
            break
        except InterruptedError:
            continue
    assert attempt >= 5
    assert bag(report_df) == bag(
        [
            ("language", None, "en", 1),
            ("sentiment", 1, None, 1),
            ("hashtag", 1, "Ice", 1),
            ("month", 1, "2017-01-01", 1),
            ("day", 1, "2017-01-02", 1),
            ("word", 1, "ice", 1),
        ]
    )
    outputs = Outputs(spark, out_dir)
    for name in (
        "bad_archives",
        "quarantined_records",
        "quarantined_lines",
        "enriched",
    ):
        assert outputs.read(name).count() == 1
    assert bag(spark.read.text(outputs.path("id_list"))) == bag([(str(BASE_ID + 1),)])
    assert (
        Path(out_dir, "word_ranking/ranking.json").read_text()
        == '[{},{},{"ice":1},{}]\n'
    )

    monkeypatch.setattr(StoredTable, "_write", pytest.fail)
    assert bag(full_analysis_run(spark, "no such folder", out_dir)) == bag(report_df)
