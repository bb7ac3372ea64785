"""Test raw tweet ingestion with synthetic lines, some of them intentionally malformed."""

import gzip
import json
from pathlib import Path
from stancelens.sources import deliveries
from stancelens.sources.files import RawFiles
from stancelens.workspace import materialize, settings
from tests.support import bag, get_executed_plan, make_tweet_line, tweet


def test_line_ids_and_file_metadata_are_independent_of_input_splits(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text("".join(f"{n}\n" for n in range(1, 2001)))
    (tmp_path / "b.jsonl").write_text("2001\n2002")
    unsplit_files = deliveries.read_lines(RawFiles(spark, str(tmp_path))).files
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        files, lines = deliveries.read_lines(RawFiles(spark, str(tmp_path)))
    assert bag(lines.select("line_id", "line")) == bag(
        [(n, str(n)) for n in range(1, 2003)]
    )
    assert bag(files) == bag(unsplit_files)


def test_raw_lines_are_parsed_in_scan_stage_without_shuffle(
    spark, tmp_path, monkeypatch, as_if_large
):
    (tmp_path / "a.jsonl").write_text(json.dumps(tweet(1) | {"unused": "raw only"}))
    materialized_dfs = []
    monkeypatch.setattr(
        deliveries,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    batch = deliveries.read_lines(RawFiles(spark, str(tmp_path)))
    [text_scan_df] = [
        df
        for df in (*materialized_dfs, *batch)
        if "FileScan text" in get_executed_plan(df)
    ]
    assert "Exchange" not in get_executed_plan(text_scan_df)
    assert "raw only" not in str(text_scan_df.collect())
