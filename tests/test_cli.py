import pyarrow.parquet as pq
import pytest

from stancelens.cli import STREAMS, main
from stancelens.plans.catalog import JOBS
from stancelens.sources.outputs import Outputs
from tests.support import make_arrow_table, make_label, tweet, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[1] for line in lines] == [*JOBS, *STREAMS]
    assert all(line.endswith(".") for line in lines)


def test_run_defaults_to_top_hashtags(spark, small_dir, out_dir, capsys):
    main(["run", small_dir, "--set", "k=2", "--out", out_dir])
    assert "hashtag" in capsys.readouterr().out
    assert Outputs(spark, out_dir).read("results/top_hashtags").count() == 8


def test_rejects_unknown_parameter(small_dir):
    with pytest.raises(SystemExit, match="no parameter size"):
        main(["run", small_dir, "count_keyword", "--set", "size=2"])


def test_validation_error_exits_without_traceback(small_dir):
    with pytest.raises(SystemExit, match="can't be enriched"):
        main(["run", small_dir, "enrich_tweets", "--set", "strict=true"])


def test_stream_processes_available_data_and_exits(tmp_path, out_dir, capsys):
    write_tables(tmp_path, labeled=[make_label(1, 1)])
    (tmp_path / "tweets.parquet").mkdir()
    batch = make_arrow_table("tweets", [tweet(1, tags=["glacier"])])
    pq.write_table(batch, tmp_path / "tweets.parquet" / "first.parquet")
    main(["stream", str(tmp_path), "top_hashtags", "--out", out_dir])
    assert "glacier" in capsys.readouterr().out
