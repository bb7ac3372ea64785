"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from stancelens.plans.catalog import JOBS
from stancelens.sources.tables import read_table
from tests.support import get_executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(spark, small_dir):
    return lambda name: get_executed_plan(JOBS[name](spark, small_dir))


@pytest.mark.parametrize(
    "name", ["top_hashtags", "top_word_pairs", "monthly_top_words", "distinctive_words"]
)
def test_rankings_apply_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("english_tweets", 0),
        ("count_by_language", 1),
        ("token_stages", 1),
        ("cleaning_funnel", 2),
        ("collection_overview", 2),
        ("top_word_pairs", 3),
    ],
)
def test_jobs_have_expected_shuffle_count(plan_of, name, shuffles):
    assert len(re.findall(r"\bExchange ", plan_of(name))) == shuffles


def test_top_hashtags_prunes_unused_columns_and_avoids_python_udfs(plan_of):
    plan = plan_of("top_hashtags")
    assert not re.search("full_text|message|created_at|Python|Arrow", plan)


def test_scan_uses_predicate_pushdown_and_nested_schema_pruning(plan_of):
    plan = plan_of("english_tweets")
    assert "EqualTo(lang,en)" in plan
    assert "user:struct<id_str:string>" in plan
