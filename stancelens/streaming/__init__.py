"""Structured Streaming versions of the analysis.

Each job stores its checkpoint and tables in one directory. When restarted on that directory, it
resumes without data loss or duplicates. No job uses a watermark, because tweets and corrections
can arrive months late and must still be counted.
"""

from stancelens.streaming.imports import LateTweetStream, TweetImportStream
from stancelens.streaming.job import StreamJob
from stancelens.streaming.labels import (
    CurrentLabelStream,
    LabelMatchStream,
    WordCountStream,
)
from stancelens.streaming.trends import (
    DailySentimentStream,
    HashtagWindowStream,
    TopHashtagStream,
)

__all__ = [
    "CurrentLabelStream",
    "DailySentimentStream",
    "HashtagWindowStream",
    "LabelMatchStream",
    "LateTweetStream",
    "StreamJob",
    "TopHashtagStream",
    "TweetImportStream",
    "WordCountStream",
]
