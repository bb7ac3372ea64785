"""Small synthetic tables of edge cases: nulls, duplicates, hot keys and malformed text."""

import json
import random

from tests.support import (
    BASE_ID,
    make_label_change,
    make_label,
    make_tweet_line,
    format_created_at,
    tweet,
    make_zip_bytes,
)

WORDS = (
    *(
        "ice",
        "Ice",
        "ice,",
        "sea",
        "warm",
        "the",
        "NOT",
        "don't",
        "don’t",
        "été",
        "ÉTÉ",
    ),
    *("氷", "🌊", "ｚ", "rt", "RT:", "@", "@!", "@:", "@Ann", "(@bob)", "a@b", "@a@b"),
    *("#", "#été", "#Ice", 'a"b', "a\\b", "www.", "www.x.example", "http://"),
    *("https://WWW.Sea.example/a", "http://www.", "a\xa0b", "http://http://b.example"),
    *("a\N{LINE SEPARATOR}", ""),
)
MESSAGE_PREFIXES = (
    "",
    "",
    "",
    " ",
    "RT @ann: ",
    "RT @Cy: ",
    "RT @fay: ",
    "RT @ ",
    "rt\t",
)
SEPARATORS = (" ",) * 8 + ("  ", "\t", "\n", "\r\n", "\x0b", "\f")
TAGS = (
    "ice",
    "Ice",
    "ICE",
    "sea",
    "été",
    "ÉTÉ",
    "🌊",
    "ｚ",
    " ice",
    "",
    None,
    "a",
    "b",
    "c",
)
AUTHORS = ("ann",) * 5 + ("Ann", "bob", "cy", "di", "ed", "", None)
EDGE_CASE_IDS = (
    None,
    "",
    "7.912E+17",
    "9" * 30,
    "1.0",
    f" {BASE_ID + 1}\t",
    f"+{BASE_ID + 2}",
    "-5",
)
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "unknown",
    "Tue Feb 30 17:11:56 +0000 2017",
    "Sat Dec 31 23:30:00 -0500 2016",
    "Sun Jan 01 00:10:00 +0530 2017",
    "Mon Jan 02 25:00:00 +0000 2017",
    "Mon Feb 29 10:00:00 +0000 2016",
)
EDGE_CASE_LINES = (
    "",
    " \t",
    "[]",
    "null",
    "7",
    "{}",
    '{"id_str": null}',
    '{"id_str": "1"} x',
    "<p>",
)
SENTIMENTS = (-1, -1, 0, 0, 1, 1, 1, 1, 2, 2, 9, None)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_id() -> int:
        return 0 if rng.random() < 0.3 else rng.randrange(400)

    def sample_text() -> str | None:
        if rng.random() < 0.25:
            return rng.choice(
                (None, "", " \t", "rt", "RT @Ann: ice", "RT @Ann: ice", "RT @bob:")
            )
        prefix = rng.choice(MESSAGE_PREFIXES)
        return (
            prefix
            + "".join(rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(5))[:-1]
        )

    def sample_tweet() -> dict:
        days = rng.choice((0, 0, 1, 7, 8, 30, 40, 40, 40, 100))
        minutes = rng.randrange(12) * 15
        return tweet(
            rng.choice(EDGE_CASE_IDS) if rng.random() < 0.1 else sample_id(),
            sample_text(),
            None if rng.random() < 0.1 else rng.choices(TAGS, k=rng.randrange(4)),
            rng.choice(AUTHORS),
            (
                rng.choice(EDGE_CASE_TIMESTAMPS)
                if rng.random() < 0.2
                else format_created_at(days=days, minutes=minutes)
            ),
            rng.choice(("en", "en", "en", "EN", "en ", "fr", None)),
        )

    def sample_raw_line() -> str:
        valid_json = json.dumps(sample_tweet(), ensure_ascii=rng.random() < 0.5)
        return rng.choice(
            (valid_json,) * 6
            + (valid_json[: rng.randrange(80)], rng.choice(EDGE_CASE_LINES))
        )

    def sample_label_change(change_id: int) -> dict:
        return make_label_change(
            change_id, sample_id(), rng.choice(SENTIMENTS), hours=rng.randrange(40)
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 10)

    ids = [None, None, -BASE_ID - 5, *range(350), *(sample_id() for _ in range(100))]
    labels_csv = (
        f'sentiment,message,tweetid\n1,"ice, ""sea""\nice",{BASE_ID}\nx,bad,1\n'
    )
    return {
        "labeled": with_duplicates(
            [make_label(n, rng.choice(SENTIMENTS), sample_text()) for n in ids]
        ),
        "tweets": with_duplicates([sample_tweet() for _ in range(600)]),
        "tweet_lines": [
            make_tweet_line(3 * n, sample_raw_line(), hours=rng.randrange(4))
            for n in range(200)
        ],
        "label_changes": with_duplicates([sample_label_change(n) for n in range(200)]),
        "id_list": [{"tweetid": None}]
        + [{"tweetid": BASE_ID + sample_id()} for _ in range(80)],
        "label_files": [{"file_name": "a.csv", "content": labels_csv}],
        "label_archives": [
            {
                "archive_name": "a.zip",
                "content": make_zip_bytes([("a.csv", labels_csv)]),
            }
        ],
        "stop_words": [{"word": word} for word in ("the", "not", "don't")],
    }
