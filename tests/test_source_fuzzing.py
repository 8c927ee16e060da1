"""Fuzz the text readers against Python references, using random and corrupted synthetic input."""

from __future__ import annotations

import csv
import json
from random import Random

import pytest

from fleetmart.sources.csv_files import read_feed
from fleetmart.sources.csv_lines import validate_lines
from fleetmart.sources.log_export import parse_log_lines
from fleetmart.sources.schemas import HOST_FEED
from tests.support import assert_tables_equal, frame, to_sorted_tuples


def split_strictly(line):
    """Split a CSV line into fields, or return None if a quote is unclosed or misplaced."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and character == '"'):
            fields[-1] += character
            state = "quoted"
        elif character == ",":
            fields.append("")
            state = "start"
        elif state == "start" and character == '"':
            state = "quoted"
        elif state == "closed" or character == '"':
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else [field or None for field in fields]


def parse_json_strictly(line):
    """Return whether the line is a single JSON object, and its raw http.response.bytes value."""
    try:
        value = json.loads(line, parse_int=str, parse_float=str)
    except ValueError:
        return False, None
    is_object = isinstance(value, dict)
    for key in ("http", "response", "bytes"):
        value = value.get(key) if isinstance(value, dict) else None
    return is_object, value


@pytest.mark.parametrize("alphabet", [' ",\\#a\té', ' ",\\a\n'])
def test_random_text_round_trips_through_csv(spark, tmp_path, alphabet):
    rng = Random(8)
    rows = [
        tuple(
            "".join(rng.choices(alphabet, k=rng.randint(0, 5))) or None
            for _ in range(5)
        )
        for _ in range(5000)
    ]
    with open(tmp_path / "hosts.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([HOST_FEED.schema.names, *rows])
    assert_tables_equal(
        read_feed(spark, str(tmp_path), HOST_FEED), frame(spark, "host_meta", rows)
    )


def test_csv_line_splitting_matches_strict_parser(spark):
    rng = Random(9)
    lines = [
        "".join(rng.choices('"",,a \\', k=rng.randint(0, 10))) for _ in range(5000)
    ]
    rows = [(line_id, "host_meta", "f", 2, line) for line_id, line in enumerate(lines)]
    validated_df = validate_lines(frame(spark, "feed_lines", rows)).select(
        "line_id", "fields"
    )
    assert to_sorted_tuples(validated_df) == list(enumerate(map(split_strictly, lines)))


def test_corrupted_json_parsing_matches_strict_parser(spark):
    rng = Random(10)
    valid_json = r'{"a":[1.0,{"b":"\":2.50,"}],"source":-0,"http":{"response":{"bytes":12.50e1}}}'

    def mutate_json():
        chars = list(valid_json)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *'{}[]",:\\.0e- ']
            )
        return "".join(chars)

    lines = [mutate_json() for _ in range(5000)]
    parsed_df = parse_log_lines(frame(spark, "log_export", enumerate(lines)))
    for _, line, *actual in to_sorted_tuples(
        parsed_df.select("line_id", "raw_line", "readable", "bytes")
    ):
        assert tuple(actual) == parse_json_strictly(line), line
