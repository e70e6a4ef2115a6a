"""Reading landed JSON Lines folders and Parquet parts.

The JSON records are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from matchflow.sources.feeds import read_json_lines

SCHEMA = T.StructType([T.StructField("fixture_id", T.LongType()), T.StructField("type", T.StringType())])


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_json_lines_skip_blanks_and_empty_files(spark):
    root = tempfile.mkdtemp(prefix="jsonl-")
    write(os.path.join(root, "fixtures_events", "1"), "a.jsonl", '{"fixture_id": 1, "type": "Goal"}\n\n{"fixture_id": 2}\n')
    write(os.path.join(root, "fixtures_events", "2"), "b.jsonl", "")
    write(os.path.join(root, "fixtures_events", "2"), "notes.txt", "not json\n")
    rows = sorted(tuple(r) for r in read_json_lines(spark, root, SCHEMA).collect())
    assert rows == [(1, "Goal"), (2, None)]


def test_json_lines_missing_folder_is_empty(spark):
    df = read_json_lines(spark, os.path.join(tempfile.mkdtemp(prefix="jsonl-"), "absent"), SCHEMA)
    assert df.count() == 0 and df.schema == SCHEMA


def test_json_lines_malformed_fails(spark):
    root = tempfile.mkdtemp(prefix="jsonl-")
    write(root, "bad.jsonl", '{"fixture_id": 1}\n{"fixture_id": \n')
    with pytest.raises(Exception):
        read_json_lines(spark, root, SCHEMA).collect()
