"""Which saved answers count as good, on made-up bodies."""

from __future__ import annotations

import datetime

import pytest

from shelfwise.sources.responses import with_good_document


@pytest.mark.parametrize(
    ("body", "good"),
    [
        ('{"a":1}', True),
        (' {"a":1}\n', True),
        ('{"a":1,"a":2}', True),
        ('{"a":1}}', False),
        ('{"a":1} {"b":2}', False),
        ('{"a":1},{"b":2}', False),
        ('{"a":1} junk }', False),
        ('{"a":', False),
        ("{}", True),
        ("", False),
        (None, False),
    ],
)
def test_only_one_whole_object_is_good(spark, body, good):
    row = ("k", "works", datetime.datetime(2026, 2, 1), 200, body)
    log = spark.createDataFrame([row], "request_key string, endpoint string, fetched_at timestamp, status int, body string")
    assert with_good_document(log).count() == good
