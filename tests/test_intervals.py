"""Duration texts as microseconds."""

from __future__ import annotations

from pitwall.functions import interval_micros

TEXTS = {
    "0 days 04:19:26.382000": 15_566_382_000, "0 days 00:00:01": 1_000_000, "-1 days +23:59:59.000000": -1_000_000,
    "  2 days 100:7:5.1234565 \n": 533_225_123_457, "0 days 00:00:01 ": 1_000_000, "0 days 00:00": None, "0 days 00:00:00:01": None,
    "x 0 days 00:00:01": None, "0 days  00:00:01": None, "0 days 00:00:1.": None, "99999999999999999999 days 00:00:01": None, "NaT": None, "": None,
}


def test_duration_texts(spark):
    rows = spark.createDataFrame([(x,) for x in [*TEXTS, None]], "text string")
    assert dict(map(tuple, rows.select("text", interval_micros("text")).collect())) == TEXTS | {None: None}
