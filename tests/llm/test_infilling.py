"""Rearranged texts against a plain construction, and restored again."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from pitwall.llm.infilling import move_middles, restored

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def rearrange(doc_id, text):
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, move, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    units = UNITS.findall(text)
    begin, end = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:begin], units[begin:end], units[end:]))
    if not text or re.search("<[PSM]>", text) or move % 100 >= 50:
        return len(units), "plain", None, None, text
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_construction(spark):
    texts = [None, "", " ", "one", " \t two\x0bwords  ", "a <P> of its own", "<P", "x\x00y ÿ   z", "größer\r\n日本 語\n", "w " * 30_000]
    rows = [(i, texts[i % len(texts)], "x") for i in range(600)] + [(None, "no id at all", "x"), (7, "an id again", "x"), (7, "an id again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = move_middles(docs).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        ((i, *rearrange(i, text or ""), text or "") for i, text, _ in rows), key=str)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert move_middles(spark.createDataFrame([], "doc_id long, text string")).collect() == []
