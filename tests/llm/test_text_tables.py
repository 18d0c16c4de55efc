"""Exact copies, source mixing and web archives on small tables, against plain Python."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from pitwall.llm.exact_dedup import build_index, directory, drop_copies, find_copies
from pitwall.llm.mixing import mix_sources, poisson_table, source_rates
from pitwall.llm.warc import (assemble_captures, page_captures, parse_records, read_archives, unzip, write_archives)

TEXTS = ["Same Text", "same text", None, "", "ÀB", "àb", "Àb", "x" * 100_000, "X" * 100_000, "one", "ONE", "One"]


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_copies_against_groups_in_python(spark):
    rows = [(i, t, "k", 0) for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string, fingerprint int")
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[fold(t)].append(i)
    for row in find_copies(docs, bucket_texts=2).collect():
        ids = groups[fold(rows[row.doc_id][1])]
        assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), row.doc_id == max(ids))
        assert row.text_sha256 == hashlib.sha256(fold(rows[row.doc_id][1]).encode()).hexdigest()
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))
    assert find_copies(docs.limit(0)).count() == 0


def test_removal_goes_by_rows(spark):
    # Document 5 has two texts, one of them a copy; document 7 comes twice; two rows have no doc_id.
    rows = [(5, "one", "a"), (5, "two", "b"), (6, "ONE", "c"), (7, "three", "d"), (7, "Three", "e"), (None, "four", "f"),
            (None, "two", "g"), (None, "four", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_sha256 string")
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    found = sorted((str(r.doc_id), r.text.lower()) for r in kept.collect())
    assert found == [("5", "two"), ("6", "one"), ("7", "three"), ("None", "four")]


def test_frequent_text_is_shared_by_tasks(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "CAST(CASE WHEN id % 3 = 0 THEN 0 ELSE id END AS STRING) AS text")
    assert find_copies(docs, 100).where("group_size = 1000 AND keep_id = 2997").count() == 1000
    assert find_copies(docs, 100).where("group_size = 1 AND kept").count() == 2000


def test_directory_splits_full_buckets_only(spark):
    texts = spark.range(3000).select((F.when(F.col("id") < 2900, F.shiftrightunsigned(F.xxhash64("id"), 2))
                                      .otherwise(F.xxhash64("id"))).alias("fingerprint"))
    depth, entries = directory(texts, 400)
    found = entries.collect()
    assert depth >= 5 and {r.local_depth for r in found} != {depth}
    index = build_index(spark.range(500).selectExpr("id AS doc_id", "CAST(id AS STRING) AS text"), 50)[0]
    sizes = Counter((r.local_depth, r.bucket) for r in index.collect())
    assert sum(sizes.values()) == 500 and max(sizes.values()) <= 50


def test_poisson_table(spark):
    for mean in (0.0, 0.3, 4.0, 900.0):
        sums = spark.range(1).select(poisson_table(F.lit(mean)).alias("x")).first().x
        p = [math.exp(-mean + (k * math.log(mean) if mean else 0) - math.lgamma(k + 1)) for k in range(len(sums))]
        assert all(math.isclose(x, sum(p[:k + 1]), rel_tol=1e-6, abs_tol=1e-12) for k, x in enumerate(sums))


def test_mixture_follows_target_weights(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.lit(1).alias("copy"),
        F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "small").alias("source"))
    rates = source_rates(docs, 0.5)
    mixed = mix_sources(docs, rates).cache()
    assert mixed.columns == docs.columns
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    weights = {"big": 28_000 ** .5, "small": 8_000 ** .5, None: 4_000 ** .5}
    for source, weight in weights.items():
        assert abs(sizes[source] / 40_000 - weight / sum(weights.values())) < 0.01
    copies = Counter(Counter(r.doc_id for r in mixed.where("source = 'small'").collect()).values())
    rate = 40_000 * weights["small"] / sum(weights.values()) / 8000
    for k in (1, 2, 3):
        assert abs(copies[k] / 8000 - math.exp(-rate) * rate ** k / math.factorial(k)) < 0.02
    assert mix_sources(docs.limit(0), source_rates(docs.limit(0))).count() == 0


def test_archives_round_trip(spark):
    html = ["<p>é</p>" * 40, "<p>é</p>" * 40, "tiny", "tiny", None, "", "WARC/1.1\r\n\r\n" * 20, "\r\n\r\n", "z" * 300_000]
    rows = [(100 - i, "http://a/ b\r\nx" if i else None, h, 1) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    path = write_archives(pages)
    records = read_archives(spark, path)
    assert records.count() == 3 * len(rows)
    captures = assemble_captures(records)
    assert captures.where("request IS NULL OR metadata IS NULL").count() == 0
    payloads = {r.response.payload_digest: bytes(r.response.payload) for r in captures.collect()
                if r.response.record_type == "response"}
    digested = records.withColumn("size", F.lit(None).cast("long")).withColumn("sha256", F.lit(None).cast("string"))
    found = page_captures(assemble_captures(digested.withColumn("text", F.col("payload").cast("string")))).collect()
    assert len(found) == len(rows)
    for row in found:
        payload = (html[100 - row.page_id] or "").encode()
        same = [100 - i for i, h in enumerate(html) if (h or "").encode() == payload]
        revisit = len(payload) >= 100 and row.page_id != min(same)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", min(same)) if revisit else ("response", None))
        assert payloads[f"sha256:{row.payload_digest}"] == payload
    assert read_archives(spark, write_archives(pages.limit(0))).count() == 0


def test_archive_with_several_members():
    import gzip

    record = b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    data = gzip.compress(record) + gzip.compress(record)
    assert [r["payload"] for r in parse_records(unzip(data))] == [b"abc", b"abc"]
