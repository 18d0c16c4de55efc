"""Held-out accuracy of language identification, and its handling of odd texts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pitwall.llm.language_id import document_languages, drop_unidentified, identify_languages, learn_dictionaries


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = document_languages(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    rows = found.join(labels, "doc_id").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) >= 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    # Invented words stand for two languages.
    rows = [(i, "the cat of and " * 3 + str(i), "aa", "x") for i in range(20)]
    rows += [(20 + i, "der katz und von " * 3, "bb", None) for i in range(20)]
    rows += [(50, None, None, "x"), (51, "", "aa", "x"), (52, "123 $$ \n", None, "x"), (53, "the of " * 50_000, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = {r.doc_id: r for r in identify_languages(docs, learn_dictionaries(docs)).collect()}
    assert [found[i].lang_pred for i in (0, 20, 50, 51, 52, 53)] == ["aa", "bb", "und", "und", "und", "aa"]
    assert found[50].is_rejected and found[52].score == 0
    kept = drop_unidentified(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(40), 53}
    assert drop_unidentified(docs.drop("lang").selectExpr("*", "CAST(NULL AS STRING) lang")).count() == len(rows)
    assert drop_unidentified(docs.limit(0)).count() == 0


def test_unlearned_language_is_rejected(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    docs = docs.where("lang IS NOT NULL").withColumn("source", F.col("lang"))
    kept = drop_unidentified(docs.withColumn("lang", F.expr("nullif(lang, 'es')")))
    before, after = ({r["source"]: r["count"] for r in x.groupBy("source").count().collect()} for x in (docs, kept))
    assert before["es"] > 50 and after.get("es", 0) <= 0.1 * before["es"]
    assert all(after[x] >= 0.98 * before[x] for x in before if x != "es")
