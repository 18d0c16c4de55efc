"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut into a prefix, a middle and a suffix, and the middle moves to
the end.  Marks tell the parts apart, so that the text can be restored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tokens import by_bytes
from pitwall.llm.words import join_runs, number_runs

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ANY_MARK = "<[PSM]>"
#: Share of texts that are rearranged, and of these the share whose suffix comes first, in percent.
MOVED_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80
#: No text in UTF-8 has this byte.
_BORDER = b"\xff"


def cut_units(texts: pa.Array) -> pa.ListArray:
    """Each text in binary as a list of words with the white space before them; white space at its end is a unit too."""
    marked = pc.replace_substring_regex(texts, rb"([^\x20\x09-\x0D])([\x20\x09-\x0D])", rb"\1" + _BORDER + rb"\2")
    return pc.split_pattern(marked, _BORDER)


def _rearrange(batch: pa.RecordBatch, moved_percent: int, suffix_first_percent: int) -> pa.RecordBatch:
    texts = batch["text"].cast(pa.large_binary()).fill_null(b"")
    is_empty = pc.equal(texts, b"").to_numpy(zero_copy_only=False)
    lists = cut_units(texts)
    units, counts = lists.flatten(), pc.list_value_length(lists).to_numpy().astype(np.int64)
    n = np.where(is_empty, 0, counts)
    cuts = np.sort([batch[x].to_numpy() % (n + 1) for x in ("first", "second")], axis=0)
    text, number = number_runs(counts)
    role = (number >= cuts[0][text]).astype(np.int8) + (number >= cuts[1][text])
    parts = []
    for i in range(3):
        mine = role == i
        parts.append(join_runs(units.filter(pa.array(mine)), np.bincount(text[mine], minlength=len(n)), b""))
    prefix, middle, suffix = parts
    is_plain = pc.or_(pc.match_substring_regex(texts, ANY_MARK),
                      pa.array(is_empty | (batch["move"].to_numpy() % 100 >= moved_percent)))
    suffix_first = pa.array(batch["order"].to_numpy() % 100 < suffix_first_percent)
    mark = {x: pa.scalar(x, pa.large_binary()) for x in (PREFIX, SUFFIX, MIDDLE, b"")}
    output = pc.if_else(is_plain, texts, pc.if_else(
        suffix_first,
        pc.binary_join_element_wise(mark[SUFFIX], suffix, mark[PREFIX], prefix, mark[MIDDLE], middle, mark[b""]),
        pc.binary_join_element_wise(mark[PREFIX], prefix, mark[SUFFIX], suffix, mark[MIDDLE], middle, mark[b""])))
    chars = [pc.if_else(is_plain, None, pc.utf8_length(x.cast(pa.large_string())).cast(pa.int64())) for x in (prefix, middle)]
    form = pc.if_else(is_plain, "plain", pc.if_else(suffix_first, "spm", "psm"))
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], pa.array(n), form, *chars, output.cast(pa.large_string())],
        ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def move_middles(docs: DataFrame, seed: int = 42, moved_percent: int = MOVED_PERCENT,
                 suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Rearrange each whole ``text``: doc_id, n (its units), form, prefix_chars, middle_chars and output.

    A text is cut between units, which are words with the white space before
    them.  The form is ``psm`` (prefix, suffix, middle) or ``spm`` (suffix
    first), or ``plain`` for a text that stays as it is: one that isn't
    chosen, is empty or null, or has a mark of its own.  Plain texts have no
    numbers of characters.  All choices follow from ``seed`` and the doc_id, so
    rows that repeat a doc_id are cut alike; a null doc_id counts as empty.
    Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long").alias(name)
             for i, name in enumerate(("first", "second", "move", "order"))]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            yield _rearrange(batch, moved_percent, suffix_first_percent)

    return docs.select("doc_id", "text", digest.alias("digest")).select("doc_id", "text", *draws).mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``."""
    first, second, third = (F.get(F.split(output, ANY_MARK, -1), i) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, third, second)).when(form == "spm", F.concat(second, third, first)).otherwise(
        output)


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange every document for infilling; digests of the new text and of the text restored from it."""
    return move_middles(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
