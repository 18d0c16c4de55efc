"""Keyword dictionaries matched against names, without a nested-loop join.

Containment ("name contains keyword") is turned into an equi-join: every
substring of each distinct name is generated (a name of length L gives
L(L+1)/2 of them, plus the empty string) and joined with the keyword table
on the text.  This is exact, needs no broadcast of the dictionary, and its
cost grows with the number of distinct names, not names x keywords.

Circuit keywords compare ignoring case; city and night keywords compare
exactly.  Both are matched in one join: each substring appears once as
written (exact keys) and once lower-cased (case-folded keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUBSTRINGS = (
    "concat(array(''), flatten(transform(sequence(1, greatest(char_length({c}), 1)), i -> "
    "transform(sequence(1, greatest(char_length({c}) - i + 1, 1)), n -> substring({c}, i, n)))))"
)

# Keyword kinds matched ignoring case; all other kinds match exactly.
CASE_FOLDED_KINDS = ("circuit",)


def match_names(names: DataFrame, name_col: str, keywords: DataFrame,
                flag_kinds: dict[str, str]) -> DataFrame:
    """Circuit classification and keyword flags for each distinct name.

    Circuit: a 'circuit' keyword equal to the whole name (ignoring case)
    wins, smallest keyword_id among equal ones; otherwise the smallest
    keyword_id contained in the name.  ``flag_kinds`` maps an output column
    to a keyword kind; the flag is true when the name contains any keyword
    of that kind (case-sensitive), never null.

    Returns (name_col, circuit_id, keyword_id, exact, *flag columns) for
    names with at least one hit; join it (left) to the names.
    """
    distinct = names.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    subs = distinct.select(name_col, F.explode(F.array_distinct(
        F.expr(_SUBSTRINGS.format(c=f"`{name_col}`")))).alias("sub"))
    keys = subs.select(name_col, F.explode(F.array(
        F.struct(F.col("sub").alias("k"), F.lit(False).alias("folded")),
        F.struct(F.lower("sub").alias("k"), F.lit(True).alias("folded")))).alias("m"))
    keys = keys.select(name_col, "m.k", "m.folded")

    folded = F.col("kind").isin(*CASE_FOLDED_KINDS)
    kw = keywords.select(
        F.when(folded, F.lower("keyword")).otherwise(F.col("keyword")).alias("k"),
        folded.alias("folded"), "kind", "keyword_id", "circuit_id", "keyword")
    hits = keys.join(kw, on=["k", "folded"], how="inner")

    is_circuit = F.col("kind") == F.lit("circuit")
    exact = F.lower(F.col("keyword")) == F.lower(F.col(name_col))
    winner = F.min_by(
        F.when(is_circuit, F.struct(F.col("circuit_id"), F.col("keyword_id"), exact.alias("exact"))),
        F.when(is_circuit, F.struct((~exact).alias("not_exact"), F.col("keyword_id"))))
    flags = [F.max(F.col("kind") == F.lit(kind)).alias(out) for out, kind in flag_kinds.items()]
    per_name = hits.groupBy(name_col).agg(winner.alias("w"), *flags)

    return per_name.select(
        name_col,
        F.col("w.circuit_id").alias("circuit_id"),
        F.col("w.keyword_id").alias("keyword_id"),
        F.col("w.exact").alias("exact"),
        *[F.coalesce(F.col(o), F.lit(False)).alias(o) for o in flag_kinds])
