"""Mix sources to target weights by repeating documents at random.

Each source gets a mean number of repetitions.  A document's own number is
drawn from the Poisson distribution with that mean by inverting it at a value
hashed from the seed and the doc_id, so a run can be repeated and every row is
decided where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import join_small, save

#: Sources are weighted by their size to this power: 1 keeps their shares, 0 makes them equal.
TEMPERATURE = 0.7
SEED = 17


def uniform(*key: Column | str) -> Column:
    """A value between 0 and 1 from a hash of the key."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def poisson_table(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... for a Poisson distribution, until what is left can't be drawn."""
    most = F.ceil(mean + 12 * F.sqrt(mean) + 20)
    first = F.struct((-mean).alias("log_p"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(mean) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"),
                        F.array_append(state["sums"], F.element_at(state["sums"], -1) + F.exp(log_p)).alias("sums"))

    table = F.aggregate(F.sequence(F.lit(1).cast("long"), most), first, add, lambda state: state["sums"])
    return F.when(mean > 0, table).otherwise(F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """The mean number of repetitions of each source: mixed_source, rate.

    Target weights are the sources' UTF-8 sizes to the power ``temperature``;
    the mixture is as large as the input.  A source without text keeps its
    documents once on average.
    """
    sizes = docs.groupBy(F.col("source").alias("mixed_source")).agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).cast("double").alias("size"))
    sizes = save(sizes, "source_sizes")
    total = sizes.agg(F.sum("size").alias("size"), F.sum(F.pow("size", F.lit(temperature))).alias("weight")).first()
    rate = F.pow("size", F.lit(temperature - 1)) * F.lit((total["size"] or 0) / (total["weight"] or 1))
    return sizes.select("mixed_source", F.when(F.col("size") > 0, rate).otherwise(1.0).alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = SEED, copy_column: str | None = None) -> DataFrame:
    """Repeat the documents of each source by its ``rate`` and shuffle the result globally.

    ``rates`` has mixed_source and rate; documents of a source without a rate
    are left out, a null source is a source of its own.  Returns the columns of
    ``docs``, and the number of the copy (from 1) as ``copy_column`` if named.
    Rows that repeat a doc_id are repeated equally often.
    """
    tables = rates.select("mixed_source", poisson_table(F.col("rate")).alias("sums"))
    tables = tables.select(F.coalesce("mixed_source", F.lit("")).alias("source_key"),
                           F.col("mixed_source").isNull().alias("no_source"), "sums")
    value = uniform(F.lit(seed), "document.doc_id")
    rows = docs.select(F.struct("*").alias("document"), F.coalesce("source", F.lit("")).alias("source_key"),
                       F.col("source").isNull().alias("no_source"))
    repeated = (join_small(rows, save(tables, "source_rates"), ["source_key", "no_source"])
                .withColumn("copies", F.size(F.filter("sums", lambda x: x < value)))
                .where("copies > 0")
                .select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
                .withColumn("place", F.xxhash64(F.lit(seed + 1), "document.doc_id", "copy")))
    mixed = repeated.repartition("place").sortWithinPartitions("place")
    return mixed.select("document.*", *([F.col("copy").alias(copy_column)] if copy_column else []))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with sources mixed to their tempered weights."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs, source_rates(docs), copy_column="copy")
