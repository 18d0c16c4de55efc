"""Links between vectors with a high cosine, found by binary codes of randomly rotated vectors.

Signs of rotated coordinates place each vector in one bucket of each of
several tables.  Inside a bucket, one bit per coordinate and a stored
correction factor give an unbiased estimate of the cosine and a bound on its
error; only pairs that may reach the threshold are computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import join_small, save
from pitwall.llm.components import connected_components

COSINE = 0.9
#: Expected share of the links at exactly the threshold that are found; closer pairs are found more surely.
RECALL = 0.995
#: Vectors in a bucket on average, in a block of a bucket at most on average, and rows of a task on average.
BUCKET_VECTORS, BLOCK_VECTORS, TASK_ROWS = 100, 2048, 20_000
#: Width of the error bound, in deviations.
DEVIATIONS = 4.0


def rotations(size: int, count: int) -> np.ndarray:
    """``count`` random rotations of vectors of a size, side by side."""
    rng = np.random.default_rng(size)
    return np.hstack([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(count)])


def table_plan(n_vectors: int, cosine: float) -> tuple[int, int]:
    """Bits of a table's buckets and the number of tables that reach ``RECALL``."""
    bits = max(1, round(math.log2(max(2, n_vectors / BUCKET_VECTORS))))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - together))


def binary_codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotated vectors, the signs of their coordinates, and the cosine between both (the correction factor)."""
    rotated = unit @ rotations(unit.shape[1], 1)
    signs = np.where(rotated >= 0, 1.0, -1.0) / math.sqrt(unit.shape[1])
    return rotated, signs, (rotated * signs).sum(axis=1)


def _placer(bits: int, tables: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the key of each vector's bucket in every table, and its code."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            vectors = batch["embedding"].to_numpy(zero_copy_only=False)
            sizes = np.fromiter(map(len, vectors), np.int64, len(vectors))
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                x = np.stack(vectors[rows]).astype(np.float64)
                unit = x / np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True)
                unit /= np.abs(x).max(axis=1, keepdims=True)
                turned = unit @ rotations(size, 1 + -(-bits * tables // size))[:, size:size + bits * tables]
                keys = (turned.reshape(len(rows), tables, bits) >= 0) @ weights
                keys += (np.arange(tables) << 40) + (int(size) << 50)
                _, signs, factors = binary_codes(unit)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(pa.array(rows)), batch["copies"].take(pa.array(rows)),
                     pa.array([v.tobytes() for v in unit], pa.binary()),
                     pa.array([v.tobytes() for v in np.packbits(signs > 0, axis=1)], pa.binary()), pa.array(factors),
                     pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * tables, keys.ravel())],
                    ["vec_id", "copies", "unit", "code", "factor", "keys"])

    return place


def close_pairs(unit: np.ndarray, code: np.ndarray, factor: np.ndarray, first: np.ndarray, second: np.ndarray,
                cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs between the rows ``first`` and ``second`` with at least the given cosine."""
    size = unit.shape[1]
    signs = (np.unpackbits(code, axis=1, count=size).astype(np.float32) * 2 - 1) / math.sqrt(size)
    rotated = (unit @ rotations(size, 1)).astype(np.float32)
    # What the code misses of a vector lies in a random direction.
    error = DEVIATIONS * np.sqrt(np.maximum(0, 1 - factor ** 2)) / math.sqrt(max(1, size - 1))
    least = (cosine * factor - error).astype(np.float32)[first, None] - 1e-4
    found_a, found_b = [], []
    for i in range(0, len(first), 512):
        rows = first[i:i + 512]
        a, b = np.nonzero(signs[rows] @ rotated[second].T >= least[i:i + 512])
        a, b = rows[a], second[b]
        a, b = a[a != b], b[a != b]
        for j in range(0, len(a), 100_000):
            x, y = a[j:j + 100_000], b[j:j + 100_000]
            exact = np.einsum("ij,ij->i", unit[x], unit[y]) >= cosine
            found_a.append(x[exact])
            found_b.append(y[exact])
    return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in (found_a, found_b))


def _star(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row the smallest id that the pairs lead to."""
    label, before = ids.copy(), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
    return label


def _linker(cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links inside the buckets of one task: rows (a, b, 0) that join them, and (a, null, n) that count them."""
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        results = []
        for (key, low, high), block in rows.groupby(["key", "low", "high"]):
            if len(block) < 2:
                continue
            unit = np.stack([np.frombuffer(x) for x in block["unit"]])
            code = np.stack([np.frombuffer(x, np.uint8) for x in block["code"]])
            keys = np.stack(block["keys"].to_numpy())
            ids, copies, side = (block[x].to_numpy() for x in ("vec_id", "copies", "block"))
            first, second = np.flatnonzero(side == low), np.flatnonzero(side == high)
            a, b = close_pairs(unit, code, block["factor"].to_numpy(), first, second, cosine)
            label = _star(ids, a, b)
            joined = np.flatnonzero(label != ids)
            results.append(pd.DataFrame({"a": ids[joined], "b": label[joined].astype(object), "n": 0}))
            # A pair that shares buckets of several tables is counted in the first of them.
            table = int(key >> 40) & 1023
            new = np.concatenate([np.zeros(0, bool), *(
                ~(keys[a[i:i + 100_000], :table] == keys[b[i:i + 100_000], :table]).any(axis=1)
                for i in range(0, len(a), 100_000))])
            counts = np.bincount(a[new], copies[b[new]], len(ids))
            if low != high:  # pairs inside one block come in both orders
                counts += np.bincount(b[new], copies[a[new]], len(ids))
            linked = np.flatnonzero(counts)
            results.append(pd.DataFrame({"a": ids[linked], "b": None, "n": counts[linked].astype(np.int64)}))
        return pd.concat(results) if results else pd.DataFrame({"a": [], "b": [], "n": []})

    return link


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links of each vector: vec_id, n_links (other vectors with at least this cosine), component_id, kept.

    component_id is the smallest vec_id that links lead to.  Vectors that are
    null, empty or zero or hold null or non-finite components, and vectors of
    different sizes, link with nothing.  Equal vectors are compared once and
    counted as often as they occur.  Other columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    classes = save(usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
                   "different_vectors")
    bits, tables = table_plan(classes.count(), cosine)
    placed = save(classes.mapInArrow(_placer(bits, tables), (
        "vec_id long, copies long, unit binary, code binary, factor double, keys array<long>")), "vector_codes")
    buckets = placed.select("*", F.explode("keys").alias("key"))
    full = (placed.select(F.explode("keys").alias("key")).groupBy("key").count().where(F.col("count") > BLOCK_VECTORS)
            .select("key", F.ceil(F.col("count") / BLOCK_VECTORS).cast("int").alias("blocks")))
    # Each pair of blocks of a full bucket is a piece of work of its own.
    pieces = (join_small(buckets, save(full, "full_buckets"), ["key"], "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    tasks = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                placed.count() * tables // TASK_ROWS)
    found = save(pieces.withColumn("task", F.pmod(F.xxhash64("key", "low", "high"), F.lit(tasks)))
                 .select("task", "key", "low", "high", "block", "vec_id", "copies", "unit", "code", "factor", "keys")
                 .groupBy("task").applyInPandas(_linker(cosine), "a long, b long, n long"), "vector_links")
    components = connected_components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "vec_id")
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    classes = save(classes.join(counts, "vec_id", "left").join(components, "vec_id", "left").select(
        "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")), "linked_vectors")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
