"""Near duplicates by DartMinHash signatures.

A text is the weighted set of its five-word shingles.  Darts are thrown at
each unit of a shingle's weight: a hashed Poisson process of ranks that is the
same in every text.  A dart belongs to one coordinate of the signature, which
keeps its earliest dart; two signatures agree at a coordinate with a
probability equal to the weighted Jaccard similarity.  Texts that agree in a
band of coordinates are compared exactly, unless other links join them already.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import save
from pitwall.llm.components import connected_components
from pitwall.llm.shingles import mix, weighted_sets
from pitwall.llm.tokens import by_bytes

SIMILARITY = 0.8
#: At a similarity of 0.8 two texts miss each other in all bands once in 37,000 times.
BANDS, BAND_ROWS = 20, 4
COORDINATES = BANDS * BAND_ROWS
#: Texts in a block of a band's texts on average, and texts that one task compares on average.
BLOCK_TEXTS, TASK_TEXTS = 512, 5000
#: Different shingles that are counted at a time.
COUNTED_UNITS = 4096


def throw_darts(shingles: np.ndarray, numbers: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, ...]:
    """Darts with ranks up to ``most`` at each unit of weight: the unit, the coordinate and the rank of each."""
    unit = np.arange(len(shingles))
    seed = mix(shingles * np.uint64(0x9E3779B97F4A7C15) + numbers.astype(np.uint64))
    rank = np.zeros(len(unit))
    units, coordinates, ranks = [], [], []
    while len(unit):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        rank = rank - np.log(((seed >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52))
        hit = np.flatnonzero(rank <= most[unit])
        unit, seed, rank = unit[hit], seed[hit], rank[hit]
        units.append(unit)
        coordinates.append((mix(seed ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(COORDINATES)).astype(np.int64))
        ranks.append(rank)
    return tuple(np.concatenate([np.zeros(0, kind), *parts]) for kind, parts in (
        (np.int64, units), (np.int64, coordinates), (np.float64, ranks)))


def signatures(texts: pa.Array) -> np.ndarray:
    """The signature of each text, a row of ``COORDINATES`` ranks; texts without words get zeros."""
    text, shingles, numbers = weighted_sets(texts)
    weight = np.bincount(text, minlength=len(texts))
    result = np.zeros((len(texts), COORDINATES), np.uint32)
    darts = COORDINATES * (np.log(COORDINATES) + 2)
    left = weight > 0
    while left.any():
        mine = np.flatnonzero(left[text])
        unit, coordinate, rank = throw_darts(shingles[mine], numbers[mine], (darts / np.maximum(weight, 1))[text[mine]])
        cell = text[mine][unit] * COORDINATES + coordinate
        # Ranks are positive, so their bits sort as they do.
        order = np.sort((cell.astype(np.uint64) << np.uint64(32)) | rank.astype(np.float32).view(np.uint32))
        cells = (order >> np.uint64(32)).astype(np.int64)
        first = np.append(True, cells[1:] != cells[:-1])[:len(cells)]
        result.ravel()[cells[first]] = (order[first] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        left &= (result == 0).any(axis=1)
        darts *= 2  # for the texts whose darts left a coordinate empty
    return result


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band of each signature."""
    bands = signature.reshape(len(signature), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :]
    for i in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return keys.view(np.int64)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text"):
        signature = signatures(batch["text"])
        has_words = signature.any(axis=1)
        keys = band_keys(signature[has_words])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].filter(pa.array(has_words)), batch["digest"].filter(pa.array(has_words)),
             pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, keys.ravel())],
            ["doc_id", "digest", "keys"])


def _weighted_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text"):
        text, shingles, numbers = weighted_sets(batch["text"])
        units = np.sort((text.astype(np.uint64) << np.uint64(32))
                        | (mix(shingles + (numbers.astype(np.uint64) << np.uint64(40))) >> np.uint64(32)))
        ends = np.cumsum(np.bincount(text, minlength=batch.num_rows))
        data = (units & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([x.tobytes() for x in np.split(data, ends[:-1])], pa.binary())],
            ["doc_id", "units"])


def _similar(least: float):
    """Keeps the pairs whose weighted Jaccard similarity is at least ``least``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x, y in zip(batch["units_a"], batch["units_b"], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                found.append(shared >= least * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    return compare


def shared_units(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """How many units each text of ``first`` has in common with each one of ``second``."""
    texts = [*first, *second]
    units = np.concatenate(texts)
    text = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    order = np.argsort(units, kind="stable")
    units, text = units[order], text[order]
    same = units[1:] == units[:-1]
    several = np.append(same, False) | np.append(False, same)  # the others have nothing to share
    units, text = units[several], text[several]
    number = np.cumsum(np.append(0, units[1:] != units[:-1]))[:len(units)]
    shared = np.zeros((len(first), len(second)))
    for start in range(0, number[-1] + 1 if len(number) else 0, COUNTED_UNITS):
        low, high = np.searchsorted(number, [start, start + COUNTED_UNITS])
        has = np.zeros((len(texts), COUNTED_UNITS), np.float32)
        has[text[low:high], number[low:high] - start] = 1
        shared += has[:len(first)] @ has[len(first):].T
    return shared


def smallest_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of the ascending ``ids`` the smallest one that links between the places ``a`` and ``b`` lead to."""
    smallest, before = np.arange(len(ids)), None
    links = np.unique(np.minimum(a, b) * len(ids) + np.maximum(a, b))
    a, b = links // max(1, len(ids)), links % max(1, len(ids))
    while before is None or (smallest != before).any():
        before = smallest.copy()
        np.minimum.at(smallest, a, before[b])
        np.minimum.at(smallest, b, before[a])
    return ids[smallest]


def _joiner(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links between the groups of one task's texts, as few as join them."""
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 2), np.int64)]
        for _, block in rows.groupby(["key", "low", "high"]):
            is_rest, groups = block["is_rest"].to_numpy(), block["group"].to_numpy()
            units = [np.frombuffer(x, np.uint32) for x in block["units"]]
            sizes = np.array([len(x) for x in units])
            first, second = np.flatnonzero(is_rest), np.flatnonzero(~is_rest)
            shared = shared_units([units[i] for i in first], [units[i] for i in second])
            similar = shared >= least * (sizes[first][:, None] + sizes[second] - shared)
            a, b = np.nonzero(similar & (groups[first][:, None] != groups[second]))
            names, place = np.unique(groups, return_inverse=True)
            smallest = smallest_linked(names, place[first[a]], place[second[b]])
            joined = smallest != names
            found.append(np.stack([names[joined], smallest[joined]], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return join


def _links_between_groups(rows: DataFrame, keys: DataFrame, groups: DataFrame, units: DataFrame,
                          least: float) -> DataFrame | None:
    """Links between texts of one key that are in different groups so far; None if no key has such texts.

    The texts outside the largest group of a key are compared with all texts
    of the key.  Each pair of blocks of them is a piece of work of its own.
    """
    members = rows.join(keys.hint("merge"), "key").join(groups.hint("merge"), "doc_id", "left")
    members = save(members.select("key", "doc_id", F.coalesce("component", "doc_id").alias("group")).distinct(),
                   "band_texts")
    sizes = members.groupBy("key", "group").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.max(F.struct("n", "group")).alias("largest"), F.sum("n").alias("n"))
    mixed = save(sizes.where("largest.n < n").select(
        "key", F.col("largest.group").alias("largest"), F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("blocks"),
        F.ceil((F.col("n") - F.col("largest.n")) / BLOCK_TEXTS).cast("int").alias("rest_blocks"),
        (F.col("n") - F.col("largest.n")).alias("rest"), "n"), "mixed_bands")
    count = mixed.agg(F.sum(F.expr("n * rest_blocks + rest * blocks"))).first()[0]
    if not count:
        return None
    placed = members.join(mixed.hint("merge"), "key")

    def part(is_rest: bool, low: Column, high: Column) -> DataFrame:
        return placed.where(F.col("group") != F.col("largest") if is_rest else F.lit(True)).select(
            "key", "doc_id", "group", F.lit(is_rest).alias("is_rest"), low.alias("low"), "blocks").withColumn("high", high)

    def block(blocks: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    pieces = part(True, block("rest_blocks"), every("blocks")).unionByName(
        part(False, every("rest_blocks"), block("blocks")))
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // TASK_TEXTS)
    return save(pieces.join(units.hint("merge"), "doc_id")
                .withColumn("task", F.pmod(F.xxhash64("key", "low", "high"), F.lit(tasks)))
                .select("task", "key", "low", "high", "is_rest", "group", "units")
                .groupBy("task").applyInPandas(_joiner(least), "a long, b long"), "links_between_groups")


def similar_links(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Links (a, b) that join texts with a similarity of at least ``least`` to groups.

    Equal texts count as one.  In each band, texts with one key are compared
    with the first and the last of them.  Where that leaves them in several
    groups, the groups are compared text by text.
    """
    keys = save(docs.where("doc_id IS NOT NULL").select("doc_id", "text", F.md5(F.col("text").cast("binary")).alias("digest"))
                .mapInArrow(_bands, "doc_id long, digest string, keys array<long>"), "band_keys")
    # Saved before it is joined, so that a text with very many copies is split among tasks.
    firsts = save(keys.groupBy("digest").agg(F.min("doc_id").alias("first")), "first_copies")
    keys = save(keys.join(firsts.hint("merge"), "digest").select("doc_id", "first", "keys"), "different_texts")
    equal = keys.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    rows = keys.where("doc_id = first").select("doc_id", F.explode("keys").alias("key"))
    ends = save(rows.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                        F.count("*").alias("texts")).where("first < last"), "band_ends")
    pairs = rows.join(ends.hint("merge"), "key").select(
        F.col("doc_id").alias("a"), F.explode(F.array("first", "last")).alias("b"))
    pairs = save(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # The ids grow with the documents, so texts are joined with them by a shuffle at every size.
    units = save(docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id", "left_semi")
                 .mapInArrow(_weighted_shingles, "doc_id long, units binary"), "weighted_shingles")
    both = (pairs.join(units.select(F.col("doc_id").alias("a"), F.col("units").alias("units_a")), "a")
            .join(units.select(F.col("doc_id").alias("b"), F.col("units").alias("units_b")), "b"))
    similar = save(both.select("a", "b", "units_a", "units_b").mapInArrow(_similar(least), "a long, b long"), "similar")
    groups = save(connected_components(similar.unionByName(equal)), "first_groups")
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    # Of up to three texts, the first and the last have met all others.
    more = _links_between_groups(rows, ends.where("texts > 3").select("key"),
                                 groups.select(F.col("node").alias("doc_id"), "component"), units, least)
    return links if more is None else links.unionByName(more)


def find_near_copies(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The group of near duplicates of each document: doc_id, group_id, kept.

    Groups are the documents that links join; group_id is their smallest
    doc_id, and that document stays.  Texts without words, null ones included,
    are groups of their own, as are rows without a doc_id.  Rows that repeat a
    doc_id share its group.  Other columns are ignored.
    """
    groups = connected_components(similar_links(docs, least)).select(F.col("node").alias("doc_id"), "component")
    rows = docs.select("doc_id").join(groups.hint("merge"), "doc_id", "left")
    group = F.coalesce("component", "doc_id")
    return rows.select("doc_id", group.alias("group_id"), group.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    dropped = save(find_near_copies(docs, least).where("NOT kept").select("doc_id").distinct(), "near_copies")
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return find_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
