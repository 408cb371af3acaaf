"""Texts whose sets of five-word shingles are alike, by recursive splitting.

Every text gets a min-hash signature. Each value of it names one shingle of the text,
drawn so that two texts draw the same one as often as their sets are alike (Jaccard
similarity). A run puts texts with the same drawn shingle into one bucket; buckets
that are still large are split again by another drawn shingle, along a path of such
choices. Small buckets are compared by signature. A pair can part ways in one run, so
runs are repeated until the wanted share of pairs has met. Texts that met are then
compared exactly, by their whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.groups import components, merge, runs, sides, tiled
from changeflow.llm.shingles import hashed_words, mix, shingled
from changeflow.llm.staging import staged

#: Values of a signature, each of four bytes.
VALUES = 64
#: Splits along one path at most; what is still together then is very alike.
DEPTH = 3

_DRAWS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def similar_texts(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8, recall: float = 0.99, bucket_rows: int = 500, block_rows: int = 2000
) -> DataFrame:
    """Class and number of links of every text; texts link if their similarity is at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``class_id`` (the smallest id that links lead to, its own included),
    ``text_key``, which is equal for equal texts, and ``class_key``, the smallest ``text_key`` of the class, which
    tells classes apart where ids are repeated or null (null for texts without words). Texts without words (null, empty
    or white space) link with nothing. A text of fewer than five words has one shingle of
    all its words. Repeated ids are rows of their own.

    ``recall`` is the least chance for a pair just at the threshold to meet; texts
    linked through others need not meet themselves. Links are exact for texts that met.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.md5("text"))
    sketches = staged(rows.mapInArrow(_sketch, "doc_id long, text_key string, signature binary"), "sketches")
    distinct = (
        sketches.where("signature is not null")
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    distinct = staged(distinct, "texts")
    met = components(_met(distinct, threshold, recall, bucket_rows))
    asked = distinct.join(met, "node").select("node", "component", "copies", "text_key", F.col("first_id").alias("first_id"))
    same_row = (asked["text_key"] == rows["text_key"]) & asked["first_id"].eqNullSafe(rows["doc_id"])
    texts = asked.join(rows, same_row).dropDuplicates(["node"]).select("node", "component", "copies", "text")
    found = staged(
        tiled(texts, ["component"], "node", block_rows).groupBy("pack").applyInArrow(lambda table: _compare(table, threshold), "node long, n_links long, root long"),
        "text-links",
    )
    joined = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = (
        distinct.join(found.groupBy("node").agg(F.sum("n_links").alias("linked")), "node", "left")
        .join(joined, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = known.groupBy("component").agg(F.min("first_id").alias("class_id"), F.min("text_key").alias("class_key"))
    known = known.join(smallest, "component").select("text_key", "class_id", "class_key", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (
        sketches.select("doc_id", "text_key")
        .join(known, "text_key", "left")
        .select("doc_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("class_id", "doc_id").alias("class_id"), "text_key", "class_key")
    )


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words, starts in hashed_words(batch["text"]):
            shingles, at = shingled(words, starts)
            full = np.diff(at) > 0
            values = np.empty((full.sum(), VALUES), np.uint32)
            if len(values):
                for k, draw in enumerate(_DRAWS):
                    values[:, k] = mix(np.minimum.reduceat(shingles * draw, at[:-1][full])).astype(np.uint32)
            signatures = np.full(len(full), None, object)
            signatures[full] = [v.tobytes() for v in values]
            part = batch.slice(first, len(full))
            yield pa.record_batch({"doc_id": part["doc_id"], "text_key": part["text_key"], "signature": pa.array(signatures, pa.binary())})


def _drawn(path: Column) -> Column:
    """The value of the signature that the node of ``path`` draws, with the path, as the next path."""
    value = F.pmod(F.xxhash64(path), F.lit(VALUES)).cast("int")
    return F.xxhash64(path, F.substring("signature", 4 * value + 1, F.lit(4)))


def _met(distinct: DataFrame, threshold: float, recall: float, bucket_rows: int) -> DataFrame:
    """Links (a, b) that join texts which shared a bucket and whose signatures are alike."""
    n_runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold**DEPTH))
    paths = distinct.select("node", "signature", F.explode(F.sequence(F.lit(1), F.lit(n_runs))).alias("path"))
    for k in range(DEPTH):
        paths = paths.withColumn(f"path_{k}", _drawn(F.col(f"path_{k - 1}" if k else "path")))
    open_rows = staged(paths.select("node", *(f"path_{k}" for k in range(DEPTH))), "paths")
    buckets = []
    for k in range(DEPTH):
        sizes = open_rows.groupBy(f"path_{k}").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
        shared = staged(open_rows.drop("rows").join(sizes, f"path_{k}"), "buckets")
        done = shared if k == DEPTH - 1 else shared.where(F.col("rows") <= bucket_rows)
        buckets.append(done.select("node", F.col(f"path_{k}").alias("path")))
        open_rows = shared.where(F.col("rows") > bucket_rows)
        if k == DEPTH - 1 or open_rows.isEmpty():
            break
    members = buckets[0]
    for more in buckets[1:]:
        members = members.union(more)
    members = members.distinct().join(distinct.select("node", "signature"), "node")
    least = threshold - 4 * math.sqrt(threshold * (1 - threshold) / VALUES)  # four standard errors below
    packs = tiled(members, ["path"], "node", 4 * bucket_rows).groupBy("pack")
    return packs.applyInArrow(lambda table: _alike(table, math.floor(least * VALUES)), "a long, b long").distinct()


def _alike(table: pa.Table, least: int) -> pa.Table:
    """A forest of the rows of each tile whose signatures share ``least`` values."""
    part = {name: table[name].to_numpy() for name in ("path", "tile_row", "tile_col", "node")}
    order, cuts = runs(part["path"], part["tile_row"], part["tile_col"])
    signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, VALUES)[order]
    node, parent, tile = part["node"][order], np.arange(len(order)), np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    for apart in range(1, int(np.diff(cuts).max(initial=1))):
        upper = np.flatnonzero(tile[apart:] == tile[:-apart])
        for k in range(0, len(upper), 1 << 14):
            a = upper[k : k + (1 << 14)]
            a = a[parent[a] != parent[a + apart]]
            alike = a[(signature[a] == signature[a + apart]).sum(axis=1) >= least]
            merge(parent, alike, alike + apart)
    linked = parent != np.arange(len(parent))
    return pa.table({"a": node[linked], "b": node[parent[linked]]})


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Exact links inside each tile of a pack: for each linked row their number and the root of its tree."""
    part = {name: table[name].to_numpy() for name in ("component", "tile_row", "tile_col", "block", "node", "copies")}
    order, cuts = runs(part["component"], part["tile_row"], part["tile_col"])
    out = [np.empty((3, 0), np.int64)]
    for low, high in zip(cuts[:-1], cuts[1:]):
        rows = order[low:high]
        sets = []
        for _, words, starts in hashed_words(table["text"].take(pa.array(rows)).combine_chunks()):
            shingles, at = shingled(words, starts)
            sets += [np.unique(shingles[i:j]) for i, j in zip(at[:-1], at[1:])]
        n_links, parent = links_of(sets, part["copies"][rows], *sides(part, rows), threshold)
        linked = n_links > 0
        out.append(np.stack([part["node"][rows], n_links, part["node"][rows][parent]])[:, linked])
    return pa.table(dict(zip(("node", "n_links", "root"), np.concatenate(out, axis=1))))


def links_of(sets: list[np.ndarray], copies: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked copies of each set, and a forest of linked sets, from comparing sets ``left`` with ``right`` (the same, or others)."""
    sizes = np.array([len(s) for s in sets])
    owner, value = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    _, column, seen = np.unique(value, return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    number = np.cumsum(seen > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    common = np.zeros((len(left), len(right)), np.float32)
    width = 1024
    for k in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, (k, k + width))
        has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - k)), np.float32)
        has[owner[low:high], column[low:high] - k] = 1
        common += has[left] @ has[right].T
    linked = common >= threshold * (sizes[left][:, None] + sizes[right] - common) - 1e-6
    if left is right:
        linked = np.triu(linked, 1)
    n_links, parent = np.zeros(len(sets), np.int64), np.arange(len(sets))
    n_links[left] += linked @ copies[right]
    n_links[right] += copies[left] @ linked
    p, q = np.nonzero(linked)
    merge(parent, left[p], right[q])
    return n_links, parent


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every row of ``documents``."""
    return similar_texts(spark.read.parquet(f"{folder}/documents.parquet")).drop("class_key")
