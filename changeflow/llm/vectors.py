"""Near-duplicate embeddings: exact cosine links, found with 8-bit products.

Vectors are scaled to length one and rounded to 8-bit integers with one scale each.
The length of what rounding took off bounds how far the product of two rounded
vectors can be from their cosine. Most pairs are decided by that bound; the rest
are computed again in double precision, so the result is that of comparing all
pairs exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.groups import components, merge, runs, sides, tiled
from changeflow.llm.staging import staged

#: Rows of one product; a product of two such pieces takes a few megabytes.
PIECE = 1024


def near_duplicate_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", group: str = "label", threshold: float = 0.98, block_rows: int = 8192
) -> DataFrame:
    """Links and components of vectors whose cosine is at least ``threshold``.

    Only vectors of one ``group`` and one length are compared. A vector links with
    nothing if its group or itself is null, if it is all zero, or if a component is
    null, infinite or not a number. Returns one row per input row: the id, ``n_links``
    (other rows linked directly), ``component_id`` (the smallest id that links lead to,
    its own included) and ``kept`` (whether that is its own id). Rows that repeat an id
    are rows of their own. A null id stays null unless its component has another.

    Equal vectors are compared once. A group is compared in tiles of ``block_rows``
    squared pairs; each row is sent to as many tiles as its group has blocks.
    """
    value = F.col("vector")
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), value_of(vector), F.col(group).alias("label"))
    usable = (
        F.col("label").isNotNull()
        & F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists(value, lambda x: x != 0), F.lit(False))
    )
    distinct = rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    distinct = staged(distinct.withColumn("node", F.monotonically_increasing_id()).withColumn("size", F.size("vector")), "vectors")
    found = staged(
        tiled(distinct.select("node", "label", "size", "copies", "vector"), ["label", "size"], "node", block_rows)
        .withColumn("label", F.xxhash64("label"))
        .groupBy("pack")
        .applyInArrow(lambda table: _compare(table, threshold), "node long, n_links long, root long"),
        "vector-links",
    )
    joined = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = (
        distinct.join(found.groupBy("node").agg(F.sum("n_links").alias("linked")), "node", "left")
        .join(joined, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = known.join(smallest, "component").select("label", "vector", "component_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (
        rows.withColumn("vector", F.when(usable, value))
        .join(known, ["label", "vector"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("vec_id"), F.col("component_id").isNull()))
    )


def value_of(vector: str):
    return F.col(vector).cast("array<double>").alias("vector")


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Links inside each tile of a pack: for each linked row their number and the root of its tree."""
    part = {name: table[name].to_numpy() for name in ("label", "size", "tile_row", "tile_col", "block", "node", "copies")}
    flat = table["vector"].combine_chunks()
    starts, values = flat.offsets.to_numpy(), flat.values.to_numpy()
    order, cuts = runs(part["label"], part["size"], part["tile_row"], part["tile_col"])
    out = [np.empty((3, 0), np.int64)]
    for low, high in zip(cuts[:-1], cuts[1:]):
        rows = order[low:high]
        size = part["size"][rows[0]]
        x = values[starts[rows][:, None] + np.arange(size)]
        n_links, parent = links_of(x, part["copies"][rows], *sides(part, rows), threshold)
        linked = n_links > 0
        out.append(np.stack([part["node"][rows], n_links, part["node"][rows][parent]])[:, linked])
    return pa.table(dict(zip(("node", "n_links", "root"), np.concatenate(out, axis=1))))


def links_of(x: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked copies of each row of ``x``, and a forest of linked rows, from comparing rows ``left`` with ``right`` (the same, or others)."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    x /= np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]
    scale = np.abs(x).max(axis=1) / 127
    rounded = np.rint(x / scale[:, None]).astype(np.int8)
    off = np.sqrt((np.square(x - rounded * scale[:, None])).sum(axis=1)) + 1e-9
    exact = np.float32 if x.shape[1] * 127**2 < 2**24 else np.float64  # sums of the products stay whole numbers
    n_links, parent = np.zeros(len(x), np.int64), np.arange(len(x))
    one = left is right
    for i in range(0, len(left), PIECE):
        a = left[i : i + PIECE]
        for j in range(i if one else 0, len(right), PIECE):
            b = right[j : j + PIECE]
            about = (rounded[a].astype(exact) @ rounded[b].astype(exact).T) * (scale[a][:, None] * scale[b])
            slack = off[a][:, None] + (1 + off[a])[:, None] * off[b]
            linked = about - slack >= threshold
            open_a, open_b = np.nonzero((about + slack >= threshold) & ~linked)
            for k in range(0, len(open_a), 1 << 16):
                p, q = open_a[k : k + (1 << 16)], open_b[k : k + (1 << 16)]
                linked[p, q] = np.einsum("ij,ij->i", x[a[p]], x[b[q]]) >= threshold
            if one and i == j:
                linked = np.triu(linked, 1)
            p, q = np.nonzero(linked)
            n_links[a] += linked @ copies[b]
            n_links[b] += copies[a] @ linked
            merge(parent, a[p], b[q])
    return n_links, parent


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links, components and kept rows of the whole ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
