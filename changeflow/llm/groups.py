"""Comparing the rows of a group with each other, and joining linked rows.

Pairs never leave the task that compares them. A group is cut into blocks; each
pair of blocks is a tile that one task compares, so a group of any size spreads
over many tasks. From a tile come per-row counts and a forest that joins linked
rows, both at most as long as the tile has rows. :func:`components` then joins the
forests of all tiles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.staging import discard, staged_at


def tiled(rows: DataFrame, keys: list[str], row_id: str, block_rows: int) -> DataFrame:
    """Rows of groups with more than one member, once for each tile they take part in.

    Adds ``block`` (the row's own), ``tile_row`` and ``tile_col`` (the two blocks that
    the tile compares, the smaller first) and ``pack``, a number that gathers small
    tiles: group by it and split by the keys and the tile inside the function.
    """
    packs = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"), F.count(F.lit(1)).alias("group_rows"))
    placed = rows.join(sizes.where("group_rows > 1"), keys).withColumn("block", F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int"))
    tiles = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("tile_row"), F.greatest("block", other).alias("tile_col")),
    )
    spread = placed.select(*rows.columns, "block", F.explode(tiles).alias("tile")).select(*rows.columns, "block", "tile.*")
    return spread.withColumn("pack", F.pmod(F.xxhash64(*keys, "tile_row", "tile_col"), F.lit(packs)))


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of rows by ``columns``, and where each run of equal rows starts in it (with the end)."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([c[order][1:] != c[order][:-1] for c in columns])
    return order, np.append(np.flatnonzero(new), len(order))


def sides(part: dict[str, np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``rows``, which are those of one tile, to compare with each other: all with all, or one block with the other."""
    first, last = part["tile_row"][rows[0]], part["tile_col"][rows[0]]
    if first == last:
        every = np.arange(len(rows))
        return every, every
    return np.flatnonzero(part["block"][rows] == first), np.flatnonzero(part["block"][rows] == last)


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of rows ``a`` and ``b``, pair by pair; ``parent`` stays flat, with the smallest row as root."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent[:] = up


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that links lead to) for each node in ``links`` (a, b).

    Alternates between linking every node's larger neighbours to its smallest one
    and every node's smaller neighbours likewise, which ends in stars after about
    as many rounds as the logarithm of the longest path. Each round is written to
    the shared folder. Links between equal or null nodes count for nothing.
    """
    stars, folder = staged_at(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while not _are_stars(stars):
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        done = folder
        stars, folder = staged_at(small.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        discard(stars, done)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())


def _are_stars(links: DataFrame) -> bool:
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where("below + above > 1").isEmpty()
