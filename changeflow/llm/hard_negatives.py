"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are packed into an R-tree by sort-tile-recursive packing: rows of one label are sorted by a
coordinate and cut into slabs, each slab by the next coordinate, and so on. Every box keeps the least and
greatest value of each coordinate, which bound the inner product of an anchor with all rows inside. A
search takes boxes from a queue, the most promising first, and leaves out those that lie outside
the wanted scores or strictly below the best rows found so far, so its result is exact.

The tree's nodes are rows of a table that stays where it is; anchors are sent to all of its parts, a
bounded number at a time. Every task keeps its best rows for each anchor, and the best of all tasks count.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.staging import staged

#: Rows of a node and of a leaf, and coordinates that a node's rows are sorted by.
NODE_ROWS, LEAF_ROWS, TILED_BY = 8192, 64, 3
#: Anchors sent to the tree at once, at most, and handled together by one queue.
SENT, TOGETHER = 20_000, 256
EVERY = np.iinfo(np.int64)


@dataclass
class Questions:
    """Anchors of one vector length, and score windows (``low`` to ``high``, one column for each) in which the best rows are wanted."""

    number: np.ndarray
    anchor_id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool


class Best:
    """The ``most`` best rows of each question and window: higher scores first, ties by smaller id."""

    def __init__(self, n: int, most: int):
        self.most = most
        self.found = np.empty((3, 0), np.int64)
        self.worst = np.full(n, EVERY.min)

    def add(self, which: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        new = np.concatenate([self.found, np.stack([which, score, row_id])], axis=1)
        new = new[:, np.lexsort((new[2], -new[1], new[0]))]
        starts = np.flatnonzero(np.append(True, new[0, 1:] != new[0, :-1]))
        place = np.arange(new.shape[1]) - np.repeat(starts, np.diff(np.append(starts, new.shape[1])))
        self.found = new[:, place < self.most]
        last = new[:, place == self.most - 1]
        self.worst[last[0]] = last[1]


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    closeness: tuple[int, int] = (80, 100),
    most_positives: int = 5,
    most_negatives: int = 5,
) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score best, but no better than the positive.

    A component x counts as floor(``scale`` * x), and a score is the inner product of two such vectors. An anchor's
    positives are the other rows of its label with the highest scores. Negatives score between the two percentages
    ``closeness`` of their positive's score. Ties go to the smaller id. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or a component that is null, infinite or not a number take no part. Only vectors
    of one length are compared. Rows that share an id are rows of their own, but never each other's positives. Scores must fit
    64-bit integers. Other columns are left out.
    """
    parts = F.col(vector).cast("array<double>")
    whole = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.xxhash64(F.col(label)).alias("label"),
        F.transform(F.when(whole, parts), lambda x: F.floor(x * scale).cast("long")).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.col(label).isNotNull().alias("labelled"),
    )
    rows = staged(named.where("labelled and vec_id is not null and size(vector) > 0").drop("labelled"), "vectors")
    nodes = _packed(rows)
    anchors = rows.where("is_anchor").select(F.monotonically_increasing_id().alias("number"), "vec_id", "label", "vector")
    anchors = staged(anchors, "anchors")
    parts_needed = max(1, -(-anchors.count() // (SENT // 2)))
    found = []
    for part in range(parts_needed):  # about half of SENT anchors each
        sent = anchors.where(F.pmod(F.xxhash64("number"), F.lit(parts_needed)) == part).toArrow()
        found.append(staged(_mined(nodes, sent, closeness, most_positives, most_negatives), "negatives"))
    out = found[0]
    for other in found[1:]:
        out = out.union(other)
    return out


def _packed(rows: DataFrame) -> DataFrame:
    """The tree's nodes: one row each, with its label, its leaves' boxes and its vectors."""
    near = ["label", F.size("vector"), F.get("vector", F.lit(0)), "vec_id"]  # ids part rows that are alike
    spread = rows.select("vec_id", "label", "vector").repartitionByRange(*near).sortWithinPartitions(*near)
    schema = "label long, size int, ids binary, vectors binary, starts binary, low binary, high binary"
    return staged(spread.mapInArrow(_nodes, schema), "tree")


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    kind = None

    def node() -> pa.RecordBatch:
        ids, vectors = (np.concatenate(x) for x in zip(*held))
        held.clear()
        order, starts = tiles(vectors)
        vectors = vectors[order]
        boxes = [f.reduceat(vectors, starts) for f in (np.minimum, np.maximum)]
        columns = {"ids": ids[order], "vectors": vectors, "starts": starts, "low": boxes[0], "high": boxes[1]}
        binary = {name: pa.array([np.ascontiguousarray(x, np.int64).tobytes()], pa.binary()) for name, x in columns.items()}
        return pa.record_batch({"label": pa.array([kind[0]], pa.int64()), "size": pa.array([kind[1]], pa.int32()), **binary})

    for batch in batches:
        flat, bounds = batch["vector"].values.to_numpy(), batch["vector"].offsets.to_numpy()
        ids, labels, sizes = batch["vec_id"].to_numpy(), batch["label"].to_numpy(), np.diff(bounds)
        cuts = np.flatnonzero((labels[1:] != labels[:-1]) | (sizes[1:] != sizes[:-1])) + 1
        for low, high in zip([0, *cuts], [*cuts, len(ids)]):
            while low < high:
                if held and (kind != (labels[low], sizes[low]) or sum(len(x) for x, _ in held) >= NODE_ROWS):
                    yield node()
                kind = (labels[low], sizes[low])
                end = min(high, low + NODE_ROWS - sum(len(x) for x, _ in held))
                held.append((ids[low:end], flat[bounds[low] : bounds[end]].reshape(end - low, -1)))
                low = end
    if held:
        yield node()


def tiles(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows after sort-tile-recursive packing, and where each leaf starts in it.

    The rows are cut by the coordinates that vary most, each time into as many slabs.
    """
    spread = np.argsort(-vectors.astype(float).var(axis=0), kind="stable")[:TILED_BY]
    parts = [np.arange(len(vectors))]
    for k, coordinate in enumerate(spread):
        cut = []
        for part in parts:
            slabs = round((len(part) / leaf_rows) ** (1 / (len(spread) - k))) or 1
            cut += np.array_split(part[np.argsort(vectors[part, coordinate], kind="stable")], slabs)
        parts = cut
    return np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts[:-1]])).astype(np.int64)


def _mined(nodes: DataFrame, anchors: pa.Table, closeness: tuple[int, int], most_positives: int, most_negatives: int) -> DataFrame:
    """Positives of some anchors, then the negatives for each."""
    spark = nodes.sparkSession
    number, anchor_id, label = (anchors[name].to_numpy() for name in ("number", "vec_id", "label"))
    flat = anchors["vector"].combine_chunks() if len(anchors) else pa.array([], pa.list_(pa.int64()))
    sizes = np.diff(flat.offsets.to_numpy())
    values = flat.values.to_numpy()[flat.offsets[0].as_py() if len(flat) else 0 :]
    starts = np.cumsum(sizes) - sizes

    def asked(low: np.ndarray, high: np.ndarray, same_label: bool) -> dict[int, Questions]:
        groups = {}
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            vectors = values[starts[own][:, None] + np.arange(size)]
            groups[int(size)] = Questions(own, anchor_id[own], label[own], vectors, low[own], high[own], same_label)
        return groups

    every = np.full((len(number), 1), 0)
    positives = _best(nodes, asked(every + EVERY.min + 1, every + EVERY.max, True), 1, most_positives).toArrow()  # a few rows for each anchor
    score = np.zeros((len(number), most_positives), np.int64)
    low, high = score + 1, score.copy()  # an empty window where an anchor has fewer positives
    which, rank, reached = (positives[name].to_numpy() for name in ("question", "rank", "score"))
    low[which, rank - 1], high[which, rank - 1] = -(-closeness[0] * reached // 100), closeness[1] * reached // 100
    negatives = _best(nodes, asked(low, high, False), most_positives, most_negatives)
    known = pa.table({
        "asked": which * most_positives + rank - 1, "anchor_id": anchor_id[which], "positive_id": positives["row_id"], "positive_score": positives["score"],
    })
    negatives = negatives.select(F.col("question").alias("asked"), F.col("rank").cast("int").alias("rank"), F.col("row_id").alias("negative_id"), F.col("score").alias("negative_score"))
    positives = spark.createDataFrame(known) if len(known) else spark.createDataFrame([], "asked long, anchor_id long, positive_id long, positive_score long")
    return negatives.join(positives, "asked").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _best(nodes: DataFrame, groups: dict[int, Questions], windows: int, most: int) -> DataFrame:
    """``question`` (anchor * windows + window), ``rank``, ``row_id`` and ``score`` of the best rows of the whole tree."""
    sent = nodes.sparkSession.sparkContext.broadcast(groups)  # at most SENT anchors

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {size: [Best(min(TOGETHER, len(q.number) - k) * windows, most) for k in range(0, len(q.number), TOGETHER)] for size, q in sent.value.items()}
        for batch in batches:
            for node in batch.to_pylist():
                if node["size"] in best:
                    _search(node, sent.value[node["size"]], best[node["size"]])
        for size, parts in best.items():
            for k, part in enumerate(parts):
                question = sent.value[size].number[k * TOGETHER + part.found[0] // windows] * windows + part.found[0] % windows
                yield pa.record_batch({"question": question, "score": part.found[1], "row_id": part.found[2]})

    found = nodes.mapInArrow(search, "question long, score long, row_id long")
    order = Window.partitionBy("question").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _search(node: dict, questions: Questions, best: list[Best]) -> None:
    """Best-first search of one node for all questions; one queue serves up to :data:`TOGETHER` anchors."""
    size = node["size"]
    ids, starts = np.frombuffer(node["ids"], np.int64), np.frombuffer(node["starts"], np.int64)
    vectors, low, high = (np.frombuffer(node[name], np.int64).reshape(-1, size) for name in ("vectors", "low", "high"))
    widest = max(int(np.abs(questions.vector).max(initial=0)), 1) * max(int(np.abs(vectors).max(initial=0)), 1) * size
    number = np.float64 if widest < 2**53 else np.int64  # products of floating-point numbers stay exact below
    vectors, low, high = vectors.astype(number), low.astype(number), high.astype(number)
    ends = np.append(starts[1:], len(ids))
    for k, kept in enumerate(best):
        part = slice(k * TOGETHER, (k + 1) * TOGETHER)
        anchors = np.flatnonzero((questions.label[part] == node["label"]) == questions.same_label)
        if not len(anchors):
            continue
        vector = questions.vector[part][anchors].astype(number)
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        least, most = up @ low.T + down @ high.T, up @ high.T + down @ low.T  # per anchor and leaf
        wanted_low, wanted_high = questions.low[part][anchors], questions.high[part][anchors]
        windows = wanted_low.shape[1]
        asked = anchors[:, None] * windows + np.arange(windows)
        queue = [(-float(most[:, leaf].max()), leaf) for leaf in range(len(starts))]
        heapq.heapify(queue)
        floor = np.maximum(wanted_low, kept.worst[asked])
        while queue:
            bound, leaf = heapq.heappop(queue)
            if -bound < floor.min():
                break
            open_ = (most[:, leaf, None] >= floor) & (least[:, leaf, None] <= wanted_high)
            rows = np.flatnonzero(open_.any(axis=1))
            if not len(rows):
                continue
            inside = slice(starts[leaf], ends[leaf])
            score = (vector[rows] @ vectors[inside].T).astype(np.int64)[:, None, :]
            hit = (score >= floor[rows][:, :, None]) & (score <= wanted_high[rows][:, :, None])
            if questions.same_label:
                hit &= (ids[inside] != questions.anchor_id[part][anchors[rows]][:, None])[:, None, :]
            at, window, row = np.nonzero(hit)
            if len(at):
                kept.add(asked[rows[at], window], score[at, 0, row], ids[inside][row])
                floor = np.maximum(wanted_low, kept.worst[asked])
