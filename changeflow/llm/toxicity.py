"""Toxicity scores from two language models that share their backoff counts.

One model is made from texts labelled toxic, one from those labelled ordinary. Both
predict each byte of a word from the six before it, with Kneser-Ney smoothing: what one class
has not seen often enough falls back to counts over all documents, which both
share. So a rare expression tells nothing unless its parts are usual in one class only,
and new forms of a toxic word are recognised by their stems. A text's score comes from
the difference of the two log-likelihoods per word, over the whole text and over its
most toxic passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.shingles import mix
from changeflow.llm.staging import staged
from changeflow.llm.tokens import forget_encoders

#: Bytes of an n-gram, and of the shorter one it falls back to.
ORDER, SHORT = 7, 3
DISCOUNT = 0.75
#: Words of the passages whose highest mean counts, besides the whole text.
PASSAGES = (1, 2, 12)
#: Texts put in lower case at once, bytes of them handled at once, and n-grams gathered before a task passes them on.
TEXTS, SLICE, GATHERED = 1_000, 250_000, 1_000_000

#: Marks a free slot; no n-gram has this key.
FREE = np.int64(-(2**63))

_WHITE = np.isin(np.arange(256), list(b" \t\n\r\f\v.,;:!?\"'()[]|*#&$%"))


class Ratios:
    """Log ratios (toxic over ordinary) by exact n-gram.

    An n-gram that no labelled text has falls back to the counts that both classes share, so its ratio is zero. The
    n-grams lie in a hash table with twice as many slots; what finds its slot taken goes to the next free one.
    """

    def __init__(self, gram: np.ndarray, ratio: np.ndarray):
        self.keys, self.values = np.full(2 * len(gram) + 1, FREE), np.zeros(2 * len(gram) + 1, np.float32)
        slot = self._slot(gram)
        while len(gram):
            free = self.keys[slot] == FREE
            self.keys[slot[free]] = gram[free]
            placed = self.keys[slot] == gram
            self.values[slot[placed]] = ratio[placed]
            gram, ratio, slot = gram[~placed], ratio[~placed], (slot[~placed] + 1) % len(self.keys)

    def _slot(self, gram: np.ndarray) -> np.ndarray:
        return (mix(gram.astype(np.uint64)) % np.uint64(len(self.keys))).astype(np.int64)

    def of(self, gram: np.ndarray) -> np.ndarray:
        out, at, slot = np.zeros(len(gram), np.float32), np.arange(len(gram)), self._slot(gram)
        while len(at):
            there = self.keys[slot]
            hit = there == gram[at]
            out[at[hit]] = self.values[slot[hit]]
            further = ~hit & (there != FREE)
            at, slot = at[further], (slot[further] + 1) % len(self.keys)
        return out


@dataclass
class ToxicityModel:
    """Log ratios of n-grams (:class:`Ratios`) and the weights of a text's features."""

    ratios: Broadcast
    weights: list[float]


def labelled_sample(labels: DataFrame, folds: list[int], most: int) -> DataFrame:
    """``doc_id`` and ``toxic`` of up to ``most`` documents of each class whose fold (see :func:`fold`) is among ``folds``."""
    rows = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic is not null")
    rows = rows.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(fold("doc_id").isin(folds))
    classes = [rows.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (0, 1)]
    return classes[0].union(classes[1])


def fold(doc_id: str):
    """One of five parts of the documents; part 0 is held out from all learning of labels."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5, F.lit(0))


def train_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 100_000) -> ToxicityModel:
    """Fit the models on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Labels of at most ``most_labelled`` documents a class are used for the class counts and a quarter as
    many for the weights, from different folds; fold 0 is never used. The shared counts cover every document.
    Without labels of both classes every text scores alike, below one half.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = labelled_sample(labels, [2, 3, 4], most_labelled)
    with_class = rows.join(F.broadcast(sample), "doc_id", "left")  # at most 2 * most_labelled rows
    counts = with_class.select("text", "toxic").mapInArrow(_count, "gram long, toxic long, ordinary long")
    grams = staged(counts.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "grams")
    known = _ratios(grams).toArrow()  # as many rows as the labelled sample has n-grams
    ratios = spark.sparkContext.broadcast(Ratios(known["gram"].to_numpy(), known["ratio"].to_numpy()))
    check = labelled_sample(labels, [1], most_labelled // 4)
    seen = rows.join(F.broadcast(check), "doc_id").select("doc_id", "text", "toxic")
    known = seen.mapInArrow(lambda batches: _features(batches, ratios), "doc_id long, toxic int, features array<double>").toArrow()  # as many rows as the sample has
    return ToxicityModel(ratios, fit_logistic(known["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(PASSAGES) + 1), known["toxic"].to_numpy()))


def _ratios(grams: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``, the log of its chance in toxic over that in ordinary text, for all n-grams of labelled texts."""
    grams = grams.withColumn("context", F.shiftright("gram", 8)).withColumn("short", F.col("gram").bitwiseAND((1 << 8 * SHORT) - 1))
    shared = grams.groupBy("short").agg(F.count(F.lit(1)).alias("before"))  # in how many longer n-grams it ends
    after = shared.groupBy(F.shiftright("short", 8).alias("start")).agg(F.sum("before").alias("all"), F.count(F.lit(1)).alias("kinds"))
    spare = DISCOUNT * F.col("kinds") / 256
    every = shared.join(after, F.shiftright("short", 8) == F.col("start")).select("short", ((F.col("before") - DISCOUNT + spare) / F.col("all")).alias("shared"))
    contexts = grams.groupBy("context").agg(
        *(F.sum(c).alias(f"{c}_total") for c in ("toxic", "ordinary")), *(F.sum((F.col(c) > 0).cast("int")).alias(f"{c}_kinds") for c in ("toxic", "ordinary"))
    )
    known = grams.where("toxic + ordinary > 0").join(contexts, "context").join(every, "short")

    def chance(c: str):
        spare = (DISCOUNT * F.col(f"{c}_kinds") + 1) * F.col("shared")  # one more for what no text of the class has
        return (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + spare) / (F.col(f"{c}_total") + 1)

    return known.select("gram", F.log(chance("toxic") / chance("ordinary")).cast("float").alias("ratio"))


def fit_logistic(features: np.ndarray, label: np.ndarray, rounds: int = 50, penalty: float = 0.1) -> list[float]:
    """Weights (the last is the constant) of a logistic regression, by Newton's method."""
    if len(set(label)) < 2:
        return [0.0] * features.shape[1] + [-1.0]
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * features.shape[1] + [1e-6])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (label - p) - ridge @ w)
        w += step * min(1.0, 4 / (np.abs(step).max() + 1e-12))
    return w.tolist()


def score_toxicity(docs: DataFrame, model: ToxicityModel, output: str = "score") -> DataFrame:
    """``docs`` with ``output``, from 0 to 1 and higher for likelier toxic texts.

    Null, empty and wordless texts score by the constant alone. Repeated rows are scored each. A column that is already named
    ``output`` is replaced.
    """
    docs = docs.drop(output)
    schema = docs.withColumn(output, F.lit(0.0)).schema
    ratios, weights = model.ratios, np.array(model.weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.concatenate([np.empty((0, len(weights) - 1)), *text_features(batch["text"], ratios.value)])
            scores = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return docs.mapInArrow(score, schema)


def _features(batches: Iterator[pa.RecordBatch], ratios: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = np.concatenate([np.empty((0, len(PASSAGES) + 1)), *text_features(batch["text"], ratios.value)])
        yield pa.record_batch({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "features": pa.array(x.tolist(), pa.list_(pa.float64()))})


def byte_grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of ``texts``: the first text, their number, the n-gram that ends in each byte of a word or just after it, the text it is in, and where words start.

    Words lie between white space and punctuation, in lower case. An n-gram holds no byte from before its word.
    """
    for low in range(0, len(texts), TEXTS):
        for first, *grams in _byte_grams(texts.slice(low, TEXTS)):
            yield low + first, *grams


def _byte_grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    lower = pc.utf8_lower(texts.fill_null("").cast(pa.large_string()))
    offsets = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset : lower.offset + len(lower) + 1]
    data, first = np.frombuffer(lower.buffers()[2] or b"", np.uint8), 0
    while first < len(lower):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
        low, high = offsets[first], offsets[last]
        # each text is followed by a blank, so that its last word ends
        text = np.insert(np.where(_WHITE[data[low:high]], 0, data[low:high]), offsets[first + 1 : last + 1] - low, 0)
        owner = np.repeat(np.arange(last - first), np.diff(offsets[first : last + 1]) + 1)
        solid = text > 0
        before = np.append(False, solid[:-1])
        gram, whole = text.astype(np.int64), before
        for k in range(1, ORDER):
            part = np.append(np.zeros(k, np.uint8), text[:-k])[: len(text)]
            gram |= np.where(whole, part, 0).astype(np.int64) << (8 * k)
            whole = whole & (part > 0)
        used = solid | before
        starts = (solid & ~before)[used]
        yield first, last - first, gram[used], owner[used], np.flatnonzero(starts)
        first = last


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-grams in toxic and in ordinary texts; those of other texts are listed with zeros."""
    held: list[np.ndarray] = []

    def summed() -> np.ndarray:
        grams, toxic, ordinary = np.concatenate(held, axis=1)
        order = np.argsort(grams)
        grams = grams[order]
        starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        return np.stack([grams[starts], np.add.reduceat(toxic[order], starts), np.add.reduceat(ordinary[order], starts)])

    def batch_of(counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(dict(zip(("gram", "toxic", "ordinary"), counts)))

    forget_encoders()
    for batch in batches:
        toxic = batch["toxic"].fill_null(-1).to_numpy()
        for first, _, gram, owner, _ in byte_grams(batch["text"]):
            kind = toxic[first + owner]
            code, counts = np.unique(gram * 4 + kind + 1, return_counts=True)
            held.append(np.stack([code >> 2, counts * (code % 4 == 2), counts * (code % 4 == 1)]))
            if sum(x.shape[1] for x in held) > GATHERED and len(held) > 1:
                held[:] = [summed()]
                if held[0].shape[1] > GATHERED // 2:
                    yield batch_of(held.pop())
    if held and sum(x.shape[1] for x in held):
        yield batch_of(summed())


def text_features(texts: pa.Array, ratios: Ratios) -> Iterator[np.ndarray]:
    """Mean log ratio per word of each text, and the highest mean over passages of a few words."""
    for _, n, gram, owner, starts in byte_grams(texts):
        out = np.zeros((n, len(PASSAGES) + 1))
        if len(starts):
            word = np.add.reduceat(ratios.of(gram).astype(np.float64), starts)
            text = owner[starts]
            bounds = np.searchsorted(text, np.arange(n + 1))
            full = np.diff(bounds) > 0
            total = np.append(0, np.cumsum(word))
            out[full, 0] = (np.diff(total[bounds]) / np.maximum(np.diff(bounds), 1))[full]
            for k, width in enumerate(PASSAGES):
                end = np.minimum(np.arange(len(word)) + width, bounds[1:][text])
                mean = (total[end] - total[:-1]) / width
                out[full, k + 1] = np.maximum.reduceat(mean, bounds[:-1][full])
        yield out


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every row of ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
