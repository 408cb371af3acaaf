"""Passages that documents share, also when the documents differ otherwise.

Every run of words has a min-hash: its five-word shingle with the lowest hash. All
runs of a document with the same one form a compact window: the places around that
shingle up to the next lower hash on either side, which are its parent's bounds in the Cartesian tree of
the hashes. A few windows thus stand for all runs of at least the wanted length.
Windows of two documents with one shingle are joined. Where more than two windows have it, each is also
joined with those that go on alike, for a few words or for many, on one side of it.
That only proposes places: the words of both documents are then compared around them,
and a passage counts if it is long enough and its shingles are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.shingles import SHINGLE, hashed_words, mix, shingled
from changeflow.llm.staging import discard, staged, staged_at

#: Hash functions; one that has the same lowest shingle in both documents is enough to compare them.
FUNCTIONS = 4
#: Functions whose windows are sorted at once. More read the texts less often, but need more disk for shuffle files.
AT_ONCE = 2
#: Parts in which the words of both documents are brought together, each with its own shuffle files.
PARTS = 2
#: Shingles of the longer exact context (20 words). The shorter one is the next shingle (10 words with the window's own).
CONTEXT = 16
#: Shingles that may differ in a row inside a passage, and how far words may have moved by insertions.
GAP = 16
#: Proposed places this close together are compared at once.
STEP = 64
NO_ID = -(2**63)

_DRAWS = mix(np.arange(101, 101 + FUNCTIONS, dtype=np.uint64)) | np.uint64(1)
_PLACES = mix(np.arange(201, 201 + CONTEXT, dtype=np.uint64)) | np.uint64(1)
_CODE_PLACES = mix(np.arange(301, 301 + SHINGLE, dtype=np.uint64)) | np.uint64(1)


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = 50) -> DataFrame:
    """Passages of at least ``least_words`` words that a document shares with one of a smaller id.

    Returns ``doc_id``, ``other_id``, ``first_word`` and ``n_words`` (white space separates
    words; case does not count). Every document is compared with the first one that holds a
    window's shingle, and with the first ones that also hold the words around it, so a passage in thousands of documents gives
    each of them one link and no pairs among them. Passages repeated inside one
    document, or between rows with one id, are not reported. A null id counts as
    the smallest; null, empty and shorter texts share nothing.

    A passage begins and ends with five shared words. In between words may differ, as long as the
    shingles of both sides have a Jaccard similarity of at least 0.8.
    """
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).cast("string").alias("text"))
    rows = rows.withColumn("text_key", F.hash("text"))  # tells rows with one id apart
    least = least_words - SHINGLE + 1
    several = staged(_several(rows, least), "shared-values")
    proposed = [_proposed(rows, least, _DRAWS[k : k + AT_ONCE], several) for k in range(0, FUNCTIONS, AT_ONCE)]
    pairs = reduce(DataFrame.union, proposed).groupBy("doc_id", "text_key", "other_id", "other_key")
    pairs = staged(pairs.agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")), "passage-pairs")
    asked = pairs.select("doc_id", "text_key").union(pairs.select("other_id", "other_key")).distinct()
    words = rows.mapInArrow(_coded, "doc_id long, text_key int, words binary").join(asked, ["doc_id", "text_key"], "left_semi")
    words = staged(words.dropDuplicates(["doc_id", "text_key"]), "passage-words")
    others = words.select(F.col("doc_id").alias("other_id"), F.col("text_key").alias("other_key"), F.col("words").alias("other_words"))
    found = []
    for part in range(PARTS):
        in_part = F.pmod(F.xxhash64("other_id", "other_key"), F.lit(PARTS)) == part
        both = pairs.where(in_part).join(words, ["doc_id", "text_key"]).join(others.where(in_part), ["other_id", "other_key"])
        both = both.select("doc_id", "other_id", "places", "words", "other_words")
        found.append(staged(both.mapInArrow(lambda batches: _compared(batches, least), "doc_id long, other_id long, first_word long, n_words long"), "passages"))
    found = reduce(DataFrame.union, found).distinct()
    return found.withColumn("other_id", F.when(F.col("other_id") != NO_ID, F.col("other_id")))


def _several(rows: DataFrame, least: int) -> DataFrame:
    """Min-hashes of all functions that several documents have, with how often they occur; the texts are read once for all."""
    lowest = rows.select("doc_id", "text").mapInArrow(lambda batches: _lowest(batches, least, _DRAWS), "value long, doc_id long")
    counts = lowest.groupBy("value").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n"))
    return counts.where("first < last").select("value", "n")


def _proposed(rows: DataFrame, least: int, draws: np.ndarray, several: DataFrame) -> DataFrame:
    """Pairs of documents with the places where some of the hash functions ``draws`` find both alike. ``several`` is that of :func:`_several`."""
    schema = "value long, doc_id long, text_key int, at int, low int, high int, before int, after int, near_before int, near_after int"
    windows = rows.mapInArrow(lambda batches: _windows(batches, least, draws), schema)
    shared, folder = staged_at(windows.join(several, "value"), "windows")
    side = lambda name: F.when(F.col(name).isNotNull(), F.xxhash64("value", F.lit(name), name))
    around = F.array(F.col("value"), *map(side, ("before", "after", "near_before", "near_after")))
    keys = F.when(F.col("n") > 2, F.array_compact(around)).otherwise(F.array("value"))
    sided = shared.select(F.explode(keys).alias("key"), "doc_id", "text_key", "at", "low", "high")
    first = sided.groupBy("key").agg(F.min(F.struct("doc_id", "text_key", "at", "low", "high")).alias("first"))
    pairs = sided.join(first, "key").where(F.col("doc_id") > F.col("first.doc_id"))
    reach = lambda own, other: F.least(F.abs(F.col(own) - F.col("at")), F.abs(F.col(f"first.{other}") - F.col("first.at")))
    pairs = pairs.where(reach("low", "low") + reach("high", "high") + GAP >= least)
    shift = (F.round((F.col("first.at") - F.col("at")) / (GAP / 2)) * (GAP // 2)).cast("int")
    ends = ["doc_id", "text_key", F.col("first.doc_id").alias("other_id"), F.col("first.text_key").alias("other_key")]
    place = F.struct((F.floor(F.col("at") / STEP).cast("int") * STEP).alias("at"), shift.alias("shift"))
    places = staged(pairs.groupBy(*ends).agg(F.collect_set(place).alias("places")), "places")
    discard(shared, folder)
    return places


def _min_hashes(texts: pa.Array, least: int, draws: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of ``texts`` and each of the hash functions ``draws``: the first text, shingles, where each text's start, whose they are, and places and values of the min-hashes."""
    for first, words, starts in hashed_words(texts):
        shingles, bounds = shingled(words, starts)
        if len(shingles) >= least:
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            for draw in draws:
                value = mix(shingles * draw)
                at = lowest_somewhere(value, bounds[1:][owner], least)
                yield first, shingles, bounds, owner[at], at, value[at]


def _lowest(batches: Iterator[pa.RecordBatch], least: int, draws: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for first, _, _, owner, _, value in _min_hashes(batch["text"], least, draws):
            yield pa.record_batch({"value": value.view(np.int64), "doc_id": doc_ids[first + owner]})


def _windows(batches: Iterator[pa.RecordBatch], least: int, draws: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, text_keys = batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
        for first, shingles, bounds, owner, at, value in _min_hashes(batch["text"], least, draws):
            low, high = window_bounds(value, at, owner, bounds)
            begin, end = bounds[:-1][owner], bounds[1:][owner]
            left, right = at - CONTEXT + 1, at + CONTEXT
            columns = {
                "value": value.view(np.int64),
                "doc_id": doc_ids[first + owner],
                "text_key": text_keys[first + owner],
                "at": (at - begin).astype(np.int32),
                "low": (low - begin).astype(np.int32),
                "high": (high - begin).astype(np.int32),
                "before": pa.array(_context(shingles, left), mask=left < begin),
                "after": pa.array(_context(shingles, at), mask=right > end),
                "near_before": pa.array(_next(shingles, at - SHINGLE), mask=at - SHINGLE < begin),
                "near_after": pa.array(_next(shingles, at + SHINGLE), mask=at + SHINGLE >= end),
            }
            yield pa.record_batch(columns)


def _context(shingles: np.ndarray, start: np.ndarray) -> np.ndarray:
    total = np.zeros(len(start), np.uint64)
    for k, place in enumerate(_PLACES):
        total += shingles[np.clip(start + k, 0, len(shingles) - 1)] * place
    return (mix(total) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _next(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (shingles[np.clip(at, 0, len(shingles) - 1)] >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sliding(x: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` of each run of ``width`` values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = best(x[:-step], x[step:])
        done += step
    return x


def lowest_somewhere(value: np.ndarray, end: np.ndarray, width: int) -> np.ndarray:
    """Places whose value is the lowest of some run of ``width`` places inside their text, which stops before ``end``."""
    lowest = _sliding(value, width, np.minimum)
    lowest = np.where(np.arange(len(lowest)) + width <= end[: len(lowest)], lowest, 0)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero((_sliding(padded, width, np.maximum) == value) & (value > 0))


def window_bounds(value: np.ndarray, at: np.ndarray, owner: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place around each of the places ``at`` without a lower value (or an equal one before it).

    These are the bounds of its parent in the Cartesian tree of the values. Places that are left out never bound a window that is kept.
    """
    fence = np.append(0, np.cumsum(np.diff(owner) != 0)) + 1 if len(at) else owner
    here = np.arange(len(at)) + fence  # before, between and after the texts stands a zero, which is lower than all values
    values = np.zeros(len(at) + (fence[-1] if len(at) else 0) + 1, np.uint64)
    values[here] = value
    first, last = np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
    first[here], last[here] = at + 1, at - 1
    before, after = _nearest(values, here, -1, np.greater), _nearest(values, here, 1, np.greater_equal)
    low = np.where(values[before] > 0, first[before], bounds[:-1][owner])
    high = np.where(values[after] > 0, last[after], bounds[1:][owner] - 1)
    return low, high


def _nearest(values: np.ndarray, here: np.ndarray, step: int, passed) -> np.ndarray:
    """For each of the places ``here``, the next one in the direction of ``step`` whose value is not ``passed``: higher ones are skipped with all that they skip."""
    near, left = np.arange(len(values)) + step, here
    while len(left):
        left = left[passed(values[near[left]], values[left])]
        near[left] = near[near[left]]
    return near[here]


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as two bytes for each word. Runs of five such codes tell shingles apart but for one in 65,536."""
    for batch in batches:
        for first, words, starts in hashed_words(batch["text"]):
            codes = (words >> np.uint64(48)).astype(np.uint16)
            part = batch.slice(first, len(starts) - 1)
            coded = pa.array([codes[i:j].tobytes() for i, j in zip(starts[:-1], starts[1:])], pa.binary())
            yield pa.record_batch({"doc_id": part["doc_id"], "text_key": part["text_key"], "words": coded})


def _compared(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    codes = lambda words: np.frombuffer(words.as_py(), np.uint16).astype(np.uint64)
    for batch in batches:
        out, places = [], batch["places"]
        bounds, at, shift = places.offsets.to_numpy(), *(places.values.field(name).to_numpy() for name in ("at", "shift"))
        for k, (doc, other, own, others) in enumerate(zip(*(batch[name] for name in ("doc_id", "other_id", "words", "other_words")))):
            part = slice(bounds[k], bounds[k + 1])
            found = shared_stretches(codes(own), codes(others), sorted(zip(at[part].tolist(), shift[part].tolist())), least)
            out += [(doc.as_py(), other.as_py(), low, high - low + SHINGLE - 1) for low, high in found]
        columns = np.array(out, np.int64).reshape(-1, 4)
        yield pa.record_batch({name: columns[:, k] for k, name in enumerate(("doc_id", "other_id", "first_word", "n_words"))})


def shared_stretches(own: np.ndarray, other: np.ndarray, places: list[tuple[int, int]], least: int) -> list[tuple[int, int]]:
    """Start and end of the stretches of ``own``, at least ``least`` shingles long, that are alike in ``other``.

    Only the surroundings of ``places`` are compared: a shingle of ``own``, and how much further on ``other`` has its like. They are
    widened as long as what is alike reaches their edge.
    """
    size = len(own) - SHINGLE + 1
    covered = np.zeros(size + 2, bool)
    for at, shift in places:
        if covered[at + 1 : min(at + STEP, size) + 1].all():
            continue
        reach, open_ = 2 * least, True
        while open_:
            low, high = max(0, at - reach), min(size, at + STEP + reach)
            found = [(low + i, low + j) for i, j in _alike(*_matched(own, other, low, high, shift), least)]
            open_ = any((low < i <= low + GAP) or (low == i > 0) or high - GAP <= j < size for i, j in found)
            open_ = open_ and (low > 0 or high < size)
            reach *= 4
        for i, j in found:
            covered[i + 1 : j + 1] = True
    edges = np.flatnonzero(covered[1:] != covered[:-1])
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


#: Moves of a shingle, nearest first.
_MOVES = np.array(sorted(range(-GAP, GAP + 1), key=lambda d: (abs(d), d))) + GAP


def _matched(own: np.ndarray, other: np.ndarray, low: int, high: int, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles from ``low`` to ``high`` that ``other`` has about ``shift`` further on, and where, both counted from ``low``."""
    first, last = low + shift - GAP, high + shift + GAP + SHINGLE - 1
    there, inside = np.zeros(last - first, np.uint64), other[max(0, first) : max(0, last)]
    there[max(0, -first) : max(0, -first) + len(inside)] = inside + np.uint64(1)
    here = own[low : high + SHINGLE - 1] + np.uint64(1)
    runs = [np.convolve(x, _CODE_PLACES, "valid") for x in (here, there)]
    same = np.lib.stride_tricks.sliding_window_view(runs[1], 2 * GAP + 1)[:, _MOVES] == runs[0][:, None]
    at = np.flatnonzero(same.any(axis=1))
    return at, at + _MOVES[same[at].argmax(axis=1)]


def _alike(at: np.ndarray, to: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Longest stretches from left to right in which the shingles ``at`` equal those ``to`` in the other text, with a similarity of at least 0.8.

    That is so where four times the shingles that differ on either side are no more than the shared ones.
    """
    if len(at) < 4 * least // 5:
        return
    skipped, moved = np.diff(at) - 1, np.abs(np.diff(to) - 1)
    cut = np.flatnonzero(skipped + moved)
    starts, ends = np.append(0, cut + 1), np.append(cut, len(at) - 1)
    apart = np.where(np.maximum(skipped, moved)[cut] > GAP, len(at), (skipped + moved)[cut])
    cost = np.append(0, np.cumsum(4 * apart))
    before, reached = starts - cost, ends + 1 - cost
    k = 0
    while k < len(starts):
        last = k + int(np.flatnonzero(reached[k:] >= before[k])[-1])
        low, high = int(at[starts[k]]), int(at[ends[last]]) + 1
        if high - low >= least:
            yield low, high
            k = last
        k += 1


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that ``documents`` share."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
