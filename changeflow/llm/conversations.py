"""Repairing conversations whose turns are missing, repeated, cut short or out of order.

A good conversation is an optional system message and then user and assistant in turn, ending
with the assistant. Turns may be kept, given another role, deleted, or inserted without text, each at a
price; the cheapest edits win. What matters about a row is one of eight symbols (whose turn it is, and
whether its text is cut short), and what matters about all rows after it is a vector: the cost of a good
ending from each of four states. Less its minimum, only a few dozen vectors exist. So
:class:`BlockTables` holds, for every vector after every block of four symbols, the vector before it.
Conversations are read from their end, a block at each lookup. Each block is then expanded backward into
the vectors between its rows, which tell every cheapest edit, so that ties are settled in order.

A long conversation is cut into segments. For each vector after a segment, a summary tells the
vector before it and where each state leads, so that segments are read by separate tasks and
only their summaries one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.staging import staged

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a text that is cut short costs unless its turn is deleted.
CUT_SHORT = 5
#: Characters that count as white space, and those that end a finished text.
WHITE, ENDINGS = " \t\n\x0b\x0c\r", ".!?"

BLOCK = 4
#: Rows of a segment, as a power of two.
SEGMENT_BITS = 14
NO_ID = -(2**63)

# States: nothing yet, after the system message, after a user's turn, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
_GOOD_ENDS = (START, ASSISTANT)
# By state, whose turn may come: the first letter of its role, and the state after it.
_TURNS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: First letters of roles, in the order of their symbols; any other role comes last.
ROLES = "sua"


def _next_by_edit(state: int) -> tuple[str, int]:
    """Role and state after a turn that is inserted or given another role."""
    letter = "a" if state == USER else "u"
    return {"a": "assistant", "u": "user"}[letter], _TURNS[state][letter]


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):  # two inserts lead from any state to any other that inserts reach
        costs = [min(c, COSTS[INSERT] + costs[_next_by_edit(q)[1]]) for q, c in enumerate(costs)]
    return tuple(costs)


def _choices(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of a row in ``state``: letter, cost and the state after it."""
    letter, extra = (ROLES + "?")[symbol // 2], CUT_SHORT * (symbol % 2)
    out = [(DELETE, COSTS[DELETE], state), (REROLE, COSTS[REROLE] + extra, _next_by_edit(state)[1])]
    if letter in _TURNS[state]:
        out.append((KEEP, COSTS[KEEP] + extra, _TURNS[state][letter]))
    return out


class BlockTables:
    """Lookups for all vectors of costs, numbered from 0, the one at a conversation's end.

    ``before[v, symbol]`` is the vector before a row, ``block[v, code]`` that before a block of rows (its first row is
    the highest digit, in base 8, of the code). ``script[v][symbol][state]`` is the first in ASCII order of the cheapest edits up to and
    including a row, and ``after[v, symbol, state]`` the state that they lead to.
    """

    def __init__(self) -> None:
        end = _with_inserts([0 if q in _GOOD_ENDS else 10**6 for q in range(4)])
        vectors, number = [end], {end: 0}
        before, self.script, after = [], [], []
        for vector in vectors:  # grows while new vectors appear
            row, scripts, states = [], [], []
            for symbol in range(2 * len(ROLES) + 2):
                costs = _with_inserts([min(cost + vector[to] for _, cost, to in _choices(symbol, q)) for q in range(4)])
                lowest = tuple(c - min(costs) for c in costs)
                if lowest not in number:
                    number[lowest] = len(vectors)
                    vectors.append(lowest)
                row.append(number[lowest])
                steps = [self._first_script(costs, vector, symbol, q) for q in range(4)]
                scripts.append([s for s, _ in steps])
                states.append([q for _, q in steps])
            before.append(row)
            self.script.append(scripts)
            after.append(states)
        self.before, self.after = np.array(before, np.int64), np.array(after, np.int64)
        self.block = np.arange(len(vectors))[:, None]
        for _ in range(BLOCK):  # one more row in front of the block
            self.block = self.before[self.block].transpose(0, 2, 1).reshape(len(vectors), -1)
        self.tails = ["", INSERT * 2, INSERT, ""]

    @staticmethod
    def _first_script(costs: tuple[int, ...], after: tuple[int, ...], symbol: int, state: int) -> tuple[str, int]:
        """Walks the cheapest edits, always taking the first letter in ASCII order."""
        inserts = ""
        while True:
            tight = {edit: to for edit, cost, to in _choices(symbol, state) if cost + after[to] == costs[state]}
            if DELETE not in tight and COSTS[INSERT] + costs[_next_by_edit(state)[1]] == costs[state]:
                inserts, state = inserts + INSERT, _next_by_edit(state)[1]
                continue
            edit = min(tight)
            return inserts + edit, tight[edit]

    def _codes(self, symbols: np.ndarray) -> tuple[int, np.ndarray]:
        """Rows before the first whole block, and the codes of the blocks."""
        head = len(symbols) % BLOCK
        return head, symbols[head:].reshape(-1, BLOCK) @ (8 ** np.arange(BLOCK)[::-1])

    def vectors_after(self, symbols: np.ndarray, end: int | np.ndarray) -> np.ndarray:
        """The vector after each row and, as a last element, the one before the first row, for one or several vectors at the end.

        Blocks are looked up from the last to the first; then all are expanded backward at once.
        """
        head, codes = self._codes(symbols)
        ends = np.empty((len(codes) + 1, *np.shape(end)), np.int64)
        ends[-1] = end
        for k in range(len(codes) - 1, -1, -1):
            ends[k] = self.block[ends[k + 1], codes[k]]
        out = np.empty((len(symbols) + 1, *np.shape(end)), np.int64)
        inner, rows = ends[1:], symbols[head:].reshape(-1, BLOCK)
        for k in range(BLOCK - 1, -1, -1):
            out[head + k : len(symbols) : BLOCK] = inner
            inner = self.before[inner, rows[:, k].reshape(-1, *[1] * np.ndim(end))]
        first = ends[0]
        for k in range(head - 1, -1, -1):
            out[k] = first
            first = self.before[first, symbols[k]]
        out[-1] = first
        return out

    def edits(self, symbols: np.ndarray, end: int, state: int) -> tuple[list[str], int]:
        """The edits of each row, from a state before the rows and the vector after them, and the state they lead to."""
        scripts, after = [], self.after
        for v, s in zip(self.vectors_after(symbols, end)[:-1].tolist(), symbols.tolist()):
            scripts.append(self.script[v][s][state])
            state = int(after[v, s, state])
        return scripts, state

    def summary(self, symbols: np.ndarray) -> np.ndarray:
        """By vector after the rows: the vector before them, and the state that each of the four states leads to."""
        vectors = self.vectors_after(symbols, np.arange(len(self.before)))
        states = np.tile(np.arange(4), (len(self.before), 1))
        for v, s in zip(vectors[:-1], symbols):
            states = self.after[v[:, None], s, states]
        return np.column_stack([vectors[-1], states])


tables = cache(BlockTables)


def repaired_turns(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """All rows with the edit that repairs their conversation, and the inserted ones, in order within each conversation.

    Returns ``conv_id``, ``turn``, ``role`` and ``text`` as they were, ``edit`` (K keep, R give another role, D delete,
    I insert), ``new_role`` (null for deleted rows) and ``fault``, the first that applies: ``blank`` (no text), ``duplicate`` (role
    and text seen earlier in the conversation) or ``truncated`` (no full stop, exclamation or question
    mark at the end). Blank and duplicate rows are always deleted.

    Rows are taken by turn, null turns first; equal turns by role and then by a hash of the text. A null role or text counts as an
    empty one, and rows with a null conversation id form one conversation. Other columns are left out.

    Only ids, roles and hashes are sorted to find the edits. Each conversation's texts then pass through one task in order, a
    batch at a time.
    """
    turns = rows.select(
        F.coalesce(F.col(conv_id).cast("long"), F.lit(NO_ID)).alias("conv_id"),
        F.coalesce(F.col(turn).cast("long"), F.lit(NO_ID)).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    turns = turns.withColumn("text_key", F.unhex(F.md5("text"))).withColumn("last", F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1))
    whose = F.pmod(F.array_position(F.array(*map(F.lit, ROLES)), F.substring("role", 1, 1)) - 1, F.lit(len(ROLES) + 1))
    turns = turns.withColumn("symbol", 2 * whose + (~F.col("last").isin(*ENDINGS)).cast("int"))
    seen = turns.where("last != ''").groupBy("conv_id", "role", "text_key").agg(F.min("turn").alias("turn"), F.min("symbol").alias("symbol"))
    both = turns.drop("symbol").unionByName(_scripts(seen), allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text_key", F.col("script").isNull())
    done = both.mapInArrow(_edited, "conv_id long, turn long, role string, text string, edit string, new_role string, fault string")
    return done.withColumn("conv_id", F.when(F.col("conv_id") != NO_ID, F.col("conv_id")))


def _scripts(seen: DataFrame) -> DataFrame:
    """``seen`` (conv_id, turn, role, text_key, symbol) with each row's edits (``script``) and those after a conversation's last row (``tail``)."""
    in_order = ["conv_id", "turn", "role", "text_key"]
    placed = staged(seen.repartitionByRange(*in_order).sortWithinPartitions(*in_order).withColumn("place", F.monotonically_increasing_id()), "turns")
    members = F.sort_array(F.collect_list(F.struct("place", *in_order[1:], "symbol"))).alias("rows")
    segments = staged(placed.groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment")).agg(members), "segments")
    long_ones = segments.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("conv_id")
    summaries = segments.join(long_ones, "conv_id", "left_semi").select("conv_id", "segment", F.col("rows.symbol").alias("symbols"))
    summaries = summaries.mapInArrow(_summaries, "conv_id long, segment long, summary binary")
    links = summaries.groupBy("conv_id").applyInArrow(_chained, "conv_id long, segment long, state int, vector int, last boolean")
    known = segments.join(links, ["conv_id", "segment"], "left")
    edited = known.mapInArrow(_scripted, "conv_id long, rows array<struct<turn: long, role: string, text_key: binary, script: string, tail: string>>")
    return edited.select("conv_id", F.explode("rows").alias("row")).select("conv_id", "row.*")


def _symbols(rows: pa.Array) -> Iterator[np.ndarray]:
    """The values of each list."""
    flat, bounds = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
    return (flat[low:high].astype(np.int64) for low, high in zip(bounds[:-1], bounds[1:]))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [tables().summary(s).astype(np.int16).tobytes() for s in _symbols(batch["symbols"])]
        yield pa.record_batch({"conv_id": batch["conv_id"], "segment": batch["segment"], "summary": pa.array(found, pa.binary())})


def _chained(segments: pa.Table) -> pa.Table:
    """State before and vector after each segment of one conversation."""
    segments = segments.sort_by("segment")
    found = [np.frombuffer(s.as_py(), np.int16).reshape(-1, 5) for s in segments["summary"]]
    vectors, states = [0], [START]
    for summary in found[:0:-1]:
        vectors.append(int(summary[vectors[-1], 0]))
    vectors.reverse()
    for summary, vector in zip(found[:-1], vectors):
        states.append(int(summary[vector, 1 + states[-1]]))
    last = np.arange(len(found)) == len(found) - 1
    columns = {"conv_id": segments["conv_id"], "segment": segments["segment"]}
    return pa.table(columns | {"state": pa.array(states, pa.int32()), "vector": pa.array(vectors, pa.int32()), "last": last})


def _scripted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, scripts, tails = batch["rows"], [], []
        members = rows.values
        symbols = pa.ListArray.from_arrays(rows.offsets, members.field("symbol"))
        known = (batch[name].to_pylist() for name in ("state", "vector", "last"))
        for own, state, vector, last in zip(_symbols(symbols), *known):
            found, state = tables().edits(own, vector or 0, state or START)
            scripts += found
            tails += [None] * (len(found) - 1) + [tables().tails[state] if last is not False else None]
        low, high = rows.offsets[0].as_py(), rows.offsets[-1].as_py()
        names = ("turn", "role", "text_key")
        fields = [members.field(name).slice(low, high - low) for name in names] + [pa.array(scripts, pa.string()), pa.array(tails, pa.string())]
        offsets = pa.array(rows.offsets.to_numpy() - low, pa.int32())
        listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, names=[*names, "script", "tail"]))
        yield pa.record_batch({"conv_id": batch["conv_id"], "rows": listed})


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with their edits. The script of a text comes just before the first row that has it."""
    names = ("conv_id", "turn", "role", "text", "edit", "new_role", "fault")
    conv, state, script, tail = None, START, None, ""
    for batch in batches:
        out: list[tuple] = []

        def insert(letters: str) -> None:
            nonlocal state
            for letter in letters:
                new_role, state = _next_by_edit(state)
                out.append((conv, None, None, "", letter, new_role, None))

        columns = (batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text", "last", "script", "tail"))
        for own, turn, role, text, last, edits, ending in zip(*columns):
            if own != conv:
                insert(tail)
                conv, state, script, tail = own, START, None, ""
            if edits is not None:
                script, tail = edits, ending or tail
                continue
            turn = None if turn == NO_ID else turn
            if last == "" or script is None:
                out.append((conv, turn, role, text, DELETE, None, "duplicate" if last else "blank"))
                continue
            insert(script[:-1])
            edit, script, new_role = script[-1], None, None
            if edit == KEEP:
                new_role, state = role, _TURNS[state][role[0]]
            elif edit == REROLE:
                new_role, state = _next_by_edit(state)
            out.append((conv, turn, role, text, edit, new_role, None if last in ENDINGS else "truncated"))
        yield _batch(names, out)
    out = []
    for letter in tail:
        new_role, state = _next_by_edit(state)
        out.append((conv, None, None, "", letter, new_role, None))
    yield _batch(names, out)


def _batch(names: tuple[str, ...], rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64()] + [pa.string()] * 5
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=list(names))


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repaired_turns`: what was wrong, the edits, their cost and a checksum of the repaired turns.

    ``gaps`` counts the turn numbers missing between the least and the greatest, ``illegal`` the neighbouring roles that
    can't follow each other. ``repaired_sha256`` is that of all ``role:text``, joined by newlines.
    """
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return repaired.mapInArrow(_reported, f"conv_id long, {counts}, audit string, repaired_sha256 string")


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text", "edit", "new_role", "fault"))))
    faults = ("blank", "duplicate", "truncated")
    names = ("conv_id", "gaps", *faults, "illegal", "cost", "audit", "repaired_sha256")
    out: list[tuple] = []
    for conv, turns in groupby(rows, key=lambda row: row[0]):
        found, checksum, audit = dict.fromkeys(faults, 0), hashlib.sha256(), []
        low = high = before = None
        distinct = illegal = cost = kept = 0
        for _, turn, role, text, edit, new_role, fault in turns:
            audit.append(edit)
            cost += COSTS[edit] + CUT_SHORT * (fault == "truncated" and edit != DELETE)
            if fault:
                found[fault] += 1
            if edit != INSERT:
                if turn is not None:
                    low, distinct, high = turn if low is None else low, distinct + (turn != high), turn
                illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
            if new_role is not None:
                checksum.update((b"\n" if kept else b"") + f"{new_role}:{text}".encode())
                kept += 1
        gaps = 0 if low is None else high - low + 1 - distinct
        out.append((conv, gaps, *found.values(), illegal, cost, "".join(audit), checksum.hexdigest()))
        if len(out) == 10_000:
            yield _report_batch(names, out)
            out = []
    yield _report_batch(names, out)


def _report_batch(names: tuple[str, ...], rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if k < 7 else pa.string()) for k, c in enumerate(columns)], names=list(names))
