"""Checkpointed silver folds: raw stream in, silver snapshots out.

Each micro-batch is folded into the current silver snapshot with
:func:`changeflow.operators.scd.apply_changes` inside ``foreachBatch`` (window
functions do not run on streaming DataFrames, and the silver table is the
fold's state), then written as a new snapshot. Runs use
``trigger(availableNow=True)``: take what has landed, stop, and resume from the
checkpoint next time.

Restart safety. Spark records a micro-batch's input before running it and its
completion after, while the snapshot commit happens in between. A stop after
the snapshot commit but before Spark's completion record makes Spark run the
same batch id again on restart; the snapshot's commit record carries the batch
id, so the replay is recognised and skipped. Even without that check a replay
would be harmless, because the fold is idempotent.

Settings. The keys, driving column and SCD type are stored with every snapshot,
with the generation of the checkpoint that fed it. A run resumes that
checkpoint only if the newest snapshot was made by it under the same settings
and it is still there. Otherwise a new generation begins: it re-reads all of
bronze and its first batch ignores the old silver state, so a changed setting,
also one that is changed back, and a lost checkpoint both lead to a full rebuild.

A rebuild takes bronze in steps and keeps what it has so far in a hidden version of the table. Each step reduces its
own rows to their versions and adds them as a part, without reading earlier parts, so that the work
does not grow with the number of steps. Once it has caught up, the parts are folded together, and
only then does the result replace the table that readers see. A rebuild that was stopped
goes on after its last finished step.

A large silver table is stored in ranges of its first key (see :mod:`changeflow.sources.lake`); a micro-batch
reads and rewrites only the ranges that its keys fall into.

Rows with a null key or driving value are left out and counted; the running
totals are stored with each snapshot.

Two corrections commit a version between runs and leave the checkpoint as it is: :meth:`SilverFlow.repair`
after polls were withdrawn, and :meth:`SilverFlow.end_deleted` for keys that the source no longer has.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators import scd
from changeflow.sources import fs
from changeflow.sources.control import destination
from changeflow.sources.lake import Lake, RangedTable, TableName


@dataclass(frozen=True)
class FlowSettings:
    """What a silver flow folds by: keys, driving column and SCD type; and the bronze table, if not that of the same name."""

    destination_table: str
    keys: tuple[str, ...]
    sequence_by: str
    scd_type: int
    bronze: TableName | None = None

    @property
    def landed_in(self) -> str | TableName:
        """The bronze table that the flow reads."""
        return self.bronze or self.destination_table

    def digest(self) -> str:
        """Short fingerprint of the settings."""
        text = json.dumps([list(self.keys), self.sequence_by, self.scd_type, *(self.bronze or ())])
        return hashlib.sha256(text.encode()).hexdigest()[:12]

    def as_meta(self) -> dict:
        return {"keys": list(self.keys), "sequence_by": self.sequence_by, "scd_type": self.scd_type}


class SilverFlow:
    """The silver table of one destination, kept by a checkpointed stream."""

    def __init__(self, lake: Lake, settings: FlowSettings):
        if settings.scd_type not in (1, 2):
            raise ValueError(f"scd_type must be 1 or 2, not {settings.scd_type!r}")
        self.lake = lake
        self.settings = settings
        self.table: RangedTable = lake.silver(settings.destination_table)
        self.hidden: RangedTable | None = None
        self.generation: str | None = None

    @property
    def checkpoint(self) -> str:
        """Folder of this generation's checkpoint."""
        return self.lake.checkpoint(f"silver_{self.settings.destination_table}-{self.generation}")

    def _resumable(self, table: RangedTable) -> bool:
        """Whether the newest version was made under the same settings by a checkpoint that is still there."""
        latest = table.latest()
        self.generation = latest["meta"].get("generation") if latest else None
        same = latest and latest["meta"].get("settings_digest") == self.settings.digest()
        return bool(self.generation and same and fs.list_names(self.lake.spark, f"{self.checkpoint}/offsets"))

    def _begin(self) -> None:
        """Take up the newest version's checkpoint, an unfinished rebuild's, or a new one."""
        self.hidden = None
        if self._resumable(self.table):
            return
        adopted = {c["meta"].get("generation") for c in self.table.commits()}
        for generation in self.table.rebuilds():
            self.hidden = self.table.rebuilding(generation)
            if generation not in adopted and self._resumable(self.hidden):
                return
        self.generation = uuid.uuid4().hex[:12]
        self.hidden = self.table.rebuilding(self.generation)

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Fold one micro-batch into silver and commit a new version."""
        table, s = self.hidden or self.table, self.settings
        state = table.latest()
        if state is not None and state["meta"].get("epoch", -1) >= epoch_id:
            return
        # The micro-batch is a fixed set of files, so reading it twice (counts,
        # then the fold) is cheaper than caching what may be all of bronze.
        counted = batch.agg(*scd.exclusion_aggregates(s.keys, s.sequence_by), F.count(F.lit(1)).alias("rows")).first().asDict()
        rows = counted.pop("rows")
        meta = {"epoch": epoch_id, "generation": self.generation, "settings_digest": s.digest(), "settings": s.as_meta(), "excluded": counted}
        if state is None:
            meta["withdrawn"] = self.lake.withdrawn_batches(s.landed_in)
            table.write_ranges(scd.fold(batch, s.keys, s.sequence_by, s.scd_type), s.keys[0], rows, meta, after=0)
            return
        meta["withdrawn"] = state["meta"].get("withdrawn", [])
        previous = state["meta"].get("excluded", {})
        meta["excluded"] = {k: int(previous.get(k, 0)) + int(v) for k, v in counted.items()}
        if self.hidden is not None:
            stored = table.read().drop(*scd.INTERVAL_COLUMNS)
            _, changes = scd.align_schemas(stored, scd.prepare_changes(batch, s.keys, s.sequence_by))
            table.add_part(scd.versions(changes, s.keys, s.sequence_by, s.scd_type), {**meta, "in_parts": True}, after=state["version"])
            return
        touched = table.touched(scd.prepare_changes(batch, s.keys, s.sequence_by), s.keys[0])
        result = scd.apply_changes(table.read_ranges(touched), batch, s.keys, s.sequence_by, s.scd_type)
        rows += sum(table.ranges()[n]["rows"] for n in touched)
        table.write_ranges(result, s.keys[0], rows, meta, touched, after=state["version"])

    def repair(self) -> None:
        """Make silver what it would be without the batches that were withdrawn from bronze since it was last repaired.

        Only keys that occur in these batches are folded again, from the batches that remain. The batches must
        have been folded before they were withdrawn (see :func:`changeflow.plans.refresh.withdraw_polls`). A table whose
        settings changed is left alone, since its next run rebuilds it without them.
        """
        table, s, state = self.table, self.settings, self.table.latest()
        if state is None or state["meta"].get("settings_digest") != s.digest():
            return
        withdrawn = self.lake.withdrawn_batches(s.landed_in)
        fresh = sorted(set(withdrawn) - set(state["meta"].get("withdrawn", [])))
        if not fresh:
            return
        gone = self.lake.read_withdrawn(s.landed_in, fresh)
        keys = scd.prepare_changes(gone, s.keys, s.sequence_by).select(*s.keys).distinct()
        touched = table.touched(keys, s.keys[0])
        stored = table.read_ranges(touched)
        result = stored.join(keys, on=list(s.keys), how="left_anti")
        remaining = self.lake.read_bronze(s.landed_in)
        if remaining is not None:
            refolded = scd.fold(remaining.join(keys, on=list(s.keys), how="left_semi"), s.keys, s.sequence_by, s.scd_type)
            result = result.unionByName(refolded, allowMissingColumns=True)
        left_out = gone.agg(*scd.exclusion_aggregates(s.keys, s.sequence_by)).first().asDict()
        excluded = {k: int(n) - int(left_out.get(k, 0)) for k, n in state["meta"].get("excluded", {}).items()}
        meta = {**state["meta"], "withdrawn": withdrawn, "excluded": excluded}
        self._correct(result.select(*stored.columns), touched, meta, state["version"])

    def end_deleted(self, source: DataFrame, at: Column) -> int:
        """Take keys that ``source``, the whole live table, no longer has out of the current rows; returns how many there were.

        A type 1 table loses their rows. A type 2 table keeps their versions and ends the open one at ``at``, or at its
        own start if that is later. A key that comes back with a newer row is current again.
        """
        table, s, state = self.table, self.settings, self.table.latest()
        keys = list(s.keys)
        stored = table.read()
        current = scd.current_rows(stored) if s.scd_type == 2 else stored
        gone = current.select(*keys).join(source.select(*keys), on=keys, how="left_anti").persist()
        try:
            n = gone.count()
            if n:
                touched = table.touched(gone, keys[0])
                stored = table.read_ranges(touched)
                result = stored.join(gone, on=keys, how="left_anti")
                if s.scd_type == 2:
                    end = F.coalesce(scd.END_AT, F.greatest(scd.START_AT, at))
                    result = result.unionByName(stored.join(gone, on=keys, how="left_semi").withColumn(scd.END_AT, end))
                self._correct(result.select(*stored.columns), touched, state["meta"], state["version"])
            return n
        finally:
            gone.unpersist()

    def _correct(self, result: DataFrame, touched: list[int], meta: dict, version: int) -> None:
        """Replace some ranges of the table; the checkpoint's last batch stays the newest one folded."""
        rows = sum(self.table.ranges()[n]["rows"] for n in touched)
        self.table.write_ranges(result, self.settings.keys[0], rows, meta, touched, after=version)

    def finish(self) -> None:
        """After a run that took all there was: let a rebuild's table replace the one that readers see."""
        if self.hidden is not None and self.hidden.exists():
            self._fold_parts()
            self.table.adopt(self.hidden)
            self.hidden = None

    def _fold_parts(self) -> None:
        """Fold the parts that a rebuild's steps left into one table; a rebuild of one step is folded already."""
        table, s, state = self.hidden, self.settings, self.hidden.latest()
        if state["meta"].get("in_parts"):
            rows = sum(r["rows"] for r in table.ranges())
            result = scd.fold(table.read().drop(*scd.INTERVAL_COLUMNS), s.keys, s.sequence_by, s.scd_type)
            table.write_ranges(result, s.keys[0], rows, {**state["meta"], "in_parts": False}, after=state["version"])

    def start(self, raw: DataFrame, on_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
        """Start a triggered run over ``raw``: it processes what has landed, then stops. Call :meth:`finish` after it.

        ``on_batch`` replaces :meth:`process_batch` as the batch handler, for
        callers that wrap it.
        """
        self._begin()
        handler = on_batch or self.process_batch
        return (
            raw.writeStream.foreachBatch(handler)
            .queryName(f"silver_{self.settings.destination_table}")
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def run(self, raw: DataFrame, on_batch: Callable[[DataFrame, int], None] | None = None) -> None:
        """Process everything ``raw`` has available, then stop."""
        self.start(raw, on_batch).awaitTermination()
        self.finish()

    def read(self) -> DataFrame:
        """The current silver table."""
        return self.table.read()

    def excluded(self) -> dict:
        """Running counts of rows left out for a null key or driving value."""
        latest = self.table.latest()
        if latest and latest["meta"].get("settings_digest") == self.settings.digest():
            return dict(latest["meta"].get("excluded", {}))
        return {}


def run_all(flows: list[tuple[SilverFlow, DataFrame]]) -> None:
    """Run several flows' triggered runs at the same time and wait for all.

    The queries share the session's executors; if one fails, the others are
    still awaited and the first failure is raised.
    """
    queries = [(flow, flow.start(raw)) for flow, raw in flows]
    failure = None
    for flow, query in queries:
        try:
            query.awaitTermination()
            flow.finish()
        except Exception as exc:
            failure = failure or exc
    if failure is not None:
        raise failure


def settings_from_control(row) -> FlowSettings:
    """Flow settings of an enabled control row."""
    return FlowSettings(row.destination_table, tuple(row.primary_keys), row.driving_column, int(row.scd_type), destination(row))

