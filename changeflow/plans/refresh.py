"""The refresh: reconcile, ingest, transform (silver, then gold).

Steps run in order and a failing step raises, so the later ones never run.
The control table is read once per refresh and validated before anything is
written; every consumer uses that one reading.

- :func:`reconcile_step` replaces the applied ingestion list.
- :func:`ingest_step` polls every enabled source into bronze.
- :func:`silver_step` folds each enabled bronze table by its control row,
  through a raw stream and a checkpointed silver flow.
- :func:`deletes_step`, if asked for, takes keys that are gone from their source
  out of the current rows, which polling alone can't notice.
- :func:`gold_step` rebuilds both gold tables from silver. A disabled table
  keeps its last silver snapshot, which gold goes on reading.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators import gold, scd
from changeflow.plans import reconcile
from changeflow.sources import catalog, ingest
from changeflow.sources import control as ctl
from changeflow.sources.lake import Lake, MissingTableError
from changeflow.streaming.raw import raw_stream
from changeflow.streaming.silver import SilverFlow, run_all, settings_from_control

SUMMARY_TABLE = "gold_customer_order_summary"
DAILY_TABLE = "gold_daily_order_volume"


class FrozenTableError(MissingTableError):
    """A table gold needs has no silver state (it was never folded)."""


@dataclass
class RefreshResult:
    """What a refresh did: rows landed, rows left out and keys found deleted, per destination,
    tables written, and enabled tables skipped because nothing has landed."""

    landed: dict[str, int] = field(default_factory=dict)
    deleted: dict[str, int] = field(default_factory=dict)
    excluded: dict[str, dict] = field(default_factory=dict)
    silver: list[str] = field(default_factory=list)
    gold: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)


def reconcile_step(lake: Lake, control_df: DataFrame) -> DataFrame:
    """Replace the lake's applied ingestion list with the enabled rows."""
    return reconcile.apply(control_df, lake.ingestion_objects())


def ingest_step(
    lake: Lake, control_df: DataFrame, sources: Callable[[str], DataFrame], result: RefreshResult, reread: ingest.Span | None = None
) -> None:
    """Poll each enabled row's source (``sources(source_table)``) into the bronze table that the row names.

    The polls are independent, so their Spark jobs are submitted from
    parallel threads and share the cluster; the first failure is raised.
    """
    rows = ctl.enabled_settings(control_df)

    def poll(row):
        return ingest.poll(lake, ctl.destination(row), sources(row.source_table), row.driving_column, reread)

    with ThreadPoolExecutor(max_workers=max(1, min(8, len(rows)))) as pool:
        polled = list(pool.map(poll, rows))
    for row, outcome in zip(rows, polled):
        result.landed[row.destination_table] = outcome.rows_landed


def silver_step(lake: Lake, control_df: DataFrame, result: RefreshResult) -> None:
    """Fold every enabled bronze table into ``silver_<destination>``."""
    rows = ctl.enabled_settings(control_df)
    # A table with nothing landed yet has nothing to fold (and no schema).
    landed = [row for row in rows if lake.has_bronze(ctl.destination(row))]
    flows = [SilverFlow(lake, settings_from_control(row)) for row in landed]
    result.skipped += [row.destination_table for row in rows if row not in landed]
    for flow in flows:
        flow.repair()
    run_all([(flow, raw_stream(lake, flow.settings.bronze)) for flow in flows])
    for flow in flows:
        result.excluded[flow.settings.destination_table] = flow.excluded()
        result.silver.append(flow.table.name)


def deletes_step(lake: Lake, control_df: DataFrame, sources: Callable[[str], DataFrame]) -> dict[str, int]:
    """End the current rows of keys that their live source no longer has; returns their number per destination.

    Only the key columns of source and silver are compared. Deleted rows stay in bronze, and the history of a type 2 table ends at the watermark.
    """
    rows = [row for row in ctl.enabled_settings(control_df) if lake.has_bronze(ctl.destination(row))]

    def end(row) -> int:
        source = sources(row.source_table)
        mark = ingest.watermark(lake, ctl.destination(row), row.driving_column, source.schema[row.driving_column].dataType)
        flow = SilverFlow(lake, settings_from_control(row))
        # Without any watermark no row could be folded, so silver is empty.
        return 0 if mark.text is None or not flow.table.exists() else flow.end_deleted(source, mark.literal())

    with ThreadPoolExecutor(max_workers=max(1, min(8, len(rows)))) as pool:
        return dict(zip([row.destination_table for row in rows], pool.map(end, rows)))


def withdraw_polls(flow: SilverFlow, batches: Iterable[int]) -> None:
    """Withdraw batches of faulty polls from bronze and repair silver as if they had never landed.

    The next poll starts again from the watermark of the batches that remain. If the call stops midway, the next
    :func:`silver_step` completes the repair.
    """
    bronze = flow.settings.landed_in
    if flow.lake.has_bronze(bronze):
        flow.run(raw_stream(flow.lake, bronze))
    flow.lake.withdraw(bronze, batches)
    flow.repair()


def _current(lake: Lake, destination_table: str) -> DataFrame:
    table = lake.silver(destination_table)
    latest = table.latest()
    if latest is None:
        raise FrozenTableError(
            f"silver_{destination_table} has no state: enable and refresh it once before gold can read it"
        )
    silver = table.read()
    if scd.END_AT in silver.columns:
        silver = scd.current_rows(silver).drop(scd.START_AT, scd.END_AT)
    return silver


def gold_step(lake: Lake, result: RefreshResult, as_of: dt.date | str | None = None, days: int = gold.DEFAULT_DAYS) -> None:
    """Rebuild both gold tables from the current silver orders and customers."""
    orders = _current(lake, "orders")
    customers = _current(lake, "customers")
    tables = [
        (SUMMARY_TABLE, gold.customer_order_summary(orders, customers), gold.CUSTOMER_SUMMARY_COMMENT),
        (DAILY_TABLE, gold.daily_order_volume(orders, as_of, days), gold.DAILY_VOLUME_COMMENT),
    ]
    # The two tables are independent; their jobs share the cluster.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda t: catalog.materialize(lake, *t), tables))
    result.gold += [SUMMARY_TABLE, DAILY_TABLE]


def transform(lake: Lake, control_df: DataFrame, as_of=None, days: int = gold.DEFAULT_DAYS) -> RefreshResult:
    """Silver for every enabled row, then gold."""
    ctl.require_valid(control_df)
    result = RefreshResult()
    silver_step(lake, control_df, result)
    gold_step(lake, result, as_of, days)
    return result


def daily_refresh(
    lake: Lake,
    control_df: DataFrame,
    sources: Callable[[str], DataFrame] | Mapping[str, DataFrame],
    as_of=None,
    days: int = gold.DEFAULT_DAYS,
    reread: ingest.Span | None = None,
    end_deleted: bool = False,
) -> RefreshResult:
    """Reconcile, ingest, then transform; the first failure stops the rest.

    ``sources`` gives the live source table for a control row's
    ``source_table`` (a mapping or a function). ``reread`` is how long after their stamp rows may be
    committed (see :func:`changeflow.sources.ingest.poll`). With ``end_deleted``, rows deleted at their source leave
    the current figures (see :func:`deletes_step`); this reads the keys of every source whole.
    """
    control_df = control_df.persist()
    ctl.require_valid(control_df)
    ctl.require_enabled(control_df)
    lookup = sources.__getitem__ if isinstance(sources, Mapping) else sources
    result = RefreshResult()
    reconcile_step(lake, control_df)
    ingest_step(lake, control_df, lookup, result, reread)
    silver_step(lake, control_df, result)
    if end_deleted:
        result.deleted = deletes_step(lake, control_df, lookup)
    gold_step(lake, result, as_of, days)
    return result


def silver_report(lake: Lake, control_df: DataFrame) -> DataFrame:
    """Per enabled row: silver table, SCD type, distinct keys and rows."""
    parts = []
    for row in ctl.enabled_settings(control_df):
        stored = lake.silver(row.destination_table).read()
        keys = list(row.primary_keys)
        parts.append(
            stored.agg(
                F.count_distinct(*[F.col(k) for k in keys]).alias("key_count"),
                F.count(F.lit(1)).alias("row_count"),
            ).select(
                F.lit(f"silver_{row.destination_table}").alias("silver_table"),
                F.lit(int(row.scd_type)).alias("scd_type"),
                "key_count",
                "row_count",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def written_tables(lake: Lake, result: RefreshResult) -> DataFrame:
    """One row per table a transform wrote: ``table_name`` and ``row_count``."""
    parts = []
    for name in result.silver:
        parts.append(lake.silver(name[len("silver_"):]).read().agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    for name in result.gold:
        parts.append(lake.gold(name).read().agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
