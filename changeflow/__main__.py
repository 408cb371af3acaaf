"""Command line: change the control table, run a reconcile or a refresh.

    spark-submit --py-files changeflow.zip -m changeflow refresh \\
        --store /data/store --lake hdfs:///lake/store

    python -m changeflow disable --lake /lake/store --table Orders
    python -m changeflow update --lake /lake/store --table Products --set scd_type=2
    python -m changeflow register --lake /lake/store --rows new_tables.json
    python -m changeflow withdraw --lake /lake/store --table Orders --batches 500-539

``--lake`` is the lake's shared root. Its stored control table says what a refresh
does; ``register``, ``disable`` and ``update`` change it. Before the first change or
refresh it is taken from ``--store``, a folder holding ``ingest_control.parquet`` and the live
``src_<table>.parquet`` sources. With ``--jdbc`` the sources are read from that
database instead, in ranges of each table's first key; ``--jdbc-option`` passes
settings such as ``user=...`` to its driver. ``withdraw`` takes the batches of faulty polls
out of bronze and repairs silver; the next refresh polls their rows again.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.jobs.tables import control_table, table
from changeflow.plans import reconcile, refresh
from changeflow.sources import control as ctl
from changeflow.sources import jdbc
from changeflow.sources.ingest import source_table_name
from changeflow.sources.lake import Lake
from changeflow.streaming.silver import SilverFlow, settings_from_control


def main(argv: list[str] | None = None) -> int:
    """Run one command; returns the process exit code."""
    parser = argparse.ArgumentParser(prog="changeflow")
    parser.add_argument("command", choices=["reconcile", "transform", "refresh", "register", "disable", "update", "withdraw"])
    parser.add_argument("--store", help="folder with ingest_control and src_<table> Parquet files")
    parser.add_argument("--lake", required=True, help="shared root folder of the lake")
    parser.add_argument("--apply", action="store_true", help="reconcile: replace the applied list (default: preview)")
    parser.add_argument("--as-of", default=None, help="report date for gold (default: today in UTC)")
    parser.add_argument("--table", help="disable, update, withdraw: source table, as the control table names it")
    parser.add_argument("--batches", help="withdraw: first and last batch number, such as 500-539")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="update: new setting")
    parser.add_argument("--rows", help="register: JSON file with one control row per line")
    parser.add_argument("--jdbc", help="refresh: database to read sources from")
    parser.add_argument("--jdbc-option", action="append", default=[], metavar="NAME=VALUE", help="setting of the database's driver")
    parser.add_argument("--reread-days", type=int, help="refresh: days that rows may be committed after their stamp; polls read them again")
    parser.add_argument("--end-deleted", action="store_true", help="refresh: take rows deleted at their source out of the current figures")
    args = parser.parse_args(argv)
    if args.command in ("disable", "update", "withdraw") and not args.table:
        parser.error(f"{args.command} needs --table")
    if args.command == "register" and not args.rows:
        parser.error("register needs --rows")
    if args.command == "withdraw" and not args.batches:
        parser.error("withdraw needs --batches")

    spark = (
        SparkSession.builder.appName(f"changeflow-{args.command}")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    lake = Lake(spark, args.lake)
    stored = lake.control()
    if not stored.exists():
        if args.store:
            ctl.save(stored, control_table(spark, args.store), "adopt")
        else:
            ctl.create_if_absent(stored)

    if args.command in ("register", "disable", "update"):
        if args.command == "register":
            rows = [r.asDict() for r in spark.read.schema(ctl.CONTROL_SCHEMA).json(args.rows).collect()]
            edit = lambda control: ctl.register(control, ctl.new_rows(spark, rows))
        elif args.command == "disable":
            edit = lambda control: ctl.disable(control, args.table)
        else:
            edit = lambda control: ctl.update(control, F.col("source_table") == args.table, dict(x.split("=", 1) for x in args.set))
        ctl.enabled_tables(ctl.change(stored, edit, args.command)).show(truncate=False)
        return 0

    control_df = ctl.read(stored)

    if args.command == "reconcile":
        if args.apply:
            reconcile.apply(control_df, lake.ingestion_objects()).show(truncate=False)
        else:
            applied = lake.ingestion_objects()
            empty = ", ".join(f"{c} string" for c in ctl.MANIFEST_COLUMNS)
            current = applied.read() if applied.exists() else spark.createDataFrame([], empty)
            reconcile.preview(control_df, current).show(truncate=False)
        return 0

    if args.command == "withdraw":
        first, _, last = args.batches.partition("-")
        for row in ctl.enabled_settings(control_df.where(F.col("source_table") == args.table)):
            refresh.withdraw_polls(SilverFlow(lake, settings_from_control(row)), range(int(first), int(last or first) + 1))
        return 0

    if args.command == "transform":
        result = refresh.transform(lake, control_df, args.as_of)
    else:
        reread = None if args.reread_days is None else dt.timedelta(days=args.reread_days)
        result = refresh.daily_refresh(lake, control_df, _sources(spark, args, control_df), args.as_of, reread=reread, end_deleted=args.end_deleted)
    print(f"landed: {result.landed}")
    print(f"left out of silver: {result.excluded}")
    if args.end_deleted:
        print(f"deleted at the source: {result.deleted}")
    print(f"written: {result.silver + result.gold}")
    return 0


def _sources(spark: SparkSession, args: argparse.Namespace, control_df: DataFrame):
    """The live source tables, from the store's files or a database."""
    if not args.jdbc:
        return lambda name: table(spark, args.store, f"src_{source_table_name(name)}")
    return jdbc.sources(spark, args.jdbc, control_df, dict(x.split("=", 1) for x in args.jdbc_option))


if __name__ == "__main__":
    sys.exit(main())
