"""Where the pipeline keeps its tables, and how they change.

A lake is a folder on a shared file system::

    <root>/control                      control table (snapshots)
    <root>/ingestion_objects            applied ingestion list (snapshots)
    <root>/bronze/<T>/_batch_id=<n>/    one folder per landed poll; <T> is a table's name, or its
                                        catalog, schema and name with dots between
    <root>/silver/silver_<T>            silver table (snapshots)
    <root>/gold/<name>                  gold table (snapshots)
    <root>/checkpoints/<name>           stream checkpoints

Bronze is append-only. A poll is written to a hidden staging folder and then
renamed to ``_batch_id=<n>``, so a batch is visible whole or not at all and a
failed write cannot move the watermark. Nothing in bronze is ever rewritten. Batches
of a faulty poll can be withdrawn: they move to ``_withdrawn`` beside the others, where no reader looks.
A batch whose columns changed their type, or which has one of the history's own
column names, is refused before anything is written. The columns of all batches
so far are kept in a log, so that readers need not open old files for them.

Every other table is a :class:`SnapshotTable`: each write goes to a new folder,
and a one-row commit record, written after the data, makes it the current
version. Readers take the newest committed version, so they never see a half
written table, and the previous version stays readable. This also allows a job
to read a table and replace it in the same plan. A commit record is created under its version's
number, so of two writers that both start from one version only the first succeeds.

A large silver table is stored in ranges of its first key, one folder each, which the commit record
names. A write then replaces only the ranges it touches. Silver tables keep the newest
two versions a run wrote and delete the older folders that run wrote.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, MapType, StringType, StructField, StructType

from changeflow.functions.ordering import INTERVAL_COLUMNS
from changeflow.functions.values import from_string, typed_literal, value_as_string
from changeflow.operators.scd import BATCH_COLUMN, SchemaDriftError
from changeflow.sources import fs

COMMIT_SCHEMA = StructType(
    [
        StructField("version", LongType()),
        StructField("folder", StringType()),
        StructField("committed_at", StringType()),
        StructField("meta", StringType()),
    ]
)

BRONZE_SCHEMA_LOG = StructType([StructField("recorded_at", StringType()), StructField("schema", StringType())])

# A silver flow rewrites its table every micro-batch; within one run only the
# newest two versions it wrote are kept (the current one and the one readers
# may still be reading).
SILVER_VERSIONS_KEPT = 2


# Rows of a silver table's key range; a table has at most so many ranges, so larger tables have larger ones.
RANGE_ROWS = 2_000_000
MOST_RANGES = 1_000
# Rows sampled by hash for each range when a table is cut.
SAMPLES_PER_RANGE = 64


class MissingTableError(LookupError):
    """A table has no committed version yet."""


class ConflictError(RuntimeError):
    """Another writer committed the version that a write was to follow."""


class TableName(NamedTuple):
    """A bronze table by catalog, schema and name, each taken exactly as written."""

    catalog: str
    schema: str
    table: str

    @property
    def folder(self) -> str:
        return ".".join(quote(part, safe="").replace(".", "%2E") for part in self)

    @classmethod
    def of_folder(cls, folder: str) -> "TableName | None":
        parts = folder.split(".")
        return cls(*map(unquote, parts)) if len(parts) == 3 else None


class RecordLog:
    """An append-only folder of small JSON records (commits, ledgers).

    Record files never change once written, so the records already read are
    kept and only files that appeared since are read again; an unchanged log
    costs one folder listing and no Spark job.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._seen: dict[str, list[dict]] = {}

    def records(self) -> list[dict]:
        """All records, in file order."""
        names = [n for n in fs.list_names(self.spark, self.path) if n.endswith(".json") and not n.startswith(("_", "."))]
        fresh = [n for n in names if n not in self._seen]
        if fresh:
            paths = [f"{self.path}/{n}" for n in fresh]
            rows = self.spark.read.schema(self.schema).json(paths).withColumn("_file", F.input_file_name()).collect()
            by_file: dict[str, list[dict]] = {n: [] for n in fresh}
            for r in rows:
                record = r.asDict()
                by_file[record.pop("_file").rsplit("/", 1)[-1]].append(record)
            self._seen.update(by_file)
        return [record for n in names for record in self._seen.get(n, [])]

    def append(self, records: list[dict]) -> None:
        """Append records as one new file."""
        self.spark.createDataFrame(records, self.schema).coalesce(1).write.mode("append").json(self.path)


class SnapshotTable:
    """A table stored as numbered, immutable snapshots with a commit log."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None, keep: int | None = None, log: str = "_commits"):
        """``keep``: how many of the versions this object writes in one run to
        keep; folders it wrote that only older ones use are deleted after each commit. Versions
        written by earlier runs are never touched."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name or self.path.rsplit("/", 1)[-1]
        self.keep = keep
        self._log = RecordLog(spark, f"{self.path}/{log}", COMMIT_SCHEMA)
        self._written: list[str] = []

    def commits(self) -> list[dict]:
        """Committed versions, oldest first (a handful of small rows)."""
        out = [dict(r) for r in self._log.records()]
        for r in out:
            r["meta"] = json.loads(r["meta"]) if r["meta"] else {}
        return sorted(out, key=lambda r: r["version"])

    def latest(self) -> dict | None:
        """The newest commit record, or ``None`` before the first write."""
        commits = self.commits()
        return commits[-1] if commits else None

    def exists(self) -> bool:
        """Whether the table has a committed version."""
        return self.latest() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """The newest committed version, or the given one if it is still kept."""
        commits = self.commits()
        if version is not None:
            commits = [c for c in commits if c["version"] == version]
        if not commits:
            raise MissingTableError(f"table {self.name} at {self.path} has no committed version")
        folders = folders_of(commits[-1])
        if version is not None and not all(fs.exists(self.spark, f"{self.path}/{f}") for f in folders):
            raise MissingTableError(f"version {version} of {self.name} is no longer kept")
        return self._read(commits[-1], folders)

    def _read(self, commit: dict, folders: list[str]) -> DataFrame:
        schema = commit["meta"].get("schema")
        reader = self.spark.read.schema(StructType.fromJson(schema)) if schema else self.spark.read
        return reader.parquet(*(f"{self.path}/{f}" for f in folders))

    def write(self, df: DataFrame, meta: dict | None = None, after: int | None = None) -> int:
        """Write ``df`` as the next version and commit it; returns the version.

        With ``after``, the write must follow that version (0: none yet); if another writer was
        faster, it fails with :class:`ConflictError`. Otherwise the table is replaced whatever its version is.
        """
        folder = f"v-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.path}/{folder}")
        return self._commit(folder, meta or {}, after, [folder])

    def _commit(self, folder: str, meta: dict, after: int | None, written: list[str]) -> int:
        latest = self.latest()
        version = (latest["version"] if latest else 0) + 1 if after is None else after + 1
        while True:
            now = dt.datetime.now(dt.timezone.utc).isoformat()
            record = {"version": version, "folder": folder, "committed_at": now, "meta": json.dumps(meta, sort_keys=True, default=str)}
            try:
                fs.create_once(self.spark, f"{self._log.path}/{version:020d}.json", json.dumps(record))
                break
            except FileExistsError:
                if after is not None:
                    raise ConflictError(f"{self.name} already has version {version}") from None
                version += 1
        self._written += written
        if self.keep is not None:
            used = {f for commit in self.commits()[-max(self.keep, 1) :] for f in folders_of(commit)}
            for old in [f for f in self._written if f not in used]:
                self._written.remove(old)
                fs.delete_tree(self.spark, f"{self.path}/{old}")
        return version


def folders_of(commit: dict) -> list[str]:
    """The data folders of a committed version."""
    return [r["folder"] for r in commit["meta"].get("ranges", [])] or [commit["folder"]]


class RangedTable(SnapshotTable):
    """A snapshot table that is stored in ranges of one column once it is large.

    The commit record lists the ranges in order, each with its folder, its number of rows and the least value it
    may hold (``from``, as lossless text; null for the first).
    """

    def ranges(self) -> list[dict]:
        """The newest version's ranges; a table that was written whole is one."""
        latest = self.latest()
        return latest["meta"].get("ranges") or [{"from": None, "folder": latest["folder"], "rows": 0}]

    def touched(self, rows: DataFrame, column: str) -> list[int]:
        """Numbers of the ranges that ``rows`` fall into."""
        ranges = self.ranges()
        if len(ranges) == 1:
            return [0]
        number = range_of(F.col(column), [r["from"] for r in ranges[1:]], rows.schema[column].dataType)
        return sorted(r[0] for r in rows.select(number).distinct().collect())

    def read_ranges(self, numbers: list[int]) -> DataFrame:
        """The rows of some ranges."""
        ranges = self.ranges()
        return self._read(self.latest(), [ranges[n]["folder"] for n in numbers])

    def write_ranges(self, df: DataFrame, column: str, rows: int, meta: dict, numbers: list[int] | None = None, after: int | None = None) -> int:
        """Commit a version in which ``df`` replaces the ranges ``numbers`` (all, if omitted) while the others stay.

        ``rows`` says about how many rows ``df`` has. Ranges that would grow too large are cut again, at values of
        ``column`` sampled from ``df``.
        """
        dtype = df.schema[column].dataType
        old = [] if numbers is None else self.ranges()
        kept = {r["from"]: r for n, r in enumerate(old) if n not in numbers}
        starts = [r["from"] for r in old[1:]]
        most = max(RANGE_ROWS, (rows + sum(r["rows"] for r in kept.values())) // MOST_RANGES)
        pieces = -(-rows // most)
        if pieces > 2 * max(1, len(old) - len(kept)) and not isinstance(dtype, (ArrayType, MapType, StructType)):
            starts = sampled_limits(df, column, rows, pieces, starts)
        folder = f"v-{uuid.uuid4().hex[:12]}"
        path = f"{self.path}/{folder}"
        if starts:
            hashable = [c for c, t in df.dtypes if "map<" not in t]
            tasks = max(1, -(-most // RANGE_ROWS))
            placed = df.withColumn("_range", range_of(F.col(column), starts, dtype))
            placed.repartition("_range", F.pmod(F.xxhash64(*hashable), F.lit(tasks))).write.partitionBy("_range").parquet(path)
            stored = self.spark.read.schema("_range int").parquet(path).groupBy("_range").count().collect()  # no column is read
            fresh = {[None, *starts][r["_range"]]: {"folder": f"{folder}/_range={r['_range']}", "rows": r["count"]} for r in stored}
        else:
            df.write.parquet(path)
            fresh = {None: {"folder": folder, "rows": self.spark.read.schema(df.schema).parquet(path).count()}}
        ranges = [{**(kept | fresh)[start], "from": start} for start in [None, *starts] if start in kept or start in fresh]
        if ranges:
            ranges[0]["from"] = None
        else:
            ranges = [{"from": None, "folder": folder, "rows": 0}]
        return self._commit(folder, {**meta, "ranges": ranges, "schema": df.schema.jsonValue()}, after, [r["folder"] for r in fresh.values()])

    def add_part(self, df: DataFrame, meta: dict, after: int) -> int:
        """Commit a version that has the rows of ``df`` besides those it had, in a folder of their own.

        Parts may hold any values, so a table with several has to be written by :meth:`write_ranges` before single ranges of it are used.
        """
        folder = f"v-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.path}/{folder}")
        part = {"from": None, "folder": folder, "rows": self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}").count()}
        return self._commit(folder, {**meta, "ranges": [*self.ranges(), part], "schema": df.schema.jsonValue()}, after, [folder])

    def rebuilding(self, generation: str) -> "RangedTable":
        """The same table as a rebuild keeps it, hidden from readers until :meth:`adopt`."""
        return RangedTable(self.spark, self.path, self.name, self.keep, log=f"_rebuild-{generation}")

    def rebuilds(self) -> list[str]:
        """Generations of all rebuilds, finished or not."""
        prefix = "_rebuild-"
        return [n[len(prefix) :] for n in fs.list_names(self.spark, self.path) if n.startswith(prefix)]

    def adopt(self, rebuilt: "RangedTable") -> int:
        """Make the newest version of a rebuild the table's own; its folders are taken over as they are."""
        latest = rebuilt.latest()
        return self._commit(latest["folder"], latest["meta"], None, [])


def range_of(value: Column, starts: list[str], dtype: DataType) -> Column:
    """Number of the range that ``value`` lies in, from 0, by the values that all ranges but the first start with."""
    return F.size(F.filter(F.array(*(typed_literal(x, dtype) for x in starts)), lambda start: start <= value))


def sampled_limits(df: DataFrame, column: str, rows: int, pieces: int, others: list[str]) -> list[str]:
    """Values of ``column`` that cut ``df`` into about ``pieces`` equal parts, and ``others``, in order and as lossless text.

    The sample is drawn by hash and has about :data:`SAMPLES_PER_RANGE` values for each piece.
    """
    dtype = df.schema[column].dataType
    every = max(1, rows // (pieces * SAMPLES_PER_RANGE))
    drawn = df.where(F.pmod(F.xxhash64(column), F.lit(every)) == 0).agg(F.sort_array(F.collect_set(column)).alias("values"))
    at = lambda k: F.get("values", F.floor(k * F.size("values") / pieces).cast("int"))
    limits = drawn.select(F.explode(F.transform(F.sequence(F.lit(1), F.lit(pieces - 1)), at)).alias("start")).where("start is not null")
    if others:
        known = df.sparkSession.createDataFrame([(x,) for x in others], "start string").select(from_string(F.col("start"), dtype).alias("start"))
        limits = limits.union(known)
    return [r[0] for r in limits.distinct().orderBy("start").select(value_as_string(F.col("start"), dtype)).collect()]


class Lake:
    """Table locations of one deployment, under a shared root folder."""

    def __init__(self, spark: SparkSession, root: str, attached: dict[str, str] | None = None):
        """``attached`` maps a destination table to a landed table stored
        elsewhere (rows with their ``_batch_id``), read in place as the first
        batches of that bronze table; new batches land under ``root``.

        Bronze tables are known by a :class:`TableName`. A plain name stands for the only table of that
        name, whatever its catalog and schema, or else for a table outside of any."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.attached = dict(attached or {})
        self._attached_batches: dict[str, list[int]] = {}
        self._tables: dict[str, RangedTable] = {}
        self._logs: dict[str, RecordLog] = {}

    # --- tables -----------------------------------------------------------
    def _snapshot(self, path: str, name: str, keep: int | None = None) -> RangedTable:
        if path not in self._tables:
            self._tables[path] = RangedTable(self.spark, path, name, keep)
        return self._tables[path]

    def record_log(self, path: str, schema: StructType) -> RecordLog:
        if path not in self._logs:
            self._logs[path] = RecordLog(self.spark, path, schema)
        return self._logs[path]

    def control(self) -> SnapshotTable:
        return self._snapshot(f"{self.root}/control", "ingest_control")

    def ingestion_objects(self) -> SnapshotTable:
        return self._snapshot(f"{self.root}/ingestion_objects", "ingestion_objects")

    def silver(self, destination_table: str) -> RangedTable:
        name = f"silver_{destination_table}"
        return self._snapshot(f"{self.root}/silver/{name}", name, keep=SILVER_VERSIONS_KEPT)

    def gold(self, name: str) -> SnapshotTable:
        return self._snapshot(f"{self.root}/gold/{name}", name)

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    # --- bronze -----------------------------------------------------------
    def bronze_tables(self) -> list[str | TableName]:
        """All bronze tables with batches under this lake's root."""
        names = sorted(fs.list_names(self.spark, f"{self.root}/bronze"))
        return [name for name in (TableName.of_folder(n) or n for n in names) if self.own_batches(name)]

    def bronze_path(self, destination_table: str | TableName) -> str:
        """Folder of the batches landed under this lake's root."""
        base = f"{self.root}/bronze"
        if isinstance(destination_table, TableName):
            return f"{base}/{destination_table.folder}"
        folders = fs.list_names(self.spark, base)
        named = [f for f in folders if (name := TableName.of_folder(f)) and name.table == destination_table]
        if destination_table in folders or not named:
            return f"{base}/{destination_table}"
        if len(named) > 1:
            raise LookupError(f"several bronze tables are named {destination_table}: {sorted(named)}")
        return f"{base}/{named[0]}"

    def attached_path(self, destination_table: str | TableName) -> str | None:
        """Where the attached landed table of that name lies; a plain name given to the lake counts for every schema."""
        known = self.attached.get(destination_table)
        return known or (self.attached.get(destination_table.table) if isinstance(destination_table, TableName) else None)

    def own_batches(self, destination_table: str | TableName) -> list[int]:
        """Batches landed under this lake's root."""
        prefix = f"{BATCH_COLUMN}="
        names = fs.list_names(self.spark, self.bronze_path(destination_table))
        return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))

    def withdrawn_batches(self, destination_table: str | TableName) -> list[int]:
        """Batches that :meth:`withdraw` took out of bronze."""
        prefix = f"{BATCH_COLUMN}="
        names = fs.list_names(self.spark, f"{self.bronze_path(destination_table)}/_withdrawn")
        return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))

    def withdraw(self, destination_table: str | TableName, batches: Iterable[int]) -> None:
        """Take batches landed under this lake's root out of bronze.

        Their rows stay stored, but no reader, watermark, stream or rebuild sees them, and their numbers are not used
        again. Batches already withdrawn are passed over, so a stopped call can be repeated.
        """
        wanted = set(batches) - set(self.withdrawn_batches(destination_table))
        unknown = wanted - set(self.own_batches(destination_table))
        if unknown:
            raise LookupError(f"bronze {destination_table} has no batches {sorted(unknown)[:10]} of its own")
        base = self.bronze_path(destination_table)
        for batch in sorted(wanted):
            fs.rename(self.spark, f"{base}/{BATCH_COLUMN}={batch}", f"{base}/_withdrawn/{BATCH_COLUMN}={batch}")

    def read_withdrawn(self, destination_table: str | TableName, batches: Iterable[int]) -> DataFrame:
        """The rows of some withdrawn batches, with their ``_batch_id``."""
        base = f"{self.bronze_path(destination_table)}/_withdrawn"
        reader = self.spark.read.schema(self._own_schema(destination_table)).option("basePath", base)
        return reader.parquet(*(f"{base}/{BATCH_COLUMN}={batch}" for batch in batches))

    def attached_batches(self, destination_table: str | TableName) -> list[int]:
        """Batch numbers of an attached landed table (read once, then kept)."""
        if not self.attached_path(destination_table):
            return []
        if destination_table not in self._attached_batches:
            rows = self._read_attached(destination_table).select(BATCH_COLUMN).distinct().collect()
            self._attached_batches[destination_table] = sorted(int(r[0]) for r in rows)
        return self._attached_batches[destination_table]

    def _read_attached(self, destination_table: str | TableName) -> DataFrame:
        return self.spark.read.parquet(self.attached_path(destination_table))

    def bronze_batches(self, destination_table: str | TableName) -> list[int]:
        """Landed batch numbers, attached and own, ascending."""
        return sorted(set(self.attached_batches(destination_table)) | set(self.own_batches(destination_table)))

    def has_bronze(self, destination_table: str | TableName) -> bool:
        return bool(self.bronze_batches(destination_table))

    def read_bronze(self, destination_table: str | TableName, schema: StructType | None = None) -> DataFrame | None:
        """All landed rows with their ``_batch_id``; ``None`` if nothing landed.

        Batches written with fewer columns read as nulls in the newer ones.
        """
        parts = []
        if self.attached_path(destination_table):
            parts.append(self._read_attached(destination_table))
        if self.own_batches(destination_table):
            schema = schema or self._own_schema(destination_table)
            parts.append(self.spark.read.schema(schema).parquet(self.bronze_path(destination_table)))
        if not parts:
            return None
        return union_all(parts)

    def _own_schema(self, destination_table: str | TableName) -> StructType | None:
        """Columns of the batches under this lake's root, with the batch number; ``None`` before the first."""
        records = self._schemas(destination_table).records()
        if records:
            newest = max(records, key=lambda r: r["recorded_at"])
            return StructType.fromJson(json.loads(newest["schema"]))
        if not self.own_batches(destination_table):
            return None
        schema = self.spark.read.option("mergeSchema", "true").parquet(self.bronze_path(destination_table)).schema
        self._record_schema(destination_table, schema)
        return schema

    def _schemas(self, destination_table: str | TableName) -> RecordLog:
        return self.record_log(f"{self.bronze_path(destination_table)}/_schemas", BRONZE_SCHEMA_LOG)

    def _record_schema(self, destination_table: str | TableName, schema: StructType) -> None:
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        self._schemas(destination_table).append([{"recorded_at": now, "schema": schema.json()}])

    def _admit(self, destination_table: str | TableName, rows: StructType) -> None:
        """Refuse rows that no silver fold could take with those landed before; note their new columns."""
        own = self._own_schema(destination_table)
        known = {f.name: f.dataType for f in own or []}
        if self.attached_path(destination_table):
            known |= {f.name: f.dataType for f in self._read_attached(destination_table).schema}
        reserved = sorted({f.name for f in rows} & set(INTERVAL_COLUMNS))
        if reserved:
            raise SchemaDriftError(f"batch for {destination_table} has reserved columns: {reserved}")
        changed = [
            f"{f.name}: {known[f.name].simpleString()} -> {f.dataType.simpleString()}"
            for f in rows
            if f.name in known and f.name != BATCH_COLUMN and known[f.name].simpleString() != f.dataType.simpleString()
        ]
        if changed:
            raise SchemaDriftError(f"batch for {destination_table} changes column types: {', '.join(changed)}")
        have = {f.name for f in own or []}
        new = [StructField(f.name, f.dataType) for f in rows if f.name not in have and f.name != BATCH_COLUMN]
        if new or own is None:
            old = [f for f in own or [] if f.name != BATCH_COLUMN]
            self._record_schema(destination_table, StructType([*old, *new, StructField(BATCH_COLUMN, IntegerType())]))

    def land_batch(self, destination_table: str | TableName, rows: DataFrame, batch_id: int | None = None) -> int:
        """Append ``rows`` to bronze as one new batch and return its number.

        The rows are written to a hidden staging folder first and renamed into
        place, so the batch appears whole or not at all.
        """
        if BATCH_COLUMN in rows.columns:
            rows = rows.drop(BATCH_COLUMN)
        existing = {*self.bronze_batches(destination_table), *self.withdrawn_batches(destination_table)}
        if batch_id is None:
            batch_id = max(existing, default=-1) + 1
        elif batch_id in existing:
            raise FileExistsError(f"bronze {destination_table} already has batch {batch_id}")
        self._admit(destination_table, rows.schema)
        base = self.bronze_path(destination_table)
        staging = f"{base}/_staging/{uuid.uuid4().hex}"
        rows.write.parquet(staging)
        fs.rename(self.spark, staging, f"{base}/{BATCH_COLUMN}={batch_id}")
        return batch_id

    def stage_bronze(self, destination_table: str | TableName, landed: DataFrame) -> str:
        """Write rows landed elsewhere (with their ``_batch_id``) to a hidden
        staging folder of bronze ``destination_table``, one folder per batch,
        and return the staging folder. Nothing is visible until published."""
        staging = f"{self.bronze_path(destination_table)}/_staging/{uuid.uuid4().hex}"
        # Range partitioning on (batch, row hash) splits an oversized batch over
        # several writers and groups small batches, so files stay few and even.
        hashable = [f.name for f in landed.schema.fields if "map<" not in f.dataType.simpleString()]
        spread = landed.repartitionByRange(F.col(BATCH_COLUMN), F.xxhash64(*hashable))
        spread.write.partitionBy(BATCH_COLUMN).parquet(staging)
        return staging

    def publish_bronze(self, destination_table: str | TableName, staging: str, batches: Iterable[int] | None = None) -> list[int]:
        """Move staged batches (all, or those listed) into bronze.

        Refuses batch numbers the table already has; each batch appears whole,
        by a folder rename.
        """
        prefix = f"{BATCH_COLUMN}="
        staged = sorted(int(n[len(prefix):]) for n in fs.list_names(self.spark, staging) if n.startswith(prefix))
        wanted = staged if batches is None else sorted(set(batches) & set(staged))
        clash = set(wanted) & {*self.bronze_batches(destination_table), *self.withdrawn_batches(destination_table)}
        if clash:
            raise FileExistsError(f"bronze {destination_table} already has batches {sorted(clash)[:10]}")
        base = self.bronze_path(destination_table)
        if wanted:
            self._admit(destination_table, self.spark.read.parquet(f"{staging}/{prefix}{wanted[0]}").schema)
        for batch in wanted:
            fs.rename(self.spark, f"{staging}/{prefix}{batch}", f"{base}/{prefix}{batch}")
        return wanted

    def import_bronze(self, destination_table: str | TableName, landed: DataFrame) -> list[int]:
        """Adopt rows landed elsewhere (with their ``_batch_id``) as new batches
        of this lake's bronze table, keeping their batch numbers."""
        return self.publish_bronze(destination_table, self.stage_bronze(destination_table, landed))


def batch_range(df: DataFrame, first: int, last: int) -> DataFrame:
    """Rows of landed batches ``first`` to ``last``, inclusive."""
    return df.where(F.col(BATCH_COLUMN).between(first, last))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union by column name, filling columns a frame lacks with nulls."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
