"""Polling source tables into append-only bronze.

A poll takes the source rows whose driving value is strictly greater than the
watermark, the greatest driving value already landed, and at most the upper
bound read from the source just before the poll, so rows committed while the
poll runs wait for the next one. A first poll (nothing landed yet) takes
every row, those without a driving value included. An empty poll writes
nothing. Rows committed later with a driving value at or below the
watermark, and states overwritten between polls, are never seen: polling by a
modification stamp cannot see them (see ``missed_changes`` in
:mod:`changeflow.operators.compare`).

Watermarks are kept in a ledger beside each bronze table, one row per landed
batch with its row count and greatest driving value, so finding a watermark
reads a few small records rather than the whole table. Batches without a
ledger record (bronze adopted from elsewhere) are measured once, by an
aggregate over just those batches.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from changeflow.functions.values import from_string, typed_literal, value_as_string
from changeflow.operators.scd import BATCH_COLUMN
from changeflow.sources.lake import Lake, RecordLog, TableName

LEDGER_SCHEMA = StructType(
    [
        StructField(BATCH_COLUMN, LongType()),
        StructField("driving_column", StringType()),
        StructField("row_count", LongType()),
        StructField("max_driving", StringType()),
    ]
)


@dataclass(frozen=True)
class Watermark:
    """The greatest landed driving value, as lossless text, and its type."""

    column: str
    text: str | None
    dtype: DataType
    last_batch: int | None

    def literal(self):
        """The watermark as a literal of the driving column's type."""
        return None if self.text is None else typed_literal(self.text, self.dtype)


def _ledger(lake: Lake, destination_table: str | TableName) -> RecordLog:
    return lake.record_log(f"{lake.bronze_path(destination_table)}/_ledger", LEDGER_SCHEMA)


def read_ledger(lake: Lake, destination_table: str | TableName) -> list[dict]:
    """Ledger records of a bronze table: batch, driving column, rows, greatest value."""
    return [dict(r) for r in _ledger(lake, destination_table).records()]


def _append_ledger(lake: Lake, destination_table: str | TableName, records: list[dict]) -> None:
    if records:
        _ledger(lake, destination_table).append(records)


def measure_batches(lake: Lake, destination_table: str | TableName, driving_column: str, batches: list[int]) -> list[dict]:
    """Row count and greatest driving value of the given landed batches."""
    bronze = lake.read_bronze(destination_table)
    dtype = bronze.schema[driving_column].dataType
    stats = (
        bronze.where(F.col(BATCH_COLUMN).isin(batches))
        .groupBy(BATCH_COLUMN)
        .agg(F.count(F.lit(1)).alias("row_count"), value_as_string(F.max(driving_column), dtype).alias("max_driving"))
        .collect()
    )
    return [
        {BATCH_COLUMN: int(r[BATCH_COLUMN]), "driving_column": driving_column,
         "row_count": int(r.row_count), "max_driving": r.max_driving}
        for r in stats
    ]


def watermark(
    lake: Lake, destination_table: str | TableName, driving_column: str, dtype: DataType | None = None
) -> Watermark | None:
    """The watermark of a bronze table; ``None`` when nothing has landed.

    ``dtype`` is the driving column's type (read from bronze when omitted).
    Batches the ledger does not cover for this driving column are measured
    and recorded first.
    """
    batches = lake.bronze_batches(destination_table)
    if not batches:
        return None
    if dtype is None:
        dtype = lake.read_bronze(destination_table).schema[driving_column].dataType
    ledger = [r for r in read_ledger(lake, destination_table) if r["driving_column"] == driving_column]
    known = {r[BATCH_COLUMN] for r in ledger}
    unknown = [b for b in batches if b not in known]
    if unknown:
        fresh = measure_batches(lake, destination_table, driving_column, unknown)
        _append_ledger(lake, destination_table, fresh)
        ledger += fresh
    landed = set(batches)
    values = [r["max_driving"] for r in ledger if r["max_driving"] is not None and r[BATCH_COLUMN] in landed]
    if not values:
        return Watermark(driving_column, None, dtype, batches[-1])
    return Watermark(driving_column, greatest_text(lake.spark, values, dtype), dtype, batches[-1])


def _text_order(dtype: DataType):
    """A Python key that orders watermark text as Spark orders the values, or
    ``None`` when only Spark should compare (floating point, other types)."""
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType, TimestampType)):
        return int
    if isinstance(dtype, DecimalType):
        return Decimal
    if isinstance(dtype, (DateType, TimestampNTZType)):
        return dt.datetime.fromisoformat
    if isinstance(dtype, StringType):
        return str
    if isinstance(dtype, BinaryType):
        return bytes.fromhex
    return None


def greatest_text(spark: SparkSession, values: list[str], dtype: DataType) -> str:
    """The greatest of some watermark texts, by the ordering of ``dtype``."""
    order = _text_order(dtype)
    if order is not None:
        return max(values, key=order)
    return (
        spark.createDataFrame([(v,) for v in values], "v string")
        .select(from_string(F.col("v"), dtype).alias("v"))
        .agg(value_as_string(F.max("v"), dtype).alias("v"))
        .first()
        .v
    )


Span = dt.timedelta | int | float | Decimal


def below(mark: Watermark, span: Span) -> Column:
    """The watermark less ``span``, as a literal of its type; dates go back whole days."""
    value = mark.literal()
    if isinstance(span, dt.timedelta):
        if isinstance(mark.dtype, DateType):
            return F.date_sub(value, -(-span // dt.timedelta(days=1)))
        seconds = Decimal(span.seconds) + Decimal(span.microseconds) / 10**6
        return value - F.make_dt_interval(F.lit(span.days), F.lit(0), F.lit(0), F.lit(seconds))
    return (value - F.lit(span)).cast(mark.dtype)


def not_landed(rows: DataFrame, landed: DataFrame) -> DataFrame:
    """``rows`` that ``landed`` has no equal of in every column, null equal to null. Columns that ``landed`` lacks count as null there."""
    whole = F.struct(*(F.to_json(c) if "map<" in t else F.col(c) for c, t in rows.dtypes))
    lacking = {f.name: F.lit(None).cast(f.dataType) for f in rows.schema if f.name not in landed.columns}
    known = landed.withColumns(lacking).select(whole.alias("_whole"))
    return rows.withColumn("_whole", whole).join(known, "_whole", "left_anti").select(*rows.columns)


def changed_rows(source: DataFrame, driving_column: str, mark: Watermark | None, upper: str | None = None) -> DataFrame:
    """Source rows a poll takes: above the watermark and at most ``upper``.

    With no watermark (a first load) every row is taken, null driving values
    included. ``upper`` is the source's greatest driving value read before the
    poll, as lossless text.
    """
    d = F.col(driving_column)
    dtype = source.schema[driving_column].dataType
    if mark is None:
        rows = source
        if upper is not None:
            rows = rows.where(d.isNull() | (d <= typed_literal(upper, dtype)))
        return rows
    if mark.text is None:
        rows = source.where(d.isNotNull())
    else:
        rows = source.where(d > typed_literal(mark.text, dtype))
    if upper is not None:
        rows = rows.where(d <= typed_literal(upper, dtype))
    return rows


def source_upper_bound(source: DataFrame, driving_column: str) -> str | None:
    """The source's greatest driving value now, fixed before the poll reads."""
    dtype = source.schema[driving_column].dataType
    return source.agg(value_as_string(F.max(driving_column), dtype).alias("u")).first().u


@dataclass(frozen=True)
class PollResult:
    """Outcome of one poll: the batch landed (``None`` if nothing) and its rows."""

    destination_table: str | TableName
    batch_id: int | None
    rows_landed: int


def poll(lake: Lake, destination_table: str | TableName, source: DataFrame, driving_column: str, reread: Span | None = None) -> PollResult:
    """Poll ``source`` once into bronze ``destination_table``.

    Lands the changed rows as one new batch and records it in the ledger.
    Nothing is written when no row qualifies. With ``reread``, the rows of that span below the watermark are
    read again, and those that have not landed yet, because they were committed late, land too.
    """
    dtype = source.schema[driving_column].dataType
    mark = watermark(lake, destination_table, driving_column, dtype)
    upper = source_upper_bound(source, driving_column)
    first_load = mark is None
    if not first_load and upper is None:
        return PollResult(destination_table, None, 0)
    rows = changed_rows(source, driving_column, mark, upper)
    if reread is not None and mark is not None and mark.text is not None:
        recent = F.col(driving_column) > below(mark, reread)
        known = lake.read_bronze(destination_table).where(recent)
        rows = not_landed(source.where(recent & (F.col(driving_column) <= typed_literal(upper, dtype))), known)
    if rows.isEmpty():
        return PollResult(destination_table, None, 0)
    batch_id = lake.land_batch(destination_table, rows)
    landed = landed_batch(lake, destination_table, batch_id)
    dtype = source.schema[driving_column].dataType
    stats = landed.agg(
        F.count(F.lit(1)).alias("n"), value_as_string(F.max(driving_column), dtype).alias("m")
    ).first()
    _append_ledger(
        lake,
        destination_table,
        [{BATCH_COLUMN: batch_id, "driving_column": driving_column, "row_count": int(stats.n), "max_driving": stats.m}],
    )
    return PollResult(destination_table, batch_id, int(stats.n))


def landed_batch(lake: Lake, destination_table: str | TableName, batch_id: int) -> DataFrame:
    """The rows of one landed batch, without the batch number."""
    return lake.spark.read.parquet(f"{lake.bronze_path(destination_table)}/{BATCH_COLUMN}={batch_id}")


def source_table_name(source_table: str) -> str:
    """Snake-case name of a source table: ``ProductPrices`` -> ``product_prices``."""
    out = []
    for i, ch in enumerate(source_table):
        if ch.isupper() and i > 0 and (source_table[i - 1].islower() or source_table[i - 1].isdigit()):
            out.append("_")
        out.append(ch.lower())
    return "".join(out)


