"""Typed literals that survive a trip through the Spark driver unchanged.

A watermark is read back to the driver and then used as a filter literal. Going
through Python ``datetime`` would turn a ``timestamp_ntz`` into a zoned value and
could shift it by the session time zone, so values travel as text (binary as
hex) and are cast back to the column's own type inside the plan, where constant
folding turns them into literals that reach the Parquet or JDBC scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, TimestampType


def value_as_string(column: Column, dtype: DataType) -> Column:
    """Lossless text form of ``column`` for transport to the driver.

    Zoned timestamps travel as microseconds since the epoch, so the text means
    the same instant whatever the session time zone is when it is read back.
    """
    if isinstance(dtype, BinaryType):
        return F.hex(column)
    if isinstance(dtype, TimestampType):
        return F.unix_micros(column).cast("string")
    return column.cast("string")


def from_string(column: Column, dtype: DataType) -> Column:
    """Inverse of :func:`value_as_string` for a text column."""
    if isinstance(dtype, BinaryType):
        return F.unhex(column)
    if isinstance(dtype, TimestampType):
        return F.timestamp_micros(column.cast("long"))
    return column.cast(dtype)


def typed_literal(text: str, dtype: DataType) -> Column:
    """Inverse of :func:`value_as_string`: a literal of type ``dtype``."""
    return from_string(F.lit(text), dtype)
