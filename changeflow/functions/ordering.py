"""Deterministic ordering of competing versions.

When several rows share a key and a sequence value, the fold must pick the same
winner whatever the arrival order. The rule: compare the remaining columns in
schema order, greatest first, a non-null value above null. Spark's own ordering
already ranks nested values that way (strings by code point, arrays element by
element with a proper prefix lower, structs field by field with a null field
lower); only maps have no order, so they are compared through their JSON text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

INTERVAL_COLUMNS = ("__START_AT", "__END_AT")


def _has_unordered(dtype: DataType) -> bool:
    if isinstance(dtype, (MapType, VariantType)):
        return True
    if isinstance(dtype, ArrayType):
        return _has_unordered(dtype.elementType)
    if isinstance(dtype, StructType):
        return any(_has_unordered(f.dataType) for f in dtype.fields)
    return False


def comparable(name: str, dtype: DataType) -> Column:
    """A column expression that Spark can sort, standing for column ``name``."""
    if _has_unordered(dtype):
        return F.to_json(F.col(name))
    return F.col(name)


def tie_break_columns(schema: StructType, exclude: Iterable[str]) -> list[str]:
    """Columns that break ties, in schema order, leaving out keys and sequence."""
    skip = set(exclude) | set(INTERVAL_COLUMNS)
    return [f.name for f in schema.fields if f.name not in skip]


def greatest_first(schema: StructType, names: Sequence[str]) -> list[Column]:
    """Sort expressions ranking rows greatest first on ``names``, nulls last."""
    types = {f.name: f.dataType for f in schema.fields}
    return [comparable(n, types[n]).desc_nulls_last() for n in names]
