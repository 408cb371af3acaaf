"""Comparisons between the live source, bronze and silver.

Polling by a modification stamp cannot see deletes, changes stamped at or
below the watermark, or states overwritten between polls. These operators
find such rows so they can be reported or re-landed; none of them changes
silver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.values import typed_literal


def _same(columns: Sequence[str], left: str = "_l", right: str = "_r") -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def missed_changes(source: DataFrame, bronze: DataFrame, driving_column: str, watermark_text: str | None) -> DataFrame:
    """Source rows stamped at or below the watermark that never reached bronze.

    A source row counts as landed when some bronze row equals it in every
    source column, nulls equal. Rows above the watermark belong to the next
    poll and rows without a stamp are not listed.
    """
    columns = source.columns
    if watermark_text is None:
        return source.limit(0)
    dtype = source.schema[driving_column].dataType
    candidates = source.where(F.col(driving_column) <= typed_literal(watermark_text, dtype))
    # Identical landed rows (replays) collapse map-side before the join.
    landed = bronze.select(*columns).where(F.col(driving_column) <= typed_literal(watermark_text, dtype)).distinct()
    cond = [candidates[c].eqNullSafe(landed[c]) for c in columns]
    return candidates.join(landed, on=cond, how="left_anti")


def diff_by_key(
    source: DataFrame, silver: DataFrame, keys: Sequence[str], compare: Sequence[str]
) -> DataFrame:
    """Keys on which the source and silver disagree, labelled.

    ``missing_in_silver``: only in the source; ``missing_in_source``: only in
    silver (deleted at the source); ``different``: on both sides with some
    ``compare`` column different, nulls equal. Agreeing keys give no row.
    """
    left = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in compare], F.lit(True).alias("_in_source"))
    right = silver.select(*keys, *[F.col(c).alias(f"_v_{c}") for c in compare], F.lit(True).alias("_in_silver"))
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"_s_{c}").eqNullSafe(F.col(f"_v_{c}"))
    status = (
        F.when(F.col("_in_silver").isNull(), F.lit("missing_in_silver"))
        .when(F.col("_in_source").isNull(), F.lit("missing_in_source"))
        .when(~same, F.lit("different"))
    )
    joined = left.join(right, on=list(keys), how="full_outer")
    return joined.select(*keys, status.alias("status")).where(F.col("status").isNotNull())


def deleted_at_source(current: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current silver rows whose key no longer exists at the source."""
    return current.join(source.select(*keys), on=list(keys), how="left_anti")
