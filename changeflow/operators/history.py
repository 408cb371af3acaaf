"""Point-in-time questions over type 2 histories.

- :func:`valid_at` is the version of every key valid at one instant: a filter.
- :func:`point_in_time_join` attaches to every fact row the version of its key
  valid at the fact's own time (an as-of join).
- :func:`change_log` lists consecutive versions whose value changed.

The as-of join never pairs facts with versions. Facts and versions are unioned
into one stream per key, sorted by time, and every fact takes the last version
seen before it (``last(..., ignorenulls)`` over a running window). A key with
very many facts, such as a guest account, would put all of them into one
task, so keys with more facts than a task's fair share are cut into time
pieces: each piece is swept by its own task and starts from the last version
of the key's earlier pieces. No version is copied. The hot key list is an
aggregate whose size is checked before it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.operators.scd import (
    END_AT,
    FAIR_SHARE,
    START_AT,
    HotKeys,
    cut_points,
    find_hot_keys,
    hot_threshold,
    next_in_key,
    piece_of,
)

# Facts without a key or time match nothing; they are spread over this many groups.
SPREAD = 4096


def valid_at(history: DataFrame, instant: Column, start: str = START_AT, end: str = END_AT) -> DataFrame:
    """Versions valid at ``instant``: started on or before it, ending after it."""
    return history.where((F.col(start) <= instant) & (F.col(end).isNull() | (F.col(end) > instant)))


def _key_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def _hot_keys(rows: DataFrame, keys: list[str], hot_key_rows: int | None) -> HotKeys | None:
    return None if hot_key_rows is None else find_hot_keys(rows.where(~_key_null(keys)), keys, hot_key_rows)


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    keys: str | Sequence[str],
    at: str,
    columns: Sequence[str],
    start: str = START_AT,
    end: str = END_AT,
    hot_key_rows: int | None = FAIR_SHARE,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Attach ``columns`` of the version valid at each fact's ``at`` value.

    A version is valid from ``start`` inclusive to ``end`` exclusive (or open).
    A fact whose key or time is null, whose key has no history, or which
    precedes the key's first version gets nulls. Every fact row is kept once.

    Keys with more than ``hot_key_rows`` facts are cut into time pieces at
    approximate quantiles of their fact times; facts and versions go to the
    piece of their time, each piece is swept by its own task, and a fact with
    no version earlier in its piece takes the last version of the key's
    earlier pieces from a small table with one row per key and piece.

    Facts are counted to find such keys. Where ``facts`` is costly to compute,
    ``counted_in`` names a plain table to count instead; it must have at least
    as many rows of each key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    fact_cols = facts.columns
    clash = [c for c in columns if c in fact_cols]
    if clash:
        raise ValueError(f"facts already have columns {clash}")
    hist_types = dict(history.dtypes)
    hashed = [c for c, kind in facts.dtypes if "map<" not in kind and "variant" not in kind]
    spread = -1 - F.pmod(F.xxhash64(*hashed), F.lit(SPREAD)).cast("int")
    time_type = history.schema[start].dataType

    versions = history.where(~_key_null(keys) & F.col(start).isNotNull()).select(
        *keys, F.col(start).alias("_t"), F.col(end).alias("_end"), *columns
    )
    payload = F.struct(F.col("_end").alias("_end"), *[F.col(c) for c in columns])
    fact_type = facts.select(F.struct(*fact_cols)).schema[0].dataType
    version_type = versions.select(payload).schema[0].dataType
    stream = facts.select(
        *keys,
        F.col(at).cast(time_type).alias("_t"),
        F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in fact_cols]).alias("_fact"),
        F.lit(None).cast(version_type).alias("_version"),
        F.when(_key_null(keys) | F.col(at).isNull(), spread).alias("_alone"),
    ).unionByName(
        versions.select(
            *keys,
            "_t",
            F.lit(0).alias("_side"),
            F.lit(None).cast(fact_type).alias("_fact"),
            payload.alias("_version"),
            F.lit(None).cast("int").alias("_alone"),
        )
    )

    counted = facts if counted_in is None else counted_in
    hot_key_rows = hot_threshold(counted.select(*keys), hot_key_rows)
    hot = _hot_keys(counted, keys, hot_key_rows)
    carry = None
    if hot is None:
        stream = stream.withColumn("_piece", F.coalesce("_alone", F.lit(0)))
    else:
        hot_facts = stream.where(F.col("_side") == 1).join(hot.keys, on=keys, how="left_semi")
        cuts = cut_points(hot_facts, keys, "_t", hot_key_rows)
        stream = (
            stream.join(cuts, on=keys, how="left")
            .withColumn("_piece", F.coalesce("_alone", piece_of(F.col("_t"))))
            .withColumn("_hot", F.col("_cuts").isNotNull())
            .drop("_cuts")
        )
        last_in_piece = (
            stream.where(F.col("_hot"))
            .groupBy(*keys, "_piece")
            .agg(F.max_by("_version", F.when(F.col("_side") == 0, F.col("_t"))).alias("_last"))
        )
        before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
        carry = last_in_piece.select(*keys, "_piece", F.last("_last", ignorenulls=True).over(before).alias("_carry"))
        stream = stream.drop("_hot")

    running = (
        Window.partitionBy(*keys, "_piece")
        .orderBy("_t", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = stream.withColumn("_seen", F.last("_version", ignorenulls=True).over(running)).where(
        F.col("_side") == 1
    )
    if carry is not None:
        matched = matched.join(carry, on=[*keys, "_piece"], how="left").withColumn(
            "_seen", F.coalesce(F.col("_seen"), F.col("_carry"))
        )
    still_valid = F.col("_seen._end").isNull() | (F.col("_t") < F.col("_seen._end"))
    return matched.select(
        *[F.col(f"_fact.{c}").alias(c) for c in fact_cols],
        *[F.when(still_valid, F.col(f"_seen.{c}")).alias(c) for c in columns],
    )


def change_log(
    history: DataFrame,
    keys: str | Sequence[str],
    order_by: str,
    value: str,
    hot_key_rows: int | None = FAIR_SHARE,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Consecutive versions of a key whose ``value`` differs.

    Values compare exactly (a null differs from any text, two nulls are
    equal). One row per change: the keys, ``changed_on`` (the later version's
    ``order_by`` value), ``old_value`` and ``new_value``.

    Each version learns its successor's value in the window order that the fold
    already has; histories of hot keys are split over tasks. ``counted_in`` is
    as in :func:`point_in_time_join`.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    versions = history.select(*keys, order_by, value)
    counted = versions if counted_in is None else counted_in
    hot_key_rows = hot_threshold(counted.select(*keys), hot_key_rows)
    hot = _hot_keys(counted, keys, hot_key_rows)
    linked = next_in_key(versions, keys, order_by, hot_key_rows if hot else None, known_hot=hot, also=[value])
    later = F.col("_next")[value]
    return linked.where(F.col("_next").isNotNull() & ~F.col(value).eqNullSafe(later)).select(
        *keys, F.col("_next")[order_by].alias("changed_on"), F.col(value).alias("old_value"), later.alias("new_value")
    )
