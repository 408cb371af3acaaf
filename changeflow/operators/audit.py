"""Data-quality reports over bronze and silver tables.

Reports by key or batch are aggregates with partial (map-side) aggregation, so a hot
key or an oversized first batch is reduced before the shuffle; only the final
counts are small enough to reach the driver, and only the checks that must
stop a run read them there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.ordering import comparable
from changeflow.operators.scd import BATCH_COLUMN, END_AT, START_AT, next_in_key

#: Rows that one task compares as a whole; what it keeps in memory grows with them.
TASK_ROWS = 500_000


class IntegrityError(RuntimeError):
    """A check found violations; the run must stop."""


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def batch_profile(bronze: DataFrame, keys: Sequence[str], sequence_by: str) -> DataFrame:
    """Per landed batch: rows, rows with a null key part, distinct keys among
    the other rows, and rows without a driving value."""
    null_key = _any_null(keys)
    return bronze.groupBy(BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(null_key, 1)).alias("null_key_rows"),
        F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys"),
        F.count(F.when(F.col(sequence_by).isNull(), 1)).alias("null_sequence_rows"),
    )


def duplicate_profile(bronze: DataFrame) -> DataFrame:
    """Replayed and repeated rows of a bronze table.

    Rows are alike when equal in every column but the batch number (nulls
    equal, nested values compared whole). One row: ``row_count``,
    ``distinct_rows`` (groups of alike rows), ``repeated_rows`` and
    ``same_batch_repeats`` (rows beyond the first of each group of rows equal in
    every column, the batch number included).
    """
    types = dict((f.name, f.dataType) for f in bronze.schema.fields)
    # Maps cannot be grouped on; they are compared through their JSON text.
    payload = [comparable(c, types[c]).alias(c) for c in bronze.columns if c != BATCH_COLUMN]
    names = [c for c in bronze.columns if c != BATCH_COLUMN]
    # Few rows are alike, so counting them before the shuffle would fill memory and save little. Alike rows meet
    # once, for both counts, in as many tasks as the table needs.
    rows = bronze.select(*payload, BATCH_COLUMN).repartition(bronze.count() // TASK_ROWS + 1, *names)
    per_batch = rows.groupBy(*names, BATCH_COLUMN).agg(F.count(F.lit(1)).alias("_n"))
    per_row = per_batch.groupBy(*names).agg(
        F.sum("_n").alias("_rows"), F.sum(F.col("_n") - 1).alias("_same_batch")
    )
    return per_row.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum("_same_batch"), F.lit(0)).cast("long").alias("same_batch_repeats"),
    )


def late_rows(bronze: DataFrame, keys: Sequence[str], sequence_by: str) -> DataFrame:
    """Rows that landed after a newer version of the same key had landed.

    ``newer_seen`` is the greatest sequence value of the key over strictly
    earlier batches; a row is late when its own value is below it. Repeats of
    a late row are all listed.

    The greatest value per key and batch is aggregated first (map-side), so
    the ordered window over batches sees one row per key and poll, however
    many versions a hot key has; the rows then meet their key's running
    maximum in a join on (key, batch).
    """
    keys = list(keys)
    rows = bronze.where(~_any_null(keys) & F.col(sequence_by).isNotNull())
    per_batch = rows.groupBy(*keys, BATCH_COLUMN).agg(F.max(sequence_by).alias("_batch_max"))
    earlier = (
        Window.partitionBy(*keys)
        .orderBy(F.col(BATCH_COLUMN))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seen = per_batch.select(
        *keys, BATCH_COLUMN, F.max("_batch_max").over(earlier).alias("newer_seen")
    ).where(F.col("newer_seen").isNotNull())
    return (
        rows.select(*keys, sequence_by, BATCH_COLUMN)
        .join(seen, on=[*keys, BATCH_COLUMN], how="inner")
        .where(F.col("newer_seen") > F.col(sequence_by))
        .select(*keys, sequence_by, BATCH_COLUMN, "newer_seen")
    )


def approx_distinct_keys(bronze: DataFrame, keys: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct key values (no part null) and the exact row count.

    HyperLogLog++ sketches merge map-side; with ``rsd`` 0.01 the estimate is
    within a few percent of the exact count.
    """
    key = F.when(~_any_null(keys), F.struct(*[F.col(k) for k in keys]))
    return bronze.agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("approx_keys"),
        F.count(F.lit(1)).alias("row_count"),
    )


def history_integrity(history: DataFrame, keys: Sequence[str], start: str = START_AT, end: str = END_AT) -> DataFrame:
    """Counts of interval violations in a type 2 table, one row per check.

    ``open_rows``: keys without exactly one open version; ``gaps``: versions
    whose non-null end differs from the start of the key's next version;
    ``empty_intervals``: versions whose end is not after their start;
    ``duplicate_versions``: (key, start) pairs held by more than one version.

    Open versions and duplicates are partial aggregates; only the gap check
    needs each version's successor, found by
    :func:`changeflow.operators.scd.next_in_key`, which splits hot keys.
    """
    keys = list(keys)
    spark = history.sparkSession
    per_key = history.groupBy(*keys).agg(F.count(F.when(F.col(end).isNull(), 1)).alias("_open"))
    open_rows = per_key.agg(F.count(F.when(F.col("_open") != 1, 1)).alias("n"))
    per_start = history.groupBy(*keys, start).agg(F.count(F.lit(1)).alias("_same"))
    duplicates = per_start.agg(F.count(F.when(F.col("_same") > 1, 1)).alias("n"))
    empty = history.agg(F.count(F.when(F.col(end).isNotNull() & (F.col(end) <= F.col(start)), 1)).alias("n"))
    linked = next_in_key(history.select(*keys, start, end), keys, start)
    gaps = linked.agg(F.count(F.when(F.col(end).isNotNull() & ~F.col(end).eqNullSafe(F.col("_next")), 1)).alias("n"))
    parts = [("open_rows", open_rows), ("gaps", gaps), ("empty_intervals", empty), ("duplicate_versions", duplicates)]
    out = None
    for name, counts in parts:
        row = counts.select(F.lit(name).alias("check"), F.col("n").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out if out is not None else spark.createDataFrame([], "check string, violations bigint")


def fold_consistency(type1: DataFrame, type2: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Compare a type 1 fold with the open versions of a type 2 fold.

    One row: ``type1_rows``, ``open_rows`` and ``mismatched_keys`` (keys on one
    side only, or whose ``compare`` columns differ, nulls equal).
    """
    left = type1.select(*keys, *[F.col(c).alias(f"_l_{c}") for c in compare], F.lit(1).alias("_l"))
    right = (
        type2.where(F.col(END_AT).isNull())
        .select(*keys, *[F.col(c).alias(f"_r_{c}") for c in compare], F.lit(1).alias("_r"))
    )
    same = F.col("_l").isNotNull() & F.col("_r").isNotNull()
    for c in compare:
        same = same & F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}"))
    both = left.join(right, on=list(keys), how="full_outer")
    return both.agg(
        F.count("_l").alias("type1_rows"),
        F.count("_r").alias("open_rows"),
        F.count(F.when(~same, 1)).alias("mismatched_keys"),
    )


def require_zero(counts: DataFrame, column: str, what: str) -> DataFrame:
    """Run ``counts`` (a small report), fail if ``column`` is not zero anywhere,
    and return the report as collected."""
    rows = counts.collect()
    bad = [r.asDict() for r in rows if r[column] not in (0, None)]
    if bad:
        raise IntegrityError(f"{what}: {bad}")
    return counts.sparkSession.createDataFrame(rows, counts.schema)


def replay_sizes(bronze: DataFrame, keys: Sequence[str], sequence_by: str) -> DataFrame:
    """History size after folding each landed batch in batch order.

    Per batch present: ``version_count``, the distinct (key, sequence) pairs
    landed up to it; ``customer_count``, the distinct keys having such a pair;
    ``open_count``, the open versions, one per key. Pairs and keys are
    reduced to their first batch by partial aggregates; only the per-batch
    counts (one row per poll, a number that grows with time, not data) are
    summed in batch order.
    """
    valid = bronze.where(~_any_null(keys) & F.col(sequence_by).isNotNull())
    pair_first = valid.groupBy(*keys, sequence_by).agg(F.min(BATCH_COLUMN).alias("_b"))
    key_first = pair_first.groupBy(*keys).agg(F.min("_b").alias("_b"))
    new_pairs = pair_first.groupBy("_b").agg(F.count(F.lit(1)).alias("_pairs"))
    new_keys = key_first.groupBy("_b").agg(F.count(F.lit(1)).alias("_keys"))
    batches = bronze.select(F.col(BATCH_COLUMN).alias("_b")).distinct()
    per_batch = batches.join(new_pairs, "_b", "left").join(new_keys, "_b", "left")
    upto = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keys_so_far = F.sum(F.coalesce(F.col("_keys"), F.lit(0))).over(upto).cast("long")
    return per_batch.select(
        F.col("_b").cast("int").alias(BATCH_COLUMN),
        F.sum(F.coalesce(F.col("_pairs"), F.lit(0))).over(upto).cast("long").alias("version_count"),
        keys_so_far.alias("customer_count"),
        keys_so_far.alias("open_count"),
    )
