"""Slowly changing dimension folds over append-only change rows.

A change row carries key columns, a sequence column (the driving column, such
as a modification time) and a payload. The folds here turn any multiset of such
rows into silver tables:

- :func:`scd1` keeps the latest version per key (current state);
- :func:`dedup_versions` keeps one row per key and sequence value;
- :func:`scd2` keeps every version with a half-open validity interval
  ``[__START_AT, __END_AT)``, a null end marking the current one;
- :func:`apply_changes` folds a new change set into an existing silver table and
  gives the same table as a rebuild from all rows.

Every fold is a maximum over a total order (sequence first, then the remaining
columns greatest first, non-null above null), so the result does not depend on
row order, batch order, batch splits or replays. Rows whose key or sequence is
null are left out; :func:`exclusion_counts` reports them.

Plans: a type 1 fold is one hash exchange on the keys; Spark's partial
``WindowGroupLimit`` keeps only the best row per key and map partition before
the exchange, so replays and hot keys are reduced map-side. A type 2 fold is
one exchange and one sort: the same window order serves both the de-duplication
(first row of each sequence value) and the ``lead`` that closes each interval.
Keys with more change rows than a task's fair share are found first by a partial
aggregate; their histories are de-duplicated by (key, sequence) and closed by
:func:`next_in_key`, which cuts each hot key's sequence range into pieces
sorted by separate tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.functions.ordering import INTERVAL_COLUMNS, greatest_first, tie_break_columns

BATCH_COLUMN = "_batch_id"
START_AT, END_AT = INTERVAL_COLUMNS

# A key with more rows than one task's fair share, the number of rows over that of shuffle partitions, is split
# over several tasks. Fewer rows than this are never worth it.
FAIR_SHARE = 0
LEAST_HOT_ROWS = 1_000
# Hot key lists up to this many keys are broadcast; a list is at most
# (rows / hot key rows) long.
HOT_KEY_BROADCAST_LIMIT = 10_000


class SchemaDriftError(ValueError):
    """A change set is not compatible with the table it is folded into."""


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def valid_rows(df: DataFrame, keys: Sequence[str], sequence_by: str) -> Column:
    """Predicate of rows that can enter silver: no null key part or sequence."""
    cond = F.col(sequence_by).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def check_fold_input(df: DataFrame, keys: Sequence[str], sequence_by: str) -> None:
    """Fail early on inputs a fold cannot take."""
    names = set(df.columns)
    reserved = names & set(INTERVAL_COLUMNS)
    if reserved:
        raise SchemaDriftError(f"change rows carry reserved interval columns: {sorted(reserved)}")
    missing = [c for c in [*keys, sequence_by] if c not in names]
    if missing:
        raise SchemaDriftError(f"change rows lack key or sequence columns: {missing}")
    if not keys:
        raise ValueError("a fold needs at least one key column")


def prepare_changes(df: DataFrame, keys: str | Sequence[str], sequence_by: str) -> DataFrame:
    """Drop the landing batch number and the rows that cannot enter silver."""
    keys = _as_list(keys)
    if BATCH_COLUMN in df.columns:
        df = df.drop(BATCH_COLUMN)
    check_fold_input(df, keys, sequence_by)
    return df.where(valid_rows(df, keys, sequence_by))


def _ties(schema: StructType, keys: Sequence[str], sequence_by: str) -> list[Column]:
    return greatest_first(schema, tie_break_columns(schema, [*keys, sequence_by]))


def scd1(df: DataFrame, keys: str | Sequence[str], sequence_by: str) -> DataFrame:
    """Current state: per key, the row with the greatest sequence value.

    Equal sequence values go to the greater remaining columns in schema order,
    non-null above null. The winner is kept whole, nulls included.
    """
    keys = _as_list(keys)
    rows = prepare_changes(df, keys, sequence_by)
    order = [F.col(sequence_by).desc(), *_ties(rows.schema, keys, sequence_by)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_versions(df: DataFrame, keys: str | Sequence[str], sequence_by: str) -> DataFrame:
    """One row per distinct (keys, sequence): replays and repeats collapse.

    Rows that differ only in payload at the same sequence value keep the
    greatest payload, by the same tie rule as :func:`scd1`.
    """
    keys = _as_list(keys)
    rows = prepare_changes(df, keys, sequence_by)
    w = Window.partitionBy(*keys, sequence_by).orderBy(*(_ties(rows.schema, keys, sequence_by) or [F.col(sequence_by)]))
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _single_task_history(rows: DataFrame, keys: list[str], sequence_by: str) -> DataFrame:
    """Type 2 intervals with one exchange: each key's rows sorted in one task."""
    seq = F.col(sequence_by)
    ranked = Window.partitionBy(*keys).orderBy(seq.asc(), *_ties(rows.schema, keys, sequence_by))
    by_seq = Window.partitionBy(*keys).orderBy(seq.asc())
    prev = F.lag(seq).over(ranked)
    versions = rows.withColumn("_prev", prev).where(F.col("_prev").isNull() | (F.col("_prev") != seq))
    return (
        versions.drop("_prev")
        .withColumn(START_AT, seq)
        .withColumn(END_AT, F.lead(seq).over(by_seq))
    )


# Values sampled for each piece of a hot key.
SAMPLES_PER_PIECE = 64


def cut_points(rows: DataFrame, keys: list[str], order_by: str, piece_rows: int) -> DataFrame:
    """Per key, ascending values of ``order_by`` (``_cuts``) between which lie
    about ``piece_rows`` rows each.

    The values are a sample of the column itself, drawn by hash, so they work
    for every type that sorts and are the same each time they are computed.
    Rows with equal values stay together.
    """
    every = max(1, piece_rows // SAMPLES_PER_PIECE)
    step = min(piece_rows, SAMPLES_PER_PIECE)
    drawn = rows.where(F.pmod(F.xxhash64(order_by), F.lit(every)) == 0)
    values = F.sort_array(F.collect_set(order_by))
    return drawn.groupBy(*keys).agg(F.filter(values, lambda v, i: i % step == step - 1).alias("_cuts"))


def piece_of(value: Column) -> Column:
    """The piece that ``value`` lies in, by the row's ``_cuts`` (none: the first)."""
    return F.coalesce(F.size(F.filter(F.col("_cuts"), lambda c: c <= value)), F.lit(0))


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than a threshold.

    ``keys`` is a broadcast local list when ``small`` (at most
    ``HOT_KEY_BROADCAST_LIMIT`` keys), else a distributed aggregate.
    """

    keys: DataFrame
    most_rows: int
    small: bool


def hot_threshold(rows: DataFrame, hot_key_rows: int | None) -> int | None:
    """Rows above which a key is hot: ``hot_key_rows`` itself, or the fair share of :data:`FAIR_SHARE`."""
    if hot_key_rows != FAIR_SHARE:
        return hot_key_rows
    return max(LEAST_HOT_ROWS, rows.count() // int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def find_hot_keys(rows: DataFrame, keys: list[str], hot_key_rows: int) -> HotKeys | None:
    """Keys with more than ``hot_key_rows`` rows; ``None`` when there are none.

    The count is a partial aggregate. A list of at most
    ``HOT_KEY_BROADCAST_LIMIT`` keys is brought to the driver once and
    broadcast from there, so later joins do not recount; a longer list stays
    distributed.
    """
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > hot_key_rows)
    found = counted.limit(HOT_KEY_BROADCAST_LIMIT + 1).collect()
    if not found:
        return None
    if len(found) <= HOT_KEY_BROADCAST_LIMIT:
        schema = counted.select(*keys).schema
        listed = rows.sparkSession.createDataFrame([tuple(r[k] for k in keys) for r in found], schema)
        return HotKeys(F.broadcast(listed), max(r["_rows"] for r in found), True)
    return HotKeys(counted.select(*keys), counted.agg(F.max("_rows")).first()[0], False)


def next_in_key(
    rows: DataFrame,
    keys: list[str],
    order_by: str,
    hot_key_rows: int | None = FAIR_SHARE,
    output: str = "_next",
    known_hot: HotKeys | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """``rows`` with ``output``: the next row's ``order_by`` value within the
    same key (``lead``), null for the last.

    Keys with more than ``hot_key_rows`` rows are not sorted in one task:
    each hot key's range of ``order_by`` values is cut at sampled values
    into pieces, ``lead`` runs per (key, piece), and the last row of
    a piece takes the first value of the key's next non-empty piece from a
    small table with one row per key and piece. Other keys use one window.
    ``known_hot`` passes hot keys a caller has already found. With ``also``,
    ``output`` is a struct of the next row's ``order_by`` and these columns;
    ``order_by`` must then be unique within a key.
    """
    seq = F.col(order_by)
    value = F.struct(order_by, *also) if also else seq
    hot_key_rows = hot_threshold(rows, hot_key_rows)
    plain = Window.partitionBy(*keys).orderBy(seq.asc())
    if known_hot is not None:
        hot = known_hot
    elif hot_key_rows is None:
        hot = None
    else:
        hot = find_hot_keys(rows, keys, hot_key_rows)
    if hot is None:
        return rows.withColumn(output, F.lead(value).over(plain))
    cold = rows.join(hot.keys, on=keys, how="left_anti").withColumn(output, F.lead(value).over(plain))
    hot_rows = rows.join(hot.keys, on=keys, how="left_semi")
    cuts = cut_points(hot_rows, keys, order_by, hot_key_rows)
    pieces = hot_rows.join(cuts, on=keys, how="left").withColumn("_piece", piece_of(seq)).drop("_cuts")
    within = Window.partitionBy(*keys, "_piece").orderBy(seq.asc())
    pieces = pieces.withColumn("_within", F.lead(value).over(within))
    firsts = pieces.groupBy(*keys, "_piece").agg(F.min_by(value, seq).alias("_first"))
    following = firsts.select(
        *keys, "_piece", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_piece")).alias("_following")
    )
    split = (
        pieces.join(following, on=[*keys, "_piece"], how="left")
        .withColumn(output, F.coalesce(F.col("_within"), F.col("_following")))
        .drop("_piece", "_within", "_following")
    )
    columns = [*rows.columns, output]
    return cold.select(*columns).unionByName(split.select(*columns))


def scd2(
    df: DataFrame,
    keys: str | Sequence[str],
    sequence_by: str,
    hot_key_rows: int | None = FAIR_SHARE,
) -> DataFrame:
    """Full history: one version per distinct (keys, sequence) with its interval.

    ``__START_AT`` is the version's sequence value and ``__END_AT`` the next
    greater sequence value of the same key, null for the latest, so every key
    has exactly one open version and its intervals meet end to start. Both
    interval columns have the sequence column's type.

    Keys with more than ``hot_key_rows`` change rows (by default, one task's fair share; found by a partial
    aggregate before the fold) have their history split over several tasks;
    all other keys take the one-exchange plan. ``None`` skips the check.
    """
    keys = _as_list(keys)
    rows = prepare_changes(df, keys, sequence_by)
    hot_key_rows = hot_threshold(rows.select(*keys), hot_key_rows)
    columns = [*rows.columns, START_AT, END_AT]
    if hot_key_rows is None:
        return _single_task_history(rows, keys, sequence_by)
    hot = find_hot_keys(rows, keys, hot_key_rows)
    if hot is None:
        return _single_task_history(rows, keys, sequence_by)
    cold = _single_task_history(rows.join(hot.keys, on=keys, how="left_anti"), keys, sequence_by)
    versions = dedup_versions(rows.join(hot.keys, on=keys, how="left_semi"), keys, sequence_by)
    split = (
        next_in_key(versions, keys, sequence_by, hot_key_rows, output=END_AT, known_hot=hot)
        .withColumn(START_AT, F.col(sequence_by))
    )
    return cold.select(*columns).unionByName(split.select(*columns))


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions of a type 2 table: those whose validity has no end."""
    return history.where(F.col(END_AT).isNull())


def fold(df: DataFrame, keys: str | Sequence[str], sequence_by: str, scd_type: int) -> DataFrame:
    """Fold change rows by SCD type 1 or 2."""
    if scd_type == 1:
        return scd1(df, keys, sequence_by)
    if scd_type == 2:
        return scd2(df, keys, sequence_by)
    raise ValueError(f"scd_type must be 1 or 2, not {scd_type!r}")


def versions(df: DataFrame, keys: str | Sequence[str], sequence_by: str, scd_type: int) -> DataFrame:
    """The change rows that a fold by this SCD type needs of ``df``, also when it is folded together with others later."""
    return (scd1 if scd_type == 1 else dedup_versions)(df, keys, sequence_by)


def exclusion_aggregates(keys: str | Sequence[str], sequence_by: str) -> list[Column]:
    """Aggregate columns ``excluded_rows``, ``null_key_rows`` and
    ``null_sequence_rows`` (see :func:`exclusion_counts`)."""
    keys = _as_list(keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    null_seq = F.col(sequence_by).isNull()
    return [
        F.count(F.when(null_key | null_seq, 1)).alias("excluded_rows"),
        F.count(F.when(null_key, 1)).alias("null_key_rows"),
        F.count(F.when(null_seq, 1)).alias("null_sequence_rows"),
    ]


def exclusion_counts(df: DataFrame, keys: str | Sequence[str], sequence_by: str) -> DataFrame:
    """Rows kept out of silver: a null key part, a null sequence, or either.

    One row with ``excluded_rows``, ``null_key_rows`` and ``null_sequence_rows``;
    every row counts, repeats included.
    """
    return df.agg(*exclusion_aggregates(keys, sequence_by))


def align_schemas(target: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Let a change set add columns; fail on a changed column type.

    Columns only one side has are added to the other as nulls, in the target's
    column order followed by the new ones.
    """
    tgt = {f.name: f.dataType for f in target.schema.fields}
    chg = {f.name: f.dataType for f in changes.schema.fields}
    changed = [n for n in tgt.keys() & chg.keys() if tgt[n].simpleString() != chg[n].simpleString()]
    if changed:
        detail = ", ".join(f"{n}: {tgt[n].simpleString()} -> {chg[n].simpleString()}" for n in sorted(changed))
        raise SchemaDriftError(f"column types changed: {detail}")
    order = [*tgt.keys(), *[n for n in chg if n not in tgt]]
    for name in order:
        if name not in tgt:
            target = target.withColumn(name, F.lit(None).cast(chg[name]))
        if name not in chg:
            changes = changes.withColumn(name, F.lit(None).cast(tgt[name]))
    return target.select(*order), changes.select(*order)


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: str | Sequence[str],
    sequence_by: str,
    scd_type: int,
) -> DataFrame:
    """Fold a change set into an existing silver table.

    The result equals the fold of all rows the target was built from plus the
    change set, for any split, order or replay of change sets: type 1 ignores
    an older row and replaces the current one with a newer one whole; type 2
    inserts a late row into the history and shortens the interval before it.

    Only keys in the change set are folded again; other rows pass as they are.
    Spark picks the join that tells them apart by the change set's size: a
    small one is broadcast and untouched rows are not shuffled.
    Columns are the target's, then new ones, then the interval columns.
    """
    keys = _as_list(keys)
    changes = prepare_changes(changes, keys, sequence_by)
    versions = target.drop(*[c for c in INTERVAL_COLUMNS if c in target.columns])
    versions, changes = align_schemas(versions, changes)
    touched_keys = changes.select(*keys)
    untouched = target.join(touched_keys, on=keys, how="left_anti")
    touched = versions.join(touched_keys, on=keys, how="left_semi")
    refolded = fold(touched.unionByName(changes), keys, sequence_by, scd_type)
    return refolded.unionByName(untouched, allowMissingColumns=True)


def change_feed(target: DataFrame, changes: DataFrame, keys: str | Sequence[str], sequence_by: str) -> DataFrame:
    """What a change set inserts into a current-state table or changes in it.

    Returns the new rows with ``change``, ``insert`` or ``update``, and ``before``, the old row (null for an insert). Replayed rows,
    and late ones older than the stored row, give nothing. Only keys of the change set are read and compared.
    """
    keys = _as_list(keys)
    changes = prepare_changes(changes, keys, sequence_by)
    stored, changes = align_schemas(target.join(changes.select(*keys), on=keys, how="left_semi"), changes)
    comparable = lambda df: F.struct(*(F.to_json(c) if "map<" in t else F.col(c) for c, t in df.dtypes))
    old = stored.select(*keys, F.struct(*stored.columns).alias("before"), comparable(stored).alias("_old"))
    new = scd1(stored.unionByName(changes), keys, sequence_by)
    new = new.withColumn("_new", comparable(new)).join(old, on=keys, how="left")
    differing = new.where(F.col("_old").isNull() | (F.col("_new") != F.col("_old")))
    change = F.when(F.col("_old").isNull(), "insert").otherwise("update").alias("change")
    return differing.select(*stored.columns, change, "before")
