"""Randomised change sets (null keys and stamps, ties, replays) folded in
random splits agree with a plain-Python model of the fold rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changeflow.operators import scd

SCHEMA = "k bigint, d date, v string, w bigint"
DAY0 = dt.date(2024, 1, 1)

rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.integers(0, 6).map(lambda n: DAY0 + dt.timedelta(days=n))),
        st.one_of(st.none(), st.sampled_from(["a", "B", "b", "é", "é", ""])),
        st.one_of(st.none(), st.integers(-2, 2)),
    ),
    min_size=1,
    max_size=30,
)


def rank(row):
    """Greatest first on (v, w), non-null above null."""
    _, _, v, w = row
    return ((v is not None, v or ""), (w is not None, w or 0))


def model(rows, scd_type):
    valid = [r for r in rows if r[0] is not None and r[1] is not None]
    best = {}
    for r in valid:
        key = (r[0], r[1])
        if key not in best or rank(r) > rank(best[key]):
            best[key] = r
    if scd_type == 1:
        latest = {}
        for (k, d), r in best.items():
            if k not in latest or d > latest[k][1]:
                latest[k] = r
        return sorted(latest.values(), key=repr)
    out = []
    for (k, d), r in best.items():
        later = sorted(d2 for (k2, d2) in best if k2 == k and d2 > d)
        out.append((*r, d, later[0] if later else None))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, cut=st.integers(0, 30), scd_type=st.sampled_from([1, 2]))
def test_folds_match_model(spark, rows, cut, scd_type):
    df = spark.createDataFrame(rows, SCHEMA)
    whole = sorted((tuple(r) for r in scd.fold(df, ["k"], "d", scd_type).collect()), key=repr)
    assert whole == model(rows, scd_type)
    first, rest = rows[: cut % (len(rows) + 1)], rows[cut % (len(rows) + 1):]
    silver = scd.fold(spark.createDataFrame(first, SCHEMA), ["k"], "d", scd_type)
    silver = spark.createDataFrame(silver.collect(), silver.schema)
    # Apply the rest, then replay the first part again, out of order.
    for part in (rest, first):
        step = scd.apply_changes(silver, spark.createDataFrame(part, SCHEMA), ["k"], "d", scd_type)
        silver = spark.createDataFrame(step.collect(), step.schema)
    assert sorted((tuple(r) for r in silver.collect()), key=repr) == whole
