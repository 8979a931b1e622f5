"""Property tests of the column expressions against plain-Python arithmetic."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from devpulse.functions import days_between, hours_between, month_start, split_labels, week_start

# Random wall-clock times across several years, leap days and year ends included.
TIMES = st.datetimes(min_value=dt.datetime(2019, 1, 1), max_value=dt.datetime(2027, 12, 31))
PAIRS = st.lists(st.tuples(TIMES, TIMES), min_size=1, max_size=60)


def _floor_hour(t: dt.datetime) -> dt.datetime:
    return t.replace(minute=0, second=0, microsecond=0)


@settings(max_examples=15, deadline=None)
@given(PAIRS)
def test_time_expressions_match_python(spark, pairs):
    df = spark.createDataFrame(
        [(a.isoformat(sep=" "), b.isoformat(sep=" ")) for a, b in pairs], "a string, b string"
    ).selectExpr("CAST(a AS TIMESTAMP_NTZ) AS a", "CAST(b AS TIMESTAMP_NTZ) AS b")
    got = df.select(
        hours_between("a", "b"), days_between("a", "b"), week_start("a"), month_start("a")
    ).collect()
    for (a, b), (hours, days, week, month) in zip(pairs, got):
        assert hours == (_floor_hour(b) - _floor_hour(a)) // dt.timedelta(hours=1)
        assert days == (b.date() - a.date()).days
        monday = a.date() - dt.timedelta(days=a.weekday())
        assert week == dt.datetime.combine(monday, dt.time())
        assert month == dt.datetime(a.year, a.month, 1)


LABEL = st.text(alphabet=st.sampled_from(list("abB ,/-") + ["\U0001F41B"]), max_size=12)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), LABEL), min_size=1, max_size=40))
def test_label_split_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "labels string")
    got = [r[0] for r in df.select(split_labels("labels")).collect()]
    want = [[p for p in (t or "").split(",") if p != ""] for t in texts]
    assert got == want
