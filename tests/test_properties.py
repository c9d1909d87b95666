"""Property tests: operators against brute-force Python on random small inputs."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorflow.operators import messages as msg
from sensorflow.operators.align import align_sensors
from sensorflow.operators.ranking import exact_auc
from sensorflow.schemas import LABELLED_SCHEMA, LONG_SCHEMA

SENSORS = ["pir", "co2", "temperature", "light", "humidity", "Light"]
T0 = dt.datetime(2025, 6, 1)

# Random readings made up for the test: a few rooms and seconds, so keys repeat.
readings = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 3)),
        st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32), st.sampled_from([0.0, 1.0])),
        st.one_of(st.none(), st.sampled_from(["A", "b", "A "])),
        st.sampled_from(SENSORS),
    ),
    max_size=40,
)


def _key(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def brute_align(rows):
    by = {}
    for t, v, room, sensor in rows:
        if t is None or room is None:
            continue
        by.setdefault((room, t), {}).setdefault(sensor, []).append(v)
    out = Counter()
    order = ["pir", "co2", "temperature", "light", "humidity"]
    for (room, t), per in by.items():
        if all(s in per for s in order):
            for combo in itertools.product(*[per[s] for s in order]):
                out[tuple(_key(x) for x in combo) + (T0 + dt.timedelta(seconds=t), room)] += 1
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings)
def test_alignment_equals_brute_force_product(spark, rows):
    data = [(None if t is None else T0 + dt.timedelta(seconds=t), v, room, s) for t, v, room, s in rows]
    got = align_sensors(spark.createDataFrame(data, LONG_SCHEMA)).collect()
    assert Counter(tuple(_key(x) for x in r) for r in got) == brute_align(rows)


# Labelled rows made up for the test; rooms avoid commas, which a message cannot carry.
labelled_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)),
        st.floats(min_value=-1e6, max_value=1e6),
        st.one_of(st.none(), st.floats(min_value=0, max_value=1e5)),
        st.floats(allow_nan=False, allow_infinity=False),
        st.integers(0, 10**9).map(lambda s: dt.datetime(2000, 1, 1) + dt.timedelta(seconds=s)),
        st.text(alphabet=st.characters(blacklist_characters=",\n\r", blacklist_categories=("Cs",)), min_size=1,
                max_size=12).filter(lambda r: r.strip(" ") == r and r != ""),
        st.one_of(st.none(), st.integers(0, 1)),
    ),
    min_size=1,
    max_size=20,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=labelled_rows)
def test_publish_then_parse_returns_the_fields(spark, rows):
    df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    published = msg.publish_rows(df, exclude=("label",))
    records = published.select(F.encode("value", "UTF-8").alias("value"), F.lit(0).alias("partition"),
                               F.lit(0).cast("long").alias("offset"))
    back = msg.parse_messages(records).drop("partition", "offset", "text").collect()
    want = Counter(tuple(_key(x) for x in r[:6]) for r in rows)
    assert Counter(tuple(_key(x) for x in r) for r in back) == want


# Times and scores made up for the test, with ties and NULLs.
times = st.lists(st.one_of(st.none(), st.integers(0, 20)), min_size=1, max_size=60)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ts=times, buckets=st.integers(1, 6))
def test_time_rank_equals_brute_force(spark, ts, buckets):
    from sensorflow.operators.ranking import time_ranks

    rows = [(None if t is None else T0 + dt.timedelta(seconds=t),) for t in ts]
    got = {r["time"]: r["rank"] for r in time_ranks(spark.createDataFrame(rows, "time timestamp"), buckets=buckets).collect()}
    n = len(ts)
    key = lambda t: -1 if t is None else t
    for t in set(ts):
        earlier = sum(1 for u in ts if key(u) < key(t))
        want = 0.0 if n == 1 else earlier / (n - 1)
        assert math.isclose(got[None if t is None else T0 + dt.timedelta(seconds=t)], want, rel_tol=1e-12)


scored = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 8).map(float)), st.one_of(st.none(), st.integers(0, 1))),
                  max_size=60)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=scored, buckets=st.integers(1, 5))
def test_exact_auc_equals_brute_force(spark, pairs, buckets):
    from sensorflow.operators.ranking import exact_auc

    row = exact_auc(spark.createDataFrame(pairs, "score double, label int"), "score", buckets=buckets).first()
    usable = [(s, y) for s, y in pairs if s is not None and y is not None]
    pos = [s for s, y in usable if y == 1]
    neg = [s for s, y in usable if y == 0]
    assert (row["n_pos"], row["n_neg"]) == (len(pos), len(neg))
    if not pos or not neg:
        assert row["auc"] is None
    else:
        wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
        assert math.isclose(row["auc"], wins / (len(pos) * len(neg)), rel_tol=1e-12)


def test_auc_of_many_distinct_scores_equals_a_sort(spark):
    n = 1_000_000
    rows = spark.range(0, n, 1, 7).select(
        (F.pmod(F.xxhash64("id"), F.lit(2**50)) / 2.0**50).alias("score"), (F.xxhash64("id", F.lit(1)) % 2 == 0).cast("int").alias("label")
    )
    data = rows.toPandas().sort_values("score")
    rank = data["score"].rank().to_numpy()
    pos, neg = int((data["label"] == 1).sum()), int((data["label"] == 0).sum())
    truth = (rank[(data["label"] == 1).to_numpy()].sum() - pos * (pos + 1) / 2) / pos / neg
    for buckets in (None, 16):
        got = exact_auc(rows, "score", buckets=buckets).first()
        assert (got["n_pos"], got["n_neg"]) == (pos, neg)
        assert abs(got["auc"] - truth) < 1e-9
