"""Operators on small rows built here, including odd ones (NULLs, NaN, repeats)."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.paths import decode_file_uri, room_from_path, sensor_from_path
from sensorflow.functions.predicates import occupancy_label
from sensorflow.operators import messages as msg
from sensorflow.operators import profile, splits
from sensorflow.operators.align import align_sensors
from sensorflow.operators.labels import with_label
from sensorflow.operators.ranking import exact_auc, prefix_sums, time_ranks, with_time_rank
from sensorflow.operators.readings import to_long_readings, validate_readings
from sensorflow.schemas import LONG_SCHEMA
from tests.conftest import assert_same_rows

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def ts(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def long_df(spark, rows):
    # Readings built by these tests are made up for the test.
    return spark.createDataFrame(rows, LONG_SCHEMA)


def five(room, t, values=(0.0, 400.0, 21.0, 100.0, 50.0)):
    names = ["pir", "co2", "temperature", "light", "humidity"]
    return [(ts(t), v, room, s) for s, v in zip(names, values)]


# -- path identity -------------------------------------------------------------------


def test_path_identity_keeps_names(spark):
    paths = [
        "/x/007/co2.csv",
        "/x/12B/Light.csv",
        "/x/r 1/a_csv_b.csv",
        "/x/Süd-Raum/pir.csv",
        "/x/room/data.csv.csv",
        "/x/room/noext",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = df.select(room_from_path("p"), sensor_from_path("p")).collect()
    assert [tuple(r) for r in got] == [
        ("007", "co2"),
        ("12B", "Light"),
        ("r 1", "a_csv_b"),
        ("Süd-Raum", "pir"),
        ("room", "data.csv"),
        ("room", "noext"),
    ]


def test_path_identity_of_partitioned_folders(spark):
    cases = {
        "/x/room=007/sensor=co2/part-0.csv": ("007", "co2"),
        "/x/room=a%2Fb+c/sensor=50%25/part-0.csv": ("a/b+c", "50%"),
        "/x/room=__HIVE_DEFAULT_PARTITION__/sensor=pir/part-0.csv": (None, "pir"),
        "/x/room=/sensor=/part-0.csv": ("", ""),
        "/x/room=1/sensor=co2/old/pir.csv": ("old", "pir"),
        "/x/hall=1/sensor=co2/pir.csv": ("sensor=co2", "pir"),
        "/x/room=1/sensor=co2.csv": ("room=1", "sensor=co2"),
        "pir.csv": (None, "pir"),
        "": (None, ""),
        None: (None, None),
    }
    df = spark.createDataFrame([(p,) for p in cases], "p string")
    assert {r["p"]: tuple(r)[1:] for r in df.select("p", room_from_path("p"), sensor_from_path("p")).collect()} == cases


def test_a_path_is_cut_once_for_both_names(spark):
    lines = spark.createDataFrame([("/x/007/co2.csv", 1, 2.0)], "file_path string, epoch long, reading double").repartition(2)
    plan = to_long_readings(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("substring_index(file_path") == 1


def test_file_uris_are_plain_paths(spark):
    cases = {
        "file:/a%20b/c+d.csv": "/a b/c+d.csv",
        "file:///a/b.csv": "/a/b.csv",
        "hdfs://host/a%25/b.csv": "hdfs://host/a%/b.csv",
        "/a/file:/b.csv": "/a/file:/b.csv",
        None: None,
    }
    df = spark.createDataFrame([(u,) for u in cases], "u string")
    assert {r["u"]: r["plain"] for r in df.select("u", decode_file_uri("u").alias("plain")).collect()} == cases


def test_long_readings_keep_every_line(spark):
    raw = spark.createDataFrame(
        [("/d/A/co2.csv", 1, 1.0), ("/d/A/co2.csv", 1, 1.0), ("/d/A/co2.csv", None, float("nan")),
         ("/d/A/co2.csv", 2, None)],
        "file_path string, epoch bigint, reading double",
    )
    rows = to_long_readings(raw).collect()
    assert len(rows) == 4
    assert rows[0]["time"] == dt.datetime(1970, 1, 1, 0, 0, 1)
    assert rows[2]["time"] is None and math.isnan(rows[2]["value"])
    assert rows[3]["value"] is None


def test_validation_first_failing_check(spark):
    df = long_df(spark, [(None, None, "A", "co2"), (ts(0), None, "A", "co2"), (ts(0), float("nan"), "A", "co2"),
                         (ts(0), -1.0, "A", "pir"), (ts(0), 600.0, "A", "temperature")])
    reasons = [r["reason"] for r in validate_readings(df).collect()]
    assert reasons == ["null_time", "null_value", "nan_value", None, None]


# -- alignment -----------------------------------------------------------------------


@pytest.mark.parametrize("strategy", ["group", "join"])
def test_alignment_semantics(spark, strategy):
    rows = []
    rows += five("A", 0)  # complete
    rows += five("B", 0)[:4]  # humidity absent
    rows += [(ts(1), 1.0, "B", "humidity")]  # one second late
    rows += five("C", 0, (None, float("nan"), 20.0, 1.0, 2.0))  # NULL and NaN values kept
    rows += five(None, 0)  # NULL room
    rows += [(None, 1.0, "E", s) for s in ("pir", "co2", "temperature", "light", "humidity")]  # NULL time
    rows += five("D", 5) + [(ts(5), 30.0, "D", "pir"), (ts(5), 500.0, "D", "co2")]  # repeats multiply
    rows += [(ts(0), 9.0, "A", "Light"), (ts(0), 3.0, "A", "battery")]  # other names ignored
    out = align_sensors(long_df(spark, rows), strategy=strategy)
    assert out.columns == ["pir_value", "co2_value", "temp_value", "light_value", "humidity_value", "time", "room"]
    got = out.collect()
    by_room = {}
    for r in got:
        by_room.setdefault(r["room"], []).append(r)
    assert sorted(by_room) == ["A", "C", "D"]
    assert len(by_room["D"]) == 4
    c = by_room["C"][0]
    assert c["pir_value"] is None and math.isnan(c["co2_value"])


def test_alignment_strategies_agree_on_unique_keys(spark):
    rnd = random.Random(7)
    rows = []
    for room in ("A", "B", "007"):
        for t in range(0, 200, 5):
            for s in ("pir", "co2", "temperature", "light", "humidity"):
                if rnd.random() < 0.9:
                    rows.append((ts(t), float(rnd.randint(0, 50)), room, s))
    df = long_df(spark, rows)
    group = align_sensors(df, strategy="group").collect()
    join = align_sensors(df, strategy="join").collect()
    agg = align_sensors(df, strategy="aggregate").collect()
    assert_same_rows(group, join, "group vs join")
    assert_same_rows(agg, join, "aggregate vs join")


def test_aggregate_alignment_rejects_repeated_keys(spark):
    rows = five("D", 5) + [(ts(5), 30.0, "D", "pir")]
    with pytest.raises(Exception, match="repeats"):
        align_sensors(long_df(spark, rows), strategy="aggregate").collect()


def test_group_alignment_plan(spark):
    rows = five("A", 0)
    plan = align_sensors(long_df(spark, rows))._jdf.queryExecution().executedPlan().toString()
    # Copies collapse in a map-side combine before the first exchange; the second
    # gathers each key's distinct values.
    assert plan.count("Exchange hashpartitioning") <= 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_alignment_key_flooded_with_copies(spark):
    from sensorflow.operators.align import PIECE

    copies = 2 * PIECE + 1
    flood = spark.range(copies).select(
        F.lit(ts(0)).alias("time"), F.lit(1.0).alias("value"), F.lit("A").alias("room"), F.lit("pir").alias("sensor")
    )
    rest = long_df(spark, five("A", 0)[1:] + [(ts(0), 401.0, "A", "co2")])
    out = align_sensors(flood.unionByName(rest))
    counts = {r["co2_value"]: r["n"] for r in out.groupBy("co2_value").agg(F.count("*").alias("n")).collect()}
    assert counts == {400.0: copies, 401.0: copies}


# -- labels --------------------------------------------------------------------------


def test_label_rule(spark):
    df = spark.createDataFrame([(28.0,), (0.5,), (0.0,), (-2.0,), (None,), (float("nan"),)], "pir double")
    assert [r[0] for r in df.select(occupancy_label("pir")).collect()] == [1, 1, 0, 0, None, None]


def test_with_label_drops_motion(spark):
    aligned = align_sensors(long_df(spark, five("A", 0, (3.0, 1.0, 2.0, 3.0, 4.0))))
    out = with_label(aligned)
    assert out.columns == ["co2_value", "temp_value", "light_value", "humidity_value", "time", "room", "label"]
    assert out.first()["label"] == 1


# -- profiles ------------------------------------------------------------------------


def test_null_audit_missing_rules(spark):
    df = spark.createDataFrame([("x", 1.0), ("", float("nan")), (" ", None), (None, 1.0)], "s string, d double")
    got = {r["column_name"]: r for r in profile.null_audit(df).collect()}
    assert got["s"]["n_missing"] == 2 and got["s"]["missing_fraction"] == 0.5
    assert got["d"]["n_missing"] == 1 and got["d"]["data_type"] == "double"


def test_null_audit_empty_input(spark):
    df = spark.createDataFrame([], "s string, d double")
    assert profile.null_audit(df).collect() == []
    full = profile.null_audit(df, only_missing=False).collect()
    assert all(r["missing_fraction"] is None for r in full)


def test_distinct_count_counts_null(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "x string")
    assert df.agg(profile.distinct_count("x")).first()[0] == 2


def test_summary_nan_rules(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (3.0,)], "v double")
    with_nan = profile.summarize(df, ["v"]).first()
    assert with_nan["n"] == 3 and math.isnan(with_nan["mean"]) and math.isnan(with_nan["max"])
    assert with_nan["min"] == 1.0 and with_nan["n_missing"] == 1
    skip = profile.summarize(df, ["v"], skip_nan=True).first()
    assert skip["n"] == 2 and skip["mean"] == 2.0 and skip["max"] == 3.0


def test_class_balance_shares_sum_to_one(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (None,)], "label int")
    rows = profile.class_balance(df).collect()
    assert math.isclose(sum(r["share"] for r in rows), 1.0)
    assert {r["label"]: r["n_rows"] for r in rows} == {1: 1, 0: 2, None: 1}


# -- ranks and AUC -------------------------------------------------------------------


def test_time_rank_matches_percent_rank(spark):
    from pyspark.sql import Window

    times = [1, 1, 2, 3, 3, None, 7, 7, 7, 9]
    df = spark.createDataFrame([(None if t is None else ts(t),) for t in times], "time timestamp")
    ours = with_time_rank(df, buckets=3).collect()
    ref = df.select("time", F.percent_rank().over(Window.orderBy(F.col("time").asc_nulls_first())).alias("rank"))
    assert_same_rows(ours, ref.collect(), "rank")


def test_time_rank_small_cases(spark):
    one = spark.createDataFrame([(ts(1),)], "time timestamp")
    assert time_ranks(one).first()["rank"] == 0.0
    df = spark.createDataFrame([(ts(t),) for t in (1, 1, 2, 3, 3)], "time timestamp")
    got = sorted((r["time"], r["rank"]) for r in time_ranks(df, buckets=2).collect())
    assert [r for _, r in got] == [0.0, 0.5, 0.75]


def test_prefix_sums_across_buckets(spark):
    keys = list(range(50))
    df = spark.createDataFrame([(k, 1) for k in keys], "k int, w int")
    got = {r["k"]: r["w_before"] for r in prefix_sums(df, "k", ["w"], buckets=7).collect()}
    assert got == {k: k for k in keys}


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_exact_auc_matches_brute_force(spark):
    rnd = random.Random(3)
    pairs = [(float(rnd.randint(0, 20)), rnd.randint(0, 1)) for _ in range(300)]
    odd = [(None, 1), (float("nan"), 0), (5.0, None)]
    df = spark.createDataFrame(pairs + odd, "score double, label int")
    row = exact_auc(df, "score", buckets=4).first()
    assert row["n_pos"] == sum(1 for _, y in pairs if y == 1)
    assert math.isclose(row["auc"], _brute_auc(pairs), rel_tol=1e-12)


def test_exact_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "score double, label int")
    assert exact_auc(df, "score").first()["auc"] is None


# -- splits --------------------------------------------------------------------------


def _labelled(spark, n=400):
    rnd = random.Random(11)
    rows = [(rnd.random(), 1.0, 2.0, 3.0, ts(rnd.randint(0, 50)), rnd.choice(["A", "B", "C"]), rnd.randint(0, 1))
            for _ in range(n)]
    rows += rows[:5]  # repeated rows
    schema = ("co2_value double, temp_value double, light_value double, humidity_value double, "
              "time timestamp, room string, label int")
    return spark.createDataFrame(rows, schema)


def test_random_split_matches_random_split_api(spark):
    df = _labelled(spark).repartition(3)
    ours = splits.random_split(df, (0.8, 0.2), 142)
    train, test = df.randomSplit([0.8, 0.2], seed=142)
    assert_same_rows(splits.side(ours, "train").collect(), train.collect(), "train")
    assert_same_rows(splits.side(ours, "test").collect(), test.collect(), "test")


def test_random_split_is_complete_and_repeatable(spark):
    df = _labelled(spark)
    a = splits.random_split(df).collect()
    b = splits.random_split(df).collect()
    assert len(a) == df.count()
    assert_same_rows(a, b, "rerun")
    share = sum(1 for r in a if r["split"] == "train") / len(a)
    assert abs(share - 0.8) <= 1.6 / math.sqrt(len(a))


def test_keyed_split_ignores_layout(spark):
    df = _labelled(spark)
    a = splits.keyed_split(df.repartition(1)).collect()
    b = splits.keyed_split(df.repartition(7)).collect()
    assert_same_rows(a, b, "layout")
    per_key = {}
    for r in a:
        per_key.setdefault((r["room"], r["time"]), set()).add(r["split"])
    assert all(len(s) == 1 for s in per_key.values())


def test_key_bucket_known_value(spark):
    # md5('142|AA|2025-01-01 00:00:00') starts with c9bff075 = 3384799349; mod 100 = 49.
    df = spark.createDataFrame([("AA", dt.datetime(2025, 1, 1))], "room string, time timestamp")
    assert splits.keyed_split(df).first()["split"] == "train"
    bucket = df.select(splits.key_bucket(142, [F.col("room"), F.date_format("time", "yyyy-MM-dd HH:mm:ss")]))
    assert bucket.first()[0] == 3384799349 % 100


def test_chronological_split_is_a_time_cut(spark):
    df = _labelled(spark)
    out = splits.chronological_split(df).collect()
    train_max = max(r["time"] for r in out if r["split"] == "train")
    test_min = min(r["time"] for r in out if r["split"] == "test")
    assert train_max < test_min
    n = len(out)
    earlier = sum(1 for r in out if r["time"] < test_min)
    assert earlier / (n - 1) > 0.8


# -- messages ------------------------------------------------------------------------


def _records(spark, values):
    # Message lines made up for the test.
    rows = [(None if v is None else v.encode("utf-8") if isinstance(v, str) else v, 0, i,
             dt.datetime(2025, 1, 1, 0, 0, i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, partition int, offset bigint, timestamp timestamp")


def test_parse_tolerates_dirty_lines(spark):
    lines = [
        " 610.0 , 23.1 ,40,55.5, 2024-01-01 09:00:00 ,R1 ",
        "610,23.1,40,55.5,2024-01-01T09:00:00,R1,1",
        "610,23.1,40",
        "co2_value,temp_value,light_value,humidity_value,time,room",
        "n/a,ERR,--,,2024-01-01 09:00:00,R1",
        "610,23.1,40,55.5,2024-01-01 09:00:00,R1 ",
        "",
        None,
        b"\xff\xfe,1,2,3,2024-01-01 09:00:00,R1",
    ]
    parsed = msg.parse_messages(_records(spark, lines)).collect()
    assert parsed[0]["co2_value"] == 610.0 and parsed[0]["room"] == "R1"
    assert parsed[0]["time"] == dt.datetime(2024, 1, 1, 9, 0, 0)
    assert parsed[1]["time"] == dt.datetime(2024, 1, 1, 9, 0, 0) and parsed[1]["room"] == "R1"
    assert parsed[2]["humidity_value"] is None and parsed[2]["room"] is None
    assert parsed[3]["co2_value"] is None
    assert parsed[4]["co2_value"] is None and parsed[4]["humidity_value"] is None
    assert parsed[5]["room"] == "R1 "
    assert parsed[8]["text"].startswith("�")
    reasons = [r["reason"] for r in msg.with_reason(msg.parse_messages(_records(spark, lines))).collect()]
    assert reasons == [None, None, "too_few_fields", "bad_number", "bad_number", None, "no_value", "no_value",
                       "bad_number"]


def test_publish_then_parse_round_trip(spark):
    schema = ("co2_value double, temp_value double, light_value double, humidity_value double, "
              "time timestamp, room string, label int")
    rows = [(612.5, 23.25, 0.0, 55.125, dt.datetime(2025, 5, 6, 7, 8, 9), "AA 1.14", 1),
            (1e-7, 1234567.891, None, float("nan"), dt.datetime(2025, 5, 6, 7, 8, 10), "Süd", 0)]
    df = spark.createDataFrame(rows, schema)
    published = msg.publish_rows(df, exclude=("label",))
    assert published.first()["value"] == "612.5,23.25,0.0,55.125,2025-05-06 07:08:09,AA 1.14"
    records = published.select(F.encode("value", "UTF-8").alias("value"), F.lit(0).alias("partition"),
                               F.lit(0).cast("long").alias("offset"))
    back = msg.parse_messages(records).collect()
    assert back[0]["co2_value"] == 612.5 and back[0]["room"] == "AA 1.14"
    assert back[1]["co2_value"] == 1e-7 and back[1]["light_value"] is None and math.isnan(back[1]["humidity_value"])
    with pytest.raises(ValueError):
        msg.publish_rows(df, exclude=("pir_value",))


def test_dedupe_keeps_first_arrival(spark):
    rows = [(b"a,1", 1, 5, dt.datetime(2025, 1, 1, 0, 0, 2)), (b"a,1", 0, 9, dt.datetime(2025, 1, 1, 0, 0, 1)),
            (b"a,1", 2, 1, dt.datetime(2025, 1, 1, 0, 0, 1)), (b"A,1", 0, 1, dt.datetime(2025, 1, 1)),
            (None, 0, 2, dt.datetime(2025, 1, 1)), (b"", 0, 3, dt.datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, "value binary, partition int, offset bigint, timestamp timestamp")
    got = {r["value"]: r for r in msg.dedupe(df).collect()}
    assert set(got) == {"a,1", "A,1"}
    assert (got["a,1"]["partition"], got["a,1"]["offset"], got["a,1"]["n_copies"]) == (0, 9, 3)


def test_route_values(spark):
    df = spark.createDataFrame([(1.0,), (0.0,)], "prediction double")
    assert [tuple(r) for r in msg.route(df).collect()] == [("office-activity", "1.0"), ("office-no-activity", "0.0")]


def test_delay_buckets(spark):
    df = spark.createDataFrame([(d,) for d in (-1.0, 0.0, 9.9, 10.0, 59.0, 3599.0, 86399.0, 86400.0)], "d double")
    got = [r[0] for r in df.select(msg.delay_bucket(F.col("d"))).collect()]
    assert got == ["early", "lt_10s", "lt_10s", "lt_1m", "lt_1m", "lt_1h", "lt_1d", "ge_1d"]


def test_parse_handles_binary_schema(spark):
    df = spark.createDataFrame([], T.StructType([T.StructField("value", T.BinaryType()),
                                                 T.StructField("partition", T.IntegerType()),
                                                 T.StructField("offset", T.LongType())]))
    assert msg.parse_messages(df).collect() == []


# -- occupancy sessions --------------------------------------------------------------


def test_sessions_cross_midnight_and_split_on_gaps(spark):
    from sensorflow.operators.sessions import occupancy_sessions

    schema = ("co2_value double, temp_value double, light_value double, humidity_value double, "
              "time timestamp, room string, label int")
    midnight = dt.datetime(2025, 3, 2)
    rows = [
        (500.0, 1.0, 1.0, 1.0, midnight - dt.timedelta(seconds=100), "A", 1),
        (700.0, 1.0, 1.0, 1.0, midnight + dt.timedelta(seconds=100), "A", 1),  # same session across days
        (None, 1.0, 1.0, 1.0, midnight + dt.timedelta(seconds=100), "A", 1),  # repeat at one instant
        (600.0, 1.0, 1.0, 1.0, midnight + dt.timedelta(seconds=1000), "A", 1),  # new session after a gap
        (900.0, 1.0, 1.0, 1.0, midnight + dt.timedelta(seconds=1100), "A", 0),  # empty rows do not count
        (400.0, 1.0, 1.0, 1.0, midnight, "B", 1),
        (400.0, 1.0, 1.0, 1.0, midnight, None, 1),
        (400.0, 1.0, 1.0, 1.0, None, "B", 1),
    ]
    got = sorted(tuple(r) for r in occupancy_sessions(spark.createDataFrame(rows, schema), 300).collect())
    assert got == [
        ("A", midnight - dt.timedelta(seconds=100), midnight + dt.timedelta(seconds=100), 3, 200, 600.0),
        ("A", midnight + dt.timedelta(seconds=1000), midnight + dt.timedelta(seconds=1000), 1, 0, 600.0),
        ("B", midnight, midnight, 1, 0, 400.0),
    ]


def test_sessions_chain_over_many_days(spark):
    from sensorflow.operators.sessions import occupancy_sessions

    schema = ("co2_value double, temp_value double, light_value double, humidity_value double, "
              "time timestamp, room string, label int")
    start = dt.datetime(2025, 3, 1, 23, 0)
    rows = [(1.0, 1.0, 1.0, 1.0, start + dt.timedelta(seconds=200 * i), "A", 1) for i in range(2000)]
    got = occupancy_sessions(spark.createDataFrame(rows, schema), 300).collect()
    assert len(got) == 1 and got[0]["n_rows"] == 2000 and got[0]["duration_s"] == 200 * 1999
