"""Room observations published from sensor files that arrive in any order, with stops in between."""

from __future__ import annotations

import itertools
import os
import random

from sensorflow.session import use_utc
from sensorflow.streaming import jobs, observations


def test_shuffled_arrival_and_restarts_give_the_same_messages(spark, tmp_path):
    use_utc(spark)
    pick = random.Random(6)
    lines, expected = [], []
    for room, second in itertools.product(("R1", "007"), range(40)):
        values = []
        for sensor in ("co2", "temperature", "light", "humidity"):
            own = [float(pick.randrange(90))] * pick.choice([0, 1, 1, 1, 1, 2]) + [float(pick.randrange(90, 99))] * pick.choice([0] * 9 + [1])
            lines += [(room, sensor, f"{1_740_000_000 + second},{v}") for v in own]
            values.append(sorted(set(own)))
        expected += [(*v, second, room) for v in itertools.product(*values)]
    lines += [("R1", "pir", "1740000000,1.0"), ("R1", "co2", ",5.0"), ("R1", "co2", "1740000001,"), ("R1", "light", "1740000002,NaN")]
    results = []
    for order in range(2):
        pick.shuffle(lines)
        root, sink = tmp_path / f"files{order}", str(tmp_path / f"sink{order}")
        for delivery in range(3):  # the stream stops after each and starts again on its checkpoint
            for room, sensor, line in lines[delivery::3]:
                folder = root / str(delivery) / room
                os.makedirs(folder, exist_ok=True)
                with open(folder / f"{sensor}.csv", "a") as out:
                    out.write(line + "\n")
            readings = jobs.sensor_streams(spark, str(root), "*/*/{sensor}.csv")
            jobs.write_routes(jobs.live_observations(readings), str(tmp_path / f"check{order}"), sink=sink, state_partitions=2)
        rows = jobs.read_observations(spark, sink).selectExpr("* except (time, room)", "unix_seconds(time) - 1740000000", "room").collect()
        results.append(sorted(tuple(r) for r in rows))
    assert results[0] == results[1] == sorted(expected)


def test_readings_are_kept_in_files_and_a_repeated_delivery_adds_nothing(spark, tmp_path):
    use_utc(spark)
    path = str(tmp_path / "kept")
    at = lambda second: f"timestamp_seconds({1_740_000_000 + second})"
    rows = lambda *found: spark.sql(" union all ".join(f"select {at(s)} as time, double({v}) as value, {r} as room, '{n}' as sensor" for r, s, n, v in found))
    three = [("'R1'", 0, n, v) for n, v in (("co2", 1), ("temperature", 2), ("light", 3), ("light", 3))]
    first = rows(*three, ("'R1'", 0, "battery", 9), *[("null", 0, n, 5) for n in ("co2", "temperature", "light", "humidity")])
    second = rows(("'R1'", 0, "humidity", 4), ("'R1'", 0, "co2", 1))
    third = rows(("'R1'", 0, "co2", 7), ("'R1'", 0, "humidity", 4))
    values = lambda df: sorted(tuple(r)[:4] for r in df.collect())
    assert values(observations.new_observations(first, 0, path)) == []
    for _ in range(2):  # a failed delivery comes again
        assert values(observations.new_observations(second, 1, path)) == [(1.0, 2.0, 3.0, 4.0)]
    assert values(observations.new_observations(third, 2, path)) == [(7.0, 2.0, 3.0, 4.0)]


def test_no_state_store_is_used(spark, tmp_path):
    use_utc(spark)
    os.makedirs(tmp_path / "files" / "R1")
    for sensor in ("co2", "temperature", "light", "humidity"):
        (tmp_path / "files" / "R1" / f"{sensor}.csv").write_text("1740000000,5.0\n")
    readings = jobs.sensor_streams(spark, str(tmp_path / "files"))
    query = jobs.write_routes(jobs.live_observations(readings), str(tmp_path / "check"), sink=str(tmp_path / "sink"))
    assert query.lastProgress.stateOperators == []
    assert jobs.read_observations(spark, str(tmp_path / "sink")).count() == 1
