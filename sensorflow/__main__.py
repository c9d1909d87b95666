"""Run one named job over a folder of tables.

    python -m sensorflow occupancy_class_means /data/tables --show 20
    spark-submit -m sensorflow align_sensor_readings /data/tables --out /data/out/aligned

Jobs are the functions of ``(spark, tables_dir)`` in :mod:`sensorflow.plans` and
:mod:`sensorflow.streaming.plans`; ``--list`` prints their names.  ``--out`` writes
the result as Parquet (overwriting); otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

_MODULES = (
    "sensorflow.plans.ingest",
    "sensorflow.plans.alignment",
    "sensorflow.plans.profiling",
    "sensorflow.plans.quality",
    "sensorflow.plans.registry",
    "sensorflow.plans.splits",
    "sensorflow.plans.model",
    "sensorflow.plans.messages",
    "sensorflow.streaming.plans",
)


def jobs() -> dict:
    """Public functions of the plan modules that take (spark, tables_dir) and return a
    DataFrame (helpers needing more arguments or returning other values are left out)."""
    found = {}
    for name in _MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_tables = [p.name for p in params[:2]] == ["spark", "tables_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_tables and rest_optional and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame"):
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sensorflow", description="Run one sensorflow job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder with sensor_readings.parquet, input_messages.parquet, ...")
    parser.add_argument("--out", help="write the result here as Parquet, overwriting")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"sensorflow-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
