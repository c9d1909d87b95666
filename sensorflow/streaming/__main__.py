"""Run a stream job until stopped (or once over what has arrived, with ``--once``).

    python -m sensorflow.streaming score --model /models/occupancy \\
        --servers broker:9092 --topic office-input --checkpoint /ckpt/score
    python -m sensorflow.streaming route --source /landing/messages \\
        --sink /topics --checkpoint /ckpt/route --once
    python -m sensorflow.streaming ingest --source /landing/sensors \\
        --sink /tables/long --checkpoint /ckpt/ingest

Kafka is used when ``--servers`` is given (the connector must be on the classpath);
otherwise ``--source`` is a folder of Parquet topic records (or, for ``ingest``, the
raw ``<room>/<sensor>.csv`` files) and ``--sink`` a folder.
"""

from __future__ import annotations

import argparse
import sys

from sensorflow.schemas import INPUT_TOPIC


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sensorflow.streaming", description="Run a sensorflow stream job.")
    parser.add_argument("job", choices=["parse", "route", "score", "ingest"])
    parser.add_argument("--source", help="folder of record files (or raw sensor files for ingest)")
    parser.add_argument("--servers", help="Kafka bootstrap servers, for topic sources and sinks")
    parser.add_argument("--topic", default=INPUT_TOPIC, help="input topic when reading Kafka")
    parser.add_argument("--sink", help="output folder (not needed when routing to Kafka)")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    parser.add_argument("--model", help="saved occupancy model, for score")
    parser.add_argument("--threshold", type=float, default=700.0, help="CO2 rule for route")
    parser.add_argument("--interval", help="micro-batch interval such as '10 seconds'")
    parser.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from sensorflow.ml import model as occupancy
    from sensorflow.session import use_utc
    from sensorflow.streaming import jobs

    spark = SparkSession.builder.appName(f"sensorflow-stream-{args.job}").getOrCreate()
    use_utc(spark)
    run = dict(available_now=args.once, interval=args.interval)
    if args.job == "ingest":
        query = jobs.ingest_file_stream(spark, args.source, args.sink, args.checkpoint, **run)
    else:
        if args.servers:
            records = jobs.record_stream(spark, servers=args.servers, topic=args.topic)
        else:
            records = jobs.record_stream(spark, path=args.source)
        if args.job == "parse":
            query = jobs.parse_to_table(records, args.sink, args.checkpoint, **run)
        else:
            if args.job == "score":
                if not args.model:
                    parser.error("score needs --model")
                routes = jobs.model_routes(records, occupancy.load(args.model))
            else:
                routes = jobs.threshold_routes(records, args.threshold)
            query = jobs.write_routes(routes, args.checkpoint, sink=args.sink, servers=args.servers, **run)
    if not args.once:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
