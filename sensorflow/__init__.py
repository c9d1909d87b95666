"""sensorflow: building-sensor alignment, occupancy modelling and message scoring on Spark.

The library turns raw per-room sensor files into one aligned table per (room, instant),
labels occupancy from the motion sensor, profiles and splits the result, trains a
gradient-boosted occupancy classifier with Spark ML, and scores a message stream,
routing every prediction to an activity or a no-activity topic.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves batch and Structured Streaming jobs.  The named
jobs in :mod:`sensorflow.plans` take ``(spark, tables_dir)`` and read Parquet tables
named ``sensor_readings``, ``input_messages``, ``room_info`` and ``sensor_kinds``.
"""

__version__ = "0.1.0"
