"""Operators that prepare text and embedding tables for language-model training.

Each module holds one operator with its own general interface and, at its end, the job
that applies it to a whole table of ``tables_dir``.  Texts are handled as UTF-8 bytes in
bounded slices of Arrow batches (see :mod:`sensorflow.llm.text`); Spark partitions,
shuffles and joins everything that grows with the corpus.
"""
