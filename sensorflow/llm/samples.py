"""Bounded samples of labelled documents that classifiers are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ids of a class that are ranked, for each that is taken.
SPARE = 4


def fold(doc_id: str, folds: int) -> Column:
    """The remainder of CRC-32 of an id's text: the same fold for a document wherever it occurs."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def held_out(doc_id: str, folds: int, which: int) -> Column:
    """Whether a document is kept from fitting; one without an id is."""
    return F.coalesce(fold(doc_id, folds) == which, F.lit(True))


def sample_by_class(labels: DataFrame, doc_id: str, label: str, most: int) -> DataFrame:
    """Up to ``most`` ids of each class, those with the least hashes: ``doc_id, label, weight``.

    ``weight`` is the number of rows of the class over those taken, so that classes keep
    their shares.  An id takes part once for each label it has.

    Of a large class only ids with a hash below a bound are ranked: about ``SPARE`` times as
    many as are taken, however large it is.  Hashes spread evenly, so that too few below the
    bound are far less likely than a failing machine.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label")).where("doc_id is not null and label is not null")
    sizes = known.groupBy("label").agg(F.count(F.lit(1)).alias("__all"))
    place = F.xxhash64("doc_id").cast("double") / 2.0**64 + 0.5  # 0 to 1, in order of the hashes
    few = known.join(F.broadcast(sizes), "label").where(place <= (SPARE * most + SPARE**2) / F.col("__all"))
    first = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    taken = few.select("label", "doc_id").withColumn("__n", F.row_number().over(first)).where(F.col("__n") <= most)
    weight = F.greatest(F.lit(1.0), F.col("__all") / F.lit(float(most)))
    return taken.distinct().join(F.broadcast(sizes), "label").select("doc_id", "label", weight.alias("weight")).dropDuplicates(["doc_id", "label"])


def with_text(docs: DataFrame, sample: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The sampled documents' whole texts; the sample is bounded, so it is broadcast."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return source.join(F.broadcast(sample), "doc_id")
