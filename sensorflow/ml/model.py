"""The occupancy classifier: room encoding, feature assembly and gradient-boosted trees.

Every stage of a model is a stock Spark ML stage, so scoring runs in the JVM and the saved
``PipelineModel`` loads in any Spark application, batch or streaming.  The trees are grown by
:mod:`sensorflow.ml.boosting`, as Spark's own tree learner keeps a number for every row and
room, and rooms grow in number with the rows.

Room encoding.  Rooms are numbered by falling row count in the training rows (ties by
name), and k training rooms become a one-hot vector of k - 1 entries: the room
numbered k - 1 is all zeros, and so is any room never seen in training, which scores
instead of failing.  The indexer keeps unseen rooms in an extra index k, which is lowered
to k - 1, and the encoder drops that last category; a row costs the same for any k.  The trees
ask for an entry of this vector by its number, without laying it out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.ml import boosting
from sensorflow.schemas import LABEL, MEASUREMENTS

ROOM_INDEX = "room_index"
ROOM_VEC = "room_vec"
FEATURES = "features"
RAW_SCORE = "raw_score"
_ROOM_KNOWN = "__room_known"


def usable(df: DataFrame, numeric: Sequence[str] = MEASUREMENTS) -> Column:
    """True when every measurement is present and a number (the model's usable rows)."""
    ok = F.lit(True)
    for c in numeric:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return ok


def fit_room_indexer(train: DataFrame, room: str = "room", on_invalid: str = "keep") -> StringIndexerModel:
    """Number rooms by falling frequency in ``train`` (ties by name).

    With ``on_invalid="keep"`` an unseen room gets the extra index k and scores with
    an all-zero room vector; ``"error"`` makes an unseen room fail the job instead.
    """
    indexer = StringIndexer(
        inputCol=room, outputCol=ROOM_INDEX, handleInvalid=on_invalid, stringOrderType="frequencyDesc"
    )
    return indexer.fit(train)


def room_encoder(indexer: StringIndexerModel) -> list:
    """Stages turning ``room_index`` into the k - 1 wide ``room_vec`` (k = training rooms)."""
    k = len(indexer.labels)
    if k <= 1:
        return []
    known = SQLTransformer(statement=f"SELECT *, least({ROOM_INDEX}, {k - 1}D) AS {_ROOM_KNOWN} FROM __THIS__")
    return [known, OneHotEncoder(inputCols=[_ROOM_KNOWN], outputCols=[ROOM_VEC], dropLast=True, handleInvalid="error")]


def feature_stages(indexer: StringIndexerModel, numeric: Sequence[str] = MEASUREMENTS,
                   on_invalid: str = "skip") -> list:
    """Room encoding plus the assembler: measurements then ``room_vec``, k + 3 wide."""
    rooms = [indexer, *room_encoder(indexer)]
    inputs = list(numeric) + ([ROOM_VEC] if len(rooms) > 1 else [])
    return [*rooms, VectorAssembler(inputCols=inputs, outputCol=FEATURES, handleInvalid=on_invalid)]


def train(train_rows: DataFrame, numeric: Sequence[str] = MEASUREMENTS, room: str | None = "room",
          label: str = LABEL, depth: int = 5) -> PipelineModel:
    """Fit room encoding and classifier on the training rows only.

    The classifier is 20 trees of ``depth``, boosted with 32 bins, step 0.1 and logistic loss.
    Rows with a NULL label are not training rows; rows with a NULL or NaN measurement
    are skipped.  The result holds every stage, so it scores raw rows (or messages)
    directly.  With ``room=None`` the model does not see the room.
    """
    rows = train_rows.where(F.col(label).isNotNull())
    known = " AND ".join(f"`{c}` IS NOT NULL AND NOT isnan(`{c}`)" for c in numeric)
    stages = [SQLTransformer(statement=f"SELECT * FROM __THIS__ WHERE {known}")]
    asked = 0
    if room:
        indexer = fit_room_indexer(rows, room)
        stages.append(indexer)
        asked = max(len(indexer.labels) - 1, 0)
    encoded = PipelineModel(stages).transform(rows)
    score = boosting.fit(encoded, numeric, ROOM_INDEX if room else None, asked, label, depth)
    return PipelineModel([*stages, SQLTransformer(statement=f"SELECT *, {score} AS {RAW_SCORE} FROM __THIS__")])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Append ``raw_score``, ``probability`` of label 1 and the 0/1 ``prediction``.

    The label is never read.  ``prediction`` is 1.0 exactly when the probability is
    above 0.5.  Rows the model cannot use (a NULL or NaN measurement) are dropped;
    callers that must account for them filter with :func:`usable` first.
    """
    prob = 1 / (1 + F.exp(-2 * F.col(RAW_SCORE)))
    out = model.transform(rows).select(*rows.columns, RAW_SCORE, prob.alias("probability"))
    return out.withColumn("prediction", F.when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)))


def save(model: PipelineModel, path: str) -> None:
    """Persist every stage, overwriting ``path``."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
