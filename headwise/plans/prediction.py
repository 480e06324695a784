"""Labels learned from articles that are labelled already, without any model call.

A multinomial logistic regression over the characters and character pairs of a title. Spark
trains it across the cluster and scores titles in the JVM. The features are hashed, so the
model's size depends neither on the number of titles nor on their alphabet.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
FOLDS = 4


def _pieces(titles: DataFrame, title: str) -> DataFrame:
    """Titles with their characters and pairs of neighbouring characters as ``_pieces``."""
    letters = F.filter(F.split(F.coalesce(F.col(title), F.lit("")), ""), lambda c: c != "")
    pairs = F.zip_with(letters, F.slice(letters, 2, F.greatest(F.size(letters), F.lit(1))), lambda a, b: F.concat(a, b))
    return titles.withColumn("_pieces", F.concat(letters, F.filter(pairs, lambda p: p.isNotNull())))


def learn_labels(labelled: DataFrame, title: str = "title", label: str = "coarse") -> PipelineModel | None:
    """A model of the labels that titles carry; rows without a label are left out, and None is returned without any row."""
    rows = _pieces(labelled.where(F.col(label).isNotNull()), title).select("_pieces", F.col(label).alias("_label"))
    if rows.isEmpty():
        return None
    index = StringIndexer(inputCol="_label", outputCol="_index", stringOrderType="alphabetAsc").fit(rows)
    stages = [
        HashingTF(inputCol="_pieces", outputCol="_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(
            featuresCol="_features", labelCol="_index", family="multinomial", regParam=0.01, elasticNetParam=0.5,
            maxIter=60, predictionCol="_predicted", probabilityCol="_probability", rawPredictionCol="_raw",
        ),
    ]
    model = Pipeline(stages=stages).fit(index.transform(rows))
    names = IndexToString(inputCol="_predicted", outputCol="_name", labels=index.labels)
    return PipelineModel([*model.stages, names])


def predict_labels(titles: DataFrame, model: PipelineModel, title: str = "title") -> DataFrame:
    """Add ``predicted``, a label that occurred in training, and its ``confidence`` from 0 to 1."""
    scored = model.transform(_pieces(titles, title))
    confidence = F.array_max(vector_to_array("_probability"))
    return scored.select(*titles.columns, F.col("_name").alias("predicted"), confidence.alias("confidence"))


def suspect_labels(labelled: DataFrame, title: str = "title", label: str = "coarse", doubt: float = 0.5) -> DataFrame:
    """Labelled rows whose label a model of the other titles finds wrong.

    Titles are dealt into folds, equal ones together, and each fold is judged by a model of
    the others, so no label speaks for itself. Returns the rows with ``suggested``, another
    label, and ``doubt``, the probability that the carried label is wrong, where that is at
    least ``doubt``. Fewer than two folds with labels leave nothing to judge by.
    """
    fold = F.pmod(F.xxhash64(F.lit("fold"), F.col(title)), F.lit(FOLDS))
    rows = labelled.where(F.col(label).isNotNull())
    found = None
    for k in range(FOLDS):
        model = learn_labels(rows.where(fold != k), title, label)
        if model is None:
            continue
        labels = model.stages[-1].getLabels()
        scored = model.transform(_pieces(rows.where(fold == k), title))
        probability = vector_to_array("_probability")
        place = F.array_position(F.array(*map(F.lit, labels)), F.col(label)).cast("int")
        # A label that the other folds don't know has no probability at all.
        own = F.when(place > 0, F.try_element_at(probability, place)).otherwise(0.0)
        part = scored.where(F.col("_name") != F.col(label)).select(
            *labelled.columns, F.col("_name").alias("suggested"), (1 - own).alias("doubt")
        )
        found = part if found is None else found.unionAll(part)
    if found is None:
        return labelled.limit(0).select("*", F.lit("").alias("suggested"), F.lit(0.0).alias("doubt"))
    return found.where(F.col("doubt") >= doubt)
