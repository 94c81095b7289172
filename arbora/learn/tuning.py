"""Choice of a forest's depth by cross-validation, then one test on rows held out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbora.learn.forest import forest_options
from arbora.learn.indexers import fit_label_indexer, fit_slot_indexer


def tune_forest_depth(
    train: DataFrame,
    test: DataFrame,
    fold: Column,
    depths: Sequence[int],
    *,
    folds: int,
    max_categories: int,
    label: str = "label",
    features: str = "features",
    **options,
) -> DataFrame:
    """One row per depth: ``max_depth``, ``rows`` (of ``train``), ``accuracy`` (the share of them that
    a forest trained on the other folds predicts), ``chosen`` (the most accurate, the
    smallest of equals) and, for the chosen one, ``test_accuracy`` over the ``test_rows`` of a forest
    trained on all of ``train``.

    ``fold`` numbers the training rows from 0 to ``folds - 1``. Labels and categories
    are indexed over both tables; test labels play no other part before the choice. Both tables are read many
    times, so pass saved ones."""
    both = train.select(label, features).unionByName(test.select(label, features))
    indexers = PipelineModel([fit_label_indexer(both, label), fit_slot_indexer(both, max_categories, features)])
    train, test = indexers.transform(train).withColumn("_fold", fold), indexers.transform(test)

    def right(fitted_on: DataFrame, rows: DataFrame, depth: int) -> int:
        """How many of ``rows`` a forest predicts right."""
        forest = RandomForestClassifier(
            labelCol="indexed_label", featuresCol="indexed_features", **forest_options(max_depth=depth, **options)
        )
        return forest.fit(fitted_on).transform(rows).where("prediction = indexed_label").count()

    sizes = {r["_fold"]: r["count"] for r in train.groupBy("_fold").count().collect()}
    rows, tested = sum(sizes.values()), test.count()
    hits = dict.fromkeys(sorted(set(depths)), 0)
    for depth in hits:
        for number in range(folds):
            if 0 < sizes.get(number, 0) < rows:
                own = F.col("_fold") == number
                hits[depth] += right(train.where(~own), train.where(own), depth)
    best = max(hits, key=lambda depth: (hits[depth], -depth))
    final = right(train, test, best) / tested if rows and tested else None
    report = [
        (depth, rows, n / rows if rows else None, depth == best, tested, final if depth == best else None)
        for depth, n in hits.items()
    ]
    return train.sparkSession.createDataFrame(
        report, "max_depth int, rows long, accuracy double, chosen boolean, test_rows long, test_accuracy double"
    )
