"""Random forests (Breiman 2001) and gradient-boosted trees (Friedman 2001)
as MLlib models, with indexing and decoding as pipeline stages.

Every learner takes an explicit seed, and examples come from deterministic
parquet scans, so refitting on the same data gives the same trees.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbora.learn.boosting import boost
from arbora.learn.indexers import fit_label_indexer, fit_slot_indexer
from arbora.workspace import shared_dir

# Rows of one partition of training examples, and the fewest partitions used.
ROWS_PER_PARTITION = 200_000
LEAST_PARTITIONS = 8


def training_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Lay out examples for a fit and keep them for its many passes.

    The rows are hash-partitioned on their row keys and sorted inside each
    partition by those and a hash of the whole row. Bootstrap samples and split
    candidates are drawn per partition in row order, so the layout decides what
    a seed gives: it depends on the rows alone, not on the cluster's cores, the
    order in which rows arrive, or ties among the keys.

    The number of partitions follows from a count of the rows, before they are
    shuffled. The result is a checkpoint in the session's shared folder: it
    takes no executor memory that would have to be released, and survives the
    loss of executors.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    partitions = max(LEAST_PARTITIONS, -(-df.count() // ROWS_PER_PARTITION))
    ties = F.hash(*[F.col(c).cast("string") if c == "features" else F.col(c) for c in df.columns])
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys, ties).checkpoint()


def forest_options(
    *,
    num_trees: int = 10,
    max_depth: int = 5,
    max_bins: int = 32,
    min_instances: int = 1,
    min_info_gain: float = 0.0,
    feature_subset: str = "auto",
    checkpoint_interval: int = 10,
    cache_node_ids: bool = False,
    bootstrap: bool = True,
    seed: int = 123,
) -> dict:
    return {
        "bootstrap": bootstrap,
        "numTrees": num_trees,
        "maxDepth": max_depth,
        "maxBins": max_bins,
        "minInstancesPerNode": min_instances,
        "minInfoGain": min_info_gain,
        "featureSubsetStrategy": feature_subset,
        "checkpointInterval": checkpoint_interval,
        "cacheNodeIds": cache_node_ids,
        "seed": seed,
    }


def fit_forest_classifier(
    train: DataFrame,
    *,
    index_rows: DataFrame | None = None,
    max_categories: int = 4,
    handle_invalid: str = "error",
    label: str = "label",
    features: str = "features",
    **options,
) -> PipelineModel:
    """Fit label indexer, slot indexer, Gini forest and label decoder as one model.

    The indexers are fitted on ``index_rows`` (all examples by default, i.e.
    ``train``); the forest on ``train``. The model adds ``indexed_label``,
    ``indexed_features``, ``rawPrediction``, ``probability``, ``prediction``
    (label index) and ``predicted_label`` (label text).
    """
    rows = train if index_rows is None else index_rows
    labels = fit_label_indexer(rows, label, handle_invalid=handle_invalid)
    slots = fit_slot_indexer(rows, max_categories, features, handle_invalid=handle_invalid)
    forest = RandomForestClassifier(
        labelCol="indexed_label", featuresCol="indexed_features", impurity="gini", **forest_options(**options)
    )
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels.labels)
    return Pipeline(stages=[labels, slots, forest, decoder]).fit(train)


def fit_forest_regressor(
    train: DataFrame,
    *,
    index_rows: DataFrame | None = None,
    max_categories: int | None = 4,
    handle_invalid: str = "error",
    label: str = "label",
    features: str = "features",
    num_trees: int = 20,
    **options,
) -> PipelineModel:
    """Fit an optional slot indexer and a variance-impurity forest; the
    prediction is the mean of the trees. ``max_categories=None`` keeps every
    slot continuous."""
    stages = []
    feature_col = features
    if max_categories is not None:
        rows = train if index_rows is None else index_rows
        stages.append(fit_slot_indexer(rows, max_categories, features, handle_invalid=handle_invalid))
        feature_col = "indexed_features"
    stages.append(
        RandomForestRegressor(
            labelCol=label,
            featuresCol=feature_col,
            impurity="variance",
            **forest_options(num_trees=num_trees, **options),
        )
    )
    return Pipeline(stages=stages).fit(train)


def fit_boosted_regressor(
    train: DataFrame,
    *,
    rounds: int = 50,
    max_depth: int = 5,
    step_size: float = 0.1,
    max_bins: int = 32,
    seed: int = 123,
    label: str = "label",
    features: str = "features",
) -> GBTRegressionModel:
    """Gradient-boosted regression trees with squared loss; the first tree has
    weight 1.0 and later trees ``step_size``. All slots are continuous."""
    learner = GBTRegressor(
        labelCol=label,
        featuresCol=features,
        maxIter=rounds,
        maxDepth=max_depth,
        stepSize=step_size,
        maxBins=max_bins,
        lossType="squared",
        seed=seed,
    )
    return boost(train, learner)


def last_stage(model: PipelineModel):
    """The learner of a fitted pipeline (the last stage that holds trees)."""
    for stage in reversed(model.stages):
        if hasattr(stage, "trees"):
            return stage
    raise ValueError("the pipeline has no tree ensemble")
