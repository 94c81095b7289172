"""What a training job reports, as tables that callers can read back."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from arbora.learn import inspect
from arbora.learn.forest import last_stage

log = logging.getLogger(__name__)


def write_report(spark: SparkSession, metrics: dict[str, float | None], target: str, model: PipelineModel | None = None) -> None:
    """Write the table ``metrics`` (metric, value) under the new folder ``target`` and, for a model
    of trees, its saved copy and the tables ``nodes``, ``trees`` (weight and size) and
    ``importances`` (of each feature in each tree). The metrics are logged too."""
    rows = [(name, None if value is None else float(value)) for name, value in metrics.items()]
    spark.createDataFrame(rows, "metric string, value double").coalesce(1).write.parquet(f"{target}/metrics")
    if model is not None:
        path = inspect.save_model(last_stage(model), f"{target}/model")
        inspect.write_nodes(spark, path, f"{target}/nodes")
        inspect.tree_summary(spark, path).write.parquet(f"{target}/trees")
        inspect.feature_importance(inspect.model_nodes(spark, path)).write.parquet(f"{target}/importances")
    log.info("%s; report written to %s", ", ".join(f"{name} {value}" for name, value in metrics.items()), target)
