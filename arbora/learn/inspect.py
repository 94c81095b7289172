"""Model structure as tables: every node of every tree, per-tree summaries and
per-tree feature importances.

A fitted ensemble is written with MLlib's own persistence into a fresh folder
of the shared workspace; its ``data`` part holds one row per node (tree id and
node record) and ``treesMetadata`` the tree weights. Both are read back as
DataFrames, so the summaries below are ordinary Spark queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NODE_COLUMNS = (
    "tree_id int, node_id int, left_child int, right_child int, feature int, threshold double, "
    "categories array<double>, prediction double, impurity double, gain double, rows bigint"
)


def save_model(model, path: str) -> str:
    """Persist a fitted tree ensemble to ``path`` (which must not exist)."""
    model.write().save(path)
    return path


def model_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """One row per node: tree_id, node_id, left_child / right_child (-1 for a
    leaf), feature (null for a leaf), threshold (continuous split) or categories
    sent left (categorical split), prediction, impurity, gain (null for a leaf)
    and rows (training rows reaching the node in that tree's sample)."""
    data = spark.read.parquet(f"{model_path}/data")
    n = F.col("nodeData")
    is_split = n["leftChild"] >= 0
    categorical = is_split & (n["split"]["numCategories"] >= 0)
    continuous = is_split & (n["split"]["numCategories"] < 0)
    return data.select(
        F.col("treeID").cast("int").alias("tree_id"),
        n["id"].cast("int").alias("node_id"),
        n["leftChild"].cast("int").alias("left_child"),
        n["rightChild"].cast("int").alias("right_child"),
        F.when(is_split, n["split"]["featureIndex"]).cast("int").alias("feature"),
        F.when(continuous, F.get(n["split"]["leftCategoriesOrThreshold"], 0)).cast("double").alias("threshold"),
        F.when(categorical, n["split"]["leftCategoriesOrThreshold"]).cast("array<double>").alias("categories"),
        n["prediction"].cast("double").alias("prediction"),
        n["impurity"].cast("double").alias("impurity"),
        F.when(is_split, n["gain"]).cast("double").alias("gain"),
        n["rawCount"].cast("bigint").alias("rows"),
    )


def tree_weights(spark: SparkSession, model_path: str) -> DataFrame:
    """``(tree_id, weight)`` from the saved ensemble, whose tree table holds
    (tree id, tree parameters as JSON, weight) in that order."""
    meta = spark.read.parquet(f"{model_path}/treesMetadata")
    tree_id, _, weight = meta.columns[:3]
    return meta.select(F.col(tree_id).cast("int").alias("tree_id"), F.col(weight).cast("double").alias("weight"))


def tree_summary(spark: SparkSession, model_path: str) -> DataFrame:
    """``(tree_id, weight, nodes, total_nodes)``: each tree's weight and size,
    and the ensemble's total size on every row."""
    sizes = model_nodes(spark, model_path).groupBy("tree_id").agg(F.count(F.lit(1)).alias("nodes"))
    joined = tree_weights(spark, model_path).join(sizes, "tree_id", "left")
    # One row per tree: a window over the whole (small) ensemble gives the total.
    nodes = F.coalesce("nodes", F.lit(0)).cast("bigint")
    return joined.select(
        "tree_id", "weight", nodes.alias("nodes"),
        F.sum(nodes).over(Window.partitionBy()).cast("bigint").alias("total_nodes"),
    )


def feature_importance(nodes: DataFrame) -> DataFrame:
    """``(tree_id, feature, importance)``: each feature's share of its tree's
    impurity reduction, the sum of ``gain x rows`` over the tree's splits on it
    divided by the same sum over all the tree's splits. Every tree is reported;
    a tree without splits gives no rows."""
    splits = nodes.where(F.col("feature").isNotNull()).select(
        "tree_id", "feature", (F.col("gain") * F.col("rows")).alias("w")
    )
    per_feature = splits.groupBy("tree_id", "feature").agg(F.sum("w").alias("w"))
    per_tree = splits.groupBy("tree_id").agg(F.sum("w").alias("tw"))
    return per_feature.join(per_tree, "tree_id").where(F.col("tw") > 0).select(
        "tree_id", "feature", (F.col("w") / F.col("tw")).alias("importance")
    )


def write_nodes(spark: SparkSession, model_path: str, path: str) -> str:
    """Write the node table of a saved ensemble as parquet at ``path`` (new)."""
    model_nodes(spark, model_path).write.mode("errorifexists").parquet(path)
    return path
