"""Telephone subscribers: profiling, category dictionaries, encoding and a
forest that predicts each subscriber's rating.

Input: ``subscribers`` with ``cust_id`` and 73 nullable text columns, the last
being the label ``rating`` (null when not yet rated).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbora.functions.hashing import split_label
from arbora.functions.text import is_number, number_or_null
from arbora.functions.vectors import dense_vector
from arbora.learn import inspect
from arbora.learn.forest import fit_forest_classifier, last_stage, training_rows
from arbora.learn.indexers import label_index_table
from arbora.learn.metrics import accuracy, confusion, split_report
from arbora.operators.encode import (
    CategoryDictionary,
    EncodeResult,
    decode,
    encode_to_csv,
    encoded_rows,
    fit_dictionary,
    persist_dictionary,
    read_dictionary,
)
from arbora.operators.features import with_split
from arbora.operators.impute import fill_means, fit_means
from arbora.operators.profile import (
    approx_cardinality,
    cardinality,
    column_means,
    distinct_values,
    profile,
)
from arbora.sources.tables import read_table
from arbora.plans import sqltext as sql
from arbora.workspace import new_run_dir

log = logging.getLogger(__name__)

KEY = "cust_id"
LABEL = "rating"
SEED = 123
TRAIN_FRACTION = 0.7
THRESHOLD = 100
DICTIONARY = "subscriber_dictionary"  # its name in the session catalog
# Columns filled with their means.
MEAN_FILLED = ("rev_mean", "mou_mean", "change_mou", "change_rev", "avg6mou", "avg6qty", "pre_hnd_price", "lor")
# The columns of the subscribers table, in table order.
SUBSCRIBER_COLUMNS = (
    "cust_id", "rev_mean", "mou_mean", "da_mean", "ovrmou_mean", "ovrrev_mean", "vceovr_mean", "datovr_mean",
    "roam_mean", "rev_range", "totmrc_range", "da_range", "ovrmou_range", "ovrrev_range", "vceovr_range",
    "datovr_range", "roam_range", "change_mou", "change_rev", "unan_vce_mean", "unan_dat_mean", "comp_vce_mean",
    "comp_dat_mean", "custcare_mean", "ccrndmou_mean", "cc_mou_mean", "inonemin_mean", "threeway_mean",
    "mou_cvce_mean", "mou_rvce_mean", "owylis_vce_mean", "mouowylisv_mean", "iwylis_vce_mean", "mouiwylisv_mean",
    "peak_vce_mean", "peak_dat_mean", "mou_peav_mean", "opk_vce_mean", "mou_opkv_mean", "drop_blk_mean",
    "complete_mean", "callfwdv_mean", "unan_vce_range", "unan_dat_range", "recv_vce_range", "callfwdv_range",
    "asl_flag", "totcalls", "totmou", "avgmou", "avgqty", "avg3mou", "avg3qty", "avg3rev", "avg6mou", "avg6qty",
    "hnd_price", "pre_hnd_price", "lor", "marital", "wrkwoman", "forgntvl", "proptype", "pcowner", "kid0_2",
    "kid3_5", "kid6_10", "kid11_15", "kid16_17", "car_buy", "open_date", "buy_phone", "minzu", "rating",
)
_TEXT_COLUMNS = SUBSCRIBER_COLUMNS[1:]
_ALL = sql.stacked("subscribers", SUBSCRIBER_COLUMNS)
_SPLIT = sql.split_label(SEED, TRAIN_FRACTION, "cust_id")

# Reference SQL for the jobs below (tables as views under their names).
SUBSCRIBER_COLUMN_MEANS_SQL = sql.means(sql.stacked("subscribers", _TEXT_COLUMNS))
SUBSCRIBER_DISTINCT_VALUES_SQL = (
    f"SELECT column_name, value, count(*) AS rows FROM {_ALL} WHERE value IS NOT NULL GROUP BY column_name, value"
)
SUBSCRIBER_CARDINALITY_SQL = f"""
SELECT column_name, CAST(n AS BIGINT) AS distinct_values, has_null, n <= {THRESHOLD} AS encodable
FROM (SELECT column_name, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n,
             bool_or(value IS NULL) AS has_null
      FROM {_ALL} GROUP BY column_name)
"""
SUBSCRIBER_PROFILE_SQL = f"""
SELECT s.column_name, CAST(p.position AS INTEGER) AS position,
       count(*) FILTER (WHERE value IS NULL) AS nulls, count(num) AS numbers,
       count(*) FILTER (WHERE value IS NOT NULL AND num IS NULL) AS others,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       avg(num) AS mean, CAST(min(length(value)) AS INTEGER) AS min_length,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM (SELECT column_name, value, {sql.number('value')} AS num FROM {_ALL}) s
JOIN {sql.positions(SUBSCRIBER_COLUMNS)} p ON s.column_name = p.column_name
GROUP BY s.column_name, p.position
"""
SUBSCRIBER_CATEGORY_DICTIONARY_SQL = "SELECT * FROM " + sql.dictionary(_ALL, THRESHOLD)
ENCODE_SUBSCRIBERS_SQL = f"""
SELECT p.column_name, CAST(p.position AS INTEGER) AS position, CAST(c.n AS BIGINT) AS distinct_values,
       c.n <= {THRESHOLD} AS encoded,
       CASE WHEN c.n <= {THRESHOLD} THEN CAST(c.k AS INTEGER) END AS codes
FROM {sql.positions(SUBSCRIBER_COLUMNS)} p
JOIN (SELECT column_name, count(DISTINCT value) AS k,
             count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n
      FROM {_ALL} GROUP BY column_name) c ON p.column_name = c.column_name
"""
_TRAIN_TEXT = sql.stacked(f"(SELECT * FROM subscribers WHERE {_SPLIT} = 'train')", _TEXT_COLUMNS)
_TEST_TEXT = sql.stacked(f"(SELECT * FROM subscribers WHERE {_SPLIT} = 'test')", _TEXT_COLUMNS, keep=["cust_id"])
ENCODE_WITH_TRAIN_DICTIONARY_SQL = f"""
SELECT t.cust_id, t.column_name, t.value, d.code
FROM {_TEST_TEXT} t
JOIN {sql.distinct_counts(_TRAIN_TEXT)} c ON t.column_name = c.column_name AND c.n <= {THRESHOLD}
LEFT JOIN {sql.dictionary(_TRAIN_TEXT, THRESHOLD)} d ON t.column_name = d.column_name AND t.value = d.value
"""
_KEYED = sql.stacked("subscribers", SUBSCRIBER_COLUMNS, keep=["cust_id"])
DECODE_SUBSCRIBER_CODES_SQL = f"""
SELECT t.cust_id, t.column_name, d.code, d.value
FROM {_KEYED} t
JOIN {sql.distinct_counts(_ALL)} c ON t.column_name = c.column_name AND c.n <= {THRESHOLD}
LEFT JOIN {sql.dictionary(_ALL, THRESHOLD)} d ON t.column_name = d.column_name AND t.value = d.value
"""
ENCODE_SUBSCRIBER_STREAM_SQL = f"""
SELECT t.cust_id, t.column_name, d.code
FROM {_KEYED} t
JOIN {sql.distinct_counts(_ALL)} c ON t.column_name = c.column_name AND c.n <= {THRESHOLD}
LEFT JOIN {sql.dictionary(_ALL, THRESHOLD)} d ON t.column_name = d.column_name AND t.value = d.value
"""
FILL_SUBSCRIBER_MEANS_SQL = (
    "WITH m AS (SELECT "
    + ", ".join(f"avg({sql.number(c)}) AS {c}" for c in MEAN_FILLED)
    + " FROM subscribers) SELECT s.cust_id, "
    + ", ".join(f"coalesce(s.{c}, CAST(m.{c} AS VARCHAR)) AS {c}" for c in MEAN_FILLED)
    + " FROM subscribers s CROSS JOIN m"
)
INDEX_RATING_LABELS_SQL = """
SELECT rating, rows, CAST(row_number() OVER (ORDER BY rows DESC, rating) - 1 AS DOUBLE) AS label_index
FROM (SELECT rating, count(*) AS rows FROM subscribers WHERE rating IS NOT NULL GROUP BY rating)
"""
SET_CONSTANT_COLUMN_SQL = "SELECT cust_id, 'x' AS f FROM subscribers"
SPLIT_SUBSCRIBERS_SQL = f"SELECT cust_id, {_SPLIT} AS split FROM subscribers"
BASELINE_RATING_PRECISION_SQL = f"""
WITH r AS (SELECT hnd_price, rating, {_SPLIT} AS split FROM subscribers WHERE rating IS NOT NULL),
     cnt AS (SELECT hnd_price, rating, count(*) AS n FROM r WHERE split = 'train' GROUP BY hnd_price, rating),
     best AS (SELECT hnd_price, rating FROM
              (SELECT *, row_number() OVER (PARTITION BY hnd_price ORDER BY n DESC, rating) AS rk FROM cnt)
              WHERE rk = 1),
     top AS (SELECT rating FROM r WHERE split = 'train' GROUP BY rating ORDER BY count(*) DESC, rating LIMIT 1)
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE t.rating = coalesce(b.rating, (SELECT rating FROM top))) AS BIGINT) AS correct,
       CASE WHEN count(*) > 0 THEN
            count(*) FILTER (WHERE t.rating = coalesce(b.rating, (SELECT rating FROM top))) / count(*) END
       AS precision
FROM r t LEFT JOIN best b ON t.hnd_price IS NOT DISTINCT FROM b.hnd_price
WHERE t.split = 'test'
"""


def subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "subscribers")


def subscriber_column_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the values that read as numbers, per text column."""
    return column_means(subscribers(spark, folder), exclude=[KEY])


def subscriber_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null exact texts of every column with their row counts."""
    return distinct_values(subscribers(spark, folder))


def subscriber_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values per column, null counted, and encodability at 100."""
    return cardinality(subscribers(spark, folder), threshold=THRESHOLD)


def approx_subscriber_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """One-pass HyperLogLog estimate of distinct non-null values per column."""
    return approx_cardinality(subscribers(spark, folder), rsd=0.01)


def subscriber_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, numbers, other texts, distinct values, mean and text lengths per column."""
    return profile(subscribers(spark, folder))


def fit_subscriber_dictionary(subs: DataFrame, *, exclude=(), screen: bool = True) -> CategoryDictionary:
    return fit_dictionary(subs, threshold=THRESHOLD, exclude=exclude, screen=screen)


def subscriber_category_dictionary(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Dictionary of every column with at most 100 values, persisted under ``path`` (by
    default a new folder) and returned as the catalog's ``subscriber_dictionary``,
    which it replaces."""
    dictionary = fit_subscriber_dictionary(subscribers(spark, folder))
    path = path or new_run_dir(spark, "subscriber_dictionary") + "/dictionary"
    persist_dictionary(dictionary.to_frame(spark), path, name=DICTIONARY)
    return spark.table(DICTIONARY)


def encode_job(spark: SparkSession, table: DataFrame, csv_path: str, dictionary_path: str) -> EncodeResult:
    """Encode every column with at most 100 values (exact counts for all columns)
    to a headered CSV folder plus dictionary; see ``encode_to_csv``."""
    result = encode_to_csv(spark, table, csv_path, dictionary_path, threshold=THRESHOLD, screen=False, dictionary_name=DICTIONARY)
    if result.status != "written":
        log.warning("encoded CSV target %s already exists; nothing written", csv_path)
    return result


def encode_subscribers(
    spark: SparkSession, folder: str, csv_path: str | None = None, dictionary_path: str | None = None
) -> DataFrame:
    """Encode the subscriber table to CSV plus dictionary; one summary row per
    column. Both go to a new folder unless paths are given; the log says where."""
    run = new_run_dir(spark, "encode_subscribers")
    csv_path, dictionary_path = csv_path or f"{run}/encoded_csv", dictionary_path or f"{run}/dictionary"
    result = encode_job(spark, subscribers(spark, folder), csv_path, dictionary_path)
    log.info("encoded subscribers: %s in %s, dictionary in %s", result.status, csv_path, dictionary_path)
    return result.summary


def encode_with_train_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary fitted on training subscribers, applied to test subscribers."""
    subs = with_split(subscribers(spark, folder), [KEY], seed=SEED, train_fraction=TRAIN_FRACTION)
    train = subs.where(F.col("split") == "train").drop("split")
    test = subs.where(F.col("split") == "test").drop("split")
    dictionary = fit_subscriber_dictionary(train, exclude=[KEY])
    return encoded_rows(test, dictionary, [KEY], with_value=True).select(KEY, "column_name", "value", "code")


def decode_subscriber_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Encode subscribers, persist the dictionary, then decode every code through
    the persisted copy."""
    subs = subscribers(spark, folder)
    dictionary = fit_subscriber_dictionary(subs)
    path = new_run_dir(spark, "decode_subscriber_codes") + "/dictionary"
    persist_dictionary(dictionary.to_frame(spark), path=path)
    codes = encoded_rows(subs, dictionary, [KEY])
    return decode(codes, read_dictionary(spark, path)).select(KEY, "column_name", "code", "value")


def fill_subscriber_means(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen columns with missing values replaced by the column mean, as text."""
    subs = subscribers(spark, folder)
    means = fit_means(subs, MEAN_FILLED)
    return fill_means(subs.select(KEY, *MEAN_FILLED), means)


def index_rating_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Rating classes numbered by frequency, ties by text."""
    return label_index_table(subscribers(spark, folder), LABEL)


def set_constant_column(spark: SparkSession, folder: str, name: str = "f", value: str = "x") -> DataFrame:
    """Every subscriber with column ``name`` set to ``value`` (replaced if present)."""
    return subscribers(spark, folder).withColumn(name, F.lit(value)).select(KEY, name)


def split_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Every subscriber's repeatable 70/30 part."""
    subs = subscribers(spark, folder).select(KEY)
    return with_split(subs, [KEY], seed=SEED, train_fraction=TRAIN_FRACTION)


def baseline_rating_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Precision of predicting the most frequent training rating of the
    subscriber's handset price (null price is its own group)."""
    rated = subscribers(spark, folder).where(F.col(LABEL).isNotNull())
    parts = with_split(rated.select(KEY, "hnd_price", LABEL), [KEY], seed=SEED, train_fraction=TRAIN_FRACTION)
    train = parts.where(F.col("split") == "train")
    test = parts.where(F.col("split") == "test")
    counts = train.groupBy("hnd_price", LABEL).agg(F.count(F.lit(1)).alias("n"))
    best = Window.partitionBy("hnd_price").orderBy(F.col("n").desc(), F.col(LABEL).asc())
    rule = counts.withColumn("r", F.row_number().over(best)).where("r = 1").select(
        F.col("hnd_price").alias("rule_price"), F.col(LABEL).alias("rule_rating")
    )
    top = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col(LABEL)).first()
    fallback = F.lit(top[LABEL] if top else None).cast("string")
    scored = test.join(rule, test["hnd_price"].eqNullSafe(rule["rule_price"]), "left").select(
        F.col(LABEL).alias("label"), F.coalesce("rule_rating", fallback).alias("prediction")
    )
    hits = scored.select((F.col("label") == F.col("prediction")).alias("hit"))
    out = hits.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("hit"), 1)).alias("correct"))
    return out.select("rows", "correct", F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")).alias("precision"))


# ---------------------------------------------------------------------------
# Rating forest


@dataclass
class RatingForest:
    model: PipelineModel
    dictionary: CategoryDictionary
    feature_columns: list[str]
    examples: DataFrame


def rating_features(rows: DataFrame, dictionary: CategoryDictionary, numeric: list[str]) -> list:
    """Feature expressions in column order: the code of an encoded column, the
    number of an all-numeric column, 0.0 for null."""
    out = []
    for c in rows.columns:
        if c in (KEY, LABEL):
            continue
        if c in dictionary.values:
            m = dictionary.code_map(c)
            code = F.lit(None) if m is None else F.try_element_at(m, F.col(c).cast("string"))
            out.append((c, F.coalesce(code.cast("double"), F.lit(0.0))))
        elif c in numeric:
            out.append((c, F.coalesce(number_or_null(c), F.lit(0.0))))
    return out


def numeric_columns(rows: DataFrame, columns: list[str]) -> list[str]:
    """Columns whose every present value is a number (one aggregate)."""
    if not columns:
        return []
    aggs = [
        F.count(F.when(F.col(c).isNotNull() & ~F.coalesce(is_number(c), F.lit(False)), 1)).alias(f"b{i}")
        for i, c in enumerate(columns)
    ]
    row = rows.agg(*aggs).first()
    return [c for i, c in enumerate(columns) if row[f"b{i}"] == 0]


def rating_examples(rated: DataFrame) -> tuple[DataFrame, CategoryDictionary, list[str]]:
    """Labelled examples of rated subscribers: rating text as label and a dense
    vector of codes and numbers. Also returns the dictionary and the numeric
    columns, so that other rows can be vectorised the same way."""
    dictionary = fit_dictionary(rated, threshold=THRESHOLD)
    others = [c for c in rated.columns if c not in (KEY, LABEL) and c not in dictionary.values]
    numeric = numeric_columns(rated, others)
    feats = rating_features(rated, dictionary, numeric)
    examples = rated.select(
        KEY, F.col(LABEL).alias("label"), dense_vector(*[e for _, e in feats]).alias("features")
    )
    return examples, dictionary, numeric


def train_rating_forest(spark: SparkSession, folder: str) -> RatingForest:
    """10-tree, depth-5, 100-bin Gini forest of rating on the training subscribers;
    slots with at most 100 values are categorical; indexers see all rated rows."""
    rated = subscribers(spark, folder).where(F.col(LABEL).isNotNull())
    examples, dictionary, numeric = rating_examples(rated)
    names = [c for c, _ in rating_features(rated, dictionary, numeric)]
    examples = training_rows(examples.withColumn("split", split_label(SEED, TRAIN_FRACTION, KEY)), KEY)
    train = examples.where(F.col("split") == "train")
    model = fit_forest_classifier(
        train, index_rows=examples, max_categories=100, num_trees=10, max_depth=5, max_bins=100, seed=SEED
    )
    return RatingForest(model, dictionary, names, examples)


def _scored(forest: RatingForest) -> DataFrame:
    return forest.model.transform(forest.examples)


def rate_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded rating predictions for the held-out rated subscribers. Persists the
    dictionary used and the model's node table; logs the test error."""
    forest = train_rating_forest(spark, folder)
    run = new_run_dir(spark, "rate_subscribers")
    persist_dictionary(forest.dictionary.to_frame(spark), path=f"{run}/dictionary")
    model_path = inspect.save_model(last_stage(forest.model), f"{run}/model")
    nodes = inspect.write_nodes(spark, model_path, f"{run}/nodes")
    log.info("rating forest node table written to %s", nodes)
    test = _scored(forest).where(F.col("split") == "test")
    err = accuracy(test, "prediction", "indexed_label").first()
    log.info("rating forest: test rows %s, test error %s", err["rows"], err["test_error"])
    return test.select(KEY, F.col("label").alias("rating"), F.col("predicted_label").alias("predicted_rating"))


def _forest_path(spark: SparkSession, folder: str, name: str) -> str:
    forest = train_rating_forest(spark, folder)
    return inspect.save_model(last_stage(forest.model), new_run_dir(spark, name) + "/model")


def rating_forest_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every node of every tree of the rating forest."""
    return inspect.model_nodes(spark, _forest_path(spark, folder, "rating_forest_nodes"))


def rating_tree_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and size of each tree of the rating forest."""
    return inspect.tree_summary(spark, _forest_path(spark, folder, "rating_tree_summary"))


def rating_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Per-tree feature importances of the rating forest."""
    path = _forest_path(spark, folder, "rating_feature_importance")
    return inspect.feature_importance(inspect.model_nodes(spark, path))


def rating_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out subscribers per (rating, predicted rating)."""
    test = _scored(train_rating_forest(spark, folder)).where(F.col("split") == "test")
    return confusion(test.select(F.col("label").alias("rating"), F.col("predicted_label").alias("predicted_rating")),
                     "rating", "predicted_rating")


def rating_train_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and error of the rating forest on its training and test rows."""
    scored = _scored(train_rating_forest(spark, folder))
    rep = split_report(scored, prediction="prediction", label="indexed_label", metric="accuracy")
    return rep.select("split", "rows", F.col("metric").alias("accuracy"), (1 - F.col("metric")).alias("error"))


def score_unrated_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Rating predictions for every unrated subscriber, from a forest trained on
    all rated subscribers; the scored rows are written as a table."""
    subs = subscribers(spark, folder)
    rated = subs.where(F.col(LABEL).isNotNull())
    examples, dictionary, numeric = rating_examples(rated)
    examples = training_rows(examples, KEY)
    model = fit_forest_classifier(
        examples, max_categories=100, handle_invalid="keep", num_trees=10, max_depth=5, max_bins=100, seed=SEED
    )
    unrated = subs.where(F.col(LABEL).isNull())
    feats = rating_features(unrated, dictionary, numeric)
    rows = unrated.select(KEY, dense_vector(*[e for _, e in feats]).alias("features"))
    scorer = PipelineModel(stages=model.stages[1:])
    scored = scorer.transform(rows).select(KEY, F.col("predicted_label").alias("predicted_rating"))
    path = new_run_dir(spark, "score_unrated_subscribers") + "/scores"
    scored.write.parquet(path)
    return spark.read.parquet(path)
