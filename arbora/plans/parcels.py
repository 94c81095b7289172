"""Sale facts joined to parcel attributes: cleaning, examples, baselines,
boosted trees and a regression forest for the valuation log error.

Inputs: ``parcel_sales`` (parcelid, logerror, transactiondate, loaded_at) and
``parcel_properties`` (parcelid and text attributes). One parcel may hold a
large share of the sales, so the join salts hot keys (see
``arbora.operators.join``).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.functions.hashing import split_label
from arbora.functions.text import number_or_null
from arbora.learn import inspect
from arbora.learn.forest import fit_boosted_regressor, fit_forest_regressor, training_rows
from arbora.learn.metrics import regression_summary, rmse
from arbora.learn.report import write_report
from arbora.operators.encode import encode_to_csv, fit_dictionary
from arbora.operators.features import coerce_numbers, dense_examples, first_rows, number_array, with_split
from arbora.operators.impute import fill_means, fit_means
from arbora.operators.join import join_coverage, left_join
from arbora.operators.profile import bin_edges, cardinality, column_means, profile
from arbora.operators.stump import best_split
from arbora.sources.tables import read_table
from arbora.plans import sqltext as sql
from arbora.workspace import new_run_dir

log = logging.getLogger(__name__)

KEY = "parcelid"
SEED = 123
TRAIN_FRACTION = 0.8
# Numeric attributes filled with the attribute table's means.
MEAN_FILLED = (
    "rooms", "baths", "beds", "area_sqft", "lot_sqft", "year_built", "tax_building", "tax_land", "tax_total",
)
# Numeric attributes whose bin edges are reported.
BINNED = (
    "rooms", "baths", "beds", "area_sqft", "lot_sqft", "year_built", "tax_building", "tax_land", "tax_total",
    "latitude", "longitude",
)
SALE_OUTPUT = ("parcelid", "logerror", "transactiondate", "loaded_at")
# The attribute columns of parcel_properties, in table order.
PROPERTY_ATTRIBUTES = (
    "rooms", "baths", "beds", "area_sqft", "lot_sqft", "year_built", "stories", "pool", "garage_cars",
    "heating", "aircon", "zone", "county", "land_use", "view_code", "units", "tax_building", "tax_land",
    "tax_total", "tax_year", "latitude", "longitude", "census_block", "legal_desc",
)

_SALES_JOINED = "parcel_sales s LEFT JOIN parcel_properties p ON s.parcelid = p.parcelid"
_SALE_SPLIT = sql.split_label(SEED, TRAIN_FRACTION, "parcelid", "transactiondate")

# Reference SQL for the jobs below (tables as views under their names).
SALES_WITH_PROPERTIES_SQL = (
    "SELECT s.parcelid, s.logerror, s.transactiondate, s.loaded_at, "
    + ", ".join(f"p.{c}" for c in PROPERTY_ATTRIBUTES)
    + f" FROM {_SALES_JOINED}"
)
SALES_JOIN_COVERAGE_SQL = """
WITH l AS (SELECT parcelid, count(*) AS ln FROM parcel_sales GROUP BY parcelid),
     r AS (SELECT parcelid, count(*) AS rn FROM parcel_properties GROUP BY parcelid)
SELECT CAST(coalesce(sum(ln), 0) AS BIGINT) AS sale_rows,
       CAST(coalesce(sum(CASE WHEN rn IS NOT NULL THEN ln END), 0) AS BIGINT) AS matched_rows,
       CAST(coalesce(sum(CASE WHEN rn IS NULL THEN ln END), 0) AS BIGINT) AS unmatched_rows,
       CAST(coalesce(sum(ln * coalesce(rn, 1)), 0) AS BIGINT) AS joined_rows,
       CAST(count(l.parcelid) AS BIGINT) AS parcels,
       CAST(coalesce(max(ln), 0) AS BIGINT) AS top_parcel_rows
FROM l LEFT JOIN r ON l.parcelid = r.parcelid
"""
FILL_MISSING_ZERO_SQL = (
    "SELECT s.parcelid, s.logerror, coalesce(s.transactiondate, '0') AS transactiondate, s.loaded_at, "
    + ", ".join(f"coalesce(p.{c}, '0') AS {c}" for c in PROPERTY_ATTRIBUTES)
    + f" FROM {_SALES_JOINED}"
)
COERCE_PROPERTY_NUMBERS_SQL = (
    "SELECT parcelid, "
    + ", ".join(f"{sql.lenient(c)} AS {c}" for c in PROPERTY_ATTRIBUTES)
    + " FROM parcel_properties"
)
FILL_JOINED_WITH_PROPERTY_MEANS_SQL = (
    "WITH m AS (SELECT "
    + ", ".join(f"avg({sql.number(c)}) AS {c}" for c in MEAN_FILLED)
    + " FROM parcel_properties) SELECT s.parcelid, s.transactiondate, s.loaded_at, "
    + ", ".join(f"coalesce(p.{c}, CAST(m.{c} AS VARCHAR)) AS {c}" for c in MEAN_FILLED)
    + f" FROM {_SALES_JOINED} CROSS JOIN m"
)
PROPERTY_COLUMN_MEANS_SQL = sql.means(sql.stacked("parcel_properties", PROPERTY_ATTRIBUTES))
PROPERTY_CATEGORY_DICTIONARY_SQL = "SELECT * FROM " + sql.dictionary(
    sql.stacked("parcel_properties", PROPERTY_ATTRIBUTES)
)
PROPERTY_CARDINALITY_SQL = f"""
SELECT column_name, CAST(n AS BIGINT) AS distinct_values, has_null, n <= 100 AS encodable
FROM (SELECT column_name, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n,
             bool_or(value IS NULL) AS has_null
      FROM {sql.stacked("parcel_properties", PROPERTY_ATTRIBUTES)} GROUP BY column_name)
"""
SPLIT_PARCEL_SALES_SQL = f"SELECT parcelid, logerror, transactiondate, loaded_at, {_SALE_SPLIT} AS split FROM parcel_sales"
FIRST_SALES_BY_KEY_SQL = (
    "SELECT parcelid, logerror, transactiondate, loaded_at FROM parcel_sales "
    "ORDER BY parcelid, transactiondate, loaded_at, logerror LIMIT 100"
)
LOGERROR_STUMP_SQL = f"""
WITH j AS (SELECT {sql.number('p.rooms')} AS x, s.logerror AS y FROM {_SALES_JOINED}),
     v AS (SELECT x, count(*) AS n, sum(y) AS sy, sum(y * y) AS sq FROM j WHERE x IS NOT NULL GROUP BY x),
     c AS (SELECT x, lead(x) OVER (ORDER BY x) AS nx,
                  sum(n) OVER w AS ln, sum(sy) OVER w AS ls, sum(sq) OVER w AS lq,
                  sum(n) OVER () AS tn, sum(sy) OVER () AS ts, sum(sq) OVER () AS tq
           FROM v WINDOW w AS (ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT (x + nx) / 2 AS threshold, CAST(ln AS BIGINT) AS left_rows, CAST(tn - ln AS BIGINT) AS right_rows,
       ls / ln AS left_mean, (ts - ls) / (tn - ln) AS right_mean
FROM c WHERE nx IS NOT NULL
ORDER BY (lq - ls * ls / ln) + ((tq - lq) - (ts - ls) * (ts - ls) / (tn - ln)), threshold
LIMIT 1
"""
BASELINE_MONTH_RMSE_SQL = f"""
WITH p AS (SELECT logerror, substr(transactiondate, 1, 7) AS month, {_SALE_SPLIT} AS split FROM parcel_sales),
     tr AS (SELECT month, avg(logerror) AS mm FROM p WHERE split = 'train' GROUP BY month),
     g AS (SELECT avg(logerror) AS gm FROM p WHERE split = 'train')
SELECT CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN count(*) > 0 THEN sqrt(avg(power(coalesce(tr.mm, g.gm) - p.logerror, 2))) END AS rmse
FROM p LEFT JOIN tr ON p.month = tr.month CROSS JOIN g
WHERE p.split = 'test'
"""


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "parcel_sales")


def properties(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "parcel_properties")


def attribute_columns(props: DataFrame) -> list[str]:
    return [c for c in props.columns if c != KEY]


def sales_with_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale row left-joined to every attribute row of its parcel."""
    return left_join(sales(spark, folder), properties(spark, folder), KEY)


def sales_join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Matched, unmatched and multiplied sale rows, from per-key counts."""
    return join_coverage(sales(spark, folder), properties(spark, folder), KEY)


def fill_missing_zero(spark: SparkSession, folder: str) -> DataFrame:
    """The joined sales with every missing text value replaced by '0'."""
    joined = sales_with_properties(spark, folder)
    text_cols = [f.name for f in joined.schema.fields if f.dataType.simpleString() == "string"]
    return joined.na.fill("0", subset=text_cols)


def coerce_property_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every attribute as a lenient number: null 0.0, a number its value, other text 1.0."""
    props = properties(spark, folder)
    return coerce_numbers(props, attribute_columns(props))


def attribute_numbers(props: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """The parcel key and the lenient numbers of ``attributes`` as one array. Reading text as
    numbers takes longer than joining, so it is done before the sales multiply the rows."""
    return props.select(KEY, number_array(attributes).alias("numbers"))


def sale_examples(joined: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Dense labelled examples of sales that are left-joined to ``attribute_numbers``."""
    missing = F.array_repeat(F.lit(0.0), len(attributes))
    return dense_examples(
        joined,
        "logerror",
        ["transactiondate"],
        numbers=F.coalesce("numbers", missing),
        keep=["parcelid", "transactiondate", "loaded_at"],
    )


def parcel_examples(spark: SparkSession, folder: str, drop_last: bool = False) -> DataFrame:
    """Dense labelled examples of the joined sales: logerror as label, lenient
    numbers of the sale date and the attributes (in table order) as features."""
    props = properties(spark, folder)
    attributes = attribute_columns(props)[: -1 if drop_last else None]
    return sale_examples(left_join(sales(spark, folder), attribute_numbers(props, attributes), KEY), attributes)


def fill_joined_with_property_means(spark: SparkSession, folder: str) -> DataFrame:
    """Joined sales whose missing numeric attributes take the mean over the whole
    attribute table (kept as text)."""
    props = properties(spark, folder)
    means = fit_means(props, MEAN_FILLED)
    joined = left_join(sales(spark, folder), props, KEY)
    return fill_means(joined.select(KEY, "transactiondate", "loaded_at", *MEAN_FILLED), means)


def property_column_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the values that read as numbers, per attribute column."""
    return column_means(properties(spark, folder), exclude=[KEY])


def property_category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Code-to-value dictionary of every attribute column with at most 100 values."""
    props = properties(spark, folder)
    return fit_dictionary(props, exclude=[KEY], threshold=100).to_frame(spark)


def numeric_bin_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 32-bin edges of the numeric attributes."""
    return bin_edges(properties(spark, folder), BINNED, bins=32)


def split_parcel_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale row with its repeatable 80/20 part, keyed by parcel and sale date."""
    return with_split(sales(spark, folder), [KEY, "transactiondate"], seed=SEED, train_fraction=TRAIN_FRACTION)


def first_sales_by_key(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first ``n`` sale rows ordered by parcel, date, load time and label."""
    return first_rows(sales(spark, folder), n, ["parcelid", "transactiondate", "loaded_at", "logerror"])


def logerror_stump(spark: SparkSession, folder: str) -> DataFrame:
    """Best single split of logerror on the parcel's room count over the joined rows."""
    joined = sales_with_properties(spark, folder)
    return best_split(joined, number_or_null("rooms"), "logerror")


def baseline_month_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE of predicting the training mean logerror of the sale's month."""
    parts = split_parcel_sales(spark, folder).withColumn("month", F.substring("transactiondate", 1, 7))
    train = parts.where(F.col("split") == "train")
    overall = train.agg(F.avg("logerror")).first()[0]
    by_month = train.groupBy("month").agg(F.avg("logerror").alias("month_mean"))
    # One row per calendar month, so the test rows need no shuffle.
    test = parts.where(F.col("split") == "test").join(F.broadcast(by_month), "month", "left")
    fallback = F.lit(overall).cast("double") if overall is not None else F.lit(None).cast("double")
    scored = test.select("logerror", F.coalesce("month_mean", fallback).alias("prediction"))
    return rmse(scored, "prediction", "logerror")


@dataclass
class BoostRun:
    model: GBTRegressionModel
    examples: DataFrame
    test: DataFrame
    scored: DataFrame


def split_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Parcel examples with their 80/20 part."""
    ex = parcel_examples(spark, folder)
    ex = ex.withColumn("split", split_label(SEED, TRAIN_FRACTION, KEY, "transactiondate"))
    return training_rows(ex, KEY, "transactiondate", "loaded_at")


def train_boosted(spark: SparkSession, folder: str, rounds: int = 50) -> BoostRun:
    """Fit 50 rounds of depth-5 boosted trees on the training sales."""
    ex = split_examples(spark, folder)
    train = ex.where(F.col("split") == "train")
    test = ex.where(F.col("split") == "test")
    model = fit_boosted_regressor(train, rounds=rounds, max_depth=5, step_size=0.1, seed=SEED)
    scored = model.transform(test)
    return BoostRun(model, ex, test, scored)


def boost_parcel_sales(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Boosted regression trees of logerror; predictions for the held-out sales.
    The test RMSE and the exact-match precision of prediction against label are
    written under ``report``, by default a new folder that the log names."""
    run = train_boosted(spark, folder)
    summary = regression_summary(run.scored).first()
    metrics = {"test_rows": summary["rows"], "test_rmse": summary["rmse"], "test_precision": summary["precision"]}
    write_report(spark, metrics, report or new_run_dir(spark, "boost_parcel_sales"))
    return run.scored.select(
        "parcelid", F.col("label").alias("logerror"), "transactiondate", "loaded_at", "prediction"
    )


def boost_tree_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and node count of each tree of the boosted parcel model."""
    run = train_boosted(spark, folder)
    path = inspect.save_model(run.model, new_run_dir(spark, "boost_tree_summary") + "/model")
    return inspect.tree_summary(spark, path).select("tree_id", "weight", "nodes")


def boosting_round_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE after each boosting round (one distributed pass over the test rows)."""
    run = train_boosted(spark, folder)
    losses = run.model.evaluateEachIteration(run.test, "squared")
    rows = [(i + 1, float(v) ** 0.5) for i, v in enumerate(losses)]
    return spark.createDataFrame(rows, "round int, rmse double")


def parcel_forest_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """20-tree regression forest of logerror; predictions for the held-out sales."""
    ex = split_examples(spark, folder)
    train = ex.where(F.col("split") == "train")
    test = ex.where(F.col("split") == "test")
    model = fit_forest_regressor(train, max_categories=None, num_trees=20, max_depth=5, max_bins=32, seed=SEED)
    scored = model.transform(test)
    return scored.select("parcelid", F.col("label").alias("logerror"), "transactiondate", "loaded_at", "prediction")


def property_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, numbers, other texts, distinct values, mean and text lengths of
    every attribute column, in one job: which attributes are usable numbers,
    codes to encode, or mostly missing."""
    return profile(properties(spark, folder))


def parcel_forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Per-tree feature importances of the 20-tree logerror forest, with the
    slot's column name: which attributes drive the valuation error."""
    ex = split_examples(spark, folder)
    model = fit_forest_regressor(
        ex.where(F.col("split") == "train"), max_categories=None, num_trees=20, max_depth=5, max_bins=32, seed=SEED
    )
    path = inspect.save_model(model.stages[-1], new_run_dir(spark, "parcel_forest_importance") + "/model")
    names = ["transactiondate", *attribute_columns(properties(spark, folder))]
    slot_names = spark.createDataFrame(list(enumerate(names)), "feature int, column_name string")
    imp = inspect.feature_importance(inspect.model_nodes(spark, path))
    return imp.join(F.broadcast(slot_names), "feature").select("tree_id", "feature", "column_name", "importance")


def property_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values of every attribute column (null counted as a value)
    and whether the column is encodable at 100: sizes the attribute dictionary
    before encoding."""
    props = properties(spark, folder)
    return cardinality(props, attribute_columns(props), threshold=100)


def encode_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every attribute column with at most 100 values to codes, write the
    encoded table as a headered CSV folder and persist the dictionary beside it;
    one summary row per column. The parcel key is never encoded."""
    run = new_run_dir(spark, "encode_properties")
    result = encode_to_csv(
        spark, properties(spark, folder), f"{run}/encoded_csv", f"{run}/dictionary",
        threshold=100, exclude=[KEY], screen=False,
    )
    log.info("encoded attribute table written to %s, dictionary to %s", result.csv_path, result.dictionary_path)
    return result.summary
