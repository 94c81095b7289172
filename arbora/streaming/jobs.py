"""Streaming jobs over arriving table files.

Each job reads a table as a stream, applies the batch operators with state
fixed beforehand (a header line, a dictionary, a model, the hot join keys),
appends to a parquet table and, once caught up, returns that table. Output and
checkpoint are kept in ``run_dir`` (a new folder by default). After a stop, call
the job again with the same folder: it goes on after the last finished batch.
"""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.operators.encode import CategoryDictionary, encoded_rows
from arbora.operators.join import hot_keys, join_prepared, prepared_right
from arbora.plans.parcels import attribute_columns, attribute_numbers, sale_examples, train_boosted
from arbora.sources.delimited import header_line, parse_labeled_lines
from arbora.sources.libsvm import parse_svm_lines
from arbora.sources.tables import read_table
from arbora.streaming.files import append_stream, read_stream
from arbora.workspace import new_run_dir, save_whole, stored_bytes, stored_files, whole_copy

# The least that a micro-batch of sales takes, if so much has arrived.
SALES_BATCH_BYTES = 128 << 20
# About the most micro-batches that rating files which are there at the start take.
RATING_BATCHES = 20


def _table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def run_to_table(spark: SparkSession, stream: DataFrame, run_dir: str) -> DataFrame:
    """Append ``stream`` under ``run_dir`` until caught up; return the output table."""
    append_stream(stream, f"{run_dir}/output", f"{run_dir}/checkpoint")
    return spark.read.parquet(f"{run_dir}/output")


# Transformations of a stream (shared by the jobs below and by callers that
# bring their own sources and sinks).


def join_sales_stream(sales: DataFrame, properties: DataFrame, hot: list) -> DataFrame:
    """Left-join arriving sales to the attribute side made once by
    ``prepared_properties`` with the same ``hot`` keys (found beforehand from
    sale history), which are salted so no task takes all their rows. Each
    micro-batch shuffles only its own sales into the attribute side's layout.
    Late sales join like any other: no watermark drops them."""
    return join_prepared(sales, properties, "parcelid", hot)


def prepared_properties(spark: SparkSession, folder: str, hot: list) -> DataFrame:
    """The attribute table salted for ``hot`` keys, partitioned on the join keys
    and kept for the life of a stream."""
    return prepared_right(read_table(spark, folder, "parcel_properties"), "parcelid", hot)


def score_sales(joined: DataFrame, model, attributes: list[str]) -> DataFrame:
    """Score sales that are joined to the numbers of ``attributes``, as examples
    made like those of the batch jobs."""
    return model.transform(sale_examples(joined, attributes)).select(
        "parcelid", F.col("label").alias("logerror"), "transactiondate", "loaded_at", "prediction"
    )


def encode_subscriber_rows(subscribers: DataFrame, dictionary: CategoryDictionary) -> DataFrame:
    """``(cust_id, column_name, code)`` with a dictionary fixed beforehand."""
    return encoded_rows(subscribers, dictionary, ["cust_id"])


# Jobs over the table folder.


def arriving_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales as a stream to join to the attribute table. Each micro-batch reads
    all attributes, so it takes at least as many bytes of sales as they have: the
    work then grows with the tables, not with the number of files times the attributes."""
    attributes = stored_bytes(spark, _table_path(folder, "parcel_properties"))
    return read_stream(spark, _table_path(folder, "parcel_sales"), bytes_per_batch=max(attributes, SALES_BATCH_BYTES))


def sales_stream_join(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stream the sales, join each to the attribute table, append; return the table."""
    sales_batch = read_table(spark, folder, "parcel_sales")
    hot = hot_keys(sales_batch, "parcelid")
    props = prepared_properties(spark, folder, hot)
    stream = arriving_sales(spark, folder)
    out = run_to_table(spark, join_sales_stream(stream, props, hot), run_dir or new_run_dir(spark, "sales_stream_join"))
    props.unpersist()
    return out


def score_sales_stream(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Score arriving sales with the boosted parcel model trained beforehand. The
    model is saved in ``run_dir`` too, so a restarted job scores with the same one."""
    run_dir = run_dir or new_run_dir(spark, "score_sales_stream")
    saved = whole_copy(spark, f"{run_dir}/model") or save_whole(
        spark, train_boosted(spark, folder).model.write().save, f"{run_dir}/model"
    )
    model = GBTRegressionModel.load(saved)
    hot = hot_keys(read_table(spark, folder, "parcel_sales"), "parcelid")
    table = read_table(spark, folder, "parcel_properties")
    attributes = attribute_columns(table)
    props = prepared_right(attribute_numbers(table, attributes), "parcelid", hot)
    stream = arriving_sales(spark, folder)
    scored = score_sales(join_sales_stream(stream, props, hot), model, attributes)
    out = run_to_table(spark, scored, run_dir)
    props.unpersist()
    return out


def encode_subscriber_stream(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Encode arriving subscribers with the dictionary of the whole table. The
    dictionary is saved in ``run_dir`` too, so a restarted job keeps its codes
    when the table has grown; values that are new since then get no code."""
    from arbora.plans.subscribers import fit_subscriber_dictionary

    run_dir = run_dir or new_run_dir(spark, "encode_subscriber_stream")
    subscribers = read_table(spark, folder, "subscribers")
    saved = whole_copy(spark, f"{run_dir}/dictionary")
    if not saved:
        fitted = fit_subscriber_dictionary(subscribers).values
        rows = spark.createDataFrame(list(fitted.items()), "column_name string, values array<string>")
        saved = save_whole(spark, rows.write.parquet, f"{run_dir}/dictionary")
    values = {r["column_name"]: r["values"] for r in spark.read.parquet(saved).collect()}
    dictionary = CategoryDictionary({c: values[c] for c in subscribers.columns if c in values})
    stream = read_stream(spark, _table_path(folder, "subscribers"))
    return run_to_table(spark, encode_subscriber_rows(stream, dictionary), run_dir)


def parse_svm_stream(spark: SparkSession, folder: str, run_dir: str | None = None, width: int = 100) -> DataFrame:
    """Parse arriving LIBSVM lines into sparse examples of a fixed width."""
    stream = read_stream(spark, _table_path(folder, "svm_lines"))
    return run_to_table(spark, parse_svm_lines(stream, width=width), run_dir or new_run_dir(spark, "parse_svm_stream"))


def parse_rating_stream(
    spark: SparkSession, folder: str, run_dir: str | None = None, *, files_per_batch: int | None = None
) -> DataFrame:
    """Parse rating files as they land in the folder ``rating_lines.parquet``, in
    the order of their arrival. The header is the line with the smallest line_id
    when the job first starts. It is saved in ``run_dir``, so a restarted job
    parses files that came since then in the same way.

    A few files are taken one by one. Each micro-batch has a fixed cost, so of many
    files it takes several in a row, unless ``files_per_batch`` says how many."""
    run_dir = run_dir or new_run_dir(spark, "parse_rating_stream")
    saved = whole_copy(spark, f"{run_dir}/header")
    if not saved:
        header = header_line(read_table(spark, folder, "rating_lines"))
        saved = save_whole(spark, spark.createDataFrame([(header,)], "line string").write.parquet, f"{run_dir}/header")
    header = spark.read.parquet(saved).first()["line"]
    inbox = _table_path(folder, "rating_lines")
    files_per_batch = files_per_batch or max(1, -(-stored_files(spark, inbox) // RATING_BATCHES))
    stream = read_stream(spark, inbox, files_per_batch=files_per_batch)
    return run_to_table(spark, parse_labeled_lines(stream, header), run_dir)
