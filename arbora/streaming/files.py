"""File stream sources and the exactly-once parquet sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from arbora.workspace import is_file


def read_stream(
    spark: SparkSession, path: str, *, files_per_batch: int = 1, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the parquet files at ``path`` (a file or a folder), oldest first,
    ``files_per_batch`` files per micro-batch, or as many as ``bytes_per_batch``
    allows (one at least) if that is given. However old a file is, it is taken,
    and taken once: by default Spark forgets files a week older than the newest,
    passes over such as come late and takes known ones again when they are touched.
    The schema is taken from the
    files present now. A single file is streamed from its folder with a
    file-name filter, since stream sources watch folders."""
    schema = spark.read.parquet(path).schema
    reader = (
        spark.readStream.schema(schema)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
    )
    if bytes_per_batch is None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def append_stream(
    stream: DataFrame,
    output_path: str,
    checkpoint_path: str,
    *,
    until_caught_up: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Append the stream to a parquet table at ``output_path``.

    With ``until_caught_up`` the query processes everything available (in as
    many micro-batches as the source allows) and stops; otherwise it keeps
    running and the caller stops it. Restarting with the same checkpoint
    continues after the last committed batch.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    if until_caught_up:
        query = writer.trigger(availableNow=True).start(output_path)
        query.awaitTermination()
        return query
    return writer.start(output_path)
