"""Stream sources over tables and the standard way to run a query to completion."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.schemas import BRONZE_SCHEMA


def stream_glob(path: str) -> str:
    """A glob naming exactly ``path``, so a table stored as one file can be streamed.

    File stream sources need a directory or a glob; a glob alternation of the
    last path element matches that element and nothing else.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    return f"{parent}/{{{name}}}"


#: Files count as input however old they are; by default Spark skips those a week older than the newest.
ANY_AGE = "36500d"


def bronze_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, arrival: bool = False) -> DataFrame:
    """The bronze table (a folder of Parquet files, or one file) as a stream of appended files.

    With ``arrival`` each row also has its place in the table: file, then row.
    """
    reader = spark.readStream.schema(BRONZE_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(path)
    return rows.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("arrival")) if arrival else rows


def trip_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """What the stages of trips need of a table of trip events, as a stream of appended files."""
    reader = spark.readStream.schema("trip_id long, event_id string, event_type string, timestamp string")
    return reader.option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input, raising if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
