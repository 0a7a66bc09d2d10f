"""Loading landing objects into the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from ridelake.schemas import BRONZE_NAMES, BRONZE_SCHEMA
from ridelake.sources.landing import bronze_conform, folder_hour
from ridelake.sources.topic import event_payloads

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_COST = "spark.sql.files.openCostInBytes"


def bronze_rows(conformed: DataFrame) -> DataFrame:
    """Conformed rows without the trace columns, in bronze column order."""
    return conformed.select(*BRONZE_NAMES)


def bronze_append(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Append rows to the bronze table, creating it on first use; report the count.

    ``table`` is a folder path (anything containing ``/``) or a catalog table
    name, written with ``saveAsTable``.  No dedup: loading the same objects
    twice doubles the table.  Empty input does nothing, not even the create.
    The count comes from an Observation of the write itself, so the input is
    not scanned a second time.
    """
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in BRONZE_SCHEMA.fields])
    if not rows.select(F.lit(1)).head(1):
        return spark.createDataFrame([(0,)], "appended bigint")
    obs = Observation("bronze_append")
    writer = rows.observe(obs, F.count(F.lit(1)).alias("n")).write.format("parquet").mode("append")
    if "/" in table:
        writer.save(table)
    else:
        writer.saveAsTable(table)
    return spark.createDataFrame([(int(obs.get["n"]),)], "appended bigint")


def read_bronze(spark: SparkSession, table_path: str, arrival_hour: bool = False) -> DataFrame:
    schema = StructType([*BRONZE_SCHEMA.fields, StructField("arrival_hour", TimestampType())]) if arrival_hour else BRONZE_SCHEMA
    return spark.read.schema(schema).parquet(table_path)


def bronze_incremental(spark: SparkSession, root: str, table_path: str, checkpoint: str,
                       prefix: str = "landing", suffix: str = ".json",
                       max_files_per_trigger: int | None = None, arrival_hour: bool = False):
    """Load landing objects not loaded before into bronze; each object exactly once.

    A file-source stream over the landing prefix records every object it has
    read in its checkpoint, and the Parquet sink commits each batch once, so
    any number of runs and restarts load each object once and a run without
    new objects adds nothing.  Runs as ``availableNow``: it drains what is
    there and stops, in micro-batches of at most ``max_files_per_trigger``
    objects when given (bounding each batch after a long outage).  Objects are
    read line by line, so a large one is split among tasks.

    With ``arrival_hour`` each row also gets the UTC hour of its object's
    folder.  Returns the finished query.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = (reader
             .option("pathGlobFilter", f"*{suffix}")
             .option("recursiveFileLookup", "true")
             .option("maxFileAge", "36500d")
             .load(f"{root.rstrip('/')}/{prefix}"))
    keep = ("arrival_hour",) if arrival_hour else ()
    lines = files.select(F.col("value").alias("message"), folder_hour(F.col("_metadata.file_path")).alias("arrival_hour"))
    rows = bronze_conform(event_payloads(lines, keep), keep=keep).select(*BRONZE_NAMES, *keep)
    # Spark looks up each new object once more, by default with a task for each of up to 10,000.
    # It also takes opening an object for as slow as reading 4 MB, and would give each task about 30 and write a file for them.
    settings = {_LISTING_TASKS: 4 * spark.sparkContext.defaultParallelism, _OPEN_COST: 256 * 1024}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        q = (rows.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start(table_path))
        q.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return q
