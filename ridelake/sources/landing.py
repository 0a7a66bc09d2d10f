"""The landing zone: NDJSON objects under date=YYYY-MM-DD/hour=HH folders.

Objects are small (a few lines each), so each is read whole and split into
numbered lines, which keeps the (object, line number) identity of every line.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from itertools import batched, groupby

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import jsonwire as J
from ridelake.plans import storage
from ridelake.schemas import BRONZE_DOUBLE_COLUMNS, BRONZE_NAMES

LINES_SCHEMA = "object_key string, line_no int, line string"
#: Lines of an object that is meant to be read in bulk.
LINES_PER_OBJECT = 1_000_000
_KEY_PARTS = r"date=([0-9]{4}-[0-9]{2}-[0-9]{2})/hour=([0-9]{1,2})/"


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path, as Spark reports file paths."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString()


def fewer_tasks(files: DataFrame) -> DataFrame:
    """The same rows of small files, read by fewer tasks, each with some hundred files.

    Spark plans a task for about 30 small files.  Starting a task, and each file
    that it writes, takes longer than reading those.
    """
    tasks = files.rdd.getNumPartitions()
    return files.coalesce(max(tasks // 16, 4 * files.sparkSession.sparkContext.defaultParallelism))


def small_objects(spark: SparkSession, path: str | list[str], suffix: str = "") -> DataFrame:
    """``path, value``: each object below a path with its whole text.

    Read as binary files: for each file the text reader copies all of Hadoop's
    settings, which takes longer than reading a few lines.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", f"*{suffix}").load(path))
    return fewer_tasks(files.select(F.col("_metadata.file_path").alias("path"), F.col("content").cast("string").alias("value")))


def split_lines(value: Column) -> Column:
    """Lines of a text; a final newline does not add an empty one."""
    return F.split(F.when(value.endswith("\n"), F.substring(value, F.lit(1), F.length(value) - 1)).otherwise(value), "\n", -1)


def split_objects(files: DataFrame, root: str) -> DataFrame:
    """(path, content) of whole objects to one row per line: object_key, line_no, line.

    object_key is the path relative to ``root``; lines are split on newline
    only (a trailing carriage return stays on its line), and a final newline
    does not add an empty line.
    """
    key = F.expr(f"substring(path, {len(root.rstrip('/')) + 2})")
    return (files.select(key.alias("object_key"), F.posexplode(split_lines(F.col("value"))).alias("pos", "line"))
            .select("object_key", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def read_objects(spark: SparkSession, root: str, prefix: str | list[str] = "landing", suffix: str = ".json") -> DataFrame:
    """Every object under ``root/prefix`` (or several prefixes) whose name ends in ``suffix``, as numbered lines.

    The listing is recursive and unpaged; ``pathGlobFilter`` keeps the suffix
    exactly (``.json.tmp`` and ``.txt`` objects are not read).
    """
    files = small_objects(spark, [f"{root.rstrip('/')}/{p}" for p in ([prefix] if isinstance(prefix, str) else prefix)], suffix)
    return split_objects(files, qualified(spark, root))


def accept_lines(lines: DataFrame) -> DataFrame:
    """Lines that are exactly one JSON object: object_key, line_no, payload (stripped line)."""
    rows = J.object_rows(lines, J.strip_ws(F.col("line")), ("_",), ("object_key", "line_no"))
    return rows.select("object_key", "line_no", F.col("_t").alias("payload"))


def scan_landing(spark: SparkSession, root: str, prefix: str = "landing", suffix: str = ".json") -> DataFrame:
    """List the prefix, keep objects ending in ``suffix``, and keep lines that are one JSON object."""
    return accept_lines(read_objects(spark, root, prefix, suffix))


def _conformed_columns(obj: Column, payload: Column) -> list[Column]:
    cols = []
    for name in BRONZE_NAMES:
        v = obj[name]
        cols.append((J.as_double(v) if name in BRONZE_DOUBLE_COLUMNS else J.as_written(v, payload, name)).alias(name))
    return cols


def bronze_conform(accepted: DataFrame, payload_col: str = "payload",
                   keep: tuple[str, ...] = ("object_key", "line_no")) -> DataFrame:
    """Fit accepted event objects of any shape to the 19 typed bronze columns.

    Strings are taken as is (numbers and booleans as their JSON text); doubles
    take JSON numbers or strings that are entirely a decimal number; absent
    keys and JSON nulls are NULL; unknown keys are dropped.  The columns named
    in ``keep`` (by default the trace key) come first.
    """
    obj = J.parse_object(F.col(payload_col), BRONZE_NAMES)
    return (accepted.select(*keep, obj.alias("_o"), F.col(payload_col).alias("_p"))
            .select(*keep, *_conformed_columns(F.col("_o"), F.col("_p"))))


def _json_value_ok(stripped: Column) -> Column:
    """True when the text is exactly one JSON value of any type."""
    wrapped = F.from_json(F.concat(F.lit("["), stripped, F.lit("]")), "array<variant>", J.JSON_OPTIONS)
    closed = F.from_json(F.concat(F.lit('{"k":'), stripped, F.lit("}")), "struct<k:variant>", J.JSON_OPTIONS)
    return ((F.coalesce(F.size(wrapped), F.lit(0)) == 1)
            & (~stripped.contains("]") | closed["k"].isNotNull()))


def landing_malformed_quarantine(lines: DataFrame) -> DataFrame:
    """Every line of a .json object that the bronze load skips, with the reason.

    reason is ``blank`` (empty or whitespace), ``not_object`` (valid JSON that is
    an array, scalar or null) or ``invalid_json``.  With the accepted lines this
    partitions the lines of .json objects exactly.
    """
    s = J.strip_ws(F.col("line"))
    rows = lines.where(F.col("object_key").endswith(".json"))
    reason = (F.when(s == "", "blank")
              .when(_json_value_ok(s), "not_object")
              .otherwise("invalid_json"))
    return (rows.where(~J.is_object(s))
            .select("object_key", "line_no", "line", reason.alias("reason")))


def landing_file_inventory(lines: DataFrame) -> DataFrame:
    """One row per landing object: folder date and hour, whether the loader reads it, line counts."""
    key = F.col("object_key")
    ok = J.is_object(J.strip_ws(F.col("line")))
    return (lines.groupBy("object_key")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(ok).alias("accepted"))
            .select("object_key",
                    F.to_date(F.regexp_extract(key, _KEY_PARTS, 1)).alias("date"),
                    F.regexp_extract(key, _KEY_PARTS, 2).cast("int").alias("hour"),
                    key.endswith(".json").alias("loaded"),
                    "lines", "accepted", (F.col("lines") - F.col("accepted")).alias("rejected")))


def write_by_hour(lines: DataFrame, path: str, name: str, max_rows: int) -> None:
    """Write ``value, date, hour`` as text files of at most ``max_rows`` lines in a folder per date, hour and ``name``.

    Rows are gathered by hour first, and a busy hour is dealt to several tasks.
    Whole folders are put into place when all are written, and writing the same
    rows under the same name again adds nothing, so nothing is there twice.
    """
    rows = lines.hint("rebalance", "date", "hour")
    if storage.mounted(lines.sparkSession, path):
        _write_mounted(rows, path, name, max_rows)
        return
    (rows.withColumn("batch", F.lit(name)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", max_rows)
     .partitionBy("date", "hour", "batch").text(path))


def _write_mounted(rows: DataFrame, path: str, name: str, max_rows: int) -> None:
    """The same on a mounted disk.  The first attempt that wrote all files counts, and only its folders are moved."""
    spark, staged = rows.sparkSession, f"{path.rstrip('/')}/_staged/{name}"
    if not storage.latest(spark, staged):
        attempt = uuid.uuid4().hex
        folder, write_files = storage.mounted(spark, f"{staged}/{attempt}"), storage.file_writer()

        def write(part: Iterable[Row]) -> None:
            task = TaskContext.get().partitionId()
            for (date, hour), group in groupby(part, lambda r: (r[0], r[1])):
                write_files((f"{folder}/date={date}/hour={hour}/part-{task:05d}-{i:05d}.txt", b"".join(r[2] for r in some)) for i, some in enumerate(batched(group, max_rows)))

        place = [F.coalesce(c, F.lit("__HIVE_DEFAULT_PARTITION__")) for c in ("date", "hour")]
        line = F.concat(F.coalesce("value", F.lit("")), F.lit("\n")).cast("binary")
        rows.sortWithinPartitions("date", "hour").select(*place, line).foreachPartition(write)
        storage.publish(spark, staged, attempt)
    attempt = storage.latest(spark, staged)
    storage.move_files(spark, f"{staged}/{attempt}/date=*/hour=*", lambda folder: folder.replace(f"/_staged/{name}/{attempt}/", "/") + f"/batch={name}")


def write_objects_by_hour(lines: DataFrame, path: str, name: str, max_rows: int = LINES_PER_OBJECT, suffix: str = ".json") -> None:
    """Like :func:`write_by_hour`, for readers that go by a file's suffix.

    Spark names text files ``.txt``.  So they are written to a folder that
    readers skip and moved into place one by one, which suits few, large files.
    Repeating a call goes on where the first one stopped.
    """
    spark = lines.sparkSession
    staged = f"{path.rstrip('/')}/_staged/{name}"
    if not storage.exists(spark, f"{staged}/_SUCCESS"):
        lines.hint("rebalance", "date", "hour").write.mode("overwrite").option("maxRecordsPerFile", max_rows).partitionBy("date", "hour").text(staged)
    place = lambda file: file.replace(f"/_staged/{name}/", "/").replace("/part-", f"/{name}-").removesuffix(".txt") + suffix
    storage.move_files(spark, f"{staged}/date=*/hour=*/part-*", place)


def by_arrival_hour(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """``value, date, hour``: each message as one line, with the UTC date and hour of its arrival.

    A line break between JSON tokens becomes a space; all else is unchanged.
    """
    arrival = clock if clock is not None else F.col("broker_ts")
    return messages.select(F.translate("message", "\n", " ").alias("value"), F.date_format(arrival, "yyyy-MM-dd").alias("date"), F.date_format(arrival, "HH").alias("hour"))


def batch_name(batch: DataFrame, batch_id: int) -> str:
    """A name that a micro-batch keeps when it is run again: the stream's id is stored in its checkpoint."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def land_partitioned(messages: DataFrame, path: str, checkpoint: str, max_rows: int = 10, clock: Column | None = None):
    """Stream accepted messages into NDJSON files by arrival date and hour.

    Each message is one line under ``date=YYYY-MM-DD/hour=HH`` of its arrival
    time (``clock``, by default the broker timestamp), at most ``max_rows``
    lines per file; short files are written, not held back.  Tasks write and
    name the files (``.txt``), so their number doesn't matter.
    Returns the started query.
    """
    land = lambda batch, batch_id: write_by_hour(batch, path, batch_name(batch, batch_id), max_rows)
    return by_arrival_hour(messages, clock).writeStream.foreachBatch(land).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def folder_parts(path: Column) -> tuple[Column, Column]:
    """``date`` and ``hour`` of a landing folder."""
    return F.regexp_extract(path, _KEY_PARTS, 1).cast("date").alias("date"), F.regexp_extract(path, _KEY_PARTS, 2).cast("int").alias("hour")


def folder_hour(path: Column) -> Column:
    """The hour that a landing folder stands for, as a UTC time."""
    part = lambda i: F.regexp_extract(path, _KEY_PARTS, i)
    return F.try_to_timestamp(F.concat(part(1), F.lit(" "), F.lpad(part(2), 2, "0")), F.lit("yyyy-MM-dd HH"))


def read_landed(spark: SparkSession, path: str | list[str], small: bool = False) -> DataFrame:
    """Lines below date and hour folders, as written by the functions above: date, hour, line.

    ``small`` says that files have a few lines each and may be read whole.
    """
    if small:
        return small_objects(spark, path).select(*folder_parts(F.col("path")), F.explode(split_lines(F.col("value"))).alias("line"))
    files = spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true").load(path)
    return files.select(*folder_parts(F.col("_metadata.file_path")), F.col("value").alias("line"))
