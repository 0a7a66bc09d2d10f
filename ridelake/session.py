"""Session settings the jobs rely on, and where they keep intermediate state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Calendar parts (days, hours, weekdays) are defined in UTC; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names a shared file system folder and is read as
    is.  Only a local session, as in tests, may leave it unset: a private
    temporary folder is then created and registered, so later calls agree.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ridelake-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Location of a Parquet table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str):
    return spark.read.parquet(table_path(base_dir, name))


def spread(df, spark: SparkSession):
    """Spread a table read as fewer partitions than the cluster has cores.

    Parsing JSON text is CPU-bound; a table stored as one large row group is
    read by one task.  When the input has fewer partitions than the default
    parallelism, a round-robin repartition lets every core parse.  On large
    inputs (more splits than cores) it is a no-op and adds no shuffle.
    """
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def materialize(df, label: str, created: list | None = None):
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()`` (the data lives in the shared
    checkpoint folder, so losing an executor does not lose it), but computes
    the input once and stores it columnar, where an eager RDD checkpoint runs
    the plan twice and stores serialized rows.

    When ``created`` is given, the folder is appended to it so the caller can
    remove it once the result is no longer needed.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    df.write.parquet(path)
    if created is not None:
        created.append(path)
    return spark.read.parquet(path)
