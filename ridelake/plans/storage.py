"""Small file-system helpers for publishing table versions (Hadoop FileSystem API)."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it doesn't exist."""
    p, fs = _fs(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []


def publish(spark: SparkSession, folder: str, name: str) -> None:
    """Record ``name`` as the newest published entry of ``folder`` without touching older ones.

    Each publication is a new, empty marker file whose name starts with a
    zero-padded millisecond clock and a counter, so readers take the greatest
    name.  Creating one file is atomic on HDFS and object stores, and nothing
    written earlier is modified or removed.
    """
    import time

    jvm = spark.sparkContext._jvm
    base, fs = _fs(spark, f"{folder.rstrip('/')}/_published")
    existing = fs.listStatus(base) if fs.exists(base) else []
    stamp = max([int(time.time() * 1000)] + [int(st.getPath().getName().split("_")[0]) + 1 for st in existing])
    fs.create(jvm.org.apache.hadoop.fs.Path(base, f"{stamp:015d}_{name}"), False).close()


def published(spark: SparkSession, folder: str) -> list[str]:
    """All names recorded by :func:`publish`, oldest first."""
    base, fs = _fs(spark, f"{folder.rstrip('/')}/_published")
    names = sorted(st.getPath().getName() for st in fs.listStatus(base)) if fs.exists(base) else []
    return [n.split("_", 1)[1] for n in names]


def latest(spark: SparkSession, folder: str) -> str | None:
    """The newest name recorded by :func:`publish`, or None."""
    return (published(spark, folder) or [None])[-1]


def mounted(spark: SparkSession, path: str) -> str | None:
    """The plain path of a place on a mounted disk; None in any other store.

    Hadoop starts a process or two for each file that it creates on a mounted
    disk.  Jobs with very many small files let their tasks write them instead.
    """
    p, fs = _fs(spark, path)
    uri = fs.makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def file_writer() -> Callable[[Iterable[tuple[str, bytes]]], None]:
    """A function for tasks that writes ``path, content`` to a mounted disk.

    Each file appears whole, also if two attempts of a task write it.  Built
    inside a function so that it is shipped to Python workers by value.
    """

    def write(files: Iterable[tuple[str, bytes]]) -> None:
        folder = None
        for path, content in files:
            if folder != os.path.dirname(path):
                os.makedirs(folder := os.path.dirname(path), exist_ok=True)
            part = f"{folder}/.{uuid.uuid4().hex}"
            with open(part, "wb") as f:
                f.write(content)
            os.replace(part, path)

    return write


def remove_created(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders this process created earlier in the same job (staging data)."""
    for path in paths:
        p, fs = _fs(spark, path)
        if fs.exists(p):
            fs.delete(p, True)


def move_files(spark: SparkSession, pattern: str, target: Callable[[str], str], threads: int = 16) -> None:
    """Move every file that matches a glob to ``target(its path)``; only names change, so a small thread pool is enough."""
    base, fs = _fs(spark, pattern)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    moves = [(name, target(name)) for name in (str(f.getPath()) for f in fs.globStatus(base) or [])]
    with ThreadPoolExecutor(threads) as pool:
        list(pool.map(lambda folder: fs.mkdirs(path(folder)), {to.rsplit("/", 1)[0] for _, to in moves}))
        done = list(pool.map(lambda move: fs.rename(path(move[0]), path(move[1])), moves))
    if not all(done):
        raise OSError(f"{done.count(False)} files of {pattern} could not be moved")
