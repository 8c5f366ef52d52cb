"""Small file-system operations through Hadoop's FileSystem API, so they work on
any store Spark can write to (local disk, HDFS, object stores) without running
a Spark job: existence checks, marker files and listings."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a marker file (and its parent folders), optionally holding ``text``."""
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    if text:
        out.write(bytearray(text.encode("utf-8")))
    out.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that doesn't exist yet, making its parent folders."""
    p, fs = _fs(spark, source)
    q, _ = _fs(spark, target)
    fs.mkdirs(q.getParent())
    if fs.exists(q) or not fs.rename(p, q):
        raise OSError(f"{source} can't be moved to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small marker file ('' when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return ""
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, as strings; empty when nothing matches."""
    p, fs = _fs(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return [str(s.getPath().toString()) for s in found]


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """(name, length, modification time) of every file under ``path``: changes
    whenever the data does, so facts derived from the data can be memoized on it."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return ()
    found = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        found.append((str(st.getPath().toString()), int(st.getLen()), int(st.getModificationTime())))
    return tuple(sorted(found))
