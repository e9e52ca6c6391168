"""Small file-system helpers over the Hadoop FileSystem the session uses.

Going through Hadoop keeps the same code working on local disk, HDFS or an
object store: whatever ``spark.checkpoint.dir`` points at.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write ``text`` to ``path`` unless it exists; the file appears whole or not at all.

    The content goes to a hidden temporary name first and is then renamed, so a
    reader never sees a half-written file.  Returns False when ``path`` exists.
    """
    fs, target = _fs_and_path(spark, path)
    if fs.exists(target):
        return False
    parent = target.getParent()
    fs.mkdirs(parent)
    tmp = spark._jvm.org.apache.hadoop.fs.Path(parent, "._tmp-" + uuid.uuid4().hex)
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target):
        fs.delete(tmp, False)
        return False
    return bool(fs.rename(tmp, target))


def file_signature(spark: SparkSession, path: str) -> str:
    """Length and modification time of a file or of every file under a folder."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return f"{path}:missing"
    parts = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join(sorted(parts))


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (never an input path)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text_replace(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path``, replacing what is there (for hints that may lag)."""
    fs, target = _fs_and_path(spark, path)
    parent = target.getParent()
    fs.mkdirs(parent)
    tmp = spark._jvm.org.apache.hadoop.fs.Path(parent, "._tmp-" + uuid.uuid4().hex)
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    fs.delete(target, False)
    fs.rename(tmp, target)
