"""File-system steps that Spark's writers do not offer: existence checks,
listing and directory renames on whatever Hadoop file system a path names
(HDFS, object stores, local disk), through the session's Hadoop
configuration."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``; fails if ``target`` exists.

    On HDFS and local disk a directory rename is atomic, which is what makes a
    landed batch appear whole or not at all.
    """
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    if fs.exists(dst):
        raise FileExistsError(target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


def create_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole; fails with ``FileExistsError`` if there is one already.

    Of several writers at the same time, exactly one succeeds.
    """
    fs, target = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    hidden = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if fs.getScheme() == "file":  # a rename would replace the file there, a link does not
            place = lambda p: jvm.java.io.File(p.toUri().getPath()).toPath()
            jvm.java.nio.file.Files.createLink(place(target), place(hidden))
        elif fs.exists(target) or not fs.rename(hidden, target):
            raise FileExistsError(path)
    except Py4JJavaError as failure:
        if "AlreadyExists" in failure.java_exception.getClass().getName():
            raise FileExistsError(path) from None
        raise
    finally:
        fs.delete(hidden, False)


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete ``path`` and everything under it. Callers pass only folders they
    created themselves in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
