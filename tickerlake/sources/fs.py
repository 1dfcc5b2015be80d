"""Small file-system helpers over the Hadoop FileSystem API, so that paths on any
cluster file system (HDFS, object stores, local) work the same way."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file under a temporary name, then rename it into place."""
    fs, target = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    temp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{jvm.java.util.UUID.randomUUID().toString()}")
    stream = fs.create(temp, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(temp, target):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(jpath), "UTF-8"))
    try:
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        reader.close()


def publish_text(spark: SparkSession, parts: str, path: str) -> None:
    """Join the text parts of a folder, in name order, into the file ``path``, in place of an earlier one.

    The file is written under a temporary name first, so readers see the old text or the new one, never half of it.
    """
    fs, target = _fs_and_path(spark, path)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    temp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{jvm.java.util.UUID.randomUUID().toString()}")
    out = fs.create(temp, False)
    try:
        for name in list_names(spark, parts):
            if name.startswith("part-"):
                source, part = _fs_and_path(spark, f"{parts}/{name}")
                text = source.open(part)
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(text, out, conf, False)
                finally:
                    text.close()
    finally:
        out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    replacing = spark.sparkContext._gateway.new_array(rename, 1)
    replacing[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(temp, target, replacing)
