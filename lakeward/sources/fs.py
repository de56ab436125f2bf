"""Small file-system helpers over Hadoop's FileSystem API, so that any URI Spark can write
(local, HDFS, object stores) works the same.  Only metadata passes through the driver here."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, p: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(p)


def _fs(spark: SparkSession, p: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, p).getFileSystem(conf)


def exists(spark: SparkSession, p: str) -> bool:
    return bool(_fs(spark, p).exists(_path(spark, p)))


def is_dir(spark: SparkSession, p: str) -> bool:
    return exists(spark, p) and bool(_fs(spark, p).getFileStatus(_path(spark, p)).isDirectory())


def mkdirs(spark: SparkSession, p: str) -> None:
    _fs(spark, p).mkdirs(_path(spark, p))


def list_dir(spark: SparkSession, p: str) -> list[tuple[str, bool, int]]:
    """``(name, is_dir, length)`` of the direct children of a folder, sorted by name."""
    if not exists(spark, p):
        return []
    out = []
    for st in _fs(spark, p).listStatus(_path(spark, p)):
        out.append((st.getPath().getName(), bool(st.isDirectory()), int(st.getLen())))
    return sorted(out)


#: File systems whose rename replaces a file in one step.  Elsewhere (object stores) an overwriting put does.
_RENAMING = ("file", "hdfs", "viewfs", "webhdfs", "abfs", "abfss")


def write_text(spark: SparkSession, p: str, text: str) -> None:
    """Writes a small text file in one step: readers find the old content or the new, whole.

    Where renaming replaces files, a temporary sibling is renamed over the target.  Object stores show a file
    only once it has been put whole, so there it is put in place directly.
    """
    jvm = _jvm(spark)
    if _fs(spark, p).getUri().getScheme() not in _RENAMING:
        out = _fs(spark, p).create(_path(spark, p), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        return
    tmp = f"{p}.{uuid.uuid4().hex}.tmp"
    fs = _fs(spark, tmp)
    out = fs.create(_path(spark, tmp), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(_path(spark, p).toUri(), conf)
    rename_opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.valueOf("OVERWRITE")
    fc.rename(_path(spark, tmp), _path(spark, p), rename_opts)


def read_text(spark: SparkSession, p: str) -> str | None:
    if not exists(spark, p):
        return None
    fs = _fs(spark, p)
    stream = fs.open(_path(spark, p))
    try:
        reader = _jvm(spark).java.io.BufferedReader(_jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def delete_own(spark: SparkSession, p: str) -> None:
    """Deletes a folder this run created itself (a failed staging write); never call it on input."""
    if exists(spark, p):
        _fs(spark, p).delete(_path(spark, p), True)


def join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [r.strip("/") for r in rest])
