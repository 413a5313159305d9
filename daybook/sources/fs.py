"""Small file-system helpers over Hadoop's FileSystem, so any URI Spark can write works.

Used only for run bookkeeping (completion markers and listing dated
folders); table data is always read and written by Spark itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(uri)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, uri: str) -> bool:
    p, fs = _path(spark, uri)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small text file; a previous one is replaced in one step, so readers see the old or the new text."""
    temporary, fs = _path(spark, f"{uri}.{uuid.uuid4().hex}.tmp")
    out = fs.create(temporary, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    target = hadoop.Path(uri)
    context = hadoop.FileContext.getFileContext(fs.makeQualified(target).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(temporary), fs.makeQualified(target), options)


def read_text(spark: SparkSession, uri: str) -> str | None:
    p, fs = _path(spark, uri)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, uri: str) -> list[str]:
    """Names of the entries directly under ``uri`` (empty when it does not exist)."""
    p, fs = _path(spark, uri)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def fingerprint(spark: SparkSession, uris: list[str]) -> str:
    """Stable digest of the paths, sizes and modification times of files under ``uris``."""
    import hashlib

    h = hashlib.sha256()
    for uri in sorted(uris):
        p, fs = _path(spark, uri)
        h.update(uri.encode())
        if not fs.exists(p):
            h.update(b"<absent>")
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            s = it.next()
            entries.append((s.getPath().toString(), s.getLen(), s.getModificationTime()))
        for e in sorted(entries):
            h.update(repr(e).encode())
    return h.hexdigest()[:16]
