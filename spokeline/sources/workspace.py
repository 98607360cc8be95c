"""Where jobs put what they write when the caller names no destination.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir`` (the same folder ``DataFrame.checkpoint`` uses), never
into a machine-local temporary folder, so that every executor and a restarted
driver see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "or pass an explicit destination."
    )


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/spokeline/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system; the target must not exist yet."""
    fs, hsource = _fs(spark, source)
    _, htarget = _fs(spark, target)
    fs.mkdirs(htarget.getParent())
    if not fs.rename(hsource, htarget):
        raise OSError(f"could not move {source} to {target}")


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (creating parents), replacing it if present."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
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


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty when it is absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def require_separate(destination: str, source: str) -> None:
    """Refuse a destination that is, contains or lies inside the source folder.

    Spark reads lazily, so writing where the input lives could replace or
    extend the very files being read.
    """
    dest = destination.rstrip("/") + "/"
    src = source.rstrip("/") + "/"
    if dest.startswith(src) or src.startswith(dest):
        raise ValueError(f"destination {destination} overlaps the input {source}")
