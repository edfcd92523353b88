"""Publishing written folders atomically through pointer files.

Writers put each run's output in a fresh folder and then add a small pointer
file naming it. Pointer names sort by publication time, and readers follow the
newest one, so they see either the old complete output or the new complete
output, never a partial one. Nothing is overwritten or deleted: an
interrupted run leaves only an unpublished folder behind. The Hadoop
file-system API is used so the same code works on local disks, HDFS and
object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

POINTER_PREFIX = "_CURRENT-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def new_run_dir(base: str, label: str = "run") -> str:
    """A fresh folder below ``base`` for one run's output."""
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def publish(spark: SparkSession, base: str, run_dir: str) -> None:
    """Point ``base`` at ``run_dir``; call only after every write succeeded.

    The pointer is written under a temporary name and renamed into place, so
    a reader never sees a half-written pointer.
    """
    fs, _, jvm = _fs(spark, base)
    name = f"{POINTER_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex}"
    tmp = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/.{name}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(run_dir.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}")):
        raise OSError(f"could not publish {run_dir} under {base}")


def current(spark: SparkSession, base: str) -> str | None:
    """The newest published run folder under ``base``, or None before the first publish."""
    fs, path, jvm = _fs(spark, base)
    if not fs.exists(path):
        return None
    pointers = sorted(st.getPath().getName() for st in fs.listStatus(path)
                      if st.getPath().getName().startswith(POINTER_PREFIX))
    if not pointers:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{pointers[-1]}"))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()
